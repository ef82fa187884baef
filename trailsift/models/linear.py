"""Least-squares regression without an intercept.

A single aggregation computes the Gram matrix of the features and label. This small matrix
determines the weights for any penalty and, because it is additive, for any combination of folds.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import create_empty_df
from trailsift.functions.vectors import linear_score
from trailsift.operators.ordering import with_row_numbers
from trailsift.operators.skew import join_skewed
from trailsift.storage import files
from trailsift.storage.scratch import materialize

# Singular values below this fraction of the largest are treated as zero.
_RANK_TOLERANCE = 1e-13

_FOLD_REPORT_SCHEMA = (
    "penalty_exp int, fold int, n_train bigint, n_test bigint, rmse double"
)


def fit_weights(
    df: DataFrame, features: Sequence[str], label: str
) -> list[float] | None:
    """Return the minimum-norm least-squares weights, or ``None`` if the input is empty."""
    folds = _compute_fold_gram_matrices(
        df.withColumn("fold", F.lit(0)), [*features, label]
    )
    return _solve(*folds[0], penalty=0.0) if folds else None


def build_fit_report(
    df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float]
) -> DataFrame:
    """Report each feature's ``position`` and ``weight``, with ``n_train`` and ``rmse`` on ``df``."""
    error = linear_score(features, weights) - F.col(label)
    terms = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(i).alias("position"),
            F.lit(w).alias("weight"),
        )
        for i, (name, w) in enumerate(zip(features, weights), start=1)
    )
    return (
        df.agg(
            F.count("*").alias("n_train"), F.sqrt(F.avg(error * error)).alias("rmse")
        )
        .filter(F.col("n_train") > 0)
        .select(F.inline(F.array(*terms)), "n_train", "rmse")
    )


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    group_col: str,
    penalty_exps: Sequence[int],
    n_folds: int,
) -> DataFrame:
    """Run grouped k-fold cross-validation of ridge regression on a materialized DataFrame.

    Returns the held-out ``rmse`` per fold and penalty. Groups are assigned to folds round-robin in
    sort order, so no group appears in both the training and test sets. The loss is the mean
    squared error plus ``10^penalty_exp`` times the sum of the squared weights.
    """
    spark = df.sparkSession
    numbered = with_row_numbers(df.select(group_col).distinct(), [group_col], "place")
    fold_map = numbered.select(
        group_col, (F.col("place") % n_folds).cast("int").alias("fold")
    )
    cv_df = materialize(
        join_skewed(df, fold_map, [group_col]).select("fold", *features, label)
    )

    folds = _compute_fold_gram_matrices(cv_df, [*features, label])
    if len(folds) < 2 or not penalty_exps:
        return create_empty_df(spark, _FOLD_REPORT_SCHEMA)
    fits = []
    for fold in folds:
        n_train, moments = map(
            sum, zip(*(stats for i, stats in folds.items() if i != fold))
        )
        for exponent in penalty_exps:
            weights = _solve(n_train, moments, penalty=10.0**exponent)
            fits.append(
                {"fold": fold, "exponent": exponent, "n_train": n_train, "w": weights}
            )

    # Small enough to broadcast: one row per fold and penalty.
    models = F.broadcast(spark.createDataFrame(pa.Table.from_pylist(fits)))
    error = linear_score(
        features, [F.col("w")[i] for i in range(len(features))]
    ) - F.col(label)
    return (
        cv_df.join(models, "fold")
        .groupBy(F.col("exponent").cast("int").alias("penalty_exp"), "fold", "n_train")
        .agg(F.count("*").alias("n_test"), F.sqrt(F.avg(error * error)).alias("rmse"))
    )


def save_weights(spark: SparkSession, path: str, weights: Sequence[float]) -> None:
    """Write weights at full precision as one line of space-separated numbers."""
    files.write_text(spark, path, " ".join(map(repr, weights)) + "\n")


def load_weights(spark: SparkSession, path: str) -> list[float]:
    """Read whitespace-separated weights."""
    return [float(token) for token in files.read_text(spark, path).split()]


def _compute_fold_gram_matrices(
    df: DataFrame, columns: Sequence[str]
) -> dict[int, tuple[int, np.ndarray]]:
    """Return the row count and the Gram matrix of ``columns`` for each ``fold``."""
    pairs = combinations_with_replacement(columns, 2)
    products = F.expr(f"array({', '.join(f'sum(`{a}` * `{b}`)' for a, b in pairs)})")
    upper = np.triu_indices(len(columns))
    folds = {}
    for fold, n, sums in sorted(
        df.groupBy("fold").agg(F.count("*"), products).collect()
    ):
        matrix = np.zeros((len(columns), len(columns)))
        matrix[upper] = matrix.T[upper] = sums
        folds[fold] = (n, matrix)
    return folds


def _solve(n: int, moments: np.ndarray, penalty: float) -> list[float]:
    gram = moments[:-1, :-1] / n
    rhs = moments[:-1, -1] / n
    lhs = gram + penalty * np.eye(len(gram))
    return np.linalg.lstsq(lhs, rhs, rcond=_RANK_TOLERANCE)[0].tolist()
