"""Predict exam rankings per class and evaluate them against the actual rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.functions.vectors import linear_score
from trailsift.operators.ordering import sum_of, with_positions, with_running_aggregates
from trailsift.operators.profiles import (
    CLASS_KEYS,
    ENROLMENT_KEYS,
    feature_columns,
    explode_rosters,
)
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

# Scores are rounded for comparison, so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 9


def score_profiles(profiles: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Compute the linear ``score`` of each profile. Requires one weight per feature."""
    score = linear_score(feature_columns(profiles), weights)
    return profiles.select(*ENROLMENT_KEYS, score.alias("score"))


def impute_missing_scores(scores: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a score of 0, flagged as ``imputed``, for each roster entry whose student has no score.

    Only classes with both a roster and at least one score are returned. Scored students are kept
    even if they are not on the roster.
    """
    scored = join_skewed(scores, classes.select(CLASS_KEYS), CLASS_KEYS, "semi")
    roster_entries = join_skewed(
        explode_rosters(classes),
        scores.select(CLASS_KEYS).distinct(),
        CLASS_KEYS,
        "semi",
    )
    unscored = join_skewed(
        roster_entries, scores.select(ENROLMENT_KEYS), ENROLMENT_KEYS, "anti"
    )
    return scored.withColumn("imputed", F.lit(False)).unionByName(
        unscored.withColumns({"score": F.lit(0.0), "imputed": F.lit(True)}),
        allowMissingColumns=True,
    )


def rank_classes(
    scores: DataFrame, classes: DataFrame, exclude_ids: Sequence[str] = ()
) -> DataFrame:
    """Rank the students in each class by descending score, with a one-based ``position``.

    On a tie, scored students come first, by ID, followed by imputed ones in roster order.
    """
    filled = impute_missing_scores(scores, classes).filter(
        ~F.col("student_id").isin(list(exclude_ids))
    )
    score_order = [
        F.round("score", _SCORE_DECIMALS).desc(),
        "imputed",
        "roster_place",
        "student_id",
    ]
    return with_positions(
        materialize(filled), CLASS_KEYS, {"place": score_order}
    ).selectExpr(
        *CLASS_KEYS, "int(place + 1) AS position", "student_id", "score", "imputed"
    )


def compute_rank_correlations(
    predicted: DataFrame, exam_scores: DataFrame
) -> DataFrame:
    """Compute Spearman's rho and Kendall's tau between predicted and actual ranks, per class."""
    students = (
        predicted.groupBy(ENROLMENT_KEYS)
        .agg(F.min("position").alias("position"))
        .join(exam_scores.select(*ENROLMENT_KEYS, "exam_rank"), ENROLMENT_KEYS)
    )
    orders = {"guessed": ["position"], "actual": ["exam_rank"]}
    ranks = with_positions(materialize(students), CLASS_KEYS, orders).filter(
        F.col("group_size") > 1
    )
    totals = (
        _with_inversions(ranks)
        .groupBy(*CLASS_KEYS, F.col("group_size").alias("n"))
        .agg(
            F.expr("sum(if(bit = 0, pow(guessed - actual, 2), 0)) AS squared_gaps"),
            F.sum("inversions").alias("n_discordant"),
        )
    )
    return totals.selectExpr(
        *CLASS_KEYS,
        "n",
        "1 - 6 * squared_gaps / (pow(n, 3) - n) AS spearman",
        "n_discordant",
        "1 - 4D * n_discordant / (pow(n, 2) - n) AS kendall",
    )


def _with_inversions(ranks: DataFrame) -> DataFrame:
    """Count discordant pairs, returning one row per student and ``bit`` of the actual rank.

    Each pair is counted at the most significant bit where its actual ranks differ. Among students
    with the same prefix above that bit, each one with a 0 bit is discordant with all who have a 1
    and were predicted to rank ahead. This takes ``n log n`` rows rather than ``n^2`` for all pairs.
    """
    bits = ranks.selectExpr(
        *CLASS_KEYS,
        "group_size",
        "guessed",
        "actual",
        "explode(sequence(0, length(bin(group_size - 1)) - 1)) AS bit",
    ).selectExpr(
        "*", "shiftright(actual, bit + 1) AS leading", "getbit(actual, bit) AS is_set"
    )
    running_counts = with_running_aggregates(
        materialize(bits),
        [*CLASS_KEYS, "bit", "leading"],
        ["guessed"],
        before={"set_ahead": sum_of(F.col("is_set"))},
    )
    return running_counts.withColumn(
        "inversions", F.expr("if(is_set = 0, coalesce(set_ahead, 0), 0)")
    )
