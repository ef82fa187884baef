"""Joint estimation of student ability and exercise easiness using ridge regression.

A grade is modelled as the cohort mean plus a student effect and an exercise effect. Student effects
have a closed form given the exercise effects, so only the exercise effects are solved for, using
conjugate gradient with a diagonal (Jacobi) preconditioner. All vectors stay in DataFrames, and each
iteration collects only a few scalars per cohort.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

_STUDENT_KEYS = ["cohort", "student_id"]
_EXERCISE_KEYS = ["cohort", "exercise_id"]


def fit_effects(
    grades: DataFrame, tolerance: float = 0.005, max_iterations: int = 500
) -> DataFrame:
    """Return ``kind``, ``id``, ``n``, ``cohort_mean`` and ``effect`` for each student and exercise.

    ``grades`` has one ``grade`` per observation. The fitted effects are within ``tolerance`` of the
    exact ridge solution, which minimises the sum of squared residuals and squared effects.
    """
    pair_stats = materialize(
        grades.groupBy(*_STUDENT_KEYS, "exercise_id").agg(
            F.count("*").alias("count"), F.sum("grade").alias("points")
        )
    )
    cohort_means = dict(
        pair_stats.groupBy("cohort").agg(F.sum("points") / F.sum("count")).collect()
    )
    student_totals = pair_stats.groupBy(_STUDENT_KEYS).agg(
        F.sum("count").alias("n"), F.sum("points").alias("sum")
    )
    pair_stats = materialize(
        join_skewed(pair_stats, student_totals, _STUDENT_KEYS)
        .withColumn("mean", _lookup_by_cohort(cohort_means))
        .selectExpr(
            *pair_stats.columns, "n", "mean", "(sum - n * mean) / (n + 1) AS unadjusted"
        )
    )

    exercise_effects = _solve(pair_stats, tolerance, max_iterations)
    student_effects = (
        join_skewed(pair_stats, exercise_effects.drop("n"), _EXERCISE_KEYS)
        .groupBy(*_STUDENT_KEYS, "n", "unadjusted")
        .agg(F.expr("unadjusted - sum(count * effect) / (n + 1) AS effect"))
    )
    student_rows, exercise_rows = (
        effects.selectExpr(
            "cohort", f"'{kind}' AS kind", f"{kind}_id AS id", "n", "effect"
        )
        for kind, effects in (
            ("student", student_effects),
            ("exercise", exercise_effects),
        )
    )
    return student_rows.union(exercise_rows).select(
        "cohort",
        "kind",
        "id",
        "n",
        _lookup_by_cohort(cohort_means).alias("cohort_mean"),
        "effect",
    )


def _solve(pair_stats: DataFrame, tolerance: float, max_iterations: int) -> DataFrame:
    """Run preconditioned conjugate gradient and return ``n`` and ``effect`` for each exercise.

    The system matrix has no positive off-diagonal entries, and each row sums to a positive
    ``margin``. The error in any effect is therefore bounded by ``max(abs(residual) / margin)``.
    """
    state = materialize(
        pair_stats.groupBy(_EXERCISE_KEYS).agg(
            F.sum("count").alias("n"),
            F.expr("1 + sum(count - count * count / (n + 1)) AS diagonal"),
            F.expr("1 + sum(count / (n + 1)) AS margin"),
            F.expr("sum(points - count * (mean + unadjusted)) AS residual"),
        )
    ).selectExpr("*", "0D AS effect", "residual / diagonal AS direction")
    for _ in range(max_iterations):
        state = materialize(_with_matrix_vector_product(state, pair_stats))
        cohort_stats = state.groupBy("cohort").agg(
            F.expr("max(abs(residual) / margin) AS error"),
            F.expr("sum(direction * response) AS curvature"),
            F.expr("sum(residual * residual / diagonal) AS energy"),
            F.expr("sum(residual * response / diagonal) AS mixed"),
            F.expr("sum(response * response / diagonal) AS push"),
        )
        unconverged = [row for row in cohort_stats.collect() if row.error > tolerance]
        if not unconverged:
            return state.select(*_EXERCISE_KEYS, "n", "effect")
        alphas, betas = {}, {}
        for row in unconverged:
            alphas[row.cohort] = alpha = row.energy / row.curvature
            betas[row.cohort] = (
                1 + alpha * (alpha * row.push - 2 * row.mixed) / row.energy
            )
        residual = F.col("residual") - _lookup_by_cohort(alphas) * F.col("response")
        effect = F.col("effect") + _lookup_by_cohort(alphas) * F.col("direction")
        direction = residual / F.col("diagonal") + _lookup_by_cohort(betas) * F.col(
            "direction"
        )
        state = state.withColumns(
            {"effect": effect, "residual": residual, "direction": direction}
        )
    raise RuntimeError(f"the effects have not settled after {max_iterations} steps")


def _with_matrix_vector_product(state: DataFrame, pair_stats: DataFrame) -> DataFrame:
    """Set ``response`` to the product of the system matrix and ``direction``."""
    student_terms = (
        join_skewed(
            pair_stats, state.select(*_EXERCISE_KEYS, "direction"), _EXERCISE_KEYS
        )
        .groupBy(_STUDENT_KEYS)
        .agg(F.expr("sum(count * direction / (n + 1)) AS absorbed"))
    )
    exercise_terms = (
        join_skewed(pair_stats, student_terms, _STUDENT_KEYS)
        .groupBy(_EXERCISE_KEYS)
        .agg(F.expr("sum(count * absorbed) AS returned"))
    )
    product = F.expr("(n + 1) * direction - returned")
    return (
        state.join(exercise_terms, _EXERCISE_KEYS)
        .withColumn("response", product)
        .drop("returned")
    )


def _lookup_by_cohort(values: Mapping[int, float]) -> Column:
    cases = (
        F.when(F.col("cohort") == cohort, value) for cohort, value in values.items()
    )
    return F.coalesce(*cases, F.lit(0.0))
