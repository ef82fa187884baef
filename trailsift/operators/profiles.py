"""Class rosters, each student's assigned homework, and feature profiles over that homework."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.attempts import (
    ASSIGNMENT_KEYS,
    HISTORY_KEYS,
    PROGRAMMING,
    is_suspect,
    aggregate_histories,
)
from trailsift.operators.skew import join_skewed

CLASS_KEYS = ["cohort", "class_id"]
ENROLMENT_KEYS = ["cohort", "student_id", "class_id"]


def feature_columns(df: DataFrame, keys: Sequence[str] = ENROLMENT_KEYS) -> list[str]:
    """Return the feature column names, which are all columns other than ``keys``."""
    return [name for name in df.columns if name not in keys]


def explode_rosters(classes: DataFrame, *columns: str) -> DataFrame:
    """Explode rosters into class keys, ``roster_place`` and ``student_id``, keeping duplicates."""
    roster_entries = F.posexplode("student_ids").alias("roster_place", "student_id")
    # Each roster is one input row; repartition so that a single task does not process a huge class.
    return classes.select(*CLASS_KEYS, *columns, roster_entries).repartition(
        "class_id", "roster_place"
    )


def explode_assigned_homework(classes: DataFrame, homework: DataFrame) -> DataFrame:
    """Return one row per roster entry and class homework assignment, with the assignment count."""
    homework_assignments = homework.select(
        "cohort",
        "homework_id",
        "assignment_count",
        F.explode("assignment_ids").alias("assignment_id"),
    )
    assigned = join_skewed(
        explode_rosters(classes, "homework_id"),
        homework_assignments,
        ["cohort", "homework_id"],
    )
    return assigned.select(*ENROLMENT_KEYS, "assignment_id", "assignment_count")


def compute_mean_profiles(
    ranks: DataFrame, classes: DataFrame, homework: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Average every feature of ``ranks`` over the whole homework list of each student's class.

    The divisor is the length of the list, so work that is missing or unranked counts as 0.
    """
    features = feature_columns(ranks, [*HISTORY_KEYS, *per])
    keys = ["cohort", *per, "student_id", "class_id"]
    return (
        join_skewed(explode_assigned_homework(classes, homework), ranks, HISTORY_KEYS)
        .groupBy(*keys, "assignment_count")
        .agg(
            *(
                F.expr(f"sum(`{name}`) / assignment_count AS `{name}`")
                for name in features
            )
        )
        .drop("assignment_count")
    )


def build_gradebook(
    submissions: DataFrame,
    assignments: DataFrame,
    classes: DataFrame,
    homework: DataFrame,
) -> DataFrame:
    """Return each student's homework assignments with the best grade and a ``status``: ``ranked``
    if included in the student's profile, otherwise ``missing``, ``unranked`` or ``suspect``.
    """
    gradebook_keys = ["cohort", "class_id", "student_id", "assignment_id"]
    assigned = explode_assigned_homework(
        classes.withColumn("student_ids", F.array_distinct("student_ids")),
        homework.withColumn("assignment_ids", F.array_distinct("assignment_ids")),
    )
    exercise_types = assignments.select(*ASSIGNMENT_KEYS, "exercise_type")
    assigned_with_type = join_skewed(assigned, exercise_types, ASSIGNMENT_KEYS, "left")
    status = (
        F.when(F.col("n_submissions").isNull(), "missing")
        .when(~F.col("exercise_type").eqNullSafe(PROGRAMMING), "unranked")
        .when(is_suspect(), "suspect")
        .otherwise("ranked")
    )
    return join_skewed(
        assigned_with_type, aggregate_histories(submissions), HISTORY_KEYS, "left"
    ).select(
        *gradebook_keys,
        F.coalesce("n_submissions", F.lit(0)).alias("n_submissions"),
        "best_grade",
        status.alias("status"),
    )
