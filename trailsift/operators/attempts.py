"""Summarize submission histories and rank students within each assignment.

A *history* is all submissions by one student for one assignment. Its *finishing attempt* is the
first to reach the pass grade or, if none passes, the first to reach the history's highest grade.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import reorder_sort_keys
from trailsift.functions.times import seconds_between, utc_day
from trailsift.operators.ordering import (
    max_of,
    positions_by_numeric_keys,
    sum_of,
    with_running_aggregates,
)
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

ASSIGNMENT_KEYS = ["cohort", "assignment_id"]
HISTORY_KEYS = ["cohort", "student_id", "assignment_id"]
ATTEMPT_ORDER = ["submit_time", "submission_id", "grade"]

PROGRAMMING = "PROBLEM_TYPE_PROGRAMMING"
SINGLE_CHOICE = "PROBLEM_TYPE_SINGLE_CHOICE"
PASS_GRADE = 90

# First-attempt grades that flag a history as suspect: the code didn't compile or was likely copied.
NO_MARKS = 0
FULL_MARKS = 100
SUSPECT_GRADES = (NO_MARKS, FULL_MARKS)

RANK_FEATURES = (
    "r_finish",
    "r_first_grade",
    "r_mean_grade",
    "r_attempts",
    "r_start",
    "r_debug_time",
    "r_second_grade",
)


def with_exercise_type(assignments: DataFrame, exercises: DataFrame) -> DataFrame:
    """Add ``exercise_type`` to assignments, dropping those with no matching exercise."""
    return join_skewed(assignments, exercises, ["cohort", "exercise_id"]).select(
        *ASSIGNMENT_KEYS,
        "exercise_id",
        "exercise_type",
        "start_time",
        "hard_due",
        "soft_due",
    )


def filter_by_exercise_type(
    df: DataFrame, assignments: DataFrame, exercise_type: str = PROGRAMMING
) -> DataFrame:
    """Keep rows whose assignment has the given exercise type."""
    matching = assignments.filter(F.col("exercise_type") == exercise_type).select(
        ASSIGNMENT_KEYS
    )
    return join_skewed(df, matching, ASSIGNMENT_KEYS, "semi").select(df.columns)


def is_suspect(suspect_grades: Sequence[int] = SUSPECT_GRADES) -> Column:
    """Return whether a history's ``first_grade`` is an unreliable signal of student behaviour."""
    return F.col("first_grade").isin(list(suspect_grades))


def best_grades(submissions: DataFrame) -> DataFrame:
    """Return the ``best_grade`` per history. Supports batch and streaming input."""
    return submissions.groupBy(HISTORY_KEYS).agg(F.max("grade").alias("best_grade"))


def aggregate_histories(
    submissions: DataFrame, pass_grade: int = PASS_GRADE
) -> DataFrame:
    """Compute per-history metrics in a single aggregation, without numbering attempts:
    ``n_submissions``, ``best_grade``, ``first_time``, ``first_grade`` and ``finish_time``.
    """
    shortfall = F.greatest(pass_grade - F.col("grade").cast("bigint"), F.lit(0))
    return submissions.groupBy(reorder_sort_keys(HISTORY_KEYS)).agg(
        F.count("*").alias("n_submissions"),
        F.max("grade").alias("best_grade"),
        F.min("submit_time").alias("first_time"),
        F.min(F.struct(*ATTEMPT_ORDER))["grade"].alias("first_grade"),
        F.min(F.struct(shortfall, "submit_time"))["submit_time"].alias("finish_time"),
    )


def materialize_attempts(submissions: DataFrame) -> DataFrame:
    """Materialize the history key and ordering columns to avoid reparsing on every pass."""
    return materialize(submissions.select(*HISTORY_KEYS, *ATTEMPT_ORDER))


def number_attempts(submissions: DataFrame, pass_grade: int = PASS_GRADE) -> DataFrame:
    """Add per-history attempt numbers and running metrics to materialized submissions.

    ``advances`` flags attempts that would be the finishing attempt if the history ended there.
    """
    grade = F.col("grade")
    best_before = F.col("best_before")
    running_stats = with_running_aggregates(
        submissions.select(*HISTORY_KEYS, *ATTEMPT_ORDER),
        HISTORY_KEYS,
        ATTEMPT_ORDER,
        before={
            "n_before": sum_of(F.lit(1)),
            "points_before": sum_of(grade),
            "best_before": max_of(grade),
            "previous_time": max_of(F.col("submit_time")),
        },
        overall={"best_grade": max_of(grade)},
    )
    advances = best_before.isNull() | (
        (best_before < pass_grade) & (grade > best_before)
    )
    return running_stats.select(
        *HISTORY_KEYS,
        (F.coalesce("n_before", F.lit(0)) + 1).cast("int").alias("attempt_no"),
        "submission_id",
        "submit_time",
        "grade",
        F.greatest(grade, best_before).alias("best_so_far"),
        seconds_between("previous_time", "submit_time").alias("gap_seconds"),
        (advances & (grade >= F.least("best_grade", F.lit(pass_grade)))).alias(
            "is_finishing"
        ),
        advances.alias("advances"),
        (F.coalesce("points_before", F.lit(0)) + grade).alias("points_so_far"),
    )


def summarize_attempts(
    attempts: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute seven metrics per history from its numbered attempts, or from a prefix of them."""
    grade = F.col("grade")
    attempt_no = F.col("attempt_no")
    advances = F.col("advances")
    attempts_to_finish = F.max(F.when(advances, attempt_no))
    points_to_finish = F.max_by("points_so_far", F.when(advances, attempt_no))
    first_grade, second_grade = (F.max(F.when(attempt_no == n, grade)) for n in (1, 2))
    return attempts.groupBy(*HISTORY_KEYS, *extra_keys).agg(
        F.max(grade).alias("best_grade"),
        attempts_to_finish.alias("attempts_to_finish"),
        F.min("submit_time").alias("first_time"),
        F.max(F.when(advances, F.col("submit_time"))).alias("finish_time"),
        first_grade.alias("first_grade"),
        (points_to_finish / attempts_to_finish).alias("mean_grade_to_finish"),
        F.coalesce(second_grade, first_grade).alias("second_grade"),
    )


def summarize_trusted_histories(
    submissions: DataFrame,
    pass_grade: int = PASS_GRADE,
    suspect_grades: Sequence[int] = SUSPECT_GRADES,
) -> DataFrame:
    """Summarize materialized submissions per history, excluding suspect histories."""
    summaries = summarize_attempts(number_attempts(submissions, pass_grade))
    return summaries.filter(~is_suspect(suspect_grades))


def debug_seconds() -> Column:
    """Return the seconds between the first and finishing attempts of a summarized history."""
    return seconds_between("first_time", "finish_time")


def rank_summaries(
    summaries: DataFrame,
    extra_keys: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Compute seven normalized ranks within each assignment, from 1 down to ``1/n_ranked``.

    Ties are broken by ascending student ID, so ranks are unique within an assignment.
    """

    def descending(grade_col: str) -> Column:
        return 0.0 - F.col(grade_col)

    sort_keys = (
        [
            descending("best_grade"),
            F.unix_seconds("finish_time"),
            F.col("attempts_to_finish"),
        ],
        [descending("first_grade")],
        [descending("mean_grade_to_finish")],
        [F.col("attempts_to_finish")],
        [F.unix_seconds("first_time")],
        [debug_seconds()],
        [descending("second_grade")],
    )
    keys = [*ASSIGNMENT_KEYS, *extra_keys]
    criteria = dict(zip(RANK_FEATURES, sort_keys))
    return positions_by_numeric_keys(
        summaries, keys, "student_id", criteria, sized_like
    ).selectExpr(
        *HISTORY_KEYS,
        *extra_keys,
        *(f"1 - {name} / group_size AS {name}" for name in RANK_FEATURES),
        "group_size AS n_ranked",
    )


def rank_features(
    submissions: DataFrame,
    pass_grade: int = PASS_GRADE,
    suspect_grades: Sequence[int] = SUSPECT_GRADES,
) -> DataFrame:
    """Compute the seven rank features for each non-suspect history in materialized submissions."""
    summaries = summarize_trusted_histories(submissions, pass_grade, suspect_grades)
    return rank_summaries(summaries, sized_like=submissions).drop("n_ranked")


def rank_features_as_of(
    submissions: DataFrame, assignments: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compute point-in-time :func:`rank_features` as of the first day of each given month.

    Each snapshot uses only submissions before its ``as_of`` date. Attempt numbering depends only
    on earlier attempts, so histories are sorted once for all dates.
    """
    attempts = materialize_attempts(filter_by_exercise_type(submissions, assignments))
    cutoff_dates = (
        F.make_date("cohort", F.lit(month), F.lit(1)) for month in sorted(set(months))
    )
    attempts_as_of = (
        number_attempts(attempts)
        .withColumn("as_of", F.explode(F.array(*cutoff_dates)))
        .filter(utc_day("submit_time") < F.col("as_of"))
    )
    summaries = summarize_attempts(attempts_as_of, ["as_of"]).filter(~is_suspect())
    return rank_summaries(summaries, ["as_of"], sized_like=attempts).drop("n_ranked")
