"""State tables for submissions, best grades, attempt summaries, ranks and exam leaderboards."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import reorder_sort_keys, add_column_suffix
from trailsift.operators import attempts, exams
from trailsift.operators.attempts import ASSIGNMENT_KEYS, HISTORY_KEYS, RANK_FEATURES
from trailsift.operators.profiles import CLASS_KEYS
from trailsift.operators.skew import join_without_broadcast, join_skewed
from trailsift.storage.scratch import materialize
from trailsift.storage.store import BY_COHORT, Batch, Table

_HISTORY_SCHEMA = "cohort int, student_id string, assignment_id string"
_SUBMISSION_SCHEMA = (
    "cohort int, submission_id string, student_id string, assignment_id string, "
    "submit_time timestamp, grade int"
)
_RANK_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in RANK_FEATURES)
_SUBMISSION_KEY = ["cohort", "submission_id"]

SUBMISSIONS = Table("submissions", _SUBMISSION_SCHEMA, parts=BY_COHORT)
# The current version of each submission in the log and in the archive.
VERSIONS = Table(
    "versions",
    f"{_SUBMISSION_SCHEMA}, source string, conflicting boolean, file_date date",
    ["source", *_SUBMISSION_KEY],
    BY_COHORT,
)
BEST_ATTEMPTS = Table(
    "best_attempts",
    f"{_HISTORY_SCHEMA}, best_grade int, best_time timestamp, n_submissions bigint",
    HISTORY_KEYS,
    BY_COHORT,
)
SUMMARIES = Table(
    "summaries",
    f"{_HISTORY_SCHEMA}, best_grade int, attempts_to_finish int, first_time timestamp, "
    "finish_time timestamp, first_grade int, mean_grade_to_finish double, second_grade int",
    HISTORY_KEYS,
    BY_COHORT,
)
RANKS = Table(
    "ranks",
    f"{_HISTORY_SCHEMA}, {_RANK_FEATURES_SCHEMA}, n_ranked bigint",
    HISTORY_KEYS,
    BY_COHORT,
)
RANK_CHANGES = Table(
    "rank_changes",
    f"batch_id string, {_HISTORY_SCHEMA}, change string, {_RANK_FEATURES_SCHEMA}",
)
EXAM_GRADES = Table(
    "exam_grades", f"{_HISTORY_SCHEMA}, best_grade int", HISTORY_KEYS, BY_COHORT
)
LEADERBOARDS = Table(
    "leaderboards",
    "cohort int, class_id string, position int, student_id string, exam_score double",
    [*CLASS_KEYS, "position"],
    BY_COHORT,
)


def add_logged_versions(batch: Batch, submissions: DataFrame) -> None:
    """Merge submissions from the log into the stored log versions."""
    log_versions = submissions.selectExpr(
        "*", "'log' AS source", "false AS conflicting"
    )
    batch.merge(VERSIONS, log_versions, current_versions)


def sync_archive_versions(batch: Batch, submissions: DataFrame) -> None:
    """Sync the stored archive versions with the current files, writing only changed rows."""
    current = materialize(submissions)
    stored = batch.read(VERSIONS).filter(F.col("source") == "file")
    changed = current.join(stored, current.columns, "anti").selectExpr(
        "*", "'file' AS source", "false AS conflicting", "date(NULL) AS file_date"
    )
    batch.change(
        VERSIONS, remove=stored.join(current, _SUBMISSION_KEY, "anti"), add=changed
    )


def current_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate submissions, preferring the archive version, then the latest file date."""
    value_cols = ["submit_time", "grade", "student_id", "assignment_id"]
    is_archived = (F.col("source") == "file").alias("archived")
    has_conflict = F.min(F.struct(*value_cols)) != F.max(F.struct(*value_cols))
    merged = versions.groupBy(reorder_sort_keys(_SUBMISSION_KEY)).agg(
        F.max(F.struct(is_archived, "file_date", *value_cols, "source")).alias(
            "winner"
        ),
        (F.bool_or("conflicting") | has_conflict).alias("conflicting"),
    )
    return merged.select(*_SUBMISSION_KEY, "winner.*", "conflicting").select(
        VERSIONS.fields.names
    )


def add_to_best_attempts(batch: Batch, submissions: DataFrame) -> None:
    """Update each history's best grade, the time it was first reached, and the submission count."""

    def combine(df: DataFrame) -> DataFrame:
        best_then_earliest = F.struct(-F.col("best_grade").cast("bigint"), "best_time")
        return df.groupBy(reorder_sort_keys(HISTORY_KEYS)).agg(
            F.max("best_grade").alias("best_grade"),
            F.min(best_then_earliest)["best_time"].alias("best_time"),
            F.sum("n_submissions").alias("n_submissions"),
        )

    new_attempts = submissions.selectExpr(
        *HISTORY_KEYS,
        "grade AS best_grade",
        "submit_time AS best_time",
        "1 AS n_submissions",
    )
    batch.merge(BEST_ATTEMPTS, new_attempts, combine)


def add_to_summaries(batch: Batch, submissions: DataFrame) -> DataFrame:
    """Append submissions, recompute the affected history summaries, and return the appended rows.

    A late-arriving record can fall anywhere in its history, so the typed submissions are retained.
    """
    appended = batch.append(SUBMISSIONS, submissions)
    affected_keys = appended.select(HISTORY_KEYS)
    summaries = attempts.summarize_trusted_histories(
        materialize(batch.read(SUBMISSIONS, affected_keys))
    )
    batch.change(SUMMARIES, remove=affected_keys.distinct(), add=summaries)
    return appended


def update_ranks(batch: Batch, submissions: DataFrame, assignments: DataFrame) -> None:
    """Recompute ranks for assignments with new submissions, and log the changed rows."""
    affected_keys = add_to_summaries(
        batch, attempts.filter_by_exercise_type(submissions, assignments)
    ).select(ASSIGNMENT_KEYS)
    new_ranks = attempts.rank_summaries(
        materialize(batch.read(SUMMARIES, affected_keys))
    )
    old_ranks = add_column_suffix(
        batch.read(RANKS, affected_keys), "_old", keep=HISTORY_KEYS
    )
    change_type = (
        F.when(F.col("n_ranked_old").isNull(), "insert")
        .when(F.col("n_ranked").isNull(), "delete")
        .when(reduce(operator.or_, map(_rank_changed, RANK_FEATURES)), "update")
    )
    compared = new_ranks.join(old_ranks, HISTORY_KEYS, "full").select(
        *new_ranks.columns, change_type.alias("change")
    )
    changes = materialize(compared.filter(F.col("change").isNotNull()))
    is_deleted = F.col("change") == "delete"
    batch.change(
        RANKS, remove=changes.filter(is_deleted), add=changes.filter(~is_deleted)
    )
    batch.append(RANK_CHANGES, changes.withColumn("batch_id", F.lit(batch.id)))


def update_leaderboards(
    batch: Batch, best_grades: DataFrame, questions: DataFrame, k: int
) -> None:
    """Upsert the changed best grades and rebuild the leaderboards that depend on them."""
    changed_keys = batch.append(EXAM_GRADES, best_grades).select(HISTORY_KEYS)
    classes = materialize(
        join_without_broadcast(questions, changed_keys, HISTORY_KEYS, "semi")
        .select(CLASS_KEYS)
        .distinct()
    )
    affected_questions = join_skewed(questions, classes, CLASS_KEYS, "semi")
    grades = batch.read(EXAM_GRADES, affected_questions.select(ASSIGNMENT_KEYS))
    # Use a sort-merge join: both sides have a row per student and question, even with small files.
    graded = exams.graded_questions(affected_questions, grades.hint("merge"))
    # Leaderboards never shrink, so upserting by position is enough.
    batch.append(
        LEADERBOARDS,
        exams.get_top_students_per_class(exams.compute_total_scores(graded), k),
    )


def _rank_changed(name: str) -> Column:
    """Check whether a rank changed, compared as an exact fraction of the ranked student count."""
    n = F.col("n_ranked")
    n_old = F.col("n_ranked_old")
    numerator = F.rint(F.col(name) * n).cast("bigint")
    old_numerator = F.rint(F.col(f"{name}_old") * n_old).cast("bigint")
    return numerator * n_old != old_numerator * n
