"""Assignment submission reports for teaching staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix
from trailsift.functions.times import seconds_between, time_slot
from trailsift.operators.attempts import (
    ASSIGNMENT_KEYS,
    FULL_MARKS,
    HISTORY_KEYS,
    NO_MARKS,
    PASS_GRADE,
    debug_seconds,
    is_suspect,
    number_attempts,
    filter_by_exercise_type,
    aggregate_histories,
    materialize_attempts,
    summarize_attempts,
    summarize_trusted_histories,
)
from trailsift.operators.components import find_component_roots
from trailsift.operators.ordering import with_positions
from trailsift.operators.skew import find_hot_buckets, join_buckets, join_skewed
from trailsift.storage.scratch import materialize

STUDENT_KEYS = ["cohort", "student_id"]

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def compute_suspect_rates(submissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count each student's programming histories that start with full or zero marks."""
    return (
        aggregate_histories(filter_by_exercise_type(submissions, assignments))
        .groupBy(STUDENT_KEYS)
        .agg(
            F.count("*").alias("n_histories"),
            F.count_if(F.col("first_grade") == FULL_MARKS).alias("n_first_100"),
            F.count_if(F.col("first_grade") == NO_MARKS).alias("n_first_0"),
            (F.count_if(is_suspect()) / F.count("*")).alias("suspect_share"),
        )
    )


def count_by_deadline_status(
    submissions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """For each assignment with both deadlines, count the students who finished by the soft deadline
    (``n_on_time``), between the two (``n_grace``) and after the hard deadline (``n_overdue``).
    """
    deadlines = assignments.select(*ASSIGNMENT_KEYS, "soft_due", "hard_due").dropna()
    finish_times = aggregate_histories(submissions).select(
        *ASSIGNMENT_KEYS, "finish_time"
    )
    is_overdue, is_late = (
        F.col("finish_time") > F.col(due_col) for due_col in ("hard_due", "soft_due")
    )
    counts = (
        join_skewed(finish_times, deadlines, ASSIGNMENT_KEYS)
        .groupBy(ASSIGNMENT_KEYS)
        .agg(
            F.count_if(~is_overdue & ~is_late).alias("n_on_time"),
            F.count_if(~is_overdue & is_late).alias("n_grace"),
            F.count_if(is_overdue).alias("n_overdue"),
        )
    )
    return (
        deadlines.select(ASSIGNMENT_KEYS)
        .join(counts, ASSIGNMENT_KEYS, "left")
        .fillna(0)
    )


def compute_difficulty(
    submissions: DataFrame, assignments: DataFrame, pass_grade: int = PASS_GRADE
) -> DataFrame:
    """Compute each assignment's pass rate, mean first grade and median attempts to finish."""
    summaries = summarize_attempts(
        number_attempts(materialize_attempts(submissions), pass_grade)
    )
    # The exact median keeps one counter per distinct number of attempts, not one per student.
    metrics = summaries.groupBy(ASSIGNMENT_KEYS).agg(
        F.count("*").alias("n_students"),
        (F.count_if(F.col("best_grade") >= pass_grade) / F.count("*")).alias(
            "pass_rate"
        ),
        F.avg("first_grade").alias("mean_first_grade"),
        F.median("attempts_to_finish").alias("median_attempts"),
    )
    return assignments.select(*ASSIGNMENT_KEYS, "exercise_type").join(
        metrics, ASSIGNMENT_KEYS
    )


def compute_debug_time_quantiles(
    submissions: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of start-to-finish seconds for each programming exercise."""
    summaries = summarize_trusted_histories(
        materialize_attempts(filter_by_exercise_type(submissions, assignments))
    )
    durations = summaries.select(*ASSIGNMENT_KEYS, debug_seconds().alias("seconds"))
    quantiles = F.percentile_approx("seconds", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        join_skewed(
            durations,
            assignments.select(*ASSIGNMENT_KEYS, "exercise_id"),
            ASSIGNMENT_KEYS,
        )
        .groupBy("cohort", "exercise_id")
        .agg(F.count("*").alias("n"), quantiles.alias("q"))
        .selectExpr(
            "cohort", "exercise_id", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_plagiarism_suspects(
    submissions: DataFrame,
    assignments: DataFrame,
    within_seconds: int = 600,
    min_matches: int = 3,
) -> DataFrame:
    """Find student pairs whose perfect first attempts are at most ``within_seconds`` apart
    on at least ``min_matches`` programming assignments."""
    histories = aggregate_histories(filter_by_exercise_type(submissions, assignments))
    perfect_attempts = materialize(
        histories.filter(F.col("first_grade") == FULL_MARKS).select(
            *HISTORY_KEYS, "first_time"
        )
    )
    candidates = _find_candidate_student_pairs(
        perfect_attempts, within_seconds, min_matches
    )

    # Verify each pair by joining first on the student with fewer perfect attempts.
    attempts_few, attempts_many = (
        add_column_suffix(perfect_attempts, suffix, keep=ASSIGNMENT_KEYS)
        for suffix in ("_few", "_many")
    )
    attempt_pairs = join_skewed(candidates, attempts_few, ["cohort", "student_id_few"])
    attempt_pairs = join_skewed(
        attempt_pairs, attempts_many, [*ASSIGNMENT_KEYS, "student_id_many"]
    )
    suspect_pairs = (
        attempt_pairs.filter(
            F.abs(seconds_between("first_time_few", "first_time_many"))
            <= within_seconds
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_together"))
        .filter(F.col("n_together") >= min_matches)
    )
    return suspect_pairs.selectExpr(
        "cohort",
        "least(student_id_few, student_id_many) AS student_a",
        "greatest(student_id_few, student_id_many) AS student_b",
        "n_together",
        "if(student_id_few < student_id_many, n_few, n_many) AS n_a",
        "if(student_id_few < student_id_many, n_many, n_few) AS n_b",
        "n_together / (n_few + n_many - n_together) AS jaccard",
    )


def find_plagiarism_rings(pairs: DataFrame) -> DataFrame:
    """Return each suspect student with their ring and number of partners. A ring is a connected
    component of the suspect pairs, identified by its smallest student ID."""
    endpoint_exprs = (
        f"struct(cohort, student_{side} AS student_id) AS {side}" for side in "ab"
    )
    edges = materialize(pairs.selectExpr(*endpoint_exprs))
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    members = degrees.join(
        find_component_roots(edges, "a", "b"), "node", "left"
    ).selectExpr(
        "node.*", "coalesce(root, node).student_id AS ring_id", "count AS n_partners"
    )
    ring_sizes = members.groupBy("cohort", "ring_id").agg(
        F.count("*").alias("ring_size")
    )
    members_with_size = join_skewed(members, ring_sizes, ["cohort", "ring_id"])
    return members_with_size.select(*STUDENT_KEYS, "ring_id", "ring_size", "n_partners")


def _find_candidate_student_pairs(
    perfect_attempts: DataFrame, within_seconds: int, min_matches: int
) -> DataFrame:
    """Return a superset of the suspect pairs, with each student's number of perfect attempts.

    Uses prefix filtering: the least frequent of ``min_matches`` shared assignments cannot be among
    either student's ``min_matches - 1`` most frequent. Those can therefore be skipped, so that an
    assignment given to the whole cohort generates no candidates.
    """
    assignment_counts = perfect_attempts.groupBy(ASSIGNMENT_KEYS).count()
    ranked = with_positions(
        join_skewed(perfect_attempts, assignment_counts, ASSIGNMENT_KEYS),
        STUDENT_KEYS,
        {"more_crowded": [F.desc("count"), "assignment_id"]},
        sized_like=perfect_attempts,
    )
    prefix_attempts = materialize(
        ranked.filter(F.col("more_crowded") >= min_matches - 1).select(
            *ASSIGNMENT_KEYS,
            time_slot("first_time", max(within_seconds, 1)).alias("slot"),
            F.struct(F.col("group_size").alias("n"), "student_id").alias("student"),
            "first_time",
        )
    )
    join_keys = [*ASSIGNMENT_KEYS, "slot"]
    replicated = prefix_attempts.withColumn(
        "slot", F.explode(F.array("slot", F.col("slot") + 1))
    )
    matches = join_buckets(
        add_column_suffix(prefix_attempts, "_later", keep=join_keys),
        add_column_suffix(replicated, "_earlier", keep=join_keys),
        join_keys,
        (F.col("student_earlier") != F.col("student_later"))
        & seconds_between("first_time_earlier", "first_time_later").between(
            0, within_seconds
        ),
        find_hot_buckets(replicated, join_keys),
    )
    student_cols = ("student_earlier", "student_later")
    students_by_suffix = {
        "_few": F.least(*student_cols),
        "_many": F.greatest(*student_cols),
    }
    columns = (
        student[field].alias(field + suffix)
        for suffix, student in students_by_suffix.items()
        for field in ("student_id", "n")
    )
    return matches.select("cohort", *columns).distinct()
