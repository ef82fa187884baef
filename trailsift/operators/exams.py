"""Exam scoring. Points are summed as decimals, so that equal scores tie exactly."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.attempts import (
    ASSIGNMENT_KEYS,
    HISTORY_KEYS,
    PROGRAMMING,
    SINGLE_CHOICE,
)
from trailsift.operators.ordering import top_per_group, with_positions
from trailsift.operators.profiles import CLASS_KEYS, ENROLMENT_KEYS, explode_rosters
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

# Exam points per grade point, by exercise type. Unknown types get a deliberately large sentinel
# weight, so that scores which include such a question are easy to detect.
TYPE_WEIGHTS = {PROGRAMMING: Decimal("0.1"), SINGLE_CHOICE: Decimal("0.01")}
UNKNOWN_TYPE_WEIGHT = Decimal(10000)

_PERCENTILE_STEPS = 200
_PERCENTILE_ACCURACY = 10_000


def exam_questions(
    classes: DataFrame,
    exams: DataFrame,
    assignments: DataFrame,
    weights: Mapping[str, Decimal] = TYPE_WEIGHTS,
    default_weight: Decimal = UNKNOWN_TYPE_WEIGHT,
) -> DataFrame:
    """Return one row per roster entry and question in the class's non-mock exams.

    Each row includes the exercise type and its ``weight``. Duplicates in the roster, the exam list
    or an exam's questions are preserved and produce additional rows.
    """
    weight = F.coalesce(
        *(
            F.when(F.col("exercise_type") == name, F.lit(value))
            for name, value in weights.items()
        ),
        F.lit(default_weight),
    )
    questions = exams.filter(~F.col("is_mock")).select(
        "cohort", "exam_id", F.explode("assignment_ids").alias("assignment_id")
    )
    typed_questions = join_skewed(
        questions,
        assignments.select(*ASSIGNMENT_KEYS, "exercise_type"),
        ASSIGNMENT_KEYS,
    )
    student_exams = explode_rosters(classes, "exam_ids").withColumn(
        "exam_id", F.explode("exam_ids")
    )
    return join_skewed(student_exams, typed_questions, ["cohort", "exam_id"]).select(
        *ENROLMENT_KEYS,
        "exam_id",
        "assignment_id",
        "exercise_type",
        weight.alias("weight"),
    )


def graded_questions(questions: DataFrame, best_grades: DataFrame) -> DataFrame:
    """Return the questions each student answered, with ``points`` for their best grade."""
    graded = join_skewed(
        questions, best_grades.select(*HISTORY_KEYS, "best_grade"), HISTORY_KEYS
    )
    return graded.withColumn("points", F.col("best_grade") * F.col("weight"))


def compute_total_scores(graded: DataFrame) -> DataFrame:
    """Sum points into a decimal ``exam_score`` per student and class."""
    return graded.groupBy(ENROLMENT_KEYS).agg(F.sum("points").alias("exam_score"))


def rank_scores(totals: DataFrame) -> DataFrame:
    """Rank decimal totals across all classes of a cohort, adding a zero-based ``exam_rank``."""
    score_order = [F.desc("exam_score"), "student_id", "class_id"]
    ranked = with_positions(materialize(totals), ["cohort"], {"exam_rank": score_order})
    return ranked.select(*ENROLMENT_KEYS, _as_double("exam_score"), "exam_rank")


def get_top_students_per_class(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-scoring students in each class, with their ``position``."""
    top_students = top_per_group(
        totals, CLASS_KEYS, [F.desc("exam_score"), "student_id"], k
    )
    return top_students.select(
        *CLASS_KEYS, "position", "student_id", _as_double("exam_score")
    )


def compute_score_breakdown(graded: DataFrame) -> DataFrame:
    """Sum each student's points per exam, broken down by question type."""
    exercise_type = F.col("exercise_type")
    conditions = {
        "programming_points": exercise_type == PROGRAMMING,
        "choice_points": exercise_type == SINGLE_CHOICE,
        "other_points": ~exercise_type.isin(PROGRAMMING, SINGLE_CHOICE),
    }
    return graded.groupBy(*CLASS_KEYS, "student_id", "exam_id").agg(
        F.count("*").alias("n_graded"),
        *(
            F.sum(F.when(condition, F.col("points")).otherwise(0))
            .cast("double")
            .alias(name)
            for name, condition in conditions.items()
        ),
    )


def with_score_percentiles(totals: DataFrame) -> DataFrame:
    """Add ``percentile``, the fraction of the cohort that scored lower, accurate to within 0.006.

    To avoid a sort, it is estimated as the fraction of 200 approximate cohort quantiles that fall
    below the score.
    """
    scores = materialize(totals.withColumn("exam_score", _as_double("exam_score")))
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    probability_array = F.expr(f"array({', '.join(f'{p}D' for p in probabilities)})")
    quantiles = scores.groupBy("cohort").agg(
        F.percentile_approx(
            "exam_score", probability_array, _PERCENTILE_ACCURACY
        ).alias("cuts")
    )
    n_below = F.size(F.filter("cuts", lambda quantile: quantile < F.col("exam_score")))
    return join_skewed(scores, quantiles, ["cohort"]).select(
        *ENROLMENT_KEYS, "exam_score", (n_below / _PERCENTILE_STEPS).alias("percentile")
    )


def label_profiles(profiles: DataFrame, scores: DataFrame) -> DataFrame:
    """Join ``exam_rank`` and ``exam_score`` onto profiles, dropping those with no exam result."""
    return profiles.join(
        scores.select(*ENROLMENT_KEYS, "exam_rank", "exam_score"), ENROLMENT_KEYS
    )


def has_valid_score() -> Column:
    """Return a predicate that checks whether ``exam_score`` is in the valid range.

    It rejects scores made negative by an invalid grade or inflated by an unknown question type.
    """
    return (F.col("exam_score") >= 0) & (
        F.col("exam_score") < float(UNKNOWN_TYPE_WEIGHT)
    )


def _as_double(name: str) -> Column:
    return F.col(name).cast("double").alias(name)
