"""Reports on submissions, homework and exams, for teaching staff and data scientists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailsift.operators import (
    attempts,
    coursework,
    exams,
    prediction,
    profiles,
    quality,
)
from trailsift.operators.attempts import PASS_GRADE, RANK_FEATURES
from trailsift.plans.course import EXAM_WEIGHTS, STAFF_IDS
from trailsift.plans.inputs import CourseData
from trailsift.storage.scratch import materialize


def attempt_history(
    spark: SparkSession,
    data_dir: str,
    cohort: int | None = None,
    pass_grade: int = PASS_GRADE,
) -> DataFrame:
    """Number attempts per student and assignment, flagging progress and the finishing attempt."""
    attempts_df = attempts.materialize_attempts(
        CourseData(spark, data_dir, cohort).submissions()
    )
    return attempts.number_attempts(attempts_df, pass_grade).drop(
        "advances", "points_so_far"
    )


def attempt_summary(
    spark: SparkSession,
    data_dir: str,
    cohort: int | None = None,
    pass_grade: int = PASS_GRADE,
) -> DataFrame:
    """Summarize attempts per student and assignment, excluding suspect histories."""
    attempts_df = attempts.materialize_attempts(
        CourseData(spark, data_dir, cohort).submissions()
    )
    return attempts.summarize_trusted_histories(attempts_df, pass_grade)


def suspect_history_rates(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Compute each student's rate of programming histories excluded from ranking as suspect."""
    data = CourseData(spark, data_dir, cohort)
    return coursework.compute_suspect_rates(data.submissions(), data.assignments())


def copy_suspect_pairs(
    spark: SparkSession,
    data_dir: str,
    cohort: int | None = None,
    within_seconds: int = 600,
    min_together: int = 3,
) -> DataFrame:
    """Find pairs of students who repeatedly submit perfect first attempts at nearly the same time."""
    data = CourseData(spark, data_dir, cohort)
    return coursework.find_plagiarism_suspects(
        data.submissions(), data.assignments(), within_seconds, min_together
    )


def copy_suspect_rings(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Group plagiarism suspects into connected components so they can be reviewed together."""
    return coursework.find_plagiarism_rings(copy_suspect_pairs(spark, data_dir, cohort))


def homework_gradebook(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """List all assigned homework with its best grade and the reason it is included or excluded."""
    data = CourseData(spark, data_dir, cohort)
    return profiles.build_gradebook(
        data.submissions(), data.assignments(), data.classes(), data.homework()
    )


def deadline_compliance(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Count students per assignment who finished by the soft deadline, the hard one, or later."""
    data = CourseData(spark, data_dir, cohort)
    return coursework.count_by_deadline_status(data.submissions(), data.assignments())


def assignment_difficulty(
    spark: SparkSession,
    data_dir: str,
    cohort: int | None = None,
    pass_grade: int = PASS_GRADE,
) -> DataFrame:
    """Compare assignments by pass rate, first-attempt grades and number of attempts needed."""
    data = CourseData(spark, data_dir, cohort)
    return coursework.compute_difficulty(
        data.submissions(), data.assignments(), pass_grade
    )


def exam_score_breakdown(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Break down scores by exam and question type to detect totals inflated by unknown types."""
    return exams.compute_score_breakdown(
        CourseData(spark, data_dir, cohort).graded_questions()
    )


def student_profiles_as_of(
    spark: SparkSession,
    data_dir: str,
    cohort: int | None = None,
    months: Sequence[int] = (4, 5, 6),
) -> DataFrame:
    """Build point-in-time profiles as of the start of each given month, for early predictions."""
    data = CourseData(spark, data_dir, cohort)
    ranks = attempts.rank_features_as_of(data.submissions(), data.assignments(), months)
    return profiles.compute_mean_profiles(
        ranks, data.classes(), data.homework(), per=["as_of"]
    )


def ranking_accuracy(
    spark: SparkSession,
    data_dir: str,
    cohort: int | None = None,
    weights: Sequence[float] = EXAM_WEIGHTS,
    exclude_ids: Sequence[str] = STAFF_IDS,
) -> DataFrame:
    """Compute the rank correlation between predicted and actual exam results for each class."""
    data = CourseData(spark, data_dir, cohort)
    scores = materialize(prediction.score_profiles(data.profiles(), weights))
    predicted_ranks = prediction.rank_classes(scores, data.classes(), exclude_ids)
    return prediction.compute_rank_correlations(predicted_ranks, data.exam_scores())


def feature_label_report(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Report feature distributions and correlations with exam score per cohort, to detect drift."""
    training_df = CourseData(spark, data_dir, cohort).sound_training_rows()
    return quality.compute_feature_statistics(training_df, RANK_FEATURES, "exam_score")
