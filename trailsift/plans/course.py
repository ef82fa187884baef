"""The five jobs that turn course records into predicted exam rankings.

::

    rank features -> profiles -+-> class rankings
                               +-> training set <- exam scores

Jobs exchange data as TSV files partitioned by cohort. Given a ``cohort``, a job processes only
that partition and leaves the others unchanged. The ``write_`` functions each run a single job;
the functions named after a result also run its upstream jobs.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.functions.vectors import linear_score
from trailsift.models.linear import load_weights
from trailsift.operators import exams, prediction, profiles
from trailsift.operators.profiles import ENROLMENT_KEYS, feature_columns
from trailsift.plans.inputs import CourseData, read_profiles, read_ranks
from trailsift.rules import DEFAULT_RULES, GradingRules
from trailsift.sources import results
from trailsift.sources.course import parse_classes
from trailsift.sources.folder import read_cohort_files
from trailsift.storage import files
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Dataset names within an output directory.
RANKS = "rank_features"
PROFILES = "profiles"
LABELS = "exam_scores"
TRAINING_SET = "training_set"
CLASS_RANKINGS = "class_rankings"

# Default exam model: one weight for each of the seven rank features, in feature order.
EXAM_WEIGHTS = (
    16.032989,
    26.104059,
    -7.077603,
    4.129807,
    17.625877,
    9.693184,
    -0.755491,
)

# Non-student accounts that appear on many rosters.
STAFF_IDS = ("2494",)


def write_rank_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    cohort: int | None = None,
    rules: GradingRules = DEFAULT_RULES,
) -> str:
    """Compute seven rank features per student and programming assignment.

    Writes ``rank_features`` (student, assignment and ranks) and returns its path.
    """
    return _write_ranks(CourseData(spark, data_dir, cohort, rules), output_dir)


def write_profiles(
    spark: SparkSession,
    data_dir: str,
    rank_dir: str,
    output_dir: str | None,
    cohort: int | None = None,
) -> str:
    """Average any number of stored rank features over all homework assigned to each class.

    Writes ``profiles`` (student, class and feature means) and returns its path.
    """
    data = CourseData(spark, data_dir, cohort)
    output = OutputFolder(spark, output_dir, cohort, data.classes)
    ranks = read_ranks(spark, rank_dir, cohort)
    output.write_tsv(
        PROFILES, profiles.compute_mean_profiles(ranks, data.classes(), data.homework())
    )
    return output.path_of(PROFILES)


def exam_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
    summary_dir: str | None = None,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the weighted best grades in each class's real exams, and rank the whole cohort.

    Best grades come from the grader's log, or from the legacy summaries in ``summary_dir``.
    Writes ``exam_scores`` (rank, student, class and score), sorted by rank.
    """
    data = CourseData(spark, data_dir, cohort, rules)
    if summary_dir is None:
        return _write_scores(data, data.graded_questions(), output_dir)
    summaries = results.read_result_lines(spark, summary_dir, cohort)
    best_grades = results.parse_grade_summaries(summaries).accepted
    graded_questions = exams.graded_questions(data.exam_questions(), best_grades)
    return _write_scores(data, graded_questions, output_dir)


def write_training_set(
    spark: SparkSession,
    profile_dir: str,
    label_dir: str,
    output_dir: str | None,
    cohort: int | None = None,
) -> DataFrame:
    """Join stored profiles with exam scores to build the training set.

    Writes ``training_set`` (student, class, features, rank and score), worst rank first. The
    number of features is logged and written to ``n_features/<cohort>.txt``.
    """
    stored_profiles = read_profiles(spark, profile_dir, cohort)
    output = OutputFolder(spark, output_dir, cohort, lambda: stored_profiles)
    labels = results.parse_exam_labels(
        results.read_result_lines(spark, label_dir, cohort)
    )
    labelled_profiles = materialize(
        exams.label_profiles(stored_profiles, labels.accepted)
    )
    cohort_years = output.write_tsv(
        TRAINING_SET, labelled_profiles, order=[F.desc("exam_rank")]
    )
    n_features = len(feature_columns(stored_profiles))
    logger.info("The training set has %d features", n_features)
    for year in cohort_years:
        files.write_text(
            spark, output.path_of(f"n_features/{year}.txt"), f"{n_features}\n"
        )
    return labelled_profiles


def write_class_rankings(
    spark: SparkSession,
    profile_dir: str,
    class_dir: str,
    output_dir: str | None,
    cohort: int | None = None,
    weights: Sequence[float] = EXAM_WEIGHTS,
    exclude_ids: Sequence[str] = STAFF_IDS,
    weights_file: str | None = None,
) -> DataFrame:
    """Score stored profiles with a linear model and publish each class's predicted exam ranking.

    If given, ``weights_file`` (as written by the model fitting job) overrides ``weights``.
    """
    if weights_file is not None:
        weights = load_weights(spark, weights_file)
    scores = prediction.score_profiles(
        read_profiles(spark, profile_dir, cohort), weights
    )
    classes = parse_classes(read_cohort_files(spark, class_dir, cohort)).accepted
    ranking = prediction.rank_classes(scores, classes, exclude_ids)
    return publish_class_rankings(OutputFolder(spark, output_dir, cohort), ranking)


def submission_rank_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the seven rank features per student and programming assignment from raw records."""
    rank_dir = write_rank_features(spark, data_dir, output_dir, cohort, rules)
    return read_ranks(spark, rank_dir, cohort)


def student_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each student's homework profile from raw records."""
    data = CourseData(spark, data_dir, cohort, rules)
    return read_profiles(spark, _write_ranks_and_profiles(data, output_dir), cohort)


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the training set (profiles labelled with exam results) from raw records."""
    data = CourseData(spark, data_dir, cohort, rules).parsed_once()
    output = data.output_folder(output_dir)
    profile_dir = _write_ranks_and_profiles(data, output.path)
    _write_scores(data, data.graded_questions(), output.path)
    return write_training_set(
        spark, profile_dir, output.path_of(LABELS), output.path, cohort
    )


def predict_class_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
    weights: Sequence[float] = EXAM_WEIGHTS,
    exclude_ids: Sequence[str] = STAFF_IDS,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Predict each class's exam ranking from raw records and publish it."""
    data = CourseData(spark, data_dir, cohort, rules)
    profile_dir = _write_ranks_and_profiles(data, output_dir)
    class_dir = data.locate("class_files")
    return write_class_rankings(
        spark, profile_dir, class_dir, output_dir, cohort, weights, exclude_ids
    )


def score_vector_files(
    spark: SparkSession,
    vector_dir: str,
    weights: Sequence[float],
    cohort: int | None = None,
) -> DataFrame:
    """Apply a linear model of any dimension to files of student, class and feature values."""
    vectors = results.parse_keyed_vectors(
        results.read_result_lines(spark, vector_dir, cohort),
        ["student_id", "class_id"],
        results.default_feature_names(len(weights)),
    )
    features = feature_columns(vectors)
    score = linear_score(features, weights).alias("score")
    return vectors.select(
        *ENROLMENT_KEYS, F.lit(len(features)).alias("n_features"), score
    )


def publish_class_rankings(output: OutputFolder, ranking: DataFrame) -> DataFrame:
    """Write ``class_rankings`` (one list of student IDs per class) and ``imputed_students``
    (roster members with no profile, imputed as 0). Return the materialized ranking."""
    ranking = materialize(ranking)
    output.write_tsv(
        "imputed_students", ranking.filter("imputed"), ["class_id", "student_id"]
    )
    output.write_ranked_lists(
        CLASS_RANKINGS, ranking, "class_id", "position", "student_id"
    )
    return ranking


def _write_ranks(data: CourseData, output_dir: str | None) -> str:
    output = data.output_folder(output_dir)
    output.write_tsv(RANKS, data.rank_features())
    return output.path_of(RANKS)


def _write_scores(
    data: CourseData, graded_questions: DataFrame, output_dir: str | None
) -> DataFrame:
    scores = materialize(
        exams.rank_scores(exams.compute_total_scores(graded_questions))
    )
    columns = ["exam_rank", "student_id", "class_id", "exam_score"]
    data.output_folder(output_dir).write_tsv(
        LABELS, scores, columns, order=["exam_rank"]
    )
    return scores


def _write_ranks_and_profiles(data: CourseData, output_dir: str | None) -> str:
    rank_dir = _write_ranks(data, output_dir)
    return write_profiles(data.spark, data.path, rank_dir, output_dir, data.cohort)
