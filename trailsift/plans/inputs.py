"""Typed inputs and intermediate results shared by multiple jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.operators import attempts, exams, profiles, similarity, urls
from trailsift.operators.attempts import RANK_FEATURES
from trailsift.operators.sets import SetFamily
from trailsift.operators.skew import join_skewed
from trailsift.rules import DEFAULT_RULES, GradingRules
from trailsift.sources import results, scans, weblog
from trailsift.sources.course import parse_exams
from trailsift.sources.folder import DataFolder
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Build the URL lookup table from ``<id> <url>`` lines."""
    entries = weblog.parse_url_entries(scans.read_numbered_lines(spark, path))
    return urls.build_dictionary(entries.accepted)


def to_visits(log_lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``client`` and ``url_id`` for each logged request whose URL is in the dictionary."""
    return urls.encode_urls(weblog.requests_with(log_lines, "url"), dictionary)


def read_ranks(spark: SparkSession, path: str, cohort: int | None = None) -> DataFrame:
    """Read rank vectors of any length, keyed by student and assignment."""
    lines = results.read_result_lines(spark, path, cohort)
    return results.parse_keyed_vectors(
        lines, ["student_id", "assignment_id"], RANK_FEATURES
    )


def read_profiles(
    spark: SparkSession, path: str, cohort: int | None = None
) -> DataFrame:
    """Read feature vectors of any length, keyed by student and class."""
    lines = results.read_result_lines(spark, path, cohort)
    return results.parse_keyed_vectors(lines, ["student_id", "class_id"], RANK_FEATURES)


class SiteData(DataFolder):
    """The website datasets in a data folder."""

    def image_hits(self, *columns: str) -> DataFrame:
        """Return ``client``, ``image`` and ``columns`` for each image request."""
        return weblog.image_hits(self.lines("access_log"), *columns)

    def requests_with(self, required_col: str, *columns: str) -> DataFrame:
        """Return ``client``, ``required_col`` and ``columns`` where ``required_col`` has a value."""
        return weblog.requests_with(self.lines("access_log"), required_col, *columns)

    def dictionary(self) -> DataFrame:
        """Return the URL lookup table, with one ``url_id`` per ``url``."""
        return read_dictionary(self.spark, self.locate("url_dictionary"))

    def visits(self) -> DataFrame:
        """Return ``client`` and ``url_id`` for each request whose URL is in the dictionary."""
        return to_visits(self.lines("access_log"), self.dictionary())

    def users(self) -> SetFamily:
        """Return the set of URL IDs visited by each active user."""
        return similarity.user_sets(self.visits())


@dataclass(frozen=True)
class CourseData(DataFolder):
    """The course datasets in a data folder and the grading rules applied to them."""

    rules: GradingRules = DEFAULT_RULES

    def parsed_once(self) -> "CourseData":
        """Return a copy with submissions and assignments materialized, for jobs that reuse them."""
        materialized_dfs = attempts.materialize_attempts(
            self.submissions()
        ), materialize(self.assignments())
        return _MaterializedCourseData(
            self.spark, self.path, self.cohort, self.rules, *materialized_dfs
        )

    def output_folder(self, path: str | None) -> OutputFolder:
        """Return an output folder that overwrites only the cohorts present in this data."""
        return OutputFolder(
            self.spark, path, self.cohort, lambda: self.raw("assignment_files")
        )

    def submissions(self) -> DataFrame:
        """Return the parsed records from the grader's log."""
        return self.typed("submission_log")

    def classes(self) -> DataFrame:
        """Return the classes with their homework ID, exam IDs and roster."""
        return self.typed("class_files")

    def homework(self) -> DataFrame:
        """Return the homework lists."""
        return self.typed("homework_files")

    def exams(self) -> DataFrame:
        """Return the exams, with mock exams flagged."""
        return parse_exams(self.raw("exam_files"), self.rules.mock_markers).accepted

    def assignments(self) -> DataFrame:
        """Return the assignments with their exercise type and deadlines."""
        return attempts.with_exercise_type(
            self.typed("assignment_files"), self.typed("exercise_files")
        )

    def programming_attempts(self) -> DataFrame:
        """Return the materialized submissions for programming assignments."""
        return attempts.materialize_attempts(
            attempts.filter_by_exercise_type(self.submissions(), self.assignments())
        )

    def rank_features(self) -> DataFrame:
        """Compute the seven rank features per student and programming assignment."""
        attempts_df = self.programming_attempts()
        return attempts.rank_features(
            attempts_df, self.rules.pass_grade, self.rules.suspect_grades
        )

    def profiles(self) -> DataFrame:
        """Compute the mean rank features per student and class."""
        return profiles.compute_mean_profiles(
            self.rank_features(), self.classes(), self.homework()
        )

    def exam_questions(self) -> DataFrame:
        """Return the exam questions assigned to each student, excluding mock exams."""
        weights = self.rules.type_weights, self.rules.other_weight
        return exams.exam_questions(
            self.classes(), self.exams(), self.assignments(), *weights
        )

    def graded_questions(self) -> DataFrame:
        """Return the answered exam questions with their points."""
        exam_assignments = self.exams().select(
            "cohort", F.explode("assignment_ids").alias("assignment_id")
        )
        answers = join_skewed(
            self.submissions(), exam_assignments, attempts.ASSIGNMENT_KEYS, "semi"
        )
        return exams.graded_questions(
            self.exam_questions(), attempts.best_grades(answers)
        )

    def exam_scores(self) -> DataFrame:
        """Compute the exam score and rank per student and class."""
        return exams.rank_scores(exams.compute_total_scores(self.graded_questions()))

    def sound_training_rows(self) -> DataFrame:
        """Join profiles to their ``exam_score`` label, keeping only rows with a valid score."""
        totals = exams.compute_total_scores(self.graded_questions()).filter(
            exams.has_valid_score()
        )
        scores = totals.withColumn("exam_score", totals["exam_score"].cast("double"))
        return self.profiles().join(scores, profiles.ENROLMENT_KEYS)


@dataclass(frozen=True)
class _MaterializedCourseData(CourseData):
    stored_attempts: DataFrame | None = None
    stored_assignments: DataFrame | None = None

    def submissions(self) -> DataFrame:
        return self.stored_attempts

    def assignments(self) -> DataFrame:
        return self.stored_assignments

    def programming_attempts(self) -> DataFrame:
        return attempts.filter_by_exercise_type(
            self.stored_attempts, self.stored_assignments
        )
