"""A resumable pipeline of the course jobs."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import union_all
from trailsift.plans import course
from trailsift.rules import DEFAULT_RULES, GradingRules
from trailsift.sources.folder import DataFolder
from trailsift.sources.results import read_result_lines
from trailsift.storage import files
from trailsift.storage.outputs import OutputFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Job:
    """A course job, its output dataset, and the index of the student ID field in that output."""

    name: str
    run: Callable[..., object]
    dataset: str
    student_field: int = 0


_RANK_JOB = Job("submission_rank_features", course.write_rank_features, course.RANKS)
_PROFILE_JOB = Job("student_profiles", course.write_profiles, course.PROFILES)
_SCORE_JOB = Job("exam_scores", course.exam_scores, course.LABELS, student_field=1)
_TRAINING_SET_JOB = Job("training_set", course.write_training_set, course.TRAINING_SET)
_PREDICT_JOB = Job(
    "predict_class_ranking", course.write_class_rankings, course.CLASS_RANKINGS
)


@dataclass(frozen=True)
class Stage:
    """One job for one cohort."""

    job: Job
    cohort: int
    arguments: dict[str, object]


class CoursePipeline:
    """Build one cohort's training set and another cohort's class rankings from raw records.

    A stage is complete only if it has a matching completion marker (receipt), which is written
    after the output and records the stage's arguments and the output size. Output that is
    partially written, later corrupted or built with different weights or rules is therefore
    recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        training_cohort: int,
        prediction_cohort: int,
        weights: Sequence[float] = course.EXAM_WEIGHTS,
        rules: GradingRules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._output = OutputFolder(spark, output_dir)
        path_of = self._output.path_of
        raw_data_args = {"data_dir": data_dir, "rules": rules}
        profile_args = {"data_dir": data_dir, "rank_dir": path_of(course.RANKS)}
        training_args = {
            "profile_dir": path_of(course.PROFILES),
            "label_dir": path_of(course.LABELS),
        }
        prediction_args = {
            "profile_dir": path_of(course.PROFILES),
            "class_dir": DataFolder(spark, data_dir, prediction_cohort).locate(
                "class_files"
            ),
            "weights": list(weights),
        }
        stages = [
            Stage(_RANK_JOB, training_cohort, raw_data_args),
            Stage(_PROFILE_JOB, training_cohort, profile_args),
            Stage(_SCORE_JOB, training_cohort, raw_data_args),
            Stage(_TRAINING_SET_JOB, training_cohort, training_args),
            Stage(_RANK_JOB, prediction_cohort, raw_data_args),
            Stage(_PROFILE_JOB, prediction_cohort, profile_args),
            Stage(_PREDICT_JOB, prediction_cohort, prediction_args),
        ]
        self.stages = [
            stage for i, stage in enumerate(stages) if stage not in stages[:i]
        ]

    @property
    def output_dir(self) -> str:
        """The root directory of all stage outputs."""
        return self._output.path

    def run(self, stop_after: int | None = None) -> list[Stage]:
        """Run incomplete stages and return the stages that were executed.

        If ``stop_after`` is given, only the first ``stop_after`` stages are considered. Once a
        stage runs, all later stages of the same cohort run as well.
        """
        executed: list[Stage] = []
        for stage in self.stages[:stop_after]:
            if self._is_finished(stage) and all(
                prev.cohort != stage.cohort for prev in executed
            ):
                logger.info(
                    "Skipping %s for %d, which is finished",
                    stage.job.name,
                    stage.cohort,
                )
                continue
            stage.job.run(
                self._spark,
                output_dir=self.output_dir,
                cohort=stage.cohort,
                **stage.arguments,
            )
            files.write_text(
                self._spark, self._receipt_path(stage), self._receipt(stage)
            )
            executed.append(stage)
        return executed

    def summary(self) -> DataFrame:
        """Return the row count and distinct student count of each stage's written output."""
        return union_all(map(self._count, self.stages))

    def _count(self, stage: Stage) -> DataFrame:
        if not self._is_finished(stage):
            raise RuntimeError(f"{stage.job.name} is not finished for {stage.cohort}")
        lines = read_result_lines(self._spark, self._folder(stage), stage.cohort)
        student_id = F.get(F.split("line", "\t"), stage.job.student_field)
        return lines.agg(
            F.lit(stage.cohort).alias("cohort"),
            F.lit(stage.job.name).alias("stage"),
            F.count("*").alias("n_rows"),
            F.count_distinct(student_id).alias("n_students"),
        )

    def _is_finished(self, stage: Stage) -> bool:
        marker_path = self._receipt_path(stage)
        paths_exist = all(
            files.exists(self._spark, path)
            for path in (marker_path, self._folder(stage))
        )
        return paths_exist and files.read_text(
            self._spark, marker_path
        ) == self._receipt(stage)

    def _receipt(self, stage: Stage) -> str:
        output_bytes = files.total_bytes(self._spark, self._folder(stage))
        marker = {"arguments": stage.arguments, "bytes": output_bytes}
        return json.dumps(marker, sort_keys=True, default=repr)

    def _receipt_path(self, stage: Stage) -> str:
        return self._output.path_of(f"receipts/{stage.job.name}-{stage.cohort}.json")

    def _folder(self, stage: Stage) -> str:
        return self._output.path_of(f"{stage.job.dataset}/cohort={stage.cohort}")


def run_course_jobs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_cohort: int = 2013,
    prediction_cohort: int = 2014,
    weights: Sequence[float] = course.EXAM_WEIGHTS,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Run or resume the course pipeline and return the output counts per stage."""
    cohorts = training_cohort, prediction_cohort
    pipeline = CoursePipeline(spark, data_dir, output_dir, *cohorts, weights, rules)
    pipeline.run()
    return pipeline.summary()
