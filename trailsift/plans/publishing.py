"""Publish reports only after data quality checks, so a format change never replaces a good report.

Each job run writes a new version, ``reports/<job>/<number>``, and adds a publish marker once it is
complete. The current report is the latest version with that marker, so a blocked or interrupted
run leaves it unchanged. Rejected records go to ``quarantine/<source>`` regardless of the outcome.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trailsift.plans import course, covisitation, customers, similarity
from trailsift.sources.folder import DataFolder
from trailsift.storage import files
from trailsift.storage.outputs import OutputFolder


class _Report(NamedTuple):
    write: Callable[[SparkSession, str, str], object]
    dataset: str
    sources: Sequence[str]


_REPORTS = {
    "frequent_customers": _Report(
        customers.frequent_customers, "frequent_customers", ["order_records"]
    ),
    "covisit_confidence": _Report(
        covisitation.covisit_confidence, "covisit_confidence", ["access_log"]
    ),
    "similar_users": _Report(
        similarity.similar_users, "similar_users", ["access_log", "url_dictionary"]
    ),
    "submission_rank_features": _Report(
        course.write_rank_features,
        course.RANKS,
        ["submission_log", "assignment_files", "exercise_files"],
    ),
}
JOBS = tuple(_REPORTS)

_PUBLISHED_MARKER = "_PUBLISHED"


class DataQualityError(RuntimeError):
    """Raised when a source's rejection rate exceeds the limit."""


@dataclass(frozen=True)
class SourceAudit:
    """Total and rejected record counts for a source."""

    source: str
    n_records: int
    n_rejected: int

    def exceeds(self, limit_percent: Fraction | int) -> bool:
        """Return whether the rejection rate exceeds ``limit_percent``."""
        return 100 * self.n_rejected > limit_percent * self.n_records


class Publisher:
    """Publishes reports from a data folder, auditing each source only once."""

    def __init__(self, spark: SparkSession, data_dir: str, output_dir: str | None):
        self._spark = spark
        self._data = DataFolder(spark, data_dir)
        self._output = OutputFolder(spark, output_dir)
        self._audits: dict[str, SourceAudit] = {}

    def audits(self, job: str) -> list[SourceAudit]:
        """Return the audits for a job's sources, quarantining their rejected records."""
        if job not in _REPORTS:
            raise ValueError(f"unknown job {job!r}; expected one of {', '.join(JOBS)}")
        return [
            self._audits.get(source) or self._audit(source)
            for source in _REPORTS[job].sources
        ]

    def publish(self, job: str, limit_percent: Fraction | int) -> list[SourceAudit]:
        """Publish a job's report unless a source exceeds the limit; return the failed audits."""
        failed_audits = [
            audit for audit in self.audits(job) if audit.exceeds(limit_percent)
        ]
        if not failed_audits:
            next_version = max(map(int, self._editions(job)), default=0) + 1
            version_dir = self._output.path_of(f"reports/{job}/{next_version:06d}")
            _REPORTS[job].write(self._spark, self._data.path, version_dir)
            files.publish_text(self._spark, f"{version_dir}/{_PUBLISHED_MARKER}", "")
        return failed_audits

    def report_path(self, job: str) -> str | None:
        """Return the path of the job's latest published report, or ``None`` if there is none."""
        for version in reversed(self._editions(job)):
            version_dir = self._output.path_of(f"reports/{job}/{version}")
            if files.exists(self._spark, f"{version_dir}/{_PUBLISHED_MARKER}"):
                return f"{version_dir}/{_REPORTS[job].dataset}"
        return None

    def report_rows(self, job: str) -> int | None:
        """Return the line count of the latest published report, or ``None`` if there is none."""
        path = self.report_path(job)
        return (
            path
            and self._spark.read.text(
                path, lineSep="\n", recursiveFileLookup=True
            ).count()
        )

    def _editions(self, job: str) -> list[str]:
        return files.list_names(self._spark, self._output.path_of(f"reports/{job}"))

    def _audit(self, source: str) -> SourceAudit:
        rejected_df = self._data.parsed(source, include_empty=True).rejected
        raw_df = self._data.raw(source, include_empty=True)
        quarantine = OutputFolder(self._spark, self._output.path, loaded=lambda: raw_df)
        n_rejected = quarantine.write_table(f"quarantine/{source}", rejected_df).count()
        return self._audits.setdefault(
            source, SourceAudit(source, raw_df.count(), n_rejected)
        )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    jobs: Sequence[str] = JOBS,
    limit_percent: Fraction = Fraction(5),
) -> str:
    """Publish the reports whose sources each have a rejection rate of at most ``limit_percent``.

    Returns the report paths, one per line. If any job fails its audit, the remaining jobs still
    run before :class:`DataQualityError` is raised.
    """
    publisher = Publisher(spark, data_dir, output_dir)
    errors = [
        f"{job} was refused: {audit.source} has {audit.n_rejected} rejected records "
        f"of {audit.n_records}, more than {float(limit_percent):g}%"
        for job in jobs
        for audit in publisher.publish(job, limit_percent)
    ]
    if errors:
        raise DataQualityError("\n".join(errors))
    return "\n".join(map(publisher.report_path, jobs))


def publish_checked_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = JOBS,
    limits: Sequence[int] = (5, 0),
) -> DataFrame:
    """Try to publish each report under each rejection limit in order, and return the outcomes."""
    publisher = Publisher(spark, data_dir, output_dir)
    outcomes = []
    for job in jobs:
        audits = publisher.audits(job)
        outcomes += (
            {
                "job": job,
                "limit_percent": limit,
                "n_records": sum(audit.n_records for audit in audits),
                "n_rejected": sum(audit.n_rejected for audit in audits),
                "published": not publisher.publish(job, limit),
                "n_report_rows": publisher.report_rows(job),
            }
            for limit in limits
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(outcomes),
        "job string, limit_percent int, n_records bigint, n_rejected bigint, "
        "published boolean, n_report_rows bigint",
    )
