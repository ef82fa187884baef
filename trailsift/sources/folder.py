"""Data folder layout: the location and parser of each raw source.

A source is read from the Parquet table ``<folder>/<source>.parquet`` if it exists, and from
text files otherwise::

    order_records/<yyyy-MM-dd>/*            <cohort>/submission_log/<yyyy-MM-dd>/*
    access_log/<yyyy-MM-dd>/*               <cohort>/submissions/<id>
    url_dictionary                          <cohort>/classes/<id>, homework/<id>, exams/<id>
                                            <cohort>/assignments/<id>, exercises/<id>
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.settings import MAX_BATCH_BYTES
from trailsift.sources import course, orders, scans, weblog
from trailsift.sources.parsed import ParseResult
from trailsift.storage import files

PARSERS: dict[str, Callable[[DataFrame], ParseResult]] = {
    "order_records": orders.parse_order_records,
    "access_log": weblog.parse_access_log,
    "url_dictionary": weblog.parse_url_entries,
    "submission_log": course.parse_submission_log,
    "submission_files": course.parse_submission_files,
    "class_files": course.parse_classes,
    "homework_files": course.parse_homework,
    "exam_files": course.parse_exams,
    "assignment_files": course.parse_assignments,
    "exercise_files": course.parse_exercises,
}

# The cohort subfolder that contains each course source's text files.
COHORT_FOLDERS = {
    "submission_log": "submission_log",
    "submission_files": "submissions",
    "class_files": "classes",
    "homework_files": "homework",
    "exam_files": "exams",
    "assignment_files": "assignments",
    "exercise_files": "exercises",
}

_COHORT_LINES_SCHEMA = "file_date date, cohort int, line string"
_COHORT_FILES_SCHEMA = "file_name string, cohort int, body string"


@dataclass(frozen=True)
class DataFolder:
    """Reader for the raw sources under ``path``; ``cohort``, if given, filters course sources."""

    spark: SparkSession
    path: str
    cohort: int | None = None

    def locate(self, source: str) -> str:
        """Return a source's table path, folder or glob."""
        if source not in PARSERS:
            raise ValueError(
                f"unknown source {source!r}; expected one of {', '.join(PARSERS)}"
            )
        table_path = f"{self.path}/{source}.parquet"
        if files.exists(self.spark, table_path):
            return table_path
        if source in COHORT_FOLDERS:
            year_glob = "[0-9]" * 4 if self.cohort is None else self.cohort
            return f"{self.path}/{year_glob}/{COHORT_FOLDERS[source]}"
        return f"{self.path}/{source}"

    def raw(self, source: str, include_empty: bool = False) -> DataFrame:
        """Read a source's records as text; ``include_empty`` includes zero-byte record files."""
        path = self.locate(source)
        if source == "url_dictionary":
            return scans.read_numbered_lines(self.spark, path)
        if source.endswith("_files"):
            return read_cohort_files(self.spark, path, self.cohort, include_empty)
        return self._lines(self.spark.read, source)

    def lines(self, source: str) -> DataFrame:
        """Read the raw lines of a log or extract, repartitioning small scans to use all cores."""
        return scans.repartition_small_scan(self.raw(source))

    def stream(self, source: str) -> DataFrame:
        """Stream the raw lines of a log or extract as its files arrive."""
        fs, source_path = files.resolve_path(self.spark, self.locate(source))
        if fs.isFile(source_path):
            raise ValueError(
                f"a stream follows a folder of arriving files; {source_path} is a file"
            )
        reader = self.spark.readStream.option(
            "maxBytesPerTrigger", MAX_BATCH_BYTES.get(self.spark)
        )
        return self._lines(reader, source)

    def day_stamps(self, source: str) -> dict[date, str]:
        """Return a fingerprint per day of a log or extract, for detecting file changes."""
        return scans.day_stamps(self.spark, self.locate(source))

    def parsed(self, source: str, include_empty: bool = False) -> ParseResult:
        """Parse a source into accepted and rejected records."""
        is_log = source in ("order_records", "access_log", "submission_log")
        return PARSERS[source](
            self.lines(source) if is_log else self.raw(source, include_empty)
        )

    def typed(self, source: str) -> DataFrame:
        """Return a source's accepted records."""
        return self.parsed(source).accepted

    def _lines(self, reader: scans.Reader, source: str) -> DataFrame:
        path = self.locate(source)
        if source not in COHORT_FOLDERS:
            return scans.scan_lines(reader, path)
        if scans.is_table(path):
            return _filter_by_cohort(
                reader.schema(_COHORT_LINES_SCHEMA).parquet(path), self.cohort
            )
        lines = _with_cohort(scans.scan_text(reader, path), path, self.cohort)
        return lines.select("file_date", "cohort", "line")


def read_cohort_files(
    spark: SparkSession,
    path: str,
    cohort: int | None = None,
    include_empty: bool = False,
) -> DataFrame:
    """Read ``file_name``, ``cohort`` and ``body`` from a table or a folder of single-record files.

    Text files are assigned to ``cohort`` if given; otherwise it is inferred from their year folder.
    """
    if scans.is_table(path):
        return _filter_by_cohort(
            spark.read.schema(_COHORT_FILES_SCHEMA).parquet(path), cohort
        )
    records = _with_cohort(
        scans.read_record_files(spark, path, include_empty), path, cohort
    )
    return records.select("file_name", "cohort", "body")


def _filter_by_cohort(records: DataFrame, cohort: int | None) -> DataFrame:
    return records if cohort is None else records.filter(F.col("cohort") == cohort)


def _with_cohort(records: DataFrame, path: str, cohort: int | None) -> DataFrame:
    if cohort is not None:
        return records.withColumn("cohort", F.lit(cohort))
    folder = path.rstrip("/").rpartition("/")[2]
    year = F.regexp_extract("file_path", rf".*/(\d{{4}})/\Q{folder}\E/", 1).try_cast(
        "int"
    )
    error_message = F.concat(
        F.lit("no cohort was given and no year folder holds "), "file_path"
    )
    return records.withColumn("cohort", F.coalesce(year, F.raise_error(error_message)))
