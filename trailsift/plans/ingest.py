"""Jobs that load raw sources into typed Parquet tables and run data quality checks on them.

Each load writes its table and quarantines rejected records, with their raw text and a reason, under
``quarantine/<source>``. Loads are idempotent: a rerun overwrites only what the earlier run wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.operators import attempts, quality, urls
from trailsift.operators.skew import join_skewed
from trailsift.sources import results
from trailsift.sources.folder import PARSERS, DataFolder
from trailsift.sources.parsed import ParseResult
from trailsift.sources.scans import repartition_small_scan
from trailsift.storage.outputs import OutputFolder


def ingest_order_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Load the order extracts into the table ``orders``, optionally for file date ``day`` only."""
    return _load_daily_partitions(
        DataFolder(spark, data_dir), "order_records", output_dir, "orders", day
    )


def ingest_access_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: str | None = None,
) -> DataFrame:
    """Load the access logs into the table ``requests``, optionally for file date ``day`` only."""
    return _load_daily_partitions(
        DataFolder(spark, data_dir), "access_log", output_dir, "requests", day
    )


def ingest_url_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the site's URL list into the lookup table ``urls``, keeping each URL's last listed ID."""
    output = OutputFolder(spark, output_dir)
    entries = _validate_and_quarantine(
        DataFolder(spark, data_dir), "url_dictionary", output
    )
    return output.write_table("urls", urls.build_dictionary(entries))


def ingest_submission_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Load the grader's logs into the table ``submissions``."""
    return _load_table(
        DataFolder(spark, data_dir, cohort), "submission_log", output_dir, "submissions"
    )


def ingest_submission_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Compact the archive of one file per submission into the table ``archived_submissions``."""
    data = DataFolder(spark, data_dir, cohort)
    return _load_table(data, "submission_files", output_dir, "archived_submissions")


def ingest_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Load the class files into the table ``classes``."""
    return _load_table(
        DataFolder(spark, data_dir, cohort), "class_files", output_dir, "classes"
    )


def ingest_exams(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Load the exam files into the table ``exams``, with mock exams flagged."""
    return _load_table(
        DataFolder(spark, data_dir, cohort), "exam_files", output_dir, "exams"
    )


def ingest_homework(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Load the homework lists into the table ``homework``."""
    return _load_table(
        DataFolder(spark, data_dir, cohort), "homework_files", output_dir, "homework"
    )


def typed_assignments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Load assignments, enriched with their exercise type, into the table ``assignments``.

    Assignments with no matching exercise are listed in ``assignments_without_exercise``.
    """
    data = DataFolder(spark, data_dir, cohort)
    output = OutputFolder(
        spark, output_dir, cohort, lambda: data.raw("assignment_files", True)
    )
    assignments = _validate_and_quarantine(data, "assignment_files", output)
    exercises = _validate_and_quarantine(data, "exercise_files", output)
    unmatched_df = join_skewed(
        assignments, exercises, ["cohort", "exercise_id"], "anti"
    )
    output.write_tsv(
        "assignments_without_exercise", unmatched_df, ["assignment_id", "exercise_id"]
    )
    enriched_df = attempts.with_exercise_type(assignments, exercises)
    return output.write_table("assignments", enriched_df.hint("rebalance", "cohort"))


def ingest_grade_summaries(
    spark: SparkSession,
    summary_dir: str,
    output_dir: str | None = None,
    cohort: int | None = None,
) -> DataFrame:
    """Load the legacy seven-field grade summaries into the table ``best_grades``."""
    lines = results.read_result_lines(spark, summary_dir, cohort)
    output = OutputFolder(spark, output_dir, cohort, lambda: lines)
    parsed = results.parse_grade_summaries(lines)
    output.write_table("quarantine/grade_summaries", parsed.rejected)
    return output.write_table("best_grades", parsed.accepted)


def input_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write total, lost, rejected and duplicate record counts per source to ``input_quality``."""
    report = quality.summarize_source_quality(
        _parse_all_sources(DataFolder(spark, data_dir))
    )
    return OutputFolder(spark, output_dir).write_table("input_quality", report)


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections by source and reason, to tell format changes from isolated corruption."""
    return quality.count_rejections(_parse_all_sources(DataFolder(spark, data_dir)))


def unrostered_students(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """List students with submissions but no roster entry, who get no profile or exam score."""
    data = DataFolder(spark, data_dir, cohort)
    return quality.find_unrostered_students(
        data.typed("submission_log"), data.typed("class_files")
    )


def course_reference_audit(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """List dangling foreign keys in course records, which silently drop students or grades."""
    data = DataFolder(spark, data_dir, cohort)
    return quality.dangling_ids(
        classes=data.typed("class_files"),
        homework=data.typed("homework_files"),
        exams=data.typed("exam_files"),
        assignments=data.typed("assignment_files"),
        exercises=data.typed("exercise_files"),
        submissions=data.typed("submission_log"),
    )


def _parse_all_sources(data: DataFolder) -> dict[str, ParseResult]:
    return {source: data.parsed(source, include_empty=True) for source in PARSERS}


def _validate_and_quarantine(
    data: DataFolder, source: str, output: OutputFolder
) -> DataFrame:
    """Parse a source, quarantine its rejected records and return the accepted ones."""
    parsed = data.parsed(source, include_empty=True)
    output.write_table(f"quarantine/{source}", parsed.rejected)
    return parsed.accepted


def _load_table(
    data: DataFolder, source: str, output_dir: str | None, table: str
) -> DataFrame:
    output = OutputFolder(
        data.spark, output_dir, data.cohort, lambda: data.raw(source, True)
    )
    accepted_df = _validate_and_quarantine(data, source, output)
    if source.endswith("_files"):
        # Each task reads only a few dozen small files, so rebalance to avoid tiny output files.
        accepted_df = accepted_df.hint("rebalance", "cohort")
    return output.write_table(table, accepted_df)


def _load_daily_partitions(
    data: DataFolder, source: str, output_dir: str | None, table: str, day: str | None
) -> DataFrame:
    lines = data.raw(source)
    if day is not None:
        lines = lines.filter(F.col("file_date") == F.lit(day).cast("date"))
    parsed = PARSERS[source](repartition_small_scan(lines, by="file_date"))
    output = OutputFolder(data.spark, output_dir)
    output.write_days(f"quarantine/{source}", parsed.rejected, loaded=lines)
    return output.write_days(table, parsed.accepted, loaded=lines)
