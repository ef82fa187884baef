"""Approximate aggregation jobs that use bounded-size sketches with known error."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.operators import coursework, exams, sketches
from trailsift.operators.covisits import ANCHOR
from trailsift.plans.inputs import CourseData, SiteData
from trailsift.storage.outputs import OutputFolder


def approx_image_audience(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each image's distinct client count per month and overall.

    Writes ``audience_sketches``, one sketch per image and day, and estimates from that table only.
    """
    daily_sketches = sketches.build_daily_audience_sketches(
        SiteData(spark, data_dir).image_hits("file_date")
    )
    saved_sketches = OutputFolder(spark, output_dir).write_table(
        "audience_sketches", daily_sketches
    )
    return sketches.estimate_audience_by_period(saved_sketches)


def approx_covisit_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: str = ANCHOR,
) -> DataFrame:
    """Estimate anchor confidence for popular images.

    Writes ``overlap_sketches``, one sketch per image, and estimates from that table only. The
    sketches can be reused for any other anchor; see :func:`approx_confidence_from_sketches`.
    """
    image_sketches = sketches.overlap_sketches(SiteData(spark, data_dir).image_hits())
    saved_sketches = OutputFolder(spark, output_dir).write_table(
        "overlap_sketches", image_sketches
    )
    return sketches.estimate_anchor_confidence(saved_sketches, anchor)


def approx_confidence_from_sketches(
    spark: SparkSession, sketch_dir: str, anchor: str
) -> DataFrame:
    """Estimate confidence for another anchor from saved sketches, without reading the log."""
    return sketches.estimate_anchor_confidence(spark.read.parquet(sketch_dir), anchor)


def approx_heavy_clients(
    spark: SparkSession, data_dir: str, share: float = 0.0002
) -> DataFrame:
    """Find heavy hitters, such as gateways and crawlers, with at least ``share`` of all requests."""
    requests = SiteData(spark, data_dir).typed("access_log")
    return sketches.find_heavy_hitters(requests.select("client"), share)


def approx_debug_time_quantiles(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Estimate quantiles of the time from first attempt to completion per programming exercise."""
    data = CourseData(spark, data_dir, cohort)
    return coursework.compute_debug_time_quantiles(
        data.submissions(), data.assignments()
    )


def approx_exam_percentiles(
    spark: SparkSession, data_dir: str, cohort: int | None = None
) -> DataFrame:
    """Estimate each exam score's percentile within its cohort, without ranking the cohort."""
    graded_questions = CourseData(spark, data_dir, cohort).graded_questions()
    return exams.with_score_percentiles(exams.compute_total_scores(graded_questions))
