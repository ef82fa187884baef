"""Incremental batch jobs that update stored tables.

Each job can be rerun with the same ``store_dir`` at any time to process data added since its last
run: new days, backfilled days, and late lines for days already processed. An interrupted batch is
rerun. If previously processed lines have been modified, the job fails with an explanatory error.
"""

from collections.abc import Callable
from datetime import date, timedelta
from fractions import Fraction
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.incremental import course, orders, similarity, urls
from trailsift.incremental.arrivals import IncrementalSource, UpdateFn
from trailsift.operators import customers
from trailsift.operators.similarity import NEAR_DUPLICATE
from trailsift.plans.inputs import CourseData, SiteData, to_visits
from trailsift.sources.course import parse_submission_log
from trailsift.sources.folder import PARSERS, DataFolder
from trailsift.sources.scans import repartition_small_scan
from trailsift.sources.weblog import requests_with
from trailsift.storage.store import Batch, Store, Table

# Key functions for grouping dates by calendar period.
PERIODS: dict[str, Callable[[date], object]] = {
    "day": lambda day: day,
    "week": lambda day: day.isocalendar()[:2],
    "month": lambda day: (day.year, day.month),
    "quarter": lambda day: (day.year, (day.month - 1) // 3),
    "year": lambda day: day.year,
}

_REFRESH = "refresh"


def upsert_customer_year_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: str = "year",
    min_count: int = customers.MIN_COUNT,
) -> DataFrame:
    """Upsert yearly order counts, so frequent customers can be queried for any cut-off year."""
    store = Store(spark, store_dir)
    data = DataFolder(spark, data_dir)
    _apply_batches_by_period(
        store, data, "order_records", period, orders.add_to_year_counts
    )
    return customers.with_cumulative_counts(store.read(orders.YEAR_COUNTS), min_count)


def upsert_best_grades(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: str = "quarter",
) -> DataFrame:
    """Upsert each student's best grade per assignment, with when and on which attempt it came."""
    store = Store(spark, store_dir, keeps="best grades")
    data = DataFolder(spark, data_dir)
    _apply_batches_by_period(
        store, data, "submission_log", period, course.add_to_best_attempts
    )
    return store.read(course.BEST_ATTEMPTS)


def merge_submission_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    period: str = "quarter",
) -> DataFrame:
    """Maintain each submission's current version: the archived one, else the latest logged one.

    Archive files may be regraded or removed at any time, so every run compares their content.
    """
    store = Store(spark, store_dir, keeps="versions")
    data = DataFolder(spark, data_dir)
    _apply_batches_by_period(
        store, data, "submission_log", period, course.add_logged_versions
    )
    archive = data.typed("submission_files")
    store.apply(
        store.new_batch_id("archive"),
        lambda batch: course.sync_archive_versions(batch, archive),
    )
    return course.current_versions(store.read(course.VERSIONS)).drop("file_date")


def extend_url_dictionary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign IDs to logged URLs missing from the dictionary, so their visits are counted too.

    Stored IDs never change. New entries in the site's URL list are imported, and the job fails if
    any of them conflicts with a stored entry.
    """
    store = Store(spark, store_dir, keeps="dictionary")
    data = SiteData(spark, data_dir)
    log = IncrementalSource(store, data, "access_log")

    def extend_dictionary(batch: Batch) -> None:
        urls.add_listed_urls(batch, data.dictionary())
        # Adding a URL is idempotent, so a changed day can be reprocessed in full.
        if pending_days := log.open_days():
            urls.add_requested_urls(
                batch,
                requests_with(repartition_small_scan(log.of_days(pending_days)), "url"),
            )
            log.close(batch, pending_days)

    store.apply(store.new_batch_id("extension"), extend_dictionary)
    return store.read(urls.DICTIONARY)


def refresh_rank_features(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    from_month: int = 5,
) -> DataFrame:
    """Update stored ranks from the lines added since the last run and return the changes.

    A new store is bootstrapped from files dated before ``from_month`` of each cohort's year.
    """
    store = Store(spark, store_dir, from_month=from_month)
    data = CourseData(spark, data_dir)
    log = IncrementalSource(store, data, "submission_log")

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        course.update_ranks(
            batch,
            parse_submission_log(repartition_small_scan(lines)).accepted,
            data.assignments(),
        )

    log.start_with(
        F.col("file_date") < F.make_date("cohort", F.lit(from_month), F.lit(1)),
        process_batch,
    )
    log.apply(_REFRESH, log.open_days(), process_batch)
    return _get_latest_changes(store, course.RANK_CHANGES)


def refresh_similar_pairs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    days: int = 7,
    threshold: Fraction = NEAR_DUPLICATE,
) -> DataFrame:
    """Update stored similar pairs from the lines added since the last run and return the changes.

    A new store is bootstrapped from all but the latest ``days`` of the log.
    """
    store = similarity.open_store(
        spark, store_dir, threshold=str(threshold), index="prefixes"
    )
    data = SiteData(spark, data_dir)
    log = IncrementalSource(store, data, "access_log")

    def process_batch(batch: Batch, lines: DataFrame) -> None:
        similarity.add_to_exact_pairs(
            batch,
            to_visits(repartition_small_scan(lines), data.dictionary()),
            threshold,
        )

    if pending_days := log.open_days():
        log.start_with(
            F.col("file_date") <= pending_days[-1] - timedelta(days), process_batch
        )
        log.apply(_REFRESH, log.open_days(), process_batch)
    return _get_latest_changes(store, similarity.PAIR_CHANGES)


def _apply_batches_by_period(
    store: Store, data: DataFolder, source: str, period: str, update_fn: UpdateFn
) -> None:
    """Apply a source's unprocessed records in one batch per calendar period of ``file_date``."""
    if period not in PERIODS:
        raise ValueError(
            f"unknown period {period!r}; expected one of {', '.join(PERIODS)}"
        )

    def parse_and_update(batch: Batch, lines: DataFrame) -> None:
        update_fn(batch, PARSERS[source](lines).accepted)

    incremental_source = IncrementalSource(store, data, source)
    for _, days in groupby(incremental_source.open_days(), PERIODS[period]):
        incremental_source.apply(period, list(days), parse_and_update)


def _get_latest_changes(store: Store, log: Table) -> DataFrame:
    """Return the changes from the most recent refresh that processed new lines."""
    is_latest = F.col("batch_id") == store.last_batch_id(_REFRESH)
    return store.read(log).filter(is_latest).drop("batch_id")
