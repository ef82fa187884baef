"""Streaming jobs that incrementally update a stored result as files arrive.

With a ``store_dir``, a job processes the files added to ``data_dir`` since its last run and
returns the stored result. With ``every_seconds``, it keeps polling for new files.

Without a ``store_dir``, it replays the data folder's history into a scratch store. The lines are
split into three batches by file date, and the stream is stopped and restarted between batches.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from trailsift.incremental import course, orders, similarity, traffic
from trailsift.operators.covisits import ANCHOR, with_confidence
from trailsift.operators.customers import BEFORE_YEAR, MIN_COUNT
from trailsift.operators.minhash import MinHash
from trailsift.operators.sessions import SESSION_GAP
from trailsift.operators.similarity import MIN_SET_SIZE
from trailsift.plans.inputs import CourseData, SiteData
from trailsift.sources.folder import DataFolder
from trailsift.storage.scratch import materialize
from trailsift.storage.store import Store
from trailsift.streaming import feeds, replay, runner


def stream_frequent_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
    before_year: int = BEFORE_YEAR,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Update the frequent-customer report as order extracts arrive."""
    store = Store(spark, store_dir, before_year=before_year, min_count=min_count)
    writer_factory = partial(
        feeds.frequent_customers, before_year=before_year, min_count=min_count
    )
    _run_streams(data_dir, "order_records", store, every_seconds, writer_factory)
    return store.read(orders.FREQUENT_CUSTOMERS)


def stream_covisit_confidence(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
    anchor: str = ANCHOR,
) -> DataFrame:
    """Update each image's co-visit confidence with the anchor as log files arrive."""
    store = Store(spark, store_dir, anchor=anchor)
    writer_factory = partial(feeds.covisit_counts, anchor=anchor)
    _run_streams(data_dir, "access_log", store, every_seconds, writer_factory)
    return with_confidence(store.read(traffic.COVISIT_COUNTS))


def stream_image_traffic(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Count hits and distinct clients per image and event-time hour, including late events."""
    store = Store(spark, store_dir)
    _run_streams(data_dir, "access_log", store, every_seconds, feeds.image_traffic)
    return store.read(traffic.HOURLY_TRAFFIC)


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
    anchor: str = ANCHOR,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Sessionize each client's requests; late events can extend or merge stored sessions."""
    store = Store(spark, store_dir, anchor=anchor, gap=gap, parts="last day")
    writer_factory = partial(feeds.client_sessions, anchor=anchor, gap=gap)
    _run_streams(data_dir, "access_log", store, every_seconds, writer_factory)
    return store.read(traffic.SESSIONS)


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
    min_urls: int = MIN_SET_SIZE,
) -> DataFrame:
    """Emit each client once, when it has visited enough dictionary URLs to be an active user."""
    store = Store(spark, store_dir, min_urls=min_urls)
    dictionary = materialize(SiteData(spark, data_dir).dictionary())
    writer_factory = partial(
        feeds.active_users, dictionary=dictionary, min_urls=min_urls
    )
    _run_streams(data_dir, "access_log", store, every_seconds, writer_factory)
    return store.read(traffic.ACTIVE_USERS)


def stream_similar_users(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
    seed: int = MinHash.seed,
    band_size: int = MinHash.band_size,
    k: int = 1000,
) -> DataFrame:
    """Update the ``k`` most similar user pairs as log files arrive and URL sets grow."""
    minhash = MinHash(seed, band_size=band_size)
    store = similarity.open_store(spark, store_dir, minhash=minhash.to_json())
    dictionary = materialize(SiteData(spark, data_dir).dictionary())
    writer_factory = partial(
        feeds.similar_users, dictionary=dictionary, minhash=minhash, k=k
    )
    _run_streams(data_dir, "access_log", store, every_seconds, writer_factory)
    return store.read(similarity.TOP_PAIRS)


def stream_land_submissions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Ingest the grader's log into a typed, deduplicated table and quarantine invalid lines."""
    store = Store(spark, store_dir)
    writer_factories = (feeds.landed_submissions, feeds.quarantined_submissions)
    _run_streams(data_dir, "submission_log", store, every_seconds, *writer_factories)
    return store.read(course.SUBMISSIONS)


def stream_attempt_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Update the attempt summaries as submissions arrive, possibly out of order."""
    store = Store(spark, store_dir)
    _run_streams(
        data_dir, "submission_log", store, every_seconds, feeds.attempt_summaries
    )
    return store.read(course.SUMMARIES)


def stream_exam_leaderboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every_seconds: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Update each class's top ``k`` exam scores as submissions arrive."""
    store = Store(spark, store_dir, k=k)
    questions = materialize(CourseData(spark, data_dir).exam_questions())
    writer_factory = partial(feeds.exam_leaderboards, questions=questions, k=k)
    _run_streams(data_dir, "submission_log", store, every_seconds, writer_factory)
    return store.read(course.LEADERBOARDS)


def _run_streams(
    data_dir: str,
    source: str,
    store: Store,
    every_seconds: int | None,
    *writer_factories: Callable[[DataFrame, Store], DataStreamWriter],
) -> None:
    data = DataFolder(store.spark, data_dir)
    if store.is_scratch and every_seconds is not None:
        raise ValueError("a stream that keeps running needs a store_dir")
    for input_folder in (
        replay.replay_in_batches(data, source) if store.is_scratch else [data]
    ):
        writers = (
            factory(input_folder.stream(source), store) for factory in writer_factories
        )
        runner.run(*writers, every_seconds=every_seconds)
