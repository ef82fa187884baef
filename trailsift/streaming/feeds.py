"""Streaming pipelines that each take raw lines and return a writer that is ready to start."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from trailsift.incremental import course, orders, similarity, traffic
from trailsift.operators import attempts, customers
from trailsift.operators.minhash import MinHash
from trailsift.operators.skew import join_skewed
from trailsift.operators.urls import encode_urls
from trailsift.sources.course import parse_submission_log
from trailsift.sources.orders import parse_order_records
from trailsift.sources.weblog import image_hits, requests_with
from trailsift.storage.store import Batch, Store
from trailsift.streaming.runner import deduplicate_stream, build_store_writer


def frequent_customers(
    lines: DataFrame, store: Store, before_year: int, min_count: int
) -> DataStreamWriter:
    """Keep counts in streaming state and upsert changed customers at or above ``min_count``."""
    records = parse_order_records(lines).accepted
    updated_customers = customers.frequent_customers(records, before_year, min_count)
    return build_store_writer(
        updated_customers,
        store,
        lambda batch, df: batch.append(orders.FREQUENT_CUSTOMERS, df),
    )


def covisit_counts(lines: DataFrame, store: Store, anchor: str) -> DataStreamWriter:
    """Maintain each image's client count and the number of clients shared with the anchor."""
    update = partial(traffic.add_to_covisit_counts, anchor=anchor)
    return build_store_writer(image_hits(lines), store, update)


def image_traffic(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain hit and distinct client counts per image and request hour."""
    hits = image_hits(lines, "request_time").filter(F.col("request_time").isNotNull())
    return build_store_writer(hits, store, traffic.add_to_hourly_traffic)


def client_sessions(
    lines: DataFrame, store: Store, anchor: str, gap: int
) -> DataStreamWriter:
    """Maintain each client's sessions, including open ones."""
    update = partial(traffic.add_to_sessions, anchor=anchor, gap=gap)
    return build_store_writer(
        requests_with(lines, "request_time", "image"), store, update
    )


def active_users(
    lines: DataFrame, store: Store, dictionary: DataFrame, min_urls: int
) -> DataStreamWriter:
    """Emit each client in the batch in which it reaches ``min_urls`` dictionary URLs."""

    def update(batch: Batch, requests: DataFrame) -> None:
        traffic.append_active_users(batch, encode_urls(requests, dictionary), min_urls)

    return build_store_writer(requests_with(lines, "url", "file_date"), store, update)


def similar_users(
    lines: DataFrame, store: Store, dictionary: DataFrame, minhash: MinHash, k: int
) -> DataStreamWriter:
    """Maintain the ``k`` most similar user pairs."""

    def update(batch: Batch, requests: DataFrame) -> None:
        similarity.update_top_pairs(
            batch, encode_urls(requests, dictionary), minhash, k
        )

    return build_store_writer(requests_with(lines, "url"), store, update)


def landed_submissions(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Deduplicate and append parsed submissions, no matter how late duplicates arrive."""
    submissions = parse_submission_log(lines).accepted.drop(
        "file_date", "grade_coerced"
    )
    return build_store_writer(
        deduplicate_stream(submissions),
        store,
        lambda batch, df: batch.append(course.SUBMISSIONS, df),
    )


def quarantined_submissions(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Write rejected grader log lines and their rejection reasons to ``<store>/quarantine``."""
    return (
        parse_submission_log(lines)
        .rejected.writeStream.format("parquet")
        .options(
            path=f"{store.path}/quarantine",
            checkpointLocation=f"{store.path}/quarantine_checkpoint",
        )
    )


def attempt_summaries(lines: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain a summary of each attempt history that is not flagged as suspect."""
    return build_store_writer(
        parse_submission_log(lines).accepted, store, course.add_to_summaries
    )


def exam_leaderboards(
    lines: DataFrame, store: Store, questions: DataFrame, k: int
) -> DataStreamWriter:
    """Track best grades in streaming state and maintain the top ``k`` exam scores per class."""
    exam_assignments = questions.select(attempts.ASSIGNMENT_KEYS).distinct()

    def update(batch: Batch, best_grades: DataFrame) -> None:
        exam_grades = join_skewed(
            best_grades, exam_assignments, attempts.ASSIGNMENT_KEYS, "semi"
        )
        course.update_leaderboards(batch, exam_grades, questions, k)

    return build_store_writer(
        attempts.best_grades(parse_submission_log(lines).accepted), store, update
    )
