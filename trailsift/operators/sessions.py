"""Sessionization of each client's requests.

Requests are first aggregated into one span per time slot. Slots are as long as the session gap, so
a slot never spans two sessions. A client's window partition then has at most 48 rows per day at the
default gap, even if the client is a gateway with a large share of the log.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import add_optimizer_barrier
from trailsift.functions.times import seconds_between, time_slot
from trailsift.operators.skew import join_skewed

# Inactivity timeout in seconds; a longer gap between two requests ends a session.
SESSION_GAP = 1800


def build_slot_spans(
    requests: DataFrame, anchor: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Aggregate requests into one span per client and non-empty slot, for :func:`merge_spans`."""
    return (
        requests.groupBy("client", time_slot("request_time", gap).alias("slot"))
        .agg(
            F.min("request_time").alias("session_start"),
            F.max("request_time").alias("session_end"),
            F.count("*").alias("n_requests"),
            F.count("image").alias("n_image_hits"),
            F.bool_or(F.col("image").eqNullSafe(anchor)).alias("has_anchor"),
        )
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Merge a client's spans or existing sessions that overlap or are at most ``gap`` apart."""
    return (
        _with_session(spans, gap)
        .groupBy("client", F.col("session").alias("session_start"))
        .agg(
            F.max("session_end").alias("session_end"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("n_image_hits").alias("n_image_hits"),
            F.bool_or("has_anchor").alias("has_anchor"),
        )
    )


def extract_session_values(
    requests: DataFrame, column: str, gap: int = SESSION_GAP
) -> DataFrame:
    """Return each slot's distinct non-null ``column`` values with ``client`` and ``session``.

    ``session`` is the session start time. Requests with a null value still keep a session alive.
    """
    slot_keys = ["client", "slot"]
    # The barrier keeps both subplans below identical, so that the log is parsed and shuffled once.
    slot_values = add_optimizer_barrier(
        requests.groupBy(
            "client", time_slot("request_time", gap).alias("slot"), column
        ).agg(F.min("request_time").alias("first"), F.max("request_time").alias("last"))
    )
    spans = slot_values.groupBy(slot_keys).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end")
    )
    sessions = _with_session(spans, gap).select(*slot_keys, "session")
    non_null_values = slot_values.filter(F.col(column).isNotNull()).select(
        *slot_keys, column
    )
    return join_skewed(non_null_values, sessions, slot_keys).drop("slot")


def _with_session(spans: DataFrame, gap: int) -> DataFrame:
    """Add ``session``, the start time of the session to which a span belongs."""
    client_window = Window.partitionBy("client").orderBy("session_start")
    previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        seconds_between(previous_end, "session_start") > gap, F.lit(True)
    )
    marked_spans = spans.withColumn(
        "session", F.when(is_new_session, F.col("session_start"))
    )
    return marked_spans.withColumn("session", F.max("session").over(client_window))
