"""State tables for co-visit counts, hourly image traffic, sessions and newly active users."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.functions.times import utc_hour
from trailsift.operators import sessions
from trailsift.operators.ordering import top_per_group
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize
from trailsift.storage.store import Batch, PartitionSpec, Table

_DAY_SECONDS = 86_400
_DAY_PARTITIONING = PartitionSpec(
    "hour_start", f"floor(unix_seconds(hour_start) / {_DAY_SECONDS})"
)
_SESSION_END_PARTITIONING = PartitionSpec(
    "session_end", f"floor(unix_seconds(session_end) / {_DAY_SECONDS})"
)

BASKET_CONTENTS = Table("basket_contents", "client string, image string")
COVISIT_COUNTS = Table(
    "covisit_counts", "image string, n bigint, n_with_anchor bigint", ["image"]
)
HOURLY_CLIENTS = Table(
    "hourly_clients",
    "hour_start timestamp, image string, client string",
    parts=_DAY_PARTITIONING,
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    "hour_start timestamp, image string, n_hits bigint, n_clients bigint",
    ["hour_start", "image"],
    _DAY_PARTITIONING,
)
SESSIONS = Table(
    "sessions",
    "client string, session_start timestamp, session_end timestamp, n_requests bigint, "
    "n_image_hits bigint, has_anchor boolean",
    ["client", "session_end"],
    _SESSION_END_PARTITIONING,
)
PENDING_VISITS = Table(
    "pending_visits",
    "client string, url_id bigint, file_date date",
    ["client", "url_id"],
)
ACTIVE_USERS = Table("active_users", "client string, active_on date")


def add_to_covisit_counts(batch: Batch, hits: DataFrame, anchor: str) -> None:
    """Update co-visit counts for new basket items and for baskets that gained the anchor image."""
    key_cols = ["client", "image"]
    stored = batch.read(BASKET_CONTENTS, hits.select("client")).withColumn(
        "is_new", F.lit(False)
    )
    contents = materialize(
        stored.unionByName(hits.select(*key_cols, F.lit(True).alias("is_new")))
        .groupBy(key_cols)
        .agg(F.bool_and("is_new").alias("is_new"))
    )
    batch.append(BASKET_CONTENTS, contents.filter("is_new"))

    is_anchor = F.col("image") == anchor
    anchor_clients = contents.filter(is_anchor).select(
        "client", F.col("is_new").alias("anchor_is_new")
    )
    deltas = join_skewed(
        contents.filter(~is_anchor), anchor_clients, ["client"], "left"
    ).selectExpr(
        "image",
        "int(is_new) AS n",
        "int(anchor_is_new IS NOT NULL AND (is_new OR anchor_is_new)) AS n_with_anchor",
    )
    batch.merge(
        COVISIT_COUNTS,
        deltas.filter("n + n_with_anchor > 0"),
        _make_sum_reducer(COVISIT_COUNTS),
    )


def add_to_hourly_traffic(batch: Batch, hits: DataFrame) -> None:
    """Update each image's hourly hit and distinct client counts from timestamped hits."""
    key_cols = ["hour_start", "image", "client"]
    counts = materialize(
        hits.withColumn("hour_start", utc_hour("request_time"))
        .groupBy(key_cols)
        .count()
    )
    stored = batch.read(HOURLY_CLIENTS, counts.select("hour_start"))
    new_clients = batch.append(HOURLY_CLIENTS, counts.join(stored, key_cols, "anti"))
    deltas = counts.selectExpr(
        *HOURLY_TRAFFIC.keys, "count AS n_hits", "0 AS n_clients"
    ).union(
        new_clients.selectExpr(*HOURLY_TRAFFIC.keys, "0 AS n_hits", "1 AS n_clients")
    )
    batch.merge(HOURLY_TRAFFIC, deltas, _make_sum_reducer(HOURLY_TRAFFIC))


def add_to_sessions(batch: Batch, requests: DataFrame, anchor: str, gap: int) -> None:
    """Extend, merge or create client sessions from timestamped requests.

    Sessions that ended over ``gap`` seconds before the earliest request cannot change, so earlier
    daily partitions are neither read nor written.
    """
    (min_request_time,) = requests.agg(F.min(F.unix_seconds("request_time"))).first()
    if min_request_time is None:
        return
    first_day = (min_request_time - gap) // _DAY_SECONDS
    stored = batch.read(SESSIONS, requests.select("client"), from_part=first_day)
    spans = stored.unionByName(sessions.build_slot_spans(requests, anchor, gap))
    batch.change(SESSIONS, remove=stored, add=sessions.merge_spans(spans, gap))


def append_active_users(batch: Batch, visits: DataFrame, min_urls: int) -> None:
    """Append the clients whose distinct URL count reaches ``min_urls`` with these dated visits.

    Visits are retained only until a client becomes active, so fewer than ``min_urls`` are stored
    per client.
    """
    clients = visits.select("client")
    already_active = batch.read(ACTIVE_USERS, clients).select("client")
    pending = batch.read(PENDING_VISITS, clients)
    first_visits = (
        pending.unionByName(join_skewed(visits, already_active, ["client"], "anti"))
        .groupBy("client", "url_id")
        .agg(F.min("file_date").alias("file_date"))
    )
    earliest_visits = materialize(
        top_per_group(first_visits, ["client"], ["file_date", "url_id"], min_urls)
    )
    activation_visits = earliest_visits.filter(F.col("position") == min_urls)
    newly_active = batch.append(
        ACTIVE_USERS, activation_visits.withColumnRenamed("file_date", "active_on")
    )
    batch.change(
        PENDING_VISITS,
        remove=pending,
        add=earliest_visits.join(newly_active, "client", "anti"),
    )


def _make_sum_reducer(table: Table) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that groups by the table's keys and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in df.columns if name not in table.keys
        )
        return df.groupBy(*table.keys).agg(*sum_exprs)

    return combine
