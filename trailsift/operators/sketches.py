"""Approximate traffic metrics from bounded-size sketches that can be stored and merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of the sketch sizes, giving a standard error of 0.8% for HLL and 0.4% for theta sketches.
HLL_BITS = 14
THETA_BITS = 16

# Global sketches are pre-aggregated into this many groups before the final single-task merge.
_MERGE_GROUPS = 256

# The error of a frequent-items sketch is at most this factor times total rows / counters.
_COUNTER_ERROR = 3.5


def build_daily_audience_sketches(hits: DataFrame) -> DataFrame:
    """Aggregate ``n_hits`` and a HyperLogLog sketch of ``clients`` per image and ``file_date``."""
    return hits.groupBy("image", "file_date").agg(
        F.count("*").alias("n_hits"),
        F.hll_sketch_agg("client", HLL_BITS).alias("clients"),
    )


def estimate_audience_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up hits and approximate distinct clients per image, by month and for ``all`` time."""
    month = F.substring(F.col("file_date").cast("string"), 1, len("yyyy-MM"))
    return (
        daily_sketches.withColumn("period", F.explode(F.array(month, F.lit("all"))))
        .groupBy("image", "period")
        .agg(
            F.sum("n_hits").alias("n_hits"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("approx_clients"),
        )
    )


def overlap_sketches(hits: DataFrame) -> DataFrame:
    """Build ``clients``, a theta sketch for intersections, and ``approx_clients`` per image."""
    sketches = hits.groupBy("image").agg(
        F.theta_sketch_agg("client", THETA_BITS).alias("clients")
    )
    return sketches.withColumn("approx_clients", F.theta_sketch_estimate("clients"))


def estimate_anchor_confidence(
    sketches: DataFrame, anchor: str, min_support: float = 0.015
) -> DataFrame:
    """Estimate the confidence of the association rule image -> ``anchor`` for each other image.

    Only images requested by at least a ``min_support`` fraction of all clients are included.
    """

    def union_sketches(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.theta_union_agg("clients", THETA_BITS).alias("clients")
        )

    grouped = sketches.withColumn(
        "group", F.pmod(F.xxhash64("image"), F.lit(_MERGE_GROUPS))
    )
    total_clients = union_sketches(union_sketches(grouped, "group")).select(
        F.theta_sketch_estimate("clients")
    )
    is_anchor = F.col("image") == anchor
    anchor_clients = sketches.filter(is_anchor).agg(F.first("clients")).scalar()

    # Both estimates use the same sample of clients, so their ratio has less error than either.
    n_common = F.theta_sketch_estimate(
        F.theta_intersection("clients", "anchor_clients")
    )
    n_image_only = F.theta_sketch_estimate(
        F.theta_difference("clients", "anchor_clients")
    )
    confidence = F.coalesce(F.try_divide(n_common, n_common + n_image_only), F.lit(0.0))
    return (
        sketches.filter(
            ~is_anchor
            & (F.col("approx_clients") >= min_support * total_clients.scalar())
        )
        .withColumn("anchor_clients", anchor_clients)
        .select("image", "approx_clients", confidence.alias("approx_confidence"))
    )


def find_heavy_hitters(requests: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Find all clients that account for at least ``min_share`` of the requests.

    False positives are possible, but not below half that share. The error in ``approx_lines`` is
    at most ``min_share * n_total / 4``. Each task keeps a fixed number of counters regardless of
    client cardinality.
    """
    n_counters = math.ceil(_COUNTER_ERROR / (min_share / 4))
    max_clients = math.ceil(2 / min_share)
    partial_sketches = requests.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    ).agg(
        F.expr(f"approx_top_k_accumulate(client, {n_counters}) AS sketch"),
        F.count("*").alias("n_total"),
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_total").alias("n_total"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_clients}))", "n_total"
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("n_total"))
        .selectExpr("item AS client", "count AS approx_lines", "n_total")
    )
