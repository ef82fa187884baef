"""Tests that skew handling detects and splits hot groups without changing results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, get_final_plan, rows
from trailsift.operators.ordering import (
    max_of,
    sum_of,
    top_per_group,
    with_positions,
    with_running_aggregates,
)
from trailsift.operators.skew import (
    find_hot_buckets,
    find_hot_groups,
    join_buckets,
    join_skewed,
)
from trailsift.settings import MAX_GROUP_ROWS, MAX_PAIRING_ROWS


def create_skewed_df(spark, n):
    return spark.range(0, n, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "id"
    )


def get_max_partition_size(df):
    return max(n for _, n in rows(df.groupBy(F.spark_partition_id()).count()))


def test_detects_only_hot_groups(spark, configure):
    assert find_hot_groups(create_skewed_df(spark, 30_000), ["key"]) is None
    configure({MAX_GROUP_ROWS.key: 1_000})
    hot_groups = find_hot_groups(create_skewed_df(spark, 30_000), ["key"])
    assert (
        rows(hot_groups.sizes, "key") == [(-1,)]
        and 8_000 < hot_groups.total_rows < 12_000
    )


def test_split_handles_many_hot_groups(spark, configure):
    configure({MAX_GROUP_ROWS.key: 2})
    df = spark.range(36_001).selectExpr("id DIV 3 AS key")
    regular_df, hot_df = find_hot_groups(df, ["key"]).split(df)
    assert (regular_df.count(), hot_df.count()) == (1, 36_000)


def test_positions_match_sort_order(spark, limits):
    rng = random.Random(1)
    data = [(rng.choice("aaaabcdé"), rng.randrange(5), str(i)) for i in range(90)]
    sort_orders = {"high": [F.desc("value"), "name"], "named": ["name"]}
    df = create_df(spark, data, "key string, value int, name string")
    ranked_df = with_positions(df, ["key"], sort_orders)

    def get_position(row, sort_key):
        return sum(
            other[0] == row[0] and sort_key(other) < sort_key(row) for other in data
        )

    group_sizes = Counter(key for key, *_ in data)
    assert rows(ranked_df) == sorted(
        (
            *row,
            get_position(row, lambda r: (-r[1], r[2])),
            get_position(row, lambda r: r[2]),
            group_sizes[row[0]],
        )
        for row in data
    )


def test_running_aggregates_match_reference_with_duplicate_rows(spark, limits):
    rng = random.Random(2)
    data = [
        (rng.choice("aaabcd"), rng.randrange(30), rng.randrange(-5, 9))
        for _ in range(60)
    ]
    data += [("a", 10, 3)] * 40
    value_col = F.col("value")
    actual_df = with_running_aggregates(
        create_df(spark, data, "key string, time int, value int"),
        ["key"],
        ["time", "value"],
        before={"sum": sum_of(value_col), "max": max_of(value_col)},
        overall={"total": sum_of(value_col)},
    )
    expected_rows = []
    for _, group in groupby(sorted(data), key=lambda row: row[0]):
        group_rows = list(group)
        values = [row[2] for row in group_rows]
        expected_rows += [
            (
                *row,
                sum(values[:i]) if i else None,
                max(values[:i], default=None),
                sum(values),
            )
            for i, row in enumerate(group_rows)
        ]
    assert_same_rows(rows(actual_df), expected_rows)


def test_hot_group_ranking_is_distributed_across_tasks(spark, configure):
    configure(
        {
            MAX_GROUP_ROWS.key: 1_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    ranked_df = with_positions(
        create_skewed_df(spark, 30_000), ["key"], {"place": ["id"]}
    )
    hot_df = ranked_df.filter("key = -1 AND place * 3 = id")
    assert hot_df.count() == 10_000 and get_max_partition_size(hot_df) < 4_000


@pytest.mark.parametrize("n_probes", [30, 600])
def test_hot_bucket_join_returns_each_match_once(spark, configure, n_probes):
    configure({MAX_PAIRING_ROWS.key: 20})
    entries_df = create_skewed_df(spark, 600).withColumnRenamed("id", "b")
    probes_df = entries_df.withColumnRenamed("b", "a").filter(F.col("a") < n_probes)
    hot_buckets = find_hot_buckets(entries_df, ["key"])
    matches_df = join_buckets(
        probes_df, entries_df, ["key"], F.expr("a < b"), hot_buckets
    )
    assert rows(matches_df, "key", "a", "b") == rows(
        probes_df.join(entries_df, "key").filter("a < b")
    )
    assert get_max_partition_size(matches_df) < matches_df.count() / 2


def test_join_with_aggregate_on_join_key_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 30,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = create_skewed_df(spark, 90_000)
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.expr("sum(id * count)"))
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(create_skewed_df(spark, 3_000), ["key"], ["id"], 1_000)
    assert "Partial" in get_final_plan(top_df).partition("Exchange hashpartitioning")[2]
