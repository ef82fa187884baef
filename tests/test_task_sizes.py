"""Tests that task count scales with input size while rows per task stay bounded."""

import random

from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, get_final_plan, rows
from trailsift.operators.ordering import positions_by_numeric_keys, with_positions
from trailsift.settings import ROWS_PER_TASK


def test_multiple_orderings_use_one_sort_with_bounded_partitions(spark, configure):
    configure({ROWS_PER_TASK.key: 100})
    rng = random.Random(2)
    members = [None, "", "10", "9", "é", "～", "😀", "a"]
    data = [
        (key, member, rng.choice([None, -0.0, 0.0, 1.5]), rng.randrange(3))
        for key in [None, *range(99)]
        for member in members
    ]
    df = create_df(spark, data, "key int, member string, x double, y int")
    sort_keys = {"by_x": [F.col("x")], "by_both": [-F.col("y"), F.col("x")]}
    ranked_df = positions_by_numeric_keys(df, ["key"], "member", sort_keys)
    sort_orders = {
        name: [*numeric_keys, "member"] for name, numeric_keys in sort_keys.items()
    }
    assert_same_rows(
        rows(ranked_df),
        rows(with_positions(df, ["key"], sort_orders), *ranked_df.columns),
    )
    assert get_final_plan(ranked_df).count("Sort [") == 1
    assert (
        max(n for _, n in rows(ranked_df.groupBy(F.spark_partition_id()).count()))
        <= 200
    )
