"""Skew-tolerant ranking and running aggregates within groups of any size.

A window function processes each group in a single task. These operators use a window for groups
that fit in one task and range-partition hot groups by their sort order into *slices*. Each slice
is processed independently and then offset by the totals of preceding slices, so results are exact.

Detecting hot groups scans the input, so it should be materialized. Otherwise pass ``sized_like``:
a materialized DataFrame with some or all of the key columns and at least as many rows per key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import starmap, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailsift.frames import reorder_sort_keys
from trailsift.operators.skew import HotGroups, find_hot_groups, estimate_num_partitions
from trailsift.settings import MAX_GROUP_ROWS, ROWS_PER_TASK
from trailsift.storage.scratch import materialize

Order = Sequence[Column | str]

_SLICES_PER_SHUFFLE_PARTITION = 2


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of ``value``, which is null for empty input."""
    return MergeableAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def max_of(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``, which is null for empty input."""
    return MergeableAggregate(value, F.max, F.greatest)


def xor_of(value: Column) -> MergeableAggregate:
    """Return a mergeable bitwise XOR of ``value``, which is null for empty input."""
    return MergeableAggregate(
        value, F.bit_xor, lambda a, b: F.coalesce(a.bitwiseXOR(b), a, b)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task limits
    its groups to ``k`` rows before the shuffle, so hot groups do not cause skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(reorder_sort_keys(keys)).orderBy(*order)
    )
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= k)


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    orders: Mapping[str, Order],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``group_size`` and, for each named sort order, the row's zero-based rank in its group.

    The sort orders must have no ties.
    """
    hot_groups = _probe_hot_groups(df, keys, sized_like)
    if hot_groups is None:
        return _rank_by_window(df, keys, orders)
    regular_rows, hot_rows = hot_groups.split(df)
    for name, order in orders.items():
        hot_rows = _rank_by_slices(hot_rows, keys, name, order, hot_groups.total_rows)
    return _rank_by_window(regular_rows, keys, orders).unionByName(hot_rows)


def positions_by_numeric_keys(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    sort_keys: Mapping[str, Sequence[Column]],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Rank rows within their groups by many numeric sort orders at once.

    Returns the group keys, ``id_col`` and the columns added by :func:`with_positions`. Sort keys
    are ascending and must be exactly representable as doubles; ``id_col`` breaks ties. Hot groups
    are unpivoted to one narrow row per ID and sort order, so they are sorted only once.
    """
    spark = df.sparkSession
    max_rows = (df if sized_like is None else sized_like).count()

    def rank_regular_groups(groups: DataFrame) -> DataFrame:
        if max_rows > ROWS_PER_TASK.get(spark):
            return _rank_in_buckets(
                groups,
                keys,
                id_col,
                sort_keys,
                estimate_num_partitions(spark, max_rows),
            )
        # Use a window for small inputs to avoid the overhead of starting Python workers.
        orders = {name: [*exprs, id_col] for name, exprs in sort_keys.items()}
        output_cols = [*keys, id_col, *sort_keys, "group_size"]
        return _rank_by_window(groups, keys, orders).select(output_cols)

    hot_groups = _probe_hot_groups(df, keys, sized_like)
    if hot_groups is None:
        return rank_regular_groups(df)

    regular_rows, hot_rows = hot_groups.split(materialize(df))
    sort_fields = [f"number_{i}" for i in range(max(map(len, sort_keys.values())))]

    def build_sort_struct(order_index: int, exprs: Sequence[Column]) -> Column:
        padded = zip_longest(sort_fields, exprs, fillvalue=F.lit(0))
        aliased = (expr.cast("double").alias(name) for name, expr in padded)
        return F.struct(F.lit(order_index).alias("order_no"), *aliased)

    sort_structs = F.array(*starmap(build_sort_struct, enumerate(sort_keys.values())))
    unpivoted = hot_rows.select(*keys, id_col, F.inline(sort_structs))
    n_rows = hot_groups.total_rows * len(sort_keys)
    ranked = _rank_by_slices(
        unpivoted, [*keys, "order_no"], "place", [*sort_fields, id_col], n_rows
    )
    rank_cols = (
        F.max(F.when(F.col("order_no") == order_index, F.col("place"))).alias(name)
        for order_index, name in enumerate(sort_keys)
    )
    pivoted = ranked.groupBy(*keys, id_col, "group_size").agg(*rank_cols)
    return rank_regular_groups(regular_rows).unionByName(pivoted)


def with_row_numbers(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a zero-based global row number. The sort order must have no ties."""
    numbered = with_positions(
        df.withColumn("all", F.lit(0)), ["all"], {output_col: order}
    )
    return numbered.drop("all", "group_size")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over each row's preceding rows (``before``) and whole group (``overall``).

    The relative order of rows that tie in ``order`` is nondeterministic.
    """
    overall = overall or {}
    group_window = Window.partitionBy(reorder_sort_keys(keys))
    agg_cols = {
        **_build_window_aggregates(before, _preceding_rows_window(group_window, order)),
        **_build_window_aggregates(overall, group_window),
    }
    hot_groups = _probe_hot_groups(df, keys, sized_like)
    if hot_groups is None:
        return df.withColumns(agg_cols)

    regular_rows, hot_rows = hot_groups.split(df)
    # A materialized unique row ID lets a long run of duplicate rows be split across slices.
    hot_rows = materialize(
        hot_rows.withColumn("copy_no", F.monotonically_increasing_id())
    )
    sliced = _range_partition(
        hot_rows, keys, [*order, "copy_no"], hot_groups.total_rows
    )
    slice_totals = sliced.groupBy(*keys, "slice").agg(
        *(
            agg.aggregate(agg.value).alias(name)
            for name, agg in {**before, **overall}.items()
        )
    )
    preceding_slices = _preceding_rows_window(group_window, ["slice"])
    cross_slice_totals = slice_totals.select(
        *keys,
        "slice",
        *(
            before[name].aggregate(name).over(preceding_slices).alias(f"carried_{name}")
            for name in before
        ),
        *(
            overall[name].aggregate(name).over(group_window).alias(name)
            for name in overall
        ),
    )
    slice_window = _preceding_rows_window(
        Window.partitionBy("slice", *keys), ["serial"]
    )
    hot_rows = (
        sliced.withColumns(_build_window_aggregates(before, slice_window))
        .join(materialize(cross_slice_totals), [*keys, "slice"])
        .withColumns(
            {
                name: before[name].combine(F.col(f"carried_{name}"), F.col(name))
                for name in before
            }
        )
    )
    return regular_rows.withColumns(agg_cols).unionByName(
        hot_rows.select(*df.columns, *agg_cols)
    )


def _probe_hot_groups(
    df: DataFrame, keys: Sequence[str], sized_like: DataFrame | None
) -> HotGroups | None:
    probe = df if sized_like is None else sized_like
    return find_hot_groups(probe, [key for key in keys if key in probe.columns])


def _rank_by_window(
    df: DataFrame, keys: Sequence[str], orders: Mapping[str, Order]
) -> DataFrame:
    group_window = Window.partitionBy(reorder_sort_keys(keys))
    rank_cols = {
        name: F.row_number().over(group_window.orderBy(*order)).cast("bigint") - 1
        for name, order in orders.items()
    }
    return df.withColumns({**rank_cols, "group_size": F.count("*").over(group_window)})


def _rank_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    sort_keys: Mapping[str, Sequence[Column]],
    n_buckets: int,
) -> DataFrame:
    """Hash-partition groups into buckets and rank each bucket by all sort orders in one task.

    Using one window per sort order would sort and buffer another copy of the task's rows for each.
    """
    sort_exprs = {
        name: {f"{name}_{i}": expr.cast("double") for i, expr in enumerate(order)}
        for name, order in sort_keys.items()
    }
    sort_fields = {name: list(order) for name, order in sort_exprs.items()}

    def sort_ascending(table: pa.Table, names: Sequence[str]) -> pa.Table:
        return table.sort_by(
            [(name, "ascending") for name in names], null_placement="at_start"
        )

    def rank_bucket(bucket: pa.Table) -> pa.Table:
        bucket = sort_ascending(bucket, [*keys, id_col])
        group_counts = bucket.group_by(keys, use_threads=False).aggregate(
            [([], "count_all")]
        )
        sizes = sort_ascending(group_counts, keys)["count_all"].to_numpy()
        group_offsets = np.repeat(sizes.cumsum() - sizes, sizes)
        ranked = bucket.select([*keys, id_col])
        for name, order in sort_fields.items():
            values = (
                bucket[field].fill_null(-np.inf).to_numpy() for field in reversed(order)
            )
            ranks = np.empty_like(group_offsets)
            # The sort is stable, so ties remain ordered by id_col.
            ranks[np.lexsort((*values, group_offsets))] = (
                np.arange(len(group_offsets)) - group_offsets
            )
            ranked = ranked.append_column(name, pa.array(ranks))
        return ranked.append_column("group_size", pa.array(np.repeat(sizes, sizes)))

    projected = df.select(
        *keys,
        id_col,
        *(
            expr.alias(field)
            for order in sort_exprs.values()
            for field, expr in order.items()
        ),
        F.pmod(F.hash(*keys), F.lit(n_buckets)).alias("bucket"),
    )
    output_dtypes = df.select(*keys, id_col).dtypes + [
        (n, "bigint") for n in (*sort_keys, "group_size")
    ]
    buckets = projected.repartitionById(n_buckets, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        rank_bucket, ", ".join(f"`{name}` {dtype}" for name, dtype in output_dtypes)
    )


def _rank_by_slices(
    hot_rows: DataFrame, keys: Sequence[str], output_col: str, order: Order, n_rows: int
) -> DataFrame:
    sliced = _range_partition(hot_rows, keys, order, n_rows)
    group_window = Window.partitionBy(reorder_sort_keys(keys))
    slice_totals = sliced.groupBy(*keys, "slice").agg(
        F.count("*").alias("n"), F.min("serial").alias("first_serial")
    )
    n_preceding = F.coalesce(
        F.sum("n").over(_preceding_rows_window(group_window, ["slice"])), F.lit(0)
    )
    offsets = slice_totals.select(
        *keys,
        "slice",
        (n_preceding - F.col("first_serial")).alias("shift"),
        F.sum("n").over(group_window).alias("group_size"),
    )
    return (
        sliced.drop("group_size")
        .join(materialize(offsets), [*keys, "slice"])
        .withColumn(output_col, F.col("serial") + F.col("shift"))
        .drop("slice", "serial", "shift")
    )


def _build_window_aggregates(
    aggregates: Mapping[str, MergeableAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }


def _preceding_rows_window(group_window: WindowSpec, order: Order) -> WindowSpec:
    return group_window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _range_partition(
    hot_rows: DataFrame, keys: Sequence[str], order: Order, n_rows: int
) -> DataFrame:
    """Range-partition and sort the rows, adding ``slice`` and ``serial``.

    ``slice`` is the partition ID, which increases with the sort order, and ``serial`` is a row ID
    that is consecutive within a slice. Range boundaries are resampled each time the plan runs, so
    the result is materialized before use.
    """
    spark = hot_rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_slices = 1 + 2 * n_rows // MAX_GROUP_ROWS.get(spark)
    n_slices = min(target_slices, _SLICES_PER_SHUFFLE_PARTITION * shuffle_partitions)
    ordered = hot_rows.repartitionByRange(n_slices, *keys, *order).sortWithinPartitions(
        *keys, *order
    )
    return materialize(
        ordered.withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
