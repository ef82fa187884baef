"""Small DataFrame helpers shared by every layer."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession


def add_optimizer_barrier(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Move ``columns`` (default: all) to the front and hide their lineage from the optimizer.

    The columns pass through a one-row generator, which preserves the rows and whole-stage codegen.
    This blocks predicate pushdown on them and discards any known partitioning by them.
    """
    barrier_columns = columns or df.columns
    fields = ", ".join(f"`{name}`" for name in barrier_columns)
    other_columns = (f"`{name}`" for name in df.columns if name not in barrier_columns)
    return df.selectExpr(f"inline(array(struct({fields})))", *other_columns)


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After a plain ``withColumns``, Spark inlines a column's expression into every filter on it.
    """
    return add_optimizer_barrier(df.withColumns(columns), list(columns))


def reorder_sort_keys(keys: Sequence[str]) -> list[str]:
    """Reverse keys listed from coarse to fine to speed up sorting.

    Spark resolves most comparisons using only a prefix of the first key, so that key should not
    be a low-cardinality column such as ``cohort``.
    """
    return list(reversed(keys))


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``keep`` to disambiguate a self-join."""
    return df.toDF(*(name if name in keep else name + suffix for name in df.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
