"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import add_optimizer_barrier, reorder_sort_keys
from trailsift.settings import (
    MAX_GROUP_ROWS,
    MAX_PAIRING_ROWS,
    ROWS_PER_TASK,
    IntSetting,
)
from trailsift.storage.scratch import materialize

_SAMPLED_ROWS_AT_LIMIT = 40

# Below this row count, a separate task is not worth the overhead, even on an idle core.
_MIN_ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class HotGroups:
    """Groups too large for one task; ``sizes`` holds their ``keys`` and ``estimated_rows``."""

    keys: list[str]
    sizes: DataFrame
    total_rows: int

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        hot_keys = self.sizes.select(self.keys)
        regular_df, hot_df = (
            join_skewed(df, hot_keys, self.keys, how) for how in ("anti", "semi")
        )
        return regular_df.select(df.columns), hot_df.select(df.columns)


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], limit: IntSetting = MAX_GROUP_ROWS
) -> HotGroups | None:
    """Return the groups estimated to exceed ``limit`` rows, or ``None`` if there are none.

    This scans ``df`` once, and again if any group is hot, so it should be materialized. The
    estimate comes from a sample and only affects how the work is partitioned.
    """
    max_rows = limit.get(df.sparkSession)
    sample_rate = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    sizes = (
        df.select(*keys)
        .sample(sample_rate, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / sample_rate).cast("bigint").alias("estimated_rows"))
        .filter(F.col("estimated_rows") > max_rows)
    )
    ((total_rows,),) = sizes.agg(F.sum("estimated_rows")).collect()
    return HotGroups(list(keys), materialize(sizes), total_rows) if total_rows else None


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that scales with ``n_rows`` to keep partition size bounded."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    # Use at least two, because Spark runs a union of single-partition inputs as one task.
    return max(2, parallelism, ceil(n_rows / ROWS_PER_TASK.get(spark)))


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, which may be skewed on any key, to a ``lookup`` with few rows per key.

    Spark broadcasts a side that it estimates to be small. Otherwise adaptive query execution (AQE)
    splits the skewed partitions, but only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Optimizer barriers on the join keys
    ensure both, even when ``lookup`` has just been aggregated by those keys.
    """
    return add_optimizer_barrier(
        df.join(add_optimizer_barrier(lookup, keys), reorder_sort_keys(keys), how), keys
    )


def join_without_broadcast(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_skewed`, but force a sort-merge join so neither side is broadcast.

    Spark estimates a side's size from its source files, which greatly underestimates the driver
    and task memory needed for exploded or highly compressed data.
    """
    return join_skewed(df, lookup.hint("merge"), keys, how)


def find_hot_buckets(entries: DataFrame, keys: Sequence[str]) -> HotGroups | None:
    """Find the buckets of materialized ``entries`` with too many rows to pair in one task."""
    return find_hot_groups(entries, keys, MAX_PAIRING_ROWS)


def join_buckets(
    probes: DataFrame,
    entries: DataFrame,
    keys: Sequence[str],
    condition: Column,
    hot_buckets: HotGroups | None,
) -> DataFrame:
    """Join ``probes`` to ``entries`` on the bucket ``keys`` and filter by ``condition``.

    The cost of a many-to-many join is quadratic in bucket size, which AQE cannot detect from
    partition bytes. The ``hot_buckets`` of ``entries`` are therefore salted into grids of tiles
    that are joined independently; every match falls in exactly one tile. No bucket should have
    many more probes than entries.
    """
    if hot_buckets is None:
        return probes.join(entries, list(keys)).filter(condition)

    spark = entries.sparkSession
    groups_by_salt_col = {
        "probe_tile": find_hot_buckets(probes, keys),
        "entry_tile": hot_buckets,
    }
    salted_keys = [
        *keys,
        *(salt_col for salt_col, groups in groups_by_salt_col.items() if groups),
    ]
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.coalesce(
        F.ceil(F.col("estimated_rows") / MAX_PAIRING_ROWS.get(spark)), F.lit(1)
    )

    def add_salts(df: DataFrame, own_salt_col: str) -> DataFrame:
        """Salt each row by hash on its own side and replicate it across the other side's salts."""
        hash_salt = F.pmod(F.xxhash64(*df.columns), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        for salt_col, groups in groups_by_salt_col.items():
            if groups:
                with_sizes = join_skewed(df, groups.sizes, keys, "left")
                df = with_sizes.withColumn(
                    salt_col, hash_salt if salt_col == own_salt_col else all_salts
                )
                df = df.drop("estimated_rows")
        return df.repartition(n_partitions, *salted_keys)

    matches = add_salts(probes, "probe_tile").join(
        add_salts(entries, "entry_tile").hint("merge"), salted_keys
    )
    return matches.filter(condition).drop(*groups_by_salt_col)
