"""Collections of sets that may be very large and shared by many owners.

Sets are deduplicated, so each distinct set is stored and compared once regardless of its number
of owners. Each set is hash-partitioned by item into blocks of bounded size, so that no row or
task has to hold an entire set.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix, with_computed_columns
from trailsift.operators.skew import find_hot_buckets, find_hot_groups, join_skewed
from trailsift.settings import MAX_BLOCK_ITEMS, MAX_PAIRING_ROWS
from trailsift.storage.scratch import materialize

PAIR_SUFFIXES = ("_a", "_b")
SET_PAIR_COLUMNS = ["set_id_a", "size_a", "set_id_b", "size_b"]

# One seed for each 64-bit half of a set's ID.
_ID_SEEDS = (1, 2)


@dataclass(frozen=True)
class SetFamily:
    """Deduplicated sets and the mapping from each owner to its set.

    ``members`` has columns ``owner``, ``set_id`` and ``size``. ``blocks`` has columns ``set_id``,
    ``size``, ``block`` and ``items``. A ``set_id`` is a 128-bit content hash, so it is stable
    across runs.
    """

    members: DataFrame
    blocks: DataFrame

    @property
    def items(self) -> DataFrame:
        """One row of ``set_id``, ``size`` and ``item`` per item of each distinct set."""
        return self.blocks.select("set_id", "size", F.explode("items").alias("item"))

    @property
    def copies(self) -> DataFrame:
        """The owner count (``copies``) per ``set_id``."""
        return self.members.groupBy("set_id").agg(F.count("*").alias("copies"))

    def measure(self, pairs: DataFrame, condition: Column | None = None) -> DataFrame:
        """Add the exact intersection size ``n_common`` to distinct set pairs and filter them.

        Only pairs that satisfy ``condition`` are returned; by default, those that intersect.
        Block counts are powers of two, so each block of the set with more blocks can overlap
        only one block of the other set.
        """
        condition = F.col("n_common") > 0 if condition is None else condition
        block_counts = {
            side: _block_count(self.blocks, "size" + side) for side in PAIR_SUFFIXES
        }
        n_block_pairs = F.greatest(*block_counts.values())
        block_pairs = pairs.select(
            *SET_PAIR_COLUMNS,
            F.explode(F.sequence(F.lit(0), n_block_pairs - 1)).alias("piece"),
        )
        for side, n_blocks in block_counts.items():
            block_pairs = join_skewed(
                block_pairs.withColumn("block" + side, F.col("piece") % n_blocks),
                add_column_suffix(self.blocks.drop("size"), side),
                ["set_id" + side, "block" + side],
            )
        return (
            with_computed_columns(
                block_pairs, n_common=F.size(F.array_intersect("items_a", "items_b"))
            )
            .filter(condition | (n_block_pairs > 1))
            .groupBy(SET_PAIR_COLUMNS)
            .agg(F.sum("n_common").alias("n_common"))
            .filter(condition)
        )

    def owner_pairs(self, pairs: DataFrame) -> DataFrame:
        """Expand set pairs from ``measure`` into owner pairs with ``owner_a < owner_b``.

        The result includes ``size_a``, ``size_b``, ``n_common``, ``n_union`` and ``jaccard``. A
        set paired with itself yields all pairs of its own owners.
        """
        pairs = self._tiles(pairs)
        for side in PAIR_SUFFIXES:
            pairs = pairs.withColumn("owner" + side, F.explode("owners" + side))
        is_ordered = F.col("owner_a") < F.col("owner_b")
        return pairs.filter(
            is_ordered | (F.col("set_id_a") != F.col("set_id_b"))
        ).select(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
            F.when(is_ordered, F.col("size_a"))
            .otherwise(F.col("size_b"))
            .alias("size_a"),
            F.when(is_ordered, F.col("size_b"))
            .otherwise(F.col("size_a"))
            .alias("size_b"),
            "n_common",
            union_size().alias("n_union"),
            jaccard().alias("jaccard"),
        )

    def with_pair_count(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_pairs``, the number of owner pairs that a pair of different sets expands to."""
        for side in PAIR_SUFFIXES:
            pairs = join_skewed(
                pairs, add_column_suffix(self.copies, side), ["set_id" + side]
            )
        pair_counts = pairs.withColumn("n_pairs", F.col("copies_a") * F.col("copies_b"))
        return pair_counts.drop("copies_a", "copies_b")

    def self_pairs(self) -> DataFrame:
        """Pair each multi-owner set with itself, using the output schema of ``measure``."""
        shared_sets = (
            self.members.groupBy("set_id", "size").count().filter(F.col("count") > 1)
        )
        pair_cols = (
            F.col(name).alias(name + side)
            for side in PAIR_SUFFIXES
            for name in ("set_id", "size")
        )
        return shared_sets.select(*pair_cols, F.col("size").alias("n_common"))

    def _tiles(self, pairs: DataFrame) -> DataFrame:
        """Expand each set pair into tiles, one per pair of chunks ``owners_a`` and ``owners_b``.

        A few rows can explode into arbitrarily many owner pairs, which adaptive query execution
        (AQE) cannot anticipate. Large owner groups are therefore split into chunks of bounded
        size, and the tiles are repartitioned across all tasks.
        """
        spark = pairs.sparkSession
        tile_keys = ["set_id_a", "set_id_b"]
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        chunked = self.members.withColumn("chunk", F.lit(0))
        pairs = pairs.withColumns({"chunk" + side: F.lit(0) for side in PAIR_SUFFIXES})
        if hot_sets := find_hot_buckets(self.members, ["set_id"]):
            n_chunks = F.ceil(
                F.coalesce("estimated_rows", F.lit(1)) / MAX_PAIRING_ROWS.get(spark)
            )
            chunked = join_skewed(self.members, hot_sets.sizes, ["set_id"], "left")
            chunked = chunked.withColumn("chunk", F.pmod(F.xxhash64("owner"), n_chunks))
            for side in PAIR_SUFFIXES:
                sizes = add_column_suffix(hot_sets.sizes, side, keep=["estimated_rows"])
                tile_keys.append("chunk" + side)
                pairs = (
                    join_skewed(pairs, sizes, ["set_id" + side], "left")
                    .repartition(n_partitions, *tile_keys[:-1])
                    .withColumn(
                        "chunk" + side, F.explode(F.sequence(F.lit(0), n_chunks - 1))
                    )
                    .drop("estimated_rows")
                )
        chunks = chunked.groupBy("set_id", "chunk").agg(
            F.collect_list("owner").alias("owners")
        )
        for side in PAIR_SUFFIXES:
            pairs = join_skewed(
                pairs,
                add_column_suffix(chunks, side),
                ["chunk" + side, "set_id" + side],
            )
        return pairs.repartition(n_partitions, *tile_keys)


def union_size() -> Column:
    """Return the union size of a set pair from ``size_a``, ``size_b`` and ``n_common``."""
    return F.col("size_a") + F.col("size_b") - F.col("n_common")


def jaccard() -> Column:
    """Return the Jaccard similarity of a set pair: ``n_common`` divided by the union size."""
    return F.col("n_common") / union_size()


def symmetrize_set_pairs(pairs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Emit each pair in both directions as ``set_id``, ``other_set_id`` and ``extra_cols``."""
    directions = (
        F.struct(
            F.col("set_id" + src).alias("set_id"),
            F.col("set_id" + dst).alias("other_set_id"),
        )
        for src, dst in (PAIR_SUFFIXES, PAIR_SUFFIXES[::-1])
    )
    return pairs.select(F.inline(F.array_distinct(F.array(*directions))), *extra_cols)


def item_hashes(item: Column) -> list[Column]:
    """Return two 64-bit item hashes that identify a set when XORed over its distinct items."""
    return [_hash(item, seed) for seed in _ID_SEEDS]


def collect_sets(
    df: DataFrame,
    owner_col: str,
    item_col: str,
    min_size: int = 1,
    stored: bool = False,
) -> SetFamily:
    """Collect each owner's distinct items, keeping owners with at least ``min_size`` of them.

    The input is scanned several times, so it is materialized unless ``stored`` says it already is.
    """
    memberships = df.select(
        F.col(owner_col).alias("owner"), F.col(item_col).alias("item")
    )
    memberships = memberships if stored else materialize(memberships)
    hot_owners = find_hot_groups(memberships, ["owner"])
    if hot_owners is None:
        members, blocks = _collect_small_sets(memberships, min_size)
    else:
        regular_df, hot_df = hot_owners.split(memberships)
        members, blocks = _collect_small_sets(regular_df, min_size)
        hot_members, hot_blocks = _collect_sets_in_blocks(hot_df, min_size)
        members = members.unionByName(hot_members)
        blocks = blocks.unionByName(hot_blocks)
    return SetFamily(members, materialize(blocks.distinct()))


def _collect_small_sets(
    memberships: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build members and blocks in a single shuffle, for owners whose rows fit in one task."""

    def xor_item_hashes(seed: int) -> Column:
        zero = F.lit(0).cast("bigint")
        return F.aggregate(
            "items", zero, lambda acc, item: acc.bitwiseXOR(_hash(item, seed))
        )

    sets = materialize(
        memberships.groupBy("owner")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("size", F.size("items").cast("bigint"))
        .filter(F.col("size") >= min_size)
        .withColumn("set_id", _set_id(*map(xor_item_hashes, _ID_SEEDS)))
    )
    n_blocks = _block_count(sets, "size")
    block_items = F.filter(
        "items", lambda item: _block_index(item, n_blocks) == F.col("block")
    )
    blocks = sets.withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    ).select(
        "set_id",
        "size",
        "block",
        F.when(n_blocks == 1, F.col("items")).otherwise(block_items).alias("items"),
    )
    return sets.select("owner", "set_id", "size"), blocks


def _collect_sets_in_blocks(
    memberships: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build members and blocks for hot owners, counting first to avoid collecting whole sets."""
    deduplicated = materialize(memberships.distinct())
    item = F.col("item")
    members = materialize(
        deduplicated.groupBy("owner")
        .agg(
            _set_id(*map(F.bit_xor, item_hashes(item))).alias("set_id"),
            F.count("*").alias("size"),
        )
        .filter(F.col("size") >= min_size)
    )
    blocks = (
        join_skewed(deduplicated, members, ["owner"])
        .groupBy(
            "set_id",
            "size",
            _block_index(item, _block_count(members, "size")).alias("block"),
        )
        .agg(F.sort_array(F.collect_set(item)).alias("items"))
    )
    return members, blocks


def _hash(item: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), item)


def _set_id(*halves: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))


def _block_count(df: DataFrame, size_col: str) -> Column:
    limit = MAX_BLOCK_ITEMS.get(df.sparkSession)
    return F.expr(
        f"if({size_col} <= {limit}, 1, shiftleft(1, int(ceil(log2({size_col} / {limit})))))"
    )


def _block_index(item: Column, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(item), n_blocks).cast("int")
