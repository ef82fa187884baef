"""Exact item co-occurrence counts for baskets of any size.

A *narrow* basket, one of bounded size, is exploded into item pairs directly. The pairs of a *wide*
basket, such as a crawler's, are never enumerated. Instead, each item is mapped to the set of wide
baskets that contain it. Items with equal sets form an equivalence class, and a set overlap join of
the classes finds the pairs that are frequent in wide baskets alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix
from trailsift.operators.ordering import top_per_group
from trailsift.operators.setjoin import find_overlapping_sets
from trailsift.operators.sets import (
    SET_PAIR_COLUMNS,
    PAIR_SUFFIXES,
    SetFamily,
    symmetrize_set_pairs,
    collect_sets,
)
from trailsift.operators.skew import find_hot_buckets, join_skewed
from trailsift.storage.scratch import materialize


@dataclass(frozen=True)
class Baskets:
    """Materialized basket contents and their item catalog.

    ``contents`` has the distinct ``basket`` and ``item`` rows. ``catalog`` has one row per
    ``item`` with ``n``, its basket count, and ``code``, a compact surrogate key.
    """

    contents: DataFrame
    catalog: DataFrame

    def count(self) -> int:
        """Return the number of distinct baskets."""
        return self.contents.select("basket").distinct().count()


def collect_baskets(df: DataFrame, basket_col: str, item_col: str) -> Baskets:
    """Deduplicate and materialize the basket-item rows, and build the item catalog."""
    basket_items = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    )
    contents = materialize(basket_items.distinct())
    counts = contents.groupBy("item").agg(F.count("*").alias("n"))
    catalog = materialize(counts.withColumn("code", F.monotonically_increasing_id()))
    return Baskets(contents, catalog)


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_count`` baskets, in both directions.

    The columns are ``item_a``, ``n_a``, ``item_b``, ``n_b`` and ``n_both``.
    """
    return _count_pairs(baskets, min_count, partners=None)


def find_top_cooccurring_items(baskets: Baskets, min_count: int, k: int) -> DataFrame:
    """Return each item's top ``k`` pairs from :func:`find_frequent_pairs`, with their ``position``.

    Partners are ranked by descending co-occurrence count, then by ascending frequency and name.
    """
    pairs = _count_pairs(baskets, min_count, partners=k)
    return top_per_group(pairs, ["item_a"], _cooccurrence_order(), k)


def _cooccurrence_order() -> list[Column | str]:
    return [F.desc("n_both"), "n_b", "item_b"]


def _count_pairs(baskets: Baskets, min_count: int, partners: int | None) -> DataFrame:
    """Count frequent pairs, pruning some that rank outside an item's top ``partners``, if set."""
    catalog = baskets.catalog.filter(F.col("n") >= min_count)
    encoded = join_skewed(baskets.contents, catalog, ["item"]).select("basket", "code")
    wide_baskets = find_hot_buckets(baskets.contents, ["basket"])
    if wide_baskets is None:
        pairs = _symmetrize_pairs(
            _count_narrow_basket_pairs(encoded).filter(F.col("n_both") >= min_count)
        )
    else:
        narrow, wide = wide_baskets.split(encoded)
        basket_sets = collect_sets(wide, "code", "basket")
        total_counts = _add_wide_counts(
            _count_narrow_basket_pairs(narrow), basket_sets, min_count
        )
        pairs = (
            _symmetrize_pairs(total_counts)
            .unionByName(
                _count_wide_basket_pairs(basket_sets, catalog, min_count, partners)
            )
            .groupBy("code_a", "code_b")
            .agg(F.max("n_both").alias("n_both"))
        )
    for suffix in PAIR_SUFFIXES:
        pairs = join_skewed(
            pairs, add_column_suffix(catalog, suffix), ["code" + suffix]
        )
    return pairs.select("item_a", "n_a", "item_b", "n_b", "n_both")


def _count_narrow_basket_pairs(encoded: DataFrame) -> DataFrame:
    """Compute ``n_both`` for ``code_a < code_b`` over narrow baskets, with map-side aggregation."""
    return (
        encoded.groupBy("basket")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .select("codes", F.posexplode("codes").alias("smaller", "code_b"))
        .select(
            F.explode(F.slice("codes", 1, F.col("smaller"))).alias("code_a"), "code_b"
        )
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("n_both"))
    )


def _add_wide_counts(
    pairs: DataFrame, basket_sets: SetFamily, min_count: int
) -> DataFrame:
    """Add wide-basket co-occurrences to the narrow-basket counts and keep the frequent pairs."""
    members = basket_sets.members.withColumnRenamed("owner", "code")
    for suffix in PAIR_SUFFIXES:
        pairs = join_skewed(
            pairs, add_column_suffix(members, suffix), ["code" + suffix], "left"
        )
    max_overlap = F.least(
        *(F.coalesce("size" + suffix, F.lit(0)) for suffix in PAIR_SUFFIXES)
    )
    candidates = materialize(pairs.filter(F.col("n_both") + max_overlap >= min_count))
    overlaps = basket_sets.measure(
        candidates.select(SET_PAIR_COLUMNS).dropna().distinct()
    )
    total = F.col("n_both") + F.coalesce("n_common", F.lit(0))
    return (
        join_skewed(
            candidates.filter(max_overlap > 0), overlaps, SET_PAIR_COLUMNS, "left"
        )
        .unionByName(candidates.filter(max_overlap == 0), allowMissingColumns=True)
        .select("code_a", "code_b", total.alias("n_both"))
        .filter(F.col("n_both") >= min_count)
    )


def _count_wide_basket_pairs(
    basket_sets: SetFamily, catalog: DataFrame, min_count: int, partners: int | None
) -> DataFrame:
    """Return the pairs that are frequent in the wide baskets alone, in both directions."""
    members = basket_sets.members.select("set_id", F.col("owner").alias("code"))
    partner_items = add_column_suffix(
        members.join(catalog, "code"), "_b"
    ).withColumnRenamed("set_id_b", "other_set_id")
    overlaps = find_overlapping_sets(basket_sets, min_count).unionByName(
        basket_sets.self_pairs()
    )
    set_pairs = symmetrize_set_pairs(
        overlaps, F.col("n_common").alias("n_both")
    ).filter(F.col("n_both") >= min_count)
    if partners is None:
        matches = join_skewed(partner_items, set_pairs, ["other_set_id"])
    else:
        # Items in a class differ only in the tie-breaker. Keep one extra to allow for the self-pair.
        top_items = top_per_group(
            partner_items, ["other_set_id"], _cooccurrence_order()[1:], partners + 1
        )
        matches = join_skewed(set_pairs, top_items, ["other_set_id"])
        matches = top_per_group(
            matches, ["set_id"], _cooccurrence_order(), partners + 1
        )
    pairs = join_skewed(
        members.withColumnRenamed("code", "code_a"), matches, ["set_id"]
    )
    return pairs.filter(F.col("code_a") != F.col("code_b")).select(
        "code_a", "code_b", "n_both"
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, code_a, code_b, code_b, code_a) AS (code_a, code_b)", "n_both"
    )
