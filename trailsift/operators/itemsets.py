"""Frequent itemsets of any size, and association rules with an anchor item as the consequent.

Itemsets are grown from their least frequent item. A *branch* is a row representing the baskets
that contain the itemset ``items`` and whose candidate items for a frequent extension are exactly
those in ``tail``. Baskets with the same branch are merged and tails are pruned at every level, so
both row count and row size shrink quickly. Unlike in MLlib's FP-growth, neither the list of all
frequent items nor an item's conditional tree has to fit in a single process.

Each branch has two counts: ``n`` counts all its baskets, and ``support`` only those that count
towards the minimum support.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix, union_all
from trailsift.operators.cooccurrence import (
    Baskets,
    collect_baskets,
    find_frequent_pairs,
)
from trailsift.operators.skew import join_without_broadcast, join_skewed
from trailsift.storage.scratch import materialize

# All remaining levels are counted in one pass when no tail is longer than _MAX_LISTED_TAIL and
# enumerating the subsets of all tails costs at most _MAX_ENUMERATION_COST times as much as
# counting the next level alone.
_MAX_LISTED_TAIL = 16
_MAX_ENUMERATION_COST = 8


def mine_frequent_itemsets(baskets: Baskets, min_count: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_count`` baskets.

    The output columns are ``items`` (sorted) and the basket count ``n``.
    """
    contents = baskets.contents.withColumn("supports", F.lit(True))
    return _grow_itemsets(
        contents, find_frequent_pairs(baskets, min_count), min_count
    ).drop("support")


def anchor_rules(baskets: Baskets, anchor: str, min_count: int) -> DataFrame:
    """Find rules ``items -> anchor`` with higher confidence than any proper subset of ``items``.

    ``items`` excludes the anchor, and at least ``min_count`` baskets must contain both. The output
    columns are ``items``, ``n``, ``n_with_anchor``, ``confidence`` and ``lift``.
    """
    is_anchor = F.col("item") == anchor
    anchor_baskets = baskets.contents.filter(is_anchor).select(
        "basket", F.lit(True).alias("supports")
    )
    other_items = join_skewed(
        baskets.contents.filter(~is_anchor), anchor_baskets, ["basket"], "left"
    )
    other_items = materialize(other_items.fillna(False, "supports"))
    supporting_baskets = collect_baskets(
        other_items.filter("supports"), "basket", "item"
    )
    singletons = (
        supporting_baskets.catalog.select("item", F.col("n").alias("support"))
        .filter(F.col("support") >= min_count)
        .join(baskets.catalog, "item")
        .select(F.array("item").alias("items"), "n", "support")
    )
    larger_itemsets = _grow_itemsets(
        other_items, find_frequent_pairs(supporting_baskets, min_count), min_count
    )
    frequent_itemsets = materialize(singletons.unionByName(larger_itemsets))

    n_baskets = F.lit(baskets.count())
    n_anchor_baskets = F.lit(anchor_baskets.count())
    rules = frequent_itemsets.filter(_exceeds_confidence(n_anchor_baskets, n_baskets))
    # Prune against subsets with one item removed first, so few rules need the full subset check.
    items = F.col("items")
    immediate_subsets = F.explode(
        F.transform(items, lambda item: F.array_remove(items, item))
    )
    rules = materialize(
        _prune_redundant_rules(
            rules, rules.withColumn("subset", immediate_subsets), frequent_itemsets
        )
    )
    rules = _prune_redundant_rules(
        rules, _with_subsets(rules, "items"), frequent_itemsets
    )

    confidence = F.col("support") / F.col("n")
    return rules.select(
        "items",
        "n",
        F.col("support").alias("n_with_anchor"),
        confidence.alias("confidence"),
        (confidence / F.try_divide(n_anchor_baskets, n_baskets)).alias("lift"),
    )


def _grow_itemsets(contents: DataFrame, pairs: DataFrame, min_count: int) -> DataFrame:
    """Return ``items``, ``n`` and ``support`` of the frequent itemsets, given the frequent pairs."""

    def count_frequent(df: DataFrame, *keys: Column | str) -> DataFrame:
        return _sum_counts_and_support(df, *keys).filter(F.col("support") >= min_count)

    def merge_items(*arrays: Column | str) -> Column:
        return F.sort_array(F.concat(*arrays)).alias("items")

    levels = []
    branches = materialize(_build_initial_branches(contents, pairs))
    while not _can_enumerate_subsets(branches):
        candidates = branches.select(
            "*", F.posexplode("tail").alias("earlier", "item")
        ).select(
            merge_items("items", F.array("item")),
            F.slice("tail", 1, F.col("earlier")).alias("tail"),
            "n",
            "support",
        )
        levels.append(count_frequent(candidates, "items"))
        frequent_extensions = (
            count_frequent(
                candidates.withColumn("item", F.explode("tail")), "items", "item"
            )
            .groupBy("items")
            .agg(F.collect_list("item").alias("viable"))
        )
        pruned = join_without_broadcast(
            candidates, frequent_extensions, ["items"]
        ).withColumn("tail", F.array_intersect("tail", "viable"))
        branches = materialize(
            _sum_counts_and_support(pruned.filter(F.size("tail") > 0), "items", "tail")
        )
    levels.append(
        count_frequent(_with_subsets(branches, "tail"), merge_items("items", "subset"))
    )
    return union_all(levels)


def _build_initial_branches(contents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one branch per item and tail.

    A tail contains only the more frequent items that form a frequent pair with the item, so its
    length does not depend on the basket size.
    """
    directed_pairs = pairs.filter(
        "n_a < n_b OR (n_a = n_b AND item_a < item_b)"
    ).selectExpr("item_a AS item", "item_b AS partner", "-n_b AS rarity")
    basket_items = contents.select("basket", F.col("item").alias("partner"))
    tails = (
        join_without_broadcast(contents, directed_pairs, ["item"])
        .join(basket_items.hint("merge"), ["basket", "partner"], "semi")
        .groupBy("basket", "item", "supports")
        .agg(
            F.sort_array(F.collect_list(F.struct("rarity", "partner")))[
                "partner"
            ].alias("tail")
        )
        .withColumns({"n": F.lit(1), "support": F.col("supports").cast("int")})
    )
    return _sum_counts_and_support(tails, F.array("item").alias("items"), "tail")


def _sum_counts_and_support(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("support").alias("support")
    )


def _can_enumerate_subsets(branches: DataFrame) -> bool:
    tail_length = F.size("tail")
    max_length, enumeration_cost, next_level_cost = branches.agg(
        F.max(tail_length),
        F.sum(F.pow(F.lit(2), tail_length)),
        F.sum(F.pow(tail_length, 2)),
    ).first()
    if max_length is None:
        return True
    return (
        max_length <= _MAX_LISTED_TAIL
        and enumeration_cost <= _MAX_ENUMERATION_COST * next_level_cost
    )


def _with_subsets(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into one row per non-empty ``subset``, preserving element order."""
    masks = F.expr(f"explode(sequence(1L, shiftleft(1L, size({array_col})) - 1))")
    subset = F.expr(f"filter({array_col}, (element, index) -> getbit(mask, index) = 1)")
    return df.withColumn("mask", masks).withColumn("subset", subset).drop("mask")


def _prune_redundant_rules(
    rules: DataFrame, subsets: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Keep only the rules with higher confidence than each of their proper ``subsets``."""
    subset_counts = add_column_suffix(frequent_itemsets, "_rival").withColumnRenamed(
        "items_rival", "subset"
    )
    comparisons = join_without_broadcast(
        subsets.filter(F.size("subset") < F.size("items")), subset_counts, ["subset"]
    )
    redundant = comparisons.filter(
        ~_exceeds_confidence(F.col("support_rival"), F.col("n_rival"))
    )
    return rules.join(redundant.select("items").distinct(), "items", "anti")


def _exceeds_confidence(support: Column, n: Column) -> Column:
    """Check if a row's ``support / n`` exceeds the given ratio, cross-multiplying to stay exact."""
    decimal_type = "decimal(19, 0)"
    return F.col("support").cast(decimal_type) * n.cast(decimal_type) > support.cast(
        decimal_type
    ) * F.col("n").cast(decimal_type)
