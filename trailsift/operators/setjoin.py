"""Exact set similarity joins using prefix filtering.

Items are ordered by ascending frequency. A set's *suffix* at an item is that item and all later
ones; ``rest`` holds the suffix's hash and ``reach`` its length. The overlap of two sets is at most
the smaller suffix length at their first shared item. Only items with a long enough suffix, which
are a set's rarest, are needed as join keys, so very frequent items generate no candidates.

Most candidate pairs have little else in common. A *bitmap filter* therefore hashes each suffix item
to one of 128 parity bits and flips it. The Hamming distance of two bitmaps is a lower bound on the
number of differing items, which prunes most pairs within the join, before any shuffle or scoring.

A cluster of near duplicates, such as a shared core plus a few unique items per set, still makes the
core's first item a hot key. But sets with the same size and suffix are interchangeable there: each
is at least as similar to a third set as any other that first matches it on this item. A search that
does not need every pair can therefore keep a few *representatives* (``envoys``) and remain exact.

If each set in a cluster lacks a different part of the core, no item is rare and no two suffixes are
equal. Within such a group, sets are instead joined on their *differences* from the group's majority
items: their extra and missing items. Sets that share no difference match on a final sentinel
difference, where all sets with equal counts are interchangeable. Groups are either supplied by the
caller or inferred from the sets that share hot items.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008, and
Sandes, Teodoro and Melo, "Bitmap filter: Speeding up exact set similarity joins", 2020.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix
from trailsift.operators.ordering import (
    MergeableAggregate,
    sum_of,
    top_per_group,
    with_running_aggregates,
    xor_of,
)
from trailsift.operators.sets import SET_PAIR_COLUMNS, SetFamily, item_hashes
from trailsift.operators.skew import (
    HotGroups,
    find_hot_buckets,
    join_buckets,
    join_skewed,
)
from trailsift.storage.scratch import materialize

# Similarity thresholds, in percent, that the top-k search tries in order. The strict ones are only
# worth trying with at least _SETS_PER_PAIR_FOR_STRICT sets per requested pair.
_STRICT_THRESHOLDS = (99, 98, 96, 93)
_THRESHOLDS = (90, 70, 50, 30, 10, 0)
_SETS_PER_PAIR_FOR_STRICT = 20

_PARITY_COLUMNS = ("parity_0", "parity_1")


@dataclass(frozen=True)
class _Crowds:
    """Clusters of sets that share hot items. Clustering quality affects only performance.

    ``groups`` has ``set_id`` and ``group``. Each hot item is also assigned to a group, and
    ``insiders`` has the ``item`` and ``set_id`` of prefix entries where both are in the same group.
    """

    groups: DataFrame
    insiders: DataFrame

    @classmethod
    def find(cls, prefixes: DataFrame, crowded: HotGroups) -> "_Crowds":
        """Label each set with its rarest hot item, then relabel items and sets by plurality."""
        _, hot_entries = crowded.split(prefixes.select("set_id", "item", "reach"))
        most_common_group = F.mode("group", deterministic=True).alias("group")
        initial_groups = hot_entries.groupBy("set_id").agg(
            F.max_by("item", "reach").alias("group")
        )
        item_groups = materialize(
            join_skewed(hot_entries, initial_groups, ["set_id"])
            .groupBy("item")
            .agg(most_common_group)
        )
        votes = join_skewed(hot_entries, item_groups, ["item"])
        groups = materialize(votes.groupBy("set_id").agg(most_common_group))
        clustered_entries = join_skewed(votes, groups, ["group", "set_id"], "semi")
        return cls(groups, materialize(clustered_entries.select("item", "set_id")))

    def inside(self, prefixes: DataFrame) -> DataFrame:
        """Return prefix entries that need no self-join, as the within-group join covers them."""
        return join_skewed(prefixes, self.insiders, self.insiders.columns, "semi")

    def outside(self, prefixes: DataFrame) -> DataFrame:
        """Return the prefix entries not selected by :meth:`inside`."""
        return join_skewed(prefixes, self.insiders, self.insiders.columns, "anti")


def find_similar_sets(family: SetFamily, threshold: Fraction) -> DataFrame:
    """Return all scored pairs of distinct sets with Jaccard similarity at least ``threshold``."""
    prefixes = materialize(
        _with_overlap_bound(family).filter(_in_prefix(threshold)).drop("rest")
    )
    return _verify_candidates(
        family,
        _join_on_prefixes(prefixes, _find_hot_items(prefixes), threshold),
        threshold,
    )


def index_entries(
    family: SetFamily, item_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build prefix index entries with ``set_id``, ``size``, ``item``, ``reach`` and parity bitmaps.

    ``item_counts`` has a frequency ``count`` for every ``item``. Entries built at different times
    are compatible if no count has changed; the accuracy of the counts affects only performance.
    """
    prefixes = _with_overlap_bound(family, item_counts).filter(_in_prefix(threshold))
    return prefixes.select("set_id", "size", "item", "reach", *_PARITY_COLUMNS)


def find_index_candidates(
    probes: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct candidate pairs from stored :func:`index_entries` with at least one set in
    ``probes``, which must be a subset of those entries."""
    probes = _as_whole_set_entries(probes)
    entries = _as_whole_set_entries(entries)
    return _join_on_prefixes(
        entries, _find_hot_items(entries), threshold, probes
    ).distinct()


def verified(
    family: SetFamily, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Score deduplicated candidate pairs, and keep those that overlap and meet ``threshold``."""
    overlap = F.col("n_common")
    summed_sizes = F.col("size_a") + F.col("size_b")
    return family.measure(
        candidates,
        (overlap > 0) & _meets_jaccard_threshold(overlap, summed_sizes, threshold),
    )


def find_representative_pairs(
    family: SetFamily, threshold: Fraction, envoys: int
) -> DataFrame:
    """Return a subset of :func:`find_similar_sets` that preserves its connected components and
    each set's top ``envoys - 1`` matches, with ties going to the set with the smaller owner.
    """

    def generate_candidates(entries: DataFrame, is_grouped: bool) -> DataFrame:
        prefixes = materialize(entries.filter(_in_prefix(threshold)))
        if not (hot_items := _find_hot_items(prefixes)):
            return _join_on_prefixes(prefixes, None, threshold)
        probes = _prune_hot_prefixes(
            family, prefixes, hot_items, envoys, largest_owners=False
        )
        if is_grouped or not (remaining_hot_items := _find_hot_items(probes)):
            return _join_on_prefixes(prefixes, hot_items, threshold, probes)
        clusters = _Crowds.find(prefixes, remaining_hot_items)
        clustered_probes = materialize(clusters.inside(probes))
        unclustered_entries = materialize(
            clusters.outside(remaining_hot_items.split(prefixes)[1])
        )
        return (
            _join_on_prefixes(
                prefixes, hot_items, threshold, materialize(clusters.outside(probes))
            )
            .union(
                _join_on_prefixes(
                    clustered_probes,
                    remaining_hot_items,
                    threshold,
                    unclustered_entries,
                )
            )
            .union(
                generate_candidates(
                    _differences_with_overlap_bound(family, clusters.groups),
                    is_grouped=True,
                )
            )
        )

    return _verify_candidates(
        family,
        generate_candidates(_with_overlap_bound(family), is_grouped=False),
        threshold,
    )


def find_most_similar_sets(
    family: SetFamily, k: int, groups: DataFrame | None = None
) -> DataFrame:
    """Return scored pairs of distinct sets that cover the ``k`` most similar pairs of their owners,
    with ties going to the larger owners.

    If ``groups`` (``set_id``, ``group``) is given, only sets in the same group are paired. The
    threshold is lowered until ``k`` pairs meet it, so larger inputs need fewer iterations.
    """
    # Two representatives ranked a and b are always outranked by about a * b / 2 other pairs.
    within_rank_bound = F.col("place_a") * F.col("place_b") <= 2 * k

    def generate_candidates(
        prefixes: DataFrame, threshold: Fraction, is_grouped: bool
    ) -> DataFrame:
        if hot_items := _find_hot_items(prefixes):
            # k representatives form at least k pairs, provided that k >= 3.
            prefixes = _prune_hot_prefixes(
                family, prefixes, hot_items, max(k, 3), largest_owners=True
            )
            hot_items = _find_hot_items(prefixes)
        if is_grouped or not hot_items:
            return _join_on_prefixes(
                prefixes, hot_items, threshold, only=within_rank_bound
            )
        clusters = _Crowds.find(prefixes, hot_items)
        unclustered_entries = materialize(clusters.outside(prefixes))
        differences = _differences_with_overlap_bound(family, clusters.groups).filter(
            _in_prefix(threshold)
        )
        cluster_pairs = generate_candidates(
            materialize(differences), threshold, is_grouped=True
        )
        return _join_on_prefixes(
            prefixes, hot_items, threshold, unclustered_entries, within_rank_bound
        ).union(cluster_pairs)

    entries = (
        _with_overlap_bound(family)
        if groups is None
        else _differences_with_overlap_bound(family, groups)
    )
    entries = materialize(entries)
    use_strict_thresholds = family.blocks.count() >= _SETS_PER_PAIR_FOR_STRICT * k
    for percent in (_STRICT_THRESHOLDS if use_strict_thresholds else ()) + _THRESHOLDS:
        threshold = Fraction(percent, 100)
        candidates = generate_candidates(
            entries.filter(_in_prefix(threshold)), threshold, groups is not None
        )
        pairs = materialize(
            family.with_pair_count(_verify_candidates(family, candidates, threshold))
        )
        if (pairs.agg(F.sum(F.least("n_pairs", F.lit(k)))).first()[0] or 0) >= k:
            break
    return pairs.drop("n_pairs")


def find_overlapping_sets(family: SetFamily, min_overlap: int) -> DataFrame:
    """Return all scored pairs of distinct sets that share at least ``min_overlap`` items."""
    entries = _with_overlap_bound(family).drop("rest", *_PARITY_COLUMNS)
    prefixes = materialize(entries.filter(F.col("reach") >= min_overlap))
    sides = (add_column_suffix(prefixes, side, keep=["item"]) for side in ("_a", "_b"))
    matches = join_buckets(*sides, ["item"], _a_is_smaller(), _find_hot_items(prefixes))
    return family.measure(
        matches.select(SET_PAIR_COLUMNS).distinct(), F.col("n_common") >= min_overlap
    )


def _with_overlap_bound(
    family: SetFamily, item_counts: DataFrame | None = None
) -> DataFrame:
    """Return ``set_id``, ``size``, ``item`` and the suffix's length (``reach``), hash (``rest``)
    and parity bitmaps for items in ``item_counts``, by default those found in multiple sets.
    """
    items = family.items
    hashes = item_hashes(F.col("item"))
    if item_counts is None:
        item_counts = items.groupBy("item").count().filter(F.col("count") > 1)
    digests = {f"digest_{index}": xor_of(value) for index, value in enumerate(hashes)}
    cumulative = with_running_aggregates(
        join_skewed(items, item_counts, ["item"]),
        ["set_id"],
        [F.desc("count"), "item"],
        before={"commoner": sum_of(F.lit(1)), **digests, **_parity_aggregates()},
        sized_like=items,
    )
    suffix_length = (F.coalesce("commoner", F.lit(0)) + 1).alias("reach")
    suffix_hash = F.struct(*digests).alias("rest")
    return _as_whole_set_entries(
        cumulative.select(
            "set_id", "size", "item", suffix_length, suffix_hash, *_PARITY_COLUMNS
        )
    )


def _parity_aggregates() -> dict[str, MergeableAggregate]:
    """Build one XOR aggregate per bitmap word; each ``item`` flips the bit selected by its hash."""
    bit = f"pmod(hash(item), {64 * len(_PARITY_COLUMNS)})"
    return {
        name: xor_of(
            F.expr(f"if({bit} DIV 64 = {word}, shiftleft(1L, {bit} % 64), 0L)")
        )
        for word, name in enumerate(_PARITY_COLUMNS)
    }


def _as_whole_set_entries(entries: DataFrame) -> DataFrame:
    """Add defaults for ``place`` (representative rank) and ``lacking`` (used for differences)."""
    return entries.selectExpr("*", "0 AS lacking", "1L AS place")


def _differences_with_overlap_bound(family: SetFamily, groups: DataFrame) -> DataFrame:
    """Like :func:`_with_overlap_bound`, for each set's differences from its group's majority items.

    At the first difference that two sets share, all rarer differences are mismatches. ``reach`` is
    the set's size minus the extra items among those, and ``lacking`` counts the missing items.
    """
    actual_items = join_skewed(family.items, groups, ["set_id"])
    item_counts = join_skewed(
        actual_items.groupBy("group", "item").agg(F.count("*").alias("holders")),
        groups.groupBy("group").count(),
        ["group"],
    )
    majority_items = materialize(
        item_counts.filter("2 * holders > count").select("group", "item")
    )
    set_sizes = groups.join(family.blocks.select("set_id", "size").distinct(), "set_id")
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expected_items = join_skewed(
        set_sizes.repartition(n_partitions, "set_id"), majority_items, ["group"]
    )
    # Items that are both present and expected cancel out. The null item is the sentinel difference.
    differences = materialize(
        actual_items.withColumn("sign", F.lit(1))
        .unionByName(expected_items.withColumn("sign", F.lit(-1)))
        .groupBy("set_id", "size", "group", "item")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
        .unionByName(set_sizes.withColumn("sign", F.lit(0)), allowMissingColumns=True)
    )
    difference_counts = differences.groupBy("group", "item").count()
    token = F.struct("group", "item")
    difference_flags = {
        "extra": F.expr("int(sign > 0)"),
        "lacked": F.expr("int(sign < 0)"),
    }
    hashes = item_hashes(F.col("item"))
    digests = {f"digest_{index}": xor_of(value) for index, value in enumerate(hashes)}
    cumulative = with_running_aggregates(
        join_skewed(
            differences.withColumn("item", token),
            difference_counts.select(token.alias("item"), "count"),
            ["item"],
        ),
        ["group", "set_id"],
        [F.desc("count"), "item"],
        before={
            f"commoner_{name}": sum_of(flag) for name, flag in difference_flags.items()
        }
        | digests
        | _parity_aggregates(),
        overall={
            f"all_{name}": sum_of(flag) for name, flag in difference_flags.items()
        },
        sized_like=differences,
    )
    n_extra, n_missing = (
        F.col(f"all_{name}") - F.coalesce(f"commoner_{name}", F.lit(0)) - flag
        for name, flag in difference_flags.items()
    )
    return cumulative.filter("count > 1").select(
        "set_id",
        "size",
        "item",
        (F.col("size") - n_extra).alias("reach"),
        F.struct(*digests).alias("rest"),
        *_PARITY_COLUMNS,
        n_missing.alias("lacking"),
        F.expr("1L AS place"),
    )


def _find_hot_items(prefixes: DataFrame) -> HotGroups | None:
    return find_hot_buckets(prefixes, ["item"])


def _prune_hot_prefixes(
    family: SetFamily,
    prefixes: DataFrame,
    crowded: HotGroups,
    envoys: int,
    largest_owners: bool,
) -> DataFrame:
    """Prune the prefix entries of hot items to ``envoys`` representatives per group of
    interchangeable sets, keeping those with the largest or smallest owners."""
    regular_entries, hot_entries = crowded.split(prefixes)
    owner_agg, sort_order = (F.max, F.desc) if largest_owners else (F.min, F.asc)
    set_owners = family.members.groupBy("set_id").agg(owner_agg("owner").alias("owner"))
    hot_with_owner = join_skewed(hot_entries, set_owners, ["set_id"])
    equivalence_keys = ["item", "size", "lacking", "rest"]
    representatives = top_per_group(
        hot_with_owner, equivalence_keys, [sort_order("owner")], envoys, "place"
    )
    return materialize(
        regular_entries.unionByName(representatives.select(prefixes.columns))
    )


def _join_on_prefixes(
    prefixes: DataFrame,
    crowded: HotGroups | None,
    threshold: Fraction,
    probes: DataFrame | None = None,
    only: Column | bool = True,
) -> DataFrame:
    """Return candidate pairs, with one row per match in ``prefixes``. If ``probes`` is given, one
    side of each match must be a probe. ``only`` is an additional join condition."""
    summed_sizes = F.col("size_a") + F.col("size_b")
    # A null parity bitmap imposes no bound.
    hamming_distance = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in _PARITY_COLUMNS
    )
    parity_bound = (
        f"(reach_a - lacking_b + reach_b - lacking_a - ({hamming_distance})) DIV 2"
    )
    max_overlap = F.expr(
        f"least(reach_a - lacking_b, reach_b - lacking_a, {parity_bound})"
    )
    join_condition = (
        _a_is_smaller()
        & _meets_jaccard_threshold(max_overlap, summed_sizes, threshold)
        & only
    )

    def as_smaller_side(entries: DataFrame) -> DataFrame:
        # The smaller set needs at least the overlap that it would need with a set of its own size.
        short_prefixes = entries.filter(
            _meets_jaccard_threshold(F.col("reach"), 2 * F.col("size"), threshold)
        )
        return add_column_suffix(short_prefixes.drop("rest"), "_a", keep=["item"])

    def as_larger_side(entries: DataFrame) -> DataFrame:
        return add_column_suffix(entries.drop("rest"), "_b", keep=["item"])

    def join_on_item(probe_side: DataFrame, index_side: DataFrame) -> DataFrame:
        return join_buckets(
            probe_side, index_side, ["item"], join_condition, crowded
        ).select(SET_PAIR_COLUMNS)

    if probes is None:
        return join_on_item(as_smaller_side(prefixes), as_larger_side(prefixes))
    return join_on_item(as_smaller_side(probes), as_larger_side(prefixes)).union(
        join_on_item(as_larger_side(probes), as_smaller_side(prefixes))
    )


def _verify_candidates(
    family: SetFamily, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    return verified(family, candidates.distinct(), threshold)


def _in_prefix(threshold: Fraction) -> Column:
    min_union_size = F.col("size") + F.col("lacking")
    return (
        F.col("reach") * threshold.denominator >= min_union_size * threshold.numerator
    )


def _meets_jaccard_threshold(
    overlap: Column, summed_sizes: Column, threshold: Fraction
) -> Column:
    """Check ``overlap / (summed_sizes - overlap) >= threshold`` using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (summed_sizes - overlap) * threshold.numerator
    )


def _a_is_smaller() -> Column:
    return F.expr("size_a < size_b OR (size_a = size_b AND set_id_a < set_id_b)")
