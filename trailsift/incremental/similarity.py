"""State tables for URL sets and similar-user pairs.

Sets are content-addressed, so a result computed for two sets never becomes invalid. A user whose
set grows is reassigned to another set, and only new sets need to be compared.

Exact pairs are found through a stored prefix index of each set's rarest URLs. A URL's frequency is
fixed by the batch in which it first appears, so index entries never have to be rebuilt.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix, union_all
from trailsift.operators import setjoin, similarity
from trailsift.operators.minhash import (
    BUCKET_KEYS,
    MinHash,
    find_top_pairs_in_hot_buckets,
    find_lsh_candidates,
)
from trailsift.operators.sets import PAIR_SUFFIXES, SetFamily
from trailsift.operators.skew import (
    find_hot_buckets,
    find_hot_groups,
    join_without_broadcast,
    join_skewed,
    estimate_num_partitions,
)
from trailsift.settings import MAX_BLOCK_ITEMS
from trailsift.storage.scratch import materialize
from trailsift.storage.store import Batch, Store, Table

_USER_PAIR_KEY = ["user_a", "user_b"]

VISITS = Table("visits", "client string, url_id bigint")
MEMBERS = Table("members", "owner string, set_id binary, size bigint", ["owner"])
# The same rows keyed by set, because tables only support lookups on their keys.
OWNERS = Table("owners", MEMBERS.schema, ["set_id", "owner"])
BLOCKS = Table(
    "blocks",
    "set_id binary, size bigint, block int, items array<bigint>",
    ["set_id", "block"],
)
INITIAL_ITEM_COUNTS = Table("first_counts", "item bigint, count bigint")
PREFIXES = Table(
    "prefixes",
    "set_id binary, size bigint, item bigint, reach bigint, parity_0 bigint, parity_1 bigint",
    ["item", "set_id"],
)
BANDS = Table("bands", "set_id binary, size bigint, band int, band_key bigint")
OVERSIZED_BUCKETS = Table("crowded", "band int, band_key bigint")
CANDIDATES = Table(
    "candidates",
    "set_id_a binary, size_a bigint, set_id_b binary, size_b bigint, n_common bigint",
    ["set_id_a", "set_id_b"],
)
TOP_PAIRS = Table("top_pairs", "user_a string, user_b string, jaccard double")
PAIRS = Table(
    "pairs",
    "user_a string, user_b string, n_common int, n_union int, jaccard double",
    _USER_PAIR_KEY,
)
PAIR_CHANGES = Table(
    "pair_changes",
    "batch_id string, user_a string, user_b string, old_jaccard double, new_jaccard double",
)


def open_store(spark: SparkSession, path: str | None, **settings: str) -> Store:
    """Open a store for sets, recording the block size used to split them."""
    return Store(spark, path, block_items=MAX_BLOCK_ITEMS.get(spark), **settings)


def add_to_exact_pairs(batch: Batch, visits: DataFrame, threshold: Fraction) -> None:
    """Recompute exact pairs for users who visited new URLs, and log the changed pairs."""
    updated_sets = _add_visits(batch, visits)
    batch.append(BLOCKS, updated_sets.blocks)
    probes = _update_prefix_index(
        batch, updated_sets, _reassign_users(batch, updated_sets.members), threshold
    )
    entries = materialize(batch.read(PREFIXES, probes.select("item")))
    candidates = materialize(setjoin.find_index_candidates(probes, entries, threshold))
    candidate_set_ids = _get_pair_set_ids(candidates)
    user_sets = SetFamily(
        *(
            materialize(batch.read(table, candidate_set_ids))
            for table in (OWNERS, BLOCKS)
        )
    )
    set_pairs = setjoin.verified(user_sets, candidates, threshold)

    new_pairs = _filter_pairs_by_members(
        similarity.expand_to_user_pairs(user_sets, set_pairs), updated_sets.members
    )
    updated_users = updated_sets.members.select(F.col("owner").alias("user"))
    stored = union_all(
        batch.read(PAIRS, add_column_suffix(updated_users, suffix))
        for suffix in PAIR_SUFFIXES
    ).distinct()
    old_pairs = add_column_suffix(stored, "_old", keep=_USER_PAIR_KEY)
    is_unchanged = F.col("n_common") * F.col("n_union_old") == F.col(
        "n_common_old"
    ) * F.col("n_union")
    changes = materialize(
        new_pairs.join(old_pairs, _USER_PAIR_KEY, "full").filter(
            ~is_unchanged.eqNullSafe(True)
        )
    )
    is_deleted = F.col("jaccard").isNull()
    batch.change(
        PAIRS, remove=changes.filter(is_deleted), add=changes.filter(~is_deleted)
    )
    change_log = changes.withColumnsRenamed(
        {"jaccard_old": "old_jaccard", "jaccard": "new_jaccard"}
    )
    batch.append(PAIR_CHANGES, change_log.withColumn("batch_id", F.lit(batch.id)))


def update_top_pairs(batch: Batch, visits: DataFrame, minhash: MinHash, k: int) -> None:
    """Compare the new sets created by ``visits`` using MinHash LSH, and rebuild the top-k pairs.

    All candidate pairs of sets that still have a user are retained, because a pair can re-enter the
    top k when higher-ranked pairs become less similar. Each batch writes only added and removed
    candidates. Hot buckets have too many pairs to store, so they are searched again in every batch.
    """
    updated_sets = _add_visits(batch, visits)
    new_blocks = join_skewed(
        updated_sets.blocks,
        _get_member_set_ids(batch.read(MEMBERS)),
        ["set_id"],
        "anti",
    )
    new_bands = batch.append(
        BANDS, _compute_bands(minhash, batch.append(BLOCKS, new_blocks))
    )
    previous_set_ids = _get_member_set_ids(
        batch.read(MEMBERS, updated_sets.members.select("owner"))
    )
    batch.append(MEMBERS, updated_sets.members)
    members = materialize(batch.read(MEMBERS))
    active_set_ids = _get_member_set_ids(members)
    orphaned_set_ids = materialize(
        previous_set_ids.join(active_set_ids, "set_id", "anti")
    )

    previous_hot_buckets = batch.read(OVERSIZED_BUCKETS)
    affected_bands = batch.read(
        BANDS, new_bands.select(BUCKET_KEYS).union(previous_hot_buckets)
    )
    bands = materialize(join_skewed(affected_bands, active_set_ids, ["set_id"], "semi"))
    hot_buckets = find_hot_buckets(bands, BUCKET_KEYS)
    normal_bands, hot_bands = (
        hot_buckets.split(bands) if hot_buckets else (bands, bands.limit(0))
    )
    batch.replace(OVERSIZED_BUCKETS, hot_bands.select(BUCKET_KEYS).distinct())

    probes = new_bands.unionByName(
        join_skewed(normal_bands, previous_hot_buckets, BUCKET_KEYS, "semi")
    )
    candidates = materialize(find_lsh_candidates(normal_bands, probes=probes))
    scored_pairs = SetFamily(
        members, batch.read(BLOCKS, _get_pair_set_ids(candidates))
    ).measure(candidates)
    stale_pairs = union_all(
        batch.read(CANDIDATES, add_column_suffix(orphaned_set_ids, suffix))
        for suffix in PAIR_SUFFIXES
    )
    batch.change(CANDIDATES, remove=stale_pairs, add=scored_pairs)
    pairs = batch.read(CANDIDATES)
    if hot_buckets:
        hot_sets = SetFamily(members, batch.read(BLOCKS, hot_bands.select("set_id")))
        pairs = pairs.unionByName(
            find_top_pairs_in_hot_buckets(hot_sets, hot_bands, k)
        ).distinct()
    batch.replace(TOP_PAIRS, similarity.select_top_user_pairs(members, pairs, k))


def _compute_bands(minhash: MinHash, blocks: DataFrame) -> DataFrame:
    """Compute LSH bands for stored blocks. Most sets are smaller than their MinHash signature, so
    single-block sets are shuffled before hashing rather than after."""
    spark = blocks.sparkSession
    is_single_block = F.col("size") <= MAX_BLOCK_ITEMS.get(spark)
    num_partitions = estimate_num_partitions(spark, blocks.count() * minhash.n_bands)
    single_block_sets = blocks.filter(is_single_block).repartition(
        num_partitions, "set_id"
    )
    return minhash.bands(single_block_sets).unionByName(
        minhash.bands(blocks.filter(~is_single_block))
    )


def _get_member_set_ids(members: DataFrame) -> DataFrame:
    return members.select("set_id").distinct()


def _get_pair_set_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("set_id_a", "set_id_b")).alias("set_id"))


def _reassign_users(batch: Batch, members: DataFrame) -> DataFrame:
    """Reassign users to their new sets, and return the IDs of sets left with no users."""
    previous_members = materialize(batch.read(OWNERS, members.select("owner")))
    batch.change(OWNERS, remove=previous_members, add=members)
    previous_set_ids = _get_member_set_ids(previous_members)
    return previous_set_ids.join(
        _get_member_set_ids(batch.read(OWNERS, previous_set_ids)), "set_id", "anti"
    )


def _update_prefix_index(
    batch: Batch,
    updated_sets: SetFamily,
    orphaned_set_ids: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Index ``updated_sets``, remove the entries of orphaned sets, and return the added entries."""
    counts = materialize(updated_sets.items.groupBy("item").count())
    batch.append(
        INITIAL_ITEM_COUNTS,
        counts.join(batch.read(INITIAL_ITEM_COUNTS), "item", "anti"),
    )
    initial_counts = batch.read(INITIAL_ITEM_COUNTS, counts.select("item"))
    entries = setjoin.index_entries(updated_sets, initial_counts, threshold)
    return batch.change(
        PREFIXES, remove=batch.read(PREFIXES, orphaned_set_ids), add=entries
    )


def _add_visits(batch: Batch, visits: DataFrame) -> SetFamily:
    """Append the visits not yet stored, and return the full URL sets of the affected users.

    Each client's visits are compared as arrays and stored contiguously, to avoid repeatedly
    shuffling the client ID with every visit. Only hot clients, which have too many visits for an
    array, are compared row by row.
    """
    incoming = materialize(visits.select("client", "url_id"))
    stored = batch.read(VISITS)
    hot_clients = find_hot_groups(incoming.unionByName(stored), ["client"])
    normal_visits, hot_visits = (
        hot_clients.split(incoming) if hot_clients else (incoming, None)
    )
    incoming_urls = materialize(
        normal_visits.groupBy("client").agg(F.collect_set("url_id").alias("now"))
    )
    stored_by_client = batch.read(VISITS, incoming_urls.select("client")).groupBy(
        "client"
    )
    updated_clients = materialize(
        join_without_broadcast(
            incoming_urls,
            stored_by_client.agg(F.collect_list("url_id").alias("old")),
            ["client"],
            "left",
        )
        .withColumn("old", F.coalesce("old", F.array()))
        .select("client", "old", F.array_except("now", "old").alias("new"))
        .filter(F.size("new") > 0)
    )
    new_visits, all_visits = (
        updated_clients.select("client", F.explode(ids).alias("url_id"))
        for ids in (F.col("new"), F.concat("old", "new"))
    )
    if hot_clients:
        _, hot_stored = hot_clients.split(stored)
        hot_new = materialize(
            hot_visits.distinct().join(hot_stored, ["client", "url_id"], "anti")
        )
        hot_previous = join_skewed(
            hot_stored, hot_new.select("client").distinct(), ["client"], "semi"
        )
        new_visits = new_visits.unionByName(hot_new)
        all_visits = union_all([all_visits, hot_new, hot_previous])
    batch.append(VISITS, new_visits)
    return similarity.user_sets(all_visits)


def _filter_pairs_by_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the pairs with at least one user in ``members``."""
    member_flags = members.select(
        F.col("owner").alias("user"), F.lit(True).alias("chosen")
    )
    for suffix in PAIR_SUFFIXES:
        pairs = join_skewed(
            pairs, add_column_suffix(member_flags, suffix), ["user" + suffix], "left"
        )
    return pairs.filter("chosen_a OR chosen_b").select(
        *_USER_PAIR_KEY, "n_common", "n_union", "jaccard"
    )
