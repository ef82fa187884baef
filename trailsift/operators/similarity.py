"""Similar users and similar URLs.

All searching is done among distinct sets. Results are spread to the sets' owners last, so a crowd
of robots with one and the same set costs no more than a single user.
"""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix
from trailsift.operators.components import find_component_roots
from trailsift.operators.minhash import MinHash
from trailsift.operators.ordering import top_per_group
from trailsift.operators.setjoin import (
    find_most_similar_sets,
    find_representative_pairs,
    find_similar_sets,
)
from trailsift.operators.sets import (
    PAIR_SUFFIXES,
    SetFamily,
    symmetrize_set_pairs,
    collect_sets,
    jaccard,
    union_size,
)
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

# A client counts as a user, and a URL as having an audience, from this many partners on.
MIN_SET_SIZE = 11

NEAR_DUPLICATE = Fraction(4, 5)

# Identical sets are mostly robots; this score puts them after all other pairs in a top list.
IDENTICAL_SCORE = -1.0


def user_sets(
    visits: DataFrame, min_urls: int = MIN_SET_SIZE, stored: bool = False
) -> SetFamily:
    """The URL sets of the clients with at least ``min_urls`` distinct URL IDs."""
    return collect_sets(visits, "client", "url_id", min_urls, stored)


def expand_to_user_pairs(users: SetFamily, set_pairs: DataFrame) -> DataFrame:
    """Measured set pairs as pairs of ``user_a < user_b``."""
    pairs = users.owner_pairs(set_pairs)
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})


def similarity_order() -> list[Column]:
    """The order of a top list: similarity, then both users, all descending."""
    return [F.desc("jaccard"), F.desc("user_a"), F.desc("user_b")]


def select_top_user_pairs(
    members: DataFrame,
    set_pairs: DataFrame,
    k: int = 1000,
    identical_score: float = IDENTICAL_SCORE,
) -> DataFrame:
    """The ``k`` best user pairs among measured ``set_pairs`` and the users with identical sets.

    Ties go to the larger names, so each set's users are numbered from its largest name down.
    Only the ``k`` set pairs with the best leading user pair can reach the list, and within those
    only the user pairs that fewer than ``k`` others are sure to precede. The list is exact
    without ever forming all the pairs of a large group.
    """
    # The best k pairs within one group need its first k users, or three if k is smaller.
    places = top_per_group(members, ["set_id"], [F.desc("owner")], max(k, 3), "place")
    places = materialize(places.select("set_id", "owner", "place"))
    leaders = places.filter(F.col("place") == 1)

    def attach(pairs: DataFrame, users: DataFrame, side: str) -> DataFrame:
        return join_skewed(pairs, add_column_suffix(users, side), ["set_id" + side])

    def best(pairs: DataFrame) -> DataFrame:
        owners = ("owner_a", "owner_b")
        named = pairs.withColumns(
            {"user_a": F.least(*owners), "user_b": F.greatest(*owners)}
        )
        return named.orderBy(*similarity_order()).limit(k)

    different = set_pairs.select("set_id_a", "set_id_b", jaccard().alias("jaccard"))
    identical = add_column_suffix(places.filter(F.col("place") == 2), "_a").withColumns(
        {"set_id_b": F.col("set_id_a"), "jaccard": F.lit(float(identical_score))}
    )
    leading = attach(
        attach(different, leaders, "_a").unionByName(identical), leaders, "_b"
    )
    winners = best(leading).select("set_id_a", "set_id_b", "jaccard")

    a = F.col("place_a").cast("bigint")
    b = F.col("place_b").cast("bigint")
    within_reach = F.when(F.col("set_id_a") != F.col("set_id_b"), a * b <= k).otherwise(
        (b < a) & ((a - 1) * (a - 2) / 2 + b <= k)
    )
    finalists = attach(attach(winners, places, "_a"), places, "_b").filter(within_reach)
    return best(finalists).select("user_a", "user_b", "jaccard")


def find_exact_top_user_pairs(users: SetFamily, k: int = 1000) -> DataFrame:
    """The true ``k`` most similar user pairs, with their ``position``."""
    top = select_top_user_pairs(users.members, find_most_similar_sets(users, k), k)
    # The window sees only the k rows of the list.
    position = F.row_number().over(Window.orderBy(*similarity_order()))
    return top.withColumn("position", position)


def find_identical_groups(users: SetFamily) -> DataFrame:
    """Every user who shares their exact set with another, with the group's name and size."""
    groups = (
        users.members.groupBy("set_id")
        .agg(F.min("owner").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_skewed(users.members, groups, ["set_id"]).selectExpr(
        "owner AS client", "group_id", "group_size", "int(size) AS n_urls"
    )


def find_user_clusters(
    users: SetFamily, threshold: Fraction = NEAR_DUPLICATE
) -> DataFrame:
    """Every user with the name and size of the cluster that chains of similar users form."""
    links = find_representative_pairs(users, threshold, envoys=1)
    roots = find_component_roots(links, "set_id_a", "set_id_b")
    rooted = join_skewed(
        users.members, roots.toDF("set_id", "root"), ["set_id"], "left"
    ).select(F.col("owner").alias("client"), F.coalesce("root", "set_id").alias("root"))
    clusters = rooted.groupBy("root").agg(
        F.min("client").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_skewed(rooted, clusters, ["root"]).drop("root")


def find_nearest_neighbours(
    users: SetFamily, k: int = 5, threshold: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Each user's ``k`` most similar other users, among those that reach ``threshold``."""
    # One spare neighbour is carried along, because a user turns up among its own set's.
    firsts = top_per_group(users.members, ["set_id"], ["owner"], k + 1).select(
        F.col("set_id").alias("other_set_id"), F.col("owner").alias("neighbour")
    )
    pairs = find_representative_pairs(users, threshold, k + 1).unionByName(
        users.self_pairs()
    )
    reachable = join_skewed(
        symmetrize_set_pairs(pairs, jaccard().alias("jaccard")),
        firsts,
        ["other_set_id"],
    )
    closest_first = [F.desc("jaccard"), "neighbour"]
    per_set = top_per_group(reachable, ["set_id"], closest_first, k + 1).drop(
        "position"
    )
    per_user = join_skewed(
        users.members.withColumnRenamed("owner", "client"), per_set, ["set_id"]
    )
    others = per_user.filter(F.col("client") != F.col("neighbour"))
    return top_per_group(others, ["client"], closest_first, k).select(
        "client", "neighbour", "jaccard", "position"
    )


def recommend_from_neighbours(
    users: SetFamily, k: int = 10, threshold: Fraction = NEAR_DUPLICATE
) -> DataFrame:
    """For each user, the ``k`` unseen URL IDs that most of their near-duplicate users fetched."""
    pairs = symmetrize_set_pairs(
        find_similar_sets(users, threshold), jaccard().alias("jaccard")
    )
    items = users.items.drop("size")
    copies = users.copies.withColumnRenamed("set_id", "other_set_id")
    offers = items.withColumnRenamed("set_id", "other_set_id")
    neighbours = materialize(join_skewed(pairs, copies, ["other_set_id"]))
    unseen = (
        join_skewed(offers, neighbours, ["other_set_id"])
        .groupBy("set_id", "item")
        .agg(F.sum("copies").alias("votes"), F.max("jaccard").alias("best_jaccard"))
        .join(items.hint("merge"), ["set_id", "item"], "anti")
    )
    best = top_per_group(
        unseen, ["set_id"], [F.desc("votes"), F.desc("best_jaccard"), "item"], k
    )
    return join_skewed(users.members, best, ["set_id"]).selectExpr(
        "owner AS client", "position", "item AS url_id", "votes", "best_jaccard"
    )


def compute_user_signatures(users: SetFamily, minhash: MinHash) -> DataFrame:
    """``client``, ``n_urls`` and ``signature`` of every user."""
    signed = join_skewed(users.members, minhash.signatures(users.blocks), ["set_id"])
    return signed.selectExpr("owner AS client", "int(size) AS n_urls", "signature")


def evaluate_band_recall(
    users: SetFamily,
    minhash: MinHash,
    band_sizes: Sequence[int] = (5, 10, 20, 25, 50),
    levels: Sequence[int] = (80, 85, 90, 95),
) -> DataFrame:
    """How many truly similar user pairs each band size finds, and should find, per level.

    A pair's level is the greatest of ``levels``, in percent, that its similarity reaches.
    """
    pairs = materialize(
        users.with_pair_count(find_similar_sets(users, Fraction(min(levels), 100)))
    )
    paired = join_skewed(
        users.blocks, symmetrize_set_pairs(pairs).select("set_id"), ["set_id"], "semi"
    )
    signatures = materialize(minhash.signatures(paired))
    for side in PAIR_SUFFIXES:
        pairs = join_skewed(
            pairs, add_column_suffix(signatures, side), ["set_id" + side]
        )

    def trial(band_size: int) -> Column:
        cut = replace(minhash, band_size=band_size)
        return F.struct(
            F.lit(band_size).alias("band_size"),
            cut.recall(jaccard()).alias("chance"),
            cut.share_a_band("signature_a", "signature_b").alias("found"),
        )

    reached = (
        F.when(100 * F.col("n_common") >= level * union_size(), level)
        for level in sorted(levels, reverse=True)
    )
    trials = pairs.select(
        F.inline(F.array(*map(trial, band_sizes))),
        F.coalesce(*reached).alias("level"),
        "n_pairs",
    )
    return trials.groupBy("band_size", "level").agg(
        F.sum("n_pairs").alias("n_pairs"),
        (F.sum(F.col("chance") * F.col("n_pairs")) / F.sum("n_pairs")).alias(
            "expected_recall"
        ),
        F.sum(F.when(F.col("found"), F.col("n_pairs")).otherwise(0)).alias("n_found"),
    )


def find_similar_audiences(
    visits: DataFrame,
    threshold: Fraction = NEAR_DUPLICATE,
    min_clients: int = MIN_SET_SIZE,
) -> DataFrame:
    """All pairs of URL IDs whose sets of clients reach ``threshold``, identical ones included."""
    urls = collect_sets(visits, "url_id", "client", min_clients)
    pairs = urls.owner_pairs(
        find_similar_sets(urls, threshold).unionByName(urls.self_pairs())
    )
    return pairs.selectExpr(
        "owner_a AS url_a", "owner_b AS url_b", "n_common", "n_union", "jaccard"
    )
