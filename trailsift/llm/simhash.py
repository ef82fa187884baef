"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints that differ in at most r bits can each reach a common variant by flipping at most
half of those bits. Each distinct fingerprint therefore emits its variants within half the radius,
and fingerprints that collide on a variant are linked. There are no hot keys: exact duplicates share
a fingerprint that is expanded only once, and the number of fingerprints per variant is bounded by
the size of the Hamming ball (65 for r = 2).

See Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.llm.corpus import (
    ascii_lower,
    document_key,
    pack_columns,
    sanitize_text,
    unpack_columns,
)
from trailsift.operators.components import find_component_roots
from trailsift.operators.ordering import top_per_group
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Beyond this radius each fingerprint has over 40,000 variants, which is too expensive.
_MAX_RADIUS = 4


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's ID, ``fingerprint`` and ``component_id`` (its group's smallest ID).

    A group is a connected component of the graph that links fingerprints within ``max_distance``
    bits. Rows with the same ID and text count as one document and produce one row. Null IDs sort
    last.
    """
    groups = _group_documents(docs, shingle_words, max_distance, id_col, text_col)
    return groups.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first_key.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the smallest ID per group from :func:`find_near_duplicate_groups`."""
    groups = _group_documents(docs, shingle_words, max_distance, id_col, text_col)
    flagged = groups.withColumn("is_first", F.expr("key = first_key"))
    duplicate_keys = materialize(
        flagged.filter("NOT is_first OR n_rows > 1").select("key", "is_first")
    )
    rows = pack_columns(docs, key=document_key(F.col(id_col), F.col(text_col)))
    deduped = join_skewed(rows, duplicate_keys.select("key"), ["key"], "anti")
    # Exact duplicates of a retained document share its key, so only they are grouped to keep one.
    repeated_keys = duplicate_keys.filter("is_first").select("key")
    if not repeated_keys.isEmpty():
        repeated_rows = join_skewed(rows, repeated_keys, ["key"], "semi")
        deduped = deduped.unionByName(
            top_per_group(repeated_rows, ["key"], ["key"], 1).select(deduped.columns)
        )
    return unpack_columns(deduped)


def compute_fingerprints(
    texts: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute the 64-bit SimHash ``fingerprint`` and the row count ``n_rows`` for each ``key``.

    Rows with the same key must have the same ``text``. Text is ASCII-lowercased and split on ASCII
    whitespace. A bit is set if it is set in the XXH64 hash of more than half the shingles, counting
    duplicates. A text shorter than one shingle is treated as a single shingle, and a text with no
    words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")
    words = F.array_remove(F.split(ascii_lower(sanitize_text("text")), r"[ \t-\r]"), "")
    last_start = F.greatest(F.size("words") - shingle_words, F.lit(0))
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("start") + i) for i in range(shingle_words))
    )
    shingle_hash = F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)
    hashes = (
        with_computed_columns(texts, words=words)
        .select(
            "key", "words", F.explode(F.sequence(F.lit(0), last_start)).alias("start")
        )
        .select("key", "start", shingle_hash.alias("hash"))
    )
    # Each 64-bit sum packs the vote counts for two bit positions, one per 32-bit half.
    votes = (
        F.expr(f"sum((hash >>> {bit}) & {1 << 32 | 1}) AS votes_{bit}")
        for bit in range(32)
    )
    majority = " | ".join(
        f"(bigint((votes_{bit} & {(1 << 32) - 1}) > half) << {bit})"
        f" | (bigint((votes_{bit} >>> 32) > half) << {bit + 32})"
        for bit in range(32)
    )
    counts = map(F.expr, ("count_if(start = 0) AS n_rows", "count(*) DIV 2 AS half"))
    vote_counts = hashes.groupBy("key").agg(*counts, *votes)
    return vote_counts.selectExpr("key", f"{majority} AS fingerprint", "n_rows")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``fingerprint``, ``hub``) connecting fingerprints within ``max_distance`` bits.

    A fingerprint within ``max_distance // 2`` bits of a variant is within ``max_distance`` bits of
    every fingerprint that emits that variant. The smallest such fingerprint is the hub. Linking to
    the hub gives the same connected components as linking all pairs, with one edge per collision.
    """
    if not 0 <= max_distance <= _MAX_RADIUS:
        raise ValueError(
            f"max_distance must be from 0 to {_MAX_RADIUS}, not {max_distance}"
        )
    fingerprint = F.col("variant").bitwiseXOR(F.col("flips"))
    # Each row explodes into a full Hamming ball, so partitions must not be coalesced by input size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions)
        .withColumn("flips", F.explode(_hamming_ball_masks((max_distance + 1) // 2)))
        .selectExpr("fingerprint ^ flips AS variant", "flips")
    )
    hub_candidate = F.when(F.bit_count("flips") <= max_distance // 2, fingerprint)
    hub = F.min(hub_candidate).over(Window.partitionBy("variant"))
    return (
        variants.select(fingerprint.alias("fingerprint"), hub.alias("hub"))
        .filter(F.expr("bit_count(fingerprint ^ hub)").between(1, max_distance))
        .distinct()
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array literal of all 64-bit masks with at most ``radius`` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(64), size)
    )
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    )
    return F.lit(masks.view(np.int64))


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each document's ``key``, ``n_rows``, ``fingerprint`` and its group's ``first_key``."""
    key = document_key(F.col(id_col), F.col(text_col))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    fingerprints = materialize(compute_fingerprints(texts, shingle_words))
    roots = find_component_roots(
        link_fingerprints(fingerprints, max_distance), "fingerprint", "hub"
    )
    with_roots = join_skewed(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    members = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    first_keys = members.groupBy("root").agg(F.min("key").alias("first_key"))
    return join_skewed(members, first_keys, ["root"])
