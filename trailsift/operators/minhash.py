"""MinHash signatures and banded locality-sensitive hashing (LSH).

Two sets with Jaccard similarity ``s`` match on a given signature value with probability ``s``,
and on at least one of ``b`` bands of ``r`` values with probability ``1 - (1 - s^r)^b``.

See Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets", chapter 3.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_column_suffix
from trailsift.operators.setjoin import find_most_similar_sets
from trailsift.operators.sets import PAIR_SUFFIXES, SetFamily
from trailsift.operators.skew import (
    HotGroups,
    find_hot_buckets,
    join_buckets,
    join_skewed,
)
from trailsift.storage.scratch import materialize

BUCKET_KEYS = ["band", "band_key"]


@dataclass(frozen=True)
class MinHash:
    """A family of hash functions. Its three parameters are enough to reproduce signatures."""

    seed: int = 42
    num_hashes: int = 100
    band_size: int = 20

    def __post_init__(self) -> None:
        if (
            self.band_size < 1
            or self.num_hashes < 1
            or self.num_hashes % self.band_size
        ):
            raise ValueError(
                f"cannot cut {self.num_hashes} hashes into bands of {self.band_size}"
            )

    @property
    def n_bands(self) -> int:
        """The number of bands in a signature."""
        return self.num_hashes // self.band_size

    def to_json(self) -> str:
        """Serialize this hash family to JSON that :meth:`from_json` can load."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "MinHash":
        """Deserialize a hash family from the output of :meth:`to_json`."""
        return cls(**json.loads(text))

    def recall(self, similarity: Column) -> Column:
        """Return the probability that two sets with this similarity share a band."""
        return 1 - F.pow(1 - F.pow(similarity, self.band_size), self.n_bands)

    def signatures(self, blocks: DataFrame) -> DataFrame:
        """Compute the ``signature`` of each ``set_id`` from its blocks."""
        min_hashes = self._minima(blocks, self.num_hashes)
        return min_hashes.select("set_id", F.col("minima").alias("signature"))

    def bands(self, blocks: DataFrame) -> DataFrame:
        """Return ``set_id``, ``size``, ``band`` and ``band_key``, a hash of the band's values."""
        min_hashes = self._minima(blocks, self.band_size)
        return min_hashes.select(
            "set_id", "size", "band", F.xxhash64("minima").alias("band_key")
        )

    def share_a_band(self, left_col: str, right_col: str) -> Column:
        """Check whether two signature columns match on all values of at least one band."""
        starts = range(1, self.num_hashes + 1, self.band_size)
        slice_args = (f"{start}, {self.band_size}" for start in starts)
        return F.expr(
            " OR ".join(
                f"slice({left_col}, {s}) = slice({right_col}, {s})" for s in slice_args
            )
        )

    def candidates(self, family: SetFamily) -> DataFrame:
        """Return scored pairs of different, overlapping sets that share a band."""
        bands = materialize(self.bands(family.blocks))
        return family.measure(
            find_lsh_candidates(bands, crowded=find_hot_buckets(bands, BUCKET_KEYS))
        )

    def top_candidates(self, family: SetFamily, k: int) -> DataFrame:
        """Return a subset of :meth:`candidates` that covers the ``k`` most similar owner pairs."""
        bands = materialize(self.bands(family.blocks))
        hot_buckets = find_hot_buckets(bands, BUCKET_KEYS)
        if hot_buckets is None:
            return family.measure(find_lsh_candidates(bands))
        regular_bands, hot_bands = hot_buckets.split(bands)
        pairs = family.measure(find_lsh_candidates(regular_bands))
        return pairs.unionByName(
            find_top_pairs_in_hot_buckets(family, hot_bands, k)
        ).distinct()

    def _minima(self, blocks: DataFrame, band_size: int) -> DataFrame:
        """Compute each set's signature, split into bands of ``band_size`` values.

        Plain ``min`` aggregates support code generation, unlike higher-order array functions, and
        partial aggregation reduces each block to its minima before the shuffle.
        """
        band_indices = F.sequence(F.lit(0), F.lit(self.num_hashes // band_size - 1))
        hashed = (
            blocks.withColumn("band", F.explode(band_indices))
            .select("set_id", "size", "band", F.explode("items").alias("item"))
            .withColumn("bits", F.xxhash64(F.lit(self.seed).cast("bigint"), "item"))
        )
        min_exprs = ", ".join(
            f"min(xxhash64(bits ^ (band * {band_size} + {i})))"
            for i in range(band_size)
        )
        return hashed.groupBy("set_id", "size", "band").agg(
            F.expr(f"array({min_exprs})").alias("minima")
        )


def find_lsh_candidates(
    bands: DataFrame, probes: DataFrame | None = None, crowded: HotGroups | None = None
) -> DataFrame:
    """Return deduplicated pairs of different sets that share a band, smaller ``set_id`` first.

    If ``probes``, a subset of ``bands``, is given, only pairs involving a probe are generated.
    """
    id_a, id_b = F.col("set_id_a"), F.col("set_id_b")
    matches = join_buckets(
        add_column_suffix(bands if probes is None else probes, "_a", keep=BUCKET_KEYS),
        add_column_suffix(bands, "_b", keep=BUCKET_KEYS),
        BUCKET_KEYS,
        id_a < id_b if probes is None else id_a != id_b,
        crowded,
    )
    canonical_cols = (
        F.when(id_a < id_b, F.col(name + suffix))
        .otherwise(F.col(name + other_suffix))
        .alias(name + suffix)
        for suffix, other_suffix in (PAIR_SUFFIXES, PAIR_SUFFIXES[::-1])
        for name in ("set_id", "size")
    )
    return matches.select(*canonical_cols).distinct()


def find_top_pairs_in_hot_buckets(
    family: SetFamily, bands: DataFrame, k: int
) -> DataFrame:
    """Return scored set pairs that cover the ``k`` most similar owner pairs within hot buckets.

    Uses an exact similarity search, since enumerating all pairs in a hot bucket is infeasible.
    """
    groups = bands.select("set_id", F.struct(*BUCKET_KEYS).alias("group"))
    blocks = materialize(
        join_skewed(family.blocks, groups.select("set_id"), ["set_id"], "semi")
    )
    return find_most_similar_sets(SetFamily(family.members, blocks), k, groups)
