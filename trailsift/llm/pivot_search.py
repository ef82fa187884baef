"""Exact top-k inner product search using a table of distances to pivots.

By the triangle inequality, the distance between two vectors is at least the difference between
their distances to any pivot. The largest such gap gives an upper bound on their inner product,
because ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Candidates are scored in descending order of upper
bound, until the next bound is below the k-th best score. The lower the intrinsic dimensionality of
the data, the sooner that happens; for uniformly distributed vectors, nearly all are scored.

The table is partitioned into cells by nearest pivot, and each cell is hash-partitioned into blocks
of bounded size, so identical vectors do not cause skew. A query first searches one block of its own
cell. Its k-th score there is the threshold (``floor``) for pruning cells and searching the rest.

See Mico, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating
search algorithm (AESA) with linear preprocessing time and memory requirements", 1994.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.operators.skew import join_skewed
from trailsift.settings import IntSetting
from trailsift.storage.scratch import materialize

# Maximum number of candidates, and likewise of queries, that one task holds at a time.
MAX_BLOCK_VECTORS = IntSetting("spark.trailsift.llm.maxBlockVectors", 16_384)

_MIN_BLOCK_VECTORS = 64
# Relative tolerance for rounding error in the distances. The actual error is much smaller.
_ROUNDING_TOLERANCE = 1e-9
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_BLOCK_KEY = ["cell", "part"]


def quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: int = 1024
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component x quantized to ``floor(scale * x)``.

    Rows with a null ID or vector, or with a null, infinite or NaN component, are dropped.
    Components are clamped to the 64-bit integer range.
    """
    vector = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return df.filter(F.col(id_col).isNotNull() & is_finite).select(
        F.col(id_col).cast("bigint").alias("id"),
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Integer vectors with their distances to the ``pivots``, the first of which is the origin."""

    pivots: np.ndarray
    table: DataFrame
    cells: DataFrame  # at most one row per pivot

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 4096
    ) -> "PivotIndex":
        """Build an index over the output of :func:`quantize_vectors`.

        Pivots are selected from at most ``sample_rows`` vectors and affect only performance.
        """
        spark = vectors.sparkSession
        sample = vectors.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()
        pivots = _select_farthest_pivots(
            _to_padded_matrix(sample["vector"]).astype(float), n_pivots
        )
        table = materialize(_assign_cells(vectors, pivots))

        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        block_rows = min(
            MAX_BLOCK_VECTORS.get(spark),
            max(_MIN_BLOCK_VECTORS, table.count() // n_tasks),
        )
        distances = [F.col("distances")[pivot] for pivot in range(len(pivots))]
        cells = table.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias("n_parts"),
            F.array(*map(F.min, distances)).alias("nearest"),
            F.array(*map(F.max, distances)).alias("farthest"),
        )
        cells = materialize(cells)
        return cls(pivots, _assign_partitions(table, cells), cells)

    def search(
        self, queries: DataFrame, k: int = 10, skip_own_id: bool = True
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``id`` and ``score``.

        Ties go to the smaller ID, and all candidates are returned if there are fewer than ``k``.
        Vectors of different lengths are zero-padded. Scores are exact inner products, clamped to
        the 64-bit integer range. Rows that share an ID count as one query or candidate, with their
        best score.
        """
        if k < 1:
            raise ValueError(f"k must be positive, not {k}")
        queries = materialize(_assign_cells(queries.distinct(), self.pivots))
        initial_visits = _assign_partitions(queries, self.cells).withColumn(
            "floor", F.lit(_LONG_MIN)
        )
        initial_hits = materialize(
            _select_top_k(self._search_blocks(initial_visits, k, skip_own_id), k)
        )

        thresholds = initial_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        with_thresholds = queries.join(thresholds, "id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(_LONG_MIN))
        )
        remaining_hits = self._search_blocks(
            self._away_visits(with_thresholds), k, skip_own_id
        )
        return _select_top_k(initial_hits.drop("rank").unionByName(remaining_hits), k)

    @property
    def _reach(self) -> float:
        return float(np.linalg.norm(self.pivots, axis=1).max())

    def _away_visits(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the unsearched blocks of every cell that could meet its threshold."""
        cell = F.explode(F.sequence(F.lit(0), F.lit(len(self.pivots) - 1)))
        query_cells = queries.withColumnRenamed("cell", "home").withColumn("cell", cell)
        gaps = F.transform(
            "distances",
            lambda dist, i: F.greatest(
                F.col("nearest")[i] - dist, dist - F.col("farthest")[i]
            ),
        )
        gap = F.greatest(F.array_max(gaps), F.lit(0.0))
        upper_bound = _inner_product_upper_bound(
            F.col("distances")[0], F.col("farthest")[0], gap, self._reach
        )
        return (
            query_cells.join(F.broadcast(self.cells), "cell")
            .filter(F.greatest(upper_bound, F.lit(_LONG_MIN)) >= F.col("floor"))
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
            .filter(
                (F.col("cell") != F.col("home"))
                | (F.col("part") != _hash_partition_id())
            )
            .select(*_BLOCK_KEY, "id", "vector", "distances", "floor")
        )

    def _search_blocks(self, visits: DataFrame, k: int, skip_own_id: bool) -> DataFrame:
        """Return the top hits for each query-block pair in ``visits``, replicating hot blocks."""
        spark = visits.sparkSession
        max_pivot_norm = self._reach
        n_copies = F.ceil(F.count("*") / MAX_BLOCK_VECTORS.get(spark))
        replica_counts = materialize(
            visits.groupBy(_BLOCK_KEY).agg(n_copies.alias("n_copies"))
        )
        visits = join_skewed(visits, replica_counts, _BLOCK_KEY).withColumn(
            "copy", F.pmod(F.xxhash64("id", "part"), F.col("n_copies"))
        )
        blocks = join_skewed(self.table, replica_counts, _BLOCK_KEY).withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("n_copies") - 1))
        )

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            hits = _search_tile(queries, candidates, k, skip_own_id, max_pivot_norm)
            columns = np.concatenate([np.empty((3, 0), np.int64), *hits], axis=1)
            return pa.table(list(columns), names=["query_id", "id", "score"])

        # Cost scales with queries times candidates, so partitions must not be coalesced by size.
        tile_key = [*_BLOCK_KEY, "copy"]
        n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        query_groups, candidate_groups = (
            side.drop("n_copies").repartition(n_tasks, *tile_key).groupBy(tile_key)
            for side in (visits, blocks)
        )
        return query_groups.cogroup(candidate_groups).applyInArrow(
            search_tile, "query_id bigint, id bigint, score bigint"
        )


@dataclass(frozen=True)
class CandidateBlock:
    """The candidate vectors that one task holds in memory."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray  # one row per pivot
    reach: float  # the largest pivot norm

    def best(
        self,
        vector: np.ndarray,
        distances: np.ndarray,
        k: int,
        threshold: int,
        skip_id: int | None,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` IDs and scores at or above ``threshold``, and the number scored."""
        gaps = np.abs(self.distances - distances[:, None]).max(axis=0)
        upper_bounds = _inner_product_upper_bound(
            distances[0], self.distances[0], gaps, self.reach
        ).clip(_LONG_MIN)
        pending = np.flatnonzero((upper_bounds >= threshold) & (self.ids != skip_id))
        pending = pending[np.argsort(-upper_bounds[pending])]
        may_overflow = distances[0] * self.distances[0].max() >= _LONG_MAX / 2

        ids = scores = np.empty(0, np.int64)
        n_scored = 0
        while len(pending):
            batch, pending = np.split(pending, [4 * max(k, n_scored)])
            n_scored += len(batch)
            products = _compute_inner_products(
                self.vectors[batch], vector, may_overflow
            )
            is_hit = products >= threshold
            ids = np.append(ids, self.ids[batch[is_hit]])
            scores = np.append(scores, products[is_hit])
            order = np.lexsort((ids, ~scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            ids, scores = ids[order], scores[order]
            if len(ids) == k:
                threshold = scores[-1]
                pending = pending[upper_bounds[pending] >= threshold]
        return ids, scores, n_scored


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    skip_own_id: bool,
    max_pivot_norm: float,
) -> Iterator[np.ndarray]:
    """Yield each query's top hits as a three-row array: query ID, candidate IDs and scores."""
    if not (queries.num_rows and candidates.num_rows):
        return
    query_vecs = _to_padded_matrix(queries["vector"])
    candidate_vecs = _to_padded_matrix(candidates["vector"])
    n_dims = min(query_vecs.shape[1], candidate_vecs.shape[1])
    pivot_distances = np.ascontiguousarray(_to_padded_matrix(candidates["distances"]).T)
    block = CandidateBlock(
        candidates["id"].to_numpy(),
        candidate_vecs[:, :n_dims],
        pivot_distances,
        max_pivot_norm,
    )
    query_ids = queries["id"].to_pylist()
    thresholds = queries["floor"].to_pylist()
    for query_id, threshold, vector, distances in zip(
        query_ids,
        thresholds,
        query_vecs[:, :n_dims],
        _to_padded_matrix(queries["distances"]),
    ):
        ids, scores, _ = block.best(
            vector, distances, k, threshold, query_id if skip_own_id else None
        )
        yield np.stack((np.full_like(ids, query_id), ids, scores))


def _inner_product_upper_bound(query_norm, norm, gap, max_pivot_norm: float):
    """Bound the inner product of two vectors with these norms that are at least ``gap`` apart.

    The first three arguments are either NumPy values or Spark columns.
    """
    norm_sum = query_norm + norm
    return (
        query_norm**2 + norm**2 - gap**2
    ) / 2 + _ROUNDING_TOLERANCE * norm_sum * (norm_sum + 2 * max_pivot_norm)


def _compute_inner_products(
    vectors: np.ndarray, vector: np.ndarray, may_overflow: bool
) -> np.ndarray:
    if not may_overflow:
        return vectors @ vector
    exact = vectors.astype(object) @ vector.astype(object)
    return np.clip(exact, _LONG_MIN, _LONG_MAX).astype(np.int64)


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < n_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.array(pivots)


def _assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``distances`` to the pivots, and the nearest pivot as its ``cell``."""

    @F.arrow_udf("array<double>")
    def compute_distances(batch: pa.Array) -> pa.Array:
        points = _to_padded_matrix(batch, pivots.shape[1]).astype(float)
        padded = np.pad(pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1])))
        distances = np.stack(
            [np.linalg.norm(points - pivot, axis=1) for pivot in padded], axis=1
        )
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * len(pivots), distances.ravel()
        )

    with_distances = vectors.select(
        "id", "vector", compute_distances("vector").alias("distances")
    )
    nearest_pivot = F.expr("int(array_position(distances, array_min(distances))) - 1")
    return with_distances.withColumn("cell", nearest_pivot)


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("id"), F.col("n_parts"))


def _assign_partitions(vectors: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``part``, each vector's hash partition within its cell."""
    with_n_parts = vectors.join(F.broadcast(cells.select("cell", "n_parts")), "cell")
    return with_n_parts.withColumn("part", _hash_partition_id()).drop("n_parts")


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` hits. Spark limits them per task before the window shuffle."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        hits.groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", F.row_number().over(rank_window).alias("rank"), "id", "score"
        )
        .filter(F.col("rank") <= k)
    )
