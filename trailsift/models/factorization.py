"""Implicit-feedback alternating least squares (ALS) with locality-aware block partitioning.

The initialization and update equations match MLlib's ALS, so the factors agree up to rounding.
MLlib assigns blocks by ID, so each iteration shuffles nearly one vector per edge. Here most edges
stay within a block, and hubs receive per-block partial sums instead of their owners' vectors.

See Hu, Koren and Volinsky, "Collaborative Filtering for Implicit Feedback Datasets", ICDM 2008.
"""

from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.operators.bipartite import (
    Block,
    BlockGraph,
    block_graph,
    propagate_values,
)
from trailsift.operators.ordering import with_row_numbers
from trailsift.operators.sets import SetFamily
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

_LINKS_PER_BLOCK = 2_000_000

# Number of vectors a task processes per batched matrix multiplication.
_BATCH_VECTORS = 16_384

# Shuffle all vectors once per this many iterations to keep task lineage short.
_MAX_IN_PLACE_ITERATIONS = 5


@dataclass(frozen=True)
class ImplicitALS:
    """ALS estimator for implicit feedback.

    ``weight`` is the extra confidence given to an observed edge over a missing one. Each edge
    adds ``penalty`` to the L2 regularization of its two factor vectors.
    """

    dimensions: int
    sweeps: int
    weight: float
    penalty: float
    seed: int

    def fit(self, sets: SetFamily) -> tuple[DataFrame, DataFrame]:
        """Return two materialized factor tables: one ``vector`` per ``set_id`` and per ``item``.

        Item IDs must be integers.
        """
        if self.sweeps < 1:
            raise ValueError(f"sweeps must be positive, not {self.sweeps}")
        spark = sets.blocks.sparkSession
        set_ids = materialize(sets.blocks.select("set_id").distinct())
        id_map = materialize(with_row_numbers(set_ids, ["set_id"], "owner"))
        edges = materialize(
            join_skewed(sets.blocks, id_map, ["set_id"]).select("owner", "items")
        )
        n_edges = edges.agg(F.sum(F.size("items"))).first()[0] or 0
        n_blocks = max(
            spark.sparkContext.defaultParallelism, n_edges // _LINKS_PER_BLOCK
        )

        with block_graph(edges, n_blocks) as graph:
            initial_factors = graph.with_values(
                self._start(id_map, n_blocks), np.float32
            )
            owners, items, hub_vectors = self._swept(graph, initial_factors)
            hex_ids = graph.with_values(id_map.select("owner", F.hex("set_id")), str)
            set_rdd = (
                hex_ids.join(owners, n_blocks)
                .values()
                .map(lambda x: (x[0][1], x[1][1]))
            )
            item_rdd = items.values().map(lambda entry: (entry[0].nodes, entry[1]))
            hub_rdd = spark.sparkContext.parallelize([(graph.hubs, hub_vectors)], 1)
            item = F.col("item").cast(sets.items.schema["item"].dataType)
            factor_dfs = (
                _blocks_to_dataframe(spark, set_rdd, "set_id string").withColumn(
                    "set_id", F.unhex("set_id")
                ),
                _blocks_to_dataframe(
                    spark, item_rdd.union(hub_rdd), "item bigint"
                ).withColumn("item", item),
            )
            materialized = tuple(map(materialize, factor_dfs))
        owners.unpersist()
        items.unpersist()
        return materialized

    def _swept(self, graph: BlockGraph, owners: RDD) -> tuple[RDD, RDD, np.ndarray]:
        """Run ALS and return the persisted owner and item factor blocks and the hub vectors."""
        owners.persist(StorageLevel.MEMORY_AND_DISK)
        hubs, items = graph.hubs, None
        for iteration in range(self.sweeps):
            moments = owners.values().map(
                lambda entry: _sum_owner_moments(*entry, hubs)
            )
            moments = moments.treeAggregate(0.0, add, add)
            if items is not None:
                items.unpersist()
            gram = moments[-1, :-1, :-1]
            hub_vectors = self._solve(moments[:-1], gram)
            refit = partial(self._refit, hubs=hubs, hub_vectors=hub_vectors)
            in_place = iteration == 0 or iteration % _MAX_IN_PLACE_ITERATIONS > 0
            items = propagate_values(
                owners, graph.items, partial(refit, gram=gram), in_place
            )
            items.persist(StorageLevel.MEMORY_AND_DISK)

            block_grams = items.values().map(lambda entry: _gram_matrix(entry[1]))
            gram = block_grams.treeAggregate(0.0, add, add) + _gram_matrix(hub_vectors)
            owners.unpersist()
            owners = propagate_values(
                items, graph.owners, partial(refit, gram=gram), in_place=True
            )
            owners.persist(StorageLevel.MEMORY_AND_DISK)
        return owners, items, hub_vectors

    def _start(self, id_map: DataFrame, n_blocks: int) -> DataFrame:
        """Initialize each ``owner`` with the random unit vector MLlib generates from the seed."""
        initializer = ALS(
            rank=self.dimensions,
            maxIter=0,
            userCol="owner",
            numUserBlocks=n_blocks,
            numItemBlocks=n_blocks,
            seed=self.seed,
        )
        dummy_ratings = id_map.selectExpr(
            "owner", f"owner % {n_blocks} AS item", "1 AS rating"
        )
        return initializer.fit(dummy_ratings).userFactors

    def _refit(
        self,
        block: Block,
        vector_chunks: list[np.ndarray],
        gram: np.ndarray,
        hubs: np.ndarray,
        hub_vectors: np.ndarray,
    ) -> np.ndarray:
        """Solve for the factor vectors of a block's nodes, batching nodes of equal degree."""
        hub_indices = hubs.searchsorted(
            block.neighbours[sum(map(len, vector_chunks)) :]
        )
        neighbour_vectors = np.concatenate([*vector_chunks, hub_vectors[hub_indices]])
        offsets = block.degrees.cumsum() - block.degrees
        vectors = np.empty((len(block.nodes), self.dimensions), np.float32)
        for degree in np.unique(block.degrees):
            node_indices = np.flatnonzero(block.degrees == degree)
            batch_size = max(1, _BATCH_VECTORS // max(degree, self.dimensions))
            for batch in np.split(
                node_indices, range(batch_size, len(node_indices), batch_size)
            ):
                slots = block.slots[offsets[batch, None] + np.arange(degree)]
                vectors[batch] = self._solve(
                    _compute_moments(neighbour_vectors, slots), gram
                )
        return vectors

    def _solve(self, moments: np.ndarray, gram: np.ndarray) -> np.ndarray:
        """Solve the regularized normal equations for each node's factor vector.

        ``moments`` covers each node's neighbours; ``gram`` covers their entire side of the graph.
        """
        ridge = self.penalty * moments[:, -1:, -1:] * np.eye(self.dimensions)
        lhs = gram + self.weight * moments[:, :-1, :-1] + ridge
        rhs = (1 + self.weight) * moments[:, :-1, -1:]
        return np.linalg.solve(lhs, rhs)[:, :, 0].astype(np.float32)


def _blocks_to_dataframe(
    spark: SparkSession, blocks: RDD, key_schema: str
) -> DataFrame:
    """Flatten ``(keys, vectors)`` array pairs into a DataFrame with one row per key."""
    rows = blocks.flatMap(
        lambda pair: zip(pair[0].tolist(), map(np.ndarray.tolist, pair[1]))
    )
    return spark.createDataFrame(
        rows, f"{key_schema}, vector array<float>", verifySchema=False
    )


def _compute_moments(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the outer products of the vectors selected by each row of ``indices``.

    Each vector is augmented with a 1, so the last column holds the vector sum and the count.
    """
    width = vectors.shape[1] + 1
    moments = np.zeros((len(indices), width, width))
    for start in range(0, indices.shape[1], _BATCH_VECTORS):
        batch = indices[:, start : start + _BATCH_VECTORS]
        augmented = np.ones((*batch.shape, width))
        augmented[:, :, :-1] = vectors[batch]
        moments += augmented.transpose(0, 2, 1) @ augmented
    return moments


def _gram_matrix(vectors: np.ndarray) -> np.ndarray:
    return _compute_moments(vectors, np.arange(len(vectors))[None])[0, :-1, :-1]


def _sum_owner_moments(
    block: Block, vectors: np.ndarray, hubs: np.ndarray
) -> np.ndarray:
    """Return this block's owner moments per hub, followed by the moments of all its owners."""
    is_hub_edge = np.isin(block.neighbours, hubs)[block.slots]
    owner_rows = block.rows[is_hub_edge]
    hub_ids = block.neighbours[block.slots[is_hub_edge]]
    groups = [*(owner_rows[hub_ids == hub] for hub in hubs), np.arange(len(vectors))]
    return np.concatenate([_compute_moments(vectors, group[None]) for group in groups])
