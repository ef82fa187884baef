"""Bipartite owner-item graph, partitioned into blocks to minimize shuffled data.

A job that alternates between the two sides sends a node's value once to every other block that
contains one of its neighbours. With hash partitioning, that is nearly once per link. Nodes are
therefore first reassigned to the block with most of their neighbours, subject to its capacity. This
only affects partitioning: every link is kept, and an unstructured graph costs as much as it does
with hash partitioning.

The most frequent items (hubs) have no block, since it would need the values of most owners.

Blocks are keyed RDDs of arrays, which keep their partitioning across jobs without being written.

See Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs", WSDM 2013.
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.skew import find_hot_buckets

# Number of label propagation iterations for each side of the graph.
_PARTITIONING_ITERATIONS = 10

# Reassignment may fill a block up to this multiple of the mean number of links per block.
_BLOCK_CAPACITY_FACTOR = 1.5

_MAX_HUBS = 64
_ROWS_PER_BATCH = 20_000


@dataclass(frozen=True)
class Block:
    """A partition of one side of the graph, with sorted ``nodes`` and their ``degrees``.

    ``neighbours`` holds the adjacent nodes, sorted by block and ID, with the hubs last.
    ``slots`` holds each link's index into ``neighbours``, grouped by node. ``routes`` maps each
    block of the other side to the indices of the ``nodes`` linked to it.
    """

    number: int
    nodes: np.ndarray
    degrees: np.ndarray
    neighbours: np.ndarray
    slots: np.ndarray
    routes: dict[int, np.ndarray]

    @property
    def rows(self) -> np.ndarray:
        """Each link's index into ``nodes``."""
        return np.arange(len(self.nodes)).repeat(self.degrees)


# Computes a block's node values from its non-hub neighbours' values, one array per sending block.
BlockUpdateFn = Callable[[Block, list[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class BlockGraph:
    """Owner and item blocks keyed by block number, plus the sorted hub IDs.

    ``homes`` maps each initial hash block to its owner IDs and their final block assignments.
    """

    owners: RDD
    items: RDD
    hubs: np.ndarray
    homes: RDD
    n_blocks: int

    def with_values(self, values_df: DataFrame, dtype: type) -> RDD:
        """Pair each owner block with its values, given an (owner, value) row for every owner."""
        n_blocks = self.n_blocks

        def split_by_hash(rows: Iterator) -> Iterator:
            for owners, values in _iter_column_batches(rows):
                owners = np.array(owners, np.int64)
                yield from _split_by_key(
                    _hash_partition(owners, n_blocks), owners, np.array(values, dtype)
                )

        def sort_values_by_owner(pieces: Iterable) -> np.ndarray:
            owners, values = _concat_arrays(pieces)
            return values[owners.argsort()]

        def split_by_assignment(group: tuple) -> Iterator:
            for owners, assignments in group[0]:
                yield from _split_by_key(
                    assignments, owners, sort_values_by_owner(group[1])
                )

        hashed = _shuffle_to_blocks(
            values_df.rdd.mapPartitions(split_by_hash), n_blocks
        )
        reassigned = (
            self.homes.cogroup(hashed, n_blocks).values().flatMap(split_by_assignment)
        )
        return self.owners.cogroup(
            _shuffle_to_blocks(reassigned, n_blocks), n_blocks
        ).flatMapValues(
            lambda group: [
                (block, sort_values_by_owner(group[1])) for block in group[0]
            ]
        )


@contextmanager
def block_graph(links: DataFrame, n_blocks: int) -> Iterator[BlockGraph]:
    """Build a graph from materialized ``links`` and persist it until the context exits.

    ``links`` has ``owner`` and an array of ``items``, all integers. An owner may have many rows.
    """
    hubs = _find_hubs(links)

    def assign_by_hash(rows: Iterator) -> Iterator:
        for owners, item_lists in _iter_column_batches(rows):
            owners = np.array(owners, np.int64).repeat(
                [len(items) for items in item_lists]
            )
            items = np.fromiter(chain.from_iterable(item_lists), np.int64)
            item_assignments = _hash_partition(items, n_blocks)
            item_assignments[np.isin(items, hubs)] = n_blocks
            yield owners, _hash_partition(owners, n_blocks), items, item_assignments

    def assign_by_majority(block: Block, pieces: list[np.ndarray]) -> tuple:
        n_hubs = len(block.neighbours) - sum(map(len, pieces))
        assignments = majority_vote(block, pieces)
        rows = block.rows
        item_assignments = np.concatenate(
            [*pieces, np.full(n_hubs, n_blocks, assignments.dtype)]
        )
        item_arrays = block.neighbours[block.slots], item_assignments[block.slots]
        return block.nodes[rows], assignments[rows], *item_arrays

    majority_vote = partial(_assign_majority_blocks, n_blocks=n_blocks)
    hashed = links.select("owner", "items").rdd.mapPartitions(assign_by_hash)
    owners, items = initial_blocks = _build_bipartite_blocks(hashed, n_blocks)
    owner_assignments = owners.mapValues(
        lambda block: (block, _hash_partition(block.nodes, n_blocks))
    )
    for _ in range(_PARTITIONING_ITERATIONS):
        item_assignments = propagate_values(owner_assignments, items, majority_vote)
        owner_assignments = propagate_values(item_assignments, owners, majority_vote)
    reassigned = (
        propagate_values(item_assignments, owners, assign_by_majority).values().values()
    )
    final_blocks = _build_bipartite_blocks(reassigned, n_blocks)
    assignments = owner_assignments.mapValues(lambda pair: (pair[0].nodes, pair[1]))
    try:
        yield BlockGraph(*final_blocks, hubs, assignments, n_blocks)
    finally:
        for rdd in (*initial_blocks, *final_blocks):
            rdd.unpersist()


def propagate_values(
    senders: RDD, receivers: RDD, update_fn: BlockUpdateFn, in_place: bool = False
) -> RDD:
    """Pair each receiver block with the result of ``update_fn`` on its neighbours' values.

    ``senders`` holds the other side's blocks and their values. If it is persisted, set ``in_place``
    to read messages between blocks with the same number locally instead of shuffling them.
    """
    n_blocks = receivers.getNumPartitions()

    def emit_messages(partition: Iterator, shuffled: bool) -> Iterator:
        for block_id, (block, values) in partition:
            for target, indices in block.routes.items():
                if shuffled != (in_place and target == block_id):
                    yield target, (np.array(block_id), values[indices])

    def apply_update(group: tuple) -> list:
        pieces = [values for _, values in sorted(group[1], key=itemgetter(0))]
        return [(block, update_fn(block, pieces)) for block in group[0]]

    messages = _shuffle_to_blocks(
        senders.mapPartitions(partial(emit_messages, shuffled=True)), n_blocks
    )
    if in_place:
        emit_local = partial(emit_messages, shuffled=False)
        messages = messages.union(
            senders.mapPartitions(emit_local, preservesPartitioning=True)
        )
    return receivers.cogroup(messages, n_blocks).flatMapValues(apply_update)


def _find_hubs(links: DataFrame) -> np.ndarray:
    hot_items = find_hot_buckets(
        links.select(F.explode("items").alias("item")), ["item"]
    )
    hubs = (
        hot_items.sizes.orderBy(F.desc("estimated_rows"), "item").take(_MAX_HUBS)
        if hot_items
        else []
    )
    return np.array(sorted(hub["item"] for hub in hubs), np.int64)


def _build_bipartite_blocks(links: RDD, n_blocks: int) -> tuple[RDD, RDD]:
    """Build owner and item blocks from (owners, owner block IDs, items, item block IDs) arrays.

    Hubs use ``n_blocks`` as a sentinel block ID.
    """

    def build_blocks(groups: Iterator) -> Iterator:
        for block_id, pieces in groups:
            yield block_id, _build_block(block_id, *_concat_arrays(pieces), n_blocks)

    def build_side(link_arrays: RDD) -> RDD:
        pieces = link_arrays.flatMap(lambda arrays: _split_by_key(*arrays)).filter(
            lambda kv: kv[0] < n_blocks
        )
        groups = _shuffle_to_blocks(pieces, n_blocks).groupByKey(n_blocks)
        blocks = groups.mapPartitions(build_blocks, preservesPartitioning=True)
        return blocks.persist(StorageLevel.MEMORY_AND_DISK)

    return build_side(links.map(itemgetter(1, 0, 2, 3))), build_side(
        links.map(itemgetter(3, 2, 0, 1))
    )


def _build_block(
    block_id: int,
    src_ids: np.ndarray,
    dst_ids: np.ndarray,
    dst_blocks: np.ndarray,
    n_blocks: int,
) -> Block:
    """Build a block from the links between ``src_ids`` and the ``dst_ids`` in ``dst_blocks``."""
    nodes, rows, degrees = np.unique(src_ids, return_inverse=True, return_counts=True)
    neighbours = []
    slots = np.empty(len(src_ids), np.int32)
    routes = {}
    n_neighbours = 0
    for dst_block, (links,) in _split_by_key(dst_blocks, np.arange(len(src_ids))):
        neighbour_ids, indices = np.unique(dst_ids[links], return_inverse=True)
        slots[links] = n_neighbours + indices
        neighbours.append(neighbour_ids)
        n_neighbours += len(neighbour_ids)
        if dst_block < n_blocks:
            routes[dst_block] = np.unique(rows[links]).astype(np.int32)
    sorted_slots = (np.sort(rows * n_neighbours + slots) % n_neighbours).astype(
        np.int32
    )
    return Block(
        block_id, nodes, degrees, np.concatenate(neighbours), sorted_slots, routes
    )


def _assign_majority_blocks(
    block: Block, pieces: list[np.ndarray], n_blocks: int
) -> np.ndarray:
    """Assign each node to its neighbours' majority block, or to this block if that one is full."""
    assignments = np.full(len(block.nodes), block.number, np.min_scalar_type(n_blocks))
    neighbour_blocks = np.concatenate([assignments[:0], *pieces])
    non_hub_mask = block.slots < len(neighbour_blocks)
    vote_keys = (
        block.rows[non_hub_mask] * n_blocks
        + neighbour_blocks[block.slots[non_hub_mask]]
    )
    vote_keys, votes = np.unique(vote_keys, return_counts=True)
    rows, candidates = np.divmod(vote_keys, n_blocks)
    # Down-weight votes for heavily loaded blocks to keep the partitions balanced.
    weights = votes / np.bincount(candidates, votes)[candidates]
    max_weights = np.zeros(len(assignments))
    np.maximum.at(max_weights, rows, weights)
    is_best = weights == max_weights[rows]
    assignments[rows[is_best]] = candidates[is_best]
    capacity = _BLOCK_CAPACITY_FACTOR * len(block.slots) / n_blocks
    for _, (indices, degrees) in list(
        _split_by_key(assignments, np.arange(len(assignments)), block.degrees)
    ):
        assignments[indices[degrees.cumsum() > capacity]] = block.number
    return assignments


def _hash_partition(nodes: np.ndarray, n_blocks: int) -> np.ndarray:
    """Return each node's initial block ID, using Fibonacci hashing."""
    hashes = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (hashes % np.uint64(n_blocks)).astype(np.min_scalar_type(n_blocks))


def _shuffle_to_blocks(pairs: RDD, n_blocks: int) -> RDD:
    """Partition (block ID, arrays) pairs by block ID, compressing the arrays in transit.

    Raw numbers compress poorly, so they are split into byte planes: all first bytes, then all
    second bytes, and so on.
    """

    def compress_array(array: np.ndarray) -> tuple:
        planes = array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        compressor = zlib.compressobj(strategy=zlib.Z_RLE)
        return (
            compressor.compress(planes.tobytes()) + compressor.flush(),
            array.dtype,
            array.shape,
        )

    def decompress_array(data: bytes, dtype: np.dtype, shape: tuple) -> np.ndarray:
        planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(
            dtype.itemsize, -1
        )
        return planes.T.ravel().view(dtype).reshape(shape)

    shuffled = pairs.mapValues(
        lambda arrays: [compress_array(array) for array in arrays]
    ).partitionBy(n_blocks)
    return shuffled.mapValues(
        lambda arrays: [decompress_array(*array) for array in arrays]
    )


def _split_by_key(keys: np.ndarray, *arrays: np.ndarray) -> Iterator[tuple[int, tuple]]:
    """Yield each distinct key in sorted order with the matching elements of every array."""
    order = keys.argsort(kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    for key, indices in zip(unique_keys.tolist(), np.split(order, starts[1:])):
        yield key, tuple(array[indices] for array in arrays)


def _concat_arrays(pieces: Iterable[tuple]) -> list[np.ndarray]:
    return [np.concatenate(parts) for parts in zip(*pieces)]


def _iter_column_batches(rows: Iterator) -> Iterator[tuple]:
    """Yield batches of rows, each transposed into a tuple of columns."""
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield tuple(zip(*batch))
