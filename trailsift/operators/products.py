"""Exact top-k inner product search between two tables of vectors, without a cross join.

An inner product is at most the product of the two norms. Items are bucketed by descending norm.
Searching the first bucket gives each query a score threshold, and the query then probes only the
buckets whose norms are large enough to reach it. Each bucket holds as many items as a task may
load, which minimizes shuffling of vectors. A task scans its bucket in batches and prunes each query
as soon as the remaining norms are too small.

Applying a linear transform to the queries and its inverse transpose to the items preserves all
inner products. Norms are computed under the transform that minimizes them, tightening the bound.

In the intermediate DataFrames, ``length`` is the norm, ``shelf`` is the bucket ID, and ``bar`` is
the score threshold.

See Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product",
SIGMOD 2015.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.operators.ordering import top_per_group, with_row_numbers
from trailsift.operators.skew import find_hot_groups, join_skewed
from trailsift.settings import MAX_BLOCK_ITEMS, MAX_GROUP_ROWS, MAX_PAIRING_ROWS
from trailsift.storage.scratch import materialize

# Scores are rounded to this many decimals so that summation order cannot affect ties.
_DECIMALS = 6

# Norms are quantized on a log scale with this many bins per doubling.
_STEPS = 16

# Inflates the product of two norms to allow for floating-point error.
_NORM_TOLERANCE_FACTOR = 1 + 1e-9

# Fraction of the trace added to the second-moment diagonal to keep the transform bounded.
_DIAGONAL_REGULARIZATION = 1e-5


def find_top_inner_products(
    queries: DataFrame, items: DataFrame, excluded: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` items by ``score`` for each ``query``, with their ``position``.

    ``queries`` has ``query`` and ``vector``, ``items`` has ``item`` and ``vector``, and
    ``excluded`` has the ``query`` and ``item`` pairs to skip. Ties go to the smaller item.
    All three inputs are read several times, so they should be materialized.
    """
    bucket_size = MAX_GROUP_ROWS.get(items.sparkSession)
    queries, items = _with_balanced_norms(queries, items)
    ranked_items = with_row_numbers(items, [F.desc("length"), "item"], "place")
    bucketed_items = materialize(
        ranked_items.withColumn("shelf", F.expr(f"place DIV {bucket_size}"))
    )
    exclusion_lists = materialize(_build_exclusion_lists(excluded, bucketed_items))

    last_bucket = _last_norm_bucket(bucketed_items, F.try_divide("bar", "length"))
    score_threshold = F.when(
        F.count("*") >= k, F.min("score") - 10**-_DECIMALS
    ).alias("bar")

    def search_buckets(
        active_queries: DataFrame, lists: DataFrame, buckets: Column
    ) -> DataFrame:
        threshold = F.coalesce("bar", F.lit(-np.inf)).alias("bar")
        visits = active_queries.select(
            "query", "vector", "length", threshold, F.explode(buckets).name("shelf")
        )
        matching_bucket = F.array_intersect(F.array("shelf"), buckets)
        target_buckets = F.when(F.col("shelf").isNull(), buckets).otherwise(
            matching_bucket
        )
        lists = lists.select(
            "query", "excluded", F.explode(target_buckets).name("shelf")
        )
        return _best_on_shelves(visits, lists, bucketed_items, k)

    initial_queries = queries.withColumn("bar", F.lit(None).cast("double"))
    candidates = search_buckets(
        initial_queries, exclusion_lists, F.array(F.lit(0).cast("bigint"))
    )
    if bucketed_items.count() > bucket_size:
        candidates = materialize(candidates)
        active_queries = queries.join(
            candidates.groupBy("query").agg(score_threshold), "query", "left"
        )
        active_queries = materialize(
            active_queries.withColumn("last_shelf", last_bucket).where("last_shelf > 0")
        )
        lists = exclusion_lists.join(
            active_queries.select("query", "last_shelf"), "query"
        )
        candidates = candidates.unionByName(
            search_buckets(active_queries, lists, F.sequence(F.lit(1), "last_shelf"))
        )
    return top_per_group(candidates, ["query"], [F.desc("score"), "item"], k)


def _build_exclusion_lists(excluded: DataFrame, shelved: DataFrame) -> DataFrame:
    """Collect the ``excluded`` items per ``query``; a null ``shelf`` applies to every bucket.

    Only oversized lists are split by bucket, because that requires a join on their items.
    """
    excluded = excluded.dropna(subset=["query"])
    excluded_set = F.collect_set("item").alias("excluded")
    any_bucket = F.lit(None).cast("bigint")
    if hot_queries := find_hot_groups(excluded, ["query"], MAX_BLOCK_ITEMS):
        regular_rows, hot_rows = hot_queries.split(excluded)
        exclusions = join_skewed(hot_rows, shelved.select("item", "shelf"), ["item"])
        exclusions = exclusions.unionByName(
            regular_rows.withColumn("shelf", any_bucket)
        )
    else:
        exclusions = excluded.withColumn("shelf", any_bucket)
    return exclusions.groupBy("query", "shelf").agg(excluded_set)


def _with_balanced_norms(
    queries: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``length`` to both tables: the norm under a transform that equalizes second moments."""
    query_moments = _second_moments(queries)
    item_moments = _second_moments(items)
    if not (query_moments.any() and item_moments.any()):
        return queries.withColumn("length", F.lit(0.0)), items.withColumn(
            "length", F.lit(0.0)
        )
    root = _matrix_power(query_moments, 0.5)
    inverse_root = _matrix_power(query_moments, -0.5)
    transform = _matrix_power(
        inverse_root @ _matrix_power(root @ item_moments @ root, 0.5) @ inverse_root,
        0.5,
    )
    return _with_transformed_norm(queries, transform), _with_transformed_norm(
        items, np.linalg.inv(transform).T
    )


def _second_moments(vectors: DataFrame) -> np.ndarray:
    """Sum the vectors' outer products and apply :data:`_DIAGONAL_REGULARIZATION`."""

    def sum_outer_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matrices = (
            np.stack(batch["vector"]).astype(float) for batch in batches if len(batch)
        )
        total = sum(matrix.T @ matrix for matrix in matrices)
        if np.ndim(total):
            yield pd.DataFrame({"cell": range(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(
        sum_outer_products, "cell int, value double"
    )
    values = [
        value for _, value in sorted(cells.groupBy("cell").sum("value").collect())
    ]
    n_dims = round(len(values) ** 0.5)
    moments = np.reshape(values, (n_dims, n_dims))
    return moments + _DIAGONAL_REGULARIZATION * moments.trace() * np.eye(n_dims)


def _matrix_power(symmetric_matrix: np.ndarray, exponent: float) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return (eigenvectors * eigenvalues**exponent) @ eigenvectors.T


def _with_transformed_norm(vectors: DataFrame, transform: np.ndarray) -> DataFrame:
    @F.pandas_udf("double")
    def compute_norm(batch: pd.Series) -> pd.Series:
        matrix = np.reshape(batch.to_list(), (-1, len(transform)))
        return pd.Series(np.linalg.norm(matrix @ transform, axis=1))

    return vectors.withColumn("length", compute_norm("vector"))


def _last_norm_bucket(shelved: DataFrame, min_norm: Column) -> Column:
    """Return the last bucket that may hold a norm of at least ``min_norm``, or the final bucket
    if that is null or not positive. The range of doubles bounds the lookup table's size.
    """

    def quantize_norm(norm: Column) -> Column:
        return F.floor(_STEPS * F.log2(norm))

    last_bucket_by_bin = dict(
        shelved.groupBy(quantize_norm(F.col("length"))).agg(F.max("shelf")).collect()
    )
    max_bucket = max(last_bucket_by_bin.values(), default=0)
    bins = [norm_bin for norm_bin in last_bucket_by_bin if norm_bin is not None] or [0]
    descending_bins = range(max(bins), min(bins) - 1, -1)
    lookup_table = np.maximum.accumulate(
        [last_bucket_by_bin.get(norm_bin, 0) for norm_bin in descending_bins]
    )
    index = F.greatest(max(bins) - quantize_norm(min_norm), F.lit(0)).cast("int")
    last_bucket = F.when(min_norm > 0, F.get(F.lit(lookup_table), index))
    return F.coalesce(last_bucket, F.lit(max_bucket)).cast("bigint")


def _best_on_shelves(
    visits: DataFrame, lists: DataFrame, shelved: DataFrame, k: int
) -> DataFrame:
    """Find the top ``k`` items that reach the threshold for each query and bucket in ``visits``.

    A bucket's queries are hash-partitioned into tiles of bounded size, and its items are replicated
    to each tile. Exclusion ``lists`` are joined within the tile, so vectors are shuffled only once.
    """
    spark = visits.sparkSession
    batch_size = MAX_PAIRING_ROWS.get(spark)
    query_counts = dict(visits.groupBy("shelf").count().collect())
    queries_per_core = ceil(
        sum(query_counts.values()) / spark.sparkContext.defaultParallelism
    )
    tile_size = min(MAX_GROUP_ROWS.get(spark), max(batch_size, queries_per_core))
    tile_counts = [
        ceil(query_counts.get(bucket, 0) / tile_size)
        for bucket in range(max(query_counts, default=0) + 1)
    ]
    n_tiles, tile_end = (
        F.get(F.lit(np.array(values, np.int32)), F.col("shelf").cast("int"))
        for values in (tile_counts, np.cumsum(tile_counts))
    )
    tiled_queries = visits.unionByName(
        lists.where(n_tiles > 0), allowMissingColumns=True
    )
    tiled_queries = tiled_queries.withColumn(
        "tile", tile_end - 1 - F.pmod(F.hash("query"), n_tiles)
    )
    tiled_items = shelved.where(n_tiles > 0).select(
        F.explode(F.sequence(tile_end - n_tiles, tile_end - 1)).name("for_tile"),
        "item",
        "vector",
        "length",
    )

    def search_tile(query_rows: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        is_exclusion = query_rows["excluded"].notna()
        queries = query_rows[~is_exclusion].drop(columns="excluded")
        queries = queries.merge(
            query_rows.loc[is_exclusion, ["query", "excluded"]], "left", "query"
        )
        return (
            pd.DataFrame()
            if queries.empty or items.empty
            else _search_norm_bucket(queries, items, k, batch_size)
        )

    dtypes = dict(tiled_queries.dtypes + tiled_items.dtypes)
    # Use one task per tile, because a tile takes far more compute than its byte size suggests.
    grouped_queries, grouped_items = (
        df.repartitionById(max(1, sum(tile_counts)), key).groupBy(key)
        for df, key in ((tiled_queries, "tile"), (tiled_items, "for_tile"))
    )
    return grouped_queries.cogroup(grouped_items).applyInPandas(
        search_tile, f"query {dtypes['query']}, item {dtypes['item']}, score double"
    )


def _search_norm_bucket(
    queries: pd.DataFrame, items: pd.DataFrame, k: int, step: int
) -> pd.DataFrame:
    """Search one bucket in descending norm order, in batches of ``step`` items and queries."""
    items = items.sort_values("item")
    item_ids = items["item"].to_numpy()
    item_norms = items["length"].to_numpy()
    query_matrix, item_matrix = (np.stack(side["vector"]) for side in (queries, items))
    query_norms = queries["length"].to_numpy()
    thresholds = queries["bar"].to_numpy(copy=True)
    norm_order = np.argsort(-item_norms, kind="stable")
    exclusion_lists = queries["excluded"].reset_index(drop=True).dropna()
    excluded_ids = np.concatenate([item_ids[:0], *exclusion_lists])
    match_indices = item_ids.searchsorted(excluded_ids).clip(max=len(item_ids) - 1)
    in_bucket = item_ids[match_indices] == excluded_ids
    excluded_rows = exclusion_lists.index.to_numpy().repeat(
        [len(ids) for ids in exclusion_lists]
    )[in_bucket]
    excluded_ranks = norm_order.argsort()[match_indices[in_bucket]]

    top_scores = np.full((len(query_matrix), k), -np.inf)
    top_indices = np.zeros((len(query_matrix), k), int)
    for start in range(0, len(item_ids), step):
        columns = norm_order[start : start + step]
        active_rows = np.flatnonzero(
            query_norms * item_norms[columns[0]] * _NORM_TOLERANCE_FACTOR >= thresholds
        )
        if not len(active_rows):
            break
        batch_vectors = item_matrix[columns].astype(float).T
        in_batch = excluded_ranks // step == start // step
        masked_rows = excluded_rows[in_batch]
        masked_columns = excluded_ranks[in_batch] - start
        for rows in np.split(active_rows, range(step, len(active_rows), step)):
            scores = query_matrix[rows].astype(float) @ batch_vectors
            in_query_batch = np.isin(masked_rows, rows)
            scores[
                rows.searchsorted(masked_rows[in_query_batch]),
                masked_columns[in_query_batch],
            ] = -np.inf
            meets_threshold = scores.max(axis=1) >= thresholds[rows]
            rows = rows[meets_threshold]
            scores = scores[meets_threshold].round(_DECIMALS)
            top_scores[rows], top_indices[rows] = _update_top_k(
                top_scores[rows], top_indices[rows], scores, columns
            )
            thresholds[rows] = np.maximum(
                thresholds[rows], top_scores[rows, -1] - 10**-_DECIMALS
            )

    has_score = top_scores > -np.inf
    pairs = {
        "query": queries["query"].to_numpy()[has_score.nonzero()[0]],
        "item": item_ids[top_indices[has_score]],
    }
    return pd.DataFrame({**pairs, "score": top_scores[has_score]})


def _update_top_k(
    top_scores: np.ndarray,
    top_indices: np.ndarray,
    scores: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``scores`` of new ``items`` into each row's top-k scores and item indices."""
    n_rows, k = top_scores.shape
    batch_k = min(k, len(items))
    rows, columns = np.nonzero(scores >= np.partition(scores, -batch_k)[:, [-batch_k]])
    merged_scores = np.append(top_scores, scores[rows, columns])
    merged_indices = np.append(top_indices, items[columns])
    rows = np.append(np.arange(n_rows).repeat(k), rows)
    order = np.lexsort((merged_indices, -merged_scores, rows))
    selected = order[
        rows[order].searchsorted(np.arange(n_rows))[:, None] + np.arange(k)
    ]
    return merged_scores[selected], merged_indices[selected]
