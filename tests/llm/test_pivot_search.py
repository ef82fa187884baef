"""Tests comparing top-k inner product search with a brute-force reference."""

import math
import random

import numpy as np

from tests.building import create_df
from tests.comparing import rows
from tests.llm.texts import with_conflicting_columns
from trailsift.llm.pivot_search import (
    MAX_BLOCK_VECTORS,
    CandidateBlock,
    PivotIndex,
    quantize_vectors,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors: list[tuple], k: int) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    scores_by_query: dict[int, dict[int, int]] = {}
    for query_id, query in (row for row in quantized if row[0] % 5 == 0):
        for vec_id, vector in (row for row in quantized if row[0] != query_id):
            score = max(
                -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
            )
            scores = scores_by_query.setdefault(query_id, {})
            scores[vec_id] = max(score, scores.get(vec_id, score))
    return sorted(
        (query_id, rank, vec_id, scores[vec_id])
        for query_id, scores in scores_by_query.items()
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        )
    )


def search(spark, vectors: list[tuple], k: int) -> list[tuple]:
    vectors_df = quantize_vectors(
        with_conflicting_columns(create_df(spark, vectors, SCHEMA)),
        "vec_id",
        "embedding",
    )
    return rows(
        PivotIndex.build(vectors_df, n_pivots=8).search(
            vectors_df.filter("id % 5 = 0"), k
        )
    )


def test_search_is_exact_with_ties_edge_cases_and_small_blocks(spark, configure):
    configure({MAX_BLOCK_VECTORS.key: 16})
    rng = random.Random(1)
    centroids = [[rng.gauss(0, 2) for _ in range(4)] for _ in range(5)]
    vectors = [
        (i, [x + rng.gauss(0, 0.2) for x in rng.choice(centroids)]) for i in range(140)
    ]
    vectors += [(i, centroids[0]) for i in range(-70, 0)]
    vectors += [
        (200, None),
        (205, [1.0, None]),
        (210, [math.nan, 1.0]),
        (215, [-math.inf]),
        (220, []),
        (225, [0.5]),
        (230, [0.1] * 900),
        (235, [0.0] * 4),
        (None, [9.0] * 4),
        vectors[5],
        (10, [-3.0, 1.0, 0.0, 2.0]),
    ]
    assert search(spark, vectors, 4) == brute_force_top_k(vectors, 4)


def test_search_is_exact_with_large_components_and_fewer_than_k_candidates(spark):
    vectors = [(0, [1e7, 1e-3]), (1, [1e5, 3e-3]), (2, [1e5, 2e-3]), (5, [-1e9, 1.0])]
    assert search(spark, vectors, 10) == brute_force_top_k(vectors, 10)


def test_empty_input_returns_no_results(spark):
    assert search(spark, [], 3) == []


def test_bounds_prune_most_candidates_in_low_dimensions():
    points = np.random.default_rng(0).integers(-1000, 1000, (5000, 3))
    pivots = np.vstack((np.zeros(3), points[:15]))
    distances = np.linalg.norm(points - pivots[:, None], axis=2)
    block = CandidateBlock(np.arange(5000), points, distances, 2000.0)
    for query_id in range(100, 120):
        ids, _, n_scored = block.best(
            points[query_id], distances[:, query_id], 5, -(2**63), None
        )
        assert (
            ids.tolist()
            == np.argsort(-(points @ points[query_id]), kind="stable")[:5].tolist()
        )
        assert n_scored < 500
