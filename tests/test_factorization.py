"""Compare ALS latent factors with MLlib's and check shuffle volume during training."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tests.building import create_df
from trailsift.models.recommender import ALS_ITERATIONS, TasteModel
from trailsift.operators.bipartite import block_graph
from trailsift.operators.sets import collect_sets


def generate_section_visits(spark, n_users, n_sections, *extra_visits):
    """Generate user URL sets: the home page, 12 of a section's 30 URLs and occasional noise."""
    rng = np.random.default_rng(3)
    visits = list(extra_visits)
    for user in range(n_users):
        urls = 30 * rng.integers(n_sections) + rng.permutation(30)[:12]
        noise_urls = rng.integers(30 * n_sections, size=int(user % 4 == 0))
        visits += [(user, int(url) * (2**48 + 1)) for url in (-1, *urls, *noise_urls)]
    return collect_sets(create_df(spark, visits, "user int, url bigint"), "user", "url")


def get_shuffle_write_bytes(spark):
    executor = spark._jvm.org.apache.spark.executor.Executor
    return (
        executor.executorSourceLocalModeOnly().METRIC_SHUFFLE_BYTES_WRITTEN().getCount()
    )


def test_factors_are_shuffled_less_than_once_per_iteration_for_clustered_visits(spark):
    users = generate_section_visits(spark, 4000, 100)
    bytes_before = get_shuffle_write_bytes(spark)
    model = TasteModel.fit(users)
    factor_bytes = 48 * 4 * (len(model.tastes.collect()) + len(model.traits.collect()))
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < ALS_ITERATIONS * factor_bytes
    )


def test_factors_match_mllib_als(spark, limits):
    home_only_visit = (-1, -(2**48 + 1))
    isolated_visit = (-2, 2**63 - 1)
    users = generate_section_visits(spark, 60, 4, home_only_visit, isolated_visit)
    edges = users.items.select("set_id", "item").collect()
    set_ids, items = (sorted(set(side)) for side in zip(*edges))
    ratings = [(set_ids.index(set_id), items.index(item), 1) for set_id, item in edges]
    als = ALS(rank=5, maxIter=6, regParam=0.1, implicitPrefs=True, alpha=20.0, seed=7)
    als.setNumBlocks(spark.sparkContext.defaultParallelism)
    mllib = als.fit(create_df(spark, ratings, "user int, item int, rating int"))

    model = TasteModel.fit(users, dimensions=5, seed=7, sweeps=6)
    sides = (model.tastes, mllib.userFactors, set_ids), (
        model.traits,
        mllib.itemFactors,
        items,
    )
    for actual_df, expected_df, expected_keys in sides:
        keys, vectors = zip(*sorted(actual_df.collect()))
        assert list(keys) == expected_keys
        expected_vectors = np.array(
            [vector for _, vector in sorted(expected_df.collect())]
        )
        assert np.array(vectors) == pytest.approx(expected_vectors, abs=1e-5)


def test_block_graph_preserves_edges_and_limits_skew_for_identical_item_sets(spark):
    adjacency_df = spark.range(200).selectExpr(
        "id AS owner", "sequence(0, 39) AS items"
    )
    with block_graph(adjacency_df, 4) as graph:
        owners = graph.owners.values().collect()
        items = graph.items.values().collect()
    for blocks, sizes in ((owners, (200, 40)), (items, (40, 200))):
        edges = [
            pair for b in blocks for pair in zip(b.nodes[b.rows], b.neighbours[b.slots])
        ]
        assert sorted(edges) == list(product(*map(range, sizes)))
        assert max(len(block.slots) for block in blocks) <= 2.5 * len(edges) / 4
