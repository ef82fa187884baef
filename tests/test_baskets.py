"""Brute-force tests of pair counts, itemsets, random walks and communities on synthetic baskets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, get_final_plan, rows
from trailsift.operators import covisits, itemsets
from trailsift.operators.communities import detect_item_communities
from trailsift.operators.cooccurrence import (
    collect_baskets,
    find_frequent_pairs,
    find_top_cooccurring_items,
)

IMAGES = "abcdefghijk😀～"


def generate_baskets() -> list[frozenset[str]]:
    rng = random.Random(5)
    small_baskets = [
        rng.choices(IMAGES, range(13, 0, -1), k=rng.randint(1, 5)) for _ in range(40)
    ]
    large_baskets = [
        IMAGES,
        IMAGES,
        IMAGES[2:],
        IMAGES[::2],
        IMAGES[:9] + "xyz",
        IMAGES[5:] + "xyz",
    ]
    return [frozenset(basket) for basket in small_baskets + large_baskets + ["uv"]]


BASKETS = generate_baskets()
SUPPORT = Counter(
    subset
    for basket in BASKETS
    for size in range(len(basket) + 1)
    for subset in combinations(sorted(basket), size)
)


def create_hits_df(spark, baskets=BASKETS):
    hits = [(str(i), image) for i, basket in enumerate(baskets) for image in basket]
    return create_df(spark, hits + hits[:30], "client string, image string")


def create_baskets_df(spark, baskets=BASKETS):
    return collect_baskets(create_hits_df(spark, baskets), "client", "image")


def get_expected_pairs(min_count):
    counts = Counter(pair for basket in BASKETS for pair in permutations(basket, 2))
    return [
        (a, SUPPORT[a,], b, SUPPORT[b,], n)
        for (a, b), n in counts.items()
        if n >= min_count
    ]


@pytest.mark.parametrize("min_count", [1, 5])
def test_pair_counts_match_brute_force(spark, limits, min_count):
    assert_same_rows(
        rows(find_frequent_pairs(create_baskets_df(spark), min_count)),
        get_expected_pairs(min_count),
    )


def test_top_cooccurring_items_match_brute_force(spark, limits):
    expected, rank_by_item = [], Counter()
    for pair in sorted(
        get_expected_pairs(2), key=lambda pair: (-pair[4], pair[3], pair[2])
    ):
        rank_by_item[pair[0]] += 1
        expected += [(*pair, rank_by_item[pair[0]])] * (rank_by_item[pair[0]] <= 2)
    assert_same_rows(
        rows(find_top_cooccurring_items(create_baskets_df(spark), 2, k=2)), expected
    )


def test_full_site_crawlers_do_not_cause_pair_explosion(spark):
    hits_df = spark.range(60_000).selectExpr(
        "string(id % 2) AS client", "string(id DIV 2) AS image"
    )
    related_df = covisits.find_top_related_images(hits_df, k=3)
    assert related_df.count() == 90_000
    single_image_df = related_df.filter(F.col("image") == "1")
    assert rows(single_image_df, "position", "related_image") == [
        (1, "0"),
        (2, "10"),
        (3, "100"),
    ]


@pytest.mark.parametrize("listed_tail", [2, 16])
def test_mines_frequent_itemsets_of_any_size(spark, monkeypatch, listed_tail):
    monkeypatch.setattr(itemsets, "_MAX_LISTED_TAIL", listed_tail)
    assert_same_rows(
        rows(itemsets.mine_frequent_itemsets(create_baskets_df(spark), 4)),
        [(list(items), n) for items, n in SUPPORT.items() if len(items) > 1 and n >= 4],
    )


def test_itemset_expansion_does_not_broadcast(spark, monkeypatch):
    def capture_plan(branches_df, materialize=itemsets.materialize):
        plans.append(get_final_plan(branches_df))
        return materialize(branches_df)

    plans = []
    monkeypatch.setattr(itemsets, "_MAX_LISTED_TAIL", 2)
    monkeypatch.setattr(itemsets, "materialize", capture_plan)
    assert (
        itemsets.mine_frequent_itemsets(
            create_baskets_df(spark, ["abcde"] * 2), 2
        ).count()
        == 26
    )
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans[1:])


def test_rules_have_higher_confidence_than_all_antecedent_subsets(spark):
    joint_support = {
        tuple(item for item in items if item != "d"): n
        for items, n in SUPPORT.items()
        if "d" in items and n >= 3
    }
    confidence = {
        items: Fraction(n, SUPPORT[items]) for items, n in joint_support.items()
    }
    expected = [
        (
            list(items),
            SUPPORT[items],
            joint_support[items],
            float(value),
            float(value / confidence[()]),
        )
        for items, value in confidence.items()
        if items
        and all(
            value > confidence[s]
            for n in range(len(items))
            for s in combinations(items, n)
        )
    ]
    assert max(len(items) for items, *_ in expected) > 1
    assert_same_rows(
        rows(itemsets.anchor_rules(create_baskets_df(spark), "d", 3)), expected
    )


def test_random_walk_conserves_probability_and_reaches_only_connected_images(spark):
    scores = Counter({"x": 1.0})
    for _ in range(10):
        next_scores = Counter({"x": 0.15})
        for basket in BASKETS:
            inflow = sum(scores[image] / SUPPORT[image,] for image in basket)
            next_scores.update({image: 0.85 * inflow / len(basket) for image in basket})
        scores = +next_scores
    assert "u" not in scores and sum(scores.values()) == pytest.approx(1)
    assert_same_rows(
        rows(covisits.random_walk(create_hits_df(spark), "x")), scores.items()
    )
    assert covisits.random_walk(create_hits_df(spark), "nowhere", steps=2).isEmpty()


def test_detects_planted_communities_despite_hub_images(spark):
    rng = random.Random(6)
    topics = [[f"{topic}/{i}" for i in range(12)] for topic in range(8)]
    baskets = [
        {
            "logo",
            "banner",
            *rng.sample(rng.choice(topics), 4),
            rng.choice(rng.choice(topics)),
        }
        for _ in range(500)
    ]
    actual = rows(
        detect_item_communities(create_baskets_df(spark, [*baskets, {"stray"}]))
    )
    community_by_image = {image: label for image, label, _ in actual}
    assert [
        len({community_by_image[image] for image in topic}) for topic in topics
    ] == [1] * 8
    assert len({community_by_image[topic[0]] for topic in topics}) == 8
    assert ("stray", "stray", 1) in actual and len(actual) == 8 * 12 + 3


def test_small_communities_merge_into_large_one_in_few_iterations(spark):
    topic = ["t1", "t2", "t3"]
    rare_images = [f"rare{i}" for i in range(30)]
    baskets = [topic] * 20 + [["x", "y"]] * 500
    baskets += [
        basket for image in rare_images for basket in ([image], [image, *topic])
    ]
    communities_df = detect_item_communities(
        create_baskets_df(spark, baskets), max_steps=6
    )
    assert Counter(rows(communities_df, "community", "community_size")) == {
        ("t1", 33): 33,
        ("x", 2): 2,
    }
