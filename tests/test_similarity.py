"""Set similarity tests against brute force, using synthetic duplicates, near duplicates and crawlers."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, expected, records, rows
from trailsift.operators import similarity
from trailsift.operators.components import find_component_roots
from trailsift.operators.minhash import MinHash
from trailsift.operators.setjoin import find_representative_pairs, find_similar_sets
from trailsift.operators.sets import SetFamily
from trailsift.plans import similarity as jobs
from trailsift.settings import MAX_PAIRING_ROWS
from trailsift.storage.scratch import materialize


def generate_sets() -> dict[str, frozenset[int]]:
    rng = random.Random(3)
    urls = [-(2**63), 2**63 - 1, *range(48)]
    sets = {"crawler": frozenset(urls), "crawler 2": frozenset(urls[3:])}
    for group in range(6):
        base_urls = rng.sample(urls, rng.randint(11, 18))
        for member in range(6):
            extra_urls = rng.sample(urls, rng.choice([0, 0, 1, 3]))
            sets[f"{rng.choice('9é😀～')}{group}{member}"] = frozenset(
                base_urls + extra_urls
            )
    for member in range(24):
        member_urls = [
            rng.choice([1000 + member, 100 + member // 3])
            for _ in range(1 + member // 20)
        ]
        sets[f"kiosk{member}"] = frozenset(
            [*range(200, 230 - member % 8 // 7), *member_urls]
        )
    return sets | {f"robot{i}": frozenset(range(12)) for i in range(12)}


SETS = generate_sets()
JACCARD_SCORES = {
    (a, b): Fraction(len(SETS[a] & SETS[b]), len(SETS[a] | SETS[b]))
    for a, b in combinations(sorted(SETS), 2)
    if SETS[a] & SETS[b]
}


def build_user_sets(spark, sets=SETS):
    visits = [(client, url) for client, urls in sets.items() for url in urls]
    visits += [("passer-by", url % 10) for url in range(40)] + visits[:20]
    return similarity.user_sets(
        create_df(spark, visits, "client string, url_id bigint")
    )


def get_expected_top_pairs(pair_scores, k):
    ranked = sorted(
        ((-1 if s == 1 else s, *pair) for pair, s in pair_scores.items()), reverse=True
    )
    return [(a, b, float(score)) for score, a, b in ranked[:k]]


def test_user_sets_are_deduplicated_without_losing_items(spark, limits):
    users = build_user_sets(spark)
    user_items_df = users.members.join(users.items, "set_id")
    assert rows(user_items_df, "owner", "item") == sorted(
        (a, url) for a in SETS for url in SETS[a]
    )
    assert users.copies.count() == len(set(SETS.values()))


def test_exact_join_finds_all_similar_pairs(spark, limits):
    users = build_user_sets(spark)
    for threshold in (Fraction(4, 5), Fraction(1, 4)):
        pairs_df = similarity.expand_to_user_pairs(
            users, find_similar_sets(users, threshold)
        )
        assert_same_rows(
            rows(pairs_df, "user_a", "user_b", "size_a", "jaccard"),
            [
                (a, b, len(SETS[a]), float(s))
                for (a, b), s in JACCARD_SCORES.items()
                if threshold <= s < 1
            ],
        )


@pytest.mark.parametrize("k", [1, 7, 12, 10_000])
def test_exact_top_k_breaks_ties_by_name(spark, configure, k):
    configure({MAX_PAIRING_ROWS.key: 6})
    assert_same_rows(
        rows(similarity.find_exact_top_user_pairs(build_user_sets(spark), k)),
        [
            (*pair, rank)
            for rank, pair in enumerate(
                get_expected_top_pairs(JACCARD_SCORES, k), start=1
            )
        ],
    )


def test_top_k_selects_identical_users_by_descending_name(spark):
    identical_sets = {f"robot{i}": range(11) for i in range(300)}
    users = build_user_sets(spark, identical_sets)
    candidates_df = MinHash().candidates(users)
    for k in (1, 2, 20):
        top_df = similarity.select_top_user_pairs(users.members, candidates_df, k)
        assert_same_rows(
            rows(top_df),
            get_expected_top_pairs(
                dict.fromkeys(combinations(sorted(identical_sets), 2), 1), k
            ),
        )


def test_candidates_are_exactly_the_pairs_that_share_a_band(spark, limits):
    users = build_user_sets(spark)
    minhash = MinHash(seed=5, num_hashes=20, band_size=4)
    signatures = dict(
        rows(similarity.compute_user_signatures(users, minhash), "client", "signature")
    )
    assert all(map(int.__le__, signatures["crawler"], signatures["robot0"]))

    def has_matching_band(a, b):
        return any(
            signatures[a][i : i + 4] == signatures[b][i : i + 4]
            for i in range(0, 20, 4)
        )

    candidate_scores = {
        pair: s for pair, s in JACCARD_SCORES.items() if has_matching_band(*pair)
    }
    actual_df = similarity.expand_to_user_pairs(users, minhash.candidates(users))
    assert_same_rows(
        rows(actual_df, "user_a", "user_b", "jaccard"),
        [(*pair, float(s)) for pair, s in candidate_scores.items() if s < 1],
    )
    top_df = similarity.select_top_user_pairs(
        users.members, minhash.top_candidates(users, 9), 9
    )
    assert_same_rows(rows(top_df), get_expected_top_pairs(candidate_scores, 9))


def test_nearest_neighbours_and_clusters(spark, limits):
    neighbours = defaultdict(list)
    clusters = {user: {user} for user in SETS}
    for (a, b), s in JACCARD_SCORES.items():
        if s >= Fraction(1, 2):
            neighbours[a].append((-s, b))
            neighbours[b].append((-s, a))
        if s >= Fraction(4, 5):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))

    users = build_user_sets(spark)
    assert_same_rows(
        rows(similarity.find_nearest_neighbours(users, k=2)),
        [
            (user, neighbour, float(-s), rank)
            for user, candidates in neighbours.items()
            for rank, (s, neighbour) in enumerate(sorted(candidates)[:2], start=1)
        ],
    )
    assert_same_rows(
        rows(similarity.find_user_clusters(users)),
        [(user, min(members), len(members)) for user, members in clusters.items()],
    )


def test_low_overlap_pairs_are_pruned_before_scoring(spark, monkeypatch):
    def measure_spy(family, pairs, keep=None, original_measure=SetFamily.measure):
        pair_counts.append(pairs.count())
        return original_measure(family, pairs, keep)

    rng, pair_counts = random.Random(2), []
    pages = {str(user): rng.sample(range(60), 6) for user in range(300)}
    sets = {
        user: {4 * page + n for page in pages[user] for n in range(4)} for user in pages
    }
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    monkeypatch.setattr(SetFamily, "measure", measure_spy)
    users = build_user_sets(spark, sets)
    actual_df = similarity.expand_to_user_pairs(
        users, find_representative_pairs(users, Fraction(1, 2), envoys=6)
    )
    expected_rows = [(*pair, n) for pair, n in overlaps.items() if n >= 16]
    assert rows(actual_df, "user_a", "user_b", "n_common") == expected_rows != []
    assert sum(pair_counts) < sum(n > 0 for n in overlaps.values()) / 50


def test_near_duplicates_avoid_all_pairs_comparison(spark, configure):
    """The 2,000 distinct sets are equally similar, giving two million tied pairs."""
    configure({MAX_PAIRING_ROWS.key: 100})
    users = build_user_sets(
        spark, {str(user): [*range(40), user] for user in range(1_000, 3_000)}
    )
    candidates_df = MinHash(num_hashes=20, band_size=4).top_candidates(users, 2)
    top_df = similarity.select_top_user_pairs(users.members, candidates_df, 2)
    assert rows(top_df) == [("2997", "2999", 40 / 42), ("2998", "2999", 40 / 42)]
    assert candidates_df.count() < 20
    assert find_representative_pairs(users, Fraction(4, 5), envoys=1).count() == 1_999


def test_near_duplicates_with_missing_items_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng, pair_counts = random.Random(8), []
    missing = {str(user): set(rng.sample(range(200), 3)) for user in range(3_000)}
    missing_df = create_df(
        spark,
        zip(missing, map(list, missing.values())),
        "client string, gaps array<int>",
    )
    visits_df = missing_df.selectExpr(
        "client", "explode(array_except(sequence(0, 199), gaps)) AS url_id"
    )

    def measure_spy(family, pairs, keep=None, original_measure=SetFamily.measure):
        pair_counts.append(pairs.count())
        return original_measure(family, pairs, keep)

    monkeypatch.setattr(SetFamily, "measure", measure_spy)
    users = similarity.user_sets(visits_df)
    candidates_df = MinHash(num_hashes=2, band_size=2).top_candidates(users, 1_000)
    signatures = dict(
        rows(
            similarity.compute_user_signatures(users, MinHash(42, 2, 2)),
            "client",
            "signature",
        )
    )
    pair_scores = {
        (a, b): Fraction(
            200 - len(missing[a] | missing[b]), 200 - len(missing[a] & missing[b])
        )
        for a, b in combinations(sorted(missing), 2)
        if len(missing[a] & missing[b]) == 2 and signatures[a] == signatures[b]
    }
    top_df = similarity.select_top_user_pairs(users.members, candidates_df, 1_000)
    assert_same_rows(rows(top_df), get_expected_top_pairs(pair_scores, 1_000))
    assert sum(pair_counts) < 4_498_500 / 10


@pytest.mark.parametrize("search", ["top list", "neighbours", "clusters"])
def test_exact_searches_detect_near_duplicate_groups_automatically(
    spark, configure, monkeypatch, search
):
    configure({MAX_PAIRING_ROWS.key: 200})
    rng, pair_counts = random.Random(8), []
    # The last five users only partially overlap with the near-duplicate group.
    visit_matrix = np.ones((605, 200), int)
    for user, row in enumerate(visit_matrix):
        row[rng.sample(range(200), 3 if user < 600 else 18 * (user - 599))] = 0
    overlaps = visit_matrix @ visit_matrix.T
    names = [f"{user:03d}" for user in range(605)]
    scores = overlaps / (
        visit_matrix.sum(axis=1) + visit_matrix.sum(axis=1)[:, None] - overlaps
    )
    user_urls = zip(names, (np.flatnonzero(row).tolist() for row in visit_matrix))
    visits_df = create_df(spark, user_urls, "client string, urls array<bigint>")
    users = similarity.user_sets(
        visits_df.selectExpr("client", "explode(urls) AS url_id")
    )

    def measure_spy(family, pairs, keep=None, original_measure=SetFamily.measure):
        pairs = materialize(pairs)
        pair_counts.append(pairs.count())
        return original_measure(family, pairs, keep)

    monkeypatch.setattr(SetFamily, "measure", measure_spy)
    if search == "top list":
        pair_scores = {
            (names[a], names[b]): scores[a, b] for a, b in combinations(range(605), 2)
        }
        actual_df = similarity.find_exact_top_user_pairs(users, 200).drop("position")
        expected_rows = get_expected_top_pairs(pair_scores, 200)
    elif search == "neighbours":
        np.fill_diagonal(scores, 0)
        actual_df = similarity.find_nearest_neighbours(users)
        expected_rows = [
            (names[a], names[b], float(scores[a, b]), rank)
            for a, neighbours in enumerate(np.argsort(-scores, kind="stable")[:, :5])
            for rank, b in enumerate(neighbours, start=1)
        ]
    else:
        reachable = np.linalg.matrix_power(1.0 * (scores >= 0.8), 8) > 0
        actual_df = similarity.find_user_clusters(users)
        expected_rows = [
            (name, names[row.argmax()], int(row.sum()))
            for name, row in zip(names, reachable)
        ]
    assert_same_rows(rows(actual_df), expected_rows)
    assert sum(pair_counts) < 605 * 604 / 2 / 10


def test_pairs_between_large_duplicate_groups_are_distributed_across_tasks(
    spark, configure
):
    configure({MAX_PAIRING_ROWS.key: 250})
    visits_df = spark.range(4_000).selectExpr(
        "string(id) AS client", "explode(sequence(0, 19 + id % 2)) AS url_id"
    )
    users = similarity.user_sets(visits_df)
    pairs_df = similarity.expand_to_user_pairs(
        users, find_similar_sets(users, Fraction(4, 5))
    )
    partition_sizes = [
        n for _, n in rows(pairs_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4_000_000 and max(partition_sizes) < 1_600_000


def test_band_size_must_divide_num_hashes():
    with pytest.raises(ValueError, match="cannot cut 100 hashes into bands of 30"):
        MinHash(band_size=30)


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 230)),
        (7, 7),
        (400, 400),
    ]
    roots_df = find_component_roots(
        create_df(spark, edges * 2, "a int, b int"), "a", "b"
    )
    expected_roots = {node: min(chain) for node in chain} | dict.fromkeys(
        [*range(200, 230), 300], 200
    )
    assert rows(roots_df) == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


@pytest.fixture(scope="module")
def true_pairs(larger_dir):
    overlaps = expected(larger_dir, "user_overlaps")
    return {(row["user_a"], row["user_b"]): row for row in overlaps}


def test_signatures_estimate_similarity(spark, larger_dir, true_pairs, tmp_path):
    signatures_df = jobs.minhash_signatures(spark, larger_dir, str(tmp_path), seed=9)
    assert MinHash.from_json((tmp_path / "minhash.json").read_text()) == MinHash(seed=9)
    signatures = dict(rows(signatures_df, "client", "signature"))
    errors = [
        abs(sum(map(int.__eq__, signatures[a], signatures[b])) / 100 - pair["jaccard"])
        for (a, b), pair in true_pairs.items()
        if pair["jaccard"] > 0.2
    ]
    assert sum(error > 0.15 for error in errors) < 0.01 * len(errors)


def test_lsh_finds_near_duplicates_with_few_false_positives(
    spark, larger_dir, true_pairs
):
    candidates = records(jobs.lsh_candidate_pairs(spark, larger_dir))
    assert all(
        row.items() <= true_pairs[row["user_a"], row["user_b"]].items()
        for row in candidates
    )

    def compute_recall(low, high):
        n_true_pairs = sum(
            low <= pair["jaccard"] < high for pair in true_pairs.values()
        )
        return sum(low <= pair["jaccard"] < high for pair in candidates) / n_true_pairs

    assert (
        compute_recall(0.95, 1) > 0.75
        and compute_recall(0.5, 0.8) < 0.05
        and not compute_recall(0, 0.5)
    )

    identical_pairs = [
        (*pair, -1.0) for pair, row in true_pairs.items() if row["jaccard"] == 1
    ]
    candidate_pairs = [
        (row["user_a"], row["user_b"], row["jaccard"]) for row in candidates
    ]
    assert_same_rows(
        rows(jobs.similar_users(spark, larger_dir)), candidate_pairs + identical_pairs
    )


def test_band_tuning_counts_pairs_exactly_and_approximates_expected_recall(
    spark, larger_dir, true_pairs
):
    report = records(jobs.lsh_band_tuning(spark, larger_dir))
    assert len(report) == 20
    similar_pairs = [pair for pair in true_pairs.values() if 0.7 < pair["jaccard"] < 1]
    for row in report:
        band_size = row["band_size"]
        probabilities = [
            1 - (1 - pair["jaccard"] ** band_size) ** (100 // band_size)
            for pair in similar_pairs
            if 100 * pair["n_common"] // pair["n_union"] // 5 * 5 == row["level"]
        ]
        assert row["n_pairs"] == len(probabilities)
        assert row["expected_recall"] == pytest.approx(
            sum(probabilities) / len(probabilities)
        )
        assert (
            abs(row["n_found"] - sum(probabilities)) <= 0.15 * len(probabilities) + 10
        )
