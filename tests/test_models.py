"""Test models against NumPy reference solutions and on held-out data."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import assert_same_rows, expected, records, rows
from trailsift.models import kmeans, linear
from trailsift.models.logistic import LogisticModel
from trailsift.operators import products
from trailsift.operators.attempts import RANK_FEATURES
from trailsift.operators.covisits import ANCHOR
from trailsift.operators.products import find_top_inner_products
from trailsift.operators.profiles import ENROLMENT_KEYS
from trailsift.plans import course, learning
from trailsift.plans.inputs import SiteData
from trailsift.settings import MAX_GROUP_ROWS, MAX_PAIRING_ROWS


def to_feature_matrix(table):
    return np.array([[row[name] for name in RANK_FEATURES] for row in table])


def sort_by_enrolment(table):
    return sorted(table, key=lambda row: [row[name] for name in ENROLMENT_KEYS])


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def get_valid_rows(data_dir, cohort):
    labelled = expected(data_dir, "training_set")
    return [
        row
        for row in labelled
        if row["cohort"] == cohort and 0 <= row["exam_score"] < 10000
    ]


def test_weights_match_least_squares_solution(spark, sample_dir):
    training = get_valid_rows(sample_dir, 2013)
    x = to_feature_matrix(training)
    y = np.array([row["exam_score"] for row in training])
    weights = np.linalg.lstsq(x, y)[0]
    report = records(learning.fit_exam_weights(spark, sample_dir).orderBy("position"))
    assert tuple(row["feature"] for row in report) == RANK_FEATURES
    assert [row["weight"] for row in report] == pytest.approx(weights, rel=1e-7)
    assert report[0]["rmse"] == pytest.approx(np.sqrt(np.mean((x @ weights - y) ** 2)))
    assert report[0]["n_train"] == len(training)


def test_duplicate_features_split_weight_equally(spark):
    df = create_df(
        spark, [(1, 1, 0, 4), (2, 2, 0, 8)], "a double, b double, c double, y double"
    )
    assert linear.fit_weights(df, ["a", "b", "c"], "y") == pytest.approx([2, 2, 0])


def test_saved_weights_reproduce_published_rankings(spark, sample_dir, tmp_path):
    published_df = learning.fit_and_rank_classes(spark, sample_dir, str(tmp_path))
    weights = linear.load_weights(spark, str(tmp_path / learning.WEIGHTS_FILE))
    predicted_df = course.predict_class_ranking(
        spark, sample_dir, cohort=2014, weights=weights
    )
    assert_same_rows(rows(published_df), rows(predicted_df.drop("cohort")))
    assert published_df.count() > 0


def test_cross_validation_holds_out_whole_classes(spark, larger_dir):
    training = get_valid_rows(larger_dir, 2013)
    classes = sorted({row["class_id"] for row in training})
    folds = np.array([classes.index(row["class_id"]) % 5 for row in training])
    x = to_feature_matrix(training)
    y = np.array([row["exam_score"] for row in training])

    def evaluate_fold(exponent, fold):
        test, train = folds == fold, folds != fold
        ridge = x[train].T @ x[train] + train.sum() * 10.0**exponent * np.eye(7)
        errors = x[test] @ np.linalg.solve(ridge, x[train].T @ y[train]) - y[test]
        return (
            exponent,
            fold,
            int(train.sum()),
            len(errors),
            float(np.sqrt(np.mean(errors**2))),
        )

    assert_same_rows(
        rows(learning.cross_validate_exam_model(spark, larger_dir)),
        [
            evaluate_fold(exponent, fold)
            for exponent in (-4, -3, -2, -1)
            for fold in range(5)
        ],
    )


def test_risk_model_is_calibrated_and_generalizes_to_next_cohort(spark, larger_dir):
    predictions = records(learning.at_risk_students(spark, larger_dir))
    assert len(predictions) == len(expected(larger_dir, "student_profiles"))
    labelled = sort_by_enrolment(
        row for row in predictions if row["at_risk"] is not None
    )
    for cohort in (2013, 2014):
        reference = sort_by_enrolment(get_valid_rows(larger_dir, cohort))
        scored = [row for row in labelled if row["cohort"] == cohort]
        bottom_quartile = sorted(row["exam_rank"] for row in reference)[
            -(len(reference) // 4) :
        ]
        labels = [row["at_risk"] for row in scored]
        risks = [row["risk"] for row in scored]
        assert labels == [row["exam_rank"] in bottom_quartile for row in reference]
        baseline_auc = area_under_curve(
            -to_feature_matrix(reference).sum(axis=1), labels
        )
        assert area_under_curve(risks, labels) > baseline_auc - 0.02
        assert cohort == 2014 or np.mean(risks) == pytest.approx(0.25, abs=0.01)


def test_single_class_labels_yield_constant_model(spark):
    examples = create_df(spark, [(1, False), (2, False)], "x double, y boolean")
    probability = LogisticModel.fit(examples, ["x"], "y", 0.1).probability()
    assert_same_rows(rows(examples.select(probability)), [(0.25,), (0.25,)])


def test_clusters_are_compact_and_ordered_by_centroid_sum(spark, larger_dir, tmp_path):
    clustered = learning.cluster_student_profiles(spark, larger_dir, str(tmp_path))
    actual = sort_by_enrolment(records(clustered))
    x = to_feature_matrix(sort_by_enrolment(expected(larger_dir, "student_profiles")))
    labels = np.array([row["cluster"] for row in actual])
    centroids = np.array([x[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(x[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(x)), labels]

    assert np.all(np.diff(centroids.sum(axis=1)) > 0)
    assert [row["distance"] for row in actual] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    quintiles = np.array_split(x[np.argsort(x.sum(axis=1))], 5)
    assert np.sum(assigned_distances**2) < sum(
        np.sum((q - q.mean(axis=0)) ** 2) for q in quintiles
    )
    centroids_df = spark.read.parquet(str(tmp_path / "profile_centres")).orderBy(
        "cluster"
    )
    assert to_feature_matrix(records(centroids_df)) == pytest.approx(centroids)


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_distinct_points_get_separate_clusters_despite_equal_sums_and_duplicates(
    spark, n_points
):
    points = [(i / 4, 1 - i / 4) for i in range(n_points)] + [(0, 1)] * 50
    df = create_df(spark, points, "x double, y double")
    assigned = kmeans.fit_clusters(df, ["x", "y"], 5).assign(df).distinct()
    assert rows(assigned, "cluster", "distance") == [
        (label, 0.0) for label in range(n_points)
    ]


def test_anchor_model_matches_mean_confidence_baseline_on_holdout(spark, larger_dir):
    baskets = [
        row
        for row in expected(larger_dir, "image_baskets")
        if row["images"] != [ANCHOR]
    ]
    outcomes, holdout = defaultdict(list), []
    for basket in baskets:
        images = set(basket["images"]) - {ANCHOR}
        if zlib.crc32(basket["client"].encode()) % 5 == 0:
            holdout.append((basket["client"], basket["has_anchor"], images))
            continue
        for image in images:
            outcomes[image].append(basket["has_anchor"])
    holdout.sort()
    baseline = [
        np.mean([np.mean(outcomes.get(i, 0)) for i in images]) for *_, images in holdout
    ]

    clients, labels, probabilities = zip(
        *rows(learning.anchor_visit_model(spark, larger_dir))
    )
    assert list(zip(clients, labels)) == [row[:2] for row in holdout]
    assert (
        area_under_curve(probabilities, labels)
        > area_under_curve(baseline, labels) - 0.02
    )


def test_recommender_outperforms_popularity_baseline_on_holdout(spark, larger_dir):
    visits = SiteData(spark, larger_dir).visits().distinct()
    train = defaultdict(set)
    holdout = defaultdict(set)
    for client, url, split_hash in rows(
        visits.withColumn("draw", F.xxhash64("client", "url_id"))
    ):
        (train if split_hash % 7 else holdout)[client].add(url)
    users = [client for client, urls in train.items() if len(urls) > 10]
    url_counts = Counter(url for user in users for url in train[user])
    ranked_urls = sorted(url_counts, key=lambda url: (-url_counts[url], url))
    top_urls = {
        user: [url for url in ranked_urls if url not in train[user]][:10]
        for user in users
    }

    popularity_row, als_row = rows(
        learning.recommender_holdout_accuracy(spark, larger_dir)
    )
    totals = (10 * len(users), sum(len(holdout[user]) for user in users))
    baseline_hits = sum(
        len(holdout[user].intersection(top_urls[user])) for user in users
    )
    assert popularity_row == (
        "popularity",
        *totals,
        baseline_hits,
        baseline_hits / totals[1],
    )
    assert als_row[:3] == ("taste", *totals) and als_row[3] > 3 * baseline_hits


def test_top_inner_products_match_brute_force(spark, limits):
    rng = np.random.default_rng(7)
    queries = [*rng.normal(size=(20, 3)), np.zeros(3)]
    items = [*rng.normal(size=(40, 3)) * rng.lognormal(size=(40, 1)), np.zeros(3)]
    items += [np.ones(3)] * 9
    excluded = {
        (q, i) for q in range(21) for i in range(50) if rng.random() < q / 20 - 0.03
    }

    def to_df(vectors, key):
        return create_df(
            spark, enumerate(map(list, vectors)), f"{key} int, vector array<double>"
        )

    excluded_df = create_df(spark, excluded, "query int, item int")
    actual = find_top_inner_products(
        to_df(queries, "query"), to_df(items, "item"), excluded_df, 3
    )
    exact = []
    for q, query in enumerate(queries):
        scores = [
            (-round(query @ items[i], 6), i)
            for i in range(50)
            if (q, i) not in excluded
        ]
        exact += [
            (q, i, float(-s), n) for n, (s, i) in enumerate(sorted(scores)[:3], start=1)
        ]
    assert_same_rows(rows(actual), exact)


def test_prunes_items_with_large_components_orthogonal_to_queries(
    spark, configure, monkeypatch
):
    def search_spy(probes, *args, search=products._best_on_shelves):
        probe_counts.append(probes.count())
        return search(probes, *args)

    probe_counts = []
    configure({MAX_PAIRING_ROWS.key: 25})
    monkeypatch.setattr(products, "_best_on_shelves", search_spy)
    queries = create_df(
        spark, [(0, [1.0, 0.0]), (1, [2.0, 0.0])], "query int, vector array<double>"
    )
    items = spark.range(100).selectExpr(
        "id AS item", "array(id, 500 * pow(-1, id)) AS vector"
    )
    no_exclusions = create_df(spark, [], "query int, item bigint")
    assert rows(find_top_inner_products(queries, items, no_exclusions, 1)) == [
        (0, 99, 99.0, 1),
        (1, 99, 198.0, 1),
    ]
    assert sum(probe_counts) == 2
    assert (
        rows(find_top_inner_products(queries, items.limit(0), no_exclusions, 1)) == []
    )


@pytest.mark.parametrize("decay, n_visited", [(1.0, 2), (0.9, 1)])
def test_query_is_shuffled_once_per_large_candidate_block(
    spark, configure, monkeypatch, decay, n_visited
):
    def search_spy(probes, *args, search=products._best_on_shelves):
        probe_counts.append(probes.count())
        return search(probes, *args)

    probe_counts = []
    configure({MAX_PAIRING_ROWS.key: 10, MAX_GROUP_ROWS.key: 100})
    monkeypatch.setattr(products, "_best_on_shelves", search_spy)
    circle = np.column_stack((np.cos(np.arange(200)), np.sin(np.arange(200))))
    spiral = circle * decay ** np.arange(200)[:, None]
    queries = create_df(
        spark, enumerate(circle[:30].tolist()), "query int, vector array<double>"
    )
    items = create_df(
        spark, enumerate(spiral.tolist()), "item int, vector array<double>"
    )
    self_pairs = create_df(spark, zip(range(30), range(30)), "query int, item int")
    scores = (circle[:30] @ spiral.T).round(6) - 9 * np.eye(30, 200)
    actual = rows(
        find_top_inner_products(queries, items, self_pairs, 1), "query", "item"
    )
    assert actual == list(enumerate(scores.argmax(axis=1)))
    assert sum(probe_counts) == 30 * n_visited


def test_recommender_saves_model_and_suggests_unseen_urls_to_all_users(
    spark, sample_dir, tmp_path
):
    recommendations_df = learning.learned_url_recommender(
        spark, sample_dir, str(tmp_path)
    )
    seen = {
        row["client"]: row["url_ids"] for row in expected(sample_dir, "user_url_sets")
    }
    recommendations = rows(recommendations_df, "client", "position", "url_id")
    assert [rec[:2] for rec in recommendations] == sorted(product(seen, range(1, 11)))
    assert not any(url in seen[client] for client, _, url in recommendations)
    assert {path.name for path in (tmp_path / "taste_model").iterdir()} == {
        "tastes",
        "traits",
    }
