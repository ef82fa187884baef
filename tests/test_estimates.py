"""Test that estimates stay within their error bounds on inputs that saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, connect_duckdb, expected, records, rows
from trailsift.operators import exams, sketches
from trailsift.plans import estimates, sql
from trailsift.storage.scratch import materialize


def test_audience_estimates_deduplicate_clients_across_days(spark):
    hits = spark.range(300_000).selectExpr(
        "string(id % 200000) AS client",
        "'a.jpg' AS image",
        "date_add(DATE '2015-03-30', int(id DIV 100000)) AS file_date",
    )
    daily = materialize(sketches.build_daily_audience_sketches(hits))
    assert daily.agg(F.max(F.length("clients"))).first()[0] < 20_000
    assert rows(
        sketches.estimate_audience_by_period(daily),
        "period",
        "n_hits",
        "approx_clients",
    ) == [
        ("2015-03", 200_000, pytest.approx(200_000, rel=0.03)),
        ("2015-04", 100_000, pytest.approx(100_000, rel=0.03)),
        ("all", 300_000, pytest.approx(200_000, rel=0.03)),
    ]


def test_approx_image_audience_is_within_tolerance_on_sample(spark, sample_dir):
    query = """-- uses: requests
        SELECT image, period, count(*), count(DISTINCT client)
        FROM (SELECT *, unnest([strftime(file_date, '%Y-%m'), 'all']) AS period FROM requests)
        WHERE image IS NOT NULL GROUP BY ALL"""
    exact = sorted(
        connect_duckdb(sample_dir).sql(sql.resolve_query_dependencies(query)).fetchall()
    )
    expected_rows = [(*row[:3], pytest.approx(row[3], abs=1)) for row in exact]
    assert rows(estimates.approx_image_audience(spark, sample_dir)) == expected_rows


def test_overlap_sketches_estimate_confidence_for_any_anchor(spark):
    audiences = {
        "all": "true",
        "half": "id % 2 = 0",
        "few": "id % 45 = 0",
        "rare": "id % 200 = 0",
    }
    images = ", ".join(
        f"if({predicate}, '{name}', NULL)" for name, predicate in audiences.items()
    )
    clients = spark.range(400_000)
    hits = clients.selectExpr(
        "string(id) AS client", f"explode(array({images})) AS image"
    )
    sketch_df = materialize(sketches.overlap_sketches(hits.dropna()))
    assert rows(sketches.estimate_anchor_confidence(sketch_df, "half")) == [
        ("all", pytest.approx(400_000, rel=0.02), pytest.approx(0.5, abs=0.03)),
        ("few", pytest.approx(400_000 / 45, rel=0.02), pytest.approx(0.5, abs=0.03)),
    ]
    assert (
        rows(
            sketches.estimate_anchor_confidence(sketch_df, "none"), "approx_confidence"
        )
        == [(0.0,)] * 3
    )


def test_approx_confidence_is_exact_for_small_audiences(spark, sample_dir, tmp_path):
    actual_df = estimates.approx_covisit_confidence(spark, sample_dir, str(tmp_path))
    exact = expected(sample_dir, "covisit_confidence")
    assert_same_rows(
        rows(actual_df.filter("approx_confidence > 0 AND approx_clients > 3")),
        [(row["image"], row["n"], row["confidence"]) for row in exact if row["n"] > 3],
    )
    sketch_dir = str(tmp_path / "overlap_sketches")
    unknown_anchor_df = estimates.approx_confidence_from_sketches(
        spark, sketch_dir, "unknown.jpg"
    )
    assert unknown_anchor_df.count() == actual_df.count() + 1


def test_finds_heavy_hitters_when_clients_outnumber_counters(spark):
    client_expr = """CASE WHEN id % 3 = 0 THEN 'gateway' WHEN id % 4998 = 1 THEN 'crawler'
                     WHEN id % 10500 = 2 THEN 'regular' ELSE string(id) END AS client"""
    assert rows(
        sketches.find_heavy_hitters(spark.range(900_000).selectExpr(client_expr))
    ) == [
        ("crawler", pytest.approx(181, abs=45), 900_000),
        ("gateway", pytest.approx(300_000, abs=45), 900_000),
    ]


def test_debug_time_quantiles_are_observed_values_within_rank_error(spark, sample_dir):
    durations = defaultdict(list)
    for row in expected(sample_dir, "programming_histories"):
        if row["first_grade"] not in (0, 100):
            seconds = (row["finish_time"] - row["first_time"]).total_seconds()
            durations[row["cohort"], row["exercise_id"]].append(seconds)
    actual = rows(estimates.approx_debug_time_quantiles(spark, sample_dir))
    assert len(actual) == len(durations)
    for cohort, exercise, n, *quantiles in actual:
        values = sorted(durations[cohort, exercise])
        assert n == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) - 0.005 * n <= probability * n
            assert bisect_right(values, value) + 0.005 * n >= probability * n


@pytest.mark.parametrize("source", ["sample", "many ties"])
def test_percentiles_are_monotonic_and_within_tolerance(spark, sample_dir, source):
    if source == "sample":
        actual = records(estimates.approx_exam_percentiles(spark, sample_dir, 2013))
    else:
        score = "decimal(if(id % 3 = 0, 500, pmod(hash(id), 2000))) AS exam_score"
        totals = spark.range(50_000).selectExpr(
            "1 cohort", "id student_id", "1 class_id", score
        )
        actual = records(exams.with_score_percentiles(totals))
    scores = sorted(row["exam_score"] for row in actual)
    cdf = sorted({(row["exam_score"], row["percentile"]) for row in actual})
    assert len(cdf) == len(set(scores)) and cdf == sorted(
        cdf, key=lambda point: point[::-1]
    )
    for score, percentile in cdf:
        assert bisect_left(scores, score) / len(scores) - 0.006 <= percentile
        assert bisect_right(scores, score) / len(scores) + 0.006 >= percentile
