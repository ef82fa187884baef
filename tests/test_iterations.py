"""Test that iterative fits converge to the exact solution or raise at the iteration limit."""

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import rows
from trailsift.models.ability import fit_effects
from trailsift.models.kmeans import fit_clusters
from trailsift.operators.communities import detect_item_communities
from trailsift.operators.cooccurrence import collect_baskets

GRADES_SCHEMA = "cohort int, student_id string, exercise_id string, grade int"


def test_effects_match_normal_equations_per_cohort(spark):
    rng = np.random.default_rng(9)
    grades = [
        (
            2013,
            str(student),
            str(student // 10 + rng.integers(2)),
            int(rng.integers(1, 100)),
        )
        for student in range(40)
        for _ in range(5)
    ]
    keys = sorted(
        {("student", g[1]) for g in grades} | {("exercise", g[2]) for g in grades}
    )
    key_pairs = [(("student", s), ("exercise", e)) for _, s, e, _ in grades]
    design = np.array([[key in pair for key in keys] for pair in key_pairs], float)
    values = np.array([grade for *_, grade in grades])
    normal_matrix = design.T @ design + np.eye(len(keys))
    expected_effects = np.linalg.solve(
        normal_matrix, design.T @ (values - values.mean())
    )

    actual = rows(
        fit_effects(create_df(spark, [*grades, (2014, "0", "", 30)], GRADES_SCHEMA))
    )
    assert [row[:4] for row in actual[:-2]] == [
        (2013, *k, n) for k, n in zip(keys, design.sum(0))
    ]
    assert [row[5] for row in actual[:-2]] == pytest.approx(expected_effects, abs=0.005)
    assert actual[-2:] == [
        (2014, "exercise", "", 1, 30, 0),
        (2014, "student", "0", 1, 30, 0),
    ]


def test_fits_raise_when_not_converged_within_max_steps(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS x", "id % 4 AS basket", "string(id) AS item"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        fit_clusters(df, ["x"], 2, max_steps=1)
    with pytest.raises(RuntimeError, match="not settled"):
        detect_item_communities(collect_baskets(df, "basket", "item"), max_steps=1)
