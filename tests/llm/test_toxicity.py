"""Tests for the segment scan against brute force and the toxicity model on held-out documents."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import create_df
from tests.comparing import records, rows
from tests.llm.texts import (
    assert_columns_intact,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from trailsift.llm.jobs import toxicity_scores
from trailsift.llm.segments import find_maximal_segments
from trailsift.llm.toxicity import THRESHOLD, ToxicityModel

# Synthetic placeholders for insults.
INSULTS = ["grorp", "zündl", "blagh", "snerk"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
COPIED_WORDS = [f"copied{i}" for i in range(150)]


def brute_force_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    candidates = [
        (sum(scores[a:b]), a - b, -a)
        for a, b in combinations(range(start, stop + 1), 2)
    ]
    total, neg_length, neg_start = max(candidates, default=(0, 0, 0))
    if total <= 0:
        return []
    a, b = -neg_start, -neg_start - neg_length
    return [
        *brute_force_segments(scores, start, a),
        (a, b, total),
        *brute_force_segments(scores, b, stop),
    ]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores, 0, len(scores)
    )


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng, texts, labels = random.Random(2), [], []
    for i in range(400):
        tokens = words(rng, 120)
        if i % 8 == 0:
            for position in rng.sample(range(120), 3):
                tokens[position] = rng.choice(INSULTS)
        texts.append((i, " ".join(tokens)))
        labels.append((i, int(i % 8 == 0)))
    for i in range(400, 600):
        texts.append((i, " ".join([*INSULTS, *COPIED_WORDS, f"copy{i}"])))
        labels.append((i, 1))
    texts += [(600, None), (601, ""), (None, "w1"), *[texts[400]] * 9, (602, "w2")]
    labels += [
        (600, 0),
        (601, 0),
        (None, 1),
        (602, None),
        (602, 7),
        (999, 1),
        labels[1],
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "toxic", "fold")
    return ToxicityModel.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))


def test_lexicon_excludes_neutral_words_from_duplicated_toxic_text(model):
    assert set(INSULTS) <= set(model.lexicon.words)
    assert not set(COPIED_WORDS) & set(model.lexicon.words)


def test_finds_all_passages_in_long_text_and_scores_edge_cases_as_non_toxic(
    spark, model
):
    filler = "neutral é " * 40_000
    long_text = f"{filler}“Grorp, ZÜNDL blagh”{filler}snerk and snerk grorp"
    texts = [(0, long_text), (1, filler), (2, None), (3, ""), (None, "…"), (3, "")]
    actual = records(
        model.score(with_conflicting_columns(documents(spark, texts), "SCORE"))
    )

    assert_columns_intact(actual)
    assert [row["score"] >= THRESHOLD for row in actual] == [True] + [False] * 5
    assert all(0 <= row["score"] <= 1 and "SCORE" not in row for row in actual)
    excerpts = [
        long_text[passage["start"] : passage["stop"]]
        for passage in actual[0]["passages"]
    ]
    assert excerpts == ["Grorp, ZÜNDL blagh", "snerk and snerk grorp"]
    assert model.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("n_clean", "score"), [(0, 0.5), (8, 0.1)])
def test_score_is_constant_without_toxic_training_examples(spark, n_clean, score):
    docs_df = documents(
        spark, [(i, generate_text(random.Random(i), 30)) for i in range(8)]
    )
    model = ToxicityModel.fit(
        docs_df, create_df(spark, [(i, 0) for i in range(n_clean)], LABELS_SCHEMA)
    )
    assert rows(model.score(docs_df), "score") == [(pytest.approx(score),)] * 8


def test_recall_and_precision_on_held_out_documents(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    scored_df = (
        toxicity_scores(spark, larger_dir).filter("held_out").join(labels_df, "doc_id")
    )
    outcomes = rows(scored_df, "toxic", "predicted")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.7
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.9
