"""Tests for phrase search against brute force, and contamination against hand-computed results."""

import random

import pyarrow as pa
import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows, records, rows
from tests.llm.texts import (
    assert_columns_intact,
    documents,
    with_conflicting_columns,
    words,
)
from trailsift.llm.batches import split_words
from trailsift.llm.decontamination import compute_contamination, drop_contaminated
from trailsift.llm.phrase_index import (
    MAX_BLOCK_PHRASES,
    SHARD_BYTES,
    PhraseIndex,
    tokenize_words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUOTE = " ".join(f"q{i}" for i in range(15))


def find_occurrences(tokens: list[str], phrase: list[str], slack: int):
    for start in (i for i, word in enumerate(tokens) if phrase and word == phrase[0]):
        for stop in range(start + len(phrase), start + len(phrase) + slack + 1):
            window_iter = iter(tokens[start:stop])
            if all(word in window_iter for word in phrase):
                yield start, stop
                break


@pytest.mark.parametrize("slack", [0, 2])
def test_reopened_index_matches_brute_force(spark, configure, tmp_path, slack):
    configure({SHARD_BYTES.key: 500, MAX_BLOCK_PHRASES.key: 15})
    rng = random.Random(4)
    doc_tokens = [words(rng, rng.randrange(40), 9) for _ in range(60)]
    phrases = [*enumerate(words(rng, rng.randrange(6), 11) for _ in range(40))]
    docs = documents(spark, enumerate(map(" ".join, doc_tokens)))
    PhraseIndex.build(docs, path=str(tmp_path / "index"))

    index = PhraseIndex.open(spark, str(tmp_path / "index"))
    queries = [*phrases, phrases[1], (50, None), (51, ["w1", None]), (52, [""])]
    matches_df = index.find(
        create_df(spark, queries, "phrase_id int, words array<string>"), slack
    )
    assert rows(matches_df) == [
        (doc_id, phrase_id, *span)
        for doc_id, tokens in enumerate(doc_tokens)
        for phrase_id, phrase in phrases
        for span in find_occurrences(tokens, phrase, slack)
    ]


def test_index_and_query_tokenizers_agree(spark):
    texts = ["", "a", "B", "".join(map(chr, range(300))), "x_y İK😀—z w", " ", "END"]
    tokenized = split_words(pa.array(texts))
    arrow_tokens = pa.ListArray.from_arrays(
        tokenized.text_bounds, tokenized.vocabulary.take(tokenized.codes)
    )
    spark_rows = records(
        documents(spark, enumerate(texts)).select(tokenize_words("text").alias("words"))
    )
    assert arrow_tokens.to_pylist() == [row["words"] for row in spark_rows]


def test_contamination_matches_hand_computed_results(spark):
    twelve_word_prefix = QUOTE.rsplit(" ", 3)[0]
    benchmark_items = [(9, QUOTE), (10, QUOTE), (9, QUOTE), (3, "Short, item")]
    benchmark_items += [(4, None), (5, "?"), (None, "z")]
    texts = [
        (0, QUOTE.upper().replace(" ", ",\n") + " x" * 285),
        (1, QUOTE + " x" * 286),
        (2, twelve_word_prefix),
        (3, "q12 q13 q14 short"),
        (4, "item short item short-item z"),
        (5, None),
        (5, None),
        (None, "x " * 200_000 + "short item"),
    ]
    index = PhraseIndex.build(
        with_conflicting_columns(documents(spark, texts)).coalesce(1)
    )
    assert_same_rows(
        rows(
            compute_contamination(
                index, create_df(spark, benchmark_items, BENCHMARK_SCHEMA)
            )
        ),
        [
            (0, 300, 15, [9, 10], True),
            (1, 301, 15, [9, 10], False),
            (2, 12, 0, [], False),
            (3, 4, 0, [], False),
            (4, 6, 5, [3], True),
            (5, 0, 0, [], False),
            (5, 0, 0, [], False),
            (None, 200_002, 2, [3], False),
        ],
    )
    assert rows(
        compute_contamination(index, create_df(spark, [], BENCHMARK_SCHEMA)), "n_hit"
    ) == [(0,)] * len(texts)


def test_drops_contaminated_rows_by_text_regardless_of_id(spark):
    texts = [
        (1, QUOTE),
        (1, "fine"),
        (None, QUOTE),
        (None, "good"),
        (2, None),
        (1, "fine"),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "contaminated")
    actual = records(
        drop_contaminated(docs, create_df(spark, [(0, QUOTE)], BENCHMARK_SCHEMA))
    )
    assert_columns_intact(actual, "contaminated")
    assert sorted(str(row["text"]) for row in actual) == [
        "None",
        "fine",
        "fine",
        "good",
    ]
