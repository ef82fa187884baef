"""Tests for repeated span removal against a brute-force reference and hand-computed cases."""

import random

import pytest

from tests.comparing import assert_same_rows, records, rows
from tests.llm.texts import (
    assert_columns_intact,
    documents,
    generate_text,
    with_conflicting_columns,
)
from trailsift.llm.repeated_spans import SpanRule, drop_repeated_spans


def brute_force_deduplicate(texts: list[list[str]], rule: SpanRule) -> list[str]:
    seen, deduplicated = set(), []
    for sentences in texts:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                n_chars = sum(map(len, span))
                if n_chars >= (
                    rule.min_chars if len(span) >= rule.sentences else rule.long_chars
                ):
                    duplicate_indices.update(range(start, stop) if span in seen else ())
                    seen.add(span)
        deduplicated.append(
            " ".join(s for i, s in enumerate(sentences) if i not in duplicate_indices)
        )
    return deduplicated


@pytest.mark.parametrize("rule", [SpanRule(3, 0, 10**6), SpanRule(3, 14, 22)])
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(5)
    sentence_pool = [
        "a.",
        "b!",
        "cc?",
        "d d d.",
        "eeeeeee.",
        "f" * 11 + ".",
        "g" * 25 + ".",
        "hé.",
    ]
    texts = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(80)]
    shuffled = rng.sample([*enumerate(map(" ".join, texts))], len(texts))
    actual = records(
        drop_repeated_spans(documents(spark, shuffled), rule).orderBy("doc_id")
    )

    assert [row["text"] for row in actual] == brute_force_deduplicate(texts, rule)
    for row, original in zip(actual, map(" ".join, texts)):
        removed_offsets = {
            i for span in row["removed"] for i in range(span["start"], span["stop"])
        }
        assert row["text"] == "".join(
            c for i, c in enumerate(original) if i not in removed_offsets
        )
        assert row["n_removed_chars"] == len(removed_offsets)


def test_handles_edge_case_rows_and_line_breaks(spark):
    rng = random.Random(6)
    passage = generate_text(rng, 60) + "."
    other = generate_text(rng, 60) + "."
    quote = generate_text(rng, 60)
    long_text = " ".join(f"Sentence number {i}." for i in range(30_000))
    cases = [
        (1, f"\n First.\n{passage}\n", f"\n First.\n{passage}\n"),
        (1, f"\n First.\n{passage}\n", f"\n First.\n{passage}\n"),
        (2, f"Before. {passage.upper()}\nAfter.", "Before.\nAfter."),
        (3, f"Up\n{passage.replace(' ', '  ')}\nDown", "Up\nDown"),
        (4, "Yes. No. Maybe. Yes. No. Maybe.", "Yes. No. Maybe. Yes. No. Maybe."),
        (5, None, ""),
        (6, " \n", " \n"),
        (7, f"{long_text} {passage}", long_text),
        (8, long_text, ""),
        (9, f"As she said, {quote}, and left.", f"As she said, {quote}, and left."),
        (10, f"We read, {quote}, in the news.", "We read, in the news."),
        (None, f"{passage} {other}", other),
        (None, "Alone.", "Alone."),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "removed"
    )
    actual = records(drop_repeated_spans(docs_df.repartition(3)))
    assert_columns_intact(actual)
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in actual], [case[::2] for case in cases]
    )
    assert rows(drop_repeated_spans(docs_df.limit(0))) == []
