"""Tests for boilerplate removal by per-site line frequency, against hand-computed results."""

import random

import corpus_pipeline
from tests.building import create_df
from tests.comparing import get_final_plan, records
from tests.llm.texts import (
    assert_columns_intact,
    generate_text,
    with_conflicting_columns,
)
from trailsift.llm.boilerplate import drop_boilerplate
from trailsift.llm.jobs import texts_without_boilerplate

SCHEMA = "place int, site string, text string"


def run_drop_boilerplate(spark, pages: list[tuple], **options) -> list[dict]:
    pages_df = create_df(spark, [(i, *page) for i, page in enumerate(pages)], SCHEMA)
    cleaned_df = drop_boilerplate(with_conflicting_columns(pages_df), "site", **options)
    return records(cleaned_df.orderBy("place"))


def test_drops_lines_by_per_site_document_frequency(spark, limits):
    cases = [
        ("a", "Menu\none\n\nhalf\nhalf\nhalf", "one\n\nhalf\nhalf\nhalf"),
        ("a", " two \n\nhalf\n\tMenu\r\nMenu", " two \n\nhalf"),
        ("a", "Menu", ""),
        ("a", None, ""),
        ("b", "Menu\nmenu", "Menu\nmenu"),
        ("c", "twin", ""),
        ("c", "twin", ""),
        (None, "x\nFooter", "x"),
        ("", "Footer\ny\n", "y\n"),
    ]
    actual = run_drop_boilerplate(
        spark, [case[:2] for case in cases], max_ratio=0.5, min_pages=2
    )
    assert_columns_intact(actual)
    assert [row["text"] for row in actual] == [case[2] for case in cases]
    assert (actual[1]["n_lines"], actual[1]["n_dropped"]) == (5, 2)


def test_preserves_duplicated_text_when_count_copies_is_false(spark):
    texts = ["Menu\ncopied\nstory"] * 30 + ["Menu\none", "two\nMenu", None, ""]
    pages = [("a", text) for text in texts]
    expected_tail = ["one", "two", "", ""]
    assert [row["text"] for row in run_drop_boilerplate(spark, pages)] == [
        ""
    ] * 30 + expected_tail
    actual = run_drop_boilerplate(spark, pages, count_copies=False)
    assert [row["text"] for row in actual] == ["copied\nstory"] * 30 + expected_tail


def test_jobs_drop_rare_footer_and_keep_duplicates_intact(spark, tmp_path):
    # Synthetic data: a footer on 1% of pages, and an article with exact, edited and dated copies.
    rng = random.Random(0)
    article_lines = [generate_text(rng, 60) for _ in range(3)]
    duplicates = ["\n".join(article_lines)] * 30
    for i in range(30):
        edited = [
            f"{line} edit{i}" if n == i % 3 else line
            for n, line in enumerate(article_lines)
        ]
        duplicates += ["\n".join(edited), "\n".join([*article_lines, f"Day {i}"])]
    expected = [generate_text(rng, 40) for _ in range(400)] + duplicates
    docs = [
        (i, "a", f"{text}\nFooter" if i % 100 == 0 else text)
        for i, text in enumerate(expected)
    ]
    docs = create_df(spark, docs, "doc_id bigint, source string, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for edited in (
        texts_without_boilerplate(spark, str(tmp_path)),
        corpus_pipeline.remove_boilerplate(spark, docs, str(tmp_path)),
    ):
        assert [row["text"] for row in records(edited.orderBy("doc_id"))] == expected


def test_pages_sharing_large_template_are_not_duplicates(spark):
    rng = random.Random(0)
    template = "\n".join(generate_text(rng, 50) for _ in range(4))
    texts = [generate_text(rng, 40) for _ in range(5)]
    actual = run_drop_boilerplate(
        spark, [("a", f"{template}\n{text}") for text in texts], count_copies=False
    )
    assert [row["text"] for row in actual] == texts


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    pages = [
        ("a", "\n".join(f"line {i}\n{page} {i}" for i in range(20_000)))
        for page in range(3)
    ]
    for page, row in enumerate(run_drop_boilerplate(spark, pages)):
        assert row["text"] == "\n".join(f"{page} {i}" for i in range(20_000))


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert run_drop_boilerplate(spark, []) == []
    plan = get_final_plan(
        drop_boilerplate(create_df(spark, [(0, "a", "b")], SCHEMA), "site")
    )
    assert "Python" not in plan and "Arrow" not in plan
