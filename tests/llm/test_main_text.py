"""Tests for main text extraction on synthetic pages and sample pages with known article text."""

import html
import re

from pyspark.sql import functions as F

from tests.building import create_df
from tests.comparing import records
from tests.llm.texts import assert_columns_intact, with_conflicting_columns
from trailsift.llm.jobs import page_main_texts
from trailsift.llm.main_text import extract_main_text

A = ("Alpha beta gamma. " * 12).strip()
B = ("Delta epsilon zeta. " * 9).strip()
LINKS = "".join(
    f'<li><a href="/{i}">A long title of another story {i}</a>' for i in range(6)
)

CASES = {
    None: "",
    "": "",
    "just text": "just text",
    f"<nav>{A}</nav><article></article><footer>{B}</footer>": "",
    f"<div class=ad>{A}</div><article><h1>Hi</h1><p>Ho.</article>": "Hi Ho.",
    "<p> a\n\tb </p><p>c<br>d<b>e</b>f": "a b c def",
    "&amp;lt; &#x41;&nbsp;&eacute 1 < 2": "&lt; A\xa0é 1 < 2",
    '<script>x="</p>"</script><p title="a>b">c<!-- <p>d --></p><style>e</style><!-- f': "c",
    f"<p>&#{'9' * 5000}; &#{'0' * 20}65;<a href='": "� A",
    f"<div><ul>{LINKS}</ul></div><div>Login</div><div><h2>Title</h2><p>{A}<p>End.</div><p>Bye": (
        f"Title {A} End."
    ),
    f"<div><p>{A}</p></div><div><p>Buy now</p></div><div><p>{B}</p></div>": f"{A} {B}",
    f"<div><div>{A}</div><div>Short.</div><div>{B}</div></div>": f"{A} Short. {B}",
    f"<article><p>{A}<p><a href=x>Source</a><p>{B}<ul>{LINKS}</ul></article>": f"{A} Source {B}",
    f"<body class='has-sidebar'><header>{B}</header><div id=cookieNotice hidden>{B}</div>"
    f"<article><header><h1><a href=/>Title</a></h1></header><p>{A}<aside>{B}</aside>"
    f"<p class='promo'>{B}<p>End.<form><p>{B}</form><section id=comments><article><p>{B}</section>"
    f"</article><div><p>{B}</div>": f"Title {A} End.",
    f"<form><div class=content-sidebar><main><p>{A}</main><p>{B}</div></form>": A,
    "<div>" * 20_000 + "<p>word " * 30_000: " ".join(["word"] * 30_000),
}


def test_extracts_main_text_from_synthetic_pages(spark):
    pages_df = create_df(
        spark, [(page,) for page in [*CASES, "just text"]], "html string"
    )
    actual = records(extract_main_text(with_conflicting_columns(pages_df, "text")))
    assert_columns_intact(actual)
    for row, expected in zip(actual, [*CASES.values(), "just text"], strict=True):
        assert row["text"] == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_keeps_short_sections_alongside_long_paragraph(spark):
    long = ("Long text. " * 273).strip()
    short = ("Short one. " * 55).strip()
    long_section, short_section = (
        f"<section><p>{text}</p></section>" for text in (long, short)
    )
    cases = {
        f"<main><div>Title</div>{long_section}{short_section}</main><div><p>{A}</div>": f"Title {long} {short}",
        f"<main>{long_section}<section><p>End.</section><p><a href=a>Back</a> | <a href=b>Next</a>": (
            f"{long} End."
        ),
        f"<article>{long_section}</article><article>{short_section}</article>": f"{long} {short}",
        f"{long_section}{short_section}<div><p>Buy now</div>{long_section}<div><p>{A}</div>": f"{long} {short} {long}",
    }
    pages_df = create_df(spark, [(page,) for page in cases], "html string")
    assert [row["text"] for row in records(extract_main_text(pages_df))] == list(
        cases.values()
    )


def extract_article_text(page_html: str) -> str:
    article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def test_extracts_exact_article_text_from_sample_pages(spark, larger_dir):
    pages_df = spark.read.parquet(f"{larger_dir}/pages.parquet").drop("url")
    for row in records(
        page_main_texts(spark, larger_dir).join(pages_df, "page_id", "full")
    ):
        assert (row["text"], row["n_chars"]) == (
            extract_article_text(row["html"]),
            len(row["text"]),
        )


def test_extracts_articles_by_text_distribution_without_semantic_tags(
    spark, larger_dir
):
    pages_df = spark.read.parquet(f"{larger_dir}/pages.parquet")
    generic_html = F.regexp_replace(
        "html", "<(/?)(?:article|nav|footer|div)[^>]*>", "<$1div>"
    )
    actual = records(
        extract_main_text(pages_df.withColumn("anonymous", generic_html), "anonymous")
    )
    assert sum(
        row["text"] == extract_article_text(row["html"]) for row in actual
    ) >= 0.95 * len(actual)
