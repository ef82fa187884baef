"""Helpers for building synthetic test documents."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import create_df

# Names that the operators use for intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "host",
    "hash",
    "words",
    "lines",
    "kept",
    "repeat",
    "repeats",
    "scan",
    "sequence",
    "sums",
    "page",
    "encoded",
    "a.b",
    "two words",
)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with a few partitions."""
    return create_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, each with its own name as the value."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_columns_intact(rows: list[dict], *extra_columns: str) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample words from a Zipf-like distribution, heavily skewed toward the first few."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def generate_text(rng: random.Random, count: int, vocab_size: int = 5000) -> str:
    """Generate space-separated text from :func:`words`."""
    return " ".join(words(rng, count, vocab_size))
