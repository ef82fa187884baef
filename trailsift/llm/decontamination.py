"""Detect benchmark contamination in training documents using the positional index."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.llm.corpus import document_key, field, pack_columns, unpack_columns
from trailsift.llm.phrase_index import PhraseIndex, tokenize_words
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

WINDOW_WORDS = 13
MIN_OVERLAP_RATIO = Fraction(1, 20)


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the word n-grams of each item's ``text``, with ``item_id`` as the phrase ID.

    An item with fewer than ``ngram_size`` words yields a single phrase.
    """
    if ngram_size < 1:
        raise ValueError(f"a window needs at least one word, not {ngram_size}")
    items = with_computed_columns(
        benchmark.select("item_id", "text"), words=tokenize_words("text")
    )
    ngram_count = F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    return items.withColumn(
        "first", F.explode(F.sequence(F.lit(1), ngram_count))
    ).select(
        F.col("item_id").alias("phrase_id"),
        F.slice("words", F.col("first"), ngram_size).alias("words"),
    )


def compute_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
    slop: int = 0,
) -> DataFrame:
    """Return ``id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by any match of an n-gram from
    :func:`build_benchmark_ngrams`. A match may contain up to ``slop`` extra words. A document is
    contaminated if it has matches and they cover at least ``min_overlap_ratio`` of its words.
    ``item_ids`` is deduplicated. Items with a null ID count towards ``n_hit`` but are not listed.
    """
    doc_keys = ["shard", "slot"]
    doc_window = Window.partitionBy(doc_keys).orderBy("start")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    uncovered_start = F.greatest("start", F.max("stop").over(preceding_window))
    hits = (
        index.matches(build_benchmark_ngrams(benchmark, ngram_size), slop)
        .withColumn("n_new", F.greatest(F.col("stop") - uncovered_start, F.lit(0)))
        .groupBy(doc_keys)
        .agg(
            F.sum("n_new").alias("n_hit"), F.collect_set("phrase_id").alias("item_ids")
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    meets_threshold = (
        n_hit * min_overlap_ratio.denominator
        >= F.col("n_words") * min_overlap_ratio.numerator
    )
    return (
        index.documents()
        .join(hits, doc_keys, "left")
        .select(
            "id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_overlap_ratio: Fraction = MIN_OVERLAP_RATIO,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows flagged by :func:`compute_contamination`, evaluating each on its own text."""
    packed_df = pack_columns(docs, key=document_key(F.col(id_col), F.col(text_col)))
    index = PhraseIndex.build(
        packed_df.select("key", field(text_col).alias("text")), "key"
    )
    report = compute_contamination(index, benchmark, ngram_size, min_overlap_ratio)
    contaminated_keys = materialize(
        report.filter("contaminated").selectExpr("id AS key").distinct()
    )
    return unpack_columns(join_skewed(packed_df, contaminated_keys, ["key"], "anti"))
