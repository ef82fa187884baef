"""Corpus jobs. Each applies one operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.llm import warc
from trailsift.llm.boilerplate import drop_boilerplate
from trailsift.llm.corpus import read_table, read_texts
from trailsift.llm.decontamination import compute_contamination
from trailsift.llm.licenses import scan_licenses
from trailsift.llm.main_text import extract_main_text
from trailsift.llm.phrase_index import PhraseIndex
from trailsift.llm.pieces import encode_pieces
from trailsift.llm.pivot_search import PivotIndex, quantize_vectors
from trailsift.llm.repeated_spans import drop_repeated_spans
from trailsift.llm.simhash import find_near_duplicate_groups
from trailsift.llm.toxicity import THRESHOLD, ToxicityModel
from trailsift.storage.scratch import materialize, new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"


def top_inner_products(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Return the top ``k`` other vectors by inner product for each query vector.

    The query vectors are those whose ID is divisible by ``query_step``.
    """
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    hits = PivotIndex.build(vectors).search(
        vectors.filter(F.col("id") % query_step == 0), k
    )
    return hits.withColumnRenamed("id", "vec_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = read_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint")
    return extract_main_text(pages).select(
        "page_id", "url", "text", n_chars.alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    index = PhraseIndex.build(read_texts(spark, data_dir, "documents"))
    return compute_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines from each document, counting duplicate documents once."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, host_col="source", count_copies=False)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus from each document."""
    return drop_repeated_spans(
        read_texts(spark, data_dir, "documents").select("doc_id", "text")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back and return the record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark)
    warc.write_archives(read_texts(spark, data_dir, "pages"), archive_dir)
    records = materialize(
        warc.read_archives(spark, archive_dir).drop("payload", "url", "date")
    )
    return warc.resolve_revisits(records).select(
        F.col("page_id").cast("bigint"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").cast("bigint").alias("refers_to"),
        "problem",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        docs, model_path or default_piece_model(), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _list_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    return ToxicityModel.fit(docs, labels.filter(~_is_held_out()))


def default_piece_model() -> str:
    """Return the path of the default SentencePiece model in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)
