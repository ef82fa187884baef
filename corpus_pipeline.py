"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last preserve the input schema, including extra columns. Null and duplicate IDs are allowed: each
row is evaluated on its own text, and null text is treated as empty. Empty input yields empty
output. Stages that run Python code lower the session's Arrow batch size if it is unset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.llm.batches import limit_arrow_batch_size
from trailsift.llm.boilerplate import drop_boilerplate
from trailsift.llm.corpus import (
    pack_columns,
    read_table,
    read_texts,
    sanitize_text,
    unpack_columns,
)
from trailsift.llm.decontamination import drop_contaminated
from trailsift.llm.jobs import default_piece_model, fit_toxicity
from trailsift.llm.pieces import encode_pieces
from trailsift.llm.simhash import drop_near_duplicates
from trailsift.llm.toxicity import THRESHOLD
from trailsift.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    train_docs = read_texts(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    scored_df = fit_toxicity(train_docs, labels).score(
        pack_columns(docs, text=F.col("text"))
    )
    return unpack_columns(scored_df.filter(F.col("score") < THRESHOLD))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and update ``n_chars``. No documents are dropped.

    Exact and near duplicates count as one page, so the next stage can keep one of them intact.
    """
    packed_df = pack_columns(docs, host=F.col("source")).withColumn(
        "text", F.col("row.text")
    )
    packed_df = packed_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    cleaned_df = drop_boilerplate(packed_df, count_copies=False)
    return unpack_columns(cleaned_df, "text", n_chars=F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token IDs, byte offsets, a token count and a flag for whether the text round-trips."""
    limit_arrow_batch_size(spark)
    packed_df = pack_columns(docs, text=F.col("text"))
    return unpack_columns(
        encode_pieces(packed_df, default_piece_model(), with_decoded=True),
        "token_ids",
        "byte_offsets",
        n_tokens=F.size("token_ids").cast("bigint"),
        round_trips=F.col("decoded") == sanitize_text("text"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_texts(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
