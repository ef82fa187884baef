"""Tests for the corpus jobs and pipeline, using sample tables with edge-case rows."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.building import create_df
from tests.comparing import assert_matches_sql, records, rows
from tests.llm.test_simhash import fingerprint
from tests.llm.texts import assert_columns_intact, with_conflicting_columns
from trailsift.llm import jobs, statements
from trailsift.storage.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic rows covering nulls, empty text and a very short benchmark item.
EDGE_CASE_ROWS = {
    "documents": [{"doc_id": -1}, {"doc_id": -2, "text": ""}]
    + [{"doc_id": -3 - i, "text": f"Tiny ITEM {i}\n Footer\r"} for i in range(3)],
    "pages": [
        {"page_id": -1},
        {"page_id": -2, "html": ""},
        {"page_id": -3, "html": "é" * 40_000},
    ],
    "embeddings": [
        {"vec_id": -100},
        {"vec_id": -200, "embedding": [float("nan")] * 64},
    ],
    "benchmark": [{"item_id": -1}, {"item_id": 100, "text": "tiny item"}],
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, edge_cases in EDGE_CASE_ROWS.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_cases, table.schema)]
        )
        pq.write_table(combined, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.top_inner_products, statements.TOP_INNER_PRODUCTS_SQL),
        (jobs.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (jobs.texts_without_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE_SQL),
        (jobs.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    assert assert_matches_sql(job(spark, corpus_dir), statement, corpus_dir) > 0


def test_digests_and_fingerprints_match_documented_format(spark, corpus_dir):
    reference = SentencePieceProcessor(model_file=jobs.default_piece_model())
    docs = rows(spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text")

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [(doc_id, reference.encode(text or "")) for doc_id, text in docs]
    assert rows(jobs.piece_digests(spark, corpus_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert rows(jobs.simhash_groups(spark, corpus_dir), "doc_id", "fingerprint") == [
        (doc_id, f"{fingerprint(text):016x}") for doc_id, text in docs
    ]


def test_each_pipeline_stage_produces_expected_output(spark, larger_dir):
    benchmark_text = spark.read.parquet(f"{larger_dir}/benchmark.parquet").first().text
    text_a, text_b, text_c = (
        " ".join(f"{prefix}{i}" for i in range(60)) for prefix in "abc"
    )
    texts = [
        # Synthetic toxic text.
        (1, "you stupid worthless idiot, pathetic loser"),
        (2, f"{text_a}\nShared footer"),
        (3, f"Shared footer\n{text_a.upper()}"),
        (4, f"{text_b} {benchmark_text}\nShared footer"),
        (5, None),
        (6, ""),
        (None, text_c * 500),
        (None, text_c * 500),
    ]
    docs = create_df(
        spark, [(*row, None, None, None) for row in texts], DOCUMENTS_SCHEMA
    )
    extra_columns = ("score", "passages", "n_lines", "fingerprint", "n_hit", "decoded")
    docs = with_conflicting_columns(docs, *extra_columns)
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, larger_dir))
        ids_by_stage.append(sorted(doc_id or 0 for (doc_id,) in rows(docs, "doc_id")))

    assert (
        ids_by_stage == [[0, 0, 2, 3, 4, 5, 6]] * 2 + [[0, 2, 4, 5]] + [[0, 2, 5]] * 2
    )
    actual = records(docs.orderBy("doc_id"))
    assert_columns_intact(actual, *extra_columns)
    assert (actual[1]["text"], actual[1]["n_chars"]) == (text_a, len(text_a))
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in actual
    )


def test_pipeline_handles_empty_tables(spark, larger_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(Path(larger_dir, name)).empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
