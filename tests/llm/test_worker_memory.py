"""Tests that Python workers limit text batch sizes and in-memory copies."""

import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
from pyspark import TaskContext

from trailsift.llm import batches, phrase_index


def test_shard_indexing_has_bounded_peak_memory(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    texts = [
        " ".join(f"word{(row * 7 + n) % 20_000}" for n in range(200))
        for row in range(4_000)
    ]
    shard = pa.record_batch({"id": pa.array(range(len(texts))), "text": texts})
    tracemalloc.start()
    try:
        *posting_batches, _ = phrase_index._index_shard(0, shard)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(len(batch["term"]) for batch in posting_batches) == 20_000
    assert sum(batch["n_positions"].sum() for batch in posting_batches) == 800_000
    assert peak_bytes < 3 * shard.nbytes


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batch_iter):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batch_iter)

    session = spark.newSession()
    batches.limit_arrow_batch_size(session)
    texts_df = session.range(0, 100, 1, 1).selectExpr("repeat('x', 100000) AS text")
    batch_sizes = [
        size
        for (size,) in texts_df.mapInArrow(get_batch_sizes, "size bigint").collect()
    ]
    assert (
        sum(batch_sizes) >= 10_000_000 and max(batch_sizes) < 1.1 * batches.CHUNK_BYTES
    )
