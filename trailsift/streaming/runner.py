"""Write streams to a store with exactly-once semantics across restarts."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trailsift.storage.scratch import materialize, scratch_scope
from trailsift.storage.store import Batch, Store

_POLL_INTERVAL_SECONDS = 5


def build_store_writer(
    stream: DataFrame, store: Store, update: Callable[[Batch, DataFrame], object]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch of new or changed rows to ``update``.

    On restart, Spark replays the last micro-batch with the same ID, and the store skips it if it
    was already committed. The checkpoint is kept inside the store so the two stay in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materialize even if the batch is skipped, or streaming state would not be committed.
            # Read it back in the store's session, because AQE is disabled in the stream's session.
            materialized_df = materialize(batch_df, store.spark)
            store.apply(
                f"stream-{batch_id}", lambda batch: update(batch, materialized_df)
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{store.path}/checkpoint")


def run(*writers: DataStreamWriter, every_seconds: int | None = None) -> None:
    """Process all available data and return, or run until stopped if ``every_seconds`` is set."""
    if every_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{every_seconds} seconds"}
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        running = queries
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all of its occurrences have the same batch timestamp.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        stream.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")
