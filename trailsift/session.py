"""SparkSession factory with the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to sort-merge when all of one side's partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Many stages are CPU-intensive, so even small shuffles should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use hash aggregation for sets and sketches; the default falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Shuffles with thousands of partitions report average block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # Streaming state never expires, so use RocksDB to let it grow beyond the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative and incremental jobs reuse more compiled stages than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "trailsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` take precedence over the recommended ones."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
