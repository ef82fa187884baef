"""Readers for raw text input.

Raw text is stored as plain files or as a Parquet table with one row per line or file. A path
ending in ``.parquet`` is read as a table; any other path is a file, a directory tree or a glob.
"""

from collections.abc import Iterator
from datetime import date

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from trailsift.storage import files

DATED_LINES_SCHEMA = "file_date date, line string"
NUMBERED_LINES_SCHEMA = "line_no bigint, line string"

# With at most this many file splits, a third of the input still fits in a single split.
_SMALL_SCAN_SPLITS = 3

Reader = DataFrameReader | DataStreamReader


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def scan_text(reader: Reader, path: str) -> DataFrame:
    """Read text files as one row per line, with ``file_path``, ``file_date`` and ``line``.

    Lines are split on line feeds only. The date is the last ``yyyy-MM-dd`` in the file path,
    falling back to the file's modification date.
    """
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        _file_date().alias("file_date"),
        F.col("value").alias("line"),
    )


def day_stamps(spark: SparkSession, path: str) -> dict[date, str]:
    """Return a fingerprint per ``file_date`` that changes when any of that day's files changes.

    No log lines are read. The collected result is small, with one entry per calendar day.
    """
    if is_table(path):
        dated_df = spark.read.schema(DATED_LINES_SCHEMA).parquet(path)
    else:
        dated_df = _list_files(spark, path).withColumn("file_date", _file_date())
    fingerprint = F.expr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    )
    file_hashes = dated_df.select("file_date", fingerprint.alias("stamp")).distinct()
    return dict(
        file_hashes.groupBy("file_date").agg(F.hex(F.bit_xor("stamp"))).collect()
    )


def scan_lines(reader: Reader, path: str) -> DataFrame:
    """Read ``file_date`` and ``line`` from text files or Parquet, as a batch or a stream."""
    if is_table(path):
        return reader.schema(DATED_LINES_SCHEMA).parquet(path)
    return scan_text(reader, path).drop("file_path")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_date`` and ``line`` from a log or extract, partitioned for parallel parsing."""
    return repartition_small_scan(scan_lines(spark.read, path))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from an input in which later lines take precedence.

    For text files, ``line_no`` is a struct that sorts by file path and then by position in the
    file. This orders the lines without counting the rows of earlier splits.
    """
    if is_table(path):
        return spark.read.schema(NUMBERED_LINES_SCHEMA).parquet(path)
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(position.alias("line_no"), F.col("value").alias("line"))


def read_record_files(
    spark: SparkSession, path: str, include_empty: bool = False
) -> DataFrame:
    """Read one row per file, with ``file_path``, ``file_name`` (the record ID) and ``body``.

    Spark's scans skip empty files. With ``include_empty``, they are listed on the executors so
    they can be counted and quarantined. Names starting with ``_`` or ``.`` are control files, not
    records.
    """
    raw_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    records = raw_df.select(
        _decode_file_uri(F.col("_metadata.file_path")).alias("file_path"),
        F.col("value").alias("body"),
    )
    if include_empty:
        records = records.union(
            _list_empty_files(spark, path).withColumn("body", F.lit(""))
        )
    return records.select(
        "file_path", F.substring_index("file_path", "/", -1).alias("file_name"), "body"
    )


def repartition_small_scan(lines: DataFrame, by: str = "line") -> DataFrame:
    """Repartition a small scan across all cores; return a larger scan unchanged."""
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() > min(_SMALL_SCAN_SPLITS, num_cores // 2):
        return lines
    # Hash partition, because round-robin would first sort the rows in the few input tasks.
    return lines.repartition(num_cores, by)


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def _file_date() -> Column:
    path_date = F.regexp_extract(
        "_metadata.file_path", r".*(\d{4}-\d\d-\d\d)", 1
    ).try_cast("date")
    return F.coalesce(path_date, F.to_date("_metadata.file_modification_time"))


def _list_empty_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``file_path`` of every empty file, listing matching directories on executors."""

    def find_empty_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            fs, root = FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
            root_info = fs.get_file_info(root)
            selector = FileSelector(root, recursive=True)
            infos = [root_info] if root_info.is_file else fs.get_file_info(selector)
            suffixes = (
                info.path[len(root) :]
                for info in infos
                if info.is_file and not info.size
            )
            paths = [
                root + suffix
                for suffix in suffixes
                if "/_" not in suffix and "/." not in suffix
            ]
            yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    uris = pa.array(files.list_matching_uris(spark, pattern), pa.string())
    return spark.createDataFrame(pa.table({"uri": uris})).mapInArrow(
        find_empty_files, "file_path string"
    )


def _decode_file_uri(uri: Column) -> Column:
    """Strip the scheme from a file URI and percent-decode it, preserving plus signs."""
    path = F.regexp_replace(uri, r"^[^/]*/+", "/")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
