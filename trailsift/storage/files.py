"""Directory listing and control file I/O for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or ``[]`` if it is missing."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths as a single string, because every Py4J call is a round trip to the JVM.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (entry.rpartition("/")[2] for entry in listing.split("\0") if entry)
    return sorted(name for name in names if not name.startswith(("_", ".")))


@contextmanager
def listing_per_core(spark: SparkSession) -> Iterator[None]:
    """Run partition discovery with one task per core instead of one per subdirectory.

    Applies to readers opened in the block, unless the session sets the parallelism explicitly.
    """
    if is_unset := spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        )
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def find_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last file name in sort order that matches a glob, or ``None`` if none match."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def list_matching_uris(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified URIs that match a glob, without recursing into directories."""
    fs, hadoop_path = resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return [match.getPath().toUri().toASCIIString() for match in matches]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new small file, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"could not create {path}; is another job writing there?")
