"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives Spark accurate size
statistics for choosing broadcast joins. This module only deletes directories that it created.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trailsift.storage import files

_RUN_ID = uuid4().hex
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the active :func:`scratch_scope` or application ends."""
    return f"{_current_scope.get() or _get_run_folder(spark)}/{uuid4().hex}"


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch space and read it back, using the ``spark`` session if given."""
    spark = spark or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created in the block. Required for long-running jobs."""
    scope_dir = new_scratch_path(spark)
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = files.resolve_path(spark, scope_dir)
        fs.delete(hadoop_path, True)


def _get_run_folder(spark: SparkSession) -> str:
    run_dir = f"{get_checkpoint_root(spark)}/trailsift-{spark.sparkContext.applicationId}-{_RUN_ID}"
    fs, hadoop_path = files.resolve_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return run_dir
