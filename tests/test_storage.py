"""Tests for store commits, scratch storage and output writers."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.building import create_df, read_lines
from tests.comparing import rows
from trailsift.storage import scratch
from trailsift.storage import store as store_module
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.store import PartitionSpec, Store, Table

SCHEMA = "key string, n bigint"
COUNTS = Table("counts", SCHEMA, ["key"])
LOG = Table("log", SCHEMA)


def make_update_fn(spark, *entries):
    def update(batch):
        appended_df = batch.append(LOG, create_df(spark, entries, SCHEMA))
        batch.merge(
            COUNTS, appended_df, lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
        )

    return update


def test_batch_commits_are_idempotent_and_atomic(spark, tmp_path):
    def update_then_fail(batch):
        make_update_fn(spark, ("a", 100))(batch)
        raise OSError("the job is stopped here")

    assert rows(Store(spark, str(tmp_path)).read(COUNTS)) == []
    assert Store(spark, str(tmp_path)).apply(
        "2014/Q1", make_update_fn(spark, ("a", 1), ("b", 2))
    )
    with pytest.raises(OSError):
        Store(spark, str(tmp_path)).apply("2014/Q2", update_then_fail)

    store = Store(spark, str(tmp_path))
    assert rows(store.read(COUNTS)) == [("a", 1), ("b", 2)]
    assert store.apply("2014/Q2", make_update_fn(spark, ("a", 10)))
    assert not store.apply("2014/Q1", make_update_fn(spark, ("a", 1), ("b", 2)))
    assert rows(store.read(COUNTS)) == [("a", 11), ("b", 2)]
    assert store.read(LOG).count() == 3 and len(store.unused_folders()) == 2


def test_deleted_rows_stay_deleted_after_compaction(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = Store(spark)
    store.apply("1", make_update_fn(spark, ("a", 1), ("b", 1), ("c", 1)))
    deletes_df = create_df(spark, [("a", 0), ("b", 0)], SCHEMA)
    inserts_df = create_df(spark, [("b", 5)], SCHEMA)
    store.apply(
        "2", lambda batch: batch.change(COUNTS, remove=deletes_df, add=inserts_df)
    )
    assert rows(store.read(COUNTS)) == [("b", 5), ("c", 1)]
    store.apply("3", make_update_fn(spark, ("c", 1)))
    assert rows(store.read(COUNTS)) == [("b", 5), ("c", 2)]
    assert len(store.unused_folders()) == 3


def test_store_rejects_mismatched_settings(spark, tmp_path):
    Store(spark, str(tmp_path), anchor="a.jpg").apply("day", lambda batch: None)
    with pytest.raises(ValueError, match="was built with"):
        Store(spark, str(tmp_path), anchor="b.jpg").read(COUNTS)


def test_batch_reads_and_compacts_only_affected_partitions(spark, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    store = Store(spark)
    table = Table("numbers", SCHEMA, ["n"], PartitionSpec("n", "n DIV 10000"))
    initial_df = spark.range(20_000).selectExpr("uuid() AS key", "id AS n")
    store.apply("all", lambda batch: batch.append(table, initial_df))
    initial_files = set(store.read(table).inputFiles())

    def replace_row(batch, n):
        existing_df = batch.read(table, create_df(spark, [(n,)], "n bigint"))
        assert not any("part=0" in path for path in existing_df.inputFiles())
        batch.change(
            table, remove=existing_df, add=create_df(spark, [("new", n + 100)], SCHEMA)
        )

    for n in (10_001, 10_002):
        store.apply(str(n), partial(replace_row, n=n))
    assert (
        initial_files < set(store.read(table).inputFiles())
        and len(store.unused_folders()) == 2
    )
    assert rows(store.read(table).filter("key = 'new'"), "n") == [(10_101,), (10_102,)]
    assert store.read(table).count() == 19_998


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_table_dir(scratch.materialize(spark.range(3)))
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()
    assert outer_dir.is_relative_to(urlparse(scratch.get_checkpoint_root(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert scratch.get_checkpoint_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_reports_and_ranked_lists_preserve_order_across_part_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(999).selectExpr(
        "'班 1' AS list", "(id * 7) % 999 AS place", "NULL AS gap"
    )
    output = OutputFolder(spark, str(tmp_path))

    output.write_tsv("report", df, ["gap", "place"], order=[F.desc("place")])
    assert read_lines(tmp_path / "report") == [
        f"\t{position}" for position in reversed(range(999))
    ]
    output.write_ranked_lists("lists", df, "list", "place", "place")
    assert read_lines(tmp_path / "lists" / "list=班 1") == [
        str(position) for position in range(999)
    ]
    assert len(list((tmp_path / "lists").rglob("part-*"))) > 1
