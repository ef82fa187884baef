"""Parquet tables that incremental and streaming jobs update one batch at a time.

A batch writes only its changed rows to new directories, then commits by creating a small manifest
that lists the directories of every table. Data files are immutable, so a batch that fails midway
does not affect any table. Commits are idempotent: a batch that is already committed is skipped on
replay. A store supports only one writer at a time.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailsift.frames import create_empty_df, reorder_sort_keys
from trailsift.operators.skew import join_skewed
from trailsift.storage import files
from trailsift.storage.scratch import materialize, new_scratch_path, scratch_scope

# When a partition exceeds this many directories, its newer, smaller ones are compacted.
MAX_FOLDERS = 32


@dataclass(frozen=True)
class PartitionSpec:
    """A partitioning scheme, where ``number`` is an integer SQL expression over one ``column``.

    The expression must have low cardinality, such as one value per calendar period.
    """

    column: str
    number: str


BY_COHORT = PartitionSpec("cohort", "cohort")


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Tables with ``keys`` support updates and deletes.

    With ``parts``, lookups and compaction are limited to the partitions that a batch touches.
    """

    name: str
    schema: str
    keys: Sequence[str] = ()
    parts: PartitionSpec | None = None

    @cached_property
    def fields(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)


@dataclass
class _Commit:
    settings: dict[str, object]
    number: int = 0
    batch_id: str | None = None
    n_writes: int = 0
    folders: dict[str, dict[str, list[str]]] = field(
        default_factory=dict
    )  # by table and partition
    marks: dict[str, str] = field(default_factory=dict)


class Batch:
    """A batch's view of a store: the committed snapshot plus its own uncommitted changes.

    ``marks`` holds metadata committed with the tables, such as which input has been processed.
    """

    def __init__(self, store: "Store", state: _Commit):
        self.id, self.marks = state.batch_id, state.marks
        self._store, self._state = store, state

    def read(
        self,
        table: Table,
        keys_df: DataFrame | None = None,
        from_part: int | None = None,
    ) -> DataFrame:
        """Read the table, optionally semi-joined with ``keys_df`` on all ``keys_df`` columns.

        With ``from_part``, lower-numbered partitions of a partitioned table are pruned.
        """
        partitions = self._parts(table)
        if from_part is not None:
            selected = (
                part
                for part in partitions
                if int(part.removeprefix("part=")) >= from_part
            )
            partitions = {part: partitions[part] for part in selected}
        join_keys = () if keys_df is None else keys_df.columns
        if partitions and table.parts and table.parts.column in join_keys:
            partition_values = (
                keys_df.selectExpr(table.parts.number).distinct().collect()
            )
            partitions = {
                part: partitions[part]
                for (n,) in partition_values
                if (part := f"part={n}") in partitions
            }
        df = self._scan(
            table,
            [data_dir for data_dirs in partitions.values() for data_dir in data_dirs],
        )
        if keys_df is not None:
            df = join_skewed(df, keys_df.distinct(), keys_df.columns, "semi")
        if any(len(data_dirs) > 1 for data_dirs in partitions.values()):
            df = _get_latest_versions(table, df)
        return _drop_deleted_rows(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows by key (or append if the table has no keys) and return a scan of them."""
        return self._write(table, _mark_not_deleted(table, df))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a scan of the written rows."""
        self._parts(table).clear()
        return self.append(table, df)

    def change(self, table: Table, remove: DataFrame, add: DataFrame) -> DataFrame:
        """Delete the rows whose keys are in ``remove``, then :meth:`append` the rows in ``add``."""
        changes = _mark_not_deleted(table, add)
        if self._parts(table):
            tombstones = remove.select(*table.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._write(table, changes)

    def merge(
        self, table: Table, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` into the table; ``combine`` must aggregate its input to one row per key."""
        merged_df = combine(df)
        if self._parts(table):
            new_df = materialize(merged_df)
            merged_df = combine(
                new_df.unionByName(self.read(table, new_df.select(*table.keys)))
            )
        self.append(table, merged_df)

    def _parts(self, table: Table) -> dict[str, list[str]]:
        return self._state.folders.setdefault(table.name, {})

    def _write(self, table: Table, changes: DataFrame) -> DataFrame:
        self._state.n_writes += 1
        write_dir = _new_data_path(table)
        versioned_df = changes.withColumn("_version", F.lit(self._state.n_writes))
        if table.parts:
            partitioned_df = versioned_df.withColumn("part", F.expr(table.parts.number))
            partitioned_df.write.partitionBy("part").parquet(self._path(write_dir))
            partition_names = files.list_names(self._store.spark, self._path(write_dir))
            new_dirs = {part: f"{write_dir}/{part}" for part in partition_names}
        else:
            versioned_df.write.parquet(self._path(write_dir))
            new_dirs = {"": write_dir}
        for part, new_dir in new_dirs.items():
            data_dirs = self._parts(table).setdefault(part, [])
            data_dirs.append(new_dir)
            if len(data_dirs) > MAX_FOLDERS:
                self._compact(table, data_dirs)
        return _drop_deleted_rows(table, self._scan(table, list(new_dirs.values())))

    def _compact(self, table: Table, data_dirs: list[str]) -> None:
        """Compact directories, skipping old ones that are larger than all newer ones combined.

        This limits write amplification: a row is rewritten only when its directory at least
        doubles in size.
        """
        sizes = [
            files.total_bytes(self._store.spark, self._path(data_dir))
            for data_dir in data_dirs
        ]
        start = 0
        while start < len(data_dirs) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        df = _get_latest_versions(table, self._scan(table, data_dirs[start:]))
        compacted_dir = _new_data_path(table)
        (df if start else df.filter("NOT _deleted")).write.parquet(
            self._path(compacted_dir)
        )
        data_dirs[start:] = [compacted_dir]

    def _path(self, data_dir: str) -> str:
        return f"{self._store.path}/{data_dir}"

    def _scan(self, table: Table, data_dirs: Sequence[str]) -> DataFrame:
        spark = self._store.spark
        schema = f"{table.schema}, _deleted boolean, _version int"
        if not data_dirs:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._path, data_dirs))


class Store:
    """A directory of tables, located in scratch space if ``path`` is omitted.

    ``settings`` are the job parameters that the stored data depends on. Using a store with
    settings other than those it was created with raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        **settings: str | int | float,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark)
        self.is_scratch = not path
        self._settings = settings

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the last committed batch."""
        return Batch(self, self._head()).read(table)

    def marks(self) -> dict[str, str]:
        """Return the metadata recorded by committed batches."""
        return self._head().marks

    def last_batch_id(self, prefix: str = "") -> str | None:
        """Return the last committed batch ID that starts with ``prefix``, or ``None``."""
        commit = self._find_commit(quote(prefix, safe="") + "*")
        return commit.batch_id if commit else None

    def new_batch_id(self, prefix: str) -> str:
        """Generate the next batch ID, for jobs that do their own change detection."""
        return f"{prefix}-{self._head().number + 1}"

    def apply(self, batch_id: str, update: Callable[[Batch], object]) -> bool:
        """Run ``update`` and commit its changes, unless this batch is already committed.

        Returns whether the update ran.
        """
        state = self._head()
        encoded_id = quote(batch_id, safe="")
        if self._find_commit(encoded_id):
            return False
        state.number, state.batch_id = state.number + 1, batch_id
        with scratch_scope(self.spark):
            update(Batch(self, state))
        path = f"{self.path}/commits/{state.number:010d}@{encoded_id}.json"
        files.publish_text(self.spark, path, json.dumps(asdict(state)))
        return True

    def unused_folders(self) -> list[str]:
        """List directories that were superseded or never committed. The store does not delete
        them; they are safe to remove while no job is using the store."""
        partitions = (
            part for table in self._head().folders.values() for part in table.values()
        )
        live_dirs = {
            f"{self.path}/{data_dir}" for part in partitions for data_dir in part
        }

        def list_children(path: str) -> list[str]:
            return [f"{path}/{name}" for name in files.list_names(self.spark, path)]

        write_dirs = (
            write_dir
            for table in list_children(f"{self.path}/tables")
            for write_dir in list_children(table)
        )
        return [
            data_dir
            for write_dir in write_dirs
            for data_dir in [
                part for part in list_children(write_dir) if "/part=" in part
            ]
            or [write_dir]
            if data_dir not in live_dirs
        ]

    def _head(self) -> _Commit:
        head = self._find_commit("*") or _Commit(self._settings)
        if head.settings != self._settings:
            raise ValueError(
                f"{self.path} was built with {head.settings}, not {self._settings}"
            )
        return head

    def _find_commit(self, id_glob: str) -> _Commit | None:
        name = files.find_last_matching_name(
            self.spark, f"{self.path}/commits/[0-9]*@{id_glob}.json"
        )
        if name is None:
            return None
        manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/commits/{name}")
        )
        if "marks" not in manifest:
            raise ValueError(
                f"{self.path} does not record its input; build a new store"
            )
        return _Commit(**manifest)


def _new_data_path(table: Table) -> str:
    return f"tables/{table.name}/{uuid4().hex}"


def _mark_not_deleted(table: Table, df: DataFrame) -> DataFrame:
    return df.to(table.fields).withColumn("_deleted", F.lit(False))


def _drop_deleted_rows(table: Table, df: DataFrame) -> DataFrame:
    return df.filter("NOT _deleted").select(table.fields.names)


def _get_latest_versions(table: Table, df: DataFrame) -> DataFrame:
    """Return the latest version of each key, which may be a tombstone."""
    if not table.keys:
        return df
    window = Window.partitionBy(reorder_sort_keys(table.keys)).orderBy(
        F.desc("_version"), "_deleted"
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )
