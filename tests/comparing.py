"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from trailsift.plans import sql

_DUCKDB_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "array<bigint>": "BIGINT[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(source)).create_view(table_path.stem)
    return connection


def expected(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(sql.statement(query_name))
        .to_arrow_table()
        .to_pylist()
    )


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts, with timestamps as naive UTC."""
    return [
        {name: _strip_timezone(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row.values()) for row in records(selected_df))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far in a local session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def assert_same_rows(
    actual_rows: Iterable[tuple], expected_rows: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = _sort_rows(actual_rows)
    expected_rows = _sort_rows(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that a DataFrame matches a DuckDB query's schema and rows. Return the row count."""
    relation = connect_duckdb(data_dir).sql(query)
    schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert schema == list(zip(relation.columns, map(str, relation.types)))
    expected_rows = relation.fetchall()
    assert_same_rows(rows(df), expected_rows)
    return len(expected_rows)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = (value for value in row if not isinstance(value, float | None))
        return [(type(value).__name__, value) for value in exact_values], repr(row)

    return sorted(unsorted_rows, key=sort_key)


def _values_equal(found: object, due: object) -> bool:
    if isinstance(found, float) and isinstance(due, float | int):
        return math.isclose(found, due, rel_tol=1e-9, abs_tol=1e-9)
    return found == due
