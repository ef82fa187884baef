"""Shared input and output helpers for the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.storage import files

# A Parquet file up to this size usually has a single row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition a single small file across all cores."""
    df = read_table(spark, data_dir, name)
    fs, path = files.resolve_path(spark, f"{data_dir}/{name}.parquet")
    status = fs.getFileStatus(path)
    if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def sanitize_text(column: Column | str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that distinguishes documents even when IDs are null or duplicated.

    Rows have the same key if they have the same ID and text. Keys sort by ID, with nulls last.
    """
    text_hash = F.xxhash64(F.coalesce(text, F.lit("")))
    return F.struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("id"), text_hash.alias("hash")
    )


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``temp_cols``, avoiding name collisions."""
    aliased_cols = (column.alias(name) for name, column in temp_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def field(name: str) -> Column:
    """Return an original column from a DataFrame packed by :func:`pack_columns`."""
    return F.col("row")[name]


def unpack_columns(df: DataFrame, /, *kept: str, **computed: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns`, adding or overwriting result columns."""
    results = {name: F.col(name) for name in kept} | computed
    # Select in two steps so results resolve to temporary columns, not originals of the same name.
    with_results = df.select(
        "row", *(column.alias(f"_{name}") for name, column in results.items())
    )
    original_names = with_results.schema["row"].dataType.names
    columns = {
        name.lower(): with_results["row"][name].alias(name) for name in original_names
    }
    columns |= {name.lower(): with_results[f"_{name}"].alias(name) for name in results}
    return with_results.select(*columns.values())
