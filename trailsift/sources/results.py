"""Readers and parsers for the intermediate TSV files passed between course jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.functions.text import to_integer, to_number, unescape_field
from trailsift.sources.parsed import ParseResult, validate_records
from trailsift.storage import files


def read_result_lines(
    spark: SparkSession, path: str, cohort: int | None = None
) -> DataFrame:
    """Read ``cohort`` and ``line`` from a folder with ``cohort=<year>`` partitions.

    If ``cohort`` is given, only that partition is read, and a single file or unpartitioned folder
    is assumed to contain that cohort's lines.
    """
    names = files.list_names(spark, path)
    partitions = [name for name in names if name.startswith("cohort=")]
    if cohort is None and names and not partitions:
        raise ValueError(
            f"{path} has no cohort=<year> folders, so a cohort must be given"
        )
    if cohort is not None and partitions:
        path, partitions = f"{path}/cohort={cohort}", []
    for folder in (path, *(f"{path}/{name}" for name in partitions)):
        if files.exists(spark, f"{folder}/_temporary"):
            raise ValueError(
                f"{folder} is still being written, or the job writing it failed"
            )

    if partitions:
        lines = spark.read.schema("value string, cohort int").text(path, lineSep="\n")
    else:
        with files.listing_per_core(spark):
            lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        lines = lines.withColumn("cohort", F.lit(cohort).cast("int"))
    return lines.select("cohort", F.col("value").alias("line"))


def parse_keyed_vectors(
    lines: DataFrame, keys: Sequence[str], preferred_names: Sequence[str] = ()
) -> DataFrame:
    """Parse lines of IDs and numeric values into ``cohort``, ``keys`` and one column per value.

    The vector width is inferred from the first line. Value columns use ``preferred_names`` if the
    count matches or the input is empty, and ``feature_1``, ``feature_2``, ... otherwise. These
    files are job outputs, so a width mismatch or a non-numeric value fails the reading job.
    """
    fields = F.col("fields")
    records = with_computed_columns(lines, fields=F.split("line", "\t"))
    first_row = records.select(F.size(fields)).first()
    width = first_row[0] - len(keys) if first_row else len(preferred_names)
    if first_row and width < 1:
        raise ValueError(
            f"expected {len(keys)} IDs and some values, found {first_row[0]} fields"
        )
    names = (
        preferred_names
        if width == len(preferred_names)
        else default_feature_names(width)
    )

    values = F.slice(fields, len(keys) + 1, F.size(fields)).try_cast("array<double>")
    # Failed casts yield nulls, which sort first. The cast accepts 'NaN' and '1d', hence the regex.
    is_valid = (
        (F.size("values") == width)
        & F.get(F.sort_array("values"), 0).isNotNull()
        & F.substring_index("line", "\t", -width).rlike(r"\A[0-9.eE+\-\t\r ]*+\z")
    )
    error_prefix = F.lit(
        f"expected {len(keys)} IDs and {width} numbers, but a line reads: "
    )
    validated_values = F.when(is_valid, F.col("values")).otherwise(
        F.raise_error(F.concat(error_prefix, "line"))
    )
    vectors = with_computed_columns(
        records.withColumn("values", values), values=validated_values
    ).withColumns({key: _text_field(index) for index, key in enumerate(keys)})
    return vectors.selectExpr(
        "cohort",
        *keys,
        *(f"values[{index}] AS `{name}`" for index, name in enumerate(names)),
    )


def default_feature_names(width: int) -> list[str]:
    """Return generic column names for a vector of unnamed features."""
    return [f"feature_{number}" for number in range(1, width + 1)]


def parse_exam_labels(lines: DataFrame) -> ParseResult:
    """Parse lines with exactly four fields: exam rank, student, class and exam score."""
    fields = F.col("fields")
    records = with_computed_columns(
        lines.withColumn("fields", F.split("line", "\t")),
        fields=fields,
        exam_rank=to_integer(F.get(fields, 0), "bigint"),
        exam_score=to_number(F.get(fields, 3)),
    )
    reject_conditions = {
        "lost": F.col("line").isNull(),
        "wrong_field_count": F.size(fields) != 4,
        "bad_rank": F.col("exam_rank").isNull(),
        "bad_score": F.col("exam_score").isNull(),
    }
    id_columns = [_text_field(1).alias("student_id"), _text_field(2).alias("class_id")]
    return validate_records(
        lines,
        records,
        reject_conditions,
        ["cohort", *id_columns, "exam_score", "exam_rank"],
    )


def parse_grade_summaries(lines: DataFrame) -> ParseResult:
    """Parse legacy grade summaries into ``cohort``, student, assignment and ``best_grade``.

    The seven fields are student, assignment, rank, best grade, submission count and two scores.
    External systems write these files, so IDs are read verbatim, without unescaping.
    """
    fields = F.col("fields")
    records = with_computed_columns(
        lines.withColumn("fields", F.split("line", "\t")),
        fields=fields,
        best_grade=to_integer(F.get(fields, 3)),
    )
    reject_conditions = {
        "lost": F.col("line").isNull(),
        "wrong_field_count": F.size(fields) != 7,
        "bad_grade": F.col("best_grade").isNull(),
        "bad_count": to_integer(F.get(fields, 4), "bigint").isNull(),
        "bad_number": to_number(F.get(fields, 2)).isNull()
        | to_number(F.get(fields, 5)).isNull(),
    }
    id_columns = [
        F.get(fields, 0).alias("student_id"),
        F.get(fields, 1).alias("assignment_id"),
    ]
    return validate_records(
        lines, records, reject_conditions, ["cohort", *id_columns, "best_grade"]
    )


def _text_field(index: int) -> Column:
    return unescape_field(F.get("fields", index))
