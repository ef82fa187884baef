"""Data quality checks on the inputs and training data, to run before relying on any result."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import union_all
from trailsift.functions.text import strip
from trailsift.operators.profiles import explode_rosters
from trailsift.operators.skew import join_skewed, estimate_num_partitions
from trailsift.sources.parsed import ParseResult

# Smaller differences are floating-point noise caused by summation order.
_EQUALITY_TOLERANCE = 1e-12


def summarize_source_quality(sources: Mapping[str, ParseResult]) -> DataFrame:
    """Count the total, null, rejected and distinct raw records of each source."""
    return union_all(
        _summarize_source(name, parsed) for name, parsed in sources.items()
    )


def count_rejections(sources: Mapping[str, ParseResult]) -> DataFrame:
    """Count rejected records by source and ``reason``, with their ``share`` of the source."""
    outcomes = union_all(
        parsed.records.select(F.lit(name).alias("source"), "reason")
        for name, parsed in sources.items()
    )
    counts = outcomes.groupBy("source", "reason").agg(F.count("*").alias("n_rejected"))
    share = F.col("n_rejected") / F.sum("n_rejected").over(Window.partitionBy("source"))
    return counts.withColumn("share", share).filter(F.col("reason").isNotNull())


def find_unrostered_students(submissions: DataFrame, classes: DataFrame) -> DataFrame:
    """Return submission counts for students who are not on any roster of their cohort.

    ``listed_as`` is a roster ID that differs only by whitespace or leading zeros, if one exists.
    """
    student_keys = ["cohort", "student_id"]
    normalized_id = F.regexp_replace(strip(F.col("student_id")), "^0+", "").alias(
        "plain_id"
    )
    rostered = explode_rosters(classes).select(student_keys).distinct()
    id_lookup = rostered.groupBy("cohort", normalized_id).agg(
        F.min("student_id").alias("listed_as")
    )
    unrostered = (
        submissions.groupBy(student_keys)
        .agg(
            F.count_distinct("assignment_id").alias("n_assignments"),
            F.count("*").alias("n_submissions"),
        )
        .join(rostered, student_keys, "anti")
    )
    matched = join_skewed(
        unrostered.select("*", normalized_id), id_lookup, ["cohort", "plain_id"], "left"
    )
    return matched.drop("plain_id")


def dangling_ids(
    classes: DataFrame,
    homework: DataFrame,
    exams: DataFrame,
    assignments: DataFrame,
    exercises: DataFrame,
    submissions: DataFrame,
) -> DataFrame:
    """Count references to each dangling foreign key, by cohort and ``kind`` of relationship."""
    assignment_id = F.explode("assignment_ids")
    return union_all(
        [
            _find_dangling_references(
                "class_homework", classes, F.col("homework_id"), homework, "homework_id"
            ),
            _find_dangling_references(
                "class_exam", classes, F.explode("exam_ids"), exams, "exam_id"
            ),
            _find_dangling_references(
                "homework_assignment",
                homework,
                assignment_id,
                assignments,
                "assignment_id",
            ),
            _find_dangling_references(
                "exam_assignment", exams, assignment_id, assignments, "assignment_id"
            ),
            _find_dangling_references(
                "assignment_exercise",
                assignments,
                F.col("exercise_id"),
                exercises,
                "exercise_id",
            ),
            _find_dangling_references(
                "submission_assignment",
                submissions,
                F.col("assignment_id"),
                assignments,
                "assignment_id",
            ),
        ]
    )


def compute_feature_statistics(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each feature's mean, standard deviation and correlation with ``label`` by cohort."""

    def has_variance(name: str) -> Column:
        return F.max(name) - F.min(name) > _EQUALITY_TOLERANCE

    stddev_product = F.stddev_pop("value") * F.stddev_pop(label)
    correlation = F.try_divide(F.covar_pop("value", label), stddev_product)
    return (
        df.unpivot(["cohort", label], list(features), "feature", "value")
        .groupBy("cohort", "feature")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("stddev"),
            F.when(has_variance("value") & has_variance(label), correlation).alias(
                "correlation"
            ),
        )
    )


def _summarize_source(name: str, parsed: ParseResult) -> DataFrame:
    totals = _count_by_text(parsed).selectExpr(
        "coalesce(sum(count), 0) AS n_rows",
        "coalesce(sum(count) FILTER (WHERE text IS NULL), 0) AS n_null",
        "coalesce(sum(count) FILTER (WHERE rejected), 0) AS n_rejected",
        "count(text) AS n_distinct",
    )
    return totals.select(F.lit(name).alias("source"), "*")


def _count_by_text(parsed: ParseResult) -> DataFrame:
    """Return the record ``count`` for each distinct ``text`` and ``rejected`` flag.

    Nearly all texts are unique, so a standard partial aggregation would buffer a scan task's whole
    input. Pre-aggregating per batch avoids that and still keeps a frequent text from causing skew.
    """
    keys = ["text", "rejected"]
    text_column = "line" if "line" in parsed.raw_columns else "body"

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(keys, use_threads=False)
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    return (
        parsed.records.selectExpr(
            f"binary({text_column}) AS text", "reason IS NOT NULL AS rejected"
        )
        .mapInArrow(preaggregate, "text binary, rejected boolean, count_all bigint")
        .repartition(
            estimate_num_partitions(parsed.raw.sparkSession, parsed.raw.count()), "text"
        )
        .groupBy(keys)
        .agg(F.sum("count_all").alias("count"))
    )


def _find_dangling_references(
    kind: str,
    records: DataFrame,
    foreign_key: Column,
    targets: DataFrame,
    target_id: str,
) -> DataFrame:
    reference_counts = (
        records.select("cohort", foreign_key.alias("missing_id"))
        .groupBy("cohort", "missing_id")
        .agg(F.count("*").alias("n_references"))
    )
    known_ids = targets.select("cohort", F.col(target_id).alias("missing_id"))
    dangling = reference_counts.join(known_ids, ["cohort", "missing_id"], "anti")
    return dangling.select(
        "cohort", F.lit(kind).alias("kind"), "missing_id", "n_references"
    )
