"""Test that the quality report computes exact distinct counts with bounded partition sizes."""

from pyspark.sql import functions as F

from tests.comparing import rows
from trailsift.operators import quality
from trailsift.settings import ROWS_PER_TASK
from trailsift.sources.weblog import parse_access_log


def test_distinct_lines_are_counted_in_bounded_partitions(spark, configure):
    configure({ROWS_PER_TASK.key: 400})
    line = "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN '' ELSE concat('client ', id) END AS line"
    parsed = parse_access_log(
        spark.range(4_000).selectExpr("current_date() AS file_date", line)
    )
    assert rows(quality.summarize_source_quality({"log": parsed})) == [
        ("log", 4_000, 1_000, 2_000, 2_001)
    ]
    partition_sizes = (
        quality._count_by_text(parsed).groupBy(F.spark_partition_id()).count()
    )
    assert max(n for _, n in rows(partition_sizes)) <= 400
