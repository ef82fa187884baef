"""State tables for order counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.customers import CUSTOMER_KEYS
from trailsift.storage.store import Batch, Table

YEAR_COUNTS = Table(
    "year_counts",
    "customer_key bigint, name string, order_year int, n bigint",
    [*CUSTOMER_KEYS, "order_year"],
)
FREQUENT_CUSTOMERS = Table(
    "frequent_customers", "customer_key bigint, name string, n bigint", CUSTOMER_KEYS
)


def add_to_year_counts(batch: Batch, records: DataFrame) -> None:
    """Increment the order counts per customer and order year."""
    batch.merge(
        YEAR_COUNTS,
        records.withColumn("n", F.lit(1)),
        lambda df: df.groupBy(*YEAR_COUNTS.keys).agg(F.sum("n").alias("n")),
    )
