"""Order counts per customer. A customer is identified by key and exact name spelling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CUSTOMER_KEYS = ["customer_key", "name"]
BEFORE_YEAR = 1996
MIN_COUNT = 25


def frequent_customers(
    records: DataFrame, before_year: int = BEFORE_YEAR, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return customers with at least ``min_count`` records before a year (batch or streaming)."""
    return _count_orders_before_year(records, before_year).filter(
        F.col("n") >= min_count
    )


def frequent_customer_order() -> list[Column]:
    """Return the sort order of the frequent-customer report."""
    return [F.desc("n"), *map(F.col, CUSTOMER_KEYS)]


def find_frequent_customers_from_tables(
    orders: DataFrame, customers: DataFrame, before_year: int, min_count: int
) -> DataFrame:
    """Compute :func:`frequent_customers` from typed tables.

    ``orders`` has ``customer_key`` and ``order_date``; ``customers`` has one ``name`` per key.
    Orders are aggregated first, so the join processes one row per customer.
    """
    # A date predicate is pushed down to the Parquet scan; one on year(order_date) would not be.
    cutoff_date = F.lit(f"{before_year:04d}-01-01").cast(
        orders.schema["order_date"].dataType
    )
    counts = (
        orders.filter(F.col("order_date") < cutoff_date)
        .groupBy("customer_key")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    return counts.join(customers, "customer_key").select(*CUSTOMER_KEYS, "n")


def find_name_conflicts(
    records: DataFrame, before_year: int = BEFORE_YEAR, min_count: int = MIN_COUNT
) -> DataFrame:
    """Find customer keys that have multiple names.

    ``hidden`` is true if the key's total reaches ``min_count`` but no single name does, which
    excludes it from the frequent-customer report.
    """
    return (
        _count_orders_before_year(records, before_year)
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("n_names"),
            F.sum("n").alias("n"),
            F.min(F.struct(-F.col("n"), "name"))["name"].alias("main_name"),
            ((F.sum("n") >= min_count) & (F.max("n") < min_count)).alias("hidden"),
        )
        .filter(F.col("n_names") > 1)
    )


def with_cumulative_counts(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Add ``n_to_date`` and ``is_frequent`` to yearly counts. Assumes few rows per customer."""
    running_total = F.sum("n").over(
        Window.partitionBy(CUSTOMER_KEYS).orderBy("order_year")
    )
    return counts.withColumn("n_to_date", running_total).withColumn(
        "is_frequent", F.col("n_to_date") >= min_count
    )


def _count_orders_before_year(records: DataFrame, year: int) -> DataFrame:
    return (
        records.filter(F.col("order_year") < year)
        .groupBy(CUSTOMER_KEYS)
        .agg(F.count("*").alias("n"))
    )
