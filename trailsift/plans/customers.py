"""Jobs that build customer reports from the order extracts."""

from pyspark.sql import DataFrame, SparkSession

from trailsift.operators import customers
from trailsift.operators.customers import BEFORE_YEAR, MIN_COUNT
from trailsift.sources.folder import DataFolder
from trailsift.sources.orders import parse_order_records
from trailsift.sources.scans import read_lines
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize


def write_frequent_customers(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None,
    before_year: int = BEFORE_YEAR,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Report customers with at least ``min_count`` order lines dated before ``before_year``.

    Writes ``frequent_customers``: tab-separated key, name and count, sorted by count descending.
    """
    records = parse_order_records(read_lines(spark, input_path)).accepted
    report = materialize(customers.frequent_customers(records, before_year, min_count))
    output = OutputFolder(spark, output_dir)
    output.write_tsv(
        "frequent_customers", report, order=customers.frequent_customer_order()
    )
    return report


def frequent_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report customers in a data folder with 25 or more orders before 1996."""
    input_path = DataFolder(spark, data_dir).locate("order_records")
    return write_frequent_customers(spark, input_path, output_dir)


def frequent_customers_from_orders(
    spark: SparkSession,
    data_dir: str,
    before_year: int = BEFORE_YEAR,
    min_count: int = 3,
) -> DataFrame:
    """Find frequent customers in the typed warehouse tables ``orders`` and ``customer``."""
    orders = spark.read.parquet(f"{data_dir}/orders.parquet").selectExpr(
        "bigint(o_custkey) AS customer_key", "o_orderdate AS order_date"
    )
    customer_names = spark.read.parquet(f"{data_dir}/customer.parquet").selectExpr(
        "bigint(c_custkey) AS customer_key", "c_name AS name"
    )
    return customers.find_frequent_customers_from_tables(
        orders, customer_names, before_year, min_count
    )


def customer_name_conflicts(
    spark: SparkSession,
    data_dir: str,
    before_year: int = BEFORE_YEAR,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """List customer keys with multiple names, flagging those the report omits as a result."""
    records = DataFolder(spark, data_dir).typed("order_records")
    return customers.find_name_conflicts(records, before_year, min_count)
