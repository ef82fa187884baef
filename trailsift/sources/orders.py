"""Parser for order extracts: lines of ``customer key|name|order number|yyyy-MM-dd``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.functions.text import strip, to_integer
from trailsift.sources.parsed import ParseResult, validate_records


def parse_order_records(lines: DataFrame) -> ParseResult:
    """Parse order lines, requiring exactly four fields, an integer key and an integer year.

    Quotes are literal characters in these extracts, so the CSV reader is unsuitable. The year is
    the date without its last six characters; month and day are not validated.
    """
    line, fields = F.col("line"), F.col("fields")
    order_date = F.get(fields, 3)
    records = with_computed_columns(
        lines.withColumn("fields", F.split(strip(line), r"\|", 5)),
        fields=fields,
        customer_key=to_integer(F.get(fields, 0), "bigint"),
        order_year=to_integer(F.left(order_date, F.length(order_date) - 6)),
    )
    reject_conditions = {
        "lost": line.isNull(),
        "wrong_field_count": F.size(fields) != 4,
        "bad_customer_key": F.col("customer_key").isNull(),
        "bad_year": F.col("order_year").isNull(),
    }
    name = F.get(fields, 1).alias("name")
    typed_columns = [
        "file_date",
        "customer_key",
        name,
        order_date.alias("order_date"),
        "order_year",
    ]
    return validate_records(lines, records, reject_conditions, typed_columns)
