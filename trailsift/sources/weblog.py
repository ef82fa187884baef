"""Parsers for web server access logs and the site's URL dictionary."""

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_optimizer_barrier, with_computed_columns
from trailsift.functions.text import strip, to_integer
from trailsift.functions.times import log_time
from trailsift.sources.parsed import ParseResult, validate_records

IMAGE_MARKER = ".jpg"

# HTTP methods that count as fetching a resource.
HTTP_METHODS = ("GET", "POST")


def parse_access_log(
    lines: DataFrame,
    image_marker: str = IMAGE_MARKER,
    methods: Sequence[str] = HTTP_METHODS,
) -> ParseResult:
    """Parse lines with at least two tokens into typed columns; missing values are null.

    * ``client`` is the first token and ``path`` is the last token that starts with a slash.
    * ``image`` is the last path segment, including the query string, if it contains
      ``image_marker`` and some token matches one of ``methods``.
    * ``url`` is the text between the method and the last ``HTTP``, so it may contain spaces.
    """
    # Pad both ends of the line so that every token is delimited by spaces.
    line, padded = F.col("line"), F.col("spaced")
    last_path = F.substring_index(F.substring_index(padded, " /", -1), " ", 1)
    records = (
        with_computed_columns(lines, text=strip(line))
        .withColumn("spaced", F.concat(F.lit(" "), "text", F.lit(" ")))
        .withColumn(
            "path", F.when(padded.contains(" /"), F.concat(F.lit("/"), last_path))
        )
        .withColumn("ending", F.substring_index("path", "/", -1))
    )
    is_fetch = reduce(
        operator.or_, (padded.contains(f' "{method} ') for method in methods)
    )
    output_columns = [
        "file_date",
        F.substring_index("text", " ", 1).alias("client"),
        log_time(line).alias("request_time"),
        "path",
        F.when(
            F.col("ending").contains(image_marker) & is_fetch, F.col("ending")
        ).alias("image"),
        _extract_request_url(line, methods).alias("url"),
    ]
    rejection_rules = {
        "lost": line.isNull(),
        "too_few_tokens": ~F.col("text").contains(" "),
    }
    return validate_records(lines, records, rejection_rules, output_columns)


def requests_with(lines: DataFrame, required: str, *columns: str) -> DataFrame:
    """Return ``client``, ``required`` and ``columns`` for requests where ``required`` is not null.

    Only these columns are parsed, which matters because the access log is the largest input.
    """
    requests = parse_access_log(lines).accepted.select("client", required, *columns)
    return add_optimizer_barrier(requests).filter(F.col(required).isNotNull())


def image_hits(
    lines: DataFrame, *columns: str, image_marker: str = IMAGE_MARKER
) -> DataFrame:
    """Return ``client``, ``image`` and ``columns`` for image requests."""
    candidates = lines.filter(F.col("line").contains(image_marker))
    requests = parse_access_log(candidates, image_marker).accepted
    return add_optimizer_barrier(requests.select("client", "image", *columns)).filter(
        F.col("image").isNotNull()
    )


def parse_url_entries(lines: DataFrame) -> ParseResult:
    """Parse dictionary lines of the form ``<id> <url>``; the URL may contain spaces."""
    fields = F.col("fields")
    records = with_computed_columns(
        lines.withColumn("fields", F.split(strip(F.col("line")), " ", 2)),
        url_id=to_integer(F.get(fields, 0), "bigint"),
        url=F.get(fields, 1),
    )
    rejection_rules = {
        "lost": F.col("line").isNull(),
        "no_url": F.col("url").isNull(),
        "bad_url_id": F.col("url_id").isNull(),
    }
    return validate_records(
        lines, records, rejection_rules, ["line_no", "url_id", "url"]
    )


def _extract_request_url(line: Column, methods: Sequence[str]) -> Column:
    """Extract the text between the first of ``methods`` that matches and the last ``HTTP``,
    excluding one delimiter character at each end."""
    candidates = (
        F.when(
            line.contains(f'"{method}'),
            F.regexp_extract(line, f'(?s)"{re.escape(method)}.(.+).HTTP', 1),
        )
        for method in methods
    )
    return F.nullif(F.coalesce(*candidates), F.lit(""))
