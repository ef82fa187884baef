"""URL dictionary construction, dictionary encoding of requests, and URL aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.ordering import with_row_numbers
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize


def build_dictionary(entries: DataFrame) -> DataFrame:
    """Deduplicate by ``url``, keeping the last line's ``url_id`` and the line count ``n_lines``."""
    return entries.groupBy("url").agg(
        F.max_by("url_id", "line_no").alias("url_id"), F.count("*").alias("n_lines")
    )


def encode_urls(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``url`` with ``url_id``, dropping requests for URLs missing from the dictionary.

    The dictionary grows with the site, so it is broadcast only if Spark estimates it to be small.
    """
    return join_skewed(requests, dictionary.select("url", "url_id"), ["url"]).drop(
        "url"
    )


def collect_url_sets(visits: DataFrame, min_urls: int) -> DataFrame:
    """Collect a sorted array of distinct URL IDs for each client with at least ``min_urls``.

    This format is for storage and export; the analyses split large sets into blocks instead.
    """
    sets = visits.groupBy("client").agg(
        F.sort_array(F.collect_set("url_id")).alias("url_ids")
    )
    return sets.withColumn("n_urls", F.size("url_ids")).filter(
        F.col("n_urls") >= min_urls
    )


def compute_url_traffic(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count hits and exact distinct clients for every URL in the requests or the dictionary."""
    traffic = (
        requests.groupBy("url", "client")
        .count()
        .groupBy("url")
        .agg(F.sum("count").alias("n_hits"), F.count("*").alias("n_clients"))
    )
    known_urls = dictionary.select("url", "url_id")
    return known_urls.join(traffic, "url", "full").fillna(0, ["n_hits", "n_clients"])


def build_new_dictionary_entries(
    requests: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Assign a ``url_id`` to each requested ``url`` that is missing from the dictionary.

    IDs continue from the dictionary's maximum in URL order, so they are deterministic across
    runs. If that would overflow a 64-bit integer, the smallest unused positive IDs are assigned
    instead.
    """
    new_urls = materialize(
        requests.select("url").distinct().join(dictionary, "url", "anti")
    )
    max_id = dictionary.agg(F.max("url_id")).first()[0] or 0
    numbered_urls = with_row_numbers(new_urls, ["url"], "place")
    n_new_urls = new_urls.count()
    if max_id + n_new_urls < 2**63:
        return numbered_urls.select(
            "url", (F.col("place") + 1 + max_id).alias("url_id")
        )
    candidate_ids = requests.sparkSession.range(
        1, 1 + n_new_urls + dictionary.count()
    ).toDF("url_id")
    unused_ids = materialize(
        candidate_ids.join(dictionary.select("url_id").distinct(), "url_id", "anti")
    )
    return numbered_urls.join(
        with_row_numbers(unused_ids, ["url_id"], "place"), "place"
    ).drop("place")
