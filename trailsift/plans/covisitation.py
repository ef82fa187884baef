"""Jobs that analyze image co-visitation and page navigation in a site's access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailsift.functions.times import utc_day
from trailsift.operators import communities, covisits, itemsets, navigation, sessions
from trailsift.operators.cooccurrence import collect_baskets
from trailsift.operators.covisits import ANCHOR
from trailsift.plans.inputs import SiteData
from trailsift.sources import weblog
from trailsift.sources.scans import read_lines
from trailsift.storage.outputs import OutputFolder
from trailsift.storage.scratch import materialize


def write_covisit_confidence(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None,
    anchor: str = ANCHOR,
    image_marker: str = weblog.IMAGE_MARKER,
) -> DataFrame:
    """For each image in an access log, report the fraction of its clients that fetched ``anchor``.

    Writes ``covisit_confidence``: tab-separated image and confidence, omitting zero confidences.
    """
    hits = weblog.image_hits(read_lines(spark, input_path), image_marker=image_marker)
    report = materialize(covisits.compute_anchor_confidence(hits, anchor))
    OutputFolder(spark, output_dir).write_tsv(
        "covisit_confidence", report, ["image", "confidence"]
    )
    return report


def covisit_confidence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report co-visit confidence for a data folder's log, using the lead story's image as anchor."""
    log_path = SiteData(spark, data_dir).locate("access_log")
    return write_covisit_confidence(spark, log_path, output_dir)


def covisit_confidence_daily(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR
) -> DataFrame:
    """Compute each image's anchor confidence per UTC request date."""
    hits = SiteData(spark, data_dir).image_hits("request_time")
    dated_hits = hits.filter(F.col("request_time").isNotNull()).withColumn(
        "day", utc_day("request_time")
    )
    return covisits.compute_anchor_confidence(dated_hits, anchor, per=["day"])


def covisit_confidence_by_session(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    gap: int = sessions.SESSION_GAP,
) -> DataFrame:
    """Compute each image's anchor confidence with one basket per session instead of per client.

    This avoids treating a month of traffic from a gateway or regular visitor as a single basket.
    """
    requests = SiteData(spark, data_dir).requests_with("request_time", "image")
    hits = sessions.extract_session_values(requests, "image", gap)
    return covisits.compute_anchor_confidence(
        hits, anchor, basket=["client", "session"]
    )


def next_page_transitions(
    spark: SparkSession, data_dir: str, gap: int = sessions.SESSION_GAP
) -> DataFrame:
    """Compute page-to-page transitions; an empty ``next_page`` indicates an exit."""
    requests = SiteData(spark, data_dir).requests_with("request_time", "url")
    return navigation.page_transitions(requests, gap)


def image_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anchor: str = ANCHOR,
) -> DataFrame:
    """Write each client's set of images to the table ``image_baskets``."""
    baskets = covisits.baskets(SiteData(spark, data_dir).image_hits(), anchor)
    return OutputFolder(spark, output_dir).write_table("image_baskets", baskets)


def covisit_matrix(
    spark: SparkSession, data_dir: str, min_clients: int = 5
) -> DataFrame:
    """Compute pairwise confidence and lift, treating every image as an anchor."""
    return covisits.compute_confidence_matrix(
        SiteData(spark, data_dir).image_hits(), min_clients
    )


def related_images(
    spark: SparkSession, data_dir: str, k: int = 10, min_clients: int = 2
) -> DataFrame:
    """Return the top ``k`` most frequently co-visited images for each image."""
    return covisits.find_top_related_images(
        SiteData(spark, data_dir).image_hits(), k, min_clients
    )


def anchor_random_walk(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR, steps: int = 10
) -> DataFrame:
    """Score each image's proximity to the anchor with a random walk on the client-image graph."""
    return covisits.random_walk(SiteData(spark, data_dir).image_hits(), anchor, steps)


def frequent_image_sets(
    spark: SparkSession, data_dir: str, min_clients: int = 25
) -> DataFrame:
    """Mine frequent itemsets of two or more images with support of at least ``min_clients``."""
    baskets = collect_baskets(SiteData(spark, data_dir).image_hits(), "client", "image")
    return itemsets.mine_frequent_itemsets(baskets, min_clients).selectExpr(
        "items AS images", "size(items) AS n_images", "n AS n_clients"
    )


def anchor_rules(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR, min_clients: int = 25
) -> DataFrame:
    """Mine association rules whose antecedent predicts the anchor better than any of its subsets."""
    baskets = collect_baskets(SiteData(spark, data_dir).image_hits(), "client", "image")
    return itemsets.anchor_rules(baskets, anchor, min_clients).withColumnRenamed(
        "items", "images"
    )


def image_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-visited images, which correspond to the site's topics."""
    baskets = collect_baskets(SiteData(spark, data_dir).image_hits(), "client", "image")
    return communities.detect_item_communities(baskets).withColumnRenamed(
        "item", "image"
    )
