"""Image co-visitation analysis. ``hits`` always has ``client`` and ``image`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.frames import add_optimizer_barrier
from trailsift.operators.cooccurrence import (
    collect_baskets,
    find_frequent_pairs,
    find_top_cooccurring_items,
)
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

# The image of the site's lead story, against which other images are measured by default.
ANCHOR = "primary-news-1.jpg"


def baskets(hits: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """Return one row per client with a sorted array of its distinct ``images``.

    This format is for storage and sharing. The analyses use one row per client and image
    instead, so they never need to hold a whole basket in one place.
    """
    client_images = hits.groupBy("client").agg(
        F.sort_array(F.collect_set("image")).alias("images")
    )
    return client_images.withColumns(
        {"n_images": F.size("images"), "has_anchor": F.array_contains("images", anchor)}
    )


def compute_anchor_confidence(
    hits: DataFrame,
    anchor: str = ANCHOR,
    basket: Sequence[str] = ("client",),
    per: Sequence[str] = (),
) -> DataFrame:
    """For each image seen with the anchor, compute the share of its baskets containing the anchor.

    The ``basket`` columns identify a basket; results are computed separately per ``per`` group.
    """
    keys = [*per, *basket]
    # The optimizer barrier keeps both subplans identical, so the log is parsed and shuffled once.
    contents = add_optimizer_barrier(hits.select(*keys, "image").distinct())
    is_anchor = F.col("image") == anchor
    anchor_baskets = contents.filter(is_anchor).select(
        *keys, F.lit(True).alias("has_anchor")
    )
    counts = (
        join_skewed(contents.filter(~is_anchor), anchor_baskets, keys, "left")
        .groupBy(*per, "image")
        .agg(F.count("*").alias("n"), F.count("has_anchor").alias("n_with_anchor"))
    )
    return with_confidence(counts)


def with_confidence(counts: DataFrame) -> DataFrame:
    """Add ``n_with_anchor / n`` as ``confidence``, and drop the rows in which it is zero."""
    cooccurring = counts.filter(F.col("n_with_anchor") > 0)
    return cooccurring.withColumn("confidence", F.col("n_with_anchor") / F.col("n"))


def compute_confidence_matrix(hits: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute confidence and lift of ordered image pairs sharing at least ``min_count`` clients."""
    client_baskets = collect_baskets(hits, "client", "image")
    confidence = F.col("n_both") / F.col("n_a")
    return find_frequent_pairs(client_baskets, min_count).select(
        F.col("item_a").alias("image"),
        F.col("item_b").alias("anchor"),
        "n_both",
        confidence.alias("confidence"),
        (confidence / (F.col("n_b") / client_baskets.count())).alias("lift"),
    )


def find_top_related_images(
    hits: DataFrame, k: int = 10, min_count: int = 2
) -> DataFrame:
    """Return the top ``k`` related images for each image, ranked by number of shared clients."""
    return find_top_cooccurring_items(
        collect_baskets(hits, "client", "image"), min_count, k
    ).selectExpr(
        "item_a AS image",
        "position",
        "item_b AS related_image",
        "n_both",
        "n_both / n_a AS share",
    )


def random_walk(
    hits: DataFrame, anchor: str = ANCHOR, steps: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Compute a random walk with restart ``score`` for each image within ``steps`` of the anchor.

    Each step moves to one of the image's clients and then to one of that client's images, or
    restarts at the anchor with probability ``restart_prob``. All steps form one query plan, in
    which the edges are shuffled once in each direction and after that only scores are shuffled.
    """
    client_baskets = collect_baskets(hits, "client", "image")
    basket_sizes = client_baskets.contents.groupBy("basket").agg(
        F.count("*").alias("width")
    )
    edges = join_skewed(
        join_skewed(client_baskets.contents, basket_sizes, ["basket"]),
        client_baskets.catalog,
        ["item"],
    )
    edges = materialize(edges.select("basket", "width", "code", "n"))
    anchor_node = client_baskets.catalog.filter(F.col("item") == anchor).select("code")

    scores = anchor_node.withColumn("score", F.lit(1.0))
    for _ in range(steps):
        basket_scores = (
            join_skewed(edges.drop("width"), scores, ["code"])
            .groupBy("basket")
            .agg(F.expr("sum(score / n) AS score"))
        )
        propagated = join_skewed(edges.drop("n"), basket_scores, ["basket"]).select(
            "code",
            ((1 - restart_prob) * F.col("score") / F.col("width")).alias("score"),
        )
        contributions = propagated.unionByName(
            anchor_node.withColumn("score", F.lit(restart_prob))
        )
        scores = contributions.groupBy("code").agg(F.sum("score").alias("score"))
    image_scores = scores.filter(F.col("score") > 0).join(
        client_baskets.catalog, "code"
    )
    return image_scores.select(F.col("item").alias("image"), "score")
