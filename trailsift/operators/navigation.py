"""Clickstream navigation: page-to-page transitions and session exits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.ordering import max_of, with_running_aggregates
from trailsift.operators.sessions import SESSION_GAP, extract_session_values
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

# Sentinel ``next_page`` value for the last page view of a session.
EXIT = ""


def page_transitions(requests: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute the count, distinct clients and probability of each ``page`` to ``next_page`` transition.

    A page is a URL that ends in a slash or ``.html`` once its query string is removed. Page views
    within a session are deduplicated and ordered by request time and page.
    """
    page = F.substring_index("url", "?", 1)
    is_page = page.endswith("/") | page.endswith(".html")
    view = F.when(is_page, F.struct("request_time", page.alias("page")))
    views = materialize(
        extract_session_values(requests.withColumn("view", view), "view", gap)
    )
    session_keys = ["client", "session"]
    latest_view = max_of(F.col("view"))
    views_with_previous = with_running_aggregates(
        views,
        session_keys,
        ["view"],
        {"previous": latest_view},
        overall={"last": latest_view},
    )
    inbound_transition = F.struct(
        F.col("previous.page"), F.col("view.page").alias("next_page")
    )
    last_page = F.when(F.col("view") == F.col("last"), F.col("view.page"))
    exit_transition = F.struct(last_page.alias("page"), F.lit(EXIT).alias("next_page"))
    counts = materialize(
        views_with_previous.select(
            "client", F.inline(F.array(inbound_transition, exit_transition))
        )
        .filter(F.col("page").isNotNull())
        .groupBy("page", "next_page")
        .agg(
            F.count("*").alias("n_moves"), F.count_distinct("client").alias("n_clients")
        )
    )
    totals = counts.groupBy("page").agg(F.sum("n_moves").alias("n_views"))
    return join_skewed(counts, totals, ["page"]).selectExpr(
        *counts.columns, "n_moves / n_views AS probability"
    )
