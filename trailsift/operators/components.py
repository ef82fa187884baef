"""Connected components by alternating large-star and small-star contractions.

Each iteration reconnects edges to the smallest node in a neighbourhood. The number of edges never
grows, and even a long chain needs only a logarithmic number of iterations.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    links = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges["root"]).alias("lowest")
    )
    joined = join_skewed(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    larger_endpoint = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_skewed(edges, min_neighbours, ["node"])
    return joined.select(
        larger_endpoint.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_upper)")
    node_status = endpoints.groupBy("end").agg(
        F.expr("count(*) > 1 AND bool_or(is_upper) AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0
