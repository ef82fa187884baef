"""Community detection for co-occurring items, using modularity-guided label propagation.

Labels propagate from items to baskets and back over all memberships. Each side in turn takes the
labels that increase bipartite modularity most, and then densely connected pairs of communities
merge. Convergence is guaranteed because modularity never decreases and ties go to the smaller label.

Items and baskets are nodes with numeric IDs. Each node's neighbour counts per label are updated
incrementally, so only the memberships of nodes whose label has changed are shuffled.

The larger the site, the more tiny communities need to merge into the same large one. Pairwise
merging would take one iteration for each, so they are merged in bulk close to convergence.

See Barber, "Modularity and community detection in bipartite networks", Physical Review E 76, 2007,
and Liu and Murata, "An efficient algorithm for optimizing bipartite modularity", 2010.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailsift.frames import create_empty_df, add_column_suffix
from trailsift.operators.cooccurrence import Baskets
from trailsift.operators.ordering import with_row_numbers
from trailsift.operators.skew import join_without_broadcast, join_skewed
from trailsift.storage.scratch import materialize

# Labels have nearly converged when at most one in this many items changes label before merging.
_ITEMS_PER_MOVE = 1_000


def detect_item_communities(baskets: Baskets, max_steps: int = 200) -> DataFrame:
    """Return each ``item`` with its ``community`` and ``community_size``. A community is named
    after its most popular item. An item that shares no basket forms a singleton community.

    Raises ``RuntimeError`` if the labels have not converged after ``max_steps`` iterations.
    """
    contents = baskets.contents
    n_links = baskets.contents.count()
    item_index = materialize(
        with_row_numbers(baskets.catalog.select("item", "n"), ["item"], "item_no")
    )
    basket_sizes = contents.groupBy("basket").count()
    basket_index = materialize(
        basket_sizes.withColumn("basket_no", F.monotonically_increasing_id())
    )
    links = join_skewed(
        join_skewed(contents, item_index, ["item"]), basket_index, ["basket"]
    )
    links = materialize(links.drop("item", "basket"))
    to_baskets = links.selectExpr(
        "item_no AS source", "basket_no AS node", "count AS degree"
    )
    to_items = links.selectExpr("basket_no AS source", "item_no AS node", "n AS degree")

    item_labels = item_index.selectExpr(
        "item_no AS node", "n AS degree", "item_no AS label", "bigint(NULL) AS earlier"
    )
    basket_labels = item_labels.limit(0)
    bulk_merge_threshold = item_index.count() // _ITEMS_PER_MOVE
    basket_label_counts = item_label_counts = create_empty_df(
        contents.sparkSession, "node bigint, degree bigint, label bigint, count bigint"
    )
    for _ in range(max_steps):
        basket_label_counts = materialize(
            _update_label_counts(basket_label_counts, to_baskets, item_labels)
        )
        basket_labels = materialize(
            _select_best_labels(
                basket_label_counts, n_links, basket_labels, item_labels
            )
        )
        item_label_counts = materialize(
            _update_label_counts(item_label_counts, to_items, basket_labels)
        )
        new_labels = materialize(
            _select_best_labels(item_label_counts, n_links, item_labels, basket_labels)
        )
        candidates = materialize(
            _find_merge_candidates(
                item_label_counts, n_links, basket_labels, new_labels
            )
        )
        item_labels = materialize(
            _merge_communities(
                new_labels,
                candidates,
                n_links,
                _filter_changed_nodes(new_labels).count() <= bulk_merge_threshold,
            )
        )
        if _filter_changed_nodes(item_labels).count() == 0:
            break
    else:
        raise RuntimeError(f"the communities have not settled after {max_steps} steps")

    labelled_items = item_labels.join(
        item_index.selectExpr("item_no AS node", "item"), "node"
    )
    communities = labelled_items.groupBy("label").agg(
        F.min(F.struct(-F.col("degree"), "item"))["item"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return join_skewed(labelled_items, communities, ["label"]).select(
        "item", "community", "community_size"
    )


def _filter_changed_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.filter("label IS DISTINCT FROM earlier")


def _update_label_counts(
    label_counts: DataFrame, links: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Apply the label changes in ``neighbours`` to each node's ``count`` per ``label``."""
    changed = _filter_changed_nodes(neighbours).selectExpr(
        "node AS source", "label", "earlier"
    )
    deltas = join_skewed(links, changed, ["source"]).selectExpr(
        "node", "degree", "stack(2, label, 1L, earlier, -1L) AS (label, count)"
    )
    return (
        label_counts.unionByName(deltas.filter("label IS NOT NULL"))
        .groupBy("node", "degree", "label")
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def _select_best_labels(
    label_counts: DataFrame, n_links: int, nodes: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Return each node's best ``label`` given the labels of ``neighbours``, with its ``degree``,
    previous label (``earlier``) and number of neighbours with the same label (``inner``).
    """
    loss = _multiply_exact("degree", "volume", n_links) - _multiply_exact(
        "count", F.lit(n_links), n_links
    )
    best = F.min(F.struct(loss, "label", "degree", F.col("count").alias("inner")))
    return (
        join_skewed(
            label_counts, _sum_degrees_by_label(neighbours, "volume"), ["label"]
        )
        .groupBy("node")
        .agg(best.alias("best"))
        .join(
            nodes.selectExpr("node", "label AS earlier").hint("merge"), "node", "left"
        )
        .select("node", "best.degree", "best.label", "best.inner", "earlier")
    )


def _find_merge_candidates(
    label_counts: DataFrame,
    n_links: int,
    basket_labels: DataFrame,
    item_labels: DataFrame,
) -> DataFrame:
    """Find each community's best merge ``partner`` and whether the choice is ``mutual``.

    The pair must share at least half as many links as the smaller community has internally.
    Modularity alone would merge more and more topics as the site grows (the resolution limit).
    """
    label_cols = ("label", "own")
    pairs = (
        join_without_broadcast(
            label_counts, item_labels.selectExpr("node", "label AS own"), ["node"]
        )
        .filter("label != own")
        .groupBy(
            F.least(*label_cols).alias("label_a"),
            F.greatest(*label_cols).alias("label_b"),
        )
        .agg(F.sum("count").alias("count"))
    )
    sizes = (
        item_labels.groupBy("label")
        .sum("degree", "inner")
        .toDF("label", "items", "inner")
    )
    sizes = materialize(
        sizes.join(_sum_degrees_by_label(basket_labels, "baskets"), "label")
    )
    for suffix in ("_a", "_b"):
        pairs = join_skewed(pairs, add_column_suffix(sizes, suffix), ["label" + suffix])
    stack_args = "label_a, label_b, baskets_a, items_a, inner_a, "
    stack_args += "label_b, label_a, baskets_b, items_b, inner_b"
    return (
        pairs.withColumn("loss", _modularity_loss("_a", "_b", n_links))
        .filter("loss < 0 AND 2 * count >= least(inner_a, inner_b)")
        .selectExpr(
            "*", f"stack(2, {stack_args}) AS (label, partner, baskets, items, inner)"
        )
        .groupBy("label")
        .agg(
            F.min(
                F.struct("loss", "partner", "count", "baskets", "items", "inner")
            ).alias("best")
        )
        .selectExpr("label", "best.*", "least(label, best.partner) AS pair")
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY pair, label + partner) = 2 AS mutual"
        )
    )


def _merge_communities(
    item_labels: DataFrame, candidates: DataFrame, n_links: int, bulk_merge: bool
) -> DataFrame:
    """Merge communities that are mutual best partners and return the relabelled items.

    With ``bulk_merge``, a community densely connected to either member of such a pair merges too,
    provided its links to that partner exceed the number expected by chance with the pair and all
    its other candidates. This ensures that modularity increases.
    """
    label_mapping = candidates.filter("mutual").selectExpr("label", "pair AS joined")
    if bulk_merge:
        eligible = candidates.filter("mutual OR 2 * count >= inner")
        merge_window = Window.partitionBy("joined")
        volume_cols = ("baskets", "items")
        label_mapping = (
            join_skewed(eligible, label_mapping.toDF("partner", "joined"), ["partner"])
            .withColumns(
                {
                    f"{name}_rest": F.sum(name).over(merge_window) - F.col(name)
                    for name in volume_cols
                }
            )
            .filter(F.col("mutual") | (_modularity_loss("", "_rest", n_links) < 0))
            .select("label", F.min("label").over(merge_window).alias("joined"))
        )
    relabelled = join_skewed(item_labels, label_mapping, ["label"], "left")
    return relabelled.selectExpr(
        "node", "degree", "coalesce(joined, label) AS label", "earlier"
    )


def _modularity_loss(suffix_a: str, suffix_b: str, n_links: int) -> Column:
    """Return the unnormalized modularity loss from merging the communities with these suffixes."""
    expected_ab, expected_ba = (
        _multiply_exact(f"baskets{x}", f"items{y}", n_links)
        for x, y in ((suffix_a, suffix_b), (suffix_b, suffix_a))
    )
    return expected_ab + expected_ba - _multiply_exact("count", F.lit(n_links), n_links)


def _sum_degrees_by_label(nodes: DataFrame, output_col: str) -> DataFrame:
    return nodes.groupBy("label").agg(F.sum("degree").alias(output_col))


def _multiply_exact(count_col: str, other: Column | str, n_links: int) -> Column:
    """Multiply two link counts without overflow or rounding."""
    exact_type = "bigint" if n_links < 2**31 else "decimal(17, 0)"
    return F.col(count_col).cast(exact_type) * (
        F.col(other) if isinstance(other, str) else other
    )
