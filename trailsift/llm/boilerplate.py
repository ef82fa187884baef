"""Remove boilerplate lines repeated across a site's pages, using only built-in Spark functions.

Only line hashes are counted, with partial aggregation per task, so a very large host or a line on
every page does not cause skew. A host's boilerplate stays small regardless of its page count: at
most its mean number of lines per page divided by the ratio.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.functions.text import strip
from trailsift.llm.corpus import field, pack_columns, sanitize_text, unpack_columns
from trailsift.operators.components import find_component_roots
from trailsift.operators.skew import join_skewed
from trailsift.storage.scratch import materialize

MAX_RATIO = 0.005
MIN_PAGES = 3

# Near-duplicates share at least this percentage of the longer page.
_NEAR_DUPLICATE_PERCENT = 90
# Paragraph-length lines count as edits of each other if they share a prefix or suffix.
_PARAGRAPH_CHARS = 80
_END_CHARS = 24


def find_boilerplate_lines(
    pages: DataFrame,
    host_col: str = "host",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Return ``host``, ``line_hash``, ``n_pages`` and ``ratio`` for each boilerplate line.

    A line is boilerplate if it appears on more than ``max_ratio`` of its host's pages and on at
    least ``min_pages`` of them, which prevents small hosts from losing all content. Lines are split
    on line feeds and compared without surrounding whitespace; blank lines are never boilerplate.
    Every row counts as a page, even if duplicated or empty. Pages without a host count as one site.

    If ``count_copies`` is false, a host's exact and near-duplicates count as one page. Frequently
    duplicated text is then not boilerplate, and is left intact for a later deduplication step.
    Near-duplicates have at least 90% of their characters in identical lines or edited paragraphs.
    """
    normalized_pages = pages.select(
        _normalize_host(F.col(host_col)).alias("host"),
        sanitize_text(text_col).alias("text"),
    )
    if count_copies:
        hashes = F.array_distinct(F.transform(F.split("text", "\n"), _line_hash))
        counted_pages = normalized_pages
        lines = normalized_pages.select(
            "host", F.explode_outer(hashes).alias("line_hash")
        )
    else:
        grouped = _group_near_duplicates(normalized_pages)
        line_hash = F.explode_outer("lines.hash").alias("line_hash")
        counted_pages = grouped.select("host", "group").distinct()
        lines = grouped.select("host", "group", line_hash).distinct()
    counts = (
        lines.filter(F.col("line_hash") != _line_hash(F.lit("")))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min_pages)
    )
    totals = counted_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    return (
        join_skewed(counts, totals, ["host"])
        .selectExpr("host", "line_hash", "n_pages", "n_pages / host_pages AS ratio")
        .filter(F.col("ratio") > max_ratio)
    )


def drop_boilerplate(
    pages: DataFrame,
    host_col: str = "host",
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_copies: bool = True,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines`; add ``n_lines`` and ``n_dropped``.

    Other lines are unchanged. Pages containing only boilerplate are kept with empty text.
    """
    boilerplate = find_boilerplate_lines(
        pages, host_col, text_col, max_ratio, min_pages, count_copies
    )
    by_host = boilerplate.groupBy("host").agg(
        F.sort_array(F.collect_list("line_hash")).alias("unwanted")
    )
    # Materialize so Spark knows the size and, if small, broadcasts it instead of shuffling texts.
    df = join_skewed(
        pack_columns(pages, host=_normalize_host(F.col(host_col))),
        materialize(by_host),
        ["host"],
        "left",
    )
    df = with_computed_columns(df, lines=F.split(sanitize_text(field(text_col)), "\n"))
    content_lines = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(F.col("unwanted"), _line_hash(line)),
    )
    df = with_computed_columns(
        df,
        kept=F.when(F.col("unwanted").isNull(), F.col("lines")).otherwise(
            content_lines
        ),
    )
    return unpack_columns(
        df,
        **{text_col: F.array_join("kept", "\n")},
        n_lines=F.size("lines"),
        n_dropped=F.size("lines") - F.size("kept"),
    )


def _group_near_duplicates(pages: DataFrame) -> DataFrame:
    """Return page signatures with a ``group`` ID per connected component of near-duplicates."""
    signatures = materialize(_build_page_signatures(pages))
    roots = find_component_roots(
        _find_near_duplicate_pairs(signatures), "page", "hub"
    ).withColumnRenamed("node", "page")
    with_roots = join_skewed(signatures, roots, ["page"], "left")
    return with_roots.withColumn("group", F.coalesce("root", "page"))


def _build_page_signatures(pages: DataFrame) -> DataFrame:
    """Return ``host``, a ``page`` key, ``size`` and hashed ``lines``, deduplicated by content."""

    def build_line_signature(line: Column) -> Column:
        length = F.length(line)
        affix_length = F.when(length >= _PARAGRAPH_CHARS, _END_CHARS).otherwise(length)
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.left(line, affix_length)).alias("head"),
            F.xxhash64(F.right(line, affix_length)).alias("tail"),
            length.alias("size"),
        )

    normalized_lines = F.array_distinct(
        F.array_remove(F.transform(F.split("text", "\n"), strip), "")
    )
    # Key order determines the hubs, so derive the keys from a hash available in any SQL engine.
    digest = F.md5(F.concat(F.md5("host"), F.array_join("bare", "\n")))
    signatures = with_computed_columns(pages, bare=normalized_lines).select(
        "host",
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint").alias("page"),
        F.length(F.array_join("bare", "")).cast("bigint").alias("size"),
        F.transform("bare", build_line_signature).alias("lines"),
    )
    return signatures.distinct()


def _find_near_duplicate_pairs(signatures: DataFrame) -> DataFrame:
    """Return near-duplicate (``page``, ``hub``) pairs.

    To avoid an all-pairs comparison, pages sharing a line are compared only with the two that have
    the lowest and highest keys (the hubs). A line on every page thus yields only two pairs per page.
    """

    def meets_threshold(n_chars: Column) -> Column:
        return 100 * n_chars >= _NEAR_DUPLICATE_PERCENT * F.greatest("size", "hub_size")

    def add_if_shared(total: Column, line: Column) -> Column:
        is_shared = _sorted_array_contains(
            F.col("heads"), line["head"]
        ) | _sorted_array_contains(F.col("tails"), line["tail"])
        return total + F.when(is_shared, line["size"]).otherwise(0)

    lines = signatures.select(
        "host", "page", "size", F.explode("lines.hash").alias("line_hash")
    )
    hubs = (
        lines.groupBy("host", "line_hash")
        .agg(
            F.expr("struct(min(page) AS hub, min_by(size, page) AS hub_size) AS low"),
            F.expr("struct(max(page) AS hub, max_by(size, page) AS hub_size) AS high"),
        )
        .filter("low.hub < high.hub")
        .selectExpr("host", "line_hash", "inline(array(low, high))")
    )
    candidates = (
        join_skewed(lines, hubs, ["host", "line_hash"])
        .filter(
            (F.col("page") != F.col("hub"))
            & meets_threshold(F.least("size", "hub_size"))
        )
        .select("page", "hub", "hub_size")
        .distinct()
    )
    hub_affixes = signatures.selectExpr(
        "page AS hub",
        "sort_array(lines.head) AS heads",
        "sort_array(lines.tail) AS tails",
    )
    joined = join_skewed(
        join_skewed(candidates, signatures, ["page"]), hub_affixes, ["hub"]
    )
    shared_chars = F.aggregate("lines", F.lit(0).cast("bigint"), add_if_shared)
    return joined.filter(meets_threshold(shared_chars)).select("page", "hub")


def _normalize_host(host: Column) -> Column:
    return F.coalesce(host.cast("string"), F.lit(""))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(strip(line))


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search, avoiding quadratic time on long, boilerplate-heavy pages."""

    def search_step(state: Column, exponent: Column) -> Column:
        next_index = state["at"] + F.pow(2, exponent).cast("int")
        can_advance = F.get(sorted_array, next_index) <= state["value"]
        return F.when(can_advance, state.withField("at", next_index)).otherwise(state)

    return F.aggregate(
        F.sequence(F.floor(F.log2(F.size(sorted_array))), F.lit(0)),
        F.struct(value.alias("value"), F.lit(0).alias("at")),
        search_step,
        lambda state: F.get(sorted_array, state["at"]) == state["value"],
    )
