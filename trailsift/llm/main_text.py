"""Extract the main text of web pages using the line-block distribution.

After markup is stripped, an article is a run of long lines, while menus and other boilerplate leave
short lines between blank ones. Text density is the sum of line lengths over a sliding window. The
main text surrounds the density peaks and extends in both directions until density drops to zero.

See Chen, "General web page content extraction based on the line-block distribution function", 2010.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailsift.frames import with_computed_columns
from trailsift.llm.batches import ColumnData, map_texts
from trailsift.llm.corpus import field, pack_columns, sanitize_text, unpack_columns
from trailsift.llm.markup import CERTAIN, GAP_LINES, MARKED, text_lines


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    window_lines: int = GAP_LINES,
    min_chars: int = 100,
    min_peak_ratio: float = 0.3,
) -> DataFrame:
    """Add a ``text`` column with each page's main text blocks, in order and space-separated.

    A window is dense if its weighted character count reaches both ``min_chars`` and
    ``min_peak_ratio`` of the page's peak. The peak window always qualifies, so short articles are
    also found. Inside a main element or article, or between two dense regions, ``min_chars`` alone
    is enough, so that one long paragraph does not exclude the others. A main element without
    articles also keeps its title and short sections.

    Character references are decoded and whitespace is collapsed to single spaces. Malformed HTML
    is parsed on a best-effort basis, and a page without main text yields an empty string. Rows are
    processed independently.
    """
    if window_lines < 1:
        raise ValueError(f"a window needs at least one line, not {window_lines}")
    schema = "lines array<string>, weights array<double>, marks array<int>"
    df = with_computed_columns(
        pack_columns(pages),
        page=map_texts(schema, _strip_html_batch, sanitize_text(field(html_col))),
    )
    df = with_computed_columns(
        df, lines=F.col("page.lines"), weights=F.col("page.weights")
    )

    def window_sum(_: Column, line_idx: Column) -> Column:
        window = F.slice("weights", line_idx + 1, window_lines)
        return F.aggregate(window, F.lit(0.0), lambda total, weight: total + weight)

    df = with_computed_columns(df, sums=F.transform("weights", window_sum))
    peak = F.array_max("sums")
    df = with_computed_columns(
        df,
        surge=F.least(peak, F.greatest(F.lit(min_chars), peak * min_peak_ratio)),
        stretches=_find_text_regions(window_lines),
    )

    def meets_threshold(
        region: Column, array_col: str, threshold: Column | int
    ) -> Column:
        return F.array_max(_slice_lines(array_col, region)) >= threshold

    def is_dense_or_marked(region: Column) -> Column:
        is_marked = meets_threshold(region, "page.marks", MARKED) & meets_threshold(
            region, "sums", min_chars
        )
        is_certain = meets_threshold(region, "page.marks", CERTAIN)
        return meets_threshold(region, "sums", F.col("surge")) | is_marked | is_certain

    def is_main_text(region: Column) -> Column:
        is_between = region["first"].between(F.col("first_surge"), F.col("last_surge"))
        return is_dense_or_marked(region) | (
            is_between & meets_threshold(region, "sums", min_chars)
        )

    region_starts = F.filter("stretches", is_dense_or_marked)["first"]
    df = with_computed_columns(
        df,
        first_surge=F.array_min(region_starts),
        last_surge=F.array_max(region_starts),
    )
    main_regions = F.filter("stretches", is_main_text)
    blocks = F.flatten(
        F.transform(main_regions, lambda region: _slice_lines("lines", region))
    )
    return unpack_columns(df, text=F.array_join(F.array_remove(blocks, ""), " "))


def _strip_html_batch(pages: pa.Array) -> ColumnData:
    lines, weights, marks = zip(*map(text_lines, pages.to_pylist()))
    return {"lines": lines, "weights": weights, "marks": marks}


def _find_text_regions(window_lines: int) -> Column:
    """Return the ``first`` and ``last`` line index of each region between zero-density windows."""

    def is_zero_density(idx: Column) -> Column:
        return F.coalesce(F.get("sums", idx), F.lit(0.0)) == 0

    nullable_indices = F.transform(
        "weights", lambda weight, idx: F.when(weight > 0, idx)
    )
    text_indices = F.array_compact(nullable_indices)
    starts_after_gap = F.filter(
        text_indices, lambda idx: F.get("sums", idx - window_lines) == 0
    )
    starts = F.array_union(F.slice(text_indices, 1, 1), starts_after_gap)
    ends = F.filter(text_indices, lambda idx: is_zero_density(idx + 1))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("first"), end.alias("last")),
    )


def _slice_lines(array_col: str, region: Column) -> Column:
    return F.slice(array_col, region["first"] + 1, region["last"] - region["first"] + 1)
