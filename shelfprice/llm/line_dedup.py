"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages.

Frequency is computed per site, so a menu is removed even from a small site, while a sentence quoted once
on each of many sites is kept. Uses only built-in DataFrame functions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.documents import text_or_empty
from shelfprice.scaling.joins import lookup_join
from shelfprice.scaling.partitioning import with_columns_no_pushdown
from shelfprice.scaling.workspace import materialize

_INVISIBLE_HTML_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
# Inline HTML elements. Any other tag starts a new line.
_INLINE_TAG_PATTERN = (
    r"</?(?:a|abbr|b|code|em|font|i|mark|s|small|span|strong|sub|sup|u)(?:\s[^<>]*)?>"
)
_ANY_TAG_PATTERN = r"(?:<[/!]?[A-Za-z][^<>]*+>)++"
# Common HTML entities and their replacements. The ampersand must come last to avoid double unescaping.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}
_TRIM_CHARS = " \t\v\f\r"
# Spark array lookups are linear scans, so each host's boilerplate hashes are bucketed into short arrays.
_NUM_BUCKETS = 256


def drop_boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.3, min_pages: int = 2
) -> DataFrame:
    """Drop lines that appear on more than `max_ratio` of a host's pages from each (`page_id`, `host`, `text`).

    Returns one row per row of `pages`: `page_id`, `host`, `n_lines`, `n_dropped` and the remaining `text`.
    Lines are trimmed for comparison, and blank lines are always kept. A line counts once per page, and is
    kept if its frequency is exactly `max_ratio` or it appears on fewer than `min_pages` pages.

    A host's pages with the same lines are deduplicated before counting, so duplicate rows and mirrored pages
    are not mistaken for boilerplate. Null or empty text has no lines. Pages with a null or empty host are
    left unchanged. Null ids are passed through, other columns are ignored, and empty input produces an
    empty result.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The boilerplate ratio must be above 0 and at most 1.")
    pages = pages.select("page_id", "host", text_or_empty())
    boilerplate = materialize(
        _find_boilerplate_hashes(
            pages.filter(F.col("host") != ""), max_ratio, min_pages
        )
    )
    pages_with_lines = lookup_join(pages, boilerplate, ["host"], "left").withColumn(
        "lines", _split_lines(F.col("text"))
    )

    def is_content(line: Column) -> Column:
        line_hash = F.xxhash64(_trim_line(line))
        return ~F.array_contains(
            F.col("boilerplate")[_bucket(line_hash)], line_hash
        ).eqNullSafe(True)

    return pages_with_lines.withColumn("content", F.filter("lines", is_content)).select(
        "page_id",
        "host",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("content")).cast("long").alias("n_dropped"),
        F.array_join("content", "\n").alias("text"),
    )


def extract_visible_text(html: Column) -> Column:
    """Return the text of a web page, one line per block, without scripts, styles, comments or blank lines."""
    blocks = F.split(
        F.regexp_replace(html, f"{_INVISIBLE_HTML_PATTERN}|{_INLINE_TAG_PATTERN}", ""),
        rf"\n|{_ANY_TAG_PATTERN}",
    )
    lines = F.transform(
        blocks,
        lambda block: _trim_line(
            F.when(block.contains("&"), _unescape_entities(block)).otherwise(block)
        ),
    )
    return F.array_join(F.array_remove(lines, ""), "\n")


def _find_boilerplate_hashes(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each host's `boilerplate` as a map from buckets to arrays of line hashes.

    The number of hashes per host is at most its mean lines per page divided by `max_ratio`, regardless of page count.
    """
    non_blank_lines = F.array_remove(F.transform(F.split("text", "\n"), _trim_line), "")
    hashes = F.array_distinct(
        F.transform(non_blank_lines, lambda line: F.xxhash64(line))
    )
    distinct_pages = materialize(
        with_columns_no_pushdown(pages, {"hashes": hashes})
        .select("host", "hashes")
        .distinct()
    )
    page_counts = distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_counts = (
        distinct_pages.select("host", F.explode("hashes").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    candidates = lookup_join(
        line_counts.filter(F.col("count") >= min_pages), page_counts, ["host"]
    )
    frequent_lines = candidates.filter(F.col("count") / F.col("host_pages") > max_ratio)
    bucket = _bucket(F.col("line")).alias("bucket")
    buckets = frequent_lines.groupBy("host", bucket).agg(
        F.collect_list("line").alias("lines")
    )
    map_entries = F.collect_list(F.struct("bucket", "lines"))
    return buckets.groupBy("host").agg(
        F.map_from_entries(map_entries).alias("boilerplate")
    )


def _bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS))


def _split_lines(text: Column) -> Column:
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(text, "\n")
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _unescape_entities(text: Column) -> Column:
    return reduce(
        lambda acc, entity: F.replace(acc, *map(F.lit, entity)),
        _HTML_ENTITIES.items(),
        text,
    )
