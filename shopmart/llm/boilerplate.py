"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers.

Line frequency is computed per site. A sentence quoted once on each of many sites is kept, while a
small site's footer is removed even if it is rare in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    nullif,
    split,
    struct,
    transform,
    xxhash64,
)

from shopmart.operators.skew import find_hot_keys, adaptive_skew_join, salted_join
from shopmart.sources.scratch import materialize

_WHITESPACE = " \t\x0b\x0c\r"


def remove_site_boilerplate(
    pages: DataFrame,
    site: Column,
    text: Column,
    max_share: float = 0.02,
    min_pages: int = 4,
) -> DataFrame:
    """Remove boilerplate from each page, returning `row`, `site`, `text`, `n_lines`, `n_dropped`.

    A line is boilerplate if it appears on more than `max_share` of its site's pages and on at least
    `min_pages` of them, which protects small sites. Every occurrence in that site is dropped. Lines
    are compared after trimming whitespace; blank lines and line order are preserved.

    Null text stays null and has no lines, but counts as a page, as does each duplicate row. Pages
    with a null site are unchanged. Text is never truncated. `row` is a struct of all input columns,
    regardless of their names.
    """
    page_lines = pages.select(
        struct("*").alias("row"),
        site.cast("string").alias("site"),
        split(text, "\n").alias("lines"),
    )
    hashes = array_distinct(transform("lines", _line_hash))
    page_hashes = materialize(page_lines.select("site", hashes.alias("hashes")))
    site_page_counts = page_hashes.groupBy("site").agg(count("*").alias("site_pages"))
    repeated_lines = (
        page_hashes.select("site", explode("hashes").alias("line"))
        .dropna()
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    # Each list has at most (mean lines per page / max_share) entries, regardless of site size.
    templates = materialize(
        adaptive_skew_join(repeated_lines, site_page_counts, "site")
        .filter(col("pages") / col("site_pages") > max_share)
        .groupBy("site")
        .agg(collect_list("line").alias("template"))
    )
    remaining_lines = F.filter(
        "lines",
        lambda line: ~array_contains("template", _line_hash(line)).eqNullSafe(True),
    )
    return (
        salted_join(
            page_lines, templates, "site", "left", find_hot_keys(page_hashes, "site")
        )
        .withColumn("remaining", remaining_lines)
        .select(
            "row",
            "site",
            array_join("remaining", "\n").alias("text"),
            _count_lines("lines").alias("n_lines"),
            (_count_lines("lines") - _count_lines("remaining")).alias("n_dropped"),
        )
    )


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    return nullif(xxhash64(btrim(line, lit(_WHITESPACE))), xxhash64(lit("")))


def _count_lines(column_name: str) -> Column:
    return coalesce(array_size(column_name), lit(0)).cast("long")
