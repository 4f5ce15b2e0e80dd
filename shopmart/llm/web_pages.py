"""Column expressions that extract the host and visible text of a raw web page."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
# Elements that browsers render on their own lines.
_BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li"
    "|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
# The most common HTML entities. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: Column) -> Column:
    """Return the lowercase host without credentials or port, or null if the URL has no host."""
    host = regexp_extract(
        url, r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments and tags, inserting line breaks at block elements."""
    lines = split(
        regexp_replace(html, _HIDDEN_CONTENT_PATTERN, ""),
        rf"</?(?i:{_BLOCK_TAGS})\b[^<>]*>",
    )
    return array_join(array_remove(transform(lines, _strip_markup), ""), "\n")


def _strip_markup(line: Column) -> Column:
    """Strip tags and decode entities. Most lines have no markup and skip the replacements."""
    plain_text = regexp_replace(line, r"<[A-Za-z/!?][^<>]*>", "")
    for entity, character in _ENTITIES.items():
        plain_text = replace(plain_text, lit(entity), lit(character))
    return when(line.contains("<") | line.contains("&"), plain_text).otherwise(line)
