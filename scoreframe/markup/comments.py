"""Extract HTML comments from a page. Comments do not nest, so no Python UDF is needed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_min, lit, regexp_extract_all, transform, when

from scoreframe.functions.arrays import find_first
from scoreframe.functions.text import empty_if_null
from scoreframe.markup.document import SEASON_TABLE

# Keyword that identifies the comment listing a player's honours.
HONOURS_MARKER = "Recognition"

# Predicates on a comment's raw text that decide whether to parse it for each kind of data.
MARKERS = {
    "season": lambda text: text.contains(SEASON_TABLE),
    "career": lambda text: (
        text.contains("table") & (text.contains(SEASON_TABLE) | text.contains("career"))
    ),
    "totals": lambda text: text.contains("tfoot") & text.contains('data-stat="av"'),
    "stats": lambda text: text.contains('id="stats"'),
    "value": lambda text: text.contains("value"),
    "honours": lambda text: text.contains(HONOURS_MARKER),
}

# Each match is anchored at the end of the previous one and skips entire script elements.
_SCRIPT_PATTERN = r"(?is:<script[\s/>].*?(?:</script\s*>|\z))"
_NEXT_COMMENT_PATTERN = (
    rf"\G(?>[^<]*)(?:(?:<[^<!sS]|{_SCRIPT_PATTERN}|<(?!!--))[^<]*)*+"
    r"<!--((?>[^-]*)(?:-(?!->)[^-]*)*+)-->"
)


def comments(html: Column | str = "html") -> Column:
    """Return the raw text of each comment in page order; comment number n is at index n - 1."""
    return regexp_extract_all(empty_if_null(html), lit(_NEXT_COMMENT_PATTERN), 1)


def first_comment_no(marker: str, html: Column | str = "html") -> Column:
    """Return the 1-based number of the first comment matching the named marker, or null."""
    comment_nos = transform(
        comments(html), lambda text, i: when(MARKERS[marker](text), i + 1)
    )
    return array_min(comment_nos)


def find_honours_comment(html: Column | str = "html") -> Column:
    """Return the first comment that lists honours, or null."""
    has_honours = MARKERS["honours"]
    return when(
        has_honours(empty_if_null(html)), find_first(comments(html), has_honours)
    )
