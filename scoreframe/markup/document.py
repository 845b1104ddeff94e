"""Parse an HTML page into a nested struct column and look up tables in it."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, get, when
from pyspark.sql.pandas.types import from_arrow_type

from scoreframe.functions.arrays import find_first, index_of
from scoreframe.functions.text import as_column
from scoreframe.markup import grid, outline, scanner, tags

# Pickle the scanner modules by value so executors do not need this package installed.
for module in (tags, outline, grid, scanner):
    cloudpickle.register_pickle_by_value(module)

# The site's HTML ids for the season table, its container and the draft table.
SEASON_TABLE = "receiving_and_rushing"
SEASON_CONTAINER = "all_receiving_and_rushing"
DRAFT_TABLE = "drafts"

VISIBLE = ("visible",)
HIDDEN = ("hidden",)
ALL_ORIGINS = VISIBLE + HIDDEN


def parse_document(
    html: Column | str = "html",
    *,
    tables: Collection[str] | None = (),
    origins: Collection[str] = ALL_ORIGINS,
    sections: Collection[str] = grid.SECTIONS,
    view: grid.View = None,
    containers: bool = False,
    meta: str | None = None,
) -> Column:
    """Parse each page into a ``scanner.DOCUMENT_TYPE`` struct. Select it into a column before use.

    Catalyst cannot prune fields inside a Python UDF, so the caller specifies what to extract:

    - ``tables``, ``origins``: the ids (None for all) and origins of the tables to include;
    - ``sections``: the table sections whose rows to include;
    - ``view``: the format or formats in which to extract those rows' cells, if any;
    - ``containers``: whether to populate ``divs`` and each table's ``container_id``;
    - ``meta``: the format in which to extract the meta box, if any.

    A page that fails to parse returns an empty document with the reason in ``error``.
    """
    origins_to_scan = origins if tables is None or tables else ()

    def scan_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        page_scanner = scanner.PageScanner(
            tables, origins_to_scan, sections, view, containers, meta
        )
        for batch in batches:
            yield from page_scanner.scan_in_portions(batch)

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in pushed-down filters.
    udf = arrow_udf(
        scan_pages, from_arrow_type(scanner.DOCUMENT_TYPE)
    ).asNondeterministic()
    return udf(as_column(html).cast("binary"))


def first_table(doc: Column) -> Column:
    """Return the first requested table. Visible tables take precedence over hidden ones."""
    return get(doc["tables"], 0)


def find_table(
    doc: Column, table_id: str, origins: Collection[str] = ALL_ORIGINS
) -> Column:
    """Return the first table with this id, or null. Visible tables take precedence."""
    return find_first(
        doc["tables"],
        lambda table: (table["table_id"] == table_id) & origin(table).isin(*origins),
    )


def find_table_in_comment(doc: Column, comment_no: Column) -> Column:
    """Return the first requested table inside the given comment."""
    return get(doc["tables"], index_of(doc["tables"]["comment_no"], comment_no))


def container_table(doc: Column, div_id: str = SEASON_CONTAINER) -> Column:
    """Return the first table in the first comment inside the visible div with this id."""
    container = find_first(doc["divs"], lambda div: div["div_id"] == div_id)
    return find_table_in_comment(doc, container["first_comment_no"])


def origin(table: Column) -> Column:
    """Return ``visible`` or ``hidden`` (inside a comment), or null if the table is null."""
    return when(table["comment_no"] == 0, "visible").when(
        table["comment_no"] > 0, "hidden"
    )
