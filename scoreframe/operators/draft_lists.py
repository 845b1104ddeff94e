"""Extract drafted receivers from stored draft pages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from scoreframe.functions.arrays import bind_once
from scoreframe.functions.status import is_fetch_success
from scoreframe.functions.text import non_empty
from scoreframe.markup.document import DRAFT_TABLE, parse_document, first_table, origin
from scoreframe.markup.grid import CELLS
from scoreframe.markup.tables import (
    REPEATED_HEADER,
    cell_records,
    parse_cell_integer,
    find_cell_record,
    repeats_header,
)
from scoreframe.operators.fetch_log import read_selected_rows
from scoreframe.operators.keyed import first_per_key, last_per_key

# Draft classes with enough career history to evaluate.
FIRST_YEAR = 2013
LAST_YEAR = 2022

RECEIVER_POSITION = "WR"
DRAFT_KEYS = ("league_id", "draft_year")
OUTCOME_READ = "read"

_ARRIVAL_ORDER = ("fetched_at", "listing_id")


def get_latest_draft_lists(
    listings_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the ``outcome`` and ``receivers`` from the latest fetch of each draft.

    Only the ``td`` cells of a visible table are read; ``receivers`` is null for any other outcome.
    """
    in_range_df = listings_df.filter(col("draft_year").between(first_year, last_year))
    latest_df = last_per_key(
        in_range_df.select(*DRAFT_KEYS, *_ARRIVAL_ORDER), DRAFT_KEYS, _ARRIVAL_ORDER
    )
    table = col("table")
    outcome = (
        when(~is_fetch_success(), "failed")
        .when(isnotnull("doc.error"), "unreadable")
        .when(origin(table) == "visible", OUTCOME_READ)
        .when(origin(table) == "hidden", "hidden")
        .otherwise("no table")
    )

    def is_header(row: Column) -> Column:
        return array_distinct(row["classes"]) == lit([REPEATED_HEADER])

    receivers = when(
        outcome == OUTCOME_READ, _extract_receivers(table, is_header, ["td"])
    )
    output_columns = *DRAFT_KEYS, outcome.alias("outcome"), receivers.alias("receivers")
    return read_selected_rows(
        in_range_df,
        latest_df,
        lambda pages_df: _with_draft_table(pages_df).select(*output_columns),
        "listing_id",
    )


def build_league_year_grid(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return one row for every combination of a league in ``df`` and a year in the range."""
    years = lit(list(range(first_year, last_year + 1))).cast("array<int>")
    return df.select("league_id").distinct().withColumn("draft_year", explode(years))


def compute_draft_coverage(
    listings_df: DataFrame, draft_lists_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Summarize fetch coverage for each known league and year, including drafts never fetched.

    ``draft_lists_df`` is the output of ``get_latest_draft_lists``.
    """
    expected_df = build_league_year_grid(listings_df, first_year, last_year)
    fetched_df = listings_df.filter(col("draft_year").between(first_year, last_year))
    outcomes_df = draft_lists_df.select(
        *DRAFT_KEYS, "outcome", array_size("receivers").alias("receivers")
    )
    combined_df = expected_df.unionByName(
        fetched_df.select(*DRAFT_KEYS, "listing_id"), allowMissingColumns=True
    )
    combined_df = combined_df.unionByName(outcomes_df, allowMissingColumns=True)
    return combined_df.groupBy(*DRAFT_KEYS).agg(
        count("listing_id").alias("fetches"),
        coalesce(F.max("outcome"), lit("not fetched")).alias("outcome"),
        coalesce(F.sum("receivers"), lit(0)).alias("receivers"),
    )


def explode_receivers(
    draft_lists_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode each draft list into one row per receiver."""
    return draft_lists_df.select(*DRAFT_KEYS, *passthrough_columns, inline("receivers"))


def recover_receivers(
    listings_df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return each draft's receivers from its latest page with a draft table, visible or hidden.

    Header cells are treated as data cells, and duplicate rows are removed.
    """
    pages_df = listings_df.filter(
        col("draft_year").between(first_year, last_year) & is_fetch_success()
    )
    table = col("table")
    draft_lists_df = (
        _with_draft_table(pages_df)
        .filter(table.isNotNull())
        .select(
            *DRAFT_KEYS,
            *_ARRIVAL_ORDER,
            origin(table).alias("origin"),
            _extract_receivers(table, repeats_header, ["td", "th"]).alias("receivers"),
        )
    )
    receivers_df = explode_receivers(
        last_per_key(draft_lists_df, DRAFT_KEYS, _ARRIVAL_ORDER), "listing_id", "origin"
    )
    return first_per_key(
        receivers_df,
        [*DRAFT_KEYS, "player", "player_id", "pick", "draft_round"],
        ["row_no"],
    )


def _with_draft_table(listings_df: DataFrame) -> DataFrame:
    """Add ``table`` with the visible draft table's body, falling back to the first hidden one."""
    html = when(is_fetch_success(), col("html"))
    doc = parse_document(html, tables=[DRAFT_TABLE], sections=["tbody"], view=CELLS)
    return listings_df.withColumn("doc", doc).withColumn(
        "table", first_table(col("doc"))
    )


def _extract_receivers(
    table: Column, is_header: Callable[[Column], Column], tags: list[str]
) -> Column:
    """Return the table's receivers as an array of structs; ``row_no`` indexes all body rows."""

    def build_receiver(cells: Column, row_no: Column) -> Column:
        def get_cell(stat: str) -> Column:
            return find_cell_record(cells, stat)

        record = struct(
            row_no.alias("row_no"),
            non_empty(get_cell("player")["text"]).alias("player"),
            non_empty(get_cell("player")["key"]).alias("player_id"),
            non_empty(get_cell("college_id")["text"]).alias("college"),
            parse_cell_integer(get_cell("draft_pick")["text"])
            .cast("int")
            .alias("pick"),
            parse_cell_integer(get_cell("draft_round")["text"])
            .cast("int")
            .alias("draft_round"),
            non_empty(get_cell("team")["text"]).alias("team"),
        )
        return when(get_cell("pos")["text"] == RECEIVER_POSITION, record)

    def parse_row(row: Column, row_no: Column) -> Column:
        cells = cell_records(row, tags)
        return when(
            ~is_header(row),
            bind_once(cells, lambda row_cells: build_receiver(row_cells, row_no)),
        )

    return array_compact(transform(table["rows"], parse_row))
