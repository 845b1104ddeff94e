"""Column expressions for reading and aggregating the rows, cells and columns of a parsed table.

Each table is nested in its page's row, so no shuffle is needed. A null table yields null results.
Cell lookups by name require the ``BY_NAME`` view; column lookups and sums require ``BY_POSITION``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_repeat,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    lower,
    replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from scoreframe.functions.arrays import bind_once, index_of
from scoreframe.functions.numbers import (
    DECIMAL_TYPE,
    to_decimal,
    is_year,
    number,
    zero_if_null,
)
from scoreframe.functions.text import non_empty
from scoreframe.markup.grid import BY_NAME, BY_POSITION, CELLS

SEASON_COLUMN = "Season"

# The CSS class of rows that repeat the header inside a table's body.
REPEATED_HEADER = "thead"


def get_section_rows(table: Column, section: str) -> Column:
    """Return the rows of ``thead``, ``tbody`` or ``tfoot`` in document order."""
    return F.filter(table["rows"], lambda row: row["section"] == section)


def footer(table: Column) -> Column:
    """Return the first ``tfoot`` row, where the site lists career totals."""
    return get(table["rows"], index_of(table["rows"]["section"], "tfoot"))


def repeats_header(row: Column) -> Column:
    """Check whether a body row is marked as a repeated header."""
    return array_contains(row["classes"], REPEATED_HEADER)


def cell(row: Column, stat: str, tag: str = "td") -> Column:
    """Return the text of the row's first cell with this ``data-stat`` name, or null if missing."""
    return row[BY_NAME][f"{tag} {stat}"]


def cell_text(row: Column, stat: str, tag: str = "td") -> Column:
    """Return the text of the named cell, or null if the cell is missing or empty."""
    return non_empty(cell(row, stat, tag))


def cell_integer(row: Column, stat: str) -> Column:
    """Return the named cell as an integer, or null if it is missing or not numeric."""
    return parse_cell_integer(cell(row, stat))


def cell_records(row: Column, tags: Sequence[str] = ("td",)) -> Column:
    """Return the row's cells with the given tags. Requires the ``CELLS`` view."""
    return F.filter(row[CELLS], lambda record: record["tag"].isin(*tags))


def find_cell_record(records: Column, stat: str) -> Column:
    """Return the first ``cell_records`` entry with this ``data-stat`` name."""
    return get(records, index_of(records["stat"], stat))


def parse_cell_number(text: Column) -> Column:
    """Parse cell text as a number. Unlike files and feeds, pages use thousands separators."""
    return number(replace(text, lit(",")))


def parse_cell_integer(text: Column) -> Column:
    """Parse cell text as an integer, truncating toward zero."""
    return parse_cell_number(text).cast("bigint")


def text_at(row: Column, position: Column) -> Column:
    """Return the text of the cell spanning ``position`` in a ``BY_POSITION`` row, or null."""
    preceding_count = size(F.filter(row["ends"], lambda end: end <= position))
    index = when(row["ends"].isNull(), position.try_cast("int")).when(
        position >= 0, preceding_count
    )
    return get(row["texts"], index)


def spread(row: Column) -> Column:
    """Expand a ``BY_POSITION`` row to one value per column, for outputs that list every column."""

    def repeat_by_colspan(text: Column, index: Column) -> Column:
        return array_repeat(
            text,
            (
                _cell_start_position(row, index + 1) - _cell_start_position(row, index)
            ).cast("int"),
        )

    expanded = flatten(transform(row["texts"], repeat_by_colspan))
    return when(row["ends"].isNull(), row["texts"]).otherwise(expanded)


def _cell_start_position(row: Column, index: Column) -> Column:
    """Return the start position of the cell at ``index``. Indices 0 and -1 map to themselves."""
    return coalesce(get(row["ends"], index - 1), index)


def _header(table: Column) -> Column:
    return try_element_at(get_section_rows(table, "thead"), lit(-1))[BY_POSITION]


def column_names(table: Column) -> Column:
    """Return the column names from the last header row, ordered by position."""
    return bind_once(_header(table), spread)


def positions(
    table: Column, columns: Sequence[str | int], ignore_case: bool = False
) -> Column:
    """Return the position of each column, given by name or position, or -1 if it is missing.

    A duplicate column name resolves to its first occurrence.
    """

    def resolve_position(header: Column, column: str | int) -> Column:
        names = header["texts"]
        if isinstance(column, int):
            return when(
                _cell_start_position(header, array_size(names)) > column, column
            ).otherwise(-1)
        if ignore_case:
            names = transform(names, lambda name: lower(name))
            column = column.lower()
        return coalesce(_cell_start_position(header, index_of(names, column)), lit(-1))

    return bind_once(
        _header(table),
        lambda row: array(*[resolve_position(row, column) for column in columns]),
    )


def data_rows(table: Column) -> Column:
    """Return the ``BY_POSITION`` view of the body and footer rows."""
    return F.filter(table["rows"], lambda row: row["section"] != "thead")[BY_POSITION]


def year_rows(table: Column, season_position: Column) -> Column:
    """Return the body and footer rows whose season is a plain year."""

    def has_year(row: Column) -> Column:
        return (row["section"] != "thead") & is_year(
            text_at(row[BY_POSITION], season_position)
        )

    return F.filter(table["rows"], has_year)


def first_row_per_season(table: Column, season_position: Column) -> Column:
    """Keep the first year row per season, as a traded player's total precedes the per-team rows."""

    def deduplicate_by_season(rows: Column) -> Column:
        return bind_once(
            transform(rows, lambda row: text_at(row[BY_POSITION], season_position)),
            lambda years: transform(
                array_distinct(years), lambda year: rows[index_of(years, year)]
            ),
        )

    return bind_once(year_rows(table, season_position), deduplicate_by_season)


def column_sum(rows: Column, position: Column) -> Column:
    """Return a column's exact sum truncated toward zero, or null if it has no numeric values."""
    numbers = transform(rows, lambda row: parse_cell_number(text_at(row, position)))
    return aggregate(
        array_compact(numbers),
        lit(None).cast(DECIMAL_TYPE),
        lambda acc, value: (zero_if_null(acc) + to_decimal(value)).cast(DECIMAL_TYPE),
    ).cast("bigint")


def season_totals(
    table: Column,
    columns: Mapping[str, str | int],
    *,
    no_numbers: int | None = None,
    ignore_case: bool = False,
) -> Column:
    """Sum columns of a season table over the first row of each season.

    ``columns`` maps each output field to a source column name or position. Returns a struct with
    ``has_seasons`` and one field per entry, or null for a null table. A field is null if its source
    column or the Season column is missing, and ``no_numbers`` if the column has no numeric values.
    """

    def sum_if_present(rows: Column, position: Column) -> Column:
        return when(
            position >= 0, coalesce(column_sum(rows, position), lit(no_numbers))
        )

    def sum_columns(column_positions: Column) -> Column:
        season_position = column_positions[0]
        stat_positions = F.slice(column_positions, 2, len(columns))
        season_rows = first_row_per_season(table, season_position)[BY_POSITION]
        sums = bind_once(
            season_rows,
            lambda rows: transform(
                stat_positions, lambda position: sum_if_present(rows, position)
            ),
        )
        return when(season_position >= 0, sums)

    def build_totals_struct(sums: Column) -> Column:
        fields = [sums[index].alias(name) for index, name in enumerate(columns)]
        return struct(sums.isNotNull().alias("has_seasons"), *fields)

    sums = bind_once(
        positions(table, [SEASON_COLUMN, *columns.values()], ignore_case), sum_columns
    )
    return when(table.isNotNull(), bind_once(sums, build_totals_struct))


def count_seasons_at_least(table: Column, column: str, threshold: float) -> Column:
    """Count the year rows where ``column`` is at least ``threshold``, including duplicate seasons."""

    def filter_by_threshold(column_positions: Column) -> Column:
        season_rows = year_rows(table, column_positions[0])[BY_POSITION]
        return F.filter(
            season_rows,
            lambda row: parse_cell_number(text_at(row, column_positions[1]))
            >= threshold,
        )

    return array_size(
        bind_once(positions(table, [SEASON_COLUMN, column]), filter_by_threshold)
    ).cast("bigint")
