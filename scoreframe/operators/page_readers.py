"""Page readers that extract each enrichment job's fields from player pages.

A reader replaces a DataFrame's ``html`` column with the parsed result columns; other columns pass
through. Readers never shuffle, and a page that fails to parse affects only its own row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from scoreframe.functions import honours, status
from scoreframe.functions.arrays import bind_once
from scoreframe.functions.honours import HONOURS
from scoreframe.functions.numbers import (
    to_decimal,
    is_digits,
    zero_if_null,
    total,
    whole,
)
from scoreframe.functions.scorecards import (
    SEASON_YARDS_THRESHOLD,
    STRICT_LABEL,
    final_label,
    per_game_rates,
)
from scoreframe.functions.text import extract_first_match
from scoreframe.markup.comments import first_comment_no, find_honours_comment
from scoreframe.markup.document import (
    ALL_ORIGINS,
    HIDDEN,
    SEASON_TABLE,
    VISIBLE,
    container_table,
    parse_document,
    find_table,
    first_table,
    find_table_in_comment,
)
from scoreframe.markup.grid import BY_NAME, BY_POSITION, CELLS, View
from scoreframe.markup.meta import get_trailing_text
from scoreframe.markup.scanner import META_NODES, META_PIECES
from scoreframe.markup.tables import (
    SEASON_COLUMN,
    cell,
    cell_records,
    cell_integer,
    footer,
    first_row_per_season,
    positions,
    parse_cell_number,
    parse_cell_integer,
    find_cell_record,
    season_totals,
    count_seasons_at_least,
    text_at,
)
from scoreframe.operators.columns import named
from scoreframe.sources.schemas import RESULT_COLUMNS

PageReader = Callable[[DataFrame], DataFrame]

SNAP_TABLE = "snap_counts"

# Map each total to its source column in the season table. Yds and TD appear twice (receiving and
# rushing), so FULL_TOTALS selects the receiving pair by position.
AV_AND_GAMES = {"career_av": "AV", "games_played": "G"}
FULL_TOTALS = {
    **AV_AND_GAMES,
    "receptions": "Rec",
    "receiving_yards": 9,
    "receiving_tds": 11,
}
NAMED_TOTALS = {**AV_AND_GAMES, "receiving_yards": "Yds", "receiving_tds": "TD"}


def av_and_games(pages: DataFrame) -> DataFrame:
    """Sum AV and games from the visible season table; a column with no numeric values gives 0."""
    with_totals = _with_totals(pages, AV_AND_GAMES, VISIBLE, no_numbers=0)
    note = _season_table_error().otherwise(status.SUCCESS)
    return with_totals.select(
        *_passthrough_columns(pages), *AV_AND_GAMES, note.alias("note")
    )


def checked_av_and_games(pages: DataFrame) -> DataFrame:
    """Sum AV and games from the visible season table, distinguishing missing data from zero."""
    with_totals = _with_totals(pages, AV_AND_GAMES, VISIBLE)
    note = _season_table_error().when(_has_no_totals(), status.NO_VALID_DATA_EXAMPLES)
    note = note.otherwise(status.SUCCESS)
    return with_totals.select(
        *_passthrough_columns(pages), *AV_AND_GAMES, note.alias("note")
    )


def av_and_games_anywhere(pages: DataFrame) -> DataFrame:
    """Sum AV and games from the visible season table, falling back to the first hidden one."""
    with_totals = _with_totals(pages, AV_AND_GAMES, ALL_ORIGINS)
    note = (
        _parse_error()
        .when(col("has_seasons").isNull(), status.TABLE_NOT_FOUND)
        .when(_has_no_totals(), status.NO_VALID_DATA)
        .otherwise(status.SUCCESS)
    )
    return with_totals.select(
        *_passthrough_columns(pages), *AV_AND_GAMES, note.alias("note")
    )


def honours_and_any_table(pages: DataFrame) -> DataFrame:
    """Extract honours, AV and games case-insensitively, falling back to a hidden season table."""
    with_totals = _with_totals(pages, AV_AND_GAMES, ALL_ORIGINS, ignore_case=True)
    note = (
        _parse_error()
        .when(_has_no_totals(), status.NO_VALID_DATA)
        .otherwise(status.SUCCESS)
    )
    return with_totals.withColumn("prose", find_honours_comment()).select(
        *_passthrough_columns(pages),
        *AV_AND_GAMES,
        *named(honours.CASE_BLIND.honours("prose")),
        note.alias("note"),
    )


def honours_and_container_table(pages: DataFrame) -> DataFrame:
    """Extract honours by the site's spelling, and four totals from the container's hidden table.

    If the table has no Season column, the honours are also set to null.
    """
    totals = season_totals(container_table(col("doc")), NAMED_TOTALS, ignore_case=True)
    doc = parse_document(tables=None, origins=HIDDEN, view=BY_POSITION, containers=True)
    with_totals = (
        pages.withColumns({"doc": doc, "prose": find_honours_comment()})
        .withColumn("totals", totals)
        .select("*", "totals.*")
    )
    note = (
        _season_table_error()
        .when(_has_no_totals(), status.NO_VALID_DATA_GUESS)
        .otherwise(status.SUCCESS)
    )
    is_valid = isnull("doc.error") & ~col("has_seasons").eqNullSafe(False)
    honour_columns = honours.STRICT.honours("prose")
    return with_totals.select(
        *_passthrough_columns(pages),
        *[when(~_has_no_totals(), col(name)).alias(name) for name in NAMED_TOTALS],
        *[when(is_valid, value).alias(name) for name, value in honour_columns.items()],
        note.alias("note"),
    )


def career_summary(pages: DataFrame) -> DataFrame:
    """Extract the full career record: totals, per-game rates, honours and the final success label.

    A season table without a Season column invalidates the whole record.
    """
    honours_text = coalesce(find_honours_comment(), extract_meta_text(col("doc")))
    note = (
        when(col("doc.error").isNotNull(), request_error(col("doc.error")))
        .when(~col("has_seasons"), status.REQUEST_ERROR + status.NO_SEASON_COLUMN)
        .otherwise(status.PARSED)
    )
    is_parsed = col("note") == status.PARSED
    honour_columns = {
        name: when(is_parsed, value)
        for name, value in honours.LOOSE.honours("prose").items()
    }
    return (
        _with_totals(pages, FULL_TOTALS, VISIBLE, meta=META_PIECES, no_numbers=0)
        .withColumns({"prose": honours_text, "note": note})
        .withColumns({**per_game_rates(), **honour_columns})
        .withColumn("successful", final_label())
        .select(*_passthrough_columns(pages), *RESULT_COLUMNS)
    )


def strict_summary(pages: DataFrame) -> DataFrame:
    """Compute totals, per-game rates and the strict label (false if the page has no table)."""
    note = _parse_error().otherwise(status.PARSED_STRICT)
    return (
        _with_totals(pages, FULL_TOTALS, VISIBLE)
        .withColumns(per_game_rates())
        .withColumns({"successful": STRICT_LABEL.holds(), "note": note})
        .select(
            *_passthrough_columns(pages),
            *[name for name in RESULT_COLUMNS if name not in HONOURS],
        )
    )


def career_with_fantasy(pages: DataFrame, points: Mapping[str, Decimal]) -> DataFrame:
    """Extract AV, games, honours and fantasy ``seasons``, falling back to a hidden season table.

    ``points`` maps each stat name to its fantasy points per unit. ``fault`` holds the error for a
    page that failed to parse.
    """
    table = first_table(col("doc"))

    def score_seasons(season_index: Column) -> Column:
        def score_season(row: Column) -> Column:
            year = text_at(row[BY_POSITION], season_index).cast("int")
            stat_values = {
                stat: zero_if_null(to_decimal(parse_cell_number(cell(row, stat))))
                for stat in points
            }
            season_points = total(
                stat_values[stat] * weight for stat, weight in points.items()
            )
            return struct(year.alias("season"), season_points.alias("points"))

        return transform(first_row_per_season(table, season_index), score_season)

    with_totals = _with_totals(
        pages, AV_AND_GAMES, ALL_ORIGINS, META_PIECES, (BY_POSITION, BY_NAME)
    )
    honours_text = coalesce(find_honours_comment(), extract_meta_text(col("doc")))
    return with_totals.withColumn("prose", honours_text).select(
        *_passthrough_columns(pages),
        *AV_AND_GAMES,
        *named(honours.LOOSE.honours("prose")),
        bind_once(positions(table, [SEASON_COLUMN])[0], score_seasons).alias("seasons"),
        col("doc.error").alias("fault"),
    )


def yard_seasons(pages: DataFrame) -> DataFrame:
    """Count the 1000-yard seasons in the first HTML comment that mentions the season table."""
    doc = parse_document(tables=[SEASON_TABLE], origins=HIDDEN, view=BY_POSITION)
    comment_index = when(size("doc.tables") > 0, first_comment_no("season"))
    table = find_table_in_comment(col("doc"), comment_index)
    count = zero_if_null(
        count_seasons_at_least(col("table"), "Yds", SEASON_YARDS_THRESHOLD)
    )
    parsed = pages.withColumn("doc", doc).withColumn("table", table)
    return parsed.select(*_passthrough_columns(pages), count.alias("yard_seasons"))


def footer_totals(pages: DataFrame) -> DataFrame:
    """Extract AV and games from the footer of the visible season table."""
    return _with_footer(pages).select(
        *_passthrough_columns(pages),
        cell_integer(col("footer"), "av").alias("career_av"),
        cell_integer(col("footer"), "g").alias("games_played"),
    )


def footer_av_and_meta_games(pages: DataFrame) -> DataFrame:
    """Extract AV from the season table footer and the trailing text of the meta box Games line."""
    return _with_footer(pages, meta=META_NODES).select(
        *_passthrough_columns(pages),
        cell_integer(col("footer"), "av").alias("career_av"),
        get_trailing_text(col("doc")[META_NODES], "Games").alias("games_text"),
    )


def footer_av_and_snap_games(pages: DataFrame) -> DataFrame:
    """Extract AV from the season table footer and games from the snap counts table footer.

    ``gaps`` lists any of the two tables or their footers that are missing.
    """
    tables = {
        name: find_table(col("doc"), name, VISIBLE)
        for name in (SEASON_TABLE, SNAP_TABLE)
    }

    def describe_missing(name: str) -> Column:
        no_table = when(tables[name].isNull(), f"no table {name}")
        return no_table.when(footer(tables[name]).isNull(), f"no footer in {name}")

    return _with_footer(pages, tables=list(tables)).select(
        *_passthrough_columns(pages),
        cell_integer(col("footer"), "av").alias("career_av"),
        cell_integer(footer(tables[SNAP_TABLE]), "g").alias("games_played"),
        array_compact(array(*map(describe_missing, tables))).alias("gaps"),
    )


def profile_figures(pages: DataFrame) -> DataFrame:
    """Extract games and AV from the meta box, footer receiving totals, and seasons played."""
    doc = col("doc")
    year_cells = F.filter(
        flatten(flatten(doc["tables"]["rows"])[CELLS]),
        lambda cell: (cell["tag"] == "th")
        & (cell["stat"] == "year_id")
        & is_digits(cell["text"]),
    )
    visible_doc = parse_document(
        tables=None, origins=VISIBLE, view=CELLS, meta=META_PIECES
    )
    parsed = pages.withColumn("doc", visible_doc).withColumns(
        {
            "box": array_join(doc[META_PIECES], ""),
            "totals": cell_records(footer(find_table(doc, SEASON_TABLE, VISIBLE))),
            "years": size(array_distinct(year_cells["text"])).cast("bigint"),
        }
    )

    def extract_footer_total(stat: str) -> Column:
        return parse_cell_integer(find_cell_record(col("totals"), stat)["text"])

    def extract_number_after(label: str) -> Column:
        return whole(
            extract_first_match("box", rf"{label}(?![\p{{L}}0-9_])[^\n0-9]*+([0-9]+)")
        )

    return parsed.select(
        *_passthrough_columns(pages),
        extract_number_after("G").alias("games_played"),
        extract_number_after("AV").alias("career_av"),
        extract_footer_total("rec_yds").alias("receiving_yards"),
        extract_footer_total("rec_td").alias("receiving_tds"),
        when(col("years") > 0, col("years")).alias("seasons_played"),
    )


def extract_labelled_stats(text: Column) -> dict[str, Column]:
    """Extract the first numbers after ``AV:`` and ``G:`` from meta box text."""
    return {
        name: whole(
            extract_first_match(text, rf"{label}:\p{{IsWhite_Space}}*+([0-9]+)")
        )
        for name, label in AV_AND_GAMES.items()
    }


def extract_meta_text(doc: Column) -> Column:
    """Join the meta box's text fragments with spaces; null if there is no meta box."""
    return array_join(doc[META_PIECES], " ")


def request_error(error: Column) -> Column:
    """Format a request error as a status note for the full enrichment."""
    return concat_ws("", lit(status.REQUEST_ERROR), error)


def _passthrough_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name != "html"]


def _with_totals(
    pages: DataFrame,
    columns: Mapping[str, str | int],
    origins: tuple[str, ...],
    meta: str | None = None,
    view: View = BY_POSITION,
    **options,
) -> DataFrame:
    """Add ``doc``, the totals, and ``has_seasons``, which is null if there is no season table."""
    doc = parse_document(tables=[SEASON_TABLE], origins=origins, view=view, meta=meta)
    totals = season_totals(first_table(col("doc")), columns, **options)
    return (
        pages.withColumn("doc", doc)
        .withColumn("totals", totals)
        .select("*", "totals.*")
    )


def _with_footer(
    pages: DataFrame, tables=(SEASON_TABLE,), meta: str | None = None
) -> DataFrame:
    """Add ``doc``, parsing only the footers of visible tables, and the season table ``footer``."""
    doc = parse_document(
        tables=tables, origins=VISIBLE, sections=["tfoot"], view=BY_NAME, meta=meta
    )
    season_footer = footer(find_table(col("doc"), SEASON_TABLE, VISIBLE))
    return pages.withColumn("doc", doc).withColumn("footer", season_footer)


def _parse_error() -> Column:
    return when(col("doc.error").isNotNull(), col("doc.error"))


def _season_table_error() -> Column:
    has_seasons = col("has_seasons")
    error = _parse_error().when(has_seasons.isNull(), status.TABLE_NOT_FOUND)
    return error.when(~has_seasons, status.NO_SEASON_COLUMN)


def _has_no_totals() -> Column:
    return col("career_av").isNull() & col("games_played").isNull()
