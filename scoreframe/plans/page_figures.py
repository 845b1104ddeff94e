"""Extract career stats from each location where they can appear on a stored page.

``players`` filters a job to the pages of the given player ids; by default all pages are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from scoreframe.functions import status
from scoreframe.functions.arrays import bind_once, find_first, index_of, find_last
from scoreframe.functions.numbers import is_digits, zero_if_null
from scoreframe.markup.comments import MARKERS, comments
from scoreframe.markup.document import (
    HIDDEN,
    SEASON_TABLE,
    VISIBLE,
    parse_document,
    find_table,
    first_table,
)
from scoreframe.markup.grid import BY_NAME, BY_POSITION, CELLS
from scoreframe.markup.tables import (
    cell_records,
    cell_text,
    cell_integer,
    column_sum,
    data_rows,
    footer,
    positions,
    parse_cell_integer,
    find_cell_record,
    repeats_header,
    season_totals,
    get_section_rows,
    text_at,
)
from scoreframe.operators.columns import named, explode_records
from scoreframe.operators.page_readers import career_summary
from scoreframe.operators.sheets import CAREER_ROW
from scoreframe.sources.inputs import read_pages

VALUE_TABLE = "value"

# Output column -> (table id, source column) for the small per-year tables hidden in HTML comments.
YEAR_TABLES = {
    "career_av": ("av", "AV"),
    "games_played": ("games", "G"),
    "value_av": (VALUE_TABLE, "AV"),
}

# Columns whose footer total should equal the sum of the season rows.
AUDITED_COLUMNS = ("G", "Rec", "Yds", "TD", "AV")


def page_career_summary(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Extract the full career record from each page: totals, rates, honours and success label."""
    return career_summary(
        read_pages(spark, data_dir, players).select("fetch_id", "html")
    )


def hidden_footer_totals(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Extract AV and games from the first hidden footer matching each of three comment markers."""
    parsed_pages = read_pages(spark, data_dir, players).select(
        "fetch_id",
        comments().alias("comments"),
        parse_document(
            tables=None, origins=HIDDEN, sections=["tfoot"], view=BY_NAME
        ).alias("doc"),
    )
    candidates = F.filter(
        "doc.tables", lambda table: (table["table_no"] == 1) & footer(table).isNotNull()
    )

    def find_rule_match(rule: str) -> dict[str, Column]:
        def has_marker(table: Column) -> Column:
            return MARKERS[rule](get("comments", table["comment_no"] - 1))

        return {"rule": lit(rule), "table": find_first(col("candidates"), has_marker)}

    return (
        parsed_pages.withColumn("candidates", candidates)
        .select(
            "fetch_id",
            explode_records(
                find_rule_match(rule) for rule in ("stats", "career", "totals")
            ),
        )
        .filter(col("table").isNotNull())
        .withColumn("footer", footer(col("table")))
        .select(
            "fetch_id",
            "rule",
            "table.comment_no",
            "table.table_id",
            cell_integer(col("footer"), "av").alias("career_av"),
            cell_integer(col("footer"), "g").alias("games_played"),
        )
    )


def footer_games_fallback(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Extract games from each footer by cell name, falling back to the first all-digit cell."""
    doc = parse_document(
        tables=[SEASON_TABLE], origins=VISIBLE, sections=["tfoot"], view=CELLS
    )
    footer_cells = cell_records(footer(first_table(col("doc"))))
    cells = col("cells")
    source = when(isnotnull("named"), "named").when(isnotnull("digits"), "digits")
    return (
        read_pages(spark, data_dir, players)
        .withColumn("doc", doc)
        .withColumn("cells", footer_cells)
        .filter(isnotnull("cells"))
        .select(
            "fetch_id",
            find_cell_record(cells, "g")["text"].alias("named"),
            find_first(cells["text"], is_digits).alias("digits"),
            find_cell_record(cells, "av")["text"].alias("av"),
        )
        .select(
            "fetch_id",
            source.otherwise("none").alias("source"),
            parse_cell_integer(coalesce("named", "digits")).alias("games_played"),
            parse_cell_integer(col("av")).alias("career_av"),
        )
    )


def value_table_and_last_row(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Extract the hidden value table's totals and the season table's last row from each page."""
    doc = col("doc")
    value_table = col("value_table")
    season_table = col("season_table")
    last_row = find_last(
        get_section_rows(season_table, "tbody"), lambda row: ~repeats_header(row)
    )
    parsed_doc = parse_document(
        tables=[VALUE_TABLE, SEASON_TABLE], sections=["tbody", "tfoot"], view=BY_NAME
    )
    return (
        read_pages(spark, data_dir, players)
        .withColumn("doc", parsed_doc)
        .withColumns(
            {
                "value_table": find_table(doc, VALUE_TABLE, HIDDEN),
                "season_table": find_table(doc, SEASON_TABLE, VISIBLE),
            }
        )
        .filter(value_table.isNotNull() | season_table.isNotNull())
        .withColumns({"totals": footer(value_table), "last_row": last_row})
        .select(
            "fetch_id",
            cell_integer(col("totals"), "av").alias("value_av"),
            cell_integer(col("totals"), "g").alias("value_games"),
            cell_text(col("last_row"), "year_id", "th").alias("last_season"),
            cell_integer(col("last_row"), "g").alias("last_games"),
        )
    )


def hidden_year_tables_sum(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Sum AV and games from the per-year tables hidden in HTML comments.

    Only rows labelled Career are excluded, so an unlabelled total row causes double counting.
    """
    table_ids = [table_id for table_id, _ in YEAR_TABLES.values()]
    sums = {
        name: _year_table_sum(col("doc"), *source)
        for name, source in YEAR_TABLES.items()
    }
    has_no_data = isnull("career_av") & isnull("games_played")
    return (
        read_pages(spark, data_dir, players)
        .withColumn(
            "doc", parse_document(tables=table_ids, origins=HIDDEN, view=BY_POSITION)
        )
        .select("fetch_id", *named(sums))
        .withColumn(
            "note",
            when(has_no_data, status.NO_DATA_IN_TABLES).otherwise(status.SUCCESS),
        )
    )


def _year_table_sum(doc: Column, table_id: str, column: str) -> Column:
    """Sum ``column`` in the last valid table, considering only the first id match per comment."""
    matching_tables = F.filter(
        doc["tables"], lambda t: (t["table_id"] == table_id) & (t["comment_no"] > 0)
    )

    def find_last_valid_table(tables: Column) -> Column:
        candidates = F.filter(
            tables, lambda t, i: index_of(tables["comment_no"], t["comment_no"]) == i
        )
        return find_last(
            candidates, lambda t: array_min(positions(t, ["Year", column])) >= 0
        )

    def sum_table(table: Column) -> Column:
        def sum_season_rows(indices: Column) -> Column:
            rows = F.filter(
                data_rows(table),
                lambda r: ~text_at(r, indices[0]).eqNullSafe(CAREER_ROW),
            )
            return zero_if_null(column_sum(rows, indices[1]))

        return when(
            table.isNotNull(),
            bind_once(positions(table, ["Year", column]), sum_season_rows),
        )

    return bind_once(bind_once(matching_tables, find_last_valid_table), sum_table)


def footer_vs_season_sum(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Audit extraction by reconciling each footer total against the sum of the season rows."""
    table = col("table")
    difference = col("difference")

    def build_audit_record(column: str) -> dict[str, Column]:
        position = col("places")[AUDITED_COLUMNS.index(column)]
        return {
            "stat": lit(column),
            "comparable": (position >= 0)
            & col("sums.has_seasons")
            & isnotnull("printed"),
            "footer_value": parse_cell_integer(text_at(col("printed"), position)),
            "season_sum": col("sums")[column],
        }

    match_status = (
        when(difference == 0, "equal")
        .when(difference != 0, "differs")
        .otherwise("unknown")
    )
    return (
        read_pages(spark, data_dir, players)
        .withColumn("doc", parse_document(tables=[SEASON_TABLE], view=BY_POSITION))
        .withColumn("table", first_table(col("doc")))
        .select(
            "fetch_id",
            positions(table, AUDITED_COLUMNS).alias("places"),
            footer(table)[BY_POSITION].alias("printed"),
            season_totals(table, {column: column for column in AUDITED_COLUMNS}).alias(
                "sums"
            ),
        )
        .select("fetch_id", explode_records(map(build_audit_record, AUDITED_COLUMNS)))
        .filter("comparable")
        .drop("comparable")
        .withColumn("difference", col("footer_value") - col("season_sum"))
        .withColumn("verdict", match_status)
    )
