"""Extract the cells, headers and locations of HTML tables in stored player pages.

``players`` filters a job to the pages of the given player ids; by default all pages are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_remove,
    array_size,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode,
    replace,
    reverse,
    size,
    transform,
    trunc,
    try_element_at,
    when,
)

from scoreframe.functions.arrays import index_of
from scoreframe.functions.keys import extract_player_id
from scoreframe.functions.text import non_empty
from scoreframe.markup.document import (
    HIDDEN,
    SEASON_TABLE,
    VISIBLE,
    container_table,
    parse_document,
    find_table,
    first_table,
    origin,
)
from scoreframe.markup.grid import BY_NAME, BY_POSITION, CELLS
from scoreframe.markup.scanner import META_BOX
from scoreframe.markup.tables import (
    cell_text,
    cell_integer,
    column_names,
    data_rows,
    footer,
    repeats_header,
    spread,
)
from scoreframe.operators.columns import named
from scoreframe.operators.enrichment import page_result, visit_all
from scoreframe.operators.keyed import lookup, with_share
from scoreframe.sources.inputs import read_pages, read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import SEASON_NUMERIC_COLUMNS, SEASON_TEXT_COLUMNS
from scoreframe.sources.workspace import materialize


def page_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    players: Sequence[str] = (),
) -> DataFrame:
    """Explode every visible and hidden table on each page into one row per cell.

    Writes ``page_cells`` so that downstream lookups can use plain SQL.
    """
    table_keys = ("fetch_id", "comment_no", "table_no")
    cells = (
        _tables(
            read_pages(spark, data_dir, players),
            parse_document(tables=None, view=CELLS),
        )
        .select(*table_keys, "table_id", posexplode("rows").alias("row_no", "row"))
        .select(
            *table_keys, "table_id", "row_no", "row.section", posexplode("row.cells")
        )
        .select(
            *table_keys,
            "row_no",
            col("pos").alias("cell_no"),
            "table_id",
            "section",
            "col.tag",
            col("col.stat").alias("data_stat"),
            "col.text",
        )
    )
    return OutputFolder(spark, out_dir).table("page_cells").publish(cells)


def table_inventory(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """List every table on each page with its enclosing HTML comment and container div."""
    sections = col("rows.section")
    body_row_count = size(sections) - size(array_remove(sections, "tbody"))
    pages = read_pages(spark, data_dir, players)
    return _tables(pages, parse_document(tables=None, containers=True)).select(
        "fetch_id",
        "comment_no",
        "table_no",
        "table_id",
        "container_id",
        body_row_count.cast("bigint").alias("body_rows"),
        array_contains(sections, "tfoot").alias("has_footer"),
    )


def season_table_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    players: Sequence[str] = (),
) -> DataFrame:
    """Parse the body of each page's season table into typed rows, regardless of column order.

    Cells are looked up by their ``data-stat`` attribute. Writes ``page_seasons``.
    """
    table, row = col("table"), col("row")
    numeric_columns = {
        name: cell_integer(row, name)
        for name in ("g", "rec", "rec_yds", "rec_td", "av")
    }
    seasons = (
        _with_season_table(read_pages(spark, data_dir, players), "tbody", BY_NAME)
        .select(
            "fetch_id",
            origin(table).alias("origin"),
            posexplode(table["rows"]).alias("row_no", "row"),
        )
        .filter(~repeats_header(row))
        .select(
            "fetch_id",
            "row_no",
            "origin",
            cell_text(row, "year_id", "th").alias("season"),
            cell_text(row, "team").alias("team"),
            *named(numeric_columns),
            cell_text(row, "awards").alias("awards"),
        )
    )
    return OutputFolder(spark, out_dir).table("page_seasons").publish(seasons)


def season_feed_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a season feed from the stored pages so that feed-based jobs can run on crawled data.

    Each page with a season table becomes one capture containing its raw body and footer rows. Only
    thousands separators are stripped, to match the feed format. Writes ``season_rows``.
    """
    row = col("row")
    doc = parse_document(
        tables=[SEASON_TABLE], sections=["tbody", "tfoot"], view=BY_NAME
    )
    cells = {name: cell_text(row, name) for name in SEASON_TEXT_COLUMNS}
    cells |= {name: replace(cells[name], lit(",")) for name in SEASON_NUMERIC_COLUMNS}
    cells["season"] = cell_text(row, "year_id", "th")
    feed = (
        read_pages(spark, data_dir)
        .withColumn("player_id", extract_player_id())
        .filter(isnotnull("player_id"))
        .withColumn("doc", doc)
        .select(
            "*", posexplode(first_table(col("doc"))["rows"]).alias("row_idx", "row")
        )
        .withColumnsRenamed({"fetch_id": "capture_id", "fetched_at": "captured_at"})
        .select("capture_id", "row_idx", "player_id", "captured_at", *named(cells))
    )
    return OutputFolder(spark, out_dir).table("season_rows").publish(feed)


def table_headers_flatten(
    spark: SparkSession, data_dir: str, *, players: Sequence[str] = ()
) -> DataFrame:
    """Flatten the header of each page's season table into lowercase column names.

    Duplicate names after the first are suffixed with their position, e.g. ``yds_13``.
    """
    table = col("table")
    position = col("position")
    group_row = try_element_at(table["rows"], lit(-2))
    name = col("names")[position]
    is_first = index_of(col("names"), name) == position
    return (
        _with_season_table(read_pages(spark, data_dir, players), "thead", BY_POSITION)
        .select(
            "fetch_id",
            spread(group_row[BY_POSITION]).alias("groups"),
            transform(column_names(table), lambda label: lower(label)).alias("names"),
            "table",
        )
        .select("*", posexplode(column_names(table)).alias("position", "label"))
        .select(
            "fetch_id",
            "position",
            non_empty(get("groups", position)).alias("group_label"),
            "label",
            when(is_first, name)
            .otherwise(concat_ws("_", name, position))
            .alias("flat_name"),
        )
    )


def season_table_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    players: Sequence[str] = (),
    head: int = 5,
    tail: int = 3,
) -> DataFrame:
    """Preview each page's parsed season table: column names, row count, and first and last rows."""
    table = first_table(col("doc"))
    return (
        read_pages(spark, data_dir, players)
        .withColumn("doc", parse_document(tables=[SEASON_TABLE], view=BY_POSITION))
        .filter(table.isNotNull())
        .withColumn("rows", transform(data_rows(table), spread))
        .select(
            "fetch_id",
            column_names(table).alias("columns"),
            size("rows").alias("row_count"),
            F.slice("rows", 1, head).alias("first_rows"),
            reverse(F.slice(reverse("rows"), 1, tail)).alias("last_rows"),
        )
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count season-table header layouts per week and flag new ones to detect schema drift."""
    header = array_join("names", "|")
    layouts = materialize(
        _with_season_table(read_pages(spark, data_dir), "thead", BY_POSITION)
        .withColumn("names", column_names(col("table")))
        .groupBy(
            trunc(col("fetched_at").cast("date"), "week").alias("week_start"),
            when(array_size("names") > 0, header).otherwise("(none)").alias("layout"),
        )
        .agg(count("*").alias("page_count"), count_distinct("url").alias("urls"))
    )
    first_seen = layouts.groupBy("layout").agg(F.min("week_start").alias("debut"))
    return (
        lookup(
            with_share(layouts, ["week_start"], "page_count"), first_seen, ["layout"]
        )
        .withColumn("is_new", col("week_start") == col("debut"))
        .drop("debut")
    )


def extraction_source_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roster entries covered by each extraction source, per draft class."""
    doc = col("doc")
    visible_table = find_table(doc, SEASON_TABLE, VISIBLE)
    source_flags = {
        "visible_table": visible_table.isNotNull(),
        "hidden_table": find_table(doc, SEASON_TABLE, HIDDEN).isNotNull(),
        "container_table": container_table(doc).isNotNull(),
        "with_footer": footer(visible_table).isNotNull(),
        "with_meta": array_contains(doc["divs"]["div_id"], META_BOX),
        "no_table": find_table(doc, SEASON_TABLE).isNull(),
    }

    def flag_available_sources(pages: DataFrame) -> DataFrame:
        parsed_doc = parse_document(tables=None, sections=["tfoot"], containers=True)
        return (
            pages.withColumn("doc", parsed_doc)
            .withColumns(source_flags)
            .drop("html", "doc")
        )

    roster = read_table(spark, data_dir, "roster").select(
        "entry_id", "draft_year", "player_id"
    )
    page_results = visit_all(
        roster, read_table(spark, data_dir, "player_fetches"), flag_available_sources
    )
    return page_results.groupBy("draft_year").agg(
        count("*").alias("entries"),
        count("_page").alias("with_page"),
        *[count_if(page_result(name)).alias(name) for name in source_flags],
    )


def _tables(pages: DataFrame, doc: Column) -> DataFrame:
    return pages.select("fetch_id", doc.alias("doc")).select(
        "fetch_id", inline("doc.tables")
    )


def _with_season_table(pages: DataFrame, section: str, view: str) -> DataFrame:
    """Add ``table``: one parsed section of the visible season table, else the first hidden one."""
    doc = parse_document(tables=[SEASON_TABLE], sections=[section], view=view)
    return pages.withColumn("doc", doc).withColumn("table", first_table(col("doc")))
