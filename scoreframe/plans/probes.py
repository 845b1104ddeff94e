"""Diagnostic jobs for stored pages whose stats look wrong."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    size,
    when,
)

from scoreframe.functions.status import is_fetch_success
from scoreframe.markup.document import (
    HIDDEN,
    SEASON_TABLE,
    VISIBLE,
    parse_document,
    find_table,
    origin,
)
from scoreframe.markup.grid import BY_NAME, BY_POSITION
from scoreframe.markup.meta import join_trimmed_text
from scoreframe.markup.scanner import META_NODES
from scoreframe.markup.tables import cell_integer, footer, season_totals
from scoreframe.operators.enrichment import page_result, unreadable, visit_all
from scoreframe.operators.page_readers import AV_AND_GAMES, extract_labelled_stats
from scoreframe.operators.working_table import read_roster
from scoreframe.plans.page_figures import VALUE_TABLE
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import player_url_filter, read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize

# Methods for extracting career AV and games from a page.
EXTRACTION_METHODS = ("sum", "footer", "meta", "value")


def player_probe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    players: Sequence[str] = (),
    roster: str | None = None,
) -> DataFrame:
    """Report each player's fetch outcome, page tables and whether the extraction methods agree.

    The four methods use the sum of the seasons, the footer, the meta box and the hidden value
    table. If ``players`` is given, only their pages are read. Writes ``unreadable_pages``.
    """
    roster_ids = (
        read_roster(spark, data_dir, roster).select("player_id").dropna().distinct()
    )
    selected_ids = (
        roster_ids.filter(col("player_id").isin(*players)) if players else roster_ids
    )
    fetches = read_table(spark, data_dir, "player_fetches").filter(
        player_url_filter(players)
    )
    visited_df = materialize(
        visit_all(selected_ids, fetches, _probe_pages, row_id="player_id")
    )
    OutputFolder(spark, out_dir).table("unreadable_pages").publish(
        unreadable(visited_df), CSV
    )

    def count_distinct_values(stat: str) -> Column:
        values = array(
            *[page_result(f"{method}_{stat}") for method in EXTRACTION_METHODS]
        )
        return size(array_distinct(array_compact(values)))

    max_distinct = greatest(count_distinct_values("av"), count_distinct_values("games"))
    verdict = (
        when(max_distinct == 0, "nothing")
        .when(max_distinct == 1, "consistent")
        .otherwise("differs")
    )
    outcomes = [
        when(col("_response")[flag], flag) for flag in ("page", "limited", "broken")
    ]
    return visited_df.select(
        "player_id",
        "_response.fetch_id",
        coalesce(*outcomes, lit("refused")).alias("outcome"),
        "_page.*",
        when(isnotnull("_page"), verdict).alias("verdict"),
    ).drop("fault")


def unreadable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored pages that fail to parse and would yield no data in other jobs."""
    doc = parse_document(tables=None, containers=True, meta=META_NODES)

    def find_parse_errors(table_name: str, id_col: str) -> DataFrame:
        pages = (
            read_table(spark, data_dir, table_name)
            .filter(is_fetch_success())
            .withColumn("doc", doc)
        )
        source_cols = (
            lit(table_name).alias("log"),
            col(id_col).alias("fetch_id"),
            "url",
            "doc.error",
        )
        return pages.select(*source_cols).dropna(subset="error")

    return find_parse_errors("player_fetches", "fetch_id").unionByName(
        find_parse_errors("draft_pages", "listing_id")
    )


def _probe_pages(pages: DataFrame) -> DataFrame:
    doc = col("doc")
    season_table = find_table(doc, SEASON_TABLE, VISIBLE)

    def get_table_ids(visibility: str) -> Column:
        return F.filter(
            doc.tables, lambda t: (origin(t) == visibility) & (t.table_id != "")
        ).table_id

    def extract_footer_stats(table: Column) -> tuple[Column, Column]:
        return cell_integer(footer(table), "av"), cell_integer(footer(table), "g")

    extracted_stats = (
        [col("totals")[name] for name in AV_AND_GAMES],
        extract_footer_stats(season_table),
        extract_labelled_stats(join_trimmed_text(doc[META_NODES], "\n")).values(),
        extract_footer_stats(find_table(doc, VALUE_TABLE, HIDDEN)),
    )
    result_cols = {
        "visible_tables": get_table_ids("visible"),
        "hidden_tables": get_table_ids("hidden"),
        "fault": doc.error,
    }
    for method, (av, games) in zip(EXTRACTION_METHODS, extracted_stats):
        result_cols |= {f"{method}_av": av, f"{method}_games": games}
    return (
        pages.withColumn(
            "doc",
            parse_document(tables=None, view=(BY_POSITION, BY_NAME), meta=META_NODES),
        )
        .withColumn("totals", season_totals(season_table, AV_AND_GAMES))
        .withColumns(result_cols)
        .drop("html", "doc", "totals")
    )
