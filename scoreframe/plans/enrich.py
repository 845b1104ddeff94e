"""Batch jobs that enrich a full roster in one pass over each player's latest page.

``roster`` overrides the default roster input with a CSV file, a Parquet dataset, or a table written
by another job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull

from scoreframe.functions import status
from scoreframe.functions.keys import guessed_id
from scoreframe.operators import page_readers
from scoreframe.operators.enrichment import (
    VISIT_COLUMNS,
    page_result,
    visit_all,
    visit_note,
)
from scoreframe.operators.page_readers import AV_AND_GAMES, PageReader
from scoreframe.operators.working_table import CAREERS, read_roster, read_full_roster
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize

NOT_AVAILABLE = "N/A"


def career_enrich_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
) -> DataFrame:
    """Add career AV and games, summed from the season table, and a status note to each roster row.

    Writes ``careers``, the working table that the resume jobs continue from.
    """
    page_results = _visit_roster(spark, data_dir, roster, page_readers.av_and_games)
    enriched = _unpack_page_results(page_results, AV_AND_GAMES, note=visit_note())
    published = (
        OutputFolder(spark, out_dir)
        .table(CAREERS)
        .publish(enriched, CSV, complete=True)
    )
    return published.select(
        "entry_id", "player_id", "draft_year", *AV_AND_GAMES, "note"
    )


def name_key_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
) -> DataFrame:
    """Enrich a roster whose ids are unreliable by deriving the join key from each player's name.

    A derived key may match another player with the same name. Writes ``careers_by_name`` and
    ``names_without_key`` (rows for which no key could be derived).
    """
    stat_columns = (
        "games_played",
        "career_av",
        "receiving_yards",
        "receiving_tds",
        "seasons_played",
    )
    roster_df = read_full_roster(spark, data_dir, roster)
    roster_df = roster_df.withColumn("guessed_id", guessed_id("player"))
    fetches = read_table(spark, data_dir, "player_fetches")
    page_results = visit_all(
        roster_df, fetches, page_readers.profile_figures, "guessed_id"
    )

    output = OutputFolder(spark, out_dir)
    rows_without_key = roster_df.filter(isnull("guessed_id")).select(
        "entry_id", "player"
    )
    output.table("names_without_key").publish(rows_without_key, CSV)
    published = output.table("careers_by_name").publish(
        _unpack_page_results(page_results, stat_columns), CSV
    )
    return published.select("entry_id", "guessed_id", *stat_columns)


def strict_label_from_pages(
    spark: SparkSession, data_dir: str, *, roster: str | None = None
) -> DataFrame:
    """Label each roster player from their latest page using the strict per-game thresholds."""
    players = (
        read_roster(spark, data_dir, roster).select("player_id").dropna().distinct()
    )
    fetches = read_table(spark, data_dir, "player_fetches")
    labelled = visit_all(
        players, fetches, page_readers.strict_summary, row_id="player_id"
    )
    return labelled.select("player_id", "_page.*").fillna(
        {"note": status.REQUEST_FAILED}
    )


def footer_totals_merge(
    spark: SparkSession, data_dir: str, *, roster: str | None = None
) -> DataFrame:
    """Enrich each roster row with career AV and games from its page's table footer."""
    page_results = _visit_roster(spark, data_dir, roster, page_readers.footer_totals)
    return page_results.select("entry_id", "player_id", "_page.*")


def footer_meta_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
) -> DataFrame:
    """Enrich each roster row with AV from the table footer and the games text from the meta box.

    Writes ``footer_meta_careers`` with ``N/A`` for missing values.
    """
    stat_columns = ("career_av", "games_text")
    page_results = _visit_roster(
        spark, data_dir, roster, page_readers.footer_av_and_meta_games
    )
    enriched = materialize(_unpack_page_results(page_results, stat_columns))
    OutputFolder(spark, out_dir).table("footer_meta_careers").publish(
        _fill_missing_stats(enriched, stat_columns), CSV
    )
    return enriched.select("entry_id", "player_id", *stat_columns)


def footer_snap_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
) -> DataFrame:
    """Enrich each roster row with AV from the season table and games from the snap-count table.

    Writes ``footer_snap_careers`` with ``N/A`` for missing values, and ``footer_gaps``, which lists
    pages missing either table or its footer.
    """
    page_results = _visit_roster(
        spark, data_dir, roster, page_readers.footer_av_and_snap_games
    )
    enriched = materialize(_unpack_page_results(page_results, [*AV_AND_GAMES, "gaps"]))
    gaps = enriched.select("entry_id", "player_id", explode("gaps").alias("gap"))

    output = OutputFolder(spark, out_dir)
    output.table("footer_gaps").publish(gaps, CSV)
    output.table("footer_snap_careers").publish(
        _fill_missing_stats(enriched.drop("gaps"), AV_AND_GAMES), CSV
    )
    return enriched.select("entry_id", "player_id", *AV_AND_GAMES)


def _visit_roster(
    spark: SparkSession, data_dir: str, roster: str | None, reader: PageReader
) -> DataFrame:
    roster_df = read_full_roster(spark, data_dir, roster)
    return visit_all(roster_df, read_table(spark, data_dir, "player_fetches"), reader)


def _unpack_page_results(
    page_results: DataFrame, field_names: Sequence[str], **extra_columns
) -> DataFrame:
    columns = {name: page_result(name) for name in field_names}
    return page_results.withColumns({**columns, **extra_columns}).drop(*VISIT_COLUMNS)


def _fill_missing_stats(df: DataFrame, stat_columns: Sequence[str]) -> DataFrame:
    string_df = df.withColumns(
        {name: col(name).cast("string") for name in stat_columns}
    )
    return string_df.fillna(NOT_AVAILABLE, subset=list(stat_columns))
