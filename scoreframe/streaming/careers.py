"""Streaming jobs that maintain career tables from pages, worker results and season rows.

Each job processes the available files and returns its table. Rerun it with the same ``out_dir`` to
process new files. Results are independent of arrival order, and late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from scoreframe.functions.keys import build_player_url
from scoreframe.functions.status import is_fetch_success
from scoreframe.operators.fetch_log import (
    ARRIVAL_ORDER,
    read_selected_rows,
    get_latest_responses,
)
from scoreframe.operators.keyed import last_per_key
from scoreframe.operators.page_readers import av_and_games_anywhere
from scoreframe.operators.sheets import (
    CAPTURE,
    CAPTURE_ORDER,
    career_totals,
    numbers,
    one_row_per_season,
)
from scoreframe.operators.updates import UPDATE_ORDER, latest_values
from scoreframe.sources.inputs import read_table, stream_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize
from scoreframe.streaming.upserts import FILES_PER_BATCH, UpsertTable


def stream_page_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the AV and games from each roster player's latest page into ``live_careers``.

    A failed fetch or an older page never overwrites an existing result.
    """

    def parse_latest_pages(batch_df: DataFrame, _: int) -> DataFrame:
        roster = read_table(batch_df.sparkSession, data_dir, "roster")
        players = (
            roster.select("player_id").distinct().withColumn("url", build_player_url())
        )
        latest = get_latest_responses(
            batch_df.select("url", *ARRIVAL_ORDER), players.select("url")
        )
        results = read_selected_rows(batch_df, latest, av_and_games_anywhere)
        player_results = results.join(players, "url", "left")
        return player_results.select("player_id", *results.drop("url").columns)

    fetches = stream_table(spark, data_dir, "player_fetches", files_per_batch)
    table = UpsertTable(
        OutputFolder(spark, out_dir).table("live_careers"), ["player_id"], ARRIVAL_ORDER
    )
    page_stream = fetches.filter(is_fetch_success()).select(
        "url", "fetch_id", "fetched_at", "html"
    )
    return table.follow(page_stream, parse_latest_pages)


def stream_patch_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the latest value per player and stat, across all workers, into ``live_stats``."""
    updates = stream_table(spark, data_dir, "stat_updates", files_per_batch)
    table = UpsertTable(
        OutputFolder(spark, out_dir).table("live_stats"),
        ["player_id", "stat"],
        UPDATE_ORDER,
    )
    return table.follow(updates, lambda batch_df, _: latest_values(batch_df))


def stream_career_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the career totals from each player's latest capture into ``live_totals``.

    A capture can span micro-batches, so its timestamp and first row per season are also persisted.
    Only the captures affected by a batch are read back and reaggregated.
    """
    output = OutputFolder(spark, out_dir)
    # Captures that arrive together have adjacent ids, so even a large batch spans few buckets.
    bucket = shiftright("capture_id", 12)
    captures = UpsertTable(
        output.table("live_captures"), CAPTURE, ["captured_at"], bucket
    )
    row_idx_desc = [-col("row_idx").cast("bigint")]
    seasons = UpsertTable(
        output.table("live_seasons"), [*CAPTURE, "season"], row_idx_desc, bucket
    )
    totals = UpsertTable(output.table("live_totals"), ["player_id"], CAPTURE_ORDER)

    def upsert_and_aggregate(batch_df: DataFrame, batch_id: int) -> DataFrame:
        capture_times = materialize(
            batch_df.groupBy(*CAPTURE).agg(F.max("captured_at").alias("captured_at"))
        )
        captures.upsert(capture_times, batch_id)
        seasons.upsert(
            one_row_per_season(batch_df, numbers("av", "g", "rec_yds")), batch_id
        )
        affected_keys = capture_times.select(*CAPTURE)
        capture_totals = (
            seasons.read(affected_keys)
            .groupBy(*CAPTURE)
            .agg(
                count("season").alias("season_count"),
                *career_totals("career_av", "games_played", "receiving_yards"),
            )
        )
        return last_per_key(
            capture_totals.join(captures.read(affected_keys), list(CAPTURE)),
            ["player_id"],
            CAPTURE_ORDER,
        )

    season_stream = stream_table(spark, data_dir, "season_rows", files_per_batch)
    projected = season_stream.select(
        *CAPTURE, "captured_at", "row_idx", "season", "av", "g", "rec_yds"
    )
    return totals.follow(projected, upsert_and_aggregate).drop("captured_at")
