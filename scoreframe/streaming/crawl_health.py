"""Streaming jobs that monitor the crawler using its fetch log.

Both jobs count fetches per time window in Spark's state store. They set no watermark because late
fetches must always be counted; the state is one small row per window. Rerun a job with the same
``out_dir`` to process new files.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, window

from scoreframe.operators.fetch_log import fetch_count_aggregates
from scoreframe.sources.inputs import stream_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.streaming.upserts import FILES_PER_BATCH, UpsertTable

# A gap longer than this is one of the crawler's long pauses and starts a new session.
SESSION_GAP_SECONDS = 240


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert hourly success, rate-limit, HTTP error and no-response counts into ``fetch_health``."""
    hourly_counts = (
        stream_table(spark, data_dir, "player_fetches", files_per_batch)
        .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"))
        .agg(*fetch_count_aggregates())
        .withColumn("limited_share", col("limited") / col("fetches"))
    )
    return UpsertTable(
        OutputFolder(spark, out_dir).table("fetch_health"), ["hour_start"]
    ).follow(hourly_counts)


def stream_crawl_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each crawl by inactivity gap and return the fetch counts per session.

    ``crawl_slots`` stores counts per tumbling window. Each window is as long as the session gap, so
    its fetches all belong to one session. Windows are merged into sessions on read, so a late fetch
    can still merge two sessions.
    """
    slot_start = window("fetched_at", f"{SESSION_GAP_SECONDS} seconds")["start"].alias(
        "slot_start"
    )
    slot_counts = (
        stream_table(spark, data_dir, "player_fetches", files_per_batch)
        .groupBy("crawl_id", slot_start)
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            *fetch_count_aggregates(),
        )
    )
    table = UpsertTable(
        OutputFolder(spark, out_dir).table("crawl_slots"), ["crawl_id", "slot_start"]
    )
    return _sessionize(table.follow(slot_counts))


def _sessionize(slot_counts: DataFrame) -> DataFrame:
    # Partitions stay small: a crawl has at most 360 slots per day, regardless of fetch volume.
    crawl_window = Window.partitionBy("crawl_id").orderBy("slot_start")
    session_expiry = lag("ended_at").over(crawl_window) + lit(
        timedelta(seconds=SESSION_GAP_SECONDS)
    )
    return (
        slot_counts.withColumn("after_pause", col("started_at") > session_expiry)
        .withColumn("session_no", count_if("after_pause").over(crawl_window))
        .groupBy("crawl_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[F.sum(name).alias(name) for name in ("fetches", "page_count", "limited")],
        )
        .drop("session_no")
    )
