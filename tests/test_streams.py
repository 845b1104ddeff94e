"""Tests that streaming results are unaffected by input order or restarts after a failure."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import shiftright

from scoreframe.sources.outputs import OutputFolder
from scoreframe.streaming import careers, careers_sql, crawl_health, crawl_health_sql
from scoreframe.streaming.upserts import UpsertTable
from tests.brute_force.enrichment import stream_page_enrich
from tests.support import assert_matches_sql, assert_same_rows

# Each entry is (job, source table, sink table, SQL query for the expected result).
STREAMS = [
    (careers.stream_page_enrich, "player_fetches", "live_careers", None),
    (careers.stream_patch_upsert, "stat_updates", "live_stats", careers_sql.LIVE_STATS),
    (
        careers.stream_career_rollup,
        "season_rows",
        "live_totals",
        careers_sql.LIVE_TOTALS,
    ),
    (
        crawl_health.stream_fetch_health,
        "player_fetches",
        "fetch_health",
        crawl_health_sql.FETCH_HEALTH,
    ),
    (
        crawl_health.stream_crawl_sessions,
        "player_fetches",
        "crawl_slots",
        crawl_health_sql.CRAWL_SESSIONS,
    ),
]


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream[0].__name__)
def test_handles_out_of_order_input_and_restart(
    spark, tables, tmp_path, crash_at, stream
):
    job, source_name, sink_name, expected_sql = stream
    rows = tables.arrow(source_name)
    source_dir = tmp_path / f"{source_name}.parquet"
    source_dir.mkdir()
    pq.write_table(tables.arrow("roster"), tmp_path / "roster.parquet")
    index_splits = np.array_split(np.random.default_rng(3).permutation(len(rows)), 3)

    def write_files_and_run(*file_indices):
        for file_index in file_indices:
            file_path = source_dir / f"{file_index}.parquet"
            pq.write_table(rows.take(index_splits[file_index]), file_path)
            # Set each file's mtime a month before the previous one to simulate an archive backfill.
            mtime = time.time() - file_index * 30 * 86400
            os.utime(file_path, (mtime, mtime))
        return job(spark, str(tmp_path), tmp_path / "out", files_per_batch=1)

    crash_at(sink_name, write_no=2)
    with pytest.raises(StreamingQueryException):
        write_files_and_run(0, 1)
    result_df = write_files_and_run(2)
    if expected_sql:
        assert_matches_sql(result_df, tables, expected_sql)
    else:
        assert_same_rows(result_df, stream_page_enrich(tables))


@pytest.mark.parametrize(
    "job", [careers.stream_page_enrich, crawl_health.stream_crawl_sessions]
)
def test_stream_without_input_files_returns_empty_table(spark, tables, tmp_path, job):
    (tmp_path / "player_fetches.parquet").mkdir()
    pq.write_table(tables.arrow("roster"), tmp_path / "roster.parquet")
    assert job(spark, str(tmp_path)).isEmpty()


def test_upsert_skips_replayed_batches_and_compacts_layers(spark, tmp_path):
    output_table = OutputFolder(spark, tmp_path).table("latest")
    table = UpsertTable(output_table, ["key"], ["time"], max_layers=2)
    for batch_id, key, time in [
        (0, "a", 5),
        (1, "b", 1),
        (1, "x", 9),
        (2, "a", 4),
        (3, "b", 1),
    ]:
        batch_df = spark.sql(
            f"SELECT '{key}' AS key, {time} AS time, {batch_id} AS source"
        )
        table.upsert(batch_df, batch_id)
    assert_same_rows(table.read(), [("a", 5, 0), ("b", 1, 3)])
    assert [v.facts["whole"] for v in output_table.versions()] == [
        False,
        True,
        False,
        True,
    ]


def test_read_by_keys_prunes_buckets(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    output_table = OutputFolder(spark, tmp_path).table("latest")
    table = UpsertTable(output_table, ["id"], bucket=shiftright("id", 4), max_layers=2)
    for batch_id in range(4):
        table.upsert(spark.range(1000 * batch_id, 1000 * (batch_id + 1)), batch_id)
    matched_df = table.read(spark.range(1500, 1510))
    assert len(matched_df.collect()) == 10
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 1000
