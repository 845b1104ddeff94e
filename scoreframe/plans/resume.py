"""Restartable enrichment jobs that resume from a saved working table.

Each job reads ``careers`` if given, falling back to the previous job's output and then to
``saved_careers``. Unless documented otherwise, it writes the full table as the next version of
``careers``; the version's manifest records whether the run was ``complete``. Page results are
checkpointed per batch under ``progress/``, so a restart does not reprocess any page.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from scoreframe.functions import status
from scoreframe.functions.honours import HONOURS
from scoreframe.operators import page_readers
from scoreframe.operators.columns import update_columns_where, nullify_columns
from scoreframe.operators.enrichment import (
    UPDATED,
    WAITING,
    Visited,
    page_result,
    plan_runs,
    visit_due,
    visit_note,
    visit_with_retries,
)
from scoreframe.operators.enrichment_run import EnrichmentRun
from scoreframe.operators.ordering import roster_order
from scoreframe.operators.page_readers import AV_AND_GAMES, NAMED_TOTALS, PageReader
from scoreframe.operators.progress import PAGES_PER_BATCH
from scoreframe.operators.working_table import is_pending, typed_columns
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import compute_fingerprints
from scoreframe.sources.schemas import RESULT_COLUMNS

log = logging.getLogger(__name__)

# End timestamps of the first two of three crawls.
CRAWL_CUTOFFS = ("2025-05-21 00:00:00", "2025-06-10 00:00:00")


def career_resume_retry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Fill in AV and games for the pending rows, with up to three attempts per player."""
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    progress = run.progress(page_readers.av_and_games)
    visited_df = visit_with_retries(
        run.start.read(), run.fetches, progress, is_pending()
    )
    enriched_df = _replace(visited_df, AV_AND_GAMES, is_pending())
    run.save(enriched_df, complete=True)
    stat_cols = typed_columns(*AV_AND_GAMES, computed=isnotnull("_attempt"))
    attempt = col("_attempt").alias("attempt")
    return enriched_df.select("entry_id", "player_id", *stat_cols, "note", attempt)


def career_resume_skip_limited(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Fill in AV and games for the pending rows, leaving rate-limited players pending."""
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    result = _fill_unless_rate_limited(run, run.start.read(), run.fetches)
    run.save(result.rows, result.complete)
    return result.rows.select(
        "entry_id", "player_id", _action(), *_report_columns(AV_AND_GAMES)
    )


def career_resume_stop_on_limit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Fill in AV and games for pending rows in roster order, stopping at the first rate limit."""
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    result = _fill_pending(
        run, run.start.read(), page_readers.checked_av_and_games, AV_AND_GAMES
    )
    run.save(result.rows, result.complete)
    complete = lit(result.complete).alias("complete")
    return result.rows.select(
        "entry_id", "player_id", _action(), *_report_columns(AV_AND_GAMES), complete
    )


def honours_resume_hidden_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Fill pending rows with honours and hidden-table totals, stopping at the first rate limit."""
    result_cols = (*NAMED_TOTALS, *HONOURS)
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    result = _fill_pending(
        run, run.start.read(), page_readers.honours_and_container_table, result_cols
    )
    run.save(result.rows, result.complete)
    return result.rows.select(
        "entry_id", _is_updated().alias("updated"), *_report_columns(result_cols)
    )


def fallback_table_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
    trial_rows: int | None = None,
) -> DataFrame:
    """Fill pending rows with honours and totals from any season table.

    Stops at the first rate limit. Writes ``fallback_careers`` and leaves the working table
    unchanged. If ``trial_rows`` is set, only that many rows from the start of the roster are
    processed, and they are written to ``trial_careers`` instead.
    """
    result_cols = (*AV_AND_GAMES, *HONOURS)
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    careers_df = run.start.read()
    table_name = "fallback_careers"
    if trial_rows is not None:
        careers_df = careers_df.orderBy(roster_order()).limit(trial_rows)
        table_name = "trial_careers"
    result = _fill_pending(
        run, careers_df, page_readers.honours_and_any_table, result_cols
    )
    run.save(result.rows, result.complete, table_name)
    return result.rows.select(
        "entry_id", _is_updated().alias("updated"), *_report_columns(result_cols)
    )


def full_enrich_patch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Refresh every row with its page's full career summary, stopping at the first rate limit.

    If fetching or parsing fails, the row keeps its stats and only its note is updated.
    """
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    result = refresh_all(run, run.start.read())
    run.save(result.rows, result.complete)
    return refresh_report(result)


def full_enrich_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Clear all results and recompute them from the pages, stopping at the first rate limit.

    Writes ``rebuilt_careers``, so a partial rebuild does not affect the working table. To resume
    from that output, pass it as ``careers`` to a later job.
    """
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    result = refresh_all(run, nullify_columns(run.start.read(), RESULT_COLUMNS))
    run.save(result.rows, result.complete, "rebuilt_careers")
    is_processed = (col("action") != WAITING).alias("reached")
    return refresh_report(result).select(
        "entry_id", "player_id", is_processed, *RESULT_COLUMNS
    )


def resume_across_crawls(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
    crawl_ends: Sequence[str] = CRAWL_CUTOFFS,
) -> DataFrame:
    """Replay the skip-on-limit job after each crawl and report which run completed each row.

    Runs once per cutoff in ``crawl_ends`` using only earlier fetches, then once more using all
    fetches. Run n writes ``careers_run_n`` and run n + 1 reads it. A restart reuses finished
    snapshots. ``pending_after_run`` reports how many rows remain pending after each run.

    Responses for all runs are selected up front, and each run passes the plan for its
    still-pending players to the next.
    """
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    careers_df = run.start.read().withColumn("_done_in", when(~is_pending(), 0))
    fingerprints = [
        run.start.fingerprint(),
        *compute_fingerprints(spark, data_dir, "player_fetches"),
    ]
    cutoffs = [*crawl_ends, None]
    pending_counts = []
    plan = None
    fetch_filters = {
        f"careers_run_{run_no}": _fetched_before(cutoff)
        for run_no, cutoff in enumerate(cutoffs, 1)
    }
    for run_no, run_name in enumerate(fetch_filters, 1):
        arguments = {"inputs": fingerprints, "ends": cutoffs[:run_no]}
        snapshot = run.output.table(run_name).newest()
        if snapshot and snapshot.facts["arguments"] == arguments:
            careers_df = run.output.table(run_name).read([snapshot])
            pending_counts.append(careers_df.filter(is_pending()).count())
            # Invalidate the plan: it still lists players completed in the reused snapshot.
            plan = None
        else:
            if plan is None:
                plan = plan_runs(careers_df, run.fetches, is_pending(), fetch_filters)
            plan = plan.withColumnRenamed(run_name, "_response")
            result = _fill_unless_rate_limited(
                run, careers_df, run.fetches.filter(fetch_filters[run_name]), plan
            )
            plan = result.remaining_plan(finished=page_result("career_av").isNotNull())
            completed_run_no = coalesce("_done_in", when(~is_pending(), run_no))
            careers_df = result.rows.withColumn("_done_in", completed_run_no)
            observation = Observation()
            careers_df = careers_df.observe(
                observation, count_if(is_pending()).alias("pending")
            )
            careers_df = run.save(
                careers_df, result.complete, run_name, arguments=arguments
            )
            pending_counts.append(observation.get["pending"])
        log.info("%d rows are pending after run %d", pending_counts[-1], run_no)
    report = pa.table({"run_no": range(1, len(cutoffs) + 1), "pending": pending_counts})
    run.output.table("pending_after_run").publish(
        spark.createDataFrame(report).coalesce(1), CSV
    )
    stat_cols = typed_columns(*AV_AND_GAMES, computed=col("_done_in") > 0)
    return careers_df.select(
        "entry_id", *stat_cols, "note", col("_done_in").alias("done_in")
    )


def refresh_all(run: EnrichmentRun, careers_df: DataFrame) -> Visited:
    """Refresh every row with its page's full career summary, stopping at the first rate limit."""
    result = run.until_limit(careers_df, page_readers.career_summary, lit(True))
    is_parsed = page_result("note") == status.PARSED
    updates = {name: (is_parsed, page_result(name)) for name in RESULT_COLUMNS}
    updates["note"] = (_is_updated(), visit_note(page_readers.request_error))
    updates["_action"] = (
        _is_updated(),
        when(is_parsed, "replaced").otherwise("note_only"),
    )
    return dataclasses.replace(result, rows=update_columns_where(result.rows, updates))


def refresh_report(result: Visited) -> DataFrame:
    """Return the action ``refresh_all`` took for each entry, with typed result columns."""
    result_cols = typed_columns(*RESULT_COLUMNS, computed=col("_action") == "replaced")
    return result.rows.select("entry_id", "player_id", _action(), *result_cols)


def _action() -> Column:
    return col("_action").alias("action")


def _is_updated() -> Column:
    return col("_action") == UPDATED


def _report_columns(result_cols: Sequence[str]) -> list[Column]:
    return typed_columns(*result_cols, "note", computed=_is_updated())


def _replace(
    visited_df: DataFrame, result_cols: Sequence[str], condition: Column
) -> DataFrame:
    """Overwrite the results and note of matching rows, writing null for missing page values."""
    updates = {name: (condition, page_result(name)) for name in result_cols}
    return update_columns_where(
        visited_df, {**updates, "note": (condition, visit_note())}
    )


def _fetched_before(cutoff: str | None) -> Column:
    return (
        col("fetched_at") < lit(cutoff).cast("timestamp_ntz") if cutoff else lit(True)
    )


def _fill_unless_rate_limited(
    run: EnrichmentRun,
    careers_df: DataFrame,
    fetches: DataFrame,
    plan: DataFrame | None = None,
) -> Visited:
    progress = run.progress(page_readers.av_and_games)
    result = visit_due(
        careers_df, fetches, progress, is_pending(), stop_on_limit=False, plan=plan
    )
    return dataclasses.replace(
        result, rows=_replace(result.rows, AV_AND_GAMES, _is_updated())
    )


def _fill_pending(
    run: EnrichmentRun,
    careers_df: DataFrame,
    reader: PageReader,
    result_cols: Sequence[str],
) -> Visited:
    result = run.until_limit(careers_df, reader, is_pending())
    return dataclasses.replace(
        result, rows=_replace(result.rows, result_cols, _is_updated())
    )
