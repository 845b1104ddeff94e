"""Build the roster of drafted receivers from stored draft pages and compute their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from scoreframe.functions.scorecards import performance_score
from scoreframe.operators import draft_lists
from scoreframe.operators.draft_lists import DRAFT_KEYS, FIRST_YEAR, LAST_YEAR
from scoreframe.operators.enrichment import (
    VISIT_COLUMNS,
    page_result,
    visit_all,
    visit_note,
    was_limited,
)
from scoreframe.operators.ordering import with_ordinal
from scoreframe.operators.page_readers import career_summary, request_error
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import (
    compute_fingerprints,
    read_table,
    read_table_or_empty,
)
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import RESULT_COLUMNS
from scoreframe.sources.workspace import materialize


def draft_roster_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the roster of drafted receivers from the latest page of each league's draft.

    Writes ``draft_roster``, ``skipped_drafts`` (each skipped draft and the reason) and
    ``receivers_per_year`` (receiver counts per year, plus a grand total).
    """
    output = OutputFolder(spark, out_dir)
    draft_pages = read_table(spark, data_dir, "draft_pages")
    latest_drafts = materialize(
        draft_lists.get_latest_draft_lists(draft_pages, first_year, last_year)
    )
    roster = draft_lists.explode_receivers(latest_drafts)
    output.table("draft_roster").publish(roster, CSV)

    coverage = draft_lists.compute_draft_coverage(
        draft_pages, latest_drafts, first_year, last_year
    )
    skipped = coverage.filter(col("outcome") != draft_lists.OUTCOME_READ)
    output.table("skipped_drafts").publish(skipped.select(*DRAFT_KEYS, "outcome"), CSV)
    year_label = coalesce(col("draft_year").cast("string"), lit("all"))
    counts = roster.rollup("draft_year").agg(count("*").alias("receivers"))
    output.table("receivers_per_year").publish(
        counts.withColumn("draft_year", year_label), CSV
    )
    return roster


def draft_year_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Report whether each league and year's draft could be parsed, and what was extracted."""
    draft_pages = read_table(spark, data_dir, "draft_pages")
    latest_drafts = draft_lists.get_latest_draft_lists(
        draft_pages, first_year, last_year
    )
    return draft_lists.compute_draft_coverage(
        draft_pages, latest_drafts, first_year, last_year
    )


def draft_roster_recover_hidden(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Build the roster, falling back to hidden tables and older pages when the latest page fails.

    Overwrites only the given years in ``recovered_roster``; other years are preserved.
    """
    draft_pages = read_table(spark, data_dir, "draft_pages")
    roster = draft_lists.recover_receivers(draft_pages, first_year, last_year)
    table = OutputFolder(spark, out_dir).table("recovered_roster")
    if table.newest():
        other_years = table.read().filter(
            ~col("draft_year").between(first_year, last_year)
        )
        roster = roster.unionByName(other_years)
    return table.publish(roster).select(
        *DRAFT_KEYS,
        "row_no",
        "listing_id",
        "origin",
        "player",
        "player_id",
        "pick",
        "draft_round",
    )


def roster_extend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Append the receivers from drafts that are not yet in the roster.

    New rows get sequential entry ids ordered by league, year and row. Writes ``roster``, which the
    enrichment jobs accept as input. Later runs append to that table, so ids are stable.
    """
    table = OutputFolder(spark, out_dir).table("roster")
    roster = (
        table.read()
        if table.newest()
        else read_table_or_empty(spark, data_dir, "roster")
    )
    draft_pages = read_table(spark, data_dir, "draft_pages")
    latest_drafts = draft_lists.get_latest_draft_lists(
        draft_pages, first_year, last_year
    )
    new_drafts = latest_drafts.join(
        roster.select(*DRAFT_KEYS).distinct(), list(DRAFT_KEYS), "left_anti"
    )
    new_entries, _ = with_ordinal(
        materialize(draft_lists.explode_receivers(new_drafts)), [*DRAFT_KEYS, "row_no"]
    )
    max_entry_id = roster.agg(F.max("entry_id")).first()[0] or 0
    new_entries = new_entries.withColumn("entry_id", col("ordinal") + max_entry_id + 1)
    return table.publish(roster.unionByName(new_entries.select(roster.columns)))


def draft_to_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Run the end-to-end pipeline: build the roster, add career stats and compute scores.

    Each stage checkpoints to a table (``stage_roster``, ``stage_careers``, ``stage_scores``) that
    the next reads. A rerun in the same ``out_dir`` skips completed stages with unchanged inputs.
    """
    output = OutputFolder(spark, out_dir)
    draft_pages = read_table(spark, data_dir, "draft_pages")
    fetches = read_table(spark, data_dir, "player_fetches")
    year_range = [first_year, last_year]
    fingerprints = compute_fingerprints(
        spark, data_dir, "draft_pages", "player_fetches"
    )

    roster = output.table("stage_roster").publish_once(
        lambda: draft_lists.explode_receivers(
            draft_lists.get_latest_draft_lists(draft_pages, *year_range)
        ),
        inputs=fingerprints[:1],
        years=year_range,
    )
    careers = output.table("stage_careers").publish_once(
        lambda: _with_career_stats(roster, fetches),
        inputs=fingerprints,
        years=year_range,
    )
    scores = output.table("stage_scores").publish_once(
        lambda: careers.withColumn("performance_score", performance_score()),
        inputs=fingerprints,
        years=year_range,
    )
    return scores.select(
        *DRAFT_KEYS,
        "row_no",
        "player_id",
        "pick",
        "career_av",
        "games_played",
        "successful",
        "note",
        "performance_score",
    )


def _with_career_stats(roster: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add each player's career stats. Rate-limited rows stay null and do not block other rows."""
    result_columns = {name: page_result(name) for name in RESULT_COLUMNS}
    result_columns["note"] = when(~was_limited(), visit_note(request_error))
    page_results = visit_all(
        roster, fetches, career_summary, row_id=struct(*DRAFT_KEYS, "row_no")
    )
    return page_results.withColumns(result_columns).drop(*VISIT_COLUMNS)
