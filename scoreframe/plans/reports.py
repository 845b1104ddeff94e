"""End-to-end pipelines from stored pages to reports."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, inline, isnotnull, lit, struct, when

from scoreframe.functions import scorecards
from scoreframe.functions.honours import HONOURS
from scoreframe.functions.numbers import count_true, zero_if_null, total
from scoreframe.operators import fantasy
from scoreframe.operators.enrichment import (
    VISIT_COLUMNS,
    page_result,
    unreadable,
    visit_all,
)
from scoreframe.operators.enrichment_run import EnrichmentRun
from scoreframe.operators.keyed import salted_lookup
from scoreframe.operators.page_readers import AV_AND_GAMES, career_with_fantasy
from scoreframe.operators.progress import PAGES_PER_BATCH
from scoreframe.operators.working_table import (
    CAREERS,
    WorkingTable,
    read_roster,
    read_full_roster,
)
from scoreframe.plans.resume import refresh_all, refresh_report
from scoreframe.plans.roster import fetch_manifest
from scoreframe.plans.scoring import leaderboard, performance_columns
from scoreframe.sources.files import fingerprint
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import (
    compute_fingerprints,
    resolve_table_location,
    read_table,
)
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize


def refresh_to_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
    careers: str | None = None,
    places: int = 10,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Refresh the careers from their pages, then score them, rank them and plan the next crawl.

    Writes ``careers`` and ``refresh_actions``, then derives ``performance_scores``,
    ``class_leaderboard`` and ``fetch_manifest`` from ``careers``. If a rate limit stopped the
    refresh, all outputs are marked incomplete. A restart in the same ``out_dir`` skips stages
    whose input is unchanged.
    """
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    actions_df = _refresh_once(
        run, compute_fingerprints(spark, data_dir, "player_fetches")
    )
    working_table = WorkingTable.find(spark, data_dir, out_dir=run.output.location)
    careers_df = working_table.read()
    metadata = {"of": working_table.files, "complete": working_table.complete}

    scores_df = run.output.table("performance_scores").publish_once(
        lambda: careers_df.withColumns(performance_columns()), CSV, **metadata
    )
    leaderboard_df = run.output.table("class_leaderboard").publish_once(
        lambda: leaderboard(careers_df, places), places=places, **metadata
    )
    manifest_df = run.output.table("fetch_manifest").publish_once(
        lambda: fetch_manifest(read_roster(spark, data_dir, roster), careers_df),
        roster=fingerprint(
            spark, str(roster or resolve_table_location(spark, data_dir, "roster"))
        ),
        **metadata,
    )

    scored_df = actions_df.join(
        scores_df.select("entry_id", "draft_year", "performance_score"), "entry_id"
    )
    ranked_df = scored_df.join(
        leaderboard_df.select("entry_id", "place"), "entry_id", "left"
    )
    reasons_df = manifest_df.select("player_id", col("reason").alias("fetch_reason"))
    return salted_lookup(ranked_df, reasons_df, ["player_id"], "entry_id").select(
        "entry_id",
        "player_id",
        "draft_year",
        "action",
        "career_av",
        "successful",
        "performance_score",
        "place",
        "fetch_reason",
        lit(working_table.complete).alias("complete"),
    )


def _refresh_once(run: EnrichmentRun, log_fingerprints: list[str]) -> DataFrame:
    """Refresh the careers idempotently and return the refresh report.

    Reuses the previous report if the fetch log is unchanged and the input table is either the
    input or the output of the previous refresh.
    """
    input_fingerprint = run.start.fingerprint()
    actions_table = run.output.table("refresh_actions")
    latest_version = run.output.table(CAREERS).newest()
    if latest_version and latest_version.facts.get("log") == log_fingerprints:
        if (
            latest_version.path == run.start.files
            or latest_version.facts["start"] == input_fingerprint
        ):
            return actions_table.read(
                actions_table.versions_with(**latest_version.facts)[:1]
            )
    result = refresh_all(run, run.start.read())
    metadata = {
        "complete": result.complete,
        "log": log_fingerprints,
        "start": input_fingerprint,
    }
    report_df = actions_table.publish(refresh_report(result), **metadata)
    run.save(result.rows, **metadata)
    return report_df


def pages_to_success_criteria(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
    per_reception: float = 0.5,
    per_yard: float = 0.1,
    per_touchdown: float = 6.0,
) -> DataFrame:
    """Evaluate the pass/fail criteria and capped score for each roster row using only its page.

    Fantasy points are computed from the page's seasons, so a league needs no fantasy feed. Writes
    the points and ranks to ``page_fantasy_seasons``, the scored roster to ``success_criteria``,
    and the pages that could not be read to ``unreadable_pages``.
    """
    weights = {"rec": per_reception, "rec_yds": per_yard, "rush_yds": per_yard}
    weights |= {"rec_td": per_touchdown, "rush_td": per_touchdown}
    reader = partial(
        career_with_fantasy, points={k: Decimal(str(v)) for k, v in weights.items()}
    )
    fetches = read_table(spark, data_dir, "player_fetches")
    output = OutputFolder(spark, out_dir)
    visited_df = materialize(
        visit_all(read_full_roster(spark, data_dir, roster), fetches, reader)
    )
    output.table("unreadable_pages").publish(unreadable(visited_df), CSV)

    player_keys = ["league_id", "player_id"]
    seasons_df = materialize(
        visited_df.select(*player_keys, inline(page_result("seasons"))).distinct()
    )
    ranked_df = output.table("page_fantasy_seasons").publish(
        fantasy.with_rank(seasons_df)
    )
    counts = struct(
        count_if(col("wr_rank") <= scorecards.TOP_FANTASY_RANK).alias(
            "top_rank_seasons"
        ),
        count_if(col("points") >= scorecards.FANTASY_POINTS_THRESHOLD).alias(
            "big_point_seasons"
        ),
    )
    season_counts_df = ranked_df.groupBy(*player_keys).agg(counts.alias("_strong"))

    def get_stat(name: str) -> Column:
        if name in (*AV_AND_GAMES, *HONOURS):
            return page_result(name).cast("bigint")
        return zero_if_null(col("_strong")[name])

    result_cols = {
        **{name: page_result(name) for name in (*AV_AND_GAMES, *HONOURS)},
        "top_30_seasons": get_stat("top_rank_seasons"),
        "seasons_180": get_stat("big_point_seasons"),
        "criteria_met": count_true(
            criterion.met(get_stat) for criterion in scorecards.CRITERIA.values()
        ),
        "weighted_score": total(
            scorecards.score(terms, get_stat)
            for terms in scorecards.CAPPED_COMPONENTS.values()
        ),
    }
    scored_df = salted_lookup(
        visited_df, season_counts_df, player_keys, "entry_id"
    ).withColumns(
        {name: when(isnotnull("_page"), value) for name, value in result_cols.items()}
    )
    published_df = output.table("success_criteria").publish(
        scored_df.drop("_strong", *VISIT_COLUMNS), CSV
    )
    return published_df.select("entry_id", *result_cols)
