"""Jobs that score saved careers with built-in or user-defined scorecards."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from scoreframe.functions import scorecards
from scoreframe.functions.honours import award_tokens
from scoreframe.functions.numbers import (
    count_true,
    finite_or_null,
    number,
    zero_if_null,
    total,
    whole,
)
from scoreframe.functions.scorecards import performance_score, score
from scoreframe.operators import fantasy, page_readers
from scoreframe.operators.columns import named, explode_records
from scoreframe.operators.enrichment import UPDATED, page_result
from scoreframe.operators.enrichment_run import EnrichmentRun
from scoreframe.operators.keyed import first_per_key, lookup, top_per_key
from scoreframe.operators.progress import PAGES_PER_BATCH
from scoreframe.operators.working_table import WorkingTable, read_careers
from scoreframe.sources.formats import CSV
from scoreframe.sources.inputs import read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import STAT_COLUMNS

log = logging.getLogger(__name__)


def performance_score_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
) -> DataFrame:
    """Score every career on per-game rates, AV and honours, and write ``performance_scores``."""
    working_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    score_cols = performance_columns()
    scored_df = working_table.read().withColumns(score_cols)
    OutputFolder(spark, out_dir).table("performance_scores").publish(
        scored_df, CSV, complete=working_table.complete
    )
    return scored_df.select("entry_id", "player_id", *score_cols)


def performance_columns() -> dict[str, Column]:
    """Return column expressions for the six scaled metrics and the resulting performance score."""
    scaled_cols = {
        name: term.scaled(number) for name, term in scorecards.PERFORMANCE_TERMS.items()
    }
    return {**scaled_cols, "performance_score": performance_score(number)}


def success_score_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
    pages_per_batch: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Score and label careers on AV, games, awards and 1000-yard seasons from player pages.

    Rows are scored in roster order up to the first rate limit and written as ``success_scores``.
    Nothing is written if no row was scored.
    """
    run = EnrichmentRun(spark, data_dir, out_dir, careers, pages_per_batch)
    result = run.until_limit(run.start.read(), page_readers.yard_seasons, lit(True))
    games = whole("games_played")
    metrics = {
        "career_av": whole("career_av"),
        "games_played": games,
        "yard_seasons": zero_if_null(page_result("yard_seasons")),
        "estimated_seasons": scorecards.estimated_seasons(games),
        **{
            name: count.cast("bigint") for name, count in award_tokens("awards").items()
        },
    }
    score_cols = {
        "yard_seasons": metrics["yard_seasons"],
        "estimated_seasons": metrics["estimated_seasons"],
        "success_score": score(scorecards.SUCCESS_TERMS, metrics.get),
        "successful": scorecards.CAREER_LABEL.holds(metrics.get).cast("int"),
    }
    scored_df = result.rows.filter(col("_action") == UPDATED).withColumns(score_cols)
    if result.any_updated:
        scored_df = run.save(
            scored_df, result.complete and run.start.complete, "success_scores"
        )
    else:
        log.warning("No row was scored, so nothing is written")
    return scored_df.select("entry_id", *score_cols)


def fantasy_season_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank receivers within each league and season by their corrected fantasy points."""
    seasons_df = fantasy.get_latest_receiver_seasons(
        read_table(spark, data_dir, "fantasy_seasons")
    )
    return fantasy.with_rank(seasons_df).withColumns(
        {
            "top_30": col("wr_rank") <= scorecards.TOP_FANTASY_RANK,
            "reaches_180": col("points") >= scorecards.FANTASY_POINTS_THRESHOLD,
        }
    )


def pass_fail_criteria(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Evaluate the seven pass/fail criteria for every career and count how many are met."""
    flags = {name: criterion.met() for name, criterion in scorecards.CRITERIA.items()}
    flags_df = _with_fantasy(spark, data_dir, careers).select("entry_id", *named(flags))
    return flags_df.withColumn("criteria_met", count_true(col(name) for name in flags))


def capped_weighted_score(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Score every career out of 118 points by summing four capped components."""
    components = {
        name: score(terms) for name, terms in scorecards.CAPPED_COMPONENTS.items()
    }
    scored_df = _with_fantasy(spark, data_dir, careers).select(
        "entry_id", *named(components)
    )
    return scored_df.withColumn(
        "weighted_score", total(col(name) for name in components)
    )


def _with_fantasy(spark: SparkSession, data_dir: str, careers: str | None) -> DataFrame:
    join_keys = ["league_id", "player_id"]
    stats_df = read_careers(spark, data_dir, careers).select(
        "entry_id",
        *join_keys,
        *[number(name).alias(name) for name in STAT_COLUMNS],
        col("opoy").cast("int"),
    )
    seasons_df = fantasy.get_latest_receiver_seasons(
        read_table(spark, data_dir, "fantasy_seasons")
    )
    return lookup(stats_df, fantasy.count_strong_seasons(seasons_df), join_keys)


def class_leaderboard(
    spark: SparkSession, data_dir: str, *, careers: str | None = None, places: int = 10
) -> DataFrame:
    """Return the top players per draft class by performance score, deduplicated by player."""
    return leaderboard(read_careers(spark, data_dir, careers), places)


def leaderboard(careers: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` players per draft class from a DataFrame of saved careers."""
    # Round so that scores differing only by floating-point noise are treated as ties.
    rounded_score = F.round(performance_score(number), 6).alias("performance_score")
    identified_df = careers.filter(isnotnull("player_id"))
    scored_df = identified_df.select(
        "draft_year", "entry_id", "player_id", rounded_score
    )
    order_by = [-col("performance_score"), "entry_id"]
    deduplicated_df = first_per_key(scored_df, ["draft_year", "player_id"], order_by)
    return top_per_key(deduplicated_df, ["draft_year"], order_by, places).select(
        "draft_year", "place", "entry_id", "player_id", "performance_score"
    )


def custom_scorecards(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Score every career with each scorecard in ``score_terms``; add rows there to define more."""
    terms_df = read_table(spark, data_dir, "score_terms").withColumns(
        {name: finite_or_null(name) for name in ("threshold", "cap", "weight")}
    )
    # Terms with an unknown metric join to a null placeholder record added for each career.
    unknown_metric = ""
    metric_records = [
        {"metric": lit(name), "input": number(name)} for name in STAT_COLUMNS
    ]
    metric_records.append(
        {"metric": lit(unknown_metric), "input": lit(None).cast("double")}
    )
    metric = when(col("metric").isin(*STAT_COLUMNS), col("metric")).otherwise(
        unknown_metric
    )
    value = col("input")
    threshold = col("threshold")
    cap = col("cap")
    term_value = (
        when(threshold.isNotNull(), (value >= threshold).cast("double"))
        .when(value > cap, cap)
        .otherwise(value)
    )
    return (
        read_careers(spark, data_dir, careers)
        .select("entry_id", explode_records(metric_records))
        .join(terms_df.withColumn("metric", metric), "metric")
        .groupBy("entry_id", "scorecard")
        .agg(
            F.sum(zero_if_null(term_value * col("weight"))).alias("score"),
            count_if(value.isNull()).alias("terms_missing"),
        )
    )
