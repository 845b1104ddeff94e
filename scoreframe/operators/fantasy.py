"""Select receivers' fantasy seasons and rank them within each league."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from scoreframe.functions.numbers import finite_or_null
from scoreframe.functions.scorecards import FANTASY_POINTS_THRESHOLD, TOP_FANTASY_RANK
from scoreframe.operators.draft_lists import RECEIVER_POSITION
from scoreframe.operators.keyed import last_per_key, lookup, top_per_key
from scoreframe.operators.ordering import with_preceding_sums

LEAGUE_SEASON_KEYS = ("league_id", "season")


def get_latest_receiver_seasons(records: DataFrame) -> DataFrame:
    """Take the latest record per league, season and player; keep receivers with finite points."""
    keys = [*LEAGUE_SEASON_KEYS, "player_id"]
    latest = last_per_key(records.dropna(subset="player_id"), keys, ["record_id"])
    is_eligible = (col("pos") == RECEIVER_POSITION) & finite_or_null(
        "points"
    ).isNotNull()
    return latest.filter(is_eligible).select(*keys, "points")


def with_rank(seasons: DataFrame) -> DataFrame:
    """Add ``wr_rank`` within league and season; ties share a rank and leave a gap."""
    rank_keys = [*LEAGUE_SEASON_KEYS, "points"]
    score_counts = seasons.groupBy(*rank_keys).count()
    preceding_counts = with_preceding_sums(
        score_counts, LEAGUE_SEASON_KEYS, [desc("points")], {"ahead": col("count")}
    )
    ranks = preceding_counts.select(
        *rank_keys, (col("ahead") + 1).cast("int").alias("wr_rank")
    )
    return lookup(seasons, ranks, rank_keys)


def count_strong_seasons(seasons: DataFrame) -> DataFrame:
    """Count ``top_rank_seasons`` and ``big_point_seasons`` per league and player.

    A season is in the top n if and only if it has at least as many points as the nth best, so a
    full ranking of each league is unnecessary.
    """
    points = seasons.select(*LEAGUE_SEASON_KEYS, "points")
    top_scores = top_per_key(
        points, LEAGUE_SEASON_KEYS, [desc("points")], TOP_FANTASY_RANK
    )
    cutoffs = top_scores.groupBy(*LEAGUE_SEASON_KEYS).agg(
        F.min("points").alias("cutoff")
    )
    return (
        lookup(seasons, cutoffs, LEAGUE_SEASON_KEYS)
        .groupBy("league_id", "player_id")
        .agg(
            count_if(col("points") >= col("cutoff")).alias("top_rank_seasons"),
            count_if(col("points") >= FANTASY_POINTS_THRESHOLD).alias(
                "big_point_seasons"
            ),
        )
    )
