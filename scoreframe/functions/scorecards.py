"""Declarative labels and scores, and the library's built-in success definitions.

A rule references metrics by name and compiles to one Column expression, so it needs no shuffle.
``read`` maps a metric name to a numeric column and defaults to ``F.col``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, greatest, lit, when

from scoreframe.functions.numbers import count_true, zero_if_null, rounded_rate, total
from scoreframe.functions.text import as_column

MetricGetter = Callable[[str], Column]


@dataclass(frozen=True)
class MetricThreshold:
    """An inclusive minimum value for a metric."""

    metric: str
    at_least: float

    def met(self, read: MetricGetter = col) -> Column:
        """Check whether the threshold is met. Return false for a null metric."""
        return coalesce(read(self.metric) >= self.at_least, lit(False))


@dataclass(frozen=True)
class LabelRule:
    """A rule that requires at least ``min_hits`` thresholds in ``marks``, or one in ``any_of``."""

    marks: tuple[MetricThreshold, ...]
    min_hits: int
    any_of: tuple[MetricThreshold, ...] = ()

    def holds(self, read: MetricGetter = col) -> Column:
        """Evaluate the rule as a non-null boolean."""
        is_met = (
            count_true(threshold.met(read) for threshold in self.marks) >= self.min_hits
        )
        for threshold in self.any_of:
            is_met |= threshold.met(read)
        return is_met


@dataclass(frozen=True)
class ScoreTerm:
    """A weighted term of a score.

    With a ``threshold``, the term contributes ``weight`` if the metric meets it. Otherwise it
    contributes ``weight`` per ``unit`` of the metric, after capping the metric at ``cap``. A null
    metric contributes 0.
    """

    metric: str
    weight: float
    unit: float = 1
    cap: float | None = None
    threshold: float | None = None

    def scaled(self, read: MetricGetter = col) -> Column:
        """Return the term's scaled value before weighting."""
        if self.threshold is not None:
            return MetricThreshold(self.metric, self.threshold).met(read).cast("double")
        value = read(self.metric)
        if self.cap is not None:
            value = when(value > self.cap, self.cap).otherwise(value)
        return zero_if_null(value / self.unit)


def score(terms: Iterable[ScoreTerm], read: MetricGetter = col) -> Column:
    """Return the weighted sum of the terms as a non-null double."""
    return total(term.scaled(read) * term.weight for term in terms)


# Maps each per-game rate to the career total that is divided by games played.
RATE_TO_TOTAL_COLUMN = {
    "rec_per_game": "receptions",
    "yards_per_game": "receiving_yards",
    "td_per_game": "receiving_tds",
}

GAMES_PER_SEASON = 16
SEASON_YARDS_THRESHOLD = 1000
TOP_FANTASY_RANK = 30
FANTASY_POINTS_THRESHOLD = 180

# Thresholds for the three success labels.
AV_THRESHOLD = MetricThreshold("career_av", 40)
PRO_BOWL_THRESHOLD = MetricThreshold("pro_bowls", 2)
ALL_PRO_THRESHOLD = MetricThreshold("all_pros", 1)
YARD_SEASONS_THRESHOLD = MetricThreshold("yard_seasons", 2)
FINAL_LABEL = LabelRule(
    (
        MetricThreshold("rec_per_game", 4.5),
        MetricThreshold("yards_per_game", 55),
        MetricThreshold("td_per_game", 0.3),
    ),
    min_hits=2,
    any_of=(AV_THRESHOLD, PRO_BOWL_THRESHOLD),
)
STRICT_LABEL = LabelRule(
    (
        MetricThreshold("rec_per_game", 5.0),
        MetricThreshold("yards_per_game", 65),
        MetricThreshold("td_per_game", 0.4),
    ),
    min_hits=2,
)
CAREER_LABEL = LabelRule(
    (
        AV_THRESHOLD,
        MetricThreshold("games_played", 65),
        MetricThreshold("estimated_seasons", 5),
        PRO_BOWL_THRESHOLD,
        ALL_PRO_THRESHOLD,
        YARD_SEASONS_THRESHOLD,
    ),
    min_hits=2,
)

# The seven pass/fail criteria, keyed by flag column name.
CRITERIA = {
    "av_ok": AV_THRESHOLD,
    "games_ok": MetricThreshold("games_played", 80),
    "pro_bowls_ok": PRO_BOWL_THRESHOLD,
    "all_pro_ok": ALL_PRO_THRESHOLD,
    "opoy_ok": MetricThreshold("opoy", 1),
    "rank_ok": MetricThreshold("top_rank_seasons", 2),
    "points_ok": MetricThreshold("big_point_seasons", 2),
}

# Performance score weights. Each term's unit is the benchmark for an elite career.
PERFORMANCE_TERMS = {
    "scaled_rec_pg": ScoreTerm("rec_per_game", 0.2, unit=10),
    "scaled_yds_pg": ScoreTerm("yards_per_game", 0.3, unit=100),
    "scaled_td_pg": ScoreTerm("td_per_game", 0.2, unit=1),
    "scaled_av": ScoreTerm("career_av", 0.15, unit=120),
    "scaled_pb": ScoreTerm("pro_bowls", 0.1, unit=5),
    "scaled_ap": ScoreTerm("all_pros", 0.05, unit=3),
}

# Success score weights.
SUCCESS_TERMS = (
    ScoreTerm("career_av", 1.5),
    ScoreTerm("games_played", 0.4),
    ScoreTerm("estimated_seasons", 5),
    ScoreTerm("all_pros", 15),
    ScoreTerm("pro_bowls", 8),
    ScoreTerm("opoy", 15, threshold=1),
    ScoreTerm("yard_seasons", 10, threshold=2),
)

# Components of the capped score, totalling at most 118 points.
CAPPED_COMPONENTS = {
    "av_points": (ScoreTerm("career_av", 1, cap=40),),
    "games_points": (ScoreTerm("games_played", 0.5, cap=80),),
    "honour_points": (
        ScoreTerm("pro_bowls", 5, cap=2),
        ScoreTerm("all_pros", 10, threshold=1),
        ScoreTerm("opoy", 10, threshold=1),
    ),
    "fantasy_points": (
        ScoreTerm("top_rank_seasons", 2, cap=2),
        ScoreTerm("big_point_seasons", 2, cap=2),
    ),
}


def per_game_rates() -> dict[str, Column]:
    """Compute the three rounded per-game rates from the career total columns."""
    return {
        rate: rounded_rate(total_col, "games_played")
        for rate, total_col in RATE_TO_TOTAL_COLUMN.items()
    }


def final_label() -> Column:
    """Evaluate ``FINAL_LABEL``. Return null for players with no games, regardless of honours."""
    return when(col("games_played") > 0, FINAL_LABEL.holds())


def performance_score(read: MetricGetter = col) -> Column:
    """Compute the uncapped performance score; matching every elite benchmark scores 100."""
    return score(PERFORMANCE_TERMS.values(), read) * 100


def estimated_seasons(games: Column | str) -> Column:
    """Estimate seasons from games, rounding half to even: 0 for no games, otherwise at least 1."""
    games = as_column(games)
    seasons = greatest(bround(games / GAMES_PER_SEASON), lit(1))
    return when(games != 0, seasons).otherwise(0).cast("bigint")
