"""Batch SQL equivalents of the ``careers`` streaming jobs that do not parse pages."""

from scoreframe.functions.sql_terms import truncated_sum
from scoreframe.plans.seasons_sql import SHEETS_CTE
from scoreframe.plans.snapshots_sql import UPDATES_CTE

LIVE_STATS = f"{UPDATES_CTE} SELECT * FROM latest_values"

LIVE_TOTALS = f"""{SHEETS_CTE}
SELECT player_id, capture_id, count(season) AS season_count, {truncated_sum("av")} AS career_av,
    {truncated_sum("g")} AS games_played, {truncated_sum("rec_yds")} AS receiving_yards
FROM careers GROUP BY player_id, capture_id
"""
