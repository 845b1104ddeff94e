"""SQL equivalents of the ``scoring`` jobs that do not read pages."""

from scoreframe.functions.sql_terms import number
from scoreframe.functions.sql_terms import number_or_zero as figure
from scoreframe.sources.schemas import STAT_COLUMNS

PERFORMANCE_SCORES = f"""
SELECT entry_id, player_id, {figure("rec_per_game")} / 10 AS scaled_rec_pg,
    {figure("yards_per_game")} / 100 AS scaled_yds_pg, {figure("td_per_game")} AS scaled_td_pg,
    {figure("career_av")} / 120 AS scaled_av, {figure("pro_bowls")} / 5 AS scaled_pb,
    {figure("all_pros")} / 3 AS scaled_ap,
    100 * (0.2 * scaled_rec_pg + 0.3 * scaled_yds_pg + 0.2 * scaled_td_pg + 0.15 * scaled_av
        + 0.1 * scaled_pb + 0.05 * scaled_ap) AS performance_score
FROM saved_careers
"""

CLASS_LEADERBOARD = f"""
WITH players AS (
    SELECT draft_year, entry_id, player_id, round(performance_score, 6) AS score
    FROM ({PERFORMANCE_SCORES}) JOIN saved_careers USING (entry_id, player_id)
    QUALIFY row_number() OVER (
        PARTITION BY draft_year, player_id ORDER BY score DESC, entry_id) = 1)
SELECT draft_year,
    (row_number() OVER (PARTITION BY draft_year ORDER BY score DESC, entry_id))::INT AS place,
    entry_id, player_id, score AS performance_score
FROM players QUALIFY place <= 10
"""

FANTASY_SEASON_RANKS = """
WITH newest AS (
    SELECT * FROM fantasy_seasons WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_id, season, player_id ORDER BY record_id DESC) = 1)
SELECT league_id, season, player_id, points,
    (rank() OVER (PARTITION BY league_id, season ORDER BY points DESC))::INT AS wr_rank,
    wr_rank <= 30 AS top_30, points >= 180 AS reaches_180
FROM newest WHERE pos = 'WR' AND isfinite(points)
"""

_WITH_FANTASY = f"""
saved_careers LEFT JOIN (
    SELECT league_id, player_id, count(*) FILTER (top_30) AS top,
        count(*) FILTER (reaches_180) AS big
    FROM ({FANTASY_SEASON_RANKS}) GROUP BY league_id, player_id) USING (league_id, player_id)
"""

PASS_FAIL_CRITERIA = f"""
SELECT entry_id, {figure("career_av")} >= 40 AS av_ok, {figure("games_played")} >= 80 AS games_ok,
    {figure("pro_bowls")} >= 2 AS pro_bowls_ok, {figure("all_pros")} >= 1 AS all_pro_ok,
    opoy IS TRUE AS opoy_ok, coalesce(top, 0) >= 2 AS rank_ok, coalesce(big, 0) >= 2 AS points_ok,
    av_ok::INT + games_ok::INT + pro_bowls_ok::INT + all_pro_ok::INT + opoy_ok::INT + rank_ok::INT
        + points_ok::INT AS criteria_met
FROM {_WITH_FANTASY}
"""

CAPPED_WEIGHTED_SCORE = f"""
SELECT entry_id, least({figure("career_av")}, 40) AS av_points,
    least({figure("games_played")} / 2, 40) AS games_points,
    least(5 * {figure("pro_bowls")}, 10) + if({figure("all_pros")} >= 1, 10, 0) + if(opoy, 10, 0)
        AS honour_points,
    (least(2 * coalesce(top, 0), 4) + least(2 * coalesce(big, 0), 4))::DOUBLE AS fantasy_points,
    av_points + games_points + honour_points + fantasy_points AS weighted_score
FROM {_WITH_FANTASY}
"""

_STAT_MAP_ENTRIES = ", ".join(f"'{name}': {number(name)}" for name in STAT_COLUMNS)

CUSTOM_SCORECARDS = f"""
WITH inputs AS (
    SELECT entry_id, MAP {{{_STAT_MAP_ENTRIES}}} AS figures,
        unnest((SELECT list(score_terms) FROM score_terms), recursive := true)
    FROM saved_careers)
SELECT entry_id, scorecard,
    sum(CASE WHEN figures[metric] IS NULL OR NOT isfinite(weight) THEN 0
        WHEN isfinite(threshold) THEN if(figures[metric] >= threshold, weight, 0)
        WHEN isfinite(cap) THEN weight * least(figures[metric], cap)
        ELSE weight * figures[metric] END) AS score,
    count(*) FILTER (figures[metric] IS NULL) AS terms_missing
FROM inputs GROUP BY entry_id, scorecard
"""
