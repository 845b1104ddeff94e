"""SQL equivalents of the ``seasons`` jobs."""

from scoreframe.functions.sql_terms import (
    number,
    count_occurrences,
    rounded_rate,
    trim,
    whole,
    truncated_sum,
)

SHEETS_CTE = """
WITH players AS (
    SELECT player_id, capture_id FROM season_rows
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY captured_at DESC, capture_id DESC) = 1),
sheet AS (SELECT DISTINCT * FROM season_rows JOIN players USING (player_id, capture_id)),
years AS (SELECT * FROM sheet WHERE regexp_full_match(season, '[0-9]{4}')),
kept AS (
    SELECT * FROM years
    QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY row_idx) = 1),
careers AS (SELECT * FROM players LEFT JOIN kept USING (player_id, capture_id))
"""

SEASON_CLEAN = f"""{SHEETS_CTE}
SELECT player_id, season::INT AS season, capture_id, row_idx, team, {whole("g")} AS g,
    {whole("rec")} AS rec, {whole("rec_yds")} AS rec_yds, {whole("rec_td")} AS rec_td,
    {whole("av")} AS av
FROM kept
"""

CAREER_ROLLUP = f"""{SHEETS_CTE}
SELECT player_id,
    coalesce(list(season::INT ORDER BY season) FILTER (season IS NOT NULL), []) AS seasons,
    count(season) AS season_count, {truncated_sum("av")} AS career_av,
    coalesce(career_av, 0) AS av_or_zero, {truncated_sum("g")} AS games_played,
    {truncated_sum("rec")} AS receptions, {truncated_sum("rec_yds")} AS receiving_yards,
    {truncated_sum("rec_td")} AS receiving_tds,
    if(career_av IS NULL AND games_played IS NULL,
        'No valid data (e.g. opt out, suspension)', 'Success') AS note
FROM careers GROUP BY player_id
"""

AWARD_COUNTS = f"""{SHEETS_CTE}
SELECT player_id, sum({count_occurrences("awards", "PB")})::BIGINT AS pro_bowls,
    sum({count_occurrences("awards", "AP-1")} + {count_occurrences("awards", "AP-2")})::BIGINT AS all_pros,
    sum({count_occurrences("awards", "OPoY")}) > 0 AS opoy
FROM careers GROUP BY player_id
"""

PER_GAME_LABELS = f"""{SHEETS_CTE},
totals AS (
    SELECT player_id, coalesce({truncated_sum("g")}, 0) AS games_played,
        coalesce({truncated_sum("rec")}, 0) AS catches, coalesce({truncated_sum("rec_yds")}, 0) AS yards,
        coalesce({truncated_sum("rec_td")}, 0) AS tds, coalesce({truncated_sum("av")}, 0) AS career_av,
        sum({count_occurrences("awards", "PB")}) AS pro_bowls
    FROM careers GROUP BY player_id)
SELECT player_id, games_played, {rounded_rate("catches", "games_played")} AS rec_per_game,
    {rounded_rate("yards", "games_played")} AS yards_per_game,
    {rounded_rate("tds", "games_played")} AS td_per_game,
    CASE WHEN games_played > 0 THEN career_av >= 40 OR pro_bowls >= 2
        OR (rec_per_game >= 4.5)::INT + (yards_per_game >= 55)::INT + (td_per_game >= 0.3)::INT >= 2
    END AS final_label,
    coalesce((rec_per_game >= 5)::INT + (yards_per_game >= 65)::INT
        + (td_per_game >= 0.4)::INT >= 2, false) AS strict_label
FROM totals
"""

_RULE_ROWS = {
    "not_career": "(SELECT * FROM sheet WHERE season IS DISTINCT FROM 'Career')",
    "year_rows": "years",
    "first_per_season": "kept",
}
ROLLUP_RULE_CONTRAST = SHEETS_CTE + "UNION ALL".join(f"""
SELECT player_id, '{rule}' AS rule, count(row_idx) AS rows_used,
    {truncated_sum("g")} AS games_played, {truncated_sum("av")} AS career_av
FROM players LEFT JOIN {relation} USING (player_id) GROUP BY player_id
""" for rule, relation in _RULE_ROWS.items())

THOUSAND_YARD_SEASONS = f"""{SHEETS_CTE},
big AS (SELECT player_id, count(*) AS n FROM years WHERE {number("rec_yds")} >= 1000 GROUP BY ALL)
SELECT player_id, coalesce(max(n), 0) AS all_rows,
    count(*) FILTER ({number("rec_yds")} >= 1000) AS first_rows, all_rows >= 2 AS earns_bonus,
    max({whole("rec_yds")}) AS best_yards
FROM careers LEFT JOIN big USING (player_id) GROUP BY player_id
"""

CAREER_TOTAL_ROW = f"""{SHEETS_CTE},
labelled AS (
    SELECT * FROM sheet WHERE season = 'Career'
    QUALIFY row_idx = min(row_idx) OVER (PARTITION BY player_id)),
closing AS (
    SELECT * FROM sheet
    QUALIFY row_idx = max(row_idx) OVER (PARTITION BY player_id)
        AND (season IS NULL OR lower({trim("season")}) = 'career'))
SELECT player_id, l.row_idx AS labelled_row_idx, {whole("l.g")} AS labelled_games,
    {whole("l.av")} AS labelled_av, c.row_idx AS final_row_idx, {whole("c.g")} AS final_games,
    {whole("c.av")} AS final_av
FROM players LEFT JOIN labelled l USING (player_id) LEFT JOIN closing c USING (player_id)
"""

SHEET_TAIL_ROWS = f"""{SHEETS_CTE}
SELECT player_id, (row_number() OVER (PARTITION BY player_id ORDER BY row_idx DESC))::INT
    AS from_end, row_idx, season, team, g, av
FROM sheet QUALIFY from_end <= 3
"""

CAREER_TRAJECTORY = f"""{SHEETS_CTE},
running AS (
    SELECT player_id, season::INT AS season, (row_number() OVER so_far)::INT AS season_no,
        coalesce({truncated_sum("av", "OVER so_far")}, 0) AS av_to_date,
        coalesce({truncated_sum("g", "OVER so_far")}, 0) AS games_to_date,
        coalesce({truncated_sum("rec_yds", "OVER recent")}, 0) AS yards_three_years
    FROM kept
    WINDOW so_far AS (PARTITION BY player_id ORDER BY season::INT),
        recent AS (PARTITION BY player_id ORDER BY season::INT RANGE 2 PRECEDING))
SELECT *, season IS NOT DISTINCT FROM
    min(season) FILTER (av_to_date >= 40) OVER (PARTITION BY player_id) AS reaches_mark
FROM running
"""

SEASON_RESTATEMENTS = f"""
WITH pairs AS (
    SELECT player_id, capture_id, lag(capture_id) OVER (
        PARTITION BY player_id ORDER BY max(captured_at), capture_id) AS previous_capture_id
    FROM season_rows GROUP BY player_id, capture_id QUALIFY previous_capture_id IS NOT NULL),
kept AS (
    SELECT player_id AS player, capture_id AS capture, season::INT AS season,
        {whole("rec")} AS rec, {whole("rec_yds")} AS yards, {whole("av")} AS av
    FROM season_rows r WHERE regexp_full_match(r.season, '[0-9]{{4}}')
    QUALIFY row_number() OVER (PARTITION BY player_id, capture_id, r.season ORDER BY row_idx) = 1),
older AS (SELECT * FROM pairs JOIN kept ON player = player_id AND capture = previous_capture_id),
newer AS (SELECT * FROM pairs JOIN kept ON player = player_id AND capture = capture_id)
SELECT player_id, capture_id, season, previous_capture_id,
    CASE WHEN o.capture IS NULL THEN 'added' WHEN n.capture IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.yards AS old_yards, n.yards AS new_yards, o.av AS old_av, n.av AS new_av
FROM older o FULL JOIN newer n USING (player_id, capture_id, previous_capture_id, season)
WHERE change <> 'changed' OR [o.rec, o.yards, o.av] IS DISTINCT FROM [n.rec, n.yards, n.av]
"""
