"""Plain SQL equivalents of the jobs in ``roster``."""

from scoreframe.functions.sql_terms import ROSTER_ORDER, is_missing, trim
from scoreframe.sources.schemas import SCHEMAS

ROSTER_PROFILE = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, {position} AS position, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count
FROM roster
""" for position, name in enumerate(SCHEMAS["roster"].names))

ROSTER_HEAD_TAIL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY {ROSTER_ORDER}) AS n, count(*) OVER () AS size
    FROM roster)
SELECT 'head' AS side, n::INT AS place, entry_id, draft_year, pick, player, player_id
FROM numbered WHERE n <= 10
UNION ALL
SELECT 'tail', (size - n + 1)::INT, entry_id, draft_year, pick, player, player_id
FROM numbered WHERE size - n < 3
"""

ROSTER_VALIDATION = f"""
SELECT entry_id, 'no_id' AS problem, NULL::BIGINT AS first_entry_id
FROM roster WHERE {is_missing("player_id")}
UNION ALL SELECT entry_id, 'no_name', NULL FROM roster WHERE {is_missing("player")}
UNION ALL SELECT entry_id, 'no_college', NULL FROM roster WHERE {is_missing("college")}
UNION ALL SELECT entry_id, 'no_team', NULL FROM roster WHERE {is_missing("team")}
UNION ALL SELECT entry_id, 'no_pick', NULL FROM roster WHERE pick IS NULL OR pick < 1
UNION ALL
SELECT entry_id, 'repeated_id',
    first_value(entry_id) OVER (PARTITION BY player_id ORDER BY {ROSTER_ORDER}) AS earliest
FROM roster WHERE NOT {is_missing("player_id")} QUALIFY earliest <> entry_id
UNION ALL
SELECT entry_id, 'repeated_pick',
    min(entry_id) OVER (PARTITION BY league_id, draft_year, pick) AS earliest
FROM roster WHERE pick IS NOT NULL QUALIFY earliest <> entry_id
"""

CHECKPOINT_BATCHES = f"""
WITH numbered AS (
    SELECT entry_id, row_number() OVER (ORDER BY {ROSTER_ORDER}) - 1 AS ordinal FROM roster)
SELECT entry_id, ordinal, ordinal // 20 AS batch_no,
    ordinal = max(ordinal) OVER (PARTITION BY ordinal // 20) AS closes_batch
FROM numbered
"""

NAME_KEY_CANDIDATES = rf"""
WITH parts AS (
    SELECT entry_id, player_id, string_split(player, ',') AS halves,
        regexp_split_to_array({trim("player")}, ' +') AS words,
        halves[1][:4] || halves[2][:2] AS stem,
        list_transform(CASE len(halves) WHEN 2 THEN halves WHEN 1 THEN [words[2], words[1]] END,
            lambda part: nullif(regexp_replace(part, '[^A-Za-z]', '', 'g'), '')) AS letters
    FROM roster),
keyed AS (
    SELECT entry_id, player_id, letters[1][:4] || letters[2][:2] || '00' AS guessed_id,
        CASE WHEN len(halves) = 2 AND halves[1] <> '' AND halves[2] <> '' THEN
            replace(array_to_string(list_transform(range(1, length(stem) + 1),
                lambda i: if(i > 1 AND regexp_matches(stem[i - 1], '\pL'),
                    lower(stem[i]), upper(stem[i]))), ''), ' ', '') || '00'
        END AS literal_id
    FROM parts)
SELECT entry_id, literal_id, guessed_id, coalesce(literal_id = player_id, false) AS literal_hit,
    coalesce(guessed_id = player_id, false) AS guessed_hit,
    count(guessed_id) OVER (PARTITION BY guessed_id) AS sharers
FROM keyed
"""

PENDING_FETCH_MANIFEST = f"""
WITH work AS (
    SELECT r.player_id,
        CASE WHEN s.entry_id IS NULL THEN 1 WHEN {is_missing("career_av")} THEN 2
            WHEN {is_missing("games_played")} OR {is_missing("receiving_yards")} OR {is_missing("pro_bowls")}
            THEN 3 END AS urgency
    FROM roster r LEFT JOIN saved_careers s ON r.entry_id = s.entry_id
    WHERE NOT {is_missing("r.player_id")})
SELECT player_id,
    'https://stats.example/players/' || player_id[1] || '/' || player_id || '.htm' AS url,
    ['new', 'pending', 'incomplete'][min(urgency)] AS reason, count(*) AS entries
FROM work WHERE urgency IS NOT NULL GROUP BY player_id
"""
