"""SQL equivalents of the ``snapshots`` jobs."""

from scoreframe.functions.sql_terms import is_missing, number, null_if_missing, whole

UPDATES_CTE = f"""
WITH usable AS (
    SELECT DISTINCT * FROM stat_updates WHERE player_id IS NOT NULL AND NOT rate_limited),
entries AS (
    SELECT player_id, update_id, scraped_at, unnest(stats, recursive := true),
        generate_subscripts(stats, 1) AS entry_no
    FROM usable),
latest_values AS (
    SELECT player_id, stat, {null_if_missing("val")} AS val, update_id, scraped_at
    FROM entries WHERE stat IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id, stat ORDER BY scraped_at DESC, update_id DESC, entry_no DESC) = 1)
"""

_MERGE_COLUMN_PARSERS = {
    "career_av": whole,
    "games_played": whole,
    "receiving_yards": whole,
    "yards_per_game": number,
    "pro_bowls": whole,
    "note": str,
}
_OVERWRITE_COLUMNS = ", ".join(
    parse(f"if(update_id IS NULL, {name}, stats['{name}'])") + f" AS {name}"
    for name, parse in _MERGE_COLUMN_PARSERS.items()
    if name != "yards_per_game"
)
_PATCH_COLUMNS = ", ".join(
    parse(f"if(map_contains(stats, '{name}'), stats['{name}'], {name})") + f" AS {name}"
    for name, parse in _MERGE_COLUMN_PARSERS.items()
)

MERGE_OVERWRITE = f"""{UPDATES_CTE},
latest AS (
    SELECT player_id, last(update_id ORDER BY scraped_at, update_id) AS update_id
    FROM usable GROUP BY player_id),
provided AS (SELECT update_id, map(list(stat), list(val)) AS stats FROM latest_values GROUP BY ALL)
SELECT entry_id, update_id, {_OVERWRITE_COLUMNS}
FROM saved_careers LEFT JOIN latest USING (player_id) LEFT JOIN provided USING (update_id)
"""

MERGE_PATCH = f"""{UPDATES_CTE},
counts AS (SELECT player_id, count(*) AS n FROM usable GROUP BY player_id),
provided AS (SELECT player_id, map(list(stat), list(val)) AS stats FROM latest_values GROUP BY ALL)
SELECT entry_id, coalesce(n, 0) AS updates, {_PATCH_COLUMNS}
FROM saved_careers LEFT JOIN counts USING (player_id) LEFT JOIN provided USING (player_id)
"""

_DIFF_COLUMNS = f"""entry_id, true AS there, {whole("career_av")} AS av,
    {whole("games_played")} AS games, {null_if_missing("note")} AS note"""

SNAPSHOT_DIFF = f"""
SELECT entry_id,
    CASE WHEN o.there IS NULL THEN 'added' WHEN n.there IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    list_filter([if(o.av IS DISTINCT FROM n.av, 'career_av', NULL),
            if(o.games IS DISTINCT FROM n.games, 'games_played', NULL),
            if(o.note IS DISTINCT FROM n.note, 'note', NULL)],
        lambda name: name IS NOT NULL AND o.there AND n.there) AS changed_columns,
    o.av AS old_av, n.av AS new_av, o.games AS old_games, n.games AS new_games,
    o.note AS old_note, n.note AS new_note
FROM (SELECT {_DIFF_COLUMNS} FROM backup_careers) o
FULL JOIN (SELECT {_DIFF_COLUMNS} FROM saved_careers) n USING (entry_id)
WHERE change <> 'changed' OR len(changed_columns) > 0
"""

_SNAPSHOTS_CTE = """
WITH snapshots AS (
    SELECT 'saved' AS snapshot, * FROM saved_careers
    UNION ALL BY NAME SELECT 'backup' AS snapshot, * FROM backup_careers)
"""

STATUS_HISTOGRAM = f"""{_SNAPSHOTS_CTE}
SELECT snapshot, draft_year, coalesce({null_if_missing("note")}, '(none)') AS status, count(*) AS entries,
    count({number("career_av")}) AS with_av, count({number("games_played")}) AS with_games,
    count(*) FILTER ({is_missing("career_av")}) AS pending,
    count(*) / sum(count(*)) OVER (PARTITION BY snapshot, draft_year) AS share
FROM snapshots GROUP BY snapshot, draft_year, status
"""

RESTORE_FROM_BACKUP = f"""{_SNAPSHOTS_CTE}
SELECT entry_id, roster.player_id, coalesce(snapshot, 'none') AS source,
    {whole("s.career_av")} AS career_av, {whole("s.games_played")} AS games_played, note,
    {is_missing("s.career_av")} AS pending
FROM roster LEFT JOIN snapshots s USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY pending, snapshot DESC) = 1
"""
