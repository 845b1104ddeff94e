"""Batch SQL equivalents of the ``crawl_health`` streaming jobs."""

FETCH_HEALTH = """
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(*) FILTER (status < 400) AS page_count, count(*) FILTER (status = 429) AS limited,
    count(*) FILTER (status >= 400 AND status <> 429) AS refused,
    count(*) FILTER (status IS NULL) AS broken, limited / fetches AS limited_share
FROM player_fetches GROUP BY hour_start
"""

CRAWL_SESSIONS = """
WITH gaps AS (
    SELECT crawl_id, fetched_at, status, fetched_at - INTERVAL 240 SECONDS
        > lag(fetched_at) OVER (PARTITION BY crawl_id ORDER BY fetched_at) AS after_pause
    FROM player_fetches),
sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY crawl_id ORDER BY fetched_at) AS n
    FROM gaps)
SELECT crawl_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
    count(*) FILTER (status < 400) AS page_count, count(*) FILTER (status = 429) AS limited
FROM sessions GROUP BY crawl_id, n
"""
