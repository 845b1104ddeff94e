"""Reference SQL for the exact (non-approximate) jobs in ``crawl_log``."""

from scoreframe.functions.sql_terms import trim

PAGE_STORE_COMPACT = """
WITH histories AS (
    SELECT url, count(*) AS fetches, count(*) FILTER (status < 400) AS page_count,
        count(DISTINCT coalesce(html, '')) FILTER (status < 400) AS versions,
        last(fetch_id ORDER BY fetched_at, fetch_id) AS latest_id
    FROM player_fetches GROUP BY url)
SELECT url, fetch_id, fetched_at, length(coalesce(html, '')) AS html_chars, fetches, page_count,
    versions, fetch_id <> latest_id AS stale
FROM player_fetches JOIN histories USING (url) WHERE status < 400
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

DAMAGED_PAGES = f"""
WITH judged AS (
    SELECT url, fetch_id, fetched_at, lower({trim("coalesce(html, '')")}) AS text,
        CASE WHEN text = '' THEN 'empty' WHEN text NOT LIKE '%</html>' THEN 'cut off' END AS damage,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS age
    FROM player_fetches WHERE status < 400)
SELECT url, fetch_id, damage,
    arg_min(fetch_id, age) FILTER (damage IS NULL) OVER (PARTITION BY url) AS intact_fetch_id
FROM judged QUALIFY age = 1 AND damage IS NOT NULL
"""

RETRY_OUTCOMES = """
WITH visits AS (
    SELECT crawl_id, url, count(*) FILTER (attempt BETWEEN 1 AND 3) AS try_count
    FROM player_fetches GROUP BY crawl_id, url),
tries AS (
    SELECT crawl_id, url, fetch_id, attempt, status,
        row_number() OVER (PARTITION BY crawl_id, url ORDER BY attempt, fetch_id) AS n
    FROM player_fetches WHERE attempt BETWEEN 1 AND 3),
deciding AS (
    SELECT * FROM tries WHERE status <> 429 QUALIFY n = min(n) OVER (PARTITION BY crawl_id, url))
SELECT crawl_id, url,
    CASE WHEN status < 400 THEN 'Fetched' WHEN status >= 400 THEN 'Request failed'
        ELSE 'Max retries failed' END AS outcome,
    fetch_id, attempt, status, coalesce(n - 1, try_count) AS wasted
FROM visits LEFT JOIN deciding USING (crawl_id, url)
"""

RATE_LIMIT_STREAKS = """
WITH numbered AS (
    SELECT crawl_id, fetch_id, fetched_at, status,
        row_number() OVER (PARTITION BY crawl_id ORDER BY fetched_at, fetch_id) AS n
    FROM player_fetches),
limits AS (
    SELECT *, n - row_number() OVER (PARTITION BY crawl_id ORDER BY n) AS run
    FROM numbered WHERE status = 429)
SELECT crawl_id, arg_min(fetch_id, n) AS first_fetch_id, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS streak,
    min(n) - 1 - lag(max(n), 1, 0) OVER (PARTITION BY crawl_id ORDER BY run) AS fetches_before,
    300 + 900 * (count(*) - 1) AS cooldown_s
FROM limits GROUP BY crawl_id, run
"""
