"""Predicates for the four fetch outcomes, and status messages for player enrichment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

FIRST_ERROR_STATUS = 400
RATE_LIMIT_STATUS = 429
MAX_ATTEMPTS = 3

# Backoff in seconds after the first rate-limited response, and after each consecutive one.
COOLDOWNS_S = (300, 900)

# Status messages written to stored tables. Reports group by these exact strings.
SUCCESS = "Success"
PARSED = "Parsed"
PARSED_STRICT = "Parsed by index-aware logic + per-game success check"
REQUEST_FAILED = "Request failed"
REQUEST_ERROR = "Request error: "
MAX_RETRIES_FAILED = "Max retries failed"
TABLE_NOT_FOUND = "Table not found"
NO_SEASON_COLUMN = "No Season column"
NO_VALID_DATA = "No valid data"
NO_VALID_DATA_EXAMPLES = "No valid data (e.g. opt out, suspension)"
NO_VALID_DATA_GUESS = "No valid data (opt out/suspension?)"
NO_DATA_IN_TABLES = "No data found in tables"
NO_META_BOX = "No meta div"
NO_DATA_IN_META = "Data not found in meta"


def is_fetch_success() -> Column:
    """Check whether the fetch returned a page. Like the other three predicates, never null."""
    return col("status").isNotNull() & (col("status") < FIRST_ERROR_STATUS)


def is_rate_limited() -> Column:
    """Check whether the request was rate limited."""
    return col("status").eqNullSafe(RATE_LIMIT_STATUS)


def is_connection_error() -> Column:
    """Check whether the request received no response."""
    return col("status").isNull()


def is_http_error() -> Column:
    """Check whether the response was an HTTP error other than a rate limit."""
    return ~(is_fetch_success() | is_rate_limited() | is_connection_error())
