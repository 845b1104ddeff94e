"""Select rows from the fetch log.

HTML accounts for nearly all of the log's size. To avoid shuffling it, rows are selected using only
the metadata columns, and the selected ids are then broadcast to filter the full log.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile_approx,
    shiftleft,
    shiftright,
)

from scoreframe.functions.keys import build_player_url
from scoreframe.functions.status import (
    MAX_ATTEMPTS,
    is_connection_error,
    is_rate_limited,
    is_fetch_success,
    is_http_error,
)
from scoreframe.operators.keyed import last_per_key
from scoreframe.sources.workspace import materialize, materialize_observed

# The latest fetch sorts last by ARRIVAL_ORDER; retries are evaluated in ATTEMPT_ORDER.
ARRIVAL_ORDER = ("fetched_at", "fetch_id")
ATTEMPT_ORDER = ("attempt", "fetch_id")

# Maximum number of 64-bit id bitmap words per broadcast: about 50 MB as a hash table.
WORDS_PER_RANGE = 1_000_000

# Range boundaries are approximate quantiles, accurate to 1 / _QUANTILE_ACCURACY of a range.
_QUANTILE_ACCURACY = 100

# Maximum number of id ranges in the filter predicate of a log scan.
_MAX_ID_RANGES = 64


def is_allowed_attempt() -> Column:
    """Return whether a fetch's attempt number is allowed by the retry policy."""
    return col("attempt").between(1, MAX_ATTEMPTS)


def is_terminal_response() -> Column:
    """Return whether a response is terminal; only rate limits and connection errors are retried."""
    return ~is_rate_limited() & ~is_connection_error()


def get_player_urls(players: DataFrame, player_id: str = "player_id") -> DataFrame:
    """Return the distinct page URLs of the given players."""
    return players.select(build_player_url(player_id).alias("url")).dropna().distinct()


def get_latest_responses(
    fetches: DataFrame, urls: DataFrame | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest fetch per URL without its HTML, optionally restricted to ``urls``.

    ``per`` lists additional grouping columns, giving one fetch per URL and combination of values.
    """
    latest = last_per_key(fetches.drop("html"), ["url", *per], ARRIVAL_ORDER)
    return latest if urls is None else latest.join(urls, "url", "left_semi")


def select_rows_by_key_range(
    log: DataFrame,
    selected: DataFrame,
    key: str = "fetch_id",
    max_rows: float = math.inf,
) -> list[DataFrame]:
    """Return the log rows whose unique ``key`` is in ``selected``, as one DataFrame per key range.

    The selected ids are packed into a bitmap of 64-bit words and split into ranges of at most
    ``WORDS_PER_RANGE`` words and ``max_rows`` selected rows. Each range's bitmap is broadcast, so
    the log is filtered without a shuffle regardless of its size. The log is written in key order,
    so each scan skips files in other ranges and in large gaps between the selected ids. At least
    one range is always returned.
    """
    word_index = shiftright(key, 6)
    bit_mask = expr(f"shiftleft(1L, int({key} & 63))")
    bitmap, metrics = materialize_observed(
        selected.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        ),
        words=count("*"),
        ids=F.sum(bit_count("_bits")),
        span=F.max("_word") - F.min("_word"),
    )
    split_points = {
        *_compute_range_boundaries(
            bitmap.select(shiftleft("_word", 6) + 63),
            metrics["words"] / WORDS_PER_RANGE,
        ),
        *_compute_range_boundaries(
            selected.select(key).distinct(), (metrics["ids"] or 0) / max_rows
        ),
    }
    id_ranges = _merge_id_ranges(
        bitmap, gap=(metrics["span"] or 0) // _MAX_ID_RANGES + 1
    )
    pruned_log = log.filter(
        reduce(or_, [col(key).between(*id_range) for id_range in id_ranges], lit(False))
    )
    is_bit_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)

    def select_range(first_id: int, last_id: int) -> DataFrame:
        range_bitmap = bitmap.filter(col("_word").between(first_id >> 6, last_id >> 6))
        in_range = pruned_log.filter(col(key).between(first_id, last_id))
        return in_range.join(broadcast(range_bitmap), is_bit_set, "left_semi")

    boundaries = sorted({-(2**63) - 1, *split_points, 2**63 - 1})
    return [
        select_range(previous_end + 1, end)
        for previous_end, end in pairwise(boundaries)
    ]


def read_selected_rows(
    log: DataFrame,
    selected: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str = "fetch_id",
) -> DataFrame:
    """Apply ``transform`` to the selected log rows. Only its output leaves the scan task.

    Results for all but the last range are materialized, so only one bitmap is in memory at a time.
    """
    *earlier_results, last_result = map(
        transform, select_rows_by_key_range(log, selected, key)
    )
    return reduce(
        DataFrame.unionByName, [*map(materialize, earlier_results), last_result]
    )


def _merge_id_ranges(bitmap: DataFrame, gap: int) -> list[tuple[int, int]]:
    """Merge bitmap words that are at most ``gap`` words apart into inclusive id ranges."""
    buckets = bitmap.dropna().groupBy(expr(f"_word - pmod(_word, {gap})"))
    word_ranges: list[tuple[int, int]] = []
    for _, first, last in sorted(buckets.agg(F.min("_word"), F.max("_word")).collect()):
        if word_ranges and first - word_ranges[-1][1] <= gap:
            first, _ = word_ranges.pop()
        word_ranges.append((first, last))
    return [(first << 6, (last << 6) + 63) for first, last in word_ranges]


def _compute_range_boundaries(values: DataFrame, num_ranges: float) -> list[int]:
    """Return the upper bound of each quantile range but the last, for a single-column DataFrame."""
    num_ranges = math.ceil(num_ranges)
    if num_ranges <= 1:
        return []
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return values.agg(
        percentile_approx(values[0], probabilities, _QUANTILE_ACCURACY * num_ranges)
    ).first()[0]


def fetch_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count fetches in total and for each response type."""
    return [
        count("*").alias("fetches"),
        count_if(is_fetch_success()).alias("page_count"),
        count_if(is_rate_limited()).alias("limited"),
        count_if(is_http_error()).alias("refused"),
        count_if(is_connection_error()).alias("broken"),
    ]
