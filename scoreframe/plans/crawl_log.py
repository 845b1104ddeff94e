"""Fetch log jobs: retries, rate limits, crawl coverage and page store compaction."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    right,
    sha2,
    struct,
    when,
    xxhash64,
)

from scoreframe.functions import status
from scoreframe.functions.numbers import zero_if_null
from scoreframe.functions.status import COOLDOWNS_S, is_rate_limited, is_fetch_success
from scoreframe.functions.text import empty_if_null, trim
from scoreframe.operators.fetch_log import (
    ARRIVAL_ORDER,
    ATTEMPT_ORDER,
    is_terminal_response,
    is_allowed_attempt,
    read_selected_rows,
)
from scoreframe.operators.keyed import lookup
from scoreframe.operators.ordering import with_preceding_sums
from scoreframe.sources.inputs import read_pages, read_table
from scoreframe.sources.outputs import OutputFolder

PAGE_END = "</html>"

# HyperLogLog distinct counts use 2^14 registers, for a standard error below 1%.
SKETCH_BITS = 14

# A frequent-items sketch with m counters has a maximum error of about 3.5 / m of the row count.
COUNTERS_PER_REPORTED_URL = 100


def page_store_compact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the log to the latest successful fetch per URL and write it to ``page_store``.

    Returns metadata for each stored page, also written to ``page_history``. A page is ``stale`` if
    a later fetch failed. Versions are compared by SHA-256 digest to avoid shuffling their HTML.
    """
    fetches = read_table(spark, data_dir, "player_fetches").withColumn(
        "html", empty_if_null("html")
    )
    digest = when(is_fetch_success(), sha2("html", 256))
    html_length = length("html").cast("bigint")
    versions = (
        fetches.groupBy("url", digest.alias("digest"), html_length.alias("html_chars"))
        .agg(count("*").alias("rows"), F.max(struct(*ARRIVAL_ORDER)).alias("latest"))
        .withColumn("latest", col("latest").withField("html_chars", col("html_chars")))
    )
    is_success = isnotnull("digest")
    latest_page = F.max(when(is_success, col("latest")))
    histories = versions.groupBy("url").agg(
        *[
            latest_page[name].alias(name)
            for name in ("fetch_id", "fetched_at", "html_chars")
        ],
        F.sum("rows").alias("fetches"),
        F.sum(when(is_success, col("rows"))).alias("page_count"),
        count("digest").alias("versions"),
        (F.max("latest") != latest_page).alias("stale"),
    )
    output = OutputFolder(spark, out_dir)
    histories = output.table("page_history").publish(
        histories.filter(col("versions") > 0)
    )
    page_store = read_selected_rows(
        fetches, histories, lambda df: df.select("url", *ARRIVAL_ORDER, "html")
    )
    output.table("page_store").publish(page_store)
    return histories


def damaged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List URLs whose latest page is empty or truncated, with their latest intact fetch, if any.

    A page truncated inside its season table still parses but understates the totals, so it should
    be refetched.
    """
    suffix = right(trim(empty_if_null("html")), lit(len(PAGE_END)))
    damage = when(suffix.rlike(f"(?i){PAGE_END}"), None).when(suffix == "", "empty")
    damage = damage.otherwise("cut off")
    arrival_key = struct(*ARRIVAL_ORDER)
    grouped_pages = read_pages(spark, data_dir).groupBy("url", damage.alias("damage"))
    latest = col("latest")
    return (
        grouped_pages.agg(F.max(arrival_key).alias("latest"))
        .groupBy("url")
        .agg(
            F.max(latest)["fetch_id"].alias("fetch_id"),
            max_by("damage", latest).alias("damage"),
            F.max(when(isnull("damage"), latest))["fetch_id"].alias("intact_fetch_id"),
        )
        .filter(isnotnull("damage"))
    )


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome per crawl and URL from the first terminal response in three attempts."""
    visit_keys = ["crawl_id", "url"]
    fetches = read_table(spark, data_dir, "player_fetches")
    terminal_response = when(
        is_allowed_attempt() & is_terminal_response(), struct(*ATTEMPT_ORDER, "status")
    )
    first_terminal = fetches.groupBy(*visit_keys).agg(
        F.min(terminal_response).alias("decision")
    )

    failed_attempts = fetches.filter(
        is_allowed_attempt() & ~is_terminal_response()
    ).select(*visit_keys, *ATTEMPT_ORDER)
    terminal_attempt = struct("decision.attempt", "decision.fetch_id")
    failure_counts = (
        lookup(failed_attempts, first_terminal, visit_keys)
        .filter(isnull("decision") | (struct(*ATTEMPT_ORDER) < terminal_attempt))
        .groupBy(*visit_keys)
        .agg(count("*").alias("wasted"))
    )
    outcome = (
        when(isnull("fetch_id"), status.MAX_RETRIES_FAILED)
        .when(is_fetch_success(), "Fetched")
        .otherwise(status.REQUEST_FAILED)
    )
    visits = first_terminal.join(failure_counts, visit_keys, "left").select(
        *visit_keys, "decision.*", "wasted"
    )
    return visits.select(
        *visit_keys,
        outcome.alias("outcome"),
        "fetch_id",
        "attempt",
        "status",
        zero_if_null("wasted").alias("wasted"),
    )


def rate_limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each crawl's rate-limit streaks, with the preceding fetch count and the cooldown.

    Uses gaps-and-islands grouping on two running counts. Fetches in a streak share the same count
    of earlier non-limited fetches, and the fetches leading up to a streak have the same count of
    earlier rate-limited fetches as the streak's first fetch.
    """
    fetches = read_table(spark, data_dir, "player_fetches")
    flagged = fetches.select(
        "crawl_id", *ARRIVAL_ORDER, is_rate_limited().alias("limited")
    )
    is_limited = col("limited")
    increments = {
        "limits_before": is_limited.cast("int"),
        "others_before": (~is_limited).cast("int"),
    }
    running_counts = with_preceding_sums(
        flagged, ["crawl_id"], ARRIVAL_ORDER, increments
    )

    island_id = when(is_limited, col("others_before")).otherwise(col("limits_before"))
    islands = running_counts.groupBy("crawl_id", "limited", island_id).agg(
        F.min("limits_before").alias("limits_before"),
        F.min(struct(*ARRIVAL_ORDER)).alias("first"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("length"),
    )
    streaks = islands.groupBy("crawl_id", "limits_before").agg(
        F.max(when(is_limited, struct("first", "ended_at", "length"))).alias("run"),
        F.sum(when(is_limited, 0).otherwise(col("length"))).alias("fetches_before"),
    )
    initial_cooldown, subsequent_cooldown = COOLDOWNS_S
    return streaks.filter(isnotnull("run")).select(
        "crawl_id",
        col("run.first.fetch_id").alias("first_fetch_id"),
        col("run.first.fetched_at").alias("started_at"),
        "run.ended_at",
        col("run.length").alias("streak"),
        "fetches_before",
        (initial_cooldown + subsequent_cooldown * (col("run.length") - 1)).alias(
            "cooldown_s"
        ),
    )


def approx_crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of URLs attempted, fetched, and fetched to date."""
    # Hash the URL because sketches ignore empty strings.
    url_hash = xxhash64("url")
    daily_sketches = (
        read_table(spark, data_dir, "player_fetches")
        .groupBy(col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            count("*").alias("fetches"),
            hll_sketch_agg(url_hash, SKETCH_BITS).alias("tried"),
            hll_sketch_agg(when(is_fetch_success(), url_hash), SKETCH_BITS).alias(
                "obtained"
            ),
        )
    )
    # The unpartitioned window is safe: it sees one fixed-size sketch per day at any log size.
    cumulative_sketch = hll_union_agg("obtained").over(Window.orderBy("fetch_day"))
    return daily_sketches.select(
        "fetch_day",
        "fetches",
        hll_sketch_estimate("tried").alias("urls_tried"),
        hll_sketch_estimate("obtained").alias("urls_obtained"),
        hll_sketch_estimate(cumulative_sketch).alias("urls_obtained_to_date"),
    )


def approx_hot_urls(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find URLs with at least ``min_share`` of all requests, using a single-pass top-k sketch.

    Every such URL is reported, and URLs below half that share never are.
    """
    cutoff = 0.75 * min_share
    max_urls = math.ceil(1 / cutoff)
    num_counters = max_urls * COUNTERS_PER_REPORTED_URL
    top_urls = call_function(
        "approx_top_k", col("url"), lit(max_urls), lit(num_counters)
    )
    return (
        read_table(spark, data_dir, "player_fetches")
        .agg(top_urls.alias("top"), count("*").alias("total_fetches"))
        .select(inline("top").alias("url", "estimated_fetches"), "total_fetches")
        .filter(col("estimated_fetches") >= col("total_fetches") * cutoff)
    )
