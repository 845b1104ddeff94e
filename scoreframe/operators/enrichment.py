"""Enrich roster rows with data parsed from player pages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, isnull, lit, max_by, struct, when

from scoreframe.functions import status
from scoreframe.functions.keys import build_player_url
from scoreframe.functions.status import (
    is_connection_error,
    is_rate_limited,
    is_fetch_success,
)
from scoreframe.operators.columns import named
from scoreframe.operators.fetch_log import (
    ARRIVAL_ORDER,
    ATTEMPT_ORDER,
    get_player_urls,
    is_terminal_response,
    is_allowed_attempt,
    read_selected_rows,
    get_latest_responses,
)
from scoreframe.operators.keyed import (
    collect_salts,
    first_per_key,
    lookup,
    salted_lookup,
)
from scoreframe.operators.ordering import roster_order
from scoreframe.operators.page_readers import PageReader
from scoreframe.operators.progress import SavedProgress
from scoreframe.sources.workspace import materialize, materialize_observed

log = logging.getLogger(__name__)

# Values of the ``_action`` column, which records how a run handled each row.
DONE = "done"
UPDATED = "updated"
SKIPPED = "skipped"
WAITING = "waiting"

# Internal columns added by the operators in this module. They are never written to a saved table.
VISIT_COLUMNS = ("_response", "_page", "_action", "_attempt")


def page_result(name: str) -> Column:
    """Return a field of the row's parsed page, or null if the row has no page."""
    return col("_page")[name]


def was_limited() -> Column:
    """Return whether the row's response was rate-limited; false if there is no response."""
    return col("_response.limited").eqNullSafe(True)


def visit_note(
    format_error: Callable[[Column], Column] = lambda error: error,
) -> Column:
    """Return the reader's note, the formatted connection error, or else ``REQUEST_FAILED``."""
    return (
        when(col("_page").isNotNull(), page_result("note"))
        .when(col("_response.broken"), format_error(col("_response.error")))
        .otherwise(status.REQUEST_FAILED)
    )


def visit_all(
    df: DataFrame,
    fetches: DataFrame,
    reader: PageReader,
    player_id: str = "player_id",
    row_id: Column | str = "entry_id",
) -> DataFrame:
    """Join each row to its player's latest response and parsed page.

    Each page is parsed once, however many rows share it, and pages of other players are not parsed.
    The join is salted by ``row_id`` to distribute each player's rows across tasks.
    """

    def parse_responses(responses: DataFrame) -> DataFrame:
        html = when(is_fetch_success(), col("html")).alias("html")
        parsed = reader(responses.select("url", _response(), html))
        page = when(col("_response.page"), _results_struct(parsed, "url", "_response"))
        return parsed.select(col("url").alias("_url"), "_response", page.alias("_page"))

    latest = get_latest_responses(
        fetches.select("url", *ARRIVAL_ORDER), get_player_urls(df, player_id)
    )
    with_url = df.withColumn("_url", build_player_url(player_id))
    return salted_lookup(
        with_url, read_selected_rows(fetches, latest, parse_responses), ["_url"], row_id
    ).drop("_url")


def unreadable(enriched: DataFrame) -> DataFrame:
    """Return ``fetch_id`` and ``fault`` for unparseable pages. The reader must output ``fault``."""
    return enriched.select("_response.fetch_id", "_page.fault").dropna().distinct()


@dataclass(frozen=True)
class Visited:
    """A run's enriched rows, with flags for whether all or any of the due rows were updated.

    ``plan`` has one row per due player, and ``pages`` holds checkpointed results by ``fetch_id``.
    """

    rows: DataFrame
    complete: bool
    any_updated: bool
    plan: DataFrame
    pages: DataFrame

    def remaining_plan(self, finished: Column) -> DataFrame:
        """Return the plan for later runs, excluding players whose page satisfies ``finished``."""
        planned = self.plan.select("*", "_response.fetch_id").drop("_response")
        matched = lookup(planned, self.pages.filter(finished), ["fetch_id"])
        return matched.filter(isnull("_page")).drop("fetch_id", "_page")


def plan_runs(
    df: DataFrame, fetches: DataFrame, is_due: Column, run_filters: Mapping[str, Column]
) -> DataFrame:
    """Plan several ``visit_due`` runs with one scan of ``df`` and one of the fetch log.

    ``run_filters`` maps each run name to a predicate selecting the fetches visible to that run. The
    result has one row per due player and one column per run with the player's response in that run.
    """
    fetch_metadata = fetches.select(
        "url", *ARRIVAL_ORDER, "status", "error", *named(run_filters)
    )
    # Among fetches visible to the same set of runs, only the latest can be any run's response.
    latest = get_latest_responses(
        fetch_metadata, per=list(run_filters)
    ).withColumnRenamed("url", "_url")
    arrival_key = struct(*ARRIVAL_ORDER)
    response_by_run = {
        name: max_by(_response(), when(col(name), arrival_key)) for name in run_filters
    }
    return (
        _get_due_players(df, is_due)
        .join(latest, "_url", "left")
        .groupBy("_url")
        .agg(
            first("turn").alias("turn"),
            first("_salts").alias("_salts"),
            *named(response_by_run),
        )
    )


def visit_due(
    df: DataFrame,
    fetches: DataFrame,
    checkpoint: SavedProgress,
    is_due: Column,
    stop_on_limit: bool,
    plan: DataFrame | None = None,
) -> Visited:
    """Enrich only the due rows, as in ``visit_all``, with rate limit handling and checkpointing.

    Also adds ``_action``: ``done`` if the row is not due, ``skipped`` if it was rate-limited, and
    ``updated`` otherwise. With ``stop_on_limit``, the run stops at the first rate-limited row in
    roster order, marking it and all later due rows as ``waiting``. Only pages of updated rows are
    parsed. ``df`` is scanned twice: to build a plan with one row per player, and to join results.
    To skip planning, pass a ``plan`` from ``plan_runs`` with this run's column named ``_response``.
    """
    if plan is None:
        latest = get_latest_responses(
            fetches.select("url", *ARRIVAL_ORDER, "status", "error")
        )
        responses = latest.select(col("url").alias("_url"), _response())
        plan = _get_due_players(df, is_due).join(responses, "_url", "left")

    is_limited = was_limited()
    sort_key = col("turn")
    materialized_plan, metrics = materialize_observed(
        plan,
        limit=F.min(when(is_limited, sort_key)),
        other=F.min(when(~is_limited, sort_key)),
    )
    first_limited = metrics["limit"]
    first_not_limited = metrics["other"]
    any_updated = first_not_limited is not None
    action = when(~is_due, DONE)
    should_parse = col("_response.page")
    if stop_on_limit and first_limited:
        log.warning(
            "Rate limit at entry %d: later entries have to wait", first_limited.entry_id
        )
        stop_key = struct(
            *[lit(value).alias(name) for name, value in first_limited.asDict().items()]
        )
        action = action.when(roster_order() >= stop_key, WAITING)
        should_parse = should_parse & (sort_key < stop_key)
        any_updated = any_updated and first_not_limited < first_limited
    action = action.when(is_limited, SKIPPED).otherwise(UPDATED)

    fetched = materialized_plan.select(
        "_url", "_salts", "_response", "_response.fetch_id"
    )
    fetched = fetched.dropna(subset="fetch_id")
    pages = _pack_page_results(checkpoint.read(fetches, fetched.filter(should_parse)))
    player_results = fetched.join(pages, "fetch_id", "left").drop("fetch_id")
    with_url = df.withColumn("_url", when(is_due, build_player_url()))
    enriched = salted_lookup(
        with_url, player_results, ["_url"], "entry_id", salts="_salts"
    )
    enriched = enriched.withColumn("_action", action)
    page = when(col("_action") == UPDATED, col("_page"))
    enriched = enriched.withColumn("_page", page).drop("_url")
    return Visited(
        enriched, first_limited is None, any_updated, materialized_plan, pages
    )


def visit_with_retries(
    df: DataFrame, fetches: DataFrame, checkpoint: SavedProgress, is_due: Column
) -> DataFrame:
    """Enrich due rows as in ``visit_all``, from the first usable attempt of the latest crawl.

    Rate limits, connection errors and pages whose season table has no Season column are skipped.
    Also adds ``_attempt``, the selected attempt number. If a player was fetched but no attempt is
    usable, the response is marked ``broken`` with the error ``Max retries failed``.
    """
    fetch_metadata = fetches.select(
        "url", "crawl_id", "attempt", *ARRIVAL_ORDER, "status"
    )
    latest_crawls = get_latest_responses(
        fetch_metadata, get_player_urls(df.filter(is_due))
    ).select("url", "crawl_id")
    crawl_fetches = materialize(
        fetch_metadata.join(latest_crawls, ["url", "crawl_id"], "left_semi")
    )

    parsed = checkpoint.read(
        fetches, crawl_fetches.filter(is_allowed_attempt() & is_fetch_success())
    )
    attempts = crawl_fetches.join(_pack_page_results(parsed), "fetch_id", "left")
    is_usable = (
        is_allowed_attempt()
        & is_terminal_response()
        & ~page_result("note").eqNullSafe(status.NO_SEASON_COLUMN)
    )
    selected_attempts = first_per_key(
        attempts.withColumn("failed", ~is_usable), ["url"], ["failed", *ATTEMPT_ORDER]
    )

    failed = col("failed")
    retry_response = struct(
        failed.alias("broken"), lit(status.MAX_RETRIES_FAILED).alias("error")
    )
    player_results = selected_attempts.select(
        col("url").alias("_url"),
        retry_response.alias("_response"),
        when(~failed, col("_page")).alias("_page"),
        when(~failed, col("attempt")).alias("_attempt"),
    )
    with_url = df.withColumn("_url", when(is_due, build_player_url()))
    return salted_lookup(with_url, player_results, ["_url"], "entry_id").drop("_url")


def _get_due_players(df: DataFrame, is_due: Column) -> DataFrame:
    """Return the minimum roster sort key and the salts of each player's due rows."""
    players = df.filter(is_due).groupBy(build_player_url().alias("_url"))
    salts = collect_salts(df, "entry_id").alias("_salts")
    return players.agg(F.min(roster_order()).alias("turn"), salts)


def _response() -> Column:
    status_flags = (
        is_fetch_success().alias("page"),
        is_rate_limited().alias("limited"),
        is_connection_error().alias("broken"),
    )
    return struct("fetch_id", "error", *status_flags).alias("_response")


def _pack_page_results(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", _results_struct(parsed, "fetch_id").alias("_page"))


def _results_struct(parsed: DataFrame, *passthrough_columns: str) -> Column:
    return struct(*[name for name in parsed.columns if name not in passthrough_columns])
