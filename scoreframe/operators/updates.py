"""Merge partial results from workers into the careers working table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    isnotnull,
    posexplode,
    reverse,
    struct,
    when,
)

from scoreframe.functions.arrays import index_of
from scoreframe.functions.numbers import zero_if_null
from scoreframe.functions.text import parse_boolean, present
from scoreframe.operators.columns import update_columns_where
from scoreframe.operators.keyed import last_per_key, salted_lookup
from scoreframe.sources.schemas import BOOLEAN, RESULT_COLUMNS, SCHEMAS

UPDATE_ORDER = ("scraped_at", "update_id")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the updates that have a player ID and were not rate limited."""
    is_valid = col("player_id").isNotNull() & ~col("rate_limited")
    return updates.filter(is_valid).drop("rate_limited")


def latest_values(updates: DataFrame) -> DataFrame:
    """Return one row per player and stat, from the latest valid update containing that stat.

    If the update repeats a stat, its last entry is used. A missing value yields a null ``val``.
    """
    entries = filter_valid_updates(updates).select(
        "*", posexplode("stats").alias("entry_no", "entry")
    )
    values = entries.select("player_id", "entry.*", *UPDATE_ORDER, "entry_no").dropna(
        subset="stat"
    )
    latest = last_per_key(values, ["player_id", "stat"], [*UPDATE_ORDER, "entry_no"])
    return latest.select(
        "player_id", "stat", present("val").alias("val"), "update_id", "scraped_at"
    )


def overwrite(careers: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite all result columns from each player's latest update; omitted stats become null.

    Adds ``_update_id``, the ID of the applied update, which is null for unmatched rows.
    """
    latest_updates = last_per_key(
        filter_valid_updates(updates), ["player_id"], UPDATE_ORDER
    )
    reversed_stats = reverse("stats").alias("_stats")
    values = latest_updates.select(
        "player_id", col("update_id").alias("_update_id"), reversed_stats
    )
    merged = salted_lookup(careers, values, ["player_id"], "entry_id")
    has_update = col("_update_id").isNotNull()
    changes = {
        name: (
            has_update,
            _to_storage_format(name, _find_stat_entry("_stats", name)["val"]),
        )
        for name in RESULT_COLUMNS
    }
    return update_columns_where(merged, changes).drop("_stats")


def patch(careers: DataFrame, updates: DataFrame) -> DataFrame:
    """Set each column from the latest update containing it, leaving other columns unchanged.

    Adds ``_updates``, the number of distinct valid updates for the player.
    """
    columns = (*RESULT_COLUMNS, "awards")
    entries = filter_valid_updates(updates).withColumn("stats", reverse("stats"))
    entries = entries.withColumns(
        {name: _find_stat_entry("stats", name) for name in columns}
    )

    def aggregate_latest(name: str) -> Column:
        versioned_value = struct(*UPDATE_ORDER, col(name)["val"].alias("val"))
        return F.max(when(isnotnull(name), versioned_value)).alias(name)

    # Deduplicate updates first so that a single pass yields both the values and the count.
    deduplicated = entries.groupBy("player_id", "update_id").agg(
        *map(aggregate_latest, columns)
    )
    values = struct(*[F.max(name).alias(name) for name in columns]).alias("_patch")
    patches = deduplicated.groupBy("player_id").agg(
        values, count("*").alias("_updates")
    )
    merged = salted_lookup(careers, patches, ["player_id"], "entry_id")
    patch_col = col("_patch")
    changes = {
        name: (
            patch_col[name].isNotNull(),
            _to_storage_format(name, patch_col[name]["val"]),
        )
        for name in columns
    }
    return (
        update_columns_where(merged, changes)
        .withColumn("_updates", zero_if_null("_updates"))
        .drop("_patch")
    )


def _find_stat_entry(stats_column: str, stat_name: str) -> Column:
    """Return the first entry for ``stat_name`` in the stats array, or null if there is none."""
    return get(stats_column, index_of(col(stats_column)["stat"], stat_name))


def _to_storage_format(name: str, text: Column) -> Column:
    """Convert a worker's raw text to the working table's storage format for column ``name``."""
    return (
        parse_boolean(text)
        if SCHEMAS["saved_careers"][name].dataType == BOOLEAN
        else present(text)
    )
