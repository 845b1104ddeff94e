"""Working table maintenance: merge worker updates, and audit and restore snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from scoreframe.functions.numbers import number, whole
from scoreframe.functions.text import present
from scoreframe.operators import updates
from scoreframe.operators.keyed import first_per_key, with_share
from scoreframe.operators.working_table import (
    CAREERS,
    WorkingTable,
    is_pending,
    read_careers,
    typed_columns,
)
from scoreframe.sources.inputs import read_table
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.workspace import materialize


def merge_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
) -> DataFrame:
    """Overwrite all result columns with each player's latest update and publish ``careers``."""
    merged_df = _merge_updates(spark, data_dir, out_dir, careers, updates.overwrite)
    stat_cols = ("career_av", "games_played", "receiving_yards", "pro_bowls")
    update_id = col("_update_id").alias("update_id")
    return merged_df.select("entry_id", update_id, *typed_columns(*stat_cols, "note"))


def merge_patch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
) -> DataFrame:
    """Apply all updates as column-level patches in timestamp order and publish ``careers``."""
    merged_df = _merge_updates(spark, data_dir, out_dir, careers, updates.patch)
    stat_cols = (
        "career_av",
        "games_played",
        "receiving_yards",
        "yards_per_game",
        "pro_bowls",
    )
    return merged_df.select(
        "entry_id", col("_updates").alias("updates"), *typed_columns(*stat_cols, "note")
    )


def _merge_updates(
    spark: SparkSession, data_dir: str, out_dir, careers, merge_fn
) -> DataFrame:
    working_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    merged_df = materialize(
        merge_fn(working_table.read(), read_table(spark, data_dir, "stat_updates"))
    )
    output_df = merged_df.drop("_update_id", "_updates")
    OutputFolder(spark, out_dir).table(CAREERS).publish(
        output_df, complete=working_table.complete
    )
    return merged_df


def snapshot_diff(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Return entries that differ between the backup and saved snapshots, ignoring formatting."""
    column_specs = {
        "career_av": ("av", whole),
        "games_played": ("games", whole),
        "note": ("note", present),
    }
    parsed_values = struct(
        *[parse(name).alias(name) for name, (_, parse) in column_specs.items()]
    )
    backup_df = read_table(spark, data_dir, "backup_careers").select(
        "entry_id", parsed_values.alias("old")
    )
    saved_df = read_careers(spark, data_dir, careers).select(
        "entry_id", parsed_values.alias("new")
    )

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_cols = [
        when((change_type == "changed") & ~old[name].eqNullSafe(new[name]), name)
        for name in column_specs
    ]
    return (
        backup_df.join(saved_df, "entry_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "entry_id",
            change_type.alias("change"),
            array_compact(array(*changed_cols)).alias("changed_columns"),
            *[
                col(side)[name].alias(f"{side}_{suffix}")
                for name, (suffix, _) in column_specs.items()
                for side in ("old", "new")
            ],
        )
    )


def status_histogram(
    spark: SparkSession, data_dir: str, *, careers: str | None = None
) -> DataFrame:
    """Report enrichment coverage as row counts by snapshot, draft class and status note."""
    status = coalesce(present("note"), lit("(none)"))
    counts_df = (
        _union_with_backup(read_careers(spark, data_dir, careers), data_dir)
        .withColumnRenamed("_snapshot", "snapshot")
        .groupBy("snapshot", "draft_year", status.alias("status"))
        .agg(
            count("*").alias("entries"),
            count(number("career_av")).alias("with_av"),
            count(number("games_played")).alias("with_games"),
            count_if(is_pending()).alias("pending"),
        )
    )
    return with_share(counts_df, ["snapshot", "draft_year"], "entries")


def restore_from_backup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    careers: str | None = None,
) -> DataFrame:
    """Rebuild the working table from the roster and both snapshots, and publish ``careers``.

    Each entry takes all its results from a single row, preferring completed over pending, then
    saved over backup. The saved snapshot is the latest state of the working table.
    """
    roster_df = read_table(spark, data_dir, "roster")
    working_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    candidates_df = _union_with_backup(working_table.read(), data_dir).drop(
        *set(roster_df.columns) - {"entry_id"}
    )
    deduplicated_df = first_per_key(
        candidates_df, ["entry_id"], [is_pending(), col("_snapshot") != "saved"]
    )
    restored_df = materialize(roster_df.join(deduplicated_df, "entry_id", "left"))
    output_df = restored_df.drop("_snapshot")
    OutputFolder(spark, out_dir).table(CAREERS).publish(
        output_df, complete=working_table.complete
    )
    return restored_df.select(
        "entry_id",
        "player_id",
        coalesce("_snapshot", lit("none")).alias("source"),
        *typed_columns("career_av", "games_played", "note"),
        is_pending().alias("pending"),
    )


def _union_with_backup(saved_df: DataFrame, data_dir: str) -> DataFrame:
    """Union the saved and backup snapshots, tagging each row's source in ``_snapshot``."""
    backup_df = read_table(saved_df.sparkSession, data_dir, "backup_careers")
    return saved_df.withColumn("_snapshot", lit("saved")).unionByName(
        backup_df.withColumn("_snapshot", lit("backup")), allowMissingColumns=True
    )
