"""Jobs that profile and validate a roster before enrichment and prepare it for a crawl.

``roster`` overrides the input roster table with another source, such as a CSV file.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from scoreframe.functions.keys import guessed_id, literal_id, build_player_url
from scoreframe.functions.numbers import zero_if_null
from scoreframe.functions.text import is_missing
from scoreframe.operators.keyed import lookup
from scoreframe.operators.ordering import roster_order, with_ordinal
from scoreframe.operators.working_table import WorkingTable, is_pending, read_roster
from scoreframe.sources.files import fingerprint
from scoreframe.sources.inputs import resolve_table_location
from scoreframe.sources.outputs import OutputFolder

# A processed working table row must be refetched if any of these stats is missing.
REQUIRED_STATS = ("games_played", "receiving_yards", "pro_bowls")


def roster_profile(
    spark: SparkSession, data_dir: str, *, roster: str | None = None
) -> DataFrame:
    """Return the row count, null count and distinct count for each roster column."""
    roster_df = read_roster(spark, data_dir, roster)
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for position, name in enumerate(roster_df.columns)
    ]
    return roster_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def roster_head_tail(
    spark: SparkSession,
    data_dir: str,
    *,
    roster: str | None = None,
    head: int = 10,
    tail: int = 3,
) -> DataFrame:
    """Return the first and last rows in roster order, numbering the tail from the last row."""
    columns = ("entry_id", "draft_year", "pick", "player", "player_id")
    roster_df = read_roster(spark, data_dir, roster).select(
        roster_order().alias("order"), *columns
    )

    def take_rows(side: str, count: int, ascending: bool) -> DataFrame:
        limited_df = roster_df.orderBy("order", ascending=ascending).limit(count)
        sorted_rows = sort_array(collect_list(struct("order", *columns)), ascending)
        numbered_df = limited_df.agg(sorted_rows.alias("rows")).select(
            posexplode("rows")
        )
        return numbered_df.select(
            lit(side).alias("side"), (col("pos") + 1).alias("place"), "col.*"
        )

    return (
        take_rows("head", head, True)
        .unionByName(take_rows("tail", tail, False))
        .drop("order")
    )


def roster_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
) -> DataFrame:
    """Report issues that affect enrichment: missing values and duplicate ids or draft picks.

    Each duplicate references the first row with the same key. Writes ``roster_findings``.
    """
    roster_df = read_roster(spark, data_dir, roster)
    missing_checks = {
        "no_id": is_missing("player_id"),
        "no_name": is_missing("player"),
        "no_college": is_missing("college"),
        "no_team": is_missing("team"),
        "no_pick": zero_if_null("pick") < 1,
    }
    problems = array(
        *[when(condition, problem) for problem, condition in missing_checks.items()]
    )
    incomplete_df = roster_df.select(
        "entry_id", explode(problems).alias("problem")
    ).dropna()
    findings_df = (
        _find_duplicates(
            roster_df.filter(~missing_checks["no_id"]), ["player_id"], "repeated_id"
        )
        .unionByName(
            _find_duplicates(
                roster_df, ["league_id", "draft_year", "pick"], "repeated_pick"
            )
        )
        .unionByName(incomplete_df, allowMissingColumns=True)
    )
    return OutputFolder(spark, out_dir).table("roster_findings").publish(findings_df)


def _find_duplicates(roster: DataFrame, keys: list[str], problem: str) -> DataFrame:
    non_null_df = roster.dropna(subset=keys)
    first_entry_id = min_by("entry_id", roster_order()).alias("first_entry_id")
    duplicate_keys_df = (
        non_null_df.groupBy(*keys)
        .agg(first_entry_id, F.count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    return (
        lookup(non_null_df, duplicate_keys_df, keys)
        .filter(col("entry_id") != col("first_entry_id"))
        .select("entry_id", lit(problem).alias("problem"), "first_entry_id")
    )


def checkpoint_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
    batch_size: int = 20,
    batches_per_write: int = 250_000,
) -> DataFrame:
    """Number the roster rows in processing order and split them into checkpoint batches.

    Each write appends multiple whole batches to ``roster_batches``, and the table is the union of
    those writes. A restart resumes after the last written batch.
    """
    table = OutputFolder(spark, out_dir).table("roster_batches")
    roster_fingerprint = fingerprint(
        spark, str(roster or resolve_table_location(spark, data_dir, "roster"))
    )
    arguments = {"inputs": [roster_fingerprint], "batch_size": batch_size}
    numbered_df, row_count = with_ordinal(
        read_roster(spark, data_dir, roster), [roster_order()]
    )
    ordinal = col("ordinal")
    batch_no = col("batch_no")
    batches_df = numbered_df.withColumns(
        {
            "batch_no": expr(f"ordinal div {batch_size:d}"),
            "closes_batch": ((ordinal + 1) % batch_size == 0)
            | (ordinal == row_count - 1),
        }
    )
    committed_offsets = [
        version.facts["next_batch"] for version in table.versions_with(**arguments)
    ]
    batch_count = max(math.ceil(row_count / batch_size), 1)
    for start in range(
        max(committed_offsets, default=0), batch_count, batches_per_write
    ):
        end = start + batches_per_write
        table.publish(
            batches_df.filter(batch_no.between(start, end - 1)),
            next_batch=end,
            **arguments,
        )
    published_df = table.read(table.versions_with(**arguments))
    return published_df.select("entry_id", "ordinal", "batch_no", "closes_batch")


def name_key_candidates(
    spark: SparkSession, data_dir: str, *, roster: str | None = None
) -> DataFrame:
    """Derive two candidate page keys from each player name and report matches and collisions."""
    candidates_df = read_roster(spark, data_dir, roster).withColumns(
        {"literal_id": literal_id("player"), "guessed_id": guessed_id("player")}
    )
    key_counts_df = candidates_df.groupBy("guessed_id").agg(
        F.count("*").alias("sharers")
    )

    def matches_player_id(key: str) -> Column:
        return coalesce(col(key) == col("player_id"), lit(False))

    return lookup(candidates_df, key_counts_df, ["guessed_id"]).select(
        "entry_id",
        "literal_id",
        "guessed_id",
        matches_player_id("literal_id").alias("literal_hit"),
        matches_player_id("guessed_id").alias("guessed_hit"),
        zero_if_null("sharers").alias("sharers"),
    )


def pending_fetch_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    roster: str | None = None,
    careers: str | None = None,
) -> DataFrame:
    """List the pages to fetch in the next crawl, each with its highest-priority reason.

    An entry is ``new`` if it has no saved row, ``pending`` if that row has no AV, and
    ``incomplete`` if it lacks another required stat. Writes ``fetch_manifest``.
    """
    working_table = WorkingTable.find(spark, data_dir, careers, out_dir)
    manifest_df = fetch_manifest(
        read_roster(spark, data_dir, roster), working_table.read()
    )
    return (
        OutputFolder(spark, out_dir)
        .table("fetch_manifest")
        .publish(manifest_df, complete=working_table.complete)
    )


def fetch_manifest(roster: DataFrame, careers: DataFrame) -> DataFrame:
    """Return one row per roster player with missing or incomplete entries in ``careers``."""
    status_df = careers.select(
        "entry_id",
        is_pending().alias("pending"),
        is_pending(REQUIRED_STATS).alias("incomplete"),
    )
    reasons = lit(["new", "pending", "incomplete"])
    priority = (
        when(isnull("pending"), 0).when(col("pending"), 1).when(col("incomplete"), 2)
    )
    return (
        roster.select("entry_id", "player_id")
        .filter(~is_missing("player_id"))
        .join(status_df, "entry_id", "left")
        .filter(priority.isNotNull())
        .groupBy("player_id")
        .agg(reasons[F.min(priority)].alias("reason"), F.count("*").alias("entries"))
        .select("player_id", build_player_url().alias("url"), "reason", "entries")
    )
