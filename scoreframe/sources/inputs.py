"""Batch and streaming readers that load input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoreframe.functions.keys import build_player_url
from scoreframe.functions.status import is_fetch_success
from scoreframe.sources.files import Folder, fingerprint
from scoreframe.sources.outputs import OutputFolder
from scoreframe.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the default path of an input table's Parquet file or directory."""
    return f"{data_dir}/{table}.parquet"


def resolve_table_location(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return an input table's path, preferring the latest version published to ``data_dir``."""
    latest_version = OutputFolder(spark, data_dir).table(table).newest()
    return latest_version.path if latest_version else table_path(data_dir, table)


def compute_fingerprints(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return table fingerprints to store with a result so a restart can detect changed inputs."""
    return [
        fingerprint(spark, resolve_table_location(spark, data_dir, table))
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(SCHEMAS[table]).parquet(
        resolve_table_location(spark, data_dir, table)
    )


def read_table_or_empty(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it does not exist yet."""
    if Folder(spark, resolve_table_location(spark, data_dir, table)).has("."):
        return read_table(spark, data_dir, table)
    return spark.createDataFrame([], SCHEMAS[table]).limit(0)


def read_pages(
    spark: SparkSession, data_dir: str, player_ids: Sequence[str] = ()
) -> DataFrame:
    """Read successful fetches, including superseded ones, optionally filtered by player ID."""
    return read_table(spark, data_dir, "player_fetches").filter(
        is_fetch_success() & player_url_filter(player_ids)
    )


def player_url_filter(player_ids: Sequence[str]) -> Column:
    """Build a URL filter that supports predicate pushdown. Matches all rows if no IDs are given."""
    urls = [build_player_url(lit(player_id)) for player_id in player_ids]
    return col("url").isin(urls) if urls else lit(True)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream, using the same path resolution as batch jobs."""
    location = resolve_table_location(spark, data_dir, table)
    if not Folder(spark, location).has("."):
        raise FileNotFoundError(location)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the latest file seen.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, _, name = location.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")
