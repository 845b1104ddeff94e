"""Shared storage for intermediate tables and default job output."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scoreframe.session import shuffle_partitions
from scoreframe.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be accessible to all executors.

    It may be left unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scoreframe-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession) -> str:
    """Return a unique run path under the shared directory."""
    return f"{shared_folder(spark)}/run-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared directory as Parquet and read them back.

    The result is computed only once and survives executor loss. The files are deleted when the
    application exits.
    """
    spark = rows.sparkSession
    path = _new_scratch_folder(spark)
    rows.write.mode("append").option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_observed(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and collect aggregate metrics during the write."""
    observation = Observation()
    metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    materialized_df = materialize(rows.observe(observation, *metric_cols))
    return materialized_df, observation.get


def materialize_bucketed(rows: DataFrame, join_key: str) -> DataFrame:
    """Materialize the rows bucketed by ``join_key`` so joins on that key do not shuffle them."""
    spark = rows.sparkSession
    table_name = f"scratch_{uuid4().hex}"
    writer = rows.write.format("parquet").bucketBy(shuffle_partitions(spark), join_key)
    writer.option("path", _new_scratch_folder(spark)).saveAsTable(table_name)
    bucketed_df = spark.table(table_name)
    # The DataFrame retains the bucketing metadata, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def _new_scratch_folder(spark: SparkSession) -> str:
    shared_dir = shared_folder(spark)
    name = f"scratch-{uuid4().hex}"
    Folder(spark, shared_dir).reserve_temporary(name)
    return f"{shared_dir}/{name}"
