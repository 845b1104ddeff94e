"""SparkSession setup and default tuning for scoreframe jobs."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.java_gateway import java_import
from pyspark.sql import SparkSession

# Static configuration that must be set before the session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when build-side partitions are small, to avoid sorting page rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A row may hold an entire HTML page, so keep batch sizes small.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    # Pages compress about 10x, so even small files and shuffles benefit from using all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The JVM won't JIT-compile larger methods, which codegen emits when parsing many dirty columns.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Defaults to one partition per core in local mode; on a cluster, set it to suit the cluster size.
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# PySpark resolves these classes by simple name for every lambda and column list. Without an
# explicit Py4J import, each lookup scans all JARs several times.
_BRIDGE_CLASSES = (
    "org.apache.spark.api.python.PythonUtils",
    "org.apache.spark.sql.api.python.PythonSQLUtils",
)


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    ``settings`` override the ``spark-submit`` configuration, which overrides ``DEFAULTS``. The
    defaults only affect speed and memory usage, not results.
    """
    builder = SparkSession.builder.config(map={**STARTUP_DEFAULTS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc, defaults = spark.sparkContext, dict(DEFAULTS)
    if sc.master.startswith("local"):
        defaults[_SHUFFLE_PARTITIONS] = sc.defaultParallelism
    explicit_conf = {**dict(sc.getConf().getAll()), **(settings or {})}
    for key in defaults.keys() - explicit_conf.keys():
        spark.conf.set(key, defaults[key])
    for class_name in _BRIDGE_CLASSES:
        java_import(spark._jvm, class_name)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, a proxy for cluster parallelism."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))
