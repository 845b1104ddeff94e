"""A keyed merge-on-read table with a ``foreachBatch`` sink for streaming upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from scoreframe.operators.keyed import last_per_key
from scoreframe.sources.outputs import OutputTable, TableVersion

FILES_PER_BATCH = 1000

# Number of buckets used to cluster stored rows.
BUCKETS = 1 << 16

# Id of the empty batch that initializes the table when the stream has had no input yet.
_NO_BATCH_ID = -1


class UpsertTable:
    """A table that keeps the last row per key by ``order_by``, breaking ties by latest batch.

    Each batch writes only its own rows as a delta layer, so write cost does not grow with the
    table; layers are merged on read. Once there are ``max_layers`` layers, the next write compacts
    them into one. Files are sorted by ``bucket``, a number derived from the key, so key lookups
    skip the files and row groups of all other buckets.
    """

    def __init__(
        self,
        table: OutputTable,
        keys: Sequence[str],
        order_by: Sequence = (),
        bucket: Column | None = None,
        max_layers: int = 16,
    ):
        self.table = table
        self.keys = keys
        self.order = [*order_by, "_batch_id"]
        self.max_layers = max_layers
        bucket_expr = xxhash64(keys[0]) if bucket is None else bucket
        self._bucket = pmod(bucket_expr, lit(BUCKETS)).cast("int")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Replaying a committed batch is a no-op."""
        layers = self._layers()
        if layers and layers[0].facts["batch_id"] >= batch_id:
            return
        df = df.withColumn("_batch_id", lit(batch_id).cast("bigint"))
        df = df.withColumn("_bucket", self._bucket)
        should_compact = len(layers) >= self.max_layers
        if should_compact:
            df = self._merged(self.table.read(layers).unionByName(df))
            df = df.repartitionByRange("_bucket", *self.keys)
        sorted_df = df.sortWithinPartitions("_bucket")
        self.table.publish(
            sorted_df, batch_id=batch_id, whole=should_compact or not layers
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally only those whose leading key columns match ``keys_df``."""
        layers = self._layers()
        df = self.table.read(layers)
        if keys_df is not None:
            (bucket_ids,) = keys_df.agg(collect_set(self._bucket)).first()
            pruned_df = df.filter(
                f"_bucket IN ({', '.join(map(str, bucket_ids or [-1]))})"
            )
            df = pruned_df.join(keys_df, keys_df.columns, "left_semi")
        return (self._merged(df) if len(layers) > 1 else df).drop(
            "_batch_id", "_bucket"
        )

    def follow(
        self,
        stream: DataFrame,
        transform: Callable[[DataFrame, int], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert all available stream data in micro-batches, then stop and return the table.

        ``transform`` maps a batch and its id to the rows to upsert. The checkpoint is stored with
        the table, so the next call resumes from it and processes only new files.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(
                transform(batch_df, batch_id) if transform else batch_df, batch_id
            )

        writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
        writer = writer.option(
            "checkpointLocation", f"{self.table.location}/_checkpoint"
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        if not self.table.newest():
            upsert_batch(
                stream.sparkSession.createDataFrame([], stream.schema), _NO_BATCH_ID
            )
        return self.read()

    def _merged(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.order).select(df.columns)

    def _layers(self) -> list[TableVersion]:
        """Return the latest full snapshot and all subsequent deltas, newest first."""
        layers = []
        for version in self.table.versions():
            layers.append(version)
            if version.facts["whole"]:
                break
        return layers
