"""Row numbers, running totals and lag values for windows too large for one task.

A regular window sends all rows of a key to one task. These operators range-partition the rows into
evenly sized partitions regardless of key skew. Each partition is processed independently, then
adjusted with the values carried over from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from scoreframe.functions.numbers import zero_if_null
from scoreframe.sources.workspace import materialize

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33

# Sorts after every 32-bit pick.
_NULL_PICK_SENTINEL = 2**31


def roster_order() -> Column:
    """Return the sort key for processing roster entries, as a struct without nulls.

    Entries sort by draft year, then pick (nulls last), then entry id.
    """
    pick = coalesce(col("pick").cast("bigint"), lit(_NULL_PICK_SENTINEL))
    return struct("draft_year", pick.alias("pick"), "entry_id")


def with_ordinal(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add ``ordinal``, a global 0-based row index, and return the result with its row count."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(ordered.withColumn("_place", monotonically_increasing_id()))
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    # Collects only one row per shuffle partition.
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    partition_ids = range(max(partition_sizes, default=0) + 1)
    offsets = list(
        accumulate((partition_sizes.get(i, 0) for i in partition_ids), initial=0)
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[partition_id]
    ordinal = offset + col("_place").bitwiseAND(2**_ROW_BITS - 1)
    return indexed.withColumn("ordinal", ordinal).drop("_place"), offsets[-1]


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's running sum per key, excluding the current row; the first row gets 0."""
    return _aggregate_preceding_rows(
        df,
        keys,
        order_by,
        values,
        F.sum,
        lambda a, b: zero_if_null(a) + zero_if_null(b),
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the ``order_by`` columns from the key's preceding row."""
    return _aggregate_preceding_rows(
        df, keys, order_by, {"previous": struct(*order_by)}, F.max, greatest
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Aggregate preceding rows. ``keys`` must be non-null and ``order_by`` unique within a key."""
    # Range bounds are sampled, so materialize to ensure both uses below see the same partitions.
    repartitioned = df.repartitionByRange(*keys, *order_by)
    materialized = materialize(repartitioned.withColumn("_block", spark_partition_id()))
    partition_keys = [*keys, "_block"]

    def build_preceding_window(
        partition_columns: Sequence[str], sort_columns: Sequence[Column | str]
    ):
        window = Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    partition_aggregates = materialized.groupBy(*partition_keys).agg(
        *[agg_func(v).alias(n) for n, v in values.items()]
    )
    carry_exprs = {
        f"_carry_{name}": agg_func(name).over(build_preceding_window(keys, ["_block"]))
        for name in values
    }
    # Only keys that span a partition boundary carry a value over: at most one row per partition.
    carry_df = (
        partition_aggregates.withColumns(carry_exprs)
        .drop(*values)
        .dropna(how="all", subset=list(carry_exprs))
    )

    local_exprs = {
        name: agg_func(value).over(build_preceding_window(partition_keys, order_by))
        for name, value in values.items()
    }
    joined = materialized.withColumns(local_exprs).join(
        broadcast(carry_df), partition_keys, "left"
    )
    combined_exprs = {
        name: combine(col(name), col(f"_carry_{name}")) for name in values
    }
    return joined.withColumns(combined_exprs).drop("_block", *carry_exprs)
