"""Skew-resistant deduplication and lookup joins by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from scoreframe.operators.columns import quoted
from scoreframe.session import shuffle_partitions


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    This uses an aggregate, so partial aggregation reduces each key to one row per task before the
    shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(df, keys, order_by, agg_func) -> DataFrame:
    value_struct = struct(*[quoted(name) for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based row number in ``place``.

    For limits of up to 1000, Spark applies the limit in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a lookup table that has at most one row per key. Null keys never match.

    Adaptive query execution (AQE) splits a skewed key of ``df`` only if both sides of the join come
    directly from a shuffle, which is not true of a table just grouped by the same keys. Wrapping
    the join keys in a struct forces a shuffle on both sides. Null, often the most skewed key, is
    explicitly salted with the first column of ``df``.
    """
    has_key = reduce(and_, map(isnotnull, keys))
    salt = when(~has_key, F.hash(quoted(df.columns[0])))
    left = df.withColumn("_wanted", struct(*keys, salt.alias("_salt")))
    right_key = struct(*keys, lit(None).cast("int").alias("_salt"))
    right = lookup_df.filter(has_key).withColumn("_offered", right_key).drop(*keys)
    joined = left.join(right, col("_wanted") == col("_offered"), "left")
    return joined.drop("_wanted", "_offered")


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    salts: str | None = None,
) -> DataFrame:
    """Left-join like ``lookup``, salting the keys to handle heavy skew without relying on AQE.

    Each key's rows are distributed across all partitions by hashing ``salt_by``, and its lookup row
    is replicated only for the salts that occur. This scans the keys of ``df`` twice, unless
    ``salts`` names a column of ``lookup_df`` that holds each key's ``collect_salts`` result.
    """
    salted = _with_salt(df, salt_by)
    if salts:
        replicated = lookup_df.withColumn("_salt", explode(salts))
    else:
        replicated = (
            salted.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
        )
    value_columns = [name for name in lookup_df.columns if name not in (*keys, salts)]
    joined = salted.join(replicated, [*keys, "_salt"], "left")
    return joined.select(*map(quoted, [*df.columns, *value_columns]))


def collect_salts(df: DataFrame, salt_by: Column | str) -> Column:
    """Aggregate the salts ``salted_lookup`` assigns to a key's rows, at most one per partition."""
    return collect_set(_salt(df, salt_by))


def with_key_aggregates(
    df: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    salt_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add per-key aggregates to each row, like a window, without sending a whole key to one task.

    Values are partially aggregated before the shuffle and joined back as in ``salted_lookup``. Rows
    are dropped if their key is null or their aggregates do not satisfy ``having``.
    """
    salted = _with_salt(df, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = salted.groupBy(key).agg(
        *agg_exprs, collect_set("_salt").alias("_salt")
    )
    aggregated = aggregated if having is None else aggregated.filter(having)
    return salted.join(
        aggregated.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def _with_salt(df: DataFrame, salt_by: Column | str) -> DataFrame:
    return df.withColumn("_salt", _salt(df, salt_by))


def _salt(df: DataFrame, salt_by: Column | str) -> Column:
    num_salts = shuffle_partitions(df.sparkSession)
    return pmod(xxhash64(salt_by), lit(num_salts)).cast("int")


def with_share(counts: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Add ``share``: each row's ``count_column`` as a fraction of the total for its key."""
    totals = counts.groupBy(*keys).agg(F.sum(count_column).alias("_total"))
    shares = lookup(counts, totals, keys).withColumn(
        "share", col(count_column) / col("_total")
    )
    return shares.drop("_total")
