"""Map-side filtering of rows by id, using a fixed-size broadcast bitmap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# The size of the bitmap, in 64-bit words.
_BITMAP_WORDS = 1 << 20


def split_by_bitmap(
    df: DataFrame, targets: DataFrame, id_: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``id_`` may appear in ``targets``, and the rest.

    The target ids are mapped into a bitmap, so the first result contains every matching row. It may
    also contain false positives, which become more frequent as the bitmap fills up.
    """
    word = pmod(shiftright(id_, 6), lit(_BITMAP_WORDS))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), id_.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        targets.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    )
    is_set = (word == col("_word")) & (bit.bitwiseAND(col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")
