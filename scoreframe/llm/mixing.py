"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks.

Each source's documents are shuffled, concatenated once per epoch, and split into fixed-size blocks.
The mix is a sequence of slots. Slot *n* maps to the *n*-th van der Corput point, which falls in one
source's interval of the cumulative weights, and that source's *k*-th slot is assigned its *k*-th
block. This preserves the source proportions in every contiguous range of the mix as well as overall.

Only ids and sizes are shuffled, never text. Cumulative sums use balanced range partitions, so
neither a very large source nor a very large number of sources ends up in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from scoreframe.functions.numbers import zero_if_null
from scoreframe.llm.texts import word_count
from scoreframe.operators.keyed import salted_lookup
from scoreframe.operators.ordering import with_ordinal, with_preceding_sums
from scoreframe.session import shuffle_partitions
from scoreframe.sources.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

# Equal-width bins per shuffle partition for the range join between points and source intervals.
_CELLS_PER_PARTITION = 8


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> WeightFunction:
    """Assign weights by source name. Unlisted and null sources default to ``others``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(others))
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered, _ = with_ordinal(sources, [col("source").asc_nulls_last()])
        index = (col("ordinal") % len(cycle)).cast("int")
        return numbered.withColumn("weight", lit(list(map(float, cycle)))[index]).drop(
            "ordinal"
        )

    return assign_weights


@dataclass(frozen=True)
class CorpusMix:
    """The result of mixing sources: per-document totals and the training order.

    ``documents`` has one row per document: ``doc_id``, ``source``, ``size``, its source's
    ``source_size`` and ``target``, and ``taken``, the tokens sampled from it across all epochs.

    ``pieces`` gives the training order when sorted by ``slot`` and ``offset`` (the position in the
    slot's block). Each row selects ``length`` tokens of ``doc_id``, beginning at token ``start``.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_size: int = 2048,
    size: Column | None = None,
    seed: int = 0,
) -> CorpusMix:
    """Mix documents across all values of ``source``, treating null as its own source.

    A token budget of ``total_share`` times the corpus size is allocated by weight. Each target is
    capped at ``max_epochs`` times the source's size, and the excess is redistributed to the others.
    Each source meets its target exactly by truncating one of its documents.

    ``size`` is a document's token count and defaults to the word count of ``text`` (0 for null).
    Empty documents are never sampled, and long ones span multiple blocks. Rows are deduplicated by
    ``doc_id``, keeping the largest. Null ids and other columns are ignored. Ties are broken by id,
    so the result depends only on ids, sizes and ``seed``. Empty input returns an empty mix.
    """
    size = zero_if_null(word_count(col("text")) if size is None else size).cast(
        "bigint"
    )
    metadata = struct(size.alias("size"), "source").alias("facts")
    valid_docs = docs.filter(col("doc_id").isNotNull()).select("doc_id", metadata)
    deduplicated = (
        valid_docs.groupBy("doc_id")
        .agg(F.max("facts").alias("facts"))
        .select("doc_id", "facts.*")
    )
    # ``origin`` is a null-safe join key; joining on ``source`` would drop the null source.
    source_key = coalesce(concat(lit("="), "source"), lit(""))
    doc_sizes = materialize(deduplicated).withColumn("origin", source_key)

    sources = weight_fn(
        doc_sizes.groupBy("origin", "source").agg(F.sum("size").alias("source_size"))
    )
    targets = _with_targets(sources, total_share, max_epochs)
    quotas = targets.select("origin", F.round("target").cast("bigint").alias("quota"))
    blocks = _assign_shuffled_blocks(doc_sizes, max_epochs, block_size, seed)
    # Force a sort-merge join: the schedule grows with the corpus but compresses enough to look broadcastable.
    scheduled = blocks.join(
        _build_block_schedule(quotas, block_size).hint("merge"), ["origin", "block"]
    )

    block_start = col("block") * block_size
    piece_start = greatest("doc_start", block_start)
    piece_end = least(col("doc_start") + col("size"), block_start + block_size, "quota")
    pieces = scheduled.filter(piece_start < piece_end).select(
        "slot",
        (piece_start - block_start).alias("offset"),
        "source",
        "epoch",
        "doc_id",
        (piece_start - col("doc_start")).alias("start"),
        (piece_end - piece_start).alias("length"),
    )
    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    target_lookup = targets.select("origin", "source_size", "target")
    documents = salted_lookup(doc_sizes, target_lookup, ["origin"], "doc_id").join(
        sampled_counts, "doc_id", "left"
    )
    return CorpusMix(
        documents.withColumn("taken", zero_if_null(col("taken"))).drop("origin"), pieces
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: each source's weight times a common level, up to its cap.

    Sources saturate in order of cap-to-weight ratio. Capping them in that order raises the level
    for the remaining sources until the first unsaturated source, and lowers it after that. The
    common level is therefore the maximum over all prefixes.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    prefix_sums = with_preceding_sums(
        sources.filter(weight > 0),
        [],
        [cap / weight, "origin"],
        {"capped": cap, "spent": weight},
    )
    remaining_budget = total_share * (total_size or 0) - col("capped")
    level = prefix_sums.agg(
        F.max(try_divide(remaining_budget, (total_weight or 0) - col("spent")))
    ).first()[0]
    return sources.withColumn("target", least(cap, weight * (level or 0.0)))


def _assign_shuffled_blocks(
    doc_sizes: DataFrame, epochs: int, block_size: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents and return one row per document, epoch and ``block`` spanned."""
    epoch = explode(sequence(lit(0), lit(epochs - 1)))
    doc_epochs = doc_sizes.filter(col("size") > 0).withColumn("epoch", epoch)
    sort_keys = ["epoch", xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"]
    doc_offsets = with_preceding_sums(
        doc_epochs, ["origin"], sort_keys, {"doc_start": col("size")}
    )
    return doc_offsets.withColumn(
        "block", _explode_range_bins(col("doc_start"), col("size"), block_size)
    )


def _build_block_schedule(quotas: DataFrame, block_size: int) -> DataFrame:
    """Return one row per ``slot`` with its assigned source and that source's ``block`` index.

    The first 2^k van der Corput points, scaled by 2^k, are a permutation of the integers below 2^k.
    With weights measured in blocks, each source therefore gets exactly one slot per block. Slots
    whose point falls beyond the last source's interval are unused.
    """
    spark = quotas.sparkSession
    n_blocks = _integer_divide(col("quota") + block_size - 1, block_size)
    active_sources = quotas.filter(col("quota") > 0)
    intervals = with_preceding_sums(
        active_sources, [], ["origin"], {"first_point": n_blocks}
    )
    total_blocks = active_sources.agg(F.sum(n_blocks)).first()[0] or 0
    bits = max(total_blocks - 1, 1).bit_length()
    bin_width = max(
        1, math.ceil(total_blocks / (_CELLS_PER_PARTITION * shuffle_partitions(spark)))
    )

    point = _reverse_bits(col("id"), bits)
    slots = spark.range(1 << bits).select(col("id").alias("slot"), point.alias("point"))
    source_bins = intervals.withColumn(
        "cell", _explode_range_bins(col("first_point"), n_blocks, bin_width)
    )
    candidates = slots.withColumn(
        "cell", _integer_divide(col("point"), bin_width)
    ).join(source_bins, "cell")
    matched = candidates.filter(
        (col("point") - col("first_point")).between(0, n_blocks - 1)
    )
    return with_preceding_sums(
        matched.select("slot", "origin", "quota"),
        ["origin"],
        ["slot"],
        {"block": lit(1)},
    )


def _reverse_bits(number: Column, bits: int) -> Column:
    shifted_bits = [
        shiftleft(shiftright(number, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), shifted_bits)


def _explode_range_bins(start: Column, length: Column, bin_width: int) -> Column:
    """Explode a range into one row for each fixed-width bin it overlaps."""
    last = start + length - 1
    return explode(
        sequence(_integer_divide(start, bin_width), _integer_divide(last, bin_width))
    )


def _integer_divide(number: Column, divisor: int) -> Column:
    return call_function("div", number, lit(divisor))
