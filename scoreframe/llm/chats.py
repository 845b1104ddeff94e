"""Format chat logs for training, dropping conversations that are a prefix of a longer one.

A server that logs the full history with every request stores each conversation many times, one
turn longer each time. Every turn is given a rolling hash of the preceding turns. A conversation is
a prefix exactly when its full hash matches one of those hashes, so a single anti-join removes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    length,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from scoreframe.functions.text import empty_if_null
from scoreframe.llm.id_bitmap import split_by_bitmap
from scoreframe.operators.ordering import with_preceding_sums
from scoreframe.sources.workspace import materialize

ASSISTANT = "assistant"
UNKNOWN_ROLE = "unknown"

_HASH_TYPE = "decimal(38,0)"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and content. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"


def format_chats(
    turns: DataFrame,
    *,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 4096,
) -> DataFrame:
    """Deduplicate and render conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Prefixes of longer conversations are dropped, and exact duplicates keep the lowest id. Returns
    ``conv_id``, ``part``, ``n_turns``, ``n_copies`` (identical conversations, including this one),
    ``text`` and ``assistant_spans``: the code point ranges [``start``, ``end``) to train on.
    ``part`` is 0 unless a conversation exceeds ``turns_per_row`` turns, in which case it is split
    across rows so that no single task has to collect an arbitrarily long conversation.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbers.
    Null turn numbers sort first; ties are broken by role, then by a hash of the text. Duplicate
    rows count once. Null text is treated as empty, long text is not truncated, and a null role
    becomes ``unknown``. Extra columns and rows with a null ``conv_id`` are ignored. Empty input
    returns no rows.
    """
    cleaned = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        empty_if_null("text").alias("text"),
    )
    parts = _with_part(cleaned, turns_per_row)
    deduplicated = parts.join(
        _deduplicate_prefixes(parts, turns_per_row), ["conv_id", "part"]
    )
    sorted_turns = sort_array(collect_set(struct(*_turn_sort_keys(), "text")))
    chats = deduplicated.groupBy("conv_id", "part", "n_copies").agg(
        sorted_turns.alias("turns")
    )
    rendered = transform("turns", lambda turn: concat(*_render_turn(turn, template)))
    return chats.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(rendered, "").alias("text"),
        _assistant_spans(col("turns"), template).alias("assistant_spans"),
    )


def _turn_sort_keys() -> list[Column]:
    return [col("turn"), col("role"), unhex(md5("text")).alias("digest")]


def _with_part(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Add ``part``: the turn's index in its conversation, integer-divided by ``turns_per_row``.

    Only conversations that may exceed that limit are numbered, using balanced range partitions.
    """
    turn_counts = turns.groupBy("conv_id").count()
    oversized = materialize(turn_counts.filter(col("count") > turns_per_row))
    long_chats, short_chats = split_by_bitmap(turns, oversized, xxhash64("conv_id"))
    numbered = with_preceding_sums(
        long_chats.distinct(), ["conv_id"], _turn_sort_keys(), {"part": lit(1)}
    )
    chunked = numbered.withColumn(
        "part", call_function("div", "part", lit(turns_per_row))
    )
    return chunked.unionByName(short_chats.withColumn("part", lit(0)))


def _rolling_hashes(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Compute each part's prefix hash ``before`` every turn, and its overall hash as ``total``.

    A sequence of turns hashes to the sum of their 96-bit hashes, each of which includes the turn's
    position in the conversation. The hashes of consecutive parts are therefore additive.
    """

    def hash_turn(turn: Column, index: Column) -> Column:
        fields = col("part") * turns_per_row + index, turn.role, turn.digest
        return xxhash64(*fields).cast("decimal(19,0)") * (1 << 32) + F.hash(*fields)

    def append_prefix_sum(sums: Column, turn_hash: Column) -> Column:
        return array_append(sums, (element_at(sums, -1) + turn_hash).cast(_HASH_TYPE))

    sorted_keys = sort_array(collect_set(struct(*_turn_sort_keys())))
    keys_by_part = turns.groupBy("conv_id", "part").agg(sorted_keys.alias("turns"))
    sums = aggregate(
        transform("turns", hash_turn),
        array(lit(0)).cast(f"array<{_HASH_TYPE}>"),
        append_prefix_sum,
    )
    return keys_by_part.withColumn("sums", sums).select(
        "conv_id",
        "part",
        F.slice("sums", 1, size("turns")).alias("before"),
        element_at("sums", -1).alias("total"),
    )


def _deduplicate_prefixes(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Return ``conv_id``, ``part`` and ``n_copies`` of the parts to render. No text is shuffled."""
    parts = materialize(_rolling_hashes(turns, turns_per_row))
    conversation_hashes = parts.groupBy("conv_id").agg(
        F.sum("total").alias("prefix"), F.max("part").alias("last")
    )
    distinct = conversation_hashes.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("last").alias("last"),
        count("*").alias("n_copies"),
    )

    is_single_part = (col("part") == 0) & (size("before") < turns_per_row)
    carry = {"carry": col("total")}
    multipart = with_preceding_sums(
        parts.filter(~is_single_part), ["conv_id"], ["part"], carry
    )
    with_carry = multipart.unionByName(
        parts.filter(is_single_part).withColumn("carry", lit(0))
    )
    prefixes = transform("before", lambda local_hash: local_hash + col("carry"))
    proper_prefixes = with_carry.select(explode(prefixes).alias("prefix")).distinct()

    maximal = distinct.join(proper_prefixes, "prefix", "left_anti")
    part = explode(sequence(lit(0), "last"))
    return maximal.select("conv_id", part.alias("part"), "n_copies")


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    header = concat(lit(template.before_role), turn.role, lit(template.after_role))
    return header, concat(turn.text, lit(template.after_text))


def _assistant_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(state: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = state.end + length(header)
        end = start + length(body)
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(turn.role == ASSISTANT, array_append(state.spans, span))
        return struct(end.alias("end"), spans.otherwise(state.spans).alias("spans"))

    initial_state = struct(
        lit(0).alias("end"), array().cast(_SPANS_TYPE).alias("spans")
    )
    return aggregate(turns, initial_state, accumulate_spans).spans
