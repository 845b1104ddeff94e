"""Exact token counts for documents of any length, computed by splicing overlapping chunks.

Large documents are split into overlapping chunks that are tokenized in parallel. A chunk's tokens
can only be wrong near its boundaries. A splice point is an offset, far enough from both boundaries,
where two adjacent chunks both start a word. Tokenizers keep no state between words, so the left
chunk is correct up to that offset and the right chunk is correct from there on. The total counts
the left chunk's tokens before the splice point and the right chunk's tokens after it.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    length,
    min_by,
    monotonically_increasing_id,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scoreframe.llm.batches import rebatch_by_bytes
from scoreframe.llm.texts import select_id_and_text
from scoreframe.llm.tokenizer_files import Tokenizer, TokenizerFile
from scoreframe.session import shuffle_partitions
from scoreframe.sources.workspace import materialize

# Overlap multiplier for retrying a document that has a chunk boundary with no splice point.
_OVERLAP_GROWTH_FACTOR = 16

_LONG = pa.int64()
_CHUNK_SCHEMA = pa.schema(
    {"row": _LONG, "n_chunks": _LONG, "chunk": _LONG, "text": pa.string()}
)
_SPLICE_POINT_SCHEMA = pa.schema(
    dict.fromkeys(("row", "n_chunks", "seam", "offset", "tokens"), _LONG)
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    chunk_chars: int = 32768,
    overlap: int = 256,
) -> DataFrame:
    """Count the tokens in each ``text``, matching a single tokenizer call on the full text.

    No special tokens are added; those already in the text get the library's default handling. Texts
    longer than ``chunk_chars`` are chunked and spliced. If an overlap has no shared word start, the
    document is retried with larger overlaps, in the worst case until it fits in a single chunk.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row, including duplicates and
    null ids. Both counts are 0 for null or empty text. Other columns are ignored, and empty input
    returns no rows. If an overlap has several splice points, the first is used.
    """
    if min(chunk_chars, overlap) < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    tokenizer_file = TokenizerFile(docs.sparkSession, tokenizer_path)

    @arrow_udf("bigint")
    def count_unchunked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = tokenizer_file.counter()
        for texts in batches:
            yield pa.array([counter.count(text.as_py()) for text in texts], _LONG)

    texts = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("bigint")
    )
    needs_chunking = length("text") > chunk_chars
    counts = texts.where(~needs_chunking).select(
        "doc_id", "n_bytes", count_unchunked("text").alias("n_tokens")
    )
    pending = large_docs = materialize(
        texts.where(needs_chunking).withColumn("row", monotonically_increasing_id())
    )
    while True:
        spliced_counts = materialize(
            _count_tokens_in_chunks(
                pending, tokenizer_file, max(chunk_chars, overlap), overlap
            )
        )
        completed = large_docs.select("row", "doc_id", "n_bytes").join(
            spliced_counts.dropna(), "row"
        )
        counts = counts.unionByName(completed.drop("row"))
        failed = spliced_counts.where(col("n_tokens").isNull())
        if failed.isEmpty():
            return counts
        pending = large_docs.join(failed, "row", "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _count_tokens_in_chunks(
    texts: DataFrame, tokenizer_file: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` per ``row``, or null if any two adjacent chunks share no splice point."""

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            chunks = [
                chunk
                for doc in batch.to_pylist()
                for chunk in _split_into_chunks(doc, stride, overlap)
            ]
            yield pa.RecordBatch.from_pylist(chunks, _CHUNK_SCHEMA)

    def tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in rebatch_by_bytes(batches):
            tokenizer = tokenizer or tokenizer_file.tokenizer()
            splice_points = [
                (chunk["row"], chunk["n_chunks"], *point)
                for chunk in batch.to_pylist()
                for point in _find_splice_points(chunk, tokenizer, stride, overlap)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(splice_points, pa.struct(_SPLICE_POINT_SCHEMA))
            )

    chunks = texts.select("row", "text").mapInArrow(
        chunk_texts, from_arrow_schema(_CHUNK_SCHEMA)
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(texts.sparkSession), "row", "chunk"
    )
    splice_points = repartitioned.mapInArrow(
        tokenize_chunks, from_arrow_schema(_SPLICE_POINT_SCHEMA)
    )
    offsets = splice_points.groupBy("row", "n_chunks", "seam", "offset").agg(
        F.sum("tokens").alias("tokens"), count("*").alias("sides")
    )
    shared_offsets = offsets.where(col("sides") == 2)
    boundary_counts = shared_offsets.groupBy("row", "n_chunks", "seam").agg(
        min_by("tokens", "offset").alias("net")
    )
    total = when(count("*") == F.max("n_chunks"), F.sum("net"))
    return boundary_counts.groupBy("row").agg(total.alias("n_tokens"))


def _split_into_chunks(doc: dict, stride: int, overlap: int) -> Iterator[dict]:
    starts = range(0, max(len(doc["text"]) - overlap, 1), stride)
    for chunk_index, start in enumerate(starts):
        text = doc["text"][start : start + stride + overlap]
        yield {
            "row": doc["row"],
            "n_chunks": len(starts),
            "chunk": chunk_index,
            "text": text,
        }


def _find_splice_points(
    chunk: dict, tokenizer: Tokenizer, stride: int, overlap: int
) -> Iterator[tuple]:
    """Yield candidate splice points as (boundary index, overlap offset, preceding token count).

    Boundary *n* (``seam``) follows chunk *n*. Counts are positive for the left chunk and negative
    for the right. The end of the document is also a boundary; the last chunk emits both its sides.
    """
    chunk_index = chunk["chunk"]
    is_last = chunk_index == chunk["n_chunks"] - 1
    word_starts, n_tokens = tokenizer.word_starts(chunk["text"])
    for offset in range(tokenizer.reach, overlap - tokenizer.reach):
        if chunk_index > 0 and offset in word_starts:
            yield chunk_index - 1, offset, -word_starts[offset]
        if not is_last and stride + offset in word_starts:
            yield chunk_index, offset, word_starts[stride + offset]
    if is_last:
        yield chunk_index, 0, n_tokens
        yield chunk_index, 0, 0
