"""Substring deduplication using sliding windows of sentences.

A *span* is a window of a few consecutive sentences. Spans are matched across the corpus by a
128-bit hash. The first occurrence of each is kept, and every sentence covered by a later occurrence
is removed.

First occurrences are computed with an aggregation, and only they are joined back to the documents.
This avoids skew: a passage shared by a third of the corpus is one row per task before the shuffle,
and one row after it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, min_by, when
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from scoreframe.llm.batches import rebatch_by_bytes
from scoreframe.llm.texts import select_id_and_text, sanitize_utf8

# A sentence ends at a newline, at terminal punctuation followed by whitespace, or at full-width
# terminal punctuation. It includes closing quotes, closing brackets and trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(r"""[.!?…]["'”’»)\]]{0,3}\s+|[\n。！？]\s*""")

# Longer sentences are split into clauses. Otherwise a duplicate that starts or ends mid-sentence
# would leave that whole sentence in place, and short duplicates would often go undetected.
_LONG_SENTENCE_CHARS = 120
_CLAUSE_END_PATTERN = re.compile(r"[,;:]\s+|[，；]\s*")

# Transcripts, lists and spam can lack punctuation. Clauses with more words than this are split by
# content-defined chunking, with a boundary in every window of _WORDS_PER_CHUNK words.
_CLAUSE_WORDS = 20
_WORDS_PER_CHUNK = 10
_SPACED_WORD_PATTERN = re.compile(r"\s*\S+\s*")

_LONG = pa.int64()
_SPAN_SCHEMA = pa.schema(
    {"doc_id": _LONG, "span_no": pa.int32(), "high": _LONG, "low": _LONG}
)
_REMOVAL_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed_sentences": _LONG, "removed_words": _LONG}
)


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum span length for a repeat to count as a duplicate rather than a chance match.

    A span needs ``sentences`` sentences and ``words`` words, or ``long_words`` in fewer sentences.
    """

    sentences: int = 3
    words: int = 20
    long_words: int = 30

    def __post_init__(self):
        if min(self.sentences, self.words, self.long_words) < 1:
            raise ValueError("A span needs at least one sentence and one word")

    def spans(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return sorted slice bounds of the shortest spans starting or ending at each sentence."""
        word_offsets = list(accumulate(word_counts, initial=0))
        spans = set()
        for boundary, offset in enumerate(word_offsets):
            end = max(
                boundary + self.sentences,
                bisect_left(word_offsets, offset + self.words),
            )
            spans.add(
                (
                    boundary,
                    min(end, bisect_left(word_offsets, offset + self.long_words)),
                )
            )
            start = min(
                boundary - self.sentences,
                bisect_right(word_offsets, offset - self.words) - 1,
            )
            spans.add(
                (
                    max(
                        start, bisect_right(word_offsets, offset - self.long_words) - 1
                    ),
                    boundary,
                )
            )
        return sorted(
            span for span in spans if span[0] >= 0 and span[1] < len(word_offsets)
        )


def remove_repeated_spans(
    docs: DataFrame, thresholds: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove from ``text`` the sentences of every span that occurred earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Matching is
    case-sensitive and normalises whitespace. All other text is unchanged. Long sentences are
    matched and removed in chunks, and count as removed if their last chunk is removed.

    Preserves all rows and columns, and adds or overwrites ``removed_sentences`` and
    ``removed_words``. Null text stays null, text shorter than a span is unchanged, and a full
    duplicate becomes empty. Rows with the same ``doc_id`` are treated as one document and have the
    same spans removed; rows with a null id pass through and do not affect others. Long texts are
    processed in full. Empty input returns no rows.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            doc_spans = [
                _hash_distinct_spans(text, thresholds)
                for text in batch["text"].to_pylist()
            ]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, doc_spans)))
            span_nos = np.array(
                [span_no for spans in doc_spans for span_no in spans.values()], np.int32
            )
            hash_halves = np.frombuffer(
                b"".join(b"".join(spans) for spans in doc_spans), np.int64
            )
            yield pa.record_batch(
                [doc_ids, span_nos, hash_halves[0::2], hash_halves[1::2]], _SPAN_SCHEMA
            )

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans(texts: pa.Array, retained_spans: pa.Array) -> pa.Array:
        pairs = (
            (text.as_py(), set(span_nos.as_py() or ()))
            for text, span_nos in zip(texts, retained_spans)
        )
        return pa.array(
            [_cut(text, span_nos, thresholds) for text, span_nos in pairs],
            _REMOVAL_RESULT_TYPE,
        )

    has_id = col("doc_id").isNotNull()
    spans = select_id_and_text(docs.where(has_id)).mapInArrow(
        hash_spans, from_arrow_schema(_SPAN_SCHEMA)
    )
    first_occurrences = spans.groupBy("high", "low").agg(
        F.min("doc_id").alias("doc_id"), min_by("span_no", "doc_id").alias("span_no")
    )
    retained_spans = first_occurrences.groupBy("doc_id").agg(
        collect_list("span_no").alias("_cut")
    )
    joined = docs.drop("_cut").join(retained_spans, "doc_id", "left")
    text = when(has_id, sanitize_utf8("text")).otherwise("")
    # Mark the UDF nondeterministic so the optimiser does not duplicate it in a downstream filter.
    result = joined.withColumn("_cut", remove_spans.asNondeterministic()(text, "_cut"))
    columns = {name: col("_cut")[name] for name in _REMOVAL_RESULT_TYPE.names}
    return result.withColumns(columns | {"text": coalesce("_cut.text", "text")}).drop(
        "_cut"
    )


def split_sentences(text: str) -> list[str]:
    """Split text losslessly into sentences. Only blank text produces a blank sentence."""
    sentences = []
    for sentence in _split_after(_SENTENCE_END_PATTERN, text):
        if len(sentence) <= _LONG_SENTENCE_CHARS:
            sentences.append(sentence)
            continue
        for clause in _split_after(_CLAUSE_END_PATTERN, sentence):
            sentences += _pieces(clause)
    return sentences


def _pieces(clause: str) -> list[str]:
    """Split a long clause after the word with the minimum hash in each sliding window.

    A duplicate gets the same boundaries as its original from its first window to its last,
    regardless of the surrounding text. See Schleimer, Wilkerson and Aiken, "Winnowing", 2003.
    """
    words = clause.split()
    if len(words) <= _CLAUSE_WORDS:
        return [clause]
    hashes = list(map(xxh3_64_intdigest, map(str.encode, words)))
    boundaries = [0]
    for window_start, new_hash in enumerate(hashes[_WORDS_PER_CHUNK - 1 :]):
        if boundaries[-1] <= window_start or new_hash < hashes[boundaries[-1] - 1]:
            boundaries.append(
                hashes.index(
                    min(hashes[window_start : window_start + _WORDS_PER_CHUNK]),
                    window_start,
                )
                + 1
            )
    spaced_words = _SPACED_WORD_PATTERN.findall(clause)
    chunk_ranges = pairwise([*boundaries, len(words)])
    return [
        "".join(spaced_words[start:end]) for start, end in chunk_ranges if start < end
    ]


def _split_after(delimiter: re.Pattern, text: str) -> list[str]:
    first_word_offset = len(text) - len(text.lstrip())
    ends = [match.end() for match in delimiter.finditer(text, first_word_offset)]
    return [
        text[start:end]
        for start, end in zip([0, *ends], [*ends, len(text)])
        if start < end
    ]


def _enumerate_spans(
    spans: list[tuple[int, int]],
) -> Iterator[tuple[int, tuple[int, int]]]:
    """Enumerate spans, numbering the first ``-len(spans)`` so that it encodes the span count."""
    return zip([-len(spans), *range(1, len(spans))], spans)


def _hash_distinct_spans(text: str, thresholds: SpanThresholds) -> dict[bytes, int]:
    """Map the hash of each distinct span in the text to the number of its first occurrence."""
    words = [sentence.split() for sentence in split_sentences(text)]
    normalized = [" ".join(sentence).encode() for sentence in words]
    first_occurrences: dict[bytes, int] = {}
    for span_no, (start, end) in _enumerate_spans(
        thresholds.spans(list(map(len, words)))
    ):
        first_occurrences.setdefault(
            xxh3_128_digest(b" ".join(normalized[start:end])), span_no
        )
    return first_occurrences


def _cut(
    text: str, retained_spans: Collection[int], thresholds: SpanThresholds
) -> tuple[str | None, int, int]:
    """Remove every span whose number is not in ``retained_spans``.

    Returns the remaining text (None if unchanged) and the counts of removed sentences and words.
    """
    all_retained = -len(retained_spans) in retained_spans
    if all_retained:
        return None, 0, 0
    sentences = split_sentences(text)
    word_counts = [len(sentence.split()) for sentence in sentences]
    removed_indices = {
        index
        for span_no, span in _enumerate_spans(thresholds.spans(word_counts))
        if span_no not in retained_spans
        for index in range(*span)
    }
    if not removed_indices:
        return None, 0, 0
    remaining: list[str] = []
    for index, sentence in enumerate(sentences):
        if index not in removed_indices:
            remaining.append(sentence)
        elif remaining and "\n" in sentence and "\n" not in remaining[-1]:
            # Preserve the newline after a removed sentence to avoid merging two paragraphs.
            remaining[-1] = remaining[-1].rstrip() + "\n"
    cleaned_text = (
        "".join(remaining).rstrip()
        if len(sentences) - 1 in removed_indices
        else "".join(remaining)
    )
    is_sentence_end = [
        i == len(sentences) - 1 or bool(_SENTENCE_END_PATTERN.search(sentences[i]))
        for i in removed_indices
    ]
    return (
        cleaned_text,
        sum(is_sentence_end),
        sum(word_counts[index] for index in removed_indices),
    )
