"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Documents are grouped into blocks within their input partitions. Each block is dictionary-encoded
   into its distinct words (pre-tokens) and the word index at every position in its texts.
2. Words are hash-partitioned into buckets, so all requests for a word land in the same bucket. The
   word is encoded there once, and its token ids are returned to each requesting block.
3. Each block is joined with its responses, and the token ids are reassembled by position.

Words, ids and positions are held in compressed columns, one row per block and bucket: one row per
word would take several times the corpus size on disk. A block requests each word only once, however
frequent, which avoids bucket skew. Positions are stored bucketed by block and are never shuffled.
"""

from __future__ import annotations

import sys
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import count, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from scoreframe.llm.batches import lengths_to_offsets, rebatch_by_bytes, concat_ranges
from scoreframe.llm.texts import select_id_and_text
from scoreframe.session import shuffle_partitions
from scoreframe.sources.workspace import materialize_bucketed

# The pre-tokenization pattern used by GPT-2 and compatible vocabularies.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so cap it at four times the size of the largest ones in use.
MAX_TOKENS = 1 << 20

_BINARY = pa.binary()
_REQUEST_TYPE = pa.struct(
    {"bucket": pa.int32(), "lengths": _BINARY, "letters": _BINARY}
)
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": _BINARY,
        "positions": _BINARY,
        "buckets": _BINARY,
        "requests": pa.list_(_REQUEST_TYPE),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"block": pa.int64(), "bucket": pa.int32(), "lengths": _BINARY, "ids": _BINARY}
)
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.list_(pa.int32()), "packed_ids": _BINARY}
)
_TOKEN_SCHEMA = pa.schema({"id": pa.int32(), "bytes": _BINARY})

# Number of documents reassembled or decoded at a time.
_DOCS_PER_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to id (also the merge rank), plus the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = GPT2_PATTERN

    def __post_init__(self):
        if len(self.ranks) > MAX_TOKENS:
            raise ValueError(f"A vocabulary may have up to {MAX_TOKENS} tokens")
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")

    @classmethod
    def read(cls, path: str | Path, pattern: str = GPT2_PATTERN) -> Vocabulary:
        """Read a rank file with one base64-encoded token and its id per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, block_bytes: int = 8 << 20
) -> DataFrame:
    """Encode each ``text`` in full, treating special-token strings as ordinary text.

    Returns one row per input row, including duplicates and rows with a null id: ``doc_id``, ``ids``
    and ``packed_ids`` (the same ids as little-endian 32-bit integers, for training files). Null or
    empty text yields no ids, and ties between merges go to the leftmost. Other columns are ignored,
    and empty input returns no rows. A block ends once it reaches ``block_bytes`` of text; a longer
    text is never split.
    """
    spark = docs.sparkSession
    pattern = vocabulary.pattern
    unsupported_chars = _find_unsupported_characters()
    n_buckets = 2 * shuffle_partitions(spark)
    ranks = spark.sparkContext.broadcast(vocabulary.ranks)

    def pretokenize_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        split = _build_pretokenizer(pattern, unsupported_chars)
        for block in rebatch_by_bytes(batches, size=block_bytes):
            yield pa.RecordBatch.from_pylist(
                [_pretokenize_block(block, split, n_buckets)], _BLOCK_SCHEMA
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_requests(batches, ranks.value)

    pretokenized = select_id_and_text(docs).mapInArrow(
        pretokenize_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    with_block_id = pretokenized.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(with_block_id, "block")
    requests = blocks.select("block", inline("requests"))
    partitioned_requests = requests.repartition(shuffle_partitions(spark), "bucket")
    responses = partitioned_requests.sortWithinPartitions("bucket").mapInArrow(
        encode_words, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    cogrouped = (
        blocks.drop("requests").groupBy("block").cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(_reassemble, from_arrow_schema(_ENCODED_SCHEMA))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids`` into a binary ``decoded`` column.

    The token lookup table is broadcast and applied a batch at a time, which avoids a shuffle. Null
    or empty ``ids`` decode to empty bytes, and any null or unknown id makes ``decoded`` null. All
    input rows and columns are preserved, except that an existing ``decoded`` column is overwritten.
    """
    columns = {"id": list(vocabulary.ranks.values()), "bytes": list(vocabulary.ranks)}
    token_bytes = encoded.sparkSession.sparkContext.broadcast(
        pa.record_batch(columns, _TOKEN_SCHEMA)
    )

    def decode_batch(ids: pa.ListArray) -> pa.Array:
        table = token_bytes.value
        tokens = table["bytes"].take(pc.index_in(ids.flatten(), table["id"]))
        offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    @arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        starts = range(0, len(ids) + 1, _DOCS_PER_BATCH)
        return pa.concat_arrays(
            [decode_batch(ids[start : start + _DOCS_PER_BATCH]) for start in starts]
        )

    return encoded.withColumn("decoded", decode_ids(col("ids").cast("array<int>")))


@cache
def _find_unsupported_characters() -> str:
    """Return the characters known to ``regex`` but missing from tiktoken's older Unicode tables."""
    assigned_chars = regex.sub(
        r"[\p{Cn}\p{Co}\p{Cs}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "new", pat_str=r"\p{Cn}+", mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoder.encode_ordinary(assigned_chars)).decode()


def _build_pretokenizer(
    pattern: str, unsupported_chars: str
) -> Callable[[str], list[str]]:
    """Build a splitter that matches tiktoken by treating unsupported characters as private-use."""
    compiled = regex.compile(pattern)
    unsupported = frozenset(unsupported_chars)
    masks = dict.fromkeys(map(ord, unsupported_chars), "\ue000")

    def split(text: str) -> list[str]:
        if text.isascii() or unsupported.isdisjoint(text):
            return compiled.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in compiled.finditer(text.translate(masks))
        ]

    return split


def _pretokenize_block(
    block: pa.RecordBatch, split: Callable[[str], list[str]], n_buckets: int
) -> dict:
    word_indices = defaultdict(count().__next__)
    texts = (text.as_py() for text in block["text"])
    encoded = [
        np.fromiter(map(word_indices.__getitem__, split(text)), np.int32)
        for text in texts
    ]
    words = [word.encode() for word in word_indices]
    positions = np.concatenate(encoded)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    buckets = (hashes % n_buckets).astype(np.int32)
    # Assign small indices to frequent words to improve compression.
    by_frequency = np.lexsort((buckets, -np.bincount(positions, minlength=len(words))))
    by_bucket = by_frequency[np.argsort(buckets[by_frequency], kind="stable")]
    requests = []
    for bucket, indices in groupby(by_bucket.tolist(), buckets.tolist().__getitem__):
        bucket_words = [words[index] for index in indices]
        compressed_words = zstandard.compress(b"".join(bucket_words))
        requests.append(
            (bucket, _compress_ints(list(map(len, bucket_words))), compressed_words)
        )
    return {
        "doc_ids": block["doc_id"].to_pylist(),
        "word_counts": _compress_ints(list(map(len, encoded))),
        "positions": _compress_ints(
            np.argsort(by_frequency).astype(np.int32)[positions]
        ),
        "buckets": _compress_ints(buckets[by_frequency]),
        "requests": requests,
    }


def _encode_requests(
    batches: Iterator[pa.RecordBatch], ranks: dict
) -> Iterator[pa.RecordBatch]:
    """Encode requests sorted by bucket, caching the distinct words of one bucket at a time."""
    word_encoder = tiktoken.Encoding(
        "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    )
    requests = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for bucket, bucket_requests in groupby(requests, lambda request: request["bucket"]):
        word_cache: dict[bytes, bytes] = {}
        for request in bucket_requests:
            word_bytes = zstandard.decompress(request["letters"])
            bounds = pairwise(
                lengths_to_offsets(_decompress_ints(request["lengths"])).tolist()
            )
            words = [word_bytes[start:end] for start, end in bounds]
            for word in words:
                if word not in word_cache:
                    ids = word_encoder.encode_ordinary(word.decode())
                    word_cache[word] = np.array(ids, np.int32).tobytes()
            encoded = [word_cache[word] for word in words]
            lengths = _compress_ints(
                np.fromiter(map(len, encoded), np.int32, len(encoded)) // 4
            )
            all_ids = _compress_ints(np.frombuffer(b"".join(encoded), np.int32))
            yield pa.record_batch(
                [[request["block"]], [bucket], [lengths], [all_ids]], _RESPONSE_SCHEMA
            )


def _reassemble(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    (block,) = blocks.to_pylist()
    answers = answers.sort_by("bucket")
    lengths = _decompress_ints(*answers["lengths"].to_pylist())
    ids = _decompress_ints(*answers["ids"].to_pylist())
    # Responses list words in bucket order; map each word index to its position in that order.
    response_indices = np.argsort(
        np.argsort(_decompress_ints(block["buckets"]), kind="stable")
    )
    starts = lengths_to_offsets(lengths)[response_indices]
    lengths = lengths[response_indices]
    positions = _decompress_ints(block["positions"])
    doc_starts = lengths_to_offsets(_decompress_ints(block["word_counts"]))

    batches = []
    for batch_start in range(0, len(block["doc_ids"]), _DOCS_PER_BATCH):
        bounds = doc_starts[batch_start : batch_start + _DOCS_PER_BATCH + 1]
        word_indices = positions[bounds[0] : bounds[-1]]
        tokens = ids[concat_ranges(starts[word_indices], lengths[word_indices])]
        offsets = lengths_to_offsets(lengths[word_indices])[bounds - bounds[0]]
        columns = [
            block["doc_ids"][batch_start : batch_start + _DOCS_PER_BATCH],
            pa.ListArray.from_arrays(offsets.astype(np.int32), tokens),
            [tokens[start:end].tobytes() for start, end in pairwise(offsets)],
        ]
        batches.append(pa.record_batch(columns, _ENCODED_SCHEMA))
    return pa.Table.from_batches(batches)


def _compress_ints(values: Sequence[int] | np.ndarray) -> bytes:
    """Compress 32-bit integers by byte plane, since the high-order bytes are mostly zero."""
    planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(*chunks: bytes) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(chunk), np.uint8).reshape(4, -1)
        for chunk in chunks
    ]
    stacked = np.hstack([np.empty((4, 0), np.uint8), *planes])
    return np.frombuffer(stacked.T.tobytes(), "<i4")
