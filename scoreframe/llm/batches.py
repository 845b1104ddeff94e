"""Array helpers for processing Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Processing text takes tens of times its size in memory, so limit how much a task handles at once.
TARGET_BATCH_BYTES = 1 << 20

# Added to each row's text size so that batches of empty texts are bounded too.
_ROW_OVERHEAD_BYTES = 64

# The odd multipliers used by Fibonacci hashing and the SplitMix64 finaliser.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    size: int = TARGET_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, emitting a batch once ``column`` reaches ``size`` bytes."""
    buffer, remaining_bytes = [], size
    for batch in batches:
        start = 0
        for end, length in enumerate(pc.binary_length(batch[column]).to_pylist(), 1):
            remaining_bytes -= (length or 0) + _ROW_OVERHEAD_BYTES
            if remaining_bytes <= 0:
                yield pa.concat_batches([*buffer, batch[start:end]])
                buffer, remaining_bytes, start = [], size, end
        if start < len(batch):
            buffer.append(batch[start:])
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class EncodedWords:
    """The flattened words of several texts, dictionary-encoded as ``codes`` into ``distinct``."""

    counts: np.ndarray
    codes: np.ndarray
    distinct: list[bytes]

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split the texts on ASCII whitespace and dictionary-encode the words."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return cls(
            np.bincount(text_indices, minlength=len(texts)),
            encoded.indices.to_numpy(),
            distinct.tolist(),
        )

    def distinct_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxh3_64_intdigest, self.distinct), np.uint64, len(self.distinct)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that spreads uint64 values uniformly."""
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive uint64 values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for shift in range(width):
        hashes = hashes * _GOLDEN_GAMMA + values[shift : shift + n_windows]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
