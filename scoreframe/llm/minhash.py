"""Compute shingle sets and MinHash LSH bands for a batch of texts within a task.

Signatures need one hash per shingle (Li, Owen and Zhang, "One Permutation Hashing", 2012), and
empty bins are filled as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreframe.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    mix64,
    window_hashes,
)

_EMPTY_SENTINEL = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Enough bands of ``band_rows`` bins are used to keep the
    false negative probability for a pair exactly at the threshold below ``miss_chance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct ASCII-lowercased shingles as sorted 64-bit hashes.

        A text shorter than the shingle size yields one shingle; a text with no words yields none.
        """
        words = EncodedWords.of(pc.ascii_lower(texts))
        width = self.shingle_words
        hashes = words.distinct_hashes()[words.codes]
        shingles, sets = window_hashes(hashes, width), []
        for start, end in pairwise(lengths_to_offsets(words.counts).tolist()):
            if end - start < width:
                sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
            else:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per shingle set. All sets must be non-empty."""
        n_bins = self.bands * self.band_rows
        shingles = np.concatenate(sets)
        row_offsets = np.repeat(np.arange(len(sets)) * n_bins, list(map(len, sets)))
        min_hashes = np.full(len(sets) * n_bins, _EMPTY_SENTINEL, np.uint64)
        np.minimum.at(
            min_hashes, row_offsets + (shingles % n_bins).astype(np.int64), shingles
        )
        # Densify: fill each empty bin from the first non-empty bin in a probe order shared by all sets.
        dense = min_hashes.copy()
        empty_indices = np.flatnonzero(min_hashes == _EMPTY_SENTINEL)
        for attempt in count(1):
            if not len(empty_indices):
                return dense.reshape(-1, n_bins)
            seeds = np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)
            probes = (mix64(seeds) % n_bins).astype(np.int64)
            bins = empty_indices % n_bins
            dense[empty_indices] = probed_hashes = min_hashes[
                empty_indices - bins + probes[bins]
            ]
            empty_indices = empty_indices[probed_hashes == _EMPTY_SENTINEL]

    def buckets(self, sets: list[np.ndarray]) -> pa.ListArray:
        """Return one LSH bucket key per band for each set. Empty sets have no buckets."""
        non_empty_sets = [shingles for shingles in sets if len(shingles)]
        bins = (
            self.signatures(non_empty_sets).ravel()
            if non_empty_sets
            else np.empty(0, np.uint64)
        )
        keys = window_hashes(bins, self.band_rows)[:: self.band_rows].reshape(
            -1, self.bands
        )
        keys = mix64(keys + np.arange(self.bands, dtype=np.uint64))
        offsets = lengths_to_offsets(
            [self.bands if len(shingles) else 0 for shingles in sets]
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), keys.ravel().view(np.int64)
        )


def meets_jaccard_threshold(
    a: np.ndarray, b: np.ndarray, ratio: tuple[int, int]
) -> bool:
    """Check whether the Jaccard similarity of two sorted sets is at least ``ratio``."""
    (small, large), (numerator, denominator) = sorted((a, b), key=len), ratio
    if not len(small) or denominator * len(small) < numerator * len(large):
        return False
    n_common = np.count_nonzero(
        large.take(large.searchsorted(small), mode="clip") == small
    )
    return denominator * n_common >= numerator * (len(small) + len(large) - n_common)
