"""A common interface over tokenizer file formats for counting tokens and finding splice points."""

from __future__ import annotations

import json
import re
from itertools import pairwise
from pathlib import Path
from typing import Protocol

import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from scoreframe.llm.byte_bpe import GPT2_PATTERN

# Size limit for broadcasting a tokenizer file; several times the size of the largest ones in use.
MAX_FILE_BYTES = 128 << 20

# Maximum number of characters a normaliser or split pattern may look past the start of a word.
_LOOKAHEAD = 16

# Bytes that byte-level vocabularies map to themselves; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


class Tokenizer(Protocol):
    """Tokenizer interface. A chunk boundary can affect word starts within ``reach`` characters."""

    reach: int

    def count(self, text: str) -> int:
        """Return the token count, without adding special tokens."""

    def word_starts(self, text: str) -> tuple[dict[int, int], int]:
        """Return the token count before each offset that no token can span, and the total count."""


class JsonTokenizer:
    """Wraps a ``tokenizers`` file. Words are encoded separately, so no token spans two words."""

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = self._library.get_added_tokens_decoder().values()
        self.reach = _LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )

    def count(self, text: str) -> int:
        return len(self._library.encode(text, add_special_tokens=False))

    def word_starts(self, text: str) -> tuple[dict[int, int], int]:
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_id_pairs = enumerate(pairwise(encoding.word_ids), 1)
        return {
            offsets[index][0]: index for index, (a, b) in word_id_pairs if a != b
        }, len(offsets)


class SentencePieceTokenizer:
    """Wraps a SentencePiece model. Reports no word starts if any piece has a space after text."""

    reach = _LOOKAHEAD

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        self._has_words = not any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )

    def count(self, text: str) -> int:
        return len(self._library.encode(text))

    def word_starts(self, text: str) -> tuple[dict[int, int], int]:
        encoding = self._library.encode(text, return_type="offset_mapping")
        starts = {
            encoding["offsets"][index][0]: index
            for index, (prev_piece, piece) in enumerate(pairwise(encoding["pieces"]), 1)
            if self._has_words
            and piece.startswith(_SPACE_MARKER)
            and not prev_piece.endswith(_SPACE_MARKER)
        }
        return starts, len(encoding["pieces"])


class ByteBpeCounter:
    """Token counter for plain byte-level BPE. Several times faster because it tracks no offsets."""

    def __init__(self, ranks: dict[bytes, int], added_tokens: list[str]):
        self._library = tiktoken.Encoding(
            "ranks", pat_str=GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, text: str) -> int:
        segments = self._added.split(text)
        return (
            sum(len(self._library.encode_ordinary(segment)) for segment in segments)
            + len(segments)
            - 1
        )


class TokenizerFile:
    """A ``.json`` or ``.model`` file, read once and broadcast so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str | Path):
        path = Path(path)
        self._kind = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}.get(
            path.suffix
        )
        if self._kind is None or path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} is no .json or .model file of up to {MAX_FILE_BYTES} bytes"
            )
        content = path.read_bytes()
        ranks = (
            _extract_bpe_ranks(json.loads(content))
            if self._kind is JsonTokenizer
            else None
        )
        self._content = spark.sparkContext.broadcast(content)
        self._ranks = ranks and spark.sparkContext.broadcast(ranks)

    def tokenizer(self) -> Tokenizer:
        """Load the tokenizer with its native library."""
        return self._kind(self._content.value)

    def counter(self) -> Tokenizer | ByteBpeCounter:
        """Return the fastest available token counter for unchunked texts."""
        return ByteBpeCounter(*self._ranks.value) if self._ranks else self.tokenizer()


def _extract_bpe_ranks(spec: dict) -> tuple[dict[bytes, int], list[str]] | None:
    """Return the merge ranks and added tokens, or None if the spec is not plain GPT-2-style BPE."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    to_latin1 = dict(enumerate(non_printable_bytes, 0x100))
    merged_tokens = [
        "".join(pair).replace(" ", "").translate(to_latin1) for pair in model["merges"]
    ]
    tokens = [*map(chr, range(256)), *merged_tokens]
    ranks = {token.encode("latin-1"): rank for rank, token in enumerate(tokens)}
    # A token produced by two different merges has no unique rank.
    return (
        (ranks, [token["content"] for token in added_tokens])
        if len(ranks) == len(tokens)
        else None
    )
