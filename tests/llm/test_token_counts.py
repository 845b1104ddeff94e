"""Tests that chunked token counts match a single call to each tokenizer library."""

from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scoreframe.llm.jobs import (
    COUNTING_TOKENIZER,
    document_token_counts,
    get_tokenizer_path,
)
from scoreframe.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

# Chunk boundary edge cases: contractions, whitespace runs, special tokens, multibyte characters.
FRAGMENTS = [
    "'ll",
    "'",
    " ",
    "  ",
    "\n",
    "<|endoftext|>",
    "word",
    " the",
    "12",
    *"😀é.語",
]


def make_reference_token_counter(name):
    path = str(get_tokenizer_path(name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_job_counts_match_reference_tokenizer(spark, corpus_dir, corpus_texts):
    reference_count = make_reference_token_counter(COUNTING_TOKENIZER)
    expected = [
        (i, len(text.encode()), n := reference_count(text), n > 512)
        for i, text in corpus_texts.items()
    ]
    actual = document_token_counts(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_are_exact_even_when_overlap_must_grow(spark, name):
    rng = Random(6)
    reference_count = make_reference_token_counter(name)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 900))) for _ in range(200)
    ]
    long_run_texts = [
        f"{prose(rng, 50)} {'ab' * 400} {prose(rng, 50)}",
        "x" * 5000,
        " " * 3000,
    ]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *fuzzed_texts, *long_run_texts, prose(rng, 3000)])
    )
    rows += [rows[-1], (None, rows[-1][1])]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "n_tokens", "n_bytes"
    )
    actual = count_tokens(
        docs_df, get_tokenizer_path(name), chunk_chars=200, overlap=90
    ).collect()
    expected = [
        (i, len((text or "").encode()), reference_count(text)) for i, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), get_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )
