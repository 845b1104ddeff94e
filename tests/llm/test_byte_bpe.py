"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

from hashlib import sha256
from random import Random

import numpy as np
import pytest
import tiktoken

from scoreframe.llm.byte_bpe import Vocabulary, decode, encode
from scoreframe.llm.jobs import TRAINING_RANKS, token_round_trip, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path(TRAINING_RANKS))


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_job_checksums_match_tiktoken(spark, corpus_dir, corpus_texts, ids_of):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = np.array(ids_of(text), "<u4")
        expected.append(
            (doc_id, len(ids), *[sha256(x).hexdigest() for x in (ids, text.encode())])
        )
    assert sorted(map(tuple, token_round_trip(spark, corpus_dir).collect())) == sorted(
        expected
    )


def test_edge_cases_round_trip_across_blocks(
    spark, vocabulary, ids_of, like_large_data
):
    rng = Random(5)
    alphabet = [chr(code) for code in (*range(0x700), *range(0x2000, 0x2070), 0x1F600)]
    alphabet += [" "] * 400 + ["\u0558's", "\U000323b0'll", "\U00011de0'd"] * 10
    random_texts = ["".join(rng.choices(alphabet, k=200)) for _ in range(300)]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *random_texts, "a" * 50_000, prose(rng, 20_000)])
    )
    rows += [rows[5], (None, "no id")]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "block", "bucket")
    encoded = encode(docs, vocabulary, block_bytes=3000)
    decoded = decode(
        with_conflicting_columns(encoded, "id", "row", "decoded"), vocabulary
    )
    actual = decoded.select("doc_id", "ids", "decoded", "row").collect()
    expected = [(i, ids_of(text), (text or "").encode(), "clash") for i, text in rows]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_shuffles_only_words_and_token_ids(spark, vocabulary):
    decoded = decode(encode(documents(spark, ["a b"]), vocabulary), vocabulary)
    assert get_executed_plan(decoded).count("Exchange hashpartitioning") == 2


def test_decode_handles_missing_and_unknown_ids(spark, vocabulary):
    rows = [
        (0, None),
        (1, []),
        (2, [64, 10**6]),
        (3, [None]),
        (4, [vocabulary.ranks[b"\xff"]]),
    ]
    decoded = decode(spark.createDataFrame(rows, "n int, ids array<int>"), vocabulary)
    assert dict(decoded.drop("ids").collect()) == {
        0: b"",
        1: b"",
        2: None,
        3: None,
        4: b"\xff",
    }


def test_empty_input_and_null_text(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
    assert encode(documents(spark, [None]), vocabulary).collect() == [(0, [], b"")]
