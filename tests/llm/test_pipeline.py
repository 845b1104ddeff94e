"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from collections import Counter
from hashlib import sha256
from random import Random

import corpus_pipeline
from scoreframe.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    prose,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark):
    rng = Random(17)
    clean = [prose(rng, 12) for _ in range(60)]
    passage = prose(rng, 6)
    texts = [
        *clean,
        clean[5],
        mutate_words(rng, clean[6], 1),
        "$$$ ### " * 60,
        *EDGE_CASE_TEXTS,
    ]
    texts[0:3] = (
        f"Home | News | Shop\n{clean[0]}",
        f"{clean[1]} {passage}",
        f"{passage} {clean[2]}",
    )
    rows = [
        (i, text, None, ("a", "b", None)[i % 3], None) for i, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(
        [*rows, rows[9], (None, clean[8], "en", "a", 1)], SCHEMA
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(
            stage(
                spark, with_conflicting_columns(docs, "kept", "copies", "ids"), "unused"
            )
        )
        results.append(docs.collect())
    filtered, doc_deduped, span_deduped, mixed, encoded = results

    assert {row.doc_id for row in filtered} == {*range(62), None}
    assert sorted(row.doc_id for row in doc_deduped) == list(range(60))
    expected = dict(enumerate(clean)) | {1: texts[1]}
    assert {row.doc_id: row.text for row in span_deduped} == expected
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in mixed
    )
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    n_words = [
        sum(len(split_words(row.text)) for row in stage)
        for stage in (span_deduped, mixed)
    ]
    assert abs(n_words[1] - 1.5 * n_words[0]) < 250
    checksums = sorted(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == checksums
    assert all(row.n_tokens == len(row.ids) > 0 for row in encoded)


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
