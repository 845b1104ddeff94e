"""Tests for source mixing against a reference water-filling allocation."""

from collections import Counter
from random import Random

import pytest

from scoreframe.llm.jobs import training_mix
from scoreframe.llm.mixing import mix_sources, named_weights
from tests.llm.corpus import with_conflicting_columns, split_words

SCHEMA = "doc_id bigint, text string, source string"


def allocate_by_water_filling(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def test_each_source_meets_its_target(spark, corpus_rows, settings):
    rows = [
        (row["doc_id"], row["text"], row["source"]) for row in corpus_rows("documents")
    ]
    rows += [
        (-1, None, "blank"),
        (-2, "a b", None),
        (-3, "x " * 300_000, "Ünï"),
        (-4, "w", ""),
    ]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", "src1")], SCHEMA)
    actual = training_mix(
        with_conflicting_columns(docs, "size", "origin", "taken")
    ).documents.collect()

    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = allocate_by_water_filling(sizes)
    assert sorted((row.doc_id, row.size) for row in actual) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )

    settings({"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": "false"})
    assert sorted(training_mix(docs.repartition(3)).documents.collect()) == sorted(
        actual
    )


def test_every_schedule_prefix_preserves_source_proportions(spark):
    rng, weights = Random(3), {"a": 5, "b": 3, "c": 2}
    rows = [(i, "w " * rng.randint(1, 90), "abcd"[i % 4]) for i in range(800)]
    docs = spark.createDataFrame(rows, SCHEMA)
    segments = mix_sources(
        docs, named_weights(weights), total_share=0.4, block_size=16
    ).pieces
    block_lengths = Counter()
    for segment in segments.orderBy("slot", "offset").collect():
        assert segment.offset == block_lengths[segment.slot, segment.source]
        assert segment.start + segment.length <= len(
            split_words(rows[segment.doc_id][1])
        )
        block_lengths[segment.slot, segment.source] += segment.length
    assert sum(length != 16 for length in block_lengths.values()) <= len(weights)
    counts = Counter()
    for n_blocks, (_, source) in enumerate(block_lengths, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - n_blocks * weight / 10) < 6 for s, weight in weights.items()
        )
    assert n_blocks > 800 and "d" not in counts


def test_empty_input_and_null_text(spark):
    assert training_mix(spark.createDataFrame([], SCHEMA)).documents.collect() == []
    (row,) = training_mix(
        spark.createDataFrame([(1, None, None)], SCHEMA)
    ).documents.collect()
    assert (row.size, row.source_size, row.target, row.taken) == (0, 0, 0.0, 0)
