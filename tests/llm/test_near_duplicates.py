"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from scoreframe.llm.components import find_connected_components
from scoreframe.llm.jobs import near_duplicate_groups
from scoreframe.llm.minhash import SimilarityConfig
from scoreframe.llm.near_duplicates import find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    prose,
    random_sentence,
    with_conflicting_columns,
    split_words,
)


def shingles_of(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, threshold_pct):
    shingles = {doc_id: shingles_of(text) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (i, a), (j, b) in combinations(shingles.items(), 2):
        if (
            a
            and groups[i] is not groups[j]
            and 2 * min(len(a), len(b)) > max(len(a), len(b))
        ):
            if 100 * (overlap := len(a & b)) >= threshold_pct * (
                len(a) + len(b) - overlap
            ):
                groups |= dict.fromkeys(merged := groups[i] | groups[j], merged)
    return sorted(
        (i, len(shingles[i]), min(group), min(group) == i)
        for i, group in groups.items()
    )


def test_job_matches_brute_force_groups(spark, corpus_dir, corpus_texts):
    actual = near_duplicate_groups(spark, corpus_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(corpus_texts, 85)


def test_finds_all_duplicates_in_skewed_buckets(spark, like_large_data):
    rng = Random(10)
    original = prose(rng, 15)
    passage = prose(rng, 10)
    chain = [prose(rng, 12)]
    for _ in range(40):
        chain.append(mutate_words(rng, chain[-1], 1))
    variants = [mutate_words(rng, original, 3) for _ in range(150)]
    words = prose(rng, 12).split()
    texts = [
        *chain,
        *variants,
        *[mutate_words(rng, text, 2) for text in variants[:60]],
        *[mutate_words(rng, original, rng.randint(0, 2)) for _ in range(200)],
        *[f"{passage} {random_sentence(rng, rng.randint(4, 30))}" for _ in range(200)],
        *[" ".join(words[:n]) for n in (104, 89)],
        *[" ".join(reversed(words[-n:])) for n in (104, 88)],
        *EDGE_CASE_TEXTS * 2,
        *["A b", "a  B", "É", "é", prose(Random(0), 20_000), prose(Random(0), 19_000)],
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(0.85)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 85
    )


@pytest.mark.parametrize("n_words", [8, 40, 400])
def test_minhash_estimates_jaccard_similarity(n_words):
    rng = Random(11)
    config = SimilarityConfig()
    errors = []
    for _ in range(200):
        text = random_sentence(rng, n_words)
        pair = [text, f"{text} {random_sentence(rng, n_words // 4)}"]
        a, b = map(shingles_of, pair)
        signature_a, signature_b = config.signatures(
            config.shingle_sets(pa.array(pair))
        )
        errors.append(np.mean(signature_a == signature_b) - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = Random(12).sample(range(200), 200)
    edges = [
        *zip(nodes, nodes[1:]),
        *[(5000, leaf) for leaf in range(1000, 3000)],
        (7000, 7000),
    ]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 1000) for node in (*range(1001, 3000), 5000)]
    assert sorted(map(tuple, roots)) == expected


def test_duplicate_rows_null_ids_column_conflicts_and_empty_input(spark):
    docs = documents(spark, [(2, "a b"), (2, "a b"), (1, "a b"), (None, "a b")])
    actual = find_near_duplicates(
        with_conflicting_columns(docs, "bucket", "kept", "digest")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 1, False),
    ]
    assert find_near_duplicates(documents(spark, [])).collect() == []
