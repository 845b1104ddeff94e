"""Tests for prefix forest nearest-neighbour search against brute-force inner products."""

import math

import numpy as np
import pytest

from scoreframe.llm.jobs import nearest_embeddings
from scoreframe.llm.prefix_forest import (
    ForestSettings,
    nearest_by_inner_product,
    plan_tiles,
)
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results, matrix, k):
    hits = []
    for query in range(0, len(matrix), 20):
        scores = matrix @ matrix[query]
        rows = sorted(
            (row for row in results if row.query_id == query), key=lambda row: row.rank
        )
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12) for row in rows
        )
        exact_top_k = [vec_id for vec_id in np.argsort(-scores) if vec_id != query][:k]
        hits += [row.vec_id in exact_top_k for row in rows]
    return np.mean(hits)


def test_job_recall(spark, corpus_dir, corpus_rows):
    rows = sorted(corpus_rows("embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert recall(nearest_embeddings(spark, corpus_dir).collect(), matrix, 20) >= 0.95


@pytest.mark.parametrize("spread_of_norms", [0, 1])
def test_recall_across_shards(spark, spread_of_norms):
    rng = np.random.default_rng(14)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(0, spread_of_norms, (6000, 1))
    matrix = matrix.astype(np.float32).astype(np.float64)
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), SCHEMA)
    settings = ForestSettings(shard_rows=2000, block_rows=100)
    actual = nearest_by_inner_product(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, settings
    )
    assert recall(actual.collect(), matrix, 10) >= 0.95


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [(i, [1.0, 0.0]) for i in (0, 7, 3, 3)] + [
        (9, [-2.0, 1.0]),
        (None, [5.0, 0.0]),
    ]
    vectors = spark.createDataFrame(rows + list(enumerate(invalid, 10)), SCHEMA)
    vectors = with_conflicting_columns(vectors, "score", "length", "rank")
    queries = vectors.filter("vec_id = 0 or vec_id >= 10")
    actual = nearest_by_inner_product(vectors, queries, 5).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 3, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 9, -2.0),
    ]


def test_heavily_duplicated_vector(spark):
    vector = np.random.default_rng(15).normal(size=37).tolist()
    vectors = spark.createDataFrame([(i, vector) for i in range(3000)], SCHEMA)
    settings = ForestSettings(shard_rows=700)
    actual = nearest_by_inner_product(
        vectors, vectors.filter("vec_id = 1"), 3, settings
    )
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == [0, 2, 3]


def test_tiling_replicates_vectors_only_as_needed_for_task_size_and_parallelism(spark):
    sizes = [(500, 25), (50_000, 2_500), (50_000, 50_000), (3_000_000, 150_000)]
    actual = plan_tiles(
        spark.createDataFrame(sizes, "n_vectors int, n_queries int"), ForestSettings()
    )
    assert list(map(tuple, actual.collect())) == [(1, 1), (2, 3), (2, 4), (92, 5)]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_by_inner_product(empty_df, empty_df, 3).collect() == []
