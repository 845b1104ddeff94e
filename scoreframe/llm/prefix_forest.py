"""Approximate maximum inner product search (MIPS) with an LSH forest.

Each tree hashes a vector to a long string of random-hyperplane bits and stores the hashes sorted,
so vectors that share a prefix form a contiguous array range. A query finds its longest matching
prefixes, then shortens the prefix in all trees synchronously to collect more candidates (Bawa et
al., "LSH Forest", 2005). It stops once a vector as close as its k-th best would have been retrieved
with the target probability (Aumüller et al., "PUFFINN", 2019). Recall therefore holds for any data
size and distribution; only the cost depends on how well separated the neighbours are. As in
PUFFINN, a short sketch of each vector prunes most candidates before the inner product is computed.

Vectors are hash-partitioned into shards of bounded size, each with its own forest, and queries run
against them in blocks. Candidates stay local to a task; only each shard's top k are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from scoreframe.llm.batches import concat_ranges
from scoreframe.operators.keyed import salted_lookup, top_per_key
from scoreframe.session import shuffle_partitions
from scoreframe.sources.workspace import materialize

# Hash length in bits. The higher bits store the tree index.
_HASH_BITS = 48

# Sketch length in bits, in addition to the hashes. A candidate is pruned if its Hamming distance to
# the query exceeds the expected distance of the k-th best by _SKETCH_SLACK standard deviations.
_SKETCH_BITS = 512
_SKETCH_SLACK = 3.5

# Prefix bits dropped per step while the matching ranges cover only a small fraction of a shard.
_LONG_STEP = 3

# Number of vectors hashed per batch.
_HASH_BATCH_SIZE = 512

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestSettings:
    """``recall`` is the minimum probability of finding each true neighbour; the rest tune cost."""

    recall: float = 0.95
    trees: int = 128
    shard_rows: int = 32768
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.trees < 1 << (63 - _HASH_BITS):
            raise ValueError(
                f"trees must be positive and below {1 << (63 - _HASH_BITS)}"
            )


def nearest_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors by inner product, excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner product.
    Ties go to the smaller ``vec_id``. A query with fewer than ``k`` candidates returns them all.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or contains a null
    or non-finite component. Rows are deduplicated by id, keeping the greatest vector. Only vectors
    of the same dimension are compared. Empty input returns no rows.
    """
    vectors_df = _prepare_vectors(vectors)
    queries_df = _prepare_vectors(queries)
    sizes = _count_by_dimension(vectors_df, "n_vectors").join(
        _count_by_dimension(queries_df, "n_queries"), "length"
    )
    tile_plan = materialize(plan_tiles(sizes, settings))

    def group_by_tile(df: DataFrame, partition_col: str, replicate_col: str):
        with_plan = salted_lookup(df, tile_plan, ["length"], "vec_id").dropna(
            subset=[partition_col]
        )
        partitioned = with_plan.withColumn(
            partition_col, pmod(xxhash64("vec_id"), col(partition_col))
        )
        replicated = partitioned.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        return replicated.groupBy("length", "shards", "blocks")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        forest = LshForest(
            shard["vec_id"].to_numpy(), _to_embedding_matrix(shard), settings
        )
        query_ids = block["vec_id"].to_numpy()
        ids, scores = zip(*forest.search(query_ids, _to_embedding_matrix(block), k))
        repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
            schema=_RESULT_SCHEMA,
        )

    cogrouped = group_by_tile(vectors_df, "shards", "blocks").cogroup(
        group_by_tile(queries_df, "blocks", "shards")
    )
    candidates = cogrouped.applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))
    ranked = top_per_key(candidates, ["query_id"], [col("score").desc(), "vec_id"], k)
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")


def plan_tiles(sizes: DataFrame, settings: ForestSettings) -> DataFrame:
    """Replace ``n_vectors`` and ``n_queries`` with partition counts ``shards`` and ``blocks``.

    Each extra block replicates all vectors and rebuilds their forests. Blocks are therefore as
    large as shards, and only shrink, down to ``block_rows``, when tasks would otherwise be idle.
    """
    n_shards = ceil(col("n_vectors") / settings.shard_rows)
    n_queries = col("n_queries")
    target_blocks = ceil(shuffle_partitions(sizes.sparkSession) / n_shards)
    min_blocks = ceil(n_queries / settings.shard_rows)
    max_blocks = ceil(n_queries / settings.block_rows)
    counts = {
        "shards": n_shards,
        "blocks": greatest(min_blocks, least(target_blocks, max_blocks)),
    }
    return sizes.withColumns(counts).drop("n_vectors", "n_queries")


class _Query(NamedTuple):
    id: int
    vector: np.ndarray
    norm: float
    strings: np.ndarray
    sketch: np.ndarray


class LshForest:
    """LSH index over one shard, storing the sorted hashes of all trees in a single array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        shape = vectors.shape[1] + 1, settings.trees * _HASH_BITS + _SKETCH_BITS
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        # An extra coordinate maps all vectors onto a sphere, where a larger inner product with a
        # query means a smaller angle (Neyshabur and Srebro, 2015).
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._radius = norms.max()
        extra_coord = np.sqrt(1 - (norms / self._radius) ** 2)
        hashes, self._sketches = self._hash(
            np.column_stack([vectors / self._radius, extra_coord])
        )
        hashes_by_tree = hashes.T.copy()
        order = np.argsort(hashes_by_tree, axis=1)
        self._strings = np.take_along_axis(hashes_by_tree, order, axis=1).ravel()
        self._members = order.astype(np.int32).ravel()

    def _hash(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-tree hashes and the sketches, each with one row per point."""
        batches = np.split(
            points.astype(np.float32),
            range(_HASH_BATCH_SIZE, len(points), _HASH_BATCH_SIZE),
        )
        bits = np.concatenate(
            [np.packbits(batch @ self._planes > 0, axis=1) for batch in batches]
        )
        sketches, hashes = np.hsplit(bits, [_SKETCH_BITS // 8])
        packed = np.zeros((len(points), self.settings.trees, 8), np.uint8)
        packed[:, :, : _HASH_BITS // 8] = hashes.reshape(
            len(points), -1, _HASH_BITS // 8
        )
        tree_prefixes = np.arange(self.settings.trees) << _HASH_BITS
        return packed.view("<i8")[:, :, 0] | tree_prefixes, sketches.copy().view(
            np.uint64
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
        """Return the ids and scores of the top ``k`` candidates for each query."""
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        hashes = self._hash(
            np.column_stack([queries / norms[:, None], np.zeros(len(queries))])
        )
        return [
            self._ascend(_Query(*row), k)
            for row in zip(query_ids, queries, norms, *hashes)
        ]

    def _descend(self, query: _Query) -> np.ndarray:
        """Return each tree's longest prefix match with another vector, using adjacent hashes."""
        positions = self._strings.searchsorted(query.strings) + np.array(
            [[-1], [0], [1]]
        )
        is_self_match = self.ids[self._members.take(positions, mode="clip")] == query.id
        _, differing_bits = np.frexp(
            self._strings.take(positions, mode="clip") ^ query.strings
        )
        return np.where(is_self_match, 0, _HASH_BITS - differing_bits).max(
            axis=0, initial=0
        )

    def _levels(self, query: _Query) -> Iterator[tuple[int, np.ndarray]]:
        """Yield decreasing prefix lengths, each with the indices of the newly matched vectors.

        Starts at the depth where half the trees have a match; those ranges include longer matches.
        """
        is_unseen = self.ids != query.id
        depth = int(np.median(self._descend(query)))
        while depth >= 0:
            width = 1 << (_HASH_BITS - depth)
            prefixes = query.strings & -width
            starts, ends = self._strings.searchsorted(
                np.add.outer(prefixes, (0, width))
            ).T
            matches = self._members.take(concat_ranges(starts, ends - starts))
            is_match = np.zeros(len(self.ids), bool)
            is_match.put(matches, True)
            candidates = (is_match & is_unseen).nonzero()[0]
            is_unseen[candidates] = False
            yield depth, candidates
            is_sparse = len(matches) << (_LONG_STEP + 1) < len(self.ids)
            depth -= _LONG_STEP if is_sparse and depth >= _LONG_STEP else 1

    def _ascend(self, query: _Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        max_distance = _SKETCH_BITS
        for depth, candidates in self._levels(query):
            differing_bits = np.bitwise_count(
                self._sketches.take(candidates, axis=0) ^ query.sketch
            )
            shortlist = candidates[
                np.einsum("ij->i", differing_bits.astype(np.int16)) <= max_distance
            ]
            # Unlike matmul, einsum rounds identical vectors the same way regardless of row position.
            exact_scores = np.einsum(
                "ij,j->i", self.vectors.take(shortlist, axis=0), query.vector
            )
            top_ids, scores = _top_k(
                np.append(top_ids, self.ids[shortlist]),
                np.append(scores, exact_scores),
                k,
            )
            if len(top_ids) < k:
                continue
            cosine = min(max(scores[-1] / query.norm / self._radius, -1), 1)
            flip_prob = math.acos(cosine) / math.pi
            if (
                1 - (1 - flip_prob) ** depth
            ) ** self.settings.trees <= 1 - self.settings.recall:
                break
            expected_distance = _SKETCH_BITS * flip_prob
            max_distance = (
                expected_distance
                + _SKETCH_SLACK * math.sqrt(expected_distance * (1 - flip_prob))
                + 1
            )
        return top_ids, scores


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _prepare_vectors(df: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    is_valid = forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    valid_df = df.where(col("vec_id").isNotNull() & is_valid)
    deduplicated_df = valid_df.groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    ).agg(F.max("embedding").alias("embedding"))
    return materialize(deduplicated_df.withColumn("length", size("embedding")))


def _count_by_dimension(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("length").agg(count("*").alias(count_col))


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(np.float64).reshape(len(table), -1)
