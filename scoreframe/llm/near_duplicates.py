"""Cluster near duplicates using MinHash LSH, star-graph candidates and exact Jaccard verification.

1. Documents are deduplicated by shingle set, and one representative of each is assigned to buckets.
2. Each bucket forms a star graph. Its best-connected member is the hub and is compared with the
   others, so a bucket of *n* documents produces *n* - 1 candidate pairs.
3. A star misses an edge between two members if either is dissimilar to the hub. In buckets that
   still span multiple components, an exact upper bound prunes members that cannot match another
   component, and the remaining members outside the hub's component become hubs themselves.

Near duplicates that share any bucket thus end up in one component, and no bucket is truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from scoreframe.llm.batches import rebatch_by_bytes
from scoreframe.llm.components import find_connected_components
from scoreframe.llm.id_bitmap import split_by_bitmap
from scoreframe.llm.minhash import SimilarityConfig, meets_jaccard_threshold
from scoreframe.llm.texts import select_id_and_text
from scoreframe.operators.keyed import salted_lookup, with_key_aggregates
from scoreframe.session import shuffle_partitions
from scoreframe.sources.workspace import materialize

# Approximate hubs a task holds in memory at once, and members needed to justify replicating them.
_HUBS_PER_SLICE = 64
_MEMBERS_PER_SLICE = 64

_LONG = pa.int64()
_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": _LONG,
        "n_shingles": _LONG,
        "digest": pa.binary(),
        "buckets": pa.list_(_LONG),
    }
)
_SHINGLE_SCHEMA = pa.schema({"doc_id": _LONG, "component": _LONG, "shingle": _LONG})
_EDGE_SCHEMA = pa.schema({"a": _LONG, "b": _LONG})


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the minimum ``doc_id`` in its connected component of near duplicates.

    Returns one row per input row with a non-null id: ``doc_id``, ``n_shingles``, ``component_id``
    and ``kept``, which is true for the minimum id. Texts that are null or have no words match
    nothing, long texts are shingled in full, and the threshold is inclusive. Duplicate rows get the
    same result. Other columns are ignored, and empty input returns no rows.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = similarity.shingle_sets(batch["text"])
            metadata = [list(map(len, sets)), list(map(xxh3_128_digest, sets))]
            yield pa.record_batch(
                [batch["doc_id"], *metadata, similarity.buckets(sets)], _SKETCH_SCHEMA
            )

    all_texts = select_id_and_text(docs).where(col("doc_id").isNotNull())
    sketches = materialize(
        all_texts.mapInArrow(compute_sketches, from_arrow_schema(_SKETCH_SCHEMA))
    )
    distinct_sets = (
        sketches.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )
    members = _find_shared_buckets(distinct_sets)
    texts = materialize(_lookup_member_texts(members, all_texts))

    roots = find_connected_components(
        _verify_candidates(_build_initial_candidates(members), texts, similarity)
    )
    components = _with_component(distinct_sets.select("digest", "doc_id"), roots)
    unresolved = materialize(
        _filter_unresolved_members(_with_component(members, roots))
    )
    if not unresolved.isEmpty():
        candidates = _build_remaining_candidates(
            _prune_by_similarity_bound(unresolved, texts, similarity)
        )
        merged = find_connected_components(
            _verify_candidates(candidates, texts, similarity)
        ).toDF("component", "root")
        components = salted_lookup(components, merged, ["component"], "doc_id")
        components = components.withColumn("component", coalesce("root", "component"))

    labelled = salted_lookup(
        sketches, components.select("digest", "component"), ["digest"], "doc_id"
    )
    component = coalesce("component", "doc_id")
    is_representative = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def _find_shared_buckets(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per document and shared ``bucket``, with its hub priority in ``standing``.

    Documents in larger buckets get higher priority. An original therefore outranks its many edited
    copies, which may be too dissimilar to match each other.
    """
    exploded = distinct_sets.select("doc_id", explode("buckets").alias("bucket"))
    shared = with_key_aggregates(
        exploded, "bucket", {"size": count("*")}, "doc_id", col("size") > 1
    )
    doc_window = Window.partitionBy("doc_id")
    hub_priority = struct(
        F.sum("size").over(doc_window).alias("company"),
        F.max("size").over(doc_window).alias("fullest"),
        bitwise_not("doc_id").alias("seniority"),
        "doc_id",
    )
    return materialize(
        shared.select("bucket", "doc_id", hub_priority.alias("standing"))
    )


def _lookup_member_texts(members: DataFrame, all_texts: DataFrame) -> DataFrame:
    """Return the text of each bucket member, deduplicated by ``doc_id``.

    A fixed-size bitmap of member ids filters out most other texts at scan time. With billions of
    documents the bitmap saturates, and the subsequent join does the filtering.
    """
    prefiltered, _ = split_by_bitmap(all_texts, members, col("doc_id"))
    return prefiltered.dropDuplicates(["doc_id"]).join(
        members.select("doc_id").distinct(), "doc_id"
    )


def _build_initial_candidates(members: DataFrame) -> DataFrame:
    """Build the rows for ``_verify_candidates`` to compare each bucket's hub with its members."""
    with_hub = with_key_aggregates(
        members, "bucket", {"hub": F.max("standing")}, "doc_id"
    )
    spokes = with_hub.where(col("doc_id") != col("hub.doc_id"))
    n_slices = _member_slice_count(col("hub.fullest"), members)
    star_id = xxhash64("hub.doc_id", pmod(xxhash64("doc_id"), n_slices))
    endpoints = posexplode(array("hub.doc_id", "doc_id")).alias("end", "doc_id")
    return spokes.select(star_id.alias("star"), endpoints).select(
        "star",
        "doc_id",
        col("doc_id").alias("component"),
        (col("end") == 0).alias("is_hub"),
        lit(False).alias("is_both"),
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the non-hub members of buckets where an edge could still merge two components."""
    aggregates = {
        "hub": F.max(struct("standing", "component")),
        "is_open": (count("*") > 2) & (F.min("component") < F.max("component")),
    }
    unresolved = with_key_aggregates(
        members, "bucket", aggregates, "doc_id", col("is_open")
    )
    outside_hub_component = col("component") != col("hub.component")
    spokes = unresolved.where(col("doc_id") != col("hub.standing.doc_id"))
    return spokes.select(
        "bucket", "doc_id", "component", outside_hub_component.alias("is_stray")
    )


def _prune_by_similarity_bound(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members that could match a document from another component in the same bucket.

    A shingle unique to one component ("private") adds to a cross-component union but never to the
    intersection, so Jaccard(a, b) <= (size(a) - private(a)) / (size(a) + private(b)). This bound
    eliminates, in linear time, buckets of dissimilar documents that share a single passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sets = similarity.shingle_sets(batch["text"])
            row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))
            labels = batch.select(["doc_id", "component"]).take(row_indices).columns
            yield pa.record_batch(
                [*labels, np.concatenate(sets).view(np.int64)], _SHINGLE_SCHEMA
            )

    member_texts = (
        members.select("doc_id", "component").distinct().join(texts, "doc_id")
    )
    shingles = member_texts.mapInArrow(
        explode_shingles, from_arrow_schema(_SHINGLE_SCHEMA)
    )
    aggregates = {"is_private": F.min("component") == F.max("component")}
    counts = (
        with_key_aggregates(shingles, "shingle", aggregates, "doc_id")
        .groupBy("doc_id")
        .agg(count("*").alias("size"), count_if("is_private").alias("private"))
    )
    size, private, (numerator, denominator) = (
        col("size"),
        col("private"),
        similarity.ratio,
    )
    eligible_docs = counts.where(denominator * (size - private) >= numerator * size)
    eligible_members = materialize(members.join(eligible_docs, "doc_id"))
    with_min_private = with_key_aggregates(
        eligible_members, "bucket", {"fewest": F.min("private")}, "doc_id"
    )
    return materialize(
        with_min_private.where(
            denominator * (size - private) >= numerator * (size + col("fewest"))
        )
    )


def _build_remaining_candidates(members: DataFrame) -> DataFrame:
    """Build candidate rows that promote members outside the hub's component to hubs, slicing both sides."""
    aggregates = {
        "n_members": count("*"),
        "n_strays": count_if("is_stray"),
        # Buckets in different bands often have identical members; this hash gives them the same star ids.
        "company": bit_xor(xxhash64("doc_id", "is_stray")),
        "is_open": F.min("component") < F.max("component"),
    }
    unresolved = with_key_aggregates(
        members, "bucket", aggregates, "doc_id", col("is_open")
    )
    hub_slices = ceil(col("n_strays") / _HUBS_PER_SLICE)
    member_slices = _member_slice_count(col("n_members"), members)

    def assign_to_stars(
        is_hub: bool, own_slices: Column, other_slices: Column
    ) -> Column:
        own_index = pmod(xxhash64("doc_id"), own_slices)

        def build_assignment(other_index: Column) -> Column:
            star_id = xxhash64(
                "company",
                *((own_index, other_index) if is_hub else (other_index, own_index)),
            )
            return struct(star_id.alias("star"), lit(is_hub).alias("is_hub"))

        return transform(
            sequence(lit(0).cast("bigint"), other_slices - 1), build_assignment
        )

    as_member = assign_to_stars(False, member_slices, hub_slices)
    as_member_and_hub = concat(
        as_member, assign_to_stars(True, hub_slices, member_slices)
    )
    assignments = inline(when(col("is_stray"), as_member_and_hub).otherwise(as_member))
    return unresolved.select(
        assignments, "doc_id", "component", col("is_stray").alias("is_both")
    )


def _member_slice_count(n_members: Column, df: DataFrame) -> Column:
    max_slices = shuffle_partitions(df.sparkSession)
    return least(ceil(n_members / _MEMBERS_PER_SLICE), lit(max_slices))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the hubs of each ``star`` with its members and return edges between components.

    Each candidate row has a ``doc_id`` and its ``component``. ``is_both`` marks documents that are
    both hub and member; such pairs are compared only once. Only a star's hubs are held in memory.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row | {"set": shingles}
            for batch in rebatch_by_bytes(batches)
            for row, shingles in zip(
                batch.drop_columns("text").to_pylist(),
                similarity.shingle_sets(batch["text"]),
            )
        )
        edges = pa.array(
            list(_find_spanning_edges(rows, similarity.ratio)), pa.struct(_EDGE_SCHEMA)
        )
        yield pa.RecordBatch.from_struct_array(edges)

    partitioned = candidates.distinct().join(texts, "doc_id").repartition("star")
    sorted_candidates = partitioned.sortWithinPartitions(
        "star", col("is_hub").desc(), "doc_id"
    )
    return sorted_candidates.mapInArrow(
        verify_partition, from_arrow_schema(_EDGE_SCHEMA)
    )


def _find_spanning_edges(
    candidates: Iterator[dict], ratio: tuple[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield verified edges, using union-find to skip components that are already connected."""
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while component in parents:
            parents[component] = component = parents.get(
                parents[component], parents[component]
            )
        return component

    for _, star_rows in groupby(candidates, lambda row: row["star"]):
        hubs = []
        for row in star_rows:
            if row["is_hub"]:
                hubs.append(row)
                continue
            for hub in hubs:
                if row["is_both"] and row["doc_id"] <= hub["doc_id"]:
                    break
                a = find_root(row["component"])
                b = find_root(hub["component"])
                if a != b and meets_jaccard_threshold(row["set"], hub["set"], ratio):
                    parents[max(a, b)] = min(a, b)
                    yield a, b
