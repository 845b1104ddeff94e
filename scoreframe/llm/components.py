"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. The number of edges never
grows, and the number of iterations is roughly logarithmic in the length of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from scoreframe.operators.keyed import with_key_aggregates
from scoreframe.sources.workspace import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Edges are given by columns ``a`` and ``b``. Each iteration is materialized to the shared folder,
    and no single task has to collect all of a node's neighbours.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    edges = materialize(
        input_edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_inner = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_inner.alias("inner"))
        .filter("inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_key_aggregates(
        _symmetrize_edges(edges), "node", {"least": F.min("other")}, "other"
    )
    larger = with_min.filter(col("other") > col("node"))
    return larger.select(
        col("other").alias("node"), least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_key_aggregates(edges, "node", {"least": F.min("root")}, "root")
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return with_min.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()
