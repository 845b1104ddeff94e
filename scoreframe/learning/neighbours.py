"""Exact k-nearest-neighbour join between two tables, neither of which has to fit in memory.

The space is partitioned into regions with roughly equal candidate counts. Each query point first
searches its own region to bound the search radius, then only the other regions within that radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from scoreframe.learning import regions
from scoreframe.learning.regions import SpatialPartitioner, search_tile
from scoreframe.operators.keyed import lookup, top_per_key
from scoreframe.sources.workspace import materialize

# Pickle the regions module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(regions)

REGION_SIZE = 2048

# Skewed regions are split into tiles of about this many query points and this many candidates.
TILE_SIZE = 100_000

_REGION_ASSIGNMENT_SCHEMA = "region bigint, id bigint, point array<double>"
_MATCH_SCHEMA = "id bigint, match_id bigint, distance double"


def find_nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    region_size: int = REGION_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query point, or all of them if there are fewer.

    Both inputs need a unique BIGINT ``id`` and a ``point`` array of doubles. The result has ``id``,
    ``match_id``, the Euclidean ``distance``, and ``place``, the rank by distance and then match id.
    """
    # Among candidates with identical coordinates, only the k lowest ids can ever be selected.
    candidates_df = materialize(
        top_per_key(candidates_df, ["point"], ["id"], k).drop("place")
    )
    n_candidates = candidates_df.count()
    if not n_candidates:
        return queries_df.sparkSession.createDataFrame(
            [], f"{_MATCH_SCHEMA}, place int"
        )
    partitioner = _build_regions(candidates_df, n_candidates, region_size)
    assigned_candidates_df = materialize(
        _assign_regions(candidates_df, partitioner.at_home)
    )

    same_region_df = materialize(
        _find_tile_matches(
            _assign_regions(queries_df, partitioner.at_home),
            assigned_candidates_df,
            k,
            tile_size,
        )
    )
    radii_df = same_region_df.groupBy("id").agg(
        when(count("*") >= k, F.max("distance")).alias("radius")
    )
    bounded_df = queries_df.join(radii_df, "id", "left").fillna({"radius": math.inf})
    cross_region_df = _find_tile_matches(
        materialize(_assign_regions(bounded_df, partitioner.abroad)),
        assigned_candidates_df,
        k,
        tile_size,
    )
    return top_per_key(
        same_region_df.unionByName(cross_region_df), ["id"], ["distance", "match_id"], k
    )


def _build_regions(
    candidates_df: DataFrame, n_candidates: int, region_size: int
) -> SpatialPartitioner:
    """Partition along the non-constant axes into regions of about ``region_size`` candidates."""
    by_axis = candidates_df.select(posexplode("point").alias("axis", "value")).groupBy(
        "axis"
    )
    has_variance = F.min("value") < F.max("value")
    n_axes = by_axis.agg(has_variance.alias("varies")).filter("varies").count()
    depth = math.ceil(math.log2(max(n_candidates / region_size, 1))) if n_axes else 0
    if not depth:
        return SpatialPartitioner(0, {})
    n_bins = 2 ** math.ceil(depth / n_axes)
    splits = percentile_approx("value", [step / n_bins for step in range(1, n_bins)])
    quantiles_df = by_axis.agg(when(has_variance, splits).alias("cuts")).dropna()
    return SpatialPartitioner(depth, dict(sorted(quantiles_df.collect())))


def _assign_regions(df: DataFrame, assign_batch: Callable) -> DataFrame:
    return df.mapInArrow(
        lambda batches: map(assign_batch, batches), _REGION_ASSIGNMENT_SCHEMA
    )


def _find_tile_matches(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Return each query point's k nearest candidates per tile of its assigned region.

    A region's tiles form a grid: each query point is replicated across one row of tiles, and each
    candidate across one column. The grid is almost always a single tile.
    """
    is_query = col("is_seeker")
    combined_df = queries_df.withColumn("is_seeker", lit(True))
    combined_df = combined_df.unionByName(
        candidates_df.withColumn("is_seeker", lit(False))
    )
    grid_sizes_df = combined_df.groupBy("region").agg(
        ceil(count_if(is_query) / tile_size).alias("tile_rows"),
        ceil(count_if(~is_query) / tile_size).alias("tile_columns"),
    )

    def explode_tile_indices(use_hash: Column, n_tiles: Column) -> Column:
        hashed_index = array(pmod(xxhash64("id"), n_tiles))
        all_indices = sequence(lit(0), n_tiles - 1)
        return explode(when(use_hash, hashed_index).otherwise(all_indices))

    return (
        lookup(combined_df, grid_sizes_df, ["region"])
        .filter(col("tile_rows") * col("tile_columns") > 0)
        .withColumn("tile_row", explode_tile_indices(is_query, col("tile_rows")))
        .withColumn("tile_column", explode_tile_indices(~is_query, col("tile_columns")))
        .groupBy("region", "tile_row", "tile_column")
        .applyInArrow(lambda tile: search_tile(tile, k), _MATCH_SCHEMA)
    )
