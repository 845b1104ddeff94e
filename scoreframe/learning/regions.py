"""NumPy routines for k-nearest-neighbour search: spatial partitioning and per-region search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maximum number of pairwise distances held in memory at once.
_MAX_DISTANCES_PER_BATCH = 2_000_000


@dataclass(frozen=True)
class SpatialPartitioner:
    """A k-d tree of ``depth`` levels that cycles through the axes, splitting at per-axis quantiles.

    Region n splits into regions 2n and 2n + 1. ``quantiles`` maps each split axis to its evenly
    spaced interior quantiles, so a billion regions over nine axes need only 135 values.
    """

    depth: int
    quantiles: dict[int, list[float]]

    def _cuts(self, level: int, nodes: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the split axis for this level and the split value for each node."""
        cycle, axis_index = divmod(level, len(self.quantiles))
        axis, quantiles = list(self.quantiles.items())[axis_index]
        interval = np.zeros_like(nodes)
        for prev_level in range(axis_index, level, len(self.quantiles)):
            interval = 2 * interval + (nodes >> (level - 1 - prev_level) & 1)
        half_width = (len(quantiles) + 1) >> (cycle + 1)
        return axis, np.take(quantiles, (2 * interval + 1) * half_width - 1)

    def at_home(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each ``id`` and ``point`` with the region that contains the point."""
        points = to_point_matrix(batch)
        nodes = np.ones(len(points), dtype=int)
        for level in range(self.depth):
            axis, splits = self._cuts(level, nodes)
            nodes = 2 * nodes + (points[:, axis] > splits)
        return _build_region_batch(nodes, batch)

    def abroad(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Replicate each ``id`` and ``point`` to every other region within its ``radius``."""
        points = to_point_matrix(batch)
        radii = batch["radius"].to_numpy()
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        region_offsets = np.zeros_like(points)
        # The tolerance stops rounding error from pruning a region that could contain a tie.
        squared_radii = radii**2 * (1 + 1e-9)
        for level in range(self.depth):
            axis, splits = self._cuts(level, nodes)
            offsets = points[rows, axis] - splits
            far_offsets = region_offsets.copy()
            far_offsets[:, axis] = offsets
            visit_far = (far_offsets**2).sum(axis=1) <= squared_radii[rows]
            near_nodes = 2 * nodes + (offsets > 0)
            rows = np.concatenate([rows, rows[visit_far]])
            nodes = np.concatenate([near_nodes, near_nodes[visit_far] ^ 1])
            region_offsets = np.concatenate([region_offsets, far_offsets[visit_far]])
        # Skip the leading entries, which pair each point with its own region.
        return _build_region_batch(nodes, batch.take(rows))[len(points) :]


def to_point_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the ``point`` column to a matrix with one row per point."""
    return np.asarray(pc.list_flatten(rows["point"])).reshape(len(rows), -1)


def search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Find the k nearest candidates for each query row (``is_seeker``); ties go to the lower id."""
    queries = tile.filter(tile["is_seeker"])
    candidates = tile.filter(pc.invert(tile["is_seeker"])).sort_by("id")
    query_idx = np.zeros(0, dtype=int)
    match_idx = np.zeros(0, dtype=int)
    distances = np.zeros(0)
    if len(queries) and len(candidates):
        query_idx, match_idx, distances = _find_k_nearest(
            to_point_matrix(queries), to_point_matrix(candidates), k
        )
    ids = queries["id"].take(query_idx)
    match_ids = candidates["id"].take(match_idx)
    return pa.table({"id": ids, "match_id": match_ids, "distance": distances})


def _build_region_batch(regions: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {"region": regions, "id": batch["id"], "point": batch["point"]}
    )


def _find_k_nearest(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find the k nearest candidates for each query, breaking ties by lowest candidate index.

    Returns the query indices, the candidate indices and the distances.
    """
    k = min(k, len(candidates))
    squared_norms = (candidates**2).sum(axis=1)
    batch_size = max(_MAX_DISTANCES_PER_BATCH // len(candidates), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        # Ranking by matrix product is fast but inexact, so near-ties are reranked by true distance.
        approx_scores = squared_norms - 2 * batch @ candidates.T
        tolerance = 1e-9 * (squared_norms.max() + (batch**2).sum(axis=1))
        kth_score = np.partition(approx_scores, k - 1, axis=1)[:, k - 1]
        rows, columns = np.nonzero(approx_scores <= (kth_score + tolerance)[:, None])
        distances = np.linalg.norm(batch[rows] - candidates[columns], axis=1)
        order = np.lexsort((columns, distances, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append((rows[order] + start, columns[order], distances[order]))
    return tuple(map(np.concatenate, zip(*results)))
