"""Two-level cluster index (regions and cells) and per-task block search for the nearest-neighbour join."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fundlabel.functions.matrices import (
    count_differences,
    list_parent_indices,
    padded_positions,
    squared_distances,
    sum_runs,
    to_matrix,
)

DISTANCE_DECIMALS = 6
POINTS_PER_CELL = 128
UNBOUNDED_DISTANCE = 1e100
# Centres only guide the search and cannot change an exact result, so a small sample per centre is enough to fit them.
POINTS_PER_CENTRE = 32

_KMEANS_ITERATIONS = 5
_PAIRS_PER_CHUNK = 2**19
# Allows for rounding error in distances and in the assignment of points to centres.
DISTANCE_TOLERANCE = 2 * 10.0**-DISTANCE_DECIMALS


class ProbeSettings(NamedTuple):
    """Probe limits for an approximate search: blocks per query and cells per block."""

    blocks: int = 3
    cells: int = 16


class PointSet(NamedTuple):
    """Vectors and the padded positions of their active (value 1) indicator features.

    Clustering uses only the vectors. Indicators can only increase a distance, so pruning on vectors alone is safe.
    """

    vectors: np.ndarray
    active: np.ndarray


def to_point_set(rows: pa.Table) -> PointSet:
    active = (
        padded_positions(rows["active"])
        if "active" in rows.column_names
        else np.empty((len(rows), 0), np.int32)
    )
    return PointSet(to_matrix(rows["vector"]), active)


@dataclass(frozen=True)
class RegionLayout:
    """The centre and block count of each region. Blocks are numbered consecutively across regions."""

    centres: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.sizes.cumsum() - self.sizes

    def blocks_in_reach(
        self,
        vectors: np.ndarray,
        bounds: np.ndarray,
        searched_block: int,
        limit: int | None,
    ) -> pa.ListArray:
        """Return the blocks that may contain a point within each query's distance bound, nearest first.

        ``searched_block`` is excluded. ``limit`` caps the number of blocks per query, except for queries that have
        not yet found enough neighbours to set a bound.
        """
        other_blocks = np.delete(np.arange(self.sizes.sum()), searched_block)
        regions = np.repeat(np.arange(len(self.sizes)), self.sizes)[other_blocks]
        block_lists = []
        for chunk in _iter_row_chunks(len(vectors), len(other_blocks) + 1):
            distances = squared_distances(vectors[chunk], self.centres)
            order = distances[:, regions].argsort(axis=1, kind="stable")
            probe_mask = np.take_along_axis(
                _is_within_bound(distances, self.centres, bounds[chunk]),
                regions[order],
                axis=1,
            )
            if limit is not None:
                probe_mask &= (probe_mask.cumsum(axis=1) <= limit) | (
                    bounds[chunk, None] == UNBOUNDED_DISTANCE
                )
            offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
            block_lists.append(
                pa.ListArray.from_arrays(offsets, other_blocks[order[probe_mask]])
            )
        return pa.concat_arrays(block_lists)


def find_nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    assignments = (
        squared_distances(vectors[chunk], centres).argmin(axis=1)
        for chunk in _iter_row_chunks(len(vectors), len(centres))
    )
    return np.concatenate([np.empty(0, np.intp), *assignments])


def fit_kmeans_centres(vectors: np.ndarray, n_centres: int) -> np.ndarray:
    """Run a few k-means iterations, seeded with the first of the pre-shuffled vectors. Empty clusters are dropped."""
    centres = vectors[:n_centres]
    if len(centres) < 2:
        return centres
    for _ in range(_KMEANS_ITERATIONS):
        assignments = find_nearest_centre(vectors, centres)
        _, sizes = np.unique(assignments, return_counts=True)
        centres = (
            sum_runs(vectors[assignments.argsort(kind="stable")], sizes)
            / sizes[:, None]
        )
    return centres[np.unique(find_nearest_centre(vectors, centres))]


def search_home(
    queries: pa.Table,
    points: pa.Table,
    layout: RegionLayout,
    n_pools: int,
    k: int,
    probes: ProbeSettings,
) -> pa.Table:
    """Add each query's neighbours in this block (``finds``), their distance ``bound`` and the ``blocks`` to probe."""
    query_set = to_point_set(queries)
    query_indices, members, distances, bounds = BlockIndex(points, k).nearest_unbounded(
        query_set, n_pools, probes.cells
    )
    offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1)).astype(
        np.int32
    )
    neighbours = pa.ListArray.from_arrays(
        offsets,
        pa.StructArray.from_arrays([members, distances], ["member", "distance"]),
    )
    blocks = layout.blocks_in_reach(
        query_set.vectors, bounds, queries["block"][0].as_py(), probes.blocks - 1
    )
    query_columns = {
        name: queries[name]
        for name in ("key", "vector", "active")
        if name in queries.column_names
    }
    return pa.table(
        {**query_columns, "bound": bounds, "blocks": blocks, "finds": neighbours}
    )


def search_further(
    queries: pa.Table, points: pa.Table, k: int, probes: ProbeSettings | None
) -> pa.Table:
    """Return this block's k nearest members per query and pool, within the query's distance bound."""
    query_set = to_point_set(queries)
    bounds = queries["bound"].to_numpy()
    query_indices, members, distances = BlockIndex(points, k).nearest(
        query_set, bounds, probes and probes.cells
    )
    return pa.table(
        {
            "key": queries["key"].take(query_indices),
            "member": members,
            "distance": distances,
        }
    )


class BlockIndex:
    """In-memory index of one block's points, with k-means clusters split into cells of bounded size."""

    def __init__(self, points: pa.Table, k: int):
        points = points.sort_by("lot")
        (self.vectors, self.active), self.members, self.k = (
            to_point_set(points),
            points["members"].combine_chunks(),
            k,
        )
        pools, member_pools = np.unique(
            self.members.flatten().field("pool"), return_inverse=True
        )
        self.in_pool = np.zeros((len(pools), len(points)), bool)
        self.in_pool[member_pools, list_parent_indices(self.members)] = True

        n_centres = len(points) // POINTS_PER_CELL + 1
        centres = fit_kmeans_centres(
            self.vectors[: POINTS_PER_CENTRE * n_centres], n_centres
        )
        assignments = find_nearest_centre(self.vectors, centres)
        clusters = np.split(
            assignments.argsort(kind="stable"), np.bincount(assignments).cumsum()[:-1]
        )
        max_size = 2 * POINTS_PER_CELL
        self.cells = [
            cluster[start : start + max_size]
            for cluster in clusters
            for start in range(0, len(cluster), max_size)
        ]
        self.centres = centres[[assignments[cell[0]] for cell in self.cells]]

    def nearest_unbounded(
        self, queries: PointSet, n_pools: int, n_cells: int | None
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Run ``nearest`` for queries without a distance bound, and also return the resulting bounds.

        A first pass over a single cell provides the initial bounds.
        """

        def compute_bounds(
            query_indices: np.ndarray, distances: np.ndarray
        ) -> np.ndarray:
            bounds = np.where(
                np.bincount(query_indices, minlength=len(queries.vectors))
                == self.k * n_pools,
                0,
                UNBOUNDED_DISTANCE,
            )
            np.maximum.at(bounds, query_indices, distances)
            return bounds

        query_indices, members, distances = self.nearest(
            queries, np.full(len(queries.vectors), UNBOUNDED_DISTANCE), n_cells=1
        )
        query_indices, members, distances = self.nearest(
            queries, compute_bounds(query_indices, distances), n_cells
        )
        return (
            query_indices,
            members,
            distances,
            compute_bounds(query_indices, distances),
        )

    def nearest(
        self, queries: PointSet, bounds: np.ndarray, n_cells: int | None
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return the query index, member and distance of the k nearest neighbours per query and pool.

        Each query probes at most its ``n_cells`` nearest cells; None means no limit.
        """
        empty_arrays = np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0)
        pairs = zip(empty_arrays, *self._close_pairs(queries, bounds, n_cells))
        pair_queries, pair_points, pair_distances = map(np.concatenate, pairs)
        member_lists = self.members.take(pair_points)
        members = member_lists.flatten()
        pair_indices = list_parent_indices(member_lists)
        query_indices = pair_queries[pair_indices]
        distances = pair_distances[pair_indices]
        pools = members.field("pool").to_numpy()

        group_keys = query_indices * (pools.max(initial=0) + 1) + pools
        tie_breakers = (
            [members.field("row_id").to_numpy()]
            if "row_id" in members.type.names
            else []
        )
        order = np.lexsort((*tie_breakers, distances, group_keys))
        ranks = np.arange(len(order)) - np.searchsorted(
            group_keys[order], group_keys[order]
        )
        top_k = order[ranks < self.k]
        return query_indices[top_k], members.take(top_k), distances[top_k]

    def _close_pairs(
        self, query_set: PointSet, bounds: np.ndarray, n_cells: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, point indices and exact rounded distances of the ``_shortlist`` pairs, cell by cell."""
        queries, active = query_set
        probe_mask = np.zeros((len(self.cells), len(queries)), bool)
        for chunk in (
            _iter_row_chunks(len(queries), len(self.cells)) if self.cells else ()
        ):
            distances = squared_distances(queries[chunk], self.centres)
            within_bound = _is_within_bound(distances, self.centres, bounds[chunk])
            if n_cells is not None:
                np.put_along_axis(
                    within_bound,
                    distances.argsort(axis=1, kind="stable")[:, n_cells:],
                    False,
                    axis=1,
                )
            probe_mask[:, chunk] = within_bound.T
        queries_f32 = queries.astype(np.float32)
        for point_indices, query_mask in zip(self.cells, probe_mask):
            points, query_indices = self.vectors[point_indices], np.flatnonzero(
                query_mask
            )
            for chunk in (
                query_indices[row_slice]
                for row_slice in _iter_row_chunks(
                    len(query_indices), len(point_indices)
                )
            ):
                indicator_diffs = count_differences(
                    active[chunk, None], self.active[None, point_indices]
                )
                i, j = _shortlist(
                    queries_f32[chunk],
                    bounds[chunk],
                    points,
                    indicator_diffs,
                    self.in_pool[:, point_indices],
                    self.k,
                )
                sq_distances = (
                    np.square(queries[chunk[i]] - points[j]).sum(axis=1)
                    + indicator_diffs[i, j]
                )
                yield chunk[i], point_indices[j], np.sqrt(sq_distances).round(
                    DISTANCE_DECIMALS
                )


def _iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into chunks with a bounded number of entries."""
    chunk_size = max(_PAIRS_PER_CHUNK // max(n_columns, 1), 1)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def _is_within_bound(
    distances: np.ndarray, centres: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Check, per query and centre, if the hyperplane bisecting that centre and the nearest one is within the bound."""
    nearest, assignments = np.unique(distances.argmin(axis=1), return_inverse=True)
    centre_distances = np.sqrt(squared_distances(centres[nearest], centres))[
        assignments
    ]
    return (
        distances - distances.min(axis=1, keepdims=True)
        <= 2 * (bounds[:, None] + DISTANCE_TOLERANCE) * centre_distances
        + DISTANCE_TOLERANCE
    )


def _shortlist(
    queries: np.ndarray,
    bounds: np.ndarray,
    points: np.ndarray,
    added: np.ndarray,
    in_pool: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate pairs for each query's k nearest neighbours, using float32 with a margin for rounding error."""
    points = points.astype(np.float32)
    sq_distances = squared_distances(queries, points) + added
    magnitudes = (
        np.einsum("ij,ij->i", queries, queries)
        + np.einsum("ij,ij->i", points, points).max()
        + added.max()
    )
    margins = (
        (queries.shape[1] + 4)
        * float(np.finfo(np.float32).eps)
        * magnitudes.astype(float)
    )
    query_indices = np.flatnonzero(
        sq_distances.min(axis=1) <= (bounds + DISTANCE_TOLERANCE) ** 2 + margins
    )
    sq_distances, limits, margins = (
        sq_distances[query_indices],
        bounds[query_indices],
        margins[query_indices],
    )
    # Pools that are absent from the cell are skipped; pools with fewer than k points use their farthest point.
    kth_indices = np.minimum(in_pool.sum(axis=1), k) - 1
    kth_sq_distances = [
        np.partition(sq_distances.compress(pool_mask, axis=1), n)[:, n]
        for pool_mask, n in zip(in_pool, kth_indices)
        if n >= 0
    ]
    limits = np.minimum(limits, np.sqrt(np.max(kth_sq_distances, axis=0) + margins))
    i, j = np.nonzero(
        sq_distances <= ((limits + DISTANCE_TOLERANCE) ** 2 + margins)[:, None]
    )
    return query_indices[i], j
