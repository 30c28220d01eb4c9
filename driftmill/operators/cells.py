"""K-d tree spatial partitioning and task-local search for the nearest-neighbour join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from driftmill.operators.lanes import register_pickle_by_value

# Squared distances are rounded before ranking so that floating-point error cannot break ties.
DECIMAL_PLACES = 9

_LEAF_ROWS = 256


class KDTree:
    """A k-d tree that partitions all space by median splits. A cell's ID is its leaf node index.

    Node ``n`` is a leaf if ``axis[n]`` is negative. Otherwise, points at or below ``cut[n]`` on
    that axis go to node ``child[n]``, and the rest go to node ``child[n] + 1``.
    """

    def __init__(
        self, axis: Sequence[int], cut: Sequence[float], child: Sequence[int]
    ) -> None:
        self.axis = np.array(axis)
        self.cut = np.array(cut)
        self.child = np.array(child)

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int, min_leaf_size: int) -> KDTree:
        """Split on the highest-variance axis down to ``leaf_size``, never below ``min_leaf_size``."""
        nodes, stack = [(-1, 0.0, 0)], [(0, points)]
        while stack:
            node, subset = stack.pop()
            for axis in (
                np.argsort(-subset.std(axis=0)) if len(subset) > leaf_size else ()
            ):
                values = np.sort(subset[:, axis])
                splits = np.flatnonzero(values[1:] > values[:-1]) + 1
                splits = splits[
                    (splits >= min_leaf_size) & (splits <= len(subset) - min_leaf_size)
                ]
                if len(splits):
                    split_idx = splits[np.abs(splits - len(subset) / 2).argmin()]
                    midpoint = values[split_idx - 1] / 2 + values[split_idx] / 2
                    threshold = (
                        midpoint
                        if midpoint < values[split_idx]
                        else values[split_idx - 1]
                    )
                    nodes[node] = (axis, threshold, len(nodes))
                    for mask in (
                        subset[:, axis] <= threshold,
                        subset[:, axis] > threshold,
                    ):
                        stack.append((len(nodes), subset[mask]))
                        nodes.append((-1, 0.0, 0))
                    break
        return cls(*zip(*nodes))

    def within(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with its own cell and all cells within its squared radius."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        # Squared per-axis gaps to a node's box change only across a split, so visits share them.
        gaps_sq = np.zeros((1, points.shape[1]))
        gap_idx = np.zeros_like(rows)
        matches = []
        while len(rows):
            is_internal = self.axis[nodes] >= 0
            matches.append((rows[~is_internal], nodes[~is_internal]))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            gap_idx = gap_idx[is_internal]
            offset = points[rows, self.axis[nodes]] - self.cut[nodes]
            candidates = np.flatnonzero(offset**2 <= radius_sq[rows])
            far_gaps_sq = gaps_sq.take(gap_idx[candidates], axis=0)
            far_gaps_sq[np.arange(len(candidates)), self.axis[nodes[candidates]]] = (
                offset[candidates] ** 2
            )
            is_in_radius = far_gaps_sq.sum(axis=1) <= radius_sq[rows[candidates]]
            crossing_idx = candidates[is_in_radius]
            near = self.child[nodes] + (offset > 0)
            far = self.child[nodes] + (offset <= 0)
            rows = np.append(rows, rows[crossing_idx])
            nodes = np.append(near, far[crossing_idx])
            gap_idx = np.append(gap_idx, len(gaps_sq) + np.arange(len(crossing_idx)))
            gaps_sq = np.vstack([gaps_sq, far_gaps_sq[is_in_radius]])
        return tuple(np.concatenate(parts) for parts in zip(*matches))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        rows = np.arange(len(points))
        cells = np.zeros(len(points), dtype=np.int64)
        while len(rows := rows[self.axis[cells[rows]] >= 0]):
            nodes = cells[rows]
            cells[rows] = self.child[nodes] + (
                points[rows, self.axis[nodes]] > self.cut[nodes]
            )
        return cells


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key paired with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(order, starts[1:]))


class LocalNeighbourSearch:
    """Exact k-NN search over one task's points that scans only the cells near each query."""

    def __init__(self, points: np.ndarray, k: int) -> None:
        self.points, self.k = points, k
        self.tree = KDTree.grow(points, _LEAF_ROWS, k)
        self.members = dict(group_indices_by_key(self.tree.locate(points)))

    def _distances(self, queries: np.ndarray, cell: int) -> np.ndarray:
        points = self.points[self.members[cell]]
        return sum(np.subtract.outer(a, b) ** 2 for a, b in zip(queries.T, points.T))

    def _pairs_in_reach(
        self, queries: np.ndarray, radius_sq: np.ndarray, cell: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, point indices and squared distances up to ``radius_sq`` in a cell.

        A single matrix product prunes pairs that are too far apart even after allowing for
        floating-point error. Exact distances are computed only for the remaining pairs.
        """
        points = self.points.take(self.members[cell], axis=0)
        with np.errstate(over="ignore", invalid="ignore"):
            shifted_queries = queries - points[0]
            shifted_points = points - points[0]
            query_norms_sq, point_norms_sq = (
                np.einsum("ij,ij->i", x, x) for x in (shifted_queries, shifted_points)
            )
            tolerance = (
                8
                * (query_norms_sq + point_norms_sq.max())
                * (points.shape[1] + 4)
                * np.finfo(float).eps
            )
            estimates = shifted_queries @ (-2 * shifted_points.T)
            estimates += point_norms_sq
            is_pruned = estimates > (radius_sq + tolerance - query_norms_sq)[:, None]
        query_idx, point_idx = np.divmod(np.flatnonzero(~is_pruned), len(points))
        distances = sum(
            ((queries.take(query_idx, axis=0) - points.take(point_idx, axis=0)) ** 2).T
        )
        is_in_radius = distances <= radius_sq[query_idx]
        return (
            query_idx[is_in_radius],
            self.members[cell][point_idx[is_in_radius]],
            distances[is_in_radius],
        )

    def reach(self, queries: np.ndarray) -> np.ndarray:
        """Return a squared search radius for each query that covers ``k`` points and any ties."""
        radius_sq = np.full(len(queries), np.inf)
        if len(self.points) < self.k:
            return radius_sq
        for cell, rows in group_indices_by_key(self.tree.locate(queries)):
            distances = self._distances(queries[rows], cell)
            radius_sq[rows] = np.partition(distances, self.k - 1, axis=1)[:, self.k - 1]
        return radius_sq * (1 + 1e-12) + 2 * 10.0**-DECIMAL_PLACES

    def nearest(
        self, queries: np.ndarray, radius_sq: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within the squared radius ``radius_sq``.

        Return query indices, point indices and squared distances, sorted by query, distance, point.
        """
        radius_sq = np.minimum(radius_sq, self.reach(queries))
        query_rows, cells = self.tree.within(queries, radius_sq)
        matches = []
        for cell, indices in group_indices_by_key(cells):
            rows = query_rows[indices]
            query_idx, point_idx, distances = self._pairs_in_reach(
                queries[rows], radius_sq[rows], cell
            )
            matches.append((rows[query_idx], point_idx, distances))
        query_idx, point_idx, distances = (
            np.concatenate(parts) for parts in zip(*matches)
        )
        # Sorting by packed integer keys is several times faster than sorting by three keys.
        _, distance_rank = np.unique(
            distances.round(DECIMAL_PLACES), return_inverse=True
        )
        order = np.argsort(distance_rank * len(self.points) + point_idx)
        order = order[
            np.sort(query_idx[order] * len(order) + np.arange(len(order))) % len(order)
        ]
        counts = np.bincount(query_idx)
        ranks = np.arange(len(order)) - (counts.cumsum() - counts).repeat(counts)
        top_k = order[ranks < self.k]
        return query_idx[top_k], point_idx[top_k], distances[top_k]


register_pickle_by_value(__name__)
