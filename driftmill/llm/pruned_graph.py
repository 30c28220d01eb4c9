"""Build and search the robust-pruned neighbour graph of one shard (Subramanya et al., 2019).

Points are inserted in batches. A greedy search from the entry points finds candidate neighbours for
each new point, and pruning keeps a directionally diverse subset. The graph is a matrix with one row
of out-neighbours per point, padded with ``NO_NEIGHBOUR``. Searches are vectorised across a batch.
"""

from __future__ import annotations

import numpy as np

from driftmill.llm.ragged import concat_ranges

NO_NEIGHBOUR = -1

_BATCH_SIZE = 256


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    n_entry_points: int,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's approximate top ``width`` points by inner product, and those visited.

    The beam starts with the first ``n_entry_points`` points, and each step expands its best
    unvisited point.
    """
    seen = np.zeros((len(queries), len(points) + 1), bool)
    seen[:, :n_entry_points] = seen[:, NO_NEIGHBOUR] = True
    beam = np.tile(np.arange(width, dtype=np.int32), (len(queries), 1))
    costs = np.full(beam.shape, np.inf)
    costs[:, :n_entry_points] = -(queries @ points[:n_entry_points].T)
    is_open, visited = costs < np.inf, []
    while len(active := np.flatnonzero(is_open.any(axis=1))):
        best = np.where(is_open[active], costs[active], np.inf).argmin(axis=1)
        is_open[active, best] = False
        visited.append(np.full(len(queries), NO_NEIGHBOUR, np.int32))
        visited[-1][active] = beam[active, best]

        candidates = graph[beam[active, best]]
        is_new = ~seen[active[:, None], candidates]
        query_ids = np.repeat(active, is_new.sum(axis=1))
        new_ids = candidates[is_new]
        seen[query_ids, new_ids] = True
        new_costs = np.full(candidates.shape, np.inf)
        new_costs[is_new] = -np.einsum(
            "ij,ij->i", points.take(new_ids, 0), queries.take(query_ids, 0)
        )

        top_idx = np.argpartition(np.hstack([costs[active], new_costs]), width - 1)[
            :, :width
        ]
        top_idx += (width + candidates.shape[1]) * np.arange(len(active))[:, None]
        for state, new_values in (
            (costs, new_costs),
            (beam, candidates),
            (is_open, is_new),
        ):
            state[active] = np.hstack([state[active], new_values]).take(top_idx)
    return np.where(costs < np.inf, beam, NO_NEIGHBOUR), np.column_stack(visited)


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` distinct neighbours from each source's candidates, nearest first.

    A candidate is occluded if a selected neighbour is closer to it than the source is. Once all
    are occluded, the rule is relaxed: that neighbour must then be ``alpha`` times closer.
    """
    rows = np.arange(len(sources))
    deltas = points[candidates] - points[sources, None]
    sq_dists = np.einsum("ijk,ijk->ij", deltas, deltas)
    sq_dists_to_selected = np.where(candidates == NO_NEIGHBOUR, -np.inf, np.inf)
    selected = np.full((len(sources), degree), NO_NEIGHBOUR, np.int32)
    for slot in range(degree):
        strict = sq_dists_to_selected > sq_dists
        relaxed = alpha**2 * sq_dists_to_selected > sq_dists
        if not relaxed.any():
            break
        eligible = np.where(strict.any(axis=1, keepdims=True), strict, relaxed)
        best = np.where(eligible, sq_dists, np.inf).argmin(axis=1)
        selected[:, slot] = np.where(
            eligible[rows, best], candidates[rows, best], NO_NEIGHBOUR
        )
        products = (deltas @ deltas[rows, best, :, None])[:, :, 0]
        sq_dists_to_selected = np.minimum(
            sq_dists_to_selected, sq_dists + sq_dists[rows, best, None] - 2 * products
        )
        sq_dists_to_selected[rows, best] = -np.inf
    return selected


def _assign_neighbours(
    points: np.ndarray,
    graph: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    graph[sources] = NO_NEIGHBOUR
    for start in range(0, len(sources), _BATCH_SIZE // 4):
        batch = slice(start, start + _BATCH_SIZE // 4)
        batch_candidates = candidates[batch][
            :, (candidates[batch] != NO_NEIGHBOUR).any(axis=0)
        ]
        graph[sources[batch], :degree] = robust_prune(
            points, sources[batch], batch_candidates, degree, alpha
        )


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    new_ids: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add reverse edges for the new points, and prune any adjacency lists that overflow."""
    rows, slots = np.nonzero(graph[new_ids] != NO_NEIGHBOUR)
    dst_ids = graph[new_ids[rows], slots]
    targets, counts = np.unique(dst_ids, return_counts=True)
    incoming = np.full((len(targets), counts.max()), NO_NEIGHBOUR, np.int32)
    src_ids = new_ids[rows[np.argsort(dst_ids, kind="stable")]]
    incoming[np.repeat(np.arange(len(targets)), counts), concat_ranges(0, counts)] = (
        src_ids
    )
    merged = np.sort(np.hstack([graph[targets], incoming]))[:, ::-1]
    graph[targets] = merged[:, : graph.shape[1]]
    overflows = merged[:, graph.shape[1]] != NO_NEIGHBOUR
    _assign_neighbours(
        points, graph, targets[overflows], merged[overflows], degree, alpha
    )


def _ensure_reachability(points: np.ndarray, graph: np.ndarray) -> None:
    """Reconnect points that pruning left unreachable from point 0.

    Each new edge comes from the nearest reachable point that has a free slot.
    """
    reached = np.zeros(len(points), bool)
    frontier = np.zeros(1, np.int32)
    while True:
        while len(frontier):
            reached[frontier] = True
            neighbours = np.unique(graph[frontier])
            frontier = neighbours[(neighbours != NO_NEIGHBOUR) & ~reached[neighbours]]
        if reached.all():
            return
        frontier = np.flatnonzero(~reached)[:1]
        candidates = np.flatnonzero(reached & (graph[:, -1] == NO_NEIGHBOUR))
        nearest = candidates[
            np.square(points[candidates] - points[frontier]).sum(axis=1).argmin()
        ]
        graph[nearest, (graph[nearest] == NO_NEIGHBOUR).argmax()] = frontier[0]


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build a Euclidean neighbour graph in which every point is reachable from point 0.

    ``points`` should be in random order. Each point has at most ``degree`` out-edges, plus any
    added to ensure reachability.
    """
    # Augment the vectors so that a larger inner product means a smaller Euclidean distance.
    index_vectors = np.column_stack(
        [points, -np.einsum("ij,ij->i", points, points) / 2]
    )
    query_vectors = np.column_stack([points, np.ones(len(points))])
    graph = np.full((len(points), degree + degree // 2 + 1), NO_NEIGHBOUR, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_ids = np.arange(
            n_inserted, min(2 * n_inserted, n_inserted + _BATCH_SIZE, len(points))
        )
        _, visited = beam_search(
            index_vectors, graph, min(n_inserted, width), query_vectors[new_ids], width
        )
        _assign_neighbours(points, graph, new_ids, visited, degree, alpha)
        _add_reverse_edges(points, graph, new_ids, degree, alpha)
        n_inserted += len(new_ids)
    ids_to_prune = np.flatnonzero(graph[:, degree] != NO_NEIGHBOUR)
    _assign_neighbours(points, graph, ids_to_prune, graph[ids_to_prune], degree, alpha)
    _ensure_reachability(points, graph)
    return graph[:, : max((graph != NO_NEIGHBOUR).sum(axis=1).max(), 1)]
