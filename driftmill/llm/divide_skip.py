"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over the sets of one task.

To find the sets that contain at least T query tokens, the tokens' posting lists are split into the
L longest and the rest. The short lists are merged with a heap, skipping sets that cannot occur in
T - L of them. The remaining candidates are then looked up in the long lists by binary search.

Posting lists are stored as runs of consecutive set ids. Among near-duplicates most lists contain
nearly every set, so they have few runs, and one merge step handles a whole range of sets.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from driftmill.llm.ragged import run_start_mask, parent_indices, concat_ranges

# Cost of a probe relative to a merge step, taken from the paper.
_MU = 0.0085


class InvertedIndex:
    """Map tokens to set ids. Requires at least one token and no duplicates within a set."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        tokens = tokens[order]
        set_ids = parent_indices(offsets)[order]
        is_first = run_start_mask(tokens)
        run_starts = np.flatnonzero(
            is_first | run_start_mask(set_ids - np.arange(len(set_ids)))
        )
        run_lengths = np.diff(run_starts, append=len(set_ids))
        self._tokens = tokens[is_first]
        self._lengths = np.diff(np.flatnonzero(is_first), append=len(set_ids))
        # Each list alternates between inclusive run starts and exclusive run ends, so a set is in
        # the list if an odd number of bounds are less than or equal to its id.
        self._bounds = np.column_stack(
            [set_ids[run_starts], set_ids[run_starts] + run_lengths]
        ).ravel()
        self._offsets = 2 * np.append(
            np.flatnonzero(is_first[run_starts]), len(run_starts)
        )
        self._stride = len(offsets)
        self._ordered_bounds = (
            self._bounds + parent_indices(self._offsets) * self._stride
        )

    def occurring(
        self, query: np.ndarray, min_overlap: int, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlap counts of sets in ``[low, high)`` that reach ``min_overlap``."""
        positions = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        list_ids = positions[self._tokens[positions] == query]
        if len(list_ids) < min_overlap:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        num_long = min(
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[-1]]) + 1)),
            min_overlap - 1,
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - num_long])

        runs = list(self._merge_skip(short_lists, min_overlap - num_long, low, high))
        starts, lengths, short_counts = np.array(runs, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, lengths)
        counts = np.repeat(short_counts, lengths) + self._probe(long_lists, candidates)
        return candidates[counts >= min_overlap], counts[counts >= min_overlap]

    def _merge_skip(
        self, list_ids: np.ndarray, min_overlap: int, cursor: int, high: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, list count) for runs of sets in at least ``min_overlap`` lists."""
        bounds = self._bounds.data
        active: list[tuple[int, int, int]] = []
        pending: list[tuple[int, int, int]] = []

        def advance(position: int, end: int) -> None:
            position = bisect_right(bounds, cursor, position, end)
            if position < end:
                heappush(
                    active if position & 1 else pending,
                    (bounds[position], position, end),
                )

        for position, end in zip(
            self._offsets[list_ids].tolist(), self._offsets[list_ids + 1].tolist()
        ):
            advance(position, end)
        while cursor < high and len(active) + len(pending) >= min_overlap:
            if len(active) >= min_overlap:
                run_end = min(active[0][0], pending[0][0] if pending else high, high)
                yield cursor, run_end - cursor, len(active)
                cursor = run_end
            else:
                skipped = [heappop(pending) for _ in range(min_overlap - len(active))]
                cursor = skipped[-1][0]
                for _, position, end in skipped:
                    advance(position, end)
            for heap in (active, pending):
                while heap and heap[0][0] <= cursor:
                    advance(*heappop(heap)[1:])

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count the lists containing each set, looking up the smaller side in the larger one."""
        starts = self._offsets[list_ids]
        lengths = self._offsets[list_ids + 1] - starts
        if len(list_ids) * len(set_ids) <= lengths.sum():
            probes = list_ids[:, None] * self._stride + set_ids
            return (np.searchsorted(self._ordered_bounds, probes, "right") & 1).sum(
                axis=0
            )
        positions = np.searchsorted(
            set_ids, self._bounds[concat_ranges(starts, lengths)]
        )
        opened, closed = (
            np.bincount(positions[side::2], minlength=len(set_ids) + 1)
            for side in (0, 1)
        )
        return np.cumsum(opened - closed)[:-1]
