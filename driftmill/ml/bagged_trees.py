"""Task-level random forest routines: histogram building, split finding and voting."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from driftmill.operators.lanes import register_pickle_by_value

NUM_BINS = 32
# Rows processed per chunk, and the approximate maximum number of cells per histogram.
CHUNK_ROWS, _SPAN_CELLS = 50_000, 2**19
# A row's decision path through this many levels fits in one byte.
_BITMAP_LEVELS = 8

# Maps each of 65,536 equally likely hash values to a Poisson(1) bootstrap sample count.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_POISSON_ZERO_COUNT = int((_POISSON_TABLE == 0).sum())


class TreeConfig(NamedTuple):
    """Hyperparameters for a tree that samples ``tried`` of ``width`` features at each node.

    If ``class_weights`` is None, the tree is a regression tree.
    """

    width: int
    tried: int
    max_depth: int
    min_leaf: int
    seed: int
    class_weights: np.ndarray | None = None

    def row_type(self) -> np.dtype:
        """Return the dtype of a packed training row; ``ticket`` is its random bootstrap seed."""
        weights = self.class_weights
        target_dtype = (
            np.float64 if weights is None else np.min_scalar_type(len(weights))
        )
        return np.dtype(
            [("bins", "u1", (self.width,)), ("target", target_dtype), ("ticket", "u4")]
        )

    def unpack(self, share: bytes) -> list[tuple[np.ndarray, ...]]:
        """Deserialise packed rows into chunks of bins, targets and bootstrap seeds."""
        rows = np.frombuffer(share, self.row_type())
        chunks = np.split(rows, range(CHUNK_ROWS, len(rows), CHUNK_ROWS))
        return [
            tuple(chunk[name].copy() for name in rows.dtype.names) for chunk in chunks
        ]


class BootstrapSample(NamedTuple):
    """The rows sampled for a tree, with their bins, histogram contributions and group indices.

    For regression, each amount packs the count and weighted target into a complex number, so one
    addition sums both.
    """

    bins: np.ndarray
    amounts: np.ndarray
    group: np.ndarray

    def follow(self, routes: Sequence[tuple[np.ndarray, ...]]) -> BootstrapSample:
        """Route rows through the given levels and drop those that reach a leaf (group -1)."""
        group = self.group
        row_offsets = np.arange(0, self.bins.size, self.bins.shape[1])
        for feature, threshold, next_group in routes:
            is_right = self.bins.take(
                row_offsets + feature.take(group)
            ) > threshold.take(group)
            group = next_group.take(2 * group + is_right)
        return BootstrapSample(self.bins, self.amounts, group).where(group >= 0)

    def tried_bins(self, features: np.ndarray) -> Iterable[np.ndarray]:
        """Return the sample's bins for each row of ``features``, which holds one feature per group."""
        if len(features) == self.bins.shape[1]:
            return self.bins.T
        row_offsets = np.arange(0, self.bins.size, self.bins.shape[1])
        return (
            self.bins.take(row_offsets + feature.take(self.group))
            for feature in features
        )

    def within(self, first: int, end: int) -> BootstrapSample:
        """Select the rows in groups ``[first, end)`` and renumber those groups from 0."""
        subset = self.where((self.group >= first) & (self.group < end))
        return BootstrapSample(subset.bins, subset.amounts, subset.group - first)

    def where(self, mask: np.ndarray) -> BootstrapSample:
        """Filter rows by a boolean mask."""
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        return BootstrapSample(*(column.take(indices, axis=0) for column in self))


class SplitBitmaps:
    """A bitmap per feature and threshold that marks the rows going to the right child.

    Built once and shared by all trees to route rows through the top levels, 64 per machine word.
    """

    def __init__(self, bins: np.ndarray) -> None:
        self._rows = len(bins)
        columns = np.zeros((bins.shape[1], 64 * math.ceil(len(bins) / 64)), np.uint8)
        columns[:, : len(bins)] = bins.T
        bitmaps = [
            np.packbits(columns > threshold, axis=1)
            for threshold in range(NUM_BINS + 1)
        ]
        self._bits = np.stack(bitmaps, axis=1).view(np.uint64)

    def paths(self, levels: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return each row's decision path, with bit n set if the row goes right at level n.

        Each level lists the split feature and threshold for every path that leads to it.
        """
        paths = np.zeros(self._rows, np.uint8)
        node_masks = np.empty((2 ** len(levels), self._bits.shape[-1]), np.uint64)
        node_masks[0] = 2**64 - 1
        for feature, threshold in levels:
            left = node_masks[: len(threshold)]
            right = node_masks[len(threshold) : 2 * len(threshold)]
            np.bitwise_and(left, self._bits[feature, threshold], out=right)
            left ^= right
            is_right = np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=self._rows
            )
            paths += is_right * np.uint8(len(threshold))
        return paths


def to_bins(values: np.ndarray, bin_edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value to its bin index: the number of its feature's bin edges below it."""
    bins = np.empty(values.shape, np.uint8)
    for feature, (edges, column) in enumerate(zip(bin_edges, values.T, strict=True)):
        bins[:, feature] = np.searchsorted(edges, column)
    return bins


def sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the contiguous runs that begin at ``starts`` along the last axis.

    ``reduceat`` makes one call per sum, so the common case of length-two runs is vectorised.
    """
    lengths = np.diff(starts, append=values.shape[-1])
    needs_reduce = lengths != 2
    if not needs_reduce.any():
        return values[..., ::2] + values[..., 1::2]
    sums = values.take(starts, axis=-1) + values.take(starts + lengths - 1, axis=-1)
    remaining = values.compress(needs_reduce.repeat(lengths), axis=-1)
    lengths = lengths[needs_reduce]
    sums[..., needs_reduce] = np.add.reduceat(
        remaining, lengths.cumsum() - lengths, axis=-1
    )
    return sums


def _build_regression_histogram(
    samples: Iterable[BootstrapSample], features: np.ndarray
) -> np.ndarray:
    """Build the histogram of row counts and target sums for a regression tree."""
    num_features, num_groups = features.shape
    sums = np.zeros((num_features, num_groups * NUM_BINS), np.complex128)
    for sample in samples:
        group_offsets = sample.group * NUM_BINS
        for feature_sums, bins in zip(sums, sample.tried_bins(features)):
            np.add.at(feature_sums, group_offsets + bins, sample.amounts)
    sums = sums.reshape(num_features, num_groups, NUM_BINS).transpose(2, 0, 1)
    return np.array([sums.real, sums.imag], order="C")


def _build_class_histogram(
    samples: Iterable[BootstrapSample], features: np.ndarray
) -> np.ndarray:
    """Build the histogram of row counts for a classification tree.

    Cells outnumber rows at deep levels, so they use int32 and a layout that needs no reordering.
    """
    counts = np.zeros(NUM_BINS * features.size, np.int32)
    for sample in samples:
        for slot, bins in enumerate(sample.tried_bins(features)):
            cell_idx = bins.astype(np.intp)
            cell_idx *= features.size
            cell_idx += sample.group
            np.add.at(counts[slot * features.shape[1] :], cell_idx, sample.amounts)
    return counts.reshape(1, NUM_BINS, *features.shape)


def _variance_gains(count: np.ndarray, total: np.ndarray, min_leaf: int) -> np.ndarray:
    """Compute split gains from cumulative row counts and target sums by bin, feature and node."""
    left_frac = count / count[-1]
    is_valid = np.minimum(count, count[-1] - count) >= min_leaf
    return (
        (total - total[-1] * left_frac) ** 2
        * is_valid
        / (left_frac * (1 - left_frac) + 1e-30)
    )


def _gini_gains(
    counts: np.ndarray, weights: np.ndarray, starts: np.ndarray, min_leaf: int
) -> np.ndarray:
    """Compute split gains from cumulative row ``counts`` by bin, feature and group.

    ``starts`` holds the index of each node's first group. A split after an empty bin duplicates the
    previous split, so its gain is left at 0, which skips most of the work for deep nodes.
    """
    node_counts = sum_runs(counts, starts)
    is_candidate = (node_counts >= min_leaf) & (
        node_counts <= node_counts[-1] - min_leaf
    )
    is_candidate[1:] &= node_counts[1:] != node_counts[:-1]
    candidates = np.flatnonzero(is_candidate)
    split = candidates // len(starts)
    node = candidates - split * len(starts)

    totals = counts[-1, 0] * weights
    lengths = np.diff(starts, append=len(weights))
    node_weight = sum_runs(totals, starts).take(node)
    if (lengths == 2).all():
        left = [
            counts.take(2 * candidates + n) * weights[n::2].take(node) for n in (0, 1)
        ]
        left_frac = np.add(*left) / node_weight
        sq_deviation = np.add(
            *((left[n] - totals[n::2].take(node) * left_frac) ** 2 for n in (0, 1))
        )
    else:
        # Each candidate split has a run of entries, one per group in its node.
        lengths = lengths.take(node)
        run_starts = lengths.cumsum() - lengths
        group = np.arange(lengths.sum()) + (starts.take(node) - run_starts).repeat(
            lengths
        )
        left = counts.take(
            (split * len(weights)).repeat(lengths) + group
        ) * weights.take(group)
        left_frac = sum_runs(left, run_starts) / node_weight
        sq_deviation = sum_runs(
            (left - totals.take(group) * left_frac.repeat(lengths)) ** 2, run_starts
        )

    # Store each node's gains contiguously so that argmax does not need a copy.
    gains = np.zeros((len(starts), *node_counts.shape[:-1]))
    gains.ravel()[node * gains[0].size + split] = sq_deviation / (
        left_frac * (1 - left_frac) + 1e-30
    )
    return gains.transpose(1, 2, 0)


class TreeBuilder:
    """Builds a decision tree level by level.

    A group is the rows of one class in one open node. Histograms are stored per group, so a deep
    node only needs space for the few classes it contains. For regression, each open node is one group.
    """

    def __init__(self, config: TreeConfig, tree_id: int) -> None:
        self.recipe, self.routes = config, []
        self._random = np.random.default_rng([config.seed % 2**64, tree_id])
        self._is_numeric = config.class_weights is None
        self._inner, self._leaves, self._size = [], [], 1
        labels = np.arange(1 if self._is_numeric else len(config.class_weights))
        self.redraw()
        self._open(np.zeros_like(labels), labels)

    def redraw(self) -> None:
        """Draw a new bootstrap sample."""
        self._factor, self._shift = (
            self._random.integers(2**32, size=2, dtype=np.uint32) | 1
        )

    def bags(
        self,
        rows: Sequence[tuple[np.ndarray, ...]],
        bitmaps: Sequence[SplitBitmaps] = (),
    ) -> Iterator[BootstrapSample]:
        """Yield this tree's bootstrap sample of each chunk, limited to rows still in open nodes.

        Passing the chunks' ``bitmaps`` speeds this up for regression trees.
        """
        levels, path_groups = [], np.zeros(1, np.intp)
        if bitmaps and self._is_numeric:
            for feature, threshold, next_group in self.routes[:_BITMAP_LEVELS]:
                levels.append((feature[path_groups], threshold[path_groups]))
                path_groups = np.append(
                    next_group[2 * path_groups], next_group[2 * path_groups + 1]
                )
        for chunk_idx, (bins, target, row_seeds) in enumerate(rows):
            hashes = (row_seeds * self._factor + self._shift) >> 16
            in_bag = np.flatnonzero(hashes >= _POISSON_ZERO_COUNT)
            sample_counts = _POISSON_TABLE.take(hashes.take(in_bag))
            target = target.take(in_bag)
            if self._is_numeric:
                amounts = sample_counts.astype(np.complex128)
                group = np.zeros_like(in_bag)
                amounts.imag = sample_counts * target
            else:
                amounts = sample_counts.astype(np.int32)
                group = target.astype(np.intp)
            if levels:
                group = path_groups.take(bitmaps[chunk_idx].paths(levels).take(in_bag))
            yield BootstrapSample(bins.take(in_bag, axis=0), amounts, group).follow(
                self.routes[len(levels) :]
            )

    def cells(self) -> int:
        """Return the total number of histogram cells across all open nodes."""
        return len(self._node) * self.recipe.tried * NUM_BINS

    def spans(self) -> list[tuple[int, int]]:
        """Partition the open nodes into ranges whose histograms are of bounded size."""
        span_ids = self._starts[:-1] * (self.recipe.tried * NUM_BINS) // _SPAN_CELLS
        return list(
            pairwise(
                [*np.unique(span_ids, return_index=True)[1].tolist(), len(span_ids)]
            )
        )

    def histogram(
        self, samples: Iterable[BootstrapSample], span: tuple[int, int]
    ) -> np.ndarray:
        """Return row counts, plus target sums for regression, by bin, candidate feature and group."""
        first, end = self._starts[list(span)]
        features = self._features[self._node[first:end]].T.astype(np.intp, order="C")
        if end - first < len(self._node):
            samples = (sample.within(first, end) for sample in samples)
        return (
            _build_regression_histogram(samples, features)
            if self._is_numeric
            else _build_class_histogram(samples, features)
        )

    def best_cuts(
        self, histogram: np.ndarray, span: tuple[int, int]
    ) -> tuple[np.ndarray, ...]:
        """Find the split of each node that most reduces variance, or Gini impurity for classification.

        Returns each node's feature (-1 if none) and threshold, and each group's left and total sums.
        """
        first, end = self._starts[list(span)]
        node = self._node[first:end] - span[0]
        starts = self._starts[slice(*span)] - first
        for previous_bin, current_bin in pairwise(histogram.swapaxes(0, 1)):
            current_bin += previous_bin
        if self._is_numeric:
            gains = _variance_gains(*histogram, self.recipe.min_leaf)
            scale = histogram[1, -1, 0] ** 2
        else:
            weights = self.recipe.class_weights[self._label[first:end]]
            gains = _gini_gains(histogram[0], weights, starts, self.recipe.min_leaf)
            scale = sum_runs((histogram[0, -1, 0] * weights) ** 2, starts)
        gains = gains.reshape(-1, len(starts))
        best_split = gains.argmax(axis=0)
        threshold, slot = np.divmod(best_split, self.recipe.tried)
        should_split = gains[best_split, np.arange(len(best_split))] > 1e-20 * scale
        should_split &= len(self.routes) < self.recipe.max_depth
        feature = np.where(should_split, self._features[np.arange(*span), slot], -1)
        left = histogram[:, threshold[node], slot[node], np.arange(len(node))]
        return feature, threshold.astype(np.uint8), left, histogram[:, -1, 0].copy()

    def extend(self, best_splits: Iterable[tuple[np.ndarray, ...]]) -> None:
        """Add a level, given the ``best_cuts`` results of all spans in order."""
        feature, threshold, left, totals = (
            np.concatenate(parts, axis=-1) for parts in zip(*best_splits)
        )
        is_split, node = feature >= 0, self._node
        in_leaf = ~is_split[node]
        self._inner.append(
            (self._ids[is_split], feature[is_split], threshold[is_split])
        )
        self._leaves.append(
            (self._ids[node[in_leaf]], self._label[in_leaf], totals[:, in_leaf])
        )

        child_ids = np.add.outer(
            self._size + 2 * (is_split.cumsum()[node] - 1), [0, 1]
        ).ravel()
        self._size += 2 * is_split.sum()
        label = self._label.repeat(2)
        sums = np.stack([left, totals - left], axis=-1).reshape(len(left), -1)
        nonempty = np.flatnonzero(~in_leaf.repeat(2) & (sums[0] > 0))
        nonempty = nonempty[np.argsort(child_ids[nonempty], kind="stable")]
        _, child_idx, num_classes = np.unique(
            child_ids[nonempty], return_inverse=True, return_counts=True
        )
        is_open = np.bincount(child_idx, sums[0, nonempty]) >= 2 * self.recipe.min_leaf
        is_open &= (self._is_numeric | (num_classes > 1)) & (
            len(self._inner) < self.recipe.max_depth
        )
        leaf_groups = nonempty[~is_open[child_idx]]
        open_groups = nonempty[is_open[child_idx]]
        self._leaves.append(
            (child_ids[leaf_groups], label[leaf_groups], sums[:, leaf_groups])
        )

        # Two trailing sentinel entries map group -1 back to itself.
        next_group = np.full(len(child_ids) + 2, -1)
        next_group[open_groups] = np.arange(len(open_groups))
        self.routes.append(
            (feature.clip(0)[node].astype(np.intp), threshold[node], next_group)
        )
        self._open(child_ids[open_groups], label[open_groups])

    def pack(self) -> bytes:
        """Serialise the finished tree as compressed arrays in breadth-first order.

        A pure leaf stores only its class; any other leaf stores -1 and has a row in ``values``.
        """
        internal_ids, split_features, threshold = map(np.concatenate, zip(*self._inner))
        ids, label, sums = (
            np.concatenate(parts, axis=-1) for parts in zip(*self._leaves)
        )
        feature = np.full(self._size, -1, split_features.dtype)
        feature[internal_ids] = split_features
        _, first, leaf, num_classes = np.unique(ids, True, True, True)
        is_mixed = self._is_numeric | (num_classes > 1)
        if self._is_numeric:
            values = (sums[1] / sums[0])[first, None]
        else:
            values = np.zeros((is_mixed.sum(), len(self.recipe.class_weights)))
            in_mixed_leaf = is_mixed[leaf]
            weighted_counts = sums[0] * self.recipe.class_weights[label]
            values[is_mixed.cumsum()[leaf[in_mixed_leaf]] - 1, label[in_mixed_leaf]] = (
                weighted_counts[in_mixed_leaf]
            )
            values /= values.sum(axis=1, keepdims=True)
        pure_class = np.where(is_mixed, -1, label[first]).astype(
            np.min_scalar_type(-values.shape[1])
        )
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer, feature=feature, cut=threshold, only=pure_class, values=values
        )
        return buffer.getvalue()

    def _open(self, ids: np.ndarray, labels: np.ndarray) -> None:
        """Set the next level's groups and sample candidate features for each of its nodes."""
        self._ids, starts, self._node = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self._starts, self._label = np.append(starts, len(ids)), labels
        num_features = self.recipe.width
        max_features = self.recipe.tried
        all_features = np.arange(num_features, dtype=np.min_scalar_type(-num_features))
        self._features = np.tile(all_features, (len(starts), 1))
        if max_features < num_features:
            self._features = self._random.permuted(self._features, axis=1)[
                :, :max_features
            ].copy()


def grow_tree_locally(
    config: TreeConfig, tree_id: int, rows: Sequence[tuple[np.ndarray, ...]]
) -> bytes:
    """Train and serialise a tree on a single partition, which needs no histogram aggregation."""
    tree = TreeBuilder(config, tree_id)
    while not any(len(sample.group) for sample in tree.bags(rows)):
        tree.redraw()
    samples = list(tree.bags(rows))
    while spans := tree.spans():
        tree.extend(
            [tree.best_cuts(tree.histogram(samples, span), span) for span in spans]
        )
        # Replace samples one at a time so each can reuse the memory freed by the previous one.
        for i, sample in enumerate(samples):
            samples[i] = sample.follow(tree.routes[-1:])
    return tree.pack()


def add_votes(
    tree: bytes,
    bins: np.ndarray,
    votes: np.ndarray,
    bitmaps: SplitBitmaps | None = None,
) -> None:
    """Add a serialised tree's prediction for each row to ``votes`` in place.

    Pass ``bitmaps`` precomputed from ``bins`` to reuse them across trees.
    """
    with np.load(io.BytesIO(tree)) as arrays:
        feature, split_thresholds, pure_class, values = (
            arrays[n] for n in ("feature", "cut", "only", "values")
        )
    is_internal = feature >= 0
    ids = np.arange(len(feature))
    internal_cumsum = is_internal.cumsum()
    left_child = np.where(is_internal, 2 * internal_cumsum - 1, ids)
    threshold = np.full(len(ids), NUM_BINS, np.uint8)
    feature, threshold[is_internal] = feature.clip(0).astype(np.intp), split_thresholds

    levels, path_nodes = [], np.zeros(1, np.intp)
    for _ in range(_BITMAP_LEVELS):
        levels.append((feature[path_nodes], threshold[path_nodes]))
        path_nodes = np.append(
            left_child[path_nodes], left_child[path_nodes] + is_internal[path_nodes]
        )
    row_nodes = path_nodes.take((bitmaps or SplitBitmaps(bins)).paths(levels))
    active_rows = np.flatnonzero(is_internal.take(row_nodes))
    while len(active_rows):
        node = row_nodes.take(active_rows)
        row_offsets = active_rows * bins.shape[1]
        # Leaves point to themselves, so finished rows only need filtering out every few levels.
        for _ in range(4):
            node = left_child.take(node) + (
                bins.take(row_offsets + feature.take(node)) > threshold.take(node)
            )
        row_nodes[active_rows] = node
        active_rows = active_rows.compress(is_internal.take(node))

    leaf = (ids - internal_cumsum).take(row_nodes)
    if len(values) == len(pure_class):
        votes += values.take(leaf, axis=0)
        return
    leaf_codes = np.where(pure_class < 0, -(pure_class < 0).cumsum(), pure_class).take(
        leaf
    )
    pure_rows = np.flatnonzero(leaf_codes >= 0)
    mixed_rows = np.flatnonzero(leaf_codes < 0)
    votes.ravel()[pure_rows * votes.shape[1] + leaf_codes.take(pure_rows)] += 1
    votes[mixed_rows] = votes.take(mixed_rows, axis=0) + values.take(
        -1 - leaf_codes.take(mixed_rows), axis=0
    )


register_pickle_by_value(__name__)
