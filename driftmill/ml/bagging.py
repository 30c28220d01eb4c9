"""Distributed training and scoring of bagged trees on Spark.

Training rows are binned once, at one byte per feature, and stored in partitions of bounded size.
Each task processes one partition (``share``) and one group of trees (``grove``). No state is stored
per row and tree: a row's bootstrap count is derived from a hash, and its node from the current tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from driftmill.ml.bagged_trees import (
    NUM_BINS,
    CHUNK_ROWS,
    TreeConfig,
    TreeBuilder,
    SplitBitmaps,
    add_votes,
    grow_tree_locally,
    to_bins,
)
from driftmill.ml.labels import TARGET
from driftmill.ml.stages import FEATURES
from driftmill.operators.cells import group_indices_by_key
from driftmill.operators.lanes import matrix_to_arrow, arrow_to_matrix
from driftmill.session import materialize

_SHARE_BYTES = 48 * 2**20
# Approximate number of histogram cells per partition and pass, regardless of the number of trees.
_PASS_CELLS = 2**24
# Approximate sample size for computing quantile bin edges, as in MLlib.
_QUANTILE_ROWS = 10_000
# Approximate limit on the votes or binned feature values that a scoring task holds in memory.
_VOTE_CELLS = 2**22


def features_to_array(rows: DataFrame) -> Column:
    """Return ``features`` as an array column, converting from an MLlib vector if needed."""
    is_vector = isinstance(rows.schema[FEATURES].dataType, VectorUDT)
    return (
        vector_to_array(col(FEATURES))
        if is_vector
        else col(FEATURES).cast("array<double>")
    )


def compute_bin_edges(rows: DataFrame, size: int, seed: int) -> list[list[float]]:
    """Compute approximate equal-frequency bin edges per feature; ``size`` is the row count."""
    # PySpark ignores the seed keyword unless fraction is also passed by keyword.
    fraction = min(_QUANTILE_ROWS / size, 1.0)
    sample_df = rows.sample(fraction=fraction, seed=seed).select(
        features_to_array(rows)
    )
    bin_edges, offsets = [], np.arange(NUM_BINS - 1)
    for column in arrow_to_matrix(sample_df.toArrow()[0]).T:
        values, counts = np.unique(column[np.isfinite(column)], return_counts=True)
        ends = offsets
        if len(values) > NUM_BINS:
            ends = np.searchsorted(
                counts.cumsum(), (offsets + 1) * counts.sum() / NUM_BINS
            )
            # Limit a frequent value to one bin, so the remaining bins go to adjacent values.
            ends = (
                np.maximum.accumulate(ends - offsets).clip(max=len(values) - NUM_BINS)
                + offsets
            )
        ends = ends[ends < len(values) - 1]
        bin_edges.append((values[ends] / 2 + values[ends + 1] / 2).tolist())
    return bin_edges


def _pack_partitions(
    rows: DataFrame, bin_edges: list, config: TreeConfig, num_partitions: int
) -> DataFrame:
    """Bin the training rows and pack them into one binary record per partition."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            targets, row_hashes, partition_ids, positions = (
                x.to_numpy() for x in batch.columns[1:]
            )
            packed = np.empty(len(batch), config.row_type())
            packed["bins"] = to_bins(arrow_to_matrix(batch[0]), bin_edges)
            packed["target"], packed["ticket"] = targets, row_hashes
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "share": key,
                        "position": positions[idx[0]],
                        "rows": packed[idx].tobytes(),
                    }
                    for key, idx in group_indices_by_key(partition_ids)
                ]
            )

    def concat_chunks(chunks: pa.Table) -> pa.Table:
        payload = b"".join(
            chunk.as_buffer() for chunk in chunks.sort_by("position")["rows"]
        )
        return pa.table({"share": chunks["share"][:1], "rows": [payload]})

    assigned_df = rows.withColumn("_position", monotonically_increasing_id()).select(
        features_to_array(rows),
        TARGET,
        xxhash64(lit(config.seed), "_position"),
        pmod(xxhash64(shiftright("_position", 8)), num_partitions).cast("int"),
        "_position",
    )
    chunks_df = assigned_df.toDF(
        "features", "target", "ticket", "share", "position"
    ).mapInArrow(pack_batches, "share int, position long, rows binary")
    by_partition = chunks_df.repartitionById(num_partitions, "share").groupBy("share")
    packed_df = by_partition.applyInArrow(concat_chunks, "share int, rows binary")
    materialized_df = materialize(packed_df)
    packed_df.rdd.cleanShuffleDependencies(blocking=True)
    return materialized_df


def _add_level(tasks: RDD, trees: Sequence[TreeBuilder], groves: int) -> None:
    """Grow each tree by one level in a single pass over all partitions.

    Histograms are aggregated on the executors; only the best splits are collected to the driver.
    """

    def compute_histograms(task: Row) -> Iterator[tuple]:
        config = trees[0].recipe
        chunks = config.unpack(task.rows)
        bitmaps = (
            [SplitBitmaps(bins) for bins, _, _ in chunks]
            if config.class_weights is None
            else []
        )
        for tree_idx in range(task.grove, len(trees), groves):
            tree = trees[tree_idx]
            spans = trees[tree_idx].spans()
            samples = (
                list(tree.bags(chunks, bitmaps))
                if len(spans) > 1
                else tree.bags(chunks, bitmaps)
            )
            for span in spans:
                # Use float64, as counts summed across partitions could overflow the integer dtype.
                histogram = tree.histogram(samples, span).astype(np.float64, copy=False)
                compressed = pa.compress(histogram.data.cast("B"), "zstd", asbytes=True)
                yield (tree_idx, span), (task.share, histogram.shape, compressed)

    def find_best_splits(item: tuple[tuple, Iterable[tuple]]) -> tuple:
        (tree_idx, span), partial_histograms = item
        histogram = sum(
            np.frombuffer(
                pa.decompress(compressed, 8 * math.prod(shape), "zstd")
            ).reshape(shape)
            for _, shape, compressed in sorted(partial_histograms)
        )
        return (tree_idx, span), trees[tree_idx].best_cuts(histogram, span)

    num_reducers = min(
        tasks.getNumPartitions(), sum(len(tree.spans()) for tree in trees)
    )
    splits_rdd = (
        tasks.flatMap(compute_histograms).groupByKey(num_reducers).map(find_best_splits)
    )
    best_splits = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies(blocking=True)
    for tree_idx, tree in enumerate(trees):
        if spans := tree.spans():
            tree.extend([best_splits[tree_idx, span] for span in spans])


def grow_trees(
    rows: DataFrame, size: int, bin_edges: list, config: TreeConfig, count: int
) -> DataFrame:
    """Return ``count`` packed trees, each trained on a bootstrap sample of all ``size`` rows.

    With multiple partitions, each level takes one pass, or several if it is wide. A single
    partition takes one pass in total. Each tree has its own seed, so the forest does not depend on
    how the trees are divided into groups or passes.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(size * config.row_type().itemsize / _SHARE_BYTES)
    # Tasks have equal run times, so the task count should be a multiple of the core count.
    num_groups = min(
        math.lcm(spark.sparkContext.defaultParallelism, num_partitions)
        // num_partitions,
        count,
    )
    groups_df = (
        spark.range(0, num_groups, 1, num_groups)
        .toDF("grove")
        .hint("shuffle_replicate_nl")
    )
    tasks = (
        _pack_partitions(rows, bin_edges, config, num_partitions)
        .crossJoin(groups_df)
        .rdd
    )

    def grow_tree_group(task: Row) -> Iterator[tuple[int, bytes]]:
        chunks = config.unpack(task.rows)
        return (
            (i, grow_tree_locally(config, i, chunks))
            for i in range(task.grove, count, num_groups)
        )

    if num_partitions == 1:
        packed_rdd = tasks.flatMap(grow_tree_group)
    else:
        trees = [TreeBuilder(config, tree_idx) for tree_idx in range(count)]
        while active_trees := [tree for tree in trees if tree.spans()]:
            num_passes = math.ceil(
                sum(tree.cells() for tree in active_trees) / _PASS_CELLS
            )
            trees_per_pass = num_groups * math.ceil(
                len(active_trees) / num_passes / num_groups
            )
            for start in range(0, len(active_trees), trees_per_pass):
                _add_level(
                    tasks, active_trees[start : start + trees_per_pass], num_groups
                )
        packed_rdd = spark.sparkContext.parallelize(
            enumerate(tree.pack() for tree in trees), num_groups
        )
    return materialize(spark.createDataFrame(packed_rdd, "number int, tree binary"))


def average_tree_predictions(
    trees: Broadcast, bin_edges: list, num_outputs: int, features: Column
) -> Column:
    """Return each row's ``num_outputs`` leaf values, averaged over the packed trees."""
    chunk_rows = min(CHUNK_ROWS, _VOTE_CELLS // max(num_outputs, len(bin_edges)))

    def predict_chunk(binned_batches: list[np.ndarray]) -> pa.Array:
        bins = np.concatenate(binned_batches)
        votes = np.zeros((len(bins), num_outputs))
        bitmaps = SplitBitmaps(bins)
        for tree in trees.value:
            add_votes(tree, bins, votes, bitmaps)
        return matrix_to_arrow(votes / len(trees.value))

    # A task unpacks one tree at a time, so buffer several batches to amortize that cost.
    @arrow_udf("array<double>")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        binned_batches = []
        for batch in filter(len, batches):
            binned_batches.append(to_bins(arrow_to_matrix(batch), bin_edges))
            if sum(map(len, binned_batches)) >= chunk_rows:
                yield predict_chunk(binned_batches)
                binned_batches = []
        if binned_batches:
            yield predict_chunk(binned_batches)

    return predict_udf(features)
