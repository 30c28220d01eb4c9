"""Distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Each word in turn is moved to the class that maximizes corpus likelihood under a class bigram model.
Words are partitioned into shards (the ``lane`` column), each stored with its neighbour counts. In
each round, a subset of the shards reassign their words in parallel and class bigrams are recounted.

The shard count grows with the corpus to keep the number of bigrams per task small. The
word-to-class mapping is broadcast because every task needs all of it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftmill.llm.ragged import run_start_mask
from driftmill.llm.texts import group_evenly, table_maker
from driftmill.session import materialize

# The shard count depends only on the corpus, so results are independent of cluster size.
_MIN_LANES, _LANE_TOKENS = 32, 1 << 20
# A sweep over all shards is split into rounds, since concurrent moves use stale assignments.
_ROUNDS_PER_SWEEP = 3
# Approximate number of bigrams that a task buffers before partitioning them into shards.
_BIGRAMS_PER_BATCH = 1 << 19
_SHARD_SCHEMA = "lane int, packed binary"


class BigramShard(NamedTuple):
    """Counts of (word, neighbour) pairs, sorted by word.

    A neighbour is encoded as ``2 * word`` if it follows, and ``2 * word + 1`` if it precedes.
    """

    words: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray

    def summed(self) -> BigramShard:
        """Return a sorted shard with the counts summed per (word, neighbour) pair."""
        keys = self.words.astype(np.int64) << 32 | self.neighbours
        order = np.argsort(keys)
        starts = np.flatnonzero(run_start_mask(keys[order]))
        counts = np.add.reduceat(self.counts[order], starts)
        first_indices = order[starts]
        return BigramShard(
            self.words[first_indices], self.neighbours[first_indices], counts
        )

    def pack(self) -> bytes:
        """Serialize and compress the shard, using byte planes since most high bytes are 0."""
        columns = (
            np.diff(self.words, prepend=np.int32(0)),
            self.neighbours,
            self.counts,
        )
        planes = b"".join(
            x.view(np.uint8).reshape(len(x), -1).T.tobytes() for x in columns
        )
        return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)

    @classmethod
    def unpack(cls, packed: bytes) -> BigramShard:
        """Deserialize a shard from the output of ``pack``."""
        planes = pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd")
        parts = np.split(np.frombuffer(planes, np.uint8).reshape(16, -1), [4, 8])
        deltas, neighbours, counts = (
            np.column_stack(x).view(f"i{len(x)}").ravel() for x in parts
        )
        return cls(np.cumsum(deltas, dtype=np.int32), neighbours, counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Compute the part of the corpus log likelihood that depends on the class bigram counts."""
    return float(_x_log_x(bigrams).sum() - 2 * _x_log_x(bigrams.sum(axis=1)).sum())


def count_bigrams(lane: BigramShard, classes: np.ndarray, count: int) -> np.ndarray:
    """Count the class bigrams whose first word is in the shard."""
    flat_indices = classes[lane.words] * count + classes[lane.neighbours >> 1]
    successor_counts = lane.counts * (lane.neighbours & 1 == 0)
    return np.bincount(flat_indices, successor_counts, count * count).reshape(
        count, count
    )


def reassign_words(
    lane: BigramShard, classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    """Move each word in the shard to its best class and return the classes of all words.

    Class 0 is reserved for word 0, which is never reassigned.
    """
    classes, bigrams, num_classes = (
        classes.copy(),
        bigrams.astype(np.float64),
        len(bigrams),
    )
    class_totals = bigrams.sum(axis=1)
    starts = np.flatnonzero(run_start_mask(lane.words))
    per_word = (
        np.split(column, starts[1:]) for column in (lane.neighbours, lane.counts)
    )
    for word, neighbours, counts in zip(lane.words[starts], *per_word):
        if word == 0:
            continue
        is_other = neighbours >> 1 != word
        bins = classes[neighbours >> 1] + num_classes * (neighbours & 1)
        outgoing, incoming = np.bincount(
            bins, counts * is_other, 2 * num_classes
        ).reshape(2, num_classes)
        self_loops = counts[~is_other].sum() / 2
        word_count = outgoing.sum() + self_loops

        def update_counts(target: int, sign: int) -> None:
            bigrams[target] += sign * outgoing
            bigrams[:, target] += sign * incoming
            bigrams[target, target] += sign * self_loops
            class_totals[target] += sign * word_count

        update_counts(classes[word], -1)
        following = outgoing.nonzero()[0]
        preceding = incoming.nonzero()[0]
        diagonal = bigrams.diagonal()
        base_counts = np.concatenate([bigrams.T[following], bigrams[preceding]])
        increments = np.concatenate([outgoing[following], incoming[preceding]])
        pair_gains = _x_log_x(base_counts + increments[:, None]) - _x_log_x(base_counts)
        pair_gains[
            np.arange(len(base_counts)), np.concatenate([following, preceding])
        ] = 0
        gains = (
            pair_gains.sum(axis=0)
            + _x_log_x(diagonal + outgoing + incoming + self_loops)
            - _x_log_x(diagonal)
        )
        gains -= 2 * (_x_log_x(class_totals + word_count) - _x_log_x(class_totals))
        classes[word] = 1 + gains[1:].argmax()
        update_counts(classes[word], 1)
    return classes


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BIGRAMS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _shard_bigrams(bigrams: DataFrame, num_shards: int) -> DataFrame:
    make_table = table_maker(_SHARD_SCHEMA)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            first, second, counts = (column.to_numpy() for column in table.columns)
            both_directions = (
                (first, second),
                (2 * second, 2 * first + 1),
                (counts, counts),
            )
            entries = BigramShard(*map(np.concatenate, both_directions)).summed()
            shard_ids = (entries.words % num_shards).astype(
                np.min_scalar_type(num_shards)
            )
            order = np.argsort(shard_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(shard_ids[order]))
            blocks = [
                BigramShard(*(x[idx] for x in entries))
                for idx in np.split(order, starts[1:])
            ]
            yield from make_table(
                [shard_ids[order[starts]], [x.pack() for x in blocks]]
            ).to_batches()

    def merge_blocks(table: pa.Table) -> pa.Table:
        blocks = map(BigramShard.unpack, table["packed"].to_pylist())
        shard = BigramShard(*map(np.concatenate, zip(*blocks))).summed()
        return make_table([table["lane"][:1], [shard.pack()]])

    blocks_df = bigrams.select("first", "second", "count").mapInArrow(
        partition_batches, _SHARD_SCHEMA
    )
    merged = group_evenly(blocks_df, "lane", num_shards).applyInArrow(
        merge_blocks, _SHARD_SCHEMA
    )
    num_tasks = min(num_shards, bigrams.sparkSession.sparkContext.defaultParallelism)
    # Partition so that every task has shards to process in every round.
    return materialize(
        merged.repartitionById(num_tasks, expr(f"int(lane div {_ROUNDS_PER_SWEEP})"))
    )


def _sum_over_shards(
    shards_df: DataFrame,
    func: Callable[[BigramShard, np.ndarray], np.ndarray],
    classes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``func(shard, classes)`` within each partition and collect the flat indices and sums.

    Zero entries are omitted.
    """
    classes_bc = shards_df.sparkSession.sparkContext.broadcast(classes)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = (
            BigramShard.unpack(packed.as_py())
            for batch in batches
            for packed in batch["packed"]
        )
        totals = sum(
            (func(shard, classes_bc.value).ravel() for shard in shards),
            np.zeros(1, np.int64),
        )
        indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": indices, "total": totals[indices].astype(np.int64)}
        )

    partial_sums = shards_df.mapInArrow(
        sum_partition, "cell long, total long"
    ).toArrow()
    classes_bc.destroy()
    return partial_sums["cell"].to_numpy(), partial_sums["total"].to_numpy()


def _compute_class_deltas(
    lane: BigramShard, classes: np.ndarray, bigrams: np.ndarray
) -> np.ndarray:
    return reassign_words(lane, classes, bigrams) - classes


def exchange_classes(
    bigrams: DataFrame, frequencies: np.ndarray, count: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster words into ``count`` classes and return the assignments and class bigram counts.

    ``bigrams`` holds the ``count`` of each ``first`` and ``second`` word, given as indices into
    ``frequencies``; duplicate pairs are summed. Word 0 marks the boundary between texts.
    The most frequent words start in singleton classes, and all others share one class. Returns the
    assignment with the highest likelihood across all rounds.
    """
    shards_df = _shard_bigrams(
        bigrams, max(_MIN_LANES, math.ceil(frequencies.sum() / _LANE_TOKENS))
    )
    ranks = np.argsort(np.argsort(-frequencies[1:], kind="stable"))
    classes = np.append(0, np.minimum(ranks + 1, count - 1)).astype(np.int32)

    def with_bigram_counts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(count * count, np.int64)
        np.add.at(
            totals,
            *_sum_over_shards(shards_df, partial(count_bigrams, count=count), classes),
        )
        return classes, totals.reshape(count, count)

    best = classes, class_bigrams = with_bigram_counts(classes)
    for round_id in list(range(_ROUNDS_PER_SWEEP)) * sweeps:
        active_df = shards_df.where(col("lane") % _ROUNDS_PER_SWEEP == round_id)
        updated = classes.copy()
        np.add.at(
            updated,
            *_sum_over_shards(
                active_df,
                partial(_compute_class_deltas, bigrams=class_bigrams),
                classes,
            ),
        )
        classes, class_bigrams = with_bigram_counts(updated)
        best = max(
            best, (classes, class_bigrams), key=lambda state: log_likelihood(state[1])
        )
    return best
