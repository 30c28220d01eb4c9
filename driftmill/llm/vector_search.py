"""Approximate maximum inner product search (MIPS) using one pruned graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so dense regions of the vector space do
not cause skew. Each shard's graph is built once and stored as one row. Queries are replicated to
every shard in blocks, beam search finds each shard's top k, and the results are merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from driftmill.llm.pruned_graph import NO_NEIGHBOUR, beam_search, build_graph
from driftmill.llm.ragged import from_bytes, lengths_to_offsets, concat_ranges
from driftmill.llm.texts import Columns, group_evenly, table_maker
from driftmill.llm.vectors import to_double_matrix, is_valid_vector, rescale_vectors
from driftmill.session import materialize

_SHARD_SCHEMA = (
    "dims int, shard int, ids binary, id_offsets binary, points binary, graph binary"
)
_HIT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.where(is_valid_vector() & isnotnull("vec_id"))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    vectors = by_id.agg(F.min("embedding").alias("embedding"))
    return materialize(vectors.withColumn("dims", size("embedding")))


def _invert_in_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Invert points in the unit sphere so those that maximise inner products become neighbours."""
    scaled = rescale_vectors(points, axis=None)
    return scaled / np.maximum(np.square(scaled).sum(axis=1, keepdims=True), 1e-100)


def _build_shard(table: pa.Table, degree: int, width: int, alpha: float) -> Columns:
    """Build and serialise a shard's graph. Duplicate vectors share one point with a sorted id list."""
    table = table.sort_by("vec_id")
    points, point_idx = np.unique(
        to_double_matrix(table["embedding"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(points))
    points, point_idx = points[order], np.argsort(order)[point_idx.ravel()]
    ids = table["vec_id"].to_numpy()[np.argsort(point_idx, kind="stable")]
    graph = build_graph(_invert_in_unit_sphere(points), degree, width, alpha)
    packed = (
        [x.tobytes()]
        for x in (ids, lengths_to_offsets(np.bincount(point_idx)), points, graph)
    )
    return table["dims"][:1], table["shard"][:1], *packed


def _search_shard(queries: pa.Table, shard: pa.Table, k: int, width: int) -> Columns:
    if not queries.num_rows or not shard.num_rows:
        return [], [], []
    ids, id_offsets = (
        from_bytes(shard[name], np.int64)[0] for name in ("ids", "id_offsets")
    )
    points = from_bytes(shard["points"], np.float64)[0].reshape(len(id_offsets) - 1, -1)
    graph = from_bytes(shard["graph"], np.int32)[0].reshape(len(points), -1)
    scaled = rescale_vectors(points, axis=None)
    num_entry_points = min(len(points), width)
    hits = []
    for batch in queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE):
        vectors = to_double_matrix(batch["embedding"])
        beams, _ = beam_search(
            scaled, graph, num_entry_points, rescale_vectors(vectors), width
        )
        query_idx, point_idx = (
            np.nonzero(beams != NO_NEIGHBOUR)[0],
            beams[beams != NO_NEIGHBOUR],
        )
        scores = (vectors[query_idx] * points[point_idx]).sum(axis=1) + 0.0

        # Only a point's k smallest ids can rank; take one more in case the query's own id is included.
        id_counts = np.minimum(np.diff(id_offsets)[point_idx], k + 1)
        hit_ids = ids[concat_ranges(id_offsets[point_idx], id_counts)]
        query_ids, scores = (
            np.repeat(x, id_counts)
            for x in (batch["vec_id"].to_numpy()[query_idx], scores)
        )
        order = np.lexsort((hit_ids, -scores, query_ids))
        order = order[hit_ids[order] != query_ids[order]]
        top_k = order[
            concat_ranges(0, np.unique(query_ids[order], return_counts=True)[1]) < k
        ]
        hits.append((query_ids[top_k], hit_ids[top_k], scores[top_k]))
    return [np.concatenate(column) for column in zip(*hits)]


@dataclass(frozen=True)
class GraphIndex:
    """A sharded index with one graph per row that can be persisted and reused across searches."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        shard_rows: int = 4096,
        degree: int = 32,
        beam_width: int = 64,
        alpha: float = 1.2,
    ) -> GraphIndex:
        """Index the ``embedding`` of every ``vec_id``.

        Rows are skipped if the id is null, or the vector is null, zero or has a null or non-finite
        element. Duplicate ids are resolved by keeping the vector that sorts first.
        """
        vectors = _deduplicate_vectors(df)
        shard_count = max(math.ceil(vectors.count() / shard_rows), 1)
        to_shard = table_maker(_SHARD_SCHEMA)
        shard_id = pmod(xxhash64("vec_id"), shard_count).cast("int")
        by_shard = group_evenly(
            vectors.withColumn("shard", shard_id), "shard", shard_count, "dims"
        )
        shards = by_shard.applyInArrow(
            lambda table: to_shard(_build_shard(table, degree, beam_width, alpha)),
            _SHARD_SCHEMA,
        )
        return cls(materialize(shards), shard_count)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam_width: int = 96,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``score`` is the inner product of the original vectors in double precision; ties go to the
        smaller id. Results exclude the query's own id and vectors of a different length. Queries are
        filtered and deduplicated as in ``build``. An empty index returns no rows.
        """
        vectors = _deduplicate_vectors(queries)
        num_blocks = max(math.ceil(vectors.count() / block_rows), 1)
        width = max(beam_width, k + 1)
        to_hits = table_maker(_HIT_SCHEMA)
        block_id = pmod(xxhash64("vec_id"), num_blocks).cast("int")
        num_pairs = self.shard_count * num_blocks
        shard_offset = col("shard") * num_blocks

        def group_by_shard_block(df: DataFrame, pair_ids: Column) -> GroupedData:
            return group_evenly(
                df.withColumn("visit", explode(pair_ids)), "visit", num_pairs, "dims"
            )

        hits = (
            group_by_shard_block(
                vectors, sequence(block_id, lit(num_pairs - 1), lit(num_blocks))
            )
            .cogroup(
                group_by_shard_block(
                    self.shards, sequence(shard_offset, shard_offset + num_blocks - 1)
                )
            )
            .applyInArrow(
                lambda block, shard: to_hits(_search_shard(block, shard, k, width)),
                _HIT_SCHEMA,
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.where(col("rank") <= k)
