"""Near-duplicate detection for embeddings using sorted random-projection LSH (Charikar, 2002).

Each pass keys a vector by the sign bits of its random projections. Sorting by key places similar
vectors close together, and each is compared with a sliding window of its successors. Pairs verified
in any pass are merged into connected components.

The passes sort compact sketches and fetch a full vector only if its window has a similar sketch. In
a dense cluster, a *run* of keys with the same prefix can be longer than a window. Such runs are
compared exhaustively, so a matching pair that shares a prefix in any pass is merged regardless of
data skew. Links within each component are then counted exactly. Both steps use grid cells of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from driftmill.llm.components import (
    UnionFind,
    connected_components,
    compute_node_stats,
    replicate_to_grid_cells,
)
from driftmill.llm.ragged import from_bytes, to_bytes, to_lists
from driftmill.llm.texts import Columns, table_maker
from driftmill.llm.vectors import to_double_matrix, is_valid_vector, rescale_vectors
from driftmill.operators.joins import join_lookup
from driftmill.operators.ordering import with_row_id
from driftmill.session import materialize

_SKETCH_WORDS = 4
# Keys have less entropy than uniform random bits, so prefixes need extra bits for runs to fit windows.
_SPARE_BITS = 4
_SIGNATURE_SCHEMA = "node long, space long, tie long, sketch binary, keys array<long>"
_CANDIDATE_SCHEMA = "block long, position long, node long"
_EDGE_SCHEMA = "node long, root long"
_LINK_COUNT_SCHEMA = "node long, links long"


def _prefix_bits(num_rows: int, window: int) -> float:
    return math.log2(max(num_rows / window, 1)) + _SPARE_BITS


def passes_needed(
    num_rows: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed to miss a pair at the threshold at most at ``miss_rate``."""
    pass_miss_prob = 1 - (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        num_rows, window
    )
    return math.ceil(math.log(miss_rate) / math.log(max(pass_miss_prob, miss_rate)))


def _compute_signatures(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Compute each node's sketch and per-pass sort keys from random-projection sign bits."""
    to_table = table_maker(_SIGNATURE_SCHEMA)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims in batch["dims"].unique().to_pylist():
                rows = batch.filter(pc.equal(batch["dims"], dims))
                vectors = rescale_vectors(to_double_matrix(rows["embedding"]))
                rng = np.random.default_rng(seed)
                hyperplanes = rng.standard_normal(
                    (_SKETCH_WORDS + num_passes, dims, 64)
                )
                signs = [
                    np.packbits(vectors @ x > 0, axis=1).view(np.int64)
                    for x in hyperplanes
                ]
                offsets = np.arange(rows.num_rows + 1)
                sketches = to_bytes(
                    np.hstack(signs[:_SKETCH_WORDS]), offsets * _SKETCH_WORDS
                )
                keys = to_lists(
                    np.hstack(signs[_SKETCH_WORDS:]).ravel(), offsets * num_passes
                )
                yield from to_table([*rows.columns[:3], sketches, keys]).to_batches()

    space = xxhash64("label", "dims").alias("space")
    tiebreaker = xxhash64("digest").alias("tie")
    return nodes.select("node", space, tiebreaker, "dims", "embedding").mapInArrow(
        hash_batches, _SIGNATURE_SCHEMA
    )


def _find_candidates(block: pa.Table, threshold: float, window: int) -> Columns:
    """Return rows whose sketch is within the Hamming distance bound of another in their window."""
    flip_prob = math.acos(threshold) / math.pi
    bits = 64 * _SKETCH_WORDS
    max_distance = (
        bits * flip_prob + 6 * math.sqrt(bits * flip_prob * (1 - flip_prob)) + 3
    )
    block = block.sort_by("position")
    sketches = (
        from_bytes(block["sketch"], np.uint64)[0].reshape(block.num_rows, -1).T.copy()
    )
    is_candidate = np.zeros(block.num_rows, bool)
    for lag in range(1, min(window + 1, block.num_rows)):
        is_near = (
            np.bitwise_count(sketches[:, lag:] ^ sketches[:, :-lag]).sum(axis=0)
            <= max_distance
        )
        is_candidate[lag:] |= is_near
        is_candidate[:-lag] |= is_near
    return block.filter(is_candidate).select(["block", "position", "node"]).columns


def _vectors_and_norms(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rescale_vectors(to_double_matrix(table["embedding"]))
    return vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _verify_candidates(block: pa.Table, threshold: float, window: int) -> Columns:
    block = block.sort_by("position")
    nodes, (vectors, norms) = block["node"].to_numpy(), _vectors_and_norms(block)
    components = UnionFind(nodes)
    for lag in range(1, min(window + 1, len(nodes))):
        dot_products = np.einsum("ij,ij->i", vectors[lag:], vectors[:-lag])
        matches = np.flatnonzero(
            dot_products / (norms[lag:] * norms[:-lag]) >= threshold
        )
        components.link(matches, matches + lag)
    return nodes, components.roots()


def _cosine_similarities(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of a cell's query and indexed rows, and their cosine similarity matrix."""
    vectors, norms = _vectors_and_norms(cell)
    left, right = (
        np.flatnonzero(cell[x].to_numpy()) for x in ("is_query", "is_indexed")
    )
    return (
        left,
        right,
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right]),
    )


def _find_cell_components(cell: pa.Table, threshold: float) -> Columns:
    nodes, (left, right, similarities) = cell["node"].to_numpy(), _cosine_similarities(
        cell
    )
    left_matches, right_matches = np.nonzero(similarities >= threshold)
    components = UnionFind(nodes)
    components.link(left[left_matches], right[right_matches])
    return nodes, components.roots()


def _count_links(cell: pa.Table, threshold: float) -> Columns:
    nodes = cell["node"].to_numpy()
    copies = cell["copies"].to_numpy()
    left, right, similarities = _cosine_similarities(cell)
    is_linked = (similarities >= threshold) & (nodes[left, None] > nodes[right])
    link_counts = np.zeros(len(nodes), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked
    return nodes, link_counts


def _sort_passes(nodes: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Return one row per node and pass, with its ``position`` in a global sort of all passes."""
    keyed_df = _compute_signatures(nodes, num_passes, seed).selectExpr(
        "*", "posexplode(keys) AS (pass, key)"
    )
    return with_row_id(
        keyed_df.drop("keys"), ["pass", "space", "key", "tie"], "position", 0
    )


def _find_window_edges(
    nodes: DataFrame,
    sorted_df: DataFrame,
    threshold: float,
    window: int,
    block_rows: int,
) -> DataFrame:
    """Split the sorted passes into blocks that overlap by a window and find edges in each window."""
    window_start = f"greatest(position - {window}, 0)"
    block_ids = f"sequence({window_start} div {block_rows}, position div {block_rows})"
    to_candidates = table_maker(_CANDIDATE_SCHEMA)
    to_edges = table_maker(_EDGE_SCHEMA)
    return (
        sorted_df.selectExpr(
            f"explode({block_ids}) AS block", "position", "node", "sketch"
        )
        .groupBy("block")
        .applyInArrow(
            lambda block: to_candidates(_find_candidates(block, threshold, window)),
            _CANDIDATE_SCHEMA,
        )
        .join(nodes.select("node", "label", "dims", "embedding"), "node")
        .groupBy("block", "label", "dims")
        .applyInArrow(
            lambda block: to_edges(_verify_candidates(block, threshold, window)),
            _EDGE_SCHEMA,
        )
    )


def _find_oversized_runs(
    sorted_df: DataFrame, prefix_bits: int, window: int
) -> DataFrame:
    """Return the ``run`` and ``node`` pairs of runs that span more than one window."""
    run_key = xxhash64("pass", "space", shiftright("key", 64 - prefix_bits))
    runs = sorted_df.select(run_key.alias("run"), "node")
    oversized_runs = runs.groupBy("run").count().where(col("count") > window + 1)
    return join_lookup(runs, oversized_runs.select("run"), ["run"], "inner")


def _merge_run_components(
    nodes: DataFrame,
    runs: DataFrame,
    roots: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Merge components that are linked within a run and return the updated ``roots``.

    Members of a run's largest component are already connected, so they are only compared with
    nodes outside it.
    """
    root = coalesce("root", "node").alias("root")
    members = materialize(runs.join(roots, "node", "left").select("run", "node", root))
    multi_component_runs = materialize(
        members.groupBy("run", "root")
        .count()
        .groupBy("run")
        .agg(
            F.max(struct("count", "root"))["root"].alias("largest"),
            count("*").alias("parts"),
        )
        .where("parts > 1")
    )
    if multi_component_runs.isEmpty():
        return roots
    members = join_lookup(
        members, multi_component_runs, ["run"], "inner", spread_by=["node"]
    )
    to_edges = table_maker(_EDGE_SCHEMA)
    edges = (
        replicate_to_grid_cells(
            members, "run", lit(1), block_rows, col("root") != col("largest")
        )
        .join(nodes.select("node", "label", "dims", "embedding"), "node")
        .groupBy("run", "cell", "label", "dims")
        .applyInArrow(
            lambda cell: to_edges(_find_cell_components(cell, threshold)), _EDGE_SCHEMA
        )
    )
    return connected_components(edges.unionByName(roots))


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    window: int = 64,
    miss_rate: float = 1e-4,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Rows are linked if their ``embedding`` values have a cosine similarity of at least ``threshold``
    in double precision and, if ``within`` is given, they share a non-null value in that column.
    ``component_id`` is the smallest id in the connected component, and the row with that id is kept.
    The false negative probability for a pair at the threshold is at most ``miss_rate``, regardless
    of table size or density, and is lower for more similar pairs. The cost of a dense cluster is
    quadratic in its size.

    Null vectors, zero vectors and vectors with a null or non-finite element are never linked, nor
    are vectors of different lengths. Identical valid vectors, including duplicate rows, always link.
    A null id is the component id only if the component has no other id, and its row is never kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    label = col(within) if within else lit(0)
    df = df.select(col("vec_id").cast("long"), label.alias("label"), "embedding")
    hashes = (xxhash64(lit(salt), "label", "embedding") for salt in (0, 1))
    digest = when(is_valid_vector() & isnotnull("label"), array(*hashes))
    df = df.withColumn("digest", digest)
    nodes = materialize(
        df.where(isnotnull("digest"))
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumns({"node": monotonically_increasing_id(), "dims": size("embedding")})
    )
    max_group_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    sorted_df = _sort_passes(
        nodes, passes_needed(max_group_size, threshold, window, miss_rate), seed
    )
    roots = connected_components(
        _find_window_edges(nodes, sorted_df, threshold, window, block_rows)
    )
    runs = _find_oversized_runs(
        sorted_df, math.floor(_prefix_bits(max_group_size, window)), window
    )
    roots = _merge_run_components(nodes, runs, roots, threshold, block_rows)

    members = roots.unionByName(roots.selectExpr("root AS node", "root").distinct())
    to_link_counts = table_maker(_LINK_COUNT_SCHEMA)
    link_counts = (
        replicate_to_grid_cells(members, "root", lit(1), block_rows)
        .join(nodes.select("node", "copies", "embedding"), "node")
        .groupBy("root", "cell")
        .applyInArrow(
            lambda cell: to_link_counts(_count_links(cell, threshold)),
            _LINK_COUNT_SCHEMA,
        )
    )

    node_stats = compute_node_stats(nodes, roots, link_counts)
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(df.select("vec_id", "digest"), node_stats, ["digest"]).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )
