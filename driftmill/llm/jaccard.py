"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Count every shingle across the corpus and apply prefix filtering. With a document's shingles
   sorted rarest first, any similar document must share one of the first few, its *prefix*. Most
   documents are pruned here because their prefix shingles occur nowhere else.
2. Deduplicate documents with identical shingle sets into one node.
3. Index each node in one *home* partition, together with the nodes that share most of its prefix,
   and route it as a query to every partition that holds one of its prefix shingles.
4. Run a T-occurrence search in each partition to find the nodes with the required overlap. Large
   partitions are split into cells of bounded size. Each cell emits link counts and one edge per
   node, never the matching pairs.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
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
from driftmill.llm.corpus_counts import CHUNK_BYTES, map_with_corpus_counts
from driftmill.llm.divide_skip import InvertedIndex
from driftmill.llm.ragged import (
    run_start_mask,
    from_bytes,
    segment_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from driftmill.llm.texts import Columns, table_maker, sanitize_text
from driftmill.llm.words import mix64, split_words
from driftmill.operators.joins import join_lookup
from driftmill.session import materialize

CELL_SHINGLES = 500_000

# Fixed per-node overhead, added to the node's shingle count when sizing cells.
_NODE_WEIGHT = 500
_SHINGLE_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROFILE_SCHEMA = "doc_id long, mark long, n_shingles long, digest binary, shingles binary, prefix array<long>"
_MATCH_SCHEMA = "node long, root long, links long"


class _Shingles(NamedTuple):
    keys: np.ndarray
    offsets: np.ndarray
    uncounted: np.ndarray


def _compute_shingles(docs: pa.Table, width: int) -> _Shingles:
    """Return each text's sorted, distinct shingle hashes. Short texts are padded to one shingle."""
    words = split_words(docs["text"])
    padded = np.zeros(len(words.starts) + (docs.num_rows + 1) * width, np.uint64)
    padded[np.arange(len(words.starts)) + parent_indices(words.offsets) * width] = (
        words.hashes()
    )
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes *= _SHINGLE_HASH_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]

    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    keys = mix64(
        hashes[
            concat_ranges(words.offsets[:-1] + np.arange(docs.num_rows) * width, counts)
        ]
    )
    offsets = lengths_to_offsets(counts)
    for doc_keys in np.split(keys, offsets[1:-1]):
        doc_keys.sort()
    is_first = run_start_mask(keys)
    is_first[offsets[:-1][counts > 0]] = True
    return _Shingles(keys[is_first], lengths_to_offsets(is_first)[offsets], keys[:0])


def _build_profiles(
    docs: pa.Table, sets: _Shingles, grades: np.ndarray, threshold: Fraction
) -> Columns:
    """Return each document's shingle count, plus a digest if it passes the prefix filter.

    The shingle set and prefix are emitted only once per digest in the chunk.
    """
    sizes = np.diff(sets.offsets)
    max_distance = 1 - threshold
    prefix_sizes = sizes * max_distance.numerator // max_distance.denominator + 1
    num_singletons = segment_sums((grades == 0).astype(np.int32), sets.offsets)
    digests, packed, prefixes = ([None] * docs.num_rows for _ in range(3))
    seen = set()
    for doc in np.flatnonzero((sizes > 0) & (num_singletons < prefix_sizes)):
        span = slice(*sets.offsets[doc : doc + 2])
        doc_keys = sets.keys[span]
        digests[doc] = hashlib.blake2b(doc_keys, digest_size=16).digest()
        if digests[doc] not in seen:
            seen.add(digests[doc])
            rarest = np.argsort(grades[span], kind="stable")[
                num_singletons[doc] : prefix_sizes[doc]
            ]
            packed[doc], prefixes[doc] = doc_keys.tobytes(), doc_keys[rarest].view(
                np.int64
            )
    return docs["doc_id"], docs["mark"], sizes, digests, packed, prefixes


def _route_nodes(sets: DataFrame) -> DataFrame:
    """Pair each node with every ``host`` partition it must query; it is indexed in its ``home``.

    A node's ``home`` is the smallest node id that shares its most common prefix shingle. Shingles
    with identical posting lists route to the same hosts, so they share one ``circle`` key.
    """
    postings = sets.select("node", "n_shingles", explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("node").alias("leader"),
        bit_xor(xxhash64("node")).alias("circle"),
    )
    shared = join_lookup(
        postings, shingle_stats.where("holders > 1"), ["shingle"], "inner", ["node"]
    )
    members = materialize(shared.drop("shingle").distinct())
    home_id = max_by("leader", struct("holders", -col("leader")))
    members = members.join(members.groupBy("node").agg(home_id.alias("home")), "node")
    hosts = members.select("circle", col("home").alias("host")).distinct()
    routes = members.join(hosts, "circle").select("node", "n_shingles", "home", "host")
    return materialize(routes.distinct())


def _search(cell: pa.Table, threshold: Fraction) -> Columns:
    """Match each query to indexed nodes earlier in size order, so each pair is found only once."""
    cell = cell.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    nodes, sizes, copies = (
        cell[name].to_numpy() for name in ("node", "n_shingles", "copies")
    )
    indexed, queries = (
        np.flatnonzero(cell[x].to_numpy()) for x in ("is_indexed", "is_query")
    )
    union_find = UnionFind(nodes)
    link_counts = np.zeros(len(nodes), np.int64)
    if not len(indexed):
        return [], [], []
    shingles, offsets = from_bytes(cell["shingles"], np.uint64)
    indexed_sizes = sizes[indexed]
    index = InvertedIndex(
        shingles[concat_ranges(offsets[indexed], indexed_sizes)],
        lengths_to_offsets(indexed_sizes),
    )
    min_ratio = threshold / (1 + threshold)
    for query, size in zip(queries.tolist(), sizes[queries].tolist()):
        low = int(np.searchsorted(indexed_sizes, math.ceil(threshold * size)))
        high = int(np.searchsorted(indexed, query))
        if low >= high:
            continue
        min_overlap = math.ceil(min_ratio * (size + int(indexed_sizes[low])))
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        set_ids, overlaps = index.occurring(query_shingles, min_overlap, low, high)
        is_similar = (
            overlaps * min_ratio.denominator
            >= (size + indexed_sizes[set_ids]) * min_ratio.numerator
        )
        matches = indexed[set_ids[is_similar]]
        link_counts[query] += copies[matches].sum()
        link_counts[matches] += copies[query]
        union_find.link(matches, np.full(len(matches), query))
    return (
        nodes[link_counts > 0],
        union_find.roots()[link_counts > 0],
        link_counts[link_counts > 0],
    )


def _row_hash() -> Column:
    """Hash id and text to distinguish rows with duplicate or null ids, unless their texts match."""
    return xxhash64("doc_id", sanitize_text()).alias("mark")


def _assign_components(
    docs: DataFrame,
    row_key: Column,
    shingle_words: int,
    threshold: float,
    cell_shingles: int = CELL_SHINGLES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Run the similarity join, using each component's smallest ``row_key`` as ``component_id``.

    ``row_key`` is an expression over ``doc_id`` and ``mark``.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    raw_profiles = map_with_corpus_counts(
        docs.select("doc_id", _row_hash(), sanitize_text()),
        partial(_compute_shingles, width=shingle_words),
        partial(_build_profiles, threshold=exact_threshold),
        _PROFILE_SCHEMA,
        exact=False,
        chunk_bytes=chunk_bytes,
    )
    profiles = materialize(
        raw_profiles.withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(
        profiles.where(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min(when(isnotnull("prefix"), col("node"))).alias("node"),
            F.min(row_key).alias("first_id"),
            count("*").alias("copies"),
        )
    )
    sets = profiles.where(isnotnull("prefix")).select(
        "node", "n_shingles", "shingles", "prefix"
    )
    sets = join_lookup(
        sets, nodes.select("node", "copies"), ["node"], "inner", ["node"]
    )

    weight = col("n_shingles") + _NODE_WEIGHT
    is_indexed = col("host") == col("home")
    cells = replicate_to_grid_cells(
        _route_nodes(sets), "host", weight, cell_shingles, is_indexed
    )
    make_table = table_maker(_MATCH_SCHEMA)
    matches = materialize(
        cells.join(sets.drop("prefix"), "node")
        .groupBy("host", "cell")
        .applyInArrow(
            lambda cell: make_table(_search(cell, exact_threshold)), _MATCH_SCHEMA
        )
    )

    node_stats = compute_node_stats(nodes, connected_components(matches), matches)
    doc_profiles = profiles.select("doc_id", "mark", "n_shingles", "digest", "node")
    return join_lookup(doc_profiles, node_stats, ["digest"], spread_by=["node"]).select(
        "doc_id",
        "mark",
        "n_shingles",
        coalesce("component_id", row_key).alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    cell_shingles: int = CELL_SHINGLES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text's shingles are its distinct
    sequences of ``shingle_words`` words; a shorter text forms a single shingle. Two rows are linked
    if the Jaccard similarity of their shingle sets is at least ``threshold``, using exact
    arithmetic on 64-bit hashes. ``n_links`` counts directly linked rows, including exact
    duplicates, and ``component_id`` is the smallest id in the connected component.

    A null text or one without words has no shingles or links. Repeated rows count as ordinary
    duplicates. Rows with a null id are linked normally, but ``component_id`` is null only if the
    component has no other id. ``cell_shingles`` and ``chunk_bytes`` bound per-task memory and do
    not affect the result.
    """
    row_key = col("doc_id")
    components = _assign_components(
        docs, row_key, shingle_words, threshold, cell_shingles, chunk_bytes
    )
    return components.drop("mark")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component found by ``jaccard_join``.

    Rows without words match nothing and are kept. Rows with duplicate or null ids are each compared
    by their own text: null ids sort last in a component, and a hash of the text breaks ties. Among
    rows with identical id and text, at most one is kept.
    """
    row_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "mark")
    components = _assign_components(docs, row_key, shingle_words, threshold)
    join_keys = ["number", "mark"]
    non_null_id = zeroifnull("doc_id").cast("long").alias("number")
    key_stats = components.groupBy(non_null_id, "mark").agg(
        bool_or(col("mark") == col("component_id.mark")).alias("is_first"),
        count("*").alias("rows"),
    )
    duplicates = materialize(key_stats.where("NOT is_first OR rows > 1"))
    keyed_docs = docs.select(non_null_id, _row_hash(), struct("*").alias("row"))
    deduplicated = join_lookup(
        keyed_docs, duplicates.select(join_keys), join_keys, "left_anti"
    )
    exact_duplicate_keys = duplicates.where("is_first").select(join_keys)
    if exact_duplicate_keys.count():
        exact_duplicates = join_lookup(
            keyed_docs, exact_duplicate_keys, join_keys, "left_semi"
        )
        first_row = min_by("row", to_json("row")).alias("row")
        deduplicated = deduplicated.unionByName(
            exact_duplicates.groupBy(join_keys).agg(first_row)
        )
    return deduplicated.select("row.*")
