"""Tests comparing the Jaccard join and its helpers with brute-force reference results."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from driftmill.llm.components import connected_components, replicate_to_grid_cells
from driftmill.llm.corpus_counts import assign_chunks
from driftmill.llm.divide_skip import InvertedIndex
from driftmill.llm.jaccard import drop_near_duplicates, jaccard_join
from driftmill.llm.ragged import lengths_to_offsets
from driftmill.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    sort_rows,
    split_ascii_words,
    prose,
)
from tests.support import make_df, collect_tuples

TOKEN_SETS = st.sets(st.integers(0, 15), min_size=1)


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(start, count):
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_near_duplicate_texts():
    """Generate exact and near duplicates, a long chain, a shared passage and borderline pairs."""
    passage = prose(1, 120)
    return [
        *[prose(2)] * 60,
        *(apply_random_edits(prose(3, 150), seed, seed % 4) for seed in range(70)),
        *(make_numbered_words(7 * step, 100) for step in range(25)),
        *(f"{passage} {prose(100 + seed, seed)}" for seed in range(40)),
        *(make_numbered_words(1000, count) for count in (23, 20)),
        *(make_numbered_words(2000, count) for count in (103, 87)),
        *(make_numbered_words(3000, count) for count in (14, 12)),
        *map(prose, range(200, 230)),
    ]


def brute_force_jaccard_groups(rows, width, threshold):
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_ascii_words(text) for _, text in rows)
    ]

    def is_similar(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        )

    ids = [doc_id for doc_id, _ in rows]
    groups = brute_force_components(ids, is_similar)
    return sort_rows(
        [
            (doc_id, len(shingles), *group)
            for doc_id, shingles, group in zip(ids, shingle_sets, groups)
        ]
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(TOKEN_SETS, st.integers(1, 5)), min_size=1, max_size=12),
    TOKEN_SETS,
    st.data(),
)
def test_divide_skip_finds_sets_meeting_min_overlap(sets_with_counts, query, data):
    token_sets = [tokens for tokens, count in sets_with_counts for _ in range(count)]
    min_overlap = data.draw(st.integers(1, len(query)))
    low = data.draw(st.integers(0, len(token_sets)))
    high = data.draw(st.integers(low, len(token_sets)))
    flat_tokens = np.array([token for tokens in token_sets for token in tokens])
    index = InvertedIndex(
        flat_tokens, lengths_to_offsets(np.array(list(map(len, token_sets))))
    )
    overlaps = [(n, len(token_sets[n] & query)) for n in range(low, high)]
    matches = index.occurring(np.array(list(query)), min_overlap, low, high)
    assert list(zip(*matches)) == [pair for pair in overlaps if pair[1] >= min_overlap]


def test_divide_skip_matches_brute_force_on_long_queries():
    rng = np.random.default_rng(0)
    membership = rng.random((300, 400)) < rng.random(400) ** rng.random((300, 1))
    index = InvertedIndex(
        np.nonzero(membership)[1], lengths_to_offsets(membership.sum(axis=1))
    )
    for query in membership[:20]:
        overlaps = (membership & query).sum(axis=1)
        min_overlap = int(np.median(overlaps))
        set_ids, counts = index.occurring(np.flatnonzero(query), min_overlap, 0, 300)
        assert list(set_ids) == list(np.flatnonzero(overlaps >= min_overlap))
        assert list(counts) == list(overlaps[set_ids])


@settings(deadline=None)
@given(st.lists(st.text("aAé \n\0", max_size=40), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    expected = [split_ascii_words(text) for text in texts]
    assert list(np.diff(words.offsets)) == list(map(len, expected))
    flat_words = sum(expected, [])
    hashes = list(words.hashes())
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_connected_components_handles_long_chain_and_large_star(spark, at_scale):
    chain = random.Random(0).sample(range(64), 64)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    edges_df = make_df(
        spark,
        "node long, root long",
        [sorted(edge, reverse=True) for edge in edges * 2],
    )
    expected = [(node, 0) for node in range(1, 64)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert collect_tuples(connected_components(edges_df, task_edges=100)) == expected


def test_bounded_grid_cells_pair_each_query_with_each_indexed_node_once(spark):
    nodes_df = spark.range(200).selectExpr("id AS node", "0 AS team")
    cells_pdf = replicate_to_grid_cells(
        nodes_df, "team", lit(1), 20, col("node") < 120
    ).toPandas()
    queries_pdf = cells_pdf.query("is_query")
    indexed_pdf = cells_pdf.query("is_indexed")
    pairs_pdf = queries_pdf.merge(indexed_pdf, on="cell")[["node_x", "node_y"]]
    assert len(pairs_pdf) == len(pairs_pdf.drop_duplicates()) == 200 * 120
    assert max(Counter(cells_pdf["cell"]).values()) <= 70


def test_join_is_exact_with_default_settings(spark):
    rows = [*enumerate(make_near_duplicate_texts()), *EDGE_CASE_ROWS]
    joined_df = jaccard_join(documents(spark, rows))
    expected = brute_force_jaccard_groups(rows, 5, Fraction(4, 5))
    assert (
        collect_tuples(joined_df, "doc_id", "n_shingles", "n_links", "component_id")
        == expected
    )


def test_join_is_exact_when_groups_exceed_task_size_limits(spark, at_scale):
    texts = make_near_duplicate_texts()
    rows = [
        *zip(random.Random(0).sample(range(900), len(texts)), texts),
        *EDGE_CASE_ROWS,
    ]
    joined_df = jaccard_join(
        documents(spark, rows), 4, 0.85, cell_shingles=6000, chunk_bytes=9000
    )
    expected = brute_force_jaccard_groups(rows, 4, Fraction(85, 100))
    assert (
        collect_tuples(joined_df, "doc_id", "n_shingles", "n_links", "component_id")
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, prose(1)),
        (2, prose(1).title()),
        (1, prose(1) + " more"),
        (4, prose(2)),
    ]
    rows += [(4, prose(2)), (5, None), (6, ""), (7, ""), (None, prose(3))]
    rows += [
        (3, prose(4)),
        (4, prose(5)),
        (4, prose(5) + " too"),
        (None, prose(2)),
        (0, prose(6)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_tuples(deduplicated_df, "doc_id", "mark") == [
        (n, "extra") for n in (None, 0, 1, 3, 4, 4, 5, 6, 7)
    ]
    assert {(None, prose(3)), (3, prose(4)), (4, prose(2))} <= set(
        collect_tuples(deduplicated_df, "doc_id", "text")
    )


def test_heavily_duplicated_row_does_not_skew_chunks(spark):
    rows = [*((n, prose(n, 10)) for n in range(400)), *[(None, prose(0, 10))] * 200]
    docs_df = documents(spark, rows)
    chunked_df, num_chunks = assign_chunks(
        docs_df.select("doc_id", "text"), chunk_bytes=5000
    )
    chunk_sizes = Counter(collect_tuples(chunked_df, "chunk"))
    assert (
        chunk_sizes.total() == len(rows)
        and max(chunk_sizes.values()) < 2 * len(rows) / num_chunks < 100
    )
    joined_df = jaccard_join(docs_df, chunk_bytes=5000)
    expected = brute_force_jaccard_groups(rows, 5, Fraction(4, 5))
    assert (
        collect_tuples(joined_df, "doc_id", "n_shingles", "n_links", "component_id")
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_join_handles_empty_input_and_blank_texts(spark, rows):
    assert collect_tuples(jaccard_join(documents(spark, rows))) == [
        (n, 0, n, 0) for n, _ in rows
    ]
