"""Synthetic test texts and vectors, including the edge cases that operators must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """block bucket cell chunk component_id copies count decoded digest dims held_out key
    kept kept_0 length mark matches n_links n_shingles n_words node number offset rank root row
    score shard start token_ids votes words a.b""".split()

_SYLLABLES = "ka lo mi nu pe ra si tu vé wo".split()
WORDS = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES[:4]]
]
# Synthetic placeholders for real insults.
TOXIC_WORDS = [f"grobz{suffix}" for suffix in ("ak", "el", "ix", "or", "um")]


def prose(seed: int, words: int = 80) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return " ".join(random.Random(seed).choices(WORDS, weights, k=words))


def junk(seed: int) -> str:
    """Generate low-quality text: repeated words, all caps or a keyword list."""
    words = prose(seed, 30).split()
    variants = [" ".join([word] * 5) for word in words], [
        f"{word.upper()}!!" for word in words
    ]
    return " ".join([*variants, [f"{word} |" for word in words]][seed % 3])


def insulting(
    seed: int, words: int = 80, insult: str | None = None, at: int | None = None
) -> str:
    """Generate random text containing one toxic word."""
    tokens = prose(seed, words).split()
    rng = random.Random(-seed)
    tokens.insert(
        rng.randrange(words) if at is None else at, insult or rng.choice(TOXIC_WORDS)
    )
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE ",
    "two\twords",
    "Ünïcode ΟΔΟΣ İ K 漢字 😀 no break nul\x00byte",
    "x" * 70_000,
    "echo " * 3_000,
    prose(-1, 40_000),
]
# The texts above, plus a duplicate row, a duplicate ID, a null ID and the min and max bigint IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    *[(2000, prose(-2))] * 2,
    (2000, prose(-3)),
    (None, prose(-4)),
    (-(2**63), prose(-5)),
    (2**63 - 1, prose(-5)),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add columns whose names collide with those the operators use."""
    return df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", list(rows))
    )


def embeddings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of ``vec_id``, ``embedding`` and ``label``, plus conflicting columns."""
    schema = "vec_id bigint, embedding array<float>, label int"
    return with_conflicting_columns(make_df(spark, schema, list(rows)))


def make_invalid_vectors(dims: int) -> list:
    """Return one example of each kind of invalid vector excluded from comparisons."""
    invalid_vectors = (
        [value] + [1.0] * (dims - 1) for value in (None, float("nan"), float("-inf"))
    )
    return [None, [], [0.0] * dims, *invalid_vectors]


def split_ascii_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def brute_force_components(
    ids: Sequence, has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each node's degree and the smallest non-null ID in its connected component."""
    nodes = range(len(ids))
    adjacency = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    results = []
    for node in nodes:
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[other] for other in frontier)) - visited
        non_null_ids = [ids[other] for other in visited if ids[other] is not None]
        results.append((len(adjacency[node]), min(non_null_ids, default=None)))
    return results


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
