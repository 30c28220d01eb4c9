"""Byte-pair encoding parity with the tokenizers library, and lossless sequence packing."""

import json
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftmill.llm.bpe import Vocabulary, decode, encode, tokenizer_file
from driftmill.llm.packing import (
    split_into_powers_of_two,
    decompose_documents,
    bucket_by_length,
)
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, sort_rows
from tests.support import make_df, collect_tuples

BYTES = "byte_bpe_50k.json"
WORD_ENDS = "word_bpe_49k.json"
# Text fragments whose boundaries are easy to tokenize incorrectly.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85  　́'stéÉΣİ٣½!😀漢\U00010d4a",
    *"'s 'll 'RE aaa The 12 ... </w> <|endoftext|> <|startoftext|> <|endof text|>".split(),
]


@cache
def loaded(name):
    return Vocabulary(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name, text):
    return loaded(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name, texts):
    vocabulary, tokenizer = loaded(name)
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(name, text) for text in texts]
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == [
        tokenizer.decode(token_ids, False) for token_ids in expected
    ]


@pytest.mark.parametrize("name", [BYTES, WORD_ENDS])
def test_matches_reference_tokenizer_on_edge_cases(name):
    rng = random.Random(0)
    assert_matches_reference_tokenizer(
        name, ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 12)) for n in range(5000)]
    )


@pytest.mark.parametrize("name", [BYTES, WORD_ENDS])
@settings(deadline=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=4))
def test_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_edge_case_rows_round_trip(spark):
    vocabulary, _ = loaded(BYTES)
    decoded = decode(encode(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary)
    expected = sort_rows(
        [(doc_id, text or "", "extra") for doc_id, text in EDGE_CASE_ROWS]
    )
    assert collect_tuples(decoded, "doc_id", "decoded", "`a.b`") == expected


def test_null_and_unknown_ids_are_skipped(spark):
    df = make_df(
        spark, "token_ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 0],)]
    )
    assert collect_tuples(decode(df, loaded(BYTES)[0]), "decoded") == [
        ("",),
        ("",),
        ("!!",),
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_file(BYTES)).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(tmp_path / "other.json"))


def test_lengths_are_decomposed_into_powers_of_two():
    doc_indices, lengths = split_into_powers_of_two(np.array([1, 8, 21]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
    ]


def test_each_token_is_packed_into_exactly_one_bucketed_sequence(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    sequences = bucket_by_length(
        decompose_documents(docs, loaded(BYTES)[0], 256, end_id=7)
    ).collect()
    expected = {
        n: [*reference_token_ids(BYTES, text), 7]
        for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    restored = defaultdict(list)
    for chunk in sorted(sequences):
        assert chunk.start == len(restored[chunk.doc_id]) and chunk.offset == 0
        assert chunk.length == len(chunk.token_ids) // 4 == 2**chunk.bucket <= 256
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        restored[chunk.doc_id] += np.frombuffer(chunk.token_ids, "<u4").tolist()
    assert restored == expected
    buckets = [chunk.bucket for chunk in sorted(sequences, key=lambda x: x.sequence_id)]
    assert buckets == sorted(buckets)


def test_sequence_ids_are_unique_and_independent_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    baseline, repartitioned = (
        collect_tuples(
            bucket_by_length(decompose_documents(df, loaded(BYTES)[0])),
            "sequence_id",
            "doc_id",
            "length",
        )
        for df in (docs, docs.repartition(5, "text"))
    )
    assert (
        baseline == repartitioned
        and max(Counter(row[0] for row in baseline).values()) == 1
    )
    assert sum(row[2] for row in baseline) == sum(
        len(reference_token_ids(BYTES, x)) + 1 for _, x in EDGE_CASE_ROWS
    )
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(docs, loaded(BYTES)[0], 1000)
