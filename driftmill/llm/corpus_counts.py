"""Corpus-wide frequency lookup for the words or shingles of each document.

A join would shuffle one row per token twice and be skewed by frequent words. Instead, the texts are
shuffled once, into chunks of bounded size. Each chunk sends its distinct keys and partial counts to
their hash buckets, in one packed block per bucket. Each bucket sums the counts and returns the
totals for each block in the same order, so the keys need not be shuffled back. A key that occurs in
every document costs one entry per chunk, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from driftmill.llm.ragged import run_start_mask, from_bytes, to_bytes
from driftmill.llm.texts import ROW_BYTES, Columns, group_evenly, table_maker
from driftmill.operators.joins import join_lookup
from driftmill.session import materialize

CHUNK_BYTES = 4 << 20

_MIN_CHUNK_BYTES = 256 << 10
_PARTIAL_COUNTS_SCHEMA = "bucket int, sender int, keys binary, counts binary"
_TOTAL_COUNTS_SCHEMA = "receiver int, bucket int, totals binary"
_HALF_WORD_BITS = np.uint64(32)


class ChunkKeys(Protocol):
    """The 64-bit hashes in a chunk, and the subset that is looked up but not counted."""

    keys: np.ndarray
    uncounted: np.ndarray


K = TypeVar("K", bound=ChunkKeys)


def assign_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``chunk`` id column and return the DataFrame with the number of chunks.

    Rows are partitioned by content hash, so the assignment is stable across task retries. Rows with
    enough duplicates to overflow a chunk are given unique ids and materialized to spread them out.
    """
    hashed = docs.withColumn("chunk", xxhash64(*docs.columns))
    row_size = octet_length("text") + ROW_BYTES
    sizes = hashed.groupBy("chunk").agg(
        F.sum(row_size).alias("bytes"),
        (F.sum(row_size) - F.max(row_size) > chunk_bytes).alias("is_hot"),
    )
    total_bytes, has_hot_keys = sizes.agg(F.sum("bytes"), bool_or("is_hot")).first()
    if has_hot_keys:
        hot_keys = materialize(sizes.where("is_hot").select("chunk"))
        skewed, others = (
            join_lookup(hashed, hot_keys, ["chunk"], how) for how in ("semi", "anti")
        )
        salted = skewed.withColumn("chunk", xxhash64(monotonically_increasing_id()))
        hashed = others.unionByName(materialize(salted))

    cores = docs.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(cores, (total_bytes or 0) // _MIN_CHUNK_BYTES)
    num_chunks = max(math.ceil((total_bytes or 1) / chunk_bytes), 4 * usable_cores)
    return hashed.withColumn("chunk", pmod("chunk", num_chunks).cast("int")), num_chunks


def map_with_corpus_counts(
    docs: DataFrame,
    parse: Callable[[pa.Table], K],
    finalize: Callable[[pa.Table, K, np.ndarray], Columns],
    schema: str,
    exact: bool = True,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``finalize`` with each chunk of ``docs``, its ``parse`` result and its corpus counts.

    With ``exact=False``, shuffle size is halved: counts may include colliding keys and are
    quantized to log-scale grades. Equal keys still get equal grades, and grade 0 guarantees that
    the key occurs once. Each chunk is parsed twice, so ``docs`` must be deterministic.
    """
    docs, num_chunks = assign_chunks(docs, chunk_bytes)
    key_type, total_type = (np.uint64, np.int64) if exact else (np.uint32, np.uint8)
    make_partials, make_totals, make_result = map(
        table_maker, (_PARTIAL_COUNTS_SCHEMA, _TOTAL_COUNTS_SCHEMA, schema)
    )

    def get_buckets(keys: np.ndarray) -> np.ndarray:
        return (keys >> _HALF_WORD_BITS) * np.uint64(num_chunks) >> _HALF_WORD_BITS

    def encode_keys(keys: np.ndarray) -> np.ndarray:
        return (
            keys
            if exact
            else get_buckets(keys) << _HALF_WORD_BITS | keys.astype(np.uint32)
        )

    def count_keys(chunk: pa.Table) -> pa.Table:
        parsed = parse(chunk)
        distinct, counts = np.unique(encode_keys(parsed.keys), return_counts=True)
        uncounted, excess = np.unique(encode_keys(parsed.uncounted), return_counts=True)
        counts[np.searchsorted(distinct, uncounted)] -= excess
        buckets = (
            get_buckets(distinct) if exact else distinct >> _HALF_WORD_BITS
        ).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(buckets))
        offsets = np.append(starts, len(distinct))
        sender = np.full(len(starts), chunk["chunk"][0].as_py())
        blocks = (
            to_bytes(x, offsets)
            for x in (distinct.astype(key_type), counts.astype("u4"))
        )
        return make_partials([buckets[starts], sender, *blocks])

    def sum_counts(partials: pa.Table) -> pa.Table:
        keys, offsets = from_bytes(partials["keys"], key_type)
        key_codes = pd.factorize(keys)[0]
        totals = np.bincount(key_codes, from_bytes(partials["counts"], np.uint32)[0])
        totals = totals if exact else np.minimum(6 * np.log2(totals), 255)
        packed = to_bytes(totals.astype(total_type)[key_codes], offsets)
        return make_totals([partials["sender"], partials["bucket"], packed])

    def finalize_chunk(chunk: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        parsed = parse(chunk)
        totals = from_bytes(bucket_totals.sort_by("bucket")["totals"], total_type)[0]
        key_indices = np.unique(encode_keys(parsed.keys), return_inverse=True)[1]
        return make_result(finalize(chunk, parsed, totals[key_indices]))

    by_chunk = group_evenly(docs, "chunk", num_chunks)
    by_bucket = group_evenly(
        by_chunk.applyInArrow(count_keys, _PARTIAL_COUNTS_SCHEMA), "bucket", num_chunks
    )
    by_receiver = group_evenly(
        by_bucket.applyInArrow(sum_counts, _TOTAL_COUNTS_SCHEMA), "receiver", num_chunks
    )
    return by_chunk.cogroup(by_receiver).applyInArrow(finalize_chunk, schema)
