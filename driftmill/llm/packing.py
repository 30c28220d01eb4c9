"""Pack documents into training sequences with power-of-two lengths.

A document of 1,300 tokens becomes sequences of 1,024, 256, 16 and 4. Sequences of equal length
form a bucket, from which training batches are sampled. There is no padding or truncation, and no
sequence crosses a document boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    col,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from driftmill.functions.columns import quoted
from driftmill.llm.bpe import Vocabulary
from driftmill.llm.ragged import lengths_to_offsets, to_bytes
from driftmill.llm.texts import Columns, map_slices, sanitize_text

_SLICE_BYTES = 3 << 20
_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
# Bit offsets in a sequence id. Fields from high to low: bucket, rank within the shard, hash shard.
_BUCKET_BIT, _RANK_BIT = 48, 20


def split_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each total into descending powers of two; return each term's source index and size."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // sizes
    counts[:, 1:] &= 1
    total_idx, size_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(sizes)
    )
    return total_idx, sizes[size_idx]


def decompose_documents(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into power-of-two-length segments.

    Each segment has ``doc_id``, its ``start`` and ``length`` in tokens, the document length
    ``doc_tokens``, and ``token_ids`` as little-endian uint32. A null or empty text yields one
    segment containing only ``end_id``. Duplicate rows and null ids get no special handling.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        encoded = vocabulary.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets).astype(np.int64) + 1
        doc_idx, lengths = split_into_powers_of_two(doc_lengths, max_length)
        bounds = lengths_to_offsets(lengths)
        starts = bounds[:-1] - lengths_to_offsets(doc_lengths)[doc_idx]
        return (
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            doc_lengths[doc_idx],
            to_bytes(ids, bounds),
        )

    return map_slices(
        docs.select(sanitize_text(), "doc_id"),
        segment_batch,
        _SEGMENT_SCHEMA,
        _SLICE_BYTES,
    )


def bucket_by_length(segments: DataFrame) -> DataFrame:
    """Assign each segment its own ``sequence_id`` and a ``bucket`` equal to log2 of its length.

    Sorting by ``sequence_id`` groups rows by bucket, with documents in pseudo-random order within
    each. Ids are not consecutive, but do not depend on the input partitioning. Rows are numbered
    within about a million hash shards per bucket, so a large bucket does not cause skew. ``offset``
    is the segment's position in its sequence, which is always 0.
    """
    segments = segments.drop("sequence_id", "offset", "bucket")
    sort_cols = [quoted(name) for name in segments.columns]
    bucketed_df = segments.withColumns(
        {
            "sequence_id": pmod(
                xxhash64("doc_id", "start", "doc_tokens"), 1 << _RANK_BIT
            ),
            "offset": lit(0).cast("long"),
            "bucket": bit_count(col("length") - 1),
        }
    )
    shard_window = Window.partitionBy("sequence_id", "bucket").orderBy(*sort_cols)
    rank_bits = shiftleft(row_number().over(shard_window).cast("long") - 1, _RANK_BIT)
    bucket_bits = shiftleft(col("bucket").cast("long"), _BUCKET_BIT)
    return bucketed_df.withColumn(
        "sequence_id", bucket_bits + rank_bits + col("sequence_id")
    )
