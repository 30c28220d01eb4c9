"""Vectorised word tokenisation and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from driftmill.llm.ragged import from_bytes, lengths_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts; ``offsets`` groups the words by text."""

    original: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.lengths)


def split_words(
    texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITE_SPACE
) -> WordSpans:
    """Split texts into words on ASCII ``separators``, lowercasing ASCII letters only."""
    data, text_offsets = from_bytes(texts)
    lowered = data.tobytes().lower()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(lowered.translate(word_byte_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    offsets = np.searchsorted(starts, text_offsets)
    return WordSpans(data, np.frombuffer(lowered, np.uint8), starts, lengths, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def pack_short_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each span of at most eight bytes into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[lengths]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each full span, reading it in eight-byte chunks."""

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            pack_short_spans(data, chunk_starts, np.minimum(remaining, 8))
            ^ mix64(remaining)
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, extra_chunks)
        byte_offsets = 8 * concat_ranges(1, extra_chunks)
        tail_hashes = hash_chunks(
            starts[span_idx] + byte_offsets, lengths[span_idx] - byte_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
        )
    return hashes
