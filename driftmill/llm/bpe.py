"""Vectorised byte-pair encoding (BPE) and decoding.

Two bytes that are never adjacent in a vocabulary token cannot be merged, so there is always a token
boundary between them. The fragments between these boundaries are short and repeat often. Each
distinct fragment in a slice is encoded once, in a vectorised batch, and the ids are concatenated.

Token ids match those of the ``tokenizers`` library for the same file. That library applies the
file's normaliser and pre-tokeniser; boundary detection, merging and decoding are implemented here.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer, normalizers

from driftmill.llm.ragged import (
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
    to_lists,
)
from driftmill.llm.texts import with_text_results

# Larger slices deduplicate more words, but need about twenty times their size in memory.
_SLICE_BYTES = 6 << 20

# Supported pre-tokeniser patterns distinguish only these character classes, the space character,
# and the letters of a contraction.
_CHAR_CLASS_PLACEHOLDERS = (
    (r"[^\s\p{L}\p{N}']", "#"),
    (r"\p{L}", "x"),
    (r"\p{N}", "0"),
    (r"[^\S ]", "\t"),
)
_SUPPORTED_PATTERN = re.compile(r"(?:'[a-z]{1,2}|\\p\{[LN]\}|\\[sS]|[\[\]^|+?!() ])*")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NO_MERGE = np.iinfo(np.uint32).max


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokeniser file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else a code point above 255."""
    code_points = iter(range(256, 512))
    return [
        chr(b if b != 32 and chr(b).isprintable() else next(code_points))
        for b in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    patterns = [step.get("pattern", {}).get("Regex", "other") for step in split_steps]
    unsupported = [
        model.get(x) for x in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported += [
            token[x] for x in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported.append(re.search(r"\s", token["content"]))
    if (
        (model["type"], last_step["type"]) != ("BPE", "ByteLevel")
        or any([*unsupported, last_step["add_prefix_space"]])
        or not all(map(_SUPPORTED_PATTERN.fullmatch, patterns))
        or (spec["decoder"] or last_step)["type"] != "ByteLevel"
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _gather_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    gathered = lists.take(indices)
    return to_lists(gathered.values, gathered.offsets.to_numpy()[offsets])


class Vocabulary:
    """A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file and sent to executors."""

    def __init__(self, path: str) -> None:
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        _check_supported(spec)
        tokenizer = Tokenizer.from_str(content)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        self.size = max([*vocab.values(), *self._specials.values()]) + 1
        chars = _bytes_to_unicode()
        self._byte_ids = np.array(
            [vocab[x + end] for end in ("", word_suffix) for x in chars], "i4"
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] * (self.size + 1) + vocab[right] for left, right in merges]
        )

        # Every adjacent byte pair in a token was joined by one of the merges that built it.
        char_to_byte = {char: byte for byte, char in enumerate(chars)}
        self._joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self._joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

        self._decodes_bytes = spec["decoder"] is not None
        token_bytes = [b""] * self.size
        for token, token_id in (
            vocab | {x.decode(): n for x, n in self._specials.items()}
        ).items():
            as_bytes = self._decodes_bytes and all(
                char in char_to_byte for char in token
            )
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if as_bytes else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as token ids. Special tokens in the text map to their own ids."""
        data, text_offsets = from_bytes(texts)
        word_offsets = self._word_cuts(data, text_offsets)
        words = pc.dictionary_encode(to_bytes(data, word_offsets))
        unique_words = words.dictionary
        special_indices = pc.index_in(
            unique_words, pa.array(self._specials, pa.binary())
        )
        special_ids = pa.array(
            [[n] for n in self._specials.values()], pa.list_(pa.int32())
        )
        encoded = pc.coalesce(
            special_ids.take(special_indices), self._encode_words(unique_words)
        )
        return _gather_and_concat(
            encoded, words.indices, np.searchsorted(word_offsets, text_offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids.

        If the tokeniser file has no decoder, the raw token strings are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < self.size)
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        offsets -= np.searchsorted(np.flatnonzero(~in_vocab), offsets)
        tokens = to_lists(self._spellings.take(flat_ids[in_vocab]), offsets)
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _word_cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Find byte offsets where splitting does not affect normalisation or pre-tokenisation.

        These are text and special token boundaries, the start of whitespace after a visible
        character, and the last space before a visible character.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_visible = (data > 32) & (data < 127)
        is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 32) | (data[1:] == 10))
        spaces = np.flatnonzero((data[:-1] == 32) & (data[1:] > 32) & ~is_boundary[:-2])
        is_boundary[spaces[~np.isin(data[spaces + 1], _MULTIBYTE_SPACE_LEAD_BYTES)]] = (
            True
        )
        is_boundary[text_offsets] = True
        if self._specials:
            longest_first = sorted(self._specials, key=len, reverse=True)
            special_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(
                text_offsets[:-1].tolist(), text_offsets[1:].tolist()
            ):
                for match in special_pattern.finditer(data.data, start, end):
                    is_boundary[list(match.span())] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        words = words.cast(pa.string())
        if self._normalizer:
            words = pa.array(
                map(self._normalizer.normalize_str, words.to_pylist()), pa.string()
            )
        data, piece_offsets, word_offsets = self._pieces(words)

        symbols = data.astype(np.uint16)
        symbols[piece_offsets[1:] - 1] += 256
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[piece_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        fragments = pc.dictionary_encode(to_bytes(symbols, boundaries))
        symbols, offsets = from_bytes(fragments.dictionary, np.uint16)
        merged = self._merge(self._byte_ids[symbols], offsets)
        first_fragments = np.searchsorted(boundaries, piece_offsets[word_offsets])
        return _gather_and_concat(merged, fragments.indices, first_fragments)

    def _pieces(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenise words; return the bytes, byte offsets per piece and piece offsets per word.

        Words with the same shape (sequence of character classes) split identically, so the
        pre-tokeniser runs once per distinct shape.
        """
        data, byte_offsets = from_bytes(words)
        char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        word_starts = np.searchsorted(char_starts, byte_offsets)
        shapes = pc.dictionary_encode(to_bytes(_to_char_classes(data), word_starts))
        splits = (
            self._splitter.pre_tokenize_str(x.decode())
            for x in shapes.dictionary.tolist()
        )
        spans = [[offset for _, span in pieces for offset in span] for pieces in splits]
        spans = pa.array(spans, pa.list_(pa.int32())).take(shapes.indices)
        offsets = spans.offsets.to_numpy()
        shift = np.repeat(word_starts[:-1], np.diff(offsets))
        starts, ends = char_starts[spans.values.to_numpy() + shift].reshape(-1, 2).T
        return (
            data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
            offsets // 2,
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left.astype(np.int64) * (self.size + 1) + right)
        return ranks.astype(np.uint32)

    def _merge(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply each fragment's lowest-rank merge, in all fragments at once, until none remain."""
        sentinel = self.size
        ids = np.insert(ids, offsets[1:], sentinel)
        positions = np.arange(len(ids), dtype=np.int32)
        result = ids.copy()
        ranks = self._ranks(ids, np.roll(ids, -1))
        while len(ids):
            lengths = np.diff(np.flatnonzero(ids == sentinel), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            is_active = min_ranks != _NO_MERGE
            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run of identical symbols, so merge only alternate pairs.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) == 1, 0, merge_idx)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) & 1 == 0]

            result[positions[merge_idx]] = ids[merge_idx] = self._merged[
                ranks[merge_idx]
            ]
            result[positions[merge_idx + 1]] = -1
            ids[merge_idx + 1] = ids[merge_idx]
            ranks[merge_idx] = self._ranks(ids[merge_idx], ids[merge_idx + 2])
            ranks[merge_idx - 1] = self._ranks(ids[merge_idx - 1], ids[merge_idx])
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
        result = result[result >= 0]
        lengths = np.diff(np.flatnonzero(result == sentinel), prepend=-1) - 1
        return to_lists(result[result != sentinel], lengths_to_offsets(lengths))


def _to_char_classes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 character to an ASCII placeholder that the pre-tokeniser treats the same."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    present = np.flatnonzero(counts)
    normalizer = normalizers.Sequence(
        [normalizers.Replace(Regex(k), x) for k, x in _CHAR_CLASS_PLACEHOLDERS]
    )
    placeholders = np.zeros(len(counts), np.uint8)
    placeholders[present] = list(
        normalizer.normalize_str("".join(map(chr, present))).encode()
    )
    char_classes = placeholders[code_points]
    for distance in (1, 2):
        apostrophes = np.flatnonzero(
            (code_points[:-distance] == ord("'")) & (code_points[distance:] < 128)
        )
        char_classes[apostrophes + distance] = code_points[apostrophes + distance]
    return char_classes


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] | None = None,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenise ``text`` and return the ``keep`` columns plus ``token_ids``, without a shuffle.

    Null or empty text yields no ids, and nothing is truncated or padded. ``with_decoded`` also adds
    a ``decoded`` column with the round-tripped text, in the same pass.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if with_decoded else [ids]

    schema = "token_ids array<int>" + ", decoded string" * with_decoded
    return with_text_results(
        docs, encode_batch, schema, keep=keep, slice_bytes=_SLICE_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; a null array yields an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(vocabulary.decode, batches)

    return df.withColumn("decoded", arrow_udf(decode_batches, "string")("token_ids"))
