"""Align two tokenizations of the same texts using merge-path partitioning (Odeh et al., 2012).

Merging the end byte offsets of A's and B's tokens traces a path through the grid of their tokens.
A binary search along evenly spaced diagonals splits the path into equal-sized partitions, regardless of
text or token length, and all partitions are traversed in lockstep. Each emits overlapping token pairs.
Overlaps that share a token are merged into *groups*, including across partition boundaries.
"""

import re
from collections.abc import Sequence
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lumagrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from lumagrade.llm.corpus import get_columns, prepare_keyed_texts, map_blocks
from lumagrade.llm.vocabularies import TokenizerAdapter
from lumagrade.llm.word_cache import EncodedTexts, WordCache, concat_encoded

TOKEN_COLUMNS = ("a_ids", "a_closes", "b_ids", "b_closes")

_STEPS_PER_PIECE = 64
_SPACE = ord(" ")
# UTF-8 encodings of all whitespace characters, as integers. The ideographic space (U+3000) is the highest.
_WHITESPACE_CODES = [
    int.from_bytes(chr(code).encode()) for code in range(0x3001) if chr(code).isspace()
]


def align_tokens(
    docs: DataFrame, a: TokenizerAdapter, b: TokenizerAdapter
) -> DataFrame:
    """Encode each text, prefixed with a space, with two tokenizers and group tokens that cover the same bytes.

    A group ends wherever both tokenizations share a boundary. Each output row has ``doc_id``, ``row_key`` and
    two columns per tokenizer: ``ids``, packed as little-endian uint16 (uint32 for a large vocabulary), and
    ``closes``, one byte per token, set to 1 at the end of a group. Use ``explode_token_groups`` to unpack them.

    Special tokens are not added, and their names are treated as plain text. Texts that are null, empty or do not
    round-trip through both tokenizers get no tokens. Long texts are not truncated. Rows are aligned independently,
    so duplicates and null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    schema = ", ".join(
        ["doc_id long", "row_key long", *(f"{name} binary" for name in TOKEN_COLUMNS)]
    )
    return map_blocks(prepare_keyed_texts(docs), _Aligner(a, b).align, schema)


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Return one row per group: ``doc_id``, ``row_key``, a 0-based ``group`` index, and ``a_ids`` and ``b_ids`` arrays."""
    schema = "doc_id long, row_key long, group long, a_ids array<int>, b_ids array<int>"
    return map_blocks(
        aligned.select("doc_id", "row_key", *TOKEN_COLUMNS),
        _unpack_groups,
        schema,
        sized_by="a_ids",
    )


class GroupedTokens(NamedTuple):
    """One tokenizer's output for a block of aligned rows: flat ``ids``, group sizes, and per-row token and group counts."""

    ids: np.ndarray
    group_sizes: np.ndarray
    n_tokens: np.ndarray
    n_groups: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch, side: str) -> "GroupedTokens":
        ids = TextBuffer(block[f"{side}_ids"]).values
        closes = TextBuffer(block[f"{side}_closes"])
        bytes_per_id = len(ids) // len(closes.values) if len(ids) else 1
        group_ends = np.flatnonzero(closes.values.view(bool)) + 1
        n_groups = np.diff(np.searchsorted(group_ends, closes.bounds, "right"))
        return cls(
            ids.view(f"<u{bytes_per_id}"),
            np.diff(group_ends, prepend=0),
            np.diff(closes.bounds),
            n_groups,
        )


def find_token_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps: int = _STEPS_PER_PIECE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the A and B indices of all overlapping token pairs, in order.

    Both arrays of end offsets must be increasing and have the same final value.
    """
    path_length = len(a_ends) + len(b_ends)
    diagonals = np.arange(0, path_length, steps)
    a_idx = _partition_merge_path(a_ends, b_ends, diagonals)
    b_idx = diagonals - a_idx
    sentinels = np.full(steps, np.iinfo(a_ends.dtype).max)
    a_offsets = np.concatenate([[0], a_ends, sentinels])
    b_ends = np.append(b_ends, sentinels)
    visited = np.empty((steps, len(diagonals)), np.int64)
    for step in range(steps):
        visited[step] = a_idx
        advance_a = a_offsets[1:].take(a_idx) <= b_ends.take(b_idx)
        a_idx += advance_a
        b_idx += ~advance_a
    a_idx = visited.T.ravel()[:path_length]
    b_idx = np.arange(path_length) - a_idx
    # When two tokens end at the same offset, the path visits a pair that is adjacent but does not overlap.
    overlapping = np.flatnonzero(a_offsets.take(a_idx) < b_ends.take(b_idx))
    return a_idx.take(overlapping), b_idx.take(overlapping)


def _partition_merge_path(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal ``d``, count the A offsets among the first ``d`` merged offsets. A comes first on ties."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while (active := low < high).any():
        mid = (low + high) >> 1
        go_right = a_ends.take(mid, mode="clip") <= b_ends.take(
            diagonals - mid - 1, mode="clip"
        )
        low = np.where(active & go_right, mid + 1, low)
        high = np.where(go_right, high, mid)
    return low


def _find_group_ends(a_idx: np.ndarray, b_idx: np.ndarray) -> list[np.ndarray]:
    """Return each group's last token index per side. A group ends when an overlap shares no token with the next."""
    last_overlaps = np.flatnonzero(
        (np.diff(a_idx, append=-1) != 0) & (np.diff(b_idx, append=-1) != 0)
    )
    return [a_idx.take(last_overlaps), b_idx.take(last_overlaps)]


class _Aligner:
    """Per-task alignment state. Encodings are cached per word if no token can span a word boundary."""

    def __init__(self, *tokenizers: TokenizerAdapter):
        self._spellers = tokenizers
        token_texts = (
            token.decode(errors="replace")
            for tokenizer in tokenizers
            for token in tokenizer.spellings
        )
        self._by_word = not any(
            re.search(r"\S ", token_text) for token_text in token_texts
        )

    def align(self, block: pa.RecordBatch) -> dict:
        encodings = self._encode(TextBuffer(block["text"]))
        ends = [
            np.cumsum(tokenizer.sizes.take(ids))
            for tokenizer, (ids, _) in zip(self._spellers, encodings)
        ]
        columns = []
        for tokenizer, (ids, offsets), group_ends in zip(
            self._spellers, encodings, _find_group_ends(*find_token_overlaps(*ends))
        ):
            closes = np.zeros(len(ids), np.uint8)
            closes[group_ends] = 1
            ids = ids.astype("<u2" if len(tokenizer.spellings) <= 1 << 16 else "<u4")
            columns += [
                to_binary_array(ids, ids.itemsize * offsets),
                to_binary_array(closes, offsets),
            ]
        return get_columns(block, "doc_id", "row_key") | dict(
            zip(TOKEN_COLUMNS, columns)
        )

    def _encode(self, texts: TextBuffer) -> list[EncodedTexts]:
        """Encode the space-prefixed texts with each tokenizer. A text gets no ids if any word fails to round-trip."""
        non_empty = np.diff(texts.bounds) > 0
        data = np.insert(texts.values, texts.bounds[:-1][non_empty], _SPACE)
        offsets = texts.bounds + sizes_to_offsets(non_empty)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_starts(data)] = self._by_word
        # Keep a trailing space attached to its word, because SentencePiece emits no tokens for a lone space.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        first_words = np.searchsorted(boundaries, offsets)
        encodings = self._cache.encode(to_binary_array(data, boundaries))
        word_failed = np.logical_or(
            *(np.diff(word_offsets) == 0 for _, word_offsets in encodings)
        )
        is_lossless = sum_segments(word_failed, first_words) == 0
        return [
            _mask_encoded(is_lossless, ids, word_offsets[first_words])
            for ids, word_offsets in encodings
        ]

    @cached_property
    def _cache(self) -> WordCache:
        encode = _encode_concatenated if self._by_word else _encode_individually
        return WordCache(*(partial(encode, tokenizer) for tokenizer in self._spellers))


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of spaces that follow a non-whitespace character."""
    spaces = np.flatnonzero(data == _SPACE)
    prev_bytes = np.zeros(len(spaces), np.int64)
    after_whitespace = np.zeros(len(spaces), bool)
    for size in (1, 2, 3):
        prev_bytes |= data.take(spaces - size, mode="clip").astype(np.int64) << 8 * (
            size - 1
        )
        after_whitespace |= np.isin(
            prev_bytes,
            [
                code
                for code in _WHITESPACE_CODES
                if 256 ** (size - 1) <= code < 256**size
            ],
        )
    return spaces[~after_whitespace]


def _mask_encoded(
    keep_mask: np.ndarray, ids: np.ndarray, offsets: np.ndarray
) -> EncodedTexts:
    sizes = np.diff(offsets)
    return (
        ids if keep_mask.all() else ids[np.repeat(keep_mask, sizes)]
    ), sizes_to_offsets(sizes * keep_mask)


def _encode_individually(
    speller: TokenizerAdapter, texts: Sequence[bytes]
) -> EncodedTexts:
    ids = list(map(speller.exact_ids, texts))
    return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))


def _encode_concatenated(
    speller: TokenizerAdapter, words: Sequence[bytes]
) -> EncodedTexts:
    """Encode many words in one tokenizer call, at half the cost of encoding them individually.

    The list is split wherever adjacent words would merge, and bisected if a word fails to round-trip.
    """
    text = b"".join(words)
    offsets = sizes_to_offsets(list(map(len, words)))
    splits = (
        np.flatnonzero(
            ~np.isin(offsets[1:-1], _find_word_starts(np.frombuffer(text, np.uint8)))
        )
        + 1
    )
    if not len(splits) and (len(ids := speller.exact_ids(text)) or len(words) == 1):
        return ids, np.searchsorted(
            np.cumsum(speller.sizes.take(ids)), offsets, "right"
        )
    ranges = pairwise([0, *(splits.tolist() or [len(words) // 2]), len(words)])
    return concat_encoded(
        [_encode_concatenated(speller, words[start:stop]) for start, stop in ranges]
    )


def _unpack_groups(block: pa.RecordBatch) -> dict:
    tokens_by_column = {f"{side}_ids": GroupedTokens.of(block, side) for side in "ab"}
    n_groups = tokens_by_column["a_ids"].n_groups
    id_columns = {
        name: pa.ListArray.from_arrays(
            sizes_to_offsets(tokens.group_sizes), tokens.ids.astype(np.int32)
        )
        for name, tokens in tokens_by_column.items()
    }
    rows = block.select(["doc_id", "row_key"]).take(sizes_to_segment_ids(n_groups))
    return (
        get_columns(rows)
        | {"group": concat_ranges(np.zeros_like(n_groups), n_groups)}
        | id_columns
    )
