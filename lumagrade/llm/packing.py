"""Tokenize documents and pack them into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lumagrade.llm.arrays import (
    TextBuffer,
    WordSpans,
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from lumagrade.llm.corpus import (
    Batches,
    get_columns,
    prepare_keyed_texts,
    map_batches,
    map_blocks,
    stored,
)
from lumagrade.llm.word_cache import EncodedTexts, WordCache
from lumagrade.runtime import task_count

_SEPARATOR = b" ~ "
# If tokenizing this text's words and punctuation separately gives the same ids as tokenizing it whole,
# the tokenizer is assumed to behave that way for every text.
_PROBE_TEXT = (
    "It's  a test,\tisn't it?\n\nÉté 2024 : don 't\r\nstop . e.g. this... a,b end.'s "
)


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_path: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id`` and split into pieces of up to ``capacity`` ids.

    Return one row per piece: ``doc_id``, a zero-based ``piece`` index, the ``start`` token offset in the document,
    ``length``, and ``ids`` as little-endian uint32. A null text is treated as empty and gives one piece containing
    only ``end_id``. Rows are processed independently, so duplicate rows and null ids pass through. Other columns
    are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be 1 or more")
    chunk_fn = partial(
        _chunk_block,
        _Encoder(Path(tokenizer_path).read_text(encoding="utf-8")),
        capacity,
        end_id,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_blocks(prepare_keyed_texts(docs_df).drop("row_key"), chunk_fn, schema)


def pack_pieces(
    pieces_df: DataFrame, capacity: int = 2048, shard_size: int = 20_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within it, replacing those columns if present.

    Pieces are hash-partitioned on ``doc_id``, ``piece`` and ``length`` into shards of about ``shard_size`` rows,
    which are packed in parallel, longest piece first. Ties are broken by ``doc_id`` and ``piece``, so
    the result does not depend on input partitioning. Duplicate rows are each packed. A ``length`` that is
    null or outside 1 to ``capacity`` raises an error.
    """
    pieces_df = stored(pieces_df.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(pieces_df.count() / shard_size))
    # sequence_id temporarily holds the shard id until the piece is assigned to a sequence.
    sharded_df = pieces_df.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece", "length"), lit(n_shards))
    )
    partitioned_df = sharded_df.repartitionById(
        min(n_shards, task_count(pieces_df.sparkSession)),
        col("sequence_id").cast("int"),
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    )
    schema = StructType(sharded_df.schema.fields[:]).add("offset", "long")
    return map_batches(sorted_df, partial(_pack_shards, capacity), schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``doc_ids``, ``lengths`` and the concatenated ``ids``.

    The attention mask can be derived from ``doc_ids`` and ``lengths``. Groups stay small because each is bounded by
    the sequence capacity. Null and duplicate document ids keep their positions in the arrays. Other columns are
    ignored, and empty input gives empty output.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids_expr = (
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", ids_expr
    )


class SumOfSquaresPacker:
    """Bin packer that places each piece to minimize the sum of squared counts of open sequences per gap size.

    A gap is a sequence's remaining capacity. The rule keeps gaps of every size available for later pieces to fill
    exactly. A new sequence is opened only if no gap is large enough, and ties go to the tightest fit.
    """

    def __init__(self, capacity: int):
        self.n_sequences = 0
        self._capacity = capacity
        self._n_open = np.zeros(capacity, np.int64)
        self._open = defaultdict(list)

    def place(self, length: int | None) -> tuple[int, int]:
        """Assign a piece to a sequence and return the zero-based sequence index and the piece's offset."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not go into sequences of {self._capacity}"
            )
        residual_gaps = self._n_open[length:].nonzero()[0]
        if len(residual_gaps):
            # Change in the sum of squares, up to a constant. Full sequences drop out of the sum.
            cost_deltas = 2 * (
                self._n_open[residual_gaps] - self._n_open[length:][residual_gaps]
            ) + (residual_gaps > 0)
            gap = length + int(residual_gaps[cost_deltas.argmin()])
            self._n_open[gap] -= 1
            sequence_index = self._open[gap].pop()
        else:
            gap = self._capacity
            sequence_index = self.n_sequences
            self.n_sequences += 1
        if gap > length:
            self._n_open[gap - length] += 1
            self._open[gap - length].append(sequence_index)
        return sequence_index, self._capacity - gap


def _pack_shards(capacity: int, batches: Batches) -> Iterator[dict]:
    get_packer = lru_cache(maxsize=1)(lambda shard_id: SumOfSquaresPacker(capacity))
    for batch in batches:
        shard_ids = batch["sequence_id"].to_numpy()
        placements = [
            get_packer(shard_id).place(length)
            for shard_id, length in zip(shard_ids, batch["length"].to_pylist())
        ]
        sequence_indices, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        yield get_columns(batch) | {
            "sequence_id": shard_ids << 32 | sequence_indices,
            "offset": offsets,
        }


class _Encoder:
    """Tokenizer wrapper that loads lazily in each task and caches ids per word if the tokenizer ignores whitespace.

    Encoding returns the concatenated token ids of all texts and the offsets delimiting each text's ids.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, column: pa.Array) -> EncodedTexts:
        if self._known_words is None:
            texts = TextBuffer(column)
            return self._encode_each(texts.slices(texts.bounds[:-1], texts.bounds[1:]))
        return _by_word(self._known_words, column)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known_words(self) -> WordCache | None:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        cache = WordCache(self._encode_words)
        per_word_ids, _ = _by_word(cache, pa.array([probe]))
        return cache if np.array_equal(per_word_ids, self._ids(probe)) else None

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_each(self, texts: Sequence[bytes]) -> EncodedTexts:
        ids = list(map(self._ids, texts))
        return np.concatenate(ids), sizes_to_offsets(list(map(len, ids)))

    def _encode_words(self, words: Sequence[bytes]) -> EncodedTexts:
        """Encode all words in one call to halve the cost. Fall back to per-word calls if the separator is ambiguous."""
        ids = self._ids(b"".join(word + _SEPARATOR for word in words))
        separator_indices = np.flatnonzero(ids == ids[-1:])
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


def _by_word(cache: WordCache, column: pa.Array) -> EncodedTexts:
    words = WordSpans(column, marks=b".,")
    ((ids, offsets),) = cache.encode(words.spelled())
    return ids, offsets[words.bounds]


def _chunk_block(
    encoder: _Encoder, capacity: int, end_id: int, block: pa.RecordBatch
) -> dict:
    ids, offsets = encoder.encode(block["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // capacity)
    row_indices = sizes_to_segment_ids(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[row_indices] - piece_indices * capacity, capacity
    )
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": piece_lengths,
        "ids": to_binary_array(ids, ids.itemsize * sizes_to_offsets(piece_lengths)),
    }
