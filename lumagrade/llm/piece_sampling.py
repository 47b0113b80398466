"""Sample SentencePiece segmentations reproducibly (subword regularisation; Kudo, 2018), and decode them.

The possible segmentations of a text form a lattice. A forward pass sums the path weights up to each byte,
and a backward pass samples pieces from last to first. The lattice splits into independent *segments*
wherever no piece spans two adjacent bytes, so the forward pass runs once per distinct segment in a block.
Long segments are processed in chunks, with the forward sums carried from one chunk to the next.
"""

import math
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lumagrade.llm.arrays import (
    TextBuffer,
    to_binary_array,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from lumagrade.llm.corpus import get_columns, prepare_keyed_texts, map_blocks
from lumagrade.llm.vocabularies import PieceVocabulary

_SPACE = ord(" ")
_BYTES_PER_BATCH = 2 << 20
_PART_BYTES = 1 << 13


def sample_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample one segmentation per row, returning ``doc_id``, ``row_key`` and ``piece_ids``.

    Segmentations are weighted by their probability raised to the power ``alpha``. The result depends only on
    ``seed`` and the row's ID and text, never on partitioning or retries; use a different seed for each epoch.
    As in SentencePiece, a space is prepended to the text. No normalisation is applied and out-of-vocabulary
    characters use byte fallback, so decoding is lossless.

    Null text produces null and empty text produces an empty array. Long texts are sampled without truncation
    or approximation. Duplicate rows get identical piece IDs, and a null ``doc_id`` is a valid key. Other
    columns are ignored, and empty input produces empty output.
    """
    sample = partial(_sample_block, _Sampler(vocabulary, alpha), seed)
    return map_blocks(
        prepare_keyed_texts(docs),
        sample,
        "doc_id long, row_key long, piece_ids array<int>",
    )


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing column with that name.

    A null array decodes to null. Control IDs, null elements and out-of-vocabulary IDs are skipped.
    """
    df = df.drop("text")
    decode = partial(_decode_block, pa.array([*vocabulary.spellings, b""]))
    decoded_df = map_blocks(
        df,
        decode,
        StructType(df.schema.fields[:]).add("text", "binary"),
        0.25,
        "piece_ids",
    )
    return decoded_df.withColumn("text", col("text").cast("string"))


class _Lattice(NamedTuple):
    """Edges into node ``i`` start at ``first_edge[i]``. Each has a piece, a source node (or -1) and a probability."""

    last_node: np.ndarray
    first_edge: np.ndarray
    piece: np.ndarray
    source: np.ndarray
    chance: np.ndarray


class _Sampler:
    """Segmentation sampler that stores the vocabulary as a flat-array trie for vectorised traversal."""

    def __init__(self, vocabulary: PieceVocabulary, alpha: float):
        piece_to_id = {
            vocabulary.spellings[id_]: id_
            for id_ in np.flatnonzero(vocabulary.ordinary)
        }
        prefixes = sorted(
            {piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes])}
        parents = np.array([states[prefix[:-1]] for prefix in prefixes])
        last_bytes = np.array([prefix[-1] for prefix in prefixes])
        min_byte = np.full(len(states), 255)
        max_byte = np.zeros(len(states), np.int64)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        slots = 256 + sizes_to_offsets(np.maximum(max_byte - min_byte + 1, 0))
        # A transition is stored at base + byte, and is valid only if that child's parent is the current state.
        self._base = (slots[:-1] - min_byte).astype(np.int32)
        self._children = np.zeros(slots[-1] + 256, np.int32)
        self._children[self._base[parents] + last_bytes] = np.arange(1, len(states))
        self._parents = np.append(-1, parents).astype(np.int32)
        self._piece_at = np.array(
            [piece_to_id.get(prefix, -1) for prefix in states], np.int32
        )

        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for left_byte, right_byte in {
            pair for piece in piece_to_id for pair in pairwise(piece)
        }:
            self._spanned[left_byte, right_byte] = True
        self._sizes = np.array(list(map(len, vocabulary.spellings)), np.int32)
        self._is_character = np.array(
            [len(piece.decode(errors="ignore")) == 1 for piece in vocabulary.spellings]
        )
        self._weights = alpha * vocabulary.log_chances
        self._byte_ids = vocabulary.byte_ids

    def sample(
        self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample the texts delimited by ``offsets``, returning the piece IDs and each text's offsets into them."""
        segment_offsets = self._cuts(data, offsets)
        rng_offsets = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(segment_offsets, offsets))
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        is_long = np.diff(segment_offsets) > _PART_BYTES
        for low, high in pairwise(
            find_run_offsets(
                segment_offsets[:-1] // _BYTES_PER_BATCH, is_long * segment_offsets[1:]
            )
        ):
            if is_long[low]:
                segment = slice(segment_offsets[low], segment_offsets[high])
                self._draw_long(
                    data[segment],
                    rng_offsets[low : low + 1] + segment_offsets[low],
                    sampled_ids[segment],
                )
            else:
                self._draw_short(
                    data,
                    segment_offsets[low : high + 1],
                    rng_offsets[low:high],
                    sampled_ids,
                )
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids.take(ends), np.searchsorted(ends, offsets)

    def _draw_short(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        rng_offsets: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Sample a batch of short segments, writing each piece ID to ``out`` at the position of its last byte."""
        segments = to_binary_array(data, offsets).dictionary_encode()
        lattice = self._filter_forward(TextBuffer(segments.dictionary))
        node = lattice.last_node.take(segments.indices.to_numpy())
        pos = offsets[1:] - 1
        while len(node):
            edge = _sample_edges(
                lattice.chance,
                lattice.first_edge.take(node),
                _uniform(rng_offsets + pos),
            )
            out[pos] = piece = lattice.piece.take(edge)
            node = lattice.source.take(edge)
            pos = pos - self._sizes.take(piece)
            active = np.flatnonzero(node >= 0)
            node = node.take(active)
            pos = pos.take(active)
            rng_offsets = rng_offsets.take(active)

    def _draw_long(
        self, data: np.ndarray, rng_offset: np.ndarray, out: np.ndarray
    ) -> None:
        """Sample one long segment like ``_draw_short``, holding only per-byte sums and one chunk's edges in memory."""
        log_totals = self._forward_sums(data)
        pos = len(data)
        while pos:
            end, source, piece = self._edges_into(data, max(0, pos - _PART_BYTES), pos)
            first_edge = find_run_offsets(end)
            probs = _absorb_rounding_error(
                np.exp(self._weights[piece] + log_totals[source] - log_totals[end]),
                first_edge,
            )
            edge = _sample_edges(
                probs, first_edge[:-1], _uniform(rng_offset + end[first_edge[:-1]] - 1)
            )
            backpointers = dict(
                zip(
                    end[edge].tolist(), zip(piece[edge].tolist(), source[edge].tolist())
                )
            )
            while pos in backpointers:
                out[pos - 1], pos = backpointers[pos]

    def _forward_sums(self, data: np.ndarray) -> np.ndarray:
        """Compute the log of the total path weight for each prefix of ``data``."""
        log_totals = np.append(0, np.full(len(data), -np.inf))
        for start in range(0, len(data), _PART_BYTES):
            end, source, piece = self._edges_into(data, start, start + _PART_BYTES)
            chunk = slice(source.min(initial=start), start + _PART_BYTES + 1)
            sums = log_totals[chunk].tolist()
            edges = (end - chunk.start, source - chunk.start, self._weights[piece])
            for dst, src, weight in zip(*map(np.ndarray.tolist, edges)):
                old, new = sums[dst], sums[src] + weight
                sums[dst] = max(old, new) + math.log1p(math.exp(-abs(old - new)))
            log_totals[chunk] = sums
        return log_totals

    def _edges_into(
        self, data: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the end offset, start offset and ID of each piece whose last byte is in ``[start, stop)``."""
        offset = max(0, start - int(self._sizes.max()))
        # The last UTF-8 character may extend up to three bytes past the range.
        last_pos, piece = self._edges(
            TextBuffer(
                to_binary_array(data, np.array([offset, min(stop + 3, len(data))]))
            )
        )
        edges = np.sort(
            (last_pos << 32 | piece)[
                (last_pos >= start - offset) & (last_pos < stop - offset)
            ]
        )
        end = offset + (edges >> 32) + 1
        piece = edges.astype(np.int32)
        return end, end - self._sizes[piece], piece

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the offsets at which the lattice splits into independent segments."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _edges(self, segments: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte position and ID of every matching piece, with byte fallback for unknown characters."""
        data = segments.values
        has_next = np.ones(len(data), bool)
        has_next[segments.bounds[1:] - 1] = False
        pos = np.arange(len(data))
        state = np.zeros(len(data), np.int32)
        matches = [(pos[:0], state[:0])]
        while len(pos):
            child = self._children.take(self._base.take(state) + data.take(pos))
            exists = self._parents.take(child) == state
            piece = self._piece_at.take(child)
            matched = np.flatnonzero(exists & (piece >= 0))
            matches.append((pos.take(matched), piece.take(matched)))
            active = np.flatnonzero(exists & has_next.take(pos))
            pos = pos.take(active) + 1
            state = child.take(active)
        last_pos, piece = map(np.concatenate, zip(*matches))

        char_edges = np.flatnonzero(self._is_character.take(piece))
        sizes = self._sizes.take(piece.take(char_edges))
        is_fallback = np.ones(len(data), bool)
        is_fallback[concat_ranges(last_pos.take(char_edges) - sizes + 1, sizes)] = False
        return np.append(last_pos, np.flatnonzero(is_fallback)), np.append(
            piece, self._byte_ids[data[is_fallback]]
        )

    def _filter_forward(self, segments: TextBuffer) -> _Lattice:
        """Run the forward pass. Nodes are numbered by depth in their segment, so each step processes one slice."""
        lengths = np.diff(segments.bounds)
        depth = concat_ranges(np.zeros_like(lengths), lengths)
        node_to_pos = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max(initial=0))), kind="stable"
        )
        pos_to_node = np.empty_like(node_to_pos)
        pos_to_node[node_to_pos] = np.arange(len(node_to_pos))

        last_pos, piece = self._edges(segments)
        edges = np.sort(pos_to_node.take(last_pos) << 32 | piece)
        node, piece = edges >> 32, edges.astype(np.int32)
        last_pos = node_to_pos.take(node)
        size = self._sizes.take(piece)
        source = np.where(
            size > depth.take(last_pos), -1, pos_to_node.take(last_pos - size)
        )
        first_edge = sizes_to_offsets(np.bincount(node, minlength=len(depth)))

        log_total = np.append(np.full(len(depth), -np.inf), 0)
        probs = self._weights.take(piece)
        for low, high in pairwise(sizes_to_offsets(np.bincount(depth)).tolist()):
            step = slice(first_edge[low], first_edge[high])
            totals = log_total[low:high]
            target = node[step] - low
            scores = probs[step] + log_total.take(source[step])
            np.maximum.at(totals, target, scores)
            weights = np.exp(scores - totals.take(target))
            sums = np.bincount(target, weights, high - low)
            probs[step] = weights / sums.take(target)
            totals += np.log(np.maximum(sums, 1))
        return _Lattice(
            pos_to_node.take(segments.bounds[1:] - 1),
            first_edge,
            piece,
            source,
            _absorb_rounding_error(probs, first_edge),
        )


def _absorb_rounding_error(probs: np.ndarray, first_edge: np.ndarray) -> np.ndarray:
    """Set each node's last edge to infinity so that it absorbs any probability mass lost to rounding."""
    probs[first_edge[1:][np.diff(first_edge) > 0] - 1] = np.inf
    return probs


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each RNG counter to a deterministic uniform value in [0, 1)."""
    return (mix64(counters) >> 11).view(np.int64) * 2.0**-53


def _sample_edges(
    probs: np.ndarray, first_edges: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """For each node, select the first edge whose cumulative probability exceeds the node's uniform sample."""
    selected = first_edges.copy()
    pending = np.arange(len(selected))
    edge = first_edges
    remaining = uniform
    while len(pending):
        remaining = remaining - probs.take(edge)
        active = np.flatnonzero(remaining >= 0)
        pending = pending.take(active)
        edge = edge.take(active) + 1
        remaining = remaining.take(active)
        selected[pending] = edge
    return selected


def _sample_block(sampler: _Sampler, seed: int, block: pa.RecordBatch) -> dict:
    texts = TextBuffer(block["text"])
    is_nonempty = np.diff(texts.bounds) > 0
    data = np.insert(texts.values, texts.bounds[:-1][is_nonempty], _SPACE)
    seeds = mix64(mix64(block["row_key"].to_numpy()) + mix64(np.array([seed]))).view(
        np.int64
    )
    ids, offsets = sampler.sample(
        data, texts.bounds + sizes_to_offsets(is_nonempty), seeds
    )
    piece_ids = pa.ListArray.from_arrays(
        offsets.astype(np.int32), ids, mask=block["text"].is_null()
    )
    return get_columns(block, "doc_id", "row_key") | {"piece_ids": piece_ids}


def _decode_block(spellings: pa.Array, block: pa.RecordBatch) -> dict:
    piece_table = TextBuffer(spellings)
    id_lists = block["piece_ids"]
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(spellings)), ids, len(spellings) - 1)
    starts = piece_table.bounds.take(ids)
    sizes = np.diff(piece_table.bounds).take(ids)
    data = piece_table.values.take(concat_ranges(starts, sizes))
    offsets = sizes_to_offsets(sizes)[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]

    has_leading_space = np.diff(offsets) > 0
    has_leading_space[has_leading_space] = (
        data[offsets[:-1][has_leading_space]] == _SPACE
    )
    text = to_binary_array(
        np.delete(data, offsets[:-1][has_leading_space]),
        offsets - sizes_to_offsets(has_leading_space),
        np.asarray(id_lists.is_valid()),
    )
    return get_columns(block) | {"text": text}
