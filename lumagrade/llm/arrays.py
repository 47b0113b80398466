"""NumPy views of the block of texts that a task holds: their bytes, words and hashes."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers, one to one, into evenly spread unsigned 64-bit numbers."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, built from hashes of half that length."""
    hashes, width = mix64(values), 1
    while width < length:
        step = min(width, length - width)
        joined = hashes[:-step] * _MIX_MULTIPLIER_1
        joined ^= joined >> 29
        joined += hashes[step:]
        hashes, width = joined, width + step
    return hashes


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by where the last one ends."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, ..., start + size - 1``, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each item of consecutive runs of these sizes, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers between each two bounds."""
    return np.diff(sizes_to_offsets(values)[bounds])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which no column changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def read_uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """The little-endian number that starts at each byte, and at ``beyond`` more; zeros follow the data."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=1)


def to_binary_array(
    data: np.ndarray, bounds: np.ndarray, present: np.ndarray | None = None
) -> pa.Array:
    """The bytes between each two bounds as an Arrow column, without copying them."""
    validity = (
        None
        if present is None
        else pa.py_buffer(np.packbits(present, bitorder="little"))
    )
    buffers = [
        validity,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class TextBuffer:
    """Texts end to end: text ``i`` is the bytes ``values[bounds[i]:bounds[i + 1]]``. A null is empty."""

    def __init__(self, column: pa.Array):
        column = column.fill_null(b"").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        self.values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def lowered(self) -> pa.Array:
        """The texts with A-Z in lower case."""
        return to_binary_array(
            self.values | (self.values - ord("A") < 26).view(np.uint8) << 5, self.bounds
        )

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The bytes from each start to its stop."""
        data = self.values.tobytes()
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]


class WordSpans:
    """The runs of bytes between ASCII white space: text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.

    One of the bytes in ``marks`` also starts a word where it follows a letter from a to z. Each ``seed``
    gives the words unrelated hashes.
    """

    def __init__(self, column: pa.Array, marks: bytes = b"", seed: int = 0):
        self._key = mix64(np.array([seed]))
        self._texts = texts = TextBuffer(column)
        blank = (texts.values == 32) | (texts.values - 9 <= 4)
        apart = np.ones(len(blank) + 1, bool)
        np.logical_or(blank[:-1], blank[1:], out=apart[1:-1])
        for mark in marks:
            apart[1:-1] |= (texts.values[1:] == mark) & (
                texts.values[:-1] - ord("a") < 26
            )
        apart[texts.bounds] = True
        self._starts = np.flatnonzero(apart[:-1] & ~blank)
        self._ends = np.flatnonzero(apart[1:] & ~blank) + 1
        self.bounds = np.searchsorted(self._starts, texts.bounds)

    @cached_property
    def values(self) -> np.ndarray:
        """A 64-bit hash of each whole word, whose bytes are scrambled before their place is added."""
        data = self._texts.values
        sizes = self._ends - self._starts
        aligned = np.concatenate([data, np.zeros(16 - len(data) % 8, np.uint8)]).view(
            "<u8"
        )

        def hashed(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            # NumPy joins two aligned numbers several times faster than it fetches one that lies across them.
            first = at >> 3
            shift = (at.view(np.uint64) & 7) << 3
            chunks = (
                aligned.take(first) >> shift | aligned[1:].take(first) << 64 - shift
            )
            return mix64(
                mix64(chunks & _LOW_BYTE_MASKS.take(left, mode="clip") ^ self._key)
                + left.view(np.uint64) * _MIX_MULTIPLIER_2
            )

        hashes = hashed(self._starts, sizes)
        longer = np.flatnonzero(sizes > 8)
        n_more = (sizes[longer] - 1) >> 3
        word = np.repeat(longer, n_more)
        skipped = 8 * concat_ranges(np.ones_like(n_more), n_more)
        np.add.at(
            hashes, word, hashed(self._starts[word] + skipped, sizes[word] - skipped)
        )
        return hashes

    def spelled(self) -> pa.Array:
        """The bytes of each word."""
        bounds = np.append(
            np.column_stack([self._starts, self._ends]), len(self._texts.values)
        )
        words_and_gaps = to_binary_array(self._texts.values, bounds)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def numbers(self) -> np.ndarray:
        """Number the words from 0 by comparing their bytes, equal words alike."""
        return self.spelled().dictionary_encode().indices.to_numpy()

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """The text of the words from each start to its stop."""
        return self._texts.slices(self._starts[starts], self._ends[stops - 1])
