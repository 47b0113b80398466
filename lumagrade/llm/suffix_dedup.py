"""Exact substring deduplication: remove long repeated byte sequences using a suffix array per shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, expr, lit, substring, when

from lumagrade.llm.arrays import (
    TextBuffer,
    sizes_to_offsets,
    read_uint64_windows,
    concat_ranges,
    find_run_offsets,
)
from lumagrade.llm.fragments import WindowSearch, map_span_gaps, with_removed_spans


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    whole_characters: bool = False,
    shard_size: int = 512,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and repeats within a document. Matches are found in
    the original input and never cross document boundaries. Two columns are added or overwritten: ``spans``, the
    maximal removed byte ranges, and ``kept_bytes``. If ``whole_characters`` is set, partial UTF-8 characters at
    span boundaries are dropped from ``kept_bytes``.

    A null text is treated as empty, texts shorter than ``length`` are unchanged, and long texts are searched in
    full. Duplicate rows count as repeats. Ids do not affect the result, even if null or non-unique. Empty input
    produces empty output.
    """

    def slice_bytes(data: Column, start: Column, end: Column) -> Column:
        end = coalesce(end, F.length(data))
        if whole_characters:
            start = _find_utf8_boundary(data, start, 1)
            end = _find_utf8_boundary(data, end, -1)
        return substring(data, start + 1, end - start).cast("string")

    docs_with_spans = with_removed_spans(
        docs, _RepeatedByteSearch(length, max(1, length // 3), shard_size)
    )
    data = expr("cast(coalesce(cast(text AS string), '') AS binary)")
    return docs_with_spans.withColumn(
        "kept_bytes", array_join(map_span_gaps(data, slice_bytes), "").cast("binary")
    )


def _find_utf8_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest offset in the direction of ``step`` that is not a UTF-8 continuation byte."""
    candidates = [offset + n_steps * step for n_steps in range(3)]
    boundaries = (
        when(
            ~substring(data, candidate + 1, lit(1)).between(b"\x80", b"\xbf"), candidate
        )
        for candidate in candidates
    )
    return coalesce(*boundaries, offset + 3 * step)


class _RepeatedByteSearch(WindowSearch):
    units = TextBuffer
    within_documents = True

    def label(
        self,
        fragments: pa.Array,
        units: TextBuffer,
        starts: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Assign one label to adjacent suffixes that share a full window. Fragments are deduplicated before sorting."""
        encoded = fragments.dictionary_encode()
        distinct = TextBuffer(encoded.dictionary)
        suffix_array = sort_suffixes(distinct.values, self.length)
        labels = np.empty_like(suffix_array)
        labels[suffix_array] = sizes_to_offsets(
            compute_lcp_array(distinct.values, suffix_array, self.length) < self.length
        )
        n_windows = np.diff(units.bounds) - self.length + 1
        return labels[
            concat_ranges(distinct.bounds[encoded.indices.to_numpy()], n_windows)
        ]

    def removed(self, labels: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return np.bincount(labels)[labels] > 1


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of non-empty ``data``, ordered by each suffix's first ``depth`` bytes, zero-padded.

    Uses the two-stage sort of Itoh and Tanaka (1999). S-type suffixes (smaller than their successor)
    are sorted by comparison and placed at the end of their first byte's bucket. A single scan over
    the buckets then induces the position of each remaining (L-type) suffix from its successor.
    """
    run_offsets = find_run_offsets(data)
    is_s_type = np.repeat(
        np.append(data[run_offsets[:-2]] < data[run_offsets[1:-1]], False),
        np.diff(run_offsets),
    )
    bucket_offsets = sizes_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[is_s_type], minlength=256)
    suffix_array = np.empty(len(data), np.int64)
    suffix_array[concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)] = (
        _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )

    bucket_heads = bucket_offsets[:-1].copy()
    follows_l_type = np.append(False, ~is_s_type)

    def induce_predecessors(suffixes: np.ndarray) -> None:
        l_type_suffixes = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = data[l_type_suffixes]
        counts = np.bincount(first_bytes, minlength=256)
        suffix_array[concat_ranges(bucket_heads, counts)] = l_type_suffixes[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            induce_predecessors(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array


def _sort_directly(data: np.ndarray, offsets: np.ndarray, depth: int) -> np.ndarray:
    prefixes = sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        offsets
    ]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(offsets), [None, pa.py_buffer(prefixes.ravel())]
    )
    return offsets[pc.sort_indices(keys).to_numpy()]


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, zero-padded and capped at ``depth``."""
    chunks = read_uint64_windows(data, depth)
    lcp = np.full(len(suffix_array) - 1, depth)
    pair_indices = np.arange(len(lcp))
    left = suffix_array[:-1]
    right = suffix_array[1:]
    for offset in range(0, depth, 8):
        difference = chunks[offset:][left] ^ chunks[offset:][right]
        is_equal = difference == 0
        diff_bits = difference[~is_equal]
        lcp[pair_indices[~is_equal]] = (
            offset + np.bitwise_count(~diff_bits & diff_bits - 1).astype(np.int64) // 8
        )
        pair_indices = pair_indices[is_equal]
        left = left[is_equal]
        right = right[is_equal]
    return np.minimum(lcp, depth)
