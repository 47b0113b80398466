"""Co-locate duplicate byte or word windows in small shards without shuffling every window.

A window's *anchor* is its minimizer, the shorter substring with the smallest hash, so identical windows
have identical anchors. Adjacent windows usually share an anchor and are shuffled as a single *fragment*.

1. Shuffle and count only the anchors. A fragment with a unique anchor cannot contain a duplicate.
2. Shard the remaining fragments by anchor and compare them using a ``WindowSearch``.
3. Salt skewed anchors, such as those in boilerplate, across several shards. Each shard reports a 128-bit digest
   of every distinct window. The reports are compared first within a task, then in buckets keyed by digest.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lumagrade.llm.arrays import (
    TextBuffer,
    WordSpans,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sum_segments,
    window_hashes,
)
from lumagrade.llm.corpus import (
    Batches,
    attach,
    doc_id_sort_key,
    join_with_bloom_filter,
    prepare_keyed_texts,
    map_batches,
    map_blocks,
    stored,
    rebatch_by_key,
)
from lumagrade.operators.joins import lookup_join
from lumagrade.runtime import task_count

_SPANS_SCHEMA = "doc_id long, row_key long, start long, end long"
_REPORT_DTYPE = np.dtype(
    [
        ("digest", "V16"),
        ("doc_id", "i8"),
        ("row_key", "i8"),
        ("start", "i4"),
        ("removed", "?"),
    ]
)
# Select anchors for this many windows at a time so the arrays fit in the CPU cache.
_STRIDE = 1 << 15
_POSITION_BITS = 20
# Repetitive text can have the same anchor throughout, so cap the number of windows per fragment.
_FRAGMENT_WINDOWS = 512


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Strategy that defines a window, finds duplicate windows within a shard and selects which to remove.

    Neither ``anchor_length`` nor ``shard_size`` (measured in fragments) affects the result.
    """

    length: int
    anchor_length: int
    shard_size: int

    units: ClassVar[type[TextBuffer] | type[WordSpans]]
    within_documents: ClassVar[bool]

    def __post_init__(self):
        if not 1 <= self.anchor_length <= self.length <= _STRIDE:
            raise ValueError(
                f"a window must be 1 to {_STRIDE} long, and its anchor no longer"
            )

    @property
    def reports_at_once(self) -> int:
        """The report buffer size, equal to the maximum number of windows in a shard."""
        return self.shard_size * _FRAGMENT_WINDOWS

    @abstractmethod
    def label(
        self,
        fragments: pa.Array,
        units: TextBuffer | WordSpans,
        starts: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Assign small integer labels to the windows at ``starts``, with duplicates sharing a label."""

    @abstractmethod
    def removed(self, labels: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the labelled windows to remove."""


def with_removed_spans(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """Add a ``spans`` column with the maximal ``[start, end)`` ranges of units covered by removed windows."""
    texts = prepare_keyed_texts(docs).withColumn("doc_id", doc_id_sort_key())
    repeated_anchors = stored(_find_repeated_anchors(texts, search))
    n_skewed = (
        repeated_anchors.agg(
            expr("sum(size(filter(anchors.n_shards, n -> n > 1)))")
        ).first()[0]
        or 0
    )
    n_tasks = task_count(docs.sparkSession)
    n_buckets = max(n_tasks, n_skewed * search.length // search.reports_at_once)

    schema = "shard long, crowded boolean, doc_id long, row_key long, place long, text binary"
    fragments = map_blocks(
        join_with_bloom_filter(texts, repeated_anchors, ["row_key"]),
        partial(_select_candidate_fragments, search),
        schema,
    )
    shards = fragments.repartition("shard").sortWithinPartitions("shard")
    shard_results = map_batches(
        shards,
        partial(_search_shards, search, n_buckets),
        f"{_SPANS_SCHEMA}, bucket long, reports binary",
    )
    stored_results = stored(shard_results)

    reports = stored_results.filter("reports IS NOT NULL").select("bucket", "reports")
    buckets = reports.repartitionById(
        n_tasks, col("bucket").cast("int")
    ).sortWithinPartitions("bucket")
    cross_shard_spans = map_batches(
        buckets, partial(_compare_reports, search), _SPANS_SCHEMA
    )
    spans = _merge_spans(
        stored_results.filter("reports IS NULL")
        .select(cross_shard_spans.columns)
        .union(cross_shard_spans)
    )
    return attach(docs, stored(spans)).withColumn("spans", coalesce("spans", array()))


def map_span_gaps(
    units: Column, part: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return an array of ``part(units, start, end)`` for the gaps before, between and after a row's ``spans``.

    The last gap has a null ``end``.
    """
    starts = array_prepend(col("spans.end").cast("array<int>"), 0)
    ends = array_append(col("spans.start").cast("array<int>"), lit(None))

    def map_gaps(bound_units: Column) -> Column:
        return zip_with(starts, ends, lambda start, end: part(bound_units, start, end))

    # Bind the units to a lambda variable so they are evaluated once per row instead of once per span.
    return transform(array(units), map_gaps)[0]


def _find_repeated_anchors(texts: DataFrame, search: WindowSearch) -> DataFrame:
    """Return the repeated anchors for each ``row_key``, with the number of shards each anchor needs."""
    anchors = map_blocks(
        texts.drop("doc_id"),
        partial(_count_anchors, search),
        "row_key long, anchor long, n long",
    )
    totals = anchors.groupBy("anchor").agg(
        F.sum("n").alias("n"), count("*").alias("n_documents")
    )
    repeated = totals.filter("n > 1" if search.within_documents else "n_documents > 1")
    shard_counts = repeated.select(
        "anchor", ceil(col("n") / search.shard_size).alias("n_shards")
    )
    by_row_key = lookup_join(anchors.drop("n"), shard_counts, "anchor").groupBy(
        "row_key"
    )
    return by_row_key.agg(collect_set(struct("anchor", "n_shards")).alias("anchors"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    key = ["doc_id", "row_key"]
    window_spec = Window.partitionBy(*key).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opening", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    )
    runs = with_run_starts.withColumn(
        "start", F.max("opening").over(window_spec)
    ).groupBy(*key, "start")
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return (
        runs.agg(F.max("end").alias("end"))
        .groupBy(*key)
        .agg(sorted_spans.alias("spans"))
    )


class _Fragments(NamedTuple):
    """Fragments of a block, each covering units ``[start, stop)`` within text ``row`` and having one ``anchor``.

    ``n`` is the size in typical fragments. It exceeds 1 if and only if the anchor occurs more than once in the fragment.
    """

    row: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    n: np.ndarray


def _choose_anchors(
    values: np.ndarray, search: WindowSearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices at which the anchor position changes, and the corresponding anchor hashes."""
    n_candidates = search.length - search.anchor_length + 1
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    prev_position = -1
    for offset in range(0, len(values) - search.length + 1, _STRIDE):
        hashes = window_hashes(
            values[offset : offset + _STRIDE + search.length - 1], search.anchor_length
        )
        rolling_min = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions = rolling_min.view(np.int64) & (1 << _POSITION_BITS) - 1
        changed_idx = np.flatnonzero(
            np.diff(positions, prepend=prev_position - offset) != 0
        )
        change_points.append(offset + changed_idx)
        anchors.append(hashes[positions[changed_idx]])
        prev_position = offset + positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors).view(np.int64)


def _split_into_fragments(
    units: TextBuffer | WordSpans, search: WindowSearch
) -> _Fragments:
    """Split a block so that every window of every text belongs to exactly one fragment."""
    change_points, anchors = _choose_anchors(units.values, search)
    eligible_rows = np.flatnonzero(np.diff(units.bounds) >= search.length)
    row_starts = units.bounds[:-1]
    row_limits = units.bounds[1:] - search.length + 1
    first_run = np.searchsorted(change_points, row_starts[eligible_rows], "right") - 1
    n_runs = np.searchsorted(change_points, row_limits[eligible_rows]) - first_run
    run = concat_ranges(first_run, n_runs)
    row = np.repeat(eligible_rows, n_runs)
    start = np.maximum(change_points[run], row_starts[row])
    limit = np.minimum(
        np.append(change_points, units.bounds[-1])[run + 1], row_limits[row]
    )

    bounds = find_run_offsets(
        row, anchors[run], (start - row_starts[row]) // _FRAGMENT_WINDOWS
    )
    first_idx, last_idx = bounds[:-1], bounds[1:] - 1
    n = np.minimum(
        np.diff(bounds), 2 + (limit[last_idx] - start[first_idx]) // search.length
    )
    return _Fragments(
        row[first_idx],
        anchors[run[first_idx]],
        start[first_idx],
        limit[last_idx] + search.length - 1,
        n,
    )


def _pair_key(row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return mix64(row).view(np.int64) ^ anchor


def _count_anchors(search: WindowSearch, block: pa.RecordBatch) -> dict:
    fragments = _split_into_fragments(search.units(block["text"]), search)
    order = np.argsort(_pair_key(fragments.row, fragments.anchor))
    bounds = find_run_offsets(fragments.row[order], fragments.anchor[order])
    first_idx = order[bounds[:-1]]
    row_keys = block["row_key"].take(fragments.row[first_idx])
    return {
        "row_key": row_keys,
        "anchor": fragments.anchor[first_idx],
        "n": sum_segments(fragments.n[order], bounds),
    }


def _select_candidate_fragments(search: WindowSearch, block: pa.RecordBatch) -> dict:
    units = search.units(block["text"])
    fragments = _split_into_fragments(units, search)
    anchors, shard_counts = (
        field.to_numpy() for field in block["anchors"].flatten().flatten()
    )
    order = np.argsort(anchors)
    anchor_idx = order[
        np.searchsorted(anchors[order], fragments.anchor).clip(max=len(order) - 1)
    ]
    is_repeated = anchors[anchor_idx] == fragments.anchor
    fragments, n_shards = (
        _Fragments(*(column[is_repeated] for column in fragments)),
        shard_counts[anchor_idx[is_repeated]],
    )

    row_keys = block["row_key"].to_numpy()[fragments.row]
    positions = fragments.start - units.bounds[fragments.row]
    return {
        "shard": _pair_key(_pair_key(positions, row_keys) % n_shards, fragments.anchor),
        "crowded": n_shards > 1,
        "doc_id": block["doc_id"].take(fragments.row),
        "row_key": row_keys,
        "place": positions,
        "text": units.slices(fragments.start, fragments.stop),
    }


def _search_shards(
    search: WindowSearch, n_buckets: int, batches: Batches
) -> Iterator[dict]:
    """Yield removed spans, plus reports for windows of skewed anchors that cannot be resolved within this task."""
    buffered_reports = [np.empty(0, _REPORT_DTYPE)]
    for block in rebatch_by_key(batches, "shard", search.shard_size):
        spans, reports = _search_block(search, block)
        yield spans
        buffered_reports.append(reports)
        if sum(map(len, buffered_reports)) > search.reports_at_once:
            spans, reports = _resolve_duplicates(
                search, np.concatenate(buffered_reports)
            )
            to_flush, retained = np.split(
                reports, [max(0, len(reports) - search.reports_at_once // 2)]
            )
            yield from (spans, _bucket_reports(to_flush, n_buckets))
            buffered_reports = [retained]
    spans, reports = _resolve_duplicates(search, np.concatenate(buffered_reports))
    yield from (spans, _bucket_reports(reports, n_buckets))


def _search_block(
    search: WindowSearch, block: pa.RecordBatch
) -> tuple[dict, np.ndarray]:
    """Return the removed spans in a block of complete shards, and reports for fragments with skewed anchors."""
    units = search.units(block["text"])
    n_windows = np.diff(units.bounds) - search.length + 1
    starts = concat_ranges(units.bounds[:-1], n_windows)
    positions = concat_ranges(block["place"].to_numpy(), n_windows)
    doc_ids, row_keys = (
        np.repeat(block[name].to_numpy(), n_windows) for name in ("doc_id", "row_key")
    )
    labels = search.label(block["text"], units, starts, doc_ids)
    is_removed = search.removed(labels, doc_ids)

    bounds = find_run_offsets(sizes_to_segment_ids(n_windows), is_removed)
    is_removed_run = is_removed[bounds[:-1]]
    first_idx = bounds[:-1][is_removed_run]
    ends = positions[bounds[1:][is_removed_run] - 1] + search.length
    spans = {
        "doc_id": doc_ids[first_idx],
        "row_key": row_keys[first_idx],
        "start": positions[first_idx],
        "end": ends,
    }

    skewed_idx = np.flatnonzero(np.repeat(np.asarray(block["crowded"]), n_windows))
    report_idx = skewed_idx[
        _select_windows_to_report(labels[skewed_idx], is_removed[skewed_idx])
    ]
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(units.values[start : start + search.length])
            for start in starts[report_idx]
        ]
    )
    columns = [
        np.frombuffer(digests, "V16"),
        doc_ids[report_idx],
        row_keys[report_idx],
        positions[report_idx],
        is_removed[report_idx],
    ]
    return spans, np.rec.fromarrays(columns, _REPORT_DTYPE)


def _select_windows_to_report(labels: np.ndarray, is_removed: np.ndarray) -> np.ndarray:
    """Return a mask of the windows not yet removed, plus one per label so duplicates in other shards are detected."""
    should_report = ~is_removed
    should_report[np.unique(labels, return_index=True)[1]] = True
    return should_report


def _resolve_duplicates(
    search: WindowSearch, reports: np.ndarray
) -> tuple[dict, np.ndarray]:
    """Return the spans newly removed as duplicates among ``reports``, and the reports that still need forwarding."""
    labels = np.unique(reports["digest"], return_inverse=True)[1]
    is_newly_removed = search.removed(labels, reports["doc_id"]) & ~reports["removed"]
    spans = {
        name: reports[name][is_newly_removed].astype(np.int64)
        for name in ("doc_id", "row_key", "start")
    }
    return (
        spans | {"end": spans["start"] + search.length},
        reports[
            _select_windows_to_report(labels, is_newly_removed | reports["removed"])
        ],
    )


def _bucket_reports(reports: np.ndarray, n_buckets: int) -> dict:
    buckets = np.frombuffer(reports["digest"].tobytes(), np.int64)[::2] % n_buckets
    order = np.argsort(buckets, kind="stable")
    bounds = find_run_offsets(buckets[order])
    serialized = [
        reports[order[start:stop]].tobytes() for start, stop in pairwise(bounds)
    ]
    return {"bucket": buckets[order[bounds[:-1]]], "reports": serialized}


def _compare_reports(search: WindowSearch, batches: Batches) -> Iterator[dict]:
    for bucket in rebatch_by_key(batches, "bucket"):
        yield _resolve_duplicates(
            search, TextBuffer(bucket["reports"]).values.view(_REPORT_DTYPE)
        )[0]
