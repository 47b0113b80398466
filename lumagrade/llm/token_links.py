"""Count aligned token id pairs between two tokenizers, and score each document against those counts.

A *link* pairs an A token with a B token in the same group. Links are pre-aggregated within each partition,
so only counts per id pair are shuffled. Scoring broadcasts the most frequent pairs and joins only the rest,
which keeps hot keys out of the join.
"""

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lumagrade.llm.arrays import (
    TextBuffer,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)
from lumagrade.llm.corpus import (
    Batches,
    split_into_blocks,
    get_columns,
    map_batches,
    map_blocks,
    stored,
)
from lumagrade.llm.token_alignment import TOKEN_COLUMNS, GroupedTokens
from lumagrade.llm.vocabularies import TokenizerAdapter
from lumagrade.operators.joins import lookup_join
from lumagrade.runtime import collect_at_most

_ID_BITS = 32
# In groups with more tokens than this, ids are deduplicated and weighted by count before pairing.
_LONG_GROUP_THRESHOLD = 16
_PAIRS_PER_BATCH = 1 << 22
_SCORES_SCHEMA = (
    "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
)
# Separator after an id: within one side of a group, after its A side, after its B side, and after the last group.
_SEPARATORS = (",", "|", ";", "")


def count_token_links(aligned: DataFrame) -> DataFrame:
    """Return each linked ``a_id`` and ``b_id`` pair with its document frequency (``n_docs``) and an ``is_best`` flag.

    ``is_best`` marks the most frequent pairs for each A id, including ties, which maps A's vocabulary onto B's.
    Duplicate rows are counted separately, rows without tokens are ignored, and empty input returns no rows.
    """
    partial_counts = map_batches(
        aligned.select(*TOKEN_COLUMNS), _count_pairs, "pair long, n_docs long"
    )
    pair_counts = partial_counts.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))
    counts = stored(
        pair_counts.selectExpr(
            f"pair >> {_ID_BITS} AS a_id", f"pair % {1 << _ID_BITS} AS b_id", "n_docs"
        )
    )
    with_max = lookup_join(
        counts, counts.groupBy("a_id").agg(F.max("n_docs").alias("highest")), "a_id"
    )
    return stored(
        with_max.selectExpr("a_id", "b_id", "n_docs", "n_docs = highest AS is_best")
    )


def build_vocabulary_map(
    counts: DataFrame, a: TokenizerAdapter, b: TokenizerAdapter
) -> DataFrame:
    """Add both tokens' bytes and each pair's ``share`` of its A id's total to the output of ``count_token_links``.

    Shares sum to 1 per A id, so they can project probabilities or embeddings from one vocabulary to the other.
    Ids that never occur in the corpus are omitted. Only the two vocabularies are broadcast.
    """

    def broadcast_vocab(side: str, tokenizer: TokenizerAdapter) -> DataFrame:
        columns = [
            np.arange(len(tokenizer.spellings)),
            pa.array(tokenizer.spellings, pa.binary()),
        ]
        return broadcast(
            counts.sparkSession.createDataFrame(
                pa.table(columns, [f"{side}_id", f"{side}_bytes"])
            )
        )

    with_totals = lookup_join(
        counts, counts.groupBy("a_id").agg(F.sum("n_docs").alias("total")), "a_id"
    )
    with_bytes = with_totals.join(broadcast_vocab("a", a), "a_id").join(
        broadcast_vocab("b", b), "b_id"
    )
    return with_bytes.selectExpr(
        "a_id",
        "a_bytes",
        "b_id",
        "b_bytes",
        "n_docs",
        "is_best",
        "n_docs / total AS share",
    )


def score_links(
    aligned: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 1 << 21
) -> DataFrame:
    """Replace the token columns with link metrics, using ``count_token_links`` output from this or another corpus.

    The metrics are ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair ``is_best``) and
    ``count_sum`` (the sum of all links' counts). Pairs missing from ``counts`` count as 0, rows without tokens
    get zeros, and other columns are preserved. ``max_broadcast_pairs`` affects performance only.
    """
    aligned = aligned.drop(*StructType.fromDDL(_SCORES_SCHEMA).names)
    counts = counts.selectExpr(
        f"shiftleft(a_id, {_ID_BITS}) + b_id AS pair", "n_docs", "is_best"
    )
    frequency_bucket = floor(log2("n_docs"))
    histogram = sorted(
        collect_at_most(counts.groupBy(frequency_bucket).count(), 64, "magnitudes"),
        reverse=True,
    )
    n_broadcast_buckets = int(
        np.searchsorted(
            np.cumsum([size for _, size in histogram]), max_broadcast_pairs, "right"
        )
    )
    is_frequent = frequency_bucket.isin(
        [bucket for bucket, _ in histogram[:n_broadcast_buckets]]
    )
    broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(
        _PairTable.of(counts.where(is_frequent).toArrow())
    )

    score_schema = StructType.fromDDL(
        f"{_SCORES_SCHEMA}, _others array<struct<pair long, n long>>"
    )
    schema = StructType(
        aligned.drop(*TOKEN_COLUMNS).schema.fields + score_schema.fields
    )
    scored = map_blocks(
        aligned,
        partial(_score_block, broadcast_pairs),
        schema,
        scale=0.25,
        sized_by="a_closes",
    )
    if n_broadcast_buckets < len(histogram):
        scored = _join_non_broadcast_pairs(scored, counts.where(~is_frequent))
    return scored.drop("_others")


def with_fingerprints(aligned: DataFrame) -> DataFrame:
    """Add ``groups_sha256``: the SHA-256 of the groups serialized as ``a1,a2|b1;a3|b2,b3``, or '' if there are none."""
    aligned = aligned.drop("groups_sha256")
    schema = StructType(aligned.schema.fields[:]).add("groups_sha256", "string")
    return map_blocks(
        aligned, _fingerprint_block, schema, scale=0.25, sized_by="a_closes"
    )


class _Links(NamedTuple):
    """A block's packed id ``pairs``, their link counts (``weights``) and per-row offsets (``bounds``)."""

    pairs: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between(cls, a: GroupedTokens, b: GroupedTokens) -> "_Links":
        (a_ids, a_weights, a_sizes), (b_ids, b_weights, b_sizes) = _compact_group_ids(
            a
        ), _compact_group_ids(b)
        group_ids = sizes_to_segment_ids(a_sizes)
        fanout = b_sizes.take(group_ids)
        a_idx = sizes_to_segment_ids(fanout)
        b_idx = (
            sizes_to_offsets(b_sizes).take(group_ids) - sizes_to_offsets(fanout)[:-1]
        ).take(a_idx) + np.arange(len(a_idx))
        pairs = a_ids.take(a_idx).astype(np.int64) << _ID_BITS | b_ids.take(b_idx)
        offsets = sizes_to_offsets(a_sizes * b_sizes).take(sizes_to_offsets(a.n_groups))
        return cls(pairs, a_weights.take(a_idx) * b_weights.take(b_idx), offsets)


def _compact_group_ids(
    tokens: GroupedTokens,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate ids within long groups and return the ids, their token counts and the new group sizes.

    A run of one repeated character can form a single long group if the tokenizers never split it at the same offset.
    """
    sizes = tokens.group_sizes
    weights = np.ones(len(tokens.ids), np.int64)
    if not len(long_groups := np.flatnonzero(sizes > _LONG_GROUP_THRESHOLD)):
        return tokens.ids, weights, sizes
    offsets = sizes_to_offsets(sizes)
    positions = concat_ranges(offsets[long_groups], sizes[long_groups])
    keys = sizes_to_segment_ids(sizes[long_groups]) << _ID_BITS | tokens.ids[positions]
    _, first_idx, counts = np.unique(keys, return_index=True, return_counts=True)
    weights[positions] = 0
    weights[positions[first_idx]] = counts
    return (
        tokens.ids[weights > 0],
        weights[weights > 0],
        sum_segments(weights > 0, offsets),
    )


def _count_pairs(batches: Batches) -> Iterator[dict]:
    def aggregate_pairs(pair_arrays: list[np.ndarray]) -> dict:
        pairs = np.sort(np.concatenate(pair_arrays))
        offsets = find_run_offsets(pairs)
        return {"pair": pairs[offsets[:-1]], "n_docs": np.diff(offsets)}

    buffer = []
    for block in split_into_blocks(batches, _PAIRS_PER_BATCH // 16, "a_closes"):
        pairs, _, offsets = _Links.between(
            GroupedTokens.of(block, "a"), GroupedTokens.of(block, "b")
        )
        for start, stop in pairwise(offsets.tolist()):
            pairs[start:stop].sort()
        buffer.append(
            pairs[find_run_offsets(pairs, sizes_to_segment_ids(np.diff(offsets)))[:-1]]
        )
        if sum(map(len, buffer)) > _PAIRS_PER_BATCH:
            yield aggregate_pairs(buffer)
            buffer = []
    if buffer:
        yield aggregate_pairs(buffer)


class _PairTable(NamedTuple):
    """Pair lookup table. The last entries of ``n_docs`` and ``is_best`` are defaults for pairs not in ``index``."""

    index: pd.Index
    n_docs: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table) -> "_PairTable":
        pairs, n_docs, is_best = (column.to_numpy() for column in counts.columns)
        return cls(pd.Index(pairs), np.append(n_docs, 0), np.append(is_best, False))


def _score_block(common: Broadcast, block: pa.RecordBatch) -> dict:
    a = GroupedTokens.of(block, "a")
    b = GroupedTokens.of(block, "b")
    pairs, weights, offsets = _Links.between(a, b)
    lookup_idx = common.value.index.get_indexer(pairs)
    n_docs = common.value.n_docs.take(lookup_idx)
    if weights.astype(np.float64) @ n_docs >= 2.0**63:
        raise OverflowError(
            "the counts of a document's links add up to more than a long can hold"
        )
    unmatched_idx = np.flatnonzero(lookup_idx < 0)
    unmatched_pairs = pa.StructArray.from_arrays(
        [pairs[unmatched_idx], weights[unmatched_idx]], ["pair", "n"]
    )
    return get_columns(block.drop_columns(list(TOKEN_COLUMNS))) | {
        "n_a": a.n_tokens,
        "n_b": b.n_tokens,
        "n_groups": a.n_groups,
        "n_links": sum_segments(weights, offsets),
        "n_best": sum_segments(
            weights * common.value.is_best.take(lookup_idx), offsets
        ),
        "count_sum": sum_segments(weights * n_docs, offsets),
        "_others": pa.ListArray.from_arrays(
            np.searchsorted(unmatched_idx, offsets), unmatched_pairs
        ),
    }


def _join_non_broadcast_pairs(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the pairs that were not broadcast and add their contributions to ``n_best`` and ``count_sum``."""
    scored = stored(scored.withColumn("_row", monotonically_increasing_id()))
    links_by_row = lookup_join(
        scored.select("_row", inline("_others")), counts, "pair"
    ).groupBy("_row")
    increments = links_by_row.agg(
        expr("sum(n * int(is_best)) AS _n_best"), expr("sum(n * n_docs) AS _count_sum")
    )
    totals = {
        name: col(name) + zeroifnull(f"_{name}") for name in ("n_best", "count_sum")
    }
    return (
        scored.join(increments, "_row", "left")
        .withColumns(totals)
        .drop(*increments.columns)
    )


@cache
def _build_id_strings(n_bits: int) -> pa.Array:
    return pa.array(
        [f"{id_}{sep}" for id_ in range(1 << n_bits) for sep in _SEPARATORS],
        pa.large_binary(),
    )


def _fingerprint_block(block: pa.RecordBatch) -> dict:
    a = GroupedTokens.of(block, "a")
    b = GroupedTokens.of(block, "b")
    ends = np.cumsum(np.column_stack([a.group_sizes, b.group_sizes]))
    sep_idx = np.zeros(len(a.ids) + len(b.ids), np.uint8)
    sep_idx[ends[::2] - 1], sep_idx[ends[1::2] - 1] = 1, 2
    on_b_side = np.logical_xor.accumulate(sep_idx > 0) ^ (sep_idx > 0)
    offsets = sizes_to_offsets(a.n_tokens + b.n_tokens)
    sep_idx[offsets[offsets > 0] - 1] = 3

    ids = np.empty(len(sep_idx), np.int32)
    ids[np.flatnonzero(~on_b_side)], ids[np.flatnonzero(on_b_side)] = a.ids, b.ids
    serialized = TextBuffer(
        _build_id_strings(int(ids.max(initial=0)).bit_length()).take(
            ids * len(_SEPARATORS) + sep_idx
        )
    )
    texts = (
        serialized.values[start:stop]
        for start, stop in pairwise(serialized.bounds[offsets].tolist())
    )
    digests = [hashlib.sha256(text).hexdigest() if len(text) else "" for text in texts]
    return get_columns(block) | {"groups_sha256": digests}
