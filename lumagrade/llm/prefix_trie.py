"""Build a trie of conversation turns to find shared prefixes, using bottom-up aggregation (truncation peeling).

Each conversation is encoded as a *path*: a digest and a word count per turn. Aggregation starts at the deepest
level. Conversations that end there are merged with the nodes propagated from below and grouped by prefix into
nodes. Each node's last turn is then truncated to propagate its totals to the parent level.

Spark range-partitions the paths evenly and each task aggregates one sorted partition, which avoids skew from
common prefixes and a shuffle per level. Only nodes on a partition's first and last path can span partitions.
They stay *open*: their partial totals are attached to those two boundary paths and merged in the next round.
"""

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    xxhash64,
)

from lumagrade.llm.arrays import sizes_to_offsets, find_run_offsets
from lumagrade.llm.corpus import Batches, get_columns, map_batches, stored
from lumagrade.llm.messages import iter_rows
from lumagrade.operators.joins import lookup_join
from lumagrade.runtime import task_count

_DIGEST_BYTES = 16
# Merge fan-in: the open paths of this many partitions form one partition in the next round.
_RANGES_PER_RANGE = 1024
_TOTAL_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
_SMALLEST, _MEMBERS, _CHILDREN, _LEAVES, _SAVED = range(len(_TOTAL_COLUMNS))
_PENDING_SCHEMA = ", ".join(f"{name} long" for name in ("depth", *_TOTAL_COLUMNS))
_NODE_SCHEMA = f"node_id binary, parent_id binary, parent_conv_id long, n_words long, outlived_child boolean, {_PENDING_SCHEMA}"
_PATH_SCHEMA = (
    f"steps binary, words array<int>, waiting array<struct<{_PENDING_SCHEMA}>>"
)
_ID_RUN_BITS = 14


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per node; ``endings`` maps each ``conv_id`` to its terminal ``node_id`` and ``depth``."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> PrefixTrie:
    """Build a conversation prefix trie from ``turns``, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    A node represents a prefix of ``depth`` turns and aggregates the conversations that start with it. Columns:

    - ``node_id`` and ``parent_id``: prefix digests that are stable across corpora.
    - ``conv_id`` and ``parent_conv_id``: the minimum conversation id of the node and of its parent.
      The root, at depth 0, has no parent.
    - ``n_convs`` and ``n_children``: the number of conversations and child nodes.
    - ``n_words``: the word count of the last turn, split on ASCII whitespace.
    - ``n_leaves`` and ``saved_tokens``: the subtree's leaf count, and the number of words it saves
      if every shared turn is processed only once.

    Turns are ordered by ``turn`` with nulls first, and ties are broken by digest. A null role or text is treated
    as empty. Long texts are never truncated or shuffled, and duplicate rows count as additional turns. Rows with
    a null ``conv_id`` are dropped. Ids found only in ``conv_ids`` are empty conversations that end at the root.
    Other columns are ignored, and empty input produces no nodes.
    """
    paths = stored(_build_paths(turns, conv_ids))
    initial_totals_expr = f"cast(array(struct(size(words), conv_id, 1, 0, 0, 0)) AS array<struct<{_PENDING_SCHEMA}>>) AS waiting"
    open_paths = paths.selectExpr("steps", "words", initial_totals_expr)
    n_partitions = task_count(turns.sparkSession)
    node_dfs = []
    while n_partitions:
        partitioned = open_paths.repartitionByRange(
            n_partitions, "steps", xxhash64("waiting")
        ).sortWithinPartitions("steps")
        aggregated = stored(
            map_batches(
                partitioned,
                partial(_build_partition_nodes, n_partitions > 1),
                f"{_NODE_SCHEMA}, {_PATH_SCHEMA}",
            )
        )
        node_dfs.append(
            aggregated.filter("node_id IS NOT NULL").drop(*open_paths.columns)
        )
        open_paths = aggregated.filter("node_id IS NULL").select(open_paths.columns)
        n_partitions = (
            math.ceil(n_partitions / _RANGES_PER_RANGE) if n_partitions > 1 else 0
        )
    endings = paths.select(
        "conv_id",
        unhex(_digest("steps")).alias("node_id"),
        expr("bigint(size(words)) depth"),
    )
    return PrefixTrie(_resolve_parents(reduce(DataFrame.union, node_dfs)), endings)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn from ``turns``. Both are null for the root.

    Together with the endings, the result stores every conversation with shared prefixes deduplicated. Each turn
    is looked up by the node's minimum ``conv_id``, so a very common text does not become a hot join key.
    Edge cases are handled as in ``build_prefix_trie``. Existing ``role`` and ``text`` columns are overwritten.
    """
    hashed_turns = turns.select(
        col("conv_id").cast("long"),
        "turn",
        _step().alias("_step"),
        *map(_string_or_empty, ("role", "text")),
    )
    depth = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("turn", "_step"))
        .alias("depth")
    )
    keyed_nodes = nodes.drop("role", "text").join(
        hashed_turns.select("conv_id", depth, "_step"), ["conv_id", "depth"], "left"
    )
    return lookup_join(
        keyed_nodes, hashed_turns.drop("turn").distinct(), ["conv_id", "_step"], "left"
    ).drop("_step")


def compute_terminal_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node_id``: the SHA-256 of the sorted, comma-separated ids that end there.

    Ids are bucketed by range and serialized in parallel. Only the hashing, which cannot be parallelized,
    reads all of a node's buckets, streaming them one at a time.
    """
    serialized_ids = array_join(sort_array(collect_list("conv_id")), ",").alias("ids")
    buckets = endings.groupBy(
        "node_id", shiftright("conv_id", _ID_RUN_BITS).alias("run")
    ).agg(serialized_ids)
    sorted_buckets = buckets.repartition("node_id").sortWithinPartitions(
        "node_id", "run"
    )
    return map_batches(sorted_buckets, _hash_runs, "node_id binary, ends_sha256 string")


def _digest(value: Column | str) -> Column:
    return substring(sha2(value, 256), 1, 2 * _DIGEST_BYTES)


def _string_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def _step() -> Column:
    """Return the digest of a turn's role and text."""
    return _digest(
        concat_ws(
            ":",
            octet_length(_string_or_empty("role")),
            _string_or_empty("role"),
            _string_or_empty("text"),
        )
    )


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per ``conv_id`` with its concatenated turn digests (``steps``) and word counts (``words``)."""
    conv_id = col("conv_id").cast("long")
    n_words = regexp_count(_string_or_empty("text"), lit(r"\S+")).alias("n_words")
    steps = turns.select(
        conv_id, struct("turn", _step().alias("step"), n_words).alias("turn")
    )
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    sorted_turns = sort_array(collect_list("turn")).alias("turns")
    conversations = (
        steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(sorted_turns)
    )
    return conversations.selectExpr(
        "conv_id",
        "unhex(array_join(turns.step, '')) AS steps",
        "turns.n_words AS words",
    )


def _resolve_parents(nodes: DataFrame) -> DataFrame:
    """Backfill ``parent_conv_id`` for nodes that were finalized while their parent was still open."""
    parents = nodes.filter("outlived_child").selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    nodes = nodes.drop("outlived_child")
    is_unresolved = expr("parent_conv_id IS NULL AND depth > 0")
    return nodes.filter(~is_unresolved).unionByName(
        lookup_join(
            nodes.filter(is_unresolved).drop("parent_conv_id"), parents, "parent_id"
        )
    )


def _build_partition_nodes(has_neighbours: bool, batches: Batches) -> Iterator[dict]:
    """Yield the nodes fully contained in a partition of sorted paths, followed by its open boundary paths."""
    boundary_paths = None
    for batch in batches:
        nodes, boundary_paths = _build_nodes(
            (
                batch
                if boundary_paths is None
                else pa.concat_batches([boundary_paths, batch])
            ),
            open_edges=True,
        )
        yield nodes
    if boundary_paths is not None:
        yield (
            get_columns(boundary_paths)
            if has_neighbours
            else _build_nodes(boundary_paths, open_edges=False)[0]
        )


def _build_nodes(
    paths: pa.RecordBatch, open_edges: bool
) -> tuple[dict, pa.RecordBatch]:
    """Return the finalized nodes of sorted paths, and the two boundary paths with the open nodes' partial totals.

    A *position* indexes one prefix of one path, so ``position - 1`` is that prefix without its last turn.
    """
    n_turns = paths["words"].value_lengths().to_numpy()
    path_offsets = sizes_to_offsets(n_turns + 1)
    prefixes = pa.array(
        [
            prefix
            for steps in paths["steps"].to_pylist()
            for prefix in _prefix_digests(steps)
        ]
    )
    prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
    word_counts = np.insert(
        paths["words"].flatten().to_numpy(), sizes_to_offsets(n_turns)[:-1], 0
    )
    depths = np.arange(path_offsets[-1]) - np.repeat(path_offsets[:-1], n_turns + 1)
    on_first_path = np.isin(prefix_ids, prefix_ids[: path_offsets[1]])
    on_last_path = np.isin(prefix_ids, prefix_ids[path_offsets[-2] :])
    is_open = (on_first_path | on_last_path) & open_edges

    pending_depths, *pending_columns = (
        column.to_numpy() for column in paths["waiting"].flatten().flatten()
    )
    pending_positions = (
        np.repeat(path_offsets[:-1], paths["waiting"].value_lengths().to_numpy())
        + pending_depths
    )
    positions, totals = _aggregate_bottom_up(
        pending_positions,
        np.column_stack(pending_columns),
        prefix_ids,
        depths,
        word_counts,
        is_open,
    )

    min_conv_ids = np.empty(len(prefix_ids), np.int64)
    min_conv_ids[prefix_ids[positions]] = totals[:, _SMALLEST]
    finalized = positions[~is_open[positions]]
    is_root = depths == 0
    nodes = dict(zip(_TOTAL_COLUMNS, totals[~is_open[positions]].T)) | {
        "node_id": prefixes.take(finalized),
        "parent_id": prefixes.take(pa.array(finalized - 1, mask=is_root[finalized])),
        "parent_conv_id": pa.array(
            min_conv_ids[prefix_ids[finalized - 1]],
            mask=is_root[finalized] | is_open[finalized - 1],
        ),
        "n_words": word_counts[finalized],
        "depth": depths[finalized],
        "outlived_child": np.isin(
            prefix_ids[finalized],
            prefix_ids[pending_positions[pending_columns[_CHILDREN] > 0]],
        ),
    }

    boundary_indices = [
        np.flatnonzero(mask[positions])
        for mask in (on_first_path, on_last_path & ~on_first_path)
    ]
    boundary_totals = np.c_[depths[positions], totals][np.concatenate(boundary_indices)]
    pending_totals = pa.ListArray.from_arrays(
        sizes_to_offsets(list(map(len, boundary_indices))),
        pa.StructArray.from_arrays(list(boundary_totals.T), ("depth", *_TOTAL_COLUMNS)),
    )
    boundary_paths = get_columns(paths.take([0, len(paths) - 1])) | {
        "waiting": pending_totals
    }
    return nodes, pa.record_batch(boundary_paths).cast(paths.schema)


def _aggregate_bottom_up(
    pending_positions: np.ndarray,
    pending_totals: np.ndarray,
    prefix_ids: np.ndarray,
    depths: np.ndarray,
    word_counts: np.ndarray,
    is_open: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a position and totals per node, aggregated from the deepest level up. Open nodes do not propagate."""
    indices_by_depth = np.split(
        np.argsort(depths[pending_positions]),
        sizes_to_offsets(np.bincount(depths[pending_positions]))[1:-1],
    )
    positions = pending_positions[:0]
    totals = pending_totals[:0]
    level_results = [(positions, totals)]
    for level_indices in reversed(indices_by_depth):
        positions = np.append(positions, pending_positions[level_indices])
        totals = np.vstack([totals, pending_totals[level_indices]])
        order = np.argsort(prefix_ids[positions])
        group_starts = find_run_offsets(prefix_ids[positions[order]])[:-1]
        min_conv_ids = np.minimum.reduceat(totals[order, _SMALLEST], group_starts)
        positions = positions[order[group_starts]]
        totals = np.add.reduceat(totals[order], group_starts)
        totals[:, _SMALLEST] = min_conv_ids

        is_finalized = ~is_open[positions]
        totals[:, _LEAVES] += is_finalized & (totals[:, _CHILDREN] == 0)
        totals[:, _SAVED] += (
            is_finalized * (totals[:, _MEMBERS] - 1) * word_counts[positions]
        )
        level_results.append((positions, totals))
        positions = positions[is_finalized] - 1
        totals = totals[is_finalized]
        totals[:, _CHILDREN] = 1
    return tuple(map(np.concatenate, zip(*level_results)))


def _prefix_digests(steps: bytes) -> Iterator[bytes]:
    hasher = hashlib.sha256()
    yield hasher.digest()[:_DIGEST_BYTES]
    for start in range(0, len(steps), _DIGEST_BYTES):
        hasher.update(steps[start : start + _DIGEST_BYTES])
        yield hasher.digest()[:_DIGEST_BYTES]


def _hash_runs(batches: Batches) -> Iterator[dict]:
    def compute_digest(runs: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(runs)["ids"].encode())
        for run in runs:
            hasher.update(f",{run['ids']}".encode())
        return hasher.hexdigest()

    digests = (
        (node_id, compute_digest(runs))
        for node_id, runs in groupby(iter_rows(batches), itemgetter("node_id"))
    )
    for batch in batched(digests, 10_000):
        yield dict(zip(("node_id", "ends_sha256"), zip(*batch)))
