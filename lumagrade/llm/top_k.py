"""Exact top-k inner product search by branch-and-bound over vertically partitioned vectors (de Vries et al., 2002).

Queries and candidates are split into blocks, and each pair of blocks (a tile) is searched by one task. Scores
are accumulated a few dimensions at a time. The product of the two residual norms is an upper bound on the
remaining contribution, so candidates that cannot reach the query's k-th best score are pruned.
The highest-energy dimensions are processed first to tighten the bounds quickly. Candidates are sorted by
descending norm, so a query terminates early once the remaining norms are too small.
"""

import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from lumagrade.llm.arrays import sizes_to_segment_ids, concat_ranges, find_run_offsets
from lumagrade.runtime import ship_package, task_count

_DIMENSIONS_PER_STEP = 8
_QUERIES_PER_BATCH = 64
_CANDIDATES_PER_BATCH = 2048
# Below this fraction of unpruned pairs, gathering them is cheaper than multiplying whole blocks.
_COMPACTION_THRESHOLD = 0.05
# Widen bounds by this fraction of the product of both norms, so rounding errors never prune a valid result.
_BOUND_TOLERANCE = 1e-9
_SMALL_INTEGERS = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}


def find_top_k_matches(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_values: int = 1 << 21
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Candidates with the query's own id are excluded. Scores are
    exact longs if both embeddings have integer types, and doubles otherwise. An unpruned candidate whose score
    overflows a long fails the job with an ``OverflowError``. Ties go to the smaller id. Each block holds about
    ``block_values`` vector components.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Queries are deduplicated, duplicate candidates are ranked
    separately, and distinct queries that share an id each get their own ranking. Other columns are
    ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    spark = queries.sparkSession
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, candidates = filter_valid_vectors(
        queries, score_type
    ).distinct(), filter_valid_vectors(candidates, score_type)

    value_range = array_compact(
        array(F.min(array_min("embedding")), F.max(array_max("embedding")))
    )
    stats = (
        df.agg(F.count("*"), F.max(size("embedding")), value_range).first()
        for df in (queries, candidates)
    )
    counts, widths, (query_range, candidate_range) = zip(*stats)
    width = max(1, min(max_width or 0 for max_width in widths))
    shuffle_type = (
        _narrowest_integer_type(query_range + candidate_range)
        if score_type == "long"
        else score_type
    )
    min_blocks = math.ceil(math.sqrt(task_count(spark)))
    n_rows, n_columns = (
        max(min_blocks, math.ceil(count * width / block_values)) for count in counts
    )

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, query_key: Column
    ) -> DataFrame:
        embedding = (
            F.slice("embedding", 1, width)
            .cast(f"array<{shuffle_type}>")
            .alias("embedding")
        )
        return df.select(
            "vec_id",
            embedding,
            query_key.alias("query_key"),
            row.alias("row"),
            column.alias("column"),
        )

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(F.hash("vec_id", "embedding"), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k, width)

    tiled_queries = assign_tiles(
        queries, hash_to_block(n_rows), explode_blocks(n_columns), xxhash64("embedding")
    )
    tiles = tiled_queries.union(
        assign_tiles(
            candidates, explode_blocks(n_rows), hash_to_block(n_columns), lit(None)
        )
    )
    by_tile = tiles.repartition(task_count(spark), "row", "column").groupBy(
        "row", "column"
    )
    ship_package(spark)
    matches = by_tile.applyInArrow(
        search, f"query_id long, query_key long, vec_id long, score {score_type}"
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_key").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def filter_valid_vectors(vectors: DataFrame, element_type: str = "double") -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as an ``element_type`` array) from rows with an id and only finite values."""
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS embedding",
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('Infinity'))"
    )


def _narrowest_integer_type(values: list[int]) -> str:
    """Return the smallest Spark integer type that can hold all the values."""
    valid_types = (
        name
        for name, limits in _SMALL_INTEGERS.items()
        if all(limits.min <= value <= limits.max for value in values)
    )
    return next(valid_types, "long")


class _BlockedVectors:
    """Vectors in descending norm order, stored as ``steps[step][vector][dimension]`` with residual norms per step."""

    def __init__(self, rows: pa.Table, width: int):
        embeddings = rows["embedding"].combine_chunks()
        sizes = embeddings.value_lengths().to_numpy()
        values = embeddings.flatten().to_numpy()
        padded = np.zeros(
            (len(rows), width + -width % _DIMENSIONS_PER_STEP),
            np.promote_types(values.dtype, np.int64),
        )
        padded[
            sizes_to_segment_ids(sizes), concat_ranges(np.zeros_like(sizes), sizes)
        ] = values
        squares = padded.astype(np.float64) ** 2
        norms = np.sqrt((1 + _BOUND_TOLERANCE) * squares.sum(axis=1))
        order = np.argsort(-norms)
        self.rows = rows.take(order)
        self.exact = padded[order]
        self.lengths = norms[order]
        self.mass_by_dimension = squares.sum(axis=0)

    def lay_out(self, dim_order: np.ndarray) -> None:
        """Reorder the dimensions by ``dim_order``, split them into steps and compute the residual norms."""
        shape = (
            len(self.rows),
            len(dim_order) // _DIMENSIONS_PER_STEP,
            _DIMENSIONS_PER_STEP,
        )
        self.steps = np.ascontiguousarray(
            self.exact[:, dim_order].reshape(shape).swapaxes(0, 1), np.float64
        )
        suffix_sq_norms = np.cumulative_sum(
            (self.steps[::-1] ** 2).sum(axis=2), axis=0, include_initial=True
        )[::-1]
        self.remaining = np.sqrt(
            suffix_sq_norms[1:] + _BOUND_TOLERANCE * suffix_sq_norms[0]
        )


def _search_tile(tile: pa.Table, k: int, width: int) -> pa.Table:
    queries = _BlockedVectors(tile.filter(tile["query_key"].is_valid()), width)
    candidates = _BlockedVectors(tile.filter(tile["query_key"].is_null()), width)
    dim_order = np.argsort(-queries.mass_by_dimension * candidates.mass_by_dimension)
    for vectors in (queries, candidates):
        vectors.lay_out(dim_order)
    groups = np.split(
        np.arange(len(queries.rows)),
        range(_QUERIES_PER_BATCH, len(queries.rows), _QUERIES_PER_BATCH),
    )
    query_idx, candidate_idx, scores = map(
        np.concatenate,
        zip(*(_search_query_group(queries, group, candidates, k) for group in groups)),
    )
    query_keys = (
        queries.rows.select(["vec_id", "query_key"])
        .take(query_idx)
        .rename_columns(["query_id", "query_key"])
    )
    return query_keys.append_column(
        "vec_id", candidates.rows["vec_id"].take(candidate_idx)
    ).append_column("score", [scores])


def _search_query_group(
    queries: _BlockedVectors, group: np.ndarray, candidates: _BlockedVectors, k: int
) -> list[np.ndarray]:
    """Return the query indices, candidate indices and scores of the top-k matches for a group of queries.

    Each chunk of candidates tightens the pruning thresholds for the next.
    """
    query_ids = queries.rows["vec_id"].to_numpy()
    candidate_ids = candidates.rows["vec_id"].to_numpy()
    top_k = [group[:0], group[:0], np.zeros(0, queries.exact.dtype)]
    thresholds = np.full(len(query_ids), -np.inf)
    start = 0
    while start < len(candidate_ids):
        group = group[
            queries.lengths[group] * candidates.lengths[start] >= thresholds[group]
        ]
        if not len(group):
            break
        stop = start + min(max(start, k + 1), _CANDIDATES_PER_BATCH)
        query_idx, candidate_idx = _prune_candidates(
            queries, group, candidates, slice(start, stop), thresholds
        )
        not_self_match = query_ids[query_idx] != candidate_ids[candidate_idx]
        query_idx, candidate_idx = (
            query_idx[not_self_match],
            candidate_idx[not_self_match],
        )
        scores = _exact_scores(queries, query_idx, candidates, candidate_idx)

        query_idx, candidate_idx, scores = map(
            np.append, top_k, (query_idx, candidate_idx, scores)
        )
        order = np.lexsort((~candidate_ids[candidate_idx], scores, query_idx))[::-1]
        sizes = np.diff(find_run_offsets(query_idx[order]))
        ranks = concat_ranges(np.ones_like(sizes), sizes)
        thresholds[query_idx[order[ranks == k]]] = scores[order[ranks == k]]
        top_k = [
            column[order[ranks <= k]] for column in (query_idx, candidate_idx, scores)
        ]
        start = stop
    return top_k


def _exact_scores(
    queries: _BlockedVectors,
    query_idx: np.ndarray,
    candidates: _BlockedVectors,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each query-candidate pair.

    NumPy integers overflow silently, so pairs with large enough norms are rechecked with arbitrary precision.
    """
    scores = np.zeros(len(query_idx), queries.exact.dtype)
    for left, right in zip(queries.exact.T, candidates.exact.T):
        scores += left[query_idx] * right[candidate_idx]
    if scores.dtype.kind == "i":
        for pair_idx in np.flatnonzero(
            queries.lengths[query_idx] * candidates.lengths[candidate_idx] >= 2.0**63
        ):
            left = queries.exact[query_idx[pair_idx]].tolist()
            right = candidates.exact[candidate_idx[pair_idx]].tolist()
            if (score := sum(map(operator.mul, left, right))) != int(scores[pair_idx]):
                raise OverflowError(
                    f"the inner product {score} does not fit in a long; scale the vectors down"
                )
    return scores


def _prune_candidates(
    queries: _BlockedVectors,
    group: np.ndarray,
    candidates: _BlockedVectors,
    chunk: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose upper bound still meets the query's threshold after the last step."""
    steps = iter(range(len(queries.steps)))
    scores = 0
    for step in steps:
        scores += queries.steps[step][group] @ candidates.steps[step][chunk].T
        upper_bounds = np.outer(
            queries.remaining[step][group], candidates.remaining[step][chunk]
        )
        active = (
            np.add(upper_bounds, scores, out=upper_bounds) >= thresholds[group, None]
        )
        if np.count_nonzero(active) < _COMPACTION_THRESHOLD * active.size:
            break
    rows, columns = np.nonzero(active)
    query_idx = group[rows]
    candidate_idx = chunk.start + columns
    scores = scores[rows, columns]
    for step in steps:
        scores += np.einsum(
            "ij,ij->i",
            queries.steps[step][query_idx],
            candidates.steps[step][candidate_idx],
        )
        active = (
            scores
            + queries.remaining[step][query_idx]
            * candidates.remaining[step][candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[active]
        candidate_idx = candidate_idx[active]
        scores = scores[active]
    return query_idx, candidate_idx
