"""Tests for exact top-k search using branch-and-bound."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from lumagrade.llm import top_k
from lumagrade.llm.top_k import find_top_k_matches


def brute_force_top_k(queries, candidates, k):
    def filter_valid(rows):
        non_null_rows = [
            (vec_id, tuple(vector))
            for vec_id, vector in rows
            if None not in (vec_id, vector) and None not in vector
        ]
        return [
            (vec_id, vector)
            for vec_id, vector in non_null_rows
            if all(map(math.isfinite, vector))
        ]

    result, candidates = Counter(), filter_valid(candidates)
    for query_id, query in set(filter_valid(queries)):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        result.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )
    return result


def make_integer_vectors():
    """Generate random vectors, a third of them identical, plus vectors whose scores are indistinguishable as doubles."""
    vectors = np.random.default_rng(0).integers(-8, 8, (2400, 36)).tolist()
    vectors[::3] = [vectors[0]] * 800
    return [
        *enumerate(vectors),
        (2400, [2**30, 1]),
        (2401, [2**30, 1]),
        (2402, [2**30, 2]),
    ]


def make_edge_case_vectors():
    vectors = [
        [1.5, 2.0],
        [],
        [0.25],
        [-1.0, 0.5, 3.0],
        None,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [0.0, 0.0],
    ]
    return [*enumerate(vectors), (0, vectors[0]), (0, [4.0]), (None, [9.0])]


@pytest.mark.parametrize(
    ("rows", "number", "every", "k"),
    [
        (make_integer_vectors(), "long", 20, 7),
        (make_edge_case_vectors(), "float", 1, 3),
        (make_edge_case_vectors(), "double", 1, 50),
        ([], "int", 1, 1),
    ],
)
def test_top_k_matches_brute_force(spark, rows, number, every, k):
    def create_vectors_df(rows):
        vectors_df = spark.createDataFrame(
            rows, f"vec_id long, embedding array<{number}>"
        )
        return vectors_df.selectExpr(
            "*", "'extra' AS score", "'extra' AS row", "'extra' AS query_key"
        )

    matches_df = find_top_k_matches(
        create_vectors_df(rows[::every]),
        create_vectors_df(rows),
        k,
        block_values=30_000,
    )
    assert Counter(map(tuple, matches_df.collect())) == brute_force_top_k(
        rows[::every], rows, k
    )


def test_score_is_exact_at_max_long_and_raises_on_overflow(spark):
    def get_top_score(*vectors):
        vectors_df = spark.createDataFrame(
            list(enumerate(vectors)), "vec_id long, embedding array<long>"
        )
        return (
            find_top_k_matches(vectors_df.filter("vec_id = 0"), vectors_df)
            .first()
            .score
        )

    assert get_top_score([2**40, 2**40, 1], [2**40, -(2**40), 2**63 - 1]) == 2**63 - 1
    with pytest.raises(PySparkException, match="OverflowError"):
        get_top_score([64 * 10**8], [192 * 10**7])


@pytest.mark.parametrize("edge", [-128, 128, 2**15, -(2**31) - 1])
def test_scores_are_exact_for_components_at_integer_type_boundaries(spark, edge):
    rows = [(0, [127, -128]), (1, [edge, 127]), (2, [127, edge])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    matches_df = find_top_k_matches(vectors_df.filter("vec_id = 0"), vectors_df)
    assert Counter(map(tuple, matches_df.collect())) == brute_force_top_k(
        rows[:1], rows, 20
    )


@pytest.mark.parametrize("skewed", ["dimensions", "lengths"])
def test_bounds_prune_most_multiplications_on_skewed_vectors(monkeypatch, skewed):
    class CountingArray(np.ndarray):
        def __matmul__(self, other):
            multiply_counts.append(self.size * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    def instrumented_lay_out(
        blocked_vectors, dimensions, original_lay_out=top_k._BlockedVectors.lay_out
    ):
        original_lay_out(blocked_vectors, dimensions)
        blocked_vectors.steps = blocked_vectors.steps.view(CountingArray)

    rng = np.random.default_rng(0)
    multiply_counts = []
    original_einsum = np.einsum
    scale = (
        1.25 ** rng.permutation(64)
        if skewed == "dimensions"
        else rng.lognormal(4, 1.5, (6000, 1))
    )
    vectors = np.int64(rng.normal(size=(6000, 64)) * scale)
    monkeypatch.setattr(top_k._BlockedVectors, "lay_out", instrumented_lay_out)
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, a, b: multiply_counts.append(a.size)
        or original_einsum(subscripts, a, b),
    )
    tile = pa.table(
        {
            "vec_id": range(6000),
            "embedding": list(vectors),
            "query_key": [0] * 50 + [None] * 5950,
        }
    )
    matches = top_k._search_tile(tile, 5, 64)
    assert sorted(matches["score"].to_pylist()) == sorted(
        np.sort(vectors[:50] @ vectors[50:].T)[:, -5:].ravel()
    )
    assert 0 < sum(multiply_counts) < 0.35 * 50 * 5950 * 64
