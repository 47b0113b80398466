"""Tests for the Jaccard similarity join and connected components."""

import random
from collections import Counter
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumagrade.llm.arrays import WordSpans
from lumagrade.llm.components import connected_components
from lumagrade.llm.jaccard_join import (
    _SimilarityRule,
    _emit_signatures,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)


def make_borderline_rows():
    """Build variants near the similarity threshold, an overlapping chain with disjoint ends, and small-vocabulary texts."""
    base_text = generate_text(1, 60)
    chain_words = generate_text(2, 200).split()
    rng = random.Random(3)
    texts = [apply_random_edits(base_text, seed, seed % 4) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 120, 4)]
    texts += [" ".join(rng.choices("aB", k=rng.randint(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("rows", "n_words", "percent", "count_links"),
    [
        (make_edge_case_rows(), 3, 90, True),
        (make_edge_case_rows() + make_borderline_rows(), 5, 80, False),
        (make_borderline_rows(), 3, 90, False),
        (make_borderline_rows(), 3, 75, True),
        (
            list(enumerate(["asat0z1", "va0au0ak", "a b asat0z1 a b va0au0ak"])),
            3,
            90,
            False,
        ),
        ([], 3, 90, False),
    ],
)
def test_near_duplicate_groups_match_brute_force(
    spark, rows, n_words, percent, count_links
):
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows),
        n_words,
        percent,
        count_links=count_links,
        tile_size=8,
    )
    actual = Counter(map(tuple, groups_df.drop("row_key", "kept").collect()))
    assert actual == Counter(
        row[: 3 + count_links]
        for row in brute_force.find_near_duplicates(rows, n_words, percent)
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e"),
        (2, "A B C D"),
        (3, "a b c"),
        (7, "x"),
        (7, "x"),
        (7, "X"),
        (7, "y"),
        (8, None),
        (9, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, n_words=1)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 3, 7, 7, 8, 9]


@settings(deadline=None, max_examples=500)
@given(st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(0, 3))
def test_sets_at_threshold_share_signature_owned_by_smaller_set(
    n_shared, percent, size_balance, depth
):
    n_different = n_shared * (100 - percent) // percent
    n_smaller_only = round(size_balance * n_different / 2 - 0.25)
    shingle_sets = [
        list(range(-n_smaller_only, n_shared)),
        list(range(n_shared + n_different - n_smaller_only)),
    ]
    signatures = _emit_signatures(
        _SimilarityRule(3, percent, 4, 0),
        depth,
        pa.record_batch({"node": [0, 1], "shingles": shingle_sets}),
    )
    is_smaller = signatures["node"] == 0
    assert set(signatures["signature"][is_smaller & signatures["own"]]) & set(
        signatures["signature"][~is_smaller]
    )


def test_word_hashes_differ_by_length_padding_part_order_and_seed():
    parts = ["", "\0", "a", "\0" * 8, "asat0z1", "va0au0ak", "abcdefgh"]
    words = sorted(
        {"".join(combination) for combination in product(parts, repeat=5)} - {""}
    )
    hashes = [
        WordSpans(pa.array([" ".join(words).encode()]), seed=seed).values.tolist()
        for seed in (0, 1)
    ]
    assert len({*hashes[0], *hashes[1]}) == 2 * len(words)


def test_long_shuffled_path_forms_one_component(spark):
    nodes = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in pairwise(nodes)] + [
        (201, 200),
        (300, 300),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert sorted(map(tuple, roots_df.collect())) == [
        (node, 0) for node in range(1, 100)
    ] + [(201, 200)]
