"""Tests for aligning the output of two tokenizers, and for counting and scoring token links."""

import base64
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lumagrade.llm.corpus import stored
from lumagrade.llm.queries import BYTE_TOKENIZER, SENTENCE_PIECES, tokenizer_agreement
from lumagrade.llm.token_alignment import (
    align_tokens,
    find_token_overlaps,
    explode_token_groups,
)
from lumagrade.llm.token_links import count_token_links, score_links, with_fingerprints
from lumagrade.llm.vocabularies import read_tokenizer, resolve_tokenizer_path
from lumagrade.sources.outputs import read_published
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support.compare import read_table_rows

REPORT_COLUMNS = [
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
]


def load_token_decoders():
    return [
        read_tokenizer(resolve_tokenizer_path(name))
        for name in (BYTE_TOKENIZER, SENTENCE_PIECES)
    ]


@cache
def load_reference_tokenizers():
    """Load both tokenizers, plus tokenizer A's ID-to-bytes mapping from the rank file for the same vocabulary."""
    tokenizer_a = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    tokenizer_a.encode_special_tokens = True
    ranks = map(
        bytes.split,
        resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCE_PIECES))
    )
    return (
        tokenizer_a,
        tokenizer_b,
        {int(rank): base64.b64decode(token) for token, rank in ranks},
    )


def reference_token_groups(text):
    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    tokenizer_a, tokenizer_b, a_bytes = load_reference_tokenizers()
    tokenizations = (
        [
            (token_id, a_bytes[token_id])
            for token_id in tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        ],
        [
            (token_id, piece_to_bytes(tokenizer_b.id_to_piece(token_id)))
            for token_id in tokenizer_b.encode(text or "")
        ],
    )
    is_lossless = text and all(
        b"".join(token_bytes for _, token_bytes in tokens) == f" {text}".encode()
        for tokens in tokenizations
    )
    return brute_force.align_token_groups(*tokenizations) if is_lossless else []


def reference_alignment_report(rows):
    report = brute_force.build_alignment_report(
        [reference_token_groups(text) for _, text in rows]
    )
    return Counter(
        (doc_id, *report_row) for (doc_id, _), report_row in zip(rows, report)
    )


def make_alignment_edge_cases():
    rng = random.Random(0)
    parts = [*"aZé1.'s\n\r\t\x1c\x85\u00a0\u2003\u3000漢🙂\0", " ", " ", " "]
    parts += ["the", "<|endoftext|>", "<s>", "<0x41>"]
    texts = ["".join(rng.choices(parts, k=size)) for size in list(range(1, 25)) * 25]
    return [*make_edge_case_rows(), *enumerate(texts, 1000)]


@settings(deadline=None, max_examples=300)
@given(st.sets(st.integers(1, 39)), st.sets(st.integers(1, 39)), st.integers(1, 9))
def test_token_overlaps_match_brute_force_for_any_chunk_size(a_splits, b_splits, steps):
    a_bounds, b_bounds = ([0, *sorted(splits), 40] for splits in (a_splits, b_splits))
    spans = [list(enumerate(pairwise(bounds))) for bounds in (a_bounds, b_bounds)]
    expected = [
        (i, j)
        for i, a_span in spans[0]
        for j, b_span in spans[1]
        if max(a_span[0], b_span[0]) < min(a_span[1], b_span[1])
    ]
    assert (
        list(
            zip(
                *find_token_overlaps(
                    np.array(a_bounds[1:]), np.array(b_bounds[1:]), steps
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_token_groups_match_full_text_tokenization(spark, by_word):
    rows, (decoder_a, decoder_b) = make_alignment_edge_cases(), load_token_decoders()
    # An unused vocabulary entry that spans two words disables word-by-word encoding.
    decoder_a.spellings += [] if by_word else [b"two words"]
    expected = [
        (doc_id, n, *group)
        for doc_id, text in rows
        for n, group in enumerate(reference_token_groups(text))
    ]
    groups = (
        explode_token_groups(
            align_tokens(create_documents_df(spark, rows), decoder_a, decoder_b)
        )
        .drop("row_key")
        .toArrow()
        .to_pylist()
    )
    assert Counter(repr(tuple(row.values())) for row in groups) == Counter(
        map(repr, expected)
    )


@pytest.mark.parametrize(
    ("rows", "n_pairs"),
    [
        (make_alignment_edge_cases(), 10**6),
        (make_edge_case_rows(), 150),
        (make_edge_case_rows(), 0),
        ([], 1),
    ],
)
def test_scores_match_brute_force_for_any_broadcast_limit(spark, rows, n_pairs):
    aligned_df = stored(
        align_tokens(create_documents_df(spark, rows), *load_token_decoders())
    )
    scored_df = score_links(
        with_fingerprints(aligned_df), count_token_links(aligned_df), n_pairs
    )
    assert Counter(
        map(tuple, scored_df.select(REPORT_COLUMNS).collect())
    ) == reference_alignment_report(rows)


def test_links_in_long_misaligned_group_are_counted_without_materializing(spark):
    text = "x" + "of" * 100_000
    aligned_df = stored(
        align_tokens(create_documents_df(spark, [(1, text)]), *load_token_decoders())
    )
    scored_row = score_links(aligned_df, count_token_links(aligned_df)).first()
    assert (
        scored_row.n_links
        == scored_row.n_best
        == sum(len(a_ids) * len(b_ids) for a_ids, b_ids in reference_token_groups(text))
        > 10**8
    )


def test_pair_missing_from_reference_corpus_has_zero_count(spark):
    reference_df, new_df = (
        stored(
            align_tokens(
                create_documents_df(spark, [(1, text)] * 2), *load_token_decoders()
            )
        )
        for text in ("the", "the of the")
    )
    assert (
        score_links(new_df, count_token_links(reference_df))
        .select("n_links", "n_best", "count_sum")
        .collect()
        == [(3, 2, 4)] * 2
    )


def test_tokenizer_agreement_covers_all_documents(spark, small_tables):
    report_df = tokenizer_agreement(spark, small_tables)
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert report_df.columns == REPORT_COLUMNS and Counter(
        map(tuple, report_df.collect())
    ) == reference_alignment_report(rows)


def test_saved_vocabulary_map_has_bytes_and_share_for_each_linked_pair(spark, tmp_path):
    rows = make_edge_case_rows()
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = tokenizer_agreement(spark, str(tmp_path), out=f"{tmp_path}/out")
    assert Counter(map(tuple, report_df.collect())) == reference_alignment_report(rows)
    pairs_per_doc = (
        {
            (a_id, b_id)
            for a_ids, b_ids in reference_token_groups(text)
            for a_id in a_ids
            for b_id in b_ids
        }
        for _, text in rows
    )
    pair_counts = Counter(pair for pairs in pairs_per_doc for pair in pairs)
    totals, (_, tokenizer_b, a_bytes) = (
        Counter(a_id for a_id, _ in pair_counts.elements()),
        load_reference_tokenizers(),
    )
    vocabulary_rows = read_published(spark, f"{tmp_path}/out/vocabulary_map").collect()
    shares = {(row.a_id, row.b_id): row.share for row in vocabulary_rows}
    assert shares == {
        pair: n_docs / totals[pair[0]] for pair, n_docs in pair_counts.items()
    }
    assert all(row.a_bytes == a_bytes[row.a_id] for row in vocabulary_rows)
    assert {
        row.b_bytes
        for row in vocabulary_rows
        if tokenizer_b.id_to_piece(row.b_id) == "▁words"
    } == {b" words"}
    assert read_published(spark, f"{tmp_path}/out/aligned").count() == len(rows)
