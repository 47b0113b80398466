"""Tests for document chunking and sequence packing."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lumagrade.llm import packing, word_cache
from lumagrade.llm.packing import (
    SumOfSquaresPacker,
    tokenize_and_chunk,
    assemble_sequences,
    pack_pieces,
)
from lumagrade.llm.queries import PACKING_TOKENIZER
from lumagrade.llm.vocabularies import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [
        *make_edge_case_rows(),
        (900, "ΟΔΟΣ ΟΔΟΣ. e \u0301 e\u0301 it 's <|endoftext|>x 1 23\u2003İ"),
    ]
    rows.append((901, "asat0z1 va0au0ak"))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for chunk_index, start in enumerate(range(0, len(token_ids), 64)):
            chunk = token_ids[start : start + 64]
            expected[
                doc_id, chunk_index, start, len(chunk), np.array(chunk, "<u4").tobytes()
            ] += 1
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, rows), resolve_tokenizer_path(name), 64, end_id=7
    )
    assert (
        Counter((*row[:-1], bytes(row.ids)) for row in chunks_df.collect()) == expected
    )


def test_word_cache_preserves_token_ids_on_hash_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr(
        packing.WordSpans,
        "values",
        property(lambda words: np.zeros(words.bounds[-1], np.uint64)),
    )
    monkeypatch.setattr(word_cache, "_MAX_WORDS", 16)
    monkeypatch.setattr(word_cache, "_MAX_IDS", 256)
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(str(path))
    encoder = packing._Encoder(path.read_text(encoding="utf-8"))
    fragments = [
        *"aAé\u0301Σ1~.,'s \n\x1c\u00a0",
        " ",
        " ",
        "the",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for size in [200, *list(range(30)) * 20]:
        texts = ["".join(rng.choices(fragments, k=size)) for _ in range(3)]
        token_ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected
    assert encoder._known_words is not None


def test_each_placement_minimizes_sum_of_squares():
    def compute_placement_cost(sequence_id, length):
        counts = Counter(
            gap - length * (index == sequence_id) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in counts.items() if gap)

    packer = SumOfSquaresPacker(20)
    gaps = []
    rng = random.Random(0)
    for length in (rng.randint(1, 20) for _ in range(600)):
        candidates = [index for index, gap in enumerate(gaps) if gap >= length]
        sequence_id, offset = packer.place(length)
        if candidates:
            assert compute_placement_cost(sequence_id, length) == min(
                compute_placement_cost(index, length) for index in candidates
            )
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id] <= 20 - length
        gaps[sequence_id] -= length


@pytest.mark.parametrize("length", [None, 0, 21])
def test_rejects_invalid_chunk_length(length):
    with pytest.raises(ValueError, match="does not go into"):
        SumOfSquaresPacker(20).place(length)


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_rows()
        + [(n, generate_text(n, n % 53)) for n in range(1000, 2500)],
        [],
    ],
)
def test_packing_is_contiguous_comparable_to_best_fit_and_independent_of_row_order(
    spark, rows
):
    def pack(rows):
        chunks_df = tokenize_and_chunk(
            create_documents_df(spark, rows),
            resolve_tokenizer_path(PACKING_TOKENIZER),
            128,
        )
        return pack_pieces(
            chunks_df.selectExpr("*", "'stale' AS offset"), 128, shard_size=800
        )

    packed_df = pack(rows)
    sequences = defaultdict(bytes)
    packed_rows = packed_df.orderBy("offset").collect()
    for row in packed_rows:
        assert (
            4 * row.offset == len(sequences[row.sequence_id]) <= 4 * (128 - row.length)
        )
        sequences[row.sequence_id] += row.ids
    lengths_by_shard = defaultdict(list)
    for row in packed_rows:
        lengths_by_shard[row.sequence_id >> 32].append(row.length)
    assert len(sequences) <= sum(
        brute_force.best_fit_decreasing(lengths, 128) + 1
        for lengths in lengths_by_shard.values()
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences
    assert Counter(pack(rows[::-1]).drop("ids").collect()) == Counter(
        packed_df.drop("ids").collect()
    )
