"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lumagrade.llm import corpus
from lumagrade.llm.queries import PACKING_TOKENIZER
from lumagrade.llm.vocabularies import resolve_tokenizer_path
from lumagrade.sources.outputs import read_published
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@cache
def load_tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))


def encode_token_bytes(text):
    return np.array(
        [*load_tokenizer().encode(text, add_special_tokens=False).ids, 0], "<u4"
    ).tobytes()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    pq.write_table(
        pa.table({"doc_id": [20, 20, 35, None], "quality": [1, 1, None, 1]}),
        tmp_path / "labels.parquet",
    )
    docs_df = create_documents_df(spark, make_edge_case_rows())
    result_df = stage(spark, docs_df, str(tmp_path))
    assert result_df.collect() and (
        name == "packing" or result_df.dtypes == docs_df.dtypes
    )
    assert stage(spark, create_documents_df(spark, []), str(tmp_path)).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_nulls_blanks_and_duplicate_rows(spark, tmp_path, name, stage):
    pq.write_table(
        pa.table({"doc_id": [4], "quality": [0]}), tmp_path / "labels.parquet"
    )
    duplicate_text = generate_text(1, 80)
    unique_text = generate_text(2, 80)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, unique_text),
    ]
    expected = {
        "quality_classifier": rows[3:],
        "quality_rules": rows[4:],
        "near_duplicates": rows[:5] + rows[6:],
        "suffix_array_dedup": rows[:4] + rows[6:],
        "packing": [(doc_id, encode_token_bytes(text or "")) for doc_id, text in rows],
    }
    result_df = stage(spark, create_documents_df(spark, rows), str(tmp_path)).select(
        "doc_id", "ids" if name == "packing" else "text"
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(expected[name])


def test_pipeline_applies_every_stage_and_rerun_skips_completed_stages(
    spark, tmp_path, monkeypatch
):
    # Synthetic corpus: clean texts, then junk, a repetitive text, a near-duplicate and two texts sharing a passage.
    shared_passage = generate_text(900, 60)
    texts = [generate_text(seed, 150) for seed in range(200)]
    texts += [
        generate_text(300, 90).replace(" ", "$$$ "),
        "ba ce di fo gu " * 20,
        apply_random_edits(texts[7], 1, 1),
    ]
    texts += [
        f"{generate_text(301, 100)}. {shared_passage}",
        f"{generate_text(302, 100)}, {shared_passage}",
    ]
    doc_ids = list(range(len(texts)))
    columns = {
        "doc_id": doc_ids,
        "text": texts,
        "lang": ["en"] * len(doc_ids),
        "n_chars": list(map(len, texts)),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table(
            {"doc_id": doc_ids, "quality": [int(doc_id != 200) for doc_id in doc_ids]}
        ),
        tmp_path / "labels.parquet",
    )

    scratch_ids = count()
    monkeypatch.setattr(
        corpus, "scratch_folder", lambda _: f"{tmp_path}/scratch/{next(scratch_ids)}"
    )
    preexisting_df = corpus.stored(spark.range(3))
    packed_rows = corpus_pipeline.run(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert [path.name for path in tmp_path.glob("scratch/*")] == [
        "0"
    ] and preexisting_df.count() == 3 < next(scratch_ids)
    stage_outputs = [
        {
            row.doc_id: row
            for row in read_published(spark, f"{tmp_path}/out/{name}").collect()
        }
        for name in STAGE_NAMES
    ]
    assert 200 not in stage_outputs[0] and len(stage_outputs[0]) >= 202
    assert [
        before.keys() - after.keys()
        for before, after in zip(stage_outputs, stage_outputs[1:])
    ] == [{201}, {202}, set(), set()]
    changed_texts = {
        doc_id: row.text
        for doc_id, row in stage_outputs[3].items()
        if row.text != texts[doc_id]
    }
    assert changed_texts == {
        203: f"{generate_text(301, 100)}.",
        204: f"{generate_text(302, 100)},",
    }
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3].values())

    tokens_by_doc = {}
    for sequence in read_published(spark, f"{tmp_path}/out/sequences").collect():
        assert len(sequence.ids) == 4 * sum(sequence.lengths) <= 4 * 2048
        chunks = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        tokens_by_doc.update(zip(sequence.doc_ids, chunks))
    assert {
        doc_id: token_ids.tobytes() for doc_id, token_ids in tokens_by_doc.items()
    } == {
        doc_id: encode_token_bytes(row.text) for doc_id, row in stage_outputs[3].items()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
        == packed_rows
    )
