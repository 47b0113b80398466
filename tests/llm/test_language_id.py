"""Tests for string-kernel language identification, using three synthetic languages."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lumagrade.llm.language_id import identify_languages, train_language_classifier
from lumagrade.llm.queries import language_labels, language_predictions
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_edge_case_rows
from tests.support.compare import collect_by_key, read_table_rows

# The first two languages use the same letters in a different order.
SYLLABLES = {"ab": "ka ti no ru se", "ba": "ak it on ur es", "cy": "да ни ко ру é"}


def generate_sentence(lang, seed, n_words=8):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def create_labelled_df(spark, examples):
    return create_documents_df(
        spark,
        [(doc_id, text) for doc_id, (_, text) in enumerate(examples)],
        [lang for lang, _ in examples],
    )


@pytest.mark.parametrize("longest", [1, 4, 7])
def test_scores_match_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, longest
):
    def compute_kernel_matrix(texts):
        return np.array(
            [
                [
                    brute_force.presence_kernel(text, train_text, longest)
                    for _, train_text in examples
                ]
                for text in texts
            ]
        )

    examples = [
        (lang, generate_sentence(lang, seed, 3 + seed % 4))
        for lang in SYLLABLES
        for seed in range(25)
    ]
    eval_texts = [
        generate_sentence(lang, seed) for lang in SYLLABLES for seed in range(100, 130)
    ] + ["k", "KATI\0ДА", "xyz"]
    targets = [[lang == label for label in SYLLABLES] for lang, _ in examples]
    expected_scores = compute_kernel_matrix(eval_texts) @ np.linalg.solve(
        compute_kernel_matrix([text for _, text in examples]) + 0.1 * np.eye(75),
        targets,
    )

    classifier = train_language_classifier(
        create_labelled_df(spark, examples), longest=longest
    )
    predictions = (
        identify_languages(
            create_documents_df(spark, list(enumerate(eval_texts))), classifier
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=1e-3
    )
    predicted_lang_scores = [
        doc_scores[list(SYLLABLES).index(row.lang_pred)]
        for doc_scores, row in zip(expected_scores, predictions)
    ]
    assert predicted_lang_scores == pytest.approx(expected_scores.max(axis=1), abs=1e-3)


def test_small_sample_learns_rare_language_despite_mislabelled_duplicates(spark):
    examples = [
        (lang, generate_sentence(lang, seed))
        for lang, n in zip(SYLLABLES, (1000, 990, 10))
        for seed in range(n)
    ]
    examples += [("ab", generate_sentence("ba", -1))] * 1000
    classifier = train_language_classifier(
        create_labelled_df(spark, examples), max_examples=150, n_landmarks=30
    )
    eval_examples = [
        (lang, generate_sentence(lang, seed))
        for lang in SYLLABLES
        for seed in range(5000, 5100)
    ]
    predictions = (
        identify_languages(create_labelled_df(spark, eval_examples), classifier)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [lang for lang, _ in eval_examples]
    retrained = train_language_classifier(
        create_labelled_df(spark, examples[::-1]).repartition(7),
        max_examples=150,
        n_landmarks=30,
    )
    assert retrained.weights == pytest.approx(classifier.weights, abs=1e-6)


def test_classifies_every_edge_case_row_using_full_text(spark):
    examples = [
        (lang, generate_sentence(lang, seed))
        for lang in SYLLABLES
        for seed in range(20)
    ]
    classifier = train_language_classifier(
        create_labelled_df(
            spark, [*examples, (None, "kati"), ("zz", None), ("zz", "12 %")]
        )
    )
    rows = [
        *make_edge_case_rows(),
        (900, "1 + 2 🙂"),
        (901, "1 " * 800_000 + generate_sentence("cy", 0, 50)),
    ]
    predictions = identify_languages(
        create_documents_df(spark, rows), classifier
    ).collect()
    assert classifier.languages == list(SYLLABLES)
    expected_undetermined = Counter(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions)
        == expected_undetermined
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert [row.lang_pred for row in predictions if row.doc_id == 901] == ["cy"]
    assert Counter(
        identify_languages(create_documents_df(spark, rows[::-1]), classifier).collect()
    ) == Counter(predictions)
    assert (
        identify_languages(create_documents_df(spark, []), classifier).collect() == []
    )


def test_tie_predicts_first_language_and_empty_training_set_predicts_und(spark):
    docs_df = create_documents_df(spark, [(1, "q")])
    examples = [("ba", "ak"), ("ab", "ka")]
    assert identify_languages(
        docs_df, train_language_classifier(create_labelled_df(spark, examples))
    ).first() == (1, "ab", 0)
    assert identify_languages(
        docs_df, train_language_classifier(create_labelled_df(spark, []))
    ).first() == (1, "und", 0)


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, learnable_tables, tmp_path
):
    docs = read_table_rows(learnable_tables, "documents")
    held_out_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    mislabelled_docs = [
        row | {"lang": "xx"} if row["doc_id"] in held_out_labels else row
        for row in docs
    ]
    pq.write_table(
        pa.Table.from_pylist(mislabelled_docs), tmp_path / "documents.parquet"
    )
    predictions = collect_by_key(language_predictions(spark, str(tmp_path)), "doc_id")
    assert (
        len(predictions) == len(docs)
        and {doc_id for doc_id, row in predictions.items() if row["held_out"]}
        == held_out_labels.keys()
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == lang
                for doc_id, lang in held_out_labels.items()
            ]
        )
        >= 0.98
    )


def test_saved_classifier_reproduces_predictions_on_unlabelled_corpus(spark, tmp_path):
    docs_df = create_labelled_df(
        spark,
        [
            (lang, generate_sentence(lang, seed))
            for lang in SYLLABLES
            for seed in range(20)
        ]
        + [(None, None)],
    )
    docs_df.write.parquet(f"{tmp_path}/labelled/documents.parquet")
    docs_df.drop("lang").write.parquet(f"{tmp_path}/plain/documents.parquet")
    expected = (
        language_predictions(spark, f"{tmp_path}/labelled", out=f"{tmp_path}/out")
        .drop("held_out")
        .collect()
    )
    actual = language_labels(
        spark, f"{tmp_path}/plain", f"{tmp_path}/out/classifier"
    ).collect()
    assert sorted(actual) == sorted(expected) and {row.lang_pred for row in actual} == {
        *SYLLABLES,
        "und",
    }
    with pytest.raises(FileNotFoundError, match="no language classifier"):
        language_labels(spark, f"{tmp_path}/plain", f"{tmp_path}/out")
