"""Tests for the Kneser-Ney language model and the perplexity classifier."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from lumagrade.llm.arrays import WordSpans
from lumagrade.llm.kneser_ney import Vocabulary, train_language_model
from lumagrade.llm.perplexity import (
    classify_by_perplexity,
    perplexities,
    short_reference_text,
)
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text


def generate_markov_text(seed: int, alphabet: str = "ab") -> str:
    """Generate synthetic text from a Markov chain with only a few successors per word."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(80):
        state = (state * 7 + rng.choice([1, 1, 2, 3, 5, 8][: 2 * len(alphabet)])) % 101
        words.append(f"{alphabet}{state}")
    return " ".join(words)


@pytest.mark.parametrize(("order", "least_count"), [(2, 1), (3, 1), (3, 3), (4, 2)])
def test_sharded_scores_match_recursive_reference_model(spark, order, least_count):
    texts = (
        [generate_markov_text(seed) for seed in range(20)]
        + [generate_text(seed, 150) for seed in range(20)]
        + [None, ""]
    )
    word_counts = Counter(
        word for text in texts for word in brute_force.split_words(text)
    )
    vocabulary = set(word_counts)
    n_indexed_words = sum(count >= least_count for count in word_counts.values())
    reference_model = brute_force.KneserNey(texts, order, vocabulary)
    assert sum(
        reference_model.chance(("",) * (order - 1), word)
        for word in [*vocabulary, "", None]
    ) == pytest.approx(1)

    model = train_language_model(
        create_documents_df(spark, list(enumerate(texts))), order, n_indexed_words + 2
    )
    rows = list(
        enumerate(
            [text for _, text in make_edge_case_rows()]
            + [generate_markov_text(99), "ab1 ab8 " * 20_000]
        )
    )
    scored_df = perplexities(create_documents_df(spark, rows), model, shard_size=300)
    expected = {doc_id: reference_model.perplexity(text) or -1 for doc_id, text in rows}
    assert {
        row.doc_id: row.perplexity for row in scored_df.fillna(-1).collect()
    } == pytest.approx(expected, rel=1e-5)


def test_model_retains_rare_training_words(spark):
    texts = [
        " ".join(f"w{n}" for n in range(start, start + 1000))
        for start in range(0, 70_000, 1000)
    ]
    reference_model = brute_force.KneserNey(
        texts, 3, {word for text in texts for word in brute_force.split_words(text)}
    )
    model = train_language_model(create_documents_df(spark, list(enumerate(texts))))
    rows = list(
        enumerate(
            [texts[0], " ".join(reversed(texts[1].split())), generate_text(0, 50)]
        )
    )
    actual = {
        row.doc_id: row.perplexity
        for row in perplexities(create_documents_df(spark, rows), model).collect()
    }
    assert actual == pytest.approx(
        {doc_id: reference_model.perplexity(text) for doc_id, text in rows}, rel=1e-5
    )


def test_multi_pass_scoring_preserves_row_scores_without_indexed_words(spark):
    texts = [generate_markov_text(seed) for seed in range(20)] + [
        generate_text(seed, 150) for seed in range(20)
    ]
    rows = make_edge_case_rows()
    reference_model = brute_force.KneserNey(
        texts, 3, {word for text in texts for word in brute_force.split_words(text)}
    )
    model = train_language_model(
        create_documents_df(spark, list(enumerate(texts))),
        vocabulary_size=2,
        shard_size=100,
    )
    docs_df = create_documents_df(
        spark, rows, [f"{index:03}" for index in range(len(rows))]
    )
    scored_rows = (
        perplexities(docs_df, model, carried=("lang",), shard_size=300)
        .orderBy("lang")
        .fillna(-1)
        .collect()
    )
    expected = [reference_model.perplexity(text) or -1 for _, text in rows]
    assert [row.perplexity for row in scored_rows] == pytest.approx(expected, rel=1e-5)


def test_rejects_shuffled_text_and_keeps_unseen_clean_text_in_every_language(spark):
    def create_corpus_df(seeds, transform=lambda text: text):
        languages = {"ab": "plain", "xyz": None}
        rows = [
            (seed, transform(generate_markov_text(seed, alphabet)))
            for alphabet in languages
            for seed in seeds
        ]
        return create_documents_df(
            spark, rows, [lang for lang in languages.values() for _ in seeds]
        )

    def shuffle_words(text):
        return " ".join(random.Random(0).sample(text.split(), 80))

    docs_df = create_corpus_df(range(1000, 1090)).union(
        create_corpus_df(range(2000, 2010), shuffle_words)
    )
    short_oov_df = create_documents_df(spark, [(0, "ab1 ab8 Quux")], ["plain"])
    predictions = (
        classify_by_perplexity(
            short_oov_df.union(docs_df), create_corpus_df(range(500))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert predictions.pop(0).kept
    assert not any(row.kept for row in predictions if row.doc_id >= 2000)
    assert sum(row.kept for row in predictions) >= 0.93 * 180
    thresholds = {row.lang: row.threshold for row in predictions}
    assert thresholds["plain"] < thresholds[None]


def test_high_junk_ratio_does_not_inflate_language_threshold(spark):
    # The junk is synthetic: either copies of one text or the same number of distinct texts.
    junk_seeds = {
        "copied": [0] * 30,
        "varied": range(30),
        "scarce": [0] * 30,
        "untrusted": [0] * 30,
    }
    clean_rows = [(seed, generate_markov_text(seed)) for seed in range(1000, 1060)]
    rows = [
        row
        for seeds in junk_seeds.values()
        for row in clean_rows
        + [(n, generate_text(seed, 80)) for n, seed in enumerate(seeds)]
    ]
    docs_df = create_documents_df(
        spark, rows, [lang for lang in junk_seeds for _ in range(90)]
    )
    languages = ["copied"] * 400 + ["varied"] * 400 + ["scarce"] * 30
    trusted_df = create_documents_df(
        spark, [(seed, generate_markov_text(seed)) for seed in range(830)], languages
    )
    predictions = classify_by_perplexity(docs_df, trusted_df).collect()
    assert Counter(
        row.lang for row in predictions if row.doc_id < 1000 and not row.kept
    ) == dict.fromkeys(junk_seeds, 30)
    assert Counter(
        row.lang for row in predictions if row.doc_id >= 1000 and row.kept
    ) == dict.fromkeys(junk_seeds, 60)


def test_thresholds_match_formula_for_any_held_out_size_and_reject_junk_of_any_length(
    spark,
):
    held_out_sizes = {"none": 0, "five": 5, "nineteen": 19, "plenty": 200}
    pool_df = create_documents_df(
        spark, [(seed, generate_markov_text(seed)) for seed in range(3000)]
    ).orderBy("doc_id")
    pool_df = pool_df.select(
        "text",
        short_reference_text().alias("short"),
        expr("pmod(xxhash64(text), 100) < 10 AS held_out"),
    )
    held_out_rows = pool_df.where("held_out").take(sum(held_out_sizes.values()))
    train_texts = [row.text for row in pool_df.where("NOT held_out").take(400)]
    languages = list(Counter(held_out_sizes).elements())
    trusted_df = create_documents_df(
        spark,
        list(enumerate([row.text for row in held_out_rows] + train_texts)),
        languages + ["plenty"] * 400,
    )

    # One third of each language is synthetic junk: distinct texts of at least ten words.
    rows = [(n, generate_markov_text(5000 + n)) for n in range(60)] + [
        (-1 - n, generate_text(n, 10 + n * n // 9)) for n in range(30)
    ]
    predictions = classify_by_perplexity(
        create_documents_df(
            spark, rows * 4, [lang for lang in held_out_sizes for _ in rows]
        ),
        trusted_df,
    ).collect()
    assert len(predictions) == 360 and all(
        row.kept == (row.doc_id >= 0) for row in predictions
    )

    reference_model = brute_force.KneserNey(
        train_texts, 3, {word for text in train_texts for word in text.split()}
    )

    def compute_cutoff_and_margin(calibration_rows):
        full_scores, short_scores = (
            np.ceil(
                200
                * np.log(
                    [reference_model.perplexity(row[n]) for row in calibration_rows]
                )
            )
            / 200
            for n in (0, 1)
        )
        cutoff = np.quantile(full_scores, 0.99) + np.log(2)
        excess_loss = (short_scores - cutoff) * [
            len(row.short.split()) + 1 for row in calibration_rows
        ]
        return np.array([cutoff, np.quantile(np.ceil(excess_loss.clip(0)), 0.99)])

    pooled_params = compute_cutoff_and_margin(held_out_rows)
    for lang, size in held_out_sizes.items():
        lang_params = compute_cutoff_and_margin(
            [row for row, row_lang in zip(held_out_rows, languages) if row_lang == lang]
            or held_out_rows
        )
        cutoff, margin = (size * lang_params + 2 * pooled_params) / (size + 2)
        thresholds = {
            row.n_words: row.threshold for row in predictions if row.lang == lang
        }
        assert thresholds == pytest.approx(
            {n: np.exp(cutoff + margin / (n + 1)) for n in thresholds}, rel=0.01
        )


def test_rejects_ten_random_words_in_every_sample_language(spark, learnable_tables):
    docs_df, labels_df = (
        spark.read.parquet(f"{learnable_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    languages = [row.lang for row in docs_df.select("lang").distinct().collect()] + [
        "new"
    ]
    rng = random.Random(0)
    junk_rows = [
        (n, " ".join("".join(rng.choices("bcdfgxyz", k=7)) for _ in range(10)))
        for n in range(len(languages))
    ]
    predictions_df = classify_by_perplexity(
        create_documents_df(spark, junk_rows, languages),
        docs_df.join(labels_df.where("quality = 1"), "doc_id"),
    )
    assert [row for row in predictions_df.collect() if row.kept] == []


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_empty_training_set_rejects_only_documents_without_words(spark, rows):
    predictions_df = classify_by_perplexity(
        create_documents_df(spark, rows), create_documents_df(spark, [])
    )
    expected = Counter(
        (doc_id, bool(brute_force.split_words(text))) for doc_id, text in rows
    )
    assert (
        Counter((row.doc_id, row.kept) for row in predictions_df.collect()) == expected
    )


def test_vocabulary_uses_fast_path_for_common_words_and_index_lookup_for_others(
    monkeypatch,
):
    text = pa.array([" ".join(f"word{n}" * (1 + n % 3) for n in range(6000))])
    hashes = WordSpans(text).values.view(np.int64)
    lookup_sizes = []
    original_get_indexer = pd.Index.get_indexer
    monkeypatch.setattr(
        pd.Index,
        "get_indexer",
        lambda index, keys: lookup_sizes.append(len(keys))
        or original_get_indexer(index, keys),
    )
    windows, positions, _ = Vocabulary(
        hashes[:5000], np.ones(5000, int), 1000, 6000
    ).grams(text, 2)
    assert windows[-1, positions].tolist() == [
        *range(2, 5002),
        *(hashes[5000:] | np.int64(-(1 << 63))),
        1,
    ]
    assert 1000 < sum(lookup_sizes) < 1300
