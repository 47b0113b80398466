"""Tests for quality signals, the label model and its verdicts."""

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lumagrade.llm.quality_rules import RULES, fit_label_model, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

BASE_SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
EDGE_CASES = [
    "a#b *$%&|<>\nx\nx\r\nx\n \n \nx",
    "a a a a a",
    "a a a a a a",
    f"v w x y z {generate_text(1, 40)} v w x y z",
    f"v w x y z {generate_text(1, 39)} v w x y z",
    generate_text(2, 9),
    generate_text(2, 10),
]


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows() + list(enumerate(EDGE_CASES, 500)), []]
)
def test_base_signals_match_brute_force(spark, rows):
    verdicts = (
        apply_quality_rules(create_documents_df(spark, rows))
        .select("doc_id", *BASE_SIGNAL_COLUMNS, "base_failed", "kept")
        .collect()
    )
    expected_signals = [
        (doc_id, *brute_force.compute_base_signals(text)) for doc_id, text in rows
    ]
    assert Counter(row[:-1] for row in verdicts) == Counter(
        (*s, s[1] < 10 or 5 * s[5] > s[1]) for s in expected_signals
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_label_model_recovers_accuracies_from_votes_alone(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.92, 0.97, 0.98])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.3, 0.7])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    votes_df = spark.createDataFrame(
        pa.table({"votes": list(votes), "good": is_good[:, 0]})
    )

    model = fit_label_model(votes_df, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        [*accuracy_on_good, *accuracy_on_bad], abs=0.02
    )
    matches_label = (model.posterior(col("votes").cast("array<int>")) > 0.5) == col(
        "good"
    )
    assert (
        votes_df.filter(matches_label).count()
        > ((votes >= 0).all(axis=1) == is_good[:, 0]).sum() + 1000
    )


def test_rejects_junk_but_tolerates_single_rule_violation(spark):
    # The junk is synthetic: uppercase text with exclamation marks, and pipe-delimited menus with long entries.
    texts = [generate_text(seed, 80) for seed in range(100)] + [
        generate_text(100, 80).upper()
    ]
    texts += [generate_text(seed, 80).upper().replace(" ", "!!! ") for seed in range(6)]
    texts += [generate_text(seed, 80).replace(" ", "entry | ") for seed in range(6)]
    verdicts = (
        apply_quality_rules(create_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [True] * 101 + [False] * 12
    assert -1 in verdicts[100].votes


@pytest.fixture(scope="module")
def sample_verdicts(spark, learnable_tables):
    documents = pq.read_table(f"{learnable_tables}/documents.parquet")
    texts = dict(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))
    return (
        texts,
        apply_quality_rules(create_documents_df(spark, list(texts.items()))).toArrow(),
    )


def test_votes_and_verdicts_match_reference_implementation(sample_verdicts):
    _, verdicts = sample_verdicts
    vote_exprs = (
        f"CASE WHEN {rule.bad} THEN -1 WHEN n_words > 0 AND ({rule.good}) THEN 1 ELSE 0 END"
        for rule in RULES
    )
    votes = duckdb.from_arrow(verdicts).select(", ".join(vote_exprs)).fetchall()
    rows = verdicts.to_pylist()
    assert [tuple(row["votes"]) for row in rows] == votes

    pattern_counts = Counter(
        pattern
        for pattern, _ in {
            (pattern, row["family"])
            for pattern, row in zip(votes, rows)
            if not row["base_failed"]
        }
    )
    count_cap = (
        2
        * sorted(count for pattern, count in pattern_counts.items() if -1 in pattern)[
            -4:
        ][0]
    )
    pattern_counts = {
        pattern: min(count, count_cap) if -1 in pattern else count
        for pattern, count in pattern_counts.items()
    }
    class_priors = {1: 0.8, -1: 0.2}
    accuracies = {1: [0.95] * 10, -1: [0.5] * 10}

    def compute_posterior(label, pattern):
        def compute_joint_probability(label):
            return class_priors[label] * math.prod(
                accuracy if vote == label else 1 - accuracy
                for vote, accuracy in zip(pattern, accuracies[label])
                if vote
            )

        return compute_joint_probability(label) / (
            compute_joint_probability(1) + compute_joint_probability(-1)
        )

    for _ in range(200):
        soft_counts = {
            label: {
                pattern: count * compute_posterior(label, pattern)
                for pattern, count in pattern_counts.items()
            }
            for label in class_priors
        }
        for label, prior_accuracy in ((1, 0.9), (-1, 0.5)):
            total = sum(soft_counts[label].values())
            class_priors[label], prior_weight = (total + 1) / (
                sum(pattern_counts.values()) + 2
            ), 2 + total / 100
            for rule_index in range(10):
                n_correct, n_incorrect = (
                    sum(
                        count
                        for pattern, count in soft_counts[label].items()
                        if pattern[rule_index] == vote
                    )
                    for vote in (label, -label)
                )
                accuracies[label][rule_index] = (
                    n_correct + prior_weight * prior_accuracy
                ) / (n_correct + n_incorrect + prior_weight)
    assert [row["quality"] for row in rows] == pytest.approx(
        [compute_posterior(1, pattern) for pattern in votes], abs=1e-3
    )
    assert all(
        row["kept"] == (not row["base_failed"] and compute_posterior(1, pattern) >= 0.5)
        for pattern, row in zip(votes, rows)
    )


@pytest.mark.parametrize(
    ("base_failed", "n_edits"), [(True, 0), (True, 1), (False, 1), (False, 40)]
)
def test_verdicts_are_robust_to_heavily_duplicated_junk(
    spark, sample_verdicts, base_failed, n_edits
):
    texts, verdicts = sample_verdicts
    candidates = (
        row
        for row in verdicts.to_pylist()
        if row["base_failed"] == base_failed and 200 < row["n_words"] < 600
    )
    worst_text = texts[
        min(candidates, key=lambda row: (sum(row["votes"]), row["doc_id"]))["doc_id"]
    ]
    junk_rows = [
        (None, apply_random_edits(worst_text, seed, n_edits) if n_edits else worst_text)
        for seed in range(len(texts) // 2)
    ]
    result_df = apply_quality_rules(
        create_documents_df(spark, [*texts.items(), *junk_rows])
    ).filter("doc_id IS NOT NULL")
    baseline = set(zip(verdicts["doc_id"].to_pylist(), verdicts["kept"].to_pylist()))
    assert (
        len(baseline - set(map(tuple, result_df.select("doc_id", "kept").collect())))
        < len(texts) / 100
    )
    assert result_df.filter("NOT kept AND NOT base_failed").count() > len(texts) / 20
