"""Score document quality with weak supervision: heuristic rules vote, and are weighted based on their agreement.

Signals, votes and predictions are Spark expressions. Expectation-maximisation (Dawid and Skene, 1979)
needs only the document count per vote pattern, regardless of corpus size.

The model has a single class for bad documents. One very frequent type of low-quality text would dominate it and
let all other types pass. To prevent this, the fit counts duplicates once and caps the weight of the most frequent
patterns with a negative vote.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    concat_ws,
    every,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
)

from lumagrade.functions.scores import sigmoid
from lumagrade.llm.corpus import row_key, stored
from lumagrade.runtime import collect_at_most, ensure_parallelism

_WINDOW_WORDS = 5
_MAX_PATTERNS = 3**12
_MAX_ITERATIONS = 200
# Means of the Beta priors on rule accuracy. Rules are correlated, which the model does not capture, so the prior
# weight scales with the class size. This keeps accuracies away from 0 and 1 regardless of corpus size.
_PRIOR_ON_GOOD, _PRIOR_ON_BAD = 0.9, 0.5
_PRIOR_SHARE = 0.01
# Among patterns with a negative vote, counts are capped at twice the count of the pattern at this rank.
_CAPPING_RANK = 4


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the ``compute_text_signals`` columns. The rule abstains if neither matches."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return -1 for bad, 1 for good, or 0 to abstain."""
        return F.expr(
            f"tinyint(CASE WHEN {self.bad} THEN -1 WHEN n_words > 0 AND ({self.good}) THEN 1 ELSE 0 END)"
        )


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 15 * n_words",
    ),
    Rule("symbols", "n_symbols <= 0.05 * n_words", "n_symbols > 0.25 * n_words"),
    Rule("punctuation", "n_marks <= 0.1 * word_chars", "n_marks > 0.2 * word_chars"),
    Rule("capitals", "n_capitals <= 0.2 * word_chars", "n_capitals > 0.5 * word_chars"),
    Rule(
        "real_words", "n_letterless <= 0.1 * n_words", "n_letterless > 0.35 * n_words"
    ),
    Rule(
        "function_words",
        "n_short_words >= 0.15 * n_words",
        "n_words >= 20 AND n_short_words < 0.05 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct >= 0.4 * least(n_words, 1000)",
        "n_distinct < 0.25 * least(n_words, 1000)",
    ),
    Rule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for index, (sensitivity, specificity) in enumerate(
            zip(self.accuracy_on_good, self.accuracy_on_bad)
        ):
            log_likelihood_ratios = lit(
                [
                    math.log((1 - sensitivity) / specificity),
                    0.0,
                    math.log(sensitivity / (1 - specificity)),
                ]
            )
            log_odds += log_likelihood_ratios[votes[index] + 1]
        return sigmoid(log_odds)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_quality: float = 0.5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Return each row's text signals, rule ``votes``, posterior ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than ``min_words`` words or with more than ``max_repeat_percent``
    percent of their words in repeated phrases. Other texts are kept if their quality is at least ``min_quality``,
    so a document can fail a rule or two and still be kept.

    Rule accuracies are fitted only on texts that are not ``base_failed``. Duplicates and near-duplicates with
    the same ``family`` and votes count once in the fit, but every duplicate row is still scored.

    A null text has no words and fails; long texts are not truncated. The ``min_quality`` threshold is inclusive,
    and ids do not affect the result. Other columns are ignored, and empty input produces empty output.
    """
    voted = stored(
        compute_text_signals(docs).withColumn(
            "votes", array(*(rule.vote() for rule in rules))
        )
    )
    base_failed = F.expr(
        f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    deduplicated = voted.groupBy("votes", "family").agg(
        every(base_failed).alias("base_failed")
    )
    quality = fit_label_model(
        deduplicated.filter("NOT base_failed"), len(rules)
    ).posterior(col("votes"))
    scored = voted.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_quality)
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and text statistics for each row. Words are split on ASCII whitespace.

    - Words: ``n_words``, ``n_distinct``, ``n_letterless``, ``n_short_words`` (one to three letters),
      and ``n_repeat_words`` (covered by a repeated word 5-gram, including its first occurrence).
    - Characters: ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_marks``
      (Unicode punctuation and symbols).
    - Non-blank lines: ``n_lines`` and ``n_dup_lines`` (duplicates of an earlier line).
    - ``family``: the MinHash of the word 5-grams, shared by exact duplicates and most near-duplicates.
    """

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    texts = docs.select(
        F.expr("bigint(doc_id) AS doc_id"),
        row_key(),
        F.expr("coalesce(string(text), '') AS text"),
    )
    lines = F.filter(
        split("text", "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    tokenized = ensure_parallelism(texts).withColumns(
        {"words": regexp_extract_all("text", lit(r"\S+"), 0), "lines": lines}
    )
    signals = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("n_repeat_words"),
        "n_lines": size("lines"),
        "n_distinct": size(array_distinct("words")),
        "n_letterless": count_matches(r"(?<!\S)[^\s\p{L}]++(?!\S)"),
        "n_short_words": count_matches(r"(?<!\S)\p{L}{1,3}+(?!\S)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_marks": count_matches(r"[\p{P}\p{S}]"),
    }
    count_columns = (count.cast("long").alias(name) for name, count in signals.items())
    return _with_repeat_words(tokenized).select(
        "doc_id", "row_key", *count_columns, "family"
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` and ``family``. N-grams are sorted to find duplicates unless all hashes are distinct."""
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(_WINDOW_WORDS))
    all_distinct = "size(array_distinct(hashes)) = size(starts)"
    ngrams = f"transform(starts, i -> struct(concat_ws(' ', {ngram_words}) AS phrase, i AS start))"
    is_duplicate = (
        "w.phrase IN (get(windows, k - 1).phrase, get(windows, k + 1).phrase)"
    )
    newly_covered = f"transform(repeats, (start, k) -> least(start - get(repeats, k - 1), {_WINDOW_WORDS}))"
    column_exprs = {
        "starts": f"if(size(words) < {_WINDOW_WORDS}, array(), sequence(0, size(words) - {_WINDOW_WORDS}))",
        "hashes": f"transform(starts, i -> xxhash64({ngram_words}))",
        "family": "coalesce(array_min(hashes), xxhash64(words))",
        "windows": f"if({all_distinct}, array(), sort_array({ngrams}))",
        "repeats": f"sort_array(filter(windows, (w, k) -> {is_duplicate}).start)",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df


def fit_label_model(df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from the ``votes`` column alone, without ground-truth labels."""
    patterns = sorted(
        collect_at_most(df.groupBy("votes").count(), _MAX_PATTERNS, "patterns of votes")
    )
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_rules)
    counts = np.array([count for _, count in patterns], float)
    positive_votes = (votes > 0).astype(float)
    negative_votes = (votes < 0).astype(float)
    has_negative_vote = negative_votes.any(axis=1)
    cap = 2 * np.sort(counts[has_negative_vote])[-_CAPPING_RANK:].min(initial=np.inf)
    counts[has_negative_vote] = counts[has_negative_vote].clip(max=cap)

    def estimate_accuracies(
        weights: np.ndarray, correct_votes: np.ndarray, prior: float
    ) -> np.ndarray:
        prior_weight = 2 + _PRIOR_SHARE * weights.sum()
        return (weights @ correct_votes + prior_weight * prior) / (
            weights @ (positive_votes + negative_votes) + prior_weight
        )

    good_share = 0.8
    sensitivity = np.full(n_rules, 0.95)
    specificity = np.full(n_rules, 0.5)
    for _ in range(_MAX_ITERATIONS):
        joint_good = good_share * np.exp(
            positive_votes @ np.log(sensitivity)
            + negative_votes @ np.log1p(-sensitivity)
        )
        joint_bad = (1 - good_share) * np.exp(
            negative_votes @ np.log(specificity)
            + positive_votes @ np.log1p(-specificity)
        )
        good_counts = counts * joint_good / (joint_good + joint_bad)
        bad_counts = counts - good_counts

        previous_params = np.r_[good_share, sensitivity, specificity]
        good_share = (good_counts.sum() + 1) / (counts.sum() + 2)
        sensitivity = estimate_accuracies(good_counts, positive_votes, _PRIOR_ON_GOOD)
        specificity = estimate_accuracies(bad_counts, negative_votes, _PRIOR_ON_BAD)
        if np.allclose(previous_params, np.r_[good_share, sensitivity, specificity]):
            break
    return LabelModel(
        float(good_share), tuple(sensitivity.tolist()), tuple(specificity.tolist())
    )
