"""Logistic regression on hashed n-grams of token sequences, which needs no word vectors.

A row's *terms* are its unigrams and bigrams. Feature hashing maps them to a sparse vector, so the model
size is fixed regardless of the number of distinct bigrams, and no vocabulary has to be built or joined.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, ln, transform

from lumagrade.functions.scores import sigmoid, threshold
from lumagrade.operators.heads import to_list_array
from lumagrade.operators.labels import count_by_class
from lumagrade.operators.quasi_newton import minimise
from lumagrade.operators.sums import loss_and_gradient
from lumagrade.runtime import ship_package
from lumagrade.sources.checkpoints import reload_checkpoint, save_checkpoint
from lumagrade.sources.outputs import Version

# Nearly all terms in hash collisions are so rare that regularisation would keep their own weights near 0 anyway.
N_WEIGHTS = 1 << 20

# A bigram is packed into one long, with its first word in the high 32 bits. Bigrams never include or span padding.
_BIGRAMS_EXPR = "transform(tokens, (token, i) -> if(get(tokens, i - 1) * token > 0, get(tokens, i - 1) << 32 | token, 0L))"
_TERMS_EXPR = f"array_remove(concat(tokens, {_BIGRAMS_EXPR}), 0L)"
_MAX_BROADCAST_BYTES = 512 << 20
# Training stops when the decrease predicted by the scaled gradient is below this fraction of the objective.
_TOLERANCE = 1e-6
# Expected curvature of the loss near the minimum, as a fraction of its initial curvature.
_CURVATURE_FACTOR = 0.25


@dataclass(frozen=True)
class WordOrderModel:
    """A logistic regression model with one weight per hashed term and a bias."""

    weights: np.ndarray
    bias: float

    def save(self, spark: SparkSession, path: str, metadata: dict) -> Version:
        """Publish the model as the next checkpoint at ``path``."""
        tensors = {
            "fc.weight": np.float32(self.weights[None]),
            "fc.bias": np.float32([self.bias]),
        }
        return save_checkpoint(spark, path, tensors, facts=metadata)

    @classmethod
    def load(cls, spark: SparkSession, version: Version) -> "WordOrderModel":
        """Load a checkpoint written by ``save``, or a legacy MLlib pipeline from an earlier release."""
        if "checkpoint_name" not in version.facts:
            regression = PipelineModel.load(version.folder).stages[-1]
            return cls(regression.coefficients.toArray(), regression.intercept)
        tensors = reload_checkpoint(spark, version.folder)
        return cls(tensors["fc.weight"][0], float(tensors["fc.bias"][0]))


def fit_word_order_model(
    rows: DataFrame,
    penalty: float,
    n_weights: int = N_WEIGHTS,
    max_iterations: int = 500,
) -> tuple[WordOrderModel, list[float]]:
    """Minimise the mean binary cross-entropy plus ``penalty`` times the sum of squared weights, excluding the bias.

    ``rows`` must have valid ``tokens`` and a ``label`` of 0 or 1. Every occurrence of a term is counted.
    Returns the model and the objective value at each iteration.

    Each pass collects four bytes per weight to the driver. Counts are centred and each weight is preconditioned by
    its expected curvature, including the penalty, so the number of passes does not grow with the row count.
    """
    if not (class_counts := count_by_class(rows, "label")):
        raise ValueError("there are no rows to train on")
    if len(class_counts) == 1:
        return WordOrderModel(
            np.zeros(n_weights), math.inf if 1 in class_counts else -math.inf
        ), [0.0]
    n_rows = sum(class_counts.values())
    prior_log_odds = math.log(class_counts[1] / class_counts[0])
    hashed_df = rows.select(
        _hash_term_indices(n_weights).alias("places"), "label"
    ).persist()

    def build_model(params: np.ndarray) -> WordOrderModel:
        unscaled = params * scales
        return WordOrderModel(
            unscaled[:-1], float(prior_log_odds + unscaled[-1] - unscaled[:-1] @ means)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        broadcast_model = rows.sparkSession.sparkContext.broadcast(model)
        try:
            loss, gradient = loss_and_gradient(
                hashed_df, partial(_losses, broadcast_model)
            )
        finally:
            broadcast_model.destroy()
        gradient /= n_rows
        gradient[:-1] += 2 * penalty * model.weights - gradient[-1] * means
        return (
            float(loss / n_rows + penalty * model.weights @ model.weights),
            gradient * scales,
        )

    def has_converged(value: float, gradient: np.ndarray) -> bool:
        return gradient @ gradient / 2 <= _TOLERANCE * value

    try:
        means = (
            loss_and_gradient(hashed_df, partial(_count_term_occurrences, n_weights))[1]
            / n_rows
        )
        curvature = _CURVATURE_FACTOR * class_counts[0] * class_counts[1] / n_rows**2
        scales = (
            np.append(
                curvature * np.maximum(means, 1 / n_rows) + 2 * penalty, curvature
            )
            ** -0.5
        )
        params, objective_history = minimise(
            objective, np.zeros(n_weights + 1), max_iterations, has_converged
        )
    finally:
        hashed_df.unpersist()
    return build_model(params), objective_history


def with_word_order_predictions(rows: DataFrame, model: WordOrderModel) -> DataFrame:
    """Replace valid ``tokens`` with the ``probability`` of label 1 and a ``prediction``, which is 1 above 0.5."""
    probability = per_model_probabilities(rows.sparkSession, [model])[0]
    scored_df = rows.select(
        *rows.drop("tokens").columns, probability.alias("probability")
    )
    return scored_df.withColumn("prediction", threshold(col("probability")))


def per_model_probabilities(
    spark: SparkSession, models: Sequence[WordOrderModel]
) -> Column:
    """Return an array column with each model's probability of label 1 for valid ``tokens``.

    All models must have the same number of weights. Each row is hashed once for all models and needs one
    lookup per term, whereas MLlib would scan all of a sparse model's weights for every row.
    """
    n_weights = len(models[0].weights)
    if 8 * n_weights * len(models) > _MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(models)} models of {n_weights} weights are too large to send to every task"
        )
    broadcast_weights = spark.sparkContext.broadcast(
        np.column_stack([model.weights for model in models])
    )
    biases = np.array([model.bias for model in models])

    @arrow_udf("array<double>")
    def logits(term_indices: pa.Array) -> pa.Array:
        row_indices = np.repeat(
            np.arange(len(term_indices)), term_indices.value_lengths()
        )
        term_weights = broadcast_weights.value.take(
            term_indices.flatten().to_numpy(), axis=0
        )
        return to_list_array(
            np.column_stack(
                [
                    np.bincount(row_indices, weights, len(term_indices))
                    for weights in term_weights.T
                ]
            )
            + biases
        )

    ship_package(spark)
    return transform(logits(_hash_term_indices(n_weights)), sigmoid)


def term_log_odds(rows: DataFrame) -> DataFrame:
    """Count the rows of each label that contain each term, keyed by ``word`` and ``next_word`` (null for unigrams).

    ``rows`` must have valid ``tokens`` and a ``label`` of 0 or 1. ``log_odds_ratio`` compares the term's odds
    in positive rows with its odds in negative rows, smoothed by adding 0.5 to every count.
    """

    def log_odds(count_col: str, n_rows: int) -> Column:
        return ln((col(count_col) + 0.5) / (n_rows - col(count_col) + 0.5))

    class_counts = count_by_class(rows, "label")
    terms_df = rows.selectExpr(
        "label", f"explode(array_distinct({_TERMS_EXPR})) AS term"
    )
    counts_df = terms_df.groupBy("term").agg(
        F.sum("label").alias("n_positive"), expr("sum(1 - label) AS n_negative")
    )
    log_odds_ratio = log_odds("n_positive", class_counts.get(1, 0)) - log_odds(
        "n_negative", class_counts.get(0, 0)
    )
    return counts_df.select(
        expr("if(term >> 32 = 0, term, term >> 32) AS word"),
        expr(f"if(term >> 32 = 0, NULL, term % {1 << 32}) AS next_word"),
        "n_positive",
        "n_negative",
        log_odds_ratio.alias("log_odds_ratio"),
    )


def _hash_term_indices(n_weights: int) -> Column:
    """Map each of a row's terms to a weight index, using the same ``hash`` that ``HashingTF`` applies to numbers."""
    return expr(f"transform({_TERMS_EXPR}, term -> pmod(hash(term), {n_weights}))")


def _count_term_occurrences(n_weights: int, rows: pa.RecordBatch) -> np.ndarray:
    """Return a zero loss followed by the occurrence count of each weight index. Runs on executors."""
    return np.bincount(rows["places"].flatten().to_numpy() + 1, minlength=n_weights + 1)


def _losses(shared: Broadcast, rows: pa.RecordBatch) -> np.ndarray:
    """Return the summed cross-entropy followed by its gradient, with the bias last. Runs on executors."""
    model = shared.value
    labels = rows["label"].to_numpy()
    lengths = rows["places"].value_lengths().to_numpy()
    term_indices = rows["places"].flatten().to_numpy().astype(np.intp)
    row_indices = np.repeat(np.arange(len(rows)), lengths)
    logits = (
        np.bincount(row_indices, model.weights.take(term_indices), len(rows))
        + model.bias
    )
    errors = (1 + np.tanh(logits / 2)) / 2 - labels
    totals = np.bincount(
        term_indices + 1, errors.take(row_indices), len(model.weights) + 2
    ).astype(np.float64, copy=False)
    totals[0], totals[-1] = (
        np.sum(np.logaddexp(0, logits) - labels * logits),
        errors.sum(),
    )
    return totals
