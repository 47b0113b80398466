"""Linear heads on frozen ``features``: inference, evaluation and training data statistics."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from lumagrade.functions.scores import argmax, cross_entropy, linear_logits
from lumagrade.networks.layers import Weights
from lumagrade.operators.epochs import Scores
from lumagrade.operators.metrics import accuracy
from lumagrade.operators.sums import sum_over
from lumagrade.runtime import ship_package

# Bias for classes with no training rows, which forces their probability to 0.
_MASKED_LOGIT = -1e30
_MIN_STD = 1e-3
# Added to each covariance eigenvalue of the standardised features to keep the whitening scale factors bounded.
_WHITENING_RIDGE = 0.01


class FittedHead(NamedTuple):
    """A linear head in checkpoint format and its objective history: the initial value, then one per iteration."""

    weights: Weights
    objectives: list[float]


def head_logits(weights: Weights, features_col: str = "features") -> Column:
    """Apply the ``fc`` head to a features column and return the logits."""
    return linear_logits(features_col, weights["fc.weight"], weights["fc.bias"])


def head_to_matrix(weights: Weights) -> np.ndarray:
    """Convert a head to a matrix with one row per logit and the bias in the last column."""
    return np.c_[weights["fc.weight"], weights["fc.bias"]].astype(np.float64)


def matrix_to_head(matrix: np.ndarray) -> Weights:
    """Convert a matrix to head weights; the inverse of ``head_to_matrix``."""
    return {
        "fc.weight": np.float32(matrix[:, :-1]),
        "fc.bias": np.float32(matrix[:, -1]),
    }


def partial_matrix_to_head(
    matrix: np.ndarray, classes: Sequence[int], n_classes: int
) -> Weights:
    """Like ``matrix_to_head``, for a matrix with rows only for ``classes``. Other classes are never predicted."""
    full_matrix = np.zeros((n_classes, matrix.shape[1]))
    full_matrix[:, -1] = _MASKED_LOGIT
    full_matrix[classes] = matrix
    return matrix_to_head(full_matrix)


def init_head(n_features: int, n_logits: int) -> Weights:
    """Return a zero-initialised head, which gives all classes equal probability."""
    return matrix_to_head(np.zeros((n_logits, n_features + 1)))


def build_design_matrix(table: pa.Table) -> np.ndarray:
    """Convert ``features`` to a matrix and append an intercept column of ones. Runs on executors."""
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return np.c_[features, np.ones(len(table))]


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list of doubles per row. Runs on executors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.asarray(matrix, np.float64).ravel())


def softmax_hessian(
    probabilities: np.ndarray, inputs: np.ndarray, row_weights: np.ndarray
) -> np.ndarray:
    """Compute the Hessian of a batch's cross-entropy, weighted by ``row_weights``. Runs on executors."""
    n_rows, n_classes = probabilities.shape
    # A row's Hessian is the Kronecker product of diag(p) - p p' and x x'.
    class_inputs = (probabilities[:, :, None] * inputs[:, None, :]).reshape(n_rows, -1)
    block_diagonal_mask = np.kron(
        np.eye(n_classes), np.ones((inputs.shape[1], inputs.shape[1]))
    )
    weighted = class_inputs.T * row_weights
    return (
        block_diagonal_mask * np.tile(weighted @ inputs, n_classes)
        - weighted @ class_inputs
    )


def compute_binary_losses(df: DataFrame, heads: np.ndarray) -> np.ndarray:
    """Compute the mean binary cross-entropy against ``label`` for each row of ``heads`` (bias last) in one pass."""

    def sum_batch_losses(batch: pa.RecordBatch) -> np.ndarray:
        logits = build_design_matrix(pa.table(batch)) @ heads.T
        return np.r_[
            len(batch),
            np.logaddexp(0, logits).sum(axis=0) - batch["label"].to_numpy() @ logits,
        ]

    sums = sum_over(df.select("label", "features"), sum_batch_losses)
    return sums[1:] / sums[0]


def evaluate_head(df: DataFrame, weights: Weights) -> Scores:
    """Compute a head's mean cross-entropy and accuracy against ``label``."""
    scored_df = df.select("label", head_logits(weights).alias("logits")).withColumn(
        "prediction", argmax("logits")
    )
    loss = cross_entropy("logits", "label", len(weights["fc.bias"]))
    return Scores(*scored_df.agg(avg(loss), accuracy("label")).first())


def sum_over_training_folds(
    df: DataFrame, funcs: Mapping[int, Callable[[pa.Table], np.ndarray]]
) -> dict[int, np.ndarray]:
    """Sum each fold's function over the rows of all other folds in one pass, pre-aggregating within partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for fold, func in funcs.items():
                if train_rows := pa.table(batch).filter(
                    pc.not_equal(batch["fold"], fold)
                ):
                    sums[fold] = sums.get(fold, 0) + func(train_rows).ravel()
        for fold, values in sums.items():
            yield pa.record_batch(
                {
                    "fold": [fold] * len(values),
                    "entry": np.arange(len(values)),
                    "value": values,
                }
            )

    ship_package(df.sparkSession)
    partials_df = df.select("fold", "label", "features").mapInArrow(
        sum_partition, "fold bigint, entry bigint, value double"
    )
    totals = (
        partials_df.groupBy("fold", "entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("entry")
    )
    if len(totals["fold"].unique()) < len(funcs):
        raise ValueError("there are no rows to train on")
    return {
        fold: totals["value"].filter(pc.equal(totals["fold"], fold)).to_numpy()
        for fold in funcs
    }


def compute_whitening_matrices(
    df: DataFrame, folds: Iterable[int]
) -> list[list[list[float]]]:
    """For each fold, compute the matrix that centres and approximately decorrelates the other folds' design matrix.

    Gradient descent converges much faster on whitened inputs. The matrix is rounded to float32, so that it
    does not depend on summation order.
    """

    def compute_gram_matrix(table: pa.Table) -> np.ndarray:
        return build_design_matrix(table).T @ build_design_matrix(table)

    return [
        _whitening_from_sums(sums)
        for sums in sum_over_training_folds(
            df, dict.fromkeys(folds, compute_gram_matrix)
        ).values()
    ]


def _whitening_from_sums(sums: np.ndarray) -> list[list[float]]:
    moments = sums.reshape(round(len(sums) ** 0.5), -1) / sums[-1]
    mean = moments[-1, :-1]
    covariance = moments[:-1, :-1] - np.outer(mean, mean)
    std = np.sqrt(np.maximum(covariance.diagonal(), _MIN_STD**2))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(std, std))
    matrix = np.eye(len(moments))
    matrix[:-1, :-1] = (
        eigenvectors
        / np.sqrt(eigenvalues + _WHITENING_RIDGE)
        @ eigenvectors.T
        / std[:, None]
    )
    matrix[-1, :-1] = -mean @ matrix[:-1, :-1]
    return np.float32(matrix).tolist()
