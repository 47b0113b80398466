"""Fit a class-balanced softmax head to convergence with Newton's method.

The stem's features are strongly correlated and vary widely in scale. MLlib's L-BFGS needs
hundreds of passes over them and still does not converge. A head has so few weights that the full
Hessian can be aggregated over the table instead, and Newton's method then needs about ten passes.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lumagrade.operators.heads import (
    FittedHead,
    build_design_matrix,
    partial_matrix_to_head,
    softmax_hessian,
    sum_over_training_folds,
)
from lumagrade.runtime import collect_at_most
from lumagrade.settings import N_GRADES

_MAX_WEIGHTS = 1000
_MAX_PASSES = 100


def fit_balanced_head(
    df: DataFrame, n_features: int, penalty: float, tolerance: float = 1e-7
) -> FittedHead:
    """Minimise the class-balanced mean cross-entropy plus ``penalty`` times the sum of squared weights.

    ``df`` must have ``label`` and ``features`` columns. Fitting stops when the predicted decrease
    from the next step is at most ``tolerance`` times the objective.
    """
    train_df = df.withColumn("fold", lit(0))
    return fit_fold_heads(train_df, 1, n_features, penalty, tolerance)[1]


def fit_fold_heads(
    df: DataFrame, n_folds: int, n_features: int, penalty: float, tolerance: float
) -> dict[int, FittedHead]:
    """Fit one head per fold as in ``fit_balanced_head``, holding out fold k for head k. All heads share each pass."""
    counts_df = df.groupBy("fold", "label").count()
    counts = collect_at_most(counts_df, n_folds * N_GRADES, "pairs of fold and class")
    solvers = {}
    for held_out_fold in range(1, n_folds + 1):
        class_counts = sum(
            (
                Counter({label: count})
                for fold, label, count in counts
                if fold != held_out_fold
            ),
            Counter(),
        )
        solvers[held_out_fold] = _NewtonSolver(
            class_counts, n_features, penalty, tolerance
        )

    for _ in range(_MAX_PASSES):
        derivative_fns = {
            fold: solver.derivatives
            for fold, solver in solvers.items()
            if not solver.converged
        }
        if not derivative_fns:
            return {fold: solver.result() for fold, solver in solvers.items()}
        for fold, totals in sum_over_training_folds(df, derivative_fns).items():
            solvers[fold].advance(totals)
    raise RuntimeError(f"the head has not converged after {_MAX_PASSES} passes")


class _NewtonSolver:
    """Newton solver for one head, stored as a matrix with one row per observed class and the bias column last."""

    def __init__(
        self,
        class_counts: Mapping[int, int],
        n_features: int,
        penalty: float,
        tolerance: float,
    ):
        if not class_counts:
            raise ValueError("there are no rows to train on")
        self._classes = sorted(class_counts)
        self._head = np.zeros((len(class_counts), n_features + 1))
        if self._head.size > _MAX_WEIGHTS:
            raise ValueError(
                f"a head of {self._head.size} weights has too large a Hessian; use fit_wide_head"
            )
        self._step = np.zeros_like(self._head)
        self._row_shares = np.array(
            [1 / (len(class_counts) * class_counts[label]) for label in self._classes]
        )
        self._ridge = np.tile([2 * penalty] * n_features + [0], len(class_counts))
        self._tolerance = tolerance
        self._objectives: list[float] = []
        self.converged = False

    def derivatives(self, batch: pa.Table) -> np.ndarray:
        """Compute a batch's partial loss, gradient and Hessian after the proposed step. Runs on executors."""
        head = self._head - self._step
        design_matrix = build_design_matrix(batch)
        is_target = batch["label"].to_numpy()[:, None] == self._classes
        sample_weights = is_target @ self._row_shares
        logits = design_matrix @ head.T
        log_probabilities = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        probabilities = np.exp(log_probabilities)
        gradient = ((probabilities - is_target).T * sample_weights) @ design_matrix
        hessian = softmax_hessian(probabilities, design_matrix, sample_weights)
        return np.r_[
            -sample_weights @ log_probabilities[is_target],
            gradient.ravel(),
            hessian.ravel(),
        ]

    def advance(self, totals: np.ndarray) -> None:
        """Accept the proposed step and compute the next, or halve it if the objective gets worse.

        ``totals`` is the sum of ``derivatives`` over all training rows.
        """
        (loss,), gradient, hessian = np.split(totals, [1, 1 + self._head.size])
        head = self._head - self._step
        objective = float(loss + self._ridge @ head.ravel() ** 2 / 2)
        if self._objectives and not objective <= self._objectives[-1]:
            self._step /= 2
            return
        self._head = head
        self._objectives.append(objective)
        gradient = gradient + self._ridge * head.ravel()
        hessian = hessian.reshape(head.size, head.size) + np.diag(self._ridge)
        # Softmax is invariant to adding a constant to every bias, so the Hessian is singular.
        self._step = np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0].reshape(
            head.shape
        )
        self.converged = (
            gradient @ self._step.ravel() / 2 <= self._tolerance * objective
        )

    def result(self) -> FittedHead:
        return FittedHead(
            partial_matrix_to_head(self._head, self._classes, N_GRADES),
            self._objectives,
        )
