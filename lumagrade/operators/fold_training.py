"""Train a binary head per cross-validation fold. All folds share a single pass over the data per epoch."""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, explode, expr, lit, when

from lumagrade.functions.scores import binary_cross_entropy, sigmoid, threshold
from lumagrade.networks.layers import Weights
from lumagrade.operators.descent import (
    Matrix,
    TrainedEpoch,
    descend,
    whole_batch_rounds,
)
from lumagrade.operators.epochs import Schedule, Scores, TrainingRun
from lumagrade.operators.heads import (
    build_design_matrix,
    head_logits,
    head_to_matrix,
    matrix_to_head,
    init_head,
    sum_over_training_folds,
)
from lumagrade.operators.metrics import class_outcomes, macro_f1
from lumagrade.operators.ordering import RandomOrder
from lumagrade.runtime import collect_at_most
from lumagrade.sources.outputs import RunFolder


def out_of_fold_logits(heads: Mapping[int, Weights]) -> Column:
    """Return each row's logits from the head for its ``fold``, which was not trained on that row."""
    return coalesce(
        *(when(col("fold") == fold, head_logits(head)) for fold, head in heads.items())
    )


def train_binary_folds(
    folder: RunFolder,
    rows: DataFrame,
    n_folds: int,
    schedule: Schedule,
    train_epoch: Callable[[dict[int, Weights], int], TrainedEpoch],
) -> dict[int, TrainingRun]:
    """Train on ``label``, ``features`` and ``fold``. ``train_epoch`` takes the heads by fold and the epoch number.

    Each fold is a separate run in ``<folder>/fold_<k>``, evaluated by its held-out macro-F1.
    On resume, completed folds are skipped and the others continue.
    """
    runs = {
        fold: TrainingRun(
            folder.spark, folder / f"fold_{fold}", schedule, name=f"fold_{fold}"
        )
        for fold in range(1, n_folds + 1)
    }
    if (first_row := rows.select("features").first()) is None:
        raise ValueError("there are no rows to train on")
    initial_head = init_head(len(first_row.features), 1)
    for epoch in range(1, schedule.epochs + 1):
        if heads := {
            fold: run.latest_weights() or initial_head
            for fold, run in runs.items()
            if run.next_epoch == epoch
        }:
            result = train_epoch(heads, epoch)
            for fold, validation_scores in _evaluate_folds(rows, result.heads).items():
                runs[fold].record(
                    result.heads[fold], result.scores[fold], validation_scores
                )
    return runs


def train_newton_epoch(
    rows: DataFrame, heads: Mapping[int, Weights], l2_penalty: float
) -> TrainedEpoch:
    """Take one Newton step per fold on the mean loss plus ``l2_penalty`` times the squared weights. Shuffles no rows."""
    fold_params = {fold: head_to_matrix(head)[0] for fold, head in heads.items()}
    result = TrainedEpoch({}, {})
    for fold, sums in sum_over_training_folds(
        rows,
        {
            k: partial(_compute_loss_and_derivatives, params)
            for k, params in fold_params.items()
        },
    ).items():
        params = fold_params[fold]
        (_, loss), gradient, hessian = np.split(sums / sums[0], [2, 2 + len(params)])
        hessian = hessian.reshape(len(params), -1) + 2 * l2_penalty * np.eye(
            len(params)
        )
        result.heads[fold] = matrix_to_head(
            (params - np.linalg.solve(hessian, gradient + 2 * l2_penalty * params))[
                None
            ]
        )
        result.scores[fold] = Scores(float(loss), None)
    return result


def train_minibatch_epoch(
    rows: DataFrame,
    heads: Mapping[int, Weights],
    fold_whitening: Mapping[int, Matrix],
    schedule: Schedule,
    epoch: int,
) -> TrainedEpoch:
    """Run one logged mini-batch epoch per fold. ``fold_whitening`` must cover all folds, and ``row_no`` be unique.

    Each fold's rows are shuffled once for all models. Each model interleaves its training folds round-robin,
    so positions are contiguous as long as fold sizes differ by at most 1 and larger folds come first.
    """
    order = RandomOrder(
        rows, ["row_no"], schedule.seed, f"shuffle {epoch}", group="fold"
    )
    exploded_df = (
        order.numbered("place")
        .withColumn("model", explode(lit(list(heads))))
        .filter("model != fold")
    )
    train_df = exploded_df.withColumn(
        "position",
        expr(f"place * {len(fold_whitening) - 1} + fold - 1 - int(fold > model)"),
    )
    rounds = {
        fold: whole_batch_rounds(order.total - order.sizes.get(fold, 0), schedule)
        for fold in heads
    }
    return descend(
        train_df, heads, fold_whitening, rounds, schedule, epoch, log_batches=True
    )


def _compute_loss_and_derivatives(head: np.ndarray, rows: pa.Table) -> np.ndarray:
    """Return the row count and the summed loss, gradient and Hessian as one flat vector. Runs on executors."""
    inputs = build_design_matrix(rows)
    labels = rows["label"].to_numpy()
    logits = inputs @ head
    probabilities = np.exp(-np.logaddexp(0, -logits))
    loss = np.sum(np.logaddexp(0, logits) - labels * logits)
    hessian = inputs.T * (probabilities * (1 - probabilities)) @ inputs
    return np.r_[len(rows), loss, (probabilities - labels) @ inputs, hessian.ravel()]


def _evaluate_folds(rows: DataFrame, heads: Mapping[int, Weights]) -> dict[int, Scores]:
    """Compute each head's mean binary cross-entropy and macro-F1 on its held-out fold."""
    held_out_df = rows.filter(col("fold").isin(list(heads))).withColumn(
        "logit", out_of_fold_logits(heads)[0]
    )
    metrics_df = (
        held_out_df.withColumn("prediction", threshold(sigmoid("logit")))
        .groupBy("fold")
        .agg(
            avg(binary_cross_entropy("logit", "label")),
            macro_f1(class_outcomes("label", n_classes=2)),
        )
    )
    scores = {
        fold: Scores(loss, metric)
        for fold, loss, metric in collect_at_most(metrics_df, len(heads), "folds")
    }
    return {fold: scores.get(fold, Scores(None, None)) for fold in heads}
