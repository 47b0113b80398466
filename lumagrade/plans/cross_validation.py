"""Cross-validate a logistic classifier on the mean word vectors of token sequences.

Each fold checkpoints the epoch with the best validation macro-F1 to ``<out>/fold_<k>/best``, and a restart
skips completed folds. Each epoch's loss and score are written to ``<out>/history``, and rows with
invalid tokens, labels or ids are quarantined in ``<out>/set_aside``.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from lumagrade.functions.scores import deterministic_mean, sigmoid, threshold
from lumagrade.networks.layers import Weights
from lumagrade.operators.descent import TrainedEpoch
from lumagrade.operators.epochs import Schedule, TrainingRun
from lumagrade.operators.fold_training import (
    train_newton_epoch,
    train_minibatch_epoch,
    train_binary_folds,
)
from lumagrade.operators.heads import head_logits, compute_whitening_matrices
from lumagrade.operators.history import format_batch_report, running_loss
from lumagrade.operators.joins import union_with_tag
from lumagrade.operators.labels import count_by_class, lookup_class_value
from lumagrade.operators.sampling import with_stratified_folds
from lumagrade.operators.sequences import WordVectors
from lumagrade.plans.datasets import read_validated_sequences
from lumagrade.runtime import resolve_output_folder
from lumagrade.settings import (
    BATCH_SIZE,
    FOLD_REPORT_EVERY,
    LEARNING_RATE,
    N_FOLDS,
    SEED,
    STEPS_PER_SYNC,
)
from lumagrade.sources.checkpoints import reload_checkpoints
from lumagrade.sources.outputs import RunFolder, publish, publish_csv, read_published
from lumagrade.sources.tables import read_table

__all__ = ["cross_validate_submission", "cross_validate_training_log"]

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


def cross_validate_submission(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    n_folds: int = N_FOLDS,
    epochs: int = 5,
    cut: float = 0.5,
    seed: int = SEED,
    penalty: float = 1e-5,
    single_file: bool = False,
) -> DataFrame:
    """Train a logistic classifier per stratified fold, and average the test probabilities.

    Each epoch is one Newton step over all training rows. Test rows above the threshold ``cut`` are predicted as 1.
    Writes the CSV to ``<out>/submission``, and also to ``<out>/submission.csv`` if ``single_file`` is set.
    """
    settings = {
        "tables": tables,
        "n_folds": n_folds,
        "epochs": epochs,
        "seed": seed,
        "penalty": penalty,
    }
    run = RunFolder(spark, resolve_output_folder(spark, out), settings)
    sequences_df = read_validated_sequences(spark, tables)
    vectors = WordVectors(read_table(spark, tables, "token_vectors"))
    train_df = _build_embedded_folds(run, sequences_df, vectors, n_folds, seed)
    folds = train_binary_folds(
        run,
        train_df,
        n_folds,
        Schedule(epochs),
        lambda pending_heads, _: train_newton_epoch(train_df, pending_heads, penalty),
    )
    _build_history_table(run, folds)

    heads = reload_checkpoints(spark, [fold.best_checkpoint for fold in folds.values()])
    cv_macro_f1 = fmean(fold.best["val_metric"] or 0.0 for fold in folds.values())
    test_df = sequences_df.filter("status = 'ok' AND dataset = 'test'").select(
        "row_no", "qid", "tokens"
    )
    scored_df = _predict_ensemble(vectors.embed(test_df), heads, cut).withColumn(
        "cv_macro_f1", lit(cv_macro_f1)
    )
    predictions_df = publish(scored_df, run / "predictions")
    publish_csv(
        predictions_df,
        run / "submission",
        ["qid", "prediction"],
        ["row_no"],
        single_file=single_file,
    )
    preview_rows = (
        predictions_df.orderBy("row_no").select("qid", "prediction").take(_PREVIEW_ROWS)
    )
    log.info(
        "the submission starts with:\n%s",
        "\n".join(f"{qid},{prediction}" for qid, prediction in preview_rows),
    )
    return predictions_df


def cross_validate_training_log(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    n_folds: int = N_FOLDS,
    epochs: int = 3,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
    learning_rate: float = LEARNING_RATE,
    steps_per_average: int = STEPS_PER_SYNC,
) -> DataFrame:
    """Train a logistic classifier per fold in shuffled mini-batches, and log each batch's loss and each epoch's score.

    After each epoch, the running loss at every hundredth batch is written as a
    progress line to ``<out>/loss_reports/epoch_<k>``.
    """
    schedule = Schedule(epochs, learning_rate, seed, batch_size, steps_per_average)
    run = RunFolder(
        spark,
        resolve_output_folder(spark, out),
        {"tables": tables, "n_folds": n_folds} | asdict(schedule),
    )
    vectors = WordVectors(read_table(spark, tables, "token_vectors"))
    train_df = _build_embedded_folds(
        run, read_validated_sequences(spark, tables, ["train"]), vectors, n_folds, seed
    )
    fold_ids = range(1, n_folds + 1)
    fold_sizes = count_by_class(train_df, "fold")
    whitening_matrices = dict(
        zip(
            fold_ids,
            run.facts(
                "whitenings",
                lambda: {"folds": compute_whitening_matrices(train_df, fold_ids)},
            )["folds"],
        )
    )
    n_batches = {
        fold: -((fold_sizes.get(fold, 0) - sum(fold_sizes.values())) // batch_size)
        for fold in fold_ids
    }

    def train_epoch(heads: dict[int, Weights], epoch: int) -> TrainedEpoch:
        # The first attempt at an epoch covers all folds. A retry reruns a subset, with bit-identical results.
        epoch_result = train_minibatch_epoch(
            train_df, heads, whitening_matrices, schedule, epoch
        )
        batch_log_df = epoch_result.batch_log.selectExpr(
            "model AS fold", f"{epoch} AS epoch", "batch_no", "n_rows", "loss"
        )
        reports_df = running_loss(
            run.table(f"batches/epoch_{epoch}", lambda: batch_log_df),
            ["fold", "epoch"],
            FOLD_REPORT_EVERY,
        )
        report_line = format_batch_report(
            lit(epochs), lookup_class_value(n_batches, "fold")
        )
        run.table(
            f"loss_reports/epoch_{epoch}",
            lambda: reports_df.withColumn("report_line", report_line),
        )
        return epoch_result

    def read_all_epochs(name: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                read_published(spark, run / f"{name}/epoch_{k + 1}")
                for k in range(epochs)
            ),
        )

    history_df = _build_history_table(
        run, train_binary_folds(run, train_df, n_folds, schedule, train_epoch)
    )
    join_keys = ["fold", "epoch", "batch_no"]
    log_df = (
        read_all_epochs("batches")
        .join(read_all_epochs("loss_reports"), join_keys, "left")
        .join(history_df, ["fold", "epoch"])
    )
    metric_exprs = [
        "n_rows",
        "loss AS batch_loss",
        "mean_loss AS running_loss",
        "val_metric AS val_macro_f1",
    ]
    return log_df.selectExpr(*join_keys, *metric_exprs)


def _build_embedded_folds(
    run: RunFolder,
    sequences_df: DataFrame,
    vectors: WordVectors,
    n_folds: int,
    seed: int,
) -> DataFrame:
    def embed() -> DataFrame:
        train_df = sequences_df.filter("status = 'ok' AND dataset = 'train'").select(
            "row_no", "label", "tokens"
        )
        embedded_df = vectors.embed(
            with_stratified_folds(train_df, "row_no", "label", n_folds, seed)
        )
        return embedded_df.select(
            "row_no", "label", "fold", col("features").cast("array<float>")
        )

    run.table("set_aside", lambda: sequences_df.filter("status != 'ok'"))
    return run.table("folds", embed)


def _build_history_table(run: RunFolder, folds: dict[int, TrainingRun]) -> DataFrame:
    histories = {fold_id: fold.history_table() for fold_id, fold in folds.items()}
    return run.table("history", lambda: union_with_tag(histories, "fold").coalesce(1))


def _predict_ensemble(
    test_df: DataFrame, heads: Sequence[Weights], cut: float
) -> DataFrame:
    probabilities = array(*(sigmoid(head_logits(head)[0]) for head in heads))
    return (
        test_df.select("row_no", "qid", probabilities.alias("fold_probabilities"))
        .withColumn(
            "probability",
            deterministic_mean(
                [col("fold_probabilities")[k] for k in range(len(heads))]
            ),
        )
        .withColumn("prediction", threshold(col("probability"), cut))
    )
