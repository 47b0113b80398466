"""Evaluate previous runs from their saved logits."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, inline, max_by, size

from lumagrade.functions.scores import (
    binary_cross_entropy,
    cross_entropy,
    sigmoid,
    threshold,
)
from lumagrade.operators.history import best_epoch
from lumagrade.operators.joins import lookup_join
from lumagrade.operators.log_lines import (
    EPOCH_KEY,
    IMAGE_LOG_KEY,
    RUN_KEY,
    get_out_of_fold_logits,
    get_image_predictions,
    filter_test_logits,
)
from lumagrade.operators.metrics import (
    SCORE_DECIMALS,
    accuracy,
    average_fold_probabilities,
    binary_counts,
    binary_macro_f1,
    class_outcomes,
    confusion_cells,
    correct_count,
    f1,
    macro_f1,
    present_class_f1_scores,
    quadratic_kappa,
    sweep_thresholds,
    threshold_rank,
)
from lumagrade.operators.ordering import with_position
from lumagrade.operators.sequences import filter_binary_labels
from lumagrade.plans.inputs import read_training_labels
from lumagrade.runtime import resolve_output_folder
from lumagrade.settings import N_FOLDS
from lumagrade.sources.outputs import publish_csv, publish_with_quarantine
from lumagrade.sources.tables import read_table

__all__ = [
    "predictions_and_losses",
    "validation_loss_accuracy",
    "confusion_counts",
    "macro_f1_by_epoch",
    "best_epoch_class_report",
    "rank_runs_by_kappa",
    "fold_validation_metrics",
    "out_of_fold_predictions",
    "threshold_sweep",
    "fold_ensemble_submission",
]

_RUN_EPOCH_KEY = ["run_id", "epoch"]


def _read_labelled_predictions(
    spark: SparkSession, tables: str, how: str = "inner"
) -> DataFrame:
    predictions_df = get_image_predictions(read_table(spark, tables, "image_logits"))
    return lookup_join(
        predictions_df, read_training_labels(spark, tables), "id_code", how
    )


def _read_out_of_fold_logits(spark: SparkSession, tables: str) -> DataFrame:
    labels_df = filter_binary_labels(read_table(spark, tables, "train_sequences"))
    return get_out_of_fold_logits(read_table(spark, tables, "fold_logits"), labels_df)


def predictions_and_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Convert saved logits to predicted grades, join them to the labels, and compute the loss per image."""
    loss = F.round(cross_entropy("logits", "diagnosis"), 6).alias("loss")
    is_correct = expr("prediction = diagnosis AS correct")
    return _read_labelled_predictions(spark, tables, "left").select(
        *IMAGE_LOG_KEY, "prediction", "diagnosis", is_correct, loss
    )


def validation_loss_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the validation loss and accuracy of every run and epoch."""
    return (
        _read_labelled_predictions(spark, tables)
        .groupBy(*_RUN_EPOCH_KEY)
        .agg(
            count("*").alias("n_images"),
            correct_count("diagnosis").alias("n_correct"),
            accuracy("diagnosis").alias("accuracy"),
            accuracy("diagnosis", percent=True).alias("accuracy_pct"),
            avg(cross_entropy("logits", "diagnosis")).alias("loss"),
        )
    )


def confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix of every run and epoch, including zero-count cells."""
    matrices_df = (
        _read_labelled_predictions(spark, tables)
        .groupBy(*_RUN_EPOCH_KEY)
        .agg(confusion_cells("diagnosis").alias("cells"))
    )
    return matrices_df.select(*_RUN_EPOCH_KEY, inline("cells")).withColumnRenamed(
        "count", "n_images"
    )


def macro_f1_by_epoch(spark: SparkSession, tables: str) -> DataFrame:
    """Score every run and epoch by macro-F1, which weights rare and common grades equally."""
    epoch_metrics_df = (
        _read_labelled_predictions(spark, tables)
        .groupBy(*_RUN_EPOCH_KEY)
        .agg(
            count("*").alias("n_images"), class_outcomes("diagnosis").alias("outcomes")
        )
    )
    n_classes = size(present_class_f1_scores("outcomes")).alias("n_classes")
    return epoch_metrics_df.select(
        *_RUN_EPOCH_KEY, "n_images", n_classes, macro_f1("outcomes").alias("macro_f1")
    )


def best_epoch_class_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report per-grade metrics for each run's most accurate epoch."""
    epoch_metrics_df = (
        _read_labelled_predictions(spark, tables)
        .groupBy(*_RUN_EPOCH_KEY)
        .agg(
            accuracy("diagnosis").alias("metric"),
            class_outcomes("diagnosis").alias("outcomes"),
        )
    )
    grade_outcomes_df = best_epoch(epoch_metrics_df, ["run_id"]).selectExpr(
        "run_id", "epoch AS best_epoch", "posexplode(outcomes) AS (diagnosis, outcome)"
    )
    return grade_outcomes_df.select(
        "run_id", "diagnosis", "best_epoch", "outcome.*", f1(col("outcome")).alias("f1")
    )


def rank_runs_by_kappa(spark: SparkSession, tables: str) -> DataFrame:
    """Rank runs by their best epoch's quadratic weighted kappa, which penalises larger grading errors more heavily."""
    kappa = F.round(quadratic_kappa("diagnosis"), SCORE_DECIMALS).alias("kappa")
    epoch_metrics_df = (
        _read_labelled_predictions(spark, tables)
        .groupBy(*_RUN_EPOCH_KEY)
        .agg(count("*").alias("n_images"), kappa)
    )
    best_epochs_df = best_epoch(
        epoch_metrics_df, ["run_id"], "kappa", above=-math.inf
    ).withColumn("shortfall", -col("kappa"))
    indexed_df = with_position(best_epochs_df, ["shortfall", "run_id"], "place")
    ranks_df = indexed_df.groupBy("kappa").agg(expr("min(place) + 1 AS run_rank"))
    return lookup_join(indexed_df, ranks_df, "kappa").selectExpr(
        "run_id", "epoch AS best_epoch", "n_images", "kappa", "run_rank"
    )


def fold_validation_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute binary loss, confusion counts and macro-F1 for every fold and epoch of cross-validation runs."""
    predictions_df = _read_out_of_fold_logits(spark, tables).withColumn(
        "prediction", threshold(sigmoid("logit"))
    )
    epoch_metrics_df = predictions_df.groupBy(*EPOCH_KEY).agg(
        *binary_counts(), avg(binary_cross_entropy("logit", "label")).alias("loss")
    )
    return epoch_metrics_df.withColumn("macro_f1", binary_macro_f1())


def out_of_fold_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each run's out-of-fold predictions, using the epoch with the best macro-F1 in each fold."""
    predictions_df = _read_out_of_fold_logits(spark, tables).withColumn(
        "prediction", threshold(col("logit"), cut=0)
    )
    epoch_metrics_df = predictions_df.groupBy(*EPOCH_KEY).agg(
        macro_f1(class_outcomes("label", n_classes=2)).alias("fold_macro_f1")
    )
    best_epochs_df = best_epoch(
        epoch_metrics_df.withColumn("metric", F.round("fold_macro_f1", SCORE_DECIMALS)),
        RUN_KEY,
    )
    probability = F.round(sigmoid("logit"), 6).alias("probability")
    best_predictions_df = lookup_join(
        predictions_df, best_epochs_df, EPOCH_KEY
    ).withColumnRenamed("epoch", "best_epoch")
    return best_predictions_df.select(
        *RUN_KEY,
        "row_no",
        "best_epoch",
        "fold_macro_f1",
        "label",
        probability,
        "prediction",
    )


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Tune each run's decision threshold by macro-F1 on the out-of-fold probabilities from each fold's last epoch."""
    # Each epoch's histogram has at most 100 bins, regardless of the number of validation rows.
    last_histograms_df = (
        _read_out_of_fold_logits(spark, tables)
        .groupBy(*EPOCH_KEY, threshold_rank(sigmoid("logit")).alias("rank"))
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label = 0) AS negatives"),
        )
        .groupBy(*EPOCH_KEY)
        .agg(expr("collect_list(struct(rank, positives, negatives)) AS histogram"))
        .groupBy(*RUN_KEY)
        .agg(max_by("histogram", "epoch").alias("histogram"))
    )
    return sweep_thresholds(
        last_histograms_df.select("run_id", inline("histogram")), ["run_id"]
    )


def fold_ensemble_submission(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    n_folds: int = N_FOLDS,
    cut: float = 0.5,
) -> DataFrame:
    """Average each run's saved test probabilities over its folds, and apply the threshold.

    Writes one CSV per run to ``<out>/submission``. Ids that are missing a fold are excluded from it
    and quarantined under ``<out>/ensemble``.
    """
    out = resolve_output_folder(spark, out)
    test_logits_df = filter_test_logits(
        read_table(spark, tables, "fold_logits"), n_folds
    )
    averaged_df = average_fold_probabilities(
        test_logits_df, ["run_id", "qid"], n_folds, cut
    )
    published_df = publish_with_quarantine(
        averaged_df, f"{out}/ensemble", col("n_folds") < n_folds
    )
    complete_df = published_df.filter("NOT quarantined")
    publish_csv(
        complete_df,
        f"{out}/submission",
        ["qid", "prediction"],
        order=["qid"],
        partition_by=["run_id"],
    )
    return published_df.drop("quarantined")
