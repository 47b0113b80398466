"""Build reports on past training runs from their epoch and batch logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count,
    count_distinct,
    expr,
    max_by,
    percentile_approx,
)

from lumagrade.functions.scores import finite_or_null, is_finite
from lumagrade.operators.history import (
    format_batch_report,
    best_epoch,
    format_final_report,
    early_stop,
    format_epoch_report,
    mark_improvements,
    running_loss,
)
from lumagrade.operators.joins import union_with_tag, lookup_join
from lumagrade.operators.log_lines import (
    EPOCH_KEY,
    RUN_KEY,
    deduplicate_batch_log,
    deduplicate_epoch_log,
    latest_phase_value,
    get_validation_scores,
)
from lumagrade.operators.metrics import aggregate_losses, with_mean_loss
from lumagrade.runtime import resolve_output_folder
from lumagrade.settings import FOLD_REPORT_EVERY, REPORT_EVERY, EARLY_STOP_LOOKBACK
from lumagrade.sources.outputs import publish
from lumagrade.sources.tables import read_table

__all__ = [
    "epoch_loss_from_batches",
    "running_loss_reports",
    "batch_report_lines",
    "approx_loss_quantiles",
    "checkpoint_epochs",
    "early_stop_epochs",
    "best_epochs",
    "epoch_report_lines",
    "run_summaries",
    "closing_report_lines",
    "combined_history",
]

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _read_clean_epoch_log(spark: SparkSession, tables: str) -> DataFrame:
    epoch_log = deduplicate_epoch_log(read_table(spark, tables, "epoch_log"))
    return epoch_log.withColumns(
        {name: finite_or_null(name) for name in ("loss", "metric", "elapsed_s")}
    )


def _fold_summary_aggregates() -> list[Column]:
    """Return aggregate expressions for a fold's best validation metric (floored at 0) and elapsed time."""
    return [
        expr("greatest(0D, max(if(phase = 'val', metric, NULL))) AS best"),
        F.max("elapsed_s").alias("seconds"),
    ]


def epoch_loss_from_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each epoch's mean training loss per row from its batch losses and batch sizes."""
    return with_mean_loss(
        aggregate_losses(
            deduplicate_batch_log(read_table(spark, tables, "batch_log")), EPOCH_KEY
        )
    )


def running_loss_reports(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean training loss per reporting interval (20 batches, or 100 in cross-validation)."""
    batches = deduplicate_batch_log(read_table(spark, tables, "batch_log")).filter(
        is_finite("loss")
    )
    return running_loss(
        batches, EPOCH_KEY, expr(f"if(fold = 0, {REPORT_EVERY}, {FOLD_REPORT_EVERY})")
    )


def batch_report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Format the running-loss reports as progress lines.

    Epoch length is inferred from the last logged batch. The planned epoch count comes from the run's epoch log.
    """
    epoch_lengths = (
        read_table(spark, tables, "batch_log")
        .groupBy(*EPOCH_KEY)
        .agg(expr("max(batch_no) + 1 AS length"))
    )
    planned_epochs = (
        read_table(spark, tables, "epoch_log")
        .groupBy(*RUN_KEY)
        .agg(max_by("n_epochs", "log_id").alias("planned"))
    )
    reports = lookup_join(
        lookup_join(running_loss_reports(spark, tables), epoch_lengths, EPOCH_KEY),
        planned_epochs,
        RUN_KEY,
        "left",
    )
    return reports.select(
        *EPOCH_KEY,
        "batch_no",
        format_batch_report(col("planned"), col("length")).alias("report_line"),
    )


def approx_loss_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate batch loss quantiles per run with a mergeable sketch, to help detect unstable training."""
    batches = deduplicate_batch_log(read_table(spark, tables, "batch_log")).filter(
        is_finite("loss")
    )
    quantiles = percentile_approx("loss", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return batches.groupBy("run_id").agg(
        count("*").alias("n_batches"),
        F.max("loss").alias("max_loss"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ),
    )


def checkpoint_epochs(spark: SparkSession, tables: str) -> DataFrame:
    """Flag the epochs at which each run would save a checkpoint."""
    return mark_improvements(
        get_validation_scores(read_table(spark, tables, "epoch_log")), RUN_KEY
    )


def early_stop_epochs(
    spark: SparkSession, tables: str, lookback: int = EARLY_STOP_LOOKBACK
) -> DataFrame:
    """Simulate early stopping for each run and report the stop epoch, retained checkpoint and epochs saved."""
    return early_stop(
        get_validation_scores(read_table(spark, tables, "epoch_log")),
        RUN_KEY,
        lookback=lookback,
    )


def best_epochs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the best validation epoch for each run and fold, along with that epoch's training metric."""
    aggregates = [
        latest_phase_value("val", "metric"),
        latest_phase_value("val", "loss"),
        latest_phase_value("train", "metric"),
    ]
    epochs = read_table(spark, tables, "epoch_log").groupBy(*EPOCH_KEY).agg(*aggregates)
    return best_epoch(epochs, RUN_KEY, "val_metric").withColumnRenamed(
        "epoch", "best_epoch"
    )


def epoch_report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Render the training history as fixed-format report lines."""
    epoch_log = deduplicate_epoch_log(read_table(spark, tables, "epoch_log"))
    return epoch_log.select(
        *EPOCH_KEY, "phase", format_epoch_report().alias("report_line")
    )


def run_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise each run's completion status, duration and best validation scores across folds."""
    folds = (
        _read_clean_epoch_log(spark, tables)
        .groupBy(*RUN_KEY)
        .agg(
            count_distinct("epoch").alias("n_epochs_seen"),
            expr("bool_or(phase = 'val' AND epoch = n_epochs) AS finished"),
            *_fold_summary_aggregates(),
        )
    )
    return folds.groupBy("run_id").agg(
        expr("int(count(*)) AS n_folds"),
        expr("int(sum(n_epochs_seen)) AS n_epochs_seen"),
        bool_and("finished").alias("finished"),
        avg("best").alias("mean_best"),
        F.min("best").alias("min_best"),
        F.max("best").alias("max_best"),
        F.sum("seconds").alias("total_seconds"),
    )


def closing_report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Format the final report line for each run or fold, with its duration and best validation score."""
    folds = (
        _read_clean_epoch_log(spark, tables)
        .groupBy(*RUN_KEY)
        .agg(*_fold_summary_aggregates())
    )
    return folds.select(*RUN_KEY, format_final_report().alias("report_line"))


def combined_history(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Union the learning curves from the epoch and batch logs into ``<out>/history``, tagged by ``origin``."""
    curves = {
        "epoch_log": _read_clean_epoch_log(spark, tables).select(
            *EPOCH_KEY, "phase", "loss", "metric"
        ),
        "batch_log": epoch_loss_from_batches(spark, tables).selectExpr(
            *EPOCH_KEY, "'train' AS phase", "loss"
        ),
    }
    return publish(
        union_with_tag(curves, "origin"), f"{resolve_output_folder(spark, out)}/history"
    )
