"""Checkpointing, early stopping and best-epoch selection over training histories.

A history has one row per run and ``epoch``. Lookback windows are partitioned into blocks of
consecutive epochs, and only a few rows per block are compared across the run, so even a heavily
skewed run is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    format_string,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from lumagrade.functions.formatting import fixed_point, minutes_and_seconds
from lumagrade.settings import EARLY_STOP_LOOKBACK

BLOCK_EPOCHS = 16_384


def mark_improvements(
    history: DataFrame,
    by: Sequence[str],
    metric: str = "metric",
    block_epochs: int = BLOCK_EPOCHS,
) -> DataFrame:
    """Add ``best_before`` (the best prior metric, at least 0) and ``improved`` (whether it is strictly exceeded)."""
    blocks = history.withColumn("_block", floor(col("epoch") / block_epochs))
    prior_blocks_window = _preceding_rows_window(
        Window.partitionBy(*by).orderBy("_block")
    )
    prior_epochs_window = _preceding_rows_window(
        Window.partitionBy(*by, "_block").orderBy("epoch")
    )
    prior_best_df = (
        blocks.groupBy(*by, "_block")
        .agg(F.max(metric).alias("_best"))
        .select(
            *by, "_block", F.max("_best").over(prior_blocks_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        blocks.join(prior_best_df, [*by, "_block"], "left")
        .withColumn(
            "best_before",
            greatest(lit(0.0), "_carried", F.max(metric).over(prior_epochs_window)),
        )
        .withColumn("improved", col(metric) > col("best_before"))
        .drop("_block", "_carried")
    )


def best_epoch(
    history: DataFrame, by: Sequence[str], metric: str = "metric", above: float = 0
) -> DataFrame:
    """Return each run's row with the highest metric (earliest on ties), omitting runs that never exceed ``above``."""
    row = struct(*(name for name in history.columns if name not in by))
    best_row = min_by(row, struct(-col(metric), "epoch")).alias("best")
    return (
        history.filter(col(metric) > above)
        .groupBy(*by)
        .agg(best_row)
        .select(*by, "best.*")
    )


def early_stop(
    history: DataFrame,
    by: Sequence[str],
    metric: str = "metric",
    lookback: int = EARLY_STOP_LOOKBACK,
    block_epochs: int = BLOCK_EPOCHS,
) -> DataFrame:
    """Find each run's early-stopping epoch and the best epoch up to that point.

    A run stops at the first epoch whose metric is strictly below each of the previous ``lookback``.
    ``n_kept`` and ``n_saved`` count the epochs up to and after the stop. Epochs with a null metric
    are ignored.
    """
    block = floor(col("epoch") / block_epochs).alias("block")
    scores = history.select(*by, block, "epoch", col(metric).alias("metric"))
    return aggregate_early_stops(
        filter_candidate_epochs(scores, [*by, "block"], lookback), by, lookback
    )


def aggregate_early_stops(
    candidates: DataFrame, by: Sequence[str], lookback: int, *aggregates: Column
) -> DataFrame:
    """Aggregate ``filter_candidate_epochs`` rows into the ``early_stop`` result, plus any extra ``aggregates``."""
    run_window = Window.partitionBy(*by).orderBy(isnull("metric"), "epoch")
    return (
        candidates.withColumn(
            "falls", coalesce("falls", _is_below_lookback(run_window, lookback))
        )
        .withColumn("stop_epoch", expr("min(if(falls, epoch, NULL))").over(run_window))
        .withColumn("kept", expr("coalesce(epoch <= stop_epoch, true)"))
        .groupBy(*by)
        .agg(
            expr("min(stop_epoch) AS stop_epoch"),
            expr("int(sum(if(kept, n_epochs, 0))) AS n_kept"),
            expr("int(sum(if(kept, 0, n_epochs))) AS n_saved"),
            expr(
                "min_by(epoch, struct(-metric, epoch)) FILTER (WHERE kept AND metric > 0) AS best_epoch"
            ),
            expr("max(metric) FILTER (WHERE kept AND metric > 0) AS best_metric"),
            *aggregates,
        )
    )


def filter_candidate_epochs(
    scores: DataFrame, block_key: Sequence[str], lookback: int
) -> DataFrame:
    """Filter each block to the epochs needed to determine a run's stopping epoch and best epoch.

    Keeps the first and last ``lookback`` epochs, the first epoch flagged ``falls``, and the best one
    before that. ``n_epochs`` counts a retained epoch plus those dropped immediately before it.
    """
    block_window = Window.partitionBy(*block_key, "unscored")
    ordered_window = block_window.orderBy("epoch")
    return (
        scores.withColumn("unscored", isnull("metric"))
        .withColumns(
            {
                "place": row_number().over(ordered_window),
                "near_end": lead("epoch", lookback).over(ordered_window).isNull(),
                "falls": _is_below_lookback(ordered_window, lookback),
            }
        )
        .withColumn(
            "first_fall", expr("min(if(falls, epoch, NULL))").over(ordered_window)
        )
        .withColumn(
            "best",
            expr(
                "min_by(epoch, if(first_fall IS NULL, struct(-metric, epoch), NULL))"
            ).over(block_window),
        )
        .filter(
            f"place <= {lookback} OR near_end OR epoch = first_fall OR epoch = best"
        )
        .withColumn(
            "n_epochs", col("place") - lag("place", default=0).over(ordered_window)
        )
        .selectExpr(
            *block_key,
            "epoch",
            "metric",
            "falls",
            "if(unscored, 0, n_epochs) AS n_epochs",
        )
    )


def _is_below_lookback(window: WindowSpec, lookback: int) -> Column:
    """Check whether ``metric`` is below each of the previous ``lookback`` values; null if there are fewer."""
    previous = window.rowsBetween(-lookback, -1)
    return when(
        count("metric").over(previous) == lookback,
        col("metric") < F.min("metric").over(previous),
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_loss(
    batches: DataFrame, by: Sequence[str], interval: Column | int
) -> DataFrame:
    """Report the batch loss and mean loss since the last report at each ``batch_no`` divisible by ``interval``.

    Batch 0 is reported alone. Batches are grouped by number, so missing log lines shrink a report
    but never shift its boundaries, and long epochs do not need to be sorted.
    """
    return (
        batches.withColumn("_every", lit(interval))
        .withColumn("_is_due", expr("batch_no % _every = 0"))
        .groupBy(
            *by, expr("batch_no div _every + int(batch_no % _every > 0) AS _report")
        )
        .agg(
            expr("max(if(_is_due, batch_no, NULL)) AS batch_no"),
            expr("max(if(_is_due, loss, NULL)) AS batch_loss"),
            expr("int(count(*)) AS n_batches"),
            expr("avg(loss) AS mean_loss"),
        )
        .filter("batch_no IS NOT NULL")
        .drop("_report")
    )


def format_epoch_report() -> Column:
    """Format an epoch as ``Epoch 003/025 | val Loss: 0.4120 Acc: 0.8500 | 12m 5s``; nonzero folds show F1, not Acc."""
    return format_string(
        "Epoch %03d/%03d | %s Loss: %s %s: %s | %s",
        "epoch",
        "n_epochs",
        "phase",
        fixed_point("loss"),
        _metric_name(),
        fixed_point("metric"),
        minutes_and_seconds("elapsed_s"),
    )


def format_batch_report(n_epochs: Column, batches_per_epoch: Column) -> Column:
    """Format a ``running_loss`` row as ``Epoch 001/025 | Batch: 021/184 | Cost: 0.9000 | Avg Loss: 1.2000``.

    Batch numbers are displayed 1-based. The planned number of epochs is omitted when null.
    """
    return format_string(
        "Epoch %03d%s | Batch: %03d/%03d | Cost: %s | Avg Loss: %s",
        "epoch",
        when(n_epochs.isNotNull(), format_string("/%03d", n_epochs)).otherwise(""),
        col("batch_no") + 1,
        batches_per_epoch,
        fixed_point("batch_loss"),
        fixed_point("mean_loss"),
    )


def format_final_report() -> Column:
    """Format a fold's ``seconds`` and ``best`` score as ``Training complete in 12m 5s | Best val Acc: 0.850000``."""
    return format_string(
        "Training complete in %s | Best val %s: %s",
        minutes_and_seconds("seconds"),
        _metric_name(),
        fixed_point("best", decimals=6),
    )


def _metric_name() -> Column:
    return expr("if(fold = 0, 'Acc', 'F1')")
