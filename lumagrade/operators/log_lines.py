"""Deduplicate and filter training logs, whose records may be late, duplicated or updated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, max_by, when

from lumagrade.functions.scores import all_finite, argmax, finite_or_null, is_finite
from lumagrade.operators.joins import lookup_join
from lumagrade.settings import N_FOLDS, N_GRADES

RUN_KEY = ["run_id", "fold"]
EPOCH_KEY = [*RUN_KEY, "epoch"]
IMAGE_LOG_KEY = ["run_id", "epoch", "id_code"]


def get_latest_records(
    log_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``value_cols`` of the record with the highest ``log_id`` for each key.

    Uses an aggregate rather than a window so that duplicates are combined before the shuffle.
    """
    return log_df.groupBy(*key_cols).agg(
        *(expr(f"max_by({name}, log_id) AS {name}") for name in value_cols)
    )


def deduplicate_epoch_log(epoch_log: DataFrame) -> DataFrame:
    """Return the latest record per run, fold, epoch and phase."""
    return get_latest_records(
        epoch_log, [*EPOCH_KEY, "phase"], ["n_epochs", "loss", "metric", "elapsed_s"]
    )


def latest_phase_value(phase: str, name: str) -> Column:
    """Aggregate an epoch's records to the latest value of ``name`` for ``phase``, aliased as ``<phase>_<name>``."""
    return max_by(
        finite_or_null(name), when(col("phase") == phase, col("log_id"))
    ).alias(f"{phase}_{name}")


def get_validation_scores(epoch_log: DataFrame) -> DataFrame:
    """Return the latest validation record per run, fold and epoch, if its metric is finite."""
    return get_latest_records(
        epoch_log.filter("phase = 'val'"), EPOCH_KEY, ["metric"]
    ).filter(is_finite("metric"))


def deduplicate_batch_log(batch_log: DataFrame) -> DataFrame:
    """Return the latest record per run, fold, epoch and batch."""
    return get_latest_records(batch_log, [*EPOCH_KEY, "batch_no"], ["n_rows", "loss"])


def prediction_or_null(n_classes: int = N_GRADES) -> Column:
    """Return the argmax of ``logits`` if there is one finite logit per class, otherwise null."""
    return when(all_finite("logits", n_classes), argmax("logits"))


def get_image_predictions(
    image_logits: DataFrame, n_classes: int = N_GRADES
) -> DataFrame:
    """Return the latest records with their ``prediction``, dropping those without a finite logit per class.

    Splitting the logits into separate columns allows a hash aggregate. Malformed arrays are never
    shuffled, and no logits are shuffled if the caller only uses the prediction.
    """
    logit_cols = {
        f"logit_{k}": expr(f"if(prediction IS NULL, NULL, logits[{k}])")
        for k in range(n_classes)
    }
    flattened_df = image_logits.withColumn(
        "prediction", prediction_or_null(n_classes)
    ).withColumns(logit_cols)
    latest_df = get_latest_records(
        flattened_df, IMAGE_LOG_KEY, ["prediction", *logit_cols]
    ).filter("prediction IS NOT NULL")
    return latest_df.select(
        *IMAGE_LOG_KEY, array(*logit_cols).alias("logits"), "prediction"
    )


def get_out_of_fold_logits(fold_logits: DataFrame, labels: DataFrame) -> DataFrame:
    """Join the latest validation records to their ``label``, dropping those without a finite ``logit``."""
    validation_df = fold_logits.filter(
        "phase = 'val' AND epoch IS NOT NULL AND qid IS NULL"
    )
    latest_df = get_latest_records(
        validation_df, [*EPOCH_KEY, "row_no"], ["logit"]
    ).filter(is_finite("logit"))
    return lookup_join(latest_df, labels.select("row_no", "label"), "row_no")


def filter_test_logits(fold_logits: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return the test-set records scored by each fold's selected model, without deduplicating."""
    return fold_logits.filter(
        f"phase = 'test' AND fold BETWEEN 1 AND {n_folds} AND qid IS NOT NULL"
    )
