"""Monitor running training jobs by streaming their logs.

Log records may be duplicated, late or updated, and there is no watermark. The state store keeps only the latest
version of each record, in bounded-size *blocks* per group, such as an epoch. Each micro-batch reads only the
affected blocks, re-aggregates them with the same operators as the batch reports, and upserts the results.
Most groups fit in one block; the partial aggregates of larger groups are merged on read.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    from_json,
    inline,
    struct,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

from lumagrade.functions.scores import finite_or_null
from lumagrade.operators.history import filter_candidate_epochs, aggregate_early_stops
from lumagrade.operators.joins import lookup_join
from lumagrade.operators.labels import manifest_labels
from lumagrade.operators.log_lines import (
    EPOCH_KEY,
    IMAGE_LOG_KEY,
    RUN_KEY,
    filter_test_logits,
    prediction_or_null,
)
from lumagrade.operators.metrics import (
    average_fold_probabilities,
    aggregate_losses,
    with_mean_loss,
)
from lumagrade.runtime import materialise, ship_package
from lumagrade.settings import N_FOLDS, EARLY_STOP_LOOKBACK
from lumagrade.sources.outputs import RunFolder
from lumagrade.streaming.jobs import StreamJob, create_upsert_job

BLOCK_LINES = 4096
# Number of epochs of a run whose validation records for the same images share one block.
BLOCK_EPOCHS = 32

_BLOCK_STATE_SCHEMA = (
    "lines array<string>, log_ids array<bigint>, versions array<string>"
)


def stream_epoch_loss(
    batch_log: DataFrame, target: str, block_lines: int = BLOCK_LINES
) -> StreamJob:
    """Maintain the mean per-row training loss for each epoch."""
    RunFolder(batch_log.sparkSession, target, {"block_lines": block_lines})
    block_id = floor(col("batch_no") / block_lines).alias("block")
    records_df = batch_log.select(
        *EPOCH_KEY, block_id, "batch_no", "log_id", "n_rows", "loss"
    )

    def merge_blocks(blocks_df: DataFrame) -> DataFrame:
        return with_mean_loss(_sum_blocks(blocks_df, EPOCH_KEY))

    return _stream_block_aggregates(
        records_df, EPOCH_KEY, "batch_no", aggregate_losses, merge_blocks, target
    )


def stream_early_stopping(
    epoch_log: DataFrame,
    target: str,
    lookback: int = EARLY_STOP_LOOKBACK,
    block_lines: int = BLOCK_LINES,
) -> StreamJob:
    """Maintain the best epoch and early-stopping decision per run and fold. Late or updated records revise them."""
    RunFolder(
        epoch_log.sparkSession,
        target,
        {"block_lines": block_lines, "lookback": lookback},
    )
    block_id = floor(col("epoch") / block_lines).alias("block")
    records_df = epoch_log.where("phase = 'val'").select(
        *EPOCH_KEY, block_id, "log_id", finite_or_null("metric").alias("metric")
    )

    def aggregate_blocks(history_df: DataFrame, block_key: Sequence[str]) -> DataFrame:
        candidate_epochs = collect_list(
            struct("epoch", "metric", "falls", "n_epochs")
        ).alias("deciding")
        return aggregate_early_stops(
            filter_candidate_epochs(history_df, block_key, lookback),
            block_key,
            lookback,
            candidate_epochs,
        )

    def merge_blocks(blocks_df: DataFrame) -> DataFrame:
        counted_df = blocks_df.withColumn(
            "n_blocks", count("*").over(Window.partitionBy(*RUN_KEY))
        )
        multi_block_df = aggregate_early_stops(
            counted_df.where("n_blocks > 1").select(*RUN_KEY, inline("deciding")),
            RUN_KEY,
            lookback,
        )
        decisions_df = (
            counted_df.where("n_blocks = 1")
            .select(multi_block_df.columns)
            .union(multi_block_df)
        )
        columns = [
            "n_kept + n_saved AS n_lines",
            "stop_epoch",
            "best_epoch",
            "best_metric",
        ]
        return decisions_df.selectExpr(*RUN_KEY, *columns).where("n_lines > 0")

    return _stream_block_aggregates(
        records_df, RUN_KEY, "epoch", aggregate_blocks, merge_blocks, target
    )


def stream_validation_accuracy(
    image_logits: DataFrame,
    manifest: DataFrame,
    target: str,
    block_lines: int = BLOCK_LINES,
) -> StreamJob:
    """Maintain the validation accuracy per run and epoch. The hashing of ids into blocks is fixed on first start.

    A block covers about ``block_lines`` manifest ids, but a run may validate on very few of them. Each block
    costs one Python call regardless of size, so it holds up to ``BLOCK_EPOCHS`` epochs of a run's records.
    """
    group_cols = ["run_id", "epoch"]
    labels_df = materialise(manifest_labels(manifest))
    run_folder = RunFolder(
        manifest.sparkSession,
        target,
        {"block_lines": block_lines, "block_epochs": BLOCK_EPOCHS},
    )
    n_blocks = run_folder.facts(
        "blocks", lambda: {"n": max(1, math.ceil(labels_df.count() / block_lines))}
    )["n"]
    predictions_df = image_logits.select(
        *IMAGE_LOG_KEY, "log_id", prediction_or_null().alias("prediction")
    )
    records_df = lookup_join(predictions_df, labels_df, "id_code").selectExpr(
        *group_cols,
        f"epoch div {BLOCK_EPOCHS} * {n_blocks} + pmod(hash(id_code), {n_blocks}) AS block",
        "concat_ws(' ', string(epoch), id_code) AS line",
        "log_id",
        "prediction = diagnosis AS correct",
    )

    def aggregate_blocks(updated_df: DataFrame) -> DataFrame:
        grouped = updated_df.select("run_id", "block", inline("lines")).groupBy(
            *group_cols, "block"
        )
        return grouped.agg(
            count("correct").alias("n_images"), count_if("correct").alias("n_correct")
        )

    def merge_blocks(blocks_df: DataFrame) -> DataFrame:
        epochs_df = _sum_blocks(blocks_df, group_cols).where("n_images > 0")
        return epochs_df.withColumn("accuracy_pct", expr("100 * n_correct / n_images"))

    blocks_df = stream_updated_blocks(
        records_df, ["run_id", "block"], "line", kept=["epoch", "correct"]
    )
    return create_upsert_job(
        blocks_df, target, [*group_cols, "block"], aggregate_blocks, merge_blocks
    )


def stream_fold_ensemble(
    fold_logits: DataFrame, target: str, n_folds: int = N_FOLDS, threshold: float = 0.5
) -> StreamJob:
    """Publish a test row's averaged prediction once all folds have scored it; an updated record may retract it."""
    key = ["run_id", "qid"]
    ensemble_df = average_fold_probabilities(
        filter_test_logits(fold_logits, n_folds), key, n_folds, threshold
    ).drop("n_folds")
    return create_upsert_job(
        ensemble_df, target, key, finish=lambda df: df.where("probability IS NOT NULL")
    )


def _stream_block_aggregates(
    records_df: DataFrame,
    group_cols: Sequence[str],
    record_key: str,
    aggregate_blocks: Callable[[DataFrame, Sequence[str]], DataFrame],
    merge_blocks: Callable[[DataFrame], DataFrame],
    target: str,
) -> StreamJob:
    """Upsert per-block aggregates. Recomputing a block, rather than adjusting its sums, avoids floating-point drift."""
    block_key = [*group_cols, "block"]

    def aggregate_updated_blocks(updated_df: DataFrame) -> DataFrame:
        return aggregate_blocks(
            updated_df.select(*block_key, inline("lines")), block_key
        )

    return create_upsert_job(
        stream_updated_blocks(records_df, block_key, record_key),
        target,
        block_key,
        aggregate_updated_blocks,
        merge_blocks,
    )


def stream_updated_blocks(
    log_df: DataFrame,
    block_key: Sequence[str],
    record_key: str,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Stream each changed block as its ``block_key`` plus ``lines``, the record with the highest ``log_id`` per ``record_key``.

    An update replaces the record it supersedes, so it never grows the state. Records are also deduplicated
    map-side, before the shuffle. Values pass through Python as JSON strings, because pandas would not
    distinguish null from NaN. ``kept`` selects the value columns to retain; the default is all of them.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            batch.sort_values("log_id").drop_duplicates(
                [*block_key, "line"], keep="last"
            )
            for batch in batches
        )

    def update_block(
        key_values: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if payloads := _upsert_block_state(state, batches):
            yield pd.DataFrame(
                [(*key_values, f"[{','.join(payloads)}]")],
                columns=[*block_key, "lines"],
            )

    ship_package(log_df.sparkSession)
    payload_schema = (
        log_df.select(*kept) if kept else log_df.drop(*block_key, "log_id")
    ).schema
    payload = to_json(struct(*payload_schema.names)).alias("version")
    versions_df = log_df.select(
        *block_key, col(record_key).cast("string").alias("line"), "log_id", payload
    )
    by_block = versions_df.mapInPandas(deduplicate_batches, versions_df.schema).groupBy(
        *block_key
    )
    output_schema = StructType([log_df.schema[name] for name in block_key]).add(
        "lines", "string"
    )
    blocks_df = by_block.applyInPandasWithState(
        update_block,
        output_schema,
        _BLOCK_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return blocks_df.withColumn(
        "lines", from_json("lines", ArrayType(payload_schema), {"mode": "FAILFAST"})
    )


def _upsert_block_state(
    state: GroupState, batches: Iterator[pd.DataFrame]
) -> list[str]:
    """Upsert records into a block's state. Return all its JSON payloads, or an empty list if nothing changed."""
    record_ids, *stored_arrays = state.get if state.exists else ([], [], [])
    previous = dict(zip(record_ids, zip(*stored_arrays)))
    current = dict(previous)
    for batch in batches:
        for record_id, log_id, payload in zip(
            *(batch[name].tolist() for name in ("line", "log_id", "version"))
        ):
            if record_id not in current or log_id > current[record_id][0]:
                current[record_id] = log_id, payload
    if current == previous:
        return []
    log_ids, payloads = map(list, zip(*current.values()))
    state.update((list(current), log_ids, payloads))
    return payloads


def _sum_blocks(blocks_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return blocks_df.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in blocks_df.drop(*group_cols, "block").columns
        )
    )
