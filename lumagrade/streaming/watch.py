"""Run one of the streaming jobs on a landing folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lumagrade.operators.scoring import load_grader
from lumagrade.sources.checkpoints import read_input_checkpoints
from lumagrade.sources.tables import read_table
from lumagrade.sources.trees import FollowedTree
from lumagrade.streaming import logs, photographs
from lumagrade.streaming.jobs import StreamJob, read_table_stream

__all__ = ["watch"]


def watch(
    spark: SparkSession,
    job: str,
    arrivals: str,
    tables: str,
    target: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    loose_files: bool = False,
    list_every_s: float = 60.0,
    min_age_s: float = 0.0,
) -> DataFrame:
    """Incrementally update ``<target>/results`` from the Parquet files that land in ``arrivals``.

    ``job`` is grades, class_folders, photo_store, channel_stats, epoch_loss, early_stop, fold_ensemble or
    validation_accuracy. The manifest and the model checkpoint are read from ``tables``. The job stops after
    processing all available data, unless it is given a trigger interval such as ``every="1 minute"``.

    With ``loose_files``, images arrive as individual files with any name, in ``train_images`` or
    ``test_images``. A long-running job polls for new ones every ``list_every_s`` seconds. If uploaders write
    in place, set ``min_age_s`` to the age at which a file is guaranteed to be complete.
    """
    file_tree = FollowedTree(spark, arrivals, f"{target}/listing", files_per_batch)

    def read_stream(table: str) -> DataFrame:
        if loose_files and table == "input_files":
            file_tree.refresh(min_age_s)
            return file_tree.stream()
        return read_table_stream(spark, arrivals, table, files_per_batch)

    def read_static(table: str) -> DataFrame:
        return read_table(spark, tables, table)

    job_factories: dict[str, Callable[[], StreamJob]] = {
        "grades": lambda: photographs.grade_incoming_images(
            read_stream("input_files"),
            load_grader(read_input_checkpoints(spark, tables)),
            target,
        ),
        "class_folders": lambda: photographs.partition_incoming_by_class(
            read_stream("input_files"), read_static("train_manifest"), target
        ),
        "photo_store": lambda: photographs.store_incoming_files(
            read_stream("input_files"), target
        ),
        "channel_stats": lambda: photographs.stream_channel_stats(
            read_stream("input_files"), target
        ),
        "epoch_loss": lambda: logs.stream_epoch_loss(read_stream("batch_log"), target),
        "early_stop": lambda: logs.stream_early_stopping(
            read_stream("epoch_log"), target
        ),
        "fold_ensemble": lambda: logs.stream_fold_ensemble(
            read_stream("fold_logits"), target
        ),
        "validation_accuracy": lambda: logs.stream_validation_accuracy(
            read_stream("image_logits"), read_static("train_manifest"), target
        ),
    }
    if job not in job_factories:
        raise ValueError(
            f"there is no streaming job {job}; choose from {', '.join(job_factories)}"
        )
    stream_job = job_factories[job]()
    if every is None:
        return stream_job.catch_up()
    query = stream_job.start(every)
    while not query.awaitTermination(list_every_s):
        if loose_files:
            file_tree.refresh(min_age_s)
    return stream_job.results()
