"""Streaming sources, append and upsert sinks, and a wrapper for running streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lumagrade.sources.filesystem import exists
from lumagrade.sources.outputs import (
    commit,
    get_latest_version,
    get_next_version_folder,
    read_parquet,
)
from lumagrade.sources.tables import SCHEMAS, create_empty_df

_BATCHES_PER_SNAPSHOT = 64


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of the input table ``table``."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its ``results``.

    Offsets and state are checkpointed next to the results, so restarting a job on the same
    target neither loses nor duplicates data.
    """

    writer: DataStreamWriter
    results: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the results."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.results()


def create_append_job(rows: DataFrame, target: str, partition_by: str) -> StreamJob:
    """Create a job that appends each row exactly once to ``<target>/results``, partitioned by ``partition_by``."""
    results_path = f"{target}/results"
    writer = rows.writeStream.format("parquet").partitionBy(partition_by)
    return StreamJob(
        writer.options(path=results_path, checkpointLocation=f"{target}/progress"),
        lambda: read_parquet(rows.sparkSession, results_path, rows.schema),
    )


def create_upsert_job(
    aggregated_df: DataFrame,
    target: str,
    key: Sequence[str],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Create a job that upserts each micro-batch's updated rows into ``<target>/results`` using merge-on-read.

    The output of ``transform_batch`` is appended with its ``batch_id``. Readers keep the row with the
    highest ``batch_id`` per key and then apply ``finish``. Replaying a batch after a restart is therefore
    idempotent, and appends do not need to read or list earlier output.

    Batches are grouped into *generations* of ``_BATCHES_PER_SNAPSHOT``. The last batch of each also compacts
    the current rows into ``<target>/snapshot``. Readers start from there, so a long history does not slow them down.
    """
    spark = aggregated_df.sparkSession

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return transform_batch(batch_df).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )

    def read_latest_rows() -> DataFrame:
        snapshot = get_latest_version(spark, f"{target}/snapshot")
        changes_path = f"{target}/results/generation={snapshot.facts['generation'] + 1 if snapshot else 0}"
        versions_df = prepare_batch(
            create_empty_df(spark, aggregated_df.schema.toNullable().toDDL()), 0
        )
        if folders := [
            path
            for path in (snapshot and snapshot.folder, changes_path)
            if path and exists(spark, path)
        ]:
            versions_df = spark.read.schema(versions_df.schema).parquet(*folders)
        latest_exprs = (
            max_by(name, "batch_id").alias(name)
            for name in versions_df.drop(*key).columns
        )
        return versions_df.groupBy(*key).agg(*latest_exprs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        generation, batch_index = divmod(batch_id, _BATCHES_PER_SNAPSHOT)
        prepare_batch(batch_df, batch_id).write.parquet(
            f"{target}/results/generation={generation}", mode="append"
        )
        if batch_index == _BATCHES_PER_SNAPSHOT - 1:
            read_latest_rows().write.parquet(
                folder := get_next_version_folder(spark, f"{target}/snapshot")
            )
            commit(spark, folder, {"generation": generation})

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(write_batch)
    checkpoint_path = f"{target}/progress"
    return StreamJob(
        writer.option("checkpointLocation", checkpoint_path),
        lambda: finish(read_latest_rows().drop("batch_id")),
    )
