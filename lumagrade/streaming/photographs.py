"""Grade, partition, store and compute statistics for incoming images. Each job takes a stream of file rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from lumagrade.functions.paths import is_png
from lumagrade.functions.pixels import to_rgb
from lumagrade.operators.channel_stats import CHANNEL_SUMS, channel_stats
from lumagrade.operators.images import PNG_FILES, transform_images
from lumagrade.operators.joins import with_join_hint
from lumagrade.operators.labels import manifest_labels
from lumagrade.operators.scoring import Grader
from lumagrade.operators.stores import TEST_STORE, TRAIN_STORE, select_flat_store
from lumagrade.runtime import materialise
from lumagrade.sources.photo_store import PhotoStore
from lumagrade.streaming.jobs import StreamJob, create_append_job, create_upsert_job

UNLABELLED_CLASS = -1


def grade_incoming_images(
    files: DataFrame, grader: Grader, target: str, folder: str = TEST_STORE
) -> StreamJob:
    """Append each new image's grade. Corrupt files are quarantined, with their bytes, in ``status=unreadable``."""
    scored_df = grader.score(select_flat_store(files, folder, nested=False), PNG_FILES)
    status_expr = "if(fault IS NULL, 'scored', 'unreadable') AS status"
    results_df = scored_df.selectExpr(
        "id_code", status_expr, "prediction AS diagnosis", "fault", "faulty_bytes"
    )
    return create_append_job(results_df, target, "status")


def partition_incoming_by_class(
    files: DataFrame, manifest: DataFrame, target: str, folder: str = TRAIN_STORE
) -> StreamJob:
    """Append each new image, unchanged, to its class partition. Unlabelled images go to class -1."""
    labels_df = with_join_hint(materialise(manifest_labels(manifest)))
    images_df = select_flat_store(files, folder, nested=False).filter(
        "file_bytes IS NOT NULL"
    )
    return create_append_job(
        images_df.join(labels_df, "id_code", "left").fillna(
            {"diagnosis": UNLABELLED_CLASS}
        ),
        target,
        "diagnosis",
    )


def store_incoming_files(
    files: DataFrame, target: str, n_buckets: int | None = None
) -> StreamJob:
    """Ingest each micro-batch of new files, unchanged, into the photo store at ``<target>/results``."""
    store_path = f"{target}/results"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        PhotoStore(batch_df.sparkSession, store_path, n_buckets).add(batch_df)

    writer = files.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{target}/progress"
    )
    return StreamJob(writer, PhotoStore(files.sparkSession, store_path).read)


def summarise_class_folders(partitioned_files: DataFrame) -> DataFrame:
    """Return the file count, total size and id range of each partition written by ``partition_incoming_by_class``."""
    return partitioned_files.groupBy("diagnosis").agg(
        count("*").alias("n_files"),
        F.sum(octet_length("file_bytes")).alias("total_bytes"),
        F.min("id_code").alias("first_id"),
        F.max("id_code").alias("last_id"),
    )


def stream_channel_stats(files: DataFrame, target: str) -> StreamJob:
    """Maintain pixel statistics for each uploader. The state holds four sums per uploader and channel."""
    png_df = files.filter(is_png("file_path")).selectExpr(
        "coalesce(uploader, 'unknown') AS uploader", "file_bytes"
    )
    sums_df = transform_images(png_df, PNG_FILES, [to_rgb], [CHANNEL_SUMS]).filter(
        "fault IS NULL"
    )
    stats_df = channel_stats(sums_df, ["uploader"]).drop("mean_unit", "std_unit")
    return create_upsert_job(stats_df, target, ["uploader", "channel"])
