"""Input table readers shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from lumagrade.operators.image_outputs import ImageOutput
from lumagrade.operators.images import RASTERS, is_valid_raster, transform_images
from lumagrade.operators.joins import union_with_tag
from lumagrade.operators.labels import manifest_labels
from lumagrade.operators.steps import Steps
from lumagrade.operators.stores import TEST_STORE, TRAIN_STORE, select_flat_store
from lumagrade.runtime import resolve_output_folder
from lumagrade.settings import IMAGE_SIZE
from lumagrade.sources.outputs import publish
from lumagrade.sources.tables import read_table

TENSOR_BYTES = 4 * 3 * IMAGE_SIZE * IMAGE_SIZE


def read_valid_rasters(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read ``raster_id``, the image columns and any extra ``columns`` for each valid raster."""
    return (
        read_table(spark, tables, "rasters")
        .filter(is_valid_raster())
        .select("raster_id", *columns, *RASTERS.columns)
    )


def read_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``id_code`` and ``diagnosis`` for each labelled id in the training manifest."""
    return manifest_labels(read_table(spark, tables, "train_manifest"))


def read_image_store(spark: SparkSession, tables: str, folder: str) -> DataFrame:
    """Read ``id_code`` and ``file_bytes`` for the images in one input folder."""
    return select_flat_store(read_table(spark, tables, "input_files"), folder)


def read_train_test_manifests(spark: SparkSession, tables: str) -> DataFrame:
    """Read and union the training and test manifests, tagged by ``dataset``."""
    return union_with_tag(
        {
            name: read_table(spark, tables, f"{name}_manifest")
            for name in ("train", "test")
        },
        "dataset",
    )


def read_train_test_stores(spark: SparkSession, tables: str) -> DataFrame:
    """Read the training and test image stores in a single scan, tagged by ``dataset``."""
    in_train, in_test = (
        col("file_path").startswith(f"{folder}/")
        for folder in (TRAIN_STORE, TEST_STORE)
    )
    images = select_flat_store(
        read_table(spark, tables, "input_files").filter(in_train | in_test), ""
    )
    return images.select(
        when(col("id_code").startswith(f"{TRAIN_STORE}/"), "train")
        .otherwise("test")
        .alias("dataset"),
        expr("substr(id_code, instr(id_code, '/') + 1) AS id_code"),
        "file_bytes",
    )


def transform_and_publish(
    rasters: DataFrame,
    steps: Steps,
    image_outputs: Sequence[ImageOutput],
    summary_outputs: Sequence[ImageOutput],
    out: str | None,
) -> DataFrame:
    """Transform rasters and publish the image and summary outputs to ``<out>/images`` in a single pass."""
    transformed = transform_images(
        rasters, RASTERS, steps, list(dict.fromkeys([*image_outputs, *summary_outputs]))
    )
    return publish(
        transformed,
        f"{resolve_output_folder(rasters.sparkSession, out)}/images",
        row_bytes=TENSOR_BYTES,
    )
