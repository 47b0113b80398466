"""Deterministic transforms for decoded images.

Each job writes the transformed images or tensors to ``<out>/images`` and returns per-image summary statistics.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from lumagrade.functions.pixels import to_grey, to_rgb
from lumagrade.operators.image_outputs import (
    CHANNEL_COUNT,
    CHECKSUM,
    ENERGY,
    IMAGE,
    PACKED_IMAGE,
    SIZE,
    TENSOR,
    VALUE_COUNT,
    WEIGHTED_SUM,
    per_image_output,
)
from lumagrade.operators.images import RASTERS, is_valid_raster, transform_images
from lumagrade.operators.steps import CropDark, Denormalise, Normalise, Resize, ToTensor
from lumagrade.plans.inputs import (
    TENSOR_BYTES,
    transform_and_publish,
    read_valid_rasters,
)
from lumagrade.runtime import resolve_output_folder, ensure_parallelism
from lumagrade.settings import DARK_TOLERANCE, IMAGE_SIZE, TRAINING_MEAN, TRAINING_STD
from lumagrade.sources.outputs import publish_with_quarantine
from lumagrade.sources.tables import read_table

__all__ = [
    "rasters_to_rgb",
    "rasters_to_grey",
    "crop_dark_margins",
    "resize_bilinear",
    "resize_antialiased",
    "normalised_tensors",
    "denormalise_for_display",
]


def rasters_to_rgb(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Convert each valid raster to RGB.

    Invalid rasters are quarantined in ``<out>/images``, with their data preserved in the ``original`` column.
    """
    is_valid = col("sound")
    rasters = (
        read_table(spark, tables, "rasters")
        .withColumn("sound", is_valid_raster())
        .withColumn("original", when(~is_valid, struct("diagnosis", *RASTERS.columns)))
        .withColumn("pixels", when(is_valid, col("pixels")))
        .fillna(0, ["height", "width", "channels"])
        .drop("diagnosis")
    )
    converted = transform_images(rasters, RASTERS, [to_rgb], [*IMAGE, CHECKSUM])
    target = f"{resolve_output_folder(spark, out)}/images"
    published = publish_with_quarantine(
        converted, target, rejected=~is_valid, row_bytes=TENSOR_BYTES
    )
    return published.select("raster_id", "sound", "height", "width", "checksum")


def rasters_to_grey(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    tolerance: int = DARK_TOLERANCE,
) -> DataFrame:
    """Convert images to greyscale and count the pixels brighter than ``tolerance``."""
    bright_pixel_count = per_image_output(
        "n_lit bigint", lambda image: np.count_nonzero(image > tolerance)
    )
    converted = transform_and_publish(
        read_valid_rasters(spark, tables),
        [to_grey],
        IMAGE,
        [SIZE, bright_pixel_count, CHECKSUM],
        out,
    )
    return converted.select("raster_id", "height", "width", "n_lit", "checksum")


def crop_dark_margins(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    tolerance: int = DARK_TOLERANCE,
) -> DataFrame:
    """Remove dark pixel rows and columns from each image. Greyscale images are not converted to RGB."""
    cropped = transform_and_publish(
        read_valid_rasters(spark, tables),
        [CropDark(tolerance)],
        IMAGE,
        [SIZE, CHANNEL_COUNT, CHECKSUM],
        out,
    )
    return cropped.select(
        "raster_id", "all_dark", "height", "width", "channels", "checksum"
    )


def resize_bilinear(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    height: int = IMAGE_SIZE,
    width: int = IMAGE_SIZE,
) -> DataFrame:
    """Resize images without antialiasing, matching the preprocessing for channel statistics."""
    steps = [to_rgb, Resize(height, width, antialias=False)]
    resized = transform_and_publish(
        ensure_parallelism(read_valid_rasters(spark, tables)),
        steps,
        PACKED_IMAGE,
        [SIZE, CHECKSUM],
        out,
    )
    return resized.select("raster_id", "height", "width", "checksum")


def resize_antialiased(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    height: int = IMAGE_SIZE,
    width: int = IMAGE_SIZE,
) -> DataFrame:
    """Resize images with antialiasing when downscaling, matching the preprocessing for training and scoring."""
    rasters = read_valid_rasters(spark, tables).selectExpr(
        "*", f"height > {height} OR width > {width} AS shrunk"
    )
    resized = transform_and_publish(
        ensure_parallelism(rasters),
        [to_rgb, Resize(height, width)],
        PACKED_IMAGE,
        [SIZE, CHECKSUM],
        out,
    )
    return resized.select("raster_id", "shrunk", "height", "width", "checksum")


def normalised_tensors(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    mean: Sequence[float] = TRAINING_MEAN,
    std: Sequence[float] = TRAINING_STD,
) -> DataFrame:
    """Convert images to normalised channel-first tensors without resizing."""
    steps = [to_rgb, ToTensor("float64"), Normalise(mean, std)]
    value_range = per_image_output("min_value double, max_value double", np.min, np.max)
    tensors = transform_and_publish(
        read_valid_rasters(spark, tables),
        steps,
        TENSOR,
        [VALUE_COUNT, value_range, ENERGY],
        out,
    )
    return tensors.select("raster_id", "n_values", "min_value", "max_value", "energy")


def denormalise_for_display(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Convert normalised tensors back to channel-last images for display, and count the clipped values."""
    steps = [to_rgb, ToTensor("float64"), Normalise(), Denormalise()]
    summary_outputs = [per_image_output("mean_value double", np.mean), WEIGHTED_SUM]
    images = transform_and_publish(
        read_valid_rasters(spark, tables), steps, TENSOR, summary_outputs, out
    )
    return images.select("raster_id", "n_clipped", "mean_value", "weighted_sum")
