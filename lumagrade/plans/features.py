"""Precompute frozen-layer features for each image and store them for later training."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from lumagrade.networks.architectures import build_convnet_trunk
from lumagrade.networks.onnx import build_predictor
from lumagrade.operators.image_outputs import TENSOR, WEIGHTED_SUM, per_image_output
from lumagrade.operators.images import PNG_FILES, RASTERS, transform_images
from lumagrade.operators.scoring import Grader, load_stem
from lumagrade.operators.steps import build_preprocessing_steps
from lumagrade.operators.stores import TEST_STORE, filter_folder_files
from lumagrade.plans.inputs import read_valid_rasters
from lumagrade.runtime import resolve_output_folder, pack, ensure_parallelism
from lumagrade.sources.checkpoints import load_checkpoint, read_input_checkpoints
from lumagrade.sources.outputs import publish, publish_with_quarantine
from lumagrade.sources.tables import read_table

__all__ = ["frozen_stem_features", "convnet_trunk_features"]

_TRUNK_FEATURE_BYTES = 4 * 48 * 33 * 33


def publish_raster_features(
    spark: SparkSession, tables: str, stem: Grader, out: str
) -> DataFrame:
    """Write ``raster_id``, ``diagnosis`` and the stem ``features`` of each valid raster to ``<out>/features``."""
    features = stem.features(
        ensure_parallelism(read_valid_rasters(spark, tables, "diagnosis")), RASTERS
    )
    return publish(pack(features), f"{out}/features")


def frozen_stem_features(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    checkpoint_name: str = "pretrained",
) -> DataFrame:
    """Extract and store 16 features per image using the pretrained stem."""
    stem = load_stem(read_input_checkpoints(spark, tables), checkpoint_name)
    published = publish_raster_features(
        spark, tables, stem, resolve_output_folder(spark, out)
    )
    return published.selectExpr(
        "raster_id",
        "posexplode(cast(features AS array<double>)) AS (feature_no, feature_value)",
    )


def convnet_trunk_features(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    checkpoint_name: str = "convnet",
) -> DataFrame:
    """Run the six convolutional layers on the test images and write 52,272 features each to ``<out>/features``.

    Unreadable files are recorded in that table's quarantine.
    """
    trunk = build_convnet_trunk()
    weights = load_checkpoint(
        read_input_checkpoints(spark, tables), checkpoint_name, trunk.shapes()
    )
    files = filter_folder_files(
        read_table(spark, tables, "input_files"), TEST_STORE, ".png"
    ).select("file_path", "file_bytes")
    predictor = build_predictor(trunk, weights)
    steps = [
        *build_preprocessing_steps(),
        lambda tensor: predictor(tensor[None])[0].astype(np.float64),
    ]
    summary = per_image_output(
        "n_features int, feature_sum double, feature_max double",
        np.size,
        np.sum,
        np.max,
    )
    published = publish_with_quarantine(
        transform_images(
            ensure_parallelism(files),
            PNG_FILES,
            steps,
            [*TENSOR, summary, WEIGHTED_SUM],
        ).drop("faulty_bytes"),
        f"{resolve_output_folder(spark, out)}/features",
        rejected=isnotnull("fault"),
        row_bytes=_TRUNK_FEATURE_BYTES,
    )
    valid_features = published.filter("NOT quarantined")
    return valid_features.select(
        "file_path", "n_features", "feature_sum", "feature_max", "weighted_sum"
    )
