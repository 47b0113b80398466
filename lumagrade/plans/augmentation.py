"""Random image augmentation jobs. Results are deterministic for a given seed and epoch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, inline

from lumagrade.functions.pixels import tile, to_rgb
from lumagrade.functions.png import encode_png
from lumagrade.operators.image_outputs import (
    ENERGY,
    PACKED_TENSOR,
    PIXELS,
    SIZE,
    VALUE_COUNT,
)
from lumagrade.operators.images import (
    RASTERS,
    stack_tensors,
    build_tensor_batches,
    transform_images,
)
from lumagrade.operators.joins import bloom_prefilter, salted_lookup_join
from lumagrade.operators.labels import is_valid_grade
from lumagrade.operators.sampling import BalancedSampler, batch_number
from lumagrade.operators.steps import (
    TRAINING_AUGMENTATION,
    ColourJitter,
    Denormalise,
    RandomAffine,
    RandomCrop,
    RandomFlips,
    RandomApply,
    Step,
    Steps,
    build_preprocessing_steps,
    with_random_params,
)
from lumagrade.plans.inputs import (
    TENSOR_BYTES,
    transform_and_publish,
    read_valid_rasters,
)
from lumagrade.runtime import (
    collect_at_most,
    materialise,
    resolve_output_folder,
    pack,
    ship_package,
    ensure_parallelism,
)
from lumagrade.settings import BATCH_SIZE, SEED
from lumagrade.sources.outputs import publish

__all__ = [
    "random_rotate_shear",
    "random_affine_shift",
    "random_flips",
    "random_colour_jitter",
    "random_crop",
    "training_transform",
    "full_augmentation",
    "balanced_augmented_epoch",
    "preview_training_batch",
]

_TRAINING_STEPS = build_preprocessing_steps([TRAINING_AUGMENTATION])


def _augment_rasters(
    spark: SparkSession,
    tables: str,
    step: Step,
    seed: int,
    epoch: int,
    *parameters: str,
) -> DataFrame:
    rasters_df = with_random_params(
        read_valid_rasters(spark, tables), [step], "raster_id", seed, epoch
    )
    augmented_df = transform_images(rasters_df, RASTERS, [to_rgb, step], [SIZE, PIXELS])
    return augmented_df.select("raster_id", *parameters, "height", "width", "pixels")


def random_rotate_shear(
    spark: SparkSession, tables: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Randomly rotate and shear about half of the images."""
    return _augment_rasters(
        spark, tables, TRAINING_AUGMENTATION, seed, epoch, "applied", "angle", "shear"
    )


def random_affine_shift(
    spark: SparkSession, tables: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Randomly rotate and shear every image, and translate it by up to 10% of its height."""
    return _augment_rasters(
        spark,
        tables,
        RandomAffine(translate=(0, 0.1)),
        seed,
        epoch,
        "angle",
        "shear",
        "shift_y",
    )


def random_flips(
    spark: SparkSession, tables: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Apply independent horizontal and vertical flips, each to about a third of the images."""
    return _augment_rasters(
        spark, tables, RandomFlips(), seed, epoch, "flip_h", "flip_v"
    )


def random_colour_jitter(
    spark: SparkSession, tables: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Increase the brightness, contrast and saturation of about half of the images by random factors."""
    parameters = ("applied", "brightness", "contrast", "saturation")
    return _augment_rasters(
        spark, tables, RandomApply([ColourJitter()]), seed, epoch, *parameters
    )


def random_crop(
    spark: SparkSession,
    tables: str,
    height: int = 16,
    width: int = 16,
    seed: int = SEED,
    epoch: int = 1,
) -> DataFrame:
    """Crop every image at a random position."""
    return _augment_rasters(
        spark, tables, RandomCrop(height, width), seed, epoch, "top_row", "left_column"
    )


def training_transform(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    steps: Steps = _TRAINING_STEPS,
    seed: int = SEED,
    epoch: int = 1,
) -> DataFrame:
    """Apply steps that produce a tensor: by default resize, sometimes rotate and shear, scale and normalise.

    Writes the packed tensors to ``<out>/images`` and reports each image's random parameters.
    """
    rasters_df = with_random_params(
        ensure_parallelism(read_valid_rasters(spark, tables)),
        steps,
        "raster_id",
        seed,
        epoch,
    )
    return transform_and_publish(
        rasters_df, steps, PACKED_TENSOR, [VALUE_COUNT, ENERGY], out
    ).drop("shape", "values")


def full_augmentation(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    window: int = 288,
    seed: int = SEED,
    epoch: int = 1,
) -> DataFrame:
    """Run the training transform with all augmentations: crop, both flips, colour jitter and an affine transform.

    The last two share one ``RandomApply``, so they are applied or skipped together.
    """
    steps = build_preprocessing_steps(
        [
            RandomCrop(window, window),
            RandomFlips(),
            RandomApply([ColourJitter(), RandomAffine()]),
        ]
    )
    return training_transform(spark, tables, out, steps, seed, epoch).drop(
        "top_fraction", "left_fraction"
    )


def _load_rasters_and_sampler(
    spark: SparkSession, tables: str, seed: int
) -> tuple[DataFrame, BalancedSampler]:
    rasters_df = read_valid_rasters(spark, tables, "diagnosis").filter(is_valid_grade())
    labels_df = materialise(pack(rasters_df.select("raster_id", "diagnosis")))
    return rasters_df, BalancedSampler(labels_df, "raster_id", "diagnosis", seed)


def _with_params_and_batch_no(
    samples_df: DataFrame, seed: int, epoch: int
) -> DataFrame:
    return with_random_params(
        samples_df, _TRAINING_STEPS, "draw_no", seed, epoch
    ).withColumn("batch_no", batch_number("draw_no"))


def balanced_augmented_epoch(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    seed: int = SEED,
    epoch: int = 1,
) -> DataFrame:
    """Generate one epoch of class-balanced samples, each resized, independently augmented and normalised.

    Writes the stacked tensors and labels to ``<out>/batches``, one row per batch.
    """
    rasters_df, sampler = _load_rasters_and_sampler(spark, tables, seed)
    samples_df = materialise(
        _with_params_and_batch_no(sampler.draw([epoch]), seed, epoch)
    )
    filtered_df = bloom_prefilter(rasters_df.drop("diagnosis"), samples_df, "raster_id")
    sampled_rasters_df = salted_lookup_join(
        samples_df, filtered_df, "raster_id", salt_by="draw_no"
    )
    batches_df = build_tensor_batches(
        sampled_rasters_df, RASTERS, _TRAINING_STEPS, "diagnosis", "draw_no", ENERGY
    )
    published_df = publish(
        batches_df,
        f"{resolve_output_folder(spark, out)}/batches",
        row_bytes=BATCH_SIZE * TENSOR_BYTES,
    )
    return published_df.select(inline("members")).select(
        "draw_no",
        "batch_no",
        "raster_id",
        "diagnosis",
        "applied",
        "angle",
        "shear",
        "energy",
    )


def preview_training_batch(
    spark: SparkSession, tables: str, seed: int = SEED, epoch: int = 1
) -> DataFrame:
    """Render an epoch's first batch of model inputs as a PNG grid, with its class labels as the title."""

    def render_grid(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("draw_no")
        grid = tile(
            np.rint(
                255 * stack_tensors(batch, RASTERS, [*_TRAINING_STEPS, Denormalise()])
            ).astype(np.uint8)
        )
        title = ", ".join(map(str, batch["diagnosis"].to_pylist()))
        return pa.table(
            {"n_images": [len(batch)], "title": [title], "png": [encode_png(grid)]}
        )

    ship_package(spark)
    rasters_df, sampler = _load_rasters_and_sampler(spark, tables, seed)
    first_batch_df = materialise(
        _with_params_and_batch_no(
            sampler.draw([epoch], n_draws=BATCH_SIZE), seed, epoch
        )
    )
    raster_ids = [
        sample.raster_id
        for sample in collect_at_most(first_batch_df, BATCH_SIZE, "draws")
    ]
    sampled_rasters_df = rasters_df.filter(col("raster_id").isin(raster_ids))
    grouped = sampled_rasters_df.join(
        broadcast(first_batch_df), ["raster_id", "diagnosis"]
    ).groupBy("batch_no")
    return grouped.applyInArrow(
        render_grid, "n_images bigint, title string, png binary"
    )
