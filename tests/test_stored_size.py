"""Tests that images and tensors are stored compactly and round-trip losslessly."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from lumagrade.cli import discover_jobs
from lumagrade.functions.packing import (
    pack_pixels,
    pack_tensor,
    unpack_pixels,
    unpack_tensor,
)
from lumagrade.sources.outputs import write_parquet
from tests.support.builders import random_image, png, write_table


@pytest.fixture
def stored_bytes(spark, tmp_path):
    """Run a job on one small random image and return the size of the largest Parquet file in an output table."""
    image = np.uint8(random_image(20, 24, top=60))
    write_table(tmp_path, "rasters", [(1, 2, *image.shape, image.tobytes())])
    write_table(
        tmp_path,
        "input_files",
        [{"file_path": "train_images/a.png", "file_bytes": png(image)}],
    )
    write_table(tmp_path, "train_manifest", [(0, "a", 2)])

    def run(job, table="images"):
        discover_jobs()[job](spark, str(tmp_path), f"{tmp_path}/out")
        return max(
            path.stat().st_size
            for path in (tmp_path / "out" / table).rglob("*.parquet")
        )

    return run


def test_cropped_images_are_stored_compactly(stored_bytes):
    assert stored_bytes("crop_resize_dataset") < 86_000


def test_partitioned_write_of_large_rows_skips_sort(spark, tmp_path):
    def emit_rows_and_poll_output(batches):
        list(batches)
        for i in range(4):
            yield pa.record_batch(
                {"values": [bytes(1 << 20)], "side": [i % 2], "waited": [False]}
            )
        deadline = time.monotonic() + 30
        while (
            not (write_started := any(Path(tmp_path).rglob("*.parquet")))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        yield pa.record_batch(
            {"values": [b""], "side": [0], "waited": [not write_started]}
        )

    df = spark.range(1, numPartitions=1).mapInArrow(
        emit_rows_and_poll_output, "values binary, side bigint, waited boolean"
    )
    write_parquet(df, f"{tmp_path}/rows", ["side"], row_bytes=1 << 20)
    stored_rows = (
        spark.read.parquet(f"{tmp_path}/rows").select("side", "waited").collect()
    )
    assert sorted(stored_rows) == [(0, False)] * 3 + [(1, False)] * 2
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize(
    "tensor",
    [
        (random_image(33, 47).transpose(2, 0, 1) / 255 - 0.4) / 0.08,
        np.ones((2, 3, 21, 21)),
        random_image(40, 40) / 255,
        np.random.default_rng(0).normal(size=(3, 30, 30)),
        np.resize([0.0, -0.0], (30, 30)),
        np.resize([1, np.nan, -np.nan], (30, 30)),
        np.resize([1, np.inf], (30, 30)),
        np.resize([0, 1e-9, 1], (30, 30)),
        np.arange(5),
        np.zeros((0, 30, 30)),
    ],
)
def test_tensor_packing_is_lossless_and_never_increases_size(tensor):
    raw_bytes = np.float32(tensor).tobytes()
    packed = pack_tensor(tensor)
    restored = unpack_tensor(tensor.shape, packed)
    assert (
        restored.shape == tensor.shape
        and restored.tobytes() == raw_bytes
        and len(packed) <= len(raw_bytes)
    )


def test_batches_are_stored_packed(stored_bytes):
    assert stored_bytes("balanced_augmented_epoch", "batches") < 130_000


def test_training_tensors_are_stored_packed(stored_bytes):
    assert stored_bytes("training_transform") < 130_000


@pytest.mark.parametrize("shape", [(1, 1, 1), (1, 7, 3), (9, 1, 3), (33, 47, 4)])
def test_pixel_packing_is_lossless(shape):
    image = np.uint8(random_image(*shape))
    np.testing.assert_array_equal(unpack_pixels(*shape, pack_pixels(image)), image)


@pytest.mark.parametrize("job", ["resize_antialiased", "resize_bilinear"])
def test_resized_images_are_stored_packed(stored_bytes, job):
    assert stored_bytes(job) < 100_000


def test_fully_augmented_tensors_are_stored_packed(stored_bytes):
    assert stored_bytes("full_augmentation") < 140_000
