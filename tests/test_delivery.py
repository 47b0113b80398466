"""Test that transform jobs write their images or tensors even when no output path is given."""

import numpy as np
import pytest

from lumagrade import runtime
from lumagrade.cli import discover_jobs
from lumagrade.operators.image_outputs import deserialise_tensor
from lumagrade.sources.outputs import read_published
from tests.support import brute_force
from tests.support.builders import NOON, random_image, png, write_table
from tests.support.compare import collect_rows

IMAGE = np.pad(random_image(330, 6) | 64, ((1, 0), (0, 2), (0, 0))).astype(int)
EXPECTED_DISPLAY_IMAGE = brute_force.normalise(IMAGE).transpose(1, 2, 0) * (
    0.251,
    0.140,
    0.083,
) + (0.457, 0.247, 0.082)


@pytest.fixture
def delivered(spark, tmp_path, monkeypatch):
    """Provide a helper that runs a job with default options on one image and returns its output row and array."""
    monkeypatch.setattr(runtime, "scratch_folder", lambda _: f"{tmp_path}/out")
    write_table(
        tmp_path,
        "rasters",
        [(1, 2, *IMAGE.shape, np.uint8(IMAGE[:, :, ::-1]).tobytes())],
    )
    write_table(
        tmp_path, "input_files", [("train_images/a.png", None, NOON, png(IMAGE))]
    )
    write_table(tmp_path, "train_manifest", [(0, "a", 2)])
    write_table(tmp_path, "test_manifest", [])

    def run_job(job, table="images"):
        discover_jobs()[job](spark, str(tmp_path))
        (row,) = collect_rows(read_published(spark, f"{tmp_path}/out/{table}"))
        if "values" in row:
            return row, deserialise_tensor(row["shape"], row["values"])
        return row, np.frombuffer(row["pixels"], np.uint8).reshape(
            row["height"], row["width"], row["channels"]
        )

    return run_job


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        ("rasters_to_rgb", "images", IMAGE),
        ("rasters_to_grey", "images", (IMAGE @ [[299], [587], [114]] + 500) // 1000),
        ("crop_dark_margins", "images", IMAGE[1:, :6]),
        ("resize_bilinear", "images", brute_force.resize(IMAGE, False)),
        ("resize_antialiased", "images", brute_force.resize(IMAGE, True)),
        ("normalised_tensors", "images", brute_force.normalise(IMAGE)),
        ("denormalise_for_display", "images", EXPECTED_DISPLAY_IMAGE.clip(0, 1)),
        ("manifest_tensors", "tensors", IMAGE.transpose(2, 0, 1) / 255),
    ],
)
def test_deterministic_transform_output_is_written(delivered, job, table, expected):
    np.testing.assert_allclose(delivered(job, table)[1], expected, atol=1e-5)


def test_random_transform_output_is_written_with_sampled_params(delivered):
    row, tensor = delivered("training_transform")
    np.testing.assert_allclose(
        tensor,
        brute_force.prepare_model_input(IMAGE, row["angle"], row["shear"]),
        atol=1e-5,
    )
    row, tensor = delivered("full_augmentation")
    assert tensor.shape == (3, 288, 288) and brute_force.checksum(
        tensor**2
    ) == pytest.approx(row["energy"], rel=1e-5)
    row, (tensor,) = delivered("balanced_augmented_epoch", "batches")
    (sample,) = row["members"]
    np.testing.assert_allclose(
        tensor,
        brute_force.prepare_model_input(IMAGE, sample["angle"], sample["shear"]),
        atol=1e-5,
    )
