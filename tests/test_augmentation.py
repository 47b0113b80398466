from collections import Counter

import numpy as np
import pytest

from lumagrade.functions.pixels import to_rgb
from lumagrade.operators.image_outputs import SIZE, deserialise_tensor
from lumagrade.operators.images import RASTERS, transform_images
from lumagrade.operators.steps import (
    RandomAffine,
    RandomFlips,
    RandomApply,
    ToTensor,
    with_random_params,
)
from lumagrade.plans import augmentation
from lumagrade.plans.inputs import read_valid_rasters
from lumagrade.sources.outputs import read_published
from tests.support import brute_force
from tests.support.builders import write_table
from tests.support.compare import assert_plausible_count, collect_by_key, collect_rows

N_COPIES = 3000


@pytest.fixture(scope="module")
def copies(tmp_path_factory):
    """Write one 30x18 image under many IDs to test the distribution of random parameters."""
    rows = [(raster_id, 0, 30, 18, 1, bytes(540)) for raster_id in range(N_COPIES)]
    return write_table(tmp_path_factory.mktemp("copies"), "rasters", rows)


def pair_with_source_images(result_df, tables):
    rows = collect_by_key(result_df, "raster_id")
    images = brute_force.load_valid_rasters(tables)
    assert rows.keys() == images.keys()
    return [(rows[key], image) for key, image in images.items()]


def row_to_image(row):
    return np.frombuffer(row["pixels"], np.uint8).reshape(
        row["height"], row["width"], 3
    )


def apply_colour_jitter(image, row):
    values = np.clip(image * row["brightness"], 0, 255)
    mean = np.mean(values @ [0.299, 0.587, 0.114])
    values = np.clip(mean + row["contrast"] * (values - mean), 0, 255)
    grey = (values @ [0.299, 0.587, 0.114])[:, :, None]
    return np.clip(grey + row["saturation"] * (values - grey), 0, 255)


def approx_squared_checksum(tensor):
    return pytest.approx(brute_force.checksum(tensor**2), rel=1e-5)


def test_rotation_and_shear(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.random_rotate_shear(spark, tables), tables
    ):
        assert row["applied"] or (row["angle"], row["shear"]) == (0, 0)
        np.testing.assert_array_equal(
            row_to_image(row), brute_force.warp(image, row["angle"], row["shear"])
        )


def test_vertical_shift(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.random_affine_shift(spark, tables), tables
    ):
        assert abs(row["shift_y"]) <= len(image) / 10 + 0.5
        np.testing.assert_array_equal(
            row_to_image(row),
            brute_force.warp(image, row["angle"], row["shear"], row["shift_y"]),
        )


def test_flips(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.random_flips(spark, tables), tables
    ):
        axes = [axis for axis, name in enumerate(("flip_v", "flip_h")) if row[name]]
        np.testing.assert_array_equal(np.flip(row_to_image(row), axes), image)


def test_colour_jitter(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.random_colour_jitter(spark, tables), tables
    ):
        assert row["applied"] or (
            row["brightness"],
            row["contrast"],
            row["saturation"],
        ) == (1, 1, 1)
        np.testing.assert_allclose(
            row_to_image(row), apply_colour_jitter(image, row), atol=0.501
        )


def test_cropping(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.random_crop(spark, tables), tables
    ):
        assert (row["height"], row["width"]) == tuple(np.minimum(16, image.shape[:2]))
        np.testing.assert_array_equal(
            row_to_image(row), image[row["top_row"] :, row["left_column"] :][:16, :16]
        )


def test_training_transform(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.training_transform(spark, tables), tables
    ):
        assert row["n_values"] == 3 * 320 * 320
        assert row["energy"] == approx_squared_checksum(
            brute_force.prepare_model_input(image, row["angle"], row["shear"])
        )


def test_full_augmentation(spark, tables):
    for row, image in pair_with_source_images(
        augmentation.full_augmentation(spark, tables), tables
    ):
        cropped = brute_force.resize(image, True)[
            row["top_row"] :, row["left_column"] :
        ][:288, :288]
        flipped = cropped[:: -1 if row["flip_v"] else 1, :: -1 if row["flip_h"] else 1]
        warped = brute_force.warp(
            np.rint(apply_colour_jitter(flipped, row)), row["angle"], row["shear"]
        )
        assert (row["n_values"], row["energy"]) == (
            3 * 288 * 288,
            approx_squared_checksum(brute_force.normalise(warped)),
        )


def test_custom_steps_and_nested_random_apply(spark, odd_tables, tmp_path):
    inner = RandomApply([lambda image: image // 2], name="dimmed")
    steps = [
        to_rgb,
        RandomApply([lambda image: 255 - image, inner], name="inverted"),
        ToTensor(),
    ]
    augmentation.training_transform(spark, odd_tables, str(tmp_path), steps)
    for row, image in pair_with_source_images(
        read_published(spark, f"{tmp_path}/images"), odd_tables
    ):
        assert row["inverted"] or not row["dimmed"]
        expected = (255 - image if row["inverted"] else image) // (
            2 if row["dimmed"] else 1
        )
        tensor = deserialise_tensor(row["shape"], row["values"])
        np.testing.assert_allclose(tensor, expected.transpose(2, 0, 1) / 255, atol=1e-7)


def test_missing_or_duplicate_random_params_raise(spark, odd_tables):
    rasters_df = read_valid_rasters(spark, odd_tables)
    with pytest.raises(ValueError, match="flip_h"):
        transform_images(rasters_df, RASTERS, [RandomFlips()], [SIZE])
    with pytest.raises(ValueError, match="angle"):
        with_random_params(rasters_df, [RandomAffine(), RandomAffine()], "raster_id")


def test_flips_are_independent(spark, copies):
    counts = Counter(
        (row["flip_h"], row["flip_v"])
        for row in collect_rows(augmentation.random_flips(spark, copies))
    )
    for flips, count in counts.items():
        assert_plausible_count(
            count, N_COPIES, np.prod([0.33 if flipped else 0.67 for flipped in flips])
        )


def test_rotation_and_shear_apply_to_half_of_rows_with_independent_uniform_angles(
    spark, copies
):
    applied = [
        row
        for row in collect_rows(augmentation.random_rotate_shear(spark, copies))
        if row["applied"]
    ]
    bin_counts = Counter((row["angle"] // 180, row["shear"] // 22.5) for row in applied)
    assert bin_counts.keys() == {
        (angle, shear) for angle in range(-2, 2) for shear in range(-2, 2)
    }
    assert_plausible_count(len(applied), N_COPIES, 0.5)
    for count in bin_counts.values():
        assert_plausible_count(count, len(applied), 1 / 16)


def test_crop_offsets_are_uniform(spark, copies):
    crops = collect_rows(augmentation.random_crop(spark, copies, 27))
    offset_counts = Counter((row["top_row"], row["left_column"]) for row in crops)
    assert offset_counts.keys() == {
        (top, left) for top in range(4) for left in range(3)
    }
    for count in offset_counts.values():
        assert_plausible_count(count, N_COPIES, 1 / 12)


def test_random_params_depend_on_seed_and_epoch_but_not_partitioning(spark):
    def sample_params(partitions=1, **options):
        return collect_by_key(
            with_random_params(
                spark.range(50).repartition(partitions),
                [RandomAffine()],
                "id",
                **options,
            ),
            "id",
        )

    assert sample_params() == sample_params(partitions=7)
    assert (
        sample_params()
        != sample_params(seed=1)
        != sample_params(epoch=2)
        != sample_params()
    )


def test_balanced_epoch_is_written_in_batches(spark, tables, tmp_path):
    images = brute_force.load_valid_rasters(tables)
    grades = brute_force.load_raster_grades(tables)
    samples = collect_by_key(
        augmentation.balanced_augmented_epoch(spark, tables, str(tmp_path)), "draw_no"
    )
    assert sorted(samples) == list(range(len(grades)))
    assert len({row["angle"] for row in samples.values() if row["applied"]}) == sum(
        r["applied"] for r in samples.values()
    )

    batches = read_published(spark, f"{tmp_path}/batches").toArrow().sort_by("batch_no")
    assert [len(labels) for labels in batches["labels"]] == [
        min(16, remaining) for remaining in range(len(grades), 0, -16)
    ]
    for draw_no, row in samples.items():
        assert (row["batch_no"], row["diagnosis"]) == (
            draw_no // 16,
            grades[row["raster_id"]],
        )
        tensor = brute_force.prepare_model_input(
            images[row["raster_id"]], row["angle"], row["shear"]
        )
        assert row["energy"] == approx_squared_checksum(tensor)
        labels, shape, values = (
            batches[name][draw_no // 16].as_py()
            for name in ("labels", "shape", "values")
        )
        assert labels[draw_no % 16] == row["diagnosis"]
        np.testing.assert_allclose(
            deserialise_tensor(shape, values)[draw_no % 16], tensor, atol=1e-5
        )


def test_preview_shows_first_batch_of_epoch(spark, small_tables):
    (preview,) = collect_rows(augmentation.preview_training_batch(spark, small_tables))
    samples = collect_by_key(
        augmentation.balanced_augmented_epoch(spark, small_tables), "draw_no"
    )
    assert preview["title"] == ", ".join(
        str(samples[draw_no]["diagnosis"]) for draw_no in range(16)
    )
    grid = brute_force.decode(preview["png"])
    last_sample = samples[15]
    resized = brute_force.resize(
        brute_force.load_valid_rasters(small_tables)[last_sample["raster_id"]], True
    )
    assert grid.shape == (2 * 322 + 2, 8 * 322 + 2, 3)
    np.testing.assert_allclose(
        grid[-322:-2, -322:-2],
        brute_force.warp(resized, last_sample["angle"], last_sample["shear"]),
        atol=7,
    )
