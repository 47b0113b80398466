"""Test decoding, resizing, channel statistics and datasets against brute-force reference implementations."""

import numpy as np
import pytest
from lumagrade.operators.image_outputs import CHECKSUM, TENSOR, deserialise_tensor
from lumagrade.operators.images import IMAGES, TENSORS, transform_images
from lumagrade.operators.steps import Denormalise
from lumagrade.operators.stores import UnusableFilesError
from lumagrade.plans import datasets, inventory, preparation
from lumagrade.sources.outputs import read_published
from tests.support import brute_force
from tests.support.builders import NOON, random_image, png, write_table
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)


def summarise_image(image):
    return {
        "height": image.shape[0],
        "width": image.shape[1],
        "checksum": brute_force.checksum(image),
    }


def test_decodes_png_files_and_quarantines_corrupt_files(spark, tables, tmp_path):
    files = {
        r["file_path"]: r["file_bytes"] for r in read_table_rows(tables, "input_files")
    }
    images = {
        path: brute_force.decode(data)
        for path, data in files.items()
        if path.lower().endswith(".png")
    }
    unreadable_fields = {"status": "unreadable"} | dict.fromkeys(
        ["height", "width", "source_channels", "checksum"]
    )
    expected = [
        (
            {"file_path": path, **unreadable_fields}
            if image is None
            else {
                "file_path": path,
                "status": "ok",
                "source_channels": image.shape[2],
                **summarise_image(brute_force.to_rgb(image)),
            }
        )
        for path, image in images.items()
    ]
    assert_same_rows(inventory.decode_png_files(spark, tables, str(tmp_path)), expected)
    for path, row in collect_by_key(
        read_published(spark, f"{tmp_path}/images"), "file_path"
    ).items():
        if images[path] is None:
            assert (
                row["quarantined"]
                and row["fault"]
                and row["faulty_bytes"] == files[path]
            )
        else:
            assert (
                list(row["pixels"]) == brute_force.to_rgb(images[path]).ravel().tolist()
            )


def test_strict_decoding_raises_on_corrupt_files(spark, odd_tables):
    with pytest.raises(UnusableFilesError, match="12 files .*test_images/cut.png"):
        inventory.decode_png_files(spark, odd_tables, strict=True)


def test_bilinear_resize(spark, tables):
    rasters = brute_force.load_valid_rasters(tables)
    expected = [
        {"raster_id": key, **summarise_image(brute_force.resize(image, False))}
        for key, image in rasters.items()
    ]
    assert_same_rows(preparation.resize_bilinear(spark, tables), expected)


@pytest.mark.parametrize(("height", "width"), [(320, 320), (5, 18)])
def test_antialiased_resize_report_and_stored_images_match_reference(
    spark, tables, tmp_path, height, width
):
    expected = [
        {"raster_id": key, "shrunk": image.shape[0] > height or image.shape[1] > width}
        | summarise_image(brute_force.resize(image, True, height, width))
        for key, image in brute_force.load_valid_rasters(tables).items()
    ]
    assert_same_rows(
        preparation.resize_antialiased(spark, tables, str(tmp_path), height, width),
        expected,
    )
    stored_df = read_published(spark, f"{tmp_path}/images").withColumnRenamed(
        "checksum", "reported"
    )
    assert all(
        row["checksum"] == row["reported"]
        for row in collect_rows(transform_images(stored_df, IMAGES, [], [CHECKSUM]))
    )


def test_writes_rgb_images_and_quarantines_invalid_rasters(spark, odd_tables, tmp_path):
    preparation.rasters_to_rgb(spark, odd_tables, str(tmp_path))
    valid_rasters = brute_force.load_valid_rasters(odd_tables)
    images_df = read_published(spark, f"{tmp_path}/images")
    stored_rows = collect_by_key(images_df.filter("NOT quarantined"), "raster_id")
    expected_pixels = {
        key: image.ravel().tolist() for key, image in valid_rasters.items()
    }
    assert {
        key: list(row["pixels"]) for key, row in stored_rows.items()
    } == expected_pixels
    invalid_rows = [
        row
        for row in read_table_rows(odd_tables, "rasters")
        if row["raster_id"] not in valid_rasters
    ]
    assert_same_rows(
        images_df.filter("quarantined").select("raster_id", "original.*"), invalid_rows
    )


def test_denormalising_stored_tensors_restores_source_images(
    spark, odd_tables, tmp_path
):
    channel_stats = ((0.1, 0.2, 0.3), (0.5, 0.25, 0.125))
    preparation.normalised_tensors(spark, odd_tables, str(tmp_path), *channel_stats)
    restored_df = transform_images(
        read_published(spark, f"{tmp_path}/images"),
        TENSORS,
        [Denormalise(*channel_stats)],
        TENSOR,
    )
    rows = collect_by_key(restored_df, "raster_id")
    for key, image in brute_force.load_valid_rasters(odd_tables).items():
        np.testing.assert_allclose(
            deserialise_tensor(rows[key]["shape"], rows[key]["values"]),
            image / 255,
            atol=1e-6,
        )


def test_manifest_rows_are_joined_to_tensors(spark, tables, tmp_path):
    readable_entries = {
        (dataset, manifest_row["row_no"]): (
            manifest_row,
            image.transpose(2, 0, 1) / 255,
        )
        for dataset in ("train", "test")
        for manifest_row, image in brute_force.load_manifest_images(tables, dataset)
    }
    expected = [
        {
            "dataset": dataset,
            "diagnosis": None,
            **manifest_row,
            "height": tensor.shape[1],
            "width": tensor.shape[2],
        }
        | {
            "value_sum": tensor.sum().item(),
            "weighted_sum": brute_force.checksum(tensor),
        }
        for (dataset, _), (manifest_row, tensor) in readable_entries.items()
    ]
    assert_same_rows(datasets.manifest_tensors(spark, tables), expected)
    assert_same_rows(datasets.manifest_tensors(spark, tables, str(tmp_path)), expected)
    stored_rows = collect_by_key(
        read_published(spark, f"{tmp_path}/tensors"), "dataset", "row_no"
    )
    assert len(stored_rows) == len(
        read_table_rows(tables, "train_manifest")
        + read_table_rows(tables, "test_manifest")
    )
    for key, row in stored_rows.items():
        if key in readable_entries:
            np.testing.assert_allclose(
                deserialise_tensor(row["shape"], row["values"]),
                readable_entries[key][1],
                atol=1e-7,
            )
        else:
            assert row["quarantined"] and row["status"] in ("missing", "unreadable")


@pytest.mark.parametrize("n", [2, 16])
def test_preview_selects_first_readable_images_per_class(spark, tables, n):
    readable_entries = sorted(
        brute_force.load_manifest_images(tables, "train"),
        key=lambda pair: pair[0]["row_no"],
    )
    expected = [
        {"slot": slot, **manifest_row, **summarise_image(image)}
        for grade in range(5)
        for slot, (manifest_row, image) in enumerate(
            [pair for pair in readable_entries if pair[0]["diagnosis"] == grade][:n]
        )
    ]
    assert_same_rows(datasets.preview_class_images(spark, tables, n), expected)


def test_preview_skips_any_number_of_missing_files(spark, tmp_path):
    write_table(
        tmp_path, "train_manifest", [(n, f"id{n}", int(n == 0)) for n in range(300)]
    )
    files = [
        (f"train_images/id{n}.png", None, NOON, png(random_image(2, 2)))
        for n in (0, 1, 299)
    ]
    write_table(tmp_path, "input_files", files)
    preview_rows = collect_by_key(
        datasets.preview_class_images(spark, str(tmp_path)), "diagnosis", "slot"
    )
    assert {key: row["row_no"] for key, row in preview_rows.items()} == {
        (0, 0): 1,
        (0, 1): 299,
        (1, 0): 0,
    }
