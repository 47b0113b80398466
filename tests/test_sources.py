"""Tests for file sources, CSV manifests, published outputs, checkpoints and the class folder layout."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lumagrade.operators.image_files import read_rasters
from lumagrade.operators.image_outputs import PIXELS
from lumagrade.operators.images import RASTERS, is_valid_raster, transform_images
from lumagrade.operators.sequences import WordVectors, token_validation_error
from lumagrade.plans import datasets, evaluation, history, inventory, layout
from lumagrade.sources import checkpoints
from lumagrade.sources.checkpoints import (
    load_checkpoint,
    open_checkpoints,
    reload_checkpoint,
    save_checkpoint,
)
from lumagrade.sources.outputs import (
    RunFolder,
    get_latest_version,
    publish,
    publish_csv,
    read_published,
)
from lumagrade.sources.tables import read_table
from tests.support.builders import random_image, png, write_files
from tests.support.compare import (
    assert_same_rows,
    read_csv_lines,
    collect_by_key,
    collect_rows,
)
from tests.support.stops import InjectedFailure, inject_failure


def test_lists_and_decodes_folder_recursively(spark, tmp_path):
    data = png(random_image(2, 3))
    root = write_files(
        tmp_path / "in put",
        {"a.png": data, "0/b %20é.PNG": data, "0/x=1/c.png": b"cut", "notes": b"1"},
    )
    summary = collect_by_key(
        inventory.list_folder(spark, root, f"{tmp_path}/all"), "folder", "extension"
    )
    assert {key: row["total_bytes"] for key, row in summary.items()} == {
        ("", "png"): len(data),
        ("0", "PNG"): len(data),
        ("0/x=1", "png"): 3,
        ("", ""): 1,
    }
    inventory.list_folder(spark, root, f"{tmp_path}/some", "*.png")
    assert collect_by_key(
        read_published(spark, f"{tmp_path}/some/listing"), "file_path"
    ).keys() == {"a.png", "0/x=1/c.png"}
    status_by_path = dict(
        inventory.decode_folder(spark, root, f"{tmp_path}/rgb")
        .select("file_path", "status")
        .collect()
    )
    assert status_by_path == {
        "a.png": "ok",
        "0/b %20é.PNG": "ok",
        "0/x=1/c.png": "unreadable",
    }


def test_oversized_image_fails_job_instead_of_being_marked_unreadable(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a.png": png(random_image(2, 3))})
    with pytest.raises(PySparkException, match="ImageTooLarge"):
        inventory.decode_folder(spark, root, f"{tmp_path}/out", max_pixels=5)
    assert (
        inventory.decode_folder(spark, root, f"{tmp_path}/out", max_pixels=6)
        .first()
        .status
        == "ok"
    )


def test_image_source_rasters_are_converted_to_rgb(spark, tmp_path):
    rasters_df = read_rasters(
        spark,
        write_files(
            tmp_path, {"1/a.png": png(np.uint8([[[1, 2, 3]]])), "1/b.png": b"cut"}
        ),
    )
    assert rasters_df.count() == 2
    images_df = transform_images(
        rasters_df.filter(is_valid_raster()), RASTERS, [], [PIXELS]
    )
    assert [row.pixels for row in images_df.collect()] == [b"\1\2\3"]


def test_invalid_manifest_lines_are_quarantined_with_raw_text(
    spark, odd_tables, tmp_path
):
    inventory.read_manifest_csv(spark, odd_tables, str(tmp_path))
    quarantined_df = (
        read_published(spark, f"{tmp_path}/lines")
        .filter("quarantined")
        .select("file_path", "line", "status")
    )
    expected = {
        ("manifests/b.csv", "id7,1,", "bad_fields"),
        ("manifests/other.csv", "name,grade", "bad_header"),
    }
    assert expected < set(map(tuple, quarantined_df.collect()))


def test_class_names_are_indexed_in_lexicographic_order(spark, odd_tables, tmp_path):
    inventory.index_class_folders(spark, odd_tables, str(tmp_path))
    classes_df = read_published(spark, f"{tmp_path}/classes").select(
        "class_index", "class_name"
    )
    assert sorted(classes_df.collect()) == list(
        enumerate(["0", "1", "10", "2", "4", "ungraded"])
    )


def test_valid_sequences_are_partitioned_by_dataset(spark, odd_tables, tmp_path):
    report_df = datasets.sequence_dataset_check(spark, odd_tables, str(tmp_path))
    folder = get_latest_version(spark, f"{tmp_path}/sequences").folder
    train_rows = collect_rows(
        spark.read.parquet(f"{folder}/quarantined=false/dataset=train")
    )
    assert (
        len(train_rows)
        == report_df.filter("dataset = 'train' AND status = 'ok'").count()
    )
    assert {(len(row["tokens"]), row["label"]) for row in train_rows} == {
        (40, 0),
        (40, 1),
    }


def test_word_vector_join_fallback_matches_broadcast(spark, tables):
    sequences_df = (
        read_table(spark, tables, "train_sequences")
        .filter(token_validation_error().isNull())
        .drop("label")
    )
    vectors_df = read_table(spark, tables, "token_vectors")
    broadcast_rows = collect_by_key(
        WordVectors(vectors_df).embed(sequences_df), "row_no"
    )
    joined_rows = collect_by_key(
        WordVectors(vectors_df, max_broadcast_bytes=0).embed(sequences_df), "row_no"
    )
    assert joined_rows == {
        key: row | {"features": pytest.approx(row["features"])}
        for key, row in broadcast_rows.items()
    }


def test_submission_writes_complete_rows_partitioned_by_run(
    spark, odd_tables, tmp_path
):
    rows = collect_rows(
        evaluation.fold_ensemble_submission(spark, odd_tables, str(tmp_path))
    )
    folder = get_latest_version(spark, f"{tmp_path}/submission").folder
    for run_id in (1, 2):
        complete_rows = sorted(
            [r["qid"], str(r["prediction"])]
            for r in rows
            if (r["run_id"], r["n_folds"]) == (run_id, 5)
        )
        assert (
            complete_rows
            and read_csv_lines(f"{folder}/run_id={run_id}", ["qid", "prediction"])
            == complete_rows
        )
    n_incomplete = (
        read_published(spark, f"{tmp_path}/ensemble").filter("quarantined").count()
    )
    assert 0 < n_incomplete == sum(row["n_folds"] < 5 for row in rows)


def test_rerun_replaces_published_table(spark, odd_tables, tmp_path):
    first_run_rows = collect_rows(
        history.combined_history(spark, odd_tables, str(tmp_path))
    )
    history.combined_history(spark, odd_tables, str(tmp_path))
    assert_same_rows(read_published(spark, f"{tmp_path}/history"), first_run_rows)


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    publish_csv(spark.range(3), str(tmp_path), ["id"], ["id"])
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('lost'), id) AS value"
    )
    with pytest.raises(PySparkException):
        publish_csv(failing_df, str(tmp_path), ["value"], ["id"])
    assert read_csv_lines(get_latest_version(spark, str(tmp_path)).folder, ["id"]) == [
        ["0"],
        ["1"],
        ["2"],
    ]
    assert read_csv_lines(
        publish_csv(spark.range(1), str(tmp_path), ["id"], ["id"]), ["id"]
    ) == [["0"]]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    empty_df = spark.range(0).selectExpr("int(id) AS grade", "id")
    publish(empty_df, str(tmp_path), ["grade"])
    published_df = read_published(spark, str(tmp_path))
    assert (published_df.dtypes, published_df.count()) == (empty_df.dtypes, 0)


def test_run_folder_rejects_resume_with_different_settings(spark, tmp_path):
    RunFolder(spark, str(tmp_path), {"seed": 1})
    with pytest.raises(ValueError, match="other settings"):
        RunFolder(spark, str(tmp_path), {"seed": 2})


def test_single_file_csv_merges_parts_and_is_overwritten_on_rerun(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for n_rows in (50, 3, 0):
        publish_csv(
            spark.range(n_rows), f"{tmp_path}/ids", ["id"], ["id"], single_file=True
        )
        assert (tmp_path / "ids.csv").read_text().split() == [
            "id",
            *map(str, range(n_rows)),
        ]
        assert spark.read.csv(f"{tmp_path}/ids.csv", header=True).count() == n_rows


def test_checkpoint_round_trips_chunked_tensors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(checkpoints, "_PART_VALUES", 7)
    weights = {
        "w": np.arange(200, dtype=np.float32).reshape(8, 25),
        "b": np.float32([0.1, np.inf]),
    }
    np.testing.assert_equal(
        reload_checkpoint(spark, save_checkpoint(spark, str(tmp_path), weights).folder),
        weights,
    )


def test_failed_save_preserves_previous_checkpoint(spark, tmp_path):
    save_checkpoint(spark, str(tmp_path), {"w": np.float32([1])})
    with inject_failure(checkpoints, "commit"), pytest.raises(InjectedFailure):
        save_checkpoint(spark, str(tmp_path), {"w": np.float32([2])})
    assert load_checkpoint(open_checkpoints(spark, str(tmp_path)), "best", {"w": (1,)})[
        "w"
    ].tolist() == [1]
