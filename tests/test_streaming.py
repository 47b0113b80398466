"""Tests that streaming jobs match the batch jobs across incremental loads, restarts and micro-batch failures."""

from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from lumagrade.plans import evaluation, history
from lumagrade.sources.tables import read_table
from lumagrade.streaming import jobs, logs, photographs
from lumagrade.streaming.jobs import read_table_stream
from lumagrade.streaming.watch import watch
from tests.support import brute_force
from tests.support.builders import random_image, png, write_files, write_table
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    read_table_rows,
)
from tests.support.stops import InjectedFailure, inject_failure


@pytest.fixture
def in_deliveries(spark, odd_tables, tmp_path):
    """Load a table in three increments, restarting the job after each and once more with no new data."""

    def run(job, table):
        rows = read_table_rows(odd_tables, table)
        for part in range(3):
            input_dir = write_table(
                tmp_path / "in", table, rows[part::3], f"part{part}"
            )
            watch(spark, job, input_dir, odd_tables, f"{tmp_path}/out")
        return watch(spark, job, input_dir, odd_tables, f"{tmp_path}/out")

    return run


@pytest.fixture
def deliver(spark, odd_tables, tmp_path):
    """Append rows to the source table, run the job and return its sorted results."""

    def run(job, table, *rows):
        input_dir = write_table(tmp_path / "in", table, rows, f"part{rows[0][0]}")
        return sorted(
            map(
                tuple,
                watch(spark, job, input_dir, odd_tables, f"{tmp_path}/out").collect(),
            )
        )

    return run


def read_top_level_pngs(tables, folder):
    files = {
        tuple(row["file_path"].rsplit("/", 1)): row["file_bytes"]
        for row in read_table_rows(tables, "input_files")
    }
    return {
        path[-1][:-4]: data
        for path, data in files.items()
        if path[0] == folder and path[-1].endswith(".png")
    }


def test_each_image_is_written_once_to_its_class_partition(
    odd_tables, in_deliveries, tmp_path
):
    grades = defaultdict(list)
    for row in read_table_rows(odd_tables, "train_manifest"):
        grades[row["id_code"]] += (
            [row["diagnosis"]] if row["diagnosis"] in range(5) else []
        )
    expected = [
        {
            "id_code": id_code,
            "file_bytes": data,
            "diagnosis": min(grades[id_code], default=-1),
        }
        for id_code, data in read_top_level_pngs(odd_tables, "train_images").items()
        if data is not None
    ]
    result_df = in_deliveries("class_folders", "input_files")
    assert_same_rows(result_df, expected)
    assert (tmp_path / "out/results/diagnosis=-1").is_dir()
    ungraded = collect_by_key(
        photographs.summarise_class_folders(result_df), "diagnosis"
    )[-1]
    assert (ungraded["n_files"], ungraded["first_id"], ungraded["last_id"]) == (
        2,
        "ungraded",
        "unlisted",
    )


def test_ingests_images_from_raw_files(spark, odd_tables, tmp_path):
    write_files(
        tmp_path / "in/train_images", {"_b.png": b"1", ".c.png": b"2", "e.png": b""}
    )
    for id_code in ("id1", "é %20"):
        input_dir = write_files(
            tmp_path / "in", {f"train_images/{id_code}.png": png(random_image(2, 2))}
        )
        result_df = watch(
            spark,
            "class_folders",
            input_dir,
            odd_tables,
            f"{tmp_path}/out",
            loose_files=True,
        )
    assert sorted(
        row.id_code for row in result_df.filter("diagnosis >= 0").collect()
    ) == ["id1", "é %20"]
    assert sorted(
        row.id_code for row in result_df.filter("diagnosis < 0").collect()
    ) == [".c", "_b", "e"]


def test_channel_statistics_per_site(odd_tables, in_deliveries):
    images_by_site = defaultdict(list)
    images = brute_force.load_readable_images(odd_tables)
    for row in read_table_rows(odd_tables, "input_files"):
        if row["file_path"] in images and row["file_path"].lower().endswith(".png"):
            images_by_site[row["uploader"] or "unknown"].append(
                images[row["file_path"]]
            )
    expected = [
        {
            "uploader": site,
            "n_pixels": sum(image.size // 3 for image in site_images),
            **row,
        }
        for site, site_images in images_by_site.items()
        for row in brute_force.compute_channel_stats(site_images)
    ]
    assert_same_rows(in_deliveries("channel_stats", "input_files"), expected)


def test_early_stopping_matches_batch_job(spark, odd_tables, in_deliveries):
    batch_df = history.early_stop_epochs(spark, odd_tables).selectExpr(
        "*", "n_kept + n_saved AS n_lines"
    )
    assert_same_rows(
        in_deliveries("early_stop", "epoch_log"),
        collect_rows(batch_df.drop("n_kept", "n_saved")),
    )


def test_fold_ensemble_matches_batch_job(spark, odd_tables, in_deliveries):
    batch_df = (
        evaluation.fold_ensemble_submission(spark, odd_tables)
        .filter("n_folds = 5")
        .drop("n_folds")
    )
    assert_same_rows(
        in_deliveries("fold_ensemble", "fold_logits"), collect_rows(batch_df)
    )


def test_epoch_loss_recovers_from_failure_after_write(
    spark, odd_tables, tmp_path, monkeypatch
):
    rows = read_table_rows(odd_tables, "batch_log")
    for part in range(3):
        input_dir = write_table(
            tmp_path / "in", "batch_log", rows[part::3], f"part{part}"
        )

    def create_job():
        return logs.stream_epoch_loss(
            read_table_stream(spark, input_dir, "batch_log", 1), f"{tmp_path}/out", 50
        )

    def write_then_fail(writer, path, mode):
        writer.save(path, "parquet", mode)
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        create_job().catch_up()
    assert_same_rows(
        create_job().catch_up(),
        collect_rows(history.epoch_loss_from_batches(spark, odd_tables)),
    )


def test_validation_accuracy_with_auto_broadcast_disabled(
    spark, odd_tables, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = read_table_rows(odd_tables, "image_logits")
    manifest_df = read_table(spark, odd_tables, "train_manifest")
    for part in range(3):
        input_dir = write_table(
            tmp_path / "in", "image_logits", rows[part::3], f"part{part}"
        )
        stream_df = read_table_stream(spark, input_dir, "image_logits")
        result_df = logs.stream_validation_accuracy(
            stream_df, manifest_df, f"{tmp_path}/out", block_lines=5
        ).catch_up()
    assert_same_rows(
        result_df,
        collect_rows(
            evaluation.validation_loss_accuracy(spark, odd_tables).drop(
                "accuracy", "loss"
            )
        ),
    )


def test_early_stopping_across_state_blocks(spark, odd_tables, tmp_path):
    input_dir = write_table(
        tmp_path / "in", "epoch_log", read_table_rows(odd_tables, "epoch_log")
    )
    job = logs.stream_early_stopping(
        read_table_stream(spark, input_dir, "epoch_log"),
        f"{tmp_path}/out",
        2,
        block_lines=6,
    )
    assert job.results().count() == 0
    batch_df = history.early_stop_epochs(spark, odd_tables, 2).selectExpr(
        "*", "n_kept + n_saved AS n_lines"
    )
    assert_same_rows(job.catch_up(), collect_rows(batch_df.drop("n_kept", "n_saved")))


def test_micro_batch_cost_does_not_grow_with_history(spark, tmp_path, configure):
    # Each micro-batch contains a new run, the next block of one ever-growing epoch, and a late record for an old run.
    configure({"spark.sql.shuffle.partitions": "1"})
    for n in range(1, 37):
        rows = [(10 * n + k, n, 0, 1, k, 16, 1.0) for k in range(3)]
        rows += [(1000 * n + k, 0, 0, 1, 10 * n + k, 16, 2.0) for k in range(10)]
        rows += [(10 * n + 9, (n + 1) // 2, 0, 1, 0, 16, 4.0)]
        input_dir = write_table(tmp_path / "in", "batch_log", rows, f"part{n:02}")
    job = logs.stream_epoch_loss(
        read_table_stream(spark, input_dir, "batch_log", 1),
        f"{tmp_path}/out",
        block_lines=10,
    )
    # Add a corrupt Parquet file so that any micro-batch that reads previous results fails.
    write_files(tmp_path / "out/results", {"trap.parquet": b"no Parquet"})
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    (tmp_path / "out/results/trap.parquet").unlink()

    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    assert len(state_metrics) == 36 and state_metrics[-1].numRowsTotal == 72
    assert max(metrics.numRowsUpdated for metrics in state_metrics) == 3
    read_counts = [
        metrics.customMetrics["rocksdbGetCount"] for metrics in state_metrics
    ]
    assert 0 < max(read_counts[18:]) <= max(read_counts[:18])
    expected = (
        {0: 2.0} | dict.fromkeys(range(1, 19), 2.0) | dict.fromkeys(range(19, 37), 1.0)
    )
    assert dict(job.results().select("run_id", "loss").collect()) == expected


def test_repeated_updates_to_one_record_do_not_grow_state(spark, deliver, tmp_path):
    def get_state_size():
        return len(
            str(spark.read.load(f"{tmp_path}/out/progress", "statestore").collect())
        )

    deliver(
        "epoch_loss",
        "batch_log",
        (10_000, 7, 0, 1, 0, 16, 1.0),
        (10_001, 7, 0, 1, 1, 16, 1.0),
    )
    initial_size = get_state_size()
    for start in (30_000, 20_000):
        updates = [
            (log_id, 7, 0, 1, 1, 16, float(log_id % 7))
            for log_id in range(start, start + 5000)
        ]
        totals = deliver("epoch_loss", "batch_log", *updates)
    assert (
        totals == [(7, 0, 1, 2, 0, 32, (1 + 34_999 % 7) / 2)]
        and get_state_size() == initial_size
    )


def test_reads_start_from_latest_snapshot_after_failed_snapshot_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "_BATCHES_PER_SNAPSHOT", 2)
    for n in range(1, 6):
        rows = [(2 * n, 0, 0, 1, 0, 16, float(n)), (2 * n + 1, n, 0, 1, 0, 16, 1.0)]
        input_dir = write_table(tmp_path / "in", "batch_log", rows, f"part{n}")

    def create_job():
        return logs.stream_epoch_loss(
            read_table_stream(spark, input_dir, "batch_log", 1), f"{tmp_path}/out"
        )

    with inject_failure(jobs, "commit", call=2), pytest.raises(StreamingQueryException):
        create_job().catch_up()
    result_df = create_job().catch_up()
    assert dict(result_df.select("run_id", "loss").collect()) == {
        0: 5.0
    } | dict.fromkeys(range(1, 6), 1.0)
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "v000003",
        "generation=2",
    }


def test_epoch_loss_is_aggregated_across_state_blocks(deliver):
    deliver(
        "epoch_loss", "batch_log", (1, 7, 0, 1, 0, 16, 1.0), (3, 8, 0, 1, 0, 16, 3.0)
    )
    totals = deliver("epoch_loss", "batch_log", (4, 8, 0, 1, 5000, 16, 5.0))
    assert totals == [(7, 0, 1, 1, 0, 16, 1.0), (8, 0, 1, 2, 0, 32, 4.0)]
    stale_row = (2, 8, 0, 1, 0, 16, 9.0)
    assert deliver("epoch_loss", "batch_log", stale_row) == totals


def test_superseded_extreme_loss_does_not_affect_epoch_loss(deliver):
    deliver(
        "epoch_loss", "batch_log", (1, 7, 0, 1, 0, 16, 1.0), (3, 7, 0, 1, 1, 2, 1e300)
    )
    assert deliver("epoch_loss", "batch_log", (4, 7, 0, 1, 1, 2, 4.0)) == [
        (7, 0, 1, 2, 0, 18, 24 / 18)
    ]
    assert deliver("epoch_loss", "batch_log", (2, 7, 0, 1, 1, 2, 9.0)) == [
        (7, 0, 1, 2, 0, 18, 24 / 18)
    ]


def test_fold_average_is_emitted_when_complete_and_retracted_on_null_update(deliver):
    def make_row(log_id, fold, logit):
        return log_id, 7, fold, "test", None, None, "q", logit

    assert (
        deliver(
            "fold_ensemble",
            "fold_logits",
            *(make_row(fold, fold, 0.0) for fold in range(1, 5)),
        )
        == []
    )
    assert deliver("fold_ensemble", "fold_logits", make_row(5, 5, 0.0)) == [
        (7, "q", 0.5, 0)
    ]
    assert deliver("fold_ensemble", "fold_logits", make_row(6, 2, None)) == []


def test_early_stop_decision_is_retracted_when_no_valid_scores_remain(deliver):
    assert deliver("early_stop", "epoch_log", (1, 7, 0, 1, 9, "val", 1.0, 0.5)) == [
        (7, 0, 1, None, 1, 0.5)
    ]
    assert deliver("early_stop", "epoch_log", (2, 7, 0, 1, 9, "val", 1.0, None)) == []


def test_accuracy_is_retracted_when_no_valid_logits_remain(deliver):
    assert deliver(
        "validation_accuracy", "image_logits", (1, 7, 1, "id1", [0, 1, 0, 0, 0])
    ) == [(7, 1, 1, 1, 100.0)]
    assert deliver("validation_accuracy", "image_logits", (2, 7, 1, "id1", None)) == []


def test_query_stays_active_with_processing_time_trigger(spark, tmp_path):
    input_dir = write_table(
        tmp_path / "in", "epoch_log", [(1, 7, 0, 1, 9, "val", 1.0, 0.5)]
    )
    job = logs.stream_early_stopping(
        read_table_stream(spark, input_dir, "epoch_log"), f"{tmp_path}/out"
    )
    query = job.start(every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and job.results().count() == 1
    finally:
        query.stop()


def test_epochs_share_state_blocks_but_track_accuracy_separately(
    spark, deliver, tmp_path
):
    correct_logits = [0, 1, 0, 0, 0]
    incorrect_logits = [1, 0, 0, 0, 0]
    deliver(
        "validation_accuracy",
        "image_logits",
        *((epoch, 7, epoch, "id1", correct_logits) for epoch in range(1, 41)),
    )
    accuracies = deliver(
        "validation_accuracy", "image_logits", (41, 7, 2, "id1", incorrect_logits)
    )
    assert accuracies == [
        (7, epoch, 1, int(epoch != 2), 100.0 * (epoch != 2)) for epoch in range(1, 41)
    ]
    assert spark.read.load(f"{tmp_path}/out/progress", "statestore").count() == 2
