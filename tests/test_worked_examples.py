"""Tests that compare reports on small synthetic datasets with hand-computed results."""

import random
from math import exp, inf, log1p, nan

import pytest

from lumagrade.cli import discover_jobs
from tests.support.builders import NOON, write_table
from tests.support.compare import assert_same_rows, collect_by_key

# Predicted grades by epoch for images a, b and c in run 7. The true labels are 0, 0 and 2.
PREDICTIONS = {1: (0, 2, 0), 2: (0, 0, 1), 3: (0, 2, 2)}
# Logits by epoch for sequences 0 to 2 in fold 1 of run 9. The true labels are 1, 0 and 0.
FOLD_LOGITS = {1: (2.0, -2.0, -2.0), 2: (2.0, 1.0, -2.0)}


@pytest.fixture(scope="module")
def worked_tables(tmp_path_factory):
    def one_hot(grade):
        return [float(grade == class_index) for class_index in range(5)]

    def add_ids(*records):
        return [(row_id, *record) for row_id, record in enumerate(records)]

    prediction_rows = [
        (7, epoch, id_code, one_hot(k))
        for epoch, row in PREDICTIONS.items()
        for id_code, k in zip("abc", row)
    ]
    val_rows = [
        (9, 1, "val", epoch, n, None, z)
        for epoch, row in FOLD_LOGITS.items()
        for n, z in enumerate(row)
    ]
    files = {
        "train_images/a.png": b"123",
        "train_images/b.png": b"",
        "test_images/z.png": b"1",
    }
    tables = {
        "input_files": [(path, None, NOON, data) for path, data in files.items()],
        "train_manifest": add_ids(
            ("a", 3),
            ("a", 0),
            ("b", 0),
            ("c", 2),
            ("d", 0),
            ("e", 0),
            ("f", 2),
            ("g", 9),
        ),
        "test_manifest": [
            (40 - 2 * n, "x" if n in (0, 1, 16) else None) for n in range(17)
        ],
        "train_sequences": add_ids(
            *(([1] * 40, label) for label in (1, 0, 0, 1, 0, 0.5))
        ),
        "test_sequences": add_ids(
            ("q", [1, 2, 2, 2] + [0] * 36), ("r", [0] * 40), ("s", [1])
        ),
        "token_vectors": [(0, [0, 0]), (1, [3, 4]), (2, [-1, 4])],
        "rasters": add_ids(
            (2, 1, 2, 3, bytes([9, 9, 0, 9, 9, 102])),
            (2, 2, 1, 1, bytes([0, 102])),
            (7, 1, 1, 1, b"\xff"),
        ),
        "image_logits": add_ids(
            (7, 1, "a", one_hot(4)),
            *prediction_rows,
            (8, 1, "a", one_hot(2)),
            (8, 1, "c", one_hot(0)),
        ),
        "fold_logits": add_ids(*val_rows),
        "epoch_log": add_ids(
            (5, 0, 1, 2, "val", 9.0, 0.99, 1.0),
            (5, 0, 1, 2, "train", 1.5, 0.25, 30.0),
            (5, 0, 1, 2, "val", 0.75, 0.5, 61.0),
            (5, 0, 2, 2, "val", nan, 0.5, 125.0),
        ),
        "batch_log": add_ids(
            *(
                (5, 0, 1, *batch)
                for batch in [(0, 16, 3.0), (7, 16, 1.0), (9, 16, inf), (20, 8, 2.0)]
            )
        ),
    }
    folder = tmp_path_factory.mktemp("worked_tables")
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


MISSING = [("train", name, 1, None, "missing") for name in "cdefg"]
EXPECTED = {
    "list_input_files": [
        ("unknown", "train_images", "png", 2, 1, 3, "train_images/a.png"),
        ("unknown", "test_images", "png", 1, 0, 1, "test_images/z.png"),
    ],
    "embed_sequences WHERE dataset = 'test' OR row_no = 0": [
        ("train", 0, 40, 5.0, 41.0),
        ("test", 0, 4, 4.0, 32.0),
        ("test", 1, 0, 0.0, 0.0),
    ],
    "channel_stats_by_class WHERE channel = 'R'": [
        (2, "R", 2, 4, 51.0, 51.0, 0.2, 0.2),
        (-1, "R", 1, 1, 255.0, 0.0, 1.0, 0.0),
    ],
    "predictions_and_losses WHERE run_id = 7 AND epoch = 1": [
        (7, 1, "a", 0, 0, True, 0.904832),
        (7, 1, "b", 2, 0, False, 1.904832),
        (7, 1, "c", 0, 2, False, 1.904832),
    ],
    "macro_f1_by_epoch": [
        (7, 1, 3, 2, 0.25),
        (7, 2, 3, 3, 1 / 3),
        (7, 3, 3, 2, 2 / 3),
        (8, 1, 2, 2, 0.0),
    ],
    "checkpoint_epochs": [(5, 0, 1, 0.5, 0.0, True), (5, 0, 2, 0.5, 0.5, False)],
    "manifest_file_audit": [
        ("train", "a", 2, 3, "ok"),
        ("train", "b", 1, 0, "empty"),
        ("test", "z", 0, 1, "unlisted"),
        ("test", "x", 3, None, "missing"),
        *MISSING,
    ],
    "row_sampling_weights": [(id_, 0, 4, 1.5, 0.125) for id_ in "abde"]
    + [(id_, 2, 2, 3.0, 0.25) for id_ in "cf"],
    "run_training_class_weights WHERE diagnosis < 3": [
        (7, 0, 2, 2, 1.5),
        (7, 1, 0, 0, None),
        (7, 2, 1, 1, 3.0),
        (8, 0, 3, 1, 4 / 3),
        (8, 1, 0, 0, None),
        (8, 2, 1, 1, 4.0),
    ],
    "ordered_test_batches": [(0, 16, 8, 38, "x" + "," * 15 + "x"), (1, 1, 40, 40, "x")],
    "fold_dataset_sizes": [(9, 1, "val", 3, 1, 1), (9, 1, "train", 2, 1, 1)],
    "confusion_counts WHERE run_id = 7 AND epoch < 3 AND n_images > 0": [
        (7, 1, 0, 0, 1),
        (7, 1, 0, 2, 1),
        (7, 1, 2, 0, 1),
        (7, 2, 0, 0, 2),
        (7, 2, 2, 1, 1),
    ],
    "best_epoch_class_report WHERE run_id = 7": [
        (7, 0, 2, 2, 0, 0, 1.0),
        (7, 1, 2, 0, 1, 0, 0.0),
        (7, 2, 2, 0, 0, 1, 0.0),
        (7, 3, 2, 0, 0, 0, None),
        (7, 4, 2, 0, 0, 0, None),
    ],
    "rank_runs_by_kappa": [(7, 2, 3, 0.727272727, 1), (8, 1, 2, -1.0, 2)],
    "fold_validation_metrics": [
        (9, 1, 1, 1, 0, 0, 2, log1p(exp(-2)), 1.0),
        (9, 1, 2, 1, 1, 0, 1, (2 * log1p(exp(-2)) + log1p(exp(1))) / 3, 2 / 3),
    ],
    "out_of_fold_predictions": [
        (9, 1, 0, 1, 1.0, 1, 0.880797, 1),
        (9, 1, 1, 1, 1.0, 0, 0.119203, 0),
        (9, 1, 2, 1, 1.0, 0, 0.119203, 0),
    ],
    "threshold_sweep WHERE is_best OR threshold_pct IN (11, 73, 89)": [
        (9, 11, 1, 2, 0, 0, 0.25, False),
        (9, 73, 1, 1, 0, 1, 2 / 3, False),
        (9, 74, 1, 0, 0, 2, 1.0, True),
        (9, 89, 0, 0, 1, 2, 0.4, False),
    ],
    "running_loss_reports": [(5, 0, 1, 0, 3.0, 1, 3.0), (5, 0, 1, 20, 2.0, 2, 1.5)],
    "batch_report_lines": [
        (
            5,
            0,
            1,
            0,
            "Epoch 001/002 | Batch: 001/021 | Cost: 3.0000 | Avg Loss: 3.0000",
        ),
        (
            5,
            0,
            1,
            20,
            "Epoch 001/002 | Batch: 021/021 | Cost: 2.0000 | Avg Loss: 1.5000",
        ),
    ],
    "epoch_report_lines": [
        (5, 0, 1, "train", "Epoch 001/002 | train Loss: 1.5000 Acc: 0.2500 | 0m 30s"),
        (5, 0, 1, "val", "Epoch 001/002 | val Loss: 0.7500 Acc: 0.5000 | 1m 1s"),
        (5, 0, 2, "val", "Epoch 002/002 | val Loss: n/a Acc: 0.5000 | 2m 5s"),
    ],
    "closing_report_lines": [
        (5, 0, "Training complete in 2m 5s | Best val Acc: 0.500000")
    ],
    "best_epochs": [(5, 0, 1, 0.5, 0.75, 0.25)],
    "run_summaries": [(5, 1, 2, True, 0.5, 0.5, 0.5, 125.0)],
    "combined_history": [
        ("epoch_log", 5, 0, 1, "train", 1.5, 0.25),
        ("epoch_log", 5, 0, 1, "val", 0.75, 0.5),
        ("epoch_log", 5, 0, 2, "val", None, 0.5),
        ("batch_log", 5, 0, 1, "train", 2.0, None),
    ],
}


@pytest.mark.parametrize("case", EXPECTED)
def test_report_matches_expected_rows(spark, worked_tables, case):
    job_name, _, condition = case.partition(" WHERE ")
    report_df = discover_jobs()[job_name](spark, worked_tables).filter(
        condition or "true"
    )
    assert_same_rows(
        report_df,
        [dict(zip(report_df.columns, row, strict=True)) for row in EXPECTED[case]],
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, tmp_path):
    # Each run's latest losses are 1 to n, so each equals its rank. Superseded and non-finite records must be excluded.
    sizes, records = {1: 1, 2: 150, 3: 60_000}, []
    for run_id, size in sizes.items():
        records += [(run_id, 0, 1, batch, 16, 1e9) for batch in range(size // 2 + 1)]
        records += [
            (run_id, 0, 2, batch, 16, loss)
            for batch, invalid_loss in enumerate([nan, inf, None])
            for loss in (1e9, invalid_loss)
        ]
        records += [(run_id, 0, 1, batch, None, batch + 1.0) for batch in range(size)]
    rows = [
        (log_id, *record)
        for log_id, record in enumerate([*records, (4, 0, 1, 0, 16, nan)])
    ]
    write_table(
        tmp_path, "batch_log", random.Random(0).sample(rows, len(rows)) + rows[:99]
    )

    stats_by_run = collect_by_key(
        discover_jobs()["approx_loss_quantiles"](spark, str(tmp_path)), "run_id"
    )
    assert stats_by_run.keys() == sizes.keys()
    for run_id, size in sizes.items():
        assert (
            stats_by_run[run_id]["n_batches"]
            == stats_by_run[run_id]["max_loss"]
            == size
        )
        estimates = [stats_by_run[run_id][name] for name in ("p50", "p90", "p99")]
        assert estimates == pytest.approx(
            [0.5 * size, 0.9 * size, 0.99 * size], abs=0.005 * size + 1
        )
        assert estimates == sorted(map(round, estimates))
