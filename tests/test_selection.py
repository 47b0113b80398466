"""Tests for training several candidate models in one epoch loop and selecting the best."""

import numpy as np
import pytest

from lumagrade.operators.candidates import (
    WHITENING_KEY,
    DenseHead,
    Ensemble,
    LinearHead,
    TrainedModel,
)
from lumagrade.operators.images import PNG_FILES
from lumagrade.operators.scoring import load_stem
from lumagrade.plans.inputs import read_image_store
from lumagrade.plans.selection import (
    cross_validate_candidates,
    submit_chosen_model,
    train_candidate_models,
)
from lumagrade.sources.checkpoints import reload_checkpoint, read_input_checkpoints
from lumagrade.sources.outputs import get_latest_version, read_published
from tests.support import brute_force
from tests.support.compare import (
    read_csv_lines,
    collect_by_key,
    collect_rows,
    read_table_rows,
)
from tests.support.stops import inject_failure


def test_training_applies_early_stopping_and_selects_best_model(
    spark, learnable_tables, tmp_path
):
    rows = collect_rows(train_candidate_models(spark, learnable_tables, str(tmp_path)))
    grades = brute_force.load_raster_grades(learnable_tables)
    best_scores = {}
    history = collect_by_key(
        read_published(spark, f"{tmp_path}/history"), "model", "epoch"
    )
    for name in ("linear", "dense"):
        model_rows = [row for row in rows if row["model"] == name]
        val_rows, scores = [
            row for row in model_rows if row["split"] == "val"
        ], model_rows[0]["val_accuracies"]
        assert {row["raster_id"]: row["label"] for row in model_rows} == grades and len(
            val_rows
        ) == len(grades) // 5
        stop_epochs = [
            epoch
            for epoch in range(5, len(scores) + 1)
            if scores[epoch - 1] < min(scores[epoch - 5 : epoch - 1])
        ]
        assert (
            len(scores) == min(stop_epochs, default=25)
            and model_rows[0]["best_epoch"] == np.argmax(scores) + 1
        )
        assert brute_force.accuracy(val_rows) == max(scores) >= 0.6
        assert history[name, len(scores)]["train_loss"] < history[name, 1]["train_loss"]
        best_scores[name] = max(scores)
    assert len({(row["raster_id"], row["split"]) for row in rows}) == len(grades)

    (chosen,) = {row["model"] for row in rows if row["chosen"]}
    assert chosen == max(best_scores, key=best_scores.get)
    weights = reload_checkpoint(
        spark, get_latest_version(spark, f"{tmp_path}/best").folder
    )
    model = TrainedModel(
        {"linear": LinearHead(), "dense": DenseHead()}[chosen], weights
    )
    rescored_df = model.grade(read_published(spark, f"{tmp_path}/features")).select(
        "raster_id", "prediction"
    )
    assert dict(rescored_df.collect()) == {
        row["raster_id"]: row["prediction"] for row in rows if row["chosen"]
    }


def create_xor_samples(spark):
    """Create an XOR dataset labelled by the signs of two features, which a linear head cannot learn."""
    return spark.range(600, numPartitions=1).selectExpr(
        "id",
        "int(sin(id) * cos(id * id) > 0) AS label",
        "if(id % 5 = 0, 'val', 'train') AS split",
        "array(90 + sin(id), 40 * cos(id * id)) AS features",
    )


def test_ensemble_averages_probabilities_not_logits():
    def make_constant_model(*bias):
        return TrainedModel(
            LinearHead(),
            {"fc.weight": np.zeros((2, 1)), "fc.bias": bias, WHITENING_KEY: np.eye(2)},
        )

    ensemble = Ensemble(
        "linear",
        [
            make_constant_model(5000, 0),
            make_constant_model(0, np.log(9)),
            make_constant_model(7, 7 + np.log(9)),
        ],
    )
    assert np.exp(ensemble.logits(np.ones((1, 1)))[0]) == pytest.approx([0.4, 0.6])


def test_submission_uses_best_cross_validated_model(spark, learnable_tables, tmp_path):
    paths = (learnable_tables, str(tmp_path))
    options = {"n_folds": 3, "epochs": 2}
    rows = collect_rows(cross_validate_candidates(spark, *paths, **options))
    grades = brute_force.load_raster_grades(learnable_tables)
    cv_scores = {}
    for name in ("linear", "dense"):
        model_rows = [row for row in rows if row["model"] == name]
        assert sorted((row["raster_id"], row["label"]) for row in model_rows) == sorted(
            grades.items()
        )
        cv_scores[name] = np.mean(
            [
                brute_force.accuracy([row for row in model_rows if row["fold"] == k])
                for k in (1, 2, 3)
            ]
        )
        assert (
            model_rows[0]["cv_accuracy"] == pytest.approx(cv_scores[name])
            and cv_scores[name] >= 0.6
        )
    (chosen,) = {row["model"] for row in rows if row["chosen"]}
    assert chosen == max(cv_scores, key=cv_scores.get)

    with inject_failure(DenseHead, "train"), inject_failure(LinearHead, "train"):
        submission_rows = collect_rows(
            submit_chosen_model(spark, *paths, **options).orderBy("row_no")
        )
    assert (
        len(submission_rows) == len(read_table_rows(learnable_tables, "test_manifest"))
        and submission_rows[0]["model"] == chosen
    )
    stem = load_stem(read_input_checkpoints(spark, learnable_tables))
    features = collect_by_key(
        stem.features(
            read_image_store(spark, learnable_tables, "test_images"), PNG_FILES
        ),
        "id_code",
    )
    scored_rows = [row for row in submission_rows if row["status"] == "scored"]
    inputs = np.array([features[row["id_code"]]["features"] for row in scored_rows])
    checkpoint_dirs = (
        get_latest_version(spark, f"{tmp_path}/fold_{k}/models/{chosen}/best").folder
        for k in (1, 2, 3)
    )
    model = {"linear": LinearHead(), "dense": DenseHead()}[chosen]
    members = [
        TrainedModel(model, reload_checkpoint(spark, folder))
        for folder in checkpoint_dirs
    ]
    probabilities = np.mean(
        [brute_force.softmax(member.logits(inputs)) for member in members], axis=0
    )
    assert [row["confidence"] for row in scored_rows] == pytest.approx(
        probabilities.max(axis=1), abs=1e-3
    )
    csv_rows = read_csv_lines(
        get_latest_version(spark, f"{tmp_path}/submission").folder,
        ["id_code", "diagnosis"],
    )
    assert csv_rows == [
        [row["id_code"], str(grade)]
        for row, grade in zip(scored_rows, probabilities.argmax(axis=1))
    ]
