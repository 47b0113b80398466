"""Tests for the epoch loop, data-parallel gradient descent and the training jobs."""

import math
from collections import Counter

import numpy as np
import pytest
from lumagrade.operators.heads import compute_whitening_matrices
from lumagrade.plans import cross_validation
from lumagrade.sources.outputs import read_published
from lumagrade.sources.tables import read_table
from tests.support import brute_force
from tests.support.builders import png
from tests.support.compare import collect_rows


def load_class_images(tables):
    images = brute_force.load_readable_images(tables)
    prefixes = tuple(f"train/{grade}/" for grade in range(5))
    return {
        path: image
        for path, image in images.items()
        if path.startswith(prefixes) and path[-4:].lower() == ".png"
    }


def read_training_history(spark, folder):
    return collect_rows(read_published(spark, f"{folder}/history").orderBy("epoch"))


def test_whitened_features_are_centred_and_uncorrelated(spark):
    features = np.random.default_rng(0).normal(size=(500, 2)) @ [[30, 1], [0, 1]] + 9
    schema = "fold int, label int, features array<double>"
    (matrix,) = compute_whitening_matrices(
        spark.createDataFrame(
            [(0, 0, [*row, 4.0]) for row in features.tolist()], schema
        ),
        [1],
    )
    whitened = np.c_[features, np.full(500, 4), np.ones(500)] @ matrix
    np.testing.assert_allclose(
        whitened.T @ whitened / 500, np.diag([1, 1, 0, 1]), atol=0.03
    )


def test_cross_validation_quarantines_invalid_rows(spark, odd_tables, tmp_path):
    rows = collect_rows(
        cross_validation.cross_validate_submission(
            spark, odd_tables, str(tmp_path), 2, epochs=1, cut=0
        )
    )
    assert (len(rows), {row["prediction"] for row in rows}) == (37, {1})
    status_counts = Counter(
        row["status"]
        for row in collect_rows(read_published(spark, f"{tmp_path}/set_aside"))
    )
    assert status_counts == {
        "no_tokens": 2,
        "bad_length": 6,
        "bad_token": 8,
        "bad_label": 4,
        "no_id": 1,
    }
