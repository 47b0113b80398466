"""Test the optimisations used to sample and augment training epochs."""

import numpy as np
import pytest

from lumagrade.functions import pixels
from lumagrade.operators.sampling import BalancedSampler
from lumagrade.operators.steps import (
    Compose,
    Normalise,
    RandomAffine,
    Resize,
    RandomApply,
    ToTensor,
    build_preprocessing_steps,
)
from tests.support import brute_force
from tests.support.builders import random_image


@pytest.mark.parametrize("applied", [True, False])
@pytest.mark.parametrize("translate", [None, (0.2, 0.3)])
def test_reusing_normalised_tensor_matches_reference_pipeline_exactly(
    applied, translate
):
    augmentation = RandomApply([RandomAffine(translate=translate)])
    image = random_image(20, 28)
    shared_steps, per_sample_steps = Compose(
        build_preprocessing_steps([augmentation], size=48)
    ).split_at_first_draw()
    tensor = shared_steps(image, {})
    assert tensor.dtype == np.float32
    reference_steps = Compose([Resize(48, 48), augmentation, ToTensor(), Normalise()])
    assert (per_sample_steps.draws(), per_sample_steps.reports) == (
        reference_steps.draws(),
        reference_steps.reports,
    )
    for angle, shear in [(0, 0), (90, 0), (45, 45), (-212.7, 31.4)]:
        row = {
            "applied": applied,
            "angle": angle,
            "shear": shear,
            "shift_x_fraction": 0.1,
            "shift_y_fraction": -0.2,
        }
        expected_row = dict(row)
        np.testing.assert_array_equal(
            per_sample_steps(tensor, row),
            reference_steps(image, expected_row),
            strict=True,
        )
        assert row == expected_row


@pytest.mark.parametrize("size", [(1, 1), (7, 12), (320, 320), (3, 40_000)])
def test_warp_matches_reference_across_row_blocks(size):
    image = random_image(*size)
    np.testing.assert_array_equal(
        pixels.warp(image, 33.3, -20.1), brute_force.warp(image, 33.3, -20.1)
    )


@pytest.mark.parametrize(("n_epochs", "n_tasks"), [(1, 8), (2000, 16)])
def test_partition_count_scales_with_samples_in_multiples_of_core_count(
    spark, configure, n_epochs, n_tasks
):
    configure({"spark.sql.shuffle.partitions": "5"})
    df = spark.range(100).selectExpr("id", "int(id % 2) AS label")
    sampler = BalancedSampler(df, "id", "label")
    sampled_df = sampler.attach(df, sampler.draw([1]), n_epochs)
    assert sampled_df.rdd.getNumPartitions() == n_tasks
    assert sampled_df.selectExpr("sum(size(copies))").first()[0] == 100
