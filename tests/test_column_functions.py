import math
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from lumagrade.functions import scores
from lumagrade.functions.paths import image_path
from lumagrade.operators.metrics import class_outcomes, macro_f1, threshold_rank


def evaluate_column(spark, column, **values):
    return [
        row[0]
        for row in spark.createDataFrame(pa.table(values)).select(column).collect()
    ]


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate_column(
        spark, scores.argmax("z"), z=[[1.0, 3.0, 3.0], [-0.0, 0.0], None]
    ) == [1, 0, None]


def test_cross_entropy_is_numerically_stable(spark):
    logits = [[1.0, 2.0, 3.0], [7.0, 7.0, 7.0], [5000.0, -5000.0, 0.0], [0.0, 0.0, 0.0]]
    losses = evaluate_column(
        spark,
        scores.cross_entropy("z", "y", 3),
        z=logits,
        y=pa.array([2, 0, 1, None], pa.int32()),
    )
    assert losses[:3] == pytest.approx([0.407606, math.log(3), 10000], abs=1e-6)
    assert losses[3] is None


def test_binary_cross_entropy_is_numerically_stable(spark):
    losses = evaluate_column(
        spark,
        scores.binary_cross_entropy("z", "y"),
        z=[0.0, 2.0, -5000.0, 5000.0],
        y=[1, 1, 1, 1],
    )
    assert losses == pytest.approx([0.693147, 0.126928, 5000, 0], abs=1e-6)


def test_probability_equal_to_threshold_predicts_zero(spark):
    assert evaluate_column(
        spark, scores.threshold(scores.sigmoid("z")), z=[-5000.0, 0.0, 0.001, 5000.0]
    ) == [0, 0, 1, 1]


def test_macro_f1_is_not_weighted_by_class_size(spark):
    columns = {"label": [0, 0, 0, 0, 1, 1], "prediction": [0, 0, 0, 1, 0, 1]}
    assert evaluate_column(spark, macro_f1(class_outcomes("label")), **columns) == [
        0.625
    ]


def test_threshold_rank_is_exact_at_every_threshold(spark):
    values = [
        value
        for t in range(101)
        for value in (math.nextafter(t / 100, 0), t / 100, math.nextafter(t / 100, 1))
    ]
    expected = [sum(value > t / 100 for t in range(1, 100)) for value in values]
    assert evaluate_column(spark, threshold_rank(col("p")), p=values) == expected


def test_image_paths(spark):
    paths_col = array(image_path("store", "id"), image_path("train", "id", "label"))
    assert evaluate_column(spark, paths_col, id=["a b", None], label=[3, 3]) == [
        ["store/a b.png", "train/3/a b.png"],
        [None, None],
    ]
