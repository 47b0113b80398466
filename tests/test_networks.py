"""Test layers and full networks against a double-precision reference forward pass."""

import pickle

import numpy as np
import pytest

from lumagrade.networks.architectures import STEM, build_convnet, build_residual_network
from lumagrade.networks.layers import (
    Sequential,
    Convolution,
    Dense,
    MaxPool,
    GlobalAveragePool,
    Relu,
    Residual,
)
from lumagrade.networks.onnx import build_predictor
from tests.support import brute_force
from tests.support.builders import random_weights


def forward(layer, weights, inputs):
    """Compute the reference forward pass of a layer for a single image."""
    match layer:
        case Sequential():
            for sublayer in layer.layers:
                inputs = forward(sublayer, weights, inputs)
            return inputs
        case Residual(branch, shortcut):
            return forward(branch, weights, inputs) + forward(shortcut, weights, inputs)
        case Dense(name):
            return weights[f"{name}.weight"] @ inputs.ravel() + weights[f"{name}.bias"]
        case Relu():
            return np.maximum(inputs, 0)
        case GlobalAveragePool():
            return inputs.mean(axis=(1, 2))
        case MaxPool(size, stride, padding):
            return (
                brute_force.relu_max_pool(inputs - inputs.min(), size, stride, padding)
                + inputs.min()
            )
        case Convolution(name, norm=norm):
            outputs = brute_force.convolve(
                inputs, weights[f"{name}.weight"], layer.stride, layer.padding
            ).T
            if norm:
                outputs = (outputs - weights[f"{norm}.running_mean"]) / np.sqrt(
                    weights[f"{norm}.running_var"] + 1e-5
                )
                outputs *= weights[f"{norm}.weight"]
            return (outputs + weights[f"{norm or name}.bias"]).T


@pytest.mark.parametrize(
    ("size", "stride", "padding"),
    [(1, 1, 0), (1, 2, 0), (3, 2, 1), (5, 1, 0), (7, 2, 3)],
)
@pytest.mark.parametrize("shape", [(9, 12), (75, 140)])
def test_convolution_matches_reference(size, stride, padding, shape):
    # Use small integers so that float32 arithmetic is exact.
    layer = Convolution("c", 3, 4, size, stride, padding)
    rng = np.random.default_rng(1)
    weights = {
        name: rng.integers(-99, 100, weight_shape)
        for name, weight_shape in layer.shapes().items()
    }
    image = rng.integers(-99, 100, (3, *shape))
    np.testing.assert_array_equal(
        build_predictor(layer, weights)(image[None])[0], forward(layer, weights, image)
    )


@pytest.mark.parametrize("pooling", [(2, 2, 0), (3, 2, 1)])
def test_pooling_matches_reference(pooling):
    image = np.random.default_rng(1).standard_normal((2, 7, 10), np.float32)
    pooled = build_predictor(Sequential(MaxPool(*pooling), Relu()), {})(image[None])[0]
    np.testing.assert_array_equal(pooled, brute_force.relu_max_pool(image, *pooling))


@pytest.mark.parametrize(
    ("network", "side"),
    [
        (build_convnet(70, channels=(3, 2, 3), hidden_units=4), 70),
        (build_convnet(19, channels=(3, 2, 3), hidden_units=4), 19),
        (build_residual_network(blocks=(2, 1)), 20),
        (build_residual_network(blocks=(1, 1)), 24),
        (
            Sequential(
                Convolution("c", 3, 2, 3, 2, 1), MaxPool(3, 2, 1), Dense("fc", 18, 1)
            ),
            10,
        ),
    ],
    ids=[
        "convnet",
        "convnet of odd size",
        "residual",
        "residual of even size",
        "binary",
    ],
)
def test_network_matches_reference(network, side):
    batch = np.random.default_rng(2).normal(size=(3, 3, side, side))
    weights = random_weights(network.shapes(), 3)
    expected = np.array([forward(network, weights, image) for image in batch])
    np.testing.assert_allclose(
        build_predictor(network, weights)(batch),
        expected,
        atol=1e-5 * abs(expected).max(),
    )


def test_predictor_is_picklable_after_inference():
    predictor = build_predictor(STEM, random_weights(STEM.shapes(), 0))
    batch = np.ones((1, 3, 9, 9))
    expected = predictor(batch)
    np.testing.assert_array_equal(
        pickle.loads(pickle.dumps(predictor))(batch), expected
    )


def test_convnet_has_52272_features_and_1000_hidden_units():
    shapes = build_convnet().shapes()
    assert (shapes["fc1.weight"], shapes["fc2.weight"]) == ((1000, 52272), (5, 1000))


def test_residual_network_has_101_layers():
    shapes = build_residual_network().shapes()
    assert (
        sum(
            len(shape) > 1 and "downsample" not in name
            for name, shape in shapes.items()
        )
        == 101
    )


def test_onnx_input_has_fixed_channels_and_dynamic_image_size():
    predictor = build_predictor(STEM, random_weights(STEM.shapes(), 0))
    assert predictor._session.get_inputs()[0].shape == ["images", 3, "rows", "columns"]
    assert predictor(np.ones((2, 3, 20, 32))).shape == (2, 16, 5, 8)
    assert predictor(np.ones((1, 3, 64, 8))).shape == (1, 16, 16, 2)
