"""Layers used by the grading networks, defined in terms of ONNX operators.

Layers hold no weights; they reference checkpoint tensors by name. Image batches use the
NCHW layout (batch, channel, height, width).
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np

from lumagrade.networks.graph import Graph

Shapes = dict[str, tuple[int, ...]]
Weights = dict[str, np.ndarray]


class Layer(ABC):
    """Base class for network components, from a single operator to a complete network."""

    def shapes(self) -> Shapes:
        """Return the name and shape of every checkpoint tensor this layer requires."""
        return {}

    @abstractmethod
    def build(self, graph: Graph, batch: str) -> str:
        """Add the layer to ``graph`` and return the name of its output."""


class Sequential(Layer):
    """A container that applies layers in order."""

    def __init__(self, *layers: Layer):
        self.layers = layers

    def shapes(self):
        return {
            name: shape
            for layer in self.layers
            for name, shape in layer.shapes().items()
        }

    def build(self, graph, batch):
        for layer in self.layers:
            batch = layer.build(graph, batch)
        return batch


@dataclass(frozen=True)
class Residual(Layer):
    """A residual connection: the sum of ``branch`` and ``shortcut`` applied to the same input."""

    branch: Layer
    shortcut: Layer

    def shapes(self):
        return self.branch.shapes() | self.shortcut.shapes()

    def build(self, graph, batch):
        return graph.add(
            "Add", self.branch.build(graph, batch), self.shortcut.build(graph, batch)
        )


@dataclass(frozen=True)
class Dense(Layer):
    """A fully connected layer on the flattened input."""

    name: str
    n_in: int
    n_out: int

    def shapes(self):
        return {
            f"{self.name}.weight": (self.n_out, self.n_in),
            f"{self.name}.bias": (self.n_out,),
        }

    def build(self, graph, batch):
        return graph.add("Gemm", graph.add("Flatten", batch), *self.shapes(), transB=1)


class Relu(Layer):
    """ReLU activation, which clamps negative values to 0."""

    def build(self, graph, batch):
        return graph.add("Relu", batch)


class GlobalAveragePool(Layer):
    """Average each channel over its spatial dimensions."""

    def build(self, graph, batch):
        # Reduce one axis at a time, because a single long sum accumulates too much rounding error in float32.
        row_means = graph.add("ReduceMean", batch, axes=[3], keepdims=0)
        return graph.add("ReduceMean", row_means, axes=[2], keepdims=0)


@dataclass(frozen=True)
class MaxPool(Layer):
    """Max pooling over square windows."""

    size: int
    stride: int
    padding: int = 0

    def build(self, graph, batch):
        return graph.add(
            "MaxPool", batch, **_kernel_attributes(self.size, self.stride, self.padding)
        )


@dataclass(frozen=True)
class Convolution(Layer):
    """A convolution with a bias or, if ``norm`` names a batch norm layer, batch norm using its running statistics."""

    name: str
    n_in: int
    n_out: int
    size: int
    stride: int = 1
    padding: int = 0
    norm: str | None = None

    def shapes(self):
        kernel_shape = {
            f"{self.name}.weight": (self.n_out, self.n_in, self.size, self.size)
        }
        suffixes = (
            ("weight", "bias", "running_mean", "running_var")
            if self.norm
            else ("bias",)
        )
        return kernel_shape | {
            f"{self.norm or self.name}.{suffix}": (self.n_out,) for suffix in suffixes
        }

    def build(self, graph, batch):
        kernel, *channel_params = self.shapes()
        attributes = _kernel_attributes(self.size, self.stride, self.padding)
        if self.norm:
            return graph.add(
                "BatchNormalization",
                graph.add("Conv", batch, kernel, **attributes),
                *channel_params,
            )
        return graph.add("Conv", batch, kernel, *channel_params, **attributes)


def _kernel_attributes(size: int, stride: int, padding: int) -> dict[str, list[int]]:
    return {"kernel_shape": [size] * 2, "strides": [stride] * 2, "pads": [padding] * 4}
