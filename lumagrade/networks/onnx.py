"""Run inference with ONNX Runtime, for networks defined in this package and for externally exported models."""

import os
from functools import cached_property

import numpy as np

from lumagrade.networks.graph import Graph
from lumagrade.networks.layers import Layer, Weights
from lumagrade.settings import MAX_NETWORK_BYTES

# Must be set before ONNX Runtime is imported, or it stores a device id and sends usage telemetry.
os.environ.setdefault("ORT_DISABLE_TELEMETRY", "1")


def _create_inference_session(model: bytes):
    """Create a single-threaded session, as each task has one core. The runtime is imported only where it is used."""
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    options.enable_mem_pattern = False
    return onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )


class OnnxNetwork:
    """A callable that maps a batch of tensors to the model's first output, for use with ``network_output``.

    It is sent to executors as the serialised model, and each task creates its own session.
    ``weights`` are fed with every batch to the model inputs of the same names.
    """

    def __init__(self, model: bytes, weights: Weights | None = None):
        self._model = model
        self._weights = weights or {}
        n_bytes = len(model) + sum(tensor.nbytes for tensor in self._weights.values())
        if n_bytes > MAX_NETWORK_BYTES:
            raise ValueError(
                f"a network of {n_bytes} bytes is too large to send to every task"
            )

    def __reduce__(self):
        return OnnxNetwork, (self._model, self._weights)

    @cached_property
    def _session(self):
        return _create_inference_session(self._model)

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        (data_input,) = (
            arg for arg in self._session.get_inputs() if arg.name not in self._weights
        )
        # Exported models often have a fixed batch size, usually 1.
        batch_size = (
            data_input.shape[0]
            if data_input.shape and isinstance(data_input.shape[0], int)
            else len(batch)
        )
        chunks = np.split(
            np.asarray(batch, np.float32), range(batch_size, len(batch), batch_size)
        )
        return np.concatenate(
            [
                self._session.run(None, {data_input.name: x, **self._weights})[0]
                for x in chunks
            ]
        )


def build_predictor(network: Layer, weights: Weights) -> OnnxNetwork:
    """Build a callable that runs ``network`` with fixed weights.

    Kernels are embedded in the model as constants, so the runtime can optimise their memory layout for the CPU.
    Dense matrices can be hundreds of megabytes, so they are passed as inputs to avoid copying them.
    """
    params = {name: np.asarray(weights[name], np.float32) for name in network.shapes()}
    matrices = {name: tensor for name, tensor in params.items() if tensor.ndim == 2}
    graph = Graph()
    output = network.build(graph, "batch")
    constants = {
        name: tensor for name, tensor in params.items() if name not in matrices
    }
    # The runtime needs a static channel count to keep the optimised layout through pooling instead of converting back.
    first_param = next(iter(params.values()), None)
    shapes = (
        {"batch": ("images", first_param.shape[1], "rows", "columns")}
        if np.ndim(first_param) == 4
        else None
    )
    return OnnxNetwork(
        graph.to_model(["batch", *matrices], output, constants, shapes), matrices
    )
