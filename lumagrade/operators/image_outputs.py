"""Output definitions for ``transform_images``: the transformed image or its summary statistics.

A full-size tensor is 1.2 MB. Request only the outputs you need to avoid transferring it out of the Python worker.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from lumagrade.functions.packing import pack_pixels, pack_tensor, unpack_tensor
from lumagrade.functions.pixels import position_weighted_sum
from lumagrade.functions.png import encode_png


@dataclass(frozen=True)
class ImageOutput:
    """Output ``columns`` as a DDL string, and a function that computes one tuple of values per image in a batch."""

    columns: str
    compute: Callable[[list[np.ndarray]], Iterable[tuple]]


def per_image_output(
    columns: str, *functions: Callable[[np.ndarray], object]
) -> ImageOutput:
    """Build an output that applies one function per column to each image."""
    return ImageOutput(
        columns,
        lambda images: (
            tuple(function(image) for function in functions) for image in images
        ),
    )


def network_output(
    name: str, network: Callable[[np.ndarray], np.ndarray]
) -> ImageOutput:
    """Build an output that runs ``network`` on a batch of tensors and flattens each result."""

    def compute(tensors: list[np.ndarray]) -> list[tuple]:
        batch = np.stack(tensors) if len(tensors) > 1 else tensors[0][None]
        return [(result.ravel(),) for result in np.asarray(network(batch), np.float32)]

    return ImageOutput(f"{name} array<float>", compute)


def serialise_tensor(tensor: np.ndarray) -> bytes:
    """Serialise a tensor as little-endian float32 bytes, which Spark transfers and stores much faster than an array."""
    return tensor.astype("<f4", copy=False).tobytes()


def deserialise_tensor(shape: Sequence[int], values: bytes) -> np.ndarray:
    """Deserialise a packed or unpacked tensor into a NumPy array."""
    return unpack_tensor(shape, values)


SIZE = per_image_output(
    "height int, width int", lambda image: image.shape[0], lambda image: image.shape[1]
)
CHANNEL_COUNT = per_image_output("channels int", lambda image: image.shape[2])
PIXELS = per_image_output("pixels binary", np.ndarray.tobytes)
IMAGE = (SIZE, CHANNEL_COUNT, PIXELS)
PACKED_IMAGE = (
    SIZE,
    CHANNEL_COUNT,
    per_image_output("packed_pixels binary", pack_pixels),
)
PNG = per_image_output("file_bytes binary", encode_png)
COMPACT_PNG = per_image_output(
    "file_bytes binary", lambda image: encode_png(image, compact=True)
)

SHAPE = per_image_output("shape array<int>", np.shape)
VALUES = per_image_output("values binary", serialise_tensor)
TENSOR = (SHAPE, VALUES)
PACKED_TENSOR = (SHAPE, per_image_output("values binary", pack_tensor))

VALUE_COUNT = per_image_output("n_values bigint", np.size)
CHECKSUM = per_image_output("checksum bigint", position_weighted_sum)
WEIGHTED_SUM = per_image_output("weighted_sum double", position_weighted_sum)
ENERGY = per_image_output(
    "energy double", lambda tensor: position_weighted_sum(tensor * tensor)
)
