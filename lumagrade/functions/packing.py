"""Lossless compression for images and tensors stored one per table row.

General-purpose codecs do not exploit the correlation between vertically adjacent pixels, or the fact
that a tensor derived from an image has at most 256 distinct values per channel.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_LEVELS = 256
_CELLS = 4096
# Deltas of -1, 0 and 1 are encoded in two bits each. The fourth code marks a literal byte stored later.
_ESCAPE_CODE = 3
_SHIFTS = np.uint8([0, 2, 4, 6])


def pack_pixels(image: np.ndarray) -> bytes:
    """Delta-encode and compress a uint8 image of shape (height, width, channels)."""
    return _compress(_delta_encode(np.ascontiguousarray(image.transpose(2, 0, 1))))


def unpack_pixels(height: int, width: int, channels: int, packed: bytes) -> np.ndarray:
    """Decode an image encoded by ``pack_pixels``."""
    return _delta_decode(_decompress(packed), (channels, height, width)).transpose(
        1, 2, 0
    )


def pack_tensor(tensor: np.ndarray) -> bytes:
    """Compress a tensor as float32, dictionary-encoding each plane formed by its last two axes.

    Fall back to raw little-endian floats if encoding saves no space or fails, e.g. above 256 distinct values per plane.
    """
    tensor = np.ascontiguousarray(tensor, "<f4")
    if tensor.ndim < 2 or math.prod(tensor.shape[-2:]) <= _LEVELS or not tensor.size:
        return tensor.tobytes()
    planes = tensor.reshape(-1, *tensor.shape[-2:])
    levels = np.zeros((len(planes), _LEVELS), "<f4")
    ranks = np.empty(planes.shape, np.uint8)
    if not all(map(_rank_values, planes, levels, ranks)):
        return tensor.tobytes()
    packed = _compress(levels.tobytes() + _delta_encode(ranks))
    return packed if len(packed) < tensor.nbytes else tensor.tobytes()


def unpack_tensor(shape: Sequence[int], values: bytes) -> np.ndarray:
    """Decode a tensor encoded by ``pack_tensor``."""
    if len(values) == 4 * math.prod(map(int, shape)):
        return np.frombuffer(values, "<f4").reshape(shape)
    data = _decompress(values)
    n_planes = math.prod(map(int, shape[:-2]))
    levels = data[: 4 * _LEVELS * n_planes].view("<f4").reshape(n_planes, _LEVELS)
    ranks = _delta_decode(data[levels.nbytes :], (n_planes, *map(int, shape[-2:])))
    return np.stack(
        [
            plane_levels.take(plane_ranks)
            for plane_levels, plane_ranks in zip(levels, ranks)
        ]
    ).reshape(shape)


def _rank_values(plane: np.ndarray, levels: np.ndarray, ranks: np.ndarray) -> bool:
    """Write the plane's sorted distinct values to ``levels`` and each element's dense rank to ``ranks``.

    Return False if there are too many distinct values, their range is unsupported or two share a bucket.
    """
    bits = np.sort(plane.view("<i4"), axis=None)
    distinct_values = np.sort(
        np.append(bits[0], bits[1:][bits[1:] != bits[:-1]]).view("<f4")
    )
    value_range = float(distinct_values[-1]) - float(distinct_values[0])
    if len(distinct_values) > _LEVELS or not (
        value_range == 0 or 1e-30 < value_range < 1e30
    ):
        return False

    def to_bucket(values: np.ndarray) -> np.ndarray:
        return (
            (values - distinct_values[0])
            * np.float32(value_range and _CELLS / value_range)
        ).astype(np.intp)

    # A lookup table over fine-grained buckets is many times faster than searching for each value.
    if not np.diff(buckets := to_bucket(distinct_values)).all():
        return False
    rank_by_bucket = np.zeros(buckets[-1] + 1, np.uint8)
    rank_by_bucket[buckets] = np.arange(len(distinct_values))
    levels[: len(distinct_values)], ranks[...] = distinct_values, rank_by_bucket.take(
        to_bucket(plane)
    )
    return True


def _delta_encode(planes: np.ndarray) -> bytes:
    """Encode each byte as its delta from the prediction ``left + above - upper_left``."""
    vertical_deltas = planes.copy()
    vertical_deltas[:, 1:] -= planes[:, :-1]
    biased = vertical_deltas + 1
    biased[:, :, 1:] -= vertical_deltas[:, :, :-1]
    codes = np.zeros(-(-biased.size // 4), "<u4")
    np.minimum(biased.ravel(), _ESCAPE_CODE, out=codes.view(np.uint8)[: biased.size])
    # The multiplication packs the low two bits of each of the four bytes into the most significant byte.
    return (codes * 0x01041040 >> 24).astype(np.uint8).tobytes() + biased[
        biased >= _ESCAPE_CODE
    ].tobytes()


def _delta_decode(data: np.ndarray, shape: tuple[int, int, int]) -> np.ndarray:
    size = math.prod(shape)
    codes, literals = np.split(data, [-(-size // 4)])
    biased = (codes[:, None] >> _SHIFTS & _ESCAPE_CODE).ravel()[:size]
    biased[biased == _ESCAPE_CODE] = literals
    return (
        (biased - 1)
        .reshape(shape)
        .cumsum(axis=2, dtype=np.uint8)
        .cumsum(axis=1, dtype=np.uint8)
    )


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.Codec("zstd", 1).compress(data, asbytes=True)


def _decompress(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8])), np.uint8
    )
