"""Operations on a single image, stored as a uint8 array of shape (height, width, channels)."""

import math
from functools import lru_cache

import numpy as np

# RGB weights for greyscale conversion, in thousandths.
LUMA = np.array([299, 587, 114])

# Resize in bands of roughly this many target and source pixels to skip zero weights.
_BAND_TARGETS = 32
_BAND_SOURCES = 256
_BAND_SUMS = 1 << 15


def to_rgb(image: np.ndarray) -> np.ndarray:
    """Convert to RGB, replicating a greyscale channel and dropping alpha without blending."""
    return image[:, :, :3] if image.shape[2] >= 3 else image[:, :, :1].repeat(3, axis=2)


def to_grey(image: np.ndarray) -> np.ndarray:
    """Convert to a single luma channel, rounding half up."""
    if image.shape[2] < 3:
        return image[:, :, :1]
    return ((image[:, :, :3] @ LUMA + 500) // 1000).astype(np.uint8)[:, :, None]


def resize(
    image: np.ndarray, height: int, width: int, antialias: bool, planar: bool = False
) -> np.ndarray:
    """Resize with bilinear interpolation, rounding the exact result half up only after resampling both axes.

    ``planar`` only affects memory layout: each row's channels are stored separately, which suits warps and tensors.
    """
    if image.size == 0:
        raise ValueError("an empty image cannot be resized")
    row_bands, row_denominator = _compute_resampling_bands(
        image.shape[0], height, antialias
    )
    column_bands, column_denominator = _compute_resampling_bands(
        image.shape[1], width, antialias
    )
    # Exact results are fractions over the product of the denominators. Adding a quarter of their spacing
    # makes exact halves round up despite floating-point error, without affecting any other value.
    rounding_offset = 0.5 + 0.25 / (row_denominator * column_denominator)
    # Resampling columns requires a transposed copy, so do it while the image has fewer rows.
    if image.shape[0] > height:
        height_resized = _resample_rows(image, row_bands, np.float64) + rounding_offset
        resized = _resample_rows(
            height_resized.swapaxes(0, 1), column_bands, np.uint8
        ).swapaxes(0, 1)
        return (
            resized.swapaxes(1, -1).copy().swapaxes(1, -1)
            if planar
            else np.ascontiguousarray(resized)
        )
    width_resized = (
        _resample_rows(image.swapaxes(0, 1), column_bands, np.float64) + rounding_offset
    )
    if planar:
        return _resample_rows(
            np.moveaxis(width_resized, 0, -1), row_bands, np.uint8
        ).swapaxes(1, -1)
    return _resample_rows(width_resized.swapaxes(0, 1), row_bands, np.uint8)


def _resample_rows(
    image: np.ndarray, bands: list[tuple[slice, np.ndarray]], dtype: type
) -> np.ndarray:
    rows = image.reshape(len(image), -1)
    resampled = [
        (weights @ rows[source_slice]).astype(dtype, copy=False)
        for source_slice, weights in bands
    ]
    return np.concatenate(resampled).reshape(-1, *image.shape[1:])


@lru_cache(maxsize=256)
def _compute_resampling_bands(
    n_source: int, n_target: int, antialias: bool
) -> tuple[list[tuple[slice, np.ndarray]], int]:
    """Return the source slice and weights for each band of target pixels, along with the largest denominator."""
    # Measure positions in units of 1 / (2 * n_target) source pixels so that all weights are integers.
    unit = 2 * n_target
    radius = 2 * max(n_source, n_target) if antialias else unit
    centres = (2 * np.arange(n_target) + 1) * n_source - n_target
    n_bands = min(
        n_target, max(math.ceil(n_target / _BAND_TARGETS), n_source // _BAND_SOURCES)
    )
    bands, denominator = [], 1
    for band in np.array_split(centres, n_bands):
        indices = np.arange(
            max(0, (band[0] - radius) // unit + 1),
            min(n_source, (band[-1] + radius) // unit + 1),
        )
        weights = np.maximum(0, radius - abs(unit * indices - band[:, None]))
        totals = weights.sum(axis=1, keepdims=True)
        bands.append((slice(indices[0], indices[-1] + 1), weights / totals))
        denominator = max(denominator, int(totals.max()))
    return bands, denominator


def warp(
    image: np.ndarray, angle: float, shear: float, shift_x: int = 0, shift_y: int = 0
) -> np.ndarray:
    """Rotate and shear about the centre (in degrees), then shift, with nearest-neighbour sampling and black fill."""
    return warp_padded(
        pad_border(image).transpose(2, 0, 1), angle, shear, shift_x, shift_y
    ).transpose(1, 2, 0)


def pad_border(image: np.ndarray) -> np.ndarray:
    """Add a one-pixel black border. The result has a planar memory layout."""
    height, width, channels = image.shape
    padded = np.zeros((channels, height + 2, width + 2), np.uint8).transpose(1, 2, 0)
    padded[1:-1, 1:-1] = image
    return padded


def warp_padded(
    planes: np.ndarray, angle: float, shear: float, shift_x: int = 0, shift_y: int = 0
) -> np.ndarray:
    """Apply ``warp`` to the interior of a padded, channel-first array of any dtype.

    Out-of-bounds pixels take their value from the border (see ``pad_border``).
    """
    height = planes.shape[1] - 2
    width = planes.shape[2] - 2
    cos = np.cos(np.radians(angle))
    sin = np.sin(np.radians(angle))
    tan = np.tan(np.radians(shear))
    x = np.arange(width) - (width - 1) / 2 - shift_x
    y = np.arange(height) - (height - 1) / 2 - shift_y
    indices = _clipped_sums(y * cos + height / 2 + 1, -x * sin, height + 1)
    indices *= width + 2
    indices += _clipped_sums(
        y * (sin + cos * tan) + width / 2 + 1, x * (cos - sin * tan), width + 1
    )
    return planes.reshape(len(planes), -1).take(indices, axis=1, mode="wrap")


def _clipped_sums(
    row_terms: np.ndarray, column_terms: np.ndarray, max_value: int
) -> np.ndarray:
    """Return the outer sum of the row and column terms, truncated to integers and clipped to ``[0, max_value]``."""
    # Matrix multiplication with ones gives identical sums and is several times faster than broadcasting.
    rows = np.ones((len(row_terms), 2))
    columns = np.ones((2, len(column_terms)))
    rows[:, 0], columns[1] = row_terms, column_terms
    sums = np.empty((len(row_terms), len(column_terms)), np.int32)
    # Process in bands so the floating-point intermediates stay in the CPU cache.
    n_rows = max(1, _BAND_SUMS // max(1, len(column_terms)))
    for start in range(0, len(sums), n_rows):
        sums[start : start + n_rows] = rows[start : start + n_rows] @ columns
    return sums.clip(np.int32(0), np.int32(max_value), out=sums)


def jitter(
    image: np.ndarray, brightness: float, contrast: float, saturation: float
) -> np.ndarray:
    """Scale the brightness, contrast and saturation of an RGB image, in that order."""
    planes = np.multiply(
        image.reshape(-1, 3).T, brightness, dtype=np.float32, order="C"
    ).clip(0, 255)
    mean = float(planes.mean(axis=1, dtype=np.float64) @ LUMA / 1000)
    planes = (mean + contrast * (planes - mean)).clip(0, 255)
    grey = (planes * np.float32(LUMA[:, None] / 1000)).sum(axis=0)
    planes = np.rint(grey + saturation * (planes - grey)).clip(0, 255).astype(np.uint8)
    return np.stack(planes, axis=-1).reshape(image.shape)


def tile(images: np.ndarray, per_row: int = 8, gap: int = 2) -> np.ndarray:
    """Arrange a batch of images in a row-major grid, with black padding between and around them."""
    per_row = min(per_row, len(images))
    cells = np.pad(images, ((0, -len(images) % per_row), (0, gap), (0, gap), (0, 0)))
    grid = np.vstack(
        [np.hstack(row) for row in cells.reshape(-1, per_row, *cells.shape[1:])]
    )
    return np.pad(grid, ((gap, 0), (gap, 0), (0, 0)))


def position_weighted_sum(values: np.ndarray) -> int | float:
    """Compute an order-sensitive checksum: the sum of each value times its 1-based position."""
    if values.size == 0:
        return 0
    is_uint8 = values.dtype == np.uint8
    sum_dtype = np.uint32 if is_uint8 else np.float64
    matrix = (
        values.reshape(len(values), -1)
        if is_uint8
        else values.reshape(-1, values.shape[-1])
    )
    n_rows, n_columns = matrix.shape
    row_weighted_sum = (matrix.sum(axis=1, dtype=sum_dtype) @ np.arange(n_rows)).item()
    column_weighted_sum = (
        matrix.sum(axis=0, dtype=sum_dtype) @ np.arange(1, n_columns + 1)
    ).item()
    return row_weighted_sum * n_columns + column_weighted_sum
