"""Reference implementations of the image computations, following their definitions in integer and float64 arithmetic."""

import struct
import zlib
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow.parquet as pq

from tests.support.builders import png_filter_predictor
from tests.support.compare import read_table_rows

MEAN = (0.460, 0.247, 0.080)
STD = (0.249, 0.138, 0.081)


def decode(data: bytes | None) -> np.ndarray | None:
    """Decode an 8-bit greyscale, RGB or RGBA PNG byte by byte. Return None if the data is not a complete PNG."""
    if not (data and data.startswith(b"\x89PNG") and data.endswith(b"IEND\xaeB`\x82")):
        return None
    width, height, _, colour_type = struct.unpack(">IIBB", data[16:26])
    channels = {0: 1, 2: 3, 6: 4}[colour_type]
    compressed = b""
    offset = 8
    while offset < len(data):
        chunk_size, type_code = struct.unpack_from(">I4s", data, offset)
        compressed += (
            data[offset + 8 : offset + 8 + chunk_size] if type_code == b"IDAT" else b""
        )
        offset += chunk_size + 12
    stream = iter(zlib.decompress(compressed))
    rows = [[0] * (channels + width * channels)]
    for type_code in stream:
        scanline, prev_scanline = [0] * channels, rows[-1]
        for i in range(width * channels):
            scanline.append(
                (
                    next(stream)
                    + png_filter_predictor(
                        type_code,
                        scanline[i],
                        prev_scanline[i + channels],
                        prev_scanline[i],
                    )
                )
                % 256
            )
        rows.append(scanline)
    return np.array(rows)[1:, channels:].reshape(height, width, channels)


def to_rgb(image: np.ndarray) -> np.ndarray:
    return image[:, :, [0, 0, 0] if image.shape[2] == 1 else [0, 1, 2]]


@lru_cache
def load_readable_images(tables: str) -> dict[str, np.ndarray]:
    """Load every readable image file as RGB, keyed by path."""
    decoded = {
        row["file_path"]: decode(row["file_bytes"])
        for row in read_table_rows(tables, "input_files")
    }
    return {path: to_rgb(image) for path, image in decoded.items() if image is not None}


def load_manifest_images(tables: str, dataset: str) -> list[tuple[dict, np.ndarray]]:
    """Return a (row, image) pair for each ``train`` or ``test`` manifest row that has a readable file."""
    images = load_readable_images(tables)
    manifest_rows = read_table_rows(tables, f"{dataset}_manifest")
    rows_with_paths = [
        (row, f"{dataset}_images/{row['id_code']}.png")
        for row in manifest_rows
        if row["id_code"] is not None
    ]
    return [(row, images[path]) for row, path in rows_with_paths if path in images]


@lru_cache
def load_valid_rasters(tables: str) -> dict[int, np.ndarray]:
    """Load every valid raster as RGB, keyed by raster ID."""
    images = {}
    for row in read_table_rows(tables, "rasters"):
        height, width, channels = (
            row[name] or 0 for name in ("height", "width", "channels")
        )
        if (
            min(height, width) > 0
            and channels in (1, 3, 4)
            and len(row["pixels"] or b"") == height * width * channels
        ):
            images[row["raster_id"]] = to_rgb(
                np.array(list(row["pixels"])).reshape(height, width, channels)
            )[:, :, ::-1]
    return images


def load_raster_grades(tables: str) -> dict[int, int]:
    """Load grades keyed by raster ID, skipping invalid rasters and invalid grades."""
    rows = read_table_rows(tables, "rasters")
    valid_rasters = load_valid_rasters(tables)
    return {
        r["raster_id"]: r["diagnosis"]
        for r in rows
        if r["raster_id"] in valid_rasters and r["diagnosis"] in range(5)
    }


def checkpoint(tables: str, name: str) -> dict[str, np.ndarray]:
    rows = [
        row
        for row in read_table_rows(tables, "checkpoints")
        if row["checkpoint_name"] == name
    ]
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"]) for row in rows
    }


def checksum(values: np.ndarray) -> int | float:
    return (values.ravel() * np.arange(1, values.size + 1)).sum().item()


def resize(
    image: np.ndarray, smooth: bool, height: int = 320, width: int = 320
) -> np.ndarray:
    def compute_weights(in_size: int, out_size: int) -> np.ndarray:
        """Return ``max(0, 1 - |j - centres| / support)``, scaled by ``2 * out_size * support`` to integer values."""
        centres = (np.arange(out_size)[:, None] + 0.5) * in_size / out_size - 0.5
        support = max(1, in_size / out_size) if smooth else 1
        return np.rint(
            np.maximum(0, 1 - abs(np.arange(in_size) - centres) / support)
            * 2
            * out_size
            * support
        )

    row_weights = compute_weights(image.shape[0], height)
    column_weights = compute_weights(image.shape[1], width)
    numerator = (row_weights @ image.transpose(2, 0, 1) @ column_weights.T).astype(
        np.int64
    )
    denominator = np.outer(row_weights.sum(axis=1), column_weights.sum(axis=1)).astype(
        np.int64
    )
    return ((2 * numerator + denominator) // (2 * denominator)).transpose(1, 2, 0)


def crop(image: np.ndarray) -> tuple[bool, np.ndarray]:
    foreground = (image @ [299, 587, 114] + 500) // 1000 > 7
    return (
        (False, image[foreground.any(axis=1)][:, foreground.any(axis=0)])
        if foreground.any()
        else (True, image)
    )


def warp(image: np.ndarray, angle: float, shear: float, shift_y: int = 0) -> np.ndarray:
    height, width, _ = image.shape
    angle, shear = np.radians([angle, shear])
    y, x = (
        np.indices((height, width))
        - np.array([(height - 1) / 2 + shift_y, (width - 1) / 2])[:, None, None]
    )
    v = y * np.cos(angle) - x * np.sin(angle)
    u = x * np.cos(angle) + y * np.sin(angle) + v * np.tan(shear)
    row = np.floor(v + height / 2).astype(int)
    column = np.floor(u + width / 2).astype(int)
    in_bounds = (row >= 0) & (row < height) & (column >= 0) & (column < width)
    return image[row % height, column % width] * in_bounds[:, :, None]


def normalise(image: np.ndarray, mean=MEAN, std=STD) -> np.ndarray:
    return ((image / 255 - mean) / std).transpose(2, 0, 1)


def _windows(
    values: np.ndarray, size: int, stride: int, padding: int
) -> dict[tuple[int, int], np.ndarray]:
    padded = np.pad(values, ((0, 0), (padding, padding), (padding, padding)))
    height, width = (length - size + 1 for length in padded.shape[1:])
    offsets = product(range(size), repeat=2)
    return {
        (y, x): padded[:, y : y + height : stride, x : x + width : stride]
        for y, x in offsets
    }


def convolve(
    values: np.ndarray, kernel: np.ndarray, stride: int = 1, padding: int = 0
) -> np.ndarray:
    windows = _windows(values, kernel.shape[2], stride, padding)
    return np.tensordot(
        kernel.reshape(*kernel.shape[:2], -1),
        np.stack(list(windows.values()), axis=1),
        2,
    )


def relu_max_pool(
    values: np.ndarray, size: int, stride: int, padding: int = 0
) -> np.ndarray:
    return np.max(
        list(_windows(np.maximum(values, 0), size, stride, padding).values()), axis=0
    )


def stem_features(tensor: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    values = convolve(tensor, weights["conv1.weight"], 2, 3).T
    values = (values - weights["bn1.running_mean"]) / np.sqrt(
        weights["bn1.running_var"] + 0.00001
    )
    return relu_max_pool(
        (values * weights["bn1.weight"] + weights["bn1.bias"]).T, 3, 2, 1
    ).mean(axis=(1, 2))


def prepare_model_input(
    image: np.ndarray, angle: float = 0, shear: float = 0
) -> np.ndarray:
    resized = resize(image, smooth=True)
    return normalise(warp(resized, angle, shear) if angle or shear else resized)


def logits(tensor: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    return weights["fc.weight"] @ stem_features(tensor, weights) + weights["fc.bias"]


def residual_logits(tensor: np.ndarray, tables: str) -> np.ndarray:
    """Compute ResNet-101 logits using the ``deep_best`` checkpoint."""
    rows = pq.read_table(
        f"{tables}/deep_checkpoints.parquet",
        filters=[("checkpoint_name", "=", "deep_best")],
    )
    tensors = zip(
        rows["tensor_name"].to_pylist(), rows["shape"].to_pylist(), rows["weights"]
    )
    weights = {
        name: values.values.to_numpy().reshape(shape) for name, shape, values in tensors
    }

    def apply_conv_bn(
        values: np.ndarray, conv_name: str, bn_name: str, stride: int = 1
    ) -> np.ndarray:
        kernel = weights[f"{conv_name}.weight"]
        centred = (
            convolve(values, kernel, stride, kernel.shape[2] // 2).T
            - weights[f"{bn_name}.running_mean"]
        )
        scale = weights[f"{bn_name}.weight"] / np.sqrt(
            weights[f"{bn_name}.running_var"] + 0.00001
        )
        return (centred * scale + weights[f"{bn_name}.bias"]).T

    values = relu_max_pool(apply_conv_bn(tensor, "conv1", "bn1", 2), 3, 2, 1)
    for layer, n_blocks in enumerate((3, 4, 23, 3), 1):
        for block in range(n_blocks):
            name, stride = f"layer{layer}.{block}", 2 if layer > 1 and block == 0 else 1
            branch = np.maximum(
                apply_conv_bn(values, f"{name}.conv1", f"{name}.bn1"), 0
            )
            branch = np.maximum(
                apply_conv_bn(branch, f"{name}.conv2", f"{name}.bn2", stride), 0
            )
            shortcut = (
                values
                if block
                else apply_conv_bn(
                    values, f"{name}.downsample.0", f"{name}.downsample.1", stride
                )
            )
            values = np.maximum(
                apply_conv_bn(branch, f"{name}.conv3", f"{name}.bn3") + shortcut, 0
            )
    return weights["fc.weight"] @ values.mean(axis=(1, 2)) + weights["fc.bias"]


def softmax(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - np.logaddexp.reduce(scores, axis=-1, keepdims=True))


def backbone_features(tensor: np.ndarray, weights: dict[str, np.ndarray]) -> np.ndarray:
    for layer in range(1, 7):
        tensor = (
            convolve(tensor, weights[f"conv{layer}.weight"])
            + weights[f"conv{layer}.bias"][:, None, None]
        )
        tensor = np.maximum(tensor, 0) if layer % 2 else relu_max_pool(tensor, 2, 2)
    return tensor


def compute_channel_stats(images: list[np.ndarray]) -> list[dict]:
    """Compute the per-channel mean and standard deviation over all pixels of the images."""
    pixels = np.concatenate([image.reshape(-1, 3) for image in images]).T
    return [
        {
            "channel": name,
            "n_images": len(images),
            "mean_255": values.mean().item(),
            "std_255": values.std().item(),
        }
        for name, values in zip("RGB", pixels)
    ]


def macro_f1(rows: list[dict]) -> float:
    labels, predictions = (
        np.array([row[name] for row in rows]) for name in ("label", "prediction")
    )
    scores = [
        2
        * np.sum(predictions[labels == label] == label)
        / (np.sum(labels == label) + np.sum(predictions == label))
        for label in {*labels, *predictions}
    ]
    return float(np.mean(scores))


def accuracy(rows: list[dict]) -> float:
    return sum(row["label"] == row["prediction"] for row in rows) / len(rows)


def solve_exact_minimum(
    features: np.ndarray, labels: np.ndarray, l2_strength: float = 0.005
) -> tuple[float, np.ndarray]:
    """Fit a class-balanced softmax head using damped Newton steps.

    Return the minimum objective value and each row's predicted probability for its true label.
    """
    inputs = np.c_[features, np.ones(len(features))]
    targets = labels[:, None] == np.unique(labels)
    sample_weights = targets @ (1 / targets.sum(axis=0)) / targets.shape[1]
    penalty = np.tile([2 * l2_strength] * features.shape[1] + [0], targets.shape[1])
    params = np.zeros(len(penalty))
    outer_products = (
        sample_weights[:, None, None] * inputs[:, :, None] * inputs[:, None, :]
    )
    for _ in range(300):
        probs = softmax(inputs @ params.reshape(-1, inputs.shape[1]).T)
        gradient = (
            (probs - targets).T * sample_weights @ inputs
        ).ravel() + penalty * params
        curvature = probs[:, :, None] * (np.eye(probs.shape[1]) - probs[:, None, :])
        hessian = np.tensordot(curvature, outer_products, (0, 0)).swapaxes(1, 2)
        params -= 0.2 * np.linalg.solve(
            hessian.reshape(len(params), -1) + np.diag(penalty + 1e-9), gradient
        )
    assert abs(gradient).max() < 1e-9
    return (
        -sample_weights @ np.log(probs[targets]) + penalty @ params**2 / 2,
        probs[targets],
    )
