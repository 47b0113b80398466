"""Build PNG files and Parquet tables independently of the library under test."""

import struct
import zlib
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from lumagrade.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(arrow_type) for name, arrow_type in _ARROW_TYPES.items()
}
# Adam7 interlacing: the pass number (1 to 7) for each pixel of an 8 x 8 tile.
_INTERLACE_TILE = [
    "16462646",
    "77777777",
    "56565656",
    "77777777",
    "36463646",
    "77777777",
    "56565656",
    "77777777",
]


def write_table(
    folder: Path, name: str, rows: Sequence[tuple | dict], file_name: str | None = None
) -> str:
    """Write an input table to Parquet, filling missing trailing values with nulls."""
    schema = pa.schema(
        (column, _ARROW_TYPES[type_name])
        for column, type_name in map(str.split, SCHEMAS[name].split(", "))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{file_name or name}.parquet"
    )
    return str(folder)


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, data in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)
    return str(root)


def random_image(
    height: int, width: int, channels: int = 3, seed: int = 0, top: int = 255
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, top + 1, (height, width, channels), np.uint8
    )


def png_filter_predictor(
    filter_type: int, left: int, above: int, upper_left: int
) -> int:
    """Return the predicted byte value for a PNG filter type (0 to 4)."""
    if filter_type == 4:
        return min(
            (left, above, upper_left),
            key=lambda value: abs(left + above - upper_left - value),
        )
    return (0, left, above, (left + above) // 2)[filter_type]


def encode_png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    samples: np.ndarray,
    filters: Sequence[int] = (0, 1, 2, 3, 4),
    depth: int = 8,
    palette: np.ndarray | None = None,
    interlaced: bool = False,
) -> bytes:
    """Encode samples as a PNG of any valid colour type and bit depth, cycling through ``filters`` by scanline."""
    height, width, channels = samples.shape
    passes = np.array(
        [
            [int(_INTERLACE_TILE[y % 8][x % 8]) * interlaced for x in range(width)]
            for y in range(height)
        ]
    )
    bytes_per_pixel = max(1, channels * depth // 8)
    stream = bytearray()
    for pass_number in np.unique(passes):
        rows = [
            samples[y, passes[y] == pass_number]
            for y in range(height)
            if pass_number in passes[y]
        ]
        prev_scanline = None
        for index, row in enumerate(rows):
            bits = (row.reshape(-1, 1).astype(int) >> np.arange(depth)[::-1]) & 1
            scanline = [0] * bytes_per_pixel + np.packbits(bits).tolist()
            prev_scanline = prev_scanline or [0] * len(scanline)
            filter_type = filters[index % len(filters)]
            stream.append(filter_type)
            for i in range(bytes_per_pixel, len(scanline)):
                stream.append(
                    (
                        scanline[i]
                        - png_filter_predictor(
                            filter_type,
                            scanline[i - bytes_per_pixel],
                            prev_scanline[i],
                            prev_scanline[i - bytes_per_pixel],
                        )
                    )
                    % 256
                )
            prev_scanline = scanline
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    data = zlib.compress(stream)
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            encode_png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
                ),
            ),
            b"" if palette is None else encode_png_chunk(b"PLTE", palette.tobytes()),
            encode_png_chunk(b"IDAT", data[:5]),
            encode_png_chunk(b"IDAT", data[5:]),
            encode_png_chunk(b"IEND", b""),
        ]
    )


def random_weights(
    shapes: dict[str, tuple[int, ...]], seed: int
) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    weights = {
        name: rng.normal(0, np.sqrt(2 / np.prod(shape[1:])), shape)
        for name, shape in shapes.items()
    }
    variances = {
        name: abs(values) + 0.5
        for name, values in weights.items()
        if name.endswith("_var")
    }
    return {name: np.float32(values) for name, values in (weights | variances).items()}


def make_checkpoint_rows(name: str, weights: dict[str, np.ndarray]) -> list[tuple]:
    return [
        (name, tensor_name, values.shape, values.ravel())
        for tensor_name, values in weights.items()
    ]
