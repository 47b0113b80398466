"""Decode and encode PNG images stored in a binary column.

Spark's ``image`` data source only reads whole files from disk, so it cannot decode image bytes
stored in a table.
"""

import struct
import zlib
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import as_strided

SIGNATURE = b"\x89PNG\r\n\x1a\n"
MAX_PIXELS = 1 << 28

# PNG colour type -> (samples per pixel, allowed bit depths).
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_RGB, _PALETTE = 2, 3
# Interlace method -> its passes as (first row, first column, row step, column step).
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
_BAND_ROWS = 1024
# Upper bound on decompressed bytes per byte of a deflate stream.
_MAX_COMPRESSION_RATIO = 1032


class UnreadableImage(ValueError):
    """Raised when the data is not a complete, valid image."""


class ImageTooLarge(RuntimeError):
    """Raised when an image exceeds the caller's pixel limit. The file itself may be valid."""


def decode_png(data: bytes | None, max_pixels: int = MAX_PIXELS) -> np.ndarray:
    """Decode a PNG into a uint8 array of shape (height, width, channels): grey, grey with alpha, RGB or RGBA."""
    chunks = _read_chunks(data)
    width, height, depth, colour_type, _, _, interlace = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    channels, allowed_depths = _COLOUR_TYPES.get(colour_type, (0, ()))
    compressed = chunks.get(b"IDAT", b"")
    if (
        depth not in allowed_depths
        or interlace not in _INTERLACE_PASSES
        or width * height == 0
    ):
        raise UnreadableImage("invalid header")
    if width * height * channels * depth > 8 * _MAX_COMPRESSION_RATIO * len(compressed):
        raise UnreadableImage("too little pixel data for the size in the header")
    if width * height > max_pixels:
        raise ImageTooLarge(
            f"an image of {width} x {height} pixels exceeds max_pixels={max_pixels}"
        )

    image = np.empty((height, width, channels), np.uint8)
    decompressor = zlib.decompressobj()
    for top, left, row_step, column_step in _INTERLACE_PASSES[interlace]:
        target = image[top::row_step, left::column_step]
        if target.size == 0:
            continue
        n_values = target[0].size
        n_bytes = len(target) * (1 + (n_values * depth + 7) // 8)
        try:
            raw = decompressor.decompress(compressed, n_bytes)
        except zlib.error as error:
            raise UnreadableImage("damaged pixel data") from error
        if len(raw) < n_bytes:
            raise UnreadableImage("too little pixel data")
        compressed = decompressor.unconsumed_tail
        scanlines = _unfilter(
            np.frombuffer(raw, np.uint8).reshape(len(target), -1),
            max(1, channels * depth // 8),
        )
        target[...] = _unpack_samples(scanlines, depth)[:, :n_values].reshape(
            target.shape
        )

    if colour_type == _PALETTE:
        palette = np.frombuffer(chunks.get(b"PLTE", b""), np.uint8)
        if len(palette) % 3 or 3 * int(image.max()) >= len(palette):
            raise UnreadableImage("invalid palette")
        return palette.reshape(-1, 3)[image[:, :, 0]]
    return image * (255 // (2**depth - 1)) if depth < 8 else image


def encode_png(image: np.ndarray, compact: bool = False) -> bytes:
    """Encode an RGB image, favouring speed over size. ``compact`` enables LZ77 matching and takes twice as long."""
    height, width, _ = image.shape
    rows = image.reshape(height, -1)
    scanlines = np.full((height, 1 + rows.shape[1]), _UP, np.uint8)
    scanlines[:, 1:] = rows
    scanlines[1:, 1:] -= rows[:-1]
    compressor = (
        zlib.compressobj(4, strategy=zlib.Z_FILTERED)
        if compact
        else zlib.compressobj(1, strategy=zlib.Z_RLE)
    )
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, _RGB, 0, 0, 0),
        b"IDAT" + compressor.compress(scanlines) + compressor.flush(),
        b"IEND",
    )
    encoded_chunks = (
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )
    return SIGNATURE + b"".join(encoded_chunks)


def _read_chunks(data: bytes | None) -> dict[bytes, bytes]:
    """Validate the file up to its IEND chunk and concatenate the chunk payloads by type."""
    if not data:
        raise UnreadableImage("empty file")
    if not data.startswith(SIGNATURE):
        raise UnreadableImage("not a PNG")
    payloads: dict[bytes, list[bytes]] = {}
    start = len(SIGNATURE)
    while b"IEND" not in payloads:
        end = start + 8 + int.from_bytes(data[start : start + 4], "big")
        if end + 4 > len(data):
            raise UnreadableImage("cut off")
        if zlib.crc32(data[start + 4 : end]) != int.from_bytes(
            data[end : end + 4], "big"
        ):
            raise UnreadableImage("checksum mismatch")
        payloads.setdefault(data[start + 4 : start + 8], []).append(
            data[start + 8 : end]
        )
        start = end + 4
    chunks = {chunk_type: b"".join(parts) for chunk_type, parts in payloads.items()}
    if len(chunks.get(b"IHDR", b"")) != 13:
        raise UnreadableImage("invalid header")
    return chunks


def _unpack_samples(scanlines: np.ndarray, depth: int) -> np.ndarray:
    """Unpack to one byte per sample. 16-bit samples keep their high byte."""
    if depth >= 8:
        return scanlines[:, :: depth // 8]
    shifts = np.arange(8 - depth, -1, -depth, dtype=np.uint8)
    return ((scanlines[:, :, None] >> shifts) & (2**depth - 1)).reshape(
        len(scanlines), -1
    )


def _unfilter(scanlines: np.ndarray, pixel_bytes: int) -> np.ndarray:
    """Reverse the PNG row filters. The first byte of each scanline is its filter type."""
    filter_types = scanlines[:, 0]
    if filter_types.max() > _PAETH:
        raise UnreadableImage("unknown row filter")
    # Prepend a row of zeros to serve as the row above the first scanline.
    rows = np.zeros(
        (len(scanlines) + 1, (scanlines.shape[1] - 1) // pixel_bytes, pixel_bytes),
        np.uint8,
    )
    rows[1:] = scanlines[:, 1:].reshape(rows[1:].shape)
    for start in range(0, len(scanlines), _BAND_ROWS):
        band_filter_types = filter_types[start : start + _BAND_ROWS]
        unfilter_band = (
            _unfilter_by_rows
            if band_filter_types.max() <= _UP
            else _unfilter_by_diagonals
        )
        unfilter_band(band_filter_types, rows[start : start + _BAND_ROWS + 1])
    return rows[1:].reshape(len(scanlines), -1)


def _unfilter_by_rows(kinds: np.ndarray, rows: np.ndarray) -> None:
    """Reconstruct ``rows[1:]`` in place. Only the None, Sub and Up filter types are supported."""
    for filter_type, above, row in zip(kinds.tolist(), rows, rows[1:]):
        if filter_type == _SUB:
            row.cumsum(axis=0, dtype=np.uint8, out=row)
        elif filter_type == _UP:
            row += above


def _unfilter_by_diagonals(kinds: np.ndarray, rows: np.ndarray) -> None:
    """Reconstruct ``rows[1:]`` in place for any filter type.

    A pixel depends only on pixels to its left and above it, so each anti-diagonal is one vectorised step.
    """
    height, width, pixel_bytes = rows.shape
    # Build a sheared copy in which each anti-diagonal of the image is one contiguous row.
    diagonals = np.zeros((height + width, height * pixel_bytes), np.uint8)
    image = as_strided(
        diagonals[1:], rows.shape, ((height + 1) * pixel_bytes, height * pixel_bytes, 1)
    )
    for channel in range(pixel_bytes):
        image[:, :, channel] = rows[:, :, channel]
    # Convert unfiltered rows to the Sub filter so that only four predictors are needed.
    unfiltered = 1 + np.flatnonzero(kinds == _NONE)
    image[unfiltered, 1:] -= rows[unfiltered, :-1]

    predictions = _build_predictor_table()
    centres = np.ravel_multi_index(
        (np.maximum(kinds, _SUB) - _SUB, 255, 255), predictions.shape
    ).repeat(pixel_bytes)
    left_stride = np.array(predictions.shape[2])
    upper_left = np.zeros(len(centres), np.intp)
    for previous, upper_left_u8, current in zip(
        diagonals[1:], diagonals[:, :-pixel_bytes], diagonals[2:, pixel_bytes:]
    ):
        neighbours = previous.astype(np.intp)
        left = neighbours[pixel_bytes:]
        above = neighbours[:-pixel_bytes]
        current += upper_left_u8 + predictions.take(
            (left - upper_left) * left_stride + (above - upper_left) + centres
        )
        upper_left = above
    for channel in range(pixel_bytes):
        rows[:, :, channel] = image[:, :, channel]


@cache
def _build_predictor_table() -> np.ndarray:
    """Precompute Sub, Up, Average and Paeth predictions by (left, above), all relative to the upper-left pixel."""
    differences = np.arange(-255, 256, dtype=np.int16)
    left, above = np.meshgrid(differences, differences, indexing="ij")
    nearest = np.argmin([abs(above), abs(left), abs(left + above)], axis=0)
    paeth = np.choose(nearest, [left, above, np.zeros_like(left)])
    return np.stack([left, above, (left + above) >> 1, paeth]).astype(np.uint8)
