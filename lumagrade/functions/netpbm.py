"""Decoder for PGM and PPM files, which Spark's ``image`` data source does not support."""

import re

import numpy as np

from lumagrade.functions.png import UnreadableImage

# Magic number, width, height and maximum sample value, with optional comments between fields.
_HEADER = re.compile(rb"P([2356])" + rb"(?:\s|#[^\n]*\n)+(\d{1,9})" * 3 + rb"\s")


def decode_netpbm(data: bytes) -> np.ndarray:
    """Decode a binary or ASCII Netpbm image into a greyscale or RGB uint8 array of shape (height, width, channels)."""
    if not (header := _HEADER.match(data)):
        raise UnreadableImage("bad header")
    magic_number, width, height, max_value = map(int, header.groups())
    channels = 3 if magic_number in (3, 6) else 1
    body = data[header.end() :]
    n_samples = height * width * channels
    bytes_per_sample = 1 + (max_value > 255)
    if not n_samples or not 0 < max_value < 1 << 16:
        raise UnreadableImage("bad header")
    if magic_number < 5:
        samples = np.array(
            re.findall(rb"\d{1,9}", re.sub(rb"#[^\n]*", b"", body)), bytes
        )
    else:
        samples = np.frombuffer(
            body, f">u{bytes_per_sample}", len(body) // bytes_per_sample
        )
    if len(samples) < n_samples:
        raise UnreadableImage("cut off")
    scaled = (samples[:n_samples].astype(np.int64) * 255 + max_value // 2) // max_value
    return scaled.clip(0, 255).astype(np.uint8).reshape(height, width, channels)
