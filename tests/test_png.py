import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lumagrade.functions.png import SIGNATURE, UnreadableImage, decode_png, encode_png
from tests.support import brute_force
from tests.support.builders import random_image, png, encode_png_chunk

SIDE_LENGTHS = st.integers(1, 12)
FILTERS = st.lists(st.integers(0, 4), min_size=1)


@settings(deadline=None, max_examples=200)
@given(
    SIDE_LENGTHS,
    SIDE_LENGTHS,
    st.integers(1, 4),
    FILTERS,
    st.booleans(),
    st.sampled_from([3, 255]),
)
def test_decodes_every_filter_and_colour_type(
    height, width, channels, filters, interlaced, top
):
    image = random_image(height, width, channels, top=top)
    np.testing.assert_array_equal(
        decode_png(png(image, filters, interlaced=interlaced)), image
    )


@pytest.mark.parametrize("filters", [(4, 3, 0), (2,) * 1024 + (4,) * 1024])
def test_decodes_tall_images_across_row_blocks(filters):
    image = random_image(2100, 3)
    np.testing.assert_array_equal(decode_png(png(image, filters)), image)


@pytest.mark.parametrize("depth", [1, 2, 4])
def test_low_bit_depth_greyscale_is_scaled_to_8_bits(depth):
    image = random_image(5, 11, 1, top=2**depth - 1)
    np.testing.assert_array_equal(
        decode_png(png(image, depth=depth)), image.astype(int) * 255 // (2**depth - 1)
    )


def test_16_bit_samples_are_truncated_to_high_byte():
    image = np.random.default_rng(0).integers(0, 2**16, (4, 5, 3))
    np.testing.assert_array_equal(decode_png(png(image, depth=16)), image >> 8)


@pytest.mark.parametrize("depth", [2, 8])
def test_palette_indices_are_mapped_to_rgb(depth):
    indices = random_image(9, 7, 1, top=3)
    palette = random_image(1, 4)[0]
    decoded = decode_png(png(indices, depth=depth, palette=palette, interlaced=True))
    np.testing.assert_array_equal(decoded, palette[indices[:, :, 0]])


def test_file_truncated_at_any_offset_is_unreadable():
    png_bytes = png(random_image(3, 3))
    for length in range(len(png_bytes)):
        with pytest.raises(UnreadableImage):
            decode_png(png_bytes[:length])


def _make_greyscale_png(width: int, height: int, data: bytes) -> bytes:
    header = encode_png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    )
    return (
        SIGNATURE
        + header
        + encode_png_chunk(b"IDAT", data)
        + encode_png_chunk(b"IEND", b"")
    )


# These files are synthetic and intentionally corrupt.
@pytest.mark.parametrize(
    ("data", "reason"),
    [
        (None, "empty"),
        (b"<html>", "not a PNG"),
        (png(random_image(3, 3)).replace(b"IDAT", b"IDAU"), "checksum"),
        (_make_greyscale_png(0, 1, zlib.compress(b"\0")), "header"),
        (_make_greyscale_png(10**6, 10**6, zlib.compress(b"\0")), "header"),
        (_make_greyscale_png(2, 2, zlib.compress(bytes(5))), "too little"),
        (_make_greyscale_png(1, 1, b"no deflate stream"), "damaged"),
        (_make_greyscale_png(1, 1, zlib.compress(b"\x09\0")), "filter"),
        (png(random_image(3, 3, 1), palette=random_image(1, 2)[0]), "palette"),
    ],
)
def test_corrupt_file_raises_with_reason(data, reason):
    with pytest.raises(UnreadableImage, match=reason):
        decode_png(data)


@pytest.mark.parametrize("shape", [(1, 1), (9, 14)])
def test_encoded_images_round_trip_through_reference_decoder(shape):
    image = random_image(*shape)
    np.testing.assert_array_equal(brute_force.decode(encode_png(image)), image)
