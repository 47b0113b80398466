"""Inspect and decode a directory tree of mixed-format images, accounting for every file.

Each file's header and trailer are read to detect its actual format and any truncation. JPEG, PNG, BMP and TIFF
are then decoded in the JVM by Spark's ``image`` source. That source skips names that start with a dot or an
underscore and fails on a colon, so those files are staged under safe names. Netpbm files, and PNGs that the JVM
would misread, are decoded in Python. The input is shuffled only if it is too small to use all cores.
"""

import re
import struct
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_replace,
    replace,
    sha2,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lumagrade.functions.netpbm import decode_netpbm
from lumagrade.functions.png import SIGNATURE, UnreadableImage, decode_png
from lumagrade.operators.image_outputs import ImageOutput
from lumagrade.operators.images import (
    RASTERS,
    ImageSource,
    is_valid_raster,
    transform_images,
)
from lumagrade.operators.joins import with_join_hint
from lumagrade.operators.steps import Steps
from lumagrade.runtime import materialise, scratch_folder, ensure_parallelism
from lumagrade.sources.filesystem import qualify_path
from lumagrade.sources.trees import file_system, list_tree, read_listed, write_tree

IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp", "tif", "tiff", "ppm", "pgm", "webp")

# Magic bytes that identify each format.
_SIGNATURES = {
    "jpeg": rb"\xff\xd8\xff",
    "png": re.escape(SIGNATURE),
    "bmp": rb"BM",
    "tiff": rb"II\*\0|MM\0\*",
    "gif": rb"GIF8[79]a",
    "ppm": rb"P[36]\s",
    "pgm": rb"P[25]\s",
    "webp": rb"(?s)RIFF....WEBP",
}
_PNG_TRAILER = b"IEND\xaeB`\x82"
# Bytes 24 and 25 of a 16-bit greyscale PNG. The JVM would keep only the low byte of each sample.
_PNG_GREY_16BIT_MODES = (b"\x10\x00", b"\x10\x04")
_JPEG_SCAN, _JPEG_END = b"\xff\xda", b"\xff\xd9"
# The TIFF tags BitsPerSample and PhotometricInterpretation (where 0 and 1 mean greyscale).
_TIFF_BITS, _TIFF_COLOURS = 258, 262
_PROBE_BYTES = 32

_IMAGE_GLOB = "*.{%s}" % ",".join(
    "".join(f"[{c}{c.upper()}]" for c in ext) for ext in IMAGE_EXTENSIONS
)
_SPECIAL_PATH_PREDICATE = "file_path RLIKE '(^|/)[._]|[.]_COPYING_|:'"
_URI_PREFIX_PATTERN = "^[^/]*(//[^/]*)?"
_INSPECTION_SCHEMA = pa.schema(
    {"format": pa.string(), "in_jvm": pa.bool_(), "fault": pa.string()}
)


def inspect_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``list_tree`` rows of files with an image extension (case-insensitive) and their detected ``format``.

    ``fault`` is set for problems that can be detected without decoding the file.
    """
    listing = list_tree(spark, root, _IMAGE_GLOB)
    schema = StructType(
        listing.schema.fields + from_arrow_schema(_INSPECTION_SCHEMA).fields
    )
    return materialise(
        listing.mapInArrow(partial(_inspect_batches, qualify_path(spark, root)), schema)
    )


def decode_image_files(
    files: DataFrame, root: str, steps: Steps, outputs: Sequence[ImageOutput]
) -> DataFrame:
    """Decode the inspected ``files``, apply ``steps``, and return ``file_path`` and ``outputs`` per decodable file."""
    spark = files.sparkSession

    def decode_in_jvm(
        folder: str, pattern: str, ignore_corrupt_files: bool = False
    ) -> DataFrame:
        rasters = read_rasters(spark, folder, pattern, ignore_corrupt_files).where(
            is_valid_raster()
        )
        return transform_images(ensure_parallelism(rasters), RASTERS, steps, outputs)

    excluded_paths = with_join_hint(
        files.where(f"NOT in_jvm OR {_SPECIAL_PATH_PREDICATE}").select("file_path")
    )
    has_colons = not files.where("contains(file_path, ':')").isEmpty()
    decoded_dfs = [
        decode_in_jvm(root, _IMAGE_GLOB, has_colons).join(
            excluded_paths, "file_path", "left_anti"
        )
    ]
    if not (
        special_path_files := files.where(f"in_jvm AND {_SPECIAL_PATH_PREDICATE}")
    ).isEmpty():
        staging_dir = scratch_folder(spark)
        safe_name = sha2("file_path", 256)
        write_tree(
            read_listed(special_path_files, root).withColumn("file_path", safe_name),
            staging_dir,
        )
        path_lookup = with_join_hint(
            special_path_files.select(safe_name.alias("copy"), "file_path")
        )
        decoded_dfs.append(
            decode_in_jvm(staging_dir, "*")
            .withColumnRenamed("file_path", "copy")
            .join(path_lookup, "copy")
            .drop("copy")
        )
    if not (fallback_files := files.where("NOT in_jvm AND fault IS NULL")).isEmpty():
        bytes_df = read_listed(fallback_files, root).select("file_path", "file_bytes")
        decoded_dfs.append(
            transform_images(bytes_df, _FALLBACK_SOURCE, steps, outputs)
            .where("decoded")
            .drop("decoded")
        )
    return reduce(DataFrame.unionByName, decoded_dfs)


def read_rasters(
    spark: SparkSession,
    root: str,
    pattern: str = "*",
    ignore_corrupt_files: bool = False,
) -> DataFrame:
    """Decode a tree of safely named files in the JVM into ``file_path`` and a raster. Dimensions are -1 on failure."""
    reader = spark.read.options(
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
        ignoreCorruptFiles=ignore_corrupt_files,
    )
    images = reader.load(root, "image")
    raster_exprs = [
        "image.height",
        "image.width",
        "image.nChannels AS channels",
        "image.data AS pixels",
    ]
    return images.select(
        _relative_path(qualify_path(spark, root), "image.origin").alias("file_path"),
        *map(expr, raster_exprs),
    )


def _relative_path(root: str, uri_col: str) -> Column:
    path = url_decode(
        replace(regexp_replace(uri_col, _URI_PREFIX_PATTERN, ""), lit("+"), lit("%2B"))
    )
    return substr(path, lit(len(re.sub(_URI_PREFIX_PATTERN, "", root).rstrip("/")) + 2))


def _inspect_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = file_system(root)
    for batch in filter(len, batches):
        results = []
        for path in batch["file_path"].to_pylist():
            with fs.open_input_file(f"{base_path}/{path}") as file:
                results.append(_inspect_file(file))
        for field, values in zip(_INSPECTION_SCHEMA, zip(*results)):
            batch = batch.append_column(field, pa.array(values, field.type))
        yield batch


def _inspect_file(file: pa.NativeFile) -> tuple[str | None, bool, str | None]:
    """Return a file's format, whether to decode it in the JVM, and the failure reason, if any."""
    if not (size := file.size()):
        return None, False, "empty"
    head, tail = (
        file.read_at(min(size, _PROBE_BYTES), offset)
        for offset in (0, max(0, size - _PROBE_BYTES))
    )
    fmt = next(
        (name for name, signature in _SIGNATURES.items() if re.match(signature, head)),
        None,
    )
    if fmt is None:
        return None, False, "not an image"
    if fmt == "webp" or (fmt == "tiff" and _is_high_bit_depth_grey_tiff(file, head)):
        return fmt, False, "no decoder for this format"
    # The JVM would pad a truncated JPEG with grey, and does not check a PNG's trailer.
    if (
        fmt == "jpeg"
        and not tail.endswith(_JPEG_END)
        and not _has_jpeg_end_marker(file.read_at(size, 0))
    ):
        return fmt, False, "cut off"
    needs_png_fallback = fmt == "png" and (
        head[24:26] in _PNG_GREY_16BIT_MODES or not tail.endswith(_PNG_TRAILER)
    )
    return fmt, not needs_png_fallback and fmt not in ("ppm", "pgm"), None


def _is_high_bit_depth_grey_tiff(file: pa.NativeFile, head: bytes) -> bool:
    """Check whether the first image has greyscale samples over 8 bits, which the JVM would truncate to the low byte."""

    def unpack_at(fmt: str, offset: int) -> tuple:
        fmt = ("<" if head.startswith(b"II") else ">") + fmt
        return struct.unpack(
            fmt, file.read_at(struct.calcsize(fmt), min(offset, file.size()))
        )

    try:
        (ifd_offset,) = unpack_at("I", 4)
        entry_offsets = range(
            ifd_offset + 2, ifd_offset + 2 + 12 * unpack_at("H", ifd_offset)[0], 12
        )
        tag_offsets = {unpack_at("H", offset)[0]: offset for offset in entry_offsets}
        if unpack_at("H", tag_offsets[_TIFF_COLOURS] + 8)[0] > 1:
            return False
        return unpack_at("H", tag_offsets[_TIFF_BITS] + 8)[0] > 8
    except (struct.error, KeyError):
        return False


def _has_jpeg_end_marker(data: bytes) -> bool:
    """Check for an end-of-image marker, allowing for trailing data appended by a camera.

    Header segments are skipped because they may contain a thumbnail with its own end marker.
    """
    offset = 2
    while offset < len(data) and not data.startswith(_JPEG_SCAN, offset):
        offset += (
            1
            if data.startswith(b"\xff\xff", offset)
            else 2 + int.from_bytes(data[offset + 2 : offset + 4])
        )
    return data.find(_JPEG_END, offset) >= 0


def _decode_fallback(row: dict, data: bytes) -> np.ndarray | None:
    try:
        image = decode_png(data) if data.startswith(SIGNATURE) else decode_netpbm(data)
    except UnreadableImage:
        image = None
    row["decoded"] = image is not None
    return image


_FALLBACK_SOURCE = ImageSource(("file_bytes",), _decode_fallback, "decoded boolean")
