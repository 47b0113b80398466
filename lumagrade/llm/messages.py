"""Serialize integer arrays as compressed binary values, so they fit in a few rows and are cheap to shuffle and store."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard

from lumagrade.llm.arrays import find_run_offsets
from lumagrade.llm.corpus import Batches

_COMPRESSION = {
    "compression_level": 1,
    "min_match": 7,
    "window_log": 17,
    "hash_log": 10,
}


def pack(values: np.ndarray) -> bytes:
    """Compress each byte plane of an int64 array separately, which brings the size close to the values' entropy."""
    compressor = zstandard.ZstdCompressor(
        compression_params=zstandard.ZstdCompressionParameters(**_COMPRESSION)
    )
    compressor = compressor.compressobj(8 * len(values))
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T.copy()
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress an int64 array written by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    value_bytes = np.empty(planes.shape[::-1], np.uint8)
    # Copy one plane at a time, because a transposed copy would start an inner loop for every eight bytes.
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.ravel().view("<i8")


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the indices where it occurs, in ascending order."""
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for start, stop in pairwise(find_run_offsets(shard_ids[sort_indices])):
        yield int(shard_ids[sort_indices[start]]), sort_indices[start:stop]


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting only a small slice to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch[start : start + 64].to_pylist()
