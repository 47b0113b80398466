"""Versioned outputs that are safe to rerun and to interrupt.

Every write goes to a new numbered sub-folder of the output path (``v000001``, ``v000002``, ...)
and ends by adding a commit file. Readers use the highest committed version, so they never see
a partial write, and no job ever has to delete or overwrite a file. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import udf
from pyspark.sql.types import StructType

from lumagrade.functions.packing import unpack_pixels
from lumagrade.runtime import ship_package, task_count
from lumagrade.sources.filesystem import (
    concatenate_files,
    exists,
    glob_names,
    read_bytes,
    write_bytes,
)

log = logging.getLogger(__name__)

_COMMIT_FILE = "_commit.json"
_VERSION_PATTERN = "v[0-9][0-9][0-9][0-9][0-9][0-9]*"
_ROW_GROUP_BYTES = 32 << 20
# Keep row groups and pages small enough to read into memory, even when each row holds an image.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": _ROW_GROUP_BYTES,
    "parquet.page.size.row.check.min": 4,
}
# Pixels and tensors don't benefit from dictionary encoding or statistics, but compress well even at zstd level 1.
_RAW_VALUE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled#pixels": False,
    "parquet.column.statistics.enabled#values": False,
    "parquet.column.statistics.enabled#file_bytes": False,
    "parquet.column.statistics.enabled#packed_pixels": False,
}
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 8


@dataclass(frozen=True)
class Version:
    """A committed write: its folder and its commit metadata (``facts``)."""

    folder: str
    facts: dict


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(name[1:])
        for name in glob_names(spark, path, _VERSION_PATTERN)
        if name[1:].isdigit()
    )


def get_committed_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the version in ``folder``, or None if it was not committed."""
    commit_path = f"{folder}/{_COMMIT_FILE}"
    return (
        Version(folder, json.loads(read_bytes(spark, commit_path)))
        if exists(spark, commit_path)
        else None
    )


def get_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version at ``path``, or None if there is none."""
    versions = (
        get_committed_version(spark, f"{path}/v{number:06d}")
        for number in reversed(_list_version_numbers(spark, path))
    )
    return next(filter(None, versions), None)


def get_next_version_folder(spark: SparkSession, path: str) -> str:
    """Return the folder for the next version. Folders left by uncommitted writes are not reused."""
    return f"{path}/v{max(_list_version_numbers(spark, path), default=0) + 1:06d}"


def commit(spark: SparkSession, folder: str, metadata: dict) -> Version:
    """Make ``folder`` the current version by writing its commit file, with ``metadata`` as JSON."""
    write_bytes(spark, f"{folder}/{_COMMIT_FILE}", json.dumps(metadata).encode())
    log.debug("published %s", folder)
    return Version(folder, metadata)


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    row_bytes: int | None = None,
) -> None:
    """Write Parquet with row groups small enough to read into memory, even when each row holds an image.

    Parquet sizes a row group after compression. For highly compressible rows, such as raw pixels and
    tensors, pass their in-memory size as ``row_bytes``. Partitioned writes then use concurrent writers to avoid a sort.
    """
    options = dict(WIDE_ROW_OPTIONS)
    if row_bytes:
        options["parquet.block.row.count.limit"] = max(1, _ROW_GROUP_BYTES // row_bytes)
        options |= _RAW_VALUE_OPTIONS
    with (
        _concurrent_partition_writers(rows.sparkSession)
        if row_bytes and partition_by
        else nullcontext()
    ):
        rows.write.options(**options).partitionBy(*partition_by).parquet(folder)


@contextmanager
def _concurrent_partition_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition. Otherwise Spark sorts first and spills large rows to disk.

    There is no per-write option, so this sets the session config. That does not alter any data, even in concurrent writes.
    """
    original_value = spark.conf.get(_MAX_WRITERS_CONF)
    spark.conf.set(_MAX_WRITERS_CONF, max(int(original_value), _MAX_CONCURRENT_WRITERS))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_CONF, original_value)


def read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read Parquet, keeping the position and type of partition columns from ``schema``. The folder may be empty."""
    df = spark.read.schema(schema).parquet(folder)
    return df if df.columns == schema.names else df.select(*schema.names)


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    row_bytes: int | None = None,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Replace the Parquet table at ``path`` and read it back. If ``check`` raises, the previous version stays current."""
    spark = rows.sparkSession
    folder = get_next_version_folder(spark, path)
    write_parquet(rows, folder, partition_by, row_bytes)
    written_df = read_parquet(spark, folder, rows.schema)
    if check:
        check(written_df)
    commit(spark, folder, {"schema": rows.schema.jsonValue()})
    if "quarantined" in partition_by and exists(spark, f"{folder}/quarantined=true"):
        log.warning(
            "some rows could not be used; they are in %s/quarantined=true", folder
        )
    return written_df


def publish_with_quarantine(
    rows: DataFrame,
    path: str,
    rejected: Column,
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Publish in a single pass, routing rejected rows to the ``quarantined=true`` partition."""
    return publish(
        rows.withColumn("quarantined", rejected),
        path,
        ("quarantined", *partition_by),
        **options,
    )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table published at ``path``, decoding any ``packed_pixels`` column into ``pixels``."""
    version = get_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"nothing has been published at {path}")
    df = read_parquet(
        spark, version.folder, StructType.fromJson(version.facts["schema"])
    )
    return _unpack_pixels(df) if "packed_pixels" in df.columns else df


def _unpack_pixels(images: DataFrame) -> DataFrame:
    # Use a row-at-a-time UDF, because an Arrow batch of packed images can expand to gigabytes.
    @udf("binary", useArrow=False)
    def unpack_udf(
        height: int, width: int, channels: int, packed: bytes | None
    ) -> bytes | None:
        return packed and unpack_pixels(height, width, channels, packed).tobytes()

    ship_package(images.sparkSession)
    unpacked_df = images.withColumn(
        "packed_pixels", unpack_udf("height", "width", "channels", "packed_pixels")
    )
    return unpacked_df.withColumnRenamed("packed_pixels", "pixels")


def publish_csv(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str] = (),
    single_file: bool = False,
) -> str:
    """Replace the CSV at ``path`` and return the new version's folder.

    Strings are written unchanged. Each part file has a header, and rows are sorted by ``order`` across
    parts. With ``single_file``, the parts are also concatenated into ``<path>.csv``, which is replaced atomically.
    """
    sort_keys = [*partition_by, *order]
    if single_file and partition_by:
        raise ValueError("a CSV with a folder per partition cannot be a single file")
    if partition_by:
        # Set the parallelism explicitly: writing many partition folders is slow, even with little data.
        partitioned_df = rows.repartitionByRange(
            task_count(rows.sparkSession), *sort_keys
        )
    else:
        partitioned_df = rows.repartitionByRange(*sort_keys)
    folder = get_next_version_folder(rows.sparkSession, path)
    partitioned_df.sortWithinPartitions(*sort_keys).select(
        *partition_by, *columns
    ).write.partitionBy(*partition_by).csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if single_file:
        part_names = sorted(
            glob_names(rows.sparkSession, folder, "part-*"),
            key=lambda name: int(name.split("-")[1]),
        )
        header = f"{','.join(columns)}\n".encode()
        concatenate_files(
            rows.sparkSession,
            [f"{folder}/{name}" for name in part_names],
            f"{path}.csv",
            header,
        )
    log.info("wrote %s to %s", ",".join(columns), folder)
    return commit(rows.sparkSession, folder, {"columns": list(columns)}).folder


class RunFolder:
    """Output folder of a resumable multi-stage job. Completed stages are skipped on restart."""

    def __init__(self, spark: SparkSession, path: str, settings: dict):
        self.spark = spark
        self.path = path
        stored_settings = self.facts("settings", lambda: settings)
        if json.dumps(stored_settings, sort_keys=True) != json.dumps(
            settings, sort_keys=True
        ):
            raise ValueError(
                f"{path} belongs to a run with other settings: {stored_settings}"
            )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the stage has committed output."""
        return get_latest_version(self.spark, self / name) is not None

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stage's table, building and publishing it only if no earlier attempt did."""
        if self.has(name):
            return read_published(self.spark, self / name)
        return publish(build(), self / name, partition_by)

    def facts(self, name: str, compute: Callable[[], dict]) -> dict:
        """Return the stage's JSON metadata, computing and committing it only if no earlier attempt did."""
        version = get_latest_version(self.spark, self / name)
        return (
            version
            or commit(
                self.spark, get_next_version_folder(self.spark, self / name), compute()
            )
        ).facts
