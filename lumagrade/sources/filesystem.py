"""Small-file I/O on any Hadoop file system configured for Spark. Provides no delete operations."""

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

_CHUNK_BYTES = 8 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _temp_sibling_path(spark: SparkSession, path: str):
    return _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    )[1]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, as Spark's file sources report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire contents of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a new file via a temporary file and a rename, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = _temp_sibling_path(spark, path)
    with closing(fs.create(temp_path, False)) as stream:
        for start in range(0, len(data), _CHUNK_BYTES):
            stream.write(data[start : start + _CHUNK_BYTES])
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def concatenate_files(
    spark: SparkSession, part_paths: Sequence[str], path: str, header: bytes
) -> None:
    """Concatenate files that all start with ``header``, writing it once. The result replaces ``path`` when complete."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = _temp_sibling_path(spark, path)
    with closing(fs.create(temp_path, False)) as output_stream:
        output_stream.write(header)
        for part_path in part_paths:
            with closing(
                fs.open(_resolve_hadoop_path(spark, part_path)[1])
            ) as input_stream:
                input_stream.seek(len(header))
                input_stream.transferTo(output_stream)
    rename_options = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename_options, 1)
    overwrite[0] = rename_options.OVERWRITE
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").rename(
        fs, temp_path, hadoop_path, overwrite
    )


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to ``target``, which must not exist yet and may be on a different file system."""
    delete_source = overwrite = False
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )
