"""Spark runtime helpers for session setup, shared scratch storage, code distribution and partitioning."""

import io
import logging
import math
import re
import threading
import uuid
import zipfile
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from lumagrade.sources.filesystem import write_bytes

log = logging.getLogger(__name__)

_PACKAGE = Path(__file__).parent
_HEAP_RESERVE_BYTES = 31 << 20
# Large enough to amortise loading a deep network, small enough to keep task retries cheap.
_REBALANCE_ROWS_PER_TASK = 512
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder tuned for rows containing full images and for large streaming state."""
    return SparkSession.builder.appName("lumagrade").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.columnarReaderBatchSize": "128",
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
        }
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all nodes. Local mode falls back to a folder in the warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/lumagrade/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, out: str | None = None) -> str:
    """Return ``out`` if given; otherwise log and return a new scratch path."""
    if out is None:
        out = scratch_folder(spark)
        log.info("writing to %s", out)
    return out.rstrip("/")


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{get_shared_folder(spark)}/lumagrade/lumagrade-{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)


def reserve_heap() -> None:
    """Allocate and free a large block inside a task so glibc reuses image-sized buffers instead of unmapping them."""
    np.empty(_HEAP_RESERVE_BYTES, np.uint8)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting, such as ``128m``, into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-heavy stages."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def round_up_task_count(spark: SparkSession, n_tasks: int) -> int:
    """Round the larger of ``n_tasks`` and ``task_count`` up to a multiple of the core count to avoid idle cores."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(max(n_tasks, task_count(spark)) / n_cores)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the scan alone would leave some idle.

    Spark sizes scan partitions by bytes, so a small table gets few tasks regardless of its per-row
    cost. Inputs large enough to use every core are returned unchanged, without a shuffle.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    max_scan_bytes = max(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )
    uses_all_cores = max_scan_bytes >= n_cores * get_conf_bytes(
        spark, "spark.sql.files.maxPartitionBytes"
    )
    return rows if uses_all_cores else rows.repartition(n_cores)


def rebalance(rows: DataFrame) -> DataFrame:
    """Repartition evenly by row count into full task waves, before work that costs far more than a shuffle.

    Unlike ``ensure_parallelism``, this does not assume a large scan uses every core: one folder's files may be
    concentrated in a few partitions, and a row group is never split.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(rows.count() / (n_cores * _REBALANCE_ROWS_PER_TASK))
    return rows.repartition(n_cores * max(n_waves, 1))


def pack(rows: DataFrame) -> DataFrame:
    """Compact narrow rows into normal-sized partitions before writing.

    An image scan has one task per few dozen images. Without compaction, a derived table of labels
    or features would be written as many small files that every downstream read would have to open.
    """
    return rows.hint("rebalance")


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result, raising if it exceeds ``limit`` rows to avoid running out of driver memory."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit} {description}")
    return collected
