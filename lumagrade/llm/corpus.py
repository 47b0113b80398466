"""Shared operator utilities for document keys, batched Arrow processing and intermediate table storage."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lumagrade.llm.arrays import sizes_to_offsets, find_run_offsets
from lumagrade.operators.joins import bloom_prefilter
from lumagrade.runtime import (
    reserve_heap,
    scratch_folder,
    ship_package,
    ensure_parallelism,
)

Batches = Iterator[pa.RecordBatch]

_BLOCK_SIZE = 1 << 20
_MAX_DOC_ID = 2**63 - 1
# Above this many keys, the Bloom filter's false positive rate would exceed 50%.
_MAX_FILTERED_KEYS = 80_000_000
_COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.writer.version": "v2",
}
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_step_tables: ContextVar[list[str]] = ContextVar("made_in_step")


def row_key() -> Column:
    """Return a hash of ``doc_id`` and ``text`` that distinguishes documents with the same id."""
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string")).alias(
        "row_key"
    )


def doc_id_sort_key() -> Column:
    """Return ``doc_id`` as a sort key that orders nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))


def prepare_keyed_texts(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """Select ``doc_id``, ``row_key``, ``carried`` and ``text`` as UTF-8 bytes, partitioned to use all cores."""
    text = col("text").cast("string").cast("binary").alias("text")
    return ensure_parallelism(
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), row_key(), *carried, text
        )
    )


def attach(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` to ``results`` on ``doc_id`` and ``row_key``. Non-key result columns replace same-named ones."""
    result_columns = [
        name for name in results.columns if name not in ("doc_id", "row_key")
    ]
    keyed_docs = docs.drop(*result_columns).select(
        struct("*").alias("whole_row"), doc_id_sort_key().alias("doc_id"), row_key()
    )
    joined = join_with_bloom_filter(
        keyed_docs,
        results.withColumn("doc_id", doc_id_sort_key()),
        ["doc_id", "row_key"],
        how,
    )
    return joined.select("whole_row.*", *result_columns)


def join_with_bloom_filter(
    rows: DataFrame, results: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join text rows to materialized ``results`` on a join ``key`` that includes ``row_key``.

    For inner and left joins, a Bloom filter keeps unmatched rows out of the shuffle.
    """
    if how not in ("inner", "left") or results.count() > _MAX_FILTERED_KEYS:
        return rows.join(results, key, how)
    joined = bloom_prefilter(rows, results, "row_key").join(results, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(
        bloom_prefilter(rows, results, "row_key", keep=False), allowMissingColumns=True
    )


def drop_rejected(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop documents that have any verdict with ``kept`` set to false, leaving the rest unchanged."""
    return attach(
        docs,
        stored(verdicts.where("NOT kept").select("doc_id", "row_key")),
        "left_anti",
    )


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder, where they survive executor loss, and read them back.

    Upstream shuffle files are cleaned up immediately, so a job's peak disk usage is that of its largest
    step rather than the sum of all steps. Arrow batches are kept small for the duration of the write.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    original_conf = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        rows.write.options(**_COMPACT_PARQUET).parquet(path)
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
    _step_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cleanup_stored_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables created by ``stored`` in this context on success. Write the final output before exiting."""
    table_paths = []
    token = _step_tables.set(table_paths)
    try:
        yield
    finally:
        _step_tables.reset(token)
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), table_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[dict]], schema: str | StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns. Missing columns are filled with nulls."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        reserve_heap()
        for columns in func(batches):
            if n_rows := len(next(iter(columns.values()))):
                null_columns = {
                    field.name: pa.nulls(n_rows, field.type)
                    for field in arrow_schema
                    if field.name not in columns
                }
                yield pa.RecordBatch.from_pydict(columns | null_columns, arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Release freed memory to the OS, since a reused worker would otherwise stay at its peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    scale: float = 1,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to blocks of rows with about ``scale`` million bytes or elements in the ``sized_by`` column."""
    block_size = int(scale * _BLOCK_SIZE)
    return map_batches(
        rows,
        lambda batches: map(func, split_into_blocks(batches, block_size, sized_by)),
        schema,
    )


def split_into_blocks(batches: Batches, block_size: int, sized_by: str) -> Batches:
    """Split batches at row boundaries into blocks with about ``block_size`` bytes or elements in ``sized_by``."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(batch[sized_by].type)
            else pc.binary_length
        )
        starts = sizes_to_offsets(length_func(batch[sized_by]).fill_null(0).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(find_run_offsets(starts // block_size)):
            yield batch[start:stop]


def rebatch_by_key(batches: Batches, key: str, block_rows: int = 1) -> Batches:
    """Rebatch input sorted by a numeric ``key`` into blocks of about ``block_rows`` rows, never splitting a key."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_run_offsets(rows[key].to_numpy())[:-1]
        block_starts = group_starts[find_run_offsets(group_starts // block_rows)[:-1]]
        for start, stop in pairwise(block_starts):
            yield rows[start:stop]
        remainder = rows[np.max(block_starts, initial=0) :]
    if remainder:
        yield remainder


def get_columns(block: pa.RecordBatch, *names: str) -> dict:
    """Return the named columns of a block as a dict, or all columns if no names are given."""
    return {name: block[name] for name in names or block.schema.names}
