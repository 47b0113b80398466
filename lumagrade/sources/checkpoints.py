"""Read and write model checkpoints, stored as rows of checkpoint name, tensor name, shape and values.

Very large tensors are split across multiple rows, indexed by ``part``.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from lumagrade.networks.layers import Shapes, Weights
from lumagrade.sources.filesystem import copy_file, write_bytes
from lumagrade.sources.outputs import (
    Version,
    commit,
    get_latest_version,
    get_next_version_folder,
    get_committed_version,
)
from lumagrade.sources.tables import SCHEMAS, get_table_path

_WEIGHTS_FILE = "weights.parquet"
_PART_VALUES = 1 << 20


class CheckpointError(ValueError):
    """Raised when a checkpoint is missing or does not match the network it is loaded into."""


def open_checkpoints(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table of checkpoints, using the latest version if ``location`` is versioned."""
    version = get_latest_version(spark, location)
    return spark.read.schema(SCHEMAS["checkpoints"]).parquet(
        version.folder if version else location
    )


def read_input_checkpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Read the ``checkpoints`` input table."""
    return open_checkpoints(spark, get_table_path(tables, "checkpoints"))


@dataclass(frozen=True)
class WrittenWeights:
    """Weights staged in a new version folder, which readers ignore until it is committed."""

    spark: SparkSession
    folder: str
    name: str
    shapes: Shapes

    def copy_to(self, path: str) -> "WrittenWeights":
        """Stage a copy of these weights as the next version at ``path``."""
        copy = replace(self, folder=get_next_version_folder(self.spark, path))
        copy_file(
            self.spark,
            f"{self.folder}/{_WEIGHTS_FILE}",
            f"{copy.folder}/{_WEIGHTS_FILE}",
        )
        return copy

    def commit(self, facts: dict) -> Version:
        return commit(
            self.spark,
            self.folder,
            facts | {"checkpoint_name": self.name, "shapes": self.shapes},
        )


def write_weights(
    spark: SparkSession, path: str, weights: Weights, name: str = "best"
) -> WrittenWeights:
    """Stage ``weights`` without committing. Use instead of ``save_checkpoint`` when saving to multiple paths."""
    parts = [
        {
            "checkpoint_name": [name],
            "tensor_name": [tensor],
            "shape": pa.array([values.shape], pa.list_(pa.int32())),
            "weights": pa.array(
                [values.ravel()[start : start + _PART_VALUES].astype(np.float32)]
            ),
            "part": pa.array([start // _PART_VALUES], pa.int32()),
        }
        for tensor, values in weights.items()
        for start in range(0, values.size, _PART_VALUES)
    ]
    max_part_size = min(_PART_VALUES, max(values.size for values in weights.values()))
    buffer = pa.BufferOutputStream()
    table = pa.concat_tables(map(pa.table, parts))
    pq.write_table(
        table,
        buffer,
        row_group_size=_PART_VALUES // max_part_size,
        use_dictionary=False,
        compression=None,
    )
    folder = get_next_version_folder(spark, path)
    write_bytes(spark, f"{folder}/{_WEIGHTS_FILE}", buffer.getvalue().to_pybytes())
    return WrittenWeights(
        spark,
        folder,
        name,
        {tensor: values.shape for tensor, values in weights.items()},
    )


def save_checkpoint(
    spark: SparkSession,
    path: str,
    weights: Weights,
    name: str = "best",
    facts: dict | None = None,
) -> Version:
    """Publish ``weights`` as the next version at ``path``. The previous version stays readable during the write."""
    return write_weights(spark, path, weights, name).commit(facts or {})


def reload_checkpoints(spark: SparkSession, folders: Sequence[str]) -> list[Weights]:
    """Load saved versions of the same network in a single job. Their checkpoint names must be distinct."""
    versions = [get_committed_version(spark, folder) for folder in folders]
    if None in versions:
        raise CheckpointError(
            f"no checkpoint was saved in {folders[versions.index(None)]}"
        )
    checkpoints_df = spark.read.schema(SCHEMAS["checkpoints"]).parquet(*folders)
    names = [version.facts["checkpoint_name"] for version in versions]
    return load_checkpoints(checkpoints_df, names, versions[0].facts["shapes"])


def reload_checkpoint(spark: SparkSession, folder: str) -> Weights:
    """Load all weights that ``save_checkpoint`` wrote to a version folder."""
    return reload_checkpoints(spark, [folder])[0]


def load_checkpoints(
    checkpoints: DataFrame,
    names: Sequence[str],
    shapes: Shapes,
    optional: Collection[str] = (),
) -> list[Weights]:
    """Load the tensors in ``shapes`` for each name, or raise an error listing all missing or mismatched tensors.

    Only values matching the expected shapes are fetched, so the data collected is bounded by the network size.
    """
    fetched = _fetch_tensors(checkpoints, names, shapes)
    errors = []
    for name, tensor in product(names, shapes):
        if tensor not in fetched[name]:
            if tensor not in optional:
                errors.append(f"{tensor} of '{name}' is missing")
        elif fetched[name][tensor].size != math.prod(shapes[tensor]):
            errors.append(f"{tensor} of '{name}' is misshapen")
    if errors:
        raise CheckpointError("; ".join(errors))
    return [
        {
            tensor: values.reshape(shapes[tensor])
            for tensor, values in fetched[name].items()
        }
        for name in names
    ]


def load_checkpoint(
    checkpoints: DataFrame, name: str, shapes: Shapes, optional: Collection[str] = ()
) -> Weights:
    """Load a single checkpoint by name. See ``load_checkpoints``."""
    return load_checkpoints(checkpoints, [name], shapes, optional)[0]


def audit_checkpoints(checkpoints: DataFrame, shapes: Shapes) -> DataFrame:
    """Validate each checkpoint against ``shapes``, reporting missing, mismatched and unexpected tensors."""
    expected = _expected_tensor_spec(shapes)
    tensors_df = checkpoints.groupBy("checkpoint_name", "tensor_name", "shape").agg(
        F.sum(size("weights")).alias("n_values")
    )
    known_name = when(expected.isNotNull(), col("tensor_name"))
    audit_df = tensors_df.groupBy("checkpoint_name").agg(
        array_except(lit(sorted(shapes)), collect_set(known_name)).alias("missing"),
        sort_array(
            collect_set(when(struct("shape", "n_values") != expected, known_name))
        ).alias("misshapen"),
        count_if(expected.isNull()).alias("n_unexpected"),
    )
    return audit_df.withColumn(
        "loadable", expr("size(missing) + size(misshapen) + n_unexpected = 0")
    )


def _fetch_tensors(
    checkpoints: DataFrame, names: Sequence[str], shapes: Shapes
) -> dict[str, Weights]:
    """Collect the requested tensors found in each checkpoint as flat arrays. A shape mismatch gives an empty array."""
    max_rows = len(names) * sum(
        math.ceil(math.prod(shape) / _PART_VALUES) for shape in shapes.values()
    )
    weights_expr = "if(shape = expected.shape AND size(weights) <= expected.n_values, weights, array()) AS weights"
    requested_df = (
        checkpoints.withColumn("expected", _expected_tensor_spec(shapes))
        .filter(col("checkpoint_name").isin(list(names)) & isnotnull("expected"))
        .selectExpr("checkpoint_name", "tensor_name", weights_expr, "part")
        .limit(max_rows + 1)
    )
    # Collect a large network in many small partitions so that task results fit in Spark's default heap.
    n_partitions = (
        len(names) * sum(map(math.prod, shapes.values())) // (2 * _PART_VALUES)
    )
    table = (
        requested_df.repartition(n_partitions, "tensor_name", "part")
        if n_partitions > 1
        else requested_df
    ).toArrow()
    parts = {name: defaultdict(list) for name in names}
    for name, tensor, weights, _ in zip(*table.sort_by("part").columns, strict=True):
        parts[name.as_py()][tensor.as_py()].append(np.asarray(weights.values))
    return {
        name: {tensor: np.concatenate(chunks) for tensor, chunks in parts[name].items()}
        for name in names
    }


def _expected_tensor_spec(shapes: Shapes) -> Column:
    """Return the expected shape and element count of each row's tensor, or null if it is not in ``shapes``."""
    entries = (
        f"'{tensor}', named_struct('shape', array({', '.join(map(str, shape))}), 'n_values', {math.prod(shape)}L)"
        for tensor, shape in shapes.items()
    )
    return expr(f"map({', '.join(entries)})[tensor_name]")
