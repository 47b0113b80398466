"""Input table schemas and readers. Explicit schemas avoid a schema inference job on read."""

from pyspark.sql import DataFrame, SparkSession

_TENSOR_SCHEMA = "checkpoint_name string, tensor_name string, shape array<int>, weights array<float>, part int"
SCHEMAS = {
    "input_files": "file_path string, uploader string, modified_at timestamp, file_bytes binary",
    "train_manifest": "row_no bigint, id_code string, diagnosis int",
    "test_manifest": "row_no bigint, id_code string",
    "rasters": "raster_id bigint, diagnosis int, height int, width int, channels int, pixels binary",
    "checkpoints": _TENSOR_SCHEMA,
    "deep_checkpoints": _TENSOR_SCHEMA,
    "train_sequences": "row_no bigint, tokens array<bigint>, label double",
    "test_sequences": "row_no bigint, qid string, tokens array<bigint>",
    "token_vectors": "token bigint, embedding array<float>",
    "epoch_log": (
        "log_id bigint, run_id bigint, fold int, epoch int, n_epochs int, phase string, "
        "loss double, metric double, elapsed_s double, logged_at timestamp"
    ),
    "batch_log": (
        "log_id bigint, run_id bigint, fold int, epoch int, batch_no bigint, n_rows int, "
        "loss double, logged_at timestamp"
    ),
    "image_logits": "log_id bigint, run_id bigint, epoch int, id_code string, logits array<float>, logged_at timestamp",
    "fold_logits": (
        "log_id bigint, run_id bigint, fold int, phase string, epoch int, row_no bigint, qid string, "
        "logit float, logged_at timestamp"
    ),
}


def get_table_path(tables_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a folder of them."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(tables_dir, name))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty and can prune from a union."""
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{schema}>>)) LIMIT 0")
