"""Build model-ready datasets from manifests and token sequences."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, when

from lumagrade.functions.paths import image_path
from lumagrade.functions.pixels import to_rgb
from lumagrade.operators.image_outputs import (
    CHECKSUM,
    SIZE,
    TENSOR,
    WEIGHTED_SUM,
    per_image_output,
)
from lumagrade.operators.joins import union_with_tag
from lumagrade.operators.labels import is_valid_grade
from lumagrade.operators.ordering import top_n_per_group
from lumagrade.operators.sequences import WordVectors, token_validation_error
from lumagrade.operators.steps import ToTensor
from lumagrade.operators.stores import (
    TEST_STORE,
    TRAIN_STORE,
    build_image_dataset,
    measure_manifest_images,
    build_stored_image_dataset,
)
from lumagrade.plans.inputs import (
    TENSOR_BYTES,
    read_train_test_manifests,
    read_train_test_stores,
    read_image_store,
)
from lumagrade.runtime import collect_at_most, materialise, resolve_output_folder
from lumagrade.settings import BATCH_SIZE, N_GRADES
from lumagrade.sources.outputs import publish, publish_with_quarantine
from lumagrade.sources.photo_store import PhotoStore
from lumagrade.sources.tables import SCHEMAS, create_empty_df, read_table

__all__ = [
    "manifest_tensors",
    "preview_class_images",
    "sequence_dataset_check",
    "embed_sequences",
]

_PREVIEW_MARGIN = 4


def manifest_tensors(
    spark: SparkSession, tables: str, out: str | None = None, store: str | None = None
) -> DataFrame:
    """Join every train and test manifest row to its image as a channel-first tensor scaled to [0, 1].

    Writes to ``<out>/tensors`` and quarantines rows whose file is missing or unreadable.
    If the input files were packed into a photo store, pass it as ``store`` to avoid shuffling them in the join.
    """
    size_output = per_image_output(
        "height int, width int",
        lambda tensor: tensor.shape[1],
        lambda tensor: tensor.shape[2],
    )
    steps = [to_rgb, ToTensor("float64")]
    outputs = [
        size_output,
        per_image_output("value_sum double", np.sum),
        WEIGHTED_SUM,
        *TENSOR,
    ]
    manifests_df = read_train_test_manifests(spark, tables)
    if store:
        train_path, test_path = (
            image_path(folder, "id_code") for folder in (TRAIN_STORE, TEST_STORE)
        )
        with_paths_df = manifests_df.withColumn(
            "file_path",
            when(col("dataset") == "train", train_path).otherwise(test_path),
        )
        tensors_df = build_stored_image_dataset(
            with_paths_df, PhotoStore(spark, store), steps, outputs
        )
    else:
        tensors_df = build_image_dataset(
            manifests_df, read_train_test_stores(spark, tables), steps, outputs
        )
    published_df = publish_with_quarantine(
        tensors_df.drop("faulty_bytes"),
        f"{resolve_output_folder(spark, out)}/tensors",
        rejected=expr("status != 'ok'"),
        row_bytes=TENSOR_BYTES,
    )
    return published_df.filter("NOT quarantined").select(
        "dataset",
        "row_no",
        "id_code",
        "diagnosis",
        "height",
        "width",
        "value_sum",
        "weighted_sum",
    )


def preview_class_images(
    spark: SparkSession, tables: str, n: int = BATCH_SIZE
) -> DataFrame:
    """Return the size and checksum of the first ``n`` readable images of each class, in manifest order.

    Only the first rows of each class are decoded. If too few are readable, progressively larger
    chunks are decoded until there are enough or the class is exhausted.
    """
    candidates_df = read_table(spark, tables, "train_manifest").filter(is_valid_grade())
    store_df = read_image_store(spark, tables, TRAIN_STORE)
    remaining_by_grade, chunks, offset, chunk_size = (
        dict.fromkeys(range(N_GRADES), n),
        [],
        0,
        _PREVIEW_MARGIN * n,
    )
    while remaining_by_grade:
        chunk_df = top_n_per_group(
            candidates_df.filter(col("diagnosis").isin(*remaining_by_grade)),
            "row_no",
            chunk_size,
            ["diagnosis"],
            offset,
        )
        chunks.append(
            materialise(
                measure_manifest_images(
                    chunk_df.drop("slot"), store_df, [to_rgb], [SIZE, CHECKSUM]
                )
            )
        )
        counts_df = (
            chunks[-1]
            .groupBy("diagnosis")
            .agg(count("*"), expr("count_if(status = 'ok')"))
        )
        remaining_by_grade = {
            grade: remaining_by_grade[grade] - n_readable
            for grade, n_rows, n_readable in collect_at_most(
                counts_df, N_GRADES, "classes"
            )
            if n_rows == chunk_size and n_readable < remaining_by_grade[grade]
        }
        offset, chunk_size = offset + chunk_size, _PREVIEW_MARGIN * chunk_size
    preview_df = top_n_per_group(
        reduce(DataFrame.union, chunks).filter("status = 'ok'"),
        "row_no",
        n,
        by=["diagnosis"],
    )
    return preview_df.select(
        "diagnosis", "slot", "row_no", "id_code", "height", "width", "checksum"
    )


def read_validated_sequences(
    spark: SparkSession, tables: str, datasets: Sequence[str] = ("train", "test")
) -> DataFrame:
    """Read the sequences of ``datasets``, tagged by ``dataset``, with a validation ``status`` and an integer label."""
    dfs_by_dataset = {
        name: create_empty_df(spark, SCHEMAS[f"{name}_sequences"])
        for name in ("train", "test")
    }
    dfs_by_dataset |= {
        name: read_table(spark, tables, f"{name}_sequences") for name in datasets
    }
    id_or_label_status = expr(
        "CASE WHEN dataset = 'test' THEN if(qid IS NULL, 'no_id', 'ok') "
        "WHEN raw_label IN (0, 1) THEN 'ok' ELSE 'bad_label' END"
    )
    return (
        union_with_tag(dfs_by_dataset, "dataset")
        .withColumnRenamed("label", "raw_label")
        .withColumn("status", coalesce(token_validation_error(), id_or_label_status))
        .withColumn("label", expr("if(status = 'ok', int(raw_label = 1), NULL)"))
    )


def sequence_dataset_check(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Validate every token sequence and report the reason for any rejection.

    Writes typed rows to ``<out>/sequences``, partitioned by dataset, and quarantines invalid rows.
    """
    output_path = f"{resolve_output_folder(spark, out)}/sequences"
    published_df = publish_with_quarantine(
        read_validated_sequences(spark, tables),
        output_path,
        expr("status != 'ok'"),
        ["dataset"],
    )
    n_words_expr = "if(status = 'ok', size(array_remove(tokens, 0)), NULL) AS n_words"
    return published_df.selectExpr("dataset", "row_no", "status", n_words_expr, "label")


def embed_sequences(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Embed every valid token sequence as the mean of its word vectors, and write to ``<out>/vectors``."""
    valid_df = (
        read_validated_sequences(spark, tables)
        .filter(token_validation_error().isNull())
        .select("dataset", "row_no", "tokens")
    )
    embedded_df = WordVectors(read_table(spark, tables, "token_vectors")).embed(
        valid_df
    )
    return publish(
        embedded_df, f"{resolve_output_folder(spark, out)}/vectors"
    ).selectExpr(
        "dataset",
        "row_no",
        "n_words",
        "sqrt(aggregate(features, 0D, (total, x) -> total + x * x)) AS vector_norm",
        "aggregate(transform(features, (x, i) -> x * x * (i + 1)), 0D, (total, x) -> total + x) AS energy",
    )
