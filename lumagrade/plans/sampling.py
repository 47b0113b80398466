"""Compute hold-out splits, cross-validation folds, class weights, samples and batches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode,
    try_divide,
    when,
)

from lumagrade.operators.joins import lookup_join
from lumagrade.operators.labels import (
    check_missing_classes,
    count_by_class,
    class_weight,
    lookup_class_value,
)
from lumagrade.operators.log_lines import RUN_KEY
from lumagrade.operators.ordering import with_position
from lumagrade.operators.sampling import (
    TRAIN_VAL_FRACTIONS,
    BalancedSampler,
    batch_count,
    batch_number,
    assign_shuffled_batches,
    split_exact,
    with_stratified_folds,
)
from lumagrade.operators.sequences import filter_binary_labels
from lumagrade.plans.inputs import read_training_labels
from lumagrade.runtime import materialise
from lumagrade.settings import BATCH_SIZE, N_FOLDS, N_GRADES, SEED
from lumagrade.sources.tables import read_table

__all__ = [
    "split_train_validation",
    "split_dataset_sizes",
    "row_sampling_weights",
    "run_training_class_weights",
    "balanced_epoch_sample",
    "shuffled_epoch_batches",
    "ordered_test_batches",
    "stratified_folds",
    "fold_dataset_sizes",
]


def split_train_validation(
    spark: SparkSession,
    tables: str,
    sizes: Mapping[str, int | float] = TRAIN_VAL_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled ids into sets of exact sizes and add class weights to the ``train`` rows."""
    splits = split_exact(
        materialise(read_training_labels(spark, tables)), "id_code", sizes, seed
    )
    is_training = expr("split = 'train'")
    weight = class_weight(
        count_by_class(splits.filter(is_training), "diagnosis"), "diagnosis"
    )
    return splits.withColumn("weight", when(is_training, weight))


def split_dataset_sizes(
    spark: SparkSession, tables: str, seed: int = SEED, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the rows, batches and classes in the training and validation splits."""
    splits = split_exact(
        materialise(read_training_labels(spark, tables)), "id_code", seed=seed
    )
    sizes = splits.groupBy("split").agg(
        count("*").alias("n_rows"), count_distinct("diagnosis").alias("n_classes")
    )
    return sizes.withColumn("n_batches", batch_count("n_rows", batch_size))


def row_sampling_weights(
    spark: SparkSession, tables: str, require_all: bool = False
) -> DataFrame:
    """Compute the class-balancing weight and sampling probability of each labelled id.

    Classes with no images are reported in a warning, or in an error if ``require_all`` is set.
    """
    labels = read_training_labels(spark, tables)
    class_counts = count_by_class(labels, "diagnosis")
    check_missing_classes(class_counts, require_all=require_all)
    return labels.withColumns(
        {
            "class_count": lookup_class_value(class_counts, "diagnosis"),
            "weight": class_weight(class_counts, "diagnosis"),
            "draw_probability": 1
            / (len(class_counts) * lookup_class_value(class_counts, "diagnosis")),
        }
    )


def run_training_class_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Compute class counts and weights for each past run's training set (labelled ids not used for validation).

    Validation counts are subtracted from the totals to avoid materialising a training set per run.
    """
    labels = read_training_labels(spark, tables)
    val_ids = (
        read_table(spark, tables, "image_logits").select("run_id", "id_code").distinct()
    )
    class_counts = array(
        *(expr(f"count_if(diagnosis = {grade})") for grade in range(N_GRADES))
    )
    counts_by_run = (
        lookup_join(val_ids, labels, "id_code", "left")
        .groupBy("run_id")
        .agg(class_counts.alias("counts"))
    )
    counts_by_grade = counts_by_run.select(
        "run_id", posexplode("counts").alias("diagnosis", "n_val")
    )
    n_labelled = coalesce(
        lookup_class_value(count_by_class(labels, "diagnosis"), "diagnosis"), lit(0)
    )
    weight = try_divide(F.sum("n_train").over(Window.partitionBy("run_id")), "n_train")
    split_counts = counts_by_grade.withColumn("n_train", n_labelled - col("n_val"))
    return split_counts.select(
        "run_id", "diagnosis", "n_train", "n_val", weight.alias("weight")
    )


def balanced_epoch_sample(
    spark: SparkSession,
    tables: str,
    epochs: int = 2,
    seed: int = SEED,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """For each epoch, draw a batched sample the size of the labelled dataset, with equal probability per class."""
    labels = materialise(read_training_labels(spark, tables))
    samples = BalancedSampler(labels, "id_code", "diagnosis", seed).draw(
        range(1, epochs + 1)
    )
    batch_no = batch_number("draw_no", batch_size).alias("batch_no")
    return samples.select("epoch", "draw_no", batch_no, "id_code", "diagnosis")


def shuffled_epoch_batches(
    spark: SparkSession,
    tables: str,
    epochs: int = 2,
    seed: int = SEED,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Randomly shuffle the training manifest for each epoch and split it into batches."""
    rows = read_table(spark, tables, "train_manifest").select("row_no")
    shuffled = assign_shuffled_batches(
        rows, "row_no", range(1, epochs + 1), seed, batch_size
    )
    return shuffled.select("epoch", "sample_no", "batch_no", "batch_rows", "row_no")


def ordered_test_batches(
    spark: SparkSession, tables: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Split the test manifest into batches, preserving row order so that predictions align with ids."""
    indexed = with_position(
        read_table(spark, tables, "test_manifest"), ["row_no"], "position"
    )
    sorted_rows_expr = "sort_array(collect_list(struct(row_no, id_code)))"
    return indexed.groupBy(batch_number("position", batch_size).alias("batch_no")).agg(
        expr("int(count(*)) AS n_rows"),
        F.min("row_no").alias("first_row_no"),
        F.max("row_no").alias("last_row_no"),
        expr(f"array_join({sorted_rows_expr}.id_code, ',', '') AS id_codes"),
    )


def stratified_folds(
    spark: SparkSession, tables: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled token sequences to folds, stratified by class."""
    labelled = filter_binary_labels(
        read_table(spark, tables, "train_sequences")
    ).select("row_no", "label")
    return with_stratified_folds(labelled, "row_no", "label", n_folds, seed)


def fold_dataset_sizes(
    spark: SparkSession, tables: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count the rows, positive labels and batches in each fold's training and validation splits for past runs."""
    labels = filter_binary_labels(read_table(spark, tables, "train_sequences")).select(
        "row_no", "label"
    )
    aggregates = [
        count("label").alias("n_rows"),
        expr("count_if(label = 1) AS n_positive"),
    ]
    totals = labels.agg(*aggregates).first()
    val_rows = (
        read_table(spark, tables, "fold_logits")
        .filter("phase = 'val'")
        .select(*RUN_KEY, "row_no")
        .distinct()
    )
    val_counts = (
        lookup_join(val_rows, labels, "row_no", "left")
        .groupBy(*RUN_KEY)
        .agg(*aggregates)
    )
    train_counts_expr = (
        f"'train', {totals.n_rows} - n_rows, {totals.n_positive} - n_positive"
    )
    split_counts = val_counts.selectExpr(
        *RUN_KEY,
        f"stack(2, {train_counts_expr}, 'val', n_rows, n_positive) AS (split, n_rows, n_positive)",
    )
    return split_counts.withColumn("n_batches", batch_count("n_rows", batch_size))
