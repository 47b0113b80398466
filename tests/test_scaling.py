"""Test scans, shuffles and skew handling in physical query plans."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from lumagrade.cli import discover_jobs
from lumagrade.operators.image_outputs import CHECKSUM
from lumagrade.operators.joins import (
    fits_broadcast,
    lookup_join,
    bloom_prefilter,
    salted_lookup_join,
)
from lumagrade.operators.sampling import BalancedSampler
from lumagrade.operators.steps import TRAINING_AUGMENTATION, build_preprocessing_steps
from lumagrade.operators.stores import TEST_STORE, measure_manifest_images
from lumagrade.plans import inputs
from lumagrade.plans.inputs import read_image_store
from lumagrade.runtime import (
    get_conf_bytes,
    collect_at_most,
    materialise,
    get_shared_folder,
    ensure_parallelism,
)
from lumagrade.sources.tables import read_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Split the small test tables into enough partitions to use every core.
SMALL_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "1k"}


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "name",
    [
        "stratified_folds",
        "shuffled_epoch_batches",
        "balanced_epoch_sample",
        "ordered_test_batches",
        "index_class_folders",
        "row_sampling_weights",
        "run_training_class_weights",
        "fold_dataset_sizes",
        "threshold_sweep",
        "confusion_counts",
        "epoch_report_lines",
        "early_stop_epochs",
        "read_manifest_csv",
    ],
)
def test_relational_jobs_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, odd_tables, final_plan, name
):
    plan = final_plan(discover_jobs()[name](spark, odd_tables))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


@pytest.mark.parametrize("name", ["full_augmentation"])
def test_large_image_table_uses_one_map_in_arrow_and_no_shuffle(
    spark, odd_tables, configure, final_plan, monkeypatch, name
):
    configure(SMALL_PARTITIONS_CONF)
    monkeypatch.setattr(inputs, "publish", lambda rows, path, row_bytes: rows)
    plan = final_plan(discover_jobs()[name](spark, odd_tables))
    assert (
        plan.count("MapInArrow") == 1
        and "Exchange" not in plan
        and "diagnosis" not in plan
    )


def test_small_table_is_repartitioned_to_default_parallelism(spark, odd_tables):
    assert (
        len(
            get_partition_sizes(
                ensure_parallelism(read_table(spark, odd_tables, "rasters"))
            )
        )
        == spark.sparkContext.defaultParallelism
    )


def test_images_are_not_shuffled_before_measurement_when_manifest_is_large(
    spark, odd_tables, configure, final_plan
):
    configure(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    manifest_df = read_table(spark, odd_tables, "test_manifest")
    store = read_image_store(spark, odd_tables, TEST_STORE)
    upstream_plan = final_plan(
        measure_manifest_images(manifest_df, store, [], [CHECKSUM])
    ).split("MapInArrow")[1]
    assert (
        "Exchange" not in upstream_plan
        and "StringStartsWith(file_path,test_images/)" in upstream_plan
    )


def test_both_stores_are_audited_in_one_filtered_scan(spark, odd_tables, final_plan):
    plan = final_plan(discover_jobs()["manifest_file_audit"](spark, odd_tables))
    assert plan.count("input_files.parquet") == 1
    assert (
        "Or(StringStartsWith(file_path,train_images/),StringStartsWith(file_path,test_images/))"
        in plan
    )


def test_lookup_on_aggregated_table_uses_aqe_skew_join(spark, configure, final_plan):
    configure(NO_BROADCAST_CONF)
    configure({"spark.sql.shuffle.partitions": "32"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).groupBy(expr("id % 20000 AS key")).count()
    assert "skew=true" in final_plan(lookup_join(skewed_df, lookup_df, "key"))


def test_salted_join_distributes_hot_key_across_partitions(spark, configure):
    configure(NO_BROADCAST_CONF)
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "string(id) AS photograph")
    joined_df = salted_lookup_join(
        skewed_df, lookup_df, "key", salt_by="id", how="left"
    )
    assert set(joined_df.collect()) == set(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    partition_sizes = get_partition_sizes(materialise(joined_df))
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2500


def test_samples_span_all_partitions_when_images_are_broadcast(spark):
    df = spark.range(300).selectExpr("id", "int(id % 2) AS label")
    sampler = BalancedSampler(df, "id", "label")
    assert (
        len(get_partition_sizes(sampler.attach(broadcast(df), sampler.draw([1])))) == 4
    )


def test_task_retries_do_not_change_results(spark, odd_tables):
    seen_images = []

    def fail_first_attempt(image):
        seen_images.append(image)
        if len(seen_images) == 2 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")
        return image

    steps = build_preprocessing_steps([TRAINING_AUGMENTATION])
    retried_df = discover_jobs()["training_transform"](
        spark, odd_tables, steps=[fail_first_attempt, *steps]
    )
    assert sorted(retried_df.collect()) == sorted(
        discover_jobs()["training_transform"](spark, odd_tables).collect()
    )


def test_sampled_images_are_shuffled_once(spark, configure, final_plan):
    configure(NO_BROADCAST_CONF)
    labels_df = spark.range(300).selectExpr("id", "int(id % 2) AS label")
    sampler = BalancedSampler(labels_df, "id", "label")
    images_df = spark.range(301).selectExpr("id", "int(id % 2) AS label")
    downstream_plan = final_plan(sampler.attach(images_df, sampler.draw([1]))).split(
        "Range (0, 301"
    )[0]
    assert downstream_plan.count("Exchange") == 1 and "Sort" not in downstream_plan
    assert re.search(
        "BroadcastHashJoin .*LeftSemi", downstream_plan.split("Exchange")[1]
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    images_df = spark.range(400_000).selectExpr(
        "id", "concat('train/', id) AS file_path"
    )
    filtered_df = bloom_prefilter(
        images_df, images_df.filter("id % 2 = 0"), "file_path"
    )
    n_true_positives, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert n_true_positives == 200_000 and n_false_positives < 100


def test_prediction_only_reports_do_not_shuffle_logits(spark, odd_tables, final_plan):
    assert "logit_0" not in final_plan(
        discover_jobs()["confusion_counts"](spark, odd_tables)
    )


def test_broadcast_decision_uses_measured_size(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10KB"})
    assert get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == 10_240
    assert fits_broadcast(spark.range(10).selectExpr("repeat('x', 100) AS key"))
    assert not fits_broadcast(spark.range(10).selectExpr("repeat('x', 2000) AS key"))


def test_collect_at_most_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 5 classes"):
        collect_at_most(spark.range(6), 5, "classes")


def test_checkpoint_dir_uses_configured_shared_folder(spark):
    assert (
        get_shared_folder(spark).rpartition("/")[2]
        in spark.sparkContext.getCheckpointDir()
    )
