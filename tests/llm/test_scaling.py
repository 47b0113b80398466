"""Tests for query plans and data skew: which plans stay in the JVM, and how a group covering a third of the corpus is handled."""

import re

import pytest
from pyspark.sql.functions import lit

from lumagrade.llm import (
    corpus,
    fragments,
    jaccard_join,
    perplexity,
    quality_rules,
    queries,
    url_filter,
)
from lumagrade.llm.corpus import map_batches, stored
from lumagrade.llm.kneser_ney import train_language_model
from lumagrade.llm.phrase_dedup import remove_repeated_phrases
from lumagrade.llm.suffix_dedup import remove_repeated_bytes
from lumagrade.runtime import get_shared_folder
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    generate_templated_page,
    generate_text,
)


@pytest.fixture
def handed_to_python(monkeypatch):
    """Capture the DataFrames that the patched modules pass to ``map_batches``."""
    captured_dfs = []

    def map_batches_spy(df, func, schema):
        captured_dfs.append(df)
        return map_batches(df, func, schema)

    for module in (fragments, jaccard_join, perplexity):
        monkeypatch.setattr(module, "map_batches", map_batches_spy)
    return captured_dfs


def group_sizes(df, *key_columns):
    return [row["count"] for row in df.groupBy(*key_columns).count().collect()]


def create_skewed_df(spark, make_text):
    return create_documents_df(
        spark,
        [
            (n, make_text(n) if n % 3 == 0 else generate_text(n, 40))
            for n in range(1500)
        ],
    )


@pytest.mark.parametrize("job", [queries.url_verdicts, queries.rule_verdicts])
def test_rule_filter_plans_have_no_python_udfs_or_cross_joins(
    spark, small_tables, monkeypatch, capsys, job
):
    for module in (url_filter, quality_rules):
        monkeypatch.setattr(module, "stored", lambda df: df)
    job(spark, small_tables).explain()
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop|html",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_frequent_passage_is_distributed_across_shards(spark, handed_to_python, remove):
    cleaned_df = remove(
        create_skewed_df(
            spark, lambda n: f"{generate_text(n, 20)} {generate_text(-1e9, 60)}"
        ),
        shard_size=40,
    )
    assert cleaned_df.where("size(spans) > 0 AND doc_id > 0").count() == 499
    assert max(group_sizes(handed_to_python[0], "shard")) < 80


@pytest.mark.parametrize(("max_keys", "n_shuffled"), [(10, 10), (9, 1500)])
def test_attach_shuffles_only_matched_documents_within_key_limit(
    spark, configure, monkeypatch, max_keys, n_shuffled
):
    def count_shuffled_rows(node):
        if node.nodeName() == "Exchange" and ":string" in node.schema().simpleString():
            return node.metrics().apply("shuffleRecordsWritten").value()
        return sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(corpus, "_MAX_FILTERED_KEYS", max_keys)
    docs_df = stored(create_skewed_df(spark, lambda n: None).select("doc_id", "text"))
    results_df = stored(
        docs_df.where("doc_id < 10").select(
            "doc_id", corpus.row_key(), lit(True).alias("mark")
        )
    )
    joined_df = corpus.attach(docs_df, results_df)
    marks = sorted((row.doc_id, row.mark) for row in joined_df.collect())
    assert marks == [(n, True if n < 10 else None) for n in range(1500)]
    assert (
        count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan())
        == n_shuffled
    )


def test_near_duplicates_of_one_text_are_grouped_at_linear_cost(
    spark, handed_to_python
):
    docs_df = create_skewed_df(
        spark, lambda n: apply_random_edits(generate_text(0, 200), n, 1)
    )
    assert (
        jaccard_join.find_near_duplicate_groups(docs_df, tile_size=10)
        .where("component_id = 0")
        .count()
        == 500
    )
    tile_sizes = [
        size for tiles_df in handed_to_python for size in group_sizes(tiles_df, "tile")
    ]
    # All-pairs tiling would replicate each group member 100 times.
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 4 * 500


def test_templated_pages_are_partitioned_by_signature_without_losing_matches(
    spark, handed_to_python
):
    rows = [(n, generate_templated_page(n)) for n in range(900)]
    rows += [
        (
            900 + n,
            (
                apply_random_edits(generate_templated_page(n), n, 1)
                if n % 2
                else f"{generate_templated_page(n)} {generate_text(n, 7)}"
            ),
        )
        for n in range(100)
    ]
    groups_df = jaccard_join.find_near_duplicate_groups(
        create_documents_df(spark, rows), 3, 90, tile_size=16
    ).drop("row_key", "kept")
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        row[:3] for row in brute_force.find_near_duplicates(rows, 3, 90)
    )
    assert sum(tiles_df.count() for tiles_df in handed_to_python) < 20 * len(rows)


def test_shard_with_frequent_phrase_is_replicated(spark, configure, handed_to_python):
    configure({"spark.sql.shuffle.partitions": "16"})
    docs_df = create_skewed_df(spark, lambda n: "ba " * 200)
    assert (
        perplexity.perplexities(docs_df, train_language_model(docs_df))
        .where("perplexity > 0")
        .count()
        == 1500
    )
    (messages_df,) = (df for df in handed_to_python if "copy" in df.columns)
    assert (
        max(
            group_sizes(
                messages_df.where("level = 0").select("shard", "copy").distinct(),
                "shard",
            )
        )
        >= 5
    )


def test_intermediate_results_use_shared_folder_and_preserve_spark_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    files = stored(spark.range(3)).inputFiles()
    assert (
        all(get_shared_folder(spark).rpartition(":")[2] in path for path in files)
        and spark.conf.get(config_key) == original_value
    )
