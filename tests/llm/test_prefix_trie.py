"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lumagrade.llm import prefix_trie as module
from lumagrade.llm.corpus import map_batches
from lumagrade.llm.prefix_trie import build_prefix_trie, with_last_turns
from lumagrade.llm.queries import shared_openings, build_trie_report
from lumagrade.sources.outputs import read_published
from tests.llm import brute_force
from tests.llm.corpora import generate_text
from tests.support.compare import read_table_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def make_branching_conversations():
    """Build short conversations from a few distinct turns, exact duplicates (one third), and per-turn snapshots of a long one."""
    rng = random.Random(1)
    turn_pool = [("user", "a b"), ("user", "c"), ("bot", "c")]
    long_conversation = [("user", generate_text(n, n % 5)) for n in range(150)]
    conversations = [
        rng.choices(turn_pool, k=rng.randint(1, 6)) for _ in range(450)
    ] + [turn_pool] * 300
    conversations += [
        long_conversation[:n] + rng.choices(turn_pool, k=n % 2) for n in range(1, 151)
    ]
    return dict(
        zip(rng.sample(range(-50_000, 50_000), len(conversations)), conversations)
    )


def test_builds_expected_trie_for_small_example(spark):
    greeting = ("user", "hello there")
    short_reply = ("bot", "hi")
    long_reply = ("bot", "good day to you")
    nodes_df, endings_df = build_prefix_trie(
        create_turns_df(
            spark,
            {
                7: [greeting, short_reply],
                5: [greeting, long_reply],
                9: [greeting, long_reply],
                3: [short_reply],
            },
        )
    )
    columns = [
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    assert sorted(map(tuple, nodes_df.select(columns).collect())) == [
        (0, 3, None, 4, 2, 3, 8),
        (1, 3, 3, 1, 0, 1, 0),
        (1, 5, 3, 3, 2, 2, 8),
        (2, 5, 5, 2, 0, 1, 4),
        (2, 7, 5, 1, 0, 1, 0),
    ]
    nodes_by_id = {node.node_id: node for node in nodes_df.collect()}
    assert {
        row.conv_id: nodes_by_id[row.node_id].conv_id for row in endings_df.collect()
    } == {7: 7, 5: 5, 9: 5, 3: 3}
    assert all(
        nodes_by_id[node.parent_id].depth == node.depth - 1
        for node in nodes_by_id.values()
        if node.depth
    )


@pytest.mark.parametrize(
    ("n_ranges", "fan_in", "batch_rows"), [(1, 2, 1000), (4, 1024, 1), (23, 3, 7)]
)
def test_nodes_match_brute_force_regardless_of_partitioning(
    spark, configure, monkeypatch, n_ranges, fan_in, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    monkeypatch.setattr(module, "task_count", lambda _: n_ranges)
    monkeypatch.setattr(module, "_RANGES_PER_RANGE", fan_in)
    conversations = make_branching_conversations()
    actual = build_trie_report(create_turns_df(spark, conversations)).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force.build_trie_nodes(conversations)
    )


def test_handles_edge_case_rows_as_documented(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, 5, "a", "b"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", "b"),
        (2, 1, "a", "b"),
    ]
    rows += [
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (5, 0, "a", long_text),
        (6, 9, "a", long_text),
        (7, 0, "a", f"{long_text}."),
    ]
    turns_df = spark.createDataFrame([*rows, (None, 0, "a", "b")], TURNS_SCHEMA)
    conflicting_columns_df = turns_df.withColumns(
        dict.fromkeys(["steps", "words", "depth", "node_id", "turns"], lit("extra"))
    )
    expected = {conv_id: [(role, text)] for conv_id, _, role, text in rows}
    expected |= {
        1: [("", ""), ("a", "b")],
        2: [("", ""), ("a", "b"), ("a", "b")],
        0: [],
        8: [],
    }
    actual = build_trie_report(
        conflicting_columns_df, spark.range(9).toDF("conv_id")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force.build_trie_nodes(expected)
    )
    assert build_trie_report(turns_df.limit(0)).collect() == []


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x")]
    assert [
        node.n_convs
        for node in build_prefix_trie(
            spark.createDataFrame(rows, TURNS_SCHEMA)
        ).nodes.collect()
    ] == [2, 2, 2]


def test_duplicate_conversations_do_not_cause_partition_skew(
    spark, configure, monkeypatch
):
    def record_partition_sizes(df, batch_fn, schema):
        partition_sizes.append(
            [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
        )
        return map_batches(df, batch_fn, schema)

    partition_sizes = []
    configure({"spark.sql.shuffle.partitions": "18"})
    monkeypatch.setattr(module, "map_batches", record_partition_sizes)
    build_prefix_trie(create_turns_df(spark, make_branching_conversations()))
    assert (
        len(partition_sizes) == 2
        and max(partition_sizes[0]) < 100
        and sum(partition_sizes[1]) <= 2 * 18
    )


def test_job_matches_brute_force_on_full_table(spark, small_tables):
    conversations = {}
    for row in sorted(
        read_table_rows(small_tables, "conversations"), key=lambda row: row["turn"]
    ):
        conversations.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert set(map(tuple, shared_openings(spark, small_tables).collect())) == set(
        brute_force.build_trie_nodes(conversations)
    )


def test_saved_trie_round_trips_all_conversations(spark, tmp_path):
    conversations = make_branching_conversations()
    edge_case_rows = [
        (10**6, None, None, None),
        (10**6, 1, "a", "b"),
        (10**6, 1, "a", "b"),
        (None, 0, "a", "b"),
    ]
    turns_df = create_turns_df(spark, conversations).union(
        spark.createDataFrame(edge_case_rows, TURNS_SCHEMA)
    )
    turns_df.withColumn("depth", lit("extra")).write.parquet(
        f"{tmp_path}/conversations.parquet"
    )
    n_nodes = shared_openings(spark, str(tmp_path), f"{tmp_path}/out").count()
    nodes, endings = (
        read_published(spark, f"{tmp_path}/out/{name}").collect()
        for name in ("nodes", "endings")
    )
    nodes_by_id = {node.node_id: node for node in nodes}

    def reconstruct_prefix(node):
        return (
            [*reconstruct_prefix(nodes_by_id[node.parent_id]), (node.role, node.text)]
            if node.depth
            else []
        )

    restored = {
        ending.conv_id: reconstruct_prefix(nodes_by_id[ending.node_id])
        for ending in endings
    }
    assert restored == conversations | {10**6: [("", ""), ("a", "b"), ("a", "b")]}
    assert len(nodes) == n_nodes < sum(map(len, conversations.values())) / 10


def test_tied_turns_join_to_nodes_with_matching_word_counts(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "a", "x " * n) for n in range(1, 7)], TURNS_SCHEMA
    )
    nodes = with_last_turns(build_prefix_trie(turns_df).nodes, turns_df).collect()
    assert {node.n_words: node.text for node in nodes} == {0: None} | {
        n: "x " * n for n in range(1, 7)
    }
