"""Test that training history operators return the same results for any epoch block size."""

import random

import pytest
from pyspark.sql.functions import count, spark_partition_id

from lumagrade.operators.history import early_stop, mark_improvements
from tests.support.compare import assert_same_rows


def generate_random_runs():
    """Return ordered (epoch, metric) pairs per run, trending upward with epoch gaps, ties, dips and null metrics."""
    rng = random.Random(3)
    runs = {}
    for run in range(150):
        epochs = sorted(rng.sample(range(-5, 70), rng.choice([1, 3, 5, 20, 60])))
        noise = rng.choice([1, 4, 9])
        metrics = [
            None if rng.random() < 0.1 else float(epoch // 2 - rng.randrange(noise))
            for epoch in epochs
        ]
        runs[run] = list(zip(epochs, metrics))
    return runs


def filter_scored_epochs(pairs):
    return [(epoch, metric) for epoch, metric in pairs if metric is not None]


def create_history_df(spark, runs):
    rows = [(run, *pair) for run, pairs in runs.items() for pair in pairs]
    return spark.createDataFrame(rows, "run int, epoch int, metric double")


def simulate_early_stopping(pairs, lookback):
    """Return the expected early stopping outcome by simulating a sequential training loop."""
    outcome = dict.fromkeys(["stop_epoch", "best_epoch", "best_metric"])
    seen_metrics = []
    for epoch, metric in pairs:
        if metric > max([0, *seen_metrics]):
            outcome.update(best_epoch=epoch, best_metric=metric)
        seen_metrics.append(metric)
        if len(seen_metrics) > lookback and metric < min(
            seen_metrics[-lookback - 1 : -1]
        ):
            outcome["stop_epoch"] = epoch
            break
    return outcome | {
        "n_kept": len(seen_metrics),
        "n_saved": len(pairs) - len(seen_metrics),
    }


@pytest.mark.parametrize(
    ("block_epochs", "lookback"), [(1, 4), (3, 4), (16, 4), (25, 2), (1000, 4)]
)
def test_early_stopping_matches_training_loop(spark, block_epochs, lookback):
    runs = generate_random_runs()
    result_df = early_stop(
        create_history_df(spark, runs),
        ["run"],
        lookback=lookback,
        block_epochs=block_epochs,
    )
    assert_same_rows(
        result_df,
        [
            {"run": run}
            | simulate_early_stopping(filter_scored_epochs(pairs), lookback)
            for run, pairs in runs.items()
        ],
    )


@pytest.mark.parametrize("block_epochs", [1, 7, 1000])
def test_improvements_use_running_best_across_blocks(spark, block_epochs):
    runs = {
        run: filter_scored_epochs(pairs)
        for run, pairs in generate_random_runs().items()
    }
    expected = []
    for run, pairs in runs.items():
        for index, (epoch, metric) in enumerate(pairs):
            best_before = max(
                [0.0, *(previous_metric for _, previous_metric in pairs[:index])]
            )
            expected.append(
                {
                    "run": run,
                    "epoch": epoch,
                    "best_before": best_before,
                    "improved": metric > best_before,
                }
            )
    result_df = mark_improvements(
        create_history_df(spark, runs), ["run"], block_epochs=block_epochs
    )
    assert_same_rows(result_df.drop("metric"), expected)


def test_long_run_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history_df = spark.range(20_000).selectExpr(
        "id div 20000 AS run", "int(id) AS epoch", "sin(id) AS metric"
    )
    by_partition = mark_improvements(history_df, ["run"], block_epochs=100).groupBy(
        spark_partition_id()
    )
    assert max(size for _, size in by_partition.agg(count("improved")).collect()) < 8000
