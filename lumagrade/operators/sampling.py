"""Exact, seeded splits, folds, shuffles and class-balanced sampling."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from lumagrade.functions.randomness import seeded_hash
from lumagrade.operators.joins import bloom_prefilter
from lumagrade.operators.labels import lookup_class_value
from lumagrade.operators.ordering import RandomOrder
from lumagrade.runtime import round_up_task_count
from lumagrade.settings import BATCH_SIZE, N_FOLDS, SEED

TRAIN_VAL_FRACTIONS = {"val": 0.2, "train": 0.8}

_COPIES_PER_ROW = 32
_DRAWS_PER_TASK = 1 << 14


def split_exact(
    rows: DataFrame,
    key: str,
    sizes: Mapping[str, int | float] = TRAIN_VAL_FRACTIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add a random, unstratified ``split`` column with exactly the given sizes.

    Sizes are row counts that sum to the table's row count, or fractions that sum to 1. Fractional
    row counts are rounded down, and the last split gets the remainder.
    """
    order = RandomOrder(rows, [key], seed, "split")
    by_count = all(isinstance(size, int) for size in sizes.values())
    exact_sizes = [Fraction(size).limit_denominator(10**9) for size in sizes.values()]
    expected_total = order.total if by_count else 1
    if sum(exact_sizes) != expected_total or min(exact_sizes) < 0:
        raise ValueError(
            f"split sizes {dict(sizes)} must not be negative and must add up to {expected_total}"
        )
    *split_names, last_split = sizes
    boundaries = accumulate(
        int(size if by_count else size * order.total) for size in exact_sizes
    )
    split_cases = [
        when(order.among_first(boundary), name)
        for name, boundary in zip(split_names, boundaries)
    ]
    return rows.withColumn("split", coalesce(*split_cases, lit(last_split)))


def with_stratified_folds(
    rows: DataFrame, key: str, label: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified, one-based ``fold`` column. Fold sizes differ by at most 1, per class and overall."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    numbered_df = RandomOrder(rows, [key], seed, "fold", group=label).numbered(
        "fold", restart=False
    )
    return numbered_df.withColumn("fold", expr(f"int(fold % {n_folds} + 1)"))


def split_by_fold(rows: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and held-out rows for ``fold``."""
    return rows.filter(col("fold") != fold), rows.filter(col("fold") == fold)


def batch_number(position_col: str, batch_size: int = BATCH_SIZE) -> Column:
    """Return the zero-based batch index for a zero-based row position."""
    return expr(f"{position_col} div {batch_size}")


def batch_count(n_rows: str, batch_size: int = BATCH_SIZE) -> Column:
    """Return the number of batches for ``n_rows`` rows, including a final partial batch."""
    return expr(f"({n_rows} + {batch_size - 1}) div {batch_size}")


def assign_shuffled_batches(
    rows: DataFrame,
    key: str,
    epochs: Sequence[int],
    seed: int = SEED,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Repeat each row per ``epoch`` and add a shuffled ``sample_no``, ``batch_no`` and batch size ``batch_rows``."""
    exploded_df = rows.withColumn("epoch", explode(lit(list(epochs))))
    order = RandomOrder(exploded_df, [key, "epoch"], seed, "shuffle", group="epoch")
    n_rows = order.total // len(epochs)
    return (
        order.numbered("sample_no")
        .withColumn("batch_no", batch_number("sample_no", batch_size))
        .withColumn(
            "batch_rows",
            expr(f"int(least({batch_size}, {n_rows} - batch_no * {batch_size}))"),
        )
    )


class BalancedSampler:
    """Samples rows with replacement so that every class is equally likely.

    This is equivalent to weighting each row by its inverse class frequency. Pass narrow rows
    with a unique ``key``, then join their images with ``attach``.
    """

    def __init__(self, rows: DataFrame, key: str, label: str, seed: int = SEED):
        self._key = key
        self._label = label
        self._seed = seed
        self._members = RandomOrder(rows, [key], seed, "member", group=label)

    def draw(self, epochs: Sequence[int], n_draws: int | None = None) -> DataFrame:
        """Sample ``n_draws`` rows per epoch (default: the input row count), adding ``epoch`` and ``draw_no``.

        Each draw selects a class and an index within that class, and is joined to the row at that index.
        """
        numbered_df = self._members.numbered("_member")
        classes = list(self._members.sizes) or [0]
        n_draws = self._members.total if n_draws is None else n_draws
        class_size = lookup_class_value(self._members.sizes, self._label)
        epochs_sql = ", ".join(map(str, epochs))
        # Use a single range for all epochs so that Spark knows the row count when it plans the join.
        draws_df = (
            numbered_df.sparkSession.range(n_draws * len(epochs))
            .selectExpr(
                f"array({epochs_sql})[id div {n_draws}] AS epoch",
                f"id % {n_draws} AS draw_no",
            )
            .withColumn(
                self._label, lit(classes)[self._pick("draw class", len(classes))]
            )
            .withColumn("_member", self._pick("draw member", class_size))
        )
        return draws_df.join(numbered_df, [self._label, "_member"]).drop("_member")

    def attach(
        self, images_df: DataFrame, draws_df: DataFrame, n_epochs: int = 1
    ) -> DataFrame:
        """Join labelled images to their draws over ``n_epochs``, as a ``copies`` array for ``transform_images``.

        Each image is then shuffled and decoded once per few dozen draws, and skipped if it was not
        sampled. Images from rare classes are sampled far more often, so their join keys are salted
        to spread the draws over as many rows as needed, across all tasks.
        """
        class_sizes = self._members.sizes
        draws_per_class = n_epochs * self._members.total / max(1, len(class_sizes))
        salt_counts = {
            label: math.ceil(draws_per_class / size / _COPIES_PER_ROW)
            for label, size in class_sizes.items()
        }
        n_salts = lookup_class_value(salt_counts, self._label)
        join_keys = [self._key, self._label, "_part"]
        # Fix the partition count, because AQE would coalesce these small but compute-heavy partitions.
        n_partitions = round_up_task_count(
            images_df.sparkSession,
            math.ceil(n_epochs * self._members.total / _DRAWS_PER_TASK),
        )
        copies_df = (
            draws_df.withColumn("_part", self._pick("part", n_salts))
            .repartition(n_partitions, *join_keys)
            .groupBy(*join_keys)
            .agg(
                collect_list(
                    struct(
                        *(name for name in draws_df.columns if name not in join_keys)
                    )
                ).alias("copies")
            )
        )
        return (
            bloom_prefilter(images_df, draws_df, self._key)
            .withColumn("_part", explode(sequence(lit(0), n_salts - 1)))
            .repartition(n_partitions, *join_keys)
            .join(copies_df.hint("shuffle_hash"), join_keys)
            .drop("_part")
        )

    def _pick(self, salt: str, n_choices: Column | int) -> Column:
        return pmod(seeded_hash(self._seed, salt, "epoch", "draw_no"), n_choices)
