"""Classification metrics. Each is a single aggregate with fixed-size state, so it scales to large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    rint,
    row_number,
    size,
    transform,
    try_divide,
)

from lumagrade.functions.scores import (
    finite_or_null,
    is_finite,
    deterministic_mean,
    sigmoid,
    threshold,
)
from lumagrade.settings import N_FOLDS, N_GRADES

# Scores are compared at this many decimals, so that floating-point error does not break ties.
SCORE_DECIMALS = 9


def correct_count(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate that counts correct predictions."""
    return expr(f"count_if({prediction} = {label})")


def accuracy(
    label: str, prediction: str = "prediction", percent: bool = False
) -> Column:
    """Return an aggregate for the fraction (or percentage) of correct predictions; null for empty input."""
    return expr(
        f"try_divide({100 if percent else 1} * count_if({prediction} = {label}), count(*))"
    )


def quadratic_kappa(label: str, prediction: str = "prediction") -> Column:
    """Return an aggregate for quadratic weighted kappa: 1 - observed MSE / expected MSE; null if the latter is 0.

    The expected MSE over all label-prediction pairs is derived from a few sums, combined as exact decimals.
    """

    def decimal_sum(term: str) -> str:
        return f"cast(sum({term}) AS decimal(18, 0))"

    observed = f"{decimal_sum('1')} * {decimal_sum(f'({label} - {prediction}) * ({label} - {prediction})')}"
    sum_squares = decimal_sum(f"{label} * {label} + {prediction} * {prediction}")
    expected = f"{decimal_sum('1')} * {sum_squares} - {decimal_sum(f'2 * {label}')} * {decimal_sum(prediction)}"
    return expr(f"1 - try_divide(double({observed}), double({expected}))")


def confusion_cells(
    label: str, prediction: str = "prediction", n_classes: int = N_GRADES
) -> Column:
    """Return an aggregate for the confusion matrix: an array of (true class, predicted class, ``count``) structs."""
    cells = (
        f"named_struct('{label}', {actual}, '{prediction}', {predicted}, "
        f"'count', count_if({label} = {actual} AND {prediction} = {predicted}))"
        for actual in range(n_classes)
        for predicted in range(n_classes)
    )
    return expr(f"array({', '.join(cells)})")


def class_outcomes(
    label: str, prediction: str = "prediction", n_classes: int = N_GRADES
) -> Column:
    """Return an aggregate for per-class ``tp``, ``fp`` and ``fn``, as an array of structs in class order."""
    outcomes = (
        f"named_struct('tp', count_if({label} = {class_id} AND {prediction} = {class_id}), "
        f"'fp', count_if({label} != {class_id} AND {prediction} = {class_id}), "
        f"'fn', count_if({label} = {class_id} AND {prediction} != {class_id}))"
        for class_id in range(n_classes)
    )
    return expr(f"array({', '.join(outcomes)})")


def binary_counts(label: str = "label", prediction: str = "prediction") -> list[Column]:
    """Return aggregates for ``tp``, ``fp``, ``fn`` and ``tn``."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        expr(f"count_if({label} = {actual} AND {prediction} = {predicted}) AS {name}")
        for name, (actual, predicted) in cells.items()
    ]


def f1(outcome: Column) -> Column:
    """Compute one class's F1; null if the class appears in neither the labels nor the predictions."""
    return try_divide(2 * outcome.tp, 2 * outcome.tp + outcome.fp + outcome.fn)


def present_class_f1_scores(outcomes: Column | str) -> Column:
    """Compute the F1 of each class that appears in the labels or predictions."""
    return array_compact(transform(outcomes, f1))


def macro_f1(outcomes: Column | str) -> Column:
    """Compute the unweighted mean F1 of the classes present. MLlib's ``f1`` weights them by support instead."""
    scores = present_class_f1_scores(outcomes)
    return try_divide(
        aggregate(scores, lit(0.0), lambda acc, score: acc + score), size(scores)
    )


def binary_macro_f1() -> Column:
    """Compute the two-class ``macro_f1`` from the columns ``tp``, ``fp``, ``fn`` and ``tn``."""
    positive_f1 = expr("try_divide(2 * tp, 2 * tp + fp + fn)")
    negative_f1 = expr("try_divide(2 * tn, 2 * tn + fp + fn)")
    return coalesce((negative_f1 + positive_f1) / 2, negative_f1, positive_f1)


def threshold_rank(probability: Column) -> Column:
    """Count how many of the thresholds 0.01 to 0.99 the probability strictly exceeds."""
    nearest_pct = rint(probability * 100)
    return greatest(
        lit(0),
        (nearest_pct - (probability <= nearest_pct / 100).cast("int")).cast("int"),
    )


def sweep_thresholds(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and macro-F1 per group at each ``threshold_pct`` 1..99.

    ``is_best`` flags the threshold with the highest macro-F1, the lowest threshold on ties.
    ``histogram`` holds counts of ``positives`` and ``negatives`` per group and ``threshold_rank``
    (as ``rank``), so rows are counted once rather than once per threshold.
    """
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy("rank")
    best_first_window = group_window.orderBy(
        F.round("macro_f1", SCORE_DECIMALS).desc(), "threshold_pct"
    )
    dense_histogram = (
        histogram.groupBy(*by, "rank")
        .agg(
            expr(
                "struct(sum(positives) AS positives, sum(negatives) AS negatives) AS counts"
            )
        )
        .groupBy(*by)
        .agg(expr("map_from_entries(collect_list(struct(rank, counts))) AS counts"))
        .withColumn("rank", expr("explode(sequence(0, 99))"))
        .withColumns(
            {
                name: expr(f"coalesce(counts[rank].{name}, 0)")
                for name in ("positives", "negatives")
            }
        )
    )
    false_negatives = F.sum("positives").over(cumulative_window)
    true_negatives = F.sum("negatives").over(cumulative_window)
    return (
        dense_histogram.select(
            *by,
            expr("rank + 1 AS threshold_pct"),
            (F.sum("positives").over(group_window) - false_negatives).alias("tp"),
            (F.sum("negatives").over(group_window) - true_negatives).alias("fp"),
            false_negatives.alias("fn"),
            true_negatives.alias("tn"),
        )
        .filter("threshold_pct < 100")
        .withColumn("macro_f1", binary_macro_f1())
        .withColumn("is_best", row_number().over(best_first_window) == 1)
    )


def aggregate_losses(batches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum rows and losses over non-empty batches with a finite ``loss``, and count the others as skipped."""
    flagged_df = batches.withColumn(
        "usable", is_finite("loss") & expr("coalesce(n_rows > 0, false)")
    )
    return flagged_df.groupBy(*by).agg(
        expr("count_if(usable) AS n_batches"),
        expr("count_if(NOT usable) AS n_skipped"),
        expr("sum(if(usable, n_rows, 0)) AS total_rows"),
        expr("sum(if(usable, loss * n_rows, 0D)) AS total_loss"),
    )


def with_mean_loss(totals: DataFrame) -> DataFrame:
    """Convert ``aggregate_losses`` totals to the mean ``loss`` per row, weighting batches by size."""
    return totals.withColumn("loss", try_divide("total_loss", "total_rows")).drop(
        "total_loss"
    )


def average_fold_probabilities(
    log_df: DataFrame, by: Sequence[str], n_folds: int = N_FOLDS, cutoff: float = 0.5
) -> DataFrame:
    """Average the folds' probabilities per group, from log records with ``fold``, ``logit`` and ``log_id``.

    Uses each fold's latest record. ``probability`` and ``prediction`` are null unless all folds
    have a finite logit. This is a single aggregation, so it also works on streaming DataFrames.
    """
    fold_cols = [f"fold_{fold}" for fold in range(1, n_folds + 1)]
    logits = log_df.groupBy(*by).agg(
        *(
            expr(f"max_by(logit, if(fold = {fold}, log_id, NULL)) AS {name}")
            for fold, name in enumerate(fold_cols, 1)
        )
    )
    probabilities = logits.select(
        *by, *(sigmoid(finite_or_null(name)).alias(name) for name in fold_cols)
    )
    averaged_df = probabilities.select(
        *by,
        expr(" + ".join(f"int({name} IS NOT NULL)" for name in fold_cols)).alias(
            "n_folds"
        ),
        deterministic_mean([col(name) for name in fold_cols]).alias("probability"),
    )
    return averaged_df.withColumn("prediction", threshold(col("probability"), cutoff))
