"""Train binary classifiers on token rows. Rows with invalid tokens or labels go to ``set_aside`` with a reason."""

from dataclasses import asdict
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from lumagrade.functions.scores import deterministic_mean, threshold
from lumagrade.operators.descent import descend, even_rounds
from lumagrade.operators.epochs import Schedule
from lumagrade.operators.heads import (
    compute_binary_losses,
    head_to_matrix,
    matrix_to_head,
    compute_whitening_matrices,
)
from lumagrade.operators.metrics import (
    class_outcomes,
    macro_f1,
    sweep_thresholds,
    threshold_rank,
)
from lumagrade.operators.ordering import RandomOrder
from lumagrade.operators.sampling import split_by_fold, with_stratified_folds
from lumagrade.operators.sequences import (
    WordVectors,
    filter_binary_labels,
    token_validation_error,
)
from lumagrade.operators.word_order import (
    N_WEIGHTS,
    WordOrderModel,
    fit_word_order_model,
    per_model_probabilities,
    term_log_odds,
    with_word_order_predictions,
)
from lumagrade.plans.fitting import publish_objectives
from lumagrade.runtime import resolve_output_folder
from lumagrade.settings import (
    BATCH_SIZE,
    LEARNING_RATE,
    N_FOLDS,
    ROUNDS_PER_EPOCH,
    SEED,
    STEPS_PER_SYNC,
)
from lumagrade.sources.checkpoints import save_checkpoint
from lumagrade.sources.outputs import (
    RunFolder,
    get_latest_version,
    publish,
    publish_csv,
)
from lumagrade.sources.tables import SCHEMAS, read_table, get_table_path

__all__ = [
    "telling_terms",
    "train_on_token_rows",
    "train_word_order_classifier",
    "score_token_rows",
    "cross_validate_token_rows",
    "cross_validate_word_order",
    "train_carried_weights",
]

_WORD_ORDER_PENALTY = 5e-5
# Smaller than the single-model default because every task holds the weights of all folds.
_WEIGHTS_PER_FOLD = 1 << 18


def telling_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Count the positive and negative rows containing each unigram and bigram.

    Extreme odds may indicate label leakage, and the number of terms shows how many weights a model needs.
    """
    return term_log_odds(
        filter_binary_labels(read_table(spark, tables, "train_sequences")).filter(
            token_validation_error().isNull()
        )
    )


def train_on_token_rows(
    spark: SparkSession,
    rows: str,
    target: str,
    penalty: float = _WORD_ORDER_PENALTY,
    seed: int = SEED,
    n_weights: int = N_WEIGHTS,
) -> DataFrame:
    """Fit a classifier on the unigrams and bigrams of any Parquet table with ``row_no``, ``tokens`` and ``label``.

    A random 20% of each class is held out. Writes the model to ``<target>/model`` for ``score_token_rows``,
    the objective per iteration to ``<target>/objectives`` and each split's macro-F1 to ``<target>/scores``.
    """
    valid_df = _filter_valid_rows(
        spark.read.schema(SCHEMAS["train_sequences"]).parquet(rows), target
    )
    folds_df = with_stratified_folds(valid_df, "row_no", "label", N_FOLDS, seed)
    split_expr = "if(fold = 1, 'val', 'train') AS split"
    samples_df = publish(
        folds_df.selectExpr("row_no", "label", split_expr, "tokens"), f"{target}/split"
    )
    model, objectives = fit_word_order_model(
        samples_df.filter("split = 'train'"), penalty, n_weights
    )
    publish_objectives(spark, objectives, target)
    reloaded_model = WordOrderModel.load(
        spark, model.save(spark, f"{target}/model", {"penalty": penalty})
    )

    scored_df = with_word_order_predictions(samples_df, reloaded_model).withColumn(
        "objective", lit(objectives[-1])
    )
    predictions_df = publish(scored_df, f"{target}/predictions")
    f1_col = macro_f1(class_outcomes("label", n_classes=2)).alias("macro_f1")
    publish(
        predictions_df.groupBy("split").agg(count("*").alias("n_rows"), f1_col),
        f"{target}/scores",
    )
    return predictions_df


def train_word_order_classifier(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    penalty: float = _WORD_ORDER_PENALTY,
    seed: int = SEED,
) -> DataFrame:
    """Train on the unigrams and bigrams of the labelled token rows, without word vectors."""
    return train_on_token_rows(
        spark,
        get_table_path(tables, "train_sequences"),
        resolve_output_folder(spark, out),
        penalty,
        seed,
    )


def score_token_rows(
    spark: SparkSession, rows: str, model: str, target: str
) -> DataFrame:
    """Apply a saved word-order model to any Parquet table with ``tokens``, and write ``<target>/predictions``."""
    if (version := get_latest_version(spark, model)) is None:
        raise FileNotFoundError(f"no model was saved at {model}")
    df = spark.read.parquet(rows).withColumn(
        "tokens", col("tokens").cast("array<bigint>")
    )
    publish(
        df.withColumn("status", token_validation_error()).filter("status IS NOT NULL"),
        f"{target}/set_aside",
    )
    scored_df = with_word_order_predictions(
        df.filter(token_validation_error().isNull()),
        WordOrderModel.load(spark, version),
    )
    return publish(scored_df, f"{target}/predictions")


def cross_validate_token_rows(
    spark: SparkSession,
    rows: str,
    test: str,
    target: str,
    n_folds: int = N_FOLDS,
    penalty: float = _WORD_ORDER_PENALTY,
    seed: int = SEED,
    n_weights: int = _WEIGHTS_PER_FOLD,
    cut: float | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Fit a word-order classifier per stratified fold of ``rows`` and write an ensemble submission for ``test``.

    Both are Parquet tables with ``row_no`` and ``tokens``; ``rows`` also has ``label`` and ``test`` has ``qid``.
    A test row is predicted 1 when its mean probability across folds exceeds the decision threshold ``cut``. This
    defaults to the lowest threshold, in steps of 0.01, that maximises out-of-fold macro-F1 on the labelled rows.

    Outputs under ``target`` include ``held_out`` (out-of-fold probabilities), ``thresholds`` (macro-F1 per
    threshold), ``submission`` (the CSV) and ``test_set_aside`` (test rows with invalid tokens or no id). Each
    ``fold_<k>`` is a model for ``score_token_rows``. Reruns reuse fitted folds, even if ``test`` or ``cut`` changes.
    """
    settings = {
        "rows": rows,
        "n_folds": n_folds,
        "penalty": penalty,
        "seed": seed,
        "n_weights": n_weights,
    }
    run = RunFolder(spark, target, settings)

    def assign_folds() -> DataFrame:
        valid_df = _filter_valid_rows(
            spark.read.schema(SCHEMAS["train_sequences"]).parquet(rows), target
        )
        return with_stratified_folds(valid_df, "row_no", "label", n_folds, seed)

    def load_or_fit_model(fold: int) -> WordOrderModel:
        if not run.has(name := f"fold_{fold}"):
            model, objectives = fit_word_order_model(
                split_by_fold(folds_df, fold)[0], penalty, n_weights
            )
            model.save(spark, run / name, {"objectives": objectives})
        return WordOrderModel.load(spark, get_latest_version(spark, run / name))

    def predict_out_of_fold() -> DataFrame:
        return folds_df.select(
            "row_no",
            "label",
            "fold",
            probabilities[col("fold") - 1].alias("probability"),
        )

    folds_df = run.table("folds", assign_folds, ["fold"])
    probabilities = per_model_probabilities(
        spark, [load_or_fit_model(fold) for fold in range(1, n_folds + 1)]
    )
    thresholds_df = run.table(
        "thresholds",
        lambda: _evaluate_thresholds(run.table("held_out", predict_out_of_fold)),
    )
    if cut is None:
        cut = thresholds_df.filter("is_best").first().threshold_pct / 100

    status = coalesce(token_validation_error(), when(isnull("qid"), "no_id"))
    test_df = (
        spark.read.schema(SCHEMAS["test_sequences"])
        .parquet(test)
        .withColumn("status", status)
    )
    publish(test_df.filter("status IS NOT NULL"), run / "test_set_aside")
    scored_df = (
        test_df.filter("status IS NULL")
        .select("row_no", "qid", probabilities.alias("fold_probabilities"))
        .withColumn(
            "probability",
            deterministic_mean([col("fold_probabilities")[k] for k in range(n_folds)]),
        )
        .withColumns(
            {"cut": lit(float(cut)), "prediction": threshold(col("probability"), cut)}
        )
    )
    predictions_df = publish(scored_df, run / "predictions")
    publish_csv(
        predictions_df,
        run / "submission",
        ["qid", "prediction"],
        ["row_no"],
        single_file=single_file,
    )
    return predictions_df


def cross_validate_word_order(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate on the unigrams and bigrams of the labelled token rows and write a fold-averaged submission."""
    train_path, test_path = (
        get_table_path(tables, name) for name in ("train_sequences", "test_sequences")
    )
    return cross_validate_token_rows(
        spark,
        train_path,
        test_path,
        resolve_output_folder(spark, out),
        n_folds,
        seed=seed,
    )


def train_carried_weights(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    epochs: int = 3,
    rounds: int = ROUNDS_PER_EPOCH,
    batch_size: int = BATCH_SIZE,
    learning_rate: float = LEARNING_RATE,
    seed: int = SEED,
    steps_per_average: int = STEPS_PER_SYNC,
) -> DataFrame:
    """Incrementally train a logistic classifier on mean word vectors and report its weight history.

    Each epoch reshuffles the rows into evenly sized ``rounds``, each warm-started from the previous round's
    weights. The report contains the ``weights`` (bias last) after every round and the full-dataset loss before
    and after it. Per-batch losses are written to ``<out>/batches/epoch_<k>`` and the final weights to
    ``<out>/best``. Rerunning with the same ``out`` skips completed epochs.
    """
    schedule = Schedule(
        epochs, learning_rate, seed, batch_size, steps_per_average, rounds=rounds
    )
    run = RunFolder(
        spark, resolve_output_folder(spark, out), {"tables": tables} | asdict(schedule)
    )

    def compute_embeddings() -> DataFrame:
        valid_df = _filter_valid_rows(
            read_table(spark, tables, "train_sequences"), run.path
        )
        return (
            WordVectors(read_table(spark, tables, "token_vectors"))
            .embed(valid_df)
            .drop("n_words")
        )

    def compute_training_stats() -> dict:
        (whitening,) = compute_whitening_matrices(
            train_df.withColumn("fold", lit(0)), [1]
        )
        return {
            "round_sizes": even_rounds(train_df.count(), rounds),
            "whitening": whitening,
        }

    def train_epoch(epoch: int, initial_weights: list[float]) -> dict:
        shuffled_df = RandomOrder(
            train_df, ["row_no"], seed, f"shuffle {epoch}"
        ).numbered("position")
        model_args = (
            {0: value}
            for value in (
                matrix_to_head(np.array([initial_weights])),
                stats["whitening"],
                stats["round_sizes"],
            )
        )
        result = descend(
            shuffled_df.withColumn("model", lit(0)),
            *model_args,
            schedule,
            epoch,
            log_batches=True,
        )
        publish(result.batch_log.drop("model"), run / f"batches/epoch_{epoch}")
        return {"path": [head_to_matrix(head)[0].tolist() for head in result.paths[0]]}

    train_df = run.table("vectors", compute_embeddings)
    stats = run.facts("training_set", compute_training_stats)
    weight_history = [[0.0] * len(stats["whitening"])]
    for epoch in range(1, epochs + 1):
        weight_history += run.facts(
            f"weights/epoch_{epoch}", partial(train_epoch, epoch, weight_history[-1])
        )["path"]
    if not run.has("best"):
        save_checkpoint(
            spark, run / "best", matrix_to_head(np.array(weight_history[-1:]))
        )

    losses = compute_binary_losses(train_df, np.array(weight_history)).tolist()
    index_cols = zip(*product(range(1, epochs + 1), range(1, rounds + 1)))
    columns = [
        *map(np.int32, index_cols),
        stats["round_sizes"] * epochs,
        weight_history[1:],
        losses[:-1],
        losses[1:],
    ]
    column_names = ["epoch", "round_no", "n_rows", "weights", "start_loss", "end_loss"]
    return run.table(
        "path",
        lambda: spark.createDataFrame(pa.table(columns, column_names)).coalesce(1),
    )


def _evaluate_thresholds(held_out_df: DataFrame) -> DataFrame:
    """Run ``sweep_thresholds`` over all rows, using the ``label`` and ``probability`` columns."""
    by_rank = held_out_df.groupBy(
        lit("held_out").alias("split"), threshold_rank(col("probability")).alias("rank")
    )
    histogram_df = by_rank.agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
    )
    return sweep_thresholds(histogram_df, ["split"]).drop("split")


def _filter_valid_rows(rows: DataFrame, out: str) -> DataFrame:
    """Return rows with valid tokens and a label of 0 or 1, and quarantine the rest in ``<out>/set_aside``."""
    status = coalesce(
        token_validation_error(), expr("if(label IN (0, 1), NULL, 'bad_label')")
    )
    publish(
        rows.withColumn("status", status).filter("status IS NOT NULL"),
        f"{out}/set_aside",
    )
    return filter_binary_labels(rows).filter(token_validation_error().isNull())
