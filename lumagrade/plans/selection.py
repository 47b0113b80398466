"""Train candidate models on one split or k folds, select the best by validation accuracy, and predict with it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from statistics import fmean

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from lumagrade.operators.candidates import (
    CandidateModel,
    CandidateTrainer,
    DenseHead,
    Ensemble,
    LinearHead,
    TrainedModel,
)
from lumagrade.operators.epochs import Schedule, TrainingRun, run_epochs
from lumagrade.operators.heads import compute_whitening_matrices
from lumagrade.operators.images import RASTERS
from lumagrade.operators.joins import union_with_tag
from lumagrade.operators.labels import is_valid_grade
from lumagrade.operators.metrics import SCORE_DECIMALS
from lumagrade.operators.sampling import (
    BalancedSampler,
    split_exact,
    with_stratified_folds,
)
from lumagrade.operators.scoring import Grader, NetworkGrader, load_stem
from lumagrade.operators.stores import TEST_STORE
from lumagrade.operators.trunks import open_trunk
from lumagrade.plans.inputs import read_valid_rasters
from lumagrade.plans.scoring import submit_grades
from lumagrade.runtime import resolve_output_folder, pack, ensure_parallelism
from lumagrade.settings import N_FOLDS, N_GRADES, SEED, EARLY_STOP_LOOKBACK
from lumagrade.sources.checkpoints import (
    CheckpointError,
    reload_checkpoint,
    save_checkpoint,
    read_input_checkpoints,
)
from lumagrade.sources.outputs import RunFolder, get_latest_version
from lumagrade.sources.tables import get_table_path

__all__ = [
    "train_candidate_models",
    "cross_validate_candidates",
    "write_chosen_submission",
    "submit_chosen_model",
]

STANDARD_MODELS = {"linear": LinearHead(), "dense": DenseHead()}


@dataclass(frozen=True)
class ModelSelection:
    """Candidate ``models`` and their completed training ``runs``, keyed by model name."""

    models: Mapping[str, CandidateModel]
    runs: dict[str, TrainingRun]

    @property
    def chosen(self) -> str:
        """Name of the model with the highest best-epoch validation accuracy. Ties go to the first model listed."""
        return max(
            self.runs, key=lambda name: self.runs[name].best["val_metric"] or 0.0
        )

    def best_model(self, name: str | None = None) -> TrainedModel:
        """Load a model from its best-epoch checkpoint. Defaults to the selected model."""
        run = self.runs[name := name or self.chosen]
        return TrainedModel(
            self.models[name], reload_checkpoint(run.spark, run.best_checkpoint)
        )


@dataclass(frozen=True)
class FoldModelSelection:
    """Per-fold ``ModelSelection`` results for the same candidate ``models``."""

    models: Mapping[str, CandidateModel]
    folds: dict[int, ModelSelection]

    def accuracy(self, name: str) -> float:
        """Return a model's best validation accuracy, averaged over the non-empty folds."""
        scores = (
            selection.runs[name].best["val_metric"] for selection in self.folds.values()
        )
        return fmean(score for score in scores if score is not None)

    @property
    def chosen(self) -> str:
        """Name of the model with the highest ``accuracy``. Ties go to the first model listed."""
        return max(
            self.models, key=lambda name: round(self.accuracy(name), SCORE_DECIMALS)
        )


def select_model(
    folder: RunFolder,
    samples_df: DataFrame,
    key: str,
    models: Mapping[str, CandidateModel],
    schedule: Schedule,
    n_classes: int = N_GRADES,
) -> ModelSelection:
    """Train ``models`` concurrently on samples with a unique ``key`` plus ``label``, ``split`` and ``features``.

    All models train on the same class-balanced samples. Each checkpoints its latest state and every improvement
    to ``<folder>/models/<name>`` and resumes from there on restart. Learning curves are written to
    ``<folder>/history``, and the selected model's best epoch to ``<folder>/best`` under that model's name.
    """
    train_df, val_df = (
        samples_df.filter(col("split") == split).drop("split")
        for split in ("train", "val")
    )

    def compute_training_stats() -> dict:
        (whitening,) = compute_whitening_matrices(
            train_df.withColumn("fold", lit(0)), [1]
        )
        return {"n_train": train_df.count(), "whitening": whitening}

    def draw_balanced_samples() -> DataFrame:
        sampled_df = BalancedSampler(train_df, key, "label", schedule.seed).draw(
            range(1, schedule.epochs + 1)
        )
        return sampled_df.selectExpr(
            "epoch", "draw_no AS position", "label", "features"
        ).orderBy("epoch", "position")

    stats = folder.facts("training_set", compute_training_stats)
    draws_df = folder.table("draws", draw_balanced_samples, ["epoch"])
    whitening = np.array(stats["whitening"])

    def train_model(name: str) -> TrainingRun:
        trainer = CandidateTrainer(
            models[name],
            draws_df,
            stats["n_train"],
            val_df,
            whitening,
            schedule,
            n_classes,
        )
        return run_epochs(
            TrainingRun(folder.spark, folder / f"models/{name}", schedule, name=name),
            trainer,
        )

    selection = ModelSelection(
        models, _run_concurrently(folder.spark, train_model, models)
    )
    history_dfs = {name: run.history_table() for name, run in selection.runs.items()}
    folder.table("history", lambda: union_with_tag(history_dfs, "model").coalesce(1))
    if not folder.has("best"):
        save_checkpoint(
            folder.spark,
            folder / "best",
            selection.best_model().weights,
            selection.chosen,
        )
    return selection


def select_model_across_folds(
    folder: RunFolder,
    samples_df: DataFrame,
    key: str,
    models: Mapping[str, CandidateModel],
    schedule: Schedule,
    n_folds: int = N_FOLDS,
    n_classes: int = N_GRADES,
) -> FoldModelSelection:
    """Run ``select_model`` in ``<folder>/fold_<k>``, holding out each ``fold`` of ``samples_df`` for validation.

    Whitening and sampling use only each fold's training rows. The selected model's best epoch from every fold
    is saved to ``<folder>/best`` as a single checkpoint, with tensors stacked by fold along the first axis.
    """

    def select_for_fold(fold: int) -> ModelSelection:
        split_df = samples_df.withColumn(
            "split", when(col("fold") == fold, "val").otherwise("train")
        ).drop("fold")
        fold_folder = RunFolder(
            folder.spark, folder / f"fold_{fold}", {"n_folds": n_folds}
        )
        return select_model(fold_folder, split_df, key, models, schedule, n_classes)

    selection = FoldModelSelection(
        models, _run_concurrently(folder.spark, select_for_fold, range(1, n_folds + 1))
    )
    if not folder.has("best"):
        member_weights = [
            fold.best_model(selection.chosen).weights
            for fold in selection.folds.values()
        ]
        stacked = {
            tensor: np.stack([weights[tensor] for weights in member_weights])
            for tensor in member_weights[0]
        }
        save_checkpoint(
            folder.spark,
            folder / "best",
            stacked,
            selection.chosen,
            {"n_folds": n_folds},
        )
    return selection


def load_best_model(
    spark: SparkSession,
    path: str,
    models: Mapping[str, CandidateModel] = STANDARD_MODELS,
) -> Ensemble:
    """Load the ``best`` checkpoint that ``select_model`` or ``select_model_across_folds`` saved for ``models``."""
    if (version := get_latest_version(spark, path)) is None:
        raise CheckpointError(f"no model was chosen at {path}")
    if (name := version.facts["checkpoint_name"]) not in models:
        raise CheckpointError(
            f"'{name}' was chosen, which is not among the models {', '.join(models)}"
        )
    member_weights = [checkpoint := reload_checkpoint(spark, version.folder)]
    if "n_folds" in version.facts:
        member_weights = [
            dict(zip(checkpoint, tensors)) for tensors in zip(*checkpoint.values())
        ]
    return Ensemble(
        name, [TrainedModel(models[name], weights) for weights in member_weights]
    )


def train_candidate_models(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    models: Mapping[str, CandidateModel] | None = None,
    epochs: int = 25,
    seed: int = SEED,
) -> DataFrame:
    """Train ``models`` (by default a linear and a dense head) with early stopping and flag the most accurate.

    Models train on the stem features of the labelled rasters, with 20% held out for validation. Every raster is
    scored with each model's best epoch. See ``select_model`` for the outputs written to ``out``.
    """
    models = models or STANDARD_MODELS
    schedule = Schedule(epochs, seed=seed, lookback=EARLY_STOP_LOOKBACK)
    folder = RunFolder(
        spark,
        resolve_output_folder(spark, out),
        {"tables": tables, "models": list(models)} | asdict(schedule),
    )
    samples_df = split_exact(
        _load_or_compute_features(folder, tables), "raster_id", seed=seed
    )
    selection = select_model(folder, samples_df, "raster_id", models, schedule)

    def build_report(name: str, run: TrainingRun) -> DataFrame:
        accuracies = lit([record["val_metric"] for record in run.history]).cast(
            "array<double>"
        )
        summary_cols = {
            "val_accuracies": accuracies,
            "best_epoch": lit(run.best["epoch"]),
        }
        scored_df = (
            selection.best_model(name)
            .grade(samples_df)
            .select("raster_id", "label", "split", "prediction")
        )
        return scored_df.withColumns(
            summary_cols | {"chosen": lit(name == selection.chosen)}
        )

    return union_with_tag(
        {name: build_report(name, run) for name, run in selection.runs.items()}, "model"
    )


def cross_validate_candidates(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    models: Mapping[str, CandidateModel] | None = None,
    n_folds: int = N_FOLDS,
    epochs: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate ``models`` (by default a linear and a dense head) and flag the best by mean accuracy.

    A single 20% holdout can favour a model by chance, so every labelled raster is held out once across stratified
    folds. Each model makes out-of-fold predictions with each fold's best epoch. See ``select_model_across_folds``
    for the outputs written to ``out``. Rerunning with the same ``out`` skips completed epochs.
    """
    models = models or STANDARD_MODELS
    schedule = Schedule(epochs, seed=seed, lookback=EARLY_STOP_LOOKBACK)
    settings = {"tables": tables, "models": list(models), "n_folds": n_folds} | asdict(
        schedule
    )
    folder = RunFolder(spark, resolve_output_folder(spark, out), settings)

    def assign_folds() -> DataFrame:
        return with_stratified_folds(
            _load_or_compute_features(folder, tables),
            "raster_id",
            "label",
            n_folds,
            seed,
        )

    samples_df = folder.table("folds", assign_folds, ["fold"])
    selection = select_model_across_folds(
        folder, samples_df, "raster_id", models, schedule, n_folds
    )

    def predict_out_of_fold(name: str, fold: int) -> DataFrame:
        fold_selection = selection.folds[fold]
        scored_df = fold_selection.best_model(name).grade(
            samples_df.filter(col("fold") == fold)
        )
        best_epoch = lit(fold_selection.runs[name].best["epoch"]).alias("best_epoch")
        return scored_df.select("raster_id", "label", "prediction", best_epoch)

    def build_report(name: str) -> DataFrame:
        summary_cols = {
            "cv_accuracy": lit(selection.accuracy(name)),
            "chosen": lit(name == selection.chosen),
        }
        return union_with_tag(
            {fold: predict_out_of_fold(name, fold) for fold in selection.folds}, "fold"
        ).withColumns(summary_cols)

    return folder.table(
        "predictions",
        lambda: union_with_tag(_run_concurrently(spark, build_report, models), "model"),
    )


def write_chosen_submission(
    spark: SparkSession,
    manifest: str,
    images: str,
    network: str,
    chosen: str,
    target: str,
    folder: str = "",
    models: Mapping[str, CandidateModel] | None = None,
    strict: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write the submission CSV using the selected model and return its predictions with a ``model`` name column.

    ``chosen`` is the ``best`` checkpoint path from ``train_candidate_models`` or ``cross_validate_candidates``; for
    the latter, probabilities are averaged across folds. ``network`` holds the ``pretrained`` checkpoint used to
    extract the training features; it runs once per image regardless of the number of folds. See
    ``write_submission`` for the remaining parameters.
    """
    ensemble = load_best_model(spark, chosen, models or STANDARD_MODELS)
    stem = open_trunk(spark, network, "pretrained", "stem").network
    grader = NetworkGrader(
        lambda batch: ensemble.logits(stem(batch)),
        batch_size=Grader.batch_size,
        heavy=Grader.heavy,
    )
    grades_df = submit_grades(
        spark, manifest, images, grader, target, folder, strict, single_file
    )
    return grades_df.withColumn("model", lit(ensemble.name))


def submit_chosen_model(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    n_folds: int = N_FOLDS,
    epochs: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Select a head by cross-validation and score the test manifest with the ensemble of its fold models.

    Reuses any work that ``cross_validate_candidates`` has already completed in the same ``out``.
    """
    out = resolve_output_folder(spark, out)
    cross_validate_candidates(
        spark, tables, out, n_folds=n_folds, epochs=epochs, seed=seed
    )
    manifest, images, network = (
        get_table_path(tables, name)
        for name in ("test_manifest", "input_files", "checkpoints")
    )
    return write_chosen_submission(
        spark, manifest, images, network, f"{out}/best", out, TEST_STORE
    )


def _load_or_compute_features(folder: RunFolder, tables: str) -> DataFrame:
    """Return the stem features of the labelled rasters, computing them only if they are not already saved."""

    def extract_features() -> DataFrame:
        labelled_df = read_valid_rasters(folder.spark, tables, "diagnosis").filter(
            is_valid_grade()
        )
        stem = load_stem(read_input_checkpoints(folder.spark, tables))
        return pack(
            stem.features(
                ensure_parallelism(labelled_df.withColumnRenamed("diagnosis", "label")),
                RASTERS,
            )
        )

    return folder.table("features", extract_features)


def _run_concurrently(spark: SparkSession, work: Callable, items: Iterable) -> dict:
    """Run ``work`` on each item in a thread pool so the Spark jobs share the cluster. Return results keyed by item."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(work), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
