"""Load saved graders and run batch inference on image DataFrames."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    get,
    isnotnull,
    lit,
    when,
    zip_with,
)

from lumagrade.functions.scores import argmax, softmax
from lumagrade.networks.architectures import GRADER_HEAD, STEM_FEATURES, build_network
from lumagrade.networks.layers import Weights
from lumagrade.networks.onnx import OnnxNetwork, build_predictor
from lumagrade.operators.channel_stats import NormalisationStats
from lumagrade.operators.heads import head_logits
from lumagrade.operators.image_outputs import ImageOutput, network_output
from lumagrade.operators.images import ImageSource, transform_images
from lumagrade.operators.steps import Steps, build_preprocessing_steps
from lumagrade.operators.trunks import open_trunk
from lumagrade.settings import (
    GRADE_NAMES,
    IMAGE_SIZE,
    N_GRADES,
    SCORING_BATCH_SIZE,
    TRAINING_MEAN,
    TRAINING_STD,
)
from lumagrade.sources.checkpoints import (
    load_checkpoint,
    load_checkpoints,
    open_checkpoints,
    reload_checkpoint,
)
from lumagrade.sources.filesystem import read_bytes
from lumagrade.sources.outputs import get_latest_version, get_committed_version

GRADER_SHAPES = STEM_FEATURES.shapes() | GRADER_HEAD.shapes()
# A checkpoint may include the normalisation statistics it was trained with; otherwise the defaults apply.
_NORMALISATION_SHAPES = {"input.mean": (3,), "input.std": (3,)}


@dataclass(frozen=True)
class Grader:
    """A model made of stem weights, normalisation statistics, class names and, once trained, head weights.

    The stem's ``features`` can be stored and graded later, so a head can be trained and
    validated without decoding the images again.
    """

    weights: Weights
    class_names: Sequence[str] = GRADE_NAMES
    # A single-image batch fits in the CPU cache.
    batch_size = 1
    heavy = False

    @cached_property
    def _stem(self) -> OnnxNetwork:
        return build_predictor(STEM_FEATURES, self.weights)

    @property
    def constants(self) -> NormalisationStats:
        mean = self.weights.get("input.mean", TRAINING_MEAN)
        std = self.weights.get("input.std", TRAINING_STD)
        return NormalisationStats(
            [float(value) for value in mean], [float(value) for value in std]
        )

    def with_constants(self, stats: NormalisationStats) -> "Grader":
        tensors = {
            "input.mean": np.float32(stats.mean),
            "input.std": np.float32(stats.std),
        }
        return replace(self, weights=self.weights | tensors)

    def name_of(self, index_col: str) -> Column:
        """Look up the class name for the class index in ``index_col``."""
        return get(lit(list(self.class_names)), index_col)

    def input_steps(self, augmentation: Steps = ()) -> Steps:
        return build_preprocessing_steps(augmentation, *self.constants)

    def feature_output(self, name: str = "features") -> ImageOutput:
        return network_output(name, self._stem)

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        """Compute logits for a batch of tensors, so the grader can be used as a network callable."""
        return (
            self._stem(batch).astype(np.float64) @ self.weights["fc.weight"].T
            + self.weights["fc.bias"]
        )

    def features(
        self,
        df: DataFrame,
        source: ImageSource,
        augmentation: Steps = (),
        copies_col: str | None = None,
    ) -> DataFrame:
        """Replace the images with the stem's ``features``."""
        return transform_images(
            df,
            source,
            self.input_steps(augmentation),
            [self.feature_output()],
            copies=copies_col,
        )

    def grade(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``logits`` and ``prediction``; both are null where ``features`` is null."""
        logits = when(isnotnull("features"), head_logits(self.weights))
        return (
            features_df.withColumn("logits", logits)
            .withColumn("prediction", argmax("logits"))
            .drop("features")
        )

    def score(self, df: DataFrame, source: ImageSource) -> DataFrame:
        """Replace the images with ``logits`` and ``prediction``."""
        return self.grade(self.features(df, source))


@dataclass(frozen=True)
class NetworkGrader:
    """Wraps any callable that maps a batch of normalised tensors to logits, along with its input image size.

    ``heavy`` indicates that scoring an image costs far more than shuffling its file.
    """

    network: Callable[[np.ndarray], np.ndarray]
    image_size: int = IMAGE_SIZE
    batch_size: int = SCORING_BATCH_SIZE
    heavy: bool = True

    def input_steps(self, augmentation: Steps = ()) -> Steps:
        return build_preprocessing_steps(augmentation, size=self.image_size)

    def __call__(self, batch: np.ndarray) -> np.ndarray:
        return self.network(batch)


def load_stem(checkpoints_df: DataFrame, name: str = "pretrained") -> Grader:
    """Load only the stem from a checkpoint, ignoring any head."""
    return Grader(load_checkpoint(checkpoints_df, name, STEM_FEATURES.shapes()))


def load_graders(checkpoints_df: DataFrame, names: Sequence[str]) -> list[Grader]:
    """Load all the named graders, or raise ``CheckpointError``."""
    grader_weights = load_checkpoints(
        checkpoints_df,
        names,
        GRADER_SHAPES | _NORMALISATION_SHAPES,
        optional=_NORMALISATION_SHAPES,
    )
    return [Grader(weights) for weights in grader_weights]


def load_grader(checkpoints_df: DataFrame, name: str = "best") -> Grader:
    """Load one grader, or raise ``CheckpointError``."""
    return load_graders(checkpoints_df, [name])[0]


def reload_grader(spark: SparkSession, path: str) -> Grader:
    """Load a grader with any number of classes from a training job's output path or a version directory."""
    version = get_committed_version(spark, path) or get_latest_version(spark, path)
    weights = reload_checkpoint(spark, version.folder if version else path)
    return Grader(weights, version.facts.get("class_names", GRADE_NAMES))


def open_grader(
    spark: SparkSession,
    path: str,
    name: str = "best",
    architecture: str = "stem",
    image_size: int = IMAGE_SIZE,
) -> Grader | NetworkGrader:
    """Load an ``.onnx`` file, a stem-and-head checkpoint, or a checkpoint of any ``build_network`` architecture.

    For a head trained on ``convnet_trunk`` or on an ``.onnx`` file, pass that name or path as ``architecture``.
    """
    if path.endswith(".onnx"):
        return NetworkGrader(OnnxNetwork(read_bytes(spark, path)), image_size)
    if (is_onnx := architecture.endswith(".onnx")) or architecture == "convnet_trunk":
        trunk = open_trunk(spark, architecture if is_onnx else path, name, architecture)
        return NetworkGrader(
            trunk.with_head(reload_grader(spark, path).weights), image_size
        )
    checkpoints_df = open_checkpoints(spark, path)
    if architecture == "stem":
        return load_grader(checkpoints_df, name)
    network = build_network(architecture, image_size)
    return NetworkGrader(
        build_predictor(
            network, load_checkpoint(checkpoints_df, name, network.shapes())
        ),
        image_size,
    )


def score_with_graders(
    df: DataFrame, source: ImageSource, graders: Sequence[Grader]
) -> DataFrame:
    """Replace the images with ``logits_0``, ``logits_1``, ..., one array column per grader.

    Each image is decoded and resized once, and graders with the same frozen stem share one forward pass.
    """
    if any(grader.constants != graders[0].constants for grader in graders):
        raise ValueError(
            "graders that are scored together must normalise their input alike"
        )
    stem_keys = [
        b"".join(grader.weights[name].tobytes() for name in STEM_FEATURES.shapes())
        for grader in graders
    ]
    outputs, logits = {}, {}
    for index, grader in enumerate(graders):
        features_col = f"_features_{stem_keys.index(stem_keys[index])}"
        outputs.setdefault(features_col, grader.feature_output(features_col))
        logits[f"logits_{index}"] = when(
            isnotnull(features_col), head_logits(grader.weights, features_col)
        )
    features_df = transform_images(
        df, source, graders[0].input_steps(), list(outputs.values())
    )
    return features_df.withColumns(logits).drop(*outputs)


def mean_probabilities(logits_cols: Sequence[str], n_classes: int = N_GRADES) -> Column:
    """Average the class probabilities across models, rather than their logits or votes."""
    model_probabilities = array(*(softmax(name, n_classes) for name in logits_cols))
    return aggregate(
        model_probabilities,
        array_repeat(lit(0.0), n_classes),
        lambda acc, probs: zip_with(
            acc, probs, lambda total, prob: total + prob / len(logits_cols)
        ),
    )
