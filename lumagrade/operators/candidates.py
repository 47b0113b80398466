"""Candidate models trained on frozen ``features`` with a shared training loop.

Each model defines its weight initialisation, one epoch of training and batch inference. Feature whitening,
class balancing, evaluation, checkpointing, stopping and resuming are common to all models.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, expr, lit

from lumagrade.functions.scores import argmax, cross_entropy
from lumagrade.networks.layers import Shapes, Weights
from lumagrade.operators.descent import descend, whole_batch_rounds
from lumagrade.operators.epochs import Schedule, Scores
from lumagrade.operators.heads import to_list_array, init_head
from lumagrade.operators.metrics import accuracy
from lumagrade.operators.quasi_newton import minimise
from lumagrade.operators.sums import sum_over
from lumagrade.runtime import ship_package, task_count
from lumagrade.settings import N_GRADES

# The whitening matrix is saved with the model weights, so a reloaded model accepts raw features.
WHITENING_KEY = "input.whitening"

# Rows per block that MLlib's perceptron averages over, and the number of blocks that justifies a task's overhead.
_BLOCK_ROWS = 128
_BLOCKS_PER_TASK = 8
# Once samples x parameters reaches this value, NumPy's faster arithmetic outweighs the overhead of calling Python.
_NUMPY_THRESHOLD = 100_000_000
# Rows per chunk in a dense head, small enough to keep the hidden activations in the CPU cache.
_CACHED_ROWS = 64
# MLlib's default.
_TOLERANCE = 1e-6


class Epoch(NamedTuple):
    """One epoch's input. ``draws`` has ``n_draws`` balanced samples: ``position``, ``label``, whitened ``features``."""

    number: int
    draws: DataFrame
    n_draws: int
    schedule: Schedule


class CandidateModel(Protocol):
    """A model whose only state is its weights, so an interrupted run can resume from a checkpoint."""

    def initial_weights(self, n_features: int, n_classes: int, seed: int) -> Weights:
        """Return the weights to start training from."""

    def train(self, weights: Weights, epoch: Epoch) -> Weights:
        """Train on one epoch's samples, starting from ``weights``, and return the updated weights."""

    def logits(self, weights: Weights, features: np.ndarray) -> np.ndarray:
        """Return a row of logits for each row of whitened features. Runs on executors."""


@dataclass(frozen=True)
class LinearHead:
    """Softmax regression trained with mini-batch gradient descent."""

    def initial_weights(self, n_features: int, n_classes: int, seed: int) -> Weights:
        return init_head(n_features, n_classes)

    def train(self, weights: Weights, epoch: Epoch) -> Weights:
        train_df = epoch.draws.withColumn("model", lit(0))
        identity = np.eye(weights["fc.weight"].shape[1] + 1)
        rounds = whole_batch_rounds(epoch.n_draws, epoch.schedule)
        return descend(
            train_df,
            {0: weights},
            {0: identity},
            {0: rounds},
            epoch.schedule,
            epoch.number,
        ).heads[0]

    def logits(self, weights: Weights, features: np.ndarray) -> np.ndarray:
        return features @ weights["fc.weight"].T + weights["fc.bias"]


@dataclass(frozen=True)
class DenseHead:
    """A multilayer perceptron with sigmoid hidden layers. Each epoch warm-starts L-BFGS for up to ``iterations`` steps.

    Small epochs are fitted with MLlib. Large ones take the same steps, with gradients computed in NumPy on executors.
    """

    hidden_units: tuple[int, ...] = (1000,)
    iterations: int = 6

    def initial_weights(self, n_features: int, n_classes: int, seed: int) -> Weights:
        rng, weights = np.random.default_rng(seed), {}
        for layer, (n_in, n_out) in zip(
            self._layers, pairwise([n_features, *self.hidden_units, n_classes])
        ):
            std = 0 if layer == self._layers[-1] else 2 / np.sqrt(n_in)
            weights[f"{layer}.weight"] = rng.normal(0, std, (n_out, n_in))
            weights[f"{layer}.bias"] = rng.normal(0, std, n_out)
        return weights

    def train(self, weights: Weights, epoch: Epoch) -> Weights:
        # MLlib flattens all layers into one vector: each matrix in column-major order, followed by its bias.
        shapes = {name: weights[name].shape for name in self._names}
        initial_params = np.concatenate(
            [weights[name].ravel("F") for name in shapes], dtype=float
        )
        fit = (
            self._fit_by_sums
            if epoch.n_draws * len(initial_params) >= _NUMPY_THRESHOLD
            else self._fit_by_mllib
        )
        return _unflatten_weights(fit(initial_params, shapes, epoch), shapes)

    def logits(self, weights: Weights, features: np.ndarray) -> np.ndarray:
        chunks = np.split(features, range(_CACHED_ROWS, len(features), _CACHED_ROWS))
        weights = {
            name: np.asarray(weights[name], np.result_type(weights[name], features))
            for name in self._names
        }
        return np.concatenate([self._outputs(weights, chunk)[-1] for chunk in chunks])

    def _fit_by_mllib(
        self, initial_params: np.ndarray, shapes: Shapes, epoch: Epoch
    ) -> np.ndarray:
        classifier = MultilayerPerceptronClassifier(
            layers=[
                shapes[self._names[0]][1],
                *self.hidden_units,
                *shapes[self._names[-1]],
            ],
            initialWeights=Vectors.dense(initial_params),
            maxIter=self.iterations,
            blockSize=_BLOCK_ROWS,
        )
        features_col = array_to_vector(col("features")).alias("features")
        return classifier.fit(
            _repartition_by_block(epoch).select("label", features_col)
        ).weights.toArray()

    def _fit_by_sums(
        self, initial_params: np.ndarray, shapes: Shapes, epoch: Epoch
    ) -> np.ndarray:
        # Weight all blocks equally, including a partial last block, to match MLlib.
        n_blocks = math.ceil(epoch.n_draws / _BLOCK_ROWS)
        block_size = expr(
            f"least({_BLOCK_ROWS}, {epoch.n_draws} - position div {_BLOCK_ROWS} * {_BLOCK_ROWS})"
        )
        df = (
            _repartition_by_block(epoch)
            .select("label", "features", (1 / block_size / n_blocks).alias("share"))
            .persist()
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            totals = sum_over(
                df,
                partial(self._losses, _unflatten_weights(params, shapes)),
                most_fetched=1,
            )
            return totals[0], totals[1:]

        def has_converged(loss: float, gradient: np.ndarray) -> bool:
            return np.linalg.norm(gradient) <= max(_TOLERANCE * loss, 1e-8)

        try:
            return minimise(objective, initial_params, self.iterations, has_converged)[
                0
            ]
        finally:
            df.unpersist()

    def _losses(self, weights: Weights, batch: pa.RecordBatch) -> np.ndarray:
        """Return the cross-entropy weighted by ``share``, then its gradient in MLlib's layout. Runs on executors."""
        features = _to_matrix(batch["features"])
        labels = batch["label"].to_numpy()
        row_weights = batch["share"].to_numpy()
        loss = 0.0
        gradients = {
            name: np.zeros(tensor.shape[::-1]) for name, tensor in weights.items()
        }
        for start in range(0, len(batch), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            *layer_inputs, logits = features[chunk], *self._outputs(
                weights, features[chunk]
            )
            log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
            is_target = labels[chunk, None] == np.arange(logits.shape[1])
            loss -= row_weights[chunk] @ log_probs[is_target]
            deltas = row_weights[chunk, None] * (np.exp(log_probs) - is_target)
            for layer, layer_input in zip(
                reversed(self._layers), reversed(layer_inputs)
            ):
                gradients[f"{layer}.weight"] += layer_input.T @ deltas
                gradients[f"{layer}.bias"] += deltas.sum(axis=0)
                if layer_input is not layer_inputs[0]:
                    deltas = deltas @ weights[f"{layer}.weight"]
                    deltas *= layer_input
                    deltas *= np.subtract(1, layer_input, out=layer_input)
        return np.concatenate(
            [[loss], *(gradient.ravel() for gradient in gradients.values())]
        )

    def _outputs(self, weights: Weights, features: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return each layer's output: the hidden activations, then the logits."""
        outputs = []
        for layer in self._layers:
            features = features @ weights[f"{layer}.weight"].T
            features += weights[f"{layer}.bias"]
            outputs.append(features)
            if len(outputs) <= len(self.hidden_units):
                with np.errstate(over="ignore"):
                    np.exp(np.negative(features, out=features), out=features)
                np.divide(1, np.add(1, features, out=features), out=features)
        return outputs

    @property
    def _names(self) -> list[str]:
        return [
            f"{layer}.{suffix}"
            for layer in self._layers
            for suffix in ("weight", "bias")
        ]

    @property
    def _layers(self) -> list[str]:
        return [
            f"fc{layer_number}" for layer_number in range(1, len(self.hidden_units) + 2)
        ]


@dataclass(frozen=True)
class TrainedModel:
    """A model paired with its weights from one epoch."""

    model: CandidateModel
    weights: Weights

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return a row of logits for each row of raw features from the frozen network. Runs on executors."""
        return self.model.logits(
            self.weights, _whiten(features, self.weights[WHITENING_KEY])
        )

    def grade(self, df: DataFrame) -> DataFrame:
        """Replace the frozen network's raw ``features`` with ``logits`` and ``prediction`` columns."""

        @arrow_udf("array<double>")
        def predict_logits(features: pa.Array) -> pa.Array:
            return to_list_array(self.logits(_to_matrix(features)))

        ship_package(df.sparkSession)
        return (
            df.withColumn("logits", predict_logits("features"))
            .withColumn("prediction", argmax("logits"))
            .drop("features")
        )


@dataclass(frozen=True)
class Ensemble:
    """A soft-voting ensemble of trained models of type ``name``, for example one per fold."""

    name: str
    members: Sequence[TrainedModel]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log of the members' mean probabilities for each row of features. Runs on executors."""
        logits = np.stack([member.logits(features) for member in self.members])
        return np.logaddexp.reduce(
            logits - np.logaddexp.reduce(logits, axis=2, keepdims=True)
        ) - np.log(len(logits))


@dataclass(frozen=True)
class CandidateTrainer:
    """Adapter that lets ``run_epochs`` train a ``CandidateModel``.

    ``draws`` has ``n_draws`` rows of ``position``, ``label`` and ``features`` for each ``epoch``. Training loss
    and accuracy are computed on the epoch's samples using the end-of-epoch weights.
    """

    model: CandidateModel
    draws: DataFrame
    n_draws: int
    validation: DataFrame
    whitening: np.ndarray
    schedule: Schedule
    n_classes: int = N_GRADES

    def initial_weights(self) -> Weights:
        weights = self.model.initial_weights(
            len(self.whitening) - 1, self.n_classes, self.schedule.seed
        )
        return _to_checkpoint_precision(weights | {WHITENING_KEY: self.whitening})

    def train(self, weights: Weights, epoch: int) -> tuple[Weights, Scores]:
        whitening = weights[WHITENING_KEY]

        @arrow_udf("array<double>")
        def whiten(features: pa.Array) -> pa.Array:
            return to_list_array(_whiten(_to_matrix(features), whitening))

        ship_package(self.draws.sparkSession)
        samples_df = self.draws.filter(col("epoch") == epoch).select(
            "position", "label", "features"
        )
        epoch_data = Epoch(
            epoch,
            samples_df.withColumn("features", whiten("features")),
            self.n_draws,
            self.schedule,
        )
        updated_weights = _to_checkpoint_precision(
            weights | self.model.train(weights, epoch_data)
        )
        return updated_weights, self._scores(samples_df, updated_weights)

    def validate(self, weights: Weights) -> Scores:
        return self._scores(self.validation, weights)

    def _scores(self, df: DataFrame, weights: Weights) -> Scores:
        scored_df = TrainedModel(self.model, weights).grade(df)
        return Scores(
            *scored_df.agg(
                avg(cross_entropy("logits", "label", self.n_classes)), accuracy("label")
            ).first()
        )


def _repartition_by_block(epoch: Epoch) -> DataFrame:
    """Repartition an epoch's samples across cores. They are compute-heavy but small, so a scan yields one partition.

    Blocks are never split across partitions, so the gradient does not depend on the partition count.
    """
    n_tasks = min(
        task_count(epoch.draws.sparkSession),
        math.ceil(epoch.n_draws / (_BLOCK_ROWS * _BLOCKS_PER_TASK)),
    )
    if n_tasks <= 1:
        return epoch.draws
    partition_id = expr(f"int(position div {_BLOCK_ROWS} % {n_tasks})")
    return epoch.draws.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "position"
    )


def _unflatten_weights(vector: np.ndarray, shapes: Shapes) -> Weights:
    chunks = np.split(
        vector, np.cumsum([math.prod(shape) for shape in shapes.values()])
    )
    return {
        name: chunk.reshape(shape, order="F")
        for (name, shape), chunk in zip(shapes.items(), chunks)
    }


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def _whiten(features: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    return features.astype(np.float64) @ whitening[:-1, :-1] + whitening[-1, :-1]


def _to_checkpoint_precision(weights: Weights) -> Weights:
    """Cast to float32, as checkpoints do, so uninterrupted and resumed runs continue from identical weights."""
    return {
        name: np.ascontiguousarray(tensor, np.float32)
        for name, tensor in weights.items()
    }
