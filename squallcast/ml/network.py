"""A small ReLU neural network, trained on the full dataset with distributed parameter averaging.

MLlib's perceptron has only sigmoid hidden units, no regularization and no early stopping. Here each task trains the
same weights on its own partition, and a shuffle averages the results for the next pass (McDonald, Hall and Mann, 2010).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squallcast.ml.arrays import Batches, sum_over_tasks, to_matrix, to_probability
from squallcast.ml.examples import SEED

HIDDEN_UNITS = (64, 32)

# Hold out every tenth row for validation. Stop early once ten epochs barely improve the validation error.
_VALIDATION_ROW_INTERVAL = 10
_EPOCHS_PER_CHECK = 10
_MIN_IMPROVEMENT = 1e-4

# Mini-batch size and Adam's first- and second-moment decay rates (Kingma and Ba, 2015).
_MINI_BATCH_SIZE = 200
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class NeuralNetwork:
    """Network architecture and training hyperparameters.

    ``sizes`` lists the layer sizes from the input to the single output. Weights are stored separately as a flat vector.
    """

    sizes: tuple[int, ...]
    penalty: float = 0.001
    learning_rate: float = 0.001
    max_epochs: int = 500

    def margins(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return the log odds of class 1 for each row."""
        return self._forward(self._layers(weights), x)[-1][:, 0]

    def fit(
        self, train_df: DataFrame, means: Sequence[float], deviations: Sequence[float]
    ) -> np.ndarray:
        """Fit the weights to labels ``y`` and features ``x``, standardized with ``means`` and ``deviations``.

        The input must be materialized in random order, with partitions that fit in task memory. Each pass runs ten epochs.
        """
        rng = np.random.default_rng(SEED)
        layers = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) * math.sqrt(6 / (n_in + n_out))
            for n_in, n_out in pairwise(self.sizes)
        ]
        best_weights = np.concatenate(layers)
        best_error = math.inf
        # The weights and Adam's two moment estimates are averaged together and carried over to the next pass.
        state = np.stack([best_weights, 0 * best_weights, 0 * best_weights])
        # Only validation rows send their vectors for evaluation. The id's low 33 bits are the row index in its partition.
        is_validation = (
            F.monotonically_increasing_id() % 2**33 % _VALIDATION_ROW_INTERVAL == 0
        )
        validation_df = train_df.withColumn("x", F.when(is_validation, F.col("x")))
        for completed_epochs in range(0, self.max_epochs + 1, _EPOCHS_PER_CHECK):
            if completed_epochs:
                train_fn = partial(
                    self._train, state, completed_epochs - _EPOCHS_PER_CHECK
                )
                state = _average_over_partitions(
                    train_df, means, deviations, train_fn
                ).reshape(3, -1)
            (error,) = _average_over_partitions(
                validation_df, means, deviations, partial(self._error, state[0])
            )
            if not error < best_error - _MIN_IMPROVEMENT:
                break
            best_weights, best_error = state[0], error
        return best_weights

    def _error(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> float:
        return np.mean((to_probability(self.margins(weights, x)) - y) ** 2)

    def _train(
        self, state: np.ndarray, completed_epochs: int, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng([SEED, completed_epochs])
        train_indices = np.flatnonzero(np.arange(len(y)) % _VALIDATION_ROW_INTERVAL)
        permutations = (
            rng.permutation(train_indices) for _ in range(_EPOCHS_PER_CHECK)
        )
        batch_starts = range(0, len(train_indices), _MINI_BATCH_SIZE)
        mini_batches = (
            permutation[start : start + _MINI_BATCH_SIZE]
            for permutation in permutations
            for start in batch_starts
        )
        weights, first_moment, second_moment = state
        for step, batch_indices in enumerate(
            mini_batches, completed_epochs * len(batch_starts) + 1
        ):
            gradient = self._gradient(weights, x[batch_indices], y[batch_indices])
            first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
            second_moment = (
                _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
            )
            step_size = (
                self.learning_rate
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            weights = weights - step_size * first_moment / (
                np.sqrt(second_moment) + 1e-8
            )
        return weights, first_moment, second_moment

    def _gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean log loss plus the L2 penalty. Biases are not regularized."""
        layers = self._layers(weights)
        gradient = np.empty_like(weights)
        *inputs, margins = self._forward(layers, x)
        delta = to_probability(margins) - y[:, None]
        for layer, layer_grad, layer_input in zip(
            layers[::-1], self._layers(gradient)[::-1], inputs[::-1]
        ):
            layer_grad[0], layer_grad[1:] = (
                delta.sum(axis=0),
                layer_input.T @ delta + self.penalty * layer[1:],
            )
            if layer_input is not x:
                delta = delta @ layer[1:].T * (layer_input > 0)
        return gradient / len(y)

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Return views of the flat weights, one matrix per layer with the biases in the first row."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.sizes):
            layers.append(
                weights[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
            )
            start += layers[-1].size
        return layers

    @staticmethod
    def _forward(layers: list[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
        """Run the forward pass and return each layer's input, followed by the network output."""
        activations = [x]
        for layer in layers:
            pre_activation = activations[-1] @ layer[1:] + layer[0]
            activations.append(
                pre_activation if layer is layers[-1] else np.maximum(pre_activation, 0)
            )
        return activations


def _average_over_partitions(
    df: DataFrame,
    means: Sequence[float],
    deviations: Sequence[float],
    partition_fn: Callable,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's non-null rows and average the results, weighted by partition size."""

    def compute_weighted_result(batches: Batches) -> dict[int, np.ndarray]:
        if not (record_batches := list(batches)):
            return {}
        table = pa.Table.from_batches(record_batches)
        non_null_table = table.drop_null()
        x = ((to_matrix(non_null_table["x"]) - means) / deviations).astype(np.float32)
        return {
            0: len(table)
            * np.r_[1, np.ravel(partition_fn(x, non_null_table["y"].to_numpy()))]
        }

    (totals,) = sum_over_tasks(df, compute_weighted_result).values()
    # Round to single precision to mask differences caused by the nondeterministic summation order across tasks.
    return (totals[1:] / totals[0]).astype(np.float32).astype(float)
