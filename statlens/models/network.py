"""Small feed-forward networks: scoring as column expressions, and gradients summed over a table.

MLlib's perceptron has only sigmoid layers and its own solvers, and does not expose gradients.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, greatest, tanh, when

from statlens.functions.columns import ColumnLike
from statlens.functions.losses import PROBABILITY_FLOOR
from statlens.functions.numeric import added, logistic, weighted_sum

LEAKY_RELU_SLOPE = 0.01


@dataclass(frozen=True)
class Activation:
    """A function of a unit's weighted sum, for matrices and for columns, and its slope given its own value."""

    of_matrix: Callable[[np.ndarray], np.ndarray]
    of_column: Callable[[Column], Column]
    slope: Callable[[np.ndarray], np.ndarray | float]


ACTIVATIONS = {
    "relu": Activation(
        lambda z: np.maximum(z, 0),
        lambda z: when(z < 0, 0.0).otherwise(z),
        lambda a: a > 0,
    ),
    "leaky_relu": Activation(
        lambda z: np.maximum(z, LEAKY_RELU_SLOPE * z),
        lambda z: greatest(z, z * LEAKY_RELU_SLOPE),
        lambda a: np.where(a > 0, 1, LEAKY_RELU_SLOPE),
    ),
    "sigmoid": Activation(
        lambda z: np.exp(-np.logaddexp(0, -z)), logistic, lambda a: a * (1 - a)
    ),
    "tanh": Activation(np.tanh, tanh, lambda a: 1 - a * a),
    "linear": Activation(lambda z: z, lambda z: z, lambda a: 1.0),
}

# The output activations that each loss can be trained with.
OUTPUT_ACTIVATIONS_BY_LOSS = {
    "binary_cross_entropy": {"sigmoid"},
    "cross_entropy": {"softmax"},
    "squared_error": {"linear", "sigmoid"},
}

_INITIALIZERS = {
    "xavier": lambda random, shape: random.uniform(-1, 1, shape)
    * np.sqrt(6 / sum(shape)),
    "he": lambda random, shape: random.standard_normal(shape) * np.sqrt(2 / shape[0]),
    "shifted_normal": lambda random, shape: random.standard_normal(shape) - 0.5,
}


def apply_activation(name: str, sums: Sequence[Column]) -> list[Column]:
    """Apply an activation, or 'softmax', to the weighted sums of a layer."""
    if name != "softmax":
        return [ACTIVATIONS[name].of_column(value) for value in sums]
    return [1.0 / added(exp(other - own) for other in sums) for own in sums]


@dataclass(frozen=True, eq=False)
class Network:
    """Layer sizes, activations, and all weights and biases as one vector, which is what optimisers work on."""

    sizes: tuple[int, ...]
    parameters: np.ndarray
    hidden: str = "relu"
    output: str = "sigmoid"

    def __post_init__(self):
        if self.hidden not in ACTIVATIONS or self.output not in (
            "sigmoid",
            "softmax",
            "linear",
        ):
            raise ValueError(
                f"unknown activation among {self.hidden!r} and {self.output!r}"
            )

    @classmethod
    def from_layers(
        cls, layers: Sequence[tuple], hidden: str = "relu", output: str = "sigmoid"
    ) -> Network:
        """From ``(weights, biases)`` per layer. Weights have a row per input; a single bias stands for all."""
        blocks = [
            np.vstack([weights, np.broadcast_to(biases, np.shape(weights)[1])])
            for weights, biases in layers
        ]
        sizes = (len(blocks[0]) - 1, *[block.shape[1] for block in blocks])
        return cls(
            sizes,
            np.concatenate([block.ravel() for block in blocks]).astype(float),
            hidden,
            output,
        )

    @classmethod
    def random(
        cls,
        sizes: Sequence[int],
        start: str,
        seed: int,
        hidden: str = "relu",
        output: str = "sigmoid",
    ) -> Network:
        """With 'xavier', 'he' or 'shifted_normal' start weights and zero biases."""
        if start not in _INITIALIZERS:
            raise ValueError(f"start must be one of {', '.join(_INITIALIZERS)}")
        random = np.random.default_rng(seed)
        return cls.from_layers(
            [(_INITIALIZERS[start](random, shape), 0.0) for shape in pairwise(sizes)],
            hidden,
            output,
        )

    def with_parameters(self, parameters: np.ndarray) -> Network:
        """The same shape with other values. A gradient can be read by layer this way too."""
        return replace(self, parameters=parameters)

    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """``(weights, biases)`` per layer."""
        found, start = [], 0
        for inputs, units in pairwise(self.sizes):
            block = self.parameters[start : start + (inputs + 1) * units].reshape(
                inputs + 1, units
            )
            found.append((block[:-1], block[-1]))
            start += block.size
        return found

    def named_weights(self) -> dict[str, list]:
        """``w1``, ``b1``, ``w2`` and so on as lists."""
        layers = enumerate(self.layers(), start=1)
        return {
            f"{kind}{number}": values.tolist()
            for number, layer in layers
            for kind, values in zip("wb", layer)
        }

    def forward(self, inputs: np.ndarray) -> list[np.ndarray]:
        """The values of every layer, inputs first, each with one row per unit."""
        values, layers = [inputs], self.layers()
        for (weights, biases), name in zip(
            layers, [self.hidden] * (len(layers) - 1) + [self.output]
        ):
            sums = weights.T @ values[-1] + biases[:, None]
            if name == "softmax":
                powers = np.exp(sums - sums.max(axis=0))
                values.append(powers / powers.sum(axis=0))
            else:
                values.append(ACTIVATIONS[name].of_matrix(sums))
        return values

    def _errors(
        self, values: list[np.ndarray], error: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each layer's inputs and the derivative by its weighted sums, from the first layer on."""
        found = []
        for (weights, _), inputs in zip(self.layers()[::-1], values[-2::-1]):
            found.insert(0, (inputs, error))
            if inputs is not values[0]:
                error = (weights @ error) * ACTIVATIONS[self.hidden].slope(inputs)
        return found

    def backward(self, values: list[np.ndarray], error: np.ndarray) -> np.ndarray:
        """The summed gradient of the parameters, given the loss's derivative by the output layer's weighted sums."""
        layers = self._errors(values, error)
        return np.concatenate(
            [
                part
                for inputs, own in layers
                for part in ((inputs @ own.T).ravel(), own.sum(axis=1))
            ]
        )

    def jacobian(self, values: list[np.ndarray], error: np.ndarray) -> np.ndarray:
        """The terms that :meth:`backward` sums, one row per case."""
        layers = self._errors(values, error)
        return np.vstack(
            [part for inputs, own in layers for part in (*(inputs[:, None] * own), own)]
        ).T

    def check_loss(self, loss: str) -> None:
        """Raise ``ValueError`` unless the loss suits the output activation."""
        if self.output not in OUTPUT_ACTIVATIONS_BY_LOSS.get(loss, ()):
            raise ValueError(f"the loss {loss!r} does not suit a {self.output} output")

    def measure(
        self, loss: str, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[int, float, int, np.ndarray]:
        """The number of rows, and their summed loss, correct predictions and gradient."""
        values = self.forward(inputs)
        outputs = values[-1]
        single = len(outputs) == 1
        wanted = labels[None] if single else labels == np.arange(len(outputs))[:, None]
        error = outputs - wanted
        if loss == "squared_error":
            total = np.square(error).sum()
            error = 2 * error * ACTIVATIONS[self.output].slope(outputs)
        else:
            granted = (
                outputs[wanted == 1]
                if loss == "cross_entropy"
                else np.where(wanted, outputs, 1 - outputs)
            )
            total = -np.log(np.maximum(granted, PROBABILITY_FLOOR)).sum()
        predicted = outputs[0] >= 0.5 if single else outputs.argmax(axis=0)
        return (
            len(labels),
            float(total),
            int((predicted == labels).sum()),
            self.backward(values, error),
        )

    def trace(self, df: DataFrame, inputs: Sequence[ColumnLike]) -> DataFrame:
        """Add each layer's weighted sums ``in_<layer>`` and values ``out_<layer>`` as arrays, computed in the JVM."""
        layers = self.layers()
        for number, (weights, biases) in enumerate(layers, start=1):
            units = [f"_unit_{number}_{index}" for index in range(len(biases))]
            df = df.withColumns(
                {
                    unit: weighted_sum(inputs, own, bias)
                    for unit, own, bias in zip(units, weights.T, biases)
                }
            )
            values = apply_activation(
                self.output if number == len(layers) else self.hidden,
                [col(unit) for unit in units],
            )
            df = df.withColumns(
                {f"in_{number}": array(*units), f"out_{number}": array(*values)}
            ).drop(*units)
            inputs = [col(f"out_{number}")[index] for index in range(len(units))]
        return df
