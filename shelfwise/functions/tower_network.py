"""The arithmetic of the two towers on one batch of rows.

A tower passes an entity's features through two layers, appends the result to its id embedding, applies a
third layer and scales the output to unit length.
"""

from __future__ import annotations

import math

import numpy as np

from shelfwise.functions.arrays import unit_rows

HIDDEN_UNITS = 32
# How strongly the third layer passes on the features at the start, beside the id embedding.
FEATURE_GAIN = 0.1
FEATURE_COUNTS = {"customer": 5, "article": 4}

Layers = list[tuple[np.ndarray, np.ndarray]]


def layer_shapes(width: int) -> dict[str, list[tuple[int, int]]]:
    """Each tower's (units, inputs) per layer, for embeddings of ``width`` values."""
    upper = [(width, HIDDEN_UNITS), (width, 2 * width)]
    return {tower: [(HIDDEN_UNITS, n), *upper] for tower, n in FEATURE_COUNTS.items()}


def dense_rows(width: int) -> int:
    """How many rows of ``width`` values all layers and, in the last place, the temperature fill."""
    n_weights = sum(
        units * (inputs + 1)
        for shapes in layer_shapes(width).values()
        for units, inputs in shapes
    )
    return math.ceil((n_weights + 1) / width)


def layer_views(dense: np.ndarray) -> dict[str, Layers]:
    """Each tower's (weights, biases) per layer, as views into the matrix of dense parameters."""
    rest, towers = dense.reshape(-1), {}
    for tower, shapes in layer_shapes(dense.shape[1]).items():
        for units, inputs in shapes:
            weights, biases, rest = np.split(
                rest, [units * inputs, units * (inputs + 1)]
            )
            towers.setdefault(tower, []).append(
                (weights.reshape(units, inputs), biases)
            )
    return towers


def initial_dense(width: int, temperature: float, seed: int) -> np.ndarray:
    """A random first layer under two that just pass the id embedding on, and zero biases.

    Id embeddings then learn from their first step, without waiting for the shared layers to undo a random start.
    """
    random = np.random.default_rng(seed)
    dense = np.zeros((dense_rows(width), width), np.float32)
    for (first, _), _, (third, _) in layer_views(dense).values():
        first[:] = random.uniform(-1, 1, first.shape) / math.sqrt(first.shape[1])
        third[:] = np.hstack([np.eye(width), FEATURE_GAIN * np.eye(width)])
    dense[-1, -1] = temperature
    return dense


def activations(
    layers: Layers, ids: np.ndarray, features: np.ndarray, keep=1
) -> list[np.ndarray]:
    """The input of each layer, then the unscaled output. ``keep`` is the dropout mask."""
    (w1, b1), (w2, b2), (w3, b3) = layers
    hidden = np.maximum(features @ w1.T + b1, 0) * keep
    joined = np.hstack([ids, hidden @ w2.T + b2])
    return [features, hidden, joined, joined @ w3.T + b3]


def loss_and_gradients(dense: np.ndarray, batch: dict[str, tuple]):
    """In-batch softmax loss of matching rows, with its gradients for ``dense`` and each tower's id embeddings.

    ``batch`` maps each tower to its (id embeddings, features, dropout mask).
    """
    layers = layer_views(dense)
    temperature = dense[-1, -1]
    passes = {
        tower: activations(layers[tower], *inputs) for tower, inputs in batch.items()
    }
    customers = unit_rows(passes["customer"][-1])
    articles = unit_rows(passes["article"][-1])

    logits = (customers / abs(temperature)) @ articles.T
    logits -= logits.max(axis=1, keepdims=True)
    error = np.exp(logits)
    totals = error.sum(axis=1, keepdims=True)
    loss = np.mean(np.log(totals[:, 0]) - logits.diagonal())
    error /= totals
    error[np.diag_indices(len(error))] -= 1
    scale = 1 / (len(error) * abs(temperature))
    pulls = {
        "customer": (customers, error @ articles * scale),
        "article": (articles, error.T @ customers * scale),
    }

    dense_gradient = np.zeros_like(dense)
    id_gradients = {}
    dense_gradient[-1, -1] = -np.vdot(*pulls["customer"]) / temperature
    for tower, gradient_layers in layer_views(dense_gradient).items():
        (unit, pull), (features, hidden, joined, output) = pulls[tower], passes[tower]
        length = np.maximum(np.linalg.norm(output, axis=1, keepdims=True), 1e-12)
        at_third = (pull - unit * (pull * unit).sum(axis=1, keepdims=True)) / length
        id_gradients[tower], at_second = np.hsplit(at_third @ layers[tower][2][0], 2)
        at_first = (at_second @ layers[tower][1][0]) * batch[tower][2] * (hidden > 0)
        steps = zip(
            gradient_layers, (at_first, at_second, at_third), (features, hidden, joined)
        )
        for (weights, biases), at_output, layer_input in steps:
            weights[:], biases[:] = at_output.T @ layer_input, at_output.sum(axis=0)
    return float(loss), dense_gradient, id_gradients


class Adam:
    """Adam (Kingma and Ba, 2015) on the rows of a matrix. Only rows that have a gradient take a step.

    A row of ``state`` holds its values, their two moving averages and its number of steps, and is updated in place.
    """

    def __init__(self, state: np.ndarray, learning_rate: float, weight_decay: float):
        self.state = state
        self.learning_rate = learning_rate
        self.weight_decay = weight_decay
        self.values, self.mean, self.square = np.hsplit(state[:, :-1], 3)
        self.steps = state[:, -1:]

    @staticmethod
    def initial_state(values: np.ndarray) -> np.ndarray:
        """The state of rows that have not taken a step."""
        return np.pad(values, [(0, 0), (0, 2 * values.shape[1] + 1)])

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Update ``values`` in place; gradients of a repeated row add up."""
        order = np.argsort(rows, kind="stable")
        rows, starts = np.unique(rows[order], return_index=True)
        gradients = (
            np.add.reduceat(gradients[order], starts)
            + self.weight_decay * self.values[rows]
        )
        steps = self.steps[rows] = self.steps[rows] + 1
        mean = self.mean[rows] = 0.9 * self.mean[rows] + 0.1 * gradients
        square = self.square[rows] = 0.999 * self.square[rows] + 0.001 * gradients**2
        spread = np.sqrt(square / (1 - 0.999**steps)) + 1e-8
        self.values[rows] -= self.learning_rate / (1 - 0.9**steps) * mean / spread
