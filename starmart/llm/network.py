"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 3_000
_BATCH_ROWS = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.001
# A group lasso on each input's weights suppresses features that would overfit a small sample.
_INPUT_PENALTY = 0.005
# Hold out every fifth example from training to fit the temperature.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 4, 8, 101)


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, seed: int = 0) -> "Network":
        """Train deterministically on examples that are already shuffled.

        If fewer than two classes are present, the network predicts a constant probability given by
        Laplace's rule of succession (0.5 when there are no examples).
        """
        n_features = features.shape[1]
        if len(np.unique(labels)) < 2:
            odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
            weights = (
                np.zeros((n_features, 1)),
                np.zeros(1),
                np.zeros(1),
                np.log([odds]),
            )
            return cls(np.zeros(n_features), np.ones(n_features), weights)

        centre = features.mean(axis=0)
        scale = features.std(axis=0) + 1e-6
        is_held_out = np.arange(1, len(labels) + 1) % _CALIBRATION_STRIDE == 0
        inputs = (features[~is_held_out] - centre) / scale
        network = cls(centre, scale, _train(inputs, labels[~is_held_out], seed))
        logits = network.logits(features[is_held_out])
        return replace(
            network, temperature=fit_temperature(logits, labels[is_held_out])
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1."""
        return _forward(self.weights, (features - self.centre) / self.scale)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises the negative log likelihood (Guo et al., 2017).

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, perfectly separated
    sample.
    """
    if not len(labels):
        return 1.0
    margins = np.where(labels == 1, logits, -logits)
    smoothing = 1 / (len(labels) + 2)
    losses = [
        (np.logaddexp(0, -margins / t) + smoothing * margins / t).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _forward(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = weights
    hidden = np.maximum(inputs @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2


def _compute_gradients(
    weights: tuple[np.ndarray, ...], inputs: np.ndarray, labels: np.ndarray
) -> tuple:
    """Compute gradients of the mean cross-entropy plus weight decay and group lasso penalties."""
    w1, _, w2, _ = weights
    hidden, logits = _forward(weights, inputs)
    grad_logits = (_sigmoid(logits) - labels) / len(labels)
    grad_hidden = np.outer(grad_logits, w2) * (hidden > 0)
    shrinkage = _WEIGHT_DECAY + _INPUT_PENALTY / (
        np.linalg.norm(w1, axis=1)[:, None] + 1e-8
    )
    return (
        inputs.T @ grad_hidden + shrinkage * w1,
        grad_hidden.sum(axis=0),
        hidden.T @ grad_logits + _WEIGHT_DECAY * w2,
        grad_logits.sum(keepdims=True),
    )


def _train(inputs: np.ndarray, labels: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Train on random mini-batches with Adam (Kingma and Ba, 2015) and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    weights = (
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, _HIDDEN_UNITS**-0.5, _HIDDEN_UNITS),
        np.zeros(1),
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = _compute_gradients(
            weights, inputs[batch_indices], labels[batch_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, m, v, gradient in zip(
            weights, first_moments, second_moments, gradients
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return weights
