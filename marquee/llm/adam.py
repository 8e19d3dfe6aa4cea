"""Adam optimizer for training the small models in this package."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 * (1 + np.tanh(logits / 2))


def minimize(
    initial_weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    num_steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay to zero. `gradient_fn` may be stochastic."""
    weights = {name: value.copy() for name, value in initial_weights.items()}
    first_moment = {
        name: np.zeros_like(value) for name, value in initial_weights.items()
    }
    second_moment = {
        name: np.zeros_like(value) for name, value in initial_weights.items()
    }
    for step in range(1, num_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.001 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
    return weights
