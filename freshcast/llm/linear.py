"""A small logistic regression for bounded training samples."""

from __future__ import annotations

import numpy as np


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train_linear(inputs: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton steps; the first input is the constant.

    A step is halved until it lowers the loss, so that separable rows do not drive the weights apart.
    """
    weights = np.zeros(inputs.shape[1])
    ridge = np.full(len(weights), penalty)
    ridge[0] = 1e-6

    def loss(weights: np.ndarray) -> float:
        odds = inputs @ weights
        return float((np.logaddexp(0, odds) - target * odds).sum() + (ridge * weights ** 2).sum() / 2)

    reached = loss(weights)
    for _ in range(rounds):
        p = logistic(inputs @ weights)
        curve = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, inputs.T @ (target - p) - ridge * weights)
        while (found := loss(weights + step)) > reached and np.abs(step).max() > 1e-9:
            step = step / 2
        if found >= reached:
            break
        weights, reached = weights + step, found
    return weights
