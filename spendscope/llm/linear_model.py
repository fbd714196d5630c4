"""Multinomial logistic regression on sparse rows, trained with FTRL-proximal.

Follow-the-regularised-leader keeps, per weight, a running gradient sum and a
sum of squares; the weight itself follows in closed form from both and from the
elastic-net penalty, which leaves weights without evidence at exactly zero.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Row = tuple[np.ndarray, np.ndarray]  # feature numbers without repeats, their values


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(rows: Sequence[Row], labels: np.ndarray, features: int, classes: int, *,
        rate: float = 0.5, l1: float = 0.1, l2: float = 0.1, epochs: int = 3,
        seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights (features x classes) and one bias per class. The bias is not penalised."""
    z, squares = np.zeros((2, features + 1, classes))
    one = np.ones(1)

    def weights(at) -> np.ndarray:
        least = np.where(np.asarray(at) == features, 0.0, l1)[:, None]
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - least, 0)
        return -pull / ((1 + np.sqrt(squares[at])) / rate + l2)

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            at = np.append(rows[i][0], features)
            x = np.concatenate([rows[i][1], one])
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            more = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(more) - np.sqrt(squares[at])) / rate * w
            squares[at] = more
    final = weights(np.arange(features + 1))
    return final[:-1], final[-1]


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest; 1 without rows."""
    if not len(labels):
        return 1.0
    options = np.geomspace(0.05, 20, 121)
    loss = [-np.log(np.maximum(softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean()
            for t in options]
    return float(options[int(np.argmin(loss))])
