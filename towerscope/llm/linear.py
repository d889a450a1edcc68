"""Linear scorers over hashed text features.

Features are 32-bit hashes with a value each, so no vocabulary is kept.  A scorer
is fitted on a bounded sample, on the features that tell the classes apart best,
and holds at most ``MAX_FEATURES`` weights: small enough to send to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_FEATURES = 768
_STEPS = 150


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Sample:
    """Hashed features of a bounded set of rows: row number, feature and value of each entry."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def of(cls, ids: list[np.ndarray], values: list[np.ndarray]) -> Sample:
        rows = np.repeat(np.arange(len(ids)), np.array([len(row) for row in ids], np.int64))
        return cls(rows, np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int64),
                   np.concatenate([*values, np.empty(0)]).astype(np.float32), len(ids))


@dataclass
class LinearScorer:
    """Weights of hashed features, of dense columns beside them, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray
    bias: float

    def score(self, sample: Sample, dense: np.ndarray | None = None) -> np.ndarray:
        """Probability of the positive class for each row of ``sample``."""
        total = np.full(sample.n_rows, self.bias)
        if len(self.features) and len(sample.features):
            at = np.minimum(np.searchsorted(self.features, sample.features), len(self.features) - 1)
            known = self.features[at] == sample.features
            total += np.bincount(sample.rows[known], sample.values[known] * self.weights[at[known]],
                                 minlength=sample.n_rows)
        if dense is not None and dense.shape[1]:
            total += dense @ self.dense_weights
        return sigmoid(total)


def fit(sample: Sample, target: np.ndarray, dense: np.ndarray | None = None, *,
        chosen: np.ndarray | None = None, penalty: float = 1e-4, least_evidence: float = 0.0) -> LinearScorer:
    """Logistic regression on soft labels ``target`` between 0 and 1.

    ``chosen`` restricts the rows learnt from.  Features whose share differs between the
    classes by less than ``least_evidence`` standard errors are left out.  Rows of the rarer class weigh more,
    so that both classes count alike.  With no rows the scorer answers 0.5.
    """
    chosen = np.ones(sample.n_rows, bool) if chosen is None else chosen
    dense = np.zeros((sample.n_rows, 0), np.float32) if dense is None else dense
    n, positive = int(chosen.sum()), float(target[chosen].sum())
    if n == 0:
        return LinearScorer(np.empty(0, np.int64), np.empty(0), np.zeros(dense.shape[1]), 0.0)
    weight = np.where(target > 0.5, n / (2 * max(positive, 1)), n / (2 * max(n - positive, 1)))[chosen]

    used = chosen[sample.rows]
    names, column = np.unique(sample.features[used], return_inverse=True)
    rows, values = sample.rows[used], sample.values[used]
    in_positive = np.bincount(column, values * target[rows], minlength=len(names)) / max(positive, 1)
    in_negative = np.bincount(column, values * (1 - target[rows]), minlength=len(names)) / max(n - positive, 1)
    spread = np.sqrt((in_positive + in_negative) / 2 + 1 / n)
    apart = np.abs(in_positive - in_negative)
    best = np.argsort(-apart / spread, kind="stable")[:MAX_FEATURES]
    error = spread * np.sqrt(1 / max(positive, 1) + 1 / max(n - positive, 1))
    best = np.sort(best[apart[best] >= least_evidence * error[best]])
    place = np.full(len(names), -1)
    place[best] = np.arange(len(best))
    kept = place[column] >= 0
    x = np.zeros((sample.n_rows, len(best) + dense.shape[1] + 1), np.float32)
    np.add.at(x, (rows[kept], place[column[kept]]), values[kept])
    x[:, len(best):-1] = dense
    x[:, -1] = 1
    x = x[chosen]
    scale = np.sqrt((x ** 2).mean(axis=0)) + 0.02
    x /= scale

    y, w, before = target[chosen], np.zeros(x.shape[1]), np.zeros(x.shape[1])
    direction = np.random.default_rng(0).normal(size=x.shape[1])
    for _ in range(8):  # the largest curvature gives the step that cannot overshoot
        direction = x.T @ (weight * (x @ (direction / np.linalg.norm(direction)))) / (4 * n)
    step = 0.9 / (np.linalg.norm(direction) + penalty)
    for i in range(_STEPS):  # accelerated gradient descent
        ahead = w + i / (i + 3) * (w - before)
        slope = x.T @ (weight * (sigmoid(x @ ahead) - y)) / n + penalty * ahead
        before, w = w, ahead - step * slope
    w = w / scale
    return LinearScorer(names[best], w[:len(best)], w[len(best):-1], float(w[-1]))
