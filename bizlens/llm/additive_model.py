"""A generalised additive model with pairwise interactions, made of lookup tables.

Features are cut into bins.  Shallow trees are boosted in cycles, each on one
feature, and their outputs add up to one table of log-odds for that feature;
then trees on pairs of features fill two-way tables with what is left.  Scoring
looks up each table once and adds.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class AdditiveModel:
    """``edges`` of each feature's bins, its table, and the tables of feature pairs."""

    edges: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)], 1)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        b = self.bins(np.nan_to_num(x))
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[b[:, j]]
        for (i, j), table in self.pairs.items():
            total += table[b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins with gradient and weight sums."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g ** 2 / (left_h + 1) + right_g ** 2 / (right_h + 1) - g.sum() ** 2 / (h.sum() + 1)
    at = int(gain.argmax()) if len(gain) else 0
    return (float(gain[at]), at + 1) if len(gain) else (0.0, len(g))


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Outputs for each bin of a tree of the given depth."""
    gain, at = _cut(g, h) if depth else (0.0, 0)
    if gain <= 1e-6:
        return np.full(len(g), g.sum() / (h.sum() + 1))
    return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and outputs of one cut on the first feature, then one on the second in each half."""
    best = (-1.0, np.zeros_like(g))
    for at in range(1, len(g)):
        out, gain = np.empty_like(g), 0.0
        for half in (slice(None, at), slice(at, None)):
            gs, hs = g[half].sum(0), h[half].sum(0)
            out[half] = _tree(gs, hs, 1)
            gain += _cut(gs, hs)[0]
        if gain > best[0]:
            best = gain, out
    return best


def fit_additive_model(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 120,
                       pair_count: int = 6, pair_rounds: int = 30, rate: float = 0.15) -> AdditiveModel:
    """Fit to features ``x`` and labels ``y`` of 0 and 1; without rows the model gives 0.5."""
    x = np.nan_to_num(np.asarray(x, float))
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in x.T])
    b, size = model.bins(x), [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in size]
    positive = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = float(np.log(positive / (1 - positive)))
    if not len(y) or y.min() == y.max():
        return model
    total = np.full(len(y), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, n in enumerate(size):
            g, h = slopes()
            step = rate * _tree(np.bincount(b[:, j], g, n), np.bincount(b[:, j], h, n))
            model.tables[j] += step
            total += step[b[:, j]]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(b[:, i] * size[j] + b[:, j], values, size[i] * size[j]).reshape(size[i], size[j])

    g, h = slopes()
    gains = {(i, j): _pair_tree(grid(i, j, g), grid(i, j, h))[0] for i in range(len(size)) for j in range(i)}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pair_count]
    model.pairs = {pair: np.zeros((size[pair[0]], size[pair[1]])) for pair in chosen}
    for _ in range(pair_rounds):
        for i, j in chosen:
            g, h = slopes()
            step = rate * _pair_tree(grid(i, j, g), grid(i, j, h))[1]
            model.pairs[i, j] += step
            total += step[b[:, i], b[:, j]]
    return model
