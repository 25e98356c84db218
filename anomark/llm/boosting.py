"""Small gradient-boosted trees in NumPy, kept as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
RIDGE = 1.0


@dataclass
class Trees:
    """Complete binary trees of one depth: node ``i`` has the children ``2 i + 1``
    and ``2 i + 2``; a row goes right where its feature exceeds the threshold."""

    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray
    value: np.ndarray  # trees x leaves
    start: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        inner, rows = self.feature.shape[1], np.arange(len(x))
        total = np.full(len(x), self.start)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def _best_splits(codes, node, g, h, nodes, low, high, monotone):
    """For each node of a level: gain, feature and bin of its best split, and both values."""
    best = np.zeros((nodes, 5))
    for f in range(codes.shape[1]):
        cell = node * BINS + codes[:, f]
        gl = np.bincount(cell, g, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        hl = np.bincount(cell, h, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1)
        gr, hr = gl[:, -1:] - gl, hl[:, -1:] - hl
        left = np.clip(-gl / (hl + RIDGE), low[:, None], high[:, None])
        right = np.clip(-gr / (hr + RIDGE), low[:, None], high[:, None])
        whole = gl[:, -1:] ** 2 / (hl[:, -1:] + RIDGE)
        gain = gl ** 2 / (hl + RIDGE) + gr ** 2 / (hr + RIDGE) - whole
        gain[(np.minimum(hl, hr) < 1e-3) | (monotone.get(f, 0) * (right - left) < 0)] = 0
        at, rows = gain.argmax(axis=1), np.arange(nodes)
        better = gain[rows, at] > best[:, 0] + 1e-9
        found = np.stack([gain[rows, at], np.full(nodes, f), at, left[rows, at], right[rows, at]], axis=1)
        best[better] = found[better]
    return best


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, rate: float = 0.2,
              monotone: dict[int, int] | None = None) -> Trees:
    """Fit 0/1 labels by logistic loss.

    ``monotone`` maps feature numbers to 1 (the score may only rise with the
    feature) or -1 (only fall): splits against it are not taken, and both sides
    of a split keep to their side of its middle value further down.
    """
    monotone, inner = monotone or {}, 2 ** depth - 1
    edges = [np.unique(np.quantile(col, np.linspace(0, 1, BINS)[1:-1])) for col in x.T]
    codes = np.stack([np.searchsorted(e, col, side="left") for e, col in zip(edges, x.T)], axis=1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    score = np.full(len(y), model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h = p - y, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.array([-np.inf]), np.array([np.inf])
        value = np.clip(-g.sum() / (h.sum() + RIDGE), low, high)
        for level in range(depth):
            nodes, first = 2 ** level, 2 ** level - 1
            best = _best_splits(codes, node, g, h, nodes, low, high, monotone)
            low, high, value = np.repeat(low, 2), np.repeat(high, 2), np.repeat(value, 2)
            right = np.zeros(len(y), bool)
            for i in np.flatnonzero(best[:, 0] > 0):
                f, at = int(best[i, 1]), int(best[i, 2])
                if at >= len(edges[f]):
                    continue
                model.feature[t, first + i], model.threshold[t, first + i] = f, edges[f][at]
                right |= (node == i) & (codes[:, f] > at)
                value[2 * i:2 * i + 2] = best[i, 3:]
                middle, sign = best[i, 3:].mean(), monotone.get(f, 0)
                if sign:
                    upper, lower = (2 * i + 1, 2 * i) if sign > 0 else (2 * i, 2 * i + 1)
                    low[upper], high[lower] = max(low[upper], middle), min(high[lower], middle)
            node = 2 * node + right
        model.value[t] = rate * value
        score += model.value[t][node]
    return model
