"""Gradient-boosted trees for yes/no labels, flattened into numpy node arrays.

Features are cut into quantile bins and trees grow level by level from
histograms of gradients. A feature with a direction can only raise (1) or only
lower (-1) the score: splits against it are refused, and the values below a
split stay on their side of its midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All trees in one set of arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of ``x``."""
        score = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                below = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(below, self.left[node], self.right[node])
            score += self.value[node]
        return 1 / (1 + np.exp(-score))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: Sequence[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, min_rows: int = 5, penalty: float = 1.0) -> Trees:
    """Fit to features ``x`` and labels ``y`` (0 or 1); with one class left, the score is constant."""
    share = np.clip(y.mean() if len(y) else 0.5, 1e-6, 1 - 1e-6)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if len(x) else []
    binned = np.array([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
    nodes: list[list] = []  # feature, threshold, left, right, value
    roots: list[int] = []
    score = np.full(len(y), base)

    def weight(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return -g / (h + penalty)

    def grow(rows: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = gradient[rows], curvature[rows]
        at = len(nodes)
        nodes.append([0, np.inf, at, at, rate * float(np.clip(weight(g.sum(), h.sum()), low, high))])
        best = (1e-6, None)
        for f, direction in enumerate(directions if level < depth and len(rows) >= 2 * min_rows else ()):
            size = len(edges[f]) + 1
            count, gl, hl = (np.cumsum(np.bincount(binned[f, rows], w, size))[:-1] for w in (None, g, h))
            gr, hr = g.sum() - gl, h.sum() - hl
            wl, wr = np.clip(weight(gl, hl), low, high), np.clip(weight(gr, hr), low, high)
            gain = gl ** 2 / (hl + penalty) + gr ** 2 / (hr + penalty) - g.sum() ** 2 / (h.sum() + penalty)
            gain[(count < min_rows) | (len(rows) - count < min_rows) | (direction * (wr - wl) < 0)] = -1
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (gain[k], (f, k, direction, (wl[k] + wr[k]) / 2))
        if best[1]:
            f, k, direction, middle = best[1]
            below = binned[f, rows] <= k
            for side, part in ((2, rows[below]), (3, rows[~below])):
                upper = (side == 3) == (direction > 0)
                nodes[at][side] = grow(part, level + 1, middle if direction and upper else low,
                                       middle if direction and not upper else high)
            nodes[at][:2] = f, edges[f][k]
        return at

    for _ in range(n_trees if len(np.unique(y)) == 2 else 0):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = p - y, p * (1 - p)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
        columns = [np.array(c) for c in zip(*nodes)]
        last = Trees(np.array(roots[-1:]), *columns, depth, 0.0)
        p = np.clip(last.predict(x), 1e-12, 1 - 1e-12)
        score += np.log(p / (1 - p))
    columns = [np.array(c) for c in zip(*nodes)] if nodes else [np.zeros(1, int)] * 5
    return Trees(np.array(roots, dtype=int), *columns, depth, base)
