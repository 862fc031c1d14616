"""Gradient-boosted trees on binned features, kept as flat arrays.

Every tree is complete: node i has the children 2i + 1 and 2i + 2. All trees
are walked together, one level at a time, with numpy indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROWS_AT_ONCE = 1000  # rows that walk the trees together, which bounds memory


@dataclass
class Forest:
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray       # trees x leaves
    start: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        if len(rows) > ROWS_AT_ONCE:
            return np.concatenate([self.scores(rows[at:at + ROWS_AT_ONCE]) for at in range(0, len(rows), ROWS_AT_ONCE)])
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), dtype=np.int64)
        at = np.arange(len(rows))[:, None]
        inner = self.feature.shape[1]
        while node.size and node[0, 0] < inner:
            right = rows[at, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, node - inner].sum(axis=1))))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, ridge: float = 2.0) -> Forest:
    """Fit a forest with logistic loss; without rows of both labels it is constant."""
    inner = 2 ** depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                    np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return forest
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], side="left") for f in range(width)], axis=1)
    margin = np.full(len(rows), forest.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * width + np.arange(width)) * bins + binned
            shape = (count, width, bins)
            g = np.bincount(cell.ravel(), np.repeat(slope, width), count * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(cell.ravel(), np.repeat(curve, width), count * width * bins).reshape(shape).cumsum(axis=2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g ** 2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            forest.feature[t, first:first + count] = feature
            forest.threshold[t, first:first + count] = edges[cut, feature]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[own]] > cut[own])
        own = node - inner
        forest.leaf[t] = rate * np.bincount(own, slope, inner + 1) / (np.bincount(own, curve, inner + 1) + ridge)
        margin += forest.leaf[t][own]
    return forest
