"""Gradient-boosted trees of logistic loss over a small table of numeric features."""

from __future__ import annotations

import numpy as np

#: Cells into which each feature is cut at its quantiles.
CELLS = 32


class BoostedTrees:
    """Trees of fixed depth; each level splits all its nodes at their best feature and cell."""

    def __init__(self, rounds: int = 30, depth: int = 3, rate: float = 0.3, ridge: float = 1.0):
        self.rounds, self.depth, self.rate, self.ridge = rounds, depth, rate, ridge
        self.trees: list[tuple[list[np.ndarray], list[np.ndarray], np.ndarray]] = []
        self.base = 0.0

    def _cells(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, column) for cuts, column in zip(self.cuts, features.T)], 1)

    def _leaves(self, cells: np.ndarray, tree: tuple) -> np.ndarray:
        node = np.zeros(len(cells), np.int64)
        for feature, cut in zip(*tree[:2]):
            node = 2 * node + (cells[np.arange(len(cells)), feature[node]] > cut[node])
        return node

    def fit(self, features: np.ndarray, target: np.ndarray) -> BoostedTrees:
        quantiles = np.linspace(0, 1, CELLS + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, quantiles)) for column in features.T]
        cells = self._cells(features)
        share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(share / (1 - share)))
        odds = np.full(len(target), self.base)
        for _ in range(self.rounds):
            fitted = 1 / (1 + np.exp(-odds))
            slope, curve = target - fitted, fitted * (1 - fitted)
            node, splits, places = np.zeros(len(target), np.int64), [], []
            for level in range(self.depth):
                best = np.full(1 << level, -1.0)
                feature, cut = np.zeros(1 << level, np.int64), np.full(1 << level, CELLS)
                for column in range(cells.shape[1]):
                    key = node * CELLS + cells[:, column]
                    left = [np.bincount(key, w, CELLS << level).reshape(-1, CELLS).cumsum(1) for w in (slope, curve)]
                    right = [sums[:, -1:] - sums for sums in left]
                    gain = left[0] ** 2 / (left[1] + self.ridge) + right[0] ** 2 / (right[1] + self.ridge)
                    at = gain.argmax(1)
                    top = gain[np.arange(len(at)), at]
                    better = top > best
                    best[better], feature[better], cut[better] = top[better], column, at[better]
                node = 2 * node + (cells[np.arange(len(cells)), feature[node]] > cut[node])
                splits.append(feature)
                places.append(cut)
            sums = [np.bincount(node, w, 1 << self.depth) for w in (slope, curve)]
            leaves = self.rate * sums[0] / (sums[1] + self.ridge)
            odds += leaves[node]
            self.trees.append((splits, places, leaves))
        return self

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        cells = self._cells(features)
        return self.base + sum((tree[2][self._leaves(cells, tree)] for tree in self.trees), np.zeros(len(features)))
