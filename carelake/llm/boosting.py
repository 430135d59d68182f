"""Gradient-boosted regression trees for binary labels, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth, fitted to the logistic loss by Newton steps on
    features cut into at most 32 bins."""

    def __init__(self, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0):
        self.trees, self.depth, self.rate, self.ridge = trees, depth, rate, ridge

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)[1:-1])) for column in x.T]
        bins = self._bins(x)
        p = float(np.clip(y.mean(), 0.01, 0.99))
        self.base = np.log(p / (1 - p))
        score = np.full(len(y), self.base)
        self.features = np.zeros((self.trees, 2 ** self.depth - 1), np.int64)
        self.limits = np.full((self.trees, 2 ** self.depth - 1), 255, np.int64)
        self.leaves = np.zeros((self.trees, 2 ** self.depth))
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slope, curve = y - p, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, count = 2 ** level - 1, 2 ** level
                best = np.full(count, 1e-6)
                parent = self._gain(np.bincount(node, slope, count), np.bincount(node, curve, count))
                for f in range(x.shape[1]):
                    width = len(self.cuts[f]) + 1
                    cell = node * width + bins[:, f]
                    g = np.bincount(cell, slope, count * width).reshape(count, width).cumsum(axis=1)
                    h = np.bincount(cell, curve, count * width).reshape(count, width).cumsum(axis=1)
                    gain = self._gain(g, h) + self._gain(g[:, -1:] - g, h[:, -1:] - h) - parent[:, None]
                    at = gain.argmax(axis=1)
                    better = gain[np.arange(count), at] > best
                    best[better] = gain[np.arange(count), at][better]
                    self.features[t, first:first + count][better] = f
                    self.limits[t, first:first + count][better] = at[better]
                node = self._step(bins, t, level, node)
            self.leaves[t] = self.rate * np.bincount(node, slope, 2 ** self.depth) / (
                np.bincount(node, curve, 2 ** self.depth) + self.ridge)
            score += self.leaves[t][node]
        return self

    def _gain(self, g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return g * g / (h + self.ridge)

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, column, "left").astype(np.int8) for c, column in zip(self.cuts, x.T)], axis=1)

    def _step(self, bins: np.ndarray, tree: int, level: int, node: np.ndarray) -> np.ndarray:
        at = 2 ** level - 1 + node
        return 2 * node + (bins[np.arange(len(node)), self.features[tree, at]] > self.limits[tree, at])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of label 1."""
        score = np.full(len(x), self.base)
        bins = self._bins(x) if len(x) else np.zeros((0, len(self.cuts)), np.int64)
        for t in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for level in range(self.depth):
                node = self._step(bins, t, level, node)
            score += self.leaves[t][node]
        return score
