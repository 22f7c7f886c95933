"""Gradient-boosted decision trees for two classes, small enough to fit in seconds on one machine."""

from __future__ import annotations

import numpy as np

#: Candidate thresholds for each feature, and how strongly leaves with few rows are drawn to 0.
THRESHOLDS, SHRINKAGE = 32, 5.0


class BoostedTrees:
    """Trees of one depth as arrays with a row for each; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, trees: int, depth: int, rate: float):
        self._depth = depth
        inner = 2**depth - 1
        self._feature, self._threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
        self._leaf = np.zeros((trees, inner + 1))
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, THRESHOLDS))) for column in rows.T]
        # A row's bin is at most j where its value is at most the feature's cut j.
        bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
        total = np.zeros(len(rows))
        for tree in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            at = np.zeros(len(rows), np.int64)
            for level in range(depth):
                self._split(tree, 2**level, cuts, bins, at, slope, bend)
                at = self._descend(tree, rows, at)
            leaf = at - inner
            steps = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + SHRINKAGE)
            self._leaf[tree] = rate * steps
            total += self._leaf[tree, leaf]

    def _split(self, tree: int, width: int, cuts: list, bins: np.ndarray, at: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> None:
        """Choose the best split of each of the ``width`` nodes of a level."""
        node, best = at - (width - 1), np.full(width, 1e-6)
        for feature, (cut, of) in enumerate(zip(cuts, bins)):
            size = width * (len(cut) + 1)
            places = node * (len(cut) + 1) + of
            slopes = np.bincount(places, slope, size).reshape(width, -1).cumsum(axis=1)
            bends = np.bincount(places, bend, size).reshape(width, -1).cumsum(axis=1)
            worth = lambda s, b: s**2 / (b + SHRINKAGE)
            all_s, all_b = slopes[:, -1:], bends[:, -1:]
            gain = worth(slopes, bends) + worth(all_s - slopes, all_b - bends) - worth(all_s, all_b)
            gain = gain[:, :-1]
            most = gain.argmax(axis=1)
            better = np.flatnonzero(gain[np.arange(width), most] > best)
            best[better] = gain[better, most[better]]
            self._feature[tree, width - 1 + better] = feature
            self._threshold[tree, width - 1 + better] = cut[most[better]]

    def _descend(self, tree: int, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        over = rows[np.arange(len(rows)), self._feature[tree, at]] > self._threshold[tree, at]
        return 2 * at + 1 + over

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The logarithm of the odds that each row belongs to the second class."""
        total = np.zeros(len(rows))
        for tree, leaves in enumerate(self._leaf):
            at = np.zeros(len(rows), np.int64)
            for _ in range(self._depth):
                at = self._descend(tree, rows, at)
            total += leaves[at - (len(leaves) - 1)]
        return total
