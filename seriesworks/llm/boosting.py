"""Small gradient-boosted trees for yes-or-no questions about rows of features."""

from __future__ import annotations

import numpy as np

DEPTH, CUTS, SHRINKAGE, PENALTY = 4, 32, 0.3, 1.0


class BoostedTrees:
    """Full binary trees over binned features, fitted to the logistic loss."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 40):
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1)[1:-1])) for column in x.T]
        bins = self._bins(x)
        self.splits, self.leaves = [], []
        total = np.zeros(len(y))
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            total += self._grow(bins, y - chance, chance * (1 - chance))

    def _bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cuts, column, "left") for cuts, column in zip(self.cuts, x.T)]).astype(np.uint8)

    def _grow(self, bins: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
        """Add a tree; all nodes of a level are split at once. Returns its values."""
        node, splits = np.zeros(len(bins), np.int64), []
        for level in range(DEPTH):
            width, best = 1 << level, None
            for f in range(bins.shape[1]):
                cell = node * (CUTS + 1) + bins[:, f]
                g, h = (np.bincount(cell, v, width * (CUTS + 1)).reshape(width, -1).cumsum(1) for v in (gradient, curvature))
                gain = g ** 2 / (h + PENALTY) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PENALTY)
                cut = gain.argmax(1)
                top = gain[np.arange(width), cut]
                if best is None:
                    best = [top, np.full(width, f), cut]
                else:
                    better = top > best[0]
                    best = [np.where(better, new, old) for new, old in zip((top, np.full(width, f), cut), best)]
            splits.append(best[1:])
            node = 2 * node + (bins[np.arange(len(bins)), best[1][node]] > best[2][node])
        g, h = (np.bincount(node, v, 1 << DEPTH) for v in (gradient, curvature))
        leaves = SHRINKAGE * g / (h + PENALTY)
        self.splits.append(splits)
        self.leaves.append(leaves)
        return leaves[node]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of yes for each row."""
        bins, rows, total = self._bins(x), np.arange(len(x)), np.zeros(len(x))
        for splits, leaves in zip(self.splits, self.leaves):
            node = np.zeros(len(x), np.int64)
            for feature, cut in splits:
                node = 2 * node + (bins[rows, feature[node]] > cut[node])
            total += leaves[node]
        return total
