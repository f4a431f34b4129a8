"""Gradient-boosted trees for yes-or-no questions, on small tables of numbers."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

DEPTH, BINS = 4, 32


@dataclass
class BoostedTrees:
    """Trees of a fixed depth: a feature and a limit for each inner node, a value for each leaf."""

    start: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for features, limits, values in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[every, features[at]] > limits[at])
            total += values[at - (2**DEPTH - 1)]
        return total


def fit(rows: np.ndarray, truth: np.ndarray, trees: int = 60, rate: float = 0.2, smooth: float = 2.0) -> BoostedTrees:
    """Logistic loss with second-order leaf values; limits are taken from quantiles."""
    limits = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(limit, column, "left") for limit, column in zip(limits, rows.T)], 1)
    share = truth.mean().clip(0.01, 0.99)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    odds, count = np.full(len(rows), model.start), rows.shape[1]
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = truth - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        features, cuts = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
        for level in range(DEPTH):
            first, nodes = 2**level - 1, 2**level
            cell = (((at - first)[:, None] * count + np.arange(count)) * BINS + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, count), nodes * count * BINS).reshape(nodes, count, BINS).cumsum(2) for x in (slope, curve))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
            for node in range(nodes):
                feature, cut = np.unravel_index(gain[node].argmax(), (count, BINS))
                if gain[node, feature, cut] > 1e-6 and cut < len(limits[feature]):
                    features[first + node], cuts[first + node] = feature, limits[feature][cut]
            at = 2 * at + 1 + (rows[np.arange(len(rows)), features[at]] > cuts[at])
        leaf = at - (2**DEPTH - 1)
        values = rate * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, curve, 2**DEPTH) + smooth)
        model.trees.append((features, cuts, values))
        odds += values[leaf]
    return model
