"""Gradient-boosted trees for yes/no labels, kept as flat numpy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class BoostedTrees:
    """Nodes of all trees in a row; a leaf points to itself, so rows that arrive early stay there."""

    start: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds of a yes for each row of ``features``; NaN goes left."""
        out = np.full(len(features), self.start)
        rows = np.arange(len(features))
        for root in self.roots:
            node = np.full(len(features), root)
            for _ in range(self.depth):
                right = features[rows, self.feature[node]] > self.threshold[node]
                node = np.where(right, self.right[node], self.left[node])
            out += self.value[node]
        return out


def fit_boosted_trees(features: np.ndarray, labels: np.ndarray, monotonic: dict[int, int] | None = None,
                      trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 32,
                      min_weight: float = 1.0, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to 0/1 ``labels`` by second-order boosting over binned features.

    ``monotonic`` maps a feature's position to 1 (the score may only rise with it) or -1 (only
    fall). A split that breaks its constraint is not taken, and the halves of a constrained split
    keep their values on their side of its middle, so the constraint holds over the whole tree.
    """
    monotonic = monotonic or {}
    labels = labels.astype(float)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(f, np.linspace(0, 1, bins + 1)[1:-1])) if len(f) else np.empty(0)
            for f in features.T]
    binned = [np.searchsorted(c, f, side="left") for c, f in zip(cuts, features.T)]
    nodes: list[list[float]] = []

    def grow(rows, slope, weight, level, low, high) -> int:
        at = len(nodes)
        g, h = slope[rows].sum(), weight[rows].sum()
        nodes.append([0, np.inf, at, at, rate * float(np.clip(g / (h + ridge), low, high))])
        best = (1e-6, None)
        for f, cut in enumerate(cuts if level else []):
            if not len(cut):
                continue
            own = binned[f][rows]
            gs = np.cumsum(np.bincount(own, slope[rows], len(cut) + 1))[:-1]
            hs = np.cumsum(np.bincount(own, weight[rows], len(cut) + 1))[:-1]
            lower, upper = gs / (hs + ridge), (g - gs) / (h - hs + ridge)
            gain = gs * lower + (g - gs) * upper - g * g / (h + ridge)
            allowed = (hs >= min_weight) & (h - hs >= min_weight)
            allowed &= (upper - lower) * monotonic.get(f, 0) >= 0
            gain = np.where(allowed, gain, -np.inf)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                middle = float(np.clip((lower[k] + upper[k]) / 2, low, high))
                best = (gain[k], (f, k, cut[k], middle))
        if best[1]:
            f, k, cut, middle = best[1]
            side = monotonic.get(f, 0)
            goes_left = binned[f][rows] <= k
            left = grow(rows[goes_left], slope, weight, level - 1,
                        middle if side < 0 else low, middle if side > 0 else high)
            right = grow(rows[~goes_left], slope, weight, level - 1,
                         middle if side > 0 else low, middle if side < 0 else high)
            nodes[at][:4] = [f, cut, left, right]
        return at

    scores, roots = np.full(len(labels), start), []
    flat = BoostedTrees(0.0, depth, *(np.empty(0, int) for _ in range(6)))
    for _ in range(trees if 0 < labels.sum() < len(labels) else 0):
        chance = sigmoid(scores)
        roots.append(grow(np.arange(len(labels)), labels - chance, chance * (1 - chance), depth,
                          -np.inf, np.inf))
        table = np.array(nodes)
        flat = BoostedTrees(0.0, depth, np.array(roots[-1:]), table[:, 0].astype(int), table[:, 1],
                            table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4])
        scores += flat.log_odds(features)
    return BoostedTrees(start, depth, np.array(roots, dtype=int), flat.feature, flat.threshold,
                        flat.left, flat.right, flat.value)
