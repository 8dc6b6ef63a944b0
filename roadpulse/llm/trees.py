"""Gradient-boosted decision trees for two classes, stored as flat node arrays.

Training works on quantile-binned features with per-level histograms, in the
way common to boosting libraries, and takes a bounded sample that fits one
machine. Scoring walks all rows down all trees with array lookups only.
Monotonic constraints hold for whole trees: a split may not order its children
against the constraint, and both subtrees stay on their side of the midpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """``feature`` and ``threshold`` per (tree, inner node) in heap order, ``leaf`` per (tree, leaf)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of the positive class; a NaN feature goes to the left."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: dict[int, int] | None = None, trees: int = 60, depth: int = 4,
              rate: float = 0.2, bins: int = 64, regular: float = 1.0, least: float = 1.0) -> Trees:
    """Fit ``trees`` complete trees of ``depth`` levels by second-order logistic boosting.

    ``monotone`` maps a feature number to 1 (the score never falls as the
    feature grows) or -1 (never rises). With one class only, or no rows, the
    result is a constant: the log-odds of the smoothed share of positives.
    """
    x, y = np.nan_to_num(np.asarray(x, dtype=np.float64)), np.asarray(y, dtype=np.float64)
    n, width = x.shape
    share = (y.sum() + 1) / (n + 2)
    base, inner = float(np.log(share / (1 - share))), 2 ** depth - 1
    model = Trees(np.zeros((0, inner), dtype=np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    if not 0 < y.sum() < n:
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(width)], axis=1)
    sign = np.array([(monotone or {}).get(f, 0) for f in range(width)])[None, :, None]
    score, flat = np.full(n, base), binned + np.arange(width) * bins
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            key = ((node - first)[:, None] * width * bins + flat).ravel()
            g, h = (np.bincount(key, np.repeat(v, width), count * width * bins).reshape(count, width, bins)
                    .cumsum(axis=2) for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            lo, hi = (b[first:first + count, None, None] for b in (low, high))
            left, right = (np.clip(a / (b + regular), lo, hi) for a, b in ((g, h), (all_g - g, all_h - h)))
            gain = g * left - (h + regular) * left ** 2 / 2 + (all_g - g) * right - (all_h - h + regular) * right ** 2 / 2
            whole = np.clip(all_g / (all_h + regular), lo, hi)
            gain -= all_g * whole - (all_h + regular) * whole ** 2 / 2
            gain[(h < least) | (all_h - h < least) | ((right - left) * sign < 0)] = -np.inf
            best = gain.reshape(count, -1).argmax(axis=1)
            for k, b in enumerate(best):
                f, cut = divmod(int(b), bins)
                if gain[k, f, cut] > 1e-9 and cut < len(edges[f]):
                    me = first + k
                    feature[me], threshold[me] = f, edges[f][cut]
                    middle = (left[k, f, cut] + right[k, f, cut]) / 2
                    low[2 * me + 1:2 * me + 3], high[2 * me + 1:2 * me + 3] = low[me], high[me]
                    if sign[0, f, 0]:
                        up, down = (2 * me + 2, 2 * me + 1) if sign[0, f, 0] > 0 else (2 * me + 1, 2 * me + 2)
                        low[up], high[down] = middle, middle
                else:
                    low[2 * (first + k) + 1], high[2 * (first + k) + 1] = low[first + k], high[first + k]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (gradient, weight))
        leaf = rate * np.clip(g / (h + regular), low[inner:], high[inner:])
        score += leaf[node - inner]
        model = Trees(np.vstack([model.feature, feature]), np.vstack([model.threshold, threshold]),
                      np.vstack([model.leaf, leaf]), base)
    return model
