"""Gradient-boosted trees with monotonic constraints, stored as flat numpy node arrays.

Trees are complete binary trees of one depth, so a batch is scored level by level with array look-ups.
Fitting runs on a bounded table of numbers in one process; scoring runs wherever the rows are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold`` by tree and inner node, ``value`` by tree and leaf."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - inner]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x), -30, 30)))


def _best_split(bins, grad, hess, edges, monotone, low, high, penalty):
    """The split with the largest gain whose leaf values keep every constraint."""
    value = lambda g, h: np.clip(-g / (h + penalty), low, high)
    gain = lambda g, h, v: -(g * v + 0.5 * (h + penalty) * v * v)
    total_g, total_h = grad.sum(), hess.sum()
    best = (1e-9, 0, np.inf, 0.0, 0.0)
    for f, cuts in enumerate(edges):
        if not len(cuts):
            continue
        left_g = np.cumsum(np.bincount(bins[:, f], grad, len(cuts) + 1))[:-1]
        left_h = np.cumsum(np.bincount(bins[:, f], hess, len(cuts) + 1))[:-1]
        left, right = value(left_g, left_h), value(total_g - left_g, total_h - left_h)
        won = gain(left_g, left_h, left) + gain(total_g - left_g, total_h - left_h, right) - gain(total_g, total_h, value(total_g, total_h))
        won[(monotone[f] * (right - left) < 0) | (left_h < 1e-3) | (total_h - left_h < 1e-3)] = -np.inf
        at = int(np.argmax(won))
        if won[at] > best[0]:
            best = (won[at], f, cuts[at], left[at], right[at])
    return best


def fit(x: np.ndarray, y: np.ndarray, monotone: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
        penalty: float = 1.0, max_bins: int = 64) -> Forest:
    """Fit log-odds of ``y`` = 1. ``monotone``: per feature 1 (never falls), -1 (never rises) or 0.

    With one class only, or no rows, the forest answers with that class's (smoothed) share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, max_bins + 1)[1:-1])) if len(x) else np.empty(0) for c in x.T]
    bins = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]) if len(x) else np.empty((0, x.shape[1]), int)
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    values, margin = np.zeros((trees, inner + 1)), np.full(len(y), base)
    for t in range(trees if len(np.unique(y)) > 1 else 0):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf, 0.0)}
        for n in range(inner):
            low, high, own = bounds[n]
            rows = np.flatnonzero(node == n)
            if n == 0:
                own = -grad.sum() / (hess.sum() + penalty)
            won, f, cut, left, right = _best_split(bins[rows], grad[rows], hess[rows], edges, monotone, low, high, penalty)
            if cut == np.inf:
                left = right = own
            feature[t, n], threshold[t, n] = f, cut
            middle, up = (left + right) / 2, monotone[f] if cut < np.inf else 0
            bounds[2 * n + 1] = (middle if up < 0 else low, middle if up > 0 else high, left)
            bounds[2 * n + 2] = (middle if up > 0 else low, middle if up < 0 else high, right)
            node[rows] = 2 * n + 1 + (x[rows, f] > cut)
        values[t] = [rate * bounds[inner + leaf][2] for leaf in range(inner + 1)]
        margin += values[t][node - inner]
    return Forest(base, feature, threshold, values)
