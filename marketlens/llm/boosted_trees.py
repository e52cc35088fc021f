"""Histogram gradient-boosted trees for two classes, in numpy.

Features are cut into bins once; each split is chosen from sums of gradients per
bin. Trees have one depth and are kept as flat arrays, so all rows go through
all trees level by level without a loop over rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 60
DEPTH = 4
BINS = 64
RATE = 0.2
SHRINK = 1.0  # added to the sum of second derivatives in every leaf
LEAST = 10  # rows in a leaf


class Model(NamedTuple):
    base: float
    feature: np.ndarray  # (tree, node), children of node i are 2i + 1 and 2i + 2
    threshold: np.ndarray  # (tree, node); larger values go right
    leaf: np.ndarray  # (tree, leaf)


def score(model: Model, x: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each row of ``x``."""
    node = np.zeros((len(x), len(model.leaf)), np.int64)
    tree, row = np.arange(len(model.leaf)), np.arange(len(x))[:, None]
    for _ in range(DEPTH if len(model.leaf) else 0):
        right = x[row, model.feature[tree, node]] > model.threshold[tree, node]
        node = 2 * node + 1 + right
    total = model.base + model.leaf[tree, node - (2**DEPTH - 1)].sum(axis=1) if len(model.leaf) else np.full(len(x), model.base)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Fit to rows ``x`` with labels ``y`` of 0 and 1; labels of one kind, or none, give a constant score."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T] if len(x) else []
    if len(np.unique(y)) < 2:
        return Model(base, np.empty((0, 0), int), np.empty((0, 0)), np.empty((0, 0)))
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    total, grown = np.full(len(y), base), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        tree = _grow(bins, edges, p - y, p * (1 - p))
        grown.append(tree[:3])
        total += tree[2][tree[3]]
    return Model(base, *(np.stack(part) for part in zip(*grown, strict=True)))


def _grow(bins: np.ndarray, edges: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> tuple:
    """(features, thresholds, leaf values, each row's leaf) of one tree."""
    inner = 2**DEPTH - 1
    feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(bins), int)
    for level in range(DEPTH):
        begin, width = 2**level - 1, 2**level
        best = np.full(width, 1e-9)
        for f, edge in enumerate(edges):
            cell = (node - begin) * BINS + bins[:, f]
            g, h, n = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (first, second, None))
            gain = _gain(g, h) + _gain(g[:, -1:] - g, h[:, -1:] - h) - _gain(g[:, -1:], h[:, -1:])
            gain[(n < LEAST) | (n[:, -1:] - n < LEAST)] = 0
            gain = gain[:, : len(edge)]
            cut = gain.argmax(axis=1)
            better = np.flatnonzero(gain[np.arange(width), cut] > best)
            best[better] = gain[better, cut[better]]
            feature[begin + better], threshold[begin + better] = f, edge[cut[better]]
        value = np.array([np.append(edges[f], np.inf).searchsorted(t) for f, t in zip(feature, threshold, strict=True)])
        node = 2 * node + 1 + (bins[np.arange(len(bins)), feature[node]] > value[node])
    leaf = node - inner
    g, h = np.bincount(leaf, first, inner + 1), np.bincount(leaf, second, inner + 1)
    return feature, threshold, -RATE * g / (h + SHRINK), leaf


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + SHRINK)
