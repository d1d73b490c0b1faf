"""Generalised additive model with pairwise interactions, learned by boosting.

Every feature is cut into bins at its quantiles. Boosting goes around the
features in turn; each step fits a shallow tree on one feature to what the
model still gets wrong, and adds a small part of it to that feature's table of
bin scores. Then the pairs of features that explain most of the rest get
tables of their own the same way. A row's score is the sum of one entry per
table, so it can be computed for whole columns and read feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Bins of a feature, and of each feature of a pair.
BINS, PAIR_BINS = 32, 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AdditiveModel:
    """Tables of bin scores; made by ``fit``."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    intercept: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of a matrix of features."""
        total = np.full(len(features), self.intercept)
        for i, edges in enumerate(self.edges):
            total += self.tables[i][np.searchsorted(edges, features[:, i], side="right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], features[:, i], side="right"),
                           np.searchsorted(self.pair_edges[j], features[:, j], side="right")]
        return _sigmoid(total)


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Cut points that part the values into at most ``bins`` of like size."""
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1])) if len(values) else np.empty(0)


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int, least: float, shrink: float) -> np.ndarray:
    """The leaf values, bin by bin, of a tree with ``splits`` cuts over one ordered feature.

    Each cut is the one that lowers the loss most; a leaf keeps a weight of at
    least ``least``, and ``shrink`` draws small leaves to zero.
    """
    value = lambda g, h: g / (h + shrink)
    gains = lambda g, h: g * g / (h + shrink)
    leaves = [(0, len(gradient))]
    for _ in range(splits):
        best = (1e-12, None)
        for place, (start, end) in enumerate(leaves):
            if end - start < 2:
                continue
            g, h = np.cumsum(gradient[start:end]), np.cumsum(weight[start:end])
            left_g, left_h, right_g, right_h = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
            gain = gains(left_g, left_h) + gains(right_g, right_h) - gains(g[-1], h[-1])
            gain[(left_h < least) | (right_h < least)] = 0
            cut = int(np.argmax(gain))
            if gain[cut] > best[0]:
                best = (float(gain[cut]), (place, start + cut + 1))
        if best[1] is None:
            break
        place, cut = best[1]
        start, end = leaves.pop(place)
        leaves += [(start, cut), (cut, end)]
    out = np.zeros(len(gradient))
    for start, end in leaves:
        out[start:end] = value(gradient[start:end].sum(), weight[start:end].sum())
    return out


def fit(features: np.ndarray, labels: np.ndarray, *, rounds: int = 150, rate: float = 0.15,
        splits: int = 2, pairs: int = 8, pair_rounds: int = 50) -> AdditiveModel:
    """Learn a model from a matrix of features and labels 0 or 1.

    With no rows, or one label only, every score is that label's smoothed share.
    Equal input gives an equal model.
    """
    count = len(labels)
    share = (labels.sum() + 0.5) / (count + 1)
    width = features.shape[1]
    edges = [_edges(features[:, i], BINS) for i in range(width)]
    pair_edges = [_edges(features[:, i], PAIR_BINS) for i in range(width)]
    model = AdditiveModel(edges, pair_edges, float(np.log(share / (1 - share))), np.zeros((width, BINS + 1)))
    if not count or labels.min() == labels.max():
        return model
    least, shrink = 1.0, 1.0
    bins = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(edges)]
    total = np.full(count, model.intercept)

    for _ in range(rounds):
        for i in range(width):
            if not len(edges[i]):
                continue
            chance = _sigmoid(total)
            size = len(edges[i]) + 1
            step = rate * _tree(np.bincount(bins[i], labels - chance, size),
                                np.bincount(bins[i], chance * (1 - chance), size), splits, least, shrink)
            model.tables[i][:size] += step
            total += step[bins[i]]

    size = PAIR_BINS + 1
    coarse = [np.searchsorted(e, features[:, i], side="right") for i, e in enumerate(pair_edges)]
    cells = {(i, j): coarse[i] * size + coarse[j] for i in range(width) for j in range(i + 1, width)
             if len(pair_edges[i]) and len(pair_edges[j])}
    chance = _sigmoid(total)
    rest, weight = labels - chance, chance * (1 - chance)
    gain = {pair: float((np.bincount(cell, rest) ** 2 / (np.bincount(cell, weight) + shrink)).sum())
            for pair, cell in cells.items()}
    chosen = sorted(gain, key=lambda pair: (-gain[pair], pair))[:pairs]
    model.pairs = {pair: np.zeros((size, size)) for pair in chosen}
    for _ in range(pair_rounds):
        for pair in chosen:
            chance = _sigmoid(total)
            g = np.bincount(cells[pair], labels - chance, size * size).reshape(size, size)
            h = np.bincount(cells[pair], chance * (1 - chance), size * size).reshape(size, size)
            # A shallow tree: the first cut on one feature, the next on the other within each side.
            step = rate * _pair_tree(g, h, least, shrink)
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, least: float, shrink: float) -> np.ndarray:
    """The better of two trees: cut the rows in two and then each half's columns, or the other way."""
    best = None
    for flip in (False, True):
        g, h = (gradient.T, weight.T) if flip else (gradient, weight)
        outer = _tree(g.sum(1), h.sum(1), 1, least, shrink)
        out = np.zeros_like(g)
        for side in np.unique(outer):
            rows = outer == side
            out[rows] = _tree(g[rows].sum(0), h[rows].sum(0), 1, least, shrink)
        gain = float((2 * g * out - h * out * out).sum())
        if best is None or gain > best[0]:
            best = (gain, out.T if flip else out)
    return best[1]
