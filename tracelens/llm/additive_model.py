"""Generalised additive model with pairwise interactions, for two classes.

Features are cut into bins. Cyclic boosting visits one feature after another
and adds a small step from a shallow tree over that feature's bins, so that the
trees of a feature sum up to one lookup table. The strongest feature pairs then
get tables of their own. A score is a sum of looked-up values.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.15
#: Added to the curvature of a leaf, which keeps leaves of few rows small.
DAMPING = 5.0


def _steps(gradient: np.ndarray, curvature: np.ndarray, depth: int) -> np.ndarray:
    """Leaf values, per bin, of the best tree of ``depth`` cuts over the ordered bins."""
    total = gradient.sum() / (curvature.sum() + DAMPING)
    if depth == 0 or len(gradient) < 2:
        return np.full(len(gradient), total)
    left, weight = np.cumsum(gradient)[:-1], np.cumsum(curvature)[:-1]
    gain = left**2 / (weight + DAMPING) + (gradient.sum() - left) ** 2 / (curvature.sum() - weight + DAMPING)
    cut = int(gain.argmax()) + 1
    return np.concatenate(
        (_steps(gradient[:cut], curvature[:cut], depth - 1), _steps(gradient[cut:], curvature[cut:], depth - 1))
    )


def _quadrants(gradient: np.ndarray, curvature: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the best tree that cuts each of two features once."""

    def parts(cells: np.ndarray) -> np.ndarray:
        corner = cells.cumsum(0).cumsum(1)
        rows, columns, whole = corner[:-1, -1:], corner[-1:, :-1], corner[-1, -1]
        inner = corner[:-1, :-1]
        return np.stack((inner, rows - inner, columns - inner, whole - rows - columns + inner))

    values, weights = parts(gradient), parts(curvature) + DAMPING
    gains = (values**2 / weights).sum(0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    leaf = (values / weights)[:, row, column]
    below, right = np.arange(len(gradient))[:, None] > row, np.arange(gradient.shape[1])[None, :] > column
    base = gradient.sum() ** 2 / (curvature.sum() + DAMPING)
    return float(gains[row, column] - base), leaf[2 * below + right]


class AdditiveModel:
    """Fitted tables; ``score`` gives the probability of label 1."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        """Learn from rows of numbers and their labels, 0 or 1; without rows every score is 0.5."""
        n, width = features.shape
        self.edges = [
            np.unique(np.quantile(features[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.zeros(0)
            for k in range(width)
        ]
        self.pair_edges = [e[:: max(1, -(-len(e) // (PAIR_BINS - 1)))] for e in self.edges]
        self.intercept = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pairs: dict[tuple[int, int], np.ndarray] = {}
        if not n:
            return
        margin = np.full(n, self.intercept)
        bins = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.edges)]
        for _ in range(ROUNDS):
            for table, places in zip(self.tables, bins):
                chance = 1 / (1 + np.exp(-margin))
                gradient = np.bincount(places, labels - chance, len(table))
                step = RATE * _steps(gradient, np.bincount(places, chance * (1 - chance), len(table)), 2)
                table += step
                margin += step[places]
        coarse = [np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(self.pair_edges)]

        def best(pair: tuple[int, int]) -> tuple[float, np.ndarray, np.ndarray]:
            shape = tuple(len(self.pair_edges[k]) + 1 for k in pair)
            cells = coarse[pair[0]] * shape[1] + coarse[pair[1]]
            chance = 1 / (1 + np.exp(-margin))
            sums = [np.bincount(cells, w, shape[0] * shape[1]).reshape(shape) for w in (labels - chance, chance * (1 - chance))]
            return *_quadrants(*sums), cells

        usable = [k for k in range(width) if len(self.pair_edges[k])]
        chosen = sorted(combinations(usable, 2), key=lambda pair: -best(pair)[0])[:PAIRS]
        self.pairs = {p: np.zeros(tuple(len(self.pair_edges[k]) + 1 for k in p)) for p in chosen}
        for _ in range(ROUNDS // 2):
            for pair, table in self.pairs.items():
                _, step, cells = best(pair)
                table += RATE * step
                margin += RATE * step.ravel()[cells]

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = np.full(len(features), self.intercept)
        for k, table in enumerate(self.tables):
            margin += table[np.searchsorted(self.edges[k], features[:, k], side="right")]
        for (a, b), table in self.pairs.items():
            rows = np.searchsorted(self.pair_edges[a], features[:, a], side="right")
            margin += table[rows, np.searchsorted(self.pair_edges[b], features[:, b], side="right")]
        return 1 / (1 + np.exp(-margin))
