"""Gradient-boosted decision trees for a yes-or-no label, small enough to travel with a task."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` has the children ``2n`` and ``2n + 1``, and the root is 1."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of yes for each row of features."""
        count, width = self.leaves.shape
        trees = np.arange(count) * width
        starts = np.arange(len(rows))[:, None] * rows.shape[1]
        node = np.ones((len(rows), count), np.intp)
        for _ in range(width.bit_length() - 1):
            at = trees + node
            node = 2 * node + (
                rows.take(starts + self.features.take(at)) > self.thresholds.take(at)
            )
        return self.leaves.take(trees + node - width).sum(axis=1)


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    depth: int = 5,
    rate: float = 0.4,
) -> BoostedTrees:
    """Fit each tree to the gradient of the logistic loss that the earlier ones leave. Its leaves are Newton steps."""
    cuts = np.quantile(rows, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower").T
    bins = np.array(
        [
            np.searchsorted(own_cuts, values)
            for own_cuts, values in zip(cuts, rows.T, strict=True)
        ]
    )
    width = 2**depth
    trees = BoostedTrees(
        np.zeros((count, width), np.intp),
        np.zeros((count, width)),
        np.zeros((count, width)),
    )
    scores = np.zeros(len(rows))
    for tree in range(count):
        chance = 1 / (1 + np.exp(-scores))
        gradient = labels - chance
        curvature = chance * (1 - chance)
        place = np.zeros(len(rows), np.intp)
        for nodes in 2 ** np.arange(depth):
            feature, last_bin = _find_best_splits(
                bins, place, nodes, gradient, curvature
            )
            trees.features[tree, nodes : 2 * nodes] = feature
            trees.thresholds[tree, nodes : 2 * nodes] = cuts[feature, last_bin]
            place = 2 * place + (
                bins[feature[place], np.arange(len(rows))] > last_bin[place]
            )
        steps = np.bincount(place, gradient, width) / (
            np.bincount(place, curvature, width) + _L2_PENALTY
        )
        trees.leaves[tree] = rate * steps
        scores += trees.leaves[tree, place]
    return trees


def _find_best_splits(
    bins: np.ndarray,
    place: np.ndarray,
    nodes: int,
    gradient: np.ndarray,
    curvature: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, the feature and the last bin of the left side that lower the loss most."""
    gains, first_cell = [], place * _NUM_BINS
    for values in bins:
        cell = first_cell + values
        pull, weight = (
            np.bincount(cell, x, nodes * _NUM_BINS).reshape(nodes, -1).cumsum(1)
            for x in (gradient, curvature)
        )
        right_pull = pull[:, -1:] - pull
        right_weight = weight[:, -1:] - weight
        gains.append(
            pull**2 / (weight + _L2_PENALTY)
            + right_pull**2 / (right_weight + _L2_PENALTY)
        )
    return np.divmod(np.hstack(gains).argmax(axis=1), _NUM_BINS)
