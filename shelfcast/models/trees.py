"""Split finding and ensemble prediction for regression trees trained on binned features."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.models.numeric import NumericModel

# A split point: (feature index, bin edge index).
Cut = tuple[int, int]
# Maps each internal node to its split point. Node 1 is the root; node n has children 2n and 2n + 1.
Splits = dict[int, Cut]
# A tree's splits and each node's contribution to the prediction.
Tree = tuple[Splits, np.ndarray]

# Gains within this relative tolerance are treated as tied.
GAIN_TIE_TOLERANCE = 1e-10


@dataclass(eq=False)
class AdditiveTreeModel(NumericModel):
    """Predicts the sum of its trees' outputs. The arrays have shape (trees, nodes); leaves have feature index -1."""

    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match the MLlib API."""
        return len(self.values)

    def kernel(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that sums the per-tree predictions in order."""
        node_arrays = self.features, self.thresholds, self.values
        return lambda matrix: sum(predict_per_tree(matrix, *node_arrays))


def find_best_splits(
    histogram: np.ndarray, min_rows: int, min_gain: float
) -> dict[Cut, tuple[np.ndarray, np.ndarray]]:
    """Return the splits tied for the largest variance reduction, if any, each with its left and right totals."""
    cumulative = histogram.cumsum(axis=2)
    left = cumulative[..., :-1]
    right = cumulative[..., -1:] - cumulative[..., :-1]
    with np.errstate(all="ignore"):
        gains = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / cumulative[1, :, -1:]) ** 2
        )
    gains = np.where(
        (np.minimum(left[0], right[0]) >= min_rows) & (gains >= min_gain), gains, 0.0
    )
    tied = (
        np.argwhere(gains >= gains.max() * (1 - GAIN_TIE_TOLERANCE)).tolist()
        if gains.any()
        else []
    )
    return {
        (feature, edge): (left[:, feature, edge].copy(), right[:, feature, edge].copy())
        for feature, edge in tied
    }


def build_node_arrays(
    trees: Sequence[Tree], bin_edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Build the node arrays of an ``AdditiveTreeModel`` from trees trained on features binned by ``bin_edges``."""
    return [
        np.array(arrays)
        for arrays in zip(*(_tree_to_arrays(tree, bin_edges) for tree in trees))
    ]


def predict_per_tree(
    matrix: np.ndarray, *node_arrays: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each tree's predictions for a feature ``matrix`` from ``AdditiveTreeModel`` arrays. Runs inside a task."""
    rows = np.arange(len(matrix))
    flat_matrix = matrix.T.ravel()
    for features, thresholds, values in zip(*node_arrays):
        # Leaves point to themselves and have an infinite threshold, so a row that reaches one stays there.
        is_split = features >= 0
        node = np.ones(len(rows), np.intp)
        left_children = np.arange(len(is_split)) * (1 + is_split)
        node_thresholds = np.where(is_split, thresholds, np.inf)
        offsets = features * is_split * len(rows)
        for _ in range(int(np.flatnonzero(is_split).max(initial=0)).bit_length()):
            node = left_children.take(node) + (
                flat_matrix.take(offsets.take(node) + rows) > node_thresholds.take(node)
            )
        yield values.take(node)


def _tree_to_arrays(
    tree: Tree, bin_edges: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    splits, values = tree
    features = np.full(len(values), -1)
    thresholds = np.zeros(len(values))
    for node, (feature, edge) in splits.items():
        features[node], thresholds[node] = feature, bin_edges[feature][edge]
    return features, thresholds, values
