"""Train gradient-boosted trees on a large dataset, one block of rows at a time.

MLlib stores every training row as several objects and iterates over them for each level of each tree. Here each task
builds histograms for a block of binned rows, Spark sums them, and only the smaller of two sibling nodes is scanned. The
bins, gains and stopping rules match MLlib's, so the resulting trees do too, up to rounding. When splits have equal
gain, the first is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.bins import Block, is_above_edge, build_histogram
from shelfcast.models.trees import (
    Splits,
    Tree,
    AdditiveTreeModel,
    find_best_splits,
    predict_per_tree,
    build_node_arrays,
)
from shelfcast.session import register_pickle_by_value

# Below this row count, starting the Python tasks takes longer than MLlib's passes over the data.
LEAST_ROWS = 250_000
# These bound the size of the histograms that a task sends per pass.
MOST_LEVELS, MOST_BINS = 8, 128
# Maximum reduce fan-in: neither a task nor the driver sums the totals of more blocks than this.
MAX_TOTALS_PER_BATCH = 512
# Recompute the residuals from the labels after this many trees to bound the RDD lineage.
TREES_PER_LINEAGE = 32


def supports_block_boosting(regressor: Estimator, rows: int) -> bool:
    """Return whether ``boost`` supports this regressor and row count. It requires squared loss and no subsampling."""
    return (
        isinstance(regressor, GBTRegressor)
        and rows >= LEAST_ROWS
        and (regressor.getLossType(), regressor.getFeatureSubsetStrategy())
        == ("squared", "all")
        and (regressor.getSubsamplingRate(), regressor.getMinWeightFractionPerNode())
        == (1, 0)
        and regressor.getMaxDepth() <= MOST_LEVELS
        and regressor.getMaxBins() <= MOST_BINS
        and not regressor.getLeafCol()
    )


def boost(
    regressor: GBTRegressor,
    edges: Sequence[np.ndarray],
    blocks: RDD[Block],
    validation_blocks: RDD[Block] | None = None,
) -> BoostedTrees:
    """Fit ``regressor`` on ``blocks`` binned by ``edges``, with early stopping on ``validation_blocks`` if given."""
    trees, best_error = [], math.inf
    with ExitStack() as stack:
        training = stack.enter_context(closing(ResidualBlocks(blocks)))
        validation = (
            stack.enter_context(closing(ResidualBlocks(validation_blocks)))
            if validation_blocks
            else None
        )
        while len(trees) < regressor.getMaxIter():
            # The first tree fits the labels. Later trees fit the loss gradient, which is twice the residual.
            tree = _grow(
                training,
                regressor,
                edges,
                2 * regressor.getStepSize() if trees else 1.0,
            )
            if validation:
                validation.subtract(tree)
                error = np.divide(*validation.total(_sum_squared_error))
                if best_error - error < regressor.getValidationTol() * max(error, 0.01):
                    break
                best_error = error
            training.subtract(tree)
            trees.append(tree)
    return BoostedTrees(
        regressor.getFeaturesCol(),
        regressor.getPredictionCol(),
        *build_node_arrays(trees, edges),
    )


@dataclass(eq=False)
class BoostedTrees(AdditiveTreeModel):
    """Gradient-boosted model in which each tree fits the residuals of the preceding trees."""

    def squared_errors(self, df: DataFrame) -> list[float]:
        """Return the weighted MSE after each tree. ``df`` must hold the label, weight and features, in that order."""
        register_pickle_by_value()
        node_arrays = self.features, self.thresholds, self.values

        def compute_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                labels, weights, *features = (
                    column.to_numpy() for column in batch.columns
                )
                staged_predictions = np.cumsum(
                    list(predict_per_tree(np.array(features).T, *node_arrays)), axis=0
                )
                losses = ((staged_predictions - labels) ** 2 * weights).sum(axis=1)
                total_weight = np.full(len(losses), weights.sum())
                yield pa.record_batch(
                    {
                        "tree": np.arange(len(losses)),
                        "loss": losses,
                        "weight": total_weight,
                    }
                )

        losses_by_tree = df.mapInArrow(
            compute_losses, "tree long, loss double, weight double"
        ).groupBy("tree")
        return [
            error
            for _, error in sorted(
                losses_by_tree.agg(F.sum("loss") / F.sum("weight")).collect()
            )
        ]


class ResidualBlocks:
    """Cached blocks whose targets are the residuals of the trees fitted so far."""

    def __init__(self, labelled: RDD[Block]) -> None:
        self._trees = []
        self._versions = [labelled.persist(StorageLevel.MEMORY_AND_DISK_DESER)]

    def subtract(self, tree: Tree) -> None:
        """Subtract a tree's predictions from the targets. Evaluated lazily, as part of the next pass."""
        self._trees.append(tree)
        reset_lineage = len(self._trees) % TREES_PER_LINEAGE == 0
        blocks, trees = (
            (self._versions[0], list(self._trees))
            if reset_lineage
            else (self._versions[-1], [tree])
        )
        self._versions.append(
            blocks.map(partial(reduce, _subtract_tree_predictions, trees)).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )

    def total(self, func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to every block and sum the results."""
        blocks = self._versions[-1]
        reduce_depth = max(
            math.ceil(math.log(blocks.getNumPartitions(), MAX_TOTALS_PER_BATCH)), 1
        )
        total = blocks.map(func).treeReduce(np.add, reduce_depth)
        while len(self._versions) > 2:
            self._versions.pop(1).unpersist()
        return total

    def close(self) -> None:
        """Unpersist all cached RDDs."""
        while self._versions:
            self._versions.pop().unpersist()


def _grow(
    residuals: ResidualBlocks,
    regressor: GBTRegressor,
    edges: Sequence[np.ndarray],
    step_size: float,
) -> Tree:
    """Grow one tree, using one pass per level. Each node's value is ``step_size`` times its mean residual."""
    shape = (len(edges), max(map(len, edges)) + 1)
    max_depth = regressor.getMaxDepth()
    splits, values, level_histograms, nodes_to_scan = (
        {},
        np.zeros(2 << max_depth),
        {},
        [1],
    )
    while nodes_to_scan:
        histograms = dict(
            zip(
                nodes_to_scan,
                residuals.total(
                    partial(_compute_histograms, dict(splits), nodes_to_scan, shape)
                ),
            )
        )
        level_histograms, nodes_to_scan = (
            histograms
            | {
                node ^ 1: level_histograms[node // 2] - histograms[node]
                for node in histograms
                if node > 1
            },
            [],
        )
        for node, histogram in level_histograms.items():
            values[node] = histogram[2, 0].sum() / histogram[1, 0].sum()
            if max_depth and (
                best_splits := find_best_splits(
                    histogram,
                    regressor.getMinInstancesPerNode(),
                    regressor.getMinInfoGain(),
                )
            ):
                splits[node], (left, right) = next(iter(best_splits.items()))
                values[2 * node], values[2 * node + 1] = (
                    left[2] / left[1],
                    right[2] / right[1],
                )
                if node.bit_length() < max_depth:
                    nodes_to_scan.append(2 * node + int(right[0] < left[0]))
    return splits, step_size * values


def _get_leaf_rows(block: Block, splits: Splits) -> dict[int, np.ndarray]:
    """Return the block's row indices for each leaf node."""
    leaves = {1: np.arange(len(block[1]))}
    for node, split in sorted(splits.items()):
        rows = leaves.pop(node)
        is_right = is_above_edge(block, rows, *split)
        leaves[2 * node], leaves[2 * node + 1] = rows.compress(
            ~is_right
        ), rows.compress(is_right)
    return leaves


def _compute_histograms(
    splits: Splits, nodes: Sequence[int], shape: tuple[int, int], block: Block
) -> np.ndarray:
    leaves = _get_leaf_rows(block, splits)
    return np.array([build_histogram(block, leaves[node], shape) for node in nodes])


def _subtract_tree_predictions(block: Block, tree: Tree) -> Block:
    (splits, values), predictions = tree, np.empty(len(block[1]))
    for node, rows in _get_leaf_rows(block, splits).items():
        predictions[rows] = values[node]
    return block[0], block[1] - predictions, block[2]


def _sum_squared_error(block: Block) -> np.ndarray:
    _, residuals, weights = block
    return np.array([(weights * residuals**2).sum(), weights.sum()])
