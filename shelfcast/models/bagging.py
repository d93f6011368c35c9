"""Train a random forest on a large dataset, one block of rows at a time.

MLlib traverses every tree for every row at each level. Here a task selects a node's rows with bit masks, aggregates
them by feature bundle, and scans only the smaller of two sibling nodes. The bins, gains and random sampling match
MLlib's, so the resulting trees do too.

Different features often split a node's training rows identically and differ only on unseen rows. In MLlib,
floating-point rounding breaks these ties, so the few tied splits are aggregated again in MLlib's summation order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import SparkSession

from shelfcast.concurrency import map_concurrently
from shelfcast.models.bins import Block, bin_partitions, rebinned
from shelfcast.models.draws import (
    BootstrapCache,
    bootstrap_counts,
    sample_feature_subsets,
    get_mllib_tree_order,
)
from shelfcast.models.forests import split_into_subforests
from shelfcast.models.memory import (
    estimate_subforest_memory_fraction,
    fit_memory_budget,
)
from shelfcast.models.sheets import ColumnarDataset
from shelfcast.models.trees import (
    Cut,
    Splits,
    Tree,
    AdditiveTreeModel,
    find_best_splits,
    build_node_arrays,
)

# A block, paired with its partition index and its bootstrap counts by tree and row.
BaggedBlock = tuple[Block, tuple[int, np.ndarray]]
# A tree index and the ID of a node in that tree.
Node = tuple[int, int]
# Per node: the count, weight and weighted label in each bin of each feature, and the weighted sum of squared labels.
Totals = tuple[np.ndarray, np.ndarray]

# Below this row count, starting the Python tasks takes longer than MLlib's passes over the data.
LEAST_ROWS = 250_000
# Capped because a model allocates every node of a full tree, and a task every (code, bin) pair.
MOST_LEVELS, MOST_BINS = 10, 128
# A forest's histograms are large, so limit the blocks a task aggregates and the bytes it sends per pass.
BLOCKS_PER_TASK, BYTES_PER_PASS = 20, 12 << 20
# Maximum reduce fan-in: neither a task nor the driver receives totals from more tasks than this.
MAX_TOTALS_PER_BATCH = 16
# Large enough for efficient matrix multiplication, and small enough for the per-code totals to use little memory.
MAX_NODES_PER_BATCH = 32
# Executors run tasks for one subforest while the driver splits the nodes of another.
MAX_CONCURRENT_SUBFORESTS = 3
# A node is considered pure if its variance is below this fraction of its mean squared label.
IMPURITY_TOLERANCE = 1e-14


def supports_block_bagging(regressor: Estimator, rows: int, num_features: int) -> bool:
    """Return whether ``fit_bagged_forest`` supports this regressor and data size.

    It requires full bootstrap samples and a third of the features per node.
    """
    if not isinstance(regressor, RandomForestRegressor):
        return False
    max_nodes_per_level = split_into_subforests(regressor)[-1].getNumTrees() * 2 ** (
        regressor.getMaxDepth() - 1
    )
    bytes_per_node = 32 * math.ceil(num_features / 3) * regressor.getMaxBins()
    return (
        rows >= LEAST_ROWS
        and (regressor.getBootstrap(), regressor.getFeatureSubsetStrategy())
        == (True, "onethird")
        and (regressor.getSubsamplingRate(), regressor.getMinWeightFractionPerNode())
        == (1, 0)
        and 1 <= regressor.getMaxDepth() <= MOST_LEVELS
        and regressor.getMaxBins() <= MOST_BINS
        and max_nodes_per_level * bytes_per_node <= regressor.getMaxMemoryInMB() << 20
        and not regressor.getLeafCol()
    )


def fit_bagged_forest(
    regressor: RandomForestRegressor,
    edges: Sequence[Sequence[np.ndarray]],
    dataset: ColumnarDataset,
    num_partitions: int,
    bootstrap_cache: BootstrapCache | None = None,
) -> Forest:
    """Fit a random forest as a set of subforests. Bootstrap samples depend on the row layout across ``num_partitions``.

    Each subforest has its own bin ``edges``. Rows are binned once by the union of all edges, and each subforest merges
    those bins. Forests with a single subforest reuse identical samples when given the same ``bootstrap_cache``.
    """
    spark = dataset.table.sparkSession
    subforests = split_into_subforests(regressor)
    get_counts = (
        bootstrap_cache.counts
        if bootstrap_cache and len(subforests) == 1
        else bootstrap_counts
    )
    all_edges = [reduce(np.union1d, feature_edges) for feature_edges in zip(*edges)]
    memory_fraction = estimate_subforest_memory_fraction(
        spark, dataset.size, len(all_edges), subforests[-1].getNumTrees()
    )
    concurrency = max(
        min(int(1 / memory_fraction), len(subforests), MAX_CONCURRENT_SUBFORESTS), 1
    )

    def train_subforest(index: int) -> list[np.ndarray]:
        subforest_blocks = (
            blocks.map(partial(rebinned, all_edges, edges[index]))
            if len(subforests) > 1
            else blocks
        )
        counts = get_counts(
            spark,
            num_partitions,
            max_rows,
            subforests[index].getNumTrees(),
            subforests[index].getSeed(),
        )
        return build_node_arrays(
            _fit_subforest(
                spark, subforests[index], edges[index], subforest_blocks, counts
            ),
            edges[index],
        )

    with fit_memory_budget.take(memory_fraction * concurrency):
        blocks = bin_partitions(dataset, all_edges, num_partitions).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            max_rows = blocks.map(lambda block: len(block[1])).max()
            node_arrays = map_concurrently(
                spark, train_subforest, range(len(subforests)), at_once=concurrency
            )
        finally:
            blocks.unpersist()
    features, thresholds, means = map(np.concatenate, zip(*node_arrays))
    return Forest(
        regressor.getFeaturesCol(),
        regressor.getPredictionCol(),
        features,
        thresholds,
        means / len(means),
    )


@dataclass(eq=False)
class Forest(AdditiveTreeModel):
    """Random forest model. Node values are divided by the tree count, so summing the trees gives their mean."""


def _fit_subforest(
    spark: SparkSession,
    subforest: RandomForestRegressor,
    edges: Sequence[np.ndarray],
    blocks: RDD[Block],
    counts: RDD,
) -> list[Tree]:
    """Fit a subforest's trees, given one block per partition and the bootstrap ``counts`` of its rows."""
    num_partitions = blocks.getNumPartitions()
    num_cores = spark.sparkContext.defaultParallelism
    bagged_rdd = blocks.zip(counts).coalesce(
        num_cores * math.ceil(num_partitions / (num_cores * BLOCKS_PER_TASK))
    )
    try:
        return _grow(
            spark,
            subforest,
            edges,
            bagged_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER),
        )
    finally:
        bagged_rdd.unpersist()


def _grow(
    spark: SparkSession,
    subforest: RandomForestRegressor,
    edges: Sequence[np.ndarray],
    bagged_rdd: RDD[BaggedBlock],
) -> list[Tree]:
    """Grow all trees together, level by level. Each node's value is its mean label."""
    max_depth = subforest.getMaxDepth()
    widths = np.array([len(feature_edges) + 1 for feature_edges in edges])
    limits = (subforest.getMinInstancesPerNode(), subforest.getMinInfoGain())
    bin_mask = np.arange(widths.max()) < widths[:, None]
    feature_subsets = sample_feature_subsets(
        spark, len(edges), math.ceil(len(edges) / 3), subforest.getSeed()
    )
    splits = [{} for _ in range(subforest.getNumTrees())]
    values = np.zeros((subforest.getNumTrees(), 2 << max_depth))
    frontier = [(tree, 1) for tree in range(len(splits))]
    level_totals, nodes_to_scan = {}, set(frontier)
    while frontier:
        node_totals = dict(_read(bagged_rdd, splits, sorted(nodes_to_scan), widths))
        for tree, node in set(frontier) - nodes_to_scan:
            node_totals[tree, node] = tuple(
                map(
                    np.subtract,
                    level_totals[tree, node // 2],
                    node_totals[tree, node ^ 1],
                )
            )
        level_totals, nodes_to_scan, candidates, children = node_totals, set(), {}, {}
        for tree, node in reversed(frontier):
            (flat_histogram, sum_squares), histogram = level_totals[
                tree, node
            ], np.zeros((3, *bin_mask.shape))
            histogram[:, bin_mask] = np.where(
                flat_histogram[0] > 0, flat_histogram, 0.0
            )
            _, weight, label_sum = histogram[:, 0].sum(axis=1)
            if (
                node == 1
                or sum_squares - label_sum**2 / weight
                > IMPURITY_TOLERANCE * sum_squares
            ):
                values[tree, node], children[tree] = (
                    label_sum / weight if weight else 0.0
                ), []
                candidates[tree, node] = _find_candidate_splits(
                    histogram, next(feature_subsets), limits
                )

        resolved_ties = _break_split_ties(
            bagged_rdd,
            splits,
            {node: list(cuts) for node, cuts in candidates.items() if len(cuts) > 1},
            widths,
        )
        for tree, node in filter(candidates.get, candidates):
            splits[tree][node] = cut = resolved_ties.get((tree, node)) or next(
                iter(candidates[tree, node])
            )
            left, right = candidates[tree, node][cut]
            values[tree, 2 * node], values[tree, 2 * node + 1] = (
                left[2] / left[1],
                right[2] / right[1],
            )
            if node.bit_length() < max_depth:
                children[tree] += [2 * node, 2 * node + 1]
                nodes_to_scan.add((tree, 2 * node + int(right[0] < left[0])))
        frontier = [
            (tree, node)
            for tree in get_mllib_tree_order(spark, children)
            for node in children[tree]
        ]
    return list(zip(splits, values))


def _find_candidate_splits(
    histogram: np.ndarray, feature_subset: list[int], limits: tuple[int, float]
) -> dict[Cut, tuple[np.ndarray, ...]]:
    """Run ``find_best_splits`` on ``feature_subset``, keeping only the first of any that bin the rows identically."""
    distinct_splits = {}
    for (index, edge), (left, right) in find_best_splits(
        histogram[:, feature_subset], *limits
    ).items():
        counts = histogram[0, feature_subset[index]]
        is_increasing = left[2] / left[1] < right[2] / right[1]
        distinct_splits.setdefault(
            (counts[counts > 0].tobytes(), is_increasing),
            ((feature_subset[index], edge), (left, right)),
        )
    return dict(distinct_splits.values())


def _read(
    bagged_rdd: RDD[BaggedBlock],
    splits: list[Splits],
    nodes: list[Node],
    widths: np.ndarray,
) -> Iterator[tuple[Node, Totals]]:
    """Yield each of ``nodes`` with its totals aggregated over all blocks."""
    reduce_depth = max(
        math.ceil(math.log(bagged_rdd.getNumPartitions(), MAX_TOTALS_PER_BATCH)), 1
    )
    batch_size = math.ceil(BYTES_PER_PASS / np.zeros((3, widths.sum())).nbytes)
    for batch in (
        nodes[start : start + batch_size] for start in range(0, len(nodes), batch_size)
    ):
        totals = bagged_rdd.map(partial(_compute_node_totals, splits, batch, widths))
        yield from zip(
            batch,
            zip(
                *totals.treeReduce(
                    lambda *pair: tuple(map(np.add, *pair)), reduce_depth
                )
            ),
        )


def _break_split_ties(
    bagged_rdd: RDD[BaggedBlock],
    splits: list[Splits],
    tied: dict[Node, list[Cut]],
    widths: np.ndarray,
) -> dict[Node, Cut]:
    """For each node, select the ``tied`` split with the highest gain when summing rows, then partitions, in order."""
    if not tied:
        return {}

    def select_best_split(
        entry: tuple[Node, Iterable[tuple[int, np.ndarray]]],
    ) -> tuple[Node, Cut]:
        (tree, node), partition_moments = entry
        parent_cumsum, *split_cumsums = sum(
            moments for _, moments in sorted(partition_moments)
        ).cumsum(axis=2)
        node_totals = (
            _get_child_totals(parent_cumsum, splits[tree][node // 2])[node % 2]
            if node > 1
            else parent_cumsum[:, -1]
        )
        variance, gains = _variance(*node_totals), []
        for left, right in map(_get_child_totals, split_cumsums, tied[tree, node]):
            weight = left[0] + right[0]
            gains.append(
                variance
                - left[0] / weight * _variance(*left)
                - right[0] / weight * _variance(*right)
            )
        return (tree, node), tied[tree, node][np.argmax(gains)]

    moments = bagged_rdd.flatMap(partial(_moments, splits, tied, widths))
    return (
        moments.groupByKey(bagged_rdd.getNumPartitions(), sum)
        .map(select_best_split)
        .collectAsMap()
    )


def _get_child_totals(running: np.ndarray, cut: Cut) -> tuple[np.ndarray, np.ndarray]:
    return running[:, cut[1]], running[:, -1] - running[:, cut[1]]


def _variance(weight: float, label_sum: float, sum_squares: float) -> float:
    return (sum_squares - label_sum * label_sum / weight) / weight


def _columns(block: Block) -> Callable[[int], np.ndarray]:
    """Return a memoized function that decodes a feature's bin indices for all rows of a block."""
    return cache(
        lambda feature: next(
            bins[feature].take(codes) for codes, bins in block[0] if feature in bins
        )
    )


def _iter_bootstrap_rows(
    splits: list[Splits], nodes: Iterable[Node], bagged: BaggedBlock
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each node's in-bag row indices, bootstrap counts, count-scaled weights and labels. Runs on executors."""
    block, (_, counts) = bagged
    (_, labels, weights), get_bins = block, _columns(block)
    get_right_mask = cache(lambda feature, edge: np.packbits(get_bins(feature) > edge))
    get_in_bag_mask = cache(lambda tree: np.packbits(counts[tree, : len(labels)] > 0))
    for tree, node in nodes:
        mask = get_in_bag_mask(tree)
        while node > 1:
            node, is_right = divmod(node, 2)
            mask = mask & (
                get_right_mask(*splits[tree][node])
                if is_right
                else ~get_right_mask(*splits[tree][node])
            )
        rows = np.flatnonzero(np.unpackbits(mask).view(bool))
        sample_counts = counts[tree].take(rows).astype(float)
        yield rows, sample_counts, sample_counts * weights.take(rows), labels.take(rows)


def _compute_node_totals(
    splits: list[Splits], nodes: Sequence[Node], widths: np.ndarray, bagged: BaggedBlock
) -> Totals:
    """Compute one block's totals for ``nodes``, aggregating by bundle code and then by bin. Runs on executors."""
    bundles = bagged[0][0]
    histograms = []
    sum_squares = []
    one_hot_matrices = [
        np.hstack([np.eye(widths[feature])[lookup] for feature, lookup in bins.items()])
        for _, bins in bundles
    ]
    code_totals = [[] for _ in bundles]
    for rows, sample_counts, weights, labels in _iter_bootstrap_rows(
        splits, nodes, bagged
    ):
        row_stats = sample_counts, weights, weights * labels
        sum_squares.append(row_stats[2] @ labels)
        for (codes, _), one_hot, totals in zip(bundles, one_hot_matrices, code_totals):
            codes = codes.take(rows).astype(np.intp)
            totals += [np.bincount(codes, stat, len(one_hot)) for stat in row_stats]
        if len(sum_squares) % MAX_NODES_PER_BATCH == 0 or len(sum_squares) == len(
            nodes
        ):
            histograms.append(
                np.hstack(
                    [
                        np.array(totals) @ one_hot
                        for totals, one_hot in zip(code_totals, one_hot_matrices)
                    ]
                )
            )
            code_totals = [[] for _ in bundles]
    return np.concatenate(histograms).reshape(len(nodes), 3, -1), np.array(sum_squares)


def _moments(
    splits: list[Splits],
    tied: Mapping[Node, Sequence[Cut]],
    widths: np.ndarray,
    bagged: BaggedBlock,
) -> Iterator[tuple[Node, tuple[int, np.ndarray]]]:
    """Yield one block's per-bin weight, weighted label sum and sum of squares for each node's ``tied`` features.

    The moments of the parent's split come first, since the node's variance is derived from them. A root acts as its
    own parent. Runs on executors.
    """
    get_bins = _columns(bagged[0])
    partition_id = bagged[1][0]
    samples = _iter_bootstrap_rows(
        splits,
        [(tree, node_id) for tree, node in tied for node_id in (node // 2 or 1, node)],
        bagged,
    )
    for ((tree, node), cuts), parent_sample, node_sample in zip(
        tied.items(), samples, samples
    ):
        feature_samples = [
            (splits[tree].get(node // 2, cuts[0])[0], parent_sample),
            *((feature, node_sample) for feature, _ in cuts),
        ]
        num_bins, moments = max(widths[feature] for feature, _ in feature_samples), []
        for feature, (rows, _, weights, labels) in feature_samples:
            bins, row_stats = get_bins(feature).take(rows), (
                weights,
                weights * labels,
                weights * labels * labels,
            )
            moments.append([np.bincount(bins, stat, num_bins) for stat in row_stats])
        yield (tree, node), (partition_id, np.array(moments))
