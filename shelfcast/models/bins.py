"""Encode tree training data as blocks of bin indices, which tasks aggregate one column at a time.

Correlated features, such as calendar features, have few distinct bin combinations. A block dictionary-encodes each such
feature bundle as one code per row. Rows are aggregated by code, and the totals then expanded to per-feature histograms.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.sheets import (
    TIME,
    Arrays,
    ColumnarBatch,
    ColumnarDataset,
    column,
    in_pieces,
    repartition_and_sort,
    get_labels_and_weights,
)

# One code per row, and a code-to-bin lookup table for each feature.
Bundle = tuple[np.ndarray, dict[int, np.ndarray]]
# The feature bundles, targets and weights of a chunk of rows.
Block = tuple[list[Bundle], np.ndarray, np.ndarray]

ROWS_PER_BLOCK, CODES_PER_BUNDLE = 500_000, 4096
# MLlib computes bin edges from a sample of about this many rows, and then bins all rows.
EDGE_SAMPLE_ROWS = 10_000


def edge_sample_fraction(rows: int, max_bins: int) -> float:
    """Return the fraction of ``rows`` to sample when computing the edges of ``max_bins`` bins."""
    return min(max(max_bins**2, EDGE_SAMPLE_ROWS) / rows, 1.0)


def edge_sample(
    spark: SparkSession, partitions: int, rows: int, fraction: float, seed: int
) -> Arrays:
    """Return the partition and offset of each row that MLlib samples for bin edges, given ``rows`` per partition."""
    row_ids_df = spark.range(partitions * rows, numPartitions=partitions)
    # ``DataFrame.sample`` would select different rows.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_jrdd = row_ids_df._jdf.javaRDD().sample(False, fraction, seed)
    sampled_df = DataFrame(
        spark._jsparkSession.createDataset(
            sampled_jrdd.rdd(), row_ids_df._jdf.encoder()
        ).toDF(),
        spark,
    )
    return np.divmod(sampled_df.toArrow()[0].to_numpy(), rows)


def compute_bin_edges(
    sample: Arrays, expected_weight: float, max_bins: int
) -> list[np.ndarray]:
    """Compute each feature's bin edges from a (labels, weights, features) sample and its expected total weight."""
    _, weights, features = sample
    return [_edges(values, weights, expected_weight, max_bins) for values in features]


def bin_rows(dataset: ColumnarDataset, edges: Sequence[np.ndarray]) -> RDD[Block]:
    """Bin all rows into blocks without repartitioning."""
    return _bin_chunks(dataset, edges).map(
        partial(_build_block, _bin_calendar_features(dataset, edges))
    )


def bin_partitions(
    dataset: ColumnarDataset, edges: Sequence[np.ndarray], partitions: int
) -> RDD[Block]:
    """Bin all rows and ``repartition_and_sort`` them into ``partitions`` of bounded size.

    Each partition yields exactly one block, even if it is empty.
    """
    empty_block = (
        _bundle_features(np.zeros((len(edges), 0), np.uint8)),
        np.zeros(0),
        np.zeros(0),
    )
    calendar = _bin_calendar_features(dataset, edges)
    chunks = repartition_and_sort(
        _bin_chunks(dataset, edges, "hashes", "order"), partitions
    )
    return chunks.mapPartitions(
        lambda partition: [_build_block(calendar, chunk[1:]) for _, chunk in partition]
        or [empty_block]
    )


def rebinned(
    edges: Sequence[np.ndarray], fewer: Sequence[np.ndarray], block: Block
) -> Block:
    """Rebin a block from ``edges`` to ``fewer``, a subset of those edges."""
    bin_maps = [
        np.searchsorted(new_edges, np.append(old_edges, np.inf))
        for old_edges, new_edges in zip(edges, fewer)
    ]
    dtype = np.min_scalar_type(max(map(len, fewer)))
    bins = [
        bin_maps[feature][lookup].astype(dtype).take(codes)
        for codes, lookups in block[0]
        for feature, lookup in lookups.items()
    ]
    return _bundle_features(np.array(bins)), *block[1:]


def is_above_edge(
    block: Block, rows: np.ndarray, feature: int, edge_index: int
) -> np.ndarray:
    """Return a boolean mask of the ``rows`` whose ``feature`` lies above the bin edge at ``edge_index``."""
    codes, lookups = next(bundle for bundle in block[0] if feature in bundle[1])
    return (lookups[feature] > edge_index).take(codes.take(rows))


def build_histogram(
    block: Block, rows: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Aggregate the count, weight and weighted target of the given ``rows`` of a block by feature and bin."""
    bundles, targets, weights = block
    histogram = np.zeros((3, *shape))
    weights = weights.take(rows)
    row_stats = (None, weights, weights * targets.take(rows))
    for codes, lookups in bundles:
        codes = codes.take(rows).astype(np.intp)
        for bin_totals, stat in zip(histogram, row_stats):
            code_totals = np.bincount(codes, stat)
            for feature, lookup in lookups.items():
                bin_totals[feature] = np.bincount(
                    lookup[: len(code_totals)], code_totals, shape[1]
                )
    return histogram


def _bin_chunks(
    dataset: ColumnarDataset, edges: Sequence[np.ndarray], *leading_fields: str
) -> RDD[Arrays]:
    """Return block-sized chunks of any ``leading_fields``, the non-calendar feature bins, times, labels and weights."""
    dtype = np.min_scalar_type(max(map(len, edges)))
    row_features = [
        (name, feature_edges)
        for name, feature_edges in zip(dataset.predictors, edges)
        if name not in dataset.calendar
    ]

    def bin_batch(batch: ColumnarBatch, *fields: np.ndarray) -> Arrays:
        times = column(batch, TIME)
        bins = [
            np.searchsorted(feature_edges, _require_finite(batch[name][1]))
            .astype(dtype)
            .take(batch[name][0])
            for name, feature_edges in row_features
        ]
        bins = np.array(bins, dtype).reshape(len(row_features), len(times))
        return (
            *fields,
            bins,
            times.astype(np.min_scalar_type(times.max())),
            *map(_require_finite, get_labels_and_weights(batch)),
        )

    binned_rdd = dataset.read("sheet", *leading_fields).map(
        lambda fields: bin_batch(*fields)
    )
    return binned_rdd.mapPartitions(partial(in_pieces, rows=ROWS_PER_BLOCK))


def _bin_calendar_features(
    dataset: ColumnarDataset, edges: Sequence[np.ndarray]
) -> list[Bundle]:
    """Bin and bundle the calendar features, with one code per time index."""
    feature_values = {
        feature: dataset.calendar[name]
        for feature, name in enumerate(dataset.predictors)
        if name in dataset.calendar
    }
    bins = [
        np.searchsorted(edges[feature], _require_finite(values))
        for feature, values in feature_values.items()
    ]
    return _bundle_features(
        np.array(bins, np.min_scalar_type(max(map(len, edges)))), list(feature_values)
    )


def _build_block(calendar: Sequence[Bundle], piece: Arrays) -> Block:
    bins, times, labels, weights = piece
    calendar_features = {feature for _, lookups in calendar for feature in lookups}
    row_bundles = _bundle_features(
        bins,
        [
            feature
            for feature in range(len(bins) + len(calendar_features))
            if feature not in calendar_features
        ],
    )
    return (
        row_bundles + [(codes.take(times), lookups) for codes, lookups in calendar],
        labels,
        weights,
    )


def _require_finite(numbers: np.ndarray) -> np.ndarray:
    if not np.isfinite(numbers).all():
        raise ValueError(
            "features, labels and weights must be neither NaN nor infinite"
        )
    return numbers


def _edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return weighted quantile edges at midpoints between sampled values.

    Any shortfall from ``expected_weight`` is assigned to the value 0.
    """
    is_nonzero = values != 0
    values = values[is_nonzero]
    weights = weights[is_nonzero]
    if (missing_weight := expected_weight - weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, missing_weight)
    unique_values, inverse = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    edges = []
    target_weight = expected_weight / max_bins
    cumulative_weights = np.bincount(inverse, weights).cumsum().tolist()
    for midpoint, current_weight, next_weight in zip(
        midpoints.tolist(), cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(midpoint)
            target_weight += expected_weight / max_bins
    return np.array(edges)


def _bundle_features(
    bins: np.ndarray, features: Sequence[int] | None = None
) -> list[Bundle]:
    """Greedily bundle consecutive ``features`` (default: all) while their codes fit within ``CODES_PER_BUNDLE``."""
    bundles = []
    num_bins = int(bins.max(initial=0)) + 1
    for feature, feature_bins in zip(features or range(len(bins)), bins):
        if bundles:
            codes, lookups = bundles[-1]
            pair_codes = codes.astype(np.intp) * num_bins + feature_bins
            is_present = np.bincount(pair_codes) > 0
            if is_present.sum() <= CODES_PER_BUNDLE:
                previous_codes, new_lookup = np.divmod(
                    np.flatnonzero(is_present), num_bins
                )
                lookups = {
                    bundled_feature: lookup[previous_codes]
                    for bundled_feature, lookup in lookups.items()
                }
                codes = (is_present.cumsum() - 1).astype(np.uint16).take(pair_codes)
                bundles[-1] = codes, lookups | {feature: new_lookup.astype(bins.dtype)}
                continue
        bundles.append(
            (
                feature_bins.astype(np.uint16),
                {
                    feature: np.arange(int(feature_bins.max(initial=0)) + 1).astype(
                        bins.dtype
                    )
                },
            )
        )
    return bundles
