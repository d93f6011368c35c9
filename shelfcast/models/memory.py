"""Estimate executor memory usage per fit, to limit concurrent fits to the available memory.

MLlib caches a binned copy of the training data for every tree-based fit and scans it once per level of each tree. When
these copies exceed memory they evict each other to disk, and every later pass has to deserialize all of its rows.
"""

from __future__ import annotations

from statistics import median_low

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import WeightedSemaphore

# Fraction of executor memory budgeted for caching by all concurrent fits; the rest is for sorts, joins and other caches.
FITS_PART = 0.5
# A cached row stores one number per feature and per forest tree, plus object overhead and boosting residuals.
BYTES_PER_NUMBER, BYTES_PER_ROW = 4, 200
# Block-based boosting keeps up to three versions of a row, each with a target, a weight and about a byte per feature.
BLOCK_VERSIONS, BYTES_PER_BLOCK_ROW = 3, 16

fit_memory_budget = WeightedSemaphore()


def estimate_fit_memory_fraction(
    regressor: Estimator, train_df: DataFrame, rows: int
) -> float:
    """Estimate the fraction of the memory budget needed to fit on ``rows`` rows. Returns 0 for non-tree regressors."""
    if not regressor.hasParam("maxBins"):
        return 0.0
    n_features = (
        train_df.schema[regressor.getFeaturesCol()]
        .metadata.get("ml_attr", {})
        .get("num_attrs", 0)
    )
    n_trees = regressor.getNumTrees() if regressor.hasParam("numTrees") else 1
    return _share(
        train_df.sparkSession,
        rows * (BYTES_PER_ROW + BYTES_PER_NUMBER * (n_features + n_trees)),
    )


def estimate_boosting_memory_fraction(
    spark: SparkSession, rows: int, n_features: int
) -> float:
    """Estimate the fraction of the memory budget needed for block-based boosting on ``rows`` rows."""
    return _share(spark, rows * BLOCK_VERSIONS * (BYTES_PER_BLOCK_ROW + n_features))


def estimate_subforest_memory_fraction(
    spark: SparkSession, rows: int, n_features: int, n_trees: int
) -> float:
    """Estimate the fraction of the memory budget needed for a block-based subforest.

    Accounts for two versions of each row, plus one byte per row per tree.
    """
    return _share(spark, rows * (2 * BYTES_PER_BLOCK_ROW + n_features + n_trees))


def estimate_matrix_memory_fraction(
    spark: SparkSession, rows: int, n_features: int
) -> float:
    """Estimate the fraction of the memory budget needed to cache feature vectors for ``rows`` rows."""
    return _share(spark, rows * (BYTES_PER_ROW + 2 * BYTES_PER_NUMBER * n_features))


def _share(spark: SparkSession, size: int) -> float:
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    memory_limits = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    # Executors are identically sized. The list also includes the driver, which runs tasks only if there are no executors.
    return size / (
        FITS_PART * median_low(memory_limits) * max(len(memory_limits) - 1, 1)
    )
