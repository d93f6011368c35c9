"""Factory functions for MLlib regressors, with defaults suited to daily demand."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor

SEED = 786


def linear(penalty: float = 0.01) -> LinearRegression:
    """Create a ridge regressor that is solved in one pass. The penalty handles collinear calendar features."""
    return LinearRegression(regParam=penalty, solver="normal")


def boosted_trees(
    trees: int = 10, depth: int = 3, step: float = 0.2, seed: int = SEED
) -> GBTRegressor:
    """Create a gradient-boosted tree regressor with squared loss. Each level of each tree takes one pass over the data."""
    return GBTRegressor(
        lossType="squared",
        maxIter=trees,
        maxDepth=depth,
        stepSize=step,
        minInstancesPerNode=20,
        seed=seed,
    )


def random_forest(
    trees: int = 500, depth: int = 6, min_rows: int = 50, seed: int = SEED
) -> RandomForestRegressor:
    """Create a random forest that only splits nodes with at least ``min_rows`` rows.

    All trees are trained in the same passes over the data.
    """
    min_child_rows = (min_rows + 1) // 2
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=min_child_rows,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
