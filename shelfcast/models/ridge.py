"""Ridge regression for large datasets, solved from the cross-product (Gram) matrix.

MLlib requires a feature vector per row and makes a second pass to compute a training summary. Here each task multiplies
batches of numeric columns, and Spark aggregates one small matrix. The scaling, penalty and solution match MLlib's.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark import RDD
from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression

from shelfcast.models.numeric import NumericModel
from shelfcast.models.sheets import Arrays, ColumnarDataset

# Below this row count, a feature matrix is built for tree models anyway.
LEAST_ROWS = 250_000
# Limits the size of the cross-product matrix that each task sends.
MAX_FEATURES = 256


def can_solve_in_blocks(regressor: Estimator, rows: int, n_features: int) -> bool:
    """Return whether ``fit_ridge`` applies to this regressor and data size.

    It supports only squared loss with the normal solver, an intercept, standardization and a positive L2 penalty.
    """
    return (
        isinstance(regressor, LinearRegression)
        and rows >= LEAST_ROWS
        and n_features <= MAX_FEATURES
        and (regressor.getLoss(), regressor.getSolver()) == ("squaredError", "normal")
        and (regressor.getFitIntercept(), regressor.getStandardization())
        == (True, True)
        and regressor.getElasticNetParam() == 0 < regressor.getRegParam()
    )


def fit_ridge(regressor: LinearRegression, dataset: ColumnarDataset) -> RidgeModel:
    """Fit a ridge model equivalent to ``regressor.fit``. The dataset must have at least one row."""
    origin, moments = _sum_cross_products(dataset.matrices())
    moments /= moments[0, 0]
    covariances = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    means = origin + moments[0, 1:]
    stds = np.sqrt(np.diag(covariances).clip(0))

    coefficients = np.zeros(len(dataset.predictors))
    varying_idx = np.flatnonzero(stds[1:]) + 1
    if stds[0]:
        scales = stds[varying_idx]
        penalty = regressor.getRegParam() / stds[0] * np.eye(len(varying_idx))
        correlations = covariances[np.ix_(varying_idx, varying_idx)] / np.outer(
            scales, scales
        )
        coefficients[varying_idx - 1] = (
            np.linalg.solve(
                correlations + penalty, covariances[0, varying_idx] / scales
            )
            / scales
        )
    intercept = float(means[0] - coefficients @ means[1:])
    return RidgeModel(
        regressor.getFeaturesCol(),
        regressor.getPredictionCol(),
        coefficients,
        intercept,
    )


@dataclass(eq=False)
class RidgeModel(NumericModel):
    """A fitted linear model that exposes ``coefficients`` and ``intercept`` under the same names as MLlib."""

    coefficients: np.ndarray
    intercept: float

    def kernel(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a prediction function that sums terms in feature order, so results don't depend on batching."""
        coefficients = self.coefficients
        intercept = self.intercept
        return lambda matrix: sum(map(np.multiply, matrix.T, coefficients)) + intercept


def _sum_cross_products(batches: RDD[Arrays]) -> Arrays:
    """Return an origin and the weighted Gram matrix of ``[1, label, features]``.

    The origin is subtracted from the label and features before multiplying.
    """
    origin, cross_products = batches.map(_compute_cross_products).treeReduce(
        _merge_cross_products
    )
    if not np.isfinite(cross_products).all():
        raise ValueError(
            "features, labels and weights must be neither NaN nor infinite"
        )
    return origin, cross_products


def _compute_cross_products(rows: Arrays) -> Arrays:
    labels, weights, features = rows
    columns = np.vstack([np.ones(len(labels)), labels, features])
    # Use the first row as the origin so that constant columns become exactly zero.
    origin = columns[1:, 0].copy()
    columns[1:] -= origin[:, None]
    return origin, (columns * weights) @ columns.T


def _merge_cross_products(first: Arrays, second: Arrays) -> Arrays:
    """Merge two partial cross-product matrices, shifting the second to the origin of the first."""
    shift = np.eye(len(first[1]))
    shift[1:, 0] = second[0] - first[0]
    return first[0], first[1] + shift @ second[1] @ shift.T
