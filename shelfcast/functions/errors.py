"""Row-level forecast errors and aggregate error metrics."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, count, sqrt, try_divide, var_pop, when

TOLERANCE_PCT = 5.0
PASSED, FAILED = "Passed", "Failed"


def percent_error(actual: Column, prediction: Column) -> Column:
    """Return the error as a percentage of ``actual``: positive for an under-forecast, null if ``actual`` is zero."""
    return try_divide(actual - prediction, actual) * 100


def rounded_percent_error(actual: Column, prediction: Column) -> Column:
    """Return the percent error rounded half to even to two decimals, as used in reports and tolerance checks."""
    return bround(percent_error(actual, prediction), 2)


def verdict(pct_error: Column, tolerance: float = TOLERANCE_PCT) -> Column:
    """Return ``Passed`` within the tolerance (inclusive), ``Failed`` outside it, and null if the error is null."""
    return when(F.abs(pct_error) <= tolerance, PASSED).when(
        pct_error.isNotNull(), FAILED
    )


def missing_to_inf(value: float | None) -> float:
    """Replace None or NaN with infinity, so a missing score or limit compares greater than any finite value."""
    return math.inf if value is None or math.isnan(value) else value


def error_metrics(actual: Column, prediction: Column, *names: str) -> list[Column]:
    """Return aggregate expressions for the named metrics, computed over rows where both values are non-null.

    Supported metrics are ``n``, ``bias``, ``mse``, ``rmse``, ``mae``, ``mape``, ``smape``, ``r2`` and
    ``mean_residual_deviance``, which equals ``mse`` under squared loss. Percentage metrics skip zero denominators, and
    ``r2`` is null when all actuals are equal.
    """
    error = actual - prediction
    abs_error = F.abs(error)
    mse = avg(error * error)
    metrics = {
        "n": count(error),
        "bias": avg(error),
        "mean_residual_deviance": mse,
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(abs_error),
        "mape": avg(try_divide(100 * abs_error, F.abs(actual))),
        "smape": avg(try_divide(200 * abs_error, F.abs(actual) + F.abs(prediction))),
        "r2": 1 - try_divide(mse, var_pop(when(error.isNotNull(), actual))),
    }
    unknown = [name for name in names if name not in metrics]
    if unknown:
        raise ValueError(f"unknown metrics {unknown}; choose from {list(metrics)}")
    return [metrics[name].alias(name) for name in names]
