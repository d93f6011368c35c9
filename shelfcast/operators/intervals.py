"""Prediction intervals (``conf_lo`` and ``conf_hi``) estimated from holdout residuals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    percentile,
    sqrt,
    try_divide,
    when,
)

from shelfcast.operators.accuracy import FLOAT_TOLERANCE
from shelfcast.operators.columns import alias_columns, explode_variants
from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.ranking import exact_quantiles
from shelfcast.series import Series

LEVEL = 0.95


def bounds(centre: Column, half_width: Column) -> dict[str, Column]:
    """Return the lower and upper bounds of a symmetric interval."""
    return {"conf_lo": centre - half_width, "conf_hi": centre + half_width}


def normal_half_widths(
    calibration: DataFrame, keys: Sequence[str], level: float = LEVEL
) -> DataFrame:
    """Compute each group's ``half_width`` at ``level``, assuming a normal ``residual`` (1.959964 * RMSE at 95%)."""
    z = round(NormalDist().inv_cdf((1 + validate_level(level)) / 2), 6)
    return calibration.groupBy(*keys).agg(
        (z * sqrt(avg(col("residual") ** 2))).alias("half_width")
    )


def quantile_half_widths(
    calibration: DataFrame, keys: Sequence[str], level: float = LEVEL
) -> DataFrame:
    """Compute ``half_width`` as the ``level`` quantile of the absolute ``residual``, for groups of any size."""
    abs_residuals = calibration.withColumn("residual", F.abs("residual"))
    return exact_quantiles(
        abs_residuals, keys, "residual", {"half_width": validate_level(level)}
    ).drop("n")


def with_half_widths(rows: DataFrame, widths: DataFrame) -> DataFrame:
    """Left-join ``half_width`` on ``model_id``, plus the series keys if ``widths`` has them."""
    join_keys = widths.drop("half_width").columns
    one_row_per_model = join_keys == ["model_id"]
    return null_safe_join(
        rows, broadcast(widths) if one_row_per_model else widths, join_keys, "left"
    )


def with_pooled_fallback(
    forecast: DataFrame,
    calibration: DataFrame,
    history: DataFrame,
    series: Series,
    level: float = LEVEL,
) -> DataFrame:
    """Fill missing bounds from the model's residuals pooled across series, scaled by each series' RMS in ``history``.

    Adds a ``status``: ``own_errors``, ``pooled_errors``, or ``no_errors`` if the model has no residuals for any series.
    """
    scales = history.groupBy(*series.keys).agg(
        sqrt(avg(col(series.value) ** 2)).alias("_size")
    )
    normalized = series.join(calibration, scales).withColumn(
        "residual", try_divide("residual", "_size")
    )
    df = with_half_widths(
        series.join(forecast, scales),
        normal_half_widths(normalized, ["model_id"], level),
    )
    pooled_bounds = bounds(col("value"), col("half_width") * col("_size"))
    status = when(isnotnull("conf_lo"), "own_errors").when(
        isnotnull("half_width"), "pooled_errors"
    )
    filled_bounds = {
        name: coalesce(name, bound) for name, bound in pooled_bounds.items()
    }
    return df.withColumns(
        {"status": status.otherwise("no_errors"), **filled_bounds}
    ).drop("half_width", "_size")


def coverage(residuals: DataFrame, widths: DataFrame) -> DataFrame:
    """Compute the count ``n``, interval coverage and mean half-width per ``model_id``, over residuals with bounds."""
    half_width = col("half_width")
    covered = F.abs("residual") <= half_width + FLOAT_TOLERANCE
    aggs = {
        "n": count("*"),
        "coverage": avg(covered.cast("int")),
        "mean_half_width": avg(half_width),
    }
    return (
        with_half_widths(residuals, widths)
        .filter(covered.isNotNull())
        .groupBy("model_id")
        .agg(*alias_columns(aggs))
    )


def coverage_by(
    forecasts: DataFrame, actual: Column, *group_cols: Column | str
) -> DataFrame:
    """Compute the ``coverage`` metrics per group, over rows that have both bounds and an ``actual`` value."""
    lower, upper = col("conf_lo"), col("conf_hi")
    covered = actual.between(lower - FLOAT_TOLERANCE, upper + FLOAT_TOLERANCE)
    half_width = (upper - lower) / 2
    aggs = {
        "n": count("*"),
        "coverage": avg(covered.cast("int")),
        "mean_half_width": avg(half_width),
    }
    return (
        forecasts.filter(covered.isNotNull())
        .groupBy(*group_cols)
        .agg(*alias_columns(aggs))
    )


def quantile_scores(
    rows: DataFrame,
    actual: Column,
    levels: Mapping[str, float],
    *group_cols: Column | str,
) -> DataFrame:
    """Score quantile forecasts per group and ``level``, over the ``n`` rows that have an ``actual`` value.

    ``levels`` maps each forecast column to its quantile level. The fractions of actuals ``below`` and ``at_or_below``
    the forecast should bracket the level; they differ when there are ties, such as zeros. The true quantile minimizes
    the mean ``pinball`` loss, so the loss can also be used to rank forecasts.
    """
    errors = explode_variants(
        {"level": level, "_error": actual - col(name)} for name, level in levels.items()
    )
    error, level = col("_error"), col("level")
    aggs = {
        "n": count("*"),
        "below": avg((error < -FLOAT_TOLERANCE).cast("int")),
        "at_or_below": avg((error <= FLOAT_TOLERANCE).cast("int")),
        "pinball": avg(greatest(level * error, (level - 1) * error)),
    }
    return (
        rows.select("*", errors)
        .filter(error.isNotNull())
        .groupBy(*group_cols, "level")
        .agg(*alias_columns(aggs))
    )


def with_empirical_bounds(
    scored: DataFrame, series: Series, cutoff: Column, level: float = LEVEL
) -> DataFrame:
    """Return forecasts after ``cutoff``, with bounds calibrated on each series' absolute errors through ``cutoff``.

    ``n_calibration`` counts those errors, and ``covered`` indicates whether the observation is within the bounds.
    """
    time = col(series.time)
    predicted = col("predicted")
    observed = col("observed")
    series_window = Window.partitionBy(*series.keys)
    df = scored.withColumn("_error", when(time <= cutoff, F.abs(observed - predicted)))
    half_width = percentile("_error", validate_level(level)).over(series_window)
    df = df.withColumns(
        {
            "n_calibration": count("_error").over(series_window),
            "_half_width": half_width,
        }
    )
    df = df.filter(time > cutoff).withColumns(bounds(predicted, col("_half_width")))
    covered = observed.between(
        col("conf_lo") - FLOAT_TOLERANCE, col("conf_hi") + FLOAT_TOLERANCE
    )
    return df.withColumn("covered", covered).drop("_error", "_half_width")


def validate_level(level: float) -> float:
    """Return ``level``, or raise ``ValueError`` if it is not strictly between 0 and 1."""
    if not 0 < level < 1:
        raise ValueError(
            f"the level of an interval must lie between 0 and 1, not {level}"
        )
    return level
