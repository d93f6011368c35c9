"""The IQR rule: a value is an outlier if it lies more than 1.5 interquartile ranges outside the quartiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    percentile,
    percentile_approx,
)

from shelfcast.operators.columns import alias_columns
from shelfcast.operators.joins import salted_join
from shelfcast.operators.ranking import exact_quantiles
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

IQR_MULTIPLIER = 1.5

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000


def fences(q1: Column, q3: Column) -> dict[str, Column]:
    """Return the IQR fences ``fence_lo`` and ``fence_hi``, the inclusive bounds for inliers."""
    return {
        "fence_lo": q1 - IQR_MULTIPLIER * (q3 - q1),
        "fence_hi": q3 + IQR_MULTIPLIER * (q3 - q1),
    }


def series_fences(panel: DataFrame, series: Series) -> DataFrame:
    """Compute exact IQR fences for each series in a panel."""
    quartiles = _quartiles(series)
    return panel.groupBy(*series.keys).agg(
        *alias_columns(fences(quartiles[0], quartiles[1]))
    )


def with_fences(panel: DataFrame, series: Series) -> DataFrame:
    """Add exact per-series IQR fences to every row of a panel."""
    df = panel.withColumn(
        "_quartiles", _quartiles(series).over(Window.partitionBy(*series.keys))
    )
    return df.withColumns(fences(col("_quartiles")[0], col("_quartiles")[1])).drop(
        "_quartiles"
    )


def flag_inliers(panel: DataFrame, series: Series, tolerance: float = 0.0) -> DataFrame:
    """Add an ``inlier`` flag that is true for non-null values within their series' IQR fences, inclusive."""
    is_inlier = col(series.value).between(
        col("fence_lo") - tolerance, col("fence_hi") + tolerance
    )
    flagged = with_fences(panel, series).withColumn(
        "inlier", coalesce(is_inlier, lit(False))
    )
    return flagged.drop("fence_lo", "fence_hi")


def with_group_fences(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add exact per-group IQR fences to every raw record. Supports groups too large for a single task."""
    quartiles = materialize(
        exact_quantiles(df, keys, value_col, {"q1": 0.25, "q3": 0.75}), "quartiles"
    )
    return salted_join(
        df,
        quartiles.select(*keys, "n", *alias_columns(fences(col("q1"), col("q3")))),
        keys,
        "n",
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact count ``n`` and the named approximate quantiles per group, without interpolation.

    Runs in a single pass and shuffles only bounded-size sketches.
    """
    estimates = percentile_approx(value_col, list(quantiles.values()), accuracy)
    columns = (estimates[index].alias(name) for index, name in enumerate(quantiles))
    return df.groupBy(*keys).agg(count(value_col).alias("n"), *columns)


def _quartiles(series: Series) -> Column:
    return percentile(series.value, [0.25, 0.75])
