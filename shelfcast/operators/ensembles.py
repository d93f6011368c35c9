"""Combine multiple forecasts for the same series and time into an ensemble forecast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    median,
    sort_array,
    try_divide,
    when,
)

from shelfcast.operators.columns import alias_columns
from shelfcast.series import Series


def average_forecasts(
    forecasts: DataFrame,
    series: Series,
    source_col: str,
    weights: Mapping[object, float] | None = None,
) -> DataFrame:
    """Aggregate forecasts per series and time into ``n_sources``, ``mean``, ``median`` and a ``weighted`` mean.

    Sources missing from ``weights`` default to a weight of 1. Null forecasts are ignored.
    """
    value = col(series.value)
    source_weights = (
        when(col(source_col) == name, float(weight))
        for name, weight in (weights or {}).items()
    )
    weight = when(value.isNotNull(), coalesce(*source_weights, lit(1.0)))
    aggs = {
        "n_sources": count(value),
        "mean": avg(value),
        "median": median(value),
        "weighted": try_divide(F.sum(weight * value), F.sum(weight)),
    }
    return forecasts.groupBy(*series.point).agg(*alias_columns(aggs))


def average_columns(forecasts: Sequence[Column]) -> dict[str, Column]:
    """Return the row-wise ``mean`` and ``median`` without a shuffle; both are null if any forecast is null."""
    n = len(forecasts)
    sorted_values = sort_array(array(*forecasts))
    mean = sum(forecasts) / n
    return {
        "mean": mean,
        "median": when(
            mean.isNotNull(), (sorted_values[(n - 1) // 2] + sorted_values[n // 2]) / 2
        ),
    }


def pivot_by_source(
    forecasts: DataFrame, series: Series, source_col: str, sources: Sequence[str]
) -> DataFrame:
    """Pivot to one column per listed source, keeping only the series and times that have a forecast from each."""
    filtered_df = forecasts.filter(col(source_col).isin(*sources))
    pivot_cols = {
        name: F.max(when(col(source_col) == name, col(series.value)))
        for name in sources
    }
    return (
        filtered_df.groupBy(*series.point)
        .agg(*alias_columns(pivot_cols))
        .dropna(subset=list(sources))
    )
