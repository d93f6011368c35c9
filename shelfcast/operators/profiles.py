"""Exploratory statistics for profiling the series in a panel before model selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    dayofweek,
    max_by,
    month,
    percentile,
    quarter,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from shelfcast.operators.columns import alias_columns, explode_variants
from shelfcast.operators.outliers import with_fences
from shelfcast.operators.windows import DayWindows
from shelfcast.series import Series

SEASONS = {"weekday": dayofweek, "month": month, "quarter": quarter}
# Tolerance beyond the IQR fences, so that floating-point error is not flagged as an anomaly.
ANOMALY_MARGIN = 1e-6


def profile_series(panel: DataFrame, series: Series) -> DataFrame:
    """Summarize each daily series in one row: date range, gaps, mean, volatility, earliest peak and spike count."""
    time = col(series.time)
    value = col(series.value)
    first_date = F.min(time)
    last_date = F.max(time)
    n = count("*")
    mean = avg(value)
    stddev = stddev_samp(value)
    aggs = {
        "first_date": first_date,
        "last_date": last_date,
        "n_days": n,
        "missing_days": datediff(last_date, first_date) + 1 - n,
        "mean_demand": mean,
        "sd_demand": stddev,
        "variation": try_divide(stddev, mean),
        "peak_demand": F.max(value),
        "peak_date": max_by(time, struct(value, -series.day)),
        "spike_days": count_if(value > col("fence_hi")),
    }
    return with_fences(panel, series).groupBy(*series.keys).agg(*alias_columns(aggs))


def profile_seasons(panel: DataFrame, series: Series) -> DataFrame:
    """Compute each series' count, mean and exact quartiles per weekday, month and quarter, pooled across years."""
    levels = explode_variants(
        {"season": season, "level": extract(series.time)}
        for season, extract in SEASONS.items()
    )
    quartiles = percentile(series.value, [0.25, 0.5, 0.75])
    aggs = {
        "n": count(series.value),
        "mean_demand": avg(series.value),
        "q1": quartiles[0],
        "median": quartiles[1],
        "q3": quartiles[2],
    }
    exploded = series.gather(panel).select(*series.keys, series.value, levels)
    return exploded.groupBy(*series.keys, "season", "level").agg(*alias_columns(aggs))


def chart_points(panel: DataFrame, series: Series, reach: int = 14) -> DataFrame:
    """Add ``point_no`` and ``trend``, a moving average over ``reach`` days on either side, for plotting each series."""
    windows = DayWindows(series)
    return windows.add(
        panel,
        {"point_no": windows.point_number(), "trend": windows.centred_mean(reach)},
    )


def decompose(panel: DataFrame, series: Series, reach: int = 17) -> DataFrame:
    """Decompose each daily series into ``trend``, weekly ``season`` and ``remainder``, and add an ``anomaly`` label.

    The trend is a moving average over ``reach`` days on either side, and the season is the mean detrended value per
    weekday. Remainders outside their series' IQR fences are labelled ``spike`` or ``dip``, and all others ``none``.
    """
    windows = DayWindows(series)
    remainder = col("remainder")
    detrended = col(series.value) - col("trend")
    weekday = dayofweek(series.time)
    df = windows.add(panel, {"trend": windows.centred_mean(reach)})
    df = df.withColumn(
        "season", avg(detrended).over(Window.partitionBy(*series.keys, weekday))
    )
    df = df.withColumn("remainder", detrended - col("season"))
    anomaly = (
        when(remainder > col("fence_hi") + ANOMALY_MARGIN, "spike")
        .when(remainder < col("fence_lo") - ANOMALY_MARGIN, "dip")
        .otherwise("none")
    )
    return with_fences(df, series.of("remainder")).select(
        *df.columns, anomaly.alias("anomaly")
    )
