"""Exploratory demand analysis jobs: resampling, profiling, outlier detection and cardinality estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, first, rint, when, year

from shelfcast.features.cycles import CycleDetector
from shelfcast.functions.dates import CALENDAR_UNITS
from shelfcast.functions.sketches import approx_distinct_rows
from shelfcast.models.changepoints import PiecewiseTrend
from shelfcast.models.intermittent import classify_demand
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.grids import (
    fill_gaps,
    resample,
    resample_to_units,
    observed_or_fill,
)
from shelfcast.operators.loess import loess
from shelfcast.operators.outliers import fences, approx_quantiles, with_group_fences
from shelfcast.operators.profiles import (
    chart_points,
    decompose,
    profile_seasons,
    profile_series,
)
from shelfcast.plans.inputs import (
    SKU_UNITS,
    WAREHOUSE_DEMAND,
    WAREHOUSE_EVENTS,
    load_events,
    load_clean_orders,
    load_observations,
    load_panel,
)


def resample_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each warehouse's daily demand to weeks, months, quarters and years."""
    demand = col("daily_demand")
    aggregations = {
        "n_days": count("*"),
        "total_demand": F.sum(demand),
        "mean_demand": avg(demand),
        "max_demand": F.max(demand),
    }
    return resample_to_units(
        load_panel(spark, data_dir),
        WAREHOUSE_DEMAND,
        CALENDAR_UNITS,
        *alias_columns(aggregations),
    )


def hourly_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample order events to an hourly series per warehouse, filling hours without orders with zero."""
    totals = {"n_orders": count("*"), "demand": F.sum("quantity")}
    hourly_df = resample(
        load_events(spark, data_dir), WAREHOUSE_EVENTS, "1 hour", *alias_columns(totals)
    )
    columns = {
        "hour_start": col("ordered_at"),
        **{name: observed_or_fill(name, 0) for name in totals},
    }
    return fill_gaps(hourly_df, WAREHOUSE_EVENTS, "1 hour").select(
        "warehouse", *alias_columns(columns)
    )


def regularize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each SKU to a daily grid, with null-filled, zero-filled and forward-filled versions of its units."""
    fills = {
        "units": observed_or_fill("units"),
        "units_zero": observed_or_fill("units", 0.0),
        "units_carried": col("units"),
    }
    return fill_gaps(load_observations(spark, data_dir), SKU_UNITS).select(
        "sku_id", "date", *alias_columns(fills), "is_gap"
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each warehouse's daily demand by weekday, month and quarter."""
    return profile_seasons(load_panel(spark, data_dir), WAREHOUSE_DEMAND)


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each warehouse's date range, level, volatility, peak and spike count."""
    return profile_series(load_panel(spark, data_dir), WAREHOUSE_DEMAND)


def series_chart_data(spark: SparkSession, data_dir: str, reach: int = 14) -> DataFrame:
    """Return each warehouse's demand with row numbers and a moving average over ``reach`` days on either side."""
    chart_df = chart_points(load_panel(spark, data_dir), WAREHOUSE_DEMAND, reach)
    return chart_df.select("warehouse", "date", "point_no", "daily_demand", "trend")


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each SKU into a five-week trend, weekly seasonality and a remainder, and flag spikes and dips."""
    return decompose(load_observations(spark, data_dir), SKU_UNITS)


def loess_trend(
    spark: SparkSession, data_dir: str, reach: int = 91, passes: int = 3
) -> DataFrame:
    """Fit a LOESS trend to each warehouse's demand. The fit is robust to spikes and doesn't flatten at the ends."""
    return loess(load_panel(spark, data_dir), WAREHOUSE_DEMAND, reach, passes)


def trend_changepoints(
    spark: SparkSession, data_dir: str, min_length: int = 28
) -> DataFrame:
    """Detect changepoints in each SKU's level or slope and return the linear fit of each segment."""
    return (
        PiecewiseTrend(SKU_UNITS, min_length)
        .fit(load_observations(spark, data_dir))
        .segments()
    )


def detect_periods(spark: SparkSession, data_dir: str, cycles: int = 3) -> DataFrame:
    """Detect each SKU's dominant periods and the fraction of variance each explains. Series may contain gaps."""
    return (
        CycleDetector(SKU_UNITS, cycles)
        .fit(load_observations(spark, data_dir))
        .periods()
    )


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each SKU as smooth, erratic, intermittent or lumpy based on demand frequency and variability."""
    return classify_demand(load_observations(spark, data_dir), SKU_UNITS)


def trimmed_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily demand, excluding order lines whose quantity is an outlier for their warehouse."""
    orders_df = load_clean_orders(spark, data_dir).select(
        "warehouse", "date", "order_demand"
    )
    orders_df = with_group_fences(orders_df, ["warehouse"], "order_demand")
    quantity = col("order_demand")
    is_inlier = quantity.between(col("fence_lo"), col("fence_hi"))
    aggregations = {
        "n_lines": count("*"),
        "n_outliers": count_if(~is_inlier),
        "trimmed_demand": rint(F.sum(when(is_inlier, quantity).otherwise(0.0))),
        "fence_lo": first("fence_lo"),
        "fence_hi": first("fence_hi"),
    }
    return orders_df.groupBy("warehouse", "date").agg(*alias_columns(aggregations))


def approx_quantity_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of each warehouse's order quantities in one pass."""
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quartiles_df = approx_quantiles(
        load_clean_orders(spark, data_dir), ["warehouse"], "order_demand", probabilities
    )
    return quartiles_df.withColumns(fences(col("q1"), col("q3")))


def approx_series_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of series and daily data points per category and year to size a product-level forecast."""
    counts = {
        "n_lines": count("*"),
        "n_series": approx_distinct_rows("warehouse", "product_code"),
        "n_points": approx_distinct_rows("warehouse", "product_code", "date"),
    }
    orders_df = load_clean_orders(spark, data_dir)
    return orders_df.groupBy("product_category", year("date").alias("year")).agg(
        *alias_columns(counts)
    )
