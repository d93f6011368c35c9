"""Series definitions and input table loaders shared by the jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.accuracy import join_observed
from shelfcast.operators.orders import build_daily_panel, clean_orders
from shelfcast.operators.records import (
    filter_finite_reports,
    get_latest_revisions,
    observations,
    observations_by_series_time,
    deduplicate_order_events,
)
from shelfcast.operators.splits import (
    Split,
    rolling_origins,
    get_time_range,
    time_split,
)
from shelfcast.series import Series
from shelfcast.sources.folders import materialize
from shelfcast.sources.tables import read_table

WAREHOUSE_DEMAND = Series(("warehouse",), "date", "daily_demand")
WAREHOUSE_EVENTS = Series(("warehouse",), "ordered_at", "quantity")
SKU_UNITS = Series(("sku_id",), "date", "units", null_keys=False)
SKU_PLANS = Series(("sku_id", "plan_source"), "date", "predicted", null_keys=False)

HOLDOUT = "12 months"
HORIZON = "6 months"

# Chart labels for the four main warehouses.
WAREHOUSE_LABELS = {
    "Whse_A": "Warehouse A",
    "Whse_C": "Warehouse C",
    "Whse_J": "Warehouse J",
    "Whse_S": "Warehouse S",
}


def load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned order lines that count as demand."""
    return clean_orders(read_table(spark, data_dir, "demand_orders").drop("remark"))


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily demand per warehouse without materializing it, for jobs that read it once."""
    return build_daily_panel(load_clean_orders(spark, data_dir))


def load_stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily demand per warehouse so that repeated reads don't rescan the much larger orders table."""
    return materialize(load_panel(spark, data_dir), "panel")


def load_split_panel(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> tuple[DataFrame, Split]:
    """Return the materialized panel and a split that uses the latest ``holdout`` period as the test set."""
    panel_df = load_stored_panel(spark, data_dir)
    return panel_df, time_split(panel_df, "date", holdout)


def load_panel_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the panel's training and test sets, holding out the latest year."""
    panel_df, split = load_split_panel(spark, data_dir)
    return split.training(panel_df), split.testing(panel_df)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the placed orders from the order feed, deduplicated."""
    return deduplicate_order_events(read_table(spark, data_dir, "order_feed"))


def to_sku_reports(sku_demand_df: DataFrame) -> DataFrame:
    """Drop null SKU IDs and rename columns to match ``SKU_UNITS``. Duplicates and invalid values are retained."""
    # Spark infers this filter from joins on only some branches of a query plan. Applying it to all branches lets
    # them reuse the same shuffle.
    return sku_demand_df.filter(col("sku_id").isNotNull()).withColumnRenamed(
        "demand_date", "date"
    )


def load_sku_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw SKU demand reports from the inventory system."""
    return to_sku_reports(read_table(spark, data_dir, "sku_demand"))


def load_observations(
    spark: SparkSession, data_dir: str, keep_empty: bool = False
) -> DataFrame:
    """Load daily units per SKU, deduplicated and filtered to finite values."""
    return observations(
        load_sku_reports(spark, data_dir),
        SKU_UNITS,
        keep_empty,
        _count_sku_rows(spark, data_dir),
    )


def load_sku_splits(
    spark: SparkSession, data_dir: str, assess: str = HOLDOUT, slices: int = 1
) -> list[Split]:
    """Return rolling-origin splits of the observations, latest first. Finding the maximum date needs no shuffle."""
    return rolling_origins(
        filter_finite_reports(load_sku_reports(spark, data_dir), SKU_UNITS),
        "date",
        assess,
        slices,
    )


def load_sku_train_test(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> tuple[DataFrame, DataFrame]:
    """Load the training and test observations. The split is pushed down to the scan, so each row is shuffled once."""
    reports_df, (split,) = load_sku_reports(spark, data_dir), load_sku_splits(
        spark, data_dir, holdout
    )
    to_observations = partial(
        observations, series=SKU_UNITS, size=_count_sku_rows(spark, data_dir)
    )
    return to_observations(split.training(reports_df)), to_observations(
        split.testing(reports_df)
    )


def load_current_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest plan revision per SKU, source and day, with the planned units as ``predicted``."""
    plans_df = read_table(spark, data_dir, "demand_plans")
    plans_df = plans_df.withColumnsRenamed(
        {"plan_date": "date", "planned_units": "predicted"}
    )
    return get_latest_revisions(plans_df, SKU_PLANS, "issued_at")


def join_sku_demand(forecasts_df: DataFrame, data_dir: str, how: str) -> DataFrame:
    """Join ``observed`` units to the forecasts on SKU and date. Only demand within the plans' date range is read."""
    spark = forecasts_df.sparkSession
    in_plan_range = col("date").between(
        *get_time_range(read_table(spark, data_dir, "demand_plans"), "plan_date")
    )
    observed_df = observations_by_series_time(
        load_sku_reports(spark, data_dir).filter(in_plan_range), SKU_UNITS
    )
    return join_observed(forecasts_df, observed_df, SKU_UNITS, how)


def load_scored_plans(
    spark: SparkSession, data_dir: str, how: str = "left"
) -> DataFrame:
    """Load the current plans joined to their ``observed`` units. Use ``how="inner"`` to drop unmatched plans."""
    return join_sku_demand(load_current_plans(spark, data_dir), data_dir, how)


def _count_sku_rows(spark: SparkSession, data_dir: str) -> int:
    """Count the rows in ``sku_demand``. The count comes from Parquet metadata, so no columns are read."""
    return read_table(spark, data_dir, "sku_demand").count()
