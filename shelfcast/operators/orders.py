"""Parse and clean raw, string-typed order lines and aggregate them into daily demand."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofweek, month, rint, when, year

from shelfcast.functions.parsing import is_missing, parse_date, parse_quantity
from shelfcast.operators.columns import with_columns_once

# Inclusive range of years in which the order history is complete enough for forecasting.
YEARS = (2012, 2016)
ORDER_COLUMNS = (
    "warehouse",
    "product_code",
    "product_category",
    "date",
    "order_demand",
)
KEPT = "kept"


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Parse ``order_date`` into ``date`` and ``order_demand`` into a number; malformed values become null."""
    parsed_cols = {
        "date": parse_date(col("order_date")),
        "order_demand": parse_quantity(col("order_demand")),
    }
    return with_columns_once(raw_df, parsed_cols).drop("order_date")


def clean_orders(raw_df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Parse order lines and keep those with a date within ``years`` and a positive quantity.

    Product returns are dropped rather than netted against orders. Identical lines count as separate orders.
    """
    # Valid date strings start with the year. Unlike a filter on the parsed date, this one is pushed down to the scan.
    candidates = raw_df.filter(
        col("order_date").between(f"{years[0]:04d}/", f"{years[1]:04d}/~")
    )
    return parse_orders(candidates).filter(
        _in_years(col("date"), years) & (col("order_demand") > 0)
    )


def with_outcome(raw_df: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Add an ``outcome`` to each raw line: ``kept``, or the first reason ``clean_orders`` would reject it."""
    raw_date = col("order_date")
    raw_quantity = col("order_demand")
    day, quantity = col("_date"), col("_quantity")
    outcome = (
        when(is_missing(raw_date), "missing_date")
        .when(day.isNull(), "bad_date")
        .when(is_missing(raw_quantity), "missing_quantity")
        .when(quantity.isNull(), "bad_quantity")
        .when(~_in_years(day, years), "outside_years")
        .when(quantity <= 0, "not_positive")
        .otherwise(KEPT)
    )
    parsed_df = with_columns_once(
        raw_df,
        {"_date": parse_date(raw_date), "_quantity": parse_quantity(raw_quantity)},
    )
    return parsed_df.select(*raw_df.columns, outcome.alias("outcome"))


def with_date_parts(orders: DataFrame) -> DataFrame:
    """Add ``month``, ``year`` and ``week_day`` (1 = Sunday, 7 = Saturday)."""
    return orders.withColumns(
        {"month": month("date"), "year": year("date"), "week_day": dayofweek("date")}
    )


def build_daily_panel(
    orders: DataFrame, keys: Sequence[str] = ("warehouse",)
) -> DataFrame:
    """Sum cleaned orders into ``daily_demand`` per series and day, rounded half to even. Empty days are omitted."""
    return orders.groupBy(*keys, "date").agg(
        rint(F.sum("order_demand")).alias("daily_demand")
    )


def _in_years(day: Column, years: tuple[int, int]) -> Column:
    return day.between(date(years[0], 1, 1), date(years[1], 12, 31))
