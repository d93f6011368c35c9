"""Deduplicate incoming records, resolve revisions and filter out invalid values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline_outer, struct, when

from shelfcast.functions.parsing import is_finite
from shelfcast.series import Series

OBSERVATIONS_PER_TASK = 500_000


def filter_finite_reports(reports: DataFrame, series: Series) -> DataFrame:
    """Keep reports with a finite value, without deduplicating."""
    return reports.filter(is_finite(col(series.value)))


def observations(
    reports: DataFrame, series: Series, keep_empty: bool = False, size: int = 0
) -> DataFrame:
    """Deduplicate finite reports into a panel, assuming rows with the same series and time have the same value.

    Duplicates are removed map-side, so each task shuffles at most one value per series and day. The result is
    partitioned by series, so downstream windows, fits and joins need no further shuffle. With ``keep_empty``, a
    series with no finite values keeps one row with a null time and value.

    Spark sizes tasks by shuffle bytes, and series collected into arrays are so compact that one task could explode
    and sort many millions of rows. Pass the approximate report count as ``size`` to repartition a large table before
    the arrays are exploded, so that each task handles about ``OBSERVATIONS_PER_TASK`` rows.
    """
    point = when(is_finite(col(series.value)), struct(series.time, series.value))
    df = reports if keep_empty else filter_finite_reports(reports, series)
    points = df.groupBy(*series.keys).agg(collect_set(point).alias("_points"))
    spark = reports.sparkSession
    num_partitions = math.ceil(size / OBSERVATIONS_PER_TASK)
    if num_partitions > spark.sparkContext.defaultParallelism:
        # Avoid the previous shuffle's partition count, or Spark drops the repartition and coalesces the partitions.
        num_partitions += num_partitions == int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        points = points.repartition(num_partitions, *series.keys)
    return points.select(*series.keys, inline_outer("_points"))


def observations_by_series_time(reports: DataFrame, series: Series) -> DataFrame:
    """Return the same rows as ``observations``, partitioned for a join on series and time."""
    return (
        filter_finite_reports(reports, series)
        .groupBy(*series.point)
        .agg(F.max(series.value).alias(series.value))
    )


def get_latest_revisions(
    revisions: DataFrame, series: Series, issued_col: str
) -> DataFrame:
    """Return the most recently issued finite value per series and time, breaking ties by the largest value."""
    latest_value = F.max(struct(issued_col, series.value))[series.value]
    return (
        filter_finite_reports(revisions, series)
        .groupBy(*series.point)
        .agg(latest_value.alias(series.value))
    )


def filter_placed_orders(events: DataFrame) -> DataFrame:
    """Keep order events with a timestamp and a positive quantity, including redelivered duplicates."""
    return events.filter(col("ordered_at").isNotNull() & (col("quantity") > 0))


def deduplicate_order_events(events: DataFrame) -> DataFrame:
    """Return placed orders with duplicate events removed."""
    return (
        filter_placed_orders(events)
        .select("event_id", "warehouse", "ordered_at", "quantity")
        .distinct()
    )
