"""Time grid operations for panels: resampling, gap filling and future row generation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import DateType

from shelfcast.functions.dates import (
    epoch_seconds,
    period_start,
    step_number,
    step_start,
)
from shelfcast.functions.periods import SECONDS_PER_DAY, Period, shift
from shelfcast.operators.columns import explode_variants
from shelfcast.series import Series
from shelfcast.sources.folders import materialize


def resample(
    df: DataFrame, series: Series, unit: str, *aggregates: Column
) -> DataFrame:
    """Aggregate each series per period, summing by default. The time column is truncated to the period start."""
    start = period_start(col(series.time), unit).alias(series.time)
    return df.groupBy(*series.keys, start).agg(
        *(aggregates or [F.sum(series.value).alias(series.value)])
    )


def resample_to_units(
    panel: DataFrame, series: Series, units: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate each series per ``unit`` and ``period_start``, for several units in one shuffle."""
    periods = explode_variants(
        {"unit": unit, "period_start": period_start(col(series.time), unit)}
        for unit in units
    )
    return (
        series.gather(panel)
        .select("*", periods)
        .groupBy(*series.keys, "unit", "period_start")
        .agg(*aggregates)
    )


def fill_gaps(panel: DataFrame, series: Series, step: str = "1 day") -> DataFrame:
    """Add a row for every missing ``step`` between a series' first and last time.

    Added rows are forward-filled and have ``is_gap`` set to true; use ``observed_or_fill`` to replace the filled values
    with null or a constant. Each row is exploded over the gap after it, which avoids building and joining a full grid.
    """
    period = Period.of(step)
    panel = _ensure_time_resolution(panel, series, period)
    time = col(series.time)
    next_time = col("_following")
    offset = col("_offset")
    max_steps = (
        _seconds_between(panel, series, time, next_time) / period.shortest_seconds
    )
    offsets = sequence(lit(0), greatest(ceil(max_steps) - 1, lit(0)).cast("int"))
    df = panel.withColumn("_following", lead(time).over(series.in_time_order()))
    df = df.withColumn("_offset", explode(offsets))
    df = df.withColumns(
        {series.time: shift(time, period, offset), "is_gap": offset > 0}
    )
    if period.months:
        df = df.filter((offset == 0) | (time < next_time))
    return df.drop("_following", "_offset")


def resample_with_zero_fill(records: DataFrame, series: Series, step: str) -> DataFrame:
    """Sum each series per ``step``, from its first step through the table's last, filling empty steps with 0."""
    step_idx = col("_step")
    total = F.sum(series.value).cast("double").alias("_total")
    grouped = records.groupBy(
        *series.keys, step_number(col(series.time), step).alias("_step")
    )
    totals = materialize(grouped.agg(total), "totals")
    (last_idx,) = totals.agg(F.max(step_idx)).first()
    next_idx = lead(step_idx, default=(last_idx or 0) + 1).over(
        Window.partitionBy(*series.keys).orderBy(step_idx)
    )
    df = totals.withColumn("_next", next_idx).withColumn(
        "_at", explode(sequence(step_idx, col("_next") - 1))
    )
    value = (
        when(col("_at") == step_idx, col("_total")).otherwise(0.0).alias(series.value)
    )
    return df.select(
        *series.keys, step_start(col("_at"), step).alias(series.time), value
    )


def observed_or_fill(column: str, fill_value: object = None) -> Column:
    """Return the observed value, or ``fill_value`` for rows added by ``fill_gaps``."""
    return when(~col("is_gap"), col(column)).otherwise(lit(fill_value))


def future_frame(
    panel: DataFrame, series: Series, horizon: str, step: str | None = None
) -> DataFrame:
    """Generate future rows (keys, time and ``step_no``) through ``horizon`` after each series' last time.

    If ``step`` is omitted, it is inferred per series as the lower median interval between rows, or one day for a
    single-row series. The inferred step is returned as ``step_days``, or as ``step_seconds`` for timestamps.
    """
    time = col(series.time)
    last_time = F.max(time).alias(series.time)
    if step is not None:
        return extend(panel.groupBy(*series.keys).agg(last_time), series, horizon, step)

    is_daily = _is_daily(panel, series)
    unit, step_col = (
        (Period(days=1), "step_days")
        if is_daily
        else (Period(seconds=1), "step_seconds")
    )
    gap = _seconds_between(panel, series, lag(time).over(series.in_time_order()), time)
    median_gap = coalesce(
        expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _gap)"), lit(SECONDS_PER_DAY)
    )
    stride = (
        greatest(median_gap / unit.fixed_seconds, lit(1)).cast("int").alias(step_col)
    )
    last_df = panel.withColumn("_gap", gap).groupBy(*series.keys).agg(last_time, stride)
    return _generate_future_steps(last_df, series, horizon, unit, col(step_col))


def extend(
    last_df: DataFrame, series: Series, horizon: str, step: str = "1 day"
) -> DataFrame:
    """Expand one row per series, at its last time, into one row per future ``step``; other columns are repeated."""
    period = Period.of(step)
    return _generate_future_steps(
        _ensure_time_resolution(last_df, series, period),
        series,
        horizon,
        period,
        lit(1),
    )


def _generate_future_steps(
    last_df: DataFrame, series: Series, horizon: str, unit: Period, stride: Column
) -> DataFrame:
    time = col(series.time)
    horizon_end = col("_limit")
    step_count = col("_count")
    max_steps = _seconds_between(last_df, series, time, horizon_end) / (
        stride.cast("long") * unit.shortest_seconds
    )
    df = last_df.withColumn("_limit", shift(time, horizon)).withColumn(
        "_count", max_steps.cast("int")
    )
    df = df.withColumn(
        "step_no", explode(when(step_count > 0, sequence(lit(1), step_count)))
    )
    df = df.withColumn(series.time, shift(time, unit, col("step_no") * stride))
    if unit.months:
        df = df.filter(time <= horizon_end)
    return df.drop("_limit", "_count")


def _is_daily(df: DataFrame, series: Series) -> bool:
    return isinstance(df.schema[series.time].dataType, DateType)


def _ensure_time_resolution(df: DataFrame, series: Series, step: Period) -> DataFrame:
    if step.seconds and _is_daily(df, series):
        return df.withColumn(series.time, col(series.time).cast("timestamp_ntz"))
    return df


def _seconds_between(
    df: DataFrame, series: Series, start: Column, end: Column
) -> Column:
    if _is_daily(df, series):
        return datediff(end, start).cast("long") * SECONDS_PER_DAY
    return epoch_seconds(end) - epoch_seconds(start)
