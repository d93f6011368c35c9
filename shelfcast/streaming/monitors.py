"""Streaming jobs that monitor demand against stored forecasts and historical thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt

from shelfcast.functions.dates import period_start
from shelfcast.functions.errors import FAILED, PASSED
from shelfcast.operators.accuracy import with_verdicts
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.joins import null_safe_join
from shelfcast.operators.orders import build_daily_panel, clean_orders
from shelfcast.operators.records import filter_finite_reports
from shelfcast.operators.splits import get_time_range
from shelfcast.series import Series
from shelfcast.sources.folders import Folder
from shelfcast.sources.upserts import UpsertTable
from shelfcast.streaming.job import StreamJob, deduplicate_batches

ALERT_SCHEMA = (
    "warehouse string, date date, daily_demand double, fence double, excess double"
)


def accuracy_monitor_job(
    reports: DataFrame,
    series: Series,
    forecasts: DataFrame,
    source_col: str,
    folder: Folder,
) -> StreamJob:
    """Build a job that upserts weekly accuracy metrics per source for ``forecasts.predicted`` into ``report``.

    Each demand report is counted once, even if it is late or duplicated, without using streaming state. Each
    micro-batch reads only the forecasts for its dates, so ``forecasts`` should be a stored table sorted or
    partitioned by time.
    """
    time = col(series.time)
    verdict = col("verdict")
    error = col("observed") - col("predicted")
    reports = filter_finite_reports(reports, series).filter(
        time.between(*get_time_range(forecasts, series.time))
    )
    observed_df = reports.select(*series.point, col(series.value).alias("observed"))
    count_aggs = {
        "n": count("*"),
        "n_passed": count_if(verdict == PASSED),
        "n_failed": count_if(verdict == FAILED),
        "n_zero": count_if(col("observed") == 0),
    }
    additive_aggs = {
        **count_aggs,
        "absolute": F.sum(F.abs(error)),
        "squared": F.sum(error * error),
    }

    def aggregate_weekly(batch_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
        scored_df = with_verdicts(
            series.by(series.time).join(batch_df, forecast_df, "inner")
        )
        return scored_df.groupBy(
            source_col, period_start(time, "week").alias("week_start")
        ).agg(*alias_columns(additive_aggs))

    schema = aggregate_weekly(observed_df, forecasts).schema
    report_table = UpsertTable(
        folder / "report",
        schema,
        ("week_start", source_col),
        dict.fromkeys(additive_aggs, F.sum),
    )

    def process_batch(batch_df: DataFrame, date_filter: Column, batch_id: int) -> None:
        report_table.upsert(
            aggregate_weekly(batch_df, forecasts.filter(date_filter)), batch_id
        )

    def read_report() -> DataFrame:
        error_metrics = {
            "mae": col("absolute") / col("n"),
            "rmse": sqrt(col("squared") / col("n")),
        }
        return report_table.read().select(
            source_col, "week_start", *count_aggs, *alias_columns(error_metrics)
        )

    return StreamJob(
        observed_df,
        deduplicate_batches(process_batch, series.time, series.keys, folder / "taken"),
        read_report,
        folder,
    )


def spike_alerts_job(
    raw_lines: DataFrame, thresholds: DataFrame, year: int, folder: Folder
) -> StreamJob:
    """Build a job that upserts into ``alerts`` each warehouse and day of ``year`` whose demand exceeds its ``fence``.

    The streaming state holds one running total per warehouse and day of that year. Totals only increase, so a later
    order line can create or update an alert but never retract one.
    """
    alerts_table = UpsertTable(folder / "alerts", ALERT_SCHEMA, ("date", "warehouse"))

    def process_batch(updated_totals_df: DataFrame, batch_id: int) -> None:
        excess = col("daily_demand") - col("fence")
        spikes_df = null_safe_join(updated_totals_df, thresholds, ["warehouse"]).filter(
            excess > 0
        )
        alerts_table.upsert(spikes_df.withColumn("excess", excess), batch_id)

    return StreamJob(
        build_daily_panel(clean_orders(raw_lines, (year, year))),
        process_batch,
        alerts_table.read,
        folder,
    )
