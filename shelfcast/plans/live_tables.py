"""Jobs that incrementally update output tables from the input tables.

Rerunning a job with the same ``output`` resumes where it stopped. For live sources, see ``shelfcast.streaming``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.orders import YEARS, build_daily_panel, clean_orders
from shelfcast.operators.outliers import series_fences
from shelfcast.plans.inputs import (
    SKU_UNITS,
    WAREHOUSE_DEMAND,
    load_current_plans,
    to_sku_reports,
)
from shelfcast.sources.csv_files import stream_order_files
from shelfcast.sources.folders import materialize
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.replay import restore_order_files
from shelfcast.sources.tables import read_table, stream_files, stream_table
from shelfcast.streaming.daily_panel import StoredPanel, daily_demand_job
from shelfcast.streaming.monitors import accuracy_monitor_job, spike_alerts_job
from shelfcast.streaming.sliding_windows import sliding_demand_job
from shelfcast.streaming.smoothed_level import smoothed_level_job

# Start dates (by received_on) of the second, third and fourth batches of order lines.
BATCH_STARTS = ("2016-07-01", "2016-10-01", "2017-01-01")


def daily_demand_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_starts: Sequence[str] = BATCH_STARTS,
) -> DataFrame:
    """Upsert batches of order lines into the stored ``panel`` in order of receipt, without a full rebuild."""
    panel = StoredPanel(Outputs(spark, output).folder / "panel")
    orders_df = read_table(spark, data_dir, "demand_orders")
    received_on = col("received_on")
    for batch_id, (start, end) in enumerate(
        pairwise([None, *batch_starts, None]), start=1
    ):
        batch_df = orders_df.filter(received_on >= start) if start else orders_df
        panel.add(batch_df.filter(received_on < end) if end else batch_df, batch_id)
    return panel.read()


def stream_daily_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Update daily demand per warehouse from the CSV files in ``landing``, defaulting to the archived files."""
    folder = Outputs(spark, output).folder
    landing = landing or restore_order_files(
        read_table(spark, data_dir, "order_csv_lines"), folder
    )
    return (
        daily_demand_job(stream_order_files(spark, landing), folder)
        .catch_up()
        .drop("first_batch", "last_batch")
    )


def stream_sliding_demand(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Aggregate orders per warehouse over 45-minute sliding windows, reading from ``landing`` or the archived feed."""
    feed_df = (
        stream_files(spark, landing, "order_feed")
        if landing
        else stream_table(spark, data_dir, "order_feed")
    )
    return sliding_demand_job(feed_df, Outputs(spark, output).folder).catch_up()


def stream_accuracy_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score submitted forecasts against streaming demand, maintaining weekly pass counts and errors per source."""
    reports_df = to_sku_reports(stream_table(spark, data_dir, "sku_demand"))
    plans_df = materialize(
        load_current_plans(spark, data_dir).sortWithinPartitions("date"),
        "current-plans",
    )
    return accuracy_monitor_job(
        reports_df, SKU_UNITS, plans_df, "plan_source", Outputs(spark, output).folder
    ).catch_up()


def stream_spike_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = YEARS[1]
) -> DataFrame:
    """Alert when a warehouse's running daily total in ``year`` exceeds its upper outlier fence from previous years.

    The ``fences`` table is computed on the first run and saved, so a restarted stream uses the same thresholds.
    """
    folder = Outputs(spark, output).folder
    history_df = build_daily_panel(
        clean_orders(read_table(spark, data_dir, "demand_orders"), (YEARS[0], year - 1))
    )
    fences_df = series_fences(history_df, WAREHOUSE_DEMAND).select(
        "warehouse", col("fence_hi").alias("fence")
    )
    saved_fences_df = spark.read.schema(fences_df.schema).parquet(
        folder.publish_once("fences", fences_df.write.parquet)
    )
    return spike_alerts_job(
        stream_table(spark, data_dir, "demand_orders"), saved_fences_df, year, folder
    ).catch_up()


def stream_smoothed_level(
    spark: SparkSession, data_dir: str, output: str | None = None, decay: float = 0.9
) -> DataFrame:
    """Maintain an exponentially weighted next-day forecast per SKU from streaming demand, including late data."""
    reports_df = to_sku_reports(stream_table(spark, data_dir, "sku_demand"))
    return smoothed_level_job(
        reports_df, SKU_UNITS, Outputs(spark, output).folder, decay
    ).catch_up()
