"""Sliding-window order aggregates per warehouse, from a feed with redelivered and late events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from shelfcast.functions.periods import shift
from shelfcast.operators.records import filter_placed_orders
from shelfcast.sources.folders import Folder
from shelfcast.sources.upserts import UpsertTable
from shelfcast.streaming.job import StreamJob, deduplicate_batches, quarantine_rows

SCHEMA = "warehouse string, window_start timestamp_ntz, window_end timestamp_ntz, n_orders bigint, demand bigint"


def sliding_demand_job(
    feed: DataFrame,
    folder: Folder,
    length: str = "45 minutes",
    slide: str = "15 minutes",
    max_lateness: str = "24 hours",
) -> StreamJob:
    """Build a job that upserts totals into ``windows`` and quarantines late events in ``too_late``.

    An event is late if it was received more than ``max_lateness`` after its order time. Every event reaches one of
    the two outputs exactly once, regardless of file order or clock skew. A redelivered event keeps its original
    ``received_at``, so deduplication only checks events received on that date.
    """
    keys = ("window_start", "window_end", "warehouse")
    windows_table = UpsertTable(
        folder / "windows", SCHEMA, keys, {"n_orders": F.sum, "demand": F.sum}
    )
    events_df = filter_placed_orders(feed).select(
        "event_id", "warehouse", "ordered_at", "quantity", "received_at"
    )

    def process_batch(batch_df: DataFrame, _: Column, batch_id: int) -> None:
        is_late = col("received_at") > shift(col("ordered_at"), max_lateness)
        totals = batch_df.filter(~is_late).groupBy(
            "warehouse", window("ordered_at", length, slide)
        )
        totals = totals.agg(
            count("*").alias("n_orders"), F.sum("quantity").alias("demand")
        )
        totals = totals.withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        windows_table.upsert(totals, batch_id)
        quarantine_rows(
            batch_df.filter(is_late).select(*events_df.columns),
            folder / "too_late",
            batch_id,
        )

    dated_events_df = events_df.withColumn(
        "received_on", col("received_at").cast("date")
    )
    deduplicate_and_process = deduplicate_batches(
        process_batch, "received_on", ["event_id"], folder / "taken", by_day=True
    )
    return StreamJob(
        dated_events_df, deduplicate_and_process, windows_table.read, folder
    )
