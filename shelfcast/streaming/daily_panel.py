"""The persisted daily panel, updated from batches of order lines or a stream of order files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rint

from shelfcast.operators.orders import YEARS, clean_orders
from shelfcast.sources.folders import Folder
from shelfcast.sources.upserts import UpsertTable
from shelfcast.streaming.job import StreamJob, quarantine_rows

SCHEMA = "warehouse string, date date, total double, n_lines bigint, first_batch int, last_batch int"


class StoredPanel:
    """Daily demand per warehouse, updated incrementally with new and late-arriving order lines.

    Totals are stored unrounded and rounded on read, so the panel always matches a full rebuild.
    Each batch writes only the days that it changes.
    """

    def __init__(self, folder: Folder, years: tuple[int, int] = YEARS) -> None:
        self.years = years
        merge_fns = {
            "total": F.sum,
            "n_lines": F.sum,
            "first_batch": F.min,
            "last_batch": F.max,
        }
        self.table = UpsertTable(folder, SCHEMA, ("date", "warehouse"), merge_fns)

    def add(self, raw_lines_df: DataFrame, batch_id: int) -> None:
        """Aggregate a batch of raw order lines and upsert the daily totals. Idempotent per ``batch_id``."""
        grouped = clean_orders(raw_lines_df, self.years).groupBy(*self.table.keys)
        updates_df = grouped.agg(
            F.sum("order_demand").alias("total"), count("*").alias("n_lines")
        )
        updates_df = updates_df.withColumns(
            {"first_batch": lit(batch_id), "last_batch": lit(batch_id)}
        )
        self.table.upsert(updates_df, batch_id)

    def read(self) -> DataFrame:
        """Read the panel, including each day's ``n_lines`` and the first and last batch that updated it."""
        return (
            self.table.read()
            .withColumn("total", rint("total"))
            .withColumnRenamed("total", "daily_demand")
        )


def daily_demand_job(
    lines_df: DataFrame, folder: Folder, years: tuple[int, int] = YEARS
) -> StreamJob:
    """Build a job that updates ``panel`` from ``stream_order_files`` and writes malformed lines to ``quarantine``.

    Totals are stored in the table rather than in streaming state, so late data is never dropped.
    """
    panel = StoredPanel(folder / "panel", years)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        malformed_df = batch_df.filter(col("bad_line").isNotNull()).select(
            "source_file", "bad_line"
        )
        quarantine_rows(malformed_df, folder / "quarantine", batch_id)
        panel.add(batch_df, batch_id)

    return StreamJob(
        lines_df.drop("product_code", "product_category"),
        process_batch,
        panel.read,
        folder,
    )
