"""Ingest, validate and export order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from shelfcast.functions.dates import format_iso_timestamp, format_long_date
from shelfcast.functions.parsing import parse_time
from shelfcast.operators.columns import union_by_name
from shelfcast.operators.orders import (
    KEPT,
    ORDER_COLUMNS,
    clean_orders,
    parse_orders,
    with_date_parts,
    with_outcome,
)
from shelfcast.operators.ranking import level_codes
from shelfcast.plans.inputs import load_clean_orders, load_panel
from shelfcast.sources.csv_files import read_order_files, parse_order_lines
from shelfcast.sources.folders import make_unique_folder
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.replay import restore_order_files
from shelfcast.sources.tables import read_table


def ingest_order_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load incoming CSV files into a typed order table and quarantine malformed lines.

    Reads from ``landing`` if given, otherwise from the files archived in ``order_csv_lines``. A single pass writes
    both ``ingested/kind=orders`` and ``ingested/kind=quarantine``, recording the ``source_file`` of each line.
    """
    input_dir = landing or restore_order_files(
        read_table(spark, data_dir, "order_csv_lines"),
        make_unique_folder(spark, "files"),
    )
    kind = when(col("bad_line").isNull(), "orders").otherwise("quarantine")
    parsed_orders = parse_orders(read_order_files(spark, input_dir)).withColumn(
        "kind", kind
    )
    return (
        Outputs(spark, output)
        .table("ingested", parsed_orders, "kind")
        .select(*ORDER_COLUMNS, "bad_line")
    )


def clean_orders_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export valid order lines, with typed columns and date parts, to the CSV folder ``clean_orders``."""
    valid_orders = with_date_parts(
        load_clean_orders(spark, data_dir).select(*ORDER_COLUMNS)
    )
    return Outputs(spark, output).csv("clean_orders", valid_orders)


def raw_orders_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all order lines unchanged to the CSV folder ``raw_orders``."""
    return Outputs(spark, output).csv(
        "raw_orders", read_table(spark, data_dir, "demand_orders")
    )


def daily_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``daily_demand``, the panel of demand per warehouse and day used as forecast input."""
    return Outputs(spark, output).table("daily_demand", load_panel(spark, data_dir))


def order_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count order lines by warehouse and validation outcome (kept, or the rejection reason).

    Writes the rejected lines unchanged to ``quarantine``, along with the reason.
    """
    orders = with_outcome(read_table(spark, data_dir, "demand_orders"))
    rejected_orders = Outputs(spark, output).table(
        "quarantine", orders.filter(col("outcome") != KEPT)
    )

    # Derive the valid count as total minus quarantined to avoid parsing the text twice.
    rejected_counts = rejected_orders.groupBy("warehouse", "outcome").agg(
        count("*").alias("n")
    )
    totals = (
        read_table(spark, data_dir, "demand_orders")
        .groupBy("warehouse")
        .agg(count("*").alias("total"))
    )
    warehouse_window = Window.partitionBy("warehouse")
    total = F.max("total").over(warehouse_window)
    line_count = coalesce("n", total - zeroifnull(F.sum("n").over(warehouse_window)))
    counts = union_by_name([rejected_counts, totals.withColumn("outcome", lit(KEPT))])
    return counts.select(
        "warehouse",
        "outcome",
        line_count.alias("n"),
        (line_count / total).alias("share"),
    ).filter(col("n") > 0)


def union_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid lines from the order history and the incoming CSV files, without deduplicating."""
    history = load_clean_orders(spark, data_dir).withColumn("origin", lit("history"))
    csv_orders = clean_orders(
        parse_order_lines(read_table(spark, data_dir, "order_csv_lines"), "line_text")
    )
    all_orders = union_by_name([history, csv_orders.withColumn("origin", lit("csv"))])
    return all_orders.select("origin", *ORDER_COLUMNS, "received_on")


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode warehouses, products and categories in sorted order, and count the order lines for each value."""
    return level_codes(
        read_table(spark, data_dir, "demand_orders"),
        ["warehouse", "product_code", "product_category"],
    )


def parse_due_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each event's delivery time from its sender's format, and add ISO timestamp and long date strings."""
    events = read_table(spark, data_dir, "order_feed").select(
        "event_id", parse_time(col("due_text")).alias("due_at")
    )
    due_at = col("due_at")
    return events.distinct().withColumns(
        {"due_iso": format_iso_timestamp(due_at), "due_label": format_long_date(due_at)}
    )
