"""Input tables and their schemas. Each is stored at ``<data_dir>/<name>.parquet``, as a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.folders import Folder

SCHEMAS = {
    "demand_orders": (
        "warehouse string, product_code string, product_category string, order_date string, order_demand string, "
        "received_on date, remark string"
    ),
    "order_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "sku_demand": "sku_id bigint, demand_date date, units double",
    "demand_plans": "sku_id bigint, plan_source string, plan_date date, planned_units double, issued_at timestamp_ntz",
    "order_feed": (
        "event_id bigint, warehouse string, ordered_at timestamp_ntz, quantity int, due_text string, "
        "received_at timestamp_ntz"
    ),
    "holidays": "holiday_date date, holiday_name string",
}

# Approximate micro-batch size limit when processing a backlog.
MAX_BATCH_BYTES = str(64 * 1024**3)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream: existing files first, then new files as they arrive."""
    if not Folder(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(table_path(data_dir, name))
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return stream_files(spark, table_path(data_dir, "{" + name + "}"), name)


def stream_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet files with the schema of the table ``name``, in micro-batches of bounded size."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )
