"""CSV I/O: ingestion of warehouse order files and lossless exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, trim, when
from pyspark.sql.types import StructType

from shelfcast.functions.parsing import is_missing
from shelfcast.operators.columns import with_columns_once
from shelfcast.sources.tables import MAX_BATCH_BYTES

# The header of a raw order file, and the corresponding column names in the order table.
ORDER_HEADER = "Warehouse,Product_Code,Product_Category,Date,Order_Demand"
ORDER_FIELDS = (
    "warehouse",
    "product_code",
    "product_category",
    "order_date",
    "order_demand",
)
ORDER_LINE_SCHEMA = ", ".join(f"{name} string" for name in (*ORDER_FIELDS, "malformed"))

# The CSV parser throws on lines with a very large number of fields, so only lines matching this pattern are parsed.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
ORDER_LINE_PATTERN = (
    rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(ORDER_FIELDS) - 1}}}\z"
)

# RFC 4180 quoting, with whitespace preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_EXPORT_OPTIONS = {
    **CSV_OPTIONS,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# Multiline CSV files are not splittable (one task reads each file), so cap the rows per exported file.
ROWS_PER_FILE = 2_000_000


def read_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw order files under ``folder``; see ``parse_order_lines`` for the columns."""
    return _parse_file_lines(spark.read.text(folder, recursiveFileLookup=True))


def stream_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream order files as they arrive under ``folder``; see ``parse_order_lines`` for the columns."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return _parse_file_lines(reader.text(folder, recursiveFileLookup=True))


def parse_order_lines(lines_df: DataFrame, text_col: str) -> DataFrame:
    """Replace a column of CSV lines with the five order fields, as strings, and ``bad_line``.

    All header and blank lines are skipped, and empty or ``NA`` fields become null. A line without exactly five
    fields is kept verbatim in ``bad_line``, with all order fields null.
    """
    line = col(text_col)
    options = {
        **CSV_OPTIONS,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "malformed",
    }
    records_df = lines_df.filter((trim(line) != "") & (line != ORDER_HEADER))
    parsed = when(
        line.rlike(ORDER_LINE_PATTERN), from_csv(line, ORDER_LINE_SCHEMA, options)
    )
    records_df = with_columns_once(records_df, {"_record": parsed})
    record = col("_record")
    is_valid = record.isNotNull() & record["malformed"].isNull()
    fields = {
        name: when(is_valid & ~is_missing(record[name]), record[name])
        for name in ORDER_FIELDS
    }
    return records_df.withColumns({**fields, "bad_line": when(~is_valid, line)}).drop(
        "_record", text_col
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with headers to a new folder, encoding nulls as empty fields and empty strings as ``""``."""
    df.write.options(**CSV_EXPORT_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        path, nullValue="", emptyValue='""'
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv`` losslessly."""
    # Spark reads an unquoted empty field as nullValue. A sentinel that matches no data keeps "" as an empty string.
    reader = spark.read.schema(schema).options(**CSV_EXPORT_OPTIONS)
    return reader.csv(
        path, multiLine=True, nullValue=uuid.uuid4().hex, emptyValue="", mode="FAILFAST"
    )


def _parse_file_lines(lines_df: DataFrame) -> DataFrame:
    return parse_order_lines(
        lines_df.select("value", col("_metadata.file_path").alias("source_file")),
        "value",
    )
