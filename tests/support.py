"""Shared test helpers for building small tables, querying a data directory with DuckDB and comparing results."""

from __future__ import annotations

import contextlib
import io
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import Series
from shelfcast.sources.tables import SCHEMAS

SERIES = Series(("series",), "date", "y")
START_DATE = date(2014, 1, 1)


def day(offset: int) -> date:
    return START_DATE + timedelta(days=int(offset))


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def panel(spark: SparkSession, values: dict) -> DataFrame:
    """Build a daily panel with the ``SERIES`` columns, starting at ``START_DATE``. Days with NaN are omitted."""
    rows = [
        (name, day(t), float(y))
        for name, ys in values.items()
        for t, y in enumerate(ys)
        if not np.isnan(y)
    ]
    return table(spark, rows, "series string, date date, y double")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def rmse(actual, prediction) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(prediction)) ** 2)))


def write_tables(folder: Path, **tables) -> str:
    """Write the given rows or Arrow tables to ``folder`` as Parquet. Omitted input tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        data = tables.get(name, [])
        pq.write_table(
            data if isinstance(data, pa.Table) else make_arrow_table(data, schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerances: dict[str, float] | None = None
) -> None:
    """Assert equality ignoring row order. Floats must match within 1e-6, or the column's entry in ``tolerances``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in [
            *(name for name in schema.names if name not in float_cols),
            *float_cols,
        ]
    ]
    actual, expected = (
        arrow_table.cast(schema).sort_by(sort_keys)
        for arrow_table in (actual, expected)
    )
    for name in schema.names:
        if name in float_cols:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name} differ"
            tolerance = (tolerances or {}).get(name, 1e-6)
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-10,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"{name} differs"
