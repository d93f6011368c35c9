"""Helpers for building and reshaping DataFrame columns."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each expression or literal with its key, for use in ``select`` or ``agg``."""
    return [lit(column).alias(name) for name, column in columns.items()]


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per variant in a single pass. All variants must define the same columns."""
    return inline(array(*(struct(*alias_columns(variant)) for variant in variants)))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter on it, which would parse the same text
    several times. Generator output is not inlined, and filters on other columns are still pushed down to the scan.
    """
    return df.select(
        *(name for name in df.columns if name not in columns),
        explode_variants([columns]),
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a table of coefficients, from literals so that it needs no Python worker."""
    fields = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in fields)
        )
    typed_rows = (
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(fields, row)
        }
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(explode_variants(typed_rows))
