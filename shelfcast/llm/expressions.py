"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import operator
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    coalesce,
    col,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_count,
    row_number,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shelfcast.operators.columns import alias_columns

ROW_COLUMN = "row"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Appending to an array copies it, so running totals are built in blocks of this size.
TOTALS_PER_BLOCK = 256
# Maximum number of buckets per group in the partial top-N stage.
TOP_N_BUCKETS = 256


def pack_input_columns(
    df: DataFrame, working_columns: Mapping[str, Column]
) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions, and add ``working_columns``."""
    return df.select(struct("*").alias(ROW_COLUMN), *alias_columns(working_columns))


def restore_input_columns(
    df: DataFrame, result_columns: Mapping[str, Column]
) -> DataFrame:
    """Unpack the input columns and append ``result_columns``, which replace input columns of the same name."""
    replaced_names = {name.lower() for name in result_columns}
    input_names = (
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in replaced_names
    )
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in input_names),
        *alias_columns(result_columns),
    )


def align_key_type(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Cast the struct column ``key`` to its exact type in ``other``, so a join and an aggregation share one shuffle.

    Spark casts join keys that differ even in nullability, and treats the cast key as a different partitioning.
    """
    return df.withColumn(key, col(key).cast(other.schema[key].dataType))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``order_by`` must define a total order.

    A partial top-N is computed per bucket first, so no task sorts an entire group.
    """
    ranked = rows.withColumn("_part", spark_partition_id() % TOP_N_BUCKETS)
    for partition_keys in ([*keys, "_part"], keys):
        ranked = ranked.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
        )
        ranked = ranked.filter(col("rank") <= n)
    return ranked.drop("_part")


def floor_ratio(numerators: Sequence[Column], denominators: Sequence[Column]) -> Column:
    """Floor-divide the product of ``numerators`` by that of ``denominators``; exact for products of up to 38 digits.

    All factors must be non-negative integers. Decimal arithmetic is slow, so it is used only for rows whose products
    risk overflowing 64 bits.
    """

    def compute_products(dtype: str) -> list[Column]:
        return [
            math.prod(factor.cast(dtype) for factor in factors)
            for factors in (numerators, denominators)
        ]

    long_ratio, decimal_ratio = (
        call_function("div", *compute_products(dtype))
        for dtype in ("long", "decimal(19, 0)")
    )
    return when(
        greatest(*compute_products("double")) < 2.0**62, long_ratio
    ).otherwise(decimal_ratio)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def lower_ascii(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def positions(start: Column | int, end: Column, step: int = 1) -> Column:
    """Build an array like Python's ``range``: ``end`` is exclusive, and the array is empty unless ``end > start``."""
    return when(end > start, sequence(lit(start), end - 1, lit(step))).otherwise(
        array()
    )


def running(
    numbers: Column,
    combine: Callable[[Column, Column], Column] = operator.add,
    dtype: str = "int",
) -> Column:
    """Return the inclusive prefix sums of an integer array, or its scan from 0 with another associative ``combine``."""
    zero = lit(0).cast(dtype)

    def scan_from(initial: Column, block: Column) -> Column:
        def append_total(totals: Column, number: Column) -> Column:
            return array_append(totals, combine(element_at(totals, -1), number))

        return aggregate(block, array(initial), append_total)

    def split_into_blocks(values: Column) -> Column:
        starts = positions(0, size(values), TOTALS_PER_BLOCK)
        return transform(
            starts, lambda start: F.slice(values, start + 1, TOTALS_PER_BLOCK)
        )

    def scan_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: combine(acc, x))
        )
        offsets = F.slice(scan_from(zero, block_totals), 1, size(blocks))
        return zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(
                scan_from(offset, block), 2, TOTALS_PER_BLOCK
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def make_struct(**fields: object) -> Column:
    """Build a struct from named column expressions or literals."""
    return struct(*alias_columns(fields))
