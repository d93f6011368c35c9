"""Exact ranks and quantiles within groups of any size.

Window functions and Spark's ``percentile`` process each group in a single task. That works for a series, whose size
is bounded by its date range, but not for the order lines of a large warehouse or the distinct values of a column.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, spark_partition_id, when

from shelfcast.operators.columns import alias_columns
from shelfcast.operators.joins import null_safe_join
from shelfcast.sources.folders import materialize


class RangePartitionedValues:
    """The distinct values of each group in ascending order, split into partitions of roughly equal size.

    Range partitioning spreads a large group over many tasks regardless of its distribution. A value's position is
    the group's total size in preceding partitions plus its offset within its own. With a ``weight`` column, a value
    occupies that many positions. The partitions are materialized because sampled range bounds differ between runs.
    """

    def __init__(
        self,
        values: DataFrame,
        keys: Sequence[str],
        value: str,
        weight: str | None = None,
    ) -> None:
        self.keys, self.value = list(keys), value
        self._columns = values.columns
        self._weight = col(weight) if weight else lit(1)
        partitioned_df = values.repartitionByRange(*keys, value).withColumn(
            "_slice", spark_partition_id()
        )
        self._values = materialize(partitioned_df, "sorted-values")

        # One row per group and partition, so the window size is bounded by the number of partitions.
        window = Window.partitionBy(*keys)
        sizes = self._values.groupBy(*keys, "_slice").agg(
            F.sum(self._weight).alias("_size")
        )
        self._slices = sizes.withColumns(
            {
                "_start": _exclusive_cumsum(col("_size"), window.orderBy("_slice")),
                "total": F.sum("_size").over(window),
            }
        )

    def positions(self) -> DataFrame:
        """Return every value with its zero-based starting ``position`` in the group."""
        return self._positions(self._slices).select(*self._columns, "position")

    def pick(
        self, position_funcs: Mapping[str, Callable[[Column], Column]]
    ) -> DataFrame:
        """Return each group's ``total`` size and the values at the positions ``position_funcs`` compute from it.

        Only partitions that contain a requested position are sorted.
        """
        targets = {name: func(col("total")) for name, func in position_funcs.items()}
        conditions = (
            _in_range(col("_start"), col("_size"), target)
            for target in targets.values()
        )
        values = self._positions(
            self._slices.filter(functools.reduce(operator.or_, conditions))
        )
        aggs = {
            name: F.max(
                when(_in_range(col("position"), self._weight, target), col(self.value))
            )
            for name, target in targets.items()
        }
        return values.groupBy(*self.keys, "total").agg(*alias_columns(aggs))

    def at(self, targets: DataFrame, position_col: str) -> DataFrame:
        """Look up the group's value at ``position_col``, and its starting ``position``, for each row of ``targets``.

        A group may have several target positions, but they must be unique. Rows with an out-of-range position are
        dropped, and only partitions that contain a requested position are sorted.
        """
        partitions = null_safe_join(self._slices, targets, self.keys).filter(
            _in_range(col("_start"), col("_size"), col(position_col))
        )
        values = self._positions(partitions, position_col).filter(
            _in_range(col("position"), self._weight, col(position_col))
        )
        return values.select(*targets.columns, self.value, "position")

    def _positions(self, partitions: DataFrame, *extra_keys: str) -> DataFrame:
        window = Window.partitionBy(*self.keys, "_slice", *extra_keys).orderBy(
            self.value
        )
        values = null_safe_join(self._values, partitions, [*self.keys, "_slice"])
        return values.withColumn(
            "position", col("_start") + _exclusive_cumsum(self._weight, window)
        )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the non-null count ``n`` and the named quantiles per group, using linear interpolation."""
    counts = (
        df.filter(col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(count("*").alias("_count"))
    )
    position_funcs, quantile_cols = {}, {}
    for name, p in quantiles.items():
        position_funcs[f"_below_{name}"] = lambda total, p=p: floor((total - 1) * p)
        position_funcs[f"_above_{name}"] = lambda total, p=p: ceil((total - 1) * p)
        lower = col(f"_below_{name}")
        upper = col(f"_above_{name}")
        quantile_cols[name] = lower + ((col("total") - 1) * p % 1) * (upper - lower)
    order_stats = RangePartitionedValues(counts, keys, value, "_count").pick(
        position_funcs
    )
    return order_stats.select(
        *keys, col("total").alias("n"), *alias_columns(quantile_cols)
    )


def level_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes, in code-point order, to the distinct non-null values of string columns.

    The result has columns ``column_name``, ``level``, ``code`` and ``n`` (the row count).
    """
    values = df.unpivot([], list(columns), "column_name", "level").filter(
        col("level").isNotNull()
    )
    counts = values.groupBy("column_name", "level").agg(count("*").alias("n"))
    levels = RangePartitionedValues(counts, ["column_name"], "level").positions()
    return levels.select("column_name", "level", col("position").alias("code"), "n")


def _exclusive_cumsum(column: Column, window: WindowSpec) -> Column:
    return (
        F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - column
    )


def _in_range(start: Column, size: Column, position: Column) -> Column:
    return (start <= position) & (position < start + size)
