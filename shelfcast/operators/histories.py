"""Apply NumPy functions per series. Spark groups the rows, and each group's size is bounded by its date range."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value


def history(series: Series) -> Column:
    """Aggregate non-null values into a time-ordered array of ``(day, value)`` structs, bounded by the date range."""
    value = col(series.value)
    point = struct(series.day.alias("day"), value.cast("double").alias("value"))
    return sort_array(collect_list(when(value.isNotNull(), point)))


def days_and_values(points: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Unpack one ``history`` into NumPy arrays of days and values. Runs on the executors."""
    return (
        points.values.field("day").to_numpy().astype(np.int64),
        points.values.field("value").to_numpy(),
    )


def map_history(
    points: Column, func: Callable[[np.ndarray, np.ndarray], object], result_ddl: str
) -> Column:
    """Apply ``func(days, values)`` to each ``history``, returning type ``result_ddl``. Empty histories yield null."""
    register_pickle_by_value()
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_to_histories(histories: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*days_and_values(item)) if item.values else None
                for item in histories
            ],
            arrow_type,
        )

    return apply_to_histories(points)


def as_matrices(
    partitioned_df: DataFrame, series: Series, columns: Sequence[Column]
) -> DataFrame:
    """Select the series keys and pack the numeric ``columns`` into a ``numbers`` array, replacing nulls with 0."""
    vector = array(*(coalesce(column.cast("double"), lit(0.0)) for column in columns))
    return partitioned_df.select(*series.keys, vector.alias("numbers"))


def sum_over_series(
    matrices: DataFrame,
    series: Series,
    func: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``func`` to each series from ``as_matrices`` and sum the resulting arrays of ``shape`` element-wise.

    Only the sum is collected to the driver, regardless of the number of series.
    """
    register_pickle_by_value()

    def apply_to_series(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "sums": [
                    func(
                        pc.list_flatten(table["numbers"])
                        .to_numpy()
                        .reshape(len(table), -1)
                    ).ravel()
                ]
            }
        )

    partial_sums = matrices.groupBy(*series.keys).applyInArrow(
        apply_to_series, "sums array<double>"
    )
    total = np.zeros(shape)
    for index, value in (
        partial_sums.select(posexplode("sums")).groupBy("pos").sum("col").collect()
    ):
        total.flat[index] = value
    return total
