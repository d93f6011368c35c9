"""Holiday features from a company calendar with ``holiday_date`` and ``holiday_name`` columns.

Date lookups have at most one row per day, so they are safe to broadcast regardless of the holiday table's size.
Holiday names are unbounded, so their size is checked before broadcasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    when,
)

from shelfcast.operators.joins import salted_join
from shelfcast.operators.splits import get_time_range

BROADCAST_NAME_BYTES = 16 << 20


def flag_holidays(
    df: DataFrame, date_col: str, holidays: DataFrame, output_col: str = "holiday"
) -> DataFrame:
    """Add an indicator column that is 1 on holidays and 0 otherwise."""
    holiday_dates = holidays.select(col("holiday_date").alias("_holiday")).distinct()
    joined = df.join(broadcast(holiday_dates), col(date_col) == col("_holiday"), "left")
    return joined.withColumn(output_col, col("_holiday").isNotNull().cast("int")).drop(
        "_holiday"
    )


def with_holiday_features(
    df: DataFrame, date_col: str, holidays: DataFrame
) -> DataFrame:
    """Add ``is_holiday``, ``holiday_names``, ``days_since`` the previous holiday and ``days_until`` the next.

    The nearest holidays are precomputed per calendar day, which replaces a range join with an equi-join on date.
    """
    first_holiday, last_holiday = get_time_range(holidays, "holiday_date")
    joined = _join_holiday_names(df, date_col, holidays).join(
        broadcast(_nearest_holidays(holidays, date_col)), date_col, "left"
    )

    day = col(date_col)
    prev_holiday = coalesce("_before", when(day > last_holiday, last_holiday))
    next_holiday = coalesce("_after", when(day < first_holiday, first_holiday))
    return joined.select(
        *df.columns,
        day.eqNullSafe(prev_holiday).alias("is_holiday"),
        "holiday_names",
        datediff(day, prev_holiday).alias("days_since"),
        datediff(next_holiday, day).alias("days_until"),
    )


def _join_holiday_names(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_names`` with a broadcast join or, if they are too large, a salted join to handle skewed dates."""
    names = array_join(sort_array(collect_set("holiday_name")), "; ").alias(
        "holiday_names"
    )
    valid_holidays = holidays.dropna(subset=["holiday_date", "holiday_name"])
    names_by_date = valid_holidays.groupBy(col("holiday_date").alias(date_col)).agg(
        names
    )
    (name_bytes,) = valid_holidays.agg(
        F.sum(octet_length("holiday_name") + len("; "))
    ).first()
    if (name_bytes or 0) <= BROADCAST_NAME_BYTES:
        return df.join(broadcast(names_by_date), date_col, "left")
    lookup = (
        df.groupBy(date_col)
        .agg(count("*").alias("_rows"))
        .join(names_by_date, date_col, "left")
    )
    return salted_join(df, lookup, [date_col], "_rows")


def _nearest_holidays(holidays: DataFrame, date_col: str) -> DataFrame:
    """Map each date from the first holiday to the last to its previous and next holiday, both inclusive."""
    holiday_dates = holidays.agg(sort_array(collect_set("holiday_date")).alias("days"))
    spans = holiday_dates.select("days", posexplode("days").alias("place", "_before"))
    spans = spans.select("_before", get("days", col("place") + 1).alias("following"))
    span_days = coalesce(datediff("following", "_before"), lit(1))
    days = spans.withColumn("offset", explode(sequence(lit(0), span_days - 1)))
    next_holiday = when(col("offset") == 0, col("_before")).otherwise(col("following"))
    return days.select(
        date_add("_before", "offset").alias(date_col),
        "_before",
        next_holiday.alias("_after"),
    )
