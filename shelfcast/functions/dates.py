"""Date arithmetic and calendar features.

Time columns are dates or timezone-naive timestamps, interpreted as UTC. Results do not depend on the session time
zone or the system locale.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    cos,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    extract,
    floor,
    format_string,
    get,
    lit,
    minute,
    pmod,
    quarter,
    replace,
    second,
    sin,
    trunc,
    unix_date,
    weekofyear,
    when,
    year,
)

from shelfcast.functions.periods import SECONDS_PER_DAY, Period, shift

# English names, in the order of Spark's month and weekday numbers.
MONTH_NAMES = "January February March April May June July August September October November December".split()
WEEKDAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

MONTHS = range(1, 13)
WEEKDAYS = range(1, 8)
CALENDAR_UNITS = ("week", "month", "quarter", "year")
DAYS_PER_YEAR = 365


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    timestamp = time.cast("timestamp_ntz")
    midnight = unix_date(time.cast("date")).cast("long") * SECONDS_PER_DAY
    return (
        midnight + F.hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timezone-naive UTC timestamp."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 SECOND") * seconds
    )


def period_start(time: Column, unit: str) -> Column:
    """Truncate ``time`` to the start of its period.

    ``"day"``, ``"week"`` (starting Monday), ``"month"``, ``"quarter"`` and ``"year"`` return a date. A fixed duration
    such as ``"1 hour"`` or ``"15 minutes"`` returns a timestamp floored to an epoch-aligned interval.
    """
    if unit == "day":
        return time.cast("date")
    if unit in CALENDAR_UNITS:
        return trunc(time.cast("date"), unit)
    period_seconds = Period.of(unit).fixed_seconds
    return from_epoch_seconds(
        floor(epoch_seconds(time) / period_seconds) * period_seconds
    )


def step_number(time: Column, step: str) -> Column:
    """Return the number of whole ``step`` periods between the Unix epoch and ``time``."""
    period = Period.of(step)
    if period.months:
        return floor((12 * (year(time) - 1970) + F.month(time) - 1) / period.months)
    return floor(epoch_seconds(time) / period.fixed_seconds)


def step_start(step_index: Column, step: str) -> Column:
    """Return the start of step ``step_index``: a timestamp for steps in hours, minutes or seconds, else a date."""
    period = Period.of(step)
    start = shift(from_epoch_seconds(lit(0)), period, step_index)
    return start if period.seconds else start.cast("date")


def is_weekend(time: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return dayofweek(time).isin(1, 7)


def month_name(time: Column) -> Column:
    """Return the full English name of the month."""
    return get(lit(MONTH_NAMES), F.month(time) - 1)


def weekday_name(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(WEEKDAY_NAMES), dayofweek(time) - 1)


def format_iso_timestamp(time: Column) -> Column:
    """A UTC time written like ``2016-12-05T08:30:00Z``."""
    return concat(
        replace(time.cast("timestamp_ntz").cast("string"), lit(" "), lit("T")), lit("Z")
    )


def format_long_date(time: Column) -> Column:
    """Format a date in long form, e.g. ``Monday, 5 December 2016``."""
    text = format_string(
        "%s, %s %s %04d",
        weekday_name(time),
        dayofmonth(time),
        month_name(time),
        year(time),
    )
    return when(time.isNotNull(), text)


def calendar_features(time: Column) -> dict[str, Column]:
    """Return the 27 calendar features of a date or timestamp, keyed by name; all are null if ``time`` is null.

    Weekdays run from 1 (Sunday) to 7 (Saturday), and the ``_xts`` variants are zero-based. ``week`` counts seven-day
    blocks from 1 January, ``mweek`` is the Sunday-based week of the month, and ``mday7`` is the ordinal occurrence of
    the weekday within the month.
    """
    date = time.cast("date")
    timestamp = time.cast("timestamp_ntz")
    month = F.month(date)
    day = dayofmonth(date)
    wday = dayofweek(date)
    yday = dayofyear(date)
    hour = F.hour(timestamp)
    week = _bucket_number(yday - 1, 7)
    return {
        "index_num": epoch_seconds(time),
        "year": year(date),
        "year_iso": extract(lit("YEAROFWEEK"), date),
        "half": _bucket_number(month - 1, 6),
        "quarter": quarter(date),
        "month": month,
        "month_xts": month - 1,
        "month_lbl": month_name(date),
        "day": day,
        "hour": hour,
        "minute": minute(timestamp),
        "second": second(timestamp),
        "hour12": hour % 12,
        "am_pm": _bucket_number(hour, 12),
        "wday": wday,
        "wday_xts": wday - 1,
        "wday_lbl": weekday_name(date),
        "mday": day,
        "qday": datediff(date, trunc(date, "quarter")) + 1,
        "yday": yday,
        "mweek": _bucket_number(day + dayofweek(trunc(date, "month")) - 2, 7),
        "week": week,
        "week_iso": weekofyear(date),
        "week2": week % 2,
        "week3": week % 3,
        "week4": week % 4,
        "mday7": _bucket_number(day - 1, 7),
    }


def fourier_terms(
    date: Column, period: float = DAYS_PER_YEAR, pairs: int = 5
) -> dict[str, Column]:
    """Return the Fourier terms ``sin_k`` and ``cos_k`` for a seasonal period of ``period`` days.

    The phase is anchored at 1970-01-01, so it is consistent across tables.
    """
    angle = pmod(unix_date(date.cast("date")), lit(period)) * (2 * math.pi / period)
    trig_funcs = {"sin": sin, "cos": cos}
    return {
        f"{name}_{k}": func(angle * k)
        for k in range(1, pairs + 1)
        for name, func in trig_funcs.items()
    }


def indicators(prefix: str, value: Column, levels: Iterable[int]) -> dict[str, Column]:
    """One-hot encode ``value`` as a 0/1 column named ``<prefix>_<level>`` for each level."""
    return {f"{prefix}_{level}": (value == level).cast("int") for level in levels}


def _bucket_number(offset: Column, size: int) -> Column:
    return (offset / size).cast("int") + 1
