"""Strict parsers for dates, quantities and timestamps. Malformed input returns null and never fails a job.

Spark's casts accept values that are invalid in order data (``12f``, ``NaN``, ``2014-6``), so each string must fully
match a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, unix_seconds, when

from shelfcast.functions.dates import from_epoch_seconds

# Strings that represent a missing value in order files.
NULL_STRINGS = ("", "NA")

# Accepted date, number and timestamp formats.
SLASH_DATE_PATTERN = r"\d{4}/\d\d?/\d\d?"
COUNT_PATTERN = r" *+\d{1,9}+ *+"
DECIMAL_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
NAIVE_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
ZONED_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)"
DAY_FIRST_TIMESTAMP_PATTERN = r"(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)"


def is_missing(text: Column) -> Column:
    """Return true for null, the empty string and ``NA``."""
    return text.isNull() | text.isin(*NULL_STRINGS)


def is_finite(number: Column) -> Column:
    """True for a number that is neither NaN nor infinite; Spark sorts NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def parse_date(text: Column) -> Column:
    """Parse a slash-separated year/month/day date, with or without zero padding."""
    return when(
        _is_full_match(text, SLASH_DATE_PATTERN),
        replace(text, lit("/"), lit("-")).try_cast("date"),
    )


def parse_quantity(text: Column) -> Column:
    """Parse a finite decimal number in accounting notation, where ``(100)`` is -100."""
    signed = replace(replace(text, lit("("), lit("-")), lit(")"))
    number = when(_is_full_match(signed, DECIMAL_PATTERN), signed.try_cast("double"))
    # Fast path: nearly all quantities are plain integers, which are much cheaper to cast directly.
    count = text.try_cast("int").cast("double")
    return when(_is_full_match(text, COUNT_PATTERN), count).when(
        F.abs(number) < float("inf"), number
    )


def parse_time(text: Column) -> Column:
    """Parse a string in any of four formats into a UTC timestamp.

    The formats are ``2016-12-05 08:30:00``, ``2016-12-05T08:30:00`` followed by ``Z`` or an offset,
    ``05.12.2016 08:30`` (day first), and ``2016/12/5`` (parsed as midnight).
    """
    year_first = regexp_replace(text, DAY_FIRST_TIMESTAMP_PATTERN, "$3-$2-$1 $4:00")
    return (
        when(
            _is_full_match(text, NAIVE_TIMESTAMP_PATTERN),
            text.try_cast("timestamp_ntz"),
        )
        .when(
            _is_full_match(text, ZONED_TIMESTAMP_PATTERN),
            from_epoch_seconds(unix_seconds(text.try_cast("timestamp_ltz"))),
        )
        .when(
            _is_full_match(text, DAY_FIRST_TIMESTAMP_PATTERN),
            year_first.try_cast("timestamp_ntz"),
        )
        .otherwise(parse_date(text).cast("timestamp_ntz"))
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
