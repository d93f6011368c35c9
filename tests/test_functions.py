"""Tests for column functions on individual values. The malformed strings are synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, lit

from shelfcast.functions.dates import (
    fourier_terms,
    format_iso_timestamp,
    format_long_date,
    period_start,
    calendar_features,
)
from shelfcast.functions.errors import error_metrics, rounded_percent_error, verdict
from shelfcast.functions.labels import recode
from shelfcast.functions.lines import RegressionMoments
from shelfcast.functions.parsing import parse_date, parse_quantity, parse_time
from shelfcast.functions.periods import Period, shift
from shelfcast.functions.sketches import approx_distinct_rows
from tests.support import table


def apply(spark, column_fn, inputs, dtype="string"):
    return dict(
        table(spark, [(value,) for value in inputs], f"x {dtype}")
        .select("x", column_fn(col("x")))
        .collect()
    )


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, settings):
    settings({"spark.sql.ansi.enabled": request.param})


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_date_accepts_only_valid_slash_separated_dates(spark):
    valid = {
        "2012/7/4": date(2012, 7, 4),
        "2012/07/04": date(2012, 7, 4),
        "2016/2/29": date(2016, 2, 29),
    }
    invalid = [
        "2015/2/29",
        "2012-07-04",
        "2014/6",
        "2016/0/12",
        "12/7/4",
        "2012/7/4 ",
        "2012/7/4\n",
        "２０１２/7/4",
        "",
        None,
    ]
    assert apply(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_quantity_treats_parentheses_as_negative(spark):
    valid = {
        "100": 100,
        " 100 ": 100,
        "(100)": -100,
        "(7": -7,
        "1)2": 12,
        "+7": 7,
        ".5": 0.5,
        "30.": 30,
        "2.5E2": 250,
    }
    valid |= {"007": 7, "999999999": 999_999_999, "9999999999": 9_999_999_999}
    invalid = [
        "1,000",
        "12f",
        "3d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "()",
        "(-5)",
        "( 5)",
        ".",
        "5\n",
        "\t5",
        "",
        None,
    ]
    assert apply(spark, parse_quantity, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


@pytest.mark.usefixtures("any_ansi_mode")
def test_parse_time_normalizes_four_formats_to_utc(spark):
    valid = {
        "2016-10-16 00:30:00": datetime(2016, 10, 16, 0, 30),
        "2016-12-05T08:30:00Z": datetime(2016, 12, 5, 8, 30),
        "2017-01-01T01:30:00+07:00": datetime(2016, 12, 31, 18, 30),
        "2016-12-05T08:30:00-03:30": datetime(2016, 12, 5, 12),
        "05.12.2016 08:30": datetime(2016, 12, 5, 8, 30),
        "2016/12/5": datetime(2016, 12, 5),
    }
    invalid = [
        "2016-12-05T08:30:00",
        "2016-12-05",
        "2016-12-05 23:59:60",
        "30.02.2017 08:30",
        "5.12.2016 08:30",
        None,
    ]
    assert apply(spark, parse_time, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_timestamps_are_formatted_in_english_and_utc(spark):
    dst_gap_time = datetime(2016, 10, 16, 0, 30)
    formatted = apply(
        spark,
        lambda x: array(format_iso_timestamp(x), format_long_date(x)),
        [dst_gap_time, None],
        "timestamp_ntz",
    )
    assert formatted == {
        dst_gap_time: ["2016-10-16T00:30:00Z", "Sunday, 16 October 2016"],
        None: [None, None],
    }


def test_calendar_features_match_standard_library(spark):
    times = [
        datetime(2015, 12, 20) + timedelta(hours=19 * step, seconds=0.75 + step)
        for step in range(500)
    ]
    times.append(datetime(1969, 12, 31, 23, 59, 59, 500_000))
    df = table(spark, [(time,) for time in times], "time timestamp_ntz").withColumns(
        calendar_features(col("time"))
    )
    assert len(df.columns) == 1 + 27
    for row in df.collect():
        time = row.time
        sundays_passed = sum(
            time.replace(day=day).weekday() == 6 for day in range(2, time.day + 1)
        )
        assert row.index_num == math.floor(
            (time - datetime(1970, 1, 1)).total_seconds()
        )
        assert (row.year_iso, row.week_iso) == time.isocalendar()[:2]
        assert (row.wday, row.yday) == (
            time.isoweekday() % 7 + 1,
            time.timetuple().tm_yday,
        )
        assert (row.hour, row.minute, row.second) == (
            time.hour,
            time.minute,
            time.second,
        )
        assert row.am_pm == 1 + (time.hour >= 12)
        assert (
            row.qday == (time.date() - date(time.year, 3 * row.quarter - 2, 1)).days + 1
        )
        assert row.mweek == 1 + sundays_passed


def test_calendar_features_are_null_for_null_input(spark):
    assert set(
        table(spark, [(None,)], "time date")
        .withColumns(calendar_features(col("time")))
        .first()
    ) == {None}


def test_fourier_phase_is_relative_to_unix_epoch(spark):
    row = (
        table(spark, [(date(2016, 2, 29),)], "d date")
        .withColumns(fourier_terms(col("d"), 365.25, 2))
        .first()
    )
    angle = 2 * math.pi * 16860 / 365.25
    assert row[1:] == pytest.approx(
        (math.sin(angle), math.cos(angle), math.sin(2 * angle), math.cos(2 * angle))
    )


@pytest.mark.parametrize(
    ("unit", "start"),
    [
        ("15 minutes", datetime(2017, 1, 1, 13, 30)),
        ("1 hour", datetime(2017, 1, 1, 13)),
        ("day", date(2017, 1, 1)),
        ("week", date(2016, 12, 26)),
        ("quarter", date(2017, 1, 1)),
    ],
)
def test_period_start(spark, unit, start):
    time = datetime(2017, 1, 1, 13, 44, 59, 999_999)
    assert apply(spark, lambda x: period_start(x, unit), [time], "timestamp_ntz") == {
        time: start
    }


def test_periods_are_parsed_from_strings():
    assert Period.of("12 month") == Period.of("1 Year") == Period(months=12)
    assert Period.of("45 minutes").fixed_seconds == 2700


@pytest.mark.parametrize(
    "text", ["", "months", "0 days", "-1 day", "1.5 days", "2 fortnights"]
)
def test_invalid_periods_are_rejected(text):
    with pytest.raises(ValueError, match="not a period"):
        Period.of(text)


def test_shifting_by_months_clamps_to_month_end(spark):
    shifted = apply(
        spark, lambda x: shift(x, "6 months", -1), [date(2016, 8, 31)], "date"
    )
    assert shifted == {date(2016, 8, 31): date(2016, 2, 29)}


def test_verdict_uses_rounded_percent_error(spark):
    cases = dict.fromkeys([(100, 95), (100, 105), (100, 94.996), (-100, -96)], "Passed")
    cases |= {(100, 94.99): "Failed", (0, 1): None, (None, 1): None, (1, None): None}
    result = table(spark, list(cases), "o double, p double").withColumn(
        "v", verdict(rounded_percent_error(col("o"), col("p")))
    )
    assert {(row.o, row.p): row.v for row in result.collect()} == cases


def test_percent_errors_round_half_to_even(spark):
    errors = apply(
        spark, lambda x: rounded_percent_error(lit(32.0), x), [31.0, 29.0], "double"
    )
    assert errors == {31.0: 3.12, 29.0: 9.38}


def test_metrics_skip_incomplete_rows_and_zero_denominators(spark):
    df = table(spark, [(10, 8), (0, 0), (20, 24), (5, None)], "a double, p double")
    row = df.agg(
        *error_metrics(
            col("a"), col("p"), "n", "bias", "mse", "mae", "mape", "smape", "r2"
        )
    ).first()
    assert row == pytest.approx(
        (3, -2 / 3, 20 / 3, 2, 20, (400 / 18 + 800 / 44) / 2, 0.9)
    )
    with pytest.raises(ValueError, match="unknown metrics"):
        error_metrics(col("a"), col("p"), "accuracy")


def test_linear_regression_coefficients_and_standard_errors(spark):
    moments = RegressionMoments.fit(col("y"), col("x"))
    points = table(
        spark, [(0, 1), (1, 3), (2, 2), (3, 6), (4, None)], "x int, y double"
    )
    agg_exprs = [
        moments.slope,
        moments.at(lit(0)),
        moments.r2,
        moments.slope_se,
        moments.se_at(lit(3)),
    ]
    assert points.agg(*agg_exprs).first() == pytest.approx(
        (1.4, 0.9, 0.7, math.sqrt(2.1 / 5), math.sqrt(2.1 * 0.7))
    )
    assert points.filter("x < 2").agg(*agg_exprs).first() == (2.0, 1.0, 1.0, None, None)
    assert set(points.filter("x = 0").agg(*agg_exprs).first()) == {None}


def test_recode_preserves_unmapped_codes(spark):
    labels = apply(
        spark,
        lambda x: recode(x, {"Whse_A": "Warehouse A"}),
        ["Whse_A", "whse_a", None],
    )
    assert labels == {"Whse_A": "Warehouse A", "whse_a": "whse_a", None: None}


def test_approx_distinct_rows_distinguishes_null_positions(spark):
    pairs = table(
        spark,
        [("a", None), (None, "a"), (None, None), ("a", None), ("", "a")],
        "x string, y string",
    )
    assert pairs.agg(approx_distinct_rows("x", "y")).first()[0] == 4
