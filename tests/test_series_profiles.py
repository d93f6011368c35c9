"""Tests for SeriesEncoder profiles: correctness against a reference implementation and query plan efficiency."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, array_compact, col, dayofmonth, when

from shelfcast.features.encoders import SeriesEncoder
from tests.support import SERIES, panel, get_query_plan, rows, to_pandas


@pytest.fixture(scope="module")
def frame(spark):
    values = np.random.default_rng(8).normal(20, 30, 800)
    values[100:160] = np.nan
    return panel(spark, {"a": values, None: values[:50] * 9, "single": [4.0]})


def test_each_factor_is_fitted_on_residuals_of_previous_factors(frame):
    result = to_pandas(SeriesEncoder(SERIES).fit(frame).transform(frame))
    for _, group in result.groupby("series", dropna=False):
        dates, abs_y = pd.to_datetime(group.date).dt, group.y.abs()
        by_weekday = abs_y.groupby(dates.weekday)
        expected = (by_weekday.transform("sum") + 10 * abs_y.mean()) / (
            by_weekday.transform("count") + 10
        )
        for period in (dates.month, dates.year, dates.day // 4):
            residual_sum, expected_sum = (
                x.groupby(period).transform("sum") for x in (abs_y - expected, expected)
            )
            expected = expected * (
                1 + residual_sum / (expected_sum + 30 * abs_y.mean())
            )
        np.testing.assert_allclose(group.series_baseline, expected, rtol=1e-12)


def test_profile_plan_has_no_sort_or_window(frame):
    plan = get_query_plan(SeriesEncoder(SERIES)._profiles(frame))
    assert " Sort [" not in plan and "Window" not in plan


def test_batched_training_sets_match_separate_fits_without_exploding_rows(
    frame, monkeypatch
):
    monkeypatch.setattr("shelfcast.features.encoders.SERIES_AT_ONCE", 2)
    conditions = [dayofmonth("date") > 3, col("y") > 10, col("series").isNull()]
    set_ids = array_compact(
        array(*(when(cond, set_id) for set_id, cond in enumerate(conditions)))
    )
    encoder = SeriesEncoder(SERIES, "sets")
    tagged_df = frame.withColumn("sets", set_ids)
    plan = get_query_plan(encoder._profiles(tagged_df))
    assert "Generate" not in plan and " HashAggregate" not in plan
    batched = encoder.fit(tagged_df)
    for set_id, cond in enumerate(conditions):
        single = SeriesEncoder(SERIES).fit(frame.where(cond))
        assert rows(batched.only(set_id).transform(frame.where(cond))) == rows(
            single.transform(frame.where(cond))
        )
