"""Tests for adaptive prediction intervals on drifting and non-normal errors."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.operators.adaptive_bounds import AdaptiveBounds
from shelfcast.operators.intervals import with_empirical_bounds
from tests.support import SERIES, day, panel, rows, table, to_pandas

SCORED_SCHEMA = "series string, date date, predicted double, observed double"


def make_zero_prediction_panel(spark, values: dict):
    return panel(spark, values).withColumns(
        {"predicted": lit(0.0), "observed": col("y")}
    )


def test_maintains_coverage_as_variance_grows_unlike_fixed_bounds(spark):
    rng = np.random.default_rng(0)
    stddev = np.append(np.ones(200), np.linspace(1, 6, 300))
    scored = make_zero_prediction_panel(
        spark, {str(i): rng.normal(0, stddev) for i in range(30)}
    )
    adaptive = to_pandas(
        AdaptiveBounds().apply(scored, SERIES).where(col("date") > day(199))
    )
    fixed = to_pandas(with_empirical_bounds(scored, SERIES, lit(day(199))))
    assert len(adaptive) == len(fixed) and fixed.covered.mean() < 0.6
    assert adaptive.covered.mean() == pytest.approx(0.95, abs=0.01)


@pytest.mark.parametrize("level", [0.5, 0.8, 0.95])
def test_reaches_nominal_coverage_across_error_distributions(level):
    rng = np.random.default_rng(1)
    for errors in (
        rng.uniform(9, 10, 5000),
        rng.lognormal(0, 1.5, 5000),
        np.arange(1.0, 5001),
    ):
        half_widths = np.array(AdaptiveBounds(level).half_widths(errors))
        assert np.mean(errors[1:] <= half_widths[:-1]) == pytest.approx(
            level, abs=0.005
        )


def test_bounds_use_only_past_observations(spark):
    errors = np.random.default_rng(2).normal(size=40)
    scored = make_zero_prediction_panel(
        spark, {"calm": errors, "shaken": np.append(errors[:30], errors[30:] + 100)}
    )
    baseline, shifted = (
        to_pandas(AdaptiveBounds().apply(scored, SERIES), "series", "date")
        .conf_hi.to_numpy()
        .reshape(2, -1)
    )
    np.testing.assert_array_equal(baseline[:31], shifted[:31])
    assert (shifted[31:] > baseline[31:]).all()


def test_null_observations_are_preserved_and_do_not_update_bounds(spark):
    input_rows = [
        (None, day(offset), 5.0, value)
        for offset, value in enumerate([None, 5.0, None, 5.0, 7.0])
    ]
    result = AdaptiveBounds().apply(
        table(spark, [*input_rows, ("never", day(0), 1.0, None)], SCORED_SCHEMA), SERIES
    )
    assert rows(result, "series", "date", "n_errors", "conf_hi", "covered") == [
        (None, day(0), 0, None, None),
        (None, day(1), 0, None, None),
        (None, day(2), 1, 5, None),
        (None, day(3), 1, 5, True),
        (None, day(4), 2, 5, False),
        ("never", day(0), 0, None, None),
    ]
    assert AdaptiveBounds().apply(table(spark, [], SCORED_SCHEMA), SERIES).isEmpty()


@pytest.mark.parametrize("settings", [{"level": 1}, {"rate": -0.1}, {"memory": 0}])
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        AdaptiveBounds(**settings)
