"""Test per-step prediction intervals: coverage on random walks, and per-series models against a rolling-origin loop."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.models.arima import AutoArima
from shelfcast.models.baselines import LINEAR_TREND, Baseline
from shelfcast.models.conformal import (
    HorizonIntervals,
    HorizonModel,
    PooledHorizonIntervals,
)
from shelfcast.models.log_link import LogLinkRegression
from shelfcast.operators.intervals import coverage_by
from shelfcast.plans import sku_models, warehouse_models
from shelfcast.plans.inputs import WAREHOUSE_DEMAND, load_split_panel
from tests.support import SERIES, day, panel, rows, table, to_pandas


def test_random_walk_coverage_holds_at_short_and_long_horizons(spark):
    increments = np.random.default_rng(0).normal(size=(400, 760))
    walks = panel(spark, {str(n): row.cumsum() for n, row in enumerate(increments)})
    is_train = col("date") < day(730)
    model = HorizonIntervals(Baseline(SERIES), "30 days", window=1).fit(
        walks.where(is_train)
    )
    forecast_df = model.transform(walks.where(~is_train))
    steps = to_pandas(coverage_by(forecast_df, col("y"), "step"), "step")
    near, far = steps[:3], steps[-3:]
    assert len(steps) == 30 and [
        near.coverage.mean(),
        far.coverage.mean(),
    ] == pytest.approx([0.95, 0.95], abs=0.03)
    assert steps.mean_half_width.iloc[-1] / steps.mean_half_width[0] == pytest.approx(
        np.sqrt(30), rel=0.1
    )


@pytest.mark.parametrize("window", [10, None])
def test_matches_rolling_origin_reference_with_custom_model_level_and_spacing(
    spark, window
):
    values = np.random.default_rng(1).normal(size=90).cumsum()
    values[[5, 6, 70, *range(30, 45)]] = np.nan
    observed_days = np.flatnonzero(~np.isnan(values))

    def predict(origin: int, step: int) -> float:
        days = observed_days[
            (observed_days <= origin) & (observed_days > origin - (window or 999))
        ]
        return (
            np.polyval(
                np.polyfit(days, values[days], min(len(days) - 1, 1)), origin + step
            )
            if len(days)
            else np.nan
        )

    intervals = HorizonIntervals(
        Baseline(SERIES, LINEAR_TREND), "2 weeks", level=0.8, spacing=3, window=window
    )
    result = to_pandas(
        intervals.fit(panel(spark, {None: values, "other": values * 9})).forecast(),
        "series",
        "step",
    )
    assert len(result) == 28
    for row in result[result.series.isna()].itertuples():
        errors = [
            values[t + row.step] - predict(t, row.step)
            for t in range(86, -1, -3)
            if t + row.step < 90
        ]
        errors = np.sort(np.abs(errors))[: np.isfinite(errors).sum()]
        centre = predict(89, row.step)
        margin = errors[-(-4 * (len(errors) + 1) // 5) - 1]
        assert (row.date, row.n_errors) == (day(89 + row.step), len(errors))
        assert (row.prediction, row.conf_lo, row.conf_hi) == pytest.approx(
            (centre, centre - margin, centre + margin)
        )


def test_saved_recursive_model_returns_bounds_only_within_horizon(spark, tmp_path):
    df = panel(
        spark,
        {"a": np.random.default_rng(2).normal(size=400).cumsum(), "short": [1.0, 2.0]},
    )
    HorizonIntervals(AutoArima(SERIES), "10 days", window=None).fit(df).save(
        str(tmp_path / "model")
    )
    data = [
        ("a", day(399)),
        ("a", day(409)),
        ("a", day(410)),
        ("new", day(400)),
        ("short", day(2)),
    ]
    result = HorizonModel.load(str(tmp_path / "model")).transform(
        table(spark, data, "series string, date date")
    )
    past, last, beyond_horizon, unseen, short = rows(
        result, "series", "date", "prediction", "conf_lo", "conf_hi"
    )
    ((expected,),) = rows(
        AutoArima(SERIES).fit(df).forecast("10 days").where(col("date") == day(409)),
        "prediction",
    )
    assert last[3] < last[2] < last[4] and last[2] == pytest.approx(expected)
    assert past[2:] == beyond_horizon[2:] == unseen[2:] == (None, None, None) and short[
        2:
    ] == (1.5, None, None)


@pytest.mark.parametrize(
    "settings",
    [{"level": 1.0}, {"spacing": 0}, {"window": 0}, {"horizon": "45 minutes"}],
)
def test_invalid_settings_are_rejected(spark, settings):
    with pytest.raises(ValueError):
        HorizonIntervals(Baseline(SERIES), **settings).fit(panel(spark, {}))


def test_sku_intervals_reach_nominal_coverage(spark, medium_dir):
    weeks = to_pandas(
        sku_models.horizon_interval_coverage(spark, medium_dir), "weeks_ahead"
    )
    assert (
        weeks.weeks_ahead.tolist() == list(range(1, 28)) and weeks.coverage.min() > 0.88
    )
    assert np.average(weeks.coverage, weights=weeks.n) == pytest.approx(0.95, abs=0.03)
    assert weeks.mean_half_width[25] > 1.1 * weeks.mean_half_width[0]


def test_pooled_intervals_apply_scaled_errors_from_all_series_to_short_history(spark):
    walks = (
        np.random.default_rng(3).normal(size=(6, 60)).cumsum(axis=1)
        * 10.0 ** np.arange(6)[:, None]
    )
    df = panel(
        spark,
        {
            **{str(n): walk for n, walk in enumerate(walks)},
            None: [np.nan] * 58 + [5, 8],
        },
    )
    future_df = table(
        spark,
        [(None, day(59 + step)) for step in (1, 6, 40)],
        "series string, date date",
    )
    intervals = PooledHorizonIntervals(
        Baseline(SERIES), "10 days", 0.9, origins=2, spacing="20 days", stretch=5
    )
    *actual, beyond_horizon = rows(
        intervals.fit(df).transform(future_df),
        "step",
        "n_errors",
        "prediction",
        "conf_hi",
    )

    def compute_scaled_errors(n_train: int, step: int) -> np.ndarray:
        history = walks[:, :n_train]
        mean, mean_abs, naive_mae = (
            x.mean(axis=1, keepdims=True)
            for x in (history, abs(history), abs(np.diff(history)))
        )
        return abs(walks[:, n_train + step - 1 : n_train + step + 4] - mean) / (
            naive_mae * (1 + abs(mean) / mean_abs) / 2
        )

    widths = {
        step: np.sort(
            [compute_scaled_errors(50, step), compute_scaled_errors(30, step)],
            axis=None,
        )[55 - 1]
        for step in (1, 6)
    }
    assert actual == [
        (step, 60, 6.5, pytest.approx(6.5 + 3 * width))
        for step, width in widths.items()
    ]
    assert beyond_horizon == (40, None, 6.5, None)


def test_pooled_intervals_reach_nominal_coverage_on_warehouse_holdout(
    spark, medium_dir
):
    demand, split = load_split_panel(spark, medium_dir, "6 months")
    model = PooledHorizonIntervals(LogLinkRegression(WAREHOUSE_DEMAND), origins=2).fit(
        split.training(demand)
    )
    coverage_df = coverage_by(
        model.transform(split.testing(demand)), col("daily_demand"), col("step") > 91
    )
    assert to_pandas(coverage_df).coverage.tolist() == pytest.approx(
        [0.95, 0.95], abs=0.03
    )


def test_warehouse_job_returns_daily_bounds_for_active_warehouse(spark, small_dir):
    result = to_pandas(
        warehouse_models.warehouse_interval_forecast(spark, small_dir), "date"
    )
    busiest = result[result.warehouse == "Whse_J"]
    assert (
        busiest.step.tolist() == list(range(1, len(busiest) + 1)) and len(busiest) > 180
    )
    assert (busiest.conf_lo < busiest.prediction).all() and (
        result.prediction >= 0
    ).all()
