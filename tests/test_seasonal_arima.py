"""Tests for seasonal ARIMA using a reference recursion, synthetic seasonal data and held-out warehouse demand."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import ceil, col

from shelfcast.models.arima import AutoArima
from shelfcast.models.seasonal_arima import (
    ORDER_NAMES,
    ArmaSearch,
    SeasonalArima,
    SeasonalArimaModel,
    filled_by_season,
)
from shelfcast.operators.intervals import coverage_by
from shelfcast.plans import warehouse_models
from shelfcast.plans.inputs import WAREHOUSE_DEMAND, load_split_panel
from tests.learning import KEY_COLUMNS, sides
from tests.support import SERIES, day, panel, rmse, rows, table, to_pandas


def simulate_seasonal_arma(
    innovations: np.ndarray,
    ar: float,
    ma: float,
    seasonal_ar: float,
    seasonal_ma: float,
) -> np.ndarray:
    y = np.zeros(len(innovations) + 8)
    e = np.append(np.zeros(8), innovations)
    for t in range(8, len(y)):
        y[t] = ar * y[t - 1] + seasonal_ar * (y[t - 7] - ar * y[t - 8])
        y[t] += e[t] + ma * e[t - 1] + seasonal_ma * (e[t - 7] + ma * e[t - 8])
    return y[8:]


def collect_forecasts(model, horizon: str) -> np.ndarray:
    result = to_pandas(model.forecast(horizon).drop("fit"), "series", "date")
    return result.prediction.to_numpy().reshape(result.series.nunique(), -1)


def test_recovers_multiplicative_coefficients_and_residuals_reconstruct_series():
    values = simulate_seasonal_arma(
        np.random.default_rng(0).normal(size=4000), 0.6, 0.3, 0.9, -0.4
    )
    model = ArmaSearch(values, 7).best((1, 1, 2, 2))
    coefficients = np.concatenate(model.factors) * [-1, 1, -1, 1]
    assert model.orders == (1, 1, 1, 1) and coefficients == pytest.approx(
        [0.6, 0.3, 0.9, -0.4], abs=0.05
    )
    np.testing.assert_allclose(
        simulate_seasonal_arma(model.errors, *coefficients), values, atol=1e-6
    )


def test_beats_auto_arima_on_drifting_seasonality(spark):
    rng = np.random.default_rng(1)
    values = (
        100
        + rng.normal(size=(6, 104, 7)).cumsum(axis=1).reshape(6, -1)
        + rng.normal(size=(6, 728))
    )
    df = panel(
        spark, {str(i): series_values[:700] for i, series_values in enumerate(values)}
    )
    sarima_forecast, arima_forecast = (
        collect_forecasts(estimator_cls(SERIES).fit(df), "28 days")
        for estimator_cls in (SeasonalArima, AutoArima)
    )
    assert rmse(values[:, 700:], sarima_forecast) < 0.5 * rmse(
        values[:, 700:], arima_forecast
    )


def test_extrapolates_deterministic_patterns_with_custom_seasonal_period(spark):
    t = np.arange(144)
    values = np.array([t % 12 * 3.0, t % 12 * 3.0 + t, 5.0 - 2 * t])
    model = SeasonalArima(SERIES, season=12).fit(
        panel(spark, dict(zip("abc", values[:, :120])))
    )
    np.testing.assert_allclose(
        collect_forecasts(model, "24 days"), values[:, 120:], atol=1e-6
    )


def test_gaps_are_imputed_using_weekday_effect():
    values = np.tile([9.0, 9, 9, 9, 9, 1, 1], 30)
    observed_days = np.delete(np.arange(210), [103, 147])
    np.testing.assert_allclose(
        filled_by_season(observed_days + 16_000, values[observed_days], 7),
        values,
        atol=0.1,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_job_evaluates_and_forecasts_every_warehouse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = to_pandas(
        warehouse_models.seasonal_arima_forecast(spark, data_dir), *KEY_COLUMNS
    )
    train_pdf, test_pdf = sides(data_dir)
    holdout = result[result.side == "testing"].reset_index(drop=True)
    full_history = pd.concat([train_pdf, test_pdf])
    assert holdout[KEY_COLUMNS].equals(test_pdf[KEY_COLUMNS]) and holdout.actual.equals(
        test_pdf.daily_demand
    )
    for (side, warehouse), group in result.fillna({"warehouse": "null"}).groupby(
        ["side", "warehouse"]
    ):
        history = {"testing": train_pdf, "future": full_history}[side].fillna("null")
        demand = history.daily_demand[history.warehouse == warehouse]
        last_date = history.date[history.warehouse == warehouse].max()
        status = (
            "no_history"
            if demand.empty
            else "mean" if len(demand) < 30 or demand.nunique() == 1 else "fitted"
        )
        assert set(group.status) == {status} and (
            group[list(ORDER_NAMES)].notna() == (status == "fitted")
        ).all(axis=None)
        if status == "fitted":
            assert (group[list(ORDER_NAMES)] <= [5, 2, 5, 2, 1, 2]).all(axis=None)
            assert group.prediction.abs().max(skipna=False) < 3 * demand.max()
        else:
            np.testing.assert_allclose(group.prediction, demand.mean())
        if side == "future":
            expected_dates = pd.date_range(
                last_date + timedelta(days=1), last_date + pd.DateOffset(months=6)
            ).date
            assert (
                group.date.tolist() == list(expected_dates)
                and group.actual.isna().all()
            )

    if folder == "medium_dir":
        near_term = holdout[
            (holdout.status == "fitted")
            & (holdout.date <= train_pdf.date.max() + timedelta(days=28))
        ]
        comparison = near_term[["actual", "prediction"]]
        assert (
            comparison
            - comparison.groupby(near_term.warehouse, dropna=False).transform("mean")
        ).corr().iloc[0, 1] > 0.2
        assert near_term[["seasonal_p", "seasonal_d", "seasonal_q"]].any(axis=None)


def test_standard_errors_match_theoretical_values(spark):
    coefficients, horizon = (0.6, 0.3, 0.7, -0.3), 40
    df = panel(
        spark,
        {
            "a": simulate_seasonal_arma(
                3 * np.random.default_rng(2).normal(size=6000 + horizon), *coefficients
            )
        },
    )
    is_train = col("date") < day(6000)
    result = to_pandas(
        SeasonalArima(SERIES).fit(df.where(is_train)).bounded(df.where(~is_train), 0.9),
        "step",
    )
    impulse_response = simulate_seasonal_arma(np.eye(horizon)[0], *coefficients)
    np.testing.assert_allclose(
        result.standard_error, 3 * np.sqrt(np.cumsum(impulse_response**2)), rtol=0.06
    )
    np.testing.assert_allclose(
        result.conf_hi - result.prediction, 1.644854 * result.standard_error, rtol=1e-6
    )


@pytest.mark.parametrize("wanders, missing", [(True, 0.0), (False, 0.3)])
def test_intervals_reach_nominal_coverage_across_horizons_and_with_gaps(
    spark, wanders, missing
):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(200, 528))
    values = 50 + (noise.cumsum(axis=1) if wanders else noise)
    values[rng.random(values.shape) < missing] = np.nan
    df = panel(spark, {str(i): series_values for i, series_values in enumerate(values)})
    is_train = col("date") < day(500)
    intervals_df = (
        SeasonalArima(SERIES)
        .fit(df.where(is_train))
        .bounded(df.where(~is_train))
        .where("step <= 28")
    )
    weekly_stats = to_pandas(
        coverage_by(intervals_df, col("y"), ceil(col("step") / 7).alias("week")), "week"
    )
    assert weekly_stats.coverage.tolist() == pytest.approx([0.95] * 4, abs=0.03)
    assert weekly_stats.mean_half_width[3] / weekly_stats.mean_half_width[
        0
    ] == pytest.approx(2.6 if wanders else 1.0, rel=0.1)


def test_loaded_model_returns_intervals_only_for_fitted_series_and_future_dates(
    spark, tmp_path
):
    SeasonalArima(SERIES).fit(
        panel(spark, {None: 2.0 * np.arange(60), "short": [1.0, 2.0]})
    ).save(str(tmp_path / "m"))
    records = [(None, day(59)), (None, day(70)), ("new", day(1)), ("short", day(5))]
    intervals_df = SeasonalArimaModel.load(str(tmp_path / "m")).bounded(
        table(spark, records, "series string, date date")
    )
    past_row, future_row, unseen_row, short_row = rows(
        intervals_df, "series", "date", "prediction", "conf_lo", "conf_hi"
    )
    assert future_row[2:] == pytest.approx((140, 140, 140))
    assert past_row[2:] == unseen_row[2:] == (None, None, None) and short_row[2:] == (
        1.5,
        None,
        None,
    )


def test_intervals_reach_nominal_coverage_on_warehouse_holdout(spark, medium_dir):
    history_df, split = load_split_panel(spark, medium_dir, "6 months")
    intervals_df = (
        SeasonalArima(WAREHOUSE_DEMAND)
        .fit(split.training(history_df))
        .bounded(split.testing(history_df))
    )
    assert coverage_by(
        intervals_df, col("daily_demand")
    ).first().coverage == pytest.approx(0.95, abs=0.03)


def test_interval_job_standard_errors_never_decrease_with_horizon(spark, odd_dir):
    result = to_pandas(
        warehouse_models.seasonal_arima_intervals(spark, odd_dir, horizon="10 days"),
        *KEY_COLUMNS,
    )
    assert len(result) == 10 * pd.concat(sides(odd_dir)).warehouse.nunique(dropna=False)
    assert result.prediction.notna().all() and result.standard_error.notna().any()
    assert not (
        result.groupby("warehouse", dropna=False).standard_error.diff() < 0
    ).any()
