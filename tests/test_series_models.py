"""Tests for per-series models using synthetic signals, reference implementations and inventory system data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.arima import AutoArima, fit_arimas
from shelfcast.models.autoregression import AR1, PooledAutoregression
from shelfcast.models.baselines import (
    LINEAR_TREND,
    Baseline,
    ColdStart,
    same_month_forecast,
)
from shelfcast.models.custom import forecast_each_series
from shelfcast.models.lagged import LaggedRegression
from shelfcast.models.per_series import FrequencyAdapter
from shelfcast.models.smoothing import AutoEts, HoltWinters
from shelfcast.plans import baseline_forecasts, sku_models
from shelfcast.plans.inputs import load_sku_train_test
from shelfcast.sources.tables import read_table
from tests.support import SERIES, day, panel, rmse, rows, table, to_pandas

WEEKDAY_EFFECTS = np.array([5.0, 3, 2, 1, 0, -4, -7])


def simulate_ar_process(rng, phi, n):
    values = rng.normal(size=n)
    for t in range(1, n):
        values[t] += phi * values[t - 1]
    return values


def collect_forecasts(model, horizon):
    return (
        to_pandas(model.forecast(horizon).drop("fit"), "date")
        .groupby("series")
        .prediction.apply(np.array)
    )


def collect_states(model):
    return {row.series: row.fit.state for row in model.fits.collect()}


class TestArima:
    def test_recovers_ar1_parameters(self):
        values = 50 + simulate_ar_process(np.random.default_rng(0), 0.7, 2000)
        (state,) = fit_arimas([values], max_order=1, max_differences=0)
        assert state["weights"][0] == pytest.approx(0.7, abs=0.05)
        assert state["constant"] / (1 - state["weights"][0]) == pytest.approx(
            50, abs=0.5
        )

    def test_ma1_forecast_includes_last_shock(self):
        shocks = np.r_[np.random.default_rng(0).normal(size=3000), 4.0]
        (state,) = fit_arimas(
            [shocks[1:] + 0.6 * shocks[:-1]], max_order=1, max_differences=0
        )
        next_value = (
            state["constant"] + state["weights"] @ state["recent"] + state["shocks"][0]
        )
        assert state["q"] == 1 and next_value == pytest.approx(0.6 * 4, abs=0.3)

    def test_selects_differencing_order(self):
        noise = np.random.default_rng(0).normal(size=(40, 700))
        for batch, d in (
            (noise, 0),
            (noise.cumsum(axis=1), 1),
            (noise.cumsum(axis=1).cumsum(axis=1), 2),
        ):
            assert (
                np.mean([state["d"] == d for state in fit_arimas(list(batch), 5, 2)])
                >= 0.85
            )

    def test_extrapolates_linear_trend_and_weekly_seasonality(self, spark):
        t = np.arange(130)
        truth = {
            "line": 10 + 2.0 * t,
            "weekly": 40 + WEEKDAY_EFFECTS[t % 7],
            "both": 0.5 * t + WEEKDAY_EFFECTS[t % 7],
        }
        model = AutoArima(SERIES).fit(
            panel(spark, {name: values[:100] for name, values in truth.items()})
        )
        for name, forecast in collect_forecasts(model, "30 days").items():
            np.testing.assert_allclose(forecast, truth[name][100:], atol=1e-6)


def test_auto_ets_selects_trend_and_seasonal_components(spark):
    rng, t = np.random.default_rng(2), np.arange(428)
    walk = 9 * rng.normal(size=428).cumsum()
    signals = {
        "flat": 0 * t,
        "weekly": WEEKDAY_EFFECTS[t % 7],
        "both": 0.3 * t + WEEKDAY_EFFECTS[t % 7],
        "walk": walk,
    }
    values = {
        name: 50 + signal + rng.normal(size=428) for name, signal in signals.items()
    }
    model = AutoEts(SERIES).fit(
        panel(spark, {name: series[:400] for name, series in values.items()})
    )
    states = collect_states(model)
    forecasts = collect_forecasts(model, "28 days")
    assert [
        (states[name].has_trend, states[name].has_season)
        for name in ("flat", "weekly", "both")
    ] == [
        (False, False),
        (False, True),
        (True, True),
    ]
    assert states["flat"].alpha < 0.1 and states["walk"].alpha > 0.7
    assert np.ptp(forecasts["flat"]) == 0
    actual = values["both"][400:]
    seasonal_naive = np.tile(values["both"][393:400], 4)
    assert rmse(actual, forecasts["both"]) < 0.5 * rmse(actual, seasonal_naive)


@pytest.mark.parametrize("estimator", [AutoArima, AutoEts, HoltWinters])
def test_series_are_fitted_independently(spark, estimator):
    rng = np.random.default_rng(3)
    values = {
        f"s{n}": rng.poisson(rng.choice((0.05, 20)), n).astype(float)
        for n in range(1, 400)
    }
    batched = collect_forecasts(estimator(SERIES).fit(panel(spark, values)), "1 year")
    single = collect_forecasts(
        estimator(SERIES).fit(panel(spark, {"s90": values["s90"]})), "1 year"
    )
    np.testing.assert_allclose(batched["s90"], single["s90"], atol=1e-9)
    assert (
        len(batched) == len(values)
        and np.isfinite(np.concatenate(batched.tolist())).all()
    )


@pytest.mark.parametrize(
    "estimator", [AutoArima, AutoEts, AR1, Baseline, LaggedRegression]
)
def test_save_and_load_preserves_predictions(spark, tmp_path, estimator):
    model = estimator(SERIES).fit(
        panel(spark, {"a": np.random.default_rng(4).normal(9, 1, 90), None: [1.0]})
    )
    model.save(str(tmp_path / "model"))
    future_df = table(
        spark,
        [("a", day(95)), (None, day(3)), ("new", day(95))],
        "series string, date date",
    )
    assert rows(type(model).load(str(tmp_path / "model")).transform(future_df)) == rows(
        model.transform(future_df)
    )


# ETS initializes its trend from the slope of the raw values, which seasonality biases slightly.
@pytest.mark.parametrize("estimator, tolerance", [(AutoArima, 1e-6), (AutoEts, 1.5)])
def test_monthly_forecast_extrapolates_trend_and_yearly_seasonality(
    spark, estimator, tolerance
):
    truth = (
        100 + np.arange(60) + np.tile([9.0, -4, 0, 7, -12, 3, 20, -8, -15, 5, 1, -6], 5)
    )
    monthly_rows = [
        ("a", date(2012 + t // 12, t % 12 + 1, 1), y) for t, y in enumerate(truth)
    ]
    df = table(spark, monthly_rows, "series string, date date, y double")
    model = FrequencyAdapter(estimator(SERIES, season=12), "1 month").fit(
        df.where("year(date) < 2016")
    )
    result = to_pandas(model.transform(df.where("year(date) = 2016")), "date")
    assert list(result.date) == [month for _, month, _ in monthly_rows[48:]]
    np.testing.assert_allclose(result.prediction, truth[48:], atol=tolerance)


def test_cold_start_uses_fallback_level_for_unseen_series(spark):
    model = ColdStart(SERIES, Baseline(SERIES, LINEAR_TREND)).fit(
        panel(spark, {"a": [10, 12, 14]})
    )
    future_df = table(
        spark, [("a", day(10)), ("new", day(10))], "series string, date date"
    )
    predictions = dict(rows(model.transform(future_df), "series", "prediction"))
    assert predictions == pytest.approx({"a": 30, "new": 12})


def test_pooled_autoregression_falls_back_to_last_value_when_rank_deficient(spark):
    model = PooledAutoregression(SERIES).fit(
        panel(spark, {"flat": np.full(30, 4.0), "short": [1, 9]})
    )
    assert {
        name: set(pred) for name, pred in collect_forecasts(model, "9 days").items()
    } == {"flat": {4}, "short": {9}}


def test_same_month_forecast_supports_multi_year_horizon(spark):
    df = table(
        spark,
        [("a", date(2014, 1, 5), 30), ("a", date(2015, 3, 31), 15)],
        "series string, date date, y double",
    )
    predictions = to_pandas(
        same_month_forecast(df, SERIES, 24), "date"
    ).prediction.tolist()
    assert predictions == [*[0] * 9, 15, 0, 7.5] * 2


def test_rejects_lags_shorter_than_horizon(spark, small_dir):
    with pytest.raises(ValueError, match=r"lags \[7\]"):
        sku_models.global_lag_forecast(spark, small_dir, lags=(7, 28))


def test_custom_model_failures_are_isolated_per_series(spark):
    def custom_forecast(values, dates):
        last = values.iloc[-1]
        if last == 0:
            raise ZeroDivisionError("nothing sold")
        return {1: [np.nan] * len(dates), 2: [1.0]}.get(
            last, np.full(len(dates), last) + dates.day
        )

    df = panel(spark, {None: [5, np.nan, 7], "raises": [0], "nan": [1], "short": [2]})
    df = df.union(
        table(spark, [("empty", day(0), None)], "series string, date date, y double")
    )
    forecast = forecast_each_series(df, SERIES, custom_forecast, "2 days")
    assert rows(forecast, "series", "status", "error", "date", "prediction") == [
        (None, "fitted", None, day(3), 11),
        (None, "fitted", None, day(4), 12),
        ("empty", "no_data", None, None, None),
        (
            "nan",
            "failed",
            "ValueError: the model must return 2 finite numbers",
            None,
            None,
        ),
        ("raises", "failed", "ZeroDivisionError: nothing sold", None, None),
        (
            "short",
            "failed",
            "ValueError: the model must return 2 finite numbers",
            None,
            None,
        ),
    ]


def test_default_custom_model_covers_every_sku(spark, odd_dir):
    result = to_pandas(sku_models.custom_series_model(spark, odd_dir))
    assert set(result.sku_id) == set(
        to_pandas(read_table(spark, odd_dir, "sku_demand")).sku_id
    )
    assert result.groupby("sku_id").status.first()[[2, 3, 7]].tolist() == [
        "fitted",
        "fitted",
        "no_data",
    ]
    assert result[result.sku_id == 3].prediction.tolist() == [12.25] * 28


def test_forecast_run_selects_best_model_family_per_sku(spark, odd_dir, tmp_path):
    forecast = to_pandas(
        sku_models.sku_forecast_run(spark, odd_dir, tmp_path, horizon="10 days"), "date"
    )
    assert (
        forecast.groupby("sku_id").size().tolist() == [10] * 14
        and np.isfinite(forecast.value).all()
    )
    model_ids = forecast[["sku_id", "model_id"]].drop_duplicates()
    accuracy = pd.read_parquet(tmp_path / "accuracy").dropna()
    selected = accuracy.merge(model_ids).set_index("sku_id").sort_index()
    np.testing.assert_allclose(
        selected.mse, accuracy.groupby("sku_id").mse.min(), rtol=1e-8, atol=1e-8
    )
    margin = forecast.conf_hi - forecast.value
    has_rmse = forecast.sku_id.isin(selected.index)
    np.testing.assert_allclose(
        margin[has_rmse],
        1.959964 * forecast.sku_id[has_rmse].map(selected.rmse),
        atol=1e-8,
    )
    assert set(forecast.status[has_rmse]) == {"own_errors"} and set(
        forecast.status[~has_rmse]
    ) == {"pooled_errors"}
    assert np.isfinite(margin).all()
    np.testing.assert_allclose(
        forecast.value[forecast.sku_id == 4], 1994 + 3 * np.arange(1, 11)
    )


def test_all_model_families_are_backtested_on_same_rows(spark, small_dir):
    scores = to_pandas(
        sku_models.sku_model_backtest(spark, small_dir), "slice_id", "rank"
    )
    baselines = to_pandas(
        baseline_forecasts.backtest(spark, small_dir, 2, "3 months").where(
            "model_id = 2"
        ),
        "slice_id",
    )
    assert (
        scores["rank"].tolist() == [1, 2, 3, 4] * 2
        and scores.n.tolist() == baselines.n.repeat(4).tolist()
    )
    assert scores.groupby("slice_id").rmse.is_monotonic_increasing.all()
    np.testing.assert_allclose(
        scores.rmse[scores.model_desc == "SEASONAL_MEAN"], baselines.rmse
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
class TestHeldOutJobs:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def sides(self, spark, data_dir, holdout="12 months"):
        return [
            to_pandas(split_df, "sku_id", "date")
            for split_df in load_sku_train_test(spark, data_dir, holdout)
        ]

    @pytest.mark.parametrize(
        ("job", "limit"),
        [(sku_models.auto_arima_forecast, 0.95), (sku_models.auto_ets_forecast, 0.85)],
    )
    def test_auto_models_report_status_and_beat_naive_baseline(
        self, spark, data_dir, job, limit
    ):
        train, test = self.sides(spark, data_dir)
        train_stats = train.groupby("sku_id").units.agg(
            ["size", "nunique", "mean", "last"]
        )
        result = to_pandas(job(spark, data_dir), "sku_id", "date").join(
            train_stats, on="sku_id"
        )
        use_mean = (result["size"] < 30) | (result["nunique"] == 1)
        assert result.actual.equals(test.units)
        assert (
            result.status
            == np.select(
                [result["size"].isna(), use_mean], ["no_history", "mean"], "fitted"
            )
        ).all()
        assert (np.isfinite(result.prediction) == (result.status != "no_history")).all()
        assert (
            result.iloc[:, 3:6].notna().all(axis=1) == (result.status == "fitted")
        ).all()
        np.testing.assert_allclose(
            result.prediction[use_mean], result["mean"][use_mean]
        )

        fitted = result[result.status == "fitted"]
        if fitted.sku_id.nunique() >= 50:
            naive_mae = (fitted.actual - fitted["last"]).abs().mean()
            assert (fitted.actual - fitted.prediction).abs().mean() < limit * naive_mae

    def test_global_lag_model_beats_mean_baseline(self, spark, data_dir):
        train, test = self.sides(spark, data_dir, "28 days")
        result = to_pandas(
            sku_models.global_lag_forecast(spark, data_dir), "sku_id", "date"
        )
        assert result.actual.equals(test.units) and np.isfinite(result.prediction).all()
        joined = result.join(
            train.groupby("sku_id").units.mean(), on="sku_id", how="inner"
        )
        assert (joined.actual - joined.prediction).abs().mean() < (
            joined.actual - joined.units
        ).abs().mean()

    def test_harmonic_regression_matches_direct_solution(self, spark, data_dir):
        holidays = set(to_pandas(read_table(spark, data_dir, "holidays")).holiday_date)

        def build_design_matrix(dates):
            t = pd.to_datetime(dates).to_numpy().astype("datetime64[D]").astype(int)
            fourier_terms = [
                func(2 * np.pi * k * t / 365)
                for k in range(1, 6)
                for func in (np.sin, np.cos)
            ]
            return np.column_stack(
                [
                    np.ones(len(t)),
                    t / 365,
                    np.eye(7)[t % 7],
                    *fourier_terms,
                    dates.isin(holidays),
                ]
            )

        train, _ = self.sides(spark, data_dir)
        for sku, result in to_pandas(
            sku_models.harmonic_regression_forecast(spark, data_dir)
        ).groupby("sku_id"):
            history = train[train.sku_id == sku]
            assert set(result.n_train) == {len(history)}
            if history.empty:
                assert result.prediction.isna().all()
            else:
                ridge_design = np.vstack(
                    [build_design_matrix(history.date), np.eye(20)[1:]]
                )
                solution = np.linalg.lstsq(
                    ridge_design, np.r_[history.units, np.zeros(19)]
                )[0]
                np.testing.assert_allclose(
                    result.prediction,
                    build_design_matrix(result.date) @ solution,
                    atol=1e-6,
                )
