"""Test multiplicative seasonal smoothing against the Holt-Winters equations and on synthetic seasonal series."""

import numpy as np
import pytest

from shelfcast.models.smoothing import AutoEts, MultiplicativeSmoother
from shelfcast.plans import sku_models
from tests.support import SERIES, panel, rmse, rows, to_pandas

SEASONAL_FACTORS = np.array([1.5, 1.2, 1.1, 1.0, 1.2, 0.6, 0.4])


def test_states_and_likelihood_match_reference_implementation():
    values, (alpha, beta, gamma, damping) = np.random.default_rng(0).uniform(
        5, 15, 33
    ), (0.3, 0.06, 0.1, 0.9)
    level = 10.0
    trend = 0.2
    season = list(SEASONAL_FACTORS)
    forecasts = []
    for value in values:
        projected_level = level + damping * trend
        factor = season.pop(0)
        forecasts.append(projected_level * factor)
        previous_level = level
        level = alpha * value / factor + (1 - alpha) * projected_level
        trend = (
            beta / alpha * (level - previous_level)
            + (1 - beta / alpha) * damping * trend
        )
        season.append(gamma * value / projected_level + (1 - gamma) * factor)

    smoother = MultiplicativeSmoother([values], [(alpha, beta, gamma, damping)])
    smoother.level[:], smoother.trend[:], smoother.season[:, 0, 0] = (
        10.0,
        0.2,
        SEASONAL_FACTORS,
    )
    smoother.run()
    state = smoother.state(0, 0)
    rel_errors = values / forecasts - 1
    assert (state["level"], state["trend"], *state["season"]) == pytest.approx(
        (level, trend, *season)
    )
    assert smoother.misfit(0) == pytest.approx(
        33 * np.log(rel_errors @ rel_errors) + 2 * np.log(forecasts).sum()
    )


def test_selects_additive_or_multiplicative_seasonality_per_series(spark):
    t = np.arange(378)
    noise = np.random.default_rng(1).normal(size=378)
    values = {
        "grows": (20 + t) * SEASONAL_FACTORS[t % 7] * (1 + 0.01 * noise),
        "steady": 40 + t + 20 * SEASONAL_FACTORS[t % 7] + noise,
        "through zero": (150 - t) * SEASONAL_FACTORS[t % 7],
    }
    df = panel(spark, {name: series[:350] for name, series in values.items()})
    models = [
        AutoEts(SERIES, multiplicative=enabled).fit(df) for enabled in (True, False)
    ]
    assert [
        flag for _, flag in rows(models[0].fits, "series", "fit.state.multiplicative")
    ] == [True, False, False]
    forecasts = (
        to_pandas(
            model.forecast("28 days").where("series = 'grows'").drop("fit"), "date"
        )
        for model in models
    )
    auto_rmse, additive_rmse = (
        rmse(values["grows"][350:], forecast.prediction) for forecast in forecasts
    )
    assert auto_rmse < 0.3 * additive_rmse


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_job_changes_predictions_only_for_multiplicative_skus(spark, request, folder):
    jobs = sku_models.multiplicative_ets_forecast, sku_models.auto_ets_forecast
    auto, additive = (
        to_pandas(job(spark, request.getfixturevalue(folder)), "sku_id", "date")
        for job in jobs
    )
    is_multiplicative = auto.multiplicative.eq(True)
    np.testing.assert_allclose(
        auto.prediction[~is_multiplicative], additive.prediction[~is_multiplicative]
    )
    assert np.isfinite(
        auto.prediction[is_multiplicative]
    ).all() and is_multiplicative.any() == (folder == "medium_dir")
