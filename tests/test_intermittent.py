"""Test intermittent demand models against a reference implementation and on synthetic demand patterns."""

from itertools import product

import numpy as np
import pytest

from shelfcast.models.baselines import Baseline
from shelfcast.models.intermittent import (
    CROSTON,
    METHODS,
    TSB,
    AutoIntermittent,
    AutoIntermittentModel,
    ByDemandPattern,
    ByDemandPatternModel,
    IntermittentDemand,
    classify_demand,
)
from shelfcast.plans import sku_models
from tests.support import SERIES, day, panel, rmse, rows, table, to_pandas


def reference_rates(values, alpha: float, beta: float) -> dict[str, float]:
    size = None
    for period, units in enumerate(values[~np.isnan(values)], start=1):
        if size is not None:
            probability += beta * ((units > 0) - probability)
            if units > 0:
                size = size + alpha * (units - size)
                interval = interval + alpha * (period - last_demand_at - interval)
        elif units > 0:
            size = units
            interval = period
            probability = 1 / period
        if units > 0:
            last_demand_at = period
    rates = (
        (size / interval, size / interval * (1 - alpha / 2), size * probability)
        if size
        else (0, 0, 0)
    )
    return dict(zip(METHODS, rates))


def forecast_next_day(estimator, df) -> dict:
    return dict(rows(estimator.fit(df).forecast("1 day"), "series", "prediction"))


@pytest.mark.parametrize("method", METHODS)
def test_rates_match_reference_implementation(spark, method):
    rng = np.random.default_rng(0)
    values = {
        str(n): rng.choice([0, 0, 0, -2, np.nan, 1.5, 40], n) for n in (9, 40, 700)
    }
    values |= {
        None: np.array([0, 0, 6.0]),
        "never": np.zeros(5),
        "always": np.arange(1.0, 9),
    }
    expected = {
        name: reference_rates(series, 0.2, 0.05)[method]
        for name, series in values.items()
    }
    assert forecast_next_day(
        IntermittentDemand(SERIES, method, 0.2, 0.05), panel(spark, values)
    ) == pytest.approx(expected)


def test_tsb_decays_after_demand_stops_unlike_croston(spark):
    demand = np.tile([0, 0, 0, 8.0], 100)
    df = panel(spark, {"selling": demand, "faded": np.append(demand, np.zeros(60))})
    assert forecast_next_day(IntermittentDemand(SERIES, CROSTON), df) == pytest.approx(
        {"selling": 2, "faded": 2}
    )
    assert forecast_next_day(IntermittentDemand(SERIES, TSB), df) == pytest.approx(
        {"selling": 2.33, "faded": 0}, abs=0.01
    )


def test_demand_classification_boundary_cases(spark):
    values = {
        "smooth": [5] * 25 + [0] * 8,
        "intermittent": [5] * 25 + [0] * 8 + [-1],
        "erratic": [1, 20] * 5,
        "lumpy": [1, 0, 20, 0] * 5,
        "none": [0, -3],
    }
    actual = rows(classify_demand(panel(spark, values), SERIES), "series", "pattern")
    assert actual == [(name, name) for name in sorted(values)]


def test_saved_model_routes_series_by_demand_pattern(spark, tmp_path):
    df = panel(spark, {None: [0, 0, 0, 8, 0], "steady": [1, 2, 6]})
    ByDemandPattern(SERIES, IntermittentDemand(SERIES, CROSTON), Baseline(SERIES)).fit(
        df
    ).save(str(tmp_path / "m"))
    future_df = table(
        spark,
        [(name, day(9)) for name in (None, "new", "steady")],
        "series string, date date",
    )
    actual = rows(
        ByDemandPatternModel.load(str(tmp_path / "m")).explain(future_df),
        "series",
        "sparse",
        "prediction",
    )
    assert actual == [(None, True, 2), ("new", False, None), ("steady", False, 3)]


def test_sparse_skus_get_non_negative_rates_and_other_skus_match_ets(spark, medium_dir):
    routed = to_pandas(
        sku_models.pattern_smoothing_forecast(spark, medium_dir), "sku_id", "date"
    )
    ets = to_pandas(sku_models.auto_ets_forecast(spark, medium_dir), "sku_id", "date")
    is_sparse = routed["sparse"]
    assert (
        len(routed) == len(ets)
        and is_sparse.any()
        and (routed.prediction[is_sparse] >= 0).all()
    )
    np.testing.assert_allclose(
        routed.prediction[~is_sparse], ets.prediction[~is_sparse]
    )
    assert rmse(routed.actual[is_sparse], routed.prediction[is_sparse]) < rmse(
        routed.actual[is_sparse], 0
    )


def reference_model_selection(values, weights) -> tuple:
    values, candidates = values[~np.isnan(values)], []
    for method, alpha, beta in product(METHODS, weights, weights):
        eval_steps = range(np.argmax(values > 0) + 1, len(values))
        sse = sum(
            (max(values[t], 0) - reference_rates(values[:t], alpha, beta)[method]) ** 2
            for t in eval_steps
        )
        candidates.append((sse, method, alpha, beta))
    _, method, alpha, beta = min(candidates)
    return (
        method,
        alpha,
        beta if method == TSB else None,
        pytest.approx(reference_rates(values, alpha, beta)[method]),
    )


def test_saved_model_selection_matches_walk_forward_grid_search(spark, tmp_path):
    rng = np.random.default_rng(3)
    weights = (0.05, 0.3)
    values = {
        str(n): rng.choice([0, 0, 0, -2, np.nan, 1.5, 40], n) for n in range(30, 90, 6)
    }
    values |= {
        None: np.append(np.tile([0, 8.0], 20), np.zeros(30)),
        "never": np.zeros(5),
        "once": np.array([0, 6.0]),
    }
    AutoIntermittent(SERIES, weights, weights).fit(panel(spark, values)).save(
        str(tmp_path / "m")
    )
    forecast = AutoIntermittentModel.load(str(tmp_path / "m")).forecast("1 day")
    actual = rows(
        forecast,
        "series",
        "fit.state.method",
        "fit.state.alpha",
        "fit.state.beta",
        "prediction",
    )
    assert {row[0]: row[1:] for row in actual} == {
        name: reference_model_selection(series, weights)
        for name, series in values.items()
    }
    assert {row[1] for row in actual} == set(METHODS)


def test_tuned_weights_are_stable_on_steady_demand_and_track_regime_changes(spark):
    rng = np.random.default_rng(4)
    days = np.arange(900)
    probabilities = {
        "steady": np.full(900, 0.3),
        "switching": np.where(days // 75 % 2, 0.02, 0.7),
    }
    values = {
        f"{kind}{n}": 10 * (rng.random(900) < p)
        for kind, p in probabilities.items()
        for n in range(20)
    }

    def compute_rmse(estimator) -> dict[str, float]:
        rates = forecast_next_day(estimator, panel(spark, values))
        return {
            kind: rmse([rates[f"{kind}{n}"] for n in range(20)], 10 * p[-1])
            for kind, p in probabilities.items()
        }

    tuned_rmse = compute_rmse(AutoIntermittent(SERIES))
    assert (
        tuned_rmse["steady"]
        < 0.7 * compute_rmse(IntermittentDemand(SERIES, TSB))["steady"]
    )
    assert (
        tuned_rmse["switching"]
        < 0.3 * compute_rmse(IntermittentDemand(SERIES, CROSTON))["switching"]
    )


def test_job_covers_sparse_skus_and_is_no_worse_than_fixed_weights(spark, medium_dir):
    tuned = to_pandas(
        sku_models.auto_intermittent_forecast(spark, medium_dir), "sku_id", "date"
    )
    fixed = to_pandas(
        sku_models.pattern_smoothing_forecast(spark, medium_dir).where("sparse"),
        "sku_id",
        "date",
    )
    assert (
        tuned[["sku_id", "date"]].equals(fixed[["sku_id", "date"]])
        and (tuned.prediction >= 0).all()
    )
    assert rmse(tuned.actual, tuned.prediction) <= rmse(fixed.actual, fixed.prediction)
