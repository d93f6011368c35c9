"""Test per-step quantiles against a rolling-origin loop and on skewed and trending demand, plus quantile scoring."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.models.baselines import Baseline
from shelfcast.models.conformal import HorizonIntervals
from shelfcast.operators.intervals import quantile_scores
from shelfcast.plans import sku_models
from tests.support import SERIES, day, panel, rows, table, to_pandas

BOUND_QUANTILES = {"conf_lo": 0.05, "conf_hi": 0.95}


def test_matches_rolling_origin_reference_and_returns_null_for_out_of_range_ranks(
    spark,
):
    values = np.random.default_rng(0).exponential(size=60)
    values[[7, 8, 31, 50]] = np.nan
    percentiles = {f"p{percentile}": percentile for percentile in (1, 10, 50, 80, 99)}
    intervals = HorizonIntervals(Baseline(SERIES), "9 days", spacing=2, window=5)
    df = panel(spark, {None: values, "single": [4.0]})
    result = to_pandas(
        intervals.quantiles(df, {name: pct / 100 for name, pct in percentiles.items()}),
        "step",
    )
    assert len(result) == 18 and result[result.series == "single"][
        list(percentiles)
    ].isna().all(axis=None)
    for row in result[result.series.isna()].itertuples():
        means = {
            origin: np.nanmean(values[max(origin - 4, 0) : origin + 1])
            for origin in range(59, -1, -2)
        }
        errors = [
            values[origin + row.step] - mean
            for origin, mean in means.items()
            if origin + row.step < 60
        ]
        errors_by_rank = dict(enumerate(sorted(filter(np.isfinite, errors)), start=1))
        assert (row.date, row.n_errors) == (day(59 + row.step), len(errors_by_rank))
        for name, percentile in percentiles.items():
            rank = (math.ceil if percentile >= 50 else math.floor)(
                Fraction(percentile, 100) * (len(errors_by_rank) + 1)
            )
            assert getattr(row, name) == pytest.approx(
                means[59] + errors_by_rank.get(rank, np.nan), nan_ok=True
            )


def test_quantiles_balance_tails_on_skewed_demand_unlike_symmetric_intervals(spark):
    values = np.random.default_rng(1).lognormal(size=(150, 730))
    df = panel(spark, {str(n): series for n, series in enumerate(values)})
    is_train = col("date") < day(700)
    training = df.where(is_train)
    testing = df.where(~is_train)
    intervals = HorizonIntervals(Baseline(SERIES), "30 days", level=0.9)
    quantiles = intervals.quantiles(training, BOUND_QUANTILES).join(
        testing, list(SERIES.point)
    )
    forecasts = quantiles, intervals.fit(training).transform(testing)
    asymmetric, symmetric = (
        to_pandas(quantile_scores(forecast, col("y"), BOUND_QUANTILES), "level")
        for forecast in forecasts
    )
    assert asymmetric.below.tolist() == pytest.approx([0.05, 0.95], abs=0.02)
    assert (
        symmetric.below[1] < 0.93 and asymmetric.pinball.sum() < symmetric.pinball.sum()
    )


def test_median_corrects_moving_average_lag_on_trend(spark):
    intervals = HorizonIntervals(Baseline(SERIES), "3 days", spacing=1, window=5)
    result = intervals.quantiles(panel(spark, {"a": np.arange(100.0)}), {"median": 0.5})
    assert rows(result, "prediction", "median") == [(97, 100), (97, 101), (97, 102)]


def test_scores_count_ties_and_skip_null_values_and_quantiles(spark):
    data = [(0.0, 0.0), (0.0, 2.0), (9.0, 1.0), (0.0, 0.0), (None, 1.0), (1.0, None)]
    scores = quantile_scores(
        table(spark, data, "y double, q double"), col("y"), {"q": 0.75}
    )
    assert rows(scores) == [(0.75, 4, 0.25, 0.75, (0.5 + 6) / 4)]


def test_empty_panel_has_no_quantiles_and_invalid_level_is_rejected(spark):
    assert (
        HorizonIntervals(Baseline(SERIES))
        .quantiles(panel(spark, {}), BOUND_QUANTILES)
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        HorizonIntervals(Baseline(SERIES)).quantiles(panel(spark, {}), {"never": 0.0})


def test_sku_quantiles_are_calibrated_on_holdout(spark, medium_dir):
    scores = to_pandas(sku_models.horizon_quantile_scores(spark, medium_dir))
    assert set(scores.level) == set(sku_models.QUANTILES.values())
    for level, weekly_scores in scores.groupby("level"):
        below, at_or_below = np.average(
            weekly_scores[["below", "at_or_below"]], axis=0, weights=weekly_scores.n
        )
        assert below - 0.05 < level < at_or_below + 0.05
