"""Test LOESS, changepoint detection and period detection against reference fits and on synthetic signals."""

import functools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from shelfcast.features.cycles import CycleDetector, strongest_periods
from shelfcast.models.additive import BoostedAdditive, BoostedAdditiveModel
from shelfcast.models.changepoints import PiecewiseTrend, best_segments
from shelfcast.models.regressors import linear
from shelfcast.models.workflow import Workflow
from shelfcast.operators.loess import loess, robust_trend
from shelfcast.plans import exploration, feature_tables, warehouse_models
from tests.learning import assert_beats_baseline, to_epoch_days
from tests.support import SERIES, day, panel, rmse, to_pandas


def load_sku_histories(data_dir: str) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    reports = pd.read_parquet(f"{data_dir}/sku_demand.parquet")
    reports = (
        reports[np.isfinite(reports.units)].drop_duplicates().sort_values("demand_date")
    )
    return {
        sku: (to_epoch_days(group.demand_date), group.units.to_numpy())
        for sku, group in reports.groupby("sku_id")
    }


def compute_residuals(values: np.ndarray, *regressors: np.ndarray) -> np.ndarray:
    design = np.column_stack([np.ones(len(values)), *regressors])
    return values - design @ np.linalg.lstsq(design, values, rcond=1e-11)[0]


class TestLoess:
    def test_single_pass_matches_local_weighted_regression(self):
        rng = np.random.default_rng(0)
        days = np.flatnonzero(rng.random(200) < 0.6)
        values = rng.normal(size=len(days))
        weights = np.maximum(1 - (np.abs(days[:, None] - days) / 20) ** 3, 0) ** 3
        expected = [
            np.polyfit(days - center, values, 1, w=np.sqrt(w))[1]
            for center, w in zip(days, weights)
        ]
        np.testing.assert_allclose(
            robust_trend(days, values, 20, 1)[0], expected, atol=1e-10
        )

    def test_linear_trend_has_no_boundary_bias_and_ignores_outlier(self, spark):
        line = 50 + 2.0 * np.arange(300)
        spiked = (
            line
            + np.random.default_rng(1).normal(size=300)
            + 300 * (np.arange(300) == 295)
        )
        sparse = [4.0, *[np.nan] * 200, 9.0]
        result = to_pandas(
            loess(panel(spark, {"line": line, "spiked": spiked, None: sparse}), SERIES),
            "date",
        )
        line_fit, spiked_fit = (
            result[result.series == name] for name in ("line", "spiked")
        )
        np.testing.assert_allclose(line_fit.trend, line)
        np.testing.assert_allclose(spiked_fit.trend, line, atol=0.6)
        assert (line_fit.robust_weight == 1).all() and spiked_fit.robust_weight.iloc[
            295
        ] == 0
        assert result.trend[result.series.isna()].tolist() == [4, 9]


def reference_segmentation_costs(
    days: np.ndarray, values: np.ndarray, min_length: int, strength: float
):
    """Return the segment cost function and the minimum total cost found by exhaustive search."""
    n, days = len(values), days - days[0]
    penalty = 0.001 + strength * np.log(n) * np.mean(
        compute_residuals(values, days) ** 2
    )

    def segment_cost(start: int, end: int) -> float:
        return penalty + np.sum(
            compute_residuals(values[start:end], days[start:end]) ** 2
        )

    @functools.cache
    def find_min_cost(start: int) -> float:
        splits = range(start + min_length, n - min_length + 1)
        return min(
            [
                segment_cost(start, n),
                *(
                    segment_cost(start, split) + find_min_cost(split)
                    for split in splits
                ),
            ]
        )

    return segment_cost, find_min_cost(0)


class TestChangepoints:
    @pytest.mark.parametrize("seed", range(25))
    def test_pruned_search_matches_exhaustive_search(self, seed):
        rng = np.random.default_rng(seed)
        n = rng.integers(1, 70)
        min_length = rng.integers(2, 9)
        strength = rng.choice([0.01, 0.1, 1])
        days = rng.integers(1, 9, n).cumsum()
        values = rng.standard_t(2, n).cumsum()
        bounds = np.cumsum(
            [
                0,
                *(
                    segment[2]
                    for segment in best_segments(days, values, min_length, strength)
                ),
            ]
        )
        segment_cost, min_cost = reference_segmentation_costs(
            days, values, min_length, strength
        )
        assert bounds[-1] == n and np.diff(bounds).min() >= min(min_length, n)
        assert sum(map(segment_cost, bounds[:-1], bounds[1:])) == pytest.approx(
            min_cost, rel=1e-9
        )

    def test_locates_changepoints_within_a_week_and_extrapolates_last_segment(
        self, spark
    ):
        t = np.arange(700.0)
        noise = np.random.default_rng(0).normal(size=700)
        values = {
            "jump": 10 + 5 * (t >= 250) + noise,
            "turn": np.abs(t - 400) + noise,
            "calm": noise,
            "line": 3 * t,
        }
        model = PiecewiseTrend(SERIES).fit(panel(spark, values))
        changepoints = to_pandas(model.segments().where("segment_no > 1"), "series")
        assert changepoints.series.tolist() == ["jump", "turn"]
        assert to_epoch_days(changepoints.start_date) == pytest.approx(
            to_epoch_days([day(250), day(400)]), abs=7
        )
        predictions = to_pandas(
            model.forecast("100 days").where("step_no = 100").drop("fit"), "series"
        ).prediction
        assert predictions.tolist() == pytest.approx([0, 15, 3 * 799, 399], abs=1)

    @pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
    def test_job_fits_piecewise_linear_trend_per_sku(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        result = to_pandas(
            exploration.trend_changepoints(spark, data_dir), "segment_no"
        )
        series = load_sku_histories(data_dir)
        assert set(result.sku_id) == set(series)
        for sku, group in result.groupby("sku_id"):
            (days, values), bounds = series[sku], np.cumsum([0, *group.n_obs])
            assert bounds[-1] == len(days) and (
                len(group) == 1 or group.n_obs.min() >= 28
            )
            assert [
                *to_epoch_days(group.start_date),
                *to_epoch_days(group.end_date),
            ] == [*days[bounds[:-1]], *days[bounds[1:] - 1]]
            for segment, t, units in zip(
                group.itertuples(),
                np.split(days, bounds[1:]),
                np.split(values, bounds[1:]),
            ):
                fitted = segment.start_value + segment.slope * (t - t[0])
                np.testing.assert_allclose(
                    units - fitted, compute_residuals(units, t - t[0]), atol=1e-6
                )
            if len(days) < 200:
                segment_cost, min_cost = reference_segmentation_costs(
                    days, values, 28, 3
                )
                assert sum(map(segment_cost, bounds[:-1], bounds[1:])) == pytest.approx(
                    min_cost, rel=1e-9
                )

    def test_additive_model_with_learned_changepoints_tracks_late_level_shift(
        self, spark, tmp_path
    ):
        t = np.arange(1200)
        base = (
            100
            + 10 * np.sin(2 * np.pi * t / 365)
            + np.random.default_rng(1).normal(size=len(t))
        )
        df = panel(spark, {"jumps": base + 60 * (t >= 1000), None: base})
        is_train = col("date") < day(1100)
        estimator = BoostedAdditive(
            SERIES, booster=linear(), segmentation=PiecewiseTrend(SERIES)
        )
        estimator.fit(df.where(is_train)).save(str(tmp_path / "model"))
        evenly_spaced_model = BoostedAdditive(SERIES, booster=linear()).fit(
            df.where(is_train)
        )
        models = BoostedAdditiveModel.load(str(tmp_path / "model")), evenly_spaced_model
        learned, evenly_spaced = (
            to_pandas(model.transform(df.where(~is_train))) for model in models
        )
        assert (
            rmse(learned.y, learned.prediction)
            < 2
            < 0.25 * rmse(evenly_spaced.y, evenly_spaced.prediction)
        )

    def test_additive_job_beats_baseline_on_warehouse_demand(self, spark, medium_dir):
        assert_beats_baseline(
            medium_dir,
            to_pandas(
                warehouse_models.changepoint_additive_forecast(spark, medium_dir)
            ),
        )


def reference_periods(days: np.ndarray, values: np.ndarray) -> list[tuple]:
    t, selected = days - days[0], []
    residuals = compute_residuals(values, t)
    while len(selected) < 3 and residuals @ residuals > 1e-6 and t[-1] >= 4:
        phases = {
            period: 2 * np.pi * (days % period) / period
            for period in range(2, min(400, t[-1] // 2) + 1)
        }
        period_residuals = {
            period: compute_residuals(residuals, t, np.sin(phase), np.cos(phase))
            for period, phase in phases.items()
        }
        powers = {
            period: 1 - (r @ r) / (residuals @ residuals)
            for period, r in period_residuals.items()
        }
        max_power = max(powers.values())
        best = max(
            period for period, power in powers.items() if power >= max_power - 1e-9
        )
        if powers[best] <= 25 / len(days):
            break
        residuals, selected = period_residuals[best], [
            *selected,
            (len(selected) + 1, best, powers[best]),
        ]
    return selected


class TestCycles:
    def test_detects_periods_despite_gaps_and_rejects_noise(self):
        rng = np.random.default_rng(0)
        days = np.flatnonzero(
            (rng.random(1100) < 0.6) & (np.abs(np.arange(1100) - 500) > 60)
        )
        signal = sum(
            amp * np.sin(2 * np.pi * days / period + amp)
            for period, amp in ((7, 3), (30, 2), (365, 4))
        )
        detected = strongest_periods(
            days, 0.05 * days + signal + rng.normal(0, 0.3, len(days)), 3, 400, 25
        )
        assert [period for period, _ in detected] == [pytest.approx(365, abs=3), 7, 30]
        assert not any(
            strongest_periods(days, rng.normal(size=len(days)), 3, 400, 25)
            for _ in range(30)
        )

    @pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
    def test_job_matches_per_period_regression(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        result = to_pandas(exploration.detect_periods(spark, data_dir), "pick_no")
        series = load_sku_histories(data_dir)
        assert set(result.sku_id) == set(series)
        for sku, group in result.groupby("sku_id"):
            expected = reference_periods(*series[sku]) or [(0, np.nan, np.nan)]
            np.testing.assert_allclose(
                group[["pick_no", "period_days", "power"]], expected, atol=1e-7
            )

    def test_global_model_learns_different_cycle_per_series(self, spark):
        t = np.arange(500)
        df = panel(
            spark,
            {
                str(period): 50 + 20 * np.sin(2 * np.pi * (t + 16071) / period)
                for period in (11, 23)
            },
        )
        is_train = col("date") < day(450)
        model = Workflow(SERIES, linear(0.0), [CycleDetector(SERIES)]).fit(
            df.where(is_train)
        )
        result = to_pandas(model.transform(df.where(~is_train)))
        assert rmse(result.y, result.prediction) < 0.1 * result.y.std()

    def test_cycle_features_have_unit_or_zero_amplitude(self, spark, odd_dir):
        result = to_pandas(feature_tables.cycle_features(spark, odd_dir))
        amplitudes = (
            np.hypot(result.cycle_1_sin, result.cycle_1_cos)
            .round(9)
            .groupby(result.sku_id)
            .unique()
        )
        assert len(result) == sum(
            len(days) for days, _ in load_sku_histories(odd_dir).values()
        )
        assert {tuple(sku_amplitudes) for sku_amplitudes in amplitudes} == {(0,), (1,)}
