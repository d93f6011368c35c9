"""Compare successive halving with full grid search on synthetic demand, and check the search job's invariants."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import dayofmonth, dayofweek, lit

from shelfcast.concurrency import map_concurrently
from shelfcast.features.steps import build_calendar_steps
from shelfcast.models.forests import fit_in_groves
from shelfcast.models.racing import (
    HalvingCandidate,
    CandidateScore,
    SuccessiveHalving,
    HalvingContext,
)
from shelfcast.models.regressors import boosted_trees, linear, random_forest
from shelfcast.models.workflow import WorkflowModel
from shelfcast.operators.splits import Split
from shelfcast.plans import model_search
from tests.learning import assert_beats_baseline, sides
from tests.support import SERIES, day, panel, rmse, rows, to_pandas

TRAIN_SIZE = 500


def split() -> Split:
    return Split("date", lit(day(TRAIN_SIZE - 1)))


@pytest.fixture
def fits(monkeypatch):
    """Record the fitted model and training row count of every fit."""
    recorded_fits = []

    def fit_and_record(regressor, matrix_df):
        model = fit_in_groves(regressor, matrix_df)
        recorded_fits.append((model, matrix_df.count()))
        return model

    monkeypatch.setattr("shelfcast.models.workflow.fit_in_groves", fit_and_record)
    return recorded_fits


def test_halving_matches_grid_search_using_all_rows_and_under_half_the_trees(
    spark, fits
):
    # Demand peaks only on the first Monday of each month, so a tree needs several levels and both features to fit it.
    is_peak = np.array([day(t).weekday() == 0 and day(t).day <= 7 for t in range(700)])
    noise = np.random.default_rng(0).normal(1, 0.02, (5, 700))
    df = panel(
        spark,
        {
            str(i): 100 * (1 + 4 * is_peak) * series_noise
            for i, series_noise in enumerate(noise)
        },
    )
    df = df.withColumns({"wday": dayofweek("date"), "mday": dayofmonth("date")})
    forests = [
        HalvingCandidate("RF", random_forest(depth=depth, min_rows=2), n)
        for depth in (1, 2, 3)
        for n in (0, 1, 2)
    ]
    stumps = [
        HalvingCandidate("RF", random_forest(depth=depth, min_rows=999), n)
        for depth in (1, 2, 3)
        for n in (0, 1, 2)
    ]
    candidates = [
        *forests,
        *stumps,
        HalvingCandidate("RF", random_forest(depth=8, min_rows=2), 2),
    ]

    result = SuccessiveHalving(SERIES, candidates, first_budget=2, steps=[]).race(
        df, split()
    )
    trees_trained = sum(model.getNumTrees for model, _ in fits)
    full_budget = result.best.budget
    assert [len(scores) for scores in result.rounds] == [
        19,
        10,
        5,
        3,
        2,
    ] and full_budget == 32
    assert (
        len(fits) == 39
        and {n for _, n in fits} == {result.n_fit} == {5 * TRAIN_SIZE}
        and result.n_valid == 5 * 200
    )

    context = HalvingContext(df, split(), SERIES, [], 2)
    with context.design.cached([0], [candidate.regressor for candidate in candidates]):
        trials = [
            CandidateScore(
                0, candidate, context.features[: candidate.n_features], full_budget
            )
            for candidate in candidates
        ]
        grid_scores = map_concurrently(spark, context.run, trials)
    assert result.best.entrant is min(grid_scores, key=lambda score: score.rmse).entrant
    assert trees_trained < 0.5 * sum(score.n_trees for score in grid_scores)


def test_boosting_on_noise_stops_early_and_converged_candidates_are_not_retrained(
    spark, fits
):
    df = panel(spark, {"a": np.random.default_rng(1).normal(100, 10, 700)})
    candidates = [
        HalvingCandidate("GBM", boosted_trees(depth=depth, step=0.5), 8)
        for depth in (3, 4)
    ]
    candidates += [HalvingCandidate("GLM", linear(), 1)]
    result = SuccessiveHalving(
        SERIES, candidates, 20, steps=build_calendar_steps(SERIES)
    ).race(df, split())
    assert (
        len(result.rounds) == 2
        and len(fits) == 3
        and max(score.n_trees for score in result.rounds[0]) < 10
    )


@pytest.mark.parametrize("values", [{}, {"a": [7.0]}])
def test_halving_handles_empty_and_single_row_input(spark, values):
    model = SuccessiveHalving(SERIES, steps=[]).fit(panel(spark, values))
    assert rows(model.transform(panel(spark, {"a": [1.0]})), "prediction") == [
        (pytest.approx(7.0 * len(values)),)
    ]


def test_job_halves_candidates_then_evaluates_and_forecasts_with_best_model(
    spark, small_dir, tmp_path
):
    result = to_pandas(
        model_search.tuned_search_run(spark, small_dir, tmp_path),
        "valid_rmse",
        "candidate_id",
    )
    train_pdf, test_pdf = sides(small_dir)
    is_validation = pd.to_datetime(
        train_pdf.date
    ) > test_pdf.date.max() - pd.DateOffset(months=18)
    assert set(zip(result.n_fit, result.n_valid)) == {
        ((~is_validation).sum(), is_validation.sum())
    }
    remaining_ids = set(range(1, 9))
    for round_no, scores in result.groupby("round_no"):
        assert set(scores.candidate_id) == remaining_ids and set(
            scores.tree_budget
        ) == {5 * 2 ** (round_no - 1)}
        assert scores.survives.tolist() == [
            rank < len(remaining_ids) / 2 for rank in range(len(remaining_ids))
        ]
        remaining_ids = set(scores.candidate_id[scores.survives])
    assert len(remaining_ids) == 1 and (result.n_trees <= result.tree_budget).all()
    assert ((result.n_trees == 0) == (result.model_desc == "GLM")).all()

    leaderboard, holdout, forecast = (
        pd.read_parquet(tmp_path / name)
        for name in ("leaderboard", "holdout_forecast", "forecast")
    )
    assert (
        leaderboard.groupby("model_desc")[["settings", "n_features"]].nunique() > 1
    ).all(axis=None)
    assert (leaderboard.features.map(len) == leaderboard.n_features).all() and all(
        map(json.loads, leaderboard.settings)
    )
    holdout = holdout[holdout.key == "prediction"].sort_values(["warehouse", "date"])
    assert_beats_baseline(small_dir, holdout, "value")
    np.testing.assert_allclose(
        result.test_rmse, rmse(test_pdf.daily_demand, holdout.value)
    )
    np.testing.assert_allclose(
        result.baseline_rmse, rmse(test_pdf.daily_demand, train_pdf.daily_demand.mean())
    )
    assert pd.Timestamp(forecast.date.max()) == test_pdf.date.max() + pd.DateOffset(
        months=6
    )
    (features,) = leaderboard.features[
        (leaderboard.round_no == 3) & leaderboard.survives
    ]
    predictors = WorkflowModel.load(str(tmp_path / "model")).predictors
    assert {name for name in predictors if not name.startswith("series_")} == set(
        features
    )
