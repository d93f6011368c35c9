"""Test that model search on large datasets matches MLlib's rankings and predictions without feature vectors."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.models.bins import edge_sample
from shelfcast.models.racing import HalvingCandidate, SuccessiveHalving
from shelfcast.models.regressors import boosted_trees, linear, random_forest
from shelfcast.models.workflow import DesignMatrix, Workflow, WorkflowModel
from shelfcast.operators.splits import time_split
from tests.support import SERIES, day, panel, to_pandas


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(6)
    is_month_end = np.array([day(t).day >= 27 for t in range(800)])
    scales = {
        name: rng.lognormal(4, 1) * (1 + is_month_end * rng.random())
        for name in (None, "a", "b", "c")
    }
    return panel(
        spark, {name: scale * rng.gamma(9, size=800) for name, scale in scales.items()}
    ).localCheckpoint()


@pytest.fixture
def use_blocks(monkeypatch):
    """Return a function that forces block training on small inputs and prevents building a feature matrix."""

    def enable():
        for module in ("bagging", "boosting", "ridge"):
            monkeypatch.setattr(f"shelfcast.models.{module}.LEAST_ROWS", 1)
        monkeypatch.delattr(DesignMatrix, "matrix")

    return enable


def test_successive_halving_samples_bin_edges_once_and_matches_mllib(
    frame, use_blocks, monkeypatch
):
    regressors = {
        "GLM": linear(0.1),
        "RF": random_forest(depth=2),
        "GBM": boosted_trees(depth=2),
    }
    search = SuccessiveHalving(
        SERIES,
        [HalvingCandidate(*item, 4) for item in regressors.items()],
        first_budget=1,
    )
    split = time_split(frame, "date", "3 months")
    sample_calls = []

    def run_search():
        return [
            (trial.number, trial.n_trees, trial.rmse)
            for trials in search.race(frame, split).rounds
            for trial in trials
        ]

    expected = run_search()
    use_blocks()
    monkeypatch.setattr(
        "shelfcast.models.workflow.edge_sample",
        lambda *args: sample_calls.append(1) or edge_sample(*args),
    )
    np.testing.assert_allclose(run_search(), expected, rtol=1e-8)
    assert len(sample_calls) == 1


@pytest.mark.parametrize("values", [[7.0], np.zeros(60)])
def test_reloaded_ridge_model_handles_constant_target(
    spark, use_blocks, tmp_path, values
):
    use_blocks()
    constant_df = panel(spark, {"a": values})
    path = str(tmp_path / "model")
    Workflow(SERIES, linear()).fit(constant_df).save(path)
    np.testing.assert_allclose(
        to_pandas(WorkflowModel.load(path).transform(constant_df)).prediction,
        values,
        atol=1e-9,
    )
