"""Test that block-based random forests for large datasets produce the same trees as MLlib for the same seed."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel

from shelfcast.features.steps import build_seasonal_steps
from shelfcast.models.bagging import Forest
from shelfcast.models.regressors import random_forest
from shelfcast.models.workflow import DesignMatrix, Workflow, WorkflowModel
from tests.support import SERIES, day, panel, to_pandas

DAYS = np.arange(900)


@pytest.fixture(scope="module")
def frame(spark):
    """Build a panel larger than the bin edge sample, with month-end peaks and one series that is zero once a week."""
    rng = np.random.default_rng(4)
    is_month_end = np.array([day(t).day >= 27 for t in DAYS])
    names = [None, *(f"s{i}" for i in range(13))]
    scales = {
        name: rng.lognormal(4, 1) * (1 + is_month_end * rng.random()) for name in names
    }
    values = {
        name: scale * rng.gamma(9, size=len(DAYS)) for name, scale in scales.items()
    }
    return panel(
        spark, values | {"shut on a weekday": values[None] * (DAYS % 7 > 0)}
    ).localCheckpoint()


@pytest.fixture
def use_blocks(monkeypatch):
    """Return a function that forces block training on small inputs and prevents building a feature matrix."""

    def enable():
        monkeypatch.setattr("shelfcast.models.bagging.LEAST_ROWS", 1)
        monkeypatch.delattr(DesignMatrix, "matrix")

    return enable


def collect_predictions(model, df):
    return to_pandas(model.transform(df), "series", "date").prediction


def test_block_forest_matches_mllib_without_feature_matrix(
    frame, use_blocks, monkeypatch, tmp_path
):
    """Score dates beyond the training period to distinguish splits that tie on the training data."""
    monkeypatch.setattr("shelfcast.models.workflow.ROWS_PER_TASK", 2500)
    monkeypatch.setattr("shelfcast.models.bagging.BYTES_PER_PASS", 400_000)
    train_df = frame.where(frame.date < day(700))
    workflow = Workflow(SERIES, random_forest(trees=7, depth=5))
    sc = frame.sparkSession.sparkContext
    expected = collect_predictions(workflow.fit(train_df), frame)
    use_blocks()
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    workflow.fit(train_df).save(str(tmp_path / "model"))
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids
    model = WorkflowModel.load(str(tmp_path / "model"))
    assert isinstance(model.regressor, Forest) and model.regressor.getNumTrees == 7
    np.testing.assert_allclose(
        collect_predictions(model, frame), expected, rtol=1e-10, atol=1e-10
    )


@pytest.mark.parametrize("values", [[7.0], np.zeros(60)])
def test_block_forest_handles_empty_partitions_and_constant_target(
    spark, use_blocks, values
):
    constant_df = panel(spark, {"a": values})
    workflow = Workflow(SERIES, random_forest(trees=3))
    expected = collect_predictions(workflow.fit(constant_df), constant_df)
    use_blocks()
    np.testing.assert_allclose(
        collect_predictions(workflow.fit(constant_df), constant_df), expected, atol=1e-9
    )


def test_unsupported_params_fall_back_to_mllib(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.models.bagging.LEAST_ROWS", 1)
    workflow = Workflow(
        SERIES, random_forest(trees=2, depth=1).setParams(subsamplingRate=0.5)
    )
    assert isinstance(
        workflow.fit(panel(spark, {"a": range(50)})).regressor,
        RandomForestRegressionModel,
    )


def test_subforests_share_blocks_but_not_bin_edges_or_random_samples(
    frame, use_blocks, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.forests.TREES_PER_GROVE", 2)
    design = DesignMatrix(
        frame.where(frame.date < day(800)), SERIES, build_seasonal_steps(SERIES)
    )
    forest = random_forest(5, 3)
    expected = collect_predictions(design.fit([forest])[0][0], frame)
    use_blocks()
    ((model,),) = design.fit([forest])
    assert model.regressor.getNumTrees == 5
    np.testing.assert_allclose(
        collect_predictions(model, frame), expected, rtol=1e-10, atol=1e-10
    )
