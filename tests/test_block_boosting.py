"""Test that block-based boosting for large datasets produces the same trees as MLlib."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql.functions import col, lit, substring

from shelfcast.features.encoders import DummyEncoder
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.regressors import boosted_trees
from shelfcast.models.validation import tune
from shelfcast.models.workflow import HELD_OUT, DesignMatrix, Workflow, WorkflowModel
from shelfcast.operators.splits import rolling_origins
from tests.support import SERIES, day, panel, get_query_plan, rmse, to_pandas

DAYS = np.arange(900)


@pytest.fixture(scope="module")
def frame(spark):
    """Build a panel larger than the bin edge sample, with series of varying scale and month-end peaks."""
    rng = np.random.default_rng(4)
    is_month_end = np.array([day(t).day >= 27 for t in DAYS])
    names = [None, *(f"s{i}" for i in range(17))]
    scales = {
        name: rng.lognormal(4, 1) * (1 + is_month_end * rng.random()) for name in names
    }
    values = {
        name: scale * rng.gamma(9, size=len(DAYS)) for name, scale in scales.items()
    }
    return panel(spark, values).localCheckpoint()


@pytest.fixture
def use_blocks(monkeypatch):
    """Return a function that forces block training on small inputs, using multiple blocks and bundles."""

    def enable():
        monkeypatch.setattr("shelfcast.models.boosting.LEAST_ROWS", 1)
        monkeypatch.setattr("shelfcast.models.boosting.TREES_PER_LINEAGE", 2)
        monkeypatch.setattr("shelfcast.models.bins.ROWS_PER_BLOCK", 6000)
        monkeypatch.setattr("shelfcast.models.bins.CODES_PER_BUNDLE", 500)

    return enable


def collect_predictions(model, df):
    return to_pandas(model.transform(df), "series", "date").prediction


def test_reloaded_block_model_matches_mllib_without_feature_matrix(
    frame, use_blocks, monkeypatch, tmp_path
):
    workflow = Workflow(SERIES, boosted_trees(4))
    sc = frame.sparkSession.sparkContext
    expected = collect_predictions(workflow.fit(frame), frame)
    use_blocks()
    monkeypatch.delattr(DesignMatrix, "matrix")
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    workflow.fit(frame).save(str(tmp_path / "model"))
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids
    model = WorkflowModel.load(str(tmp_path / "model"))
    assert (
        isinstance(model.regressor, BoostedTrees) and model.regressor.getNumTrees == 4
    )
    np.testing.assert_allclose(collect_predictions(model, frame), expected, rtol=1e-10)


@pytest.mark.parametrize("values", [[7.0], np.zeros(60)])
def test_block_boosting_handles_constant_target(spark, use_blocks, values):
    use_blocks()
    constant_df = panel(spark, {"a": values}).withColumn(
        "price", lit(None).cast("double")
    )
    np.testing.assert_allclose(
        collect_predictions(
            Workflow(SERIES, boosted_trees(2)).fit(constant_df), constant_df
        ),
        values,
        atol=1e-9,
    )


@pytest.mark.parametrize(
    "steps, settings",
    [([DummyEncoder(["series"])], {}), (None, {"subsamplingRate": 0.5})],
)
def test_vector_features_and_unsupported_params_fall_back_to_mllib(
    spark, use_blocks, steps, settings
):
    use_blocks()
    workflow = Workflow(SERIES, boosted_trees(1, depth=1).setParams(**settings), steps)
    assert isinstance(
        workflow.fit(panel(spark, {"a": range(50), "b": range(50)})).regressor,
        GBTRegressionModel,
    )


def test_grid_search_scores_match_mllib_without_feature_matrix(
    frame, use_blocks, monkeypatch
):
    grid = [boosted_trees(1), boosted_trees(3)]
    splits = rolling_origins(frame, "date", "2 months", slices=1)
    expected = to_pandas(tune(frame, SERIES, grid, splits), "setting").rmse
    use_blocks()
    monkeypatch.delattr(DesignMatrix, "matrix")
    np.testing.assert_allclose(
        to_pandas(tune(frame, SERIES, grid, splits), "setting").rmse,
        expected,
        rtol=1e-10,
    )


def test_categorical_features_match_mllib_without_vector_assembler(frame, use_blocks):
    workflow = Workflow(SERIES, boosted_trees(2))
    categorical_df = frame.withColumn("kind", substring("series", 2, 1))
    expected = collect_predictions(workflow.fit(categorical_df), categorical_df)
    use_blocks()
    model = workflow.fit(categorical_df)
    assert "VectorAssembler" not in get_query_plan(model.transform(categorical_df))
    np.testing.assert_allclose(
        collect_predictions(model, categorical_df), expected, rtol=1e-10
    )


def test_early_stopping_matches_mllib_on_selected_features(frame, use_blocks):
    is_train = col("date") < day(750)
    design = DesignMatrix(frame, SERIES, samples=[is_train], held_out=[~is_train])
    regressor = boosted_trees(12, depth=2).setParams(
        validationIndicatorCol=HELD_OUT, validationTol=1e-3
    )

    def fit_and_score():
        with design.cached([0], [regressor]):
            model = design.train(regressor, 0, ["series_in_part", "day", "wday"])
            return (
                model.regressor.getNumTrees,
                to_pandas(design.score(model, 0), "actual").prediction,
            )

    mllib_tree_count, expected = fit_and_score()
    use_blocks()
    block_tree_count, predicted = fit_and_score()
    assert block_tree_count == mllib_tree_count < 12
    np.testing.assert_allclose(predicted, expected, rtol=1e-10)
