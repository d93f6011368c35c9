"""Tests for pooled models (trained across all series) and for tuning, backtesting and model tables."""

import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, rint, spark_partition_id

from shelfcast.concurrency import map_concurrently
from shelfcast.features.encoders import DummyEncoder, SeriesEncoder
from shelfcast.features.selection import SelectFeatures
from shelfcast.models.additive import BoostedAdditive, BoostedAdditiveModel
from shelfcast.models.baselines import LINEAR_TREND, MEAN, Baseline
from shelfcast.models.linear import FixedEffects
from shelfcast.models.regressors import boosted_trees, linear, random_forest
from shelfcast.models.table import ModelTable, filter_predictions, with_legend
from shelfcast.models.validation import (
    backtest,
    backtest_baselines,
    backtest_per_series,
    tune,
)
from shelfcast.models.workflow import DesignMatrix, Workflow
from shelfcast.operators.intervals import quantile_half_widths
from shelfcast.operators.splits import rolling_origins
from tests.support import SERIES, day, panel, rmse, rows, table, to_pandas

DAYS = np.arange(900)
MONTH_END = np.array([day(t).day >= 28 for t in DAYS])
GLM_ONLY = ("RF", "GBM")


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic train and test sets whose series differ in scale and weekly pattern and double at month end."""
    rng = np.random.default_rng(5)
    values = {
        name: level
        * rng.uniform(0.4, 1.6, 7)[DAYS % 7]
        * (1 + MONTH_END)
        * rng.normal(1, 0.03, len(DAYS))
        for name, level in {
            "small": 5,
            "medium": 300,
            "large": 20_000,
            None: 80,
        }.items()
    }
    df = panel(spark, values)
    return df.where(col("date") < day(730)), df.where(col("date") >= day(730))


@pytest.mark.parametrize(
    "regressor",
    [boosted_trees, lambda: random_forest(trees=30, depth=8), DecisionTreeRegressor],
)
def test_trees_recover_weekly_and_month_end_effects_at_every_scale(planted, regressor):
    train_df, test_df = planted
    result = to_pandas(Workflow(SERIES, regressor()).fit(train_df).transform(test_df))
    for _, series in result.groupby("series", dropna=False):
        assert rmse(series.y, series.prediction) < 0.35 * series.y.std()


@pytest.mark.parametrize(
    "regressor", [lambda: boosted_trees(20, 6), lambda: random_forest(50)]
)
def test_trees_distinguish_peaked_from_flat_series_and_beat_encoder_baseline(
    spark, regressor
):
    df = panel(
        spark, {"flat": np.full(len(DAYS), 120.0), "peaked": 100 + 200 * MONTH_END}
    )
    train_df = df.where(col("date") < day(730))
    test_df = df.where(col("date") >= day(730))
    predictions_df = Workflow(SERIES, regressor()).fit(train_df).transform(test_df)
    result = to_pandas(SeriesEncoder(SERIES).fit(train_df).transform(predictions_df))
    np.testing.assert_allclose(result.prediction, result.y, rtol=0.1)
    assert rmse(result.y, result.prediction) < 0.25 * rmse(
        result.y, result.series_baseline
    )


def test_design_matrix_preserves_rows_and_scales_partitions_with_row_count(
    planted, monkeypatch
):
    monkeypatch.setattr("shelfcast.models.workflow.ROWS_PER_TASK", 500)
    matrix_df = DesignMatrix(planted[0], SERIES).matrix(0)
    partition_sizes = [
        n for _, n in matrix_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4 * 730 and len(partition_sizes) == 6


def test_large_forest_averages_distinct_size_limited_subforests(planted, monkeypatch):
    monkeypatch.setattr("shelfcast.models.forests.TREES_PER_GROVE", 3)
    design = DesignMatrix(planted[0], SERIES)
    ((model,),) = design.fit([random_forest(trees=7)])
    subforests = model.regressor.groves
    row = model.regressor.transform(design.matrix(0)).first()
    tree_predictions = [
        tree.predict(row.features)
        for subforest in subforests
        for tree in subforest.trees
    ]
    assert [subforest.getNumTrees for subforest in subforests] == [2, 2, 3] and len(
        set(tree_predictions)
    ) == 7
    assert row["_multiple"] == pytest.approx(np.mean(tree_predictions))


def test_truncated_boosted_model_matches_standalone_fit_rmse(planted):
    df = planted[0]
    splits = rolling_origins(planted[0], "date", "2 months", slices=1)
    scores = dict(
        rows(
            tune(df, SERIES, [boosted_trees(2), boosted_trees(4), linear()], splits),
            "setting",
            "rmse",
        )
    )
    standalone = to_pandas(backtest(Workflow(SERIES, boosted_trees(2)), df, splits))
    assert (
        scores[0] == pytest.approx(rmse(standalone.y, standalone.prediction))
        and len(set(scores.values())) == 3
    )


@pytest.mark.parametrize(
    "steps, regressor",
    [([DummyEncoder(["offer"])], lambda: linear(0.0)), (None, boosted_trees)],
)
def test_workflow_uses_categorical_predictors(spark, steps, regressor):
    effects = {"none": 10.0, "coupon": 30.0, "sale": 20.0}
    offers = np.random.default_rng(9).choice(list(effects), 1400).tolist()
    schema = "series string, date date, offer string, price double, y double"
    train_df = table(
        spark,
        [("a", day(t), offer, None, effects[offer]) for t, offer in enumerate(offers)],
        schema,
    )
    future_df = table(
        spark,
        [("a", day(1400), offer, None, None) for offer in (*effects, "new", None)],
        schema,
    )
    predictions = dict(
        rows(
            Workflow(SERIES, regressor(), steps).fit(train_df).transform(future_df),
            "offer",
            "prediction",
        )
    )
    assert {offer: predictions[offer] for offer in effects} == pytest.approx(
        effects, rel=0.15
    )
    assert all(8 < predictions[offer] < 35 for offer in ("new", None))


def test_feature_steps_are_fitted_independently_per_sample(spark):
    is_first_half = col("date") < day(50)
    df = panel(spark, {"a": np.arange(100) % 9})
    df = df.withColumns(
        {
            "first": df.y * is_first_half.cast("int"),
            "second": df.y * (~is_first_half).cast("int"),
        }
    )
    design = DesignMatrix(
        df,
        SERIES,
        [SelectFeatures("y", ["first", "second"], keep=1)],
        samples=[is_first_half, ~is_first_half],
    )
    (models,) = design.fit([linear()])
    assert [{"first", "second"} & set(model.predictors) for model in models] == [
        {"first"},
        {"second"},
    ]
    result = to_pandas(
        design.predict(df, (~is_first_half).cast("int"), {"prediction": models})
    )
    assert len(result) == 100 and rmse(result.y, result.prediction) < 0.5


def test_seeded_fit_does_not_depend_on_partitioning(planted):
    train_df, test_df = (df.withColumn("y", rint("y")) for df in planted)
    workflow = Workflow(SERIES, random_forest(trees=5))
    repartitioned_model = workflow.fit(train_df.repartition(7))
    coalesced_model = workflow.fit(train_df.coalesce(1))
    assert rows(repartitioned_model.transform(test_df)) == rows(
        coalesced_model.transform(test_df)
    )


def test_panel_columns_can_be_used_as_predictors(spark):
    on_offer = np.random.default_rng(6).integers(0, 2, 700)
    df = panel(spark, {"a": 10.0 + 20 * on_offer}).withColumn("on_offer", col("y") > 10)
    result = to_pandas(
        Workflow(SERIES, linear(0.0), predictors=["on_offer"]).fit(df).transform(df)
    )
    assert (
        list(result.columns) == [*df.columns, "prediction"]
        and rmse(result.y, result.prediction) < 2
    )


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_additive_model_fits_changepoint_and_boosting_captures_month_end_effect(
    spark, tmp_path
):
    is_holiday = DAYS % 97 == 0
    trend = 100 + 0.2 * np.maximum(DAYS - 300, 0)
    values = (
        trend + 15 * np.sin(2 * np.pi * DAYS / 365) + 40 * MONTH_END - 50 * is_holiday
    )
    df = panel(spark, {"a": values + np.random.default_rng(7).normal(size=len(DAYS))})
    holidays_df = table(
        spark,
        [(day(t), "Rest") for t in DAYS[is_holiday]],
        "holiday_date date, holiday_name string",
    )
    model = BoostedAdditive(SERIES, holidays_df).fit(df.where(col("date") < day(800)))
    model.save(str(tmp_path / "model"))
    result = to_pandas(
        BoostedAdditiveModel.load(str(tmp_path / "model")).explain(df), "date"
    )

    slopes = np.diff(result.trend)
    holdout = result[800:]
    assert slopes[-1] > slopes[0] and slopes[-1] == pytest.approx(0.2, abs=0.07)
    assert ((result.holiday < -25) == is_holiday).all()
    assert rmse(holdout.y, holdout.prediction) < 0.9 * rmse(
        holdout.y, holdout.prediction - holdout.boost
    )


def test_additive_model_does_not_shrink_strong_trend(spark):
    t = np.arange(1461.0)
    df = panel(spark, {"line": 100 + t[:365], "turned": 1100 + np.minimum(t, 2010 - t)})
    future_rows = [(name, day(n)) for name in ("line", "turned") for n in (1500, 1501)]
    future_df = table(spark, future_rows, "series string, date date")
    trend = to_pandas(
        BoostedAdditive(SERIES, booster=linear()).fit(df).explain(future_df),
        "series",
        "date",
    ).trend
    assert list(np.diff(trend)[::2]) == pytest.approx([1, -1], rel=0.1)


def test_fixed_effects_fit_exactly_and_predict_null_for_unseen_levels(spark):
    t = np.arange(70)
    df = panel(
        spark,
        {
            "a": 10 + 2.0 * t + 5 * (t % 7 == 3),
            None: -400 + 2.0 * t + 5 * (t % 7 == 3),
            "new": 1.0 * t,
        },
    )
    train_df = df.where((col("date") < day(45)) & ~col("series").eqNullSafe("new"))
    result = to_pandas(FixedEffects(SERIES).fit(train_df).transform(df))
    is_unseen = (result.series == "new") | (result.date >= day(59))
    assert (result.prediction.isna() == is_unseen).all()
    np.testing.assert_allclose(
        result.prediction[~is_unseen], result.y[~is_unseen], atol=1e-6
    )


@pytest.mark.parametrize("values", [[1, 5, 2], [4] * 70])
def test_fixed_effects_fit_underdetermined_and_constant_panels(spark, values):
    df = panel(spark, {"a": values, "b": [np.nan] * 40 + [9]})
    result = to_pandas(FixedEffects(SERIES).fit(df).transform(df))
    np.testing.assert_allclose(result.prediction, result.y, atol=1e-4)


def test_single_pass_backtest_matches_per_slice_fits(planted):
    df = planted[0]
    splits = rolling_origins(df, "date", "2 months", slices=3, initial="1 year")
    trend_baseline = Baseline(SERIES, LINEAR_TREND)
    expected = to_pandas(backtest(trend_baseline, df, splits), "series", "date")
    baseline_predictions_df = backtest_baselines(df, SERIES, splits).where(
        "model_id = 3"
    )
    for predictions_df in (
        backtest_per_series(trend_baseline, df, splits),
        baseline_predictions_df,
    ):
        result = to_pandas(predictions_df, "series", "date")
        assert expected.slice_id.equals(result.slice_id)
        np.testing.assert_allclose(expected.prediction, result.prediction)


class TestModelTable:
    @pytest.fixture
    def history(self, spark):
        return panel(spark, {"a": [1, 1, 4, 5], None: [10, 10, 10, 10]})

    @pytest.fixture
    def models(self, history):
        return ModelTable.fit(
            history.where(col("date") < day(2)), SERIES, {MEAN: Baseline(SERIES, MEAN)}
        )

    @pytest.fixture
    def future(self, spark):
        return table(
            spark,
            [("a", day(4), "kept"), (None, day(4), "kept")],
            "series string, date date, note string",
        )

    def test_bounds_and_accuracy_require_calibration(self, spark, models, future):
        assert rows(models.listing(spark)) == [(1, "MEAN")]
        assert rows(models.forecast(future), "value", "conf_lo", "note") == [
            (1, None, "kept"),
            (10, None, "kept"),
        ]
        with pytest.raises(ValueError, match="calibrate"):
            models.accuracy()

    def test_refit_uses_full_history_and_preserves_calibration(
        self, models, history, future
    ):
        refitted = models.calibrate(history.where(col("date") >= day(2))).refit(history)

        def get_half_widths(**options):
            forecast = to_pandas(
                filter_predictions(refitted.forecast(future, history, **options)),
                "series",
            )
            assert forecast.value.tolist() == [2.75, 10]
            return (forecast.conf_hi - forecast.value).tolist()

        assert get_half_widths() == pytest.approx([1.959964 * 2.5] * 2)
        assert get_half_widths(per_series=True, level=0.8) == pytest.approx(
            [1.281552 * 12.5**0.5, 0]
        )
        assert get_half_widths(
            half_widths=quantile_half_widths, level=0.5
        ) == pytest.approx([1.5, 1.5])

    def test_legends_can_be_relabelled(self, models, history, future):
        chart_df = with_legend(
            models.forecast(future, history), {"ACTUAL": "Actual value"}
        )
        assert rows(chart_df.groupBy("legend").count()) == [
            ("1_MEAN", 2),
            ("Actual value", 8),
        ]
