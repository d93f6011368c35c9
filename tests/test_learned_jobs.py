"""Test jobs that have no SQL equivalent using reference solutions, invariants and holdout accuracy."""

from datetime import timedelta
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pytest

from shelfcast.models.workflow import WorkflowModel
from shelfcast.plans import (
    exploration,
    filed_forecasts,
    model_search,
    other_steps,
    warehouse_models,
)
from tests.learning import (
    KEY_COLUMNS,
    assert_beats_baseline,
    to_epoch_days,
    run_reference_query,
    sides,
)
from tests.support import rmse, run_sql, to_pandas

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["medium_dir", "odd_dir"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, p):
    ranks = 1 + np.flatnonzero(np.isclose(np.sort(values), estimate, rtol=0, atol=1e-9))
    assert np.abs(ranks - p * len(values)).min() <= 0.001 * len(values) + 1


@pytest.fixture(scope="module")
def folder(spark, medium_dir, tmp_path_factory):
    """Run the demand forecast pipeline end to end and return its output directory."""
    output_dir = tmp_path_factory.mktemp("run")
    model_search.demand_forecast_run(spark, medium_dir, output_dir)
    return output_dir


class TestWholeRun:
    def read(self, output_dir, name):
        return pd.read_parquet(output_dir / name)

    def test_leaderboard(self, folder, medium_dir):
        training, _ = sides(medium_dir)
        leaderboard = self.read(folder, "leaderboard").sort_values("rank")
        assert sorted(leaderboard.model_desc) == ["GBM", "GLM", "RF"] and leaderboard[
            "rank"
        ].tolist() == [1, 2, 3]
        assert leaderboard.mse.is_monotonic_increasing and leaderboard.mse.equals(
            leaderboard.mean_residual_deviance
        )
        assert (leaderboard.n == len(training)).all() and (
            leaderboard.mae <= leaderboard.rmse
        ).all()
        np.testing.assert_allclose(leaderboard.rmse**2, leaderboard.mse)
        assert leaderboard.mse.iloc[0] < 0.8 * training.daily_demand.var()
        assert self.read(folder, "models").to_numpy().tolist() == [
            [1, leaderboard.model_desc.iloc[0]]
        ]

    def test_holdout_forecast(self, folder, medium_dir):
        forecast = self.read(folder, "holdout_forecast")
        calibration = self.read(folder, "calibration")
        predicted = forecast[forecast.key == "prediction"]
        actual = forecast[forecast.key == "actual"]
        assert_beats_baseline(medium_dir, predicted, "value")
        assert (
            len(actual) == sum(map(len, sides(medium_dir)))
            and actual.conf_lo.isna().all()
        )
        np.testing.assert_allclose(
            predicted.conf_hi - predicted.value,
            1.959964 * rmse(calibration.residual, 0),
        )
        first_rows = calibration.sort_values(["date", "warehouse"], ignore_index=True)[
            :6
        ]
        assert self.read(folder, "preview").equals(
            first_rows[["date", "warehouse", "prediction"]]
        )

    def test_accuracy_report(self, folder):
        errors = self.read(folder, "errors")
        report = self.read(folder, "accuracy_report")
        passed = ((errors.observed - errors.predicted) / errors.observed * 100).round(
            2
        ).abs() <= 5
        assert (
            report.n.sum() == len(errors)
            and report.n[report.verdict == "Passed"].sum() == passed.sum()
        )
        assert passed.mean() >= 0.01
        np.testing.assert_allclose(report.share, (report.n / len(errors)).round(3))
        assert set(report.caption) == {
            f"Forecasting from {errors.date.min()} to {errors.date.max()}"
        }

    def test_error_trend(self, folder):
        trend = self.read(folder, "error_trend")
        rows = trend[trend.label == "Warehouse J"]
        q1, q3 = rows.pct_error.quantile([0.25, 0.75])
        assert rows.inlier.equals(
            rows.pct_error.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        )
        inliers = rows[rows.inlier]
        design = np.vander(to_epoch_days(inliers.date) - 17_000, 2)
        coefficients, covariance = np.polyfit(
            design[:, 0], inliers.pct_error, 1, cov=True
        )
        np.testing.assert_allclose(inliers.trend, design @ coefficients)
        np.testing.assert_allclose(
            inliers.trend_se**2, np.einsum("ij,jk,ik->i", design, covariance, design)
        )
        assert trend.trend[~trend.inlier].isna().all()

    def test_future_forecast(self, spark, folder, medium_dir):
        forecast = self.read(folder, "forecast")
        for _, rows in forecast.groupby("warehouse", dropna=False):
            last_date = rows.date[rows.key == "actual"].max()
            expected = pd.date_range(
                last_date + timedelta(days=1), last_date + pd.DateOffset(months=6)
            ).date
            assert sorted(rows.date[rows.key == "prediction"]) == list(expected)
        _, testing = sides(medium_dir)
        busiest = forecast.query("key == 'prediction' and warehouse == 'Whse_J'")
        assert busiest.value.nunique() > 7 and (busiest.conf_lo < busiest.value).all()
        assert (
            0.5
            < busiest.value.mean()
            / testing.daily_demand[testing.warehouse == "Whse_J"].mean()
            < 2
        )

        future_df = spark.read.parquet(str(folder / "forecast")).where(
            "key = 'prediction'"
        )
        rescored = to_pandas(
            WorkflowModel.load(str(folder / "model")).transform(future_df)
        )
        np.testing.assert_allclose(rescored.prediction, rescored.value)

    def test_clean_orders_have_a_header(self, folder, medium_dir):
        exported = pd.concat(
            pd.read_csv(file) for file in (folder / "clean_orders").glob("*.csv")
        )
        expected = run_reference_query(medium_dir, "clean_orders_export")
        assert list(exported.columns) == list(expected.columns) and len(
            exported
        ) == len(expected)


def test_holdout_demand_affects_bounds_but_not_predictions(spark, odd_dir, tmp_path):
    perturb_holdout_sql = f"""
        COPY (
            SELECT * REPLACE (
                if(order_date LIKE '2016/%' AND order_demand LIKE '_%._%', '7' || order_demand, order_demand)
                AS order_demand)
            FROM demand_orders ORDER BY order_date
        ) TO '{tmp_path}/demand_orders.parquet'; SELECT 1
    """
    run_sql(odd_dir, perturb_holdout_sql)
    before, after = (
        to_pandas(
            model_search.automl_holdout_forecast(spark, input_dir).where(
                "key = 'prediction'"
            ),
            *KEY_COLUMNS,
        )
        for input_dir in (odd_dir, tmp_path)
    )
    assert np.isfinite(before.value).all() and "only late" in set(before.warehouse)
    np.testing.assert_allclose(before.value, after.value, rtol=1e-9)
    assert (before.conf_hi != after.conf_hi).all()


def test_leaderboard_applies_settings_and_saves_best_model(spark, odd_dir, tmp_path):
    leaderboard = model_search.automl_leaderboard(
        spark, odd_dir, tmp_path, max_models=2, folds=2, exclude=["GBM"], seed=1
    )
    assert sorted(to_pandas(leaderboard).model_desc) == ["GLM", "RF"]
    assert WorkflowModel.load(str(tmp_path / "winner")).regressor is not None


def test_exhausted_time_budget_still_selects_one_model(spark, odd_dir):
    result = to_pandas(
        model_search.automl_time_budget(spark, odd_dir, max_seconds=0), "model_desc"
    )
    assert result.status.tolist() == ["not_started", "finished", "not_started"]
    assert result.chosen.tolist() == [False, True, False]


def test_boosted_trees(spark, small_dir):
    assert_beats_baseline(
        small_dir, to_pandas(warehouse_models.gbm_forecast(spark, small_dir))
    )


def test_random_forest(spark, small_dir, tmp_path):
    result = to_pandas(
        warehouse_models.random_forest_forecast(spark, small_dir, tmp_path)
    )
    assert_beats_baseline(small_dir, result)
    assert (result.prediction >= 0).all()
    model = WorkflowModel.load(str(tmp_path / "model"))
    assert model.regressor.getNumTrees == 500 and {
        "sin_5",
        "month_12",
        "wday_7",
    } <= set(model.predictors)


def test_boosted_additive(spark, medium_dir):
    result = to_pandas(
        warehouse_models.boosted_additive_forecast(spark, medium_dir), *KEY_COLUMNS
    )
    assert_beats_baseline(medium_dir, result)
    np.testing.assert_allclose(
        result.prediction, result.trend + result.yearly + result.holiday + result.boost
    )
    assert rmse(result.actual, result.prediction) < rmse(
        result.actual, result.prediction - result.boost
    )
    holidays = pd.read_parquet(f"{medium_dir}/holidays.parquet").holiday_date
    assert (result.holiday[~result.date.isin(holidays)] == 0).all()
    for _, rows in result.groupby("warehouse", dropna=False):
        slopes = np.diff(rows.trend) / np.diff(to_epoch_days(rows.date))
        assert np.abs(np.diff(slopes)).max(initial=0) < 1e-8


def test_stacked_predictions_match_reported_weights(spark, small_dir, tmp_path):
    result = to_pandas(
        warehouse_models.stacked_ensemble(spark, small_dir, tmp_path)
    ).assign(intercept=1.0)
    stacks = dict(list(pd.read_parquet(tmp_path / "stack_weights").groupby("stack")))
    gbm_counts = {
        name: weights.term.str.startswith("gbm").sum()
        for name, weights in stacks.items()
    }
    assert gbm_counts == {"stack_all": 2, "stack_best": 1}
    for name, weights in stacks.items():
        assert_beats_baseline(small_dir, result, name)
        assert (weights.weight[weights.term != "intercept"] >= 0).all()
        np.testing.assert_allclose(
            result[name], result[weights.term] @ weights.weight.to_numpy()
        )


def test_search_ranks_stacked_ensembles_and_charts_best_model(
    spark, small_dir, tmp_path
):
    chart = to_pandas(model_search.stacked_search_run(spark, small_dir, tmp_path))
    leaderboard = pd.read_parquet(tmp_path / "leaderboard").sort_values("rank")
    assert (
        len(leaderboard) == 6
        and leaderboard.mse.is_monotonic_increasing
        and set(chart.model_desc) == {leaderboard.model_desc.iloc[0]}
    )
    assert [*set(chart.base_mse), *set(chart.stack_mse)] == leaderboard.groupby(
        "is_stack"
    ).mse.min().tolist()
    actual, future, holdout = (
        rows for _, rows in chart.sort_values(KEY_COLUMNS).groupby("segment")
    )
    assert_beats_baseline(small_dir, holdout, "value")
    margin = 1.959964 * rmse(sides(small_dir)[1].daily_demand, holdout.value)
    for rows in (holdout, future):
        assert set(rows.legend) == {"Model Value"}
        np.testing.assert_allclose(rows.conf_hi - rows.value, margin)
    assert len(actual) == sum(map(len, sides(small_dir))) and set(actual.legend) == {
        "Actual Value"
    }


def test_categorical_features_predict_category_demand(spark, medium_dir):
    panel = run_reference_query(medium_dir, "dummy_features").fillna(
        {"warehouse": "null", "product_category": "null"}
    )
    training = panel[panel.side == "training"]
    testing = panel[panel.side == "testing"]
    result = to_pandas(
        warehouse_models.category_demand_forecast(spark, medium_dir)
    ).fillna("null")
    is_seen = result.warehouse.isin(training.warehouse) & result.product_category.isin(
        training.product_category
    )
    assert (
        len(result) == len(testing)
        and result.unseen.any()
        and (result.unseen != is_seen).all()
    )
    assert rmse(result.actual, result.prediction) < 0.9 * rmse(
        result.actual, training.demand.mean()
    )
    values = result[["actual", "prediction"]]
    for column in (result.warehouse, result.product_category):
        assert (
            values - values.groupby([column, result.date]).transform("mean")
        ).corr().iloc[0, 1] > 0.1


def test_archived_forecasts_are_point_in_time_and_immutable(spark, small_dir, tmp_path):
    first = to_pandas(
        warehouse_models.forecast_archive_run(
            spark, small_dir, tmp_path, ["2016-03-31"]
        ),
        *KEY_COLUMNS,
    )
    archive = to_pandas(
        warehouse_models.forecast_archive_run(
            spark, small_dir, tmp_path, ["2016-03-31", "2016-06-30"]
        )
    )
    assert (
        archive[archive.issued_on == archive.issued_on.min()]
        .sort_values(KEY_COLUMNS, ignore_index=True)
        .equals(first)
    )
    assert (
        archive.issued_on.nunique() == 2
        and not archive.duplicated(["issued_on", *KEY_COLUMNS]).any()
    )

    orders = run_reference_query(small_dir, "union_order_history").query(
        "origin == 'history'"
    )
    as_of = first.issued_on[0]
    training = (
        orders[(orders.date <= as_of) & (orders.received_on <= as_of)]
        .groupby(KEY_COLUMNS, dropna=False)
        .order_demand.sum()
    )
    assert (first.n_train[0], first.train_mean[0]) == pytest.approx(
        (len(training), training.round().mean())
    )
    assert (str(first.date.min()), str(first.date.max())) == (
        "2016-04-01",
        "2016-09-30",
    )
    with_actuals = archive.dropna(subset="observed")
    assert rmse(with_actuals.residual, 0) < 0.9 * rmse(
        with_actuals.observed, with_actuals.train_mean
    )


def test_hourly_model_learns_intraday_seasonality(spark, medium_dir):
    result = to_pandas(other_steps.hourly_model_forecast(spark, medium_dir))
    testing = result[result.side == "testing"]
    future = result[result.side == "future"]
    assert (
        set(future.groupby("warehouse", dropna=False).size()) == {168}
        and testing.hour_start.nunique() == 168
    )
    mean_baseline = testing.groupby("warehouse", dropna=False).actual.transform("mean")
    assert rmse(testing.actual, testing.prediction) < 0.8 * rmse(
        testing.actual, mean_baseline
    )
    assert (
        future.actual.isna().all()
        and 0.5 < future.prediction.sum() / testing.actual.sum() < 2
    )


def test_monthly_models_cover_every_month_and_report_fit_status(spark, small_dir):
    keys = ["warehouse", "product_category"]
    orders = run_reference_query(small_dir, "clean_orders_export").fillna("null")
    orders["age"] = 12 * (2016 - orders.year) + 12 - orders.month
    months = (orders.groupby(keys).age.max() + 1).rename("months")
    result = to_pandas(other_steps.monthly_model_forecast(spark, small_dir)).fillna(
        dict.fromkeys(keys, "null")
    )
    result = result.join(months, keys)
    train_months = result.months - 12 * (result.side == "testing")
    assert len(result) == 2 * (months.clip(upper=12) + 6).sum()
    assert result.actual.sum() == pytest.approx(
        2 * orders.order_demand[orders.age < 12].sum()
    )
    assert (
        result.status
        == np.select(
            [train_months <= 0, train_months < 24], ["no_history", "mean"], "fitted"
        )
    ).all()
    assert (np.isfinite(result.prediction) == (train_months > 0)).all()


def test_monthly_models_learn_yearly_seasonality(spark, large_dir):
    result = other_steps.monthly_model_forecast(spark, large_dir).where(
        "side = 'testing' AND status = 'fitted'"
    )
    for _, rows in to_pandas(result).groupby("model_desc"):
        values = rows[["actual", "prediction"]]
        means = values.groupby(
            [rows.warehouse, rows.product_category], dropna=False
        ).transform("mean")
        assert (values - means).corr().iloc[0, 1] > 0.2


def test_tuning_excludes_holdout_year(spark, small_dir):
    result = to_pandas(
        warehouse_models.tune_gbm(spark, small_dir), "max_depth", "n_trees", "slice_id"
    )
    demand = run_reference_query(small_dir, "daily_demand")
    dates = pd.to_datetime(demand.date)
    assert len(result) == 8
    for row in result.itertuples():
        cutoff, end = (
            dates.max() - pd.DateOffset(months=6 * row.slice_id + months)
            for months in (12, 6)
        )
        training = demand.daily_demand[dates <= cutoff]
        validation = demand.daily_demand[(dates > cutoff) & (dates <= end)]
        assert (row.n_train, row.n_valid) == (len(training), len(validation))
        assert row.baseline_rmse == pytest.approx(rmse(validation, training.mean()))
    np.testing.assert_allclose(
        result.mean_rmse,
        result.groupby(["max_depth", "n_trees"]).rmse.transform("mean"),
    )
    selected = result[result.chosen]
    assert len(selected) == 2 and (selected.mean_rmse == result.mean_rmse.min()).all()
    assert (selected.rmse < selected.baseline_rmse).all()


def test_every_model_family_beats_the_overall_mean(spark, small_dir, tmp_path):
    result = to_pandas(
        warehouse_models.model_family_comparison(spark, small_dir, tmp_path)
    )
    training, testing = sides(small_dir)
    assert len(result) == 4 * len(testing) and np.isfinite(result.prediction).all()
    errors = (result.residual**2).groupby(result.model_rank).mean() ** 0.5
    assert errors.is_monotonic_increasing and errors.max() < rmse(
        testing.daily_demand, training.daily_demand.mean()
    )
    np.testing.assert_allclose(
        pd.read_parquet(tmp_path / "model_table").sort_values("model_rank").rmse, errors
    )


@parametrize_data_dirs
def test_linear_model_matches_dense_least_squares(spark, data_dir):
    training, testing = sides(data_dir)
    combined = pd.concat([training, testing], ignore_index=True)
    dates = pd.to_datetime(combined.date).dt
    dummies = [
        pd.get_dummies(column, dummy_na=True)
        for column in (combined.warehouse, dates.weekday, dates.month)
    ]
    design = np.column_stack(
        [(to_epoch_days(combined.date) - 16_000) / 1000, *dummies]
    ).astype(float)
    expected = (
        design[len(training) :]
        @ np.linalg.lstsq(design[: len(training)], training.daily_demand)[0]
    )
    expected[~testing.warehouse.isin(training.warehouse)] = np.nan
    np.testing.assert_allclose(
        to_pandas(
            warehouse_models.glm_forecast(spark, data_dir), *KEY_COLUMNS
        ).prediction,
        expected,
        atol=1e-5,
    )


@parametrize_data_dirs
def test_elastic_net_matches_coordinate_descent(spark, data_dir):
    training, _ = sides(data_dir)
    means = training.groupby("warehouse", dropna=False).daily_demand.transform("mean")
    training, y = (
        training[means > 0],
        (training.daily_demand / means)[means > 0].to_numpy(),
    )
    t = to_epoch_days(training.date)
    holidays = pd.read_parquet(f"{data_dir}/holidays.parquet").holiday_date
    features = {"day_number": t, "holiday": training.date.isin(holidays).to_numpy()}
    features |= {f"wday_{level}": (t + 4) % 7 + 1 == level for level in range(2, 8)}
    features |= {
        f"{fn.__name__}_{k}": fn(2 * np.pi * k * t / 365)
        for k in range(1, 6)
        for fn in (np.sin, np.cos)
    }
    x = np.column_stack(list(features.values()))
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
    gram = x.T @ x / len(y)
    xty = x.T @ y / len(y)
    coef = np.zeros(len(features))
    for j in list(range(len(coef))) * 500:
        rho = xty[j] - gram[j] @ coef + gram[j, j] * coef[j]
        coef[j] = np.sign(rho) * max(abs(rho) - 0.005, 0) / (gram[j, j] + 0.005)

    result = to_pandas(
        warehouse_models.elastic_net_coefficients(spark, data_dir)
    ).set_index("term")
    assert result.coefficient.to_dict() == pytest.approx(
        {"intercept": y.mean(), **dict(zip(features, coef))}, abs=1e-6
    )
    assert set(result.n) == {len(y)}


@parametrize_data_dirs
def test_stacking_weights_match_best_non_negative_subset_fit(spark, data_dir):
    sources = list(filed_forecasts.SOURCES)
    plans = run_reference_query(data_dir, "plan_errors").dropna(subset="observed")
    wide = plans.pivot(
        index=["sku_id", "date", "observed"], columns="plan_source", values="predicted"
    )
    wide = wide[sources].dropna()
    y = wide.index.get_level_values("observed")
    subsets = map(
        list, chain.from_iterable(combinations(sources, size) for size in range(1, 5))
    )
    fits = (
        pd.Series(np.linalg.lstsq(wide[subset], y)[0], subset).reindex(
            sources, fill_value=0
        )
        for subset in subsets
    )
    best = min(
        (weights for weights in fits if (weights >= 0).all()),
        key=lambda weights: rmse(y, wide @ weights),
    )

    result = (
        to_pandas(filed_forecasts.stacking_weights(spark, data_dir))
        .set_index("plan_source")
        .loc[sources]
    )
    np.testing.assert_allclose(result.weight, best, atol=1e-8)
    np.testing.assert_allclose(
        result.source_rmse, [rmse(y, wide[source]) for source in sources]
    )
    np.testing.assert_allclose(result.blend_rmse, rmse(y, wide @ best))
    assert set(result.n) == {len(wide)}
    assert filed_forecasts.stacking_weights(
        spark, data_dir, ["planner", "nobody"]
    ).isEmpty()


@parametrize_data_dirs
def test_approximate_quartiles(spark, data_dir):
    orders = run_reference_query(data_dir, "clean_orders_export").fillna(
        {"warehouse": "null"}
    )
    result = to_pandas(exploration.approx_quantity_fences(spark, data_dir)).fillna(
        {"warehouse": "null"}
    )
    assert result.n.sum() == len(orders)
    for row in result.itertuples():
        for estimate, p in ((row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)):
            assert_near_quantile(
                orders.order_demand[orders.warehouse == row.warehouse], estimate, p
            )
        assert row.fence_hi == row.q3 + 1.5 * (row.q3 - row.q1)


@parametrize_data_dirs
def test_approximate_error_quantiles(spark, data_dir):
    plans = run_reference_query(data_dir, "plan_errors").dropna(subset="observed")
    result = to_pandas(filed_forecasts.approx_error_quantiles(spark, data_dir))
    assert result.n.sum() == len(plans)
    for row in result.itertuples():
        for estimate, p in ((row.p50, 0.5), (row.p80, 0.8), (row.p95, 0.95)):
            assert_near_quantile(
                (plans.observed - plans.predicted).abs()[
                    plans.plan_source == row.plan_source
                ],
                estimate,
                p,
            )


@parametrize_data_dirs
def test_approximate_series_counts(spark, data_dir):
    orders = run_reference_query(data_dir, "clean_orders_export").fillna("null")
    keys = ["product_category", "year"]
    result = (
        to_pandas(exploration.approx_series_counts(spark, data_dir))
        .fillna("null")
        .set_index(keys)
        .sort_index()
    )
    assert result.n_lines.tolist() == orders.groupby(keys).size().tolist()
    for estimate, columns in ((result.n_series, []), (result.n_points, ["date"])):
        distinct = orders.drop_duplicates(
            [*keys, "warehouse", "product_code", *columns]
        )
        exact = distinct.groupby(keys).size().to_numpy()
        assert (np.abs(estimate - exact) <= np.maximum(0.05 * exact, 3)).all()
