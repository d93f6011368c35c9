"""Tests that multi-series jobs keep partitions small and avoid reshuffling series."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.models.additive import HarmonicRegression
from shelfcast.models.validation import backtest_per_series
from shelfcast.plans import exploration, sku_models
from shelfcast.plans.inputs import (
    SKU_UNITS,
    load_observations,
    load_sku_train_test,
    load_sku_splits,
)
from shelfcast.sources.folders import materialize
from shelfcast.sources.tables import SCHEMAS, read_table, table_path
from tests.support import day, get_query_plan, rows, table

SKUS, DAYS = 60, 50


@pytest.fixture(scope="module")
def stock_dir(spark, tmp_path_factory):
    """Write equal-length series with some duplicate records and one null value, and return the directory."""
    data_dir = tmp_path_factory.mktemp("stock")
    units = np.random.default_rng(4).integers(0, 50, (SKUS, DAYS))
    records = [(sku, day(t), float(value)) for (sku, t), value in np.ndenumerate(units)]
    tables = {
        "sku_demand": [*records, *records[::30], (SKUS, day(0), None)],
        "holidays": [(day(9), "Rest")],
    }
    for name, table_rows in tables.items():
        table(spark, table_rows, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture
def ridge_plans(monkeypatch):
    """Capture the query plan of each table of ridge fits, truncated at the first cached relation."""
    plans = []

    def materialize_spy(frame, label):
        plans.append(get_query_plan(frame).split("InMemoryRelation")[0])
        return materialize(frame, label)

    monkeypatch.setattr("shelfcast.models.additive.materialize", materialize_spy)
    return plans


def test_backtest_slices_reuse_series_partitioning(spark, stock_dir, ridge_plans):
    estimator = HarmonicRegression(SKU_UNITS, read_table(spark, stock_dir, "holidays"))
    backtest_per_series(
        estimator,
        load_observations(spark, stock_dir),
        load_sku_splits(spark, stock_dir, "7 days", 2),
    )
    (plan,) = ridge_plans
    assert plan.count("Exchange hashpartitioning(sku_id") == 1


def test_backtest_shuffles_once_for_all_model_families(spark, stock_dir, ridge_plans):
    ranks = sku_models.sku_model_backtest(spark, stock_dir, assess="7 days")
    (plan,) = ridge_plans
    assert (
        "Exchange" not in plan
        and rows(ranks, "n_series", "n") == [(SKUS, 7 * SKUS)] * 8
    )
    assert not load_observations(spark, stock_dir).storageLevel.useMemory


def test_decomposition_limits_partition_size_without_changing_result(
    spark, stock_dir, monkeypatch
):
    expected = rows(exploration.seasonal_decomposition(spark, stock_dir))
    monkeypatch.setattr("shelfcast.operators.records.OBSERVATIONS_PER_TASK", 4 * DAYS)
    result = exploration.seasonal_decomposition(spark, stock_dir)
    assert (
        rows(result) == expected
        and len(expected) == SKUS * DAYS
        and largest_task(result) <= 10 * DAYS
    )


def test_forecast_run_fits_and_refits_without_reshuffling(
    spark, stock_dir, ridge_plans
):
    forecast = sku_models.sku_forecast_run(
        spark, stock_dir, holdout="7 days", horizon="3 days"
    )
    assert forecast.count() == 3 * SKUS and len(ridge_plans) == 2
    assert not any("Exchange" in plan for plan in ridge_plans)


def test_train_test_split_limits_partition_size(spark, stock_dir, monkeypatch):
    expected = [
        rows(split_df) for split_df in load_sku_train_test(spark, stock_dir, "25 days")
    ]
    monkeypatch.setattr("shelfcast.operators.records.OBSERVATIONS_PER_TASK", 4 * DAYS)
    splits = load_sku_train_test(spark, stock_dir, "25 days")
    assert [rows(split_df) for split_df in splits] == expected and max(
        map(largest_task, splits)
    ) <= 10 * 25


def largest_task(frame):
    return np.bincount(
        [row.task for row in frame.withColumn("task", spark_partition_id()).collect()]
    ).max()
