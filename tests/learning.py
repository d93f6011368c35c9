"""Shared helpers for ML job tests: the reference SQL panel and minimum model accuracy checks."""

import numpy as np
import pandas as pd

from shelfcast.plans.definitions import load_sql_definitions
from tests.support import rmse, run_sql

KEY_COLUMNS = ["warehouse", "date"]
SQL_DEFINITIONS = load_sql_definitions()


def run_reference_query(data_dir, name):
    return run_sql(data_dir, SQL_DEFINITIONS[name]).to_pandas()


def sides(data_dir):
    split_plan = run_reference_query(data_dir, "split_plan").sort_values(KEY_COLUMNS)
    return [
        split_plan[split_plan.key == split].reset_index(drop=True)
        for split in ("training", "testing")
    ]


def to_epoch_days(dates):
    return pd.to_datetime(dates).to_numpy().astype("datetime64[D]").astype(int)


def assert_beats_baseline(data_dir, result, column="prediction"):
    """Assert that predictions cover the test set, beat the global mean and correlate with demand within warehouses."""
    train_pdf, test_pdf = sides(data_dir)
    result = result.sort_values(KEY_COLUMNS, ignore_index=True).assign(
        truth=test_pdf.daily_demand
    )
    assert (
        result[KEY_COLUMNS].equals(test_pdf[KEY_COLUMNS])
        and np.isfinite(result[column]).all()
    )
    assert rmse(result.truth, result[column]) < 0.9 * rmse(
        result.truth, train_pdf.daily_demand.mean()
    )
    eval_pdf = result[["truth", column]]
    assert (
        eval_pdf - eval_pdf.groupby(result.warehouse, dropna=False).transform("mean")
    ).corr().iloc[0, 1] > 0.1
