"""Test forecast reconciliation against dense least squares, on irregular hierarchies and monthly warehouse demand."""

import numpy as np
import pytest

from shelfcast import Series
from shelfcast.operators.hierarchy import Hierarchy, change_variances
from shelfcast.plans import other_steps
from tests.support import SERIES, day, panel, rows, table, to_pandas

HIERARCHY = Hierarchy(Series(("region", "store", "item"), "date", "y"))
KEY_SCHEMA = "region string, store string, item string, date date"


def reconciled(spark, forecasts: dict) -> dict:
    """Reconcile a {(day, path): (prediction, variance)} mapping and return the values keyed by (day, path)."""
    data = [
        (len(path), *(*path, None, None, None)[:3], day(t), *moments)
        for (t, path), moments in forecasts.items()
    ]
    result = HIERARCHY.reconcile(
        table(
            spark, data, f"depth int, {KEY_SCHEMA}, prediction double, variance double"
        )
    )
    result_rows = rows(result, "date", "depth", "reconciled", *HIERARCHY.series.keys)
    values = {
        ((date - day(0)).days, tuple(keys[:depth])): value
        for date, depth, value, *keys in result_rows
    }
    assert len(values) == len(result_rows)
    return values


def test_matches_dense_weighted_least_squares_on_ragged_hierarchy_with_null_keys(spark):
    rng = np.random.default_rng(0)
    names = [None, "", "a", "b"]
    leaves = [
        *dict.fromkeys(
            tuple(names[i] for i in path) for path in rng.integers(4, size=(40, 3))
        ),
        ("alone",),
    ]
    nodes = list(dict.fromkeys(leaf[:depth] for leaf in leaves for depth in range(4)))
    summing_matrix = np.array(
        [[leaf[: len(node)] == node for leaf in leaves] for node in nodes], float
    )
    forecasts, expected = {}, {}
    for t in range(3):
        predictions, variances = rng.uniform(0, 100, len(nodes)), rng.lognormal(
            0, 2, len(nodes)
        )
        has_forecast = np.array(
            [node in leaves or rng.random() < 0.7 for node in nodes]
        )
        weights = has_forecast / np.sqrt(variances)
        solution = (
            summing_matrix
            @ np.linalg.lstsq(summing_matrix * weights[:, None], predictions * weights)[
                0
            ]
        )
        forecasts |= {
            (t, nodes[i]): (predictions[i], variances[i])
            for i in np.flatnonzero(has_forecast)
        }
        expected |= {(t, node): value for node, value in zip(nodes, solution)}
    assert reconciled(spark, forecasts) == pytest.approx(expected)


def test_reconciles_zero_variance_coherent_and_missing_forecasts(spark):
    paths = (), ("a",), ("b",)
    cases = [
        ([(10.0, 0.0), (1.0, 1.0), (1.0, 3.0)], [10, 3, 7]),
        ([(5.0, 9.0), (2.0, 1.0), (3.0, 4.0)], [5, 2, 3]),
        ([(9.0, 0.0), (0.0, 0.0), (0.0, 0.0)], [6, 3, 3]),
        ([(None, 1.0), (2.0, 1.0), (3.0, 4.0)], [5, 2, 3]),
        ([(4.0, 1.0), (2.0, 1.0), (50.0, None)], [3, 3, 0]),
    ]
    actual = reconciled(
        spark,
        {
            (t, path): row
            for t, (data, _) in enumerate(cases)
            for path, row in zip(paths, data)
        },
    )
    for t, (_, expected) in enumerate(cases):
        assert [actual[t, path] for path in paths] == pytest.approx(expected, abs=1e-9)
    assert reconciled(spark, {}) == {}


def test_totals_distinguish_null_keys_from_rollup_rows(spark):
    sales = table(
        spark,
        [(None, "s", "x", day(0), 1.0), ("r", "s", None, day(0), 2.0)],
        f"{KEY_SCHEMA}, y double",
    )
    totals = rows(HIERARCHY.totals(sales), "depth", "region", "y")
    assert totals == [
        (0, None, 3),
        *((depth, *row) for depth in (1, 2, 3) for row in ((None, 1), ("r", 2))),
    ]


def test_change_variances(spark):
    assert rows(change_variances(panel(spark, {"a": [1, 4, 2], "b": [3]}), SERIES)) == [
        ("a", 14 / 3),
        ("b", 9),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_reconciles_incoherent_base_forecasts(spark, request, folder):
    result = to_pandas(
        other_steps.reconciled_monthly_forecast(spark, request.getfixturevalue(folder))
    )
    assert (
        result.reconciled.notna().all()
        and result[result.side == "future"].month_start.nunique() == 6
    )
    for depth, keys in enumerate([["month_start"], ["month_start", "warehouse"]]):
        parents, children = (
            result[result.depth == level]
            .groupby(keys, dropna=False)
            .sum(numeric_only=True)
            for level in (depth, depth + 1)
        )
        np.testing.assert_allclose(
            parents[["actual", "reconciled"]],
            children[["actual", "reconciled"]],
            1e-9,
            1e-6,
        )
        assert not np.allclose(parents.prediction, children.prediction)
