"""Test stock levels for intermittent demand against brute-force enumeration and holdout demand."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.models.lead_time import LeadTimeDemand
from shelfcast.plans import exploration, sku_models
from tests.support import SERIES, day, panel, rows, table, to_pandas


def reference_demand_distribution(history: dict[int, float], lead_days: int) -> Counter:
    """Return the distribution of total lead-time demand by enumerating every possible daily demand sequence."""
    size_counts = Counter(value for value in history.values() if value > 0)
    transitions = [
        (history[t] > 0, history[t + 1] > 0) for t in history if t + 1 in history
    ]

    def transition_prob(prev_units: float, units: float) -> float:
        next_states = [
            next_state
            for prev_state, next_state in transitions
            if prev_state == (prev_units > 0)
        ]
        demand_prob = (sum(next_states) + size_counts.total() / len(history)) / (
            len(next_states) + 1
        )
        return (
            demand_prob * size_counts[units] / size_counts.total()
            if units
            else 1 - demand_prob
        )

    pmf = Counter()
    for path in product([0, *size_counts], repeat=lead_days):
        pmf[sum(path)] += math.prod(
            transition_prob(*step) for step in pairwise([history[max(history)], *path])
        )
    return pmf


def compute_stock_level(model: LeadTimeDemand, history: dict[int, float]) -> dict:
    days = sorted(history)
    return model.stock_level(
        np.array(days), np.array([history[t] for t in days], float)
    )


def reference_stock_level(pmf: Counter, service_level: float) -> float:
    return min(
        stock
        for stock in pmf
        if sum(pmf[total] for total in pmf if total <= stock) >= service_level - 1e-9
    )


def history_strategy(sizes: list[float]):
    return st.dictionaries(
        st.integers(0, 25), st.sampled_from([-2, 0, 0, *sizes]), min_size=1
    )


@settings(deadline=None, derandomize=True)
@given(
    history_strategy([0.5, 1, 7]),
    st.integers(1, 4),
    st.sampled_from([0.3, 0.5, 0.9, 0.999]),
)
def test_stock_level_matches_brute_force_enumeration(history, lead_days, service_level):
    result = compute_stock_level(
        LeadTimeDemand(SERIES, lead_days, service_level, unit=0.5), history
    )
    pmf = reference_demand_distribution(history, lead_days)
    stock = reference_stock_level(pmf, service_level)
    expected = sum(total * prob for total, prob in pmf.items())
    fulfilled = sum(min(total, stock) * prob for total, prob in pmf.items())
    assert [
        result["stock"],
        result["expected"],
        result["chance_of_none"],
    ] == pytest.approx([stock, expected, pmf[0]])
    assert result["fill_rate"] == (
        pytest.approx(fulfilled / expected) if expected else None
    )


@settings(deadline=None, derandomize=True)
@given(
    history_strategy([3, 1_001, 777_777_777]),
    st.integers(1, 4),
    st.sampled_from([0.5, 0.9, 0.999]),
)
def test_discretization_overestimates_stock_by_at_most_two_percent(
    history, lead_days, service_level
):
    exact = reference_stock_level(
        reference_demand_distribution(history, lead_days), service_level
    )
    assert (
        exact
        <= compute_stock_level(
            LeadTimeDemand(SERIES, lead_days, service_level), history
        )["stock"]
        <= 1.02 * exact
    )


def test_bursty_demand_gets_more_stock_and_meets_service_level(spark):
    rng = np.random.default_rng(0)
    has_demand = np.zeros((500, 744), bool)
    for t in range(1, 744):
        has_demand[:, t] = rng.random(500) < np.where(has_demand[:, t - 1], 0.8, 0.04)
    values = has_demand * rng.geometric(0.3, has_demand.shape)
    train = values[:, :730]
    holdout = values[:, 730:].sum(axis=1)
    model = LeadTimeDemand(SERIES, window=None)
    df = panel(spark, {f"{n:03}": series for n, series in enumerate(train)})
    stock = to_pandas(model.stock_levels(df), "series").stock
    permuted_stock = [
        compute_stock_level(model, dict(enumerate(rng.permutation(series))))["stock"]
        for series in train
    ]
    assert (
        np.mean(holdout <= stock) == pytest.approx(0.95, abs=0.025)
        and np.mean(holdout <= permuted_stock) < 0.9
    )


def test_handles_edge_case_series(spark):
    values = {None: [3.0], "returns": [-1.0, 0.0], "ended": [5.0] + [0.0] * 30}
    nulls_df = table(
        spark,
        [("null", day(0), None), (None, day(9), None)],
        "series string, date date, y double",
    )
    model = LeadTimeDemand(SERIES, lead_days=2, window=30)
    single, ended, returns = rows(
        model.stock_levels(panel(spark, values).union(nulls_df))
    )
    assert single[:2] == (None, day(0)) and single[2:] == pytest.approx((1, 6, 0, 6, 1))
    assert ended[2:] == returns[2:] == (0, 0, 1, 0, None)
    assert model.stock_levels(panel(spark, {})).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"lead_days": 0}, {"service_level": 1.0}, {"window": 0}, {"unit": 0.0}]
)
def test_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        LeadTimeDemand(SERIES, **wrong)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_job_returns_stock_level_for_every_sparse_sku(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = to_pandas(sku_models.sparse_stock_levels(spark, data_dir), "sku_id")
    sparse_skus = to_pandas(
        exploration.demand_patterns(spark, data_dir).where("sparse"), "sku_id"
    )
    assert result.sku_id.tolist() == sparse_skus.sku_id.tolist()
    assert ((result.stock == 0) == (result.chance_of_none >= 0.95)).all()
    assert result.fill_rate.dropna().between(0, 1).all()
