"""Test bounds on total lead-time demand: the achieved service level and the handling of series with gaps."""

import numpy as np
import pytest

from shelfcast.models.baselines import MEAN, Baseline
from shelfcast.models.conformal import HorizonIntervals
from shelfcast.models.intermittent import IntermittentDemand
from tests.support import SERIES, day, panel, rows, to_pandas

SHAPE = 300, 714
PATTERNS = {
    "noise": (lambda rng: rng.normal(50, 5, SHAPE), Baseline(SERIES, MEAN)),
    "walk": (
        lambda rng: rng.normal(0, 1, SHAPE).cumsum(axis=1),
        Baseline(SERIES, MEAN),
    ),
    "lumpy": (
        lambda rng: (rng.random(SHAPE) < 0.15) * rng.geometric(0.1, SHAPE),
        IntermittentDemand(SERIES),
    ),
}


@pytest.mark.parametrize("pattern", PATTERNS)
def test_total_upper_bound_meets_target_service_level(spark, pattern):
    generate_values, estimator = PATTERNS[pattern]
    values = generate_values(np.random.default_rng(0))
    training = panel(
        spark, {f"{i:03}": series[:-14] for i, series in enumerate(values)}
    )
    totals = to_pandas(
        HorizonIntervals(estimator, "14 days", level=0.9).totals(training), "series"
    )
    is_covered = values[:, -14:].sum(axis=1) <= totals.expected + totals.margin
    assert is_covered.mean() == pytest.approx(0.9, abs=0.05)


def test_total_margin_is_below_summed_daily_margins_for_independent_errors(spark):
    df = panel(spark, {"noise": np.random.default_rng(1).normal(50, 5, 900)})
    intervals = HorizonIntervals(Baseline(SERIES, MEAN), "14 days")
    daily = to_pandas(intervals.fit(df).forecast())
    total = intervals.totals(df).first()
    assert total.expected == pytest.approx(daily.prediction.sum())
    assert 0 < total.margin < 0.4 * (daily.conf_hi - daily.prediction).sum()


def test_totals_rescale_for_gaps_and_short_or_sparse_histories_get_null_margin(spark):
    days = np.arange(211.0)
    values = {
        None: days,
        "gappy": np.where(days % 7 == 4, np.nan, days),
        "weekly": np.where(days % 7, np.nan, 1),
    }
    naive_intervals = HorizonIntervals(Baseline(SERIES, MEAN), "7 days", window=1)
    assert rows(naive_intervals.totals(panel(spark, values | {"new": [3]}))) == [
        (None, day(210), 30, 1470, 28),
        ("gappy", day(210), 30, 1470, 28),
        ("new", day(0), 0, 21, None),
        ("weekly", day(210), 0, 7, None),
    ]
    assert naive_intervals.totals(panel(spark, {})).isEmpty()
