"""Test that per-step bounds and quantiles reuse the predictions of a periodic model."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import datediff, raise_error, when

from shelfcast.models.baselines import MEAN, SEASONAL_MEAN, Baseline, BaselineModel
from shelfcast.models.conformal import HorizonIntervals
from tests.support import SERIES, day, panel, get_query_plan, rows

RESULT_BUILDERS = {
    "bounds": lambda intervals, df: intervals.fit(df).forecast(),
    "quantiles": lambda intervals, df: intervals.quantiles(
        df, {"low": 0.25, "high": 0.75}
    ),
}


@pytest.mark.parametrize("result", RESULT_BUILDERS)
def test_earlier_origins_predict_one_week_regardless_of_horizon(
    spark, monkeypatch, result
):
    original_prediction = BaselineModel.prediction

    def predict_within_cycle(model, fit, time):
        allowed = (fit["last"] == day(199)) | (datediff(time, fit["last"]) <= 7)
        return when(allowed, original_prediction(model, fit, time)).otherwise(
            raise_error("predicted beyond the cycle")
        )

    monkeypatch.setattr(BaselineModel, "prediction", predict_within_cycle)
    intervals = HorizonIntervals(Baseline(SERIES, SEASONAL_MEAN), "40 days")
    assert (
        len(
            RESULT_BUILDERS[result](
                intervals, panel(spark, {"a": np.arange(200.0)})
            ).collect()
        )
        == 40
    )


@pytest.mark.parametrize(
    "result, method",
    [("bounds", SEASONAL_MEAN), ("quantiles", SEASONAL_MEAN), ("bounds", MEAN)],
)
def test_cycle_reuse_matches_predicting_every_step(spark, monkeypatch, result, method):
    values = np.random.default_rng(3).integers(0, 99, 200).astype(float)
    values[[5, 6, 190, *range(60, 110)]] = np.nan
    df = panel(spark, {"a": values, "short": [2.0]})
    intervals = HorizonIntervals(
        Baseline(SERIES, method), "20 days", level=0.8, spacing=3
    )
    rows_with_reuse = rows(RESULT_BUILDERS[result](intervals, df))
    monkeypatch.setattr(BaselineModel, "cycle", None)
    assert len(rows_with_reuse) == 40 and rows_with_reuse == rows(
        RESULT_BUILDERS[result](intervals, df)
    )


@pytest.mark.parametrize("result", RESULT_BUILDERS)
def test_query_plan_avoids_indexing_daily_array_per_error(spark, result):
    intervals = HorizonIntervals(Baseline(SERIES, SEASONAL_MEAN), "20 days")
    plan = get_query_plan(
        RESULT_BUILDERS[result](intervals, panel(spark, {"a": np.arange(50.0)}))
    )
    assert "transform(_daily#" in plan and not re.search(r"_daily#\d+\[", plan)


def test_only_gaps_are_padded_and_errors_stay_aligned_by_date(spark):
    df = panel(spark, {"a": [1.0, 3.0, np.nan, np.nan, 10.0, 14.0]})
    bounds = (
        HorizonIntervals(
            Baseline(SERIES, MEAN), "3 days", level=0.5, spacing=1, window=1
        )
        .fit(df)
        .forecast()
    )
    assert "THEN concat(array_repeat" in get_query_plan(bounds)
    assert rows(bounds, "step", "n_errors", "conf_hi") == [
        (1, 2, 18.0),
        (2, 0, None),
        (3, 1, 21.0),
    ]
