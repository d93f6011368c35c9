"""Apply a custom Python forecasting function to each series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    date_add,
    datediff,
    posexplode_outer,
    when,
)

from shelfcast.functions.periods import shift
from shelfcast.models.per_series import history
from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value

Forecaster = Callable[[pd.Series, pd.DatetimeIndex], np.ndarray]

OUTCOME_TYPE = pa.struct([("path", pa.list_(pa.float64())), ("error", pa.string())])


def forecast_each_series(
    panel: DataFrame, series: Series, forecaster: Forecaster, horizon: str
) -> DataFrame:
    """Forecast each daily series with ``forecaster(history, days)`` over the ``horizon`` after its last observation.

    ``history`` holds the series' values indexed by date, without gap filling. The forecaster must return one finite
    number per day. The result has ``status``, ``error``, ``n_obs``, ``step_no``, the time column and ``prediction``.
    A series gets a single row without a forecast if it has no values (``no_data``), or if the forecaster raises or
    returns invalid output (``failed``). Other series are not affected.
    """
    register_pickle_by_value()

    @arrow_udf("path array<double>, error string")
    def run_batch(histories: pa.Array, lengths: pa.Array) -> pa.Array:
        results = [
            _try_forecast(forecaster, points.values, length)
            for points, length in zip(histories, lengths.to_pylist())
        ]
        return pa.array(results, OUTCOME_TYPE)

    last_date = F.max(when(col(series.value).isNotNull(), col(series.time)))
    aggregations = (
        count(series.value).alias("n_obs"),
        last_date.alias("_last"),
        history(series).alias("_history"),
    )
    histories = panel.groupBy(*series.keys).agg(*aggregations)
    horizon_days = datediff(shift(col("_last"), horizon), "_last")
    results_df = histories.select(
        *series.keys,
        "n_obs",
        "_last",
        run_batch("_history", horizon_days).alias("_outcome"),
    )

    error = col("_outcome.error")
    status = (
        when(col("n_obs") == 0, "no_data")
        .when(error.isNotNull(), "failed")
        .otherwise("fitted")
    )
    predictions = posexplode_outer("_outcome.path").alias("_place", "prediction")
    forecast_df = results_df.select(
        *series.keys,
        status.alias("status"),
        error.alias("error"),
        "n_obs",
        "_last",
        predictions,
    )
    step = col("_place") + 1
    forecast_date = date_add("_last", step).alias(series.time)
    return forecast_df.select(
        *series.keys,
        "status",
        "error",
        "n_obs",
        step.alias("step_no"),
        forecast_date,
        "prediction",
    )


def weekday_median(
    values: pd.Series, days: pd.DatetimeIndex, weeks: int = 8
) -> np.ndarray:
    """Forecast the median of each weekday over the series' last ``weeks`` weeks, which is robust to outliers.

    Weekdays with no observations in that window fall back to the median of the whole window.
    """
    recent = values[values.index > values.index[-1] - pd.Timedelta(weeks=weeks)]
    weekdays = recent.index.dayofweek.to_numpy()
    recent_values = recent.to_numpy()
    medians = [
        np.median(
            recent_values[weekdays == weekday] if weekday in weekdays else recent_values
        )
        for weekday in range(7)
    ]
    return np.array(medians)[days.dayofweek]


def _try_forecast(
    forecaster: Forecaster, points: pa.StructArray, length: int | None
) -> dict:
    if not len(points):
        return {}
    dates = points.field("day").to_numpy().astype("datetime64[D]")
    try:
        values = pd.Series(
            points.field("value").to_numpy(), pd.DatetimeIndex(dates), copy=True
        )
        predictions = np.asarray(
            forecaster(values, pd.DatetimeIndex(dates[-1] + np.arange(1, length + 1))),
            dtype=float,
        )
        if predictions.shape != (length,) or not np.isfinite(predictions).all():
            raise ValueError(f"the model must return {length} finite numbers")
    except Exception as error:
        return {"error": f"{type(error).__name__}: {error}"}
    return {"path": predictions}
