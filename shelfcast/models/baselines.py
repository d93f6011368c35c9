"""Baseline forecasts for benchmarking other models. They use native aggregations and need no Python workers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    dayofweek,
    element_at,
    floor,
    lit,
    months_between,
    posexplode,
    regr_avgx,
    regr_slope,
    sinh,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from shelfcast.features.stage import Stage
from shelfcast.functions.dates import MONTHS, WEEKDAYS, epoch_seconds
from shelfcast.functions.periods import Period, shift
from shelfcast.models.per_series import WEEK, SeriesModel, fit_aggregates
from shelfcast.operators.accuracy import flag_best
from shelfcast.operators.columns import alias_columns, explode_variants
from shelfcast.operators.grids import extend, resample
from shelfcast.operators.splits import get_time_range
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

MEAN = "MEAN"
SEASONAL_MEAN = "SEASONAL_MEAN"
LINEAR_TREND = "LINEAR_TREND"
METHODS = {1: MEAN, 2: SEASONAL_MEAN, 3: LINEAR_TREND}


@dataclass(eq=False)
class Baseline(Stage, Estimator):
    """Per-series estimator for the ``MEAN``, day-of-week ``SEASONAL_MEAN`` or least-squares ``LINEAR_TREND``.

    The latter two fall back to the mean where they are undefined. A single aggregation fits all three.
    """

    series: Series
    method: str = MEAN

    def _fit(self, train_df: DataFrame) -> BaselineModel:
        if self.method not in METHODS.values():
            raise ValueError(
                f"unknown baseline {self.method!r}; choose from {list(METHODS.values())}"
            )
        value = col(self.series.value)
        day = self.series.day
        weekday = col("_weekday")
        parameters = {
            "weekday_means": array(
                *(avg(when(weekday == day_of_week, value)) for day_of_week in WEEKDAYS)
            ),
            "mean_day": regr_avgx(value, day),
            "slope": regr_slope(value, day),
        }
        weekday_df = train_df.withColumn("_weekday", dayofweek(self.series.time))
        return BaselineModel(
            self.series,
            fit_aggregates(weekday_df, self.series, parameters),
            self.method,
        )


@dataclass(eq=False)
class BaselineModel(SeriesModel):
    """Fitted baselines. If ``method`` is None, each series uses the method given by its ``fit.model_id``."""

    method: str | None

    @property
    def cycle(self) -> int | None:
        return {MEAN: 1, SEASONAL_MEAN: WEEK}.get(self.method)

    @property
    def weekday_mean(self) -> Column:
        """The series' mean for the row's weekday, or null if that weekday was unseen. Requires a ``fit`` column."""
        return _weekday_mean(col("fit"), col(self.series.time))

    @property
    def by_method(self) -> dict[str, Column]:
        """Prediction expressions keyed by method. Requires a ``fit`` column."""
        return _predict_by_method(col("fit"), col(self.series.time))

    @property
    def each_method(self) -> Column:
        """Explode the ``fit`` column into one row per method, with ``model_id``, ``model_desc`` and ``prediction``."""
        predictions = self.by_method
        return explode_variants(
            {
                "model_id": model_id,
                "model_desc": method,
                "prediction": predictions[method],
            }
            for model_id, method in METHODS.items()
        )

    def compare(self, rows: DataFrame) -> DataFrame:
        """Return one prediction per input row and method, using a single join."""
        return self.series.join(rows, self.fits).select(*rows.columns, self.each_method)

    def prediction(self, fit: Column, time: Column) -> Column:
        predictions = _predict_by_method(fit, time)
        if self.method is None:
            return element_at(
                array(*(predictions[name] for name in METHODS.values())),
                fit["model_id"],
            )
        return predictions[self.method]


def _weekday_mean(fit: Column, time: Column) -> Column:
    return element_at(fit["weekday_means"], dayofweek(time))


def _predict_by_method(fit: Column, time: Column) -> dict[str, Column]:
    mean = fit["mean"]
    trend = fit["mean"] + fit["slope"] * (unix_date(time) - fit["mean_day"])
    return {
        MEAN: mean,
        SEASONAL_MEAN: coalesce(_weekday_mean(fit, time), mean),
        LINEAR_TREND: coalesce(trend, mean),
    }


def select_best_baselines(
    train_df: DataFrame, test_df: DataFrame, history_df: DataFrame, series: Series
) -> BaselineModel:
    """Select each series' baseline by its mean squared error on ``test_df``, and refit it on ``history_df``.

    The selection is stored in ``fit.model_id`` and its error in ``fit.test_rmse``. Ties go to the simpler model, and a
    series that can't be evaluated falls back to the mean.
    """
    error = col(series.value) - col("prediction")
    scores_df = Baseline(series).fit(train_df).compare(test_df)
    scores_df = scores_df.groupBy(*series.keys, "model_id").agg(
        avg(error * error).alias("mse")
    )
    best_df = flag_best(scores_df, series.keys, "mse", "model_id").filter("chosen")
    fit = (
        col("fit")
        .withField("model_id", coalesce("model_id", lit(1)))
        .withField("test_rmse", sqrt("mse"))
    )
    fits_df = series.join(Baseline(series).fit(history_df).fits, best_df).select(
        *series.keys, fit.alias("fit")
    )
    return BaselineModel(series, fits_df, None)


@dataclass(eq=False)
class ColdStart(Stage, Estimator):
    """Wrap a per-series estimator so that series unseen in training get the level of a typical series, not null."""

    series: Series
    estimator: Estimator

    def _fit(self, train_df: DataFrame) -> ColdStartModel:
        return ColdStartModel(
            self.estimator.fit(train_df), typical_level(train_df, self.series)
        )


@dataclass(eq=False)
class ColdStartModel(Stage, Model):
    """Falls back to ``level`` wherever ``model`` predicts null."""

    model: Model
    level: float

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.model.transform(rows).withColumn(
            "prediction", coalesce("prediction", lit(self.level))
        )


def typical_level(train_df: DataFrame, series: Series) -> float:
    """Average the per-series means on a log-like (asinh) scale, so that a few very large series don't dominate."""
    means_df = train_df.groupBy(*series.keys).agg(avg(series.value).alias("mean"))
    return means_df.agg(sinh(avg(asinh("mean")))).first()[0] or 0.0


def same_month_forecast(
    df: DataFrame, series: Series, horizon_months: int
) -> DataFrame:
    """Forecast monthly totals as the mean total for the same calendar month, falling back to the mean of all months.

    A series' history spans ``n_months``, from its own first month through the last month of the whole table. Missing
    months count as zero without being generated as rows, so sparse series stay cheap. The result has one row per series
    for each of the following ``horizon_months``, with the first day of the month in the time column.
    """
    time = col(series.time)
    value = col(series.value)
    totals = array(
        *(zeroifnull(F.sum(when(col("_month") == month, value))) for month in MONTHS)
    )
    agg_exprs = {
        "_first": trunc(F.min(time), "month"),
        "_last": F.max(time),
        "_total": F.sum(value),
        "_totals": totals,
    }
    history_df = (
        df.withColumn("_month", F.month(time))
        .groupBy(*series.keys)
        .agg(*alias_columns(agg_exprs))
    )
    history_df = materialize(history_df, "monthly-histories")

    last_month = trunc(get_time_range(history_df, "_last")[1], "month")
    n_months = months_between(last_month, "_first").cast("int") + 1
    origins_df = history_df.withColumns({series.time: last_month, "n_months": n_months})
    step = col("step_no")
    same_month_count = floor((col("n_months") - 1 + step) / 12) - floor((step - 1) / 12)
    seasonal_mean = try_divide(element_at("_totals", F.month(time)), same_month_count)
    prediction = coalesce(seasonal_mean, col("_total") / col("n_months")).alias(
        "prediction"
    )
    return extend(origins_df, series, f"{horizon_months} months", "1 month").select(
        *series.point, "n_months", prediction
    )


def same_slot_forecast(
    df: DataFrame, series: Series, slot: str, horizon: str, lookback_days: int
) -> DataFrame:
    """Forecast each time slot as the mean total for the same time of day over the preceding ``lookback_days``.

    The forecast starts after each series' latest slot, and empty slots count as zero. The result has the slot's start
    in the time column, ``step_no`` and ``prediction``.
    """
    slot_seconds = Period.of(slot).fixed_seconds
    day_seconds = Period(days=1).fixed_seconds
    steps = range(1, Period.of(horizon).fixed_seconds // slot_seconds + 1)
    if day_seconds % slot_seconds or not steps:
        raise ValueError(
            "a day must be a whole number of slots, and the horizon at least one"
        )
    time = col(series.time)
    slots_df = resample(df, series, slot).withColumn(
        "_last", F.max(time).over(Window.partitionBy(*series.keys))
    )
    slots_df = slots_df.withColumn(
        "_age", epoch_seconds(col("_last")) - epoch_seconds(time)
    )

    def compute_slot_mean(step: int) -> Column:
        lag_seconds = col("_age") + step * slot_seconds
        is_same_slot = (lag_seconds % day_seconds == 0) & (
            lag_seconds <= lookback_days * day_seconds
        )
        return zeroifnull(F.sum(when(is_same_slot, col(series.value)))) / lookback_days

    means_df = slots_df.groupBy(*series.keys, "_last").agg(
        array(*map(compute_slot_mean, steps)).alias("_means")
    )
    forecast_df = means_df.select(
        *series.keys, "_last", posexplode("_means").alias("_place", "prediction")
    )
    step = col("_place") + 1
    slot_start = shift(col("_last"), slot, step).alias(series.time)
    return forecast_df.select(
        *series.keys, slot_start, step.alias("step_no"), "prediction"
    )
