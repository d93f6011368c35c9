"""Horizon-dependent prediction intervals, using conformal calibration on rolling-origin forecast errors."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    element_at,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    isnotnull,
    lag,
    lit,
    max_by,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zeroifnull,
    zip_with,
)

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.features.stage import Stage
from shelfcast.functions.dates import DAYS_PER_YEAR
from shelfcast.functions.periods import SECONDS_PER_DAY, Period, shift
from shelfcast.models.per_series import SeriesModel
from shelfcast.operators.columns import alias_columns, union_by_name, with_columns_once
from shelfcast.operators.histories import history
from shelfcast.operators.intervals import LEVEL, bounds, validate_level
from shelfcast.operators.ranking import RangePartitionedValues
from shelfcast.operators.splits import Split, get_time_range
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

# The length of a month-based horizon can vary by this much depending on its start date.
MONTH_SLACK = Period(days=3)


@dataclass(eq=False)
class HorizonIntervals(Stage, Estimator):
    """Forecast each daily series over ``horizon``, with conformal prediction intervals calibrated per forecast step.

    ``estimator`` can be any estimator that produces a ``SeriesModel``. It is fitted at the series' last date and every
    ``spacing`` days before it, on the ``window`` days up to and including that origin (the full history if ``window``
    is None). Origins with an empty window are skipped. Each earlier origin contributes one absolute error per step
    whose target date was observed. The half-width is the k-th smallest of those n errors, where
    k = ceil(level * (n + 1)), which is distribution-free (Vovk, Gammerman and Shafer, 2005). The bounds are null if
    there are fewer than k errors.

    The origin is an additional grouping key, so all origins are fitted in one pass. The errors (origins times steps
    per series) are then computed within each series' row and are never shuffled or stored.
    """

    estimator: Estimator
    horizon: str = "6 months"
    level: float = LEVEL
    spacing: int = 7
    window: int | None = 28

    def totals(self, panel: DataFrame) -> DataFrame:
        """Return each series' last date, its ``expected`` total over the horizon and a safety ``margin``.

        The actual total stays below ``expected + margin`` with probability ``level``. Summing daily bounds would not
        give that coverage, because independent errors cancel out while errors from a level shift do not. The margin is
        therefore the k-th smallest of the ``n_errors`` signed errors of earlier totals, or null if there are too few.
        An origin is used once its horizon has elapsed, provided at least half of those days were observed. Errors on
        missing days are imputed with the mean error of the observed days.
        """
        model, fits = self._rolling_fits(panel)
        series = self.estimator.series
        horizon_days = col("_steps")
        steps = sequence(lit(1), "_steps")

        def sum_array(values: Column) -> Column:
            return aggregate(values, lit(0.0), operator.add)

        def compute_daily_errors(origin: Column) -> Column:
            return array_compact(
                transform(steps, lambda step: _forecast_error(model, origin, step))
            )

        elapsed_origins = F.filter(
            "_fits", lambda origin: datediff("_last", origin["_origin"]) >= horizon_days
        )
        errors_by_origin = F.filter(
            transform(elapsed_origins, compute_daily_errors),
            lambda errors: 2 * size(errors) >= horizon_days,
        )
        total_columns = {
            "_errors": sort_array(
                transform(
                    errors_by_origin,
                    lambda errors: sum_array(errors) * horizon_days / size(errors),
                )
            ),
            "expected": sum_array(
                transform(steps, lambda step: _forecast(model, step))
            ),
        }
        n = size("_errors").cast("long")
        margin = get("_errors", _conformal_quantile_index(n, self.level).cast("int"))
        columns = {
            series.time: col("_last"),
            "n_errors": n,
            "expected": col("expected"),
            "margin": margin,
        }
        return with_columns_once(fits, total_columns).select(
            *series.keys, *alias_columns(columns)
        )

    def quantiles(self, panel: DataFrame, levels: Mapping[str, float]) -> DataFrame:
        """Return ``step``, ``n_errors``, ``prediction`` and each named quantile per series and forecast date.

        Demand is right-skewed, which a symmetric interval cannot capture. Each quantile is instead the prediction plus
        one of the step's signed errors, which also corrects for model bias. The error's rank is rounded away from the
        median, and the quantile is null if there are too few errors for that rank. Quantiles never cross.
        """
        series, (model, fits) = self.estimator.series, self._rolling_fits(panel)

        def summarize(step: Column, errors: Column) -> Column:
            n = size(errors).cast("long")
            prediction = _forecast(model, step)
            quantile_columns = {
                name: prediction + get(errors, _signed_quantile_index(n, level))
                for name, level in levels.items()
            }
            return struct(
                *alias_columns(
                    {
                        "step": step,
                        "n_errors": n,
                        "prediction": prediction,
                        **quantile_columns,
                    }
                )
            )

        forecast_df = fits.select(
            *series.keys,
            "_last",
            inline_outer(_summarize_errors_by_step(model, summarize, signed=True)),
        )
        time = date_add("_last", "step").alias(series.time)
        return forecast_df.select(
            *series.keys, time, "step", "n_errors", "prediction", *levels
        )

    def _fit(self, panel: DataFrame) -> HorizonModel:
        series, (model, fits) = self.estimator.series, self._rolling_fits(panel)

        def summarize(step: Column, errors: Column) -> Column:
            n = size(errors).cast("long")
            half_width = get(
                errors, _conformal_quantile_index(n, self.level).cast("int")
            )
            return struct(
                *alias_columns(
                    {
                        "n_errors": n,
                        "prediction": _forecast(model, step),
                        "half_width": half_width,
                    }
                )
            )

        step_summaries = _summarize_errors_by_step(model, summarize, signed=False)
        return HorizonModel(
            series, fits.select(*series.keys, "_last", step_summaries.alias("_ahead"))
        )

    def _rolling_fits(self, panel: DataFrame) -> tuple[SeriesModel, DataFrame]:
        """Fit all origins and return the model and one row per series with its ``_daily`` values and ``_fits``."""
        min_horizon_days = Period.of(self.horizon).shortest_seconds // SECONDS_PER_DAY
        if any(
            days is not None and days < 1
            for days in (min_horizon_days, self.spacing, self.window)
        ):
            raise ValueError(
                "the horizon, the spacing and the window must be at least a day"
            )
        series = self.estimator.series
        points = col("_points")
        first_epoch_day = points[0]["day"]
        last_date = date_from_unix_date(element_at(points, -1)["day"])
        histories = (
            panel.filter(isnotnull(series.value))
            .groupBy(*series.keys)
            .agg(history(series).alias("_points"))
        )
        histories = histories.withColumns(
            {
                "_last": last_date,
                "_steps": datediff(shift(last_date, self.horizon), last_date),
            }
        )

        model = replace(self.estimator, series=series.by("_origin", "_steps")).fit(
            self._per_origin(histories)
        )
        horizon_ends = model.fits.select(
            *model.series.keys, date_add("_origin", "_steps").alias(series.time)
        )
        aggregations = {
            "_fits": collect_list(struct("_origin", "fit")),
            "_latest": max_by("fit", "_origin"),
        }
        fits = (
            model.fits_for(horizon_ends)
            .groupBy(*series.keys)
            .agg(*alias_columns(aggregations))
        )
        actuals = histories.select(
            *series.keys,
            "_last",
            "_steps",
            *alias_columns(
                {"_first": first_epoch_day, "_daily": _to_dense_daily_array(points)}
            ),
        )
        return model, series.join(actuals, fits, "inner")

    def _per_origin(self, histories: DataFrame) -> DataFrame:
        """Explode each observation into one row per ``_origin`` whose training window contains it."""
        series = self.estimator.series
        time = date_from_unix_date("_point.day")
        age = datediff("_last", time)
        max_offset = floor(age / self.spacing)
        min_offset = (
            greatest(ceil((age - self.window + 1) / self.spacing), lit(0))
            if self.window
            else lit(0)
        )
        exploded_df = histories.withColumn("_point", explode("_points"))
        exploded_df = exploded_df.withColumn(
            "_back",
            explode(when(min_offset <= max_offset, sequence(min_offset, max_offset))),
        )
        origin = date_sub("_last", (col("_back") * self.spacing).cast("int"))
        columns = {
            "_origin": origin,
            series.time: time,
            series.value: col("_point.value"),
        }
        return exploded_df.select(*series.keys, "_steps", *alias_columns(columns))


@dataclass(eq=False)
class HorizonModel(Stage, Model):
    """Adds ``step`` (days since the series' last date), ``n_errors``, ``prediction``, ``conf_lo`` and ``conf_hi``.

    The last four are null for dates outside the horizon. All five are null for series not seen in training.
    """

    series: Series
    calibrated: DataFrame

    def forecast(self) -> DataFrame:
        """Return the prediction and interval columns for every series and date in the horizon."""
        # With a non-outer explode, the optimizer adds a filter on the array size, which would evaluate the array twice.
        forecast_df = self.calibrated.select(
            *self.series.keys,
            "_last",
            posexplode_outer("_ahead").alias("_place", "_day"),
        )
        step = col("_place") + 1
        time = date_add("_last", step).alias(self.series.time)
        return forecast_df.select(
            *self.series.keys, time, *_forecast_interval_columns(step, col("_day"))
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        step = datediff(self.series.time, "_last")
        return self.series.join(rows, self.calibrated).select(
            *rows.columns, *_forecast_interval_columns(step, get("_ahead", step - 1))
        )


@dataclass(eq=False)
class PooledHorizonIntervals(Stage, Estimator):
    """Calibrate horizon-dependent intervals for any ``estimator``, including global models that are costly to refit.

    The estimator is refitted at a few ``origins`` shared by all series, ``spacing`` apart, with the latest one
    ``horizon`` before the end of the panel. This leaves too few errors per series, so errors are pooled across series
    and ranked within horizon buckets of ``stretch`` days. Each error is scaled by its series' mean absolute change
    between consecutive values. Half of that scale is proportional to the prediction, because high-demand days have
    larger errors. Series that start after the latest origin also get bounds.
    """

    estimator: Estimator
    horizon: str = "6 months"
    level: float = LEVEL
    origins: int = 4
    spacing: str = "3 months"
    stretch: int = 7

    def placed(self, rows: DataFrame, scales: DataFrame) -> DataFrame:
        """Add the forecast ``_step``, the horizon bucket ``_stretch`` and the error ``_scale`` to predictions."""
        step = datediff(self.estimator.series.time, "_last")
        scale = (
            col("_change")
            * (1 + zeroifnull(try_divide(F.abs("prediction"), "_size")))
            / 2
        )
        columns = {
            "_step": step,
            "_stretch": ceil(step / self.stretch),
            "_scale": scale,
        }
        return self.estimator.series.join(rows, scales).withColumns(columns)

    def _fit(self, panel: DataFrame) -> PooledHorizonModel:
        if self.origins < 1 or self.stretch < 1:
            raise ValueError(
                "a calibration needs at least one origin and a stretch of at least a day"
            )
        spark = panel.sparkSession
        series = self.estimator.series
        _, last_date = get_time_range(panel, series.time)

        def compute_scaled_errors(origin_index: int) -> DataFrame:
            cutoff = shift(
                last_date,
                Period.of(self.horizon) + Period.of(self.spacing) * origin_index,
                -1,
            )
            split = Split(
                series.time,
                cutoff,
                end=shift(cutoff, Period.of(self.horizon) + MONTH_SLACK),
            )
            predictions = self.estimator.fit(split.training(panel)).transform(
                split.testing(panel)
            )
            error = try_divide(
                F.abs(col(series.value) - col("prediction")), "_scale"
            ).alias("_error")
            return (
                self.placed(
                    predictions, _compute_series_scales(split.training(panel), series)
                )
                .select("_stretch", error)
                .dropna()
            )

        def calibrate() -> DataFrame:
            counts = (
                union_by_name(
                    map_concurrently(spark, compute_scaled_errors, range(self.origins))
                )
                .groupBy("_stretch", "_error")
                .count()
            )
            ranked_errors = RangePartitionedValues(
                materialize(counts, "errors"), ["_stretch"], "_error", "count"
            )
            widths = ranked_errors.pick(
                {"_width": lambda n: _conformal_quantile_index(n, self.level)}
            )
            return materialize(widths.withColumnRenamed("total", "_errors"), "widths")

        model, widths = run_concurrently(
            spark, lambda: self.estimator.fit(panel), calibrate
        )
        return PooledHorizonModel(
            self, model, _compute_series_scales(panel, series), widths
        )


@dataclass(eq=False)
class PooledHorizonModel(Stage, Model):
    """Adds the ``HorizonModel`` columns. Bounds are null for unseen series and horizon buckets with too few errors."""

    spec: PooledHorizonIntervals
    model: Model
    scales: DataFrame
    widths: DataFrame

    def _transform(self, rows: DataFrame) -> DataFrame:
        bucketed_df = self.spec.placed(self.model.transform(rows), self.scales)
        # Safe to broadcast: the number of horizon buckets is bounded by the date range.
        bucketed_df = bucketed_df.join(broadcast(self.widths), "_stretch", "left")
        interval_fields = {
            "n_errors": col("_errors"),
            "half_width": col("_width") * col("_scale"),
        }
        return bucketed_df.select(
            *rows.columns,
            *_forecast_interval_columns(
                col("_step"), struct("prediction", *alias_columns(interval_fields))
            ),
        )


def _compute_series_scales(panel: DataFrame, series: Series) -> DataFrame:
    """Return each series' last date, plus its mean absolute value and mean absolute change over the trailing year."""
    value = col(series.value)
    last_date = F.max(series.time).over(Window.partitionBy(*series.keys))
    abs_change = F.abs(value - lag(value).over(series.in_time_order()))
    observed_df = panel.filter(value.isNotNull()).withColumns(
        {"_change": abs_change, "_age": datediff(last_date, series.time)}
    )
    mean_abs_value = avg(F.abs(value))
    aggregations = {
        "_last": F.max(series.time),
        "_size": mean_abs_value,
        "_change": coalesce(avg("_change"), mean_abs_value),
    }
    return (
        observed_df.filter(col("_age") < DAYS_PER_YEAR)
        .groupBy(*series.keys)
        .agg(*alias_columns(aggregations))
    )


def _forecast_error(model: SeriesModel, origin: Column, step: Column) -> Column:
    """Return the signed error (actual minus predicted) ``step`` days after ``origin``, for a row of rolling fits."""
    target_date = date_add(origin["_origin"], step)
    return get("_daily", unix_date(target_date) - col("_first")) - model.prediction(
        origin["fit"], target_date
    )


def _summarize_errors_by_step(
    model: SeriesModel, summarize: Callable[[Column, Column], Column], signed: bool
) -> Column:
    """Apply ``summarize`` to each step and its sorted non-null errors across origins, for a row of rolling fits.

    The history is decoded once, each origin's offset into it is computed once, and predictions are made for only one
    cycle of the model. This leaves just a lookup and a subtraction per origin and step.
    """
    cycle = lit(model.cycle) if model.cycle else col("_steps")

    def predict_cycle(fits: Column) -> Column:
        def predict_step(step: Column) -> Column:
            return transform(
                fits,
                lambda origin: model.prediction(
                    origin["fit"], date_add(origin["_origin"], step)
                ),
            )

        return transform(sequence(lit(1), cycle), predict_step)

    def summarize_steps(
        actuals: Column, offsets: Column, predictions: Column
    ) -> Column:
        def summarize_step(step: Column) -> Column:
            def compute_error(offset: Column, prediction: Column) -> Column:
                error = get(actuals, offset + step) - prediction
                return error if signed else F.abs(error)

            errors = zip_with(offsets, predictions[(step - 1) % cycle], compute_error)
            return _evaluate_once(
                [sort_array(array_compact(errors))], partial(summarize, step)
            )

        return transform(sequence(lit(1), "_steps"), summarize_step)

    # An array in a stored row is decoded on every lookup; the result of an identity transform is not.
    actuals, fits = (
        transform(name, lambda element: element) for name in ("_daily", "_fits")
    )
    offsets = transform(
        "_fits", lambda origin: unix_date(origin["_origin"]) - col("_first")
    )
    return _evaluate_once(
        [actuals, offsets, _evaluate_once([fits], predict_cycle)], summarize_steps
    )


def _evaluate_once(
    expressions: Sequence[Column], func: Callable[..., Column]
) -> Column:
    """Bind ``expressions`` to lambda variables so each is evaluated once, however often ``func`` references it."""
    if not expressions:
        return func()
    return transform(
        array(expressions[0]),
        lambda value: _evaluate_once(expressions[1:], partial(func, value)),
    )[0]


def _forecast(model: SeriesModel, step: Column) -> Column:
    return model.prediction(col("_latest"), date_add("_last", step))


def _conformal_quantile_index(n: Column, level: float) -> Column:
    """Return the zero-based index into ``n`` sorted errors that bounds a new error with probability ``level``."""
    coverage = Fraction(validate_level(level)).limit_denominator()
    return ceil((n + 1) * coverage.numerator / coverage.denominator) - 1


def _signed_quantile_index(n: Column, level: float) -> Column:
    """Like ``_conformal_quantile_index``, but count down from the largest error for levels below the median."""
    index = (
        _conformal_quantile_index(n, level)
        if validate_level(level) >= 0.5
        else n - 1 - _conformal_quantile_index(n, 1 - level)
    )
    return index.cast("int")


def _forecast_interval_columns(step: Column, step_summary: Column) -> list[Column]:
    columns = {
        "step": step,
        "n_errors": step_summary["n_errors"],
        "prediction": step_summary["prediction"],
    }
    return alias_columns(
        columns | bounds(step_summary["prediction"], step_summary["half_width"])
    )


def _to_dense_daily_array(points: Column) -> Column:
    """Convert a history to an array of values indexed by day offset, with nulls for missing days."""

    def pad_gap(point: Column, index: Column) -> Column:
        missing_days = point["day"] - get(points, index - 1)["day"] - 1
        value = array(point["value"])
        padding = array_repeat(lit(None).cast("double"), missing_days)
        return when(missing_days > 0, concat(padding, value)).otherwise(value)

    return flatten(transform(points, pad_gap))
