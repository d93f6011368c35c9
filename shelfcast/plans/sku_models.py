"""Statistical forecasting models for the inventory system's daily SKU series."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, rint, zeroifnull

from shelfcast.concurrency import map_concurrently
from shelfcast.models.additive import HarmonicRegression
from shelfcast.models.arima import AutoArima
from shelfcast.models.autoregression import AR1, PooledAutoregression
from shelfcast.models.baselines import SEASONAL_MEAN, Baseline
from shelfcast.models.conformal import HorizonIntervals
from shelfcast.models.custom import Forecaster, forecast_each_series, weekday_median
from shelfcast.models.intermittent import (
    CROSTON,
    TSB,
    AutoIntermittent,
    ByDemandPattern,
    IntermittentDemand,
    classify_demand,
    compare_rates,
)
from shelfcast.models.lagged import LAGS, LaggedRegression
from shelfcast.models.lead_time import LeadTimeDemand
from shelfcast.models.per_series import SeriesModel, fit_status
from shelfcast.models.smoothing import AutoEts, HoltWinters, score_level_weights
from shelfcast.models.table import ModelTable
from shelfcast.models.validation import backtest_per_series
from shelfcast.operators.accuracy import rank_by_slice
from shelfcast.operators.columns import alias_columns, union_by_name
from shelfcast.operators.grids import future_frame
from shelfcast.operators.intervals import (
    LEVEL,
    coverage_by,
    quantile_scores,
    with_pooled_fallback,
)
from shelfcast.plans.inputs import (
    HOLDOUT,
    HORIZON,
    SKU_UNITS,
    load_observations,
    load_sku_train_test,
    load_sku_splits,
)
from shelfcast.sources.folders import materialize
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.tables import read_table

FOUR_WEEKS = "28 days"
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def ar1_forecast(
    spark: SparkSession, data_dir: str, horizon: str = FOUR_WEEKS
) -> DataFrame:
    """Forecast each SKU with its own AR(1) model, with fallbacks for short or unstable series."""
    fit = col("fit")
    model = AR1(SKU_UNITS).fit(load_observations(spark, data_dir))
    return _steps(
        model, horizon, status=fit["status"], intercept=fit["intercept"], phi=fit["phi"]
    )


def recursive_lag_forecast(
    spark: SparkSession, data_dir: str, horizon: str = FOUR_WEEKS
) -> DataFrame:
    """Forecast all SKUs recursively with a pooled autoregression on 1-day and 7-day lags."""
    weights = col("fit.state.weights")
    model = PooledAutoregression(SKU_UNITS, lags=(1, 7)).fit(
        load_observations(spark, data_dir)
    )
    forecast = _steps(model, horizon, weight_1=weights[0], weight_7=weights[6])
    return forecast.select(
        "sku_id", "step", "date", "prediction", "weight_1", "weight_7"
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, horizon: str = FOUR_WEEKS
) -> DataFrame:
    """Forecast each SKU with Holt-Winters, using fixed smoothing parameters for level, trend and weekly seasonality."""
    return _steps(
        HoltWinters(SKU_UNITS).fit(load_observations(spark, data_dir)),
        horizon,
        status=fit_status(),
    )


def auto_arima_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Select and fit an ARIMA model for each SKU, and predict the holdout period."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    return _held_out(AutoArima(SKU_UNITS).fit(train_df), test_df, "p", "d", "q")


def auto_ets_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Select and fit an exponential smoothing model for each SKU, and predict the holdout period."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    return _held_out(
        AutoEts(SKU_UNITS).fit(train_df), test_df, "has_trend", "has_season", "alpha"
    )


def multiplicative_ets_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Like ``auto_ets_forecast``, but also consider multiplicative seasonality."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    model = AutoEts(SKU_UNITS, multiplicative=True).fit(train_df)
    return _held_out(
        model, test_df, "has_trend", "has_season", "multiplicative", "alpha"
    )


def intermittent_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    holdout: str = HOLDOUT,
    methods: Sequence[str] = (CROSTON, TSB),
) -> DataFrame:
    """Estimate each intermittent SKU's daily demand rate with each method, and report the holdout error."""
    history, (split,) = load_observations(spark, data_dir), load_sku_splits(
        spark, data_dir, holdout
    )
    train_df = split.training(history)
    test_df = split.testing(history)
    return compare_rates(
        IntermittentDemand(SKU_UNITS), train_df, test_df, history, methods
    )


def auto_intermittent_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Tune the method and smoothing parameters per SKU with intermittent training demand, and predict the holdout."""
    train_test = load_sku_train_test(spark, data_dir, holdout)
    sparse_skus = materialize(
        classify_demand(train_test[0], SKU_UNITS).filter("sparse").select("sku_id"),
        "sparse-series",
    )
    train_df, test_df = (SKU_UNITS.join(df, sparse_skus, "semi") for df in train_test)
    return _held_out(
        AutoIntermittent(SKU_UNITS).fit(train_df), test_df, "method", "alpha", "beta"
    ).drop("status")


def pattern_smoothing_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Predict the holdout period using TSB for ``sparse`` SKUs and automatic ETS for the rest."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    estimator = ByDemandPattern(
        SKU_UNITS, IntermittentDemand(SKU_UNITS, TSB), AutoEts(SKU_UNITS)
    )
    return (
        estimator.fit(materialize(train_df, "training"))
        .explain(test_df)
        .withColumnRenamed("units", "actual")
    )


def horizon_interval_forecast(
    spark: SparkSession,
    data_dir: str,
    model: Estimator | None = None,
    level: float = LEVEL,
    spacing: int = 7,
    horizon: str = HORIZON,
    window: int = 28,
) -> DataFrame:
    """Forecast each SKU with prediction intervals calibrated per horizon step.

    Calibration uses rolling origins every ``spacing`` days of the SKU's history. The ``model`` (weekday mean by
    default) is fitted on the ``window`` days up to and including each origin.
    """
    intervals = HorizonIntervals(
        model or Baseline(SKU_UNITS, SEASONAL_MEAN), horizon, level, spacing, window
    )
    return intervals.fit(load_observations(spark, data_dir)).forecast()


def horizon_interval_coverage(
    spark: SparkSession, data_dir: str, level: float = LEVEL, horizon: str = HORIZON
) -> DataFrame:
    """Calibrate prediction intervals with the latest ``horizon`` held out, and measure its coverage per week ahead."""
    train_df, test_df = load_sku_train_test(spark, data_dir, horizon)
    predictions = (
        HorizonIntervals(Baseline(SKU_UNITS, SEASONAL_MEAN), horizon, level)
        .fit(train_df)
        .transform(test_df)
    )
    return coverage_by(
        predictions,
        col("units"),
        ceil(col("step") / 7).cast("int").alias("weeks_ahead"),
    )


def horizon_quantile_forecast(
    spark: SparkSession,
    data_dir: str,
    levels: Mapping[str, float] = QUANTILES,
    horizon: str = HORIZON,
    model: Estimator | None = None,
    window: int = 28,
) -> DataFrame:
    """Forecast demand quantiles per SKU and horizon step, reflecting the skew of each SKU's past errors."""
    intervals = HorizonIntervals(
        model or Baseline(SKU_UNITS, SEASONAL_MEAN), horizon, window=window
    )
    return intervals.quantiles(load_observations(spark, data_dir), levels)


def horizon_quantile_scores(
    spark: SparkSession,
    data_dir: str,
    levels: Mapping[str, float] = QUANTILES,
    horizon: str = HORIZON,
    model: Estimator | None = None,
    window: int = 28,
) -> DataFrame:
    """Hold out the latest ``horizon`` and score quantile forecasts on it, per week ahead and quantile level."""
    train_df, test_df = load_sku_train_test(spark, data_dir, horizon)
    intervals = HorizonIntervals(
        model or Baseline(SKU_UNITS, SEASONAL_MEAN), horizon, window=window
    )
    predictions = intervals.quantiles(train_df, levels).join(
        test_df, list(SKU_UNITS.point)
    )
    return quantile_scores(
        predictions,
        col("units"),
        levels,
        ceil(col("step") / 7).cast("int").alias("weeks_ahead"),
    )


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    lead_time: str = "14 days",
    service_level: float = LEVEL,
    model: Estimator | None = None,
    window: int = 28,
) -> DataFrame:
    """Compute each SKU's reorder point, which covers ``lead_time`` demand with probability ``service_level``.

    The reorder point is expected demand plus safety stock. Expected demand comes from the ``model`` (weekday mean by
    default) fitted on the last ``window`` days, and safety stock from the SKU's errors over past lead times. SKUs whose
    history is too short or has too many gaps get no reorder point.
    """
    model = model or Baseline(SKU_UNITS, SEASONAL_MEAN)
    totals = HorizonIntervals(model, lead_time, service_level, window=window).totals(
        load_observations(spark, data_dir)
    )
    totals = totals.withColumn("reorder_point", col("expected") + col("margin"))
    return totals.withColumnRenamed("margin", "safety_stock")


def sparse_stock_levels(
    spark: SparkSession,
    data_dir: str,
    lead_days: int = 14,
    service_level: float = LEVEL,
    unit: float = 0.25,
) -> DataFrame:
    """Compute each intermittent SKU's stock level for ``lead_days`` from its demand clustering and variability.

    Unlike ``reorder_points``, this needs no past lead times for calibration, so new SKUs also get a stock level.
    """
    history = load_observations(spark, data_dir)
    sparse_skus = classify_demand(history, SKU_UNITS).filter("sparse").select("sku_id")
    demand_model = LeadTimeDemand(SKU_UNITS, lead_days, service_level, unit=unit)
    return demand_model.stock_levels(SKU_UNITS.join(history, sparse_skus, "semi"))


def tune_smoothing_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the smoothing parameter alpha from 10% to 90% for each SKU, selecting by one-step-ahead error."""
    alphas = [pct / 100 for pct in range(10, 100, 10)]
    scores = score_level_weights(load_observations(spark, data_dir), SKU_UNITS, alphas)
    alpha_pct = rint(col("alpha") * 100).cast("int").alias("alpha_pct")
    return scores.select("sku_id", alpha_pct, "mse", "next_forecast", "chosen")


def harmonic_regression_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Fit trend, day-of-week, yearly seasonality and holiday effects for each SKU, and predict the holdout period."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    model = HarmonicRegression(SKU_UNITS, read_table(spark, data_dir, "holidays")).fit(
        train_df
    )
    extra_cols = {"n_train": zeroifnull("fit.n"), "actual": col("units")}
    return model.explain(test_df).select(
        "sku_id", "date", *alias_columns(extra_cols), "prediction"
    )


def global_lag_forecast(
    spark: SparkSession, data_dir: str, days: int = 28, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Train a global model across all SKUs on lags of at least ``days``, and predict the last ``days``."""
    estimator = LaggedRegression(SKU_UNITS, days, lags)
    train_df, test_df = load_sku_train_test(spark, data_dir, f"{days} days")
    return (
        estimator.fit(train_df).transform(test_df).withColumnRenamed("units", "actual")
    )


def custom_series_model(
    spark: SparkSession,
    data_dir: str,
    forecaster: Forecaster = weekday_median,
    horizon: str = FOUR_WEEKS,
) -> DataFrame:
    """Apply a user-defined ``forecaster`` to each SKU, reporting per-SKU failures without failing the job."""
    return forecast_each_series(
        load_observations(spark, data_dir, keep_empty=True),
        SKU_UNITS,
        forecaster,
        horizon,
    )


def sku_model_backtest(
    spark: SparkSession, data_dir: str, slices: int = 2, assess: str = "3 months"
) -> DataFrame:
    """Backtest and rank the weekday mean, ETS, ARIMA and harmonic regression, refitting at each rolling origin."""
    splits = load_sku_splits(spark, data_dir, assess, slices)
    families = _build_model_families(spark, data_dir)

    def backtest_family(name: str) -> DataFrame:
        return backtest_per_series(families[name], history, splits).withColumn(
            "model_desc", lit(name)
        )

    with _cache_observations(spark, data_dir) as history:
        predictions = union_by_name(map_concurrently(spark, backtest_family, families))
        return materialize(rank_by_slice(predictions, SKU_UNITS, "model_desc"), "ranks")


def sku_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: str = HORIZON,
    horizon: str = HORIZON,
) -> DataFrame:
    """Forecast each SKU with its best model family on the holdout, refitted on its full history.

    Writes ``accuracy`` per family and SKU, and ``forecast`` with prediction intervals from each SKU's holdout errors.
    SKUs that start after the cutoff or end before it have no holdout errors. They fall back to the weekday mean, with
    intervals from the pooled errors of all SKUs, scaled to their demand. ``status`` indicates which case applies.
    """
    publisher, (split,) = Outputs(spark, output), load_sku_splits(
        spark, data_dir, holdout
    )
    with _cache_observations(spark, data_dir) as history:
        models = ModelTable.fit(
            split.training(history), SKU_UNITS, _build_model_families(spark, data_dir)
        )
        models = models.calibrate(split.testing(history)).choose_per_series()
        publisher.table("accuracy", models.accuracy(per_series=True))
        future_df = future_frame(history, SKU_UNITS, horizon, "1 day").drop("step_no")
        forecast = (
            models.refit(history).forecast(future_df, per_series=True).drop("key")
        )
        return publisher.table(
            "forecast",
            with_pooled_fallback(forecast, models.calibration, history, SKU_UNITS),
        )


@contextmanager
def _cache_observations(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Cache the observations for repeated fits. Unlike a stored table, a cache preserves partitioning by series."""
    history = load_observations(spark, data_dir).persist()
    try:
        history.count()
        yield history
    finally:
        history.unpersist()


def _build_model_families(spark: SparkSession, data_dir: str) -> dict[str, Estimator]:
    return {
        SEASONAL_MEAN: Baseline(SKU_UNITS, SEASONAL_MEAN),
        "ETS": AutoEts(SKU_UNITS),
        "ARIMA": AutoArima(SKU_UNITS),
        "HARMONIC": HarmonicRegression(
            SKU_UNITS, read_table(spark, data_dir, "holidays")
        ),
    }


def _steps(model: SeriesModel, horizon: str, **extra_cols: object) -> DataFrame:
    forecast = model.forecast(horizon).withColumnRenamed("step_no", "step")
    return forecast.select(
        "sku_id", "step", "date", *alias_columns(extra_cols), "prediction"
    )


def _held_out(model: SeriesModel, testing: DataFrame, *choices: str) -> DataFrame:
    extra_cols = {
        "status": fit_status(),
        **{name: col("fit.state")[name] for name in choices},
        "actual": col("units"),
    }
    return model.explain(testing).select(
        "sku_id", "date", *alias_columns(extra_cols), "prediction"
    )
