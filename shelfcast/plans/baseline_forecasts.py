"""Jobs that generate and evaluate baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from shelfcast.functions.errors import error_metrics
from shelfcast.functions.labels import recode
from shelfcast.models.automl import AutoML
from shelfcast.models.baselines import (
    LINEAR_TREND,
    SEASONAL_MEAN,
    Baseline,
    select_best_baselines,
    same_month_forecast,
    same_slot_forecast,
)
from shelfcast.models.table import ModelTable, with_legend, with_residuals
from shelfcast.models.validation import backtest_baselines, predict_out_of_fold
from shelfcast.operators.accuracy import (
    rank_by_slice,
    series_accuracy,
    verdict_report,
    with_verdicts,
)
from shelfcast.operators.columns import alias_columns, explode_variants, union_by_name
from shelfcast.operators.ensembles import average_columns
from shelfcast.operators.grids import future_frame
from shelfcast.operators.intervals import (
    LEVEL,
    coverage,
    normal_half_widths,
    quantile_half_widths,
)
from shelfcast.plans.inputs import (
    HOLDOUT,
    HORIZON,
    SKU_UNITS,
    WAREHOUSE_DEMAND,
    WAREHOUSE_EVENTS,
    WAREHOUSE_LABELS,
    load_events,
    load_clean_orders,
    load_observations,
    load_panel_train_test,
    load_sku_train_test,
    load_sku_splits,
    load_split_panel,
)
from shelfcast.series import Series
from shelfcast.sources.folders import materialize
from shelfcast.sources.outputs import Outputs

# Legend labels for single-model charts.
LEGEND_LABELS = {"ACTUAL": "Actual Value", "1_MODEL": "Model Value"}


def baseline_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test days on which each warehouse's weekday mean is within 5% of actual demand."""
    train_df, test_df = load_panel_train_test(spark, data_dir)
    model = Baseline(WAREHOUSE_DEMAND).fit(train_df)
    scored_df = model.explain(test_df).withColumns(
        {"observed": col("daily_demand"), "predicted": model.weekday_mean}
    )
    return verdict_report(with_verdicts(scored_df), WAREHOUSE_DEMAND).drop("caption")


def kfold_cv(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Predict each training day from its warehouse's out-of-fold weekday mean, assigning folds round-robin by day."""
    train_df, _ = load_panel_train_test(spark, data_dir)
    fold = pmod(WAREHOUSE_DEMAND.day, lit(folds))
    predictions_df = predict_out_of_fold(
        Baseline(WAREHOUSE_DEMAND, SEASONAL_MEAN), train_df, fold, folds
    )
    scored_df = with_residuals(predictions_df, WAREHOUSE_DEMAND)
    return scored_df.select(
        "warehouse", "date", "fold", "actual", "prediction", "residual"
    )


def calibrate_models(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Return actuals, predictions and residuals for the three baselines on each SKU's test set."""
    calibration_df = _calibrate_baselines(
        *load_sku_train_test(spark, data_dir, holdout)
    )
    return calibration_df.select(
        "model_id", "model_desc", "sku_id", "date", "actual", "prediction", "residual"
    )


def accuracy_metrics(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Compute test metrics per baseline and SKU: MSE, RMSE, MAE, MAPE, sMAPE, MASE and R-squared."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    metrics_df = series_accuracy(
        _calibrate_baselines(train_df, test_df), train_df, SKU_UNITS
    )
    return metrics_df.select(
        "model_id", "sku_id", "n", "mse", "rmse", "mae", "mape", "smape", "mase", "r2"
    )


def backtest(
    spark: SparkSession, data_dir: str, slices: int = 4, assess: str = "6 months"
) -> DataFrame:
    """Refit and rank the baselines on rolling-origin splits to check whether the ranking is stable over time."""
    splits = load_sku_splits(spark, data_dir, assess, slices)
    predictions_df = backtest_baselines(
        load_observations(spark, data_dir), SKU_UNITS, splits
    )
    return rank_by_slice(predictions_df, SKU_UNITS, "model_id")


def ensemble_accuracy(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Compare the test errors of the three baselines and their mean and median ensembles for each SKU."""
    train_df, test_df = load_sku_train_test(spark, data_dir, holdout)
    model = Baseline(SKU_UNITS).fit(train_df)
    averages = average_columns(list(model.by_method.values()))
    candidates = {
        **model.by_method,
        "ENSEMBLE_MEAN": averages["mean"],
        "ENSEMBLE_MEDIAN": averages["median"],
    }
    exploded = explode_variants(
        {"model_desc": name, "prediction": column}
        for name, column in candidates.items()
    )
    predictions_df = model.explain(test_df).select("sku_id", "units", exploded)
    metrics = error_metrics(col("units"), col("prediction"), "n", "rmse", "mae")
    return (
        predictions_df.groupBy("sku_id", "model_desc")
        .agg(*metrics)
        .filter(col("n") > 0)
    )


def interval_coverage(
    spark: SparkSession, data_dir: str, level: float = LEVEL, assess: str = "6 months"
) -> DataFrame:
    """Calibrate the baselines' prediction intervals on one period and measure their coverage on the next.

    The ``bounds`` column identifies the interval method: normal pooled over all SKUs, normal per SKU, or pooled
    quantiles.
    """
    eval_split, calib_split = load_sku_splits(spark, data_dir, assess, slices=2)
    df = load_observations(spark, data_dir)
    residuals_df = _calibrate_baselines(
        calib_split.training(df), df.filter(col("date") > calib_split.cutoff)
    )
    residuals_df = materialize(
        residuals_df.select("model_id", "sku_id", "date", "residual"), "residuals"
    )
    calibration_df = calib_split.testing(residuals_df)
    half_widths = {
        "normal": normal_half_widths(calibration_df, ["model_id"], level),
        "normal_per_series": normal_half_widths(
            calibration_df, ["model_id", "sku_id"], level
        ),
        "quantile": quantile_half_widths(calibration_df, ["model_id"], level),
    }
    results = (
        (name, coverage(eval_split.testing(residuals_df), widths_df))
        for name, widths_df in half_widths.items()
    )
    return union_by_name(
        coverage_df.select(lit(name).alias("bounds"), "*")
        for name, coverage_df in results
    )


def forecast_chart_data(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT, search: bool = False
) -> DataFrame:
    """Return chart data with each warehouse's actuals, test forecast and per-series prediction intervals.

    The forecast uses the weekday mean, or the best AutoML model if ``search`` is set.
    """
    panel_df, split = load_split_panel(spark, data_dir, holdout)
    estimators = {
        "MODEL": (
            AutoML(WAREHOUSE_DEMAND)
            if search
            else Baseline(WAREHOUSE_DEMAND, SEASONAL_MEAN)
        )
    }
    models = ModelTable.fit(
        split.training(panel_df), WAREHOUSE_DEMAND, estimators
    ).calibrate(split.testing(panel_df))
    chart_df = with_legend(
        models.forecast(split.testing(panel_df), panel_df, per_series=True),
        LEGEND_LABELS,
    )
    facet = recode(col("warehouse"), WAREHOUSE_LABELS).alias("facet")
    return chart_df.select(
        "warehouse", facet, "legend", "date", "value", "conf_lo", "conf_hi"
    )


def refit_future_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Calibrate two baselines, refit on the full history and write actuals, forecasts and intervals to ``forecast``."""
    panel_df, split = load_split_panel(spark, data_dir, holdout)
    estimators = {
        method: Baseline(WAREHOUSE_DEMAND, method)
        for method in (SEASONAL_MEAN, LINEAR_TREND)
    }
    models = ModelTable.fit(
        split.training(panel_df), WAREHOUSE_DEMAND, estimators
    ).calibrate(split.testing(panel_df))
    future_df = future_frame(panel_df, WAREHOUSE_DEMAND, horizon, "1 day").drop(
        "step_no"
    )
    forecast_df = with_legend(models.refit(panel_df).forecast(future_df, panel_df))
    columns = (
        "legend",
        "warehouse",
        "date",
        "key",
        "model_id",
        "model_desc",
        "value",
        "conf_lo",
        "conf_hi",
    )
    return Outputs(spark, output).table("forecast", forecast_df.select(*columns))


def per_series_trend_forecast(
    spark: SparkSession, data_dir: str, horizon: str = HORIZON
) -> DataFrame:
    """Extrapolate each SKU's linear trend. SKUs without observations are reported with status ``no_data``."""
    model = (
        Baseline(SKU_UNITS, LINEAR_TREND)
        .fit(load_observations(spark, data_dir, keep_empty=True))
        .stored()
    )
    n_obs = col("fit.n")
    forecast_df = union_by_name(
        [model.forecast(horizon), model.fits.filter(n_obs == 0)]
    )
    fit_columns = {
        "status": when(n_obs == 0, "no_data")
        .when(n_obs == 1, "flat")
        .otherwise("fitted"),
        "n_obs": n_obs,
        "slope": when(n_obs == 1, 0.0).otherwise(col("fit.slope")),
    }
    return forecast_df.select(
        "sku_id", "date", *alias_columns(fit_columns), "prediction"
    )


def best_model_forecast(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT, horizon: str = HORIZON
) -> DataFrame:
    """Select each SKU's best baseline on the test set, refit it on the full history and forecast with it."""
    history_df, (split,) = load_observations(spark, data_dir), load_sku_splits(
        spark, data_dir, holdout
    )
    model = select_best_baselines(
        split.training(history_df), split.testing(history_df), history_df, SKU_UNITS
    )
    return model.forecast(horizon).select(
        "sku_id", "date", "fit.model_id", "fit.test_rmse", "prediction"
    )


def product_monthly_forecast(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Forecast monthly demand per warehouse and product from the same month in previous years."""
    series = Series(("warehouse", "product_code"), "date", "order_demand")
    forecast_df = same_month_forecast(
        load_clean_orders(spark, data_dir), series, months
    )
    return forecast_df.withColumnRenamed("date", "month_start")


def intraday_forecast(
    spark: SparkSession,
    data_dir: str,
    horizon: str = "45 minutes",
    slot: str = "15 minutes",
    days: int = 28,
) -> DataFrame:
    """Forecast each warehouse's next time slots from its mean orders at that time of day in the last ``days`` days."""
    forecast_df = same_slot_forecast(
        load_events(spark, data_dir), WAREHOUSE_EVENTS, slot, horizon, days
    )
    forecast_df = forecast_df.withColumnsRenamed(
        {"step_no": "step", "ordered_at": "slot_start"}
    )
    return forecast_df.select("warehouse", "step", "slot_start", "prediction")


def _calibrate_baselines(training: DataFrame, testing: DataFrame) -> DataFrame:
    return with_residuals(Baseline(SKU_UNITS).fit(training).compare(testing), SKU_UNITS)
