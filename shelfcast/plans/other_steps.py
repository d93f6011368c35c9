"""Model-based forecasts at non-daily frequencies. Each model is evaluated on the latest period and then refitted."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.concurrency import map_concurrently
from shelfcast.models.arima import AutoArima
from shelfcast.models.per_series import FrequencyAdapter, fit_status
from shelfcast.models.regressors import boosted_trees
from shelfcast.models.smoothing import AutoEts
from shelfcast.models.workflow import Workflow
from shelfcast.operators.columns import union_by_name
from shelfcast.operators.grids import resample_with_zero_fill, future_frame, resample
from shelfcast.operators.hierarchy import Hierarchy, change_variances
from shelfcast.operators.splits import TESTING, time_split
from shelfcast.plans.inputs import HOLDOUT, HORIZON, load_events, load_clean_orders
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

# Minimum number of time steps a series needs for model selection, regardless of the seasonal period.
MIN_STEPS = 24


def hourly_model_forecast(
    spark: SparkSession,
    data_dir: str,
    step: str = "1 hour",
    holdout: str = "1 week",
    horizon: str = "1 week",
) -> DataFrame:
    """Train one hourly demand model on warehouse, time-of-day and calendar features; evaluate, refit and forecast."""
    series = Series(("warehouse",), "hour_start", "actual")
    events = load_events(spark, data_dir).withColumnsRenamed(
        {"ordered_at": series.time, "quantity": series.value}
    )

    def fit_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        return (
            Workflow(series, boosted_trees(depth=4)).fit(train_df).transform(scoring_df)
        )

    predictions = _test_and_forecast(
        events, series, step, holdout, horizon, fit_predict
    )
    return predictions.select(*series.point, "side", "actual", "prediction")


def monthly_model_forecast(
    spark: SparkSession,
    data_dir: str,
    step: str = "1 month",
    season: int = 12,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Fit seasonal ARIMA and ETS to monthly demand per warehouse and category; evaluate, refit and forecast."""
    series = Series(("warehouse", "product_category"), "month_start", "actual")
    orders = load_clean_orders(spark, data_dir).withColumnsRenamed(
        {"date": series.time, "order_demand": series.value}
    )
    families = {"ARIMA": AutoArima, "ETS": AutoEts}

    def fit_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        def fit_predict_family(name: str) -> DataFrame:
            model = FrequencyAdapter(
                families[name](series, season=season, min_observations=MIN_STEPS), step
            ).fit(train_df)
            return (
                model.explain(scoring_df)
                .withColumns({"model_desc": lit(name), "status": fit_status()})
                .drop("fit")
            )

        return union_by_name(map_concurrently(spark, fit_predict_family, families))

    predictions = _test_and_forecast(
        orders, series, step, holdout, horizon, fit_predict
    )
    return predictions.select(
        "model_desc", *series.point, "side", "status", "actual", "prediction"
    )


def reconciled_monthly_forecast(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("warehouse", "product_category"),
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Forecast monthly demand at company, warehouse and category level, reconciled so that the levels add up.

    Each hierarchy node gets its own ETS model. Returns both the base ``prediction`` and the ``reconciled`` forecast.
    """
    series = Series(tuple(keys), "month_start", "actual")
    step = "1 month"
    hierarchy = Hierarchy(series)
    orders = load_clean_orders(spark, data_dir).withColumnsRenamed(
        {"date": series.time, "order_demand": series.value}
    )
    nodes = hierarchy.nodes
    totals = hierarchy.totals(resample(orders, series, "month"))

    def fit_predict(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
        model = FrequencyAdapter(
            AutoEts(nodes, season=12, min_observations=MIN_STEPS), step
        ).fit(train_df)
        return hierarchy.reconcile(
            nodes.join(model.transform(scoring_df), change_variances(train_df, nodes))
        )

    predictions = _test_and_forecast(totals, nodes, step, holdout, horizon, fit_predict)
    return predictions.select(
        *nodes.point, "side", "actual", "prediction", "reconciled"
    )


def _test_and_forecast(
    df: DataFrame,
    series: Series,
    step: str,
    holdout: str,
    horizon: str,
    fit_predict: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Predict the holdout from the training set and the horizon from the full history, labeling each in ``side``."""
    panel = materialize(resample_with_zero_fill(df, series, step), "panel")
    split = time_split(panel, series.time, holdout)
    future_df = future_frame(panel, series, horizon, step).drop("step_no")
    inputs_by_side = {
        TESTING: (split.training(panel), split.testing(panel)),
        "future": (panel, future_df),
    }
    predictions = map_concurrently(
        panel.sparkSession, lambda inputs: fit_predict(*inputs), inputs_by_side.values()
    )
    return union_by_name(
        side_df.withColumn("side", lit(side))
        for side, side_df in zip(inputs_by_side, predictions)
    )
