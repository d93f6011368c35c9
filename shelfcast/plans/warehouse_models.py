"""Daily demand models that cover all warehouses and are evaluated on the holdout year."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    dayofweek,
    greatest,
    lit,
    try_divide,
    unix_date,
)

from shelfcast.concurrency import map_concurrently
from shelfcast.features.encoders import TargetEncoder
from shelfcast.features.steps import build_calendar_steps, build_seasonal_steps
from shelfcast.functions.dates import WEEKDAYS, fourier_terms, indicators
from shelfcast.models.additive import BoostedAdditive
from shelfcast.models.arima import AutoArima
from shelfcast.models.automl import AutoML, stack_candidates
from shelfcast.models.baselines import Baseline, ColdStart
from shelfcast.models.blending import StackedEnsemble
from shelfcast.models.changepoints import PiecewiseTrend
from shelfcast.models.conformal import PooledHorizonIntervals
from shelfcast.models.linear import FixedEffects, fit_elastic_net
from shelfcast.models.log_link import LogLinkRegression
from shelfcast.models.per_series import WEEK, fit_status
from shelfcast.models.regressors import boosted_trees, random_forest
from shelfcast.models.seasonal_arima import ORDER_NAMES, SeasonalArima
from shelfcast.models.table import ModelTable
from shelfcast.models.validation import tune
from shelfcast.models.workflow import Workflow, WorkflowModel
from shelfcast.operators.accuracy import join_observed
from shelfcast.operators.columns import alias_columns, create_literal_df, union_by_name
from shelfcast.operators.grids import extend, future_frame
from shelfcast.operators.holidays import flag_holidays
from shelfcast.operators.intervals import LEVEL
from shelfcast.operators.orders import build_daily_panel
from shelfcast.operators.splits import TESTING, rolling_origins, time_split
from shelfcast.plans.inputs import (
    HOLDOUT,
    HORIZON,
    WAREHOUSE_DEMAND,
    load_clean_orders,
    load_panel_train_test,
    load_split_panel,
    load_stored_panel,
)
from shelfcast.series import Series
from shelfcast.sources.folders import materialize
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.tables import read_table

# Issue dates of the archived forecasts.
ISSUE_DAYS = ("2016-03-31", "2016-06-30", "2016-09-30", "2016-12-31")


def glm_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one linear model with warehouse, trend, weekday and month effects, and predict the holdout year."""
    train_df, test_df = load_panel_train_test(spark, data_dir)
    return (
        FixedEffects(WAREHOUSE_DEMAND)
        .fit(train_df)
        .transform(test_df)
        .withColumnRenamed("daily_demand", "actual")
    )


def poisson_glm_forecast(
    spark: SparkSession, data_dir: str, power: float = 1.0
) -> DataFrame:
    """Predict the holdout year with one log-link GLM of warehouse, trend, weekday, month and holiday effects."""
    train_df, test_df = load_panel_train_test(spark, data_dir)
    model = LogLinkRegression(
        WAREHOUSE_DEMAND, read_table(spark, data_dir, "holidays"), power=power
    ).fit(train_df)
    return model.transform(test_df).withColumnRenamed("daily_demand", "actual")


def seasonal_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    season: int = WEEK,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Select a seasonal ARIMA model per warehouse, predict the holdout period, then refit on all data and forecast."""
    series, (panel, split) = WAREHOUSE_DEMAND, load_split_panel(
        spark, data_dir, holdout
    )
    train_model, full_model = map_concurrently(
        spark, SeasonalArima(series, season).fit, [split.training(panel), panel]
    )
    predictions = {
        TESTING: train_model.explain(split.testing(panel)),
        "future": full_model.forecast(horizon),
    }
    df = union_by_name(
        side_df.withColumn("side", lit(side)) for side, side_df in predictions.items()
    )
    fit_cols = {
        "status": fit_status(),
        **{name: col("fit.state")[name] for name in ORDER_NAMES},
    }
    return df.select(
        *series.point,
        "side",
        *alias_columns(fit_cols),
        col(series.value).alias("actual"),
        "prediction",
    )


def seasonal_arima_intervals(
    spark: SparkSession,
    data_dir: str,
    season: int = WEEK,
    level: float = LEVEL,
    horizon: str = HORIZON,
) -> DataFrame:
    """Forecast each warehouse with seasonal ARIMA, deriving prediction intervals from its fitted coefficients."""
    series = WAREHOUSE_DEMAND
    panel = load_stored_panel(spark, data_dir)
    future_df = future_frame(panel, series, horizon, "1 day").drop("step_no")
    return SeasonalArima(series, season).fit(panel).bounded(future_df, level)


def warehouse_interval_forecast(
    spark: SparkSession,
    data_dir: str,
    model: Estimator | None = None,
    level: float = LEVEL,
    horizon: str = HORIZON,
) -> DataFrame:
    """Forecast each warehouse with prediction intervals per horizon week, from four pooled quarterly backtests.

    ``model`` can be any estimator and defaults to the Poisson GLM.
    """
    series = WAREHOUSE_DEMAND
    panel = load_stored_panel(spark, data_dir)
    model = model or LogLinkRegression(series, read_table(spark, data_dir, "holidays"))
    future_df = future_frame(panel, series, horizon, "1 day").drop("step_no")
    return PooledHorizonIntervals(model, horizon, level).fit(panel).transform(future_df)


def elastic_net_coefficients(
    spark: SparkSession, data_dir: str, l1: float = 0.005, l2: float = 0.0025
) -> DataFrame:
    """Fit an elastic net on demand normalized by warehouse mean, to show which calendar features are selected."""
    train_df, _ = load_panel_train_test(spark, data_dir)
    date, mean = col("date"), col("prediction")
    weekdays = indicators("wday", dayofweek(date), WEEKDAYS[1:])
    predictors = {"day_number": unix_date(date), **weekdays, **fourier_terms(date)}
    df = Baseline(WAREHOUSE_DEMAND).fit(train_df).transform(train_df).filter(mean > 0)
    df = flag_holidays(df, "date", read_table(spark, data_dir, "holidays"))
    df = df.withColumns(
        {"relative_demand": try_divide("daily_demand", mean), **predictors}
    )
    return fit_elastic_net(df, "relative_demand", [*predictors, "holiday"], l1, l2)


def gbm_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees, save them with their feature steps as ``model``, and predict the holdout year."""
    return _save_and_predict(
        spark, data_dir, output, Workflow(WAREHOUSE_DEMAND, boosted_trees())
    )


def random_forest_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a 500-tree forest on calendar and yearly Fourier features, save ``model``, and predict the holdout year."""
    return _save_and_predict(spark, data_dir, output, _build_seasonal_forest())


def boosted_additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout year as the sum of warehouse trend, yearly seasonality, holidays and a tree correction."""
    train_df, test_df = load_panel_train_test(spark, data_dir)
    model = BoostedAdditive(
        WAREHOUSE_DEMAND, read_table(spark, data_dir, "holidays")
    ).fit(train_df)
    return model.explain(test_df).withColumnRenamed("daily_demand", "actual")


def changepoint_additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``boosted_additive_forecast``, but the trend's slope and level shift at each warehouse's changepoints."""
    series, (train_df, test_df) = WAREHOUSE_DEMAND, load_panel_train_test(
        spark, data_dir
    )
    estimator = BoostedAdditive(
        series,
        read_table(spark, data_dir, "holidays"),
        segmentation=PiecewiseTrend(series),
    )
    return (
        estimator.fit(train_df)
        .explain(test_df)
        .withColumnRenamed("daily_demand", "actual")
    )


def stacked_ensemble(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the holdout year with four base models and two stacked ensembles, and write ``stack_weights``."""
    candidates = stack_candidates()
    train_df, test_df = load_panel_train_test(spark, data_dir)
    model = StackedEnsemble(
        AutoML(WAREHOUSE_DEMAND, len(candidates), candidates=candidates)
    ).fit(train_df)
    Outputs(spark, output).table("stack_weights", model.weights(spark))
    model_names = [*(candidate.name for candidate in candidates), *model.stacks]
    return model.explain(test_df).select(
        "warehouse", "date", col("daily_demand").alias("actual"), *model_names
    )


def tune_gbm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search four GBM configurations on the two six-month folds before the holdout year."""
    param_grid = list(product((3, 5), (10, 30)))
    panel = load_stored_panel(spark, data_dir)
    splits = rolling_origins(panel, "date", "6 months", slices=2, reserve=HOLDOUT)
    scores_df = tune(
        panel,
        WAREHOUSE_DEMAND,
        [boosted_trees(n_trees, depth) for depth, n_trees in param_grid],
        splits,
    )
    param_rows = [(index, *params) for index, params in enumerate(param_grid)]
    params_df = create_literal_df(
        spark, param_rows, "setting int, max_depth int, n_trees int"
    )
    return params_df.join(scores_df, "setting").drop("setting")


def model_family_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare AutoML, ARIMA, a random forest and a boosted additive model on the holdout year.

    Writes ``model_table`` with each model's error metrics and rank, and returns every prediction with its model's rank.
    """
    estimators = {
        "AUTOML": AutoML(WAREHOUSE_DEMAND),
        "ARIMA": ColdStart(WAREHOUSE_DEMAND, AutoArima(WAREHOUSE_DEMAND)),
        "RANDOM_FOREST": _build_seasonal_forest(),
        "BOOSTED_ADDITIVE": BoostedAdditive(WAREHOUSE_DEMAND),
    }
    train_df, test_df = load_panel_train_test(spark, data_dir)
    models = ModelTable.fit(train_df, WAREHOUSE_DEMAND, estimators).calibrate(test_df)
    ranks_df = (
        Outputs(spark, output)
        .table("model_table", models.ranking())
        .select("model_id", "model_rank")
    )
    return models.calibration.join(ranks_df, "model_id")


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: Sequence[str] = ("warehouse", "product_category"),
) -> DataFrame:
    """Predict daily holdout demand per combination of the categorical ``columns`` with one model, saved as ``model``.

    ``unseen`` flags rows where any of these columns has a value that is absent from the training data.
    """
    series = Series(columns, "date", "daily_demand")
    panel = materialize(
        build_daily_panel(load_clean_orders(spark, data_dir), columns), "category-panel"
    )
    split = time_split(panel, "date", HOLDOUT)
    steps = [*build_calendar_steps(series), TargetEncoder(columns, series.value)]
    model = Workflow(series, boosted_trees(), steps).fit(split.training(panel))
    Outputs(spark, output).model("model", model)
    scored_df = model.steps[-1].transform(model.transform(split.testing(panel)))
    is_unseen = array_contains(array(*(f"{column}_rows" for column in columns)), 0)
    return scored_df.select(
        *series.point,
        is_unseen.alias("unseen"),
        col(series.value).alias("actual"),
        "prediction",
    )


def forecast_archive_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    issues: Sequence[str] = ISSUE_DAYS,
    horizon: str = HORIZON,
) -> DataFrame:
    """Refit on the orders known as of each issue date, archive the forecasts, and compare them with actuals.

    Each issue date adds a subfolder to ``models`` and a partition to ``archive``. Existing ones are not overwritten.
    """
    folder = Outputs(spark, output).folder
    series = WAREHOUSE_DEMAND
    known_on = greatest("date", "received_on").alias("known_on")
    totals = load_clean_orders(spark, data_dir).groupBy(*series.point, known_on)
    totals = materialize(
        totals.agg(F.sum("order_demand").alias("order_demand")), "totals"
    )

    def archive_forecast(issue_date: str) -> str:
        cutoff = lit(issue_date).cast("date")

        def write_forecast(path: str) -> None:
            train_df = materialize(
                build_daily_panel(totals.filter(col("known_on") <= cutoff)),
                "known-panel",
            )
            workflow = Workflow(series, boosted_trees())
            model_path = (folder / "models").publish_once(
                issue_date, lambda dest: workflow.fit(train_df).save(dest)
            )
            n_train, mean = train_df.agg(count("*"), avg(series.value)).first()
            meta = {
                "date": cutoff,
                "n_train": lit(n_train).cast("long"),
                "train_mean": lit(mean).cast("double"),
            }
            future_df = extend(
                train_df.select("warehouse")
                .distinct()
                .select("*", *alias_columns(meta)),
                series,
                horizon,
            )
            WorkflowModel.load(model_path).transform(
                future_df.drop("step_no")
            ).write.parquet(path)

        return (folder / "archive").publish_once(
            f"issued_on={issue_date}", write_forecast
        )

    map_concurrently(spark, archive_forecast, dict.fromkeys(issues))
    archive_df = spark.read.parquet((folder / "archive").path)
    archive_df = archive_df.select(
        col("issued_on").cast("date"), *archive_df.drop("issued_on").columns
    )
    joined_df = join_observed(archive_df, build_daily_panel(totals), series)
    return joined_df.withColumn("residual", col("observed") - col("prediction"))


def _build_seasonal_forest() -> Workflow:
    return Workflow(
        WAREHOUSE_DEMAND, random_forest(), build_seasonal_steps(WAREHOUSE_DEMAND)
    )


def _save_and_predict(
    spark: SparkSession, data_dir: str, output: str | None, estimator: Estimator
) -> DataFrame:
    train_df, test_df = load_panel_train_test(spark, data_dir)
    model = estimator.fit(train_df)
    Outputs(spark, output).model("model", model)
    return model.transform(test_df).withColumnRenamed("daily_demand", "actual")
