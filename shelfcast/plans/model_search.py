"""Automated warehouse demand forecasting: model search, holdout evaluation, refit and forecast."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from shelfcast.concurrency import run_concurrently
from shelfcast.functions.errors import error_metrics
from shelfcast.functions.labels import recode
from shelfcast.models.automl import AutoML, stack_candidates
from shelfcast.models.blending import StackedEnsemble
from shelfcast.models.racing import HalvingCandidate, SuccessiveHalving
from shelfcast.models.regressors import SEED
from shelfcast.models.table import ACTUAL, ModelEntry, ModelTable, with_legend
from shelfcast.operators.accuracy import verdict_report, with_error_trend, with_verdicts
from shelfcast.operators.columns import alias_columns, create_literal_df, union_by_name
from shelfcast.operators.grids import future_frame
from shelfcast.operators.orders import (
    ORDER_COLUMNS,
    YEARS,
    build_daily_panel,
    clean_orders,
    with_date_parts,
)
from shelfcast.operators.splits import rolling_origins, time_split
from shelfcast.plans.inputs import (
    HOLDOUT,
    HORIZON,
    WAREHOUSE_DEMAND,
    WAREHOUSE_LABELS,
    load_stored_panel,
)
from shelfcast.sources.csv_files import read_order_files
from shelfcast.sources.folders import materialize
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.tables import SCHEMAS, table_path

log = logging.getLogger(__name__)

PREVIEW_ROWS = 6


class ForecastStudy:
    """Run a model search on a stored panel and build reports for the best model.

    The search uses only the rows before the ``holdout`` period. Each method also publishes its result.
    """

    def __init__(
        self,
        panel: DataFrame,
        automl: AutoML,
        publisher: Outputs,
        holdout: str = HOLDOUT,
    ) -> None:
        self.panel = panel
        self.series = automl.series
        self.outputs = publisher
        split = time_split(panel, self.series.time, holdout)
        self.testing = split.testing(panel)
        self.search = automl.search(split.training(panel))
        best = self.search.winner
        log.info(
            "%s won with a cross-validated RMSE of %s",
            best.candidate.name,
            best.metrics.rmse,
        )

    @cached_property
    def models(self) -> ModelTable:
        """Model table containing the best model, fitted on the training set."""
        best = self.search.winner
        return ModelTable(
            self.series, [ModelEntry(best.candidate.name, best.workflow, best.model)]
        )

    def leaderboard(self) -> DataFrame:
        """Publish ``leaderboard``, the candidates ranked from best to worst."""
        return self.outputs.table("leaderboard", self.search.leaderboard)

    def save_winner(self) -> str:
        """Save the best model, fitted on the training set, as ``winner``. Load it with ``WorkflowModel.load``."""
        return self.outputs.model("winner", self.search.winner.model)

    def holdout_forecast(self) -> DataFrame:
        """Publish ``holdout_forecast`` (all actuals and holdout predictions), ``models`` and a short ``preview``."""
        preview = self._calibrated.calibration.orderBy(
            self.series.time, *self.series.keys
        ).limit(PREVIEW_ROWS)
        tables = {
            "holdout_forecast": self._calibrated.forecast(self.testing, self.panel),
            "models": self.models.listing(self.outputs.spark),
            "preview": preview.select(
                self.series.time, *self.series.keys, "prediction"
            ),
        }
        return self.outputs.tables(tables)[0]

    def accuracy_report(self) -> DataFrame:
        """Publish ``accuracy_report``, the number of holdout days per series forecast within tolerance.

        The report aggregates ``errors``, which pairs each prediction with the actual demand for its series and day.
        """
        return self.outputs.table(
            "accuracy_report", verdict_report(self._errors, self.series)
        )

    def error_trend(self, labels: Mapping[str, str]) -> DataFrame:
        """Publish ``error_trend``, the holdout percent errors with an inlier flag and their trend over time."""
        trend_df = with_error_trend(self._errors, self.series.of("pct_error"))
        label = recode(col(self.series.keys[0]), labels).alias("label")
        columns = (
            *self.series.point,
            label,
            "observed",
            "predicted",
            "pct_error",
            "inlier",
            "trend",
            "trend_se",
        )
        return self.outputs.table("error_trend", trend_df.select(*columns))

    def publish_all(self, horizon: str, labels: Mapping[str, str]) -> DataFrame:
        """Publish all reports and ``forecast``, which holds the actuals and the predictions over ``horizon``.

        The forecast uses the best model refitted on the full panel, which is saved as ``model``.
        """

        def publish_reports() -> None:
            self.accuracy_report()
            run_concurrently(
                self.outputs.spark,
                self.holdout_forecast,
                partial(self.error_trend, labels),
            )

        def refit_best_model() -> ModelTable:
            best = self.search.winner
            refitted = ModelTable.fit(
                self.panel, self.series, {best.candidate.name: best.workflow}
            )
            self.outputs.model("model", refitted.entries[0].model)
            return refitted

        *_, refitted = run_concurrently(
            self.outputs.spark, self.leaderboard, publish_reports, refit_best_model
        )
        future_df = future_frame(self.panel, self.series, horizon, "1 day").drop(
            "step_no"
        )
        calibrated = replace(refitted, calibration=self._calibrated.calibration)
        return self.outputs.table(
            "forecast", calibrated.forecast(future_df, self.panel)
        )

    @cached_property
    def _calibrated(self) -> ModelTable:
        return self.models.calibrate(
            self.testing, partial(self.outputs.table, "calibration")
        )

    @cached_property
    def _errors(self) -> DataFrame:
        value_cols = col("prediction").alias("predicted"), col("actual").alias(
            "observed"
        )
        predictions = self._calibrated.calibration.select(
            *self.series.point, *value_cols
        )
        return self.outputs.table("errors", with_verdicts(predictions))


def run_forecast(
    spark: SparkSession,
    orders: str,
    output: str | None,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
    file_format: str = "parquet",
    years: tuple[int, int] = YEARS,
    automl: AutoML | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline on the order lines at ``orders`` and return a forecast per warehouse.

    ``orders`` is the path to the Parquet order table or, with ``file_format="csv"``, a folder of incoming order files.
    Publishes ``clean_orders`` as CSV and ``daily_demand``, in addition to all ``ForecastStudy`` tables.
    """
    publisher = Outputs(spark, output)
    if file_format == "csv":
        raw_orders = materialize(read_order_files(spark, orders), "order-lines")
        publisher.table(
            "quarantine",
            raw_orders.filter(col("bad_line").isNotNull()).select(
                "source_file", "bad_line"
            ),
        )
    else:
        raw_orders = spark.read.load(orders, file_format, SCHEMAS["demand_orders"])
    valid_orders = materialize(
        clean_orders(raw_orders, years).select(*ORDER_COLUMNS), "kept-orders"
    )

    def publish_forecast() -> DataFrame:
        panel = publisher.table("daily_demand", build_daily_panel(valid_orders))
        study = ForecastStudy(
            panel, automl or AutoML(WAREHOUSE_DEMAND), publisher, holdout
        )
        return study.publish_all(horizon, WAREHOUSE_LABELS)

    return run_concurrently(
        spark,
        publish_forecast,
        lambda: publisher.csv("clean_orders", with_date_parts(valid_orders)),
    )[0]


def demand_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Run the full pipeline on the order table: clean, search, report, refit, and forecast every warehouse."""
    forecast = run_forecast(
        spark, table_path(data_dir, "demand_orders"), output, holdout, horizon
    )
    return forecast.drop("conf_lo", "conf_hi")


def automl_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_models: int = 3,
    folds: int = 5,
    exclude: Sequence[str] = (),
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate model families on the training set, rank them, and save the best model for scoring."""
    study = _create_study(
        spark,
        data_dir,
        output,
        max_models=max_models,
        folds=folds,
        exclude=exclude,
        seed=seed,
    )
    study.save_winner()
    return study.leaderboard()


def automl_holdout_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union the actuals with the best model's predictions for the holdout year, including 95% prediction intervals."""
    return _create_study(spark, data_dir, output).holdout_forecast()


def automl_accuracy_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report per warehouse how often the best model's daily forecast is within 5% of observed demand."""
    return _create_study(spark, data_dir, output).accuracy_report()


def automl_error_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a trend over time to the best model's percent errors for each warehouse, excluding outliers."""
    return _create_study(spark, data_dir, output).error_trend(WAREHOUSE_LABELS)


def automl_time_budget(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_seconds: float = 5.0,
    max_seconds_per_model: float = 3.0,
) -> DataFrame:
    """Run a time-limited search, save the best model, and return each candidate's status and runtime.

    The limits exclude feature preparation, which is reported as ``preparation_seconds``. For a candidate with status
    ``pilot_only``, the error metrics come from its pilot, a much smaller model of the same family.
    """
    study = _create_study(
        spark,
        data_dir,
        output,
        max_seconds=max_seconds,
        max_seconds_per_model=max_seconds_per_model,
    )
    study.save_winner()
    rows = [
        (name, status, study.search.seconds.get(name))
        for name, status in study.search.outcomes.items()
    ]
    status_df = create_literal_df(
        spark, rows, "model_desc string, status string, seconds double"
    )
    summary_cols = {
        "chosen": col("rank").eqNullSafe(1),
        "preparation_seconds": lit(study.search.preparation_seconds),
    }
    return status_df.join(study.leaderboard(), "model_desc", "left").withColumns(
        summary_cols
    )


def stacked_search_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Compare two stacked ensembles with their four base models and build chart data for the best model.

    Writes ``leaderboard`` and ``chart_lines``. The chart data covers the history, holdout year and forecast horizon,
    and each row includes the lowest base model MSE and the lowest ensemble MSE.
    """
    publisher = Outputs(spark, output)
    series = WAREHOUSE_DEMAND
    candidates = stack_candidates()
    panel = load_stored_panel(spark, data_dir)
    split = time_split(panel, series.time, holdout)
    result = StackedEnsemble(
        AutoML(series, len(candidates), candidates=candidates)
    ).compete(split.training(panel))
    leaderboard = publisher.table("leaderboard", result.leaderboard(spark))
    best_name = result.winner.description
    min_mse = dict(leaderboard.groupBy("is_stack").agg(F.min("mse")).collect())

    models = ModelTable(series, [result.winner]).calibrate(split.testing(panel))
    future_df = future_frame(panel, series, horizon, "1 day").drop("step_no")
    segments = {
        "holdout": models.forecast(split.testing(panel), panel),
        "future": models.refit(panel).forecast(future_df),
    }
    chart_df = union_by_name(
        df.withColumn("segment", lit(segment)) for segment, df in segments.items()
    )
    chart_df = with_legend(
        chart_df, {"ACTUAL": "Actual Value", f"1_{best_name}": "Model Value"}
    )
    segment = (
        when(col("key") == ACTUAL, ACTUAL).otherwise(col("segment")).alias("segment")
    )
    mse_cols = {
        "base_mse": lit(min_mse[False]).cast("double"),
        "stack_mse": lit(min_mse[True]).cast("double"),
    }
    columns = (
        segment,
        *series.point,
        "legend",
        "value",
        "conf_lo",
        "conf_hi",
        *alias_columns({"model_desc": best_name, **mse_cols}),
    )
    return publisher.table("chart_lines", chart_df.select(*columns))


def tuned_search_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    candidates: Sequence[HalvingCandidate] | None = None,
    first_budget: int = 5,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Tune features, hyperparameters and model family by successive halving, then evaluate, refit and forecast.

    Candidates are validated on the six months before the holdout. Writes ``leaderboard`` with each candidate's
    hyperparameters and features, the best model's ``holdout_forecast``, the ``model`` refitted on the full panel and
    its ``forecast``. Returns the rankings for every round, with the best model's ``test_rmse`` and the
    ``baseline_rmse`` from predicting the overall training mean.
    """
    publisher = Outputs(spark, output)
    series = WAREHOUSE_DEMAND
    panel = load_stored_panel(spark, data_dir)
    search = SuccessiveHalving(series, candidates, first_budget)
    split = time_split(panel, series.time, holdout)
    (validation_split,) = rolling_origins(
        panel, series.time, search.validation, slices=1, reserve=holdout
    )
    result = search.race(panel, validation_split)
    best = {result.best.entrant.family: result.winner}
    train_df = split.training(panel)
    test_df = split.testing(panel)

    calibrated, refitted, (train_mean,) = run_concurrently(
        spark,
        lambda: ModelTable.fit(train_df, series, best).calibrate(test_df),
        lambda: ModelTable.fit(panel, series, best),
        train_df.agg(avg(series.value)).first,
    )
    prediction_cols = {
        "test_rmse": col("prediction"),
        "baseline_rmse": lit(train_mean).cast("double"),
    }
    rmse_exprs = {
        name: error_metrics(col("actual"), column, "rmse")[0]
        for name, column in prediction_cols.items()
    }
    rmse_cols = (
        lit(rmse).cast("double")
        for rmse in calibrated.calibration.agg(*rmse_exprs.values()).first()
    )
    future_df = future_frame(panel, series, horizon, "1 day").drop("step_no")
    tables = {
        "leaderboard": result.leaderboard(spark).withColumns(
            dict(zip(rmse_exprs, rmse_cols))
        ),
        "holdout_forecast": calibrated.forecast(test_df, panel),
        "forecast": replace(refitted, calibration=calibrated.calibration).forecast(
            future_df, panel
        ),
    }
    save_model = partial(publisher.model, "model", refitted.entries[0].model)
    (leaderboard, *_), _ = run_concurrently(
        spark, partial(publisher.tables, tables), save_model
    )
    return leaderboard.drop("settings", "features")


def _create_study(
    spark: SparkSession, data_dir: str, output: str | None, **settings: object
) -> ForecastStudy:
    automl = AutoML(WAREHOUSE_DEMAND, **settings)
    return ForecastStudy(
        load_stored_panel(spark, data_dir), automl, Outputs(spark, output)
    )
