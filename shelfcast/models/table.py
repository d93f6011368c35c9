"""The life cycle of a set of models: fit, calibrate on held-out rows, refit on all history and forecast."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.errors import error_metrics
from shelfcast.functions.labels import legend, recode
from shelfcast.operators.accuracy import flag_best
from shelfcast.operators.columns import alias_columns, create_literal_df, union_by_name
from shelfcast.operators.intervals import (
    LEVEL,
    bounds,
    normal_half_widths,
    with_half_widths,
)
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

ACTUAL, PREDICTION = "actual", "prediction"

HalfWidths = Callable[[DataFrame, Sequence[str], float], DataFrame]


@dataclass(frozen=True)
class ModelEntry:
    """A fitted model, its description, and the estimator used to refit it."""

    description: str
    estimator: Estimator
    model: Model


@dataclass(frozen=True)
class ModelTable:
    """Fitted models for one panel, identified by a 1-based ``model_id``.

    After ``calibrate``, ``calibration`` holds the ``actual``, ``prediction`` and ``residual`` for every model and
    held-out row. After ``choose_per_series``, ``choices`` maps each series to its selected model.
    """

    series: Series
    entries: Sequence[ModelEntry]
    calibration: DataFrame | None = None
    choices: DataFrame | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, series: Series, estimators: Mapping[str, Estimator]
    ) -> ModelTable:
        """Concurrently fit ``estimators``, which are keyed by description."""
        models = map_concurrently(
            train_df.sparkSession,
            lambda estimator: estimator.fit(train_df),
            estimators.values(),
        )
        return cls(
            series,
            [
                ModelEntry(*item, model)
                for item, model in zip(estimators.items(), models)
            ],
        )

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return one row per model, with its ``model_id`` and ``model_desc``."""
        rows = [
            (model_id, entry.description)
            for model_id, entry in enumerate(self.entries, start=1)
        ]
        return create_literal_df(spark, rows, "model_id int, model_desc string")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return each row once per applicable model, with the ``model_id``, ``model_desc`` and ``prediction``."""
        prediction_dfs = []
        for model_id, entry in enumerate(self.entries, start=1):
            model_cols = alias_columns(
                {"model_id": model_id, "model_desc": entry.description}
            )
            scored_df = entry.model.transform(self._served_by(model_id, rows))
            prediction_dfs.append(
                scored_df.select(*model_cols, *rows.columns, "prediction")
            )
        return union_by_name(prediction_dfs)

    def calibrate(
        self, test_df: DataFrame, store: Callable[[DataFrame], DataFrame] | None = None
    ) -> ModelTable:
        """Score held-out rows once. ``store`` writes and reloads the result; the default uses the shared folder."""
        calibration_df = with_residuals(self.predict(test_df), self.series)
        return replace(
            self,
            calibration=(
                store(calibration_df)
                if store
                else materialize(calibration_df, "calibration")
            ),
        )

    def accuracy(
        self,
        metrics: Sequence[str] = ("n", "rmse", "mse", "mae"),
        per_series: bool = False,
    ) -> DataFrame:
        """Compute each model's error metrics on the calibration rows, pooled or per series."""
        if self.calibration is None:
            raise ValueError("calibrate the models before asking for their accuracy")
        groups = self.calibration.groupBy(
            "model_id", "model_desc", *(self.series.keys if per_series else ())
        )
        return groups.agg(*error_metrics(col("actual"), col("prediction"), *metrics))

    def ranking(self) -> DataFrame:
        """Return the pooled ``accuracy`` with a 1-based ``model_rank`` by RMSE, breaking ties by ``model_id``."""
        accuracy_df = self.accuracy()
        scores = sorted(
            accuracy_df.collect(),
            key=lambda row: (row.rmse is None, row.rmse, row.model_id),
        )
        ranked_rows = [(*row, rank) for rank, row in enumerate(scores, start=1)]
        return create_literal_df(
            accuracy_df.sparkSession,
            ranked_rows,
            f"{accuracy_df.schema.toDDL()}, model_rank int",
        )

    def choose_per_series(self) -> ModelTable:
        """Select the model with the lowest calibration MSE for each series. Uncalibrated series use the first model.

        Subsequent refits and predictions apply each model only to its assigned series.
        """
        scores_df = flag_best(
            self.accuracy(["mse"], per_series=True), self.series.keys, "mse", "model_id"
        )
        choices_df = scores_df.filter("chosen").select(
            *self.series.keys, col("model_id").alias("choice")
        )
        return replace(self, choices=materialize(choices_df, "choices"))

    def refit(self, history_df: DataFrame) -> ModelTable:
        """Refit the estimators on ``history_df``, keeping the calibration so later forecasts still have intervals."""

        def refit_entry(index: int) -> ModelEntry:
            entry = self.entries[index]
            return replace(
                entry, model=entry.estimator.fit(self._served_by(index + 1, history_df))
            )

        return replace(
            self,
            entries=map_concurrently(
                history_df.sparkSession, refit_entry, range(len(self.entries))
            ),
        )

    def forecast(
        self,
        rows: DataFrame,
        actuals_df: DataFrame | None = None,
        level: float = LEVEL,
        per_series: bool = False,
        half_widths: HalfWidths = normal_half_widths,
    ) -> DataFrame:
        """Union ``actuals_df`` with the models' predictions for ``rows``, distinguished by the ``key`` column.

        The columns are ``key``, the series' keys and time, ``model_id``, ``model_desc``, ``value``, ``conf_lo`` and
        ``conf_hi``, followed by any other input columns. The bounds come from the calibration, pooled per model
        unless ``per_series`` is set, and are null if the models are not calibrated.
        """
        predictions_df = self.predict(rows.drop(self.series.value)).withColumnRenamed(
            "prediction", "value"
        )
        if self.calibration is None:
            predictions_df = predictions_df.withColumn(
                "half_width", lit(None).cast("double")
            )
        else:
            keys = ["model_id", *(self.series.keys if per_series else ())]
            predictions_df = with_half_widths(
                predictions_df, half_widths(self.calibration, keys, level)
            )
        forecast_cols = {
            "key": lit(PREDICTION),
            **bounds(col("value"), col("half_width")),
        }
        forecast_df = predictions_df.withColumns(forecast_cols).drop("half_width")

        if actuals_df is not None:
            history_df = actuals_df.withColumnRenamed(self.series.value, "value")
            forecast_df = union_by_name(
                [
                    history_df.withColumns(
                        {"key": lit(ACTUAL), "model_desc": lit("ACTUAL")}
                    ),
                    forecast_df,
                ]
            )
        leading_cols = [
            "key",
            *self.series.point,
            "model_id",
            "model_desc",
            "value",
            "conf_lo",
            "conf_hi",
        ]
        return forecast_df.select(
            *leading_cols,
            *(name for name in forecast_df.columns if name not in leading_cols),
        )

    def _served_by(self, model_id: int, rows: DataFrame) -> DataFrame:
        if self.choices is None:
            return rows
        return (
            self.series.join(rows, self.choices)
            .filter(coalesce("choice", lit(1)) == model_id)
            .drop("choice")
        )


def with_residuals(predictions_df: DataFrame, series: Series) -> DataFrame:
    """Rename the series' value column to ``actual`` and add ``residual`` as ``actual - prediction``."""
    scored_df = predictions_df.withColumnRenamed(series.value, "actual")
    return scored_df.withColumn("residual", col("actual") - col("prediction"))


def filter_predictions(forecast_df: DataFrame) -> DataFrame:
    """Return only the prediction rows of a forecast table."""
    return forecast_df.filter(col("key") == PREDICTION)


def with_legend(
    forecast_df: DataFrame, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Prepend a chart ``legend`` column with values like ``ACTUAL`` or ``1_GBM``, optionally remapped by ``labels``."""
    return forecast_df.select(
        recode(legend(col("model_id"), col("model_desc")), labels or {}).alias(
            "legend"
        ),
        "*",
    )
