"""A global regression model trained on per-series lag and rolling-window features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    last_day,
    lit,
    struct,
    zeroifnull,
)

from shelfcast.features.stage import Stage
from shelfcast.functions.dates import fourier_terms, is_weekend
from shelfcast.models.linear import fit_regressor
from shelfcast.models.regressors import linear
from shelfcast.operators.columns import union_by_name
from shelfcast.operators.windows import DayWindows
from shelfcast.series import Series

# The same weekday four to eight weeks earlier, and a year earlier.
LAGS = (28, 35, 42, 49, 56, 364)
# Number of days at the end of a month when demand tends to peak.
MONTH_END_DAYS = 3


@dataclass(eq=False)
class LaggedRegression(Stage, Estimator):
    """Forecast up to ``horizon`` days ahead directly (non-recursively), using only values at least that old.

    The features are the ``lags``, rolling means over ``windows`` ending ``horizon`` days earlier, an expanding mean
    with the same offset, and calendar features scaled by the series' level. Missing features are imputed with that
    level, which is the mean of the widest window.
    """

    series: Series
    horizon: int = 28
    lags: Sequence[int] = LAGS
    windows: Sequence[int] = (7, 28)
    regressor: Estimator = field(default_factory=linear)

    def __post_init__(self) -> None:
        super().__post_init__()
        invalid_lags = [lag for lag in self.lags if lag < self.horizon]
        if invalid_lags:
            raise ValueError(
                f"lags {invalid_lags} are not known {self.horizon} days ahead"
            )

    def with_predictors(self, panel: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the panel with ``_level`` and the feature columns added, along with the feature names."""
        windows = DayWindows(self.series)
        time = col(self.series.time)
        means = windows.trailing(
            sorted(self.windows, reverse=True), ["mean"], age=self.horizon
        )
        means["mean_all"] = windows.expanding_mean(self.horizon)
        history_features = {**means, **windows.lags(self.lags)}
        features_df = windows.add(panel, history_features).withColumn(
            "_level", coalesce(*means)
        )

        level = zeroifnull("_level")
        calendar_features = {
            "weekend": is_weekend(time).cast("int"),
            "month_end": (datediff(last_day(time), time) < MONTH_END_DAYS).cast("int"),
            **fourier_terms(time, pairs=1),
        }
        features = {name: coalesce(name, level) for name in history_features}
        features |= {name: column * level for name, column in calendar_features.items()}
        return features_df.withColumns(features), list(features)

    def _fit(self, training_df: DataFrame) -> LaggedModel:
        value = col(self.series.value)
        observed_df = training_df.select(*self.series.point, value).filter(
            value.isNotNull()
        )
        features_df, feature_names = self.with_predictors(observed_df)
        # Errors scale with the level, so weight rows to keep high-volume series from dominating the fit. Rows with
        # no history carry no information about the lags and get a near-zero weight.
        weight = coalesce(1 / (1 + F.abs("_level")), lit(1e-9))
        features_df = features_df.withColumns({"label": value, "weight": weight})
        return LaggedModel(
            self, observed_df, fit_regressor(self.regressor, features_df, feature_names)
        )


@dataclass(eq=False)
class LaggedModel(Stage, Model):
    """Computes lag features from the training ``history`` only, so target values in the scored rows cannot leak."""

    spec: LaggedRegression
    history: DataFrame
    regressor: Model | None

    def _transform(self, rows: DataFrame) -> DataFrame:
        if self.regressor is None:
            return rows.withColumn("prediction", lit(0.0))
        inference_df = rows.select(
            *self.spec.series.point, struct(*rows.columns).alias("_row")
        )
        features_df, feature_names = self.spec.with_predictors(
            union_by_name([self.history, inference_df])
        )
        assembler = VectorAssembler(inputCols=feature_names, outputCol="features")
        scored_df = self.regressor.transform(
            assembler.transform(features_df.filter(col("_row").isNotNull()))
        )
        return scored_df.select("_row.*", "prediction")
