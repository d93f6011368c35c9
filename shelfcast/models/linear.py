"""Global linear models fitted across all series."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    dayofweek,
    month,
    stddev_pop,
    when,
)

from shelfcast.features.stage import Stage
from shelfcast.features.steps import CalendarIndicators, CalendarIndicatorsModel
from shelfcast.functions.dates import indicators
from shelfcast.operators.columns import alias_columns, create_literal_df
from shelfcast.series import Series

# The normal equations are aggregated in one pass. Iterating on them is cheap, so solve to machine precision.
EXACT_SOLVER_PARAMS = {"solver": "normal", "tol": 1e-15, "maxIter": 2000}


@dataclass(eq=False)
class FixedEffects(Stage, Estimator):
    """Least squares regression with per-series intercepts and shared daily trend, weekday and month effects.

    Demeaning each series eliminates the intercepts without changing the solution (Frisch and Waugh, 1933), so the
    regression has at most 18 columns regardless of the number of series.
    """

    series: Series

    def _fit(self, train_df: DataFrame) -> FixedEffectsModel:
        series = self.series
        value = col(self.series.value)
        train_df = train_df.select(*series.point, value).filter(value.isNotNull())
        calendar_model = CalendarIndicators(series.time).fit(train_df)
        predictors = calendar_effects(series, calendar_model)

        coefficients = [0.0] * len(predictors)
        if calendar_model.months:
            series_window = Window.partitionBy(*series.keys)
            design_df = series.gather(train_df).select(
                *series.keys, value.alias("label"), *alias_columns(predictors)
            )
            deviations = {
                name: col(name) - avg(name).over(series_window)
                for name in ("label", *predictors)
            }
            demeaned_df = design_df.select(*alias_columns(deviations))
            regression = LinearRegression(fitIntercept=False, **EXACT_SOLVER_PARAMS)
            coefficients = (
                fit_regressor(regression, demeaned_df, list(predictors))
                .coefficients.toArray()
                .tolist()
            )

        intercept = avg(value - weighted_sum(predictors, coefficients)).alias(
            "_intercept"
        )
        return FixedEffectsModel(
            series,
            calendar_model,
            coefficients,
            train_df.groupBy(*series.keys).agg(intercept),
        )


@dataclass(eq=False)
class FixedEffectsModel(Stage, Model):
    """Fitted fixed effects model. Predicts null for a series, weekday or month not seen in training."""

    series: Series
    seen: CalendarIndicatorsModel
    coefficients: Sequence[float]
    intercepts: DataFrame

    def _transform(self, rows: DataFrame) -> DataFrame:
        prediction = col("_intercept") + weighted_sum(
            calendar_effects(self.series, self.seen), self.coefficients
        )
        joined_df = self.series.join(rows, self.intercepts)
        return joined_df.select(
            *rows.columns, when(self.seen.knows_row, prediction).alias("prediction")
        )


def fit_elastic_net(
    rows: DataFrame, target_col: str, predictors: Sequence[str], l1: float, l2: float
) -> DataFrame:
    """Fit coefficients ``b`` that minimize ``MSE / 2 + l1 * sum(|b|) + l2 * sum(b ** 2)`` on standardized predictors.

    Returns one row per ``term``, including the ``intercept``, with its ``coefficient`` and the row count ``n``.
    """
    predictor_stds = array(*(stddev_pop(name) for name in predictors))
    n, mean, target_std, scales = rows.agg(
        count("*"), avg(target_col), stddev_pop(target_col), predictor_stds
    ).first()
    coefficients = [0.0] * len(predictors)
    if target_std and any(scales):
        # MLlib halves its L2 penalty and divides it by the standard deviation of the target.
        penalty = l1 + 2 * l2 * target_std
        regression = LinearRegression(
            regParam=penalty,
            elasticNetParam=l1 / penalty if penalty else 0.0,
            **EXACT_SOLVER_PARAMS,
        )
        model = fit_regressor(
            regression, rows.withColumn("label", col(target_col)), predictors
        )
        coefficients = [
            float(coef * scale)
            for coef, scale in zip(model.coefficients.toArray(), scales)
        ]
    terms = [
        (term, coefficient, n)
        for term, coefficient in (("intercept", mean), *zip(predictors, coefficients))
    ]
    return create_literal_df(
        rows.sparkSession, terms, "term string, coefficient double, n bigint"
    )


def fit_regressor(
    regressor: Estimator, rows: DataFrame, predictors: Sequence[str]
) -> Model | None:
    """Fit an MLlib regressor using the ``label`` and optional ``weight`` columns, or return None if ``rows`` is empty.

    The training data is persisted during the fit so that it is computed only once.
    """
    use_weights = "weight" in rows.columns and regressor.hasParam("weightCol")
    assembled_df = VectorAssembler(
        inputCols=list(predictors), outputCol="features"
    ).transform(rows)
    train_df = assembled_df.select(
        "features", "label", *(["weight"] if use_weights else [])
    ).persist()
    try:
        if not train_df.count():
            return None
        return regressor.fit(
            train_df,
            {regressor.getParam("weightCol"): "weight"} if use_weights else None,
        )
    finally:
        train_df.unpersist()


def calendar_effects(
    series: Series, calendar_model: CalendarIndicatorsModel
) -> dict[str, Column]:
    """Return the day number and indicators for the training weekdays and months, dropping the first level of each."""
    return {
        "day_number": series.day,
        **indicators("wday", dayofweek(series.time), calendar_model.weekdays[1:]),
        **indicators("month", month(series.time), calendar_model.months[1:]),
    }


def weighted_sum(columns: dict[str, Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of the columns."""
    return sum(column * weight for column, weight in zip(columns.values(), weights))
