"""Per-series regressions on trend, seasonality and holidays, optionally with boosted trees fitted to the residuals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    dayofweek,
    get,
    greatest,
    lit,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from shelfcast.features.stage import Stage
from shelfcast.functions.dates import DAYS_PER_YEAR, WEEKDAYS, fourier_terms, indicators
from shelfcast.models.baselines import typical_level
from shelfcast.models.changepoints import PiecewiseTrend
from shelfcast.models.regressors import boosted_trees
from shelfcast.models.workflow import Workflow, WorkflowModel
from shelfcast.operators.holidays import flag_holidays
from shelfcast.series import Series
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import materialize

FIT_SCHEMA = (
    "n bigint, first date, last date, intercept double, coefficients array<double>"
)
COMPONENTS = ("trend", "yearly", "holiday")

# Changepoints are placed in this leading fraction of a series' history; the rest determines the extrapolated slope.
CHANGEPOINT_RANGE = 0.8
# Ridge penalties for the additive model, in equivalent observations. Higher yearly harmonics are penalised more.
SLOPE_PENALTY = 20.0
BEND_PENALTY = 100.0
JUMP_PENALTY = 2.0
WAVE_PENALTY = 10.0
HOLIDAY_PENALTY = 2.0
# The penalties assume this ratio of noise variance to mean square, and scale down with lower ratios to a floor.
USUAL_NOISE, LEAST_PENALTY = 0.2, 1e-7


class Term(NamedTuple):
    """A predictor, the model component it belongs to, and the ridge penalty on its coefficient."""

    part: str
    column: Column
    penalty: float


def fit_ridges(
    training: DataFrame, series: Series, terms: Sequence[Term], by_noise: bool = False
) -> DataFrame:
    """Fit a ridge regression with an unpenalised intercept per series, and return its keys and a ``fit`` struct.

    ``training`` must have the columns added by ``_with_series_bounds``. Spark computes the predictors, so the UDF only
    solves each series' small system of normal equations. With ``by_noise``, the penalties act as priors: series with
    less noise get less shrinkage.
    """
    register_pickle_by_value()
    fit_type = StructType.fromDDL(FIT_SCHEMA)
    arrow_type = to_arrow_type(fit_type)
    keys = list(series.keys)
    penalties = np.diag([term.penalty for term in terms])

    def fit_series(rows: pa.Table) -> pa.Table:
        x = pc.list_flatten(rows["_x"]).to_numpy().reshape(len(rows), -1)
        y = rows["_y"].to_numpy()
        means = x.mean(axis=0)
        date_range = (rows["_first"][0].as_py(), rows["_last"][0].as_py())
        centred = x - means
        gram = centred.T @ centred
        moments = centred.T @ (y - y.mean())
        penalty_scale = 1.0
        # A series with few rows per term would overfit, so it keeps the full penalties.
        if by_noise and len(y) > 3 * len(gram) and y.any():
            residuals = (
                y
                - y.mean()
                - centred @ np.linalg.solve(gram + LEAST_PENALTY * penalties, moments)
            )
            noise_variance = residuals @ residuals / (len(y) - len(gram))
            penalty_scale = max(
                noise_variance / np.mean(y * y) / USUAL_NOISE, LEAST_PENALTY
            )
        coefficients = np.linalg.solve(gram + penalty_scale * penalties, moments)
        fit = (len(y), *date_range, y.mean() - means @ coefficients, coefficients)
        return (
            rows.select(keys)
            .slice(0, 1)
            .append_column("fit", pa.array([fit], arrow_type))
        )

    predictors = array(*(term.column.cast("double") for term in terms)).alias("_x")
    target = col(series.value).cast("double").alias("_y")
    rows = training.select(*keys, "_first", "_last", target, predictors)
    schema = StructType(
        [*(rows.schema[key] for key in keys), StructField("fit", fit_type)]
    )
    return materialize(
        rows.groupBy(*keys).applyInArrow(fit_series, schema), "ridge-fits"
    )


@dataclass(eq=False)
class HarmonicRegression(Stage, Estimator):
    """Per-series ridge regression on time in years, weekday indicators, yearly Fourier terms and a holiday flag."""

    series: Series
    holidays: DataFrame
    pairs: int = 5
    penalty: float = 1.0

    def terms(self) -> list[Term]:
        """Build the regression terms, which require a ``_holiday_flag`` column."""
        time = col(self.series.time)
        columns = {
            "trend": [self.series.day / DAYS_PER_YEAR],
            "weekly": indicators("wday", dayofweek(time), WEEKDAYS).values(),
            "yearly": fourier_terms(time, pairs=self.pairs).values(),
            "holiday": [col("_holiday_flag")],
        }
        return [
            Term(component, column, self.penalty)
            for component, group in columns.items()
            for column in group
        ]

    def _fit(self, training: DataFrame) -> HarmonicModel:
        rows = _with_holiday_flag(
            _with_series_bounds(
                _select_observed_rows(training, self.series), self.series
            ),
            self.series,
            self.holidays,
        )
        return HarmonicModel(self, fit_ridges(rows, self.series, self.terms()))


@dataclass(eq=False)
class HarmonicModel(Stage, Model):
    """Fitted coefficients for each series. A series without training rows gets a null prediction."""

    spec: HarmonicRegression
    fits: DataFrame

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``prediction`` and the ``fit`` that produced it."""
        series = self.spec.series
        joined = series.join(
            _with_holiday_flag(rows, series, self.spec.holidays), self.fits
        )
        prediction = col("fit.intercept") + sum(
            _compute_effects(self.spec.terms()).values()
        )
        return joined.select(*rows.columns, prediction.alias("prediction"), "fit")

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.explain(rows).drop("fit")


@dataclass(eq=False)
class BoostedAdditive(Stage, Estimator):
    """Per-series piecewise-linear trend, yearly seasonality and holiday effect, with a global residual ``booster``.

    The additive model follows Taylor and Letham (2018), with ridge penalties in place of priors. It extrapolates the
    trend, which trees cannot, while the trees capture weekday and month-end effects and their interactions.

    The slope can change at ``changepoints`` evenly spaced dates. With a ``segmentation``, slope changes and level
    shifts are instead allowed at the changepoints it detects after yearly seasonality and holidays are removed.
    """

    series: Series
    holidays: DataFrame | None = None
    changepoints: int = 8
    pairs: int = 5
    booster: Estimator = field(default_factory=boosted_trees)
    segmentation: PiecewiseTrend | None = None

    def terms(self, start_date: Column, end_date: Column) -> list[Term]:
        """Build the terms for a series trained from ``start_date`` to ``end_date``. They require ``_holiday_flag``."""
        time = col(self.series.time)
        years = datediff(time, start_date) / DAYS_PER_YEAR
        span = datediff(end_date, start_date) / DAYS_PER_YEAR
        knots = (
            span * (CHANGEPOINT_RANGE * k / self.changepoints)
            for k in range(1, self.changepoints + 1)
        )
        hinge_terms = [
            Term("trend", greatest(years - knot, lit(0.0)), BEND_PENALTY)
            for knot in knots
        ]
        harmonics = fourier_terms(time, pairs=self.pairs).values()
        return [
            Term("trend", years, SLOPE_PENALTY),
            *(self._learned_changes() if self.segmentation else hinge_terms),
            *(
                Term("yearly", harmonic, WAVE_PENALTY * (i // 2 + 1) ** 2)
                for i, harmonic in enumerate(harmonics)
            ),
            Term("holiday", col("_holiday_flag"), HOLIDAY_PENALTY),
        ]

    def decompose(self, rows: DataFrame, fits: DataFrame, level: float) -> DataFrame:
        """Add a ``_parts`` struct of additive components. A series without a fit gets a flat trend at ``level``."""
        joined = self.series.join(
            _with_holiday_flag(rows, self.series, self.holidays), fits
        )
        effects = _compute_effects(self.terms(col("fit.first"), col("fit.last")))
        effects["trend"] = coalesce(col("fit.intercept") + effects["trend"], lit(level))
        components = struct(
            *(
                zeroifnull(effects.get(name, lit(0.0))).alias(name)
                for name in COMPONENTS
            )
        )
        return joined.select(*rows.columns, components.alias("_parts"))

    def _fit(self, training: DataFrame) -> BoostedAdditiveModel:
        series = self.series
        level = typical_level(training, self.series)
        spec = replace(self, segmentation=None)
        fits = spec._fit_parts(_select_observed_rows(training, series))
        if self.segmentation:
            adjusted = spec._without(("yearly", "holiday"), training, fits, level)
            changes = self.segmentation.fit(adjusted).changes("_changes")
            # Pad every series to the maximum number of changepoints; the unused terms are always zero.
            spec = replace(
                self, changepoints=changes.agg(F.max(size("_changes"))).first()[0] or 0
            )
            fits = series.join(
                spec._fit_parts(
                    series.join(_select_observed_rows(training, series), changes)
                ),
                changes,
            )

        residuals = materialize(
            spec._without(COMPONENTS, training, fits, level), "residuals"
        )
        return BoostedAdditiveModel(
            spec, fits, level, Workflow(series, self.booster).fit(residuals)
        )

    def _fit_parts(self, observed: DataFrame) -> DataFrame:
        rows = _with_holiday_flag(
            _with_series_bounds(observed, self.series), self.series, self.holidays
        )
        return fit_ridges(
            rows, self.series, self.terms(col("_first"), col("_last")), by_noise=True
        )

    def _without(
        self, components: Sequence[str], rows: DataFrame, fits: DataFrame, level: float
    ) -> DataFrame:
        residual = col(self.series.value) - sum(
            col("_parts")[name] for name in components
        )
        return (
            self.decompose(rows, fits, level)
            .withColumn(self.series.value, residual)
            .drop("_parts")
        )

    def _learned_changes(self) -> Iterator[Term]:
        """Yield a slope-change term and a level-shift term for each day number in ``_changes``."""
        for i in range(self.changepoints):
            days_since = coalesce(self.series.day - get("_changes", i), lit(-1))
            yield Term(
                "trend", greatest(days_since, lit(0)) / DAYS_PER_YEAR, BEND_PENALTY
            )
            yield Term("trend", (days_since >= 0).cast("int"), JUMP_PENALTY)


@dataclass(eq=False)
class BoostedAdditiveModel(Stage, Model):
    """Per-series additive fits and their residual booster. Predictions are finite even for unseen series."""

    spec: BoostedAdditive
    fits: DataFrame
    level: float
    booster: WorkflowModel

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add ``trend``, ``yearly``, ``holiday``, ``boost`` and their sum, the ``prediction``."""
        return self._scored(rows).select(
            *rows.columns, "_parts.*", col("_boost").alias("boost"), "prediction"
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self._scored(rows).drop("_parts", "_boost")

    def _scored(self, rows: DataFrame) -> DataFrame:
        boosted = self.booster.transform(rows).withColumnRenamed("prediction", "_boost")
        prediction = sum(col("_parts")[name] for name in COMPONENTS) + col("_boost")
        return self.spec.decompose(boosted, self.fits, self.level).withColumn(
            "prediction", prediction
        )


def _select_observed_rows(training: DataFrame, series: Series) -> DataFrame:
    return training.select(*series.point, series.value).where(
        col(series.value).isNotNull()
    )


def _with_series_bounds(rows: DataFrame, series: Series) -> DataFrame:
    """Add each series' ``_first`` and ``_last`` date, which shuffles and sorts the rows while they are still narrow.

    Rows already partitioned by a subset of the keys, such as all backtest slices of a series, are not reshuffled.
    """
    window = series.in_time_order().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "_first": F.min(series.time).over(window),
            "_last": F.max(series.time).over(window),
        }
    )


def _with_holiday_flag(
    rows: DataFrame, series: Series, holidays: DataFrame | None
) -> DataFrame:
    if holidays is None:
        return rows.withColumn("_holiday_flag", lit(0))
    return flag_holidays(rows, series.time, holidays, "_holiday_flag")


def _compute_effects(terms: Sequence[Term]) -> dict[str, Column]:
    effects: dict[str, Column] = {}
    for i, term in enumerate(terms):
        effects[term.part] = (
            effects.get(term.part, 0.0) + col("fit.coefficients")[i] * term.column
        )
    return effects
