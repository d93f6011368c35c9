"""A global generalized linear model with a log link, giving multiplicative effects and non-negative predictions."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, when

from shelfcast.features.stage import Stage
from shelfcast.features.steps import CalendarIndicators, CalendarIndicatorsModel
from shelfcast.models.linear import calendar_effects, weighted_sum
from shelfcast.operators.histories import as_matrices, sum_over_series
from shelfcast.operators.holidays import flag_holidays
from shelfcast.series import Series

log = logging.getLogger(__name__)

# Stop iterating once the expected relative decrease in deviance falls below this threshold.
CONVERGENCE_TOLERANCE = 1e-12
# Directions with less than this fraction of the largest singular value are not identifiable and are not updated.
SINGULARITY_TOLERANCE = 1e-12
# Clip log means to within this distance of the series maximum, so that powers of a mean cannot overflow or underflow.
LOG_RANGE = 200.0


@dataclass(eq=False)
class LogLinkRegression(Stage, Estimator):
    """GLM with a per-series level times shared factors for trend, weekday, month, ``holidays`` and ``predictors``.

    The variance is proportional to the mean raised to ``power``: 1 gives a Poisson model, and values between 1 and 2
    give Tweedie models, which suit demand with many zeros and large spikes. Target values must be non-negative. Null
    predictors are treated as 0.

    The likelihood is maximized by iteratively reweighted least squares (IRLS). Given the shared factors, each series'
    optimal level has a closed form and is absorbed by demeaning its predictors (Correia, Guimarães and Zylkin, 2020).
    Each iteration therefore aggregates one small matrix, regardless of the number of series, without another shuffle.
    """

    series: Series
    holidays: DataFrame | None = None
    predictors: Sequence[str] = ()
    power: float = 1.0
    max_passes: int = 50

    def with_terms(
        self, rows: DataFrame, calendar_model: CalendarIndicatorsModel
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return ``rows`` with the columns required by the model terms, and the term expressions keyed by name."""
        terms = calendar_effects(self.series, calendar_model)
        terms |= {
            name: coalesce(col(name).cast("double"), lit(0.0))
            for name in self.predictors
        }
        if self.holidays is None:
            return rows, terms
        return flag_holidays(
            rows, self.series.time, self.holidays, "_listed"
        ), terms | {"holiday": col("_listed")}

    def _fit(self, train_df: DataFrame) -> LogLinkModel:
        series = self.series
        value = col(self.series.value)
        train_df = train_df.select(*series.point, value, *self.predictors).filter(
            value.isNotNull()
        )
        if not 1 <= self.power < 2 or not train_df.filter(value < 0).isEmpty():
            raise ValueError(
                "a log-link model needs a power from 1 to below 2, and values that are not negative"
            )
        calendar_model = CalendarIndicators(series.time).fit(train_df)
        partitioned_df = (
            series.spread(train_df).sortWithinPartitions(*series.point).persist()
        )
        try:
            design_df, terms = self.with_terms(partitioned_df, calendar_model)
            coefficients = self._maximize(
                as_matrices(design_df, series, [*terms.values(), value]), len(terms)
            ).tolist()
        finally:
            partitioned_df.unpersist()

        design_df = design_df.withColumn("_effect", weighted_sum(terms, coefficients))
        design_df = design_df.withColumn(
            "_peak", F.max("_effect").over(Window.partitionBy(*series.keys))
        )
        factor = _relative_mean(col("_effect"))
        level = F.sum(value * factor ** (1 - self.power)) / F.sum(
            factor ** (2 - self.power)
        )
        levels_df = design_df.groupBy(*series.keys).agg(
            F.max("_peak").alias("_peak"), level.alias("_level")
        )
        return LogLinkModel(
            self, calendar_model, dict(zip(terms, coefficients)), levels_df
        )

    def _maximize(self, matrices_df: DataFrame, size: int) -> np.ndarray:
        """Run Fisher scoring from zero coefficients, halving any step that increases the deviance."""
        best_coefs = np.zeros(size)
        best_deviance = math.inf
        step = np.zeros(size)
        for _ in range(self.max_passes):
            kernel = partial(
                scoring_sums, coefficients=best_coefs + step, power=self.power
            )
            sums = sum_over_series(
                matrices_df, self.series, kernel, (size + 1, size + 1)
            )
            fisher_info = sums[:-1, :-1]
            score = sums[:-1, -1]
            deviance = sums[-1, -1]
            if deviance > best_deviance + CONVERGENCE_TOLERANCE * (best_deviance + 1):
                step /= 2
                continue
            best_coefs = best_coefs + step
            best_deviance = deviance
            step = _solve(fisher_info, score)
            if score @ step <= CONVERGENCE_TOLERANCE * (deviance + 1):
                return best_coefs + step
        log.warning(
            "the log-link model has not converged after %d passes", self.max_passes
        )
        return best_coefs


@dataclass(eq=False)
class LogLinkModel(Stage, Model):
    """Fitted log-link model that predicts the expected value.

    Predicts 0 for an all-zero series, and null for a series, weekday or month not seen in training. ``coefficients``
    maps each term to the log of its factor. The first weekday and month seen in training are the reference levels.
    """

    spec: LogLinkRegression
    seen: CalendarIndicatorsModel
    coefficients: dict[str, float]
    levels: DataFrame

    def _transform(self, rows: DataFrame) -> DataFrame:
        joined_df, terms = self.spec.with_terms(
            self.spec.series.join(rows, self.levels), self.seen
        )
        prediction = col("_level") * _relative_mean(
            weighted_sum(terms, [self.coefficients[name] for name in terms])
        )
        return joined_df.select(
            *rows.columns, when(self.seen.knows_row, prediction).alias("prediction")
        )


def scoring_sums(
    matrix: np.ndarray, coefficients: np.ndarray, power: float
) -> np.ndarray:
    """Return a block matrix of one series' Fisher information, score and deviance, evaluated at its optimal level.

    ``matrix`` has one row per observation: the predictors, then the target. An all-zero series contributes nothing.
    """
    x = matrix[:, :-1] - matrix[0, :-1]
    y = matrix[:, -1]
    if not y.any():
        return np.zeros((matrix.shape[1],) * 2)
    effects = x @ coefficients
    factors = np.exp(np.maximum(effects - effects.max(), -LOG_RANGE))
    means = factors * (y @ factors ** (1 - power) / np.sum(factors ** (2 - power)))
    weights, ratios = means ** (2 - power), y / means
    x = x - weights @ x / weights.sum()
    if power == 1:
        deviance_terms = ratios * np.log(np.where(y > 0, ratios, 1)) - ratios + 1
    else:
        deviance_terms = (ratios ** (2 - power) / (2 - power) - ratios) / (
            1 - power
        ) + 1 / (2 - power)
    score = x.T @ (weights * (ratios - 1))
    return np.block(
        [[(x.T * weights) @ x, score[:, None]], [score, 2 * weights @ deviance_terms]]
    )


def _relative_mean(effect: Column) -> Column:
    """Return a row's mean relative to the largest fitted mean in its series' training data."""
    return exp(greatest(least(effect - col("_peak"), lit(LOG_RANGE)), lit(-LOG_RANGE)))


def _solve(fisher_info: np.ndarray, score: np.ndarray) -> np.ndarray:
    scales = np.sqrt(np.where(np.diag(fisher_info) > 0, np.diag(fisher_info), 1.0))
    return (
        np.linalg.lstsq(
            fisher_info / np.outer(scales, scales),
            score / scales,
            SINGULARITY_TOLERANCE,
        )[0]
        / scales
    )
