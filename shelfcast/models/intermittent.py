"""Classify intermittent demand and forecast it by smoothing demand frequency and demand size separately.

A demand is a positive value. Negative values are treated as zero, and missing days are skipped. All computation uses
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from shelfcast.features.stage import Stage
from shelfcast.functions.errors import error_metrics
from shelfcast.models.per_series import SeriesModel, fit_aggregates
from shelfcast.operators.columns import (
    alias_columns,
    explode_variants,
    union_by_name,
    with_columns_once,
)
from shelfcast.operators.histories import history
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

CROSTON, SBA, TSB = METHODS = ("CROSTON", "SBA", "TSB")
# Syntetos, Boylan and Croston (2005) cutoffs for the average demand interval (ADI) and the squared CV of demand size.
SPARSE_INTERVAL, VARIED_SIZE = 1.32, 0.49


def classify_demand(panel: DataFrame, series: Series) -> DataFrame:
    """Return each series' counts ``n`` and ``n_demands``, their ratio ``mean_interval``, ``size_cv2`` and ``pattern``.

    ``size_cv2`` is the squared coefficient of variation of the demand sizes. Series with frequent demand are
    ``smooth``, or ``erratic`` if ``size_cv2`` is high. Likewise, ``sparse`` series are ``intermittent`` or ``lumpy``.
    The pattern is ``none`` for series with no demand.
    """
    demand = when(col(series.value) > 0, col(series.value))
    aggregations = {
        "n": count(series.value),
        "n_demands": count(demand),
        "mean_interval": try_divide(count(series.value), count(demand)),
        "size_cv2": try_divide(var_pop(demand), avg(demand) ** 2),
    }
    is_sparse = coalesce(col("mean_interval") > SPARSE_INTERVAL, lit(False))
    has_high_cv2 = col("size_cv2") > VARIED_SIZE
    pattern = (
        when(col("n_demands") == 0, "none")
        .when(is_sparse, when(has_high_cv2, "lumpy").otherwise("intermittent"))
        .otherwise(when(has_high_cv2, "erratic").otherwise("smooth"))
    )
    return (
        panel.groupBy(*series.keys)
        .agg(*alias_columns(aggregations))
        .withColumns({"pattern": pattern, "sparse": is_sparse})
    )


@dataclass(eq=False)
class IntermittentDemand(Stage, Estimator):
    """Forecast a constant demand rate per series from three exponentially smoothed values in ``fit.state``.

    The first demand initializes ``size``, ``interval`` (the number of observations so far) and the demand probability
    ``chance`` (1 / interval). Each later demand updates size and interval with smoothing parameter ``alpha``, and each
    later observation updates the probability towards 1 or 0 with smoothing parameter ``beta``.

    ``CROSTON`` (1972) predicts size / interval, and ``SBA`` corrects its upward bias (Syntetos and Boylan, 2005).
    ``TSB`` (Teunter, Syntetos and Babai, 2011) predicts size * chance, making it the only method whose forecast decays
    when a series stops selling. All three are fitted in one pass. The prediction is 0 for series with no demand.
    """

    series: Series
    method: str = TSB
    alpha: float = 0.1
    beta: float = 0.1

    def _fit(self, training_df: DataFrame) -> IntermittentModel:
        if self.method not in METHODS or not (
            0 <= self.alpha <= 1 and 0 <= self.beta <= 1
        ):
            raise ValueError(f"choose a method from {METHODS} and weights from 0 to 1")
        state = aggregate(
            history(self.series),
            _initial_state(),
            lambda acc, point: _update_state(acc, point, self.alpha, self.beta),
        )
        return IntermittentModel(
            self.series,
            fit_aggregates(training_df, self.series, {"state": state}),
            self,
        )


@dataclass(eq=False)
class IntermittentModel(SeriesModel):
    """Holds the final smoothing state of each series."""

    spec: IntermittentDemand

    def rates(self, fit: Column) -> dict[str, Column]:
        """Return each method's demand rate for ``fit``. Rates are null if the series had no demand."""
        return _demand_rates(fit["state"], self.spec.alpha)

    def prediction(self, fit: Column, time: Column) -> Column:
        return when(fit["n"] > 0, coalesce(self.rates(fit)[self.spec.method], lit(0.0)))


@dataclass(eq=False)
class AutoIntermittent(Stage, Estimator):
    """Grid search the ``IntermittentDemand`` method and smoothing parameters per series by one-step-ahead error.

    Small parameters suit a stable demand rate, and a large ``beta`` suits a declining or rising one. Selection uses the
    sum of squared errors after the first demand, with ties broken by method name and then by the smaller parameters.
    ``fit.state`` has ``method``, ``alpha``, ``beta`` (null unless TSB) and the final ``rate`` (0 without any demand).

    The whole grid is evaluated within each series' row, so its size does not affect the single shuffle.
    """

    series: Series
    alphas: Sequence[float] = (0.02, 0.05, 0.1, 0.2)
    betas: Sequence[float] = (0.02, 0.05, 0.1, 0.2)

    def _fit(self, training_df: DataFrame) -> AutoIntermittentModel:
        if (
            not self.alphas
            or not self.betas
            or not all(0 <= weight <= 1 for weight in (*self.alphas, *self.betas))
        ):
            raise ValueError("give at least one alpha and one beta, all from 0 to 1")
        param_sets = (
            {"alpha": float(alpha), "beta": float(beta)}
            for alpha in self.alphas
            for beta in self.betas
        )
        param_grid = array(*(struct(*alias_columns(params)) for params in param_sets))
        best_candidate = array_min(
            transform(
                param_grid,
                lambda params: _select_best_method(
                    col("fit.state"), params.alpha, params.beta
                ),
            )
        )
        fits = fit_aggregates(training_df, self.series, {"state": history(self.series)})
        best_fits = with_columns_once(
            fits, {"fit": col("fit").withField("state", best_candidate)}
        )
        return AutoIntermittentModel(self.series, best_fits)


@dataclass(eq=False)
class AutoIntermittentModel(SeriesModel):
    """Holds the selected method and final demand rate of each series."""

    def prediction(self, fit: Column, time: Column) -> Column:
        return when(fit["n"] > 0, fit["state"]["rate"])


def compare_rates(
    estimator: IntermittentDemand,
    training_df: DataFrame,
    test_df: DataFrame,
    full_df: DataFrame,
    methods: Sequence[str],
) -> DataFrame:
    """Return ``test_rmse`` and the ``prediction`` refitted on ``full_df``, per sparse series in it and ``method``.

    The RMSE is null for series with no test rows or no demand in the training data.
    """
    series = estimator.series
    holdout_model = estimator.fit(training_df)
    full_model = estimator.fit(full_df)
    rates = holdout_model.rates(col("fit"))
    actual = when(col(series.value) < 0, 0.0).otherwise(col(series.value))
    rmse_columns = {
        f"_{method}": error_metrics(actual, rates[method], "rmse")[0]
        for method in methods
    }
    scores = (
        series.join(test_df, holdout_model.fits, "inner")
        .groupBy(*series.keys)
        .agg(*alias_columns(rmse_columns))
    )
    sparse_keys = classify_demand(full_df, series).filter("sparse").select(*series.keys)
    results = (
        {"method": method, "test_rmse": col(f"_{method}"), "prediction": rates[method]}
        for method in methods
    )
    return series.join(series.join(sparse_keys, full_model.fits), scores).select(
        *series.keys, explode_variants(results)
    )


@dataclass(eq=False)
class ByDemandPattern(Stage, Estimator):
    """Fit the ``sparse`` estimator on series with sparse demand in the training data, and ``regular`` on the rest."""

    series: Series
    sparse: Estimator
    regular: Estimator

    def _fit(self, training_df: DataFrame) -> ByDemandPatternModel:
        sparse_keys = (
            classify_demand(training_df, self.series)
            .filter("sparse")
            .select(*self.series.keys)
        )
        sparse_keys = materialize(sparse_keys, "sparse-series")
        sparse_df, regular_df = (
            self.series.join(training_df, sparse_keys, how) for how in ("semi", "anti")
        )
        return ByDemandPatternModel(
            self.series,
            sparse_keys,
            self.sparse.fit(sparse_df),
            self.regular.fit(regular_df),
        )


@dataclass(eq=False)
class ByDemandPatternModel(Stage, Model):
    """Routes the series in ``chosen`` to the ``sparse`` model and all others, including unseen ones, to ``regular``."""

    series: Series
    chosen: DataFrame
    sparse: Model
    regular: Model

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add each row's ``prediction`` and a ``sparse`` flag showing how its series was classified."""
        return union_by_name(
            model.transform(self.series.join(rows, self.chosen, how)).withColumn(
                "sparse", lit(how == "semi")
            )
            for model, how in ((self.sparse, "semi"), (self.regular, "anti"))
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        return self.explain(rows).drop("sparse")


def _build_state(
    size: Column, interval: Column, probability: Column, periods_since_demand: Column
) -> Column:
    return struct(
        *alias_columns(
            {
                "size": size,
                "interval": interval,
                "chance": probability,
                "waited": periods_since_demand,
            }
        )
    )


def _initial_state() -> Column:
    null_double = lit(None).cast("double")
    return _build_state(null_double, null_double, null_double, lit(0))


def _update_state(
    state: Column, point: Column, alpha: Column | float, beta: Column | float
) -> Column:
    """Return the smoothing state updated with one observation."""

    def smooth(name: str, observed: Column | float, weight: Column | float) -> Column:
        return state[name] + weight * (observed - state[name])

    demand = point["value"]
    periods_since_demand = state["waited"] + 1
    size = coalesce(smooth("size", demand, alpha), demand)
    interval = coalesce(
        smooth("interval", periods_since_demand, alpha), periods_since_demand
    )
    demand_state = _build_state(
        size,
        interval,
        coalesce(smooth("chance", 1.0, beta), 1 / periods_since_demand),
        lit(0),
    )
    no_demand_state = _build_state(
        state["size"],
        state["interval"],
        smooth("chance", 0.0, beta),
        periods_since_demand,
    )
    return when(demand > 0, demand_state).otherwise(no_demand_state)


def _demand_rates(state: Column, alpha: Column | float) -> dict[str, Column]:
    croston_rate = state["size"] / state["interval"]
    return {
        CROSTON: croston_rate,
        SBA: croston_rate * (1 - alpha / 2),
        TSB: state["size"] * state["chance"],
    }


def _select_best_method(points: Column, alpha: Column, beta: Column) -> Column:
    """Score all methods in one pass over a history and return the best as a struct that sorts by SSE (``squares``)."""

    def accumulate_errors(acc: Column, point: Column) -> Column:
        actual = greatest(point["value"], lit(0.0))
        rates = _demand_rates(acc["state"], alpha)
        sse_by_method = {
            method: acc[method] + coalesce((actual - rates[method]) ** 2, lit(0.0))
            for method in METHODS
        }
        return struct(
            *alias_columns(
                {
                    "state": _update_state(acc["state"], point, alpha, beta),
                    **sse_by_method,
                }
            )
        )

    def select_best(acc: Column) -> Column:
        candidates = []
        for method, rate in _demand_rates(acc["state"], alpha).items():
            params = {
                "method": method,
                "alpha": alpha,
                "beta": when(lit(method == TSB), beta),
            }
            candidates.append(
                struct(
                    *alias_columns(
                        {
                            "squares": acc[method],
                            **params,
                            "rate": coalesce(rate, lit(0.0)),
                        }
                    )
                )
            )
        return least(*candidates)

    return aggregate(
        points,
        struct(
            *alias_columns({"state": _initial_state(), **dict.fromkeys(METHODS, 0.0)})
        ),
        accumulate_errors,
        select_best,
    )
