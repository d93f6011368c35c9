"""Jobs that evaluate and ensemble the demand plans submitted by people and external systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.functions.errors import TOLERANCE_PCT, percent_error
from shelfcast.models.blending import BlendMoments
from shelfcast.operators.accuracy import (
    rank_sources,
    summarize_error_trend,
    with_verdicts,
)
from shelfcast.operators.adaptive_bounds import AdaptiveBounds
from shelfcast.operators.columns import create_literal_df
from shelfcast.operators.ensembles import average_forecasts, pivot_by_source
from shelfcast.operators.intervals import LEVEL, with_empirical_bounds
from shelfcast.operators.outliers import approx_quantiles
from shelfcast.plans.inputs import (
    SKU_PLANS,
    SKU_UNITS,
    join_sku_demand,
    load_current_plans,
    load_scored_plans,
)

# Sources that submit plans regularly, and weight overrides for the weighted mean (the default weight is 1).
SOURCES = ("planner", "sales_desk", "buying_desk", "legacy_system")
SOURCE_WEIGHTS = {"planner": 2.0}


def plan_errors(
    spark: SparkSession, data_dir: str, tolerance: float = TOLERANCE_PCT
) -> DataFrame:
    """Join each submitted forecast to observed demand and add its percent error and tolerance check result."""
    error = percent_error(col("observed"), col("predicted"))
    return with_verdicts(
        load_scored_plans(spark, data_dir).withColumn("raw_pct_error", error), tolerance
    )


def plan_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect forecast drift from the trend in percent error per SKU and source, excluding outliers."""
    error = percent_error(col("observed"), col("predicted"))
    errors_df = load_scored_plans(spark, data_dir, "inner").select(
        *SKU_PLANS.point, error.alias("pct_error")
    )
    return summarize_error_trend(errors_df, SKU_PLANS.of("pct_error"))


def plan_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each SKU's sources by forecast error on the days covered by all of them."""
    return rank_sources(load_scored_plans(spark, data_dir), SKU_UNITS, "plan_source")


def empirical_intervals(
    spark: SparkSession,
    data_dir: str,
    calibrate_through: str = "2016-11-30",
    level: float = LEVEL,
) -> DataFrame:
    """Calibrate prediction intervals on past errors per SKU and source, and check their coverage on later plans."""
    cutoff = lit(calibrate_through).cast("date")
    intervals_df = with_empirical_bounds(
        load_scored_plans(spark, data_dir), SKU_PLANS, cutoff, level
    )
    return intervals_df.select(
        *SKU_PLANS.point, "n_calibration", "predicted", "conf_lo", "conf_hi", "covered"
    )


def adaptive_intervals(
    spark: SparkSession,
    data_dir: str,
    level: float = LEVEL,
    rate: float = 0.5,
    memory: int = 20,
) -> DataFrame:
    """Add adaptive prediction intervals to each plan, updated daily to maintain coverage when a source drifts."""
    intervals_df = AdaptiveBounds(level, rate, memory).apply(
        load_scored_plans(spark, data_dir), SKU_PLANS
    )
    return intervals_df.select(
        *SKU_PLANS.point, "n_errors", "predicted", "conf_lo", "conf_hi", "covered"
    )


def average_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and weighted mean forecast across sources for each SKU and day."""
    plans_df = load_current_plans(spark, data_dir)
    ensemble_df = average_forecasts(
        plans_df, SKU_UNITS.of("predicted"), "plan_source", SOURCE_WEIGHTS
    )
    return ensemble_df.withColumnsRenamed(
        {name: f"{name}_units" for name in ("mean", "median", "weighted")}
    )


def stacking_weights(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Fit non-negative stacking weights against observed demand on the days covered by all ``sources``."""
    plans_df = pivot_by_source(
        load_current_plans(spark, data_dir),
        SKU_UNITS.of("predicted"),
        "plan_source",
        sources,
    )
    moments = BlendMoments(
        join_sku_demand(plans_df, data_dir, "inner"), sources, "observed"
    )
    blend = moments.best_blend(sources, intercept=False)
    rows = [
        (name, weight, moments.n, moments.rmse(name), blend.rmse)
        for name, weight in zip(sources, blend.weights)
    ]
    schema = "plan_source string, weight double, n bigint, source_rmse double, blend_rmse double"
    return create_literal_df(spark, rows if moments.n else [], schema)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 50%, 80% and 95% interval half-widths from each source's absolute errors, pooled over all SKUs."""
    abs_error = F.abs(col("observed") - col("predicted"))
    errors_df = load_scored_plans(spark, data_dir, "inner").withColumn(
        "error", abs_error
    )
    return approx_quantiles(
        errors_df, ["plan_source"], "error", {"p50": 0.5, "p80": 0.8, "p95": 0.95}
    )
