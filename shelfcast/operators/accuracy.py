"""Evaluate forecasts against observations: verdicts, reports, error trends and leaderboards.

A scored DataFrame has ``predicted`` and ``observed`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    dense_rank,
    lag,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.errors import (
    TOLERANCE_PCT,
    error_metrics,
    rounded_percent_error,
    verdict,
)
from shelfcast.functions.labels import period_caption
from shelfcast.functions.lines import RegressionMoments
from shelfcast.operators.columns import alias_columns
from shelfcast.operators.outliers import flag_inliers
from shelfcast.series import Series
from shelfcast.sources.folders import materialize

# Differences below this are floating-point noise.
FLOAT_TOLERANCE = 1e-9


def join_observed(
    forecasts: DataFrame, panel: DataFrame, series: Series, how: str = "left"
) -> DataFrame:
    """Join the panel's value to the forecasts as ``observed``, on the series keys and time."""
    observed_df = panel.select(*series.point, col(series.value).alias("observed"))
    return series.by(series.time).join(forecasts, observed_df, how)


def with_verdicts(scored_df: DataFrame, tolerance: float = TOLERANCE_PCT) -> DataFrame:
    """Add the rounded ``pct_error`` and its ``verdict``; both are null when ``observed`` is null or zero."""
    errors_df = scored_df.withColumn(
        "pct_error", rounded_percent_error(col("observed"), col("predicted"))
    )
    return errors_df.withColumn("verdict", verdict(col("pct_error"), tolerance))


def verdict_report(
    verdicts_df: DataFrame, series: Series, share_within_series: bool = False
) -> DataFrame:
    """Count rows per series and verdict as ``n``, with their ``share`` and a ``caption`` describing the period.

    ``share`` is the fraction of all rows, or of the series' rows if ``share_within_series``, rounded to three decimals.
    """
    aggs = {"n": count("*"), "first": F.min(series.time), "last": F.max(series.time)}
    counts = materialize(
        verdicts_df.groupBy(*series.keys, "verdict").agg(*alias_columns(aggs)),
        "verdict-counts",
    )
    overall = struct(
        F.sum("n").alias("n"),
        period_caption(F.min("first"), F.max("last")).alias("caption"),
    )
    counts = counts.withColumn("_overall", counts.agg(overall).scalar())
    total = (
        F.sum("n").over(Window.partitionBy(*series.keys))
        if share_within_series
        else col("_overall.n")
    )
    share = bround(col("n") / total, 3).alias("share")
    return counts.select(
        *series.keys, "verdict", "n", share, col("_overall.caption").alias("caption")
    )


def with_error_trend(errors_df: DataFrame, series: Series) -> DataFrame:
    """Add an ``inlier`` flag and, for inliers, the series' error ``trend`` and its standard error ``trend_se``.

    The trend is a least-squares line fitted to the inliers. A trend moving away from zero indicates forecast drift.
    """
    is_inlier = col("inlier")
    df = flag_inliers(errors_df, series).withColumns(
        {"_error": when(is_inlier, col(series.value)), "_day": series.day}
    )
    day = col("_day")
    line = RegressionMoments.fit(
        col("_error"), day, over=Window.partitionBy(*series.keys)
    )
    trend_cols = {
        "trend": when(is_inlier, line.at(day)),
        "trend_se": when(is_inlier, line.se_at(day)),
    }
    return df.withColumns(trend_cols).drop("_error", "_day")


def summarize_error_trend(errors_df: DataFrame, series: Series) -> DataFrame:
    """Return each series' error count, inlier count and mean, and trend slope (requires at least three inliers)."""
    error = when(col("inlier"), col(series.value))
    line = RegressionMoments.fit(error, series.day)
    aggs = {
        "n": count(series.value),
        "n_inliers": line.n,
        "mean_error": line.mean_y,
        "slope": when(line.n > 2, line.slope),
        "slope_se": line.slope_se,
        "r2": when(
            (line.n > 2) & (F.max(error) - F.min(error) > FLOAT_TOLERANCE), line.r2
        ),
    }
    non_null_df = errors_df.filter(col(series.value).isNotNull())
    return (
        flag_inliers(non_null_df, series, FLOAT_TOLERANCE)
        .groupBy(*series.keys)
        .agg(*alias_columns(aggs))
    )


def naive_error(train_df: DataFrame, series: Series) -> DataFrame:
    """Compute ``naive_mae`` per series: the mean absolute change between consecutive rows, even across time gaps."""
    change = F.abs(col(series.value) - lag(series.value).over(series.in_time_order()))
    return (
        train_df.withColumn("_change", change)
        .groupBy(*series.keys)
        .agg(avg("_change").alias("naive_mae"))
    )


def series_accuracy(
    calibration_df: DataFrame, train_df: DataFrame, series: Series
) -> DataFrame:
    """Compute standard error metrics per ``model_id`` and series from the ``actual`` and ``prediction`` columns.

    ``mase`` is the mean absolute error divided by the series' ``naive_error`` on the training data.
    """
    metrics = error_metrics(
        col("actual"),
        col("prediction"),
        "n",
        "mse",
        "rmse",
        "mae",
        "mape",
        "smape",
        "r2",
    )
    scores = (
        calibration_df.groupBy("model_id", *series.keys)
        .agg(*metrics)
        .filter(col("n") > 0)
    )
    scores = series.join(scores, naive_error(train_df, series))
    return scores.withColumn("mase", try_divide("mae", "naive_mae")).drop("naive_mae")


def rank_by_slice(predictions: DataFrame, series: Series, model: str) -> DataFrame:
    """Aggregate backtest errors per ``slice_id`` and ``model``, and ``rank`` each slice's models by RMSE."""
    # The input is already partitioned by series, so aggregating per series first avoids a distinct-count shuffle.
    n = col("n")
    metrics = error_metrics(col(series.value), col("prediction"), "n", "mse", "mae")
    series_scores = (
        predictions.groupBy("slice_id", model, *series.keys).agg(*metrics).filter(n > 0)
    )
    pooled_metrics = {
        "n_series": count("*"),
        "n": F.sum(n),
        "rmse": sqrt(F.sum(n * col("mse")) / F.sum(n)),
        "mae": F.sum(n * col("mae")) / F.sum(n),
    }
    scores = series_scores.groupBy("slice_id", model).agg(
        *alias_columns(pooled_metrics)
    )
    return scores.withColumn(
        "rank", row_number().over(Window.partitionBy("slice_id").orderBy("rmse", model))
    )


def rank_sources(scored_df: DataFrame, series: Series, source_col: str) -> DataFrame:
    """Rank each series' forecast sources by mean squared error, starting at 1.

    For a fair comparison, only days with an observation and a forecast from every source of the series are included.
    """
    series_window = Window.partitionBy(*series.keys)
    df = scored_df.withColumn(
        "_source_no", dense_rank().over(series_window.orderBy(source_col))
    )
    df = df.withColumn("_sources", F.max("_source_no").over(series_window)).filter(
        col("observed").isNotNull()
    )
    df = df.withColumn("_present", count("*").over(Window.partitionBy(*series.point)))
    metrics = error_metrics(
        col("observed"), col("predicted"), "n", "mse", "rmse", "mae", "bias"
    )
    scores = (
        df.filter(col("_present") == col("_sources"))
        .groupBy(*series.keys, source_col)
        .agg(*metrics)
    )
    return scores.withColumn(
        "rank", row_number().over(series_window.orderBy(bround("mse", 6), source_col))
    )


def flag_best(
    scores: DataFrame, keys: Sequence[str], error_col: str, tiebreak_col: str
) -> DataFrame:
    """Flag the row with the lowest error in each group as ``chosen``.

    Errors within floating-point tolerance count as ties, which go to the smallest ``tiebreak_col`` value.
    """
    window = Window.partitionBy(*keys)
    min_error = col("_lowest")
    tiebreaker = when(
        col(error_col) - min_error <= FLOAT_TOLERANCE * (1 + min_error),
        col(tiebreak_col),
    )
    df = scores.withColumn("_lowest", F.min(error_col).over(window))
    return df.withColumn(
        "chosen", col(tiebreak_col).eqNullSafe(F.min(tiebreaker).over(window))
    ).drop("_lowest")
