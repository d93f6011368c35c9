"""Cross-validation, backtests and grid search."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    struct,
)

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.errors import error_metrics, missing_to_inf
from shelfcast.models.baselines import Baseline
from shelfcast.models.boosting import BoostedTrees
from shelfcast.models.workflow import HELD_OUT, DesignMatrix
from shelfcast.operators.columns import create_literal_df, union_by_name
from shelfcast.operators.splits import TESTING, TRAINING, Split, explode_splits
from shelfcast.series import Series

TUNING_SCHEMA = (
    "setting int, slice_id int, n_train bigint, n_valid bigint, baseline_rmse double, rmse double, "
    "mean_rmse double, chosen boolean"
)


def predict_out_of_fold(
    estimator: Estimator, train_df: DataFrame, fold: Column, num_folds: int
) -> DataFrame:
    """Add each row's zero-based ``fold`` and its ``prediction`` from a per-series model fitted on the other folds.

    The fold is added to the series keys, so all folds of all series are fitted in one pass.
    """
    folds_df = train_df.withColumn("fold", fold)
    other_folds = explode(array_remove(lit(list(range(num_folds))), col("fold")))
    fold_train_df = estimator.series.gather(folds_df).withColumn("fold", other_folds)
    return _add_series_key(estimator, "fold").fit(fold_train_df).transform(folds_df)


def backtest(
    estimator: Estimator, panel: DataFrame, splits: Sequence[Split]
) -> DataFrame:
    """Refit the estimator on each split and return the test rows with their ``slice_id`` and ``prediction``."""

    def fit_and_predict(split: Split) -> DataFrame:
        model = estimator.fit(split.training(panel))
        return model.transform(split.testing(panel)).withColumn(
            "slice_id", lit(split.slice_id)
        )

    return union_by_name(map_concurrently(panel.sparkSession, fit_and_predict, splits))


def backtest_per_series(
    estimator: Estimator, panel: DataFrame, splits: Sequence[Split]
) -> DataFrame:
    """Backtest a per-series estimator on all splits in one fit by adding ``slice_id`` to the series keys.

    A panel that is already partitioned by series, for example by ``Series.gather``, is fitted without repartitioning.
    """
    train_df, test_df = _split_train_test(panel, splits)
    return _add_series_key(estimator, "slice_id").fit(train_df).transform(test_df)


def backtest_baselines(
    panel: DataFrame, series: Series, splits: Sequence[Split]
) -> DataFrame:
    """Backtest all three per-series baselines at once, labeling each with its ``model_id`` and ``model_desc``."""
    train_df, test_df = _split_train_test(panel, splits)
    model = Baseline(series.by("slice_id")).fit(train_df)
    # Collect each series' fits into one row so the join with its test rows reuses the existing partitioning.
    fits_by_slice = map_from_entries(collect_list(struct("slice_id", "fit"))).alias(
        "_fits"
    )
    joined_df = series.join(
        test_df, model.fits.groupBy(*series.keys).agg(fits_by_slice)
    )
    return joined_df.withColumn("fit", col("_fits")[col("slice_id")]).select(
        *test_df.columns, model.each_method
    )


def tune(
    panel: DataFrame,
    series: Series,
    regressors: Sequence[Estimator],
    splits: Sequence[Split],
) -> DataFrame:
    """Evaluate each regressor as a ``Workflow`` on every split and flag the best as ``chosen``.

    Returns one row per ``setting`` (the regressor's zero-based index) and ``slice_id``. The lowest ``mean_rmse`` is
    chosen, with ties going to the earlier setting. ``baseline_rmse`` is the error of predicting the overall training
    mean. GBT regressors that differ only in ``maxIter`` share one fit, and each is scored at its own iteration count.
    """
    spark = panel.sparkSession
    actual = col(series.value)
    slice_id = col("slice_id")
    samples = range(len(splits))
    train_filters, valid_filters = (
        [split.side == side for split in splits] for side in (TRAINING, TESTING)
    )
    design = DesignMatrix(panel, series, samples=train_filters, held_out=valid_filters)
    largest_variants = [
        _with_most_trees(regressor, regressors) for regressor in regressors
    ]
    unique_regressors = list(dict.fromkeys(largest_variants))
    with design.cached(samples, unique_regressors):
        pairs = list(product(unique_regressors, samples))
        rmses = dict(
            zip(
                pairs,
                map_concurrently(
                    spark, lambda pair: _rmse_by_iteration(design, *pair), pairs
                ),
            )
        )

    train_df, test_df = _split_train_test(panel, splits)
    means = train_df.groupBy(slice_id).agg(avg(actual).alias("_mean"))
    baselines = (
        test_df.join(means, "slice_id")
        .groupBy(slice_id)
        .agg(*error_metrics(actual, col("_mean"), "rmse"))
    )
    baselines = dict(baselines.collect())

    def build_score_row(setting: int, sample: int) -> tuple:
        regressor = regressors[setting]
        split_id = splits[sample].slice_id
        rmse = rmses[largest_variants[setting], sample][
            : regressor.getMaxIter() if _is_gbt(regressor) else None
        ][-1]
        return (
            split_id,
            design.training_rows[sample],
            design.held_out_rows[sample],
            baselines.get(split_id),
            rmse,
        )

    scores = [
        [build_score_row(setting, sample) for sample in samples]
        for setting in range(len(regressors))
    ]
    return create_literal_df(spark, _flatten_tuning_results(scores), TUNING_SCHEMA)


def _is_gbt(regressor: Estimator) -> bool:
    return isinstance(regressor, GBTRegressor)


def _with_most_trees(
    regressor: Estimator, candidates: Sequence[Estimator]
) -> Estimator:
    def get_other_params(estimator: Estimator) -> dict:
        return {
            param.name: value
            for param, value in estimator.extractParamMap().items()
            if param.name != "maxIter"
        }

    matches = (
        gbt
        for gbt in filter(_is_gbt, candidates)
        if get_other_params(gbt) == get_other_params(regressor)
    )
    return max(matches, key=GBTRegressor.getMaxIter, default=regressor)


def _rmse_by_iteration(
    design: DesignMatrix, regressor: Estimator, sample: int
) -> list[float | None]:
    """Return a sample's held-out RMSE after each boosting iteration, or a single RMSE for other regressors."""
    model = design.train(regressor, sample)
    if not (_is_gbt(regressor) and model.regressor and design.held_out_rows[sample]):
        scored_df = design.score(model, sample)
        return list(
            scored_df.agg(
                *error_metrics(col("actual"), col("prediction"), "rmse")
            ).first()
        )
    # The trees predict multiples of the weight, so squared weights give errors in the series' original units.
    gbt_model = model.regressor
    is_block_model = isinstance(model.regressor, BoostedTrees)
    valid_df = (
        design.held_out_numbers(sample)
        if is_block_model
        else design.matrix(sample).filter(HELD_OUT)
    )
    valid_df = valid_df.withColumn("_weight", col("_weight") ** 2)
    (mean_weight,) = valid_df.agg(avg("_weight")).first()
    losses = (
        gbt_model.squared_errors(valid_df)
        if is_block_model
        else gbt_model.evaluateEachIteration(valid_df, "squared")
    )
    return [math.sqrt(loss * mean_weight) for loss in losses]


def _add_series_key(estimator: Estimator, key: str) -> Estimator:
    return replace(estimator, series=estimator.series.by(key))


def _split_train_test(panel: DataFrame, splits: Sequence[Split]) -> list[DataFrame]:
    exploded_df = explode_splits(panel, splits)
    return [
        exploded_df.filter(col("side") == side).drop("scheme", "side")
        for side in (TRAINING, TESTING)
    ]


def _flatten_tuning_results(scores: list[Sequence[tuple]]) -> list[tuple]:
    """Flatten per-setting rows (RMSE last), adding the setting index, its mean RMSE and the ``chosen`` flag."""
    rmses_by_setting = (
        [row[-1] for row in rows if row[-1] is not None] for rows in scores
    )
    means = [fmean(rmses) if rmses else None for rmses in rmses_by_setting]
    best = min(range(len(means)), key=lambda setting: missing_to_inf(means[setting]))
    return [
        (setting, *row, means[setting], setting == best)
        for setting, rows in enumerate(scores)
        for row in rows
    ]
