"""Jobs that build feature tables for model training."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_date

from shelfcast.features.cycles import CycleDetector
from shelfcast.features.encoders import DummyEncoder
from shelfcast.features.selection import ForwardSelection, SelectFeatures
from shelfcast.features.steps import (
    TimeSignature,
    get_column_roles,
    build_seasonal_steps,
)
from shelfcast.functions.dates import fourier_terms, is_weekend, calendar_features
from shelfcast.operators.columns import create_literal_df, union_by_name
from shelfcast.operators.grids import future_frame
from shelfcast.operators.holidays import flag_holidays, with_holiday_features
from shelfcast.operators.orders import build_daily_panel
from shelfcast.operators.splits import TESTING, TRAINING, time_split
from shelfcast.operators.windows import DayWindows
from shelfcast.plans.inputs import (
    HOLDOUT,
    HORIZON,
    SKU_UNITS,
    WAREHOUSE_DEMAND,
    load_clean_orders,
    load_observations,
    load_panel,
    load_panel_train_test,
    load_sku_splits,
    load_split_panel,
)
from shelfcast.sources.folders import materialize
from shelfcast.sources.outputs import Outputs
from shelfcast.sources.tables import read_table


def time_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 27 calendar features from each event's order timestamp."""
    events_df = (
        read_table(spark, data_dir, "order_feed")
        .select("event_id", "ordered_at")
        .distinct()
    )
    return TimeSignature("ordered_at").transform(events_df).drop("ordered_at")


def calendar_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout: str = HOLDOUT,
    horizon: str = HORIZON,
) -> DataFrame:
    """Write the ``training``, ``testing`` and ``future`` tables for the warehouse forecast with a shared schema.

    Also writes a ``roles`` table identifying the target and feature columns. Returns the union of the three feature
    tables.
    """
    panel_df, split = load_split_panel(spark, data_dir, holdout)
    future_df = future_frame(panel_df, WAREHOUSE_DEMAND, horizon, "1 day")
    datasets = {
        TRAINING: split.training(panel_df),
        TESTING: split.testing(panel_df),
        "future": future_df.withColumn("daily_demand", lit(None).cast("double")),
    }
    features = calendar_features(col("date"))
    tables = {
        side: df.select(
            "warehouse", "date", lit(side).alias("side"), "daily_demand"
        ).withColumns(features)
        for side, df in datasets.items()
    }
    roles = get_column_roles(tables[TRAINING], WAREHOUSE_DEMAND, list(features))
    tables["roles"] = create_literal_df(
        spark, list(roles.items()), "column_name string, role string"
    )
    return union_by_name(Outputs(spark, output).tables(tables)[: len(datasets)])


def seasonal_design_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric design matrix: date features, five yearly Fourier harmonics, and month and weekday dummies."""
    panel_df, split = load_split_panel(spark, data_dir)
    pipeline_model = Pipeline(stages=build_seasonal_steps(WAREHOUSE_DEMAND)).fit(
        split.training(panel_df)
    )
    return pipeline_model.transform(
        panel_df.select("warehouse", "date", split.side.alias("side"), "daily_demand")
    )


def dummy_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dummy-encode warehouse and product category with an encoder fitted on the training set.

    Saves the fitted encoder as ``dummies``, which can be loaded with ``DummyModel.load``.
    """
    columns = ["warehouse", "product_category"]
    panel_df = materialize(
        build_daily_panel(load_clean_orders(spark, data_dir), columns), "category-panel"
    )
    split = time_split(panel_df, "date", HOLDOUT)
    encoder_model = DummyEncoder(columns).fit(split.training(panel_df))
    Outputs(spark, output).model("dummies", encoder_model)
    input_df = panel_df.select(
        *columns, "date", split.side.alias("side"), col("daily_demand").alias("demand")
    )
    encoded_df = encoder_model.transform(input_df).drop(
        *encoder_model.vectors.getOutputCols()
    )
    return encoded_df.withColumnRenamed("product_category_slot", "category_slot")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each SKU's units lagged by 1, 7, 28 and 364 days, plus its previous observation."""
    windows = DayWindows(SKU_UNITS)
    prev_columns = {
        "prev_units": windows.previous("units"),
        "prev_date": windows.previous("date"),
    }
    return windows.add(
        load_observations(spark, data_dir),
        {**windows.lags([1, 7, 28, 364]), **prev_columns},
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add trailing 7-day and 28-day statistics for each SKU, excluding the current row."""
    windows = DayWindows(SKU_UNITS)
    return windows.add(load_observations(spark, data_dir), windows.trailing([7, 28]))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holidays in the daily panel and add each day's distance to the nearest holidays."""
    return with_holiday_features(
        load_panel(spark, data_dir), "date", read_table(spark, data_dir, "holidays")
    )


def select_features(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """Rank 20 calendar features by the variance they explain in training demand, and select the top ``keep``."""
    train_df, _ = load_panel_train_test(spark, data_dir)
    date = col("date")
    calendar = calendar_features(date)
    candidates = {
        "day_number": unix_date(date),
        **{
            name: calendar[name]
            for name in ("year", "quarter", "month", "day", "yday", "wday", "hour")
        },
        "weekend": is_weekend(date),
        **fourier_terms(date),
    }
    features_df = flag_holidays(
        train_df, "date", read_table(spark, data_dir, "holidays")
    ).withColumns(candidates)
    return SelectFeatures("daily_demand", [*candidates, "holiday"], keep).ranking(
        features_df
    )


def forward_feature_selection(
    spark: SparkSession, data_dir: str, keep: int = 10
) -> DataFrame:
    """Run forward selection on the 45 seasonal features, adding the one that most improves the fit at each step."""
    series, (train_df, _) = WAREHOUSE_DEMAND, load_panel_train_test(spark, data_dir)
    features_df = (
        Pipeline(stages=build_seasonal_steps(series))
        .fit(train_df)
        .transform(series.spread(train_df))
    )
    candidates = [
        name
        for name, role in get_column_roles(features_df, series).items()
        if role == "predictor"
    ]
    return ForwardSelection(series, candidates, keep).steps(features_df)


def cycle_features(
    spark: SparkSession, data_dir: str, holdout: str = HOLDOUT
) -> DataFrame:
    """Add sine and cosine features for the periods detected in each SKU's training data."""
    history_df, (split,) = load_observations(spark, data_dir), load_sku_splits(
        spark, data_dir, holdout
    )
    return (
        CycleDetector(SKU_UNITS)
        .fit(split.training(history_df))
        .transform(history_df.withColumn("side", split.side))
    )
