import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql.functions import col, lit

from shelfcast.features.encoders import DummyEncoder, DummyModel, SeriesEncoder
from shelfcast.features.selection import SelectFeatures
from shelfcast.features.steps import (
    build_calendar_steps,
    get_column_roles,
    build_seasonal_steps,
)
from shelfcast.plans.feature_tables import calendar_feature_tables, dummy_features
from shelfcast.plans.time_frames import split_plan
from tests.support import SERIES, day, panel, rows, table, to_pandas


def test_calendar_steps_add_twenty_features_and_preserve_input_columns(spark):
    series = SERIES.of("hours_worked")
    df = panel(spark, {"a": [1]}).withColumnRenamed("y", "hours_worked")
    features_df = PipelineModel(build_calendar_steps(series)).transform(df)
    assert features_df.columns[:3] == df.columns and len(features_df.columns) == 3 + 20
    roles = get_column_roles(features_df, series)
    expected = {
        "series": "key",
        "hours_worked": "target",
        "wday": "predictor",
        "wday_lbl": "unused",
    }
    assert {name: roles[name] for name in expected} == expected


def test_fitted_pipeline_output_is_unchanged_after_reload(spark, tmp_path):
    model = Pipeline(stages=build_seasonal_steps(SERIES)).fit(
        panel(spark, {"a": range(40)})
    )
    model.save(str(tmp_path / "steps"))
    future_df = table(
        spark, [("a", day(45)), ("a", day(70))], "series string, date date"
    )
    features_df = PipelineModel.load(str(tmp_path / "steps")).transform(future_df)
    assert rows(features_df) == rows(model.transform(future_df))
    assert rows(features_df, "month", "month_2", "month_3") == [(2, 1, 0), (3, 0, 0)]


def test_dummy_encoder_drops_first_level_and_ignores_unseen_levels(spark):
    schema = "site string, kind string"
    model = DummyEncoder(["site", "kind"]).fit(
        table(spark, [("J", "x"), ("A", "y"), ("C", None)], schema)
    )
    test_df = table(spark, [("A", "x"), ("C", "y"), ("J", None), ("S", "z")], schema)
    assert rows(
        model.transform(test_df), "site", "site_slot", "kind_slot", "width"
    ) == [
        ("A", None, None, 3),
        ("C", 0, 2, 3),
        ("J", 1, None, 3),
        ("S", None, None, 3),
    ]
    vectors = {
        row.site: [*row.site_indicators, *row.kind_indicators]
        for row in model.transform(test_df).collect()
    }
    assert vectors == {"A": [0, 0, 0], "C": [1, 0, 1], "J": [0, 1, 0], "S": [0, 0, 0]}


def test_reloaded_dummy_model_reproduces_encoding(spark, odd_dir, tmp_path):
    encoded = dummy_features(spark, odd_dir, tmp_path)
    reencoded = DummyModel.load(str(tmp_path / "dummies")).transform(
        encoded.select("warehouse", "product_category")
    )
    slots = reencoded.drop("warehouse_indicators", "product_category_indicators")
    assert rows(slots) == rows(
        encoded,
        "warehouse",
        "product_category",
        "warehouse_slot",
        "category_slot",
        "width",
    )


def test_baselines_capture_weekly_seasonality_per_series(spark):
    values = {
        "large": np.tile([1000.0] * 6 + [100], 100),
        None: np.tile([1.0] * 6 + [10], 100),
        "zero": np.zeros(9),
    }
    model = SeriesEncoder(SERIES).fit(panel(spark, values))
    encoded = to_pandas(
        model.transform(panel(spark, dict.fromkeys([*values, "new"], np.ones(7)))),
        "date",
    )
    baselines = (
        encoded.fillna({"series": "null"})
        .groupby("series")
        .series_baseline.apply(np.array)
    )
    np.testing.assert_allclose(baselines["large"], values["large"][:7], atol=100)
    np.testing.assert_allclose(baselines["null"], values[None][:7], atol=1)
    assert baselines["zero"].max() < 1e-6
    assert np.ptp(baselines["new"]) == 0 and 2 < baselines["new"][0] < 900


def test_future_baselines_carry_forward_last_year_level(spark):
    model = SeriesEncoder(SERIES).fit(
        panel(spark, {"a": np.repeat([100.0, 200.0], 365)})
    )
    dates_df = table(
        spark,
        [("a", day(100)), ("a", day(500)), ("a", day(1500))],
        "series string, date date",
    )
    np.testing.assert_allclose(
        to_pandas(model.transform(dates_df), "date").series_baseline,
        [100, 200, 200],
        rtol=0.05,
    )


def test_series_encoder_does_not_leak_across_folds(spark):
    small_df = panel(spark, {"a": np.arange(50.0)})
    large_df = panel(spark, {"a": np.full(50, 1e6), "b": [5.0]})
    combined_df = small_df.withColumn("folds", lit([0, 1])).union(
        large_df.withColumn("folds", lit([1]))
    )
    first_fold_model = SeriesEncoder(SERIES, "folds").fit(combined_df).only(0)
    assert rows(first_fold_model.transform(large_df)) == rows(
        SeriesEncoder(SERIES).fit(small_df).transform(large_df)
    )


def test_selection_drops_weak_and_constant_predictors(spark):
    y = col("y")
    df = panel(spark, {"a": range(50)}).withColumns(
        {"strong": -2 * y, "weak": y % 2, "flat": lit(1)}
    )
    candidates = ["flat", "weak", "strong"]
    assert SelectFeatures("y", candidates, keep=1).fit(df).transform(df).columns[
        3:
    ] == ["strong"]
    ranking = SelectFeatures("y", candidates, keep=3).ranking(df)
    assert rows(ranking, "rank", "feature", "selected") == [
        (1, "strong", True),
        (2, "weak", True),
        (3, "flat", False),
    ]


def test_feature_tables_share_one_schema(spark, odd_dir, tmp_path):
    calendar_feature_tables(spark, odd_dir, tmp_path)
    tables = (
        spark.read.parquet(str(tmp_path / split))
        for split in ("training", "testing", "future")
    )
    assert len({tuple(df.dtypes) for df in tables}) == 1
    roles = (
        to_pandas(spark.read.parquet(str(tmp_path / "roles")))
        .set_index("column_name")
        .role
    )
    assert roles["daily_demand"] == "target" and (roles == "predictor").sum() == 27


def test_split_plan_writes_train_and_test_sets(spark, odd_dir, tmp_path):
    split_plan(spark, odd_dir, tmp_path)
    for split in ("training", "testing"):
        assert rows(
            spark.read.parquet(str(tmp_path / split)).select("key").distinct()
        ) == [(split,)]
