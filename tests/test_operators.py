from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    lit,
    sort_array,
    spark_partition_id,
)

from shelfcast import Series
from shelfcast.operators.accuracy import join_observed, verdict_report, with_error_trend
from shelfcast.operators.ensembles import average_forecasts
from shelfcast.operators.grids import (
    fill_gaps,
    future_frame,
    resample,
    observed_or_fill,
)
from shelfcast.operators.holidays import with_holiday_features
from shelfcast.operators.intervals import with_empirical_bounds
from shelfcast.operators.joins import null_safe_join, salted_join
from shelfcast.operators.orders import build_daily_panel, clean_orders
from shelfcast.operators.outliers import flag_inliers
from shelfcast.operators.ranking import (
    RangePartitionedValues,
    exact_quantiles,
    level_codes,
)
from shelfcast.operators.splits import (
    count_split,
    rolling_origins,
    explode_splits,
    time_split,
)
from shelfcast.operators.windows import DayWindows
from tests.support import SERIES, day, panel, get_query_plan, rows, table, to_pandas

SERIES_SCHEMA = "series string, date date, y double"


@pytest.fixture
def like_a_cluster(settings):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    settings(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def test_daily_panel_drops_returns_and_rounds_half_to_even(spark):
    orders = [
        ("2012/1/1", "100"),
        ("2012/01/01", "(40)"),
        ("2012/1/1", "0"),
        ("2012/1/2", "2.5"),
        ("2016/12/31", "3.5"),
    ]
    orders += [("2011/12/31", "1"), ("2017/1/1", "1"), (None, "1"), ("2012/1/3", ".25")]
    raw_df = table(
        spark,
        [(None, *order) for order in orders],
        "warehouse string, order_date string, order_demand string",
    )
    assert rows(build_daily_panel(clean_orders(raw_df)), "date", "daily_demand") == [
        (date(2012, 1, 1), 100),
        (date(2012, 1, 2), 2),
        (date(2012, 1, 3), 0),
        (date(2016, 12, 31), 4),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_exact_quantiles_match_numpy_across_partitions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "large": rng.normal(size=4001),
        "tied": np.r_[np.full(900, 5.0), rng.integers(0, 10, 100)],
        None: np.array([1.0, 2, 3, 100]),
        "single": np.array([7.0]),
    }
    records = [
        (key, float(value)) for key, group in groups.items() for value in group
    ] + [("large", None)]
    probabilities = {"lowest": 0.0, "q1": 0.25, "p95": 0.95, "highest": 1.0}
    result = exact_quantiles(
        table(spark, records, "key string, value double"),
        ["key"],
        "value",
        probabilities,
    ).collect()
    assert len(result) == len(groups)
    for key, n, *quantiles in result:
        assert n == len(groups[key])
        assert quantiles == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


@pytest.mark.usefixtures("like_a_cluster")
def test_level_codes_follow_code_point_order_across_partitions(spark):
    levels = [f"P{i}" for i in range(500)] + ["", "Ｐ", "\U0001f4e6", "a", "Z"]
    codes_df = level_codes(
        table(spark, [(level,) for level in [*levels, "a", None]], "label string"),
        ["label"],
    )
    assert rows(codes_df, "code", "level", "n") == [
        (code, level, 1 + (level == "a")) for code, level in enumerate(sorted(levels))
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_distributes_skewed_key_and_preserves_rows(spark):
    skewed_df = table(
        spark,
        [(None if i < 900 else f"k{i % 3}", i) for i in range(1000)],
        "key string, id int",
    )
    lookup_df = table(
        spark,
        [(None, 900, "heavy"), ("k0", 34, "light"), ("k9", 500, "unused")],
        "key string, n long, tag string",
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "n", rows_per_task=30)
    assert rows(joined_df) == rows(
        null_safe_join(skewed_df, lookup_df.drop("n"), ["key"], "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id())
        .agg(count("tag").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < 300
    )


def test_values_on_iqr_fence_are_inliers(spark):
    flagged_df = flag_inliers(
        panel(spark, {"edge": [1, 2, 3, 4, 7], "far": [1, 2, 3, 100]}), SERIES
    )
    assert rows(flagged_df.where("not inlier"), "series", "y") == [("far", 100)]


def test_error_trend_ignores_outliers_and_requires_enough_points(spark):
    errors_df = panel(spark, {"a": [1, 3, 2, 6, 500], "two": [1, 2], None: [1]})
    result = to_pandas(with_error_trend(errors_df, SERIES), "series", "date")
    assert result.trend.tolist() == pytest.approx(
        [0.9, 2.3, 3.7, 5.1, np.nan, 1, 2, np.nan], nan_ok=True
    )
    assert result.trend_se.notna().tolist() == [True] * 4 + [False] * 4


def test_verdict_shares_are_global_by_default_and_optionally_per_series(spark):
    counts = {"A": (296, 7), "C": (283, 9), "J": (243, 35), "S": (288, 12)}
    verdicts = [
        (name, day(t), "Failed" if t < failed else "Passed")
        for name, (failed, passed) in counts.items()
        for t in range(failed + passed)
    ]
    df = table(spark, verdicts, "series string, date date, verdict string")
    report = to_pandas(verdict_report(df, SERIES), "series", "verdict")
    assert report.share.tolist() == [
        0.252,
        0.006,
        0.241,
        0.008,
        0.207,
        0.030,
        0.246,
        0.010,
    ]
    assert set(report.caption) == {"Forecasting from 2014-01-01 to 2014-10-30"}
    assert (
        to_pandas(
            verdict_report(df, SERIES, share_within_series=True), "series", "verdict"
        ).share[1]
        == 0.023
    )


def test_observations_are_matched_by_key_not_by_position(spark):
    forecasts_df = panel(spark, {None: [1, 2], "a": [3]}).withColumnRenamed(
        "y", "predicted"
    )
    scored_df = join_observed(
        forecasts_df, panel(spark, {"a": [30], None: [np.nan, 20]}), SERIES
    )
    assert rows(scored_df, "predicted", "observed") == [(1, None), (2, 20), (3, 30)]


def test_empirical_bounds_use_only_earlier_errors(spark):
    observed_df = panel(spark, {"a": [11, 7, 12.9, 500]}).withColumnRenamed(
        "y", "observed"
    )
    scored_df = observed_df.withColumn("predicted", lit(10.0))
    result = to_pandas(with_empirical_bounds(scored_df, SERIES, lit(day(1))), "date")
    assert result.conf_hi.tolist() == pytest.approx([12.9, 12.9])
    assert result.covered.tolist() == [True, False]


def test_average_forecasts_ignores_null_forecasts(spark):
    forecasts_df = table(
        spark,
        [("a", day(0), y, model_id) for model_id, y in enumerate([10, 20, 60, None])],
        f"{SERIES_SCHEMA}, model int",
    )
    averages_df = average_forecasts(forecasts_df, SERIES, "model", {0: 2, 3: 100})
    assert rows(averages_df, "n_sources", "mean", "median", "weighted") == [
        (3, 30, 20, 25)
    ]


def test_zero_lag_is_rejected_to_prevent_leakage(spark):
    with pytest.raises(ValueError, match="own day"):
        DayWindows(SERIES).lags([0])


@pytest.mark.parametrize("name_bytes", [0, 100])
def test_holiday_names_are_broadcast_only_within_size_threshold(
    spark, settings, monkeypatch, name_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("shelfcast.operators.holidays.BROADCAST_NAME_BYTES", name_bytes)
    holidays = [
        (day(1), "b"),
        (day(1), "a"),
        (day(1), "a"),
        (day(2), None),
        (None, "undated"),
    ]
    df = table(
        spark,
        [("s", date, 1.0) for date in (None, day(0), day(1), day(2))],
        SERIES_SCHEMA,
    )
    result_df = with_holiday_features(
        df, "date", table(spark, holidays, "holiday_date date, holiday_name string")
    )
    assert ("SortMergeJoin" in get_query_plan(result_df)) == (name_bytes == 0)
    assert rows(result_df, "date", "holiday_names") == [
        (None, None),
        (day(0), None),
        (day(1), "a; b"),
        (day(2), None),
    ]


def test_empty_holiday_table_yields_null_distances(spark):
    empty_df = table(spark, [], "holiday_date date, holiday_name string")
    assert rows(with_holiday_features(panel(spark, {"a": [1]}), "date", empty_df)) == [
        ("a", day(0), 1, False, None, None, None)
    ]


class TestSplits:
    def test_time_split_holds_out_last_twelve_months(self, spark):
        df = table(
            spark,
            [
                ("a", date(*ymd), 1)
                for ymd in ((2015, 12, 30), (2015, 12, 31), (2016, 12, 30))
            ],
            SERIES_SCHEMA,
        )
        split = time_split(df, "date", "12 month")
        assert rows(split.training(df), "date") == [(date(2015, 12, 30),)]
        assert split.testing(df).count() == 2

    def test_rolling_origins_use_sliding_windows_and_exclude_reserved_period(
        self, spark
    ):
        df = panel(spark, {"a": range(10)})
        splits_df = explode_splits(
            df,
            rolling_origins(
                df, "date", "2 days", slices=2, initial="3 days", reserve="1 day"
            ),
        )
        assert rows(
            splits_df.groupBy("slice_id", "side").agg(
                sort_array(collect_list("y")).alias("ys")
            )
        ) == [
            (1, "testing", [7, 8]),
            (1, "training", [4, 5, 6]),
            (2, "testing", [5, 6]),
            (2, "training", [2, 3, 4]),
        ]

    @pytest.mark.usefixtures("like_a_cluster")
    @pytest.mark.parametrize(
        ("assess", "held_out"),
        [(0, 0), (7, 7), (1000, 99), (Fraction(3, 10), 30), (0.29, 29)],
    )
    def test_count_split_counts_distinct_dates(self, spark, assess, held_out):
        df = panel(spark, {"a": range(100), "b": range(100)})
        assert rows(
            count_split(df, "date", assess).testing(df).select("y").distinct()
        ) == [(y,) for y in range(100 - held_out, 100)]


class TestGrids:
    def ends(self, spark, *dates):
        return table(spark, [("a", row_date, 1) for row_date in dates], SERIES_SCHEMA)

    def test_daily_future_frame_covers_six_month_horizon(self, spark):
        dates = rows(
            future_frame(self.ends(spark, date(2016, 12, 30)), SERIES, "6 months"),
            "date",
        )
        assert (len(dates), dates[0], dates[-1]) == (
            182,
            (date(2016, 12, 31),),
            (date(2017, 6, 30),),
        )

    def test_monthly_future_frame_aligns_to_month_end(self, spark):
        dates = rows(
            future_frame(
                self.ends(spark, date(2016, 1, 31)), SERIES, "1 year", "1 month"
            ),
            "date",
        )
        assert (len(dates), dates[0], dates[1]) == (
            12,
            (date(2016, 2, 29),),
            (date(2016, 3, 31),),
        )

    def test_future_frame_infers_sub_hourly_frequency(self, spark):
        records = [
            ("a", datetime(2016, 10, 15, 23, minute), 1) for minute in (0, 15, 45)
        ]
        future_df = future_frame(
            table(spark, records, "series string, date timestamp_ntz, y double"),
            SERIES,
            "45 minutes",
        )
        assert rows(future_df, "date", "step_seconds") == [
            (datetime(2016, 10, 16, 0, minute), 900) for minute in (0, 15, 30)
        ]

    def test_fill_gaps_upsamples_daily_series(self, spark):
        filled_df = fill_gaps(
            panel(spark, {None: [1, 2]}), SERIES, "12 hours"
        ).withColumn("zeroed", observed_or_fill("y", 0.0))
        assert rows(filled_df, "date", "y", "zeroed") == [
            (datetime(2014, 1, 1), 1, 1),
            (datetime(2014, 1, 1, 12), 1, 0),
            (datetime(2014, 1, 2), 2, 2),
        ]

    def test_missing_months_are_filled(self, spark):
        monthly_df = resample(
            self.ends(spark, date(2014, 1, 9), date(2014, 1, 20), date(2016, 1, 5)),
            SERIES,
            "month",
        )
        result = to_pandas(
            fill_gaps(monthly_df, SERIES, "1 month").withColumn(
                "y", observed_or_fill("y", 0.0)
            ),
            "date",
        )
        assert result.y.tolist() == [2, *[0] * 23, 1]


def test_series_requires_key_column():
    assert Series("sku", "date", "units").keys == ("sku",)
    with pytest.raises(ValueError, match="key column"):
        Series((), "date", "units")


def test_range_partitioned_values_support_rank_lookup_per_group(spark):
    records = [("a", value, 3) for value in range(0, 400, 2)] + [
        (None, 5, 1),
        (None, 9, 1),
        ("short", 1, 2),
    ]
    values = RangePartitionedValues(
        table(spark, records, "key string, value int, copies int"),
        ["key"],
        "value",
        "copies",
    )
    ranks_df = table(
        spark,
        [("a", 0), ("a", 452), (None, 1), ("short", 2), ("absent", 0)],
        "key string, place int",
    )
    assert rows(values.at(ranks_df, "place")) == [
        (None, 1, 9, 1),
        ("a", 0, 0, 0),
        ("a", 452, 300, 450),
    ]
