"""Test the log-link GLM and forward selection, which absorb series fixed effects, against dense reference fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, date_add, datediff, exp, floor, isnull, lit, when

from shelfcast.features.selection import ForwardSelection
from shelfcast.models.log_link import LogLinkModel, LogLinkRegression
from shelfcast.plans import feature_tables, warehouse_models
from tests.learning import KEY_COLUMNS, to_epoch_days, run_reference_query, sides
from tests.support import SERIES, day, panel, rows, to_pandas


def fit_dense_log_link_glm(
    design: np.ndarray, y: np.ndarray, power: float
) -> np.ndarray:
    log_mu = np.log(y + y.mean() / 10)
    for _ in range(25):
        sqrt_weights = np.exp(log_mu * (1 - power / 2))
        working_response = log_mu + y / np.exp(log_mu) - 1
        coefficients = np.linalg.lstsq(
            design * sqrt_weights[:, None], working_response * sqrt_weights
        )[0]
        log_mu = design @ coefficients
    return coefficients


class TestLogLink:
    @pytest.mark.parametrize(
        "folder, power", [("small_dir", 1.0), ("odd_dir", 1.0), ("small_dir", 1.5)]
    )
    def test_job_matches_dense_solution(self, spark, request, folder, power):
        data_dir = request.getfixturevalue(folder)
        train, test = sides(data_dir)
        combined = pd.concat([train, test], ignore_index=True).fillna(
            {"warehouse": "null"}
        )
        dates = pd.to_datetime(combined.date)
        holidays = pd.read_parquet(f"{data_dir}/holidays.parquet").holiday_date
        dummies = map(
            pd.get_dummies, (combined.warehouse, dates.dt.weekday, dates.dt.month)
        )
        design = np.column_stack(
            [*dummies, to_epoch_days(dates) / 1000 - 16, combined.date.isin(holidays)]
        )
        totals = combined.warehouse.map(
            combined[: len(train)].groupby("warehouse").daily_demand.sum()
        )
        fit_mask = (totals > 0) & (combined.index < len(train))
        expected = np.exp(
            design
            @ fit_dense_log_link_glm(
                design[fit_mask], combined.daily_demand[fit_mask].to_numpy(), power
            )
        )

        result = to_pandas(
            warehouse_models.poisson_glm_forecast(spark, data_dir, power), *KEY_COLUMNS
        )
        assert result[KEY_COLUMNS].equals(test[KEY_COLUMNS]) and result.actual.equals(
            test.daily_demand
        )
        np.testing.assert_allclose(
            result.prediction, (expected * np.sign(totals))[len(train) :], rtol=1e-5
        )

    def test_recovers_shared_effects_and_exponential_decay_across_many_series(
        self, spark, tmp_path
    ):
        t = col("id") % 20
        on_offer = (col("id") % 3 == 0).alias("on_offer")
        y = (1 + floor(col("id") / 20)) * exp(-0.3 * t) * (1 + on_offer.cast("int"))
        columns = floor(col("id") / 20).alias("series"), date_add(
            lit(day(0)), t.cast("int")
        ).alias("date")
        df = spark.range(20 * 4200).select(*columns, y.alias("y"), on_offer)
        fitted = LogLinkRegression(SERIES, predictors=["on_offer"]).fit(
            df.where(col("date") < day(10))
        )
        fitted.save(str(tmp_path / "model"))
        model = LogLinkModel.load(str(tmp_path / "model"))
        result = to_pandas(model.transform(df))
        np.testing.assert_allclose(result.prediction, result.y, rtol=1e-7)
        assert np.exp(model.coefficients["on_offer"]) == pytest.approx(2)

    def test_predicts_zero_for_zero_demand_weekday_and_null_for_unseen_categories(
        self, spark
    ):
        t = np.arange(40)
        df = panel(
            spark,
            {
                None: 7.0 * (t % 7 != 2),
                "zero": 1.0 * (t > 27),
                "new": np.where(t > 27, 1, np.nan),
            },
        )
        result = to_pandas(
            LogLinkRegression(SERIES).fit(df.where(col("date") < day(28))).transform(df)
        )
        unseen = (result.series == "new") | (result.date >= day(31))
        assert (
            result.prediction.isna() == unseen
        ).all() and result.prediction.min() == 0
        np.testing.assert_allclose(
            result.prediction[~unseen],
            (result.y * result.series.isna())[~unseen],
            atol=1e-6,
        )

    def test_accepts_empty_input_and_rejects_negative_values(self, spark):
        df = panel(spark, {"a": [1.0, -1.0]})
        assert (
            rows(LogLinkRegression(SERIES).fit(df.limit(0)).transform(df), "prediction")
            == [(None,)] * 2
        )
        with pytest.raises(ValueError, match="negative"):
            LogLinkRegression(SERIES).fit(df)


class TestForwardSelection:
    @pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
    def test_job_matches_refitting_for_every_candidate(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        train = run_reference_query(data_dir, "seasonal_design_table").query(
            "side == 'training'"
        )
        features = train.drop(columns=[*KEY_COLUMNS, "side"]).astype(float)
        features = features - features.groupby(train.warehouse, dropna=False).transform(
            "mean"
        )
        features = (features / np.sqrt((features**2).sum())).fillna(0)
        demand = features.pop("daily_demand").to_numpy()
        selected = []
        expected = []

        def compute_r2(names: list[str]) -> float:
            design = features[names].to_numpy()
            return (
                demand @ design @ np.linalg.lstsq(design, demand, rcond=1e-9)[0]
                if names
                else 0.0
            )

        for step in range(1, 11):
            scores = {name: compute_r2([*selected, name]) for name in features}
            best = min(
                name for name in scores if scores[name] >= max(scores.values()) - 1e-9
            )
            gain_and_r2 = scores[best] - compute_r2(selected), scores[best]
            expected.append(
                (
                    step,
                    best,
                    *(pytest.approx(value, abs=1e-10) for value in gain_and_r2),
                )
            )
            selected.append(best)
        assert (
            features.shape[1] == 45
            and rows(feature_tables.forward_feature_selection(spark, data_dir))
            == expected
        )

    def test_excludes_collinear_features_and_per_series_constants(self, spark):
        t = datediff("date", lit(day(0)))
        a = t % 5
        b = t % 3
        level = when(isnull("series"), 0.1).otherwise(900.0)
        candidates = {
            "a": a,
            "a_copy": 7 - 2 * a,
            "b": b,
            "both": a - b,
            "level": level,
            "empty": lit(None),
        }
        df = panel(spark, {None: np.zeros(60), "big": np.zeros(60)}).withColumns(
            candidates
        )
        selector = ForwardSelection(SERIES, list(candidates))
        synthetic_df = df.withColumn("y", level + 3 * a + b)
        assert selector.fit(synthetic_df).transform(synthetic_df).columns == [
            "series",
            "date",
            "y",
            "a",
            "b",
        ]
        assert (
            selector.gains(df.withColumn("y", level))
            == selector.gains(df.limit(0))
            == {}
        )
