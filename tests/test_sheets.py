"""Tests for block-based training, which shares one packed copy of the rows and should match MLlib's matrix fits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from shelfcast.models import workflow
from shelfcast.models.regressors import boosted_trees, linear
from shelfcast.models.workflow import DesignMatrix, Workflow
from tests.support import SERIES, day, panel, to_pandas


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(8)
    is_month_end = np.array([day(t).day >= 27 for t in range(600)])
    scales = {
        name: rng.lognormal(4, 1) * (1 + is_month_end * rng.random())
        for name in (None, "a", "b")
    }
    return panel(
        spark, {name: scale * rng.gamma(9, size=600) for name, scale in scales.items()}
    ).localCheckpoint()


@pytest.fixture
def use_blocks(monkeypatch):
    """Return a function that forces block-based training on small inputs and disables matrix construction."""

    def enable_blocks():
        for module in ("bagging", "boosting", "ridge"):
            monkeypatch.setattr(f"shelfcast.models.{module}.LEAST_ROWS", 1)
        monkeypatch.delattr(DesignMatrix, "matrix")

    return enable_blocks


def test_score_matches_transform_for_null_dates(frame, use_blocks):
    use_blocks()
    df = frame.withColumn("date", when(col("date") > day(0), col("date")))
    has_date = col("date").isNotNull()
    design = DesignMatrix(df, SERIES, samples=[has_date], held_out=[~has_date])
    ((model,),) = design.fit([linear()])
    expected = to_pandas(model.transform(df.where(~has_date)), "y").prediction
    assert len(expected) == 3
    np.testing.assert_allclose(
        to_pandas(design.score(model, 0), "actual").prediction, expected, rtol=1e-12
    )


@pytest.mark.parametrize("regressor", [linear, boosted_trees])
def test_rejects_infinite_feature_values(frame, use_blocks, regressor):
    use_blocks()
    invalid_df = frame.withColumn(
        "price", when(col("date") == day(9), float("inf")).otherwise(1.0)
    )
    with pytest.raises(Exception, match="neither NaN nor infinite"):
        Workflow(SERIES, regressor()).fit(invalid_df)
