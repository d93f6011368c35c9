"""Test that the forecast archive aggregates known orders only once per issue date."""

from shelfcast.models.regressors import linear
from shelfcast.models.workflow import Workflow
from shelfcast.plans import warehouse_models
from tests.support import get_query_plan


def test_archive_run_fits_on_materialized_aggregates(spark, small_dir, monkeypatch):
    original_fit, plans = Workflow._fit, []
    monkeypatch.setattr(
        Workflow,
        "_fit",
        lambda workflow, df: plans.append(get_query_plan(df))
        or original_fit(workflow, df),
    )
    monkeypatch.setattr(warehouse_models, "boosted_trees", linear)
    assert not warehouse_models.forecast_archive_run(
        spark, small_dir, issues=["2016-03-31"]
    ).isEmpty()
    assert len(plans) == 1 and "Aggregate" not in plans[0]
