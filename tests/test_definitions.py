"""Compare each job that has an exact result with its SQL definition, and check its query plan."""

import re

import pytest

from shelfcast.plans.catalog import discover_jobs
from shelfcast.plans.definitions import load_sql_definitions
from tests.support import assert_same_rows, get_query_plan, run_sql

SQL_DEFINITIONS = load_sql_definitions()

# Spark and DuckDB may break ties differently when rounding percentages.
TOLERANCES = {"pct_error": 0.01 + 1e-9}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_job_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = discover_jobs()[name](spark, data_dir)
    assert_same_rows(
        result.toArrow(), run_sql(data_dir, SQL_DEFINITIONS[name]), TOLERANCES
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
