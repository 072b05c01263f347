"""Test every deterministic job against its SQL or brute-force reference on the sample data."""

import re

import pytest

from macrofeeds.catalog import jobs, get_sql_definitions
from tests.brute_force.documents import JOB_NAMES, ExpectedResults
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_checks_concurrently,
    get_physical_plan,
    recorded_plans,
    sample_dir,
)

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture(scope="module")
def checks(spark, request):
    expected = ExpectedResults(sample_dir())
    jobs_by_name = jobs()

    def check_job(name: str) -> None:
        result_df = jobs_by_name[name](spark, sample_dir())
        if name in JOB_NAMES:
            assert_rows(result_df.drop("detail"), getattr(expected, name)())
        else:
            assert_matches_sql(result_df, name, sample_dir())
        assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result_df))

    with recorded_plans(spark) as materialized:
        futures = run_checks_concurrently(request, check_job)
    for _, df in materialized:
        assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(df))
    return futures


@pytest.mark.parametrize("name", [*JOB_NAMES, *get_sql_definitions()])
def test_result_matches_reference(checks, name):
    checks[name].result()
