"""Test jobs against their SQL definitions on edge-case rows spread over many partitions."""

import pytest

from macrofeeds.catalog import jobs, get_sql_definitions
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    Inputs,
    assert_matches_sql,
    run_checks_concurrently,
    session_settings,
)


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory):
    inputs = Inputs(spark, tmp_path_factory.mktemp("odd"))
    jobs_by_name = jobs()
    for table, rows in generate_edge_case_tables(seed=1).items():
        inputs.add(table, rows)

    def check_job(name: str) -> None:
        # Each job gets a fresh output directory, so no analysis reads another job's output.
        assert_matches_sql(
            jobs_by_name[name](spark, inputs.data_dir), name, inputs.data_dir
        )

    with session_settings(spark, CLUSTER_LIKE_CONF):
        return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", get_sql_definitions())
def test_result_matches_reference_sql(checks, name):
    checks[name].result()
