"""Test that every job returns an empty DataFrame with its documented schema on empty input."""

import re
from pathlib import Path

import pytest

from macrofeeds.catalog import jobs
from tests.support import Inputs, run_checks_concurrently

RESULTS_PAGE = Path(__file__).parents[1] / "docs" / "results.md"


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory):
    inputs = Inputs(spark, tmp_path_factory.mktemp("empty"))
    jobs_by_name = jobs()
    documented_schemas = dict(
        re.findall(r"\| `(\w+)` \| `(.*)` \|", RESULTS_PAGE.read_text())
    )

    def check_job(name: str) -> None:
        result_df = jobs_by_name[name](spark, inputs.data_dir)
        assert result_df.collect() == []
        assert ", ".join(map(" ".join, result_df.dtypes)) == documented_schemas[name]

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", jobs())
def test_returns_empty_result_with_documented_schema(checks, name):
    checks[name].result()
