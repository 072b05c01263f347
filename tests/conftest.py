"""Shared local SparkSession, set to a DST time zone because results must be time zone independent."""

import pytest
from pyspark.sql import SparkSession

from macrofeeds.session import build_session
from tests.support import CLUSTER_LIKE_CONF, Inputs, recorded_plans, session_settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_on_a_cluster(spark):
    with session_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(spark, tmp_path)


@pytest.fixture
def plans(spark):
    with recorded_plans(spark) as recorded:
        yield recorded
