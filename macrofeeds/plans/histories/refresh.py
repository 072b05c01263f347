"""Incrementally refresh the stored histories and summarize each series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lag, max_by

from macrofeeds.plans.feeds.fiscal_forecasts import FISCAL_FORECAST_HISTORY
from macrofeeds.plans.feeds.increments import collect_incrementally, input_landing
from macrofeeds.plans.feeds.pmi import PMI_HISTORY
from macrofeeds.plans.feeds.reservoirs import RESERVOIR_LEVELS
from macrofeeds.plans.histories.combined import SERIES_KEYS, load_observations
from macrofeeds.workspace import Workspace

SERIES_SUMMARY_SCHEMA = (
    "feed string, url string, series string, n_days int, n_new_days int, first_day date, "
    "last_day date, value double, low double, high double, previous_day date, change double"
)


def summarize_series(observations: DataFrame) -> DataFrame:
    """Return each series' date range, value range, latest value and latest change."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    daily_df = (
        observations.groupBy(*SERIES_KEYS, "day")
        .agg(
            max_by("value", "rank").alias("value"),
            bool_or("is_given").alias("is_given"),
        )
        .withColumn("previous_day", lag("day").over(series_window))
        .withColumn("change", col("value") - lag("value").over(series_window))
    )
    return daily_df.groupBy(*SERIES_KEYS).agg(
        count("*").cast("int").alias("n_days"),
        count_if(~col("is_given")).cast("int").alias("n_new_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *[
            max_by(name, "day").alias(name)
            for name in ("value", "previous_day", "change")
        ],
    )


def history_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new captures into the three stored histories and return a summary of each series.

    `n_new_days` counts the days missing from the series' seed history. When this job and
    `run_all_feeds` share an output directory, they extend the same histories without repeating
    each other's work.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    landing_zones = [
        input_landing(workspace, name) for name in ("captures", "downloads")
    ]
    collectors = [RESERVOIR_LEVELS, FISCAL_FORECAST_HISTORY, PMI_HISTORY]
    if errors := collect_incrementally(
        workspace, collectors, *landing_zones, files_per_batch
    ):
        raise ExceptionGroup("Not all histories could be extended", errors)
    table = workspace.table("history_refresh/standings", SERIES_SUMMARY_SCHEMA)
    table.replace(summarize_series(load_observations(workspace)))
    return table.read()


JOBS = (history_refresh,)
