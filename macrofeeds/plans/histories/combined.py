"""Combine all stored histories into a single table of monthly time series."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    concat_ws,
    dayofmonth,
    lit,
    max_by,
    struct,
    trunc,
)

from macrofeeds.functions.dates import day_first_date
from macrofeeds.functions.numbers import local_number, percent_hundredths
from macrofeeds.operators.calendar import month_range_window
from macrofeeds.plans.histories.indices import filter_valid_readings
from macrofeeds.plans.histories.stored import (
    FORECAST_HISTORY,
    LEVEL_HISTORY,
    load_index_history,
)
from macrofeeds.workspace import Workspace

SERIES_KEYS = ("feed", "url", "series")
MONTHLY_SERIES_SCHEMA = (
    "feed string, url string, series string, month date, value double, n_days int, "
    "month_ago double, year_ago double"
)


def _to_observations(
    history: DataFrame,
    feed: str,
    series: Column,
    day: Column,
    value: Column,
    rank: Column,
) -> DataFrame:
    columns = {
        "feed": lit(feed),
        "series": series,
        "day": day,
        "value": value,
        "rank": rank,
    }
    return history.withColumns(columns).select("url", "is_given", *columns).dropna()


def load_observations(space: Workspace) -> DataFrame:
    """Load the parseable values of all three histories by `feed`, `url`, `series` and `day`.

    `rank` breaks ties within a day, with the highest taking precedence. It favors the last stored
    entry for index readings, which get revised, and the first stored entry for the other histories.
    """
    prefer_last = col("entry_order")
    prefer_first = -1 - col("entry_order")
    levels = _to_observations(
        LEVEL_HISTORY.read(space),
        "reservoirs",
        series=col("subsystem"),
        day=day_first_date(col("day_text")),
        value=percent_hundredths(col("level_text")) / 100,
        rank=prefer_first,
    )
    forecasts = _to_observations(
        FORECAST_HISTORY.read(space),
        "fiscal_forecasts",
        series=concat_ws("|", "topic", "target_year"),
        day=col("release_date"),
        value=local_number(col("value_text")),
        rank=prefer_first,
    )
    indices = _to_observations(
        filter_valid_readings(load_index_history(space)),
        "pmi",
        series=lit("actual"),
        day=col("reading_day"),
        value=col("actual"),
        rank=prefer_last,
    )
    return levels.union(forecasts).union(indices)


def macro_monthly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the last value per series and month in all three histories, with 1- and 12-month lags."""
    space = Workspace(spark, data_dir, out_dir)
    # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
    day_bit = call_function("shiftleft", lit(1).cast("long"), dayofmonth("day"))
    monthly = (
        load_observations(space)
        .groupBy(*SERIES_KEYS, trunc("day", "month").alias("month"))
        .agg(
            max_by("value", struct("day", "rank")).alias("value"),
            bit_count(bit_or(day_bit)).alias("n_days"),
        )
    )
    with_lags = monthly.withColumns(
        {
            name: F.max("value").over(
                month_range_window(SERIES_KEYS).rangeBetween(-lag, -lag)
            )
            for name, lag in (("month_ago", 1), ("year_ago", 12))
        }
    )
    table = space.table(
        "macro_monthly_series/series", MONTHLY_SERIES_SCHEMA, split_by=["feed"]
    )
    table.replace(with_lags)
    return table.read()


JOBS = (macro_monthly_series,)
