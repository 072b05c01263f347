"""Operators for time series with at most one row per day or month.

The calendar bounds the size of such a series regardless of how often its source was polled, so
ordinary window functions are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
)

from macrofeeds.functions.dates import month_index


def day_range_window(keys: Sequence[str], day_col: str = "day") -> WindowSpec:
    """Return a window whose range frames are measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(unix_date(day_col))


def month_range_window(keys: Sequence[str], month_col: str = "month") -> WindowSpec:
    """Return a window whose range frames are measured in calendar months."""
    return Window.partitionBy(*keys).orderBy(month_index(col(month_col)))


def forward_fill_daily(
    df: DataFrame, keys: Sequence[str], day_col: str = "day"
) -> DataFrame:
    """Forward-fill missing days within each key, adding the days since the source row as `age_days`."""
    gap_days = datediff(
        lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col)), day_col
    )
    return (
        df.withColumn("_ages", sequence(lit(0), coalesce(gap_days - 1, lit(0))))
        .withColumn("age_days", explode("_ages"))
        .withColumn(day_col, date_add(day_col, "age_days"))
        .drop("_ages")
    )
