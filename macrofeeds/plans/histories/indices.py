"""Monthly views of the stored purchasing managers' indices (PMI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    max_by,
    row_number,
    struct,
    trunc,
    when,
)

from macrofeeds.functions.dates import month_index
from macrofeeds.functions.numbers import is_finite
from macrofeeds.functions.urls import host
from macrofeeds.plans.feeds.pmi import SERIES_BY_CODE, UNKNOWN_SERIES, series_name
from macrofeeds.plans.histories.stored import load_index_history
from macrofeeds.workspace import Workspace

NEUTRAL_PMI_LEVEL = 50


def filter_valid_readings(history: DataFrame) -> DataFrame:
    """Return the readings that have a non-null day and a finite value."""
    return history.where(isnotnull("reading_day") & is_finite(col("actual")))


def get_monthly_values(history: DataFrame, keys: Sequence[str] = ("url",)) -> DataFrame:
    """Return the latest `actual` per key and month, breaking ties by highest `entry_order`."""
    return (
        filter_valid_readings(history)
        .groupBy(*keys, trunc("reading_day", "month").alias("month"))
        .agg(max_by("actual", struct("reading_day", "entry_order")).alias("actual"))
    )


def build_monthly_panel(history: DataFrame) -> DataFrame:
    """Pivot to one row per publisher `host` and `month`, with a column for each known index."""
    url = col("url")
    labeled_df = history.withColumns({"host": host(url), "series": series_name(url)})
    monthly_df = get_monthly_values(
        labeled_df.where(col("series") != UNKNOWN_SERIES), ["host", "series"]
    )
    return (
        monthly_df.groupBy("host", "month")
        .pivot("series", list(SERIES_BY_CODE.values()))
        .max("actual")
    )


def pmi_monthly_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each publisher's six indices as columns, one row per month, leaving gaps null."""
    return build_monthly_panel(load_index_history(Workspace(spark, data_dir, out_dir)))


def pmi_expansion_spells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find each index's runs of consecutive months above, at or below 50, with their extremes."""
    actual = col("actual")
    phase = (
        when(actual > NEUTRAL_PMI_LEVEL, "expansion")
        .when(actual < NEUTRAL_PMI_LEVEL, "contraction")
        .otherwise("flat")
    )
    url_window = Window.partitionBy("url")
    # Gaps and islands: the month index minus the row number is constant within a spell.
    spell_id = month_index(col("month")) - row_number().over(
        url_window.orderBy("phase", "month")
    )
    extreme = when(col("phase") == "expansion", F.max(actual)).otherwise(F.min(actual))
    return (
        get_monthly_values(load_index_history(Workspace(spark, data_dir, out_dir)))
        .withColumn("phase", phase)
        .withColumns(
            {
                "spell": spell_id,
                "is_last": col("month") == F.max("month").over(url_window),
            }
        )
        .groupBy("url", "phase", "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            count("*").cast("int").alias("n_months"),
            extreme.alias("extreme"),
            bool_or("is_last").alias("ongoing"),
        )
        .select(
            "url",
            "first_month",
            "last_month",
            "phase",
            "n_months",
            "extreme",
            "ongoing",
        )
    )


JOBS = (pmi_monthly_panel, pmi_expansion_spells)
