"""Compaction, revision and consensus jobs for the append-only forecast history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    date_sub,
    explode,
    first,
    lag,
    last_day,
    lead,
    least,
    min_by,
    row_number,
    when,
)

from macrofeeds.functions.numbers import local_number
from macrofeeds.operators.sequences import exact_medians
from macrofeeds.plans.histories.stored import FORECAST_KEYS, FORECAST_HISTORY
from macrofeeds.workspace import Workspace

FORECAST_SERIES_KEYS = ("url", "topic", "target_year")
FORECAST_VALIDITY_DAYS = 90


def forecast_history_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the forecast history and flag duplicates with conflicting values.

    Keeps the first stored copy; `entry_id` is null unless that copy came from the input history
    (`is_given`). The result replaces the history that the daily run appends to, but only after it
    is fully written. Compacted captures are never appended again, and compaction is idempotent.
    """
    space = Workspace(spark, data_dir, out_dir)
    FORECAST_HISTORY.compact(space)
    entry_id = when(col("is_given"), col("entry_id")).alias("entry_id")
    return FORECAST_HISTORY.read(space).select(
        *FORECAST_KEYS, entry_id, "value_text", "n_copies", "conflict"
    )


def get_first_stored_forecasts(history: DataFrame) -> DataFrame:
    """Return each forecast's first stored `value`, dropping forecasts where it is not numeric."""
    value = min_by(local_number(col("value_text")), "entry_order")
    return history.groupBy(*FORECAST_KEYS).agg(value.alias("value")).dropna()


def forecast_revisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the changes between releases for each forecaster, topic and target year."""
    release_window = Window.partitionBy(*FORECAST_SERIES_KEYS).orderBy("release_date")
    value = col("value")
    return get_first_stored_forecasts(
        FORECAST_HISTORY.read(Workspace(spark, data_dir, out_dir))
    ).select(
        *FORECAST_SERIES_KEYS,
        "release_date",
        row_number().over(release_window).alias("release_no"),
        value,
        lag("release_date").over(release_window).alias("previous_date"),
        (value - lag(value).over(release_window)).alias("revision"),
        (value - first(value).over(release_window)).alias("drift"),
    )


def forecast_consensus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the range and exact median of the forecasts active at each month end.

    A forecast is valid for 90 days, unless the same forecaster supersedes it sooner.
    """
    next_release_date = lead("release_date").over(
        Window.partitionBy(*FORECAST_SERIES_KEYS).orderBy("release_date")
    )
    valid_until = least(
        date_add("release_date", FORECAST_VALIDITY_DAYS), date_sub(next_release_date, 1)
    )
    month_offsets = range(FORECAST_VALIDITY_DAYS // 28 + 1)
    month_ends = array(
        *[last_day(add_months("release_date", n)) for n in month_offsets]
    )
    active_forecasts = (
        get_first_stored_forecasts(
            FORECAST_HISTORY.read(Workspace(spark, data_dir, out_dir))
        )
        .withColumn("stands_until", valid_until)
        .withColumn("month_end", explode(month_ends))
        .where(col("month_end") <= col("stands_until"))
    )
    consensus = exact_medians(
        active_forecasts, ["topic", "target_year", "month_end"], "value"
    )
    return consensus.withColumnRenamed("n", "n_sources")


JOBS = (forecast_history_compaction, forecast_revisions, forecast_consensus)
