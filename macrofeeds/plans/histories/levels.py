"""Daily series, seasonal statistics and outlier checks for the reservoir level history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    avg,
    col,
    collect_list,
    concat,
    count,
    lit,
    map_from_entries,
    min_by,
    month,
    percentile_approx,
    row_number,
    sort_array,
    struct,
    transform,
    trunc,
    try_element_at,
)

from macrofeeds.functions.arrays import median_of_sorted
from macrofeeds.functions.dates import day_first_date
from macrofeeds.functions.numbers import percent_hundredths
from macrofeeds.operators.calendar import day_range_window, forward_fill_daily
from macrofeeds.operators.keyed import first_per_key, lookup_join
from macrofeeds.plans.histories.stored import LEVEL_HISTORY
from macrofeeds.session import materialize
from macrofeeds.sinks.exports import csv_line, write_lines
from macrofeeds.workspace import Workspace

SERIES_KEYS = ("url", "subsystem")
SPIKE_WINDOW_DAYS = 7
SPIKE_MIN_NEIGHBOURS = 3
SPIKE_THRESHOLD_POINTS = 10


def get_daily_levels(history: DataFrame) -> DataFrame:
    """Return the first parseable `level` per series and day, along with its exact `hundredths`."""
    parsed_df = history.select(
        *SERIES_KEYS,
        "entry_id",
        "entry_order",
        day_first_date(col("day_text")).alias("day"),
        percent_hundredths(col("level_text")).alias("hundredths"),
    ).dropna()
    return (
        parsed_df.groupBy(*SERIES_KEYS, "day")
        .agg(
            min_by("entry_id", "entry_order").alias("entry_id"),
            min_by("hundredths", "entry_order").alias("hundredths"),
        )
        .withColumn("level", col("hundredths") / 100)
    )


def reservoir_daily_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forward-fill each series to daily frequency and add its trailing 30-day mean."""
    levels = get_daily_levels(LEVEL_HISTORY.read(Workspace(spark, data_dir, out_dir)))
    last_30_days = Window.partitionBy(*SERIES_KEYS).orderBy("day").rowsBetween(-29, 0)
    return forward_fill_daily(levels, SERIES_KEYS).select(
        *SERIES_KEYS,
        "day",
        "level",
        "age_days",
        (avg("hundredths").over(last_30_days) / 100).alias("mean_30d"),
    )


def reservoir_seasonal_anomaly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare each month's level with the same month in prior years and flag record lows."""
    monthly_df = (
        get_daily_levels(LEVEL_HISTORY.read(Workspace(spark, data_dir, out_dir)))
        .groupBy(*SERIES_KEYS, trunc("day", "month").alias("month"))
        .agg(
            count("*").cast("int").alias("n_days"),
            (avg("hundredths") / 100).alias("mean_level"),
            F.min("level").alias("min_level"),
        )
    )
    earlier_years = (
        Window.partitionBy(*SERIES_KEYS, month("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_df.withColumns(
        {
            "n_years": count("*").over(earlier_years).cast("int"),
            "normal_level": avg("mean_level").over(earlier_years),
            "record_low": col("min_level") < F.min("min_level").over(earlier_years),
        }
    )


def reservoir_spike_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find likely collection errors: levels over 10 points from the surrounding weeks' median."""
    day_window = day_range_window(SERIES_KEYS)
    before = day_window.rangeBetween(-SPIKE_WINDOW_DAYS, -1)
    after = day_window.rangeBetween(1, SPIKE_WINDOW_DAYS)
    level_list = collect_list("hundredths")
    median = median_of_sorted(col("neighbours"))
    return (
        get_daily_levels(LEVEL_HISTORY.read(Workspace(spark, data_dir, out_dir)))
        .withColumn(
            "neighbours",
            sort_array(concat(level_list.over(before), level_list.over(after))),
        )
        .withColumn("n_neighbours", array_size("neighbours"))
        .where(col("n_neighbours") >= SPIKE_MIN_NEIGHBOURS)
        .where(F.abs(col("hundredths") - median) > SPIKE_THRESHOLD_POINTS * 100)
        .withColumn("median_level", median / 100)
        .select(
            *SERIES_KEYS, "day", "entry_id", "level", "n_neighbours", "median_level"
        )
    )


def approx_level_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate level percentiles per subsystem and month of the year, over all sources and years.

    The percentiles come from mergeable sketches and have a rank error of at most 0.1%.
    """
    percentiles = percentile_approx("level", [0.1, 0.5, 0.9], accuracy=1000)
    return (
        get_daily_levels(LEVEL_HISTORY.read(Workspace(spark, data_dir, out_dir)))
        .groupBy("subsystem", month("day").alias("month_of_year"))
        .agg(
            count("*").alias("n_readings"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(["p10", "p50", "p90"])
            ],
        )
    )


def reservoir_wide_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each source's history as a CSV file with a column per subsystem, and return the lines.

    Columns differ by source, so the lines are built as text rather than with a pivot. Each
    collected list is bounded by the size of one output line.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    dated_df = (
        LEVEL_HISTORY.read(workspace)
        .withColumn("day", day_first_date(col("day_text")))
        .dropna(subset="day")
    )
    deduplicated_df = materialize(
        first_per_key(dated_df, [*SERIES_KEYS, "day"], ["entry_order"])
    )
    subsystem_names = sort_array(
        collect_list(struct("first_id", "subsystem"))
    ).subsystem
    headers = (
        deduplicated_df.groupBy(*SERIES_KEYS)
        .agg(F.min("entry_order").alias("first_id"))
        .groupBy("url")
        .agg(subsystem_names.alias("names"))
    )
    levels_by_subsystem = map_from_entries(
        collect_list(struct("subsystem", "level_text"))
    )
    daily_df = (
        deduplicated_df.groupBy("url", "day", "day_text")
        .agg(levels_by_subsystem.alias("levels"))
        .withColumn(
            "line_no", row_number().over(Window.partitionBy("url").orderBy("day"))
        )
    )
    ordered_levels = transform("names", lambda name: try_element_at("levels", name))
    header = csv_line(array_prepend("names", "")).alias("line")
    record = csv_line(concat(array("day_text"), ordered_levels))
    header_lines = headers.select("url", lit(0).alias("line_no"), header)
    day_lines = lookup_join(daily_df, headers, ["url"]).select("url", "line_no", record)
    lines = materialize(header_lines.union(day_lines))
    write_lines(lines, workspace.path("reservoir_wide_export/files"))
    return lines


JOBS = (
    reservoir_daily_series,
    reservoir_seasonal_anomaly,
    reservoir_spike_check,
    approx_level_percentiles,
    reservoir_wide_export,
)
