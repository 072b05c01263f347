"""Audit reports for maintainers of the watchlist, manual cell patches and history tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from macrofeeds.functions.dates import day_first_date
from macrofeeds.functions.numbers import percent_hundredths
from macrofeeds.functions.verdicts import first_failed_check, is_http_ok
from macrofeeds.operators.cells import PATCH_KEYS, is_body_cell, get_active_patches
from macrofeeds.plans.cells.changes import get_latest_scrapes
from macrofeeds.plans.histories.levels import SERIES_KEYS, get_daily_levels
from macrofeeds.plans.histories.stored import LEVEL_HISTORY
from macrofeeds.session import materialize
from macrofeeds.sources.tables import CAPTURE_ORDER, read_table
from macrofeeds.workspace import Workspace

RENAME_MAX_GAP_DAYS = 14
RENAME_MAX_STEP_POINTS = 10


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the watchlist with the captures and return a verdict for each URL in either.

    The verdict is 'unlisted', 'never_polled', 'never_answered', 'other_feed' (the latest tagged
    capture has a different feed), 'polled_after_end' (polled after its `last_day`) or 'ok'.
    """
    tagged_order = when(isnotnull("feed"), struct(*CAPTURE_ORDER))
    poll_stats = (
        read_table(spark, data_dir, "captures")
        .groupBy("url")
        .agg(
            max_by("feed", tagged_order).alias("captured_feed"),
            F.max("fetched_at").alias("last_polled_at"),
            F.max(when(is_http_ok(), col("fetched_at"))).alias("last_answered_at"),
        )
    )
    feed = col("feed")
    last_polled_on = to_date("last_polled_at")
    failed_check = first_failed_check(
        {
            "unlisted": feed.isNotNull(),
            "never_polled": isnotnull("last_polled_at"),
            "never_answered": isnotnull("last_answered_at"),
            "other_feed": coalesce("captured_feed", feed) == feed,
            "polled_after_end": last_polled_on <= coalesce("last_day", last_polled_on),
        }
    )
    return (
        read_table(spark, data_dir, "watchlist")
        .join(poll_stats, "url", "full")
        .withColumn("verdict", coalesce(failed_check, lit("ok")))
        .drop("first_day", "last_day")
    )


def cell_patch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each active cell patch still affects the latest scrape of its source.

    A patch is 'orphaned' if its cell no longer exists, 'redundant' if the cell already has the
    patched text, and 'effective' otherwise.
    """
    latest_cells = (
        get_latest_scrapes(read_table(spark, data_dir, "scraped_cells"))
        .where(is_body_cell())
        .select(*PATCH_KEYS, "doc_id", col("text").alias("scraped_text"))
    )
    verdict = (
        when(isnull("doc_id"), "orphaned")
        .when(col("scraped_text") == col("new_text"), "redundant")
        .otherwise("effective")
    )
    return (
        get_active_patches(read_table(spark, data_dir, "cell_patches"))
        .join(latest_cells, list(PATCH_KEYS), "left")
        .select(
            "patch_id",
            *PATCH_KEYS,
            "new_text",
            "scraped_text",
            verdict.alias("verdict")
        )
    )


def reservoir_history_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report data quality counts per series, since the analyses silently skip invalid rows.

    Unparseable dates, unparseable levels, duplicate days and valid days add up to `n_rows`.
    """
    level = percent_hundredths(col("level_text"))
    daily_stats = (
        LEVEL_HISTORY.read(Workspace(spark, data_dir, out_dir))
        .groupBy(*SERIES_KEYS, day_first_date(col("day_text")).alias("day"))
        .agg(
            count("*").alias("rows"),
            count(level).alias("levels"),
            (F.min(level) != F.max(level)).alias("conflict"),
        )
    )
    has_date = isnotnull("day")
    n_rows = col("rows")
    n_levels = col("levels")
    valid_day = when(n_levels > 0, col("day"))
    span_days = datediff(F.max(valid_day), F.min(valid_day)) + 1
    counts = {
        "n_rows": F.sum(n_rows),
        "n_bad_days": F.sum(when(~has_date, n_rows)),
        "n_bad_levels": F.sum(when(has_date, n_rows - n_levels)),
        "n_repeats": F.sum(when(valid_day.isNotNull(), n_levels - 1)),
        "n_days": count(valid_day),
        "n_conflicting_days": count_if(has_date & col("conflict")),
        "n_missing_days": span_days - count(valid_day),
    }
    return daily_stats.groupBy(*SERIES_KEYS).agg(
        *[zeroifnull(n).alias(name) for name, n in counts.items()]
    )


def subsystem_renames(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect likely subsystem renames, which would otherwise split the history of a series.

    A candidate pair is two series of one source where the new series starts within 14 days before
    or after the old one ends, at a similar level. The new series must both start and end later
    than the old one. A pair is kept only if each is the other's unique closest match by level.
    """
    day = col("day")
    series_bounds = materialize(
        get_daily_levels(LEVEL_HISTORY.read(Workspace(spark, data_dir, out_dir)))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(day).alias("first_day"),
            min_by("hundredths", day).alias("opening"),
            F.max(day).alias("last_day"),
            max_by("hundredths", day).alias("closing"),
        )
    )
    # Explode each series over its predecessor's possible end dates to allow an equi-join.
    day_offsets = sequence(lit(-RENAME_MAX_GAP_DAYS), lit(RENAME_MAX_GAP_DAYS))
    successors = series_bounds.withColumn("gap", explode(day_offsets)).select(
        "url",
        date_sub("first_day", "gap").alias("last_day"),
        struct("subsystem", "first_day", "last_day", "opening").alias("new"),
    )
    is_later = (col("new.first_day") > col("first_day")) & (
        col("new.last_day") > col("last_day")
    )
    distance = F.abs("level_step")
    candidates = (
        series_bounds.join(successors, ["url", "last_day"])
        .where(is_later)
        .select(
            "url",
            col("subsystem").alias("old_name"),
            col("new.subsystem").alias("new_name"),
            "last_day",
            "new.first_day",
            ((col("new.opening") - col("closing")) / 100).alias("level_step"),
        )
        .where(distance <= RENAME_MAX_STEP_POINTS)
    )
    distance_ranks = [
        count("*").over(Window.partitionBy("url", name).orderBy(distance))
        for name in ("old_name", "new_name")
    ]
    ranked = candidates.withColumn("n_as_near", greatest(*distance_ranks))
    return ranked.where(col("n_as_near") == 1).drop("n_as_near")


JOBS = (watchlist_audit, cell_patch_audit, reservoir_history_audit, subsystem_renames)
