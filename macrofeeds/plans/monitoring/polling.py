"""Monitor the polling coverage, availability and freshness of sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    get,
    isnotnull,
    isnull,
    lag,
    lit,
    sha2,
    struct,
    to_date,
    unhex,
    when,
)

from macrofeeds.functions.dates import first_date, seconds_between
from macrofeeds.functions.text import is_blank
from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.html import extract
from macrofeeds.operators.sequences import SlicedWindow
from macrofeeds.plans.feeds import fiscal_forecasts, open_interest, published_files
from macrofeeds.sources.tables import CAPTURE_ORDER, read_table

POLL_SEQUENCES = SlicedWindow(["url"], CAPTURE_ORDER)


def has_content() -> Column:
    """Return whether a capture succeeded and its body is not blank."""
    return is_http_ok() & ~is_blank(col("body"))


def _last_polled_day(captures: DataFrame) -> Column:
    return captures.agg(to_date(F.max("fetched_at"))).scalar()


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a watched source has no successful capture.

    Ranges are computed as gaps between successful days, so days without any capture are never
    enumerated.
    """
    captures = read_table(spark, data_dir, "captures")
    watchlist = read_table(spark, data_dir, "watchlist").withColumn(
        "last_day", coalesce("last_day", _last_polled_day(captures))
    )
    polled_days = (
        captures.select("doc_id", "url", to_date("fetched_at").alias("day"), "status")
        .distinct()
        .groupBy("url", "day")
        .agg(bool_or(is_http_ok()).alias("good"), count("*").alias("n_polls"))
        .join(watchlist, "url")
        .where(col("day").between(col("first_day"), col("last_day")))
    )
    # Add a successful sentinel row on the day after `last_day` to close any trailing gap.
    sentinels = watchlist.withColumns(
        {"day": date_add("last_day", 1), "good": lit(True)}
    )
    prior_days_window = (
        Window.partitionBy("url")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_good_day = F.max(when(col("good"), col("day"))).over(prior_days_window)
    return (
        polled_days.unionByName(sentinels, allowMissingColumns=True)
        .withColumn("from_day", coalesce(date_add(last_good_day, 1), "first_day"))
        .groupBy("url", "feed", "from_day")
        .agg(
            date_sub(F.max("day"), 1).alias("to_day"),
            datediff(F.max("day"), "from_day").alias("n_days"),
            F.sum(when(col("good"), 0).otherwise(col("n_polls"))).alias("n_failed"),
        )
        .where(col("n_days") > 0)
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's streaks of failed polls with their first status and time to recovery."""
    poll_columns = [*CAPTURE_ORDER, "status"]
    polls = (
        read_table(spark, data_dir, "captures").select("url", *poll_columns).distinct()
    )
    # Failures that share the same next successful poll belong to one outage.
    return (
        POLL_SEQUENCES.scan(
            POLL_SEQUENCES.cut_by_size(polls),
            recovery=POLL_SEQUENCES.following(where=is_http_ok()),
        )
        .where(~is_http_ok())
        .groupBy("url", "recovery")
        .agg(
            F.min(struct(*poll_columns)).alias("first"), count("*").alias("n_failures")
        )
        .select(
            "url",
            col("first.doc_id").alias("first_doc_id"),
            col("first.fetched_at").alias("started_at"),
            col("first.status").alias("first_status"),
            "n_failures",
            col("recovery.fetched_at").alias("recovered_at"),
        )
        .withColumn(
            "seconds_down", seconds_between(col("started_at"), col("recovered_at"))
        )
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source last returned content and when that content last changed."""
    captures = read_table(spark, data_dir, "captures")
    content_hash = when(has_content(), unhex(sha2("body", 256)))
    polls = captures.select(
        "url", *CAPTURE_ORDER, content_hash.alias("content")
    ).distinct()
    is_good = isnotnull("content")
    is_changed = col("content") != col("previous.content")
    is_new = is_changed | (is_good & isnull("previous"))
    return (
        POLL_SEQUENCES.scan(
            POLL_SEQUENCES.cut_by_size(polls),
            previous=POLL_SEQUENCES.previous("content", where=is_good),
        )
        .groupBy("url")
        .agg(
            count("*").alias("n_captures"),
            count_if(is_good).alias("n_good"),
            count_if(is_changed).alias("n_changes"),
            F.max(when(is_good, col("fetched_at"))).alias("last_good_at"),
            F.max(when(is_new, col("fetched_at"))).alias("unchanged_since"),
        )
        .withColumn(
            "stale_days", datediff(_last_polled_day(captures), "unchanged_since")
        )
    )


def release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release dates parsed from each source's pages, with the capture lag of each."""
    release_date_by_feed = {
        "open_interest": first_date(get("market_notes", 0).text),
        "fiscal_forecasts": fiscal_forecasts.release_date(col("forecast_notes")),
        "fuel_report": first_date(get("fuel_headings", 0).text),
    }
    pages = extract(
        read_table(spark, data_dir, "captures")
        .where(is_http_ok() & col("feed").isin(*release_date_by_feed))
        .select("feed", "url", *CAPTURE_ORDER, "body"),
        "body",
        market_notes=open_interest.RELEASE_NOTE,
        forecast_notes=fiscal_forecasts.RELEASE_NOTE,
        fuel_headings=published_files.FUEL_HEADING,
    )
    release_date = coalesce(
        *[when(col("feed") == feed, day) for feed, day in release_date_by_feed.items()]
    )
    previous_release = lag("release_date").over(
        Window.partitionBy("feed", "url").orderBy("release_date")
    )
    return (
        pages.select("feed", "url", *CAPTURE_ORDER, release_date.alias("release_date"))
        .dropna()
        .distinct()
        .groupBy("feed", "url", "release_date")
        .agg(count("*").alias("n_captures"), F.min("fetched_at").alias("first_seen"))
        .withColumn("lag_days", datediff(to_date("first_seen"), "release_date"))
        .withColumn("gap_days", datediff("release_date", previous_release))
    )


JOBS = (missed_runs, source_outages, source_freshness, release_calendar)
