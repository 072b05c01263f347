"""Streaming jobs that update a file archive and a service-level report from incoming downloads."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    floor,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from macrofeeds.functions.dates import seconds_between
from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.keyed import lookup_join, filter_to_range
from macrofeeds.operators.sequences import SlicedWindow
from macrofeeds.plans.files.payloads import digested, usable
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sinks.tables import Table
from macrofeeds.sources.tables import DOWNLOAD_ORDER, stream_table
from macrofeeds.streaming.runner import run_available_now
from macrofeeds.workspace import Workspace

DOWNLOADS_SCHEMA = "download_id long, url string, fetched_at timestamp_ntz, n_bytes long, sha256 string"

MATCH_TIMEOUT = timedelta(minutes=10)
EVENTS_SCHEMA = (
    "url string, at timestamp_ntz, is_download boolean, id long, period long"
)
MATCHES_SCHEMA = (
    "request_id long, url string, queued_at timestamp_ntz, download_id long, wait_seconds int, "
    "merit struct<time_left:interval day to second,lower_id:long>"
)
# Requests sort before downloads on ties, so a download with the same timestamp can match.
EVENT_SEQUENCES = SlicedWindow(["url"], ["at", "is_download", "id"])


def stream_file_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Archive files deduplicated by content hash, log their downloads and return stats per hash."""
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_file_archive"
    content_store = workspace.content_store(job)
    downloads = workspace.table(f"{job}/downloads", DOWNLOADS_SCHEMA)

    def write_batch(batch: DataFrame) -> None:
        digests = materialize(digested(batch))
        valid_files = usable(digests)
        in_parallel(
            batch.sparkSession,
            lambda: content_store.add(valid_files, lambda _: [batch]),
            lambda: workspace.quarantine(job, as_rejects(digests, "downloads")),
        )
        # Write the download records last so that they never reference missing content.
        downloads.append_new(valid_files, ["download_id"], rising="download_id")

    run_available_now(
        workspace,
        job,
        stream_table(spark, data_dir, "downloads", files_per_batch),
        write_batch,
    )
    first_download = F.min("oldest")
    return (
        downloads.read()
        .groupBy("sha256", "n_bytes", "url")
        .agg(
            count("*").alias("n"), F.min(struct(*DOWNLOAD_ORDER, "url")).alias("oldest")
        )
        .groupBy("sha256", "n_bytes")
        .agg(
            F.sum("n").alias("n_downloads"),
            count("*").alias("n_urls"),
            first_download.fetched_at.alias("first_seen"),
            first_download.url.alias("first_url"),
        )
    )


def _to_events(
    df: DataFrame, time_col: str, id_col: str, is_download: bool
) -> DataFrame:
    """Map requests or downloads to `EVENTS_SCHEMA`, bucketed into periods of `MATCH_TIMEOUT`."""
    epoch_seconds = seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), col(time_col)
    )
    return df.select(
        "url",
        col(time_col).alias("at"),
        lit(is_download).alias("is_download"),
        col(id_col).alias("id"),
        floor(epoch_seconds / MATCH_TIMEOUT.total_seconds()).alias("period"),
    )


def _find_affected_events(new_events: DataFrame, event_log: Table) -> DataFrame:
    """Return stored requests whose match `new_events` may change, and their candidate downloads.

    A request can only match a download in the same period or the next one.
    """

    def period_key(is_download: bool, offset: int) -> Column:
        period = (col("period") + offset).alias("period")
        return struct(lit(is_download).alias("is_download"), period)

    period_keys = [
        period_key(False, -1),
        period_key(False, 0),
        period_key(True, -1),
        period_key(True, 0),
        period_key(True, 1),
    ]
    periods = new_events.select("url", inline(array(*period_keys)))
    candidates = filter_to_range(event_log.read(), periods, "period")
    without_url = new_events.where(isnull("url"))
    return lookup_join(
        candidates, periods.distinct(), periods.columns, "left_semi"
    ).unionByName(without_url)


def _matches(events: DataFrame) -> DataFrame:
    """Match each request to the next download of its URL, if that is within `MATCH_TIMEOUT`.

    Uses a window scan to avoid generating all request-download pairs.
    """
    next_download = EVENT_SEQUENCES.following(where=col("is_download"))
    time_left = lit(MATCH_TIMEOUT) - (col("next.at") - col("at"))
    priority = struct(
        time_left.alias("time_left"), bitwise_not("next.id").alias("lower_id")
    )
    return (
        EVENT_SEQUENCES.scan(EVENT_SEQUENCES.cut_by_size(events), next=next_download)
        .where(~col("is_download"))
        .withColumn("next", when(time_left >= lit(timedelta()), col("next")))
        .select(
            col("id").alias("request_id"),
            "url",
            col("at").alias("queued_at"),
            col("next.id").alias("download_id"),
            seconds_between(col("at"), col("next.at"))
            .cast("int")
            .alias("wait_seconds"),
            priority.alias("merit"),
        )
    )


def stream_request_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match each queued request to the first successful download of its URL within ten minutes.

    Either stream may lag behind the other. A request stays unmatched until its download arrives.
    A late-arriving download replaces a match with lower `merit`, i.e. one that was fetched later.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    job = "stream_request_matching"
    event_log = workspace.table(f"{job}/traffic", EVENTS_SCHEMA)
    matches = workspace.keyed_table(
        f"{job}/matches", MATCHES_SCHEMA, ["request_id"], ["merit"]
    )

    def write_batch(batch: DataFrame) -> None:
        new_events = materialize(batch.distinct())
        event_log.append_new(new_events, ["is_download", "id"], rising="period")
        matches.upsert(_matches(_find_affected_events(new_events, event_log)))

    requests = stream_table(spark, data_dir, "fetch_queue", files_per_batch)
    downloads = stream_table(spark, data_dir, "downloads", files_per_batch).where(
        is_http_ok()
    )
    event_stream = _to_events(
        requests, "queued_at", "request_id", is_download=False
    ).union(_to_events(downloads, "fetched_at", "download_id", is_download=True))
    run_available_now(workspace, job, event_stream, write_batch)
    return matches.read().drop("merit")


JOBS = (stream_file_archive, stream_request_matching)
