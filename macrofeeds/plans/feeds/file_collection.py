"""Poll the watchlist sources, parse their pages, then download and archive the listed files."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.keyed import filter_to_range
from macrofeeds.plans.feeds.collector import deduplicate_captures, explode_outcome_rows
from macrofeeds.plans.feeds.published_files import (
    ARCHIVERS,
    get_archive_outcomes,
    file_archive,
)
from macrofeeds.plans.files import fetching
from macrofeeds.plans.files.payloads import wanted_bodies
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.headers import DEFAULT_HEADERS, HeaderRules
from macrofeeds.sources.transports import Transport
from macrofeeds.workspace import JobGroup, Workspace

JOB = "watchlist_file_collection"


@dataclass(frozen=True)
class CrawlResult:
    """The result of crawling the watchlist.

    `polls` holds the last attempt for each page, `pages` the archive jobs' outcomes for successful
    responses, `files` the files listed on those pages, and `downloads` all stored download attempts.
    """

    polls: DataFrame
    pages: DataFrame
    files: DataFrame
    downloads: DataFrame


def crawl_sources(
    space: Workspace,
    due_sources: DataFrame,
    page_transport: Transport,
    file_transport: Transport,
    headers: HeaderRules,
) -> CrawlResult:
    """Poll `due_sources` and download the files their pages list, skipping completed requests."""
    max_captures = fetching.capture_count_upper_bound(space, due_sources)
    captures = filter_to_range(
        fetching.poll(space, due_sources, page_transport, headers), due_sources, "day"
    )
    page_inputs = {"captures": captures.where(is_http_ok())}
    polls, pages = in_parallel(
        space.spark,
        lambda: fetching.get_last_polls(captures, due_sources, max_captures),
        lambda: get_archive_outcomes(
            Workspace(space.spark, space.data_dir, space.out_dir, page_inputs)
        ),
    )
    # Deduplicate so Spark knows the join key is unique. Otherwise it estimates the join size as the
    # product of both sides and rescans the bodies to build Bloom filters for that many files.
    sources = deduplicate_captures(polls.where(is_http_ok())).select(
        "doc_id", "recorded_id", "day", "feed", col("url").alias("source_url")
    )
    files = materialize(
        explode_outcome_rows(pages)
        .select("job", "doc_id", "pos", "file_name", col("file_url").alias("url"))
        .join(sources, "doc_id")
        .withColumn("doc_id", coalesce("recorded_id", "doc_id"))
        .drop("recorded_id")
    )
    downloads = fetching.download(space, files, file_transport, headers)
    return CrawlResult(polls, pages, files, filter_to_range(downloads, files, "day"))


def watchlist_file_collection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
    transport: Transport | None = None,
    headers: HeaderRules = DEFAULT_HEADERS,
) -> DataFrame:
    """Poll each watchlist source, download its files with source-specific headers, and archive them.

    With a `transport` such as `HttpTransport()`, collects a single `day` (today by default). Without
    one, replays the `captures` and `downloads` tables (for every due day by default), and `doc_id`
    identifies the recorded capture. Files are written to the six archive jobs' archives. A failed
    download leaves the stored file unchanged, and a restart skips requests that are already stored.
    """
    space = Workspace(spark, data_dir, out_dir)
    due_sources = (
        fetching.get_due_sources(space, day)
        if transport or day
        else fetching.get_recorded_days(space)
    )
    page_transport = transport or fetching.load_daily_recording(
        space, "captures", "doc_id"
    )
    file_transport = transport or fetching.load_daily_recording(
        space, "downloads", "download_id"
    )
    crawl = crawl_sources(space, due_sources, page_transport, file_transport, headers)

    request_keys = list(fetching.FILE_REQUEST_KEYS)
    last_attempts = fetching.get_last_attempts(crawl.downloads, request_keys)
    reason = coalesce("reason", when(isnull("n_bytes"), "no_body"))
    download_results = materialize(
        crawl.files.join(last_attempts, request_keys).withColumn("reason", reason)
    )
    files = download_results.withColumns(
        {"file_url": col("url"), "url": col("source_url")}
    )
    archive_group = JobGroup(space, {"downloads": crawl.downloads})

    def archive_files(job: str) -> None:
        downloaded_files = files.where((col("job") == job) & isnull("reason"))
        file_archive(space, job).store(
            downloaded_files, partial(archive_group.pooled, wanted_bodies)
        )

    rejects = (
        as_rejects(crawl.polls, "live/captures"),
        as_rejects(crawl.pages, "live/captures"),
        as_rejects(download_results, "live/downloads").distinct(),
    )
    archive_tasks = [
        archive_group.member(partial(archive_files, job.name)) for job in ARCHIVERS
    ]
    in_parallel(spark, partial(space.quarantine, JOB, *rejects), *archive_tasks)
    return files.withColumnRenamed("attempt", "attempts").select(
        *(
            "url",
            "day",
            "pos",
            "feed",
            "doc_id",
            "file_url",
            "file_name",
            "accept",
            "referer",
        ),
        *("attempts", "status", "n_bytes", "sha256"),
    )


JOBS = (watchlist_file_collection,)
