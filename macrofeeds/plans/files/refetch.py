"""Refetch files whose latest copy is invalid or missing.

Each file is requested with the headers of the page that lists it, at most twice a day, until a
response passes payload validation. Only valid responses are added to the repaired archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    struct,
    to_date,
    when,
    xxhash64,
)

from macrofeeds.functions.text import map_values
from macrofeeds.functions.verdicts import (
    first_failed_check,
    http_status_checks,
    is_http_ok,
)
from macrofeeds.operators.keyed import IdBitmapFilter, broadcast_if_small, lookup_join
from macrofeeds.plans.feeds.published_files import ARCHIVERS
from macrofeeds.plans.files.fetching import parse_day_or_today, download, fetched_table
from macrofeeds.plans.files.payloads import checked
from macrofeeds.plans.files.repair import (
    FILE_KEYS,
    VALID_VERDICTS,
    repair_archive,
    repaired_archive,
)
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.headers import DEFAULT_HEADERS, HeaderRules
from macrofeeds.sources.tables import DOWNLOAD_ORDER
from macrofeeds.sources.transports import ReplayTransport, Transport
from macrofeeds.workspace import Workspace

JOB = "archive_refetch"
FEED_BY_JOB = {archiver.name: archiver.selection.feed for archiver in ARCHIVERS}

_DIGEST_COLUMNS = ("n_bytes", "sha256")


def _refetch_workspace(space: Workspace) -> Workspace:
    """Return a separate workspace, since the daily collection may have exhausted its attempts."""
    return Workspace(space.spark, space.data_dir, space.path(JOB))


def refetched_downloads(space: Workspace) -> DataFrame:
    """Return all responses that `archive_refetch` has received."""
    return fetched_table(_refetch_workspace(space), "downloads").read()


def _replay_later_downloads(
    damaged: DataFrame, downloads: DataFrame
) -> ReplayTransport:
    """Return a transport that replays each URL's downloads from after its last listing date."""
    last_day = F.max(to_date("listing.fetched_at")).alias("last_day")
    last_listings = damaged.groupBy(col("file_url").alias("url")).agg(last_day)
    candidates = IdBitmapFilter(last_listings, xxhash64("url")).candidates(downloads)
    joined = candidates.join(broadcast_if_small(last_listings), "url")
    return ReplayTransport(joined.where(to_date("fetched_at") > col("last_day")))


def _validate_responses(responses: DataFrame) -> DataFrame:
    """Drop response bodies and add a `verdict`: the validation result or request failure reason."""
    failed = responses.where(~is_http_ok()).drop("body", "large_body")
    failed = failed.withColumn("verdict", first_failed_check(http_status_checks()))
    return materialize(checked(responses).unionByName(failed, allowMissingColumns=True))


def _join_responses(damaged: DataFrame, validated: DataFrame) -> DataFrame:
    """Add each file's `attempts`, `last` response and latest valid copy since the damage (`fresh`)."""
    copy_metadata = struct(*DOWNLOAD_ORDER, *_DIGEST_COLUMNS)
    responses = validated.withColumnRenamed("url", "file_url").withColumnRenamed(
        "source_url", "url"
    )
    response_summary = responses.groupBy("url", "file_url").agg(
        count("*").alias("attempts"),
        F.max(struct("day", "attempt", "verdict")).alias("last"),
        F.max(when(col("verdict").isin(*VALID_VERDICTS), copy_metadata)).alias("fresh"),
    )
    is_newer = col("fresh.fetched_at") > greatest(
        "listing.fetched_at", "stored.fetched_at"
    )
    joined = lookup_join(damaged, response_summary, ["url", "file_url"])
    return joined.withColumn("fresh", when(is_newer, col("fresh")))


def archive_refetch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: str | None = None,
    transport: Transport | None = None,
    headers: HeaderRules = DEFAULT_HEADERS,
) -> DataFrame:
    """Repair the archives, refetch each damaged file, and store the valid responses.

    Returns one row per file that `archive_repair` does not report as 'sound'. `outcome` becomes
    'refetched' or stays 'restored', 'lost' or 'missing'. `verdict` refers to the last response, and
    the digest to the copy now archived. Rerunning for the same `day` (default: today in UTC) does
    not repeat any request. By default, responses are replayed from later rows of `downloads`; pass
    `Network()` to send real requests.
    """
    space = Workspace(spark, data_dir, out_dir)
    damaged = (
        repair_archive(space)
        .where(col("outcome") != "sound")
        .select("*", "listing.file_url")
    )
    pending = _join_responses(
        damaged, _validate_responses(refetched_downloads(space))
    ).where(isnull("fresh"))
    requests = pending.select(
        col("url").alias("source_url"),
        col("file_url").alias("url"),
        parse_day_or_today(day).alias("day"),
        map_values(col("job"), FEED_BY_JOB).alias("feed"),
    )
    transport = transport or _replay_later_downloads(damaged, space.read("downloads"))
    responses = download(_refetch_workspace(space), requests, transport, headers)
    validated = _validate_responses(responses)
    files = materialize(_join_responses(damaged, validated))
    refetched = files.dropna(subset="fresh").select(*FILE_KEYS, "file_url", "fresh.*")
    invalid = validated.where(~col("verdict").isin(*VALID_VERDICTS))
    rejects = as_rejects(
        invalid.withColumnRenamed("verdict", "reason"), "live/downloads"
    )
    in_parallel(
        spark,
        lambda: repaired_archive(space).store(refetched, lambda _: [responses]),
        lambda: space.quarantine(JOB, rejects),
    )
    digest_columns = [
        coalesce(f"fresh.{name}", f"sound.{name}").alias(name)
        for name in _DIGEST_COLUMNS
    ]
    outcome = (
        when(isnull("fresh"), col("outcome")).otherwise("refetched").alias("outcome")
    )
    return files.select(
        *FILE_KEYS, "file_url", "attempts", "last.verdict", outcome, *digest_columns
    )


JOBS = (archive_refetch,)
