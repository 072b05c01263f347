"""Repair archives of published files that were corrupted by error pages or broken transfers.

Archive jobs keep the latest response with status 200. This job validates every copy of each file,
stores the latest valid one in a separate archive, and queues damaged files for refetching.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
    xxhash64,
    zeroifnull,
)

from macrofeeds.operators.keyed import lookup_join
from macrofeeds.plans.feeds.published_files import (
    REQUEST_KEYS,
    get_archive_outcomes,
    get_listed_files,
)
from macrofeeds.plans.files.fetching import request_queue_table
from macrofeeds.plans.files.payloads import checked
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.archives import Archive
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import CAPTURE_ORDER, DOWNLOAD_ORDER
from macrofeeds.workspace import Workspace

JOB = "archive_repair"
FILE_KEYS = ("job", "url", "file_name")
VALID_VERDICTS = ("ok", "unknown_type")


def repaired_archive(space: Workspace) -> Archive:
    """Return the archive of each file's latest valid copy, keyed by job, page URL and file name."""
    return space.archive(JOB, FILE_KEYS, "file_url")


def _is_valid_copy(copy_column: str) -> Column:
    return col(f"{copy_column}.verdict").isin(*VALID_VERDICTS)


def _summarize_daily_copies(downloads: DataFrame) -> DataFrame:
    """Return the copy count, latest copy and latest valid copy for each URL and day."""
    copy_metadata = struct(*DOWNLOAD_ORDER, "file_url", "verdict", "n_bytes", "sha256")
    return (
        checked(downloads)
        .dropna(subset="n_bytes")
        .withColumns({"file_url": col("url"), "day": to_date("fetched_at")})
        .select(*REQUEST_KEYS, copy_metadata.alias("copy"))
        .distinct()
        .groupBy(*REQUEST_KEYS)
        .agg(
            count("*").alias("n_copies"),
            F.max("copy").alias("stored"),
            F.max(when(_is_valid_copy("copy"), col("copy"))).alias("sound"),
        )
    )


def diagnose_files(listed_files: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return each file's `stored` copy, latest valid copy (`sound`), latest `listing` and `outcome`.

    Both sides are pre-aggregated by URL and day to avoid a many-to-many join of listings and copies.
    """
    listing = struct(*CAPTURE_ORDER, (-col("pos")).alias("earliness"), "file_url")
    daily_listings = listed_files.groupBy(*FILE_KEYS, *REQUEST_KEYS).agg(
        F.max(listing).alias("listing")
    )
    outcome = (
        when(isnull("stored"), "missing")
        .when(_is_valid_copy("stored"), "sound")
        .when(isnotnull("sound"), "restored")
        .otherwise("lost")
    )
    return (
        lookup_join(daily_listings, _summarize_daily_copies(downloads), REQUEST_KEYS)
        .groupBy(*FILE_KEYS)
        .agg(
            zeroifnull(F.sum("n_copies")).alias("n_copies"),
            *[F.max(name).alias(name) for name in ("stored", "sound", "listing")],
        )
        .withColumn("outcome", outcome)
    )


def _build_refetch_queue(damaged: DataFrame) -> DataFrame:
    queued_at = F.max("listing.fetched_at").alias("queued_at")
    requests = damaged.groupBy(col("listing.file_url").alias("url")).agg(queued_at)
    return requests.withColumn("request_id", xxhash64("url"))


def repair_archive(space: Workspace) -> DataFrame:
    """Write the repaired archive, rejects and refetch queue; return the `diagnose_files` result."""
    files = materialize(
        diagnose_files(
            get_listed_files(get_archive_outcomes(space)), space.read("downloads")
        )
    )
    is_damaged = col("outcome") != "sound"
    valid_copies = files.dropna(subset="sound").select(*FILE_KEYS, "sound.*")
    invalid_copies = files.where(is_damaged).select("stored.*").distinct()
    rejected = invalid_copies.withColumnsRenamed(
        {"file_url": "url", "verdict": "reason"}
    )
    in_parallel(
        space.spark,
        lambda: repaired_archive(space).store(valid_copies, space.downloads_holding),
        lambda: space.quarantine(JOB, as_rejects(rejected, "downloads")),
        lambda: request_queue_table(space, JOB).replace(
            _build_refetch_queue(files.where(is_damaged))
        ),
    )
    return files


def archive_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore the latest valid copy of each overwritten file and queue damaged files for refetching.

    `outcome` is 'sound' if the latest copy is valid, 'restored' if only an older copy is, 'lost' if
    none is, or 'missing' if there are no copies. `fetch_with_retry` with `queue="archive_repair"`
    fetches every file that is not 'sound'; `archive_refetch` also adds them to the repaired archive.
    """
    return repair_archive(Workspace(spark, data_dir, out_dir)).select(
        *FILE_KEYS,
        "n_copies",
        "stored.verdict",
        "outcome",
        *[f"sound.{name}" for name in ("download_id", "n_bytes", "sha256")],
        when(col("outcome") != "sound", col("listing.file_url")).alias("refetch_url"),
    )


JOBS = (archive_repair,)
