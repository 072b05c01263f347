"""Validate downloads, archive the current files and track their version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct, when

from macrofeeds.functions import urls
from macrofeeds.operators.sequences import SlicedWindow, min_after, sum_before
from macrofeeds.plans.files.payloads import checked, digested, usable
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.archives import Archive
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import DOWNLOAD_ORDER, read_table
from macrofeeds.workspace import Workspace


def current_files(space: Workspace) -> Archive:
    """The archive that `archive_current_files` keeps, by host and file name."""
    return space.archive("archive_current_files", ["host", "file_name"], "url")


def archive_current_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the latest file for each host and file name, and list it with its write count.

    A rerun writes only content that has never been archived.
    """
    space = Workspace(spark, data_dir, out_dir)
    job = "archive_current_files"
    archive = current_files(space)
    key_columns = archive.index.keys
    url = col("url")
    missing_name_reason = when(col("file_name") == "", "no_file_name")
    downloads = (
        space.once(digested, "downloads")
        .withColumns({"host": urls.host(url), "file_name": urls.file_name(url)})
        .withColumn("reason", coalesce("reason", missing_name_reason))
    )
    latest_download = F.max(struct(*DOWNLOAD_ORDER, "url", "n_bytes", "sha256"))
    content_stats = (
        usable(downloads)
        .groupBy(*key_columns, "sha256")
        .agg(latest_download.alias("newest"), count("*").alias("n_writes"))
    )
    metadata_columns = ["download_id", "url", "fetched_at", "n_bytes", "sha256"]
    latest_files = materialize(
        content_stats.groupBy(*key_columns)
        .agg(
            F.max("newest").alias("newest"),
            F.sum("n_writes").alias("n_writes"),
            count("*").alias("n_contents"),
        )
        .select(
            *key_columns,
            *[f"newest.{column}" for column in metadata_columns],
            "n_writes",
            "n_contents",
        )
    )
    in_parallel(
        spark,
        lambda: archive.store(latest_files, space.downloads_holding),
        lambda: space.quarantine(job, as_rejects(downloads, "downloads")),
    )
    return latest_files


def archive_payload_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate successful downloads to detect empty bodies, truncated transfers and error pages."""
    space = Workspace(spark, data_dir, out_dir)
    result_columns = ["download_id", "url", "extension", "n_bytes", "verdict", "status"]
    results = materialize(
        checked(space.read("downloads")).select(*result_columns).distinct()
    )
    with_reason = results.withColumn("reason", nullif("verdict", lit("ok")))
    space.quarantine("archive_payload_check", as_rejects(with_reason, "downloads"))
    return results.drop("status")


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's version history (SCD Type 2), with a validity interval per version.

    Reverting to earlier content creates a new version. Failed downloads do not close a version.
    """
    url_window = SlicedWindow(["url"], DOWNLOAD_ORDER)
    valid_downloads = usable(digested(read_table(spark, data_dir, "downloads")))
    is_new_version = ~col("sha256").eqNullSafe(col("previous.sha256"))
    with_previous_hash = url_window.with_previous(valid_downloads, "sha256")
    flagged = materialize(
        with_previous_hash.withColumn("new", is_new_version).drop("previous")
    )
    version_increment = col("new").cast("int")
    return (
        url_window.scan(
            flagged,
            earlier_versions=sum_before(version_increment),
            valid_to=min_after(when(col("new"), col("fetched_at"))),
        )
        .withColumn(
            "version", (col("earlier_versions") + version_increment).cast("int")
        )
        .groupBy("url", "version", "sha256", "n_bytes")
        .agg(
            count("*").alias("n_downloads"),
            F.min("fetched_at").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
        )
    )


JOBS = (archive_current_files, archive_payload_check, file_version_history)
