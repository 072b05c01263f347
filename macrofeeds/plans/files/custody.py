"""Archive maintenance: verify the integrity of stored files and export them.

Both jobs take an `archive` argument naming the job that builds the archive. If that archive does
not exist in the output directory yet, its job is run first.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when, xxhash64, zeroifnull

from macrofeeds.operators.keyed import IdBitmapFilter, first_per_key, lookup_join
from macrofeeds.plans.feeds import published_files
from macrofeeds.plans.files.archive import archive_current_files, current_files
from macrofeeds.plans.files.fetching import (
    fetched_table,
    queue_responses_table,
    request_queue_table,
)
from macrofeeds.plans.files.payloads import digested, usable
from macrofeeds.plans.files.refetch import refetched_downloads
from macrofeeds.plans.files.repair import archive_repair, repaired_archive
from macrofeeds.session import NewFolder, materialize
from macrofeeds.sinks.archives import Archive, ContentStore
from macrofeeds.sinks.deliveries import export_files, file_path
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sinks.tables import KeyedTable
from macrofeeds.sources.bodies import body_size
from macrofeeds.workspace import Workspace

FILE_NAME_KEYS = ["source", "file_name"]
DELIVERED_FILES_SCHEMA = (
    "source string, file_name string, n_bytes long, sha256 string, delivery int, path string, "
    "folder string"
)

# Maps each archive name to the job that builds it and the function that opens it.
ARCHIVES: dict[str, tuple[Callable[..., DataFrame], Callable[[Workspace], Archive]]] = {
    "archive_current_files": (archive_current_files, current_files),
    "archive_repair": (archive_repair, repaired_archive),
    **{
        job.__name__: (job, partial(published_files.file_archive, job=job.__name__))
        for job in published_files.JOBS
    },
}


def get_or_build_archive(space: Workspace, name: str) -> Archive:
    """Return the named job's archive, running the job first if it has not stored any files yet."""
    if name not in ARCHIVES:
        raise ValueError(
            f"No archive is named {name}. Choose from {', '.join(ARCHIVES)}."
        )
    job, open_archive = ARCHIVES[name]
    if not (archive := open_archive(space)).index.exists():
        job(space.spark, space.data_dir, space.out_dir)
    return archive


def _sources(space: Workspace, queue: str) -> list[DataFrame]:
    """Return the download tables to restore content from. Each has its own download ID space."""
    responses = queue_responses_table(space, queue).read()
    return [
        space.read_optional("downloads"),
        fetched_table(space, "downloads").read(),
        refetched_downloads(space),
        responses.withColumn("download_id", xxhash64("url", "attempt", "fetched_at")),
    ]


def _restore_missing_contents(
    store: ContentStore, required: DataFrame, sources: list[DataFrame]
) -> None:
    """Restore missing `required` content from any download with the same digest, regardless of URL.

    Bodies are prefiltered by size so that only possible matches are hashed.
    """
    for downloads in sources:
        missing = materialize(store.catalog.lacking(required, ["sha256"]).distinct())
        if missing.isEmpty():
            return
        with_size = downloads.withColumn("n_bytes", body_size())
        candidates = usable(
            digested(IdBitmapFilter(missing, "n_bytes").candidates(with_size))
        )
        deduplicated = first_per_key(candidates, ["sha256"], ["download_id"])
        store.add(
            deduplicated.join(missing, "sha256", "left_semi"), lambda _: [downloads]
        )


def archive_scrub(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive: str = "archive_current_files",
) -> DataFrame:
    """Verify the checksums of all archived content and restore anything corrupt or missing.

    Each current file is reported as 'intact', 'restored' (from an unused pack or a download with
    the same digest) or 'lost', with the detected problem in `flaw`. Superseded versions are also
    verified and restored, but not reported. Lost files are quarantined and queued for
    `fetch_with_retry` with `queue="archive_scrub/<archive>"`; the next scrub restores them from
    those responses.
    """
    space = Workspace(spark, data_dir, out_dir)
    job = "archive_scrub"
    target_archive = get_or_build_archive(space, archive)
    queue = f"{job}/{archive}"
    store = target_archive.contents
    files = materialize(target_archive.files())
    audit_results = store.audited()
    store.retire(audit_results)
    required = files.select("sha256", "n_bytes").union(
        audit_results.select("sha256", "n_bytes")
    )
    store.reclaim(required)
    _restore_missing_contents(store, required, _sources(space, queue))

    stored = store.catalog.read().select("sha256", lit(True).alias("is_held"))
    outcome = when(isnull("is_held"), "lost").when(isnull("flaw"), "intact")
    report = materialize(
        lookup_join(
            files,
            audit_results.drop("n_bytes").join(stored, "sha256", "full"),
            ["sha256"],
        )
        .withColumn("flaw", when(isnull("pack"), "not_stored").otherwise(col("flaw")))
        .withColumn("outcome", outcome.otherwise("restored"))
    )
    lost = report.where(col("outcome") == "lost").withColumn(
        "reason", lit("lost_content")
    )
    requests = lost.groupBy("url").agg(F.max("fetched_at").alias("queued_at"))
    request_queue_table(space, queue).replace(
        requests.withColumn("request_id", xxhash64("url"))
    )
    space.quarantine(job, as_rejects(lost, "downloads").distinct())
    return report.select(*FILE_NAME_KEYS, "n_bytes", "sha256", "flaw", "outcome")


def delivered_files_table(
    space: Workspace, archive: str = "archive_current_files"
) -> KeyedTable:
    """Return the table of each file's latest delivery, located at `<out_dir>/<folder>/<path>`."""
    return space.keyed_table(
        f"archive_delivery/{archive}/files",
        DELIVERED_FILES_SCHEMA,
        FILE_NAME_KEYS,
        ["delivery"],
    )


def archive_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive: str = "archive_current_files",
) -> DataFrame:
    """Export an archive's new and changed files as regular files and return each file's location.

    Each run with files to export creates the next numbered `delivery` directory under
    `archive_delivery/<archive>/deliveries`, with one subdirectory per source. Earlier deliveries
    are never modified. Files that `archive_scrub` found lost are quarantined and do not block the
    rest of the export.
    """
    space = Workspace(spark, data_dir, out_dir)
    job = "archive_delivery"
    source_archive = get_or_build_archive(space, archive)
    delivered = delivered_files_table(space, archive)
    changed = delivered.lacking(source_archive.files(), [*FILE_NAME_KEYS, "sha256"])
    pending = materialize(
        lookup_join(
            changed, source_archive.contents.catalog.read().drop("n_bytes"), ["sha256"]
        )
        .withColumn("reason", when(isnull("pack"), "lost_content"))
        .withColumn("path", file_path(col("source"), col("file_name")))
    )
    space.quarantine(job, as_rejects(pending, "downloads").distinct())
    if not (exportable := pending.where(isnull("reason"))).isEmpty():
        delivery_number = (
            delivered.read().agg(zeroifnull(F.max("delivery")) + 1).first()[0]
        )
        parent_dir = f"{job}/{archive}/deliveries"
        staging_dir = NewFolder(spark, space.path(parent_dir), f"{delivery_number:06}")
        export_files(exportable, source_archive.contents, staging_dir)
        location_columns = {
            "delivery": lit(delivery_number),
            "folder": lit(f"{parent_dir}/{staging_dir.name}"),
        }
        delivered.append(exportable.withColumns(location_columns))
    return delivered.read().drop("folder")


JOBS = (archive_scrub, archive_delivery)
