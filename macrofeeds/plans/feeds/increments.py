"""Run collection jobs incrementally, on unprocessed input files only.

Each job keeps its state under `runs/<job>`: processed `files`, compact `outcomes` for all their
captures, and daily counts in `days`. Spark tasks list the input files and anti-join them against the
processed ones, and the driver fetches only one batch of new paths at a time. Progress is tracked by
file arrival, so late-arriving captures are always included. Files are marked as processed last, so
an interrupted job reprocesses its batch, and all its writes are idempotent.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    to_date,
    zeroifnull,
)

from macrofeeds.functions.verdicts import is_http_ok
from macrofeeds.operators.keyed import lookup_join, filter_to_range
from macrofeeds.plans.feeds.collector import (
    Collector,
    deduplicate_captures,
    register_shared_scan,
)
from macrofeeds.plans.files.payloads import DIGESTS_SCHEMA, digested
from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.tables import KeyedTable, Table
from macrofeeds.sources.landing import (
    LANDED_FILE_KEYS,
    LANDED_FILES_SCHEMA,
    LandingZone,
    source_file_columns,
    in_batches,
)
from macrofeeds.sources.tables import get_schema_ddl
from macrofeeds.workspace import JobGroup, Workspace

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 2
DAY_COUNTS_SCHEMA = "day date, n_failed long, n_empty long, n_loaded long, n_rows long"

BatchingStrategy = Callable[[DataFrame], Iterator[list[Row]]]


def input_landing(space: Workspace, name: str) -> LandingZone:
    """Return the landing zone for a table in the input directory."""
    return LandingZone(space.spark, name, [f"{space.data_dir}/{name}.parquet"])


def processed_files_table(space: Workspace, job: str) -> Table:
    """Return the table of input files that a job has processed."""
    return space.table(f"runs/{job}/files", LANDED_FILES_SCHEMA)


def day_counts_table(space: Workspace, job: str) -> KeyedTable:
    """Return the table of a job's outcome counts by fetch day.

    Counts only increase, so the row with the highest `n_captures` is the current one.
    """
    schema = f"{DAY_COUNTS_SCHEMA}, n_captures long"
    return space.keyed_table(f"runs/{job}/days", schema, ["day"], ["n_captures"])


class _Batch(JobGroup):
    """A run over a batch of new captures that reads only the download files with required bodies."""

    def __init__(
        self,
        space: Workspace,
        inputs: Mapping,
        downloads: LandingZone,
        batching: BatchingStrategy,
    ) -> None:
        super().__init__(space, inputs)
        self._downloads = downloads
        self._batching = batching

    def downloads_holding(self, requested: DataFrame) -> Iterator[DataFrame]:
        return map(
            self._downloads.read,
            self._batching(requested.select(*LANDED_FILE_KEYS).distinct()),
        )


def collect_incrementally(
    space: Workspace,
    collectors: Sequence[Collector],
    captures: LandingZone,
    downloads: LandingZone,
    files_per_batch: int | None = None,
) -> list[Exception]:
    """Run the jobs in parallel on their pending files; return one error per job that failed a retry.

    A job that fails on one batch still processes the remaining batches.
    """
    spark = space.spark
    batching = partial(in_batches, max_files=files_per_batch)
    job_names = [job.name for job in collectors]
    shared_inputs = {}
    landed = captures.files().withColumn("jobs", lit(job_names))
    if archiver_names := [job.name for job in collectors if job.reads_downloads]:
        download_files = downloads.files()
        landed = landed.union(download_files.withColumn("jobs", lit(archiver_names)))
        load_digests = partial(
            _load_or_compute_digests, space, downloads, download_files, batching
        )
        shared_inputs["digests"] = partial(space.shared, load_digests, load_digests)

    errors: dict[str, Exception] = {}
    for batch in batching(_get_pending_files(space, landed, job_names)):
        for files_by_job in _group_jobs_by_captures(batch, collectors):
            inputs = {
                "captures": captures.read(next(iter(files_by_job.values()))),
                **shared_inputs,
            }
            batch_run = _Batch(space, inputs, downloads, batching)
            register_shared_scan(batch_run, files_by_job)
            tasks = []
            for job, files in files_by_job.items():
                task = partial(_collect_with_retry, job, batch_run, files, downloads)
                tasks.append(batch_run.member(task) if job.reads_downloads else task)
            for job, error in zip(files_by_job, in_parallel(spark, *tasks)):
                if error:
                    errors.setdefault(job.name, error)
    return list(errors.values())


def _get_pending_files(
    space: Workspace, landed: DataFrame, job_names: Sequence[str]
) -> DataFrame:
    """Return the pending `landed` files, each with the `jobs` that have yet to process it."""
    processed_files = [
        processed_files_table(space, job).read().withColumn("job", lit(job))
        for job in job_names
    ]
    return (
        landed.withColumn("job", explode("jobs"))
        .join(
            reduce(DataFrame.union, processed_files),
            [*LANDED_FILE_KEYS, "job"],
            "left_anti",
        )
        .groupBy(*LANDED_FILE_KEYS)
        .agg(collect_list("job").alias("jobs"))
    )


def _group_jobs_by_captures(
    batch: list[Row], collectors: Sequence[Collector]
) -> Iterable[dict[Collector, list[Row]]]:
    """Group jobs by their pending capture files, so that each group parses them only once.

    Each group maps its jobs to their pending files. Usually all jobs fall into one group.
    """
    groups = defaultdict(dict)
    for job in collectors:
        if files := [file for file in batch if job.name in file.jobs]:
            groups[tuple(file.path for file in files if file.input == "captures")][
                job
            ] = files
    return groups.values()


def _mark_files_processed(space: Workspace, job: str, files: list[Row]) -> None:
    file_keys = pa.table(
        {name: [file[name] for file in files] for name in LANDED_FILE_KEYS}
    )
    processed_files_table(space, job).append(
        space.spark.createDataFrame(file_keys).coalesce(1)
    )


def _load_or_compute_digests(
    space: Workspace,
    downloads: LandingZone,
    landed: DataFrame,
    batching: BatchingStrategy,
) -> DataFrame:
    """Return digests of the downloads in the landed files, hashing only files not yet processed."""
    digests_table = space.table(
        "runs/downloads/digests", f"{DIGESTS_SCHEMA}, path string, length long"
    )
    file_columns = source_file_columns()
    for files in batching(
        processed_files_table(space, "downloads").lacking(landed, LANDED_FILE_KEYS)
    ):
        new_digests = materialize(
            digested(downloads.read(files).withColumns(file_columns), *file_columns)
        )
        digests_table.append_new(
            new_digests, ["download_id", *file_columns], rising="download_id"
        )
        _mark_files_processed(space, "downloads", files)
    return lookup_join(digests_table.read(), landed, list(file_columns), "inner")


def _collect_with_retry(
    collector: Collector, space: Workspace, files: list[Row], downloads: LandingZone
) -> Exception | None:
    last_error = None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            _run_collector(collector, space, downloads.read(files))
            _mark_files_processed(space, collector.name, files)
            return None
        except Exception as error:
            log.exception("Attempt %d at %s failed", attempt, collector.name)
            error.add_note(f"in job {collector.name}")
            last_error = error
    return last_error


def _run_collector(
    collector: Collector, space: Workspace, new_downloads: DataFrame
) -> None:
    outcomes = new_outcomes = collector.outcomes(space)
    dated_outcomes = new_outcomes.withColumns(
        {"day": to_date("fetched_at"), "n_rows": array_size("rows")}
    )
    outcomes_table = space.table(
        f"runs/{collector.name}/outcomes", get_schema_ddl(dated_outcomes)
    )
    if has_stored_outcomes := outcomes_table.exists():
        stored_outcomes = outcomes_table.read().where(isnull("reason"))
        if collector.reads_downloads:
            # A late-arriving download may contain a file listed on an already processed page.
            to_reprocess = _get_same_day_outcomes(stored_outcomes, new_downloads)
        else:
            to_reprocess = _get_newer_outcomes(stored_outcomes, new_outcomes)
        outcomes = materialize(
            deduplicate_captures(
                new_outcomes.union(to_reprocess.select(*new_outcomes.columns))
            )
        )
    collector.store(outcomes, space)
    outcomes_table.append_new(dated_outcomes, ["doc_id"], rising="doc_id")
    to_count = (
        _get_same_day_outcomes(outcomes_table.read(), new_outcomes)
        if has_stored_outcomes
        else dated_outcomes
    )
    day_counts_table(space, collector.name).append(_count_outcomes_by_day(to_count))


def _get_newer_outcomes(
    stored_outcomes: DataFrame, new_outcomes: DataFrame
) -> DataFrame:
    """Return stored outcomes fetched at or after the earliest new outcome of the same source.

    Reprocessing them prevents a late-arriving capture from overwriting a more recent snapshot.
    """
    earliest_per_url = new_outcomes.groupBy("url").agg(
        F.min("fetched_at").alias("oldest_new")
    )
    first_day = new_outcomes.agg(F.min(to_date("fetched_at"))).first()[0]
    candidates = lookup_join(
        stored_outcomes.where(col("day") >= first_day),
        earliest_per_url,
        ["url"],
        "inner",
    )
    return candidates.where(col("fetched_at") >= col("oldest_new"))


def _get_same_day_outcomes(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the stored outcomes fetched on the same day as any of the `responses`."""
    days = materialize(responses.select(to_date("fetched_at").alias("day")).distinct())
    return lookup_join(
        filter_to_range(outcomes, days, "day"), days, ["day"], "left_semi"
    )


def _count_outcomes_by_day(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("day").agg(
        count_if(~is_http_ok()).alias("n_failed"),
        count_if(is_http_ok() & isnotnull("reason")).alias("n_empty"),
        count_if(isnull("reason")).alias("n_loaded"),
        zeroifnull(F.sum("n_rows")).alias("n_rows"),
        count("*").alias("n_captures"),
    )
