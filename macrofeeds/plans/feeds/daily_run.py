"""The daily entry point for all collection jobs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from macrofeeds.plans.feeds import (
    fiscal_forecasts,
    inflation_targets,
    open_interest,
    pmi,
    published_files,
    reservoirs,
)
from macrofeeds.plans.feeds.file_collection import crawl_sources
from macrofeeds.plans.feeds.increments import (
    DAY_COUNTS_SCHEMA,
    collect_incrementally,
    day_counts_table,
    input_landing,
)
from macrofeeds.plans.files.fetching import get_due_sources, fetched_table
from macrofeeds.session import glob_paths
from macrofeeds.sources.headers import DEFAULT_HEADERS, HeaderRules
from macrofeeds.sources.landing import LandingZone
from macrofeeds.sources.transports import HttpTransport, Transport
from macrofeeds.workspace import Workspace

COLLECTORS = {
    collector.name: collector
    for collector in (
        open_interest.OPEN_INTEREST,
        open_interest.OPEN_INTEREST_V2,
        inflation_targets.INFLATION_TARGET_BANDS,
        reservoirs.RESERVOIR_LEVELS,
        pmi.PMI_SERIES,
        fiscal_forecasts.FISCAL_FORECASTS,
        fiscal_forecasts.FISCAL_FORECAST_HISTORY,
        *published_files.ARCHIVERS,
    )
}
LEDGER_SCHEMA = f"job string, {DAY_COUNTS_SCHEMA}"


def run_all_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jobs: Sequence[str] | None = None,
    polled: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run all thirteen collection jobs, or the named `jobs`, incrementally and return their ledger.

    The ledger counts each job's failed, empty and loaded captures and their rows, per fetch day,
    across all runs that wrote to `out_dir`. Each job reads only its unprocessed input files, in
    bounded batches, so a restart skips completed work. If `polled` is set, the captures and
    downloads that the polling jobs stored under `out_dir` are used instead of the input tables.

    A failed job is retried once. If it fails again, the other jobs still finish and the ledger is
    written before the errors are raised.
    """
    space = Workspace(spark, data_dir, out_dir)
    job_names = list(dict.fromkeys(jobs or COLLECTORS))
    if unknown_jobs := set(job_names) - set(COLLECTORS):
        raise ValueError(
            f"Unknown jobs {sorted(unknown_jobs)}; choose from {list(COLLECTORS)}."
        )
    get_landing_zone = _resolve_landing if polled else input_landing
    collectors = [COLLECTORS[name] for name in job_names]
    landing_zones = [
        get_landing_zone(space, name) for name in ("captures", "downloads")
    ]
    errors = collect_incrementally(space, collectors, *landing_zones, files_per_batch)
    ledger = space.table("ledger", LEDGER_SCHEMA)
    ledger.replace(_collect_day_counts(space))
    if errors:
        raise ExceptionGroup(f"{len(errors)} of {len(job_names)} jobs failed", errors)
    return ledger.read().where(col("job").isin(job_names))


def run_live_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    transport: Transport | None = None,
    headers: HeaderRules = DEFAULT_HEADERS,
) -> DataFrame:
    """Collect today's publications with the watchlist as the only input, and return the ledger.

    Polls the sources, downloads the files listed on their pages, then runs all collection jobs on
    the responses. Rerunning on the same day resumes the previous run.
    """
    space = Workspace(spark, data_dir, out_dir)
    transport = transport or HttpTransport()
    crawl_sources(
        space, get_due_sources(space, day=None), transport, transport, headers
    )
    return run_all_feeds(spark, data_dir, space.out_dir, polled=True)


def _resolve_landing(space: Workspace, name: str) -> LandingZone:
    """Return the landing zone of fetched data, falling back to the input table if it exists."""
    table = fetched_table(space, name)
    fetched_paths = [f"{table.path}/{part}" for part in table.parts()]
    input_paths = glob_paths(space.spark, f"{space.data_dir}/{name}.parquet")
    return LandingZone(space.spark, name, fetched_paths or input_paths)


def _collect_day_counts(space: Workspace) -> DataFrame:
    job_counts = [
        day_counts_table(space, job).read().withColumn("job", lit(job))
        for job in COLLECTORS
    ]
    return reduce(DataFrame.union, job_counts)


JOBS = (run_all_feeds, run_live_feeds)
