"""Helpers for running file streams with the `availableNow` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macrofeeds.session import in_parallel, materialize
from macrofeeds.sinks.rejects import as_rejects
from macrofeeds.sources.tables import stream_table
from macrofeeds.workspace import Workspace


def run_available_now(
    workspace: Workspace,
    job: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
) -> None:
    """Call `write_batch` on each micro-batch available since the job's checkpoint, then return."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: write_batch(batch))
        .option("checkpointLocation", workspace.path(f"{job}/checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def ingest_captures(
    workspace: Workspace,
    job: str,
    feed: str,
    parse: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame], None],
    files_per_batch: int | None,
) -> None:
    """Parse a feed's new captures with its batch parser, write outcomes and quarantine rejects."""

    def process_batch(captures: DataFrame) -> None:
        outcomes = materialize(parse(captures))
        in_parallel(
            captures.sparkSession,
            lambda: write_batch(outcomes),
            lambda: workspace.quarantine(job, as_rejects(outcomes, "captures")),
        )

    capture_stream = stream_table(
        workspace.spark, workspace.data_dir, "captures", files_per_batch
    )
    # Filter the stream itself: a filter on the micro-batch would not be pushed down to the scan.
    run_available_now(
        workspace, job, capture_stream.where(col("feed") == feed), process_batch
    )
