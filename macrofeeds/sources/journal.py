"""A write-ahead journal that lets each task persist responses while others are still fetching.

A Spark write commits only when its last task finishes, so the slowest host would delay all others.
Instead, each task atomically writes small Parquet files to its own directory. A retried task reads
them to resume where the failed attempt stopped, and the job that launched the tasks ingests them
into its table as they appear.
"""

import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from macrofeeds.functions.urls import last_piece
from macrofeeds.session import (
    create_marker_file,
    literal_glob,
    glob_paths,
    get_task_file_system,
)
from macrofeeds.sinks.tables import Table
from macrofeeds.sources.landing import in_batches
from macrofeeds.sources.listing import list_files

_STOP, _STORED = "_STOP", "_STORED"
_MAX_BUFFER_BYTES = 32 << 20
_POLL_INTERVAL_SECONDS = 0.5


@dataclass(frozen=True)
class Journal:
    """A table's journal, with one directory per run and rows that follow `schema`.

    Each table row records its `journal_file`, so a single write both stores the responses and marks
    their files as ingested.
    """

    table: Table
    schema: str

    @property
    def path(self) -> str:
        """The parent directory of all run directories."""
        return f"{self.table.path}/journal"

    def unstored(self, run_dir: str) -> Iterator[DataFrame]:
        """Yield a run's responses that are not yet in the table, in bounded batches."""
        spark = self.table.spark
        run_id = run_dir.rpartition("/")[2]
        ingested_df = self.table.read().select("journal_file")
        ingested_df = ingested_df.where(
            col("journal_file").startswith(run_id)
        ).distinct()
        files_df = list_files(spark, [run_dir]).withColumn(
            "journal_file", last_piece(col("path"))
        )
        for batch in in_batches(
            files_df.join(ingested_df, "journal_file", "left_anti")
        ):
            yield spark.read.schema(self.schema).parquet(
                *[literal_glob(f.path) for f in batch]
            )

    def left_over(self) -> Iterator[DataFrame]:
        """Yield the pending responses of interrupted runs.

        The caller must persist each batch before requesting the next.
        """
        spark = self.table.spark
        runs_glob = f"{literal_glob(self.path)}/*"
        stored_markers = set(glob_paths(spark, f"{runs_glob}/{_STORED}"))
        for run_dir in glob_paths(spark, runs_glob):
            if f"{run_dir}/{_STORED}" not in stored_markers:
                self.stop(run_dir)
                yield from self.unstored(run_dir)
                create_marker_file(spark, f"{run_dir}/{_STORED}")

    def stop(self, run_dir: str) -> None:
        """Signal a run's tasks to flush their responses and exit."""
        create_marker_file(self.table.spark, f"{run_dir}/{_STOP}")


class TaskJournal:
    """A single task's journal writer. Responses are buffered for about `hold_seconds`."""

    def __init__(self, run_dir: str, schema: pa.Schema, hold_seconds: float) -> None:
        self._files, self._run = get_task_file_system(run_dir)
        self._folder = f"{self._run}/{TaskContext.get().partitionId()}"
        self._schema = schema
        self._hold_seconds = hold_seconds
        self._held: list[dict] = []
        self._held_bytes = 0
        self._held_since = 0.0
        self._next_look = 0.0

    def earlier(self, columns: Sequence[str]) -> Iterator[dict]:
        """Yield the given columns of the responses written by previous attempts of this task."""
        for file in self._files.get_file_info(
            fs.FileSelector(self._folder, allow_not_found=True)
        ):
            if not file.base_name.startswith("."):
                with pq.ParquetFile(file.path, filesystem=self._files) as parquet_file:
                    yield from parquet_file.read(list(columns)).to_pylist()

    def is_stopped(self) -> bool:
        """Return whether the run was signaled to stop, or has ended and removed its directory."""
        if time.monotonic() < self._next_look:
            return False
        self._next_look = time.monotonic() + _POLL_INTERVAL_SECONDS
        run_dir_info, stop_marker_info = self._files.get_file_info(
            [self._run, f"{self._run}/{_STOP}"]
        )
        return stop_marker_info.is_file or run_dir_info.type == fs.FileType.NotFound

    def add(self, responses: Sequence[dict]) -> None:
        """Buffer responses, flushing once the buffer reaches its age or size limit."""
        if not self._held:
            self._held_since = time.monotonic()
        self._held += responses
        self._held_bytes += sum(
            len(response.get("body") or b"") for response in responses
        )
        is_flush_due = time.monotonic() - self._held_since >= self._hold_seconds
        if is_flush_due or self._held_bytes >= _MAX_BUFFER_BYTES:
            self.flush()

    def flush(self) -> None:
        """Write the buffered responses to a hidden temporary file, then rename it into place."""
        if not self._held:
            return
        file_name = f"{self._run.rpartition('/')[2]}-{uuid.uuid4().hex}.parquet"
        rows = [response | {"journal_file": file_name} for response in self._held]
        self._files.create_dir(self._folder)
        temp_path = f"{self._folder}/.{file_name}"
        pq.write_table(
            pa.Table.from_pylist(rows, self._schema), temp_path, filesystem=self._files
        )
        self._files.move(temp_path, f"{self._folder}/{file_name}")
        self._held, self._held_bytes = [], 0
