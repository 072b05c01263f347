"""Input and output locations for a pipeline run."""

import threading
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from macrofeeds.session import literal_glob, glob_paths, materialize, new_scratch_dir
from macrofeeds.sinks.archives import Archive, ContentStore
from macrofeeds.sinks.rejects import REJECTS_SCHEMA
from macrofeeds.sinks.tables import KeyedTable, Table
from macrofeeds.sources.tables import DOWNLOAD_ORDER, SCHEMAS, empty_table, read_table

OUTPUT_DIR_CONF_KEY = "spark.macrofeeds.outputDir"


class Workspace:
    """Provides access to a run's input tables and output directory.

    Reuse the same `out_dir` across runs to update histories, archives and streams incrementally. It
    defaults to `spark.macrofeeds.outputDir`; if that is also unset, outputs go to a new scratch
    directory under `spark.checkpoint.dir`. `inputs` overrides input tables by name; a callable
    override is evaluated lazily on first read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None = None,
        inputs: Mapping[str, DataFrame | Callable[[], DataFrame]] | None = None,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = (
            out_dir
            or spark.conf.get(OUTPUT_DIR_CONF_KEY, None)
            or new_scratch_dir(spark)
        )
        self.inputs = dict(inputs or {})
        self._results: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def read(self, name: str) -> DataFrame:
        """Read an input table, or its override in `inputs`."""
        if name not in self.inputs:
            return read_table(self.spark, self.data_dir, name)
        override = self.inputs[name]
        return (
            override if isinstance(override, DataFrame) else self.shared(name, override)
        )

    def read_optional(self, name: str) -> DataFrame:
        """Read an input table, returning an empty DataFrame if it does not exist."""
        if name in self.inputs or glob_paths(
            self.spark, f"{self.data_dir}/{name}.parquet"
        ):
            return self.read(name)
        return empty_table(self.spark, SCHEMAS[name])

    def downloads_holding(self, download_ids: DataFrame) -> Iterable[DataFrame]:
        """Return batches of downloads that together contain every requested `download_id`."""
        return [self.read("downloads")]

    def shared(self, key: Hashable, compute: Callable[[], DataFrame]) -> DataFrame:
        """Memoize the result of `compute` under `key`, across all jobs and threads of this run."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def once(self, transform: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
        """Apply `transform` to an input table and materialize the result, once per run."""
        return self.shared(
            (transform, name), lambda: materialize(transform(self.read(name)))
        )

    def pooled[T](
        self,
        step: Callable[["Workspace", list[DataFrame]], list[T]],
        request: DataFrame,
    ) -> T:
        """Run a batched `step` and return the result for this job's `request`.

        `step` takes the requests of one or more jobs and returns their results in the same order.
        """
        return step(self, [request])[0]

    def path(self, name: str) -> str:
        """Return the path of an output under `out_dir`."""
        return f"{self.out_dir}/{name}"

    def table(
        self,
        name: str,
        schema: str,
        file_format: str = "parquet",
        split_by: Sequence[str] = (),
    ) -> Table:
        """Return an output table with atomic appends and overwrites."""
        return Table(self.spark, self.path(name), schema, file_format, split_by)

    def body_table(self, name: str, schema: str, split_by: Sequence[str] = ()) -> Table:
        """Return an output table for page or file bodies, with compaction disabled."""
        return Table(
            self.spark, self.path(name), schema, split_by=split_by, max_parts=None
        )

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        **options,
    ) -> KeyedTable:
        """Return an output table that keeps the latest row per key, according to `order_by`."""
        return KeyedTable(
            self.spark, self.path(name), schema, keys=keys, order=order_by, **options
        )

    def content_store(self, job: str) -> ContentStore:
        """Return the store that holds a job's file contents."""
        return ContentStore(self.spark, self.path(f"{job}/contents"))

    def archive(self, job: str, keys: Sequence[str], url_col: str) -> Archive:
        """Return a job's file archive, indexed by string `keys`, with source URLs in `url_col`."""
        schema = ", ".join(f"{name} string" for name in (*keys, url_col))
        schema += (
            ", download_id long, fetched_at timestamp_ntz, n_bytes long, sha256 string"
        )
        index = self.keyed_table(f"{job}/files", schema, keys, DOWNLOAD_ORDER)
        return Archive(index, self.content_store(job), url_col)

    def rejects(self) -> DataFrame:
        """Read the rejected input rows of all jobs. They are stored in one directory per job."""
        job_dirs = self._entries("rejects")
        reject_dfs = [
            Table(self.spark, job_dir, REJECTS_SCHEMA).read() for job_dir in job_dirs
        ]
        return reduce(
            DataFrame.union, reject_dfs, empty_table(self.spark, REJECTS_SCHEMA)
        )

    def quarantine(
        self,
        job: str,
        *rejects: DataFrame,
        keys: Sequence[str] = ("input", "id", "url", "reason"),
    ) -> None:
        """Append rows to the job's rejects table, skipping those whose `keys` already exist."""
        rejects_df = reduce(DataFrame.unionByName, rejects).withColumn("job", lit(job))
        self.table(f"rejects/{job}", REJECTS_SCHEMA).append_new(rejects_df, keys)

    def save_model(self, job: str, model: PipelineModel) -> None:
        """Save a fitted model as a new timestamped version in the job's model directory."""
        model.save(self.path(f"{job}/models/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"))

    def latest_model(self, job: str) -> PipelineModel:
        """Load the job's most recently saved model."""
        return PipelineModel.load(max(self._entries(f"{job}/models")))

    def _entries(self, name: str) -> list[str]:
        return glob_paths(self.spark, f"{literal_glob(self.path(name))}/*")


class JobGroup(Workspace):
    """A workspace whose member jobs run concurrently and batch their `pooled` steps together.

    Each step is a barrier: it starts once every member has reached it or finished, so all members
    must call their steps in the same order. A job that repeats a step, e.g. on retry, runs it alone.
    """

    def __init__(self, workspace: Workspace, inputs: Mapping) -> None:
        super().__init__(workspace.spark, workspace.data_dir, workspace.out_dir, inputs)
        self._changed = threading.Condition()
        self._n_members = 0
        self._waiting: dict[Callable, list[DataFrame]] = {}
        self._started: set[Callable] = set()

    def member[T](self, job: Callable[[], T]) -> Callable[[], T]:
        """Register a job and return a wrapper that runs it and deregisters it on exit.

        Register all members first, then run the wrappers with `in_parallel`.
        """

        def run_and_deregister() -> T:
            try:
                return job()
            finally:
                with self._changed:
                    self._n_members -= 1
                    self._changed.notify_all()

        self._n_members += 1
        return run_and_deregister

    def pooled[T](
        self, step: Callable[[Workspace, list[DataFrame]], list[T]], request: DataFrame
    ) -> T:
        requests = self._gathered(step, request)
        results = self.shared((step, *requests), lambda: step(self, requests))
        return results[requests.index(request)]

    def _gathered(self, step: Callable, request: DataFrame) -> list[DataFrame]:
        with self._changed:
            if step in self._started:
                return [request]
            pending = self._waiting.setdefault(step, [])
            pending.append(request)
            self._changed.notify_all()
            self._changed.wait_for(lambda: len(pending) >= self._n_members)
            self._started.add(step)
            return pending
