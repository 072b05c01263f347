"""Test helpers for building small input tables and comparing results."""

import inspect
import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrofeeds.catalog import get_sql_definitions
from macrofeeds.sinks.tables import Table
from macrofeeds.sources.tables import SCHEMAS
from macrofeeds.workspace import Workspace

# Disable partition coalescing and automatic broadcast joins so small data is planned like large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sample_dir(name: str = "sf0.01") -> str:
    """Return the directory of the named sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(day: float, **offset: float) -> datetime:
    """Return the given day of January 2024 plus an optional `timedelta` offset."""
    return datetime(2024, 1, 1) + timedelta(days=day - 1, **offset)


def capture(doc_id: int, feed: str | None, body: str | None, **columns) -> dict:
    """Build a successful capture row. By default, the URL is fixed and `fetched_at` grows with id."""
    defaults = {
        "url": "https://site.example/a/page",
        "fetched_at": at(1, minutes=doc_id),
        "status": 200,
        "content_type": "text/html",
    }
    return {"doc_id": doc_id, "feed": feed, "body": body, **defaults, **columns}


def download(download_id: int, url: str, body: bytes | None, **columns) -> dict:
    """Build a successful download row. By default, `fetched_at` grows with id."""
    defaults = {"fetched_at": at(1, minutes=download_id), "status": 200}
    return {"download_id": download_id, "url": url, "body": body, **defaults, **columns}


class Inputs:
    """Initially empty input tables, appended to one file at a time, and an output directory."""

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.spark = spark
        self.data_dir = str(folder / "data")
        self.out = folder / "out"
        self.landed = 0
        for name in SCHEMAS:
            Path(self.data_dir, f"{name}.parquet").mkdir(parents=True)
            self.add(name, [])

    @property
    def space(self) -> Workspace:
        return Workspace(self.spark, self.data_dir, str(self.out))

    def add(self, table: str, rows: Iterable[dict | tuple]) -> "Inputs":
        """Append `rows` to `table` as a new Parquet file. Missing columns default to null."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        self.landed += 1
        path = Path(self.data_dir, f"{table}.parquet", f"{self.landed:04}.parquet")
        pq.write_table(pa.Table.from_pylist(records, schema), path)
        mtime = at(1, seconds=self.landed).timestamp()
        os.utime(path, (mtime, mtime))
        return self

    def run(self, job: Callable[..., DataFrame], **options) -> DataFrame:
        if "out_dir" in inspect.signature(job).parameters:
            options["out_dir"] = str(self.out)
        return job(self.spark, self.data_dir, **options)

    def reasons(self, job: str, input_table: str = "captures") -> dict[int, str]:
        """Return a job's rejection reasons by input row id, asserting no reject is duplicated."""
        rejects = self.space.rejects().collect()
        assert len(set(rejects)) == len(rejects)
        return {
            row.id: row.reason
            for row in rejects
            if (row.job, row.input) == (job, input_table)
        }

    def files(self, folder: str) -> dict[str, str]:
        """Return exported file contents by subdirectory of `folder`, asserting one file in each."""
        root = self.out / folder
        paths = sorted(root.rglob("part-*"))
        contents = {
            str(path.parent.relative_to(root)): path.read_bytes().decode()
            for path in paths
        }
        assert len(contents) == len(paths)
        return contents


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_at_write(table: str) -> Iterator[None]:
    """Inject a failure just before any write to `table` and assert that the block raises it."""
    original_write = Table._write

    def write_or_fail(target: Table, *args) -> None:
        if target.path.endswith(f"/{table}"):
            raise OSError("made-up stop")
        original_write(target, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up stop"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> dict[str, Future]:
    """Run `check(name)` concurrently for a fixture's selected tests; one job underuses the CPU."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            one != one and other != other
        )
    return one == other and isinstance(one, bool) == isinstance(other, bool)


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `result` has exactly the `expected` rows, in any order, with floats within 1e-9."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )


def run_reference_sql(name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's SQL definition in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        cursor = conn.execute(get_sql_definitions()[name])
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `result` has the same columns and rows as the job's SQL definition."""
    columns, rows = run_reference_sql(name, data_dir)
    assert result.columns == columns
    assert_rows(result, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if `df` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[tuple[str, DataFrame]]]:
    """Record (path, DataFrame) for each table write and checkpoint; checkpoints have path ""."""
    recorded, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_save = DataFrameWriter.save

    def record_checkpoint(df: DataFrame) -> DataFrame:
        recorded.append(("", df))
        return original_checkpoint(df)

    def record_save(writer: DataFrameWriter, path: str, *args) -> None:
        recorded.append((path, writer._df))
        original_save(writer, path, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", record_checkpoint)
        patch.setattr(DataFrameWriter, "save", record_save)
        yield recorded


def find_column_shuffles(df: DataFrame, column: str) -> list[str]:
    """Return the plan subtree of each Exchange in `df` that shuffles `column`."""

    def shuffles_column(exchange) -> bool:
        aggregated = re.search(
            rf"functions=.*\b{column}#", exchange.child().simpleString(99)
        )
        return bool(aggregated) or column in list(exchange.schema().fieldNames())

    def walk(node) -> Iterator[str]:
        if node.nodeName() == "Exchange" and shuffles_column(node):
            yield node.toString()
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk(plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
    )
