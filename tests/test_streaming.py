"""Streaming results match a full batch run regardless of micro-batching, failures and replays."""

import itertools
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macrofeeds.catalog import jobs, get_sql_definitions
from macrofeeds.sinks.tables import Table
from macrofeeds.streaming.files import stream_file_archive
from macrofeeds.streaming.monitoring import stream_content_changes
from tests.brute_force.documents import ExpectedResults
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_CONF,
    Inputs,
    assert_matches_sql,
    assert_rows,
    capture,
    run_checks_concurrently,
    download,
    sample_dir,
    session_settings,
)

STREAMING_JOBS = [name for name in jobs() if name.startswith("stream_")]
JOBS_WITHOUT_REJECTS = {
    "stream_feed_health",
    "stream_content_changes",
    "stream_request_matching",
}


def make_stream_inputs(job_name: str) -> dict[str, list]:
    if job_name in get_sql_definitions():
        tables = generate_edge_case_tables(seed=2)
        tables = {
            table: tables[table] for table in ("captures", "downloads", "fetch_queue")
        }
    else:
        captures = (
            pq.read_table(f"{sample_dir()}/captures.parquet")
            .sort_by("doc_id")
            .to_pylist()
        )
        tables = {"captures": captures + captures[::7]}
    # Change events are never retracted, so across runs they only match if captures are in ID order.
    if job_name != "stream_content_changes":
        for rows in tables.values():
            Random(5).shuffle(rows)
    return tables


@pytest.fixture(scope="module")
def stops():
    """Map each output directory to flags that inject a failure after the corresponding append."""
    failure_schedule = defaultdict(lambda: itertools.repeat(False))
    original_append = Table.append

    def append_with_injected_failure(table: Table, df) -> None:
        original_append(table, df)
        if next(failure_schedule[table.path.rpartition("/out/")[0] + "/out"], False):
            raise OSError("made-up stop")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "append", append_with_injected_failure)
        yield failure_schedule


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory, stops):
    jobs_by_name = jobs()
    landing_dirs = {name: tmp_path_factory.mktemp("landing") for name in STREAMING_JOBS}

    def check_job(name: str) -> None:
        inputs = Inputs(spark, landing_dirs[name])
        job = jobs_by_name[name]
        tables = make_stream_inputs(name)
        inputs.add(
            "forecast_history",
            pq.read_table(f"{sample_dir()}/forecast_history.parquet").to_pylist(),
        )

        def add_input_chunk(index: int) -> None:
            for table, rows in tables.items():
                inputs.add(
                    table, rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3]
                )

        add_input_chunk(0)
        write_counter = itertools.count()
        stops[str(inputs.out)] = map(lambda _: False, write_counter)
        inputs.run(job)
        add_input_chunk(1)
        add_input_chunk(2)
        for writes_before_failure in {1, next(write_counter)}:
            stops[str(inputs.out)] = iter(
                [False] * (writes_before_failure - 1) + [True]
            )
            with pytest.raises(
                (StreamingQueryException, OSError), match="made-up stop"
            ):
                inputs.run(job, files_per_batch=1)
        result_df = inputs.run(job, files_per_batch=1)

        if name in get_sql_definitions():
            assert_matches_sql(result_df, name, inputs.data_dir)
        else:
            assert_rows(result_df, getattr(ExpectedResults(inputs.data_dir), name)())
        reject_reasons = inputs.reasons(name) | inputs.reasons(name, "downloads")
        assert ("bad_status" in reject_reasons.values()) != (
            name in JOBS_WITHOUT_REJECTS
        )

        output_files = sorted(inputs.out.rglob("part-*"))
        inputs.run(job)
        assert sorted(inputs.out.rglob("part-*")) == output_files

    with session_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        return run_checks_concurrently(request, check_job)


def test_archive_deduplicates_content_and_preserves_bytes(inputs):
    all_bytes = bytes(range(256))
    inputs.add("downloads", [download(1, "a", all_bytes), download(2, "b", all_bytes)])
    inputs.add("downloads", [download(3, "c", all_bytes), download(4, "a", b"")])
    inputs.run(stream_file_archive, files_per_batch=1)
    packs_df = inputs.spark.read.parquet(
        inputs.space.path("stream_file_archive/contents/packs/*")
    )
    assert_rows(
        packs_df, [(sha256(b).hexdigest(), len(b), 0, 1, b) for b in (all_bytes, b"")]
    )


def test_change_events_are_independent_of_id_distribution_across_batches(inputs):
    captures = pq.read_table(f"{sample_dir()}/captures.parquet").to_pylist()
    for parity in (1, 0):
        inputs.add("captures", [row for row in captures if row["doc_id"] % 2 == parity])
    events_df = inputs.run(stream_content_changes, files_per_batch=1)
    assert_matches_sql(events_df, "stream_content_changes", inputs.data_dir)


def test_out_of_order_capture_in_later_run_is_quarantined(inputs):
    first_batch = [capture(1, None, "a"), capture(3, None, "a")]
    inputs.add("captures", first_batch).run(stream_content_changes)
    inputs.add("captures", [*first_batch, capture(2, None, "b"), capture(4, None, "c")])
    assert_rows(
        inputs.run(stream_content_changes).select("change_no", "doc_id"),
        [(1, 1), (2, 4)],
    )
    assert inputs.reasons("stream_content_changes") == {2: "out_of_order"}
