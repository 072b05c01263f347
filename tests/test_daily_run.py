"""Tests for the daily run: retries, restarts and late-arriving data."""

import os
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import format_string, lit

from macrofeeds.plans.feeds.daily_run import COLLECTORS, LEDGER_SCHEMA, run_all_feeds
from macrofeeds.plans.feeds.increments import processed_files_table
from macrofeeds.plans.feeds.published_files import file_archive
from macrofeeds.sources.landing import LANDED_FILE_KEYS, LandingZone
from tests.sample_pages import chart_response, minutes_page, reservoir_response
from tests.support import assert_rows, at, capture, download

JOBS = ["reservoir_levels", "pmi_series"]
LEVELS_ENTRY = ("reservoir_levels", at(1).date(), 1, 1, 1, 4)
PMI_ENTRY = ("pmi_series", at(1).date(), 0, 0, 1, 2)


@pytest.fixture(autouse=True)
def captures(inputs):
    inputs.add(
        "captures",
        [
            capture(1, "reservoirs", reservoir_response()),
            capture(2, "reservoirs", "[]"),
            capture(3, "reservoirs", None, status=None),
            capture(4, "pmi", chart_response((0, 1), (0, 2))),
            capture(5, None, chart_response((0, 1))),
        ],
    )


@pytest.fixture
def calls(monkeypatch):
    """Count publish calls per job. The first `stops` calls of `reservoir_levels` fail after writing."""
    counts = Counter()

    def instrument_collector(collector):
        def publish(*args):
            counts[collector.name] += 1
            result = collector.publish(*args)
            if (
                collector.name == "reservoir_levels"
                and counts[collector.name] <= counts["stops"]
            ):
                raise OSError("made-up stop")
            return result

        return replace(collector, publish=publish)

    for name in JOBS:
        monkeypatch.setitem(COLLECTORS, name, instrument_collector(COLLECTORS[name]))
    return counts


def count_stored_levels(inputs) -> int:
    return inputs.spark.read.csv(
        inputs.space.path("reservoir_levels/history/*"), header=True
    ).count()


def test_failed_job_is_retried_without_appending_duplicates(inputs, calls):
    calls["stops"] = 1
    assert_rows(inputs.run(run_all_feeds, jobs=JOBS), [LEVELS_ENTRY, PMI_ENTRY])
    assert (
        calls["reservoir_levels"],
        calls["pmi_series"],
        count_stored_levels(inputs),
    ) == (2, 1, 4)
    assert inputs.reasons("reservoir_levels") == {2: "no_records", 3: "no_response"}


def test_restart_skips_completed_jobs(inputs, calls):
    calls["stops"] = 2
    with pytest.raises(ExceptionGroup, match="1 of 2 jobs failed"):
        inputs.run(run_all_feeds, jobs=JOBS)
    assert_rows(inputs.space.table("ledger", LEDGER_SCHEMA).read(), [PMI_ENTRY])
    assert_rows(inputs.run(run_all_feeds, jobs=JOBS), [LEVELS_ENTRY, PMI_ENTRY])
    assert (
        calls["reservoir_levels"],
        calls["pmi_series"],
        count_stored_levels(inputs),
    ) == (3, 1, 4)


def corrupt_files(paths) -> None:
    """Zero out the files, preserving size and mtime, so they look unchanged but fail if reread."""
    for path in paths:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_incremental_run_reads_only_new_files_and_counts_late_captures_by_fetch_date(
    inputs,
):
    inputs.run(run_all_feeds, jobs=JOBS[:1])
    corrupt_files(Path(inputs.data_dir, "captures.parquet").iterdir())
    duplicate, late = (
        capture(doc_id, "reservoirs", reservoir_response()) for doc_id in (1, 6)
    )
    inputs.add(
        "captures",
        [duplicate, late, capture(7, "reservoirs", late["body"], fetched_at=at(2))],
    )
    expected_ledger = [
        (JOBS[0], at(1).date(), 1, 1, 2, 8),
        (JOBS[0], at(2).date(), 0, 0, 1, 4),
    ]
    assert_rows(inputs.run(run_all_feeds, jobs=JOBS[:1]), expected_ledger)
    assert_rows(inputs.space.table("ledger", LEDGER_SCHEMA).read(), expected_ledger)
    assert count_stored_levels(inputs) == 12


def test_late_capture_does_not_overwrite_newer_snapshot(inputs):
    inputs.run(run_all_feeds, jobs=["pmi_series"])
    snapshot = inputs.files("pmi_series/readings")
    inputs.add(
        "captures", [capture(6, "pmi", chart_response((0, 9)), fetched_at=at(0))]
    )
    assert inputs.run(run_all_feeds, jobs=["pmi_series"]).count() == 2
    assert inputs.files("pmi_series/readings") == snapshot


def test_pages_and_downloads_can_arrive_in_either_order(inputs, plans):
    job = "policy_minutes_archive"
    base_url = "https://site.example/a"
    inputs.add("captures", [capture(6, "policy_minutes", minutes_page("1.pdf"))])
    inputs.add("downloads", [download(1, f"{base_url}/2.pdf", b"2")]).run(
        run_all_feeds, jobs=[job]
    )
    inputs.add("captures", [capture(7, "policy_minutes", minutes_page("2.pdf"))])
    inputs.run(run_all_feeds, jobs=[job])
    inputs.add("downloads", [download(2, f"{base_url}/1.pdf", b"1")]).run(
        run_all_feeds, jobs=[job]
    )
    archived_df = file_archive(inputs.space, job).read()
    assert_rows(
        archived_df.select("file_name", "body"), [("1.pdf", b"1"), ("2.pdf", b"2")]
    )
    body_paths = [path for path, df in plans if {"body", "bytes"} & set(df.columns)]
    assert len(body_paths) == 2 and all(
        f"out/{job}/contents/packs" in p for p in body_paths
    )


def test_rereads_only_download_files_containing_required_bodies(inputs):
    job = "policy_minutes_archive"
    downloads_dir = Path(inputs.data_dir, "downloads.parquet")
    inputs.add("downloads", [download(1, "https://site.example/other.pdf", b"1")])
    unrelated_files = list(downloads_dir.iterdir())
    inputs.add("downloads", [download(2, "https://site.example/a/2.pdf", b"2")])
    max(downloads_dir.iterdir()).rename(downloads_dir / "odd name+[1]%20é.parquet")
    inputs.run(run_all_feeds, jobs=[job])
    corrupt_files(unrelated_files)
    inputs.add("captures", [capture(7, "policy_minutes", minutes_page("2.pdf"))])
    inputs.run(run_all_feeds, jobs=[job])
    assert_rows(file_archive(inputs.space, job).read().select("body"), [(b"2",)])


def test_driver_collects_only_unprocessed_files_in_batches(inputs, monkeypatch):
    processed_df = inputs.spark.range(100_000).select(
        lit("captures"), format_string("file:/gone/%d", "id"), lit(1).cast("long"), "id"
    )
    processed_files_table(inputs.space, "pmi_series").append(
        processed_df.toDF(*LANDED_FILE_KEYS)
    )
    original_files = LandingZone.files
    original_collect = type(processed_df).collect
    collected = []

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    monkeypatch.setattr(
        LandingZone,
        "files",
        lambda landing: original_files(landing).union(processed_df),
    )
    monkeypatch.setattr(type(processed_df), "collect", spy_collect)
    inputs.add("captures", [capture(6, "pmi", chart_response((0, 9)))])
    ledger_df = inputs.run(run_all_feeds, jobs=["pmi_series"], files_per_batch=2)
    assert [len(rows) for rows in collected if rows and "path" in rows[0]] == [2, 1]
    assert max(map(len, collected)) == 2
    assert_rows(ledger_df, [("pmi_series", at(1).date(), 0, 0, 2, 3)])


def test_reads_captures_partitioned_by_feed(spark, inputs, tmp_path):
    partitioned_dir = tmp_path / "split by feed"
    inputs.space.read("captures").write.partitionBy("feed").parquet(
        f"{partitioned_dir}/captures.parquet"
    )
    assert_rows(
        run_all_feeds(spark, str(partitioned_dir), jobs=JOBS), [LEVELS_ENTRY, PMI_ENTRY]
    )


def test_rejects_unknown_jobs(inputs):
    with pytest.raises(ValueError, match="weather"):
        inputs.run(run_all_feeds, jobs=["weather"])
