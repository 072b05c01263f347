"""Tests for the history table shared by all forecast jobs."""

from datetime import date

import pytest

from macrofeeds.plans.feeds.daily_run import run_all_feeds
from macrofeeds.plans.feeds.fiscal_forecasts import (
    fiscal_forecast_history,
    forecast_append_once,
)
from macrofeeds.plans.histories.forecasts import (
    forecast_consensus,
    forecast_history_compaction,
    forecast_revisions,
)
from macrofeeds.plans.histories.stored import FORECAST_HISTORY
from macrofeeds.plans.histories.upkeep import forecast_history_upkeep
from macrofeeds.streaming.feeds import stream_forecast_history
from tests.sample_pages import forecast_page
from tests.support import assert_rows, capture, get_physical_plan, stop_at_write

URL = "https://site.example/a/page"
APRIL, MAY = date(2023, 4, 1), date(2023, 5, 1)


def make_release_capture(doc_id: int, month: int, value: str) -> dict:
    page = forecast_page(("PIB", value, "-"), day=f"01/{month:02}/2023")
    return capture(doc_id, "fiscal_forecasts", page)


@pytest.fixture(autouse=True)
def earlier(inputs):
    seed_rows = [
        (n, URL, APRIL, "PIB", 2023, value) for n, value in ((8, "1"), (9, "7"))
    ]
    inputs.add("forecast_history", seed_rows).add(
        "captures", [make_release_capture(1, 5, "2"), make_release_capture(2, 5, "2")]
    )


def stored_source_ids(inputs) -> list[int]:
    return sorted(
        row.source_id for row in FORECAST_HISTORY.read(inputs.space).collect()
    )


def test_downstream_jobs_read_backfilled_and_streamed_forecasts(inputs):
    inputs.run(forecast_append_once)
    inputs.add("captures", [make_release_capture(5, 6, "9")]).run(
        stream_forecast_history
    )
    streamed_df = inputs.add("captures", [make_release_capture(4, 6, "3")]).run(
        stream_forecast_history
    )
    first_entries_df = streamed_df.where("target_year = 2023").select(
        "value_text", "doc_id"
    )
    assert_rows(first_entries_df, [("1", None), ("2", 1), ("3", 4)])
    assert_rows(
        inputs.run(forecast_revisions).select("value"), [(1.0,), (2.0,), (3.0,)]
    )
    medians_df = inputs.run(forecast_consensus).selectExpr("month(month_end)", "median")
    assert_rows(medians_df, [(4, 1.0), (5, 2.0), (6, 3.0), (7, 3.0)])


def test_compaction_deduplicates_history_and_captures_are_not_reingested(inputs):
    inputs.run(run_all_feeds, jobs=["fiscal_forecast_history"])
    with stop_at_write("history"):
        inputs.run(forecast_history_compaction)
    assert stored_source_ids(inputs) == [1, 1, 2, 2, 8, 9]
    assert_rows(inputs.run(forecast_history_compaction).select("n_copies"), [(2,)] * 3)
    assert stored_source_ids(inputs) == [1, 1, 8]
    inputs.add(
        "captures", [make_release_capture(2, 5, "2"), make_release_capture(3, 5, "2")]
    )
    inputs.run(run_all_feeds, jobs=["fiscal_forecast_history"])
    inputs.run(fiscal_forecast_history)
    assert stored_source_ids(inputs) == [1, 1, 3, 3, 8]


def test_writers_do_not_rescan_history_parts(inputs, plans):
    def run_and_list_scanned_parts(doc_id: int, month: int) -> list[str]:
        plans.clear()
        inputs.add("captures", [make_release_capture(doc_id, month, "3")]).run(
            stream_forecast_history
        )
        inputs.run(fiscal_forecast_history)
        files = [file for _, df in plans for file in df.inputFiles()]
        return [file.split("/")[-2] for file in files if "/history/" in file]

    first_run_parts = run_and_list_scanned_parts(3, 6)
    initial_part = FORECAST_HISTORY.table(inputs.space).parts()[0]
    assert (
        initial_part in first_run_parts
        and initial_part not in run_and_list_scanned_parts(4, 7)
    )
    seed_ids = [8, 9]
    appended_ids = [1, 2, 3, 4] * 2
    streamed_ids = [1, 3, 4] * 2
    assert stored_source_ids(inputs) == sorted(seed_ids + appended_ids + streamed_ids)


def test_lookup_skips_other_releases_and_incomplete_extracts(spark, inputs):
    inputs.run(fiscal_forecast_history)
    table = FORECAST_HISTORY.table(inputs.space)
    incomplete_dir = (
        inputs.out
        / f"{FORECAST_HISTORY.path}_extracts/keys/{table.parts()[-1]}-stopped"
    )
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_bytes(b"made-up half of a file")
    release_dates_df = spark.createDataFrame([(MAY,)], "release_date date")
    result_df = FORECAST_HISTORY.first_entries(inputs.space, release_dates_df)
    assert_rows(
        result_df.select("release_date", "target_year"), [(MAY, 2023), (MAY, 2024)]
    )
    assert "csv" not in get_physical_plan(
        result_df
    ) and "GreaterThanOrEqual(release_date" in get_physical_plan(result_df)
    FORECAST_HISTORY.compact(inputs.space)
    assert_rows(
        FORECAST_HISTORY.first_entries(inputs.space, release_dates_df),
        result_df.collect(),
    )


def test_upkeep_counts_are_stable_across_failures_and_reruns(inputs):
    for table in ("history_sources", "accounts"):
        with stop_at_write(table):
            inputs.run(forecast_history_upkeep)
    parts = FORECAST_HISTORY.table(inputs.space).parts()
    april_row = (URL, APRIL, 2, 0, 0, 1, 1, 1, 1, 0, 0)
    assert_rows(
        inputs.run(forecast_history_upkeep),
        [april_row, (URL, MAY, 0, 2, 4, 4, 2, 0, 1, 1, 0)],
    )
    assert FORECAST_HISTORY.table(inputs.space).parts() == parts
    inputs.add("captures", [make_release_capture(3, 5, "0")])
    assert_rows(
        inputs.run(forecast_history_upkeep),
        [april_row, (URL, MAY, 0, 2, 6, 6, 2, 1, 1, 1, 0)],
    )
