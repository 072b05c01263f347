"""Test the outputs written by jobs that read stored tables, and the CLI."""

from datetime import date

import pytest

from macrofeeds.__main__ import build_argument_parser, main
from macrofeeds.catalog import jobs
from macrofeeds.plans.cells.changes import latest_snapshots
from macrofeeds.plans.histories.combined import macro_monthly_series
from macrofeeds.plans.histories.levels import reservoir_wide_export
from macrofeeds.plans.monitoring.audits import subsystem_renames
from macrofeeds.plans.monitoring.validation import capture_quarantine
from tests.support import Inputs, assert_rows, at, capture, sample_dir, session_settings


def test_wide_export_is_overwritten_and_sorted_by_date(inputs):
    inputs.add("reservoir_history", [(1, "u", "02/01/2024", "sul", "1.00%")])
    inputs.run(reservoir_wide_export)
    inputs.add(
        "reservoir_history",
        [(2, "u", "31/12/2023", "a;b", 'x"'), (3, "u", "02/01/2024", "sul", "9")],
    )
    inputs.run(reservoir_wide_export)
    (text,) = inputs.files("reservoir_wide_export/files").values()
    assert text == ';sul;"a;b"\n31/12/2023;;"x"""\n02/01/2024;1.00%;\n'


def test_snapshot_is_fully_replaced_only_by_newer_scrape(spark, inputs, tmp_path):
    def make_cells(doc_id: int, url: str, day: int, n_cells: int) -> list[tuple]:
        return [
            (doc_id, url, at(day), 0, None, "body", 0, col, None)
            for col in range(n_cells)
        ]

    inputs.add(
        "scraped_cells",
        make_cells(1, "a", 2, 3) + make_cells(2, "b", 2, 1) + make_cells(3, "c", 2, 1),
    )
    inputs.run(latest_snapshots)
    later_inputs = Inputs(spark, tmp_path / "later").add(
        "scraped_cells", make_cells(4, "a", 3, 1) + make_cells(5, "b", 1, 2)
    )
    snapshots_df = latest_snapshots(spark, later_inputs.data_dir, str(inputs.out))
    assert_rows(snapshots_df.select("url", "doc_id"), [("a", 4), ("b", 2), ("c", 3)])


def test_captures_are_routed_to_usable_or_rejects_table(spark, inputs):
    rows = [
        capture(1, "pmi", "{}"),
        capture(2, "treasury", None, status=None, error="timeout"),
    ]
    inputs.add("captures", rows * 2).run(capture_quarantine)
    verdicts_df = (
        inputs.add("captures", rows).run(capture_quarantine).select("doc_id", "verdict")
    )
    assert_rows(verdicts_df, [(1, "ok"), (2, "no_response")])
    output_path = inputs.space.path("capture_quarantine/captures/*")
    assert_rows(
        spark.read.parquet(f"{output_path}/table=usable/feed=pmi").select("body"),
        [("{}",)],
    )
    rejects_df = spark.read.parquet(f"{output_path}/table=rejects").select(
        "verdict", "status", "error"
    )
    assert_rows(rejects_df, [("no_response", None, "timeout")])


def test_monthly_series_are_partitioned_by_feed(inputs):
    inputs.add("pmi_history", [(1, "u", date(2024, 1, 2), 50.0)])
    inputs.add("reservoir_history", [(1, "u", "02/01/2024", "sul", "1.00%")]).run(
        macro_monthly_series
    )
    partitions = {
        path.name
        for path in (inputs.out / "macro_monthly_series/series").glob("*/feed=*")
    }
    assert partitions == {"feed=pmi", "feed=reservoirs"}


def test_rename_requires_single_successor_at_similar_level(inputs):
    rows = [
        *[
            (url, "01/01/2024", "old", "50.00%")
            for url in ("renamed", "far", "late", "unclear")
        ],
        ("renamed", "15/01/2024", "new", "48.50%"),
        ("far", "02/01/2024", "new", "70.00%"),
        ("late", "16/01/2024", "new", "50.00%"),
        ("unclear", "02/01/2024", "new", "50.00%"),
        ("unclear", "03/01/2024", "new", "50.00%"),
        ("unclear", "03/01/2024", "newer", "50.00%"),
    ]
    renames_df = inputs.add(
        "reservoir_history", [(n, *row) for n, row in enumerate(rows)]
    ).run(subsystem_renames)
    assert_rows(
        renames_df,
        [("renamed", "old", "new", date(2024, 1, 1), date(2024, 1, 15), -1.5)],
    )


def test_detects_overlapping_and_same_day_renames(inputs):
    spans = {
        "low": (1, 10, 20),
        "high": (1, 10, 80),
        "low2": (5, 30, 21),
        "high2": (10, 30, 78),
    }
    rows = [
        ("u", f"{day:02}/01/2024", name, f"{level}.00%")
        for name, (first, last, level) in (spans | {"steady": (1, 30, 20)}).items()
        for day in (first, last)
    ]
    inputs.add("reservoir_history", [(n, *row) for n, row in enumerate(rows)])
    assert_rows(
        inputs.run(subsystem_renames).drop("url", "last_day"),
        [
            ("low", "low2", date(2024, 1, 5), 1.0),
            ("high", "high2", date(2024, 1, 10), -2.0),
        ],
    )


@pytest.mark.parametrize(
    ("sample", "renamed"),
    [
        ("sf0.01", ["costafria", "serraalta/vale-médio"]),
        ("sf0.1", ["camposdecima", "costafria", "planaltoocre", "riotorto"]),
    ],
)
def test_detects_renames_in_sample_data(spark, sample, renamed):
    renames_df = subsystem_renames(spark, sample_dir(sample)).select(
        "old_name", "new_name"
    )
    assert_rows(renames_df, [(name, f"{name}(novo)") for name in renamed])


def test_cli_runs_job(spark, inputs):
    inputs.add("pages", [(1, None, "<h1>Title</h1>")])
    result_path = str(inputs.out / "result")
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        main(
            [
                "elements_by_path",
                "--data-dir",
                inputs.data_dir,
                "--paths",
                "/html/body/h1",
                "--result",
                result_path,
            ]
        )
    assert_rows(spark.read.parquet(result_path), [(1, "/html/body/h1", 0, "Title")])


def test_cli_lists_jobs_and_requires_out_dir(capsys):
    assert all(
        name in build_argument_parser().format_help() for name in list(jobs())[::20]
    )
    with pytest.raises(SystemExit):
        main(["open_interest", "--data-dir", "somewhere"])
    assert "--out-dir" in capsys.readouterr().err
