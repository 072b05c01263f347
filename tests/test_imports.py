"""Tests for incremental import of CSV files that are rewritten as they grow (synthetic data)."""

from datetime import date

import pytest

from macrofeeds.plans.histories.imports import csv_history_import, read_imported_rows
from macrofeeds.plans.histories.levels import reservoir_daily_series
from macrofeeds.plans.histories.stored import (
    FORECAST_HISTORY,
    LEVEL_HISTORY,
    load_index_history,
)
from tests.support import assert_rows, find_column_shuffles, stop_at_write


@pytest.fixture
def follow(inputs, tmp_path):
    folder = tmp_path / "old files"
    folder.mkdir()

    def write_and_import(**contents: str) -> None:
        for name, content in contents.items():
            (folder / f"{name}.csv").write_text(content)
        urls = {file.name: "u" for file in folder.iterdir()}
        inputs.run(csv_history_import, folder=str(folder), urls=urls)

    return write_and_import


def levels(inputs) -> list[tuple]:
    imported_df = read_imported_rows(inputs.space, LEVEL_HISTORY).orderBy("entry_order")
    return [
        *map(
            tuple,
            imported_df.select(
                "delivery", "row_pos", "subsystem", "level_text"
            ).collect(),
        )
    ]


def test_rewritten_file_appends_only_new_values(inputs, follow):
    follow(a=";sul\n01/01/2024;1\nsoon;9\n02/01/2024;2\n")
    expected = [(1, 0, "sul", "1"), (1, 2, "sul", "2")]
    initial_parts = LEVEL_HISTORY.table(inputs.space).parts()

    follow(a=";norte;sul\n01/01/2024;;1\nsoon;;9\n02/01/2024;;2\n02/01/2024;5;2\n")
    expected += [(2, 3, "norte", "5"), (2, 3, "sul", "2")]
    assert levels(inputs) == expected
    rejects_df = inputs.space.rejects().selectExpr("right(url, 7)", "reason")
    assert_rows(rejects_df, [("a.csv#1", "no_date")])

    follow(a=";norte;sul\n02/01/2024;;2\n02/01/2024;6;2\n")
    assert levels(inputs) == [*expected, (3, 1, "norte", "6")]
    assert (
        LEVEL_HISTORY.table(inputs.space).parts()[: len(initial_parts)] == initial_parts
    )

    output_files = sorted(inputs.out.rglob("part-*"))
    follow()
    assert sorted(inputs.out.rglob("part-*")) == output_files


def test_files_are_ordered_by_run_then_path(inputs, follow):
    follow(**{str(n): f";sul\n01/01/2024;{n}.00%\n" for n in range(1, 9)})
    follow(**{"0": ";sul\n01/01/2024;9.00%\n"})
    assert [row[-1] for row in levels(inputs)] == [f"{n}.00%" for n in range(1, 10)]
    assert_rows(inputs.run(reservoir_daily_series).select("level"), [(1.0,)])


def test_changed_record_is_stored_or_quarantined(inputs, follow):
    inputs.add("pmi_history", [(1, "u", date(2024, 1, 1), 50.0)])
    index_template = "timestamp;actual\n2024-01-01;{}\n2024-02-01;{}\n"
    forecast_header = "Data;Topics;2024;2025\n"
    follow(
        index=index_template.format(50, 51),
        forecasts=forecast_header + "2024-01-05;PIB;1;1\n",
    )
    follow(
        index=index_template.format(49, 52),
        forecasts=forecast_header + "2024-01-05;PIB;1;2\n",
    )
    assert_rows(load_index_history(inputs.space).select("actual"), [(50.0,), (52.0,)])
    rejects_df = inputs.space.rejects().selectExpr("right(url, 11)", "reason")
    assert_rows(rejects_df, [("index.csv#0", "differs_from_stored")])
    stored_df = read_imported_rows(inputs.space, FORECAST_HISTORY).select(
        "delivery", "target_year", "value_text"
    )
    assert_rows(stored_df, [(1, 2024, "1"), (1, 2025, "1"), (2, 2025, "2")])
    follow(index=index_template.format(50, 51))
    assert_rows(load_index_history(inputs.space).select("actual"), [(50.0,), (51.0,)])


def test_growing_file_is_imported_exactly_once_despite_write_failures(inputs, follow):
    def make_csv(n_days: int) -> str:
        return ";sul\n" + "".join(
            f"0{day}/01/2024;{day}\n" for day in range(1, n_days + 1)
        )

    for n_days, table in enumerate(["values", "history", "deliveries"], 1):
        with stop_at_write(table):
            follow(a=make_csv(n_days))
    follow(a=make_csv(4))
    assert [row[-1] for row in levels(inputs)] == ["1", "2", "3", "4"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exploded_values_are_deduplicated_before_shuffle(inputs, plans):
    files = [
        (n, "a.csv", ";", ";sul;norte\n" + "01/01/2024;1;2\n" * n) for n in (1, 2, 3)
    ]
    inputs.add("csv_files", files).run(csv_history_import)
    subsystem_levels = [("sul", "1"), ("norte", "2")]
    assert levels(inputs) == [
        (n, n - 1, *pair) for n in (1, 2, 3) for pair in subsystem_levels
    ]
    (values_df,) = [df for path, df in plans if "/values/" in path]
    assert len(find_column_shuffles(values_df, "values")) == 1
    assert all(
        "min(source_id" in shuffle
        for shuffle in find_column_shuffles(values_df, "value_text")
    )
