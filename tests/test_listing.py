"""Tests for listing and reading files on executors and splitting new files into bounded batches."""

from pathlib import Path

import pytest

from macrofeeds.sources import listing
from macrofeeds.sources.landing import in_batches
from macrofeeds.sources.listing import FILES_SCHEMA, list_files, read_files
from tests.support import assert_rows, get_physical_plan

VISIBLE_PATHS = ["a.html", "deep/er/est/b c+%20é.htm", "_day=1/c.csv"]
HIDDEN_PATHS = ["_SUCCESS", "_temporary/0/d.html", ".e.html", "f._COPYING_"]


@pytest.fixture
def folder(tmp_path) -> Path:
    for name in [*VISIBLE_PATHS, *HIDDEN_PATHS]:
        path = tmp_path / "saved [old]" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(name)
    return tmp_path / "saved [old]"


def test_distributed_listing_matches_file_scan(spark, folder, monkeypatch):
    listed_files = list_files(spark, [str(folder)]).collect()
    assert sorted(file.path for file in listed_files) == sorted(
        f"file:{folder}/{name}" for name in VISIBLE_PATHS
    )
    monkeypatch.setattr(listing, "_tasks_reach", lambda _: False)
    assert_rows(list_files(spark, [str(folder)]), listed_files)
    assert_rows(
        read_files(spark, str(folder), "*.csv").select("content"), [(b"_day=1/c.csv",)]
    )


def test_distributed_listing_requires_executor_accessible_filesystem():
    assert listing._tasks_reach("file:/data") and not listing._tasks_reach(
        "madeup://host/data"
    )


def test_root_path_may_be_a_file_but_must_exist(spark, folder):
    assert_rows(list_files(spark, [f"{folder}/a.html"]).select("length"), [(6,)])
    assert list_files(spark, []).isEmpty()
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_files(spark, [f"{folder}/absent"])


def test_matching_files_are_read_or_flagged_unreadable_without_file_scan(spark, folder):
    files_df = read_files(spark, str(folder), "*.{html,htm}")
    (folder / "a.html").unlink()
    readable_rows = [
        (name.encode(), None) for name in (VISIBLE_PATHS[1], *HIDDEN_PATHS[1:3])
    ]
    assert_rows(
        files_df.select("content", "unread"), [*readable_rows, (None, "unreadable")]
    )
    assert "binaryFile" not in get_physical_plan(files_df)


def test_batches_respect_file_and_byte_limits_in_arrival_order(spark):
    sizes = {"z": 1, "a": 1, "b": 1, "c": 6, "d": 6, "e": 99, "f": 1}
    files_df = spark.createDataFrame(
        [(path, size, int(path != "z")) for path, size in sizes.items()], FILES_SCHEMA
    )
    batches = [
        "".join(file.path for file in batch)
        for batch in in_batches(files_df, 3, max_bytes=10)
    ]
    assert batches == ["zab", "c", "d", "e", "f"]
