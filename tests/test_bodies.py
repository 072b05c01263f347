"""Test that bodies are shuffled only when necessary, even if IDs collide in the prefilter."""

import pytest

from macrofeeds.plans.files.archive import archive_current_files, current_files
from macrofeeds.plans.files.fetching import fetch_with_retry
from macrofeeds.plans.monitoring.validation import capture_quarantine
from tests.support import assert_rows, at, capture, download, find_column_shuffles


@pytest.fixture(autouse=True)
def crowded_sieve(monkeypatch, as_on_a_cluster):
    monkeypatch.setattr("macrofeeds.operators.keyed.SIEVE_WORDS", 1)


def assert_single_prefiltered_shuffle(plans, table: str) -> None:
    written_dfs = [df for path, df in plans if f"/{table}/" in path]
    assert written_dfs and all(
        "body" not in df.columns for path, df in plans if not path
    )
    for df in written_dfs:
        (shuffle,) = find_column_shuffles(df, "body")
        assert "LeftSemi, BuildRight" in shuffle and "_sieve_bits" in shuffle


def test_archived_bodies_are_prefiltered_at_scan_and_shuffled_once(inputs, plans):
    for start_id in (0, 200):
        ids = range(start_id, 400)[:200]
        rows = [
            download(n, f"https://h/{n % (start_id + 5)}", str(n).encode()) for n in ids
        ]
        inputs.add("downloads", rows * 2).run(archive_current_files)
    assert_single_prefiltered_shuffle(plans, "packs")
    archived_df = current_files(inputs.space).read().select("download_id", "body")
    assert_rows(archived_df, [(n, str(n).encode()) for n in range(200, 400)])


def test_replayed_bodies_are_prefiltered_at_scan_and_shuffled_once(inputs, plans):
    inputs.add(
        "downloads", [download(n, f"u{n % 3}", bytes(n)) for n in range(200)] * 2
    )
    inputs.add("fetch_queue", [(n, f"u{n}", at(1)) for n in (1, 2)])
    assert_rows(
        inputs.run(fetch_with_retry).select("url", "n_bytes"), [("u1", 1), ("u2", 2)]
    )
    assert_single_prefiltered_shuffle(plans, "answers")


def test_quarantine_shuffles_only_duplicate_captures(inputs, plans):
    for ids in ([*range(150), 3, 3, 70], [3, 20, 150, 151, 151]):
        inputs.add("captures", [capture(n, "pmi", "{}") for n in ids])
        verdicts_df = inputs.run(capture_quarantine)
    assert_rows(
        verdicts_df.select("doc_id", "verdict"), [(n, "ok") for n in range(152)]
    )
    assert_single_prefiltered_shuffle(plans, "captures")
