"""Tests for HTTP fetching, using an in-process fake site instead of the network."""

import io
import sys
import time
from datetime import date
from hashlib import sha256
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from macrofeeds.plans.feeds.daily_run import run_all_feeds, run_live_feeds
from macrofeeds.plans.feeds.file_collection import watchlist_file_collection
from macrofeeds.plans.feeds.published_files import file_archive
from macrofeeds.plans.files.fetching import (
    fetch_live_sites,
    fetch_with_retry,
    fetched_table,
    watchlist_daily_poll,
)
from macrofeeds.sinks.tables import Table
from macrofeeds.sources.tables import SCHEMAS
from macrofeeds.sources.transports import HttpTransport
from macrofeeds.workspace import Workspace
from tests.sample_pages import anchors, chart_response, minutes_page
from tests.support import assert_rows, at, capture, download, stop_at_write

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE_URL = "https://site.example"
PAGES = {
    "minutes": minutes_page("ata.pdf"),
    "debts": anchors("download", "https://files.example/moved"),
    "abroad": anchors("download", "https://files.example/emigrated"),
    "broken": anchors("download", "https://files.example/down"),
}
REDIRECTS = {
    "moved": "/new/headers",
    "emigrated": "https://other.example/returning",
    "returning": "https://files.example/headers",
    "loop": "loop",
    "local": "file:///made/up",
}


class FakeSite:
    """Fake HTTP site that routes on the last URL path segment and logs requests to a file."""

    def __init__(self, log_path: Path) -> None:
        self.log = log_path
        log_path.touch()

    def requests(self) -> list[str]:
        return sorted(self.log.read_text().split())

    def __call__(self, request, timeout):
        name = request.full_url.rpartition("/")[2]
        is_retry = name in self.requests()
        with self.log.open("a") as log_file:
            log_file.write(f"{name}\n")
        if name == "down":
            raise TimeoutError(f"no answer in {timeout} s")
        if name == "flaky" and not is_retry:
            raise HTTPError(request.full_url, 503, "Busy", {}, io.BytesIO(b"busy"))
        body = f"olá {request.get_header('User-agent')}".encode("latin-1") * (
            99 if name == "huge" else 1
        )
        if name in PAGES:
            body = PAGES[name].encode()
        if name in REDIRECTS:
            redirect_headers = {"Location": REDIRECTS[name]}
            raise HTTPError(
                request.full_url, 302, "Found", redirect_headers, io.BytesIO()
            )
        if name.startswith("slow"):
            deadline = time.monotonic() + 120
            while not self.log.with_name("go").exists() and time.monotonic() < deadline:
                time.sleep(0.05)
        if name == "headers":
            body = " ".join(sorted(map("=".join, request.header_items()))).encode()
        headers = {
            "Content-Type": "text/html; charset=ISO-8859-1",
            "Content-Length": str(len(body) + (name == "cut")),
        }
        return addinfourl(io.BytesIO(body), headers, request.full_url, 200)


@pytest.fixture
def site(tmp_path):
    return FakeSite(tmp_path / "requests.log")


def test_polling_stores_every_attempt_and_is_idempotent(inputs, site):
    names = ["ok é", "flaky", "down", "cut", "huge"]
    watchlist_rows = [
        (f"{BASE_URL}/{name}", "treasury", date(2024, 1, 1), None) for name in names
    ]
    watchlist_rows += [("file:///made/up", "pmi", date(2024, 1, 1), date(2024, 1, 5))]
    watchlist_rows += [(f"{BASE_URL}/ended", "pmi", date(2024, 1, 1), date(2024, 1, 4))]
    transport = HttpTransport(
        {"User-Agent": "tester"}, pause_seconds=0, max_cell_bytes=100, open_url=site
    )
    inputs.add("watchlist", watchlist_rows)
    for _ in range(2):
        captures_df = inputs.run(
            fetch_live_sites, day="2024-01-05", transport=transport
        )
        assert site.requests() == sorted(["ok%20%C3%A9", "huge", *names[1:4] * 2])
        assert_rows(
            captures_df.select("feed", "status", "body", "error"),
            [("treasury", 200, "olá tester", None)] * 2
            + [("treasury", 503, "busy", None)]
            + [("treasury", None, None, "TimeoutError: no answer in 30.0 s")] * 2
            + [("treasury", None, None, "ConnectionError: the transfer was cut off")]
            * 2
            + [("treasury", 200, "olá tester" * 99, None)]
            + [("pmi", None, None, "ValueError: not a web address")] * 2,
        )
    first_ids = {row.doc_id for row in captures_df.collect()}
    all_ids = {
        row.doc_id
        for row in inputs.run(
            fetch_live_sites, day="2024-01-06", transport=transport
        ).collect()
    }
    assert (len(first_ids), len(all_ids)) == (10, 17) and min(
        all_ids - first_ids
    ) > max(first_ids)


def test_per_host_rate_limit_applies_across_failures_and_retries(inputs, site):
    names = ["a", "b", "c", "cut", "down"]
    inputs.add(
        "watchlist",
        [(f"{BASE_URL}/{name}", "pmi", date(2024, 1, 1), None) for name in names],
    )
    transport = HttpTransport(pause_seconds=0.4, open_url=site)
    captures = inputs.run(fetch_live_sites, transport=transport).collect()
    fetch_times = sorted(row.fetched_at for row in captures)
    assert len(fetch_times) == 7
    assert all(
        (later - earlier).total_seconds() >= 0.4
        for earlier, later in zip(fetch_times, fetch_times[1:])
    )


def test_sends_source_specific_headers(inputs, site):
    sources = [("a", "pmi"), ("b", "pmi"), ("c", "treasury")]
    watchlist_rows = [
        (f"https://{host}/headers", feed, date(2024, 1, 1), None)
        for host, feed in sources
    ]
    header_rules = {
        "pmi": {"Accept": "json", "Referer": "{origin}/"},
        "b": {"accept": "xml", "Tag": "b"},
    }
    transport = HttpTransport({}, pause_seconds=0, open_url=site)
    inputs.add("watchlist", watchlist_rows)
    captures_df = inputs.run(
        fetch_live_sites, transport=transport, headers=header_rules
    )
    expected_headers = [
        "Accept=json Referer=https://a/",
        "Accept=xml Referer=https://b/ Tag=b",
        "",
    ]
    assert [
        row.body for row in captures_df.orderBy("url").collect()
    ] == expected_headers


def test_large_response_is_written_to_file_without_truncation(inputs, site):
    inputs.add("fetch_queue", [(1, f"{BASE_URL}/huge", at(1))])
    transport = HttpTransport(pause_seconds=0, max_cell_bytes=100, open_url=site)
    body = "olá macrofeeds".encode("latin-1") * 99
    result_df = inputs.run(fetch_with_retry, transport=transport).drop("url")
    assert_rows(result_df, [(1, 1, 200, len(body), sha256(body).hexdigest())])
    assert [file.read_bytes() for file in inputs.out.rglob("large_bodies/*")] == [body]


def test_slow_host_does_not_block_writes_and_crash_loses_no_responses(
    inputs, site, monkeypatch
):
    fast_urls = [f"https://host{n}.example/{n}" for n in range(40)] + [
        "https://again.example/flaky"
    ]
    slow_urls = [f"{BASE_URL}/slow{n}" for n in range(3)]
    inputs.add(
        "fetch_queue", [(n, url, at(1)) for n, url in enumerate(slow_urls + fast_urls)]
    )
    transport = HttpTransport(
        pause_seconds=2, journal_seconds=0, store_seconds=0.1, open_url=site
    )
    original_append = Table.append

    def fail_after_fast_urls_are_stored(table: Table, df) -> None:
        original_append(table, df)
        if (stored_df := table.read().where("status = 200")).count() >= len(fast_urls):
            assert_rows(stored_df.select("url"), [(url,) for url in fast_urls])
            site.log.with_name("go").touch()
            raise OSError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        patch.setattr(Table, "append", fail_after_fast_urls_are_stored)
        inputs.run(fetch_with_retry, transport=transport)
    assert "slow0" in site.requests() and "slow2" not in site.requests()
    result_df = inputs.run(
        fetch_with_retry, transport=HttpTransport(pause_seconds=0, open_url=site)
    )
    assert_rows(
        result_df.select("url", "status"), [(url, 200) for url in slow_urls + fast_urls]
    )
    assert site.requests() == sorted(
        ["flaky", *(url.rpartition("/")[2] for url in slow_urls + fast_urls)]
    )


def test_responses_are_not_refetched_after_failed_table_write(inputs, site):
    inputs.add(
        "fetch_queue", [(1, f"{BASE_URL}/a", at(1)), (2, f"{BASE_URL}/down", at(1))]
    )
    transport = HttpTransport(pause_seconds=0, open_url=site)
    with stop_at_write("answers"):
        inputs.run(fetch_with_retry, transport=transport)
    for _ in range(2):
        result_df = inputs.run(fetch_with_retry, transport=transport)
        assert_rows(result_df.select("attempts", "status"), [(1, 200), (2, None)])
    assert site.requests() == ["a", "down", "down"]
    assert (
        inputs.spark.read.parquet(
            inputs.space.path("fetch_with_retry/answers/0*")
        ).count()
        == 3
    )


def test_retried_task_resumes_from_previous_progress(site, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    schema = pa.schema(
        {"url": pa.string(), "attempt": pa.int32(), "status": pa.int32()}
    )
    transport = HttpTransport(pause_seconds=0, open_url=site)
    for names in (["a", "down"], ["a", "down", "b"]):
        requests = [
            {"url": f"{BASE_URL}/{name}", "host": "h", "attempt": 1} for name in names
        ]
        batches = [pa.RecordBatch.from_pylist(requests)]
        transport._serve(
            ["url"], f"file:{tmp_path}", schema, f"file:{tmp_path}", batches
        )
    assert site.requests() == ["a", "b", "down", "down"]


def test_rejects_redirect_loops_and_non_http_redirects(site):
    transport = HttpTransport(open_url=site)
    errors = [
        transport._ask("", {"url": f"{BASE_URL}/{name}"})[0]["error"]
        for name in ("loop", "local")
    ]
    assert errors == [
        "ConnectionError: too many redirects",
        "ValueError: not a web address",
    ]


def test_file_download_uses_all_headers_of_its_source(inputs, site):
    sources = {
        "a": "debts",
        "b": "debts",
        "c": "abroad",
        "d": "broken",
        "e": "down",
        "f": "ok",
    }
    watched_sources = [
        (f"https://{host}/{page}", "household_debt") for host, page in sources.items()
    ]
    inputs.add(
        "watchlist", [(*source, date(2024, 1, 1), None) for source in watched_sources]
    )
    header_rules = {
        "household_debt": {"Referer": "{origin}/"},
        "b": {"Tag": "b"},
        "pmi": {"Tag": "pmi"},
    }
    transport = HttpTransport(
        {"Agent": "x"}, pause_seconds=0, max_cell_bytes=30, open_url=site
    )
    for _ in range(2):
        files_df = inputs.run(
            watchlist_file_collection, transport=transport, headers=header_rules
        )
    expected = [(f"https://{host}/", 1, 200) for host in "abc"] + [
        ("https://d/", 2, None)
    ]
    assert_rows(files_df.select("referer", "attempts", "status"), expected)
    archived_df = (
        file_archive(inputs.space, "household_debt_archive").read().orderBy("url")
    )
    expected_headers = [
        b"Agent=x Referer=https://a/",
        b"Agent=x Referer=https://b/ Tag=b",
        b"Agent=x",
    ]
    assert [row.body for row in archived_df.collect()] == expected_headers
    assert site.requests().count("headers") == 3 and site.requests().count("down") == 4
    assert fetched_table(inputs.space, "downloads").read().count() == 5
    assert_rows(
        inputs.space.rejects().select("url", "reason"),
        [
            ("https://e/down", "no_response"),
            ("https://f/ok", "no_link"),
            ("https://files.example/down", "no_response"),
        ],
    )


def test_later_failed_download_does_not_overwrite_archived_file(inputs):
    page = anchors("download", "/peic.xlsx")
    file_url = f"{BASE_URL}/peic.xlsx"
    inputs.add(
        "watchlist", [(f"{BASE_URL}/a/page", "household_debt", date(2024, 1, 1), None)]
    )
    inputs.add(
        "captures", [capture(day, None, page, fetched_at=at(day)) for day in (1, 2, 3)]
    )
    responses = [
        (1, b"old", 200),
        (2, b"busy", 503),
        (2, b"new", 200),
        (3, b"busy", 503),
    ]
    inputs.add(
        "downloads",
        [
            download(n, file_url, body, fetched_at=at(day), status=status)
            for n, (day, body, status) in enumerate(responses)
        ],
    )
    files_df = inputs.run(watchlist_file_collection).select(
        "doc_id", "attempts", "status", "n_bytes"
    )
    assert_rows(files_df, [(1, 1, 200, 3), (2, 2, 200, 3), (3, 2, None, None)])
    archived_df = file_archive(inputs.space, "household_debt_archive").read()
    assert_rows(archived_df.select("file_name", "body"), [("peic.xlsx", b"new")])


def test_replayed_polls_are_stored_once_as_captures_for_the_daily_run(inputs):
    url = "https://site.example/a/page"
    responses = [
        capture(1, None, None, status=503),
        capture(2, "treasury", chart_response((0, 1))),
    ]
    inputs.add("watchlist", [(url, "pmi", date(2024, 1, 1), None)])
    inputs.add(
        "captures",
        [*responses, *responses, capture(3, None, "", url="x", fetched_at=at(2))],
    )
    for _ in range(2):
        polls_df = inputs.run(watchlist_daily_poll).select(
            "referer", "attempts", "doc_id", "status"
        )
        assert_rows(
            polls_df, [(f"{BASE_URL}/", 2, 2, 200), (f"{BASE_URL}/", 2, None, None)]
        )
    assert [*inputs.reasons("watchlist_daily_poll", "live/captures").values()] == [
        "no_response"
    ]
    ledger_df = inputs.run(run_all_feeds, jobs=["pmi_series"], polled=True).drop("job")
    assert_rows(ledger_df, [(at(1).date(), 1, 0, 1, 1), (at(2).date(), 2, 0, 0, 0)])


def test_restart_fetches_only_urls_not_yet_stored(inputs, site):
    queued_urls = [
        f"{BASE_URL}/a",
        f"{BASE_URL}/a",
        f"{BASE_URL}/b",
        f"{BASE_URL}/c",
        None,
    ]
    inputs.add("fetch_queue", [(n, url, at(1)) for n, url in enumerate(queued_urls)])
    failed_download = download(1, f"{BASE_URL}/a", b"moved", status=301)
    downloads = [
        failed_download,
        failed_download,
        download(2, f"{BASE_URL}/a", b"a"),
        download(3, f"{BASE_URL}/b", None),
    ]
    first_run_rows = [(2, 2, 200, 1), (1, 1, 200, None), (1, 2, None, None)]
    assert_rows(
        inputs.add("downloads", downloads).run(fetch_with_retry).drop("url", "sha256"),
        first_run_rows,
    )
    assert inputs.reasons("fetch_with_retry", "fetch_queue") == {
        3: "no_response",
        4: "no_url",
    }

    inputs.add("fetch_queue", [(5, f"{BASE_URL}/new", at(2))])
    rerun_df = inputs.run(
        fetch_with_retry, transport=HttpTransport(pause_seconds=0, open_url=site)
    )
    assert_rows(
        rerun_df.drop("url", "sha256"),
        [*first_run_rows, (1, 1, 200, len("olá macrofeeds"))],
    )
    assert site.requests() == ["new"]


def test_live_run_requires_only_a_watchlist(spark, site, tmp_path):
    workspace = Workspace(spark, f"{tmp_path}/data", f"{tmp_path}/out")
    feeds = {"minutes": "policy_minutes", "down": "reservoirs"}
    watchlist_rows = [
        (f"{BASE_URL}/{name}", feed, date(2024, 1, 1), None)
        for name, feed in feeds.items()
    ]
    watchlist_df = spark.createDataFrame(watchlist_rows, SCHEMAS["watchlist"])
    watchlist_df.write.parquet(f"{workspace.data_dir}/watchlist.parquet")
    transport = HttpTransport(pause_seconds=0, max_cell_bytes=10, open_url=site)
    expected = [
        ("policy_minutes_archive", 0, 0, 1, 1),
        ("reservoir_levels", 2, 0, 0, 0),
    ]
    for _ in range(2):
        ledger_df = run_live_feeds(
            spark, workspace.data_dir, workspace.out_dir, transport
        )
        assert_rows(ledger_df.drop("day"), expected)
        assert site.requests() == ["ata.pdf", "down", "down", "minutes"]
    archived_df = (
        file_archive(workspace, "policy_minutes_archive")
        .read()
        .select("file_name", "body")
    )
    assert_rows(archived_df, [("ata.pdf", "olá macrofeeds".encode("latin-1"))])
