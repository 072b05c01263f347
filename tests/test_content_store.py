"""Tests for externally stored bodies and content-addressed archives. All contents are synthetic."""

from datetime import date
from hashlib import sha256
from pathlib import Path

import pytest

from macrofeeds.catalog import jobs
from macrofeeds.plans.feeds.published_files import file_archive
from macrofeeds.plans.files.archive import archive_current_files, current_files
from macrofeeds.plans.files.fetching import fetch_with_retry
from macrofeeds.plans.files.payloads import digested
from macrofeeds.plans.files.refetch import archive_refetch, refetched_downloads
from macrofeeds.plans.files.repair import archive_repair, repaired_archive
from macrofeeds.sinks.tables import Table
from macrofeeds.sources.bodies import write_large_body
from tests.sample_pages import anchors
from tests.support import (
    Inputs,
    assert_rows,
    at,
    capture,
    run_checks_concurrently,
    download,
    stop_at_write,
)

BASE_URL = "https://site.example"
PDF = b"%PDF" + bytes(range(256))
ERROR_PAGE = b"<html>" + b"sorry " * 40
FILE_NAMES = ["a.pdf", "mirror.pdf", "b.pdf", "cut.pdf", "small.pdf", "never.pdf"]
PAGE = anchors(
    "td-download-docs-card anual", "/x", "/y", *[f"/{name}" for name in FILE_NAMES]
)
DOWNLOADS = [
    download(1, f"{BASE_URL}/a.pdf", PDF, content_length=len(PDF)),
    download(2, f"{BASE_URL}/mirror.pdf", PDF),
    download(3, f"{BASE_URL}/b.pdf", PDF * 3),
    download(4, f"{BASE_URL}/b.pdf", ERROR_PAGE),
    download(5, f"{BASE_URL}/cut.pdf", PDF * 2, content_length=9999),
    download(6, f"{BASE_URL}/small.pdf", b"%PDF"),
]
FILE_JOBS = [
    *[
        "archive_current_files",
        "archive_payload_check",
        "archive_repair",
        "fetch_with_retry",
    ],
    *[
        "file_version_history",
        "mirror_groups",
        "pending_downloads",
        "stream_file_archive",
    ],
    *["treasury_archive", "watchlist_file_collection"],
]


def externalize_large_bodies(
    rows: list[dict], body_dir: Path, max_inline_bytes: int = 100
) -> list[dict]:
    def externalize(body: bytes) -> dict:
        chunks = [body[:3], body[3:]]
        return {
            "body": None,
            "large_body": write_large_body(chunks, f"file:{body_dir}"),
        }

    return [
        row | externalize(row["body"]) if len(row["body"]) > max_inline_bytes else row
        for row in rows
    ]


def landed(inputs: Inputs, downloads: list[dict]) -> Inputs:
    inputs.add(
        "watchlist", [(f"{BASE_URL}/a/page", "treasury", date(2024, 1, 1), None)]
    )
    inputs.add(
        "fetch_queue",
        [(n, f"{BASE_URL}/{name}", at(1)) for n, name in enumerate(FILE_NAMES)],
    )
    return inputs.add("captures", [capture(1, "treasury", PAGE)]).add(
        "downloads", downloads * 2
    )


def bodies(archive) -> dict[str, bytes]:
    return dict(archive.read().select("file_name", "body").collect())


@pytest.fixture(scope="module")
def checks(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("bodies")
    jobs_by_name = jobs()
    inline_inputs = landed(Inputs(spark, base_dir / "cells"), DOWNLOADS)
    external_inputs = landed(
        Inputs(spark, base_dir / "files"),
        externalize_large_bodies(DOWNLOADS, base_dir / "large"),
    )

    def check_job(name: str) -> None:
        expected = jobs_by_name[name](spark, inline_inputs.data_dir).collect()
        assert expected
        assert_rows(jobs_by_name[name](spark, external_inputs.data_dir), expected)

    return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", FILE_JOBS)
def test_job_returns_same_rows_for_inline_and_external_bodies(checks, name):
    checks[name].result()


def test_large_body_is_archived_in_chunks_and_readable_without_source_file(
    inputs, monkeypatch
):
    monkeypatch.setattr("macrofeeds.sources.bodies.CHUNK_BYTES", 25)
    body_dir = inputs.out.parent / "large"
    landed(inputs, externalize_large_bodies(DOWNLOADS, body_dir)).run(
        jobs()["treasury_archive"]
    )
    for file in body_dir.iterdir():
        file.write_bytes(b"spoiled")
    archive = file_archive(inputs.space, "treasury_archive")
    assert bodies(archive) == dict(
        zip(FILE_NAMES, [PDF, PDF, ERROR_PAGE, PDF * 2, b"%PDF"])
    )
    chunks_df = archive.contents.chunks(
        archive.index.read().where("file_name = 'cut.pdf'")
    )
    assert_rows(chunks_df.select("chunk", "n_chunks"), [(n, 21) for n in range(21)])
    with pytest.raises(Exception, match="no longer holds the bytes"):
        inputs.run(archive_current_files)
    assert current_files(inputs.space).index.read().isEmpty()


def test_compaction_does_not_rewrite_bodies(spark, inputs, monkeypatch):
    def append_and_compact(table: Table, df) -> None:
        original_append(table, df)
        if table.max_parts and len(table.parts()) > 1:
            table._merge_newest(table.parts())

    original_append = Table.append
    monkeypatch.setattr(Table, "append", append_and_compact)
    for n, body in enumerate([b"first", b"second", b"first"]):
        inputs.add("downloads", [download(n, f"{BASE_URL}/a?{n}", body)])
        inputs.add("fetch_queue", [(n, f"{BASE_URL}/a?{n}", at(1))])
        inputs.run(archive_current_files)
        inputs.run(fetch_with_retry)
    archive = current_files(inputs.space)
    assert len(archive.index.parts()) == len(archive.contents.catalog.parts()) == 1
    assert bodies(archive) == {"a": b"first"}
    packs_df = spark.read.parquet(f"{archive.contents.path}/packs/*")
    assert_rows(packs_df.select("bytes"), [(b"first",), (b"second",)])
    assert (
        spark.read.parquet(inputs.space.path("fetch_with_retry/answers/0*")).count()
        == 3
    )


def test_crash_between_pack_catalog_and_index_writes_leaves_no_dangling_entries(inputs):
    inputs.add("downloads", DOWNLOADS[:2])
    for table in ("catalog", "files"):
        with stop_at_write(table):
            inputs.run(archive_current_files)
        assert current_files(inputs.space).index.read().isEmpty()
    inputs.run(archive_current_files)
    assert_rows(current_files(inputs.space).read().select("body"), [(PDF,)] * 2)


def test_body_missing_from_downloads_raises_lookup_error(inputs):
    downloads_df = inputs.add("downloads", DOWNLOADS[:1]).space.read("downloads")
    with pytest.raises(LookupError, match="1 of the wanted bodies"):
        inputs.space.content_store("job").add(
            digested(downloads_df), lambda _: [downloads_df.limit(0)]
        )


def test_repair_restores_latest_valid_copy_and_queues_refetches(inputs):
    def get_download_metadata(download_id: int) -> tuple:
        body = DOWNLOADS[download_id - 1]["body"]
        return download_id, len(body), sha256(body).hexdigest()

    expected = [
        ("a.pdf", 1, "ok", "sound", *get_download_metadata(1), None),
        ("mirror.pdf", 1, "ok", "sound", *get_download_metadata(2), None),
        ("small.pdf", 1, "ok", "sound", *get_download_metadata(6), None),
        (
            "b.pdf",
            2,
            "wrong_signature",
            "restored",
            *get_download_metadata(3),
            f"{BASE_URL}/b.pdf",
        ),
        ("cut.pdf", 1, "wrong_length", "lost", None, None, None, f"{BASE_URL}/cut.pdf"),
        ("never.pdf", 0, None, "missing", None, None, None, f"{BASE_URL}/never.pdf"),
    ]
    next_day_download = download(7, f"{BASE_URL}/never.pdf", PDF, fetched_at=at(2))
    landed(inputs, [*DOWNLOADS, next_day_download]).add(
        "captures", [capture(2, "treasury", PAGE)]
    )
    for _ in range(2):
        assert_rows(inputs.run(archive_repair).drop("job", "url"), expected)
    archive = repaired_archive(inputs.space)
    assert bodies(archive) == dict(zip(FILE_NAMES, [PDF, PDF, PDF * 3])) | {
        "small.pdf": b"%PDF"
    }
    assert len(archive.index.parts()) == 1
    rejection_reasons = inputs.reasons("archive_repair", "downloads")
    assert rejection_reasons == {4: "wrong_signature", 5: "wrong_length"}
    fetched_df = inputs.run(fetch_with_retry, queue="archive_repair").select(
        "url", "n_requests"
    )
    assert_rows(fetched_df, [(row[-1], 1) for row in expected[3:]])


def test_refetch_retries_daily_until_response_is_valid(inputs):
    def run_refetch(day: str):
        headers = {"treasury": {"Referer": "{origin}/"}}
        result_df = inputs.run(archive_refetch, day=day, headers=headers)
        return result_df.select(
            "file_name", "attempts", "verdict", "outcome", "n_bytes"
        )

    later_downloads = [
        download(7, f"{BASE_URL}/never.pdf", b"busy", fetched_at=at(2), status=503),
        download(8, f"{BASE_URL}/never.pdf", PDF * 4, fetched_at=at(2)),
        download(9, f"{BASE_URL}/b.pdf", ERROR_PAGE, fetched_at=at(2)),
    ]
    landed(
        inputs,
        [
            *DOWNLOADS,
            *externalize_large_bodies(later_downloads, inputs.out.parent / "large"),
        ],
    )
    refetched_day_2 = ("never.pdf", 2, "ok", "refetched", 4 * len(PDF))
    restored_fields = ("wrong_signature", "restored", 3 * len(PDF))
    no_response = ("cut.pdf", 2, "no_response", "lost", None)
    assert_rows(
        run_refetch("2024-01-02"),
        [refetched_day_2, ("b.pdf", 1, *restored_fields), no_response],
    )
    inputs.add(
        "downloads", [download(10, f"{BASE_URL}/cut.pdf", PDF * 5, fetched_at=at(3))]
    )
    refetched_day_3 = ("cut.pdf", 3, "ok", "refetched", 5 * len(PDF))
    assert_rows(
        run_refetch("2024-01-03"),
        [refetched_day_2, ("b.pdf", 2, *restored_fields), refetched_day_3],
    )
    expected_bodies = [PDF, PDF, PDF * 3, PDF * 5, b"%PDF", PDF * 4]
    assert bodies(repaired_archive(inputs.space)) == dict(
        zip(FILE_NAMES, expected_bodies)
    )
    assert_rows(
        refetched_downloads(inputs.space).select("referer").distinct(),
        [(f"{BASE_URL}/",)],
    )
