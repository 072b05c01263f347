"""Tests for published file discovery and archiving. All pages and file contents are synthetic."""

from hashlib import sha256

import pytest

from macrofeeds.plans.feeds import published_files as files
from macrofeeds.plans.files.archive import (
    archive_current_files,
    archive_payload_check,
    current_files,
)
from tests.sample_pages import anchors, fuel_page, minutes_page
from tests.support import assert_rows, at, capture, download

BASE_URL = "https://site.example"
YEARLY_CARD_CLASS = "td-download-docs-card anual"
PROXY_RATE_PATH = "/wp-content/uploads/proxy-funds-rate-data.xlsx"
HEADING_TEMPLATE = "<h2 class='x outstanding-title'>{}</h2>"

# For each feed, maps a page to its expected (vintage, path, name) rows or its rejection reason.
PAGES = {
    ("employment", files.find_employment_files): {
        HEADING_TEMPLATE.format("Painel - Março de 2023")
        + HEADING_TEMPLATE.format("Velho - Maio de 1990"): [
            (
                "202303",
                "/images/Novo_CAGED/2023/202303/3-tabelas.xlsx",
                "202303_caged.xlsx",
            )
        ],
        HEADING_TEMPLATE.format("Painel - março de 2023"): "unreadable_month",
        HEADING_TEMPLATE.format("Painel - Março de\n2023"): "unreadable_year",
        "<h3 class=outstanding-title>Painel - Março de 2023": "no_heading",
    },
    ("household_debt", files.find_household_debt_files): {
        anchors("downloads", "x")
        + anchors("a download", " ../peic_link_download_9.xlsx ", "y"): [
            (None, "/peic_link_download_9.xlsx", "peic_9.xlsx")
        ],
        anchors("download", " ", "later.xlsx"): "no_link",
    },
    ("proxy_rate", files.find_proxy_rate_files): {
        "<a>"
        + anchors(
            "",
            f"{PROXY_RATE_PATH}?v1",
            f"{PROXY_RATE_PATH}?20240105&amp;l=2",
            f"{PROXY_RATE_PATH}?1",
        ): [
            (
                "20240105",
                f"{PROXY_RATE_PATH}?20240105&l=2",
                "proxy-funds-rate-data.xlsx",
            )
        ],
        anchors(
            "", f"{PROXY_RATE_PATH.upper()}?1", f"{PROXY_RATE_PATH.replace('.', '_')}?1"
        ): "no_link",
    },
    ("treasury", files.find_treasury_files): {
        anchors(YEARLY_CARD_CLASS, "a", "b", "Í 1.xls", "Í 1.xls")
        + anchors(f"{YEARLY_CARD_CLASS} old", "z"): [
            (None, "/a/Í 1.xls", "Í 1.xls"),
            (None, "/a/Í 1.xls", "Í 1.xls"),
        ],
        anchors(YEARLY_CARD_CLASS, "a", "b"): "no_link",
        anchors(YEARLY_CARD_CLASS, "", "b", "c"): "blank_link",
    },
    ("policy_minutes", files.find_policy_minutes_files): {
        minutes_page("//site.example/m/ata.pdf"): [(None, "/m/ata.pdf", "ata.pdf")],
        minutes_page("ata.pdf", wrappers="div/div/div"): "no_link",
    },
    ("fuel_report", files.find_fuel_report_files): {
        fuel_page("/r.jpg", "PPI - 16/10/2023"): [
            ("20231016", "/r.jpg", "20231016_abicom.png")
        ],
        fuel_page("/r.jpg", "PPI - 16/13/2023"): "no_release_date",
        fuel_page("", "PPI - 16/10/2023"): "no_link",
    },
}


@pytest.mark.parametrize(("feed", "find"), PAGES)
def test_extracts_file_links_or_rejection_reason(inputs, feed, find):
    expected_by_page = PAGES[feed, find]
    inputs.add(
        "captures",
        [capture(doc_id, feed, page) for doc_id, page in enumerate(expected_by_page)],
    )
    actual = [
        outcome.reason
        or [
            (f.vintage, f.file_url.removeprefix(BASE_URL), f.file_name)
            for f in outcome.rows
        ]
        for outcome in sorted(find(inputs.space.read("captures")).collect())
    ]
    assert actual == list(expected_by_page.values())


def test_only_newer_successful_download_replaces_file(inputs):
    def read_archived_bodies():
        archive = files.file_archive(inputs.space, "treasury_archive")
        return dict(archive.read().select("file_name", "body").collect())

    page = anchors(YEARLY_CARD_CLASS, "/x", "/y", "/a", "/b", "/c")
    inputs.add("captures", [capture(1, "treasury", page)])
    first_batch = [
        download(1, f"{BASE_URL}/a", b"a0"),
        download(2, f"{BASE_URL}/a", b"a1"),
    ]
    inputs.add(
        "downloads", [*first_batch, *first_batch, download(3, f"{BASE_URL}/b", b"")]
    )
    assert_rows(
        inputs.run(files.treasury_archive).select("file_name", "n_bytes", "sha256"),
        [
            ("a", 2, sha256(b"a1").hexdigest()),
            ("b", 0, sha256().hexdigest()),
            ("c", None, None),
        ],
    )
    assert read_archived_bodies() == {"a": b"a1", "b": b""}

    inputs.add("captures", [capture(2, "treasury", page, fetched_at=at(2))])
    inputs.add(
        "downloads",
        [
            download(4, f"{BASE_URL}/a", b"error page", status=503, fetched_at=at(2)),
            download(5, f"{BASE_URL}/b", b"b2", fetched_at=at(2)),
            download(6, f"{BASE_URL}/a", b"late", fetched_at=at(1)),
            download(7, f"{BASE_URL}/c", None, fetched_at=at(2)),
            download(8, f"{BASE_URL}/c", b"another day", fetched_at=at(3)),
        ],
    )
    inputs.run(files.treasury_archive)
    assert read_archived_bodies() == {"a": b"a1", "b": b"b2"}
    assert inputs.reasons("treasury_archive", "downloads") == {
        4: "bad_status",
        7: "no_body",
    }
    assert inputs.reasons("treasury_archive", "manifest") == {1: "not_requested"}
    assert (
        inputs.spark.read.parquet(
            inputs.space.path("treasury_archive/manifest/*")
        ).count()
        == 6
    )
    assert (
        inputs.spark.read.parquet(inputs.space.path("treasury_archive/files/*")).count()
        == 3
    )


def test_current_files_archive_preserves_bytes_and_records_rejection_reasons(inputs):
    all_byte_values = bytes(range(256))
    inputs.add(
        "downloads",
        [
            download(1, f"{BASE_URL}/old/a.pdf", b"%PDF", content_length=4),
            download(2, f"{BASE_URL}/new/a.pdf?v=2", all_byte_values),
            download(3, f"{BASE_URL}/new/a.pdf", b"%PDF", status=206),
            download(4, f"{BASE_URL}/new/", b"index"),
        ],
    )
    assert_rows(
        inputs.run(archive_current_files).select("download_id", "n_writes"), [(2, 2)]
    )
    assert_rows(
        current_files(inputs.space).read().select("file_name", "body"),
        [("a.pdf", all_byte_values)],
    )
    assert inputs.reasons("archive_current_files", "downloads") == {
        3: "bad_status",
        4: "no_file_name",
    }
    inputs.run(archive_payload_check)
    assert inputs.reasons("archive_payload_check", "downloads") == {
        2: "wrong_signature",
        4: "unknown_type",
    }
