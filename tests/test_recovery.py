"""Test rows recovered from redesigned pages against same-day captures of the old layout."""

from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq

from macrofeeds.models.recovery import learned_selectors_table, redesign_recovery
from macrofeeds.models.selector_repair import (
    distinct_features,
    lookalikes,
    count_features,
)
from tests.brute_force.documents import FEEDS, ExpectedResults
from tests.sample_pages import anchors, forecast_page, minutes_page
from tests.support import assert_rows, at, capture, sample_dir

URL = "https://site.example/a/page"
MIN_PUBLICATION_LENGTH = 400
POSITION_COLUMNS = ("release_date", "participant", "buy", "sell")
# Per job: the recovered columns to compare, and a function extracting them from the job's own rows.
COMPARISON_SPECS = {
    "open_interest": (POSITION_COLUMNS, lambda row: (row[2], *row[4:])),
    "open_interest_v2": (POSITION_COLUMNS, lambda row: (row[2], *row[4:])),
    "inflation_target_bands": (
        ("year", "band_width"),
        lambda row: (row[3].year, row[4]),
    ),
    "fiscal_forecasts": (
        ("release_date", "topic", "year", "value"),
        lambda r: (r[2], *r[4:]),
    ),
    "employment_archive": (("vintage", "file_url", "file_name"), lambda row: row[2:5]),
    "household_debt_archive": (("file_name",), lambda row: row[3:4]),
    "proxy_rate_archive": (("vintage", "file_name"), lambda row: (row[2], row[4])),
    "treasury_archive": (("file_name",), lambda row: row[4:5]),
    "policy_minutes_archive": (("file_name",), lambda row: row[3:4]),
    "fuel_report_archive": (("vintage", "file_name"), lambda row: (row[2], row[4])),
}


def test_most_recovered_sample_pages_match_same_day_capture(spark):
    data_dir = sample_dir("sf0.1")
    recovered = defaultdict(list)
    for row in redesign_recovery(spark, data_dir).orderBy("row_no").collect():
        recovered[row.job, row.page_id].append(
            tuple(row[name] for name in COMPARISON_SPECS[row.job][0])
        )

    captures = pq.read_table(
        f"{data_dir}/captures.parquet", columns=["doc_id", "fetched_at"]
    )
    fetch_dates = {
        row["doc_id"]: row["fetched_at"].date() for row in captures.to_pylist()
    }
    expected = ExpectedResults(data_dir)
    reference_rows = defaultdict(lambda: defaultdict(list))
    for job, (_, extract_values) in COMPARISON_SPECS.items():
        for row in sorted(getattr(expected, job)(), key=lambda row: row[:-1]):
            reference_rows[job, row[1], fetch_dates[row[0]]][row[0]].append(
                extract_values(row)
            )

    pages = pq.read_table(f"{data_dir}/redesigned_pages.parquet").to_pylist()
    n_correct, n_checked = Counter(), Counter()
    for page_id, page in {page["page_id"]: page for page in pages}.items():
        jobs = [job for job in COMPARISON_SPECS if FEEDS[job] == page["feed"]]
        same_day_rows = {
            job: reference_rows[job, page["url"], page["fetched_at"].date()]
            for job in jobs
        }
        if len(page["body"] or "") < MIN_PUBLICATION_LENGTH:
            assert not any(recovered[job, page_id] for job in jobs)
        if jobs and "</html>" in (page["body"] or "").lower():
            for job in filter(same_day_rows.get, jobs):
                n_checked[job] += 1
                n_correct[job] += recovered[job, page_id] in same_day_rows[job].values()
            if not any(same_day_rows.values()):
                n_checked["without a capture"] += 1
                n_correct["without a capture"] += any(
                    recovered[job, page_id] for job in jobs
                )
    success_rates = {
        name: round(n_correct[name] / n_checked[name], 3) for name in n_checked
    }
    assert (
        len(success_rates) == len(COMPARISON_SPECS) + 1
        and min(success_rates.values()) >= 0.85
    ), success_rates


def test_pages_are_parsed_with_saved_selectors_or_quarantined(inputs):
    forecasts = forecast_page(("PIB", "1,0", "1,4"), ("Saldo", "2,5", "3,5"))
    workbook = anchors("download", "/a/peic_link_download_202401.xlsx")
    menu = anchors("menu", "/guide.pdf")
    original_pages = {
        "fiscal_forecasts": forecasts,
        "household_debt": menu + workbook,
        "policy_minutes": menu + minutes_page("Ata_1.pdf"),
    }
    inputs.add(
        "captures", [capture(n, *page) for n, page in enumerate(original_pages.items())]
    )
    swapped_years = forecast_page(
        ("PIB", "7,0", "8,0"), years=("2025", "2024"), day="01/02/2024"
    )
    decoy = anchors("download", "/form.xlsx")
    redesigned_pages = [
        ("fiscal_forecasts", URL, swapped_years.replace("linha", "x")),
        (
            "household_debt",
            URL,
            decoy + workbook.replace("'download", "'k9").replace("01.", "07."),
        ),
        (
            "policy_minutes",
            "https://new.example/",
            menu + minutes_page("Ata_2.pdf", "section"),
        ),
        ("policy_minutes", URL, f"<h1>Closed for works</h1>{menu}"),
        ("policy_minutes", URL, None),
        (None, URL, forecasts),
    ]
    pages = [
        (n, feed, url, at(9), body)
        for n, (feed, url, body) in enumerate(redesigned_pages)
    ]
    recovered_df = inputs.add("redesigned_pages", pages * 2).run(redesign_recovery)
    assert_rows(
        recovered_df.select(
            "page_id", "row_no", "release_date", "year", "value", "file_name"
        ),
        [
            (0, 0, date(2024, 2, 1), 2024, "8,0", None),
            (0, 1, date(2024, 2, 1), 2025, "7,0", None),
            (1, 0, None, None, None, "peic_202407.xlsx"),
            (2, 0, None, None, None, "Ata_2.pdf"),
        ],
    )
    assert inputs.reasons("redesign_recovery", "redesigned_pages") == {
        3: "no_link",
        4: "no_link",
    }
    selectors_df = (
        learned_selectors_table(inputs.space)
        .read()
        .where("page_id = 1")
        .select("selector")
    )
    assert_rows(selectors_df, [("a.k9",)])


def test_features_are_deduplicated_but_counted_per_page(inputs):
    def make_page(month: int) -> str:
        workbook = anchors("download", f"/a/peic_link_download_2024{month:02}.xlsx")
        return anchors("menu", "/guide.pdf") + workbook

    inputs.add(
        "captures", [capture(n, "household_debt", make_page(n)) for n in range(1, 13)]
    )
    elements_df = lookalikes(inputs.space.read("captures"))
    class_filter = "trait LIKE 'class:%'"
    features_df = distinct_features(elements_df).where(class_filter)
    assert_rows(features_df.select("trait"), [("class:download",), ("class:menu",)])
    counts_df = (
        count_features(elements_df).where(class_filter).select("trait", "n", "n_wanted")
    )
    assert_rows(counts_df, [("class:download", 12, 12), ("class:menu", 12, 0)])
