"""Small test cases with expected rows computed by hand, not by a reference implementation."""

from datetime import date

from macrofeeds.plans.cells.changes import table_cell_changes
from macrofeeds.plans.files.addresses import redirect_chains
from macrofeeds.plans.histories.forecasts import forecast_consensus
from macrofeeds.plans.monitoring.audits import (
    cell_patch_audit,
    reservoir_history_audit,
    watchlist_audit,
)
from macrofeeds.plans.monitoring.parse_failures import source_parse_failures
from macrofeeds.plans.monitoring.polling import missed_runs
from tests.sample_pages import minutes_page
from tests.support import assert_rows, at, capture, download


def day(day_num: int) -> date:
    return at(day_num).date()


def make_cell_rows(
    doc_id: int, day_num: int, text_by_col: dict[int, str | None]
) -> list[tuple]:
    return [
        (doc_id, "u", at(day_num), 0, None, "body", 0, col, text)
        for col, text in text_by_col.items()
    ]


def test_watchlist_audit(inputs):
    watchlist_urls = [
        "never_polled",
        "never_answered",
        "other_feed",
        "polled_after_end",
        "ok",
    ]
    inputs.add("watchlist", [(url, "pmi", day(1), day(2)) for url in watchlist_urls])
    polls = [
        ("unlisted", "pmi", 1, 200),
        ("never_answered", "pmi", 1, 206),
        ("other_feed", "treasury", 2, 200),
        ("other_feed", "pmi", 1, 200),
        ("polled_after_end", "pmi", 3, 200),
        ("ok", "treasury", 1, 200),
        ("ok", "pmi", 2, None),
        ("ok", None, 2.9, None),
    ]
    rows = [
        capture(n, feed, "", url=url, fetched_at=at(day_num), status=status)
        for n, (url, feed, day_num, status) in enumerate(polls)
    ]
    verdicts_df = (
        inputs.add("captures", rows).run(watchlist_audit).select("url", "verdict")
    )
    assert_rows(verdicts_df, [(url, url) for url in ["unlisted", *watchlist_urls]])


def test_cell_patch_audit(inputs):
    inputs.add("scraped_cells", make_cell_rows(1, 2, {0: "a", 1: "b", 3: ""}))
    inputs.add("scraped_cells", make_cell_rows(2, 1, {0: "b", 2: "z"}))
    patches = [
        (0, "a", 1),
        (0, "b", 2),
        (1, "b", 1),
        (2, "y", 1),
        (3, "x", 1),
        (3, None, 2),
    ]
    rows = [
        (n, "u", 0, 0, col, text, at(day_num))
        for n, (col, text, day_num) in enumerate(patches)
    ]
    audit_df = inputs.add("cell_patches", rows).run(cell_patch_audit)
    assert_rows(
        audit_df.select("patch_id", "scraped_text", "verdict"),
        [(1, "a", "effective"), (2, "b", "redundant"), (3, None, "orphaned")],
    )


def test_reservoir_history_audit(inputs):
    history = [
        *[("01/01/2024", level) for level in ("1.00%", "2.00%", "nan%")],
        ("02/01/2024", "1,5%"),
        *[("05/01/2024", "3.00%")] * 2,
        ("30/02/2024", "1.00%"),
    ]
    inputs.add(
        "reservoir_history", [(n, "u", d, "sul", v) for n, (d, v) in enumerate(history)]
    )
    assert_rows(
        inputs.run(reservoir_history_audit), [("u", "sul", 7, 1, 2, 2, 2, 1, 3)]
    )


def test_missed_runs(inputs):
    inputs.add("watchlist", [("a", "pmi", day(1), None), ("b", "pmi", day(2), day(3))])
    polls = [("a", 2, 200), ("a", 2, 500), ("a", 3, 500), ("a", 4, None), ("a", 6, 200)]
    polls += [("c", 7, 200)]
    rows = [
        capture(n, None, "", url=url, fetched_at=at(day_num), status=status)
        for n, (url, day_num, status) in enumerate(polls)
    ]
    expected_gaps = [
        ("a", 1, 1, 1, 0),
        ("a", 3, 5, 3, 2),
        ("a", 7, 7, 1, 0),
        ("b", 2, 3, 2, 0),
    ]
    assert_rows(
        inputs.add("captures", rows * 2).run(missed_runs),
        [
            (url, "pmi", day(start), day(end), *counts)
            for url, start, end, *counts in expected_gaps
        ],
    )


def test_forecast_consensus(inputs):
    releases = [("a", 1, "1"), ("a", 1, "9"), ("a", 32, "n/d"), ("b", 31, "2,5")]
    releases += [("b", 60, "3"), ("c", 0, "-1.000")]
    rows = [
        (n, url, day(d), "PIB", 2024, text) for n, (url, d, text) in enumerate(releases)
    ]
    assert_rows(
        inputs.add("forecast_history", rows)
        .run(forecast_consensus)
        .drop("topic", "target_year"),
        [
            (date(2023, 12, 31), 1, -1000.0, -1000.0, -1000.0),
            (date(2024, 1, 31), 3, -1000.0, 1.0, 2.5),
            (date(2024, 2, 29), 3, -1000.0, 1.0, 3.0),
            (date(2024, 3, 31), 2, 1.0, 2.0, 3.0),
            (date(2024, 4, 30), 1, 3.0, 3.0, 3.0),
        ],
    )


def test_table_cell_changes(inputs):
    cells = make_cell_rows(9, 1, {0: "a", 1: None, 2: "c"}) + make_cell_rows(
        2, 2, {0: "a", 1: "", 3: None}
    )
    inputs.add(
        "scraped_cells", cells * 2 + make_cell_rows(3, 2, {0: "a", 1: "", 3: None})
    )
    changes_df = inputs.run(table_cell_changes)
    expected = [
        (1, "changed", None, ""),
        (2, "removed", "c", None),
        (3, "added", None, None),
    ]
    assert_rows(
        changes_df.select(
            "previous_doc_id", "doc_id", "col_pos", "change", "old_text", "new_text"
        ),
        [(9, 2, *change) for change in expected],
    )


def test_redirect_chains(inputs):
    responses = [("a", 200, None), ("a", 301, "b"), ("b", 308, "c"), ("c", 200, "a")]
    responses += [("loop", 302, "loop"), ("lost", 303, "nowhere"), ("cached", 304, "c")]
    rows = [
        download(n, url, None, status=status, redirect_to=target)
        for n, (url, status, target) in enumerate(responses)
    ]
    assert_rows(
        inputs.add("downloads", rows).run(redirect_chains),
        [
            *[(url, "c", hops, 200, "ok") for hops, url in enumerate("cba")],
            ("loop", None, None, None, "too_many"),
            ("lost", "nowhere", 1, None, "unknown"),
            ("cached", "cached", 0, 304, "failed"),
        ],
    )


def test_source_parse_failures(inputs):
    valid = minutes_page("ata.pdf")
    maintenance = "<html>Em obras</html>"
    truncated = "<html><div"
    polls = [
        (1, valid),
        (2.5, maintenance),
        (2, truncated),
        (4, maintenance),
        (5, maintenance),
        (5.5, valid),
        (6, maintenance),
    ]
    rows = [
        capture(n, "policy_minutes", b, fetched_at=at(t))
        for n, (t, b) in enumerate(polls)
    ]
    rows += [capture(9, "policy_minutes", valid, fetched_at=at(3), status=503)]
    assert_rows(
        inputs.add("captures", rows * 2).run(source_parse_failures).drop("job", "url"),
        [
            (day(2), day(4), 2, 3, day(5), 2, "cut_html", "no_link"),
            (day(6), day(6), 1, 1, None, 6, "unexpected_content", "no_link"),
        ],
    )
