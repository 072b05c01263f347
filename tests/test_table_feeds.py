"""Test the rows, rejects and output files of table feed jobs against hand-computed values."""

from datetime import date

from macrofeeds.plans.feeds import (
    fiscal_forecasts,
    inflation_targets,
    open_interest,
    pmi,
    reservoirs,
)
from macrofeeds.plans.histories.forecasts import forecast_history_compaction
from tests.sample_pages import (
    POSITIONS,
    chart_response,
    exchange_page,
    forecast_page,
    market,
    reservoir_response,
    target_page,
)
from tests.support import assert_rows, at, capture

URL = "https://site.example/a/page"
DAY_MS = 86_400_000
SECOND_LAYOUT = POSITIONS[:3] + POSITIONS[4:]
TARGET_ROWS = (
    "1999|Ato 1|30/6/1999|8|2|6-10|8,94",
    "2000|0,1|0,7|0-0,8|0,8",
    "&nbsp;|",
    "2003*|A<br>B|1/6/01<br>1/6/02|3,25<br>4|2<br>2,5|1-5<br>2-6|9,3<br>9,3",
    "2004*|<p>B<p>C|1/6/02<br>1/6/03|3,75<br>5,5|2,5<br>1|1-6<br>3-8|-1",
    "2023|Ato 9|1/6/2020|3,25|1,5|1,75-4,75|",
)


def make_captures(feed: str, *bodies: str | None) -> list[dict]:
    return [capture(doc_id, feed, body) for doc_id, body in enumerate(bodies, 1)]


def test_open_interest_rows_rejects_and_snapshots(inputs):
    valid_page = exchange_page(
        market(caption="OUTRO"), market(total=("1", "1")), market(SECOND_LAYOUT)
    )
    captures = make_captures(
        "open_interest",
        valid_page,
        exchange_page(market(SECOND_LAYOUT), day="05/09/2023"),
        exchange_page(market(), day="31/09/2023"),
        exchange_page(market(caption="Mercado futuro de dólar")),
        valid_page.replace("Compra", "Venda"),
        valid_page.replace("<td>30<", "<td>-<"),
        None,
    )
    late_capture = capture(
        8, "open_interest", valid_page.replace("1.200", "7"), fetched_at=at(0)
    )
    inputs.add(
        "captures",
        [
            *captures,
            captures[0],
            late_capture,
            capture(9, "open_interest", valid_page, status=206),
        ],
    )

    totals_df = inputs.run(open_interest.open_interest).where("participant = 'Total'")
    assert_rows(
        totals_df.select("doc_id", "pos", "buy"), [(1, 7, 1_011_700), (8, 7, 1_010_507)]
    )
    assert inputs.reasons("open_interest") == {
        2: "other_layout",
        3: "no_release_date",
        4: "no_table",
        5: "unexpected_header",
        6: "unreadable_count",
        7: "no_release_date",
        9: "bad_status",
    }
    snapshots = inputs.files("open_interest/snapshots")
    assert list(snapshots.values())[0].splitlines() == [
        "release_date;participant;Compra;Venda",
        "2023-09-04;Bancos;1200;2000",
        "2023-09-04;Corretoras & afins;30;0",
        "2023-09-04;Outras;5;15",
        "2023-09-04;Institucional;10000;4500",
        "2023-09-04;Estrangeiros;1000000;1004000",
        "2023-09-04;Empresas;400;900",
        "2023-09-04;Pessoas;65;285",
        "2023-09-04;Total;1011700;1011700",
    ]
    v2_totals_df = inputs.run(open_interest.open_interest_v2).where(
        "participant = 'Total'"
    )
    assert_rows(
        v2_totals_df, [(2, URL, date(2023, 9, 5), 6, "Total", 1_011_695, 1_011_685)]
    )
    assert inputs.files("open_interest/snapshots") == snapshots
    inputs.run(open_interest.open_interest)
    assert inputs.files("open_interest/snapshots") == snapshots


def test_total_check_reports_first_failure(inputs):
    single_group = [("*G", "5", "6")]
    page = exchange_page(
        market(),
        market([("Sem grupo", "1", "1")]),
        market([*single_group, ("*H", "-", "1")]),
        market(single_group, total=None),
        market(single_group, total=("5", "5")),
        market(single_group, total=("5", "6")),
    )
    result_df = inputs.add("captures", make_captures("open_interest", page)).run(
        open_interest.open_interest_total_check
    )
    expected_verdicts = [
        "ok",
        "unreadable",
        "unreadable",
        "no_total",
        "mismatch",
        "unbalanced",
    ]
    assert_rows(result_df.select("table_pos", "verdict"), enumerate(expected_verdicts))


def test_net_change_skips_releases_without_the_participant(inputs):
    pages = [
        exchange_page(market([("*G", "9", "9")]), day="01/09/2023"),
        exchange_page(market([("*G", "5", "1"), ("*G", "1", "0")]), day="01/09/2023"),
        exchange_page(market([("*G", "-", "1")]), day="01/09/2023"),
        exchange_page(market([("*H", "1", "1")]), day="02/09/2023"),
        exchange_page(market([("*G", "1", "3")]), day="03/09/2023"),
    ]
    net_change_df = inputs.add("captures", make_captures("open_interest", *pages)).run(
        open_interest.open_interest_net_change
    )
    assert_rows(
        net_change_df.drop("url"),
        [
            (date(2023, 9, 1), "G", 5, None, None),
            (date(2023, 9, 2), "H", 0, None, None),
            (date(2023, 9, 3), "G", -2, date(2023, 9, 1), -7),
        ],
    )


def test_ragged_target_rows_are_normalized(inputs):
    inputs.add(
        "captures",
        make_captures(
            "inflation_targets",
            target_page(*TARGET_ROWS),
            target_page("0999|6|2|4-8|n/d"),
            target_page("2001|a|b|6|-2|4-8"),
            target_page(TARGET_ROWS[0], "2001|nota"),
            target_page(*TARGET_ROWS, block=6),
        ),
    )
    assert inputs.run(inflation_targets.inflation_target_bands).count() == 5
    assert list(inputs.files("inflation_target_bands/snapshots").values()) == [
        "ano,tamanho_intervalo\n1999-01-01,2.0\n2000-01-01,0.7\n2003-01-01,2.5\n2004-01-01,1.0\n"
        "2023-01-01,1.5\n"
    ]
    assert inputs.reasons("inflation_target_bands") == {
        2: "unreadable_year",
        3: "unreadable_width",
        4: "unknown_row_shape",
        5: "no_table",
    }
    assert_rows(
        inputs.run(inflation_targets.inflation_target_table),
        [
            (1, 0, "1999", "Ato 1", "30/6/1999", "8", "2", "6-10", "8,94"),
            (1, 1, "2000", "Ato 1", "30/6/1999", "0,1", "0,7", "0-0,8", "0,8"),
            (
                1,
                2,
                "2003",
                "A e B",
                "1/6/01 e 1/6/02",
                "3,25 e 4",
                "2 e 2,5",
                "1-5 e 2-6",
                "9,3",
            ),
            (
                1,
                3,
                "2004",
                "B e C",
                "1/6/02 e 1/6/03",
                "3,75 e 5,5",
                "2,5 e 1",
                "1-6 e 3-8",
                "-1",
            ),
            (1, 4, "2023", "Ato 9", "1/6/2020", "3,25", "1,5", "1,75-4,75", "0"),
            (2, 0, "0999", None, None, "6", "2", "4-8", "n/d"),
            (3, 0, "2001", "a", "b", "6", "-2", "4-8", "0"),
        ],
    )
    # Year 2000 checks for rounding error: in double precision, 0.1 + 0.7 is less than 0.8.
    assert_rows(
        inputs.run(inflation_targets.inflation_target_misses).select(
            "year", "doc_id", "verdict"
        ),
        [
            (1999, 4, "within"),
            (2000, 1, "within"),
            (2003, 1, "above"),
            (2004, 1, "below"),
        ],
    )


def test_reservoir_levels_are_appended_once_per_capture(inputs):
    history_rows = [
        (1, URL, "04/09/2023", "sul", None),
        (2, "other", "", "sul", "nan%"),
    ]
    inputs.add("reservoir_history", history_rows).add(
        "captures",
        make_captures(
            "reservoirs",
            reservoir_response(),
            reservoir_response()[:-1],
            reservoir_response(day="2023-02-29T00:00:00"),
            reservoir_response(at7=(7, 1)),
            reservoir_response(at7=("Sul", "8,5")),
            '{"aviso": 1}',
        ),
    )
    first_capture_levels = {
        "sudeste/centro-oeste": "71.26%",
        "sul": "88.12%",
        "nordeste": "70.00%",
        "norte": "2.67%",
    }
    expected = [("history", *row) for row in history_rows]
    expected += [
        ("capture", 1, URL, "04/09/2023", *level)
        for level in first_capture_levels.items()
    ]
    assert_rows(inputs.run(reservoirs.reservoir_levels), expected)
    expected_reasons = [
        "bad_json",
        "no_date",
        "no_subsystem",
        "unreadable_level",
        "no_records",
    ]
    assert inputs.reasons("reservoir_levels") == dict(enumerate(expected_reasons, 2))

    duplicate_names_response = reservoir_response(at19=("Sul", 1), at3=("S UL", 3))
    inputs.add("captures", [capture(7, "reservoirs", duplicate_names_response)])
    expected += [
        ("capture", 7, URL, "04/09/2023", *level)
        for level in [("sul", "3.00%"), ("norte", "2.67%")]
    ]
    assert_rows(inputs.run(reservoirs.reservoir_levels), expected)


def test_refreshing_one_series_preserves_other_partitions(inputs):
    known_url = "https://h.example/173.json"
    unknown_url = "https://h.example/1730.json"
    initial_captures = [
        capture(
            1,
            "pmi",
            chart_response((DAY_MS, 49), (-1, "51,2"), (None, "5e1")),
            url=known_url,
        ),
        capture(2, "pmi", chart_response(), url=known_url),
        capture(3, "pmi", chart_response((0, 1)), url=unknown_url),
    ]
    assert inputs.add("captures", initial_captures).run(pmi.pmi_series).count() == 4
    inputs.add("captures", [capture(4, "pmi", chart_response((0, 2)), url=unknown_url)])
    workspace = inputs.space
    workspace.inputs["captures"] = workspace.read("captures").where("doc_id = 4")
    pmi.PMI_SERIES.run(workspace)
    csv_by_partition = {
        path.split("/")[0]: text
        for path, text in inputs.files("pmi_series/readings").items()
    }
    assert csv_by_partition == {
        "series=pmi_industrial_ism": "timestamp;actual\n1970-01-02;49.0\n1969-12-31;\n;50.0\n",
        "series=tipo_pmi_desconhecido": "timestamp;actual\n1970-01-01;2.0\n",
    }


def test_pmi_history_upsert_is_idempotent(inputs):
    day1, day2, day3 = (date(1970, 1, day) for day in (1, 2, 3))
    history_rows = [
        (1, URL, day1, 9.0),
        (2, URL, day1, 1.0),
        (3, URL, day2, None),
        (4, URL, None, 1.0),
    ]
    response = chart_response(
        (0, 1), (DAY_MS, 2), (2 * DAY_MS, 9), (2 * DAY_MS + 1, 3), (2 * DAY_MS, None)
    )
    inputs.add("pmi_history", history_rows).add(
        "captures", make_captures("pmi", response)
    )
    expected = [(day1, 1.0, "kept"), (day2, 2.0, "updated"), (day3, 3.0, "inserted")]
    assert_rows(inputs.run(pmi.pmi_history_upsert).drop("url"), expected)
    assert inputs.reasons("pmi_history_upsert", "pmi_history") == {4: "no_date"}
    expected_on_rerun = [(day, value, "kept") for day, value, _ in expected]
    assert_rows(inputs.run(pmi.pmi_history_upsert).drop("url"), expected_on_rerun)


def test_writes_one_wide_format_vintage_per_release(inputs):
    topic_rows = [("PIB", str(n), "-") for n in range(14)]
    pages = [
        forecast_page(("PIB", "9", "9")),
        forecast_page(("PIB", "1,0", "1,4"), ("Saldo; bruto", "-1,2", "n/d")),
        forecast_page(*topic_rows, years=("2025", "2024"), day="01/02/2024"),
        forecast_page(("PIB", " ", "1")),
        forecast_page(("PIB", "1", "1"), years=("2023", "2023")),
        forecast_page(("PIB", "1", "1"), day="em breve"),
    ]
    inputs.add("captures", make_captures("fiscal_forecasts", *pages))
    forecasts_df = inputs.run(fiscal_forecasts.fiscal_forecasts)
    assert_rows(
        forecasts_df.where("pos = 13").select("year", "value"),
        [(2025, "13"), (2024, "-")],
    )
    expected_reasons = {
        4: "wrong_value_count",
        5: "unreadable_year",
        6: "no_release_date",
    }
    assert inputs.reasons("fiscal_forecasts") == expected_reasons
    csv_by_release = {
        path.split("=")[-1]: text
        for path, text in inputs.files("fiscal_forecasts/vintages").items()
    }
    assert csv_by_release.keys() == {"20230525", "20240201"}
    assert csv_by_release["20240201"].startswith(
        "Data;Topics;2025;2024\n2024-02-01;PIB;0;-\n"
    )
    assert csv_by_release["20230525"].splitlines() == [
        "Data;Topics;2023;2024",
        "2023-05-25;PIB;1,0;1,4",
        '2023-05-25;"Saldo; bruto";-1,2;n/d',
    ]


def test_backfill_and_compaction_share_one_history_table(inputs):
    key_prefix = (URL, date(2023, 5, 25), "PIB")
    inputs.add(
        "forecast_history", [(1, *key_prefix, 2023, None), (2, *key_prefix, 2023, "5")]
    )
    older_page = forecast_page(("PIB", "1", "2"), ("PIB", "3", "4"))
    newer_page = forecast_page(("PIB", "8", "9"))
    inputs.add("captures", [capture(1, "fiscal_forecasts", newer_page)])
    inputs.add(
        "captures", [capture(2, "fiscal_forecasts", older_page, fetched_at=at(0))]
    )
    assert_rows(
        inputs.run(fiscal_forecasts.forecast_append_once), [(*key_prefix, 2024, "2", 2)]
    )
    assert inputs.run(fiscal_forecasts.forecast_append_once).isEmpty()
    expected = [
        (*key_prefix, 2023, 1, None, 2, True),
        (*key_prefix, 2024, None, "2", 1, False),
    ]
    for _ in range(2):
        assert_rows(inputs.run(forecast_history_compaction), expected)


def test_band_boundary_comparison_is_exact_at_arbitrary_precision(inputs):
    tiny_fraction = "0" * 40 + "1"
    huge_number = "1" + ".000" * 15
    verdict_by_row = {
        f"2001|4|1,5|-|5,5{tiny_fraction}": "above",
        f"2002|4|1,5{tiny_fraction}|-|5,5{tiny_fraction}": "within",
        f"2003|{huge_number}|1|-|{huge_number[:-1]}2": "above",
        f"2004|{huge_number}|1|-|{'9' * 45}": "within",
        f"2005|-0,5|0,5|-|-1,{tiny_fraction}": "below",
        "2006|0|0|-|-0,0": "within",
    }
    inputs.add(
        "captures", make_captures("inflation_targets", target_page(*verdict_by_row))
    )
    misses_df = inputs.run(inflation_targets.inflation_target_misses).select(
        "year", "verdict"
    )
    assert_rows(misses_df, enumerate(verdict_by_row.values(), 2001))
