"""Small synthetic tables of edge-case values, randomly sampled to cover many combinations."""

import json
from datetime import date, timedelta
from random import Random

from tests.support import at

SOURCE_URLS = ["https://a.example/x/173.json"] * 4 + [
    "https://a.example/y/829.json",
    "http://B.example/7",
    "bare",
]
FILE_URLS = [f"https://f.example/{n}/d.xls" for n in range(9)] + [
    "https://f.example/Relatório 1.PDF?v=a/b.png",
    "https://f.example/folder/",
    "https://f.example/name.",
    "no-slash",
]
BODIES = [None, b"", b"\xd0\xcf\x11\xe0one", b"%PDF two", b"<html>", b"\xd0\xcf"]
STATUSES = [200] * 6 + [None, 206, 404]
CELL_TEXTS = [
    *[
        None,
        "",
        " \xa0",
        "\n",
        "*",
        "a",
        "A ",
        "x\n\n y \n",
        "Ação É",
        "_c1",
        "|",
        "\u200b",
    ],
    *[
        "1.234",
        "-70",
        " 5\xa0",
        "12.34",
        "-2,5",
        "1.234,5%",
        "5 %",
        "%",
        "1\n2*\n",
        "-",
        "٣",
    ],
    *["999.999.999.999.999", "1.000.000.000.000.000", "0007"],
    *[
        "em 3/2/2024",
        "31/02/2024 01/03/2024",
        "123/11/20245",
        "Março de 2023",
        "março de 2023",
    ],
    *["Maio de 0999", "Maio de 2023 de"],
]
LEVELS = [
    "50.00%",
    "50.10%",
    "60.10%",
    "9.99%",
    "100.00%",
    "nan%",
    "5,00%",
    "1.5%",
    "",
    None,
    'a;"b"\r\n',
    "50.00%\n",
]
FORECASTS = ["1,5", "1,50", "-1.234,5", "0", "7", "1.5", "2*", " 2", "", None]
JSON_VALUES = [
    49.5,
    49.5,
    50,
    "50",
    "5e1",
    2.675,
    -0.001,
    "51,2",
    " 1",
    "01",
    None,
    True,
    [1],
    {"a": 1},
]


def _generate_json_body(rng: Random, feed: str | None) -> str | None:
    if rng.random() < 0.2 or feed not in ("pmi", "reservoirs"):
        return rng.choice(
            [None, "", "\xa0\n", "[]", "{}", "7", '{"attr":[1', "é</HTML>", "<p>"]
        )
    if feed == "pmi":
        timestamps = [
            -1,
            0,
            1704153599999,
            1704153600000,
            1704412800000,
            1.5,
            "0",
            None,
        ]
        records = [
            {"timestamp": rng.choice(timestamps), "actual": rng.choice(JSON_VALUES)}
            for _ in range(9)
        ]
        return json.dumps(
            {"attr": [*records, rng.choice([None, 3, {}, {"Actual": 1}])]}
        )
    dates = [
        "2024-01-02T23:30:00-03:00",
        "2024-01-03",
        "2024-01-03x",
        "2023-02-29T00:00",
        20240102,
    ]
    records = [
        {
            "Data": rng.choice(dates),
            "Subsistema": rng.choice(
                ["Sul", "S ul", "Água / Alta", 'a;"b', ""] * 4 + [7, None]
            ),
            "SubsistemaValorUtil": rng.choice(JSON_VALUES[:7] * 5 + JSON_VALUES),
            rng.choice(["Represa", "RepresaCota", "novo"]): rng.choice(JSON_VALUES),
        }
        for _ in range(rng.choice([19, 20, 20, 22]))
    ]
    return json.dumps([*records, rng.choice([None, "x", [1]])])


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate input rows for the SQL definitions, in arrival order and with duplicates."""
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp():
        return at(
            rng.randint(1, 6),
            minutes=choice([0, 0, 5, 10, 15, 1439]),
            seconds=choice([0, 0, 0.7]),
        )

    def random_date(n_days: int):
        return date(2024, 1, 1) + timedelta(days=rng.randrange(n_days))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        for row in rng.sample(rows, len(rows) // 8):
            rows.insert(rng.randint(rows.index(row), len(rows)), row)
        return rows

    feeds = [
        choice(["pmi", "pmi", "reservoirs", "reservoirs", "unknown", "", None])
        for _ in range(160)
    ]
    scrapes = [
        (doc_id, choice(SOURCE_URLS), random_timestamp()) for doc_id in range(14)
    ]
    cells = [
        (
            *scrape,
            table,
            choice([caption] * 9 + [None]),
            section,
            row,
            col,
            choice(CELL_TEXTS),
            None,
        )
        for scrape in scrapes
        for table, caption in enumerate(
            choice(["A", "A", "a", "", None]) for _ in range(3)
        )
        for section, rows in (
            ("head", (0, 1)),
            ("body", (0, 1, 2, 70_000, 200_000)),
            ("foot", (0,)),
        )
        if rng.random() < 0.85
        for row in rows
        for col in range(3)
        if rng.random() < 0.7
    ]
    invalid_dates = [None, "", "1/1/2024", "30/02/2024", "01/01/2024 ", "01/01/0000"]
    return {
        "captures": add_duplicates(
            [
                (
                    n,
                    feed,
                    choice(SOURCE_URLS),
                    random_timestamp(),
                    choice(STATUSES),
                    None,
                    _generate_json_body(rng, feed),
                )
                for n, feed in enumerate(feeds)
            ]
        ),
        "watchlist": [
            (
                url,
                choice(["pmi", "reservoirs"]),
                random_date(8) - timedelta(days=3),
                choice([None, random_date(9)]),
            )
            for url in sorted({*SOURCE_URLS, *FILE_URLS})
        ],
        "downloads": add_duplicates(
            [
                (
                    n,
                    choice(FILE_URLS),
                    random_timestamp(),
                    choice(STATUSES + [301, 308] * 3),
                    None,
                    choice([None, 7]),
                )
                + (
                    choice([*FILE_URLS, None, "gone"]),
                    choice([*BODIES, *[bytes([n % 40])] * 30]),
                )
                for n in range(110)
            ]
        ),
        "fetch_queue": [
            (n, choice([*FILE_URLS, None, "gone"]), random_timestamp())
            for n in range(150)
        ],
        "scraped_cells": add_duplicates(cells),
        "cell_patches": [
            (
                n,
                choice(SOURCE_URLS),
                choice([0, 1]),
                choice([0, 1, 9]),
                choice([0, 1]),
                choice([None, "", "a"]),
                random_timestamp(),
            )
            for n in range(70)
        ],
        "reservoir_history": [
            (
                n,
                choice(SOURCE_URLS),
                choice(
                    [f"{random_date(choice([20, 800])):%d/%m/%Y}"] * 30 + invalid_dates
                ),
            )
            + (choice(["sul", "Sul", 'a;"b', ""]), choice(LEVELS))
            for n in rng.sample(range(-300, 600), 900)
        ],
        "forecast_history": [
            (
                n,
                choice(SOURCE_URLS),
                random_date(choice([3, 500])),
                choice(["PIB", "PIB ", ""]),
                choice([2024, 2025]),
            )
            + (choice(FORECASTS),)
            for n in rng.sample(range(300), 300)
        ],
        "pmi_history": [
            (
                n,
                choice(SOURCE_URLS),
                choice([random_date(700)] * 9 + [None, date(1969, 12, 31)]),
            )
            + (
                choice(
                    [49.0, 47.5, 50.0, 50.5, 53.0, None, float("nan"), float("-inf")]
                ),
            )
            for n in rng.sample(range(250), 250)
        ],
    }
