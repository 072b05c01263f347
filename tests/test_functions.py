"""Tests for column functions, covering edge cases that Spark's built-ins mishandle."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, transform

from macrofeeds.functions import arrays, dates, numbers, text, urls

CASES = {
    "trimmed": (
        text.trimmed,
        {"\xa0\n a  b\u2003": "a  b", "\u200bx\x1f": "\u200bx\x1f", None: None},
    ),
    "is_blank": (
        text.is_blank,
        {None: True, "": True, text.WHITESPACE: True, " . ": False},
    ),
    "lines": (text.lines, {"a\n\n \nb\n": ["a", " ", "b"], "": []}),
    "header_name": (
        text.header_name,
        {"Sudeste / Centro-Oeste": "sudeste/centro-oeste", "É\xa0": "é\xa0"},
    ),
    "title_words": (
        lambda title: text.words(text.extract_title_suffix(title)),
        {
            "(x) - não, Mês - Março de 2023\nmais": ["Março", "de", "2023"],
            "Março-2023": [],
        },
    ),
    "local_number": (
        numbers.local_number,
        {
            "-1.234,5": -1234.5,
            "1234": 1234.0,
            "12.34": None,
            "1,": None,
            "1\n": None,
            "1e3": None,
        },
    ),
    "dotted_count": (
        numbers.dotted_count,
        {"1.2.3": 123, "9" * 17: int("9" * 17), "9" * 18: None, "-1": None},
    ),
    "percent_hundredths": (
        numbers.percent_hundredths,
        {"64.20%": 6420, "1000.00%": None, "nan%": None},
    ),
    "first_date": (
        dates.first_date,
        {
            "Atualizado em: 04/09/2023": date(2023, 9, 4),
            "31/02/2023 ou 01/03/2023": None,
            "4/9/2023": None,
            "01/01/0000": None,
            "10/10/1582": date(1582, 10, 10),
        },
    ),
    "day_first_date": (
        dates.day_first_date,
        {"29/02/2024": date(2024, 2, 29), "29/02/2023": None, " 01/01/2024": None},
    ),
    "leading_iso_date": (
        dates.leading_iso_date,
        {
            "2023-09-04T23:30:00-03:00": date(2023, 9, 4),
            "2023-9-4": None,
            "0000-01-01": None,
        },
    ),
    "epoch_day": (
        lambda ms: dates.epoch_day(ms.cast("long")),
        {"-1": date(1969, 12, 31), "1696291199999": date(2023, 10, 2), "9" * 18: None},
    ),
    "named_month": (
        dates.named_month,
        {"Março de 2023": date(2023, 3, 1), "MARÇO de 2023": None},
    ),
    "host": (urls.host, {"https://A.example:8/x": "A.example:8", "bare": ""}),
    "file_name": (
        urls.file_name,
        {"https://h/a b.xls?x=/y": "a b.xls", "https://h/a/": ""},
    ),
    "linked_file_name": (
        urls.linked_file_name,
        {
            "https://h/a.pdf#p/2": "a.pdf",
            "https://h": None,
            "https://h?a/b": None,
            "ftp://h/a": None,
        },
    ),
    "pairs": (
        lambda col: arrays.pairs(text.lines(col)),
        {"a\nb\nc": [["a", "b"], ["c", None]], "": []},
    ),
    "shifted": (
        lambda col: arrays.shifted(text.lines(col), 1, 2),
        {"a\nb": ["a", None, None, "b"]},
    ),
    "exact_sum": (
        lambda col: arrays.exact_sum(transform(text.lines(col), numbers.dotted_count)),
        {"1\n2": 3, "1\n-": None, "": None, "\n".join(["9" * 17] * 100): None},
    ),
}

# Examples from RFC 3986 section 5.4, followed by link formats that publishers use in practice.
BASE = "http://a/b/c/d;p?q"
RESOLVED_LINKS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": BASE,
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../g": "http://a/g",
    "/./g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "../Índice 1%20.XLS": "http://a/b/Índice 1%20.XLS",
    "x//../y": "http://a/b/c/x/y",
    "HTTPS://H/x/../y": "HTTPS://H/y",
    "mailto:x/../y": "mailto:x/../y",
}
CASES["resolved"] = (lambda link: urls.resolved(lit(BASE), link), RESOLVED_LINKS)
CASES["resolved_on_bare_host"] = (
    lambda base: urls.resolved(base, lit("g")),
    {
        "http://a": "http://a/g",
        "http://a?x=/y": "http://a/g",
        "http://a/b/#c/d": "http://a/b/g",
    },
)


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    function, expected = CASES[name]
    input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == expected


def test_format_percent_matches_python_rounding_on_ties(spark):
    level = ((F.col("id") * 5) / 1000).alias("level")
    rows = (
        spark.range(-200, 20_001).select(level, numbers.format_percent(level)).collect()
    )
    assert [formatted for _, formatted in rows] == [
        f"{level:.2f}%" for level, _ in rows
    ]


def test_folder_names_are_short_path_safe_and_unique(spark):
    input_urls = [
        "https://h/a b",
        "https://h/a/b",
        "http://h/a/b",
        "https://h/é" + "x" * 999,
        "..",
    ]
    input_df = spark.range(1).select(explode(lit(input_urls)).alias("url"))
    names = {
        row[0]
        for row in input_df.select(urls.url_to_folder_name(F.col("url"))).collect()
    }
    assert len(names) == len(input_urls)
    assert all(name.isascii() and "/" not in name and len(name) < 130 for name in names)
