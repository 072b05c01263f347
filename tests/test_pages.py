"""Test the generic page and saved-file jobs. Inputs are synthetic, some deliberately corrupt."""

import csv
import io
from random import Random

from macrofeeds.operators.cells import filled_down
from macrofeeds.operators.html import REPARTITION_PAGES_CONF
from macrofeeds.plans.pages.extraction import (
    elements_by_path,
    html_table_cells,
    html_table_grid,
    page_links,
)
from macrofeeds.plans.pages.saved_files import read_history_csv, read_saved_pages
from tests.brute_force.documents import ExpectedResults
from tests.support import assert_rows, capture, get_physical_plan, session_settings


def test_extracts_cells_from_nested_and_empty_tables(inputs):
    page = (
        "<table></table><table><caption>A<br>B</caption><tfoot><tr><td>f<tbody><tr><tr>"
        "<td><b><strong>deep</strong></b><table><td>inner</table><th><strong></strong><tbody><td>z"
    )
    inputs.add(
        "captures",
        [capture(1, None, page), capture(2, None, page, content_type="text/plain")],
    )
    assert_rows(
        inputs.run(html_table_cells).drop("doc_id"),
        [
            (1, "A\nB", "foot", 0, 0, "f", None),
            (1, "A\nB", "body", 1, 0, "deep\ninner", None),
            (1, "A\nB", "body", 1, 1, "", ""),
            (1, "A\nB", "body", 2, 0, "z", None),
            (2, None, "body", 0, 0, "inner", None),
        ],
    )


def test_grids_with_overlapping_and_invalid_spans_are_parsed_once(inputs):
    rng = Random(3)
    spans = ["1", "1", "2", "3", "02", "9", "0", "-2", "1001", "2x", "''"]

    def make_row() -> str:
        cell_template = "<td rowspan={} colspan={}>{}"
        return "<tr>" + "".join(
            cell_template.format(*rng.choices(spans, k=2), rng.random())
            for _ in range(rng.randrange(4))
        )

    pages = [
        f"<table><thead>{make_row()}{make_row()}<tbody>{make_row()}{make_row()}<tbody>{make_row()}"
        for _ in range(30)
    ]
    inputs.add("captures", [capture(n, None, page) for n, page in enumerate(pages)] * 2)
    grid_df = inputs.run(html_table_grid)
    assert_rows(grid_df, ExpectedResults(inputs.data_dir).html_table_grid())
    assert (
        get_physical_plan(grid_df).split("== Initial Plan ==")[0].count("MapInArrow")
        == 1
    )


def test_cleaning_operators_accept_extracted_cells(inputs):
    inputs.add("captures", [capture(1, None, "<table><tr><td>A<td>1.200<tr><td><td>")])
    filled_df = inputs.run(html_table_cells).transform(filled_down)
    assert [row.text for row in sorted(filled_df.collect())] == ["A", "1.200", "A", "0"]


def test_elements_by_path_accepts_custom_paths(inputs):
    inputs.add("pages", [(1, None, "<p>a<p> <p>b<br>c"), (2, None, None)])
    elements_df = inputs.run(elements_by_path, paths=["/html/body/p"])
    assert_rows(
        elements_df.select("page_id", "pos", "text"),
        [(1, 0, "a"), (1, 1, ""), (1, 2, "b\nc")],
    )


def test_decoding_matches_python_reference(inputs):
    contents = [
        None,
        b"",
        "é😀\r\n".encode(),
        b"\xef\xbb\xbf\xef\xbb\xbfa",
        b"\xef\xbb\xbf\xff",
    ]
    contents += [
        b"\x80\x93\x9f\xe9\0",
        b"\x80\x81",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        bytes(range(256)),
    ]
    charsets = [None, "UTF-8", "Windows-1252", "ISO-8859-1", "latin1"]
    files = [(charset, content) for content in contents for charset in charsets]
    inputs.add(
        "saved_pages", [(n, f"página {n}", *file) for n, file in enumerate(files)]
    )
    assert_rows(
        inputs.run(read_saved_pages),
        ExpectedResults(inputs.data_dir).read_saved_pages(),
    )
    assert inputs.reasons("read_saved_pages", "saved_pages") == dict.fromkeys(
        range(5), "no_content"
    )


def test_csv_parsing_matches_python_reference(inputs):
    rng = Random(4)
    values = ["", "", "a", " b ", ";", ",", '"', '""x', "\n", "x\r\n\r\ny", "\\", "é"]

    def make_csv(sep: str) -> str:
        buffer = io.StringIO(newline="")
        newline = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        records = [
            rng.choices(values, k=rng.randrange(5)) for _ in range(rng.randrange(6))
        ]
        csv.writer(
            buffer, delimiter=sep, lineterminator=newline, quoting=quoting
        ).writerows(records)
        return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
            rng.choice([newline, ""])
        )

    files = [(sep, make_csv(sep)) for sep in ";," * 100]
    files += [(";", None), (";", ';a\n1;"' + 'x""' * 40_000 + '"')]
    inputs.add("csv_files", [(n, "path", *file) for n, file in enumerate(files)])
    assert_rows(
        inputs.run(read_history_csv),
        ExpectedResults(inputs.data_dir).read_history_csv(),
    )


def test_reads_from_folder_instead_of_table(inputs, tmp_path):
    folder = tmp_path / "saved"
    (folder / "2024").mkdir(parents=True)
    (folder / "2024" / "a page.HTML").write_bytes(b"\x93ol\xe1\x94")
    (folder / "levels.csv").write_text("\ufeff;sul\n01/01/2024;1,5\n", encoding="utf-8")
    (folder / "2024" / "bands.csv").write_text(
        "ano,faixa\n2000,a;b\n", encoding="utf-8"
    )
    (folder / "broken.csv").write_bytes(b'"\xff;"x"";\n"')
    pages_df = inputs.run(
        read_saved_pages, folder=str(folder), charset="windows-1252", pattern="*.H*"
    )
    assert_rows(pages_df.select("html"), [("“olá”",)])
    values_df = inputs.run(read_history_csv, folder=str(folder)).select(
        "row_key", "column_name", "value"
    )
    assert {("01/01/2024", "sul", "1,5"), ("2000", "faixa", "a;b")} <= set(
        values_df.collect()
    )


def test_returns_one_row_per_file_in_folder(inputs, tmp_path):
    folder = tmp_path / "saved [old]"
    contents = {
        "a.html": "a",
        "empty.html": "",
        "b.asp": "b",
        "_c.html": "c",
        ".d/e.xhtml": "e",
    }
    (folder / ".d").mkdir(parents=True)
    (folder / "nothing").mkdir()
    for name, content in contents.items():
        (folder / name).write_text(content)
    pages_df = inputs.run(read_saved_pages, folder=str(folder))
    assert_rows(pages_df.select("html"), [(content,) for content in contents.values()])
    inputs.run(read_history_csv, folder=str(folder))
    assert inputs.space.rejects().isEmpty()


def test_repartitioning_pages_preserves_results(spark, inputs):
    pages = [(n, None, f"<p>{n % 3}" if n else None) for n in range(40)]
    inputs.add("pages", pages[:20]).add("pages", pages[20:])
    with session_settings(spark, {REPARTITION_PAGES_CONF: "true"}):
        elements_df = inputs.run(elements_by_path, paths=["/html/body/p"]).select(
            "page_id", "text"
        )
    assert "REBALANCE_PARTITIONS_BY_COL" in get_physical_plan(elements_df)
    assert_rows(elements_df, [(n, str(n % 3)) for n in range(1, 40)])


def test_parses_misnested_hidden_and_deep_markup_like_a_browser(inputs):
    pages = [
        "<a href=1><div>one<a href=2>two</a></div>",
        "<table><td><strong><p>G</strong> rest</p>",
        "<template><a href=t>t</a></template><noframes><a href=n>n</a></noframes>",
        "<script><!-- document.write('<script></script><a href=s>s</a>') --></script>",
        "<div>" * 5000 + "<table><td>deep",
    ]
    inputs.add("captures", [capture(n, None, page) for n, page in enumerate(pages)])
    links_df = inputs.run(page_links).select("pos", "href", "link_text")
    assert_rows(links_df, [(0, "1", ""), (1, "1", "one"), (2, "2", "two")])
    cells_df = inputs.run(html_table_cells).select("text", "strong_text")
    assert_rows(cells_df, [("G rest", ""), ("deep", None)])
    inputs.add("pages", [(1, None, "<b><div>x</b>y</div>")])
    assert_rows(
        inputs.run(elements_by_path).select("path", "text"),
        [("/html/body/div[1]", "xy")],
    )


def test_blank_href_resolves_to_page_url_without_fragment(inputs):
    inputs.add(
        "captures", [capture(1, None, "<a href=' '>", url="https://a.example/b?c#d")]
    )
    assert_rows(inputs.run(page_links).select("target"), [("https://a.example/b?c",)])
