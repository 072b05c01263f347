"""Tests for HTML parsing on synthetic, deliberately malformed markup.

Expected results match browser behavior.
"""

import time
from xml.etree.ElementTree import tostring

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofeeds.operators.markup import parse, plain_text, rendered_text
from macrofeeds.operators.selectors import (
    ByPath,
    ByTag,
    Elements,
    CandidateElements,
    SpannedTables,
    Tables,
)

REPAIR_CASES = {
    "<P>a<p>b<DIV>c</div>": "<p>a</p><p>b</p><div>c</div>",
    "<div>a</p></div>": "<div>a<p></p></div>",
    "<ul><li>a<ul><li>b</ul><li><p>c<li>d": (
        "<ul><li>a<ul><li>b</li></ul></li><li><p>c</p></li><li>d</li></ul>"
    ),
    "<h1>a<h2>b</h1>c": "<h1>a</h1><h2>b</h2>c",
    "<table><td>a<td>b<tr><th>c": (
        "<table><tbody><tr><td>a</td><td>b</td></tr><tr><th>c</th></tr></tbody></table>"
    ),
    "<table><caption>t<thead><tr></thead><tr><tfoot>": (
        "<table><caption>t</caption><thead><tr></tr></thead>"
        "<tbody><tr></tr></tbody><tfoot></tfoot></table>"
    ),
    "<table>x<tr><p>y</p><td>z</table>": (
        "x<p>y</p><table><tbody><tr><td>z</td></tr></tbody></table>"
    ),
    "<table><table>": "<table></table><table></table>",
    "<div><table><td>a</div>b": "<div><table><tbody><tr><td>ab</td></tr></tbody></table></div>",
    "<table><td><b>a<td>b</table>c": (
        "<table><tbody><tr><td><b>a</b></td><td>b</td></tr></tbody></table>c"
    ),
    "<tr><td>a</td></tr>": "a",
    "<p><b>a<p>b</b>c": "<p><b>a</b></p><p><b>b</b>c</p>",
    "<b><i>a</b>b</i>c": "<b><i>a</i></b><i>b</i>c",
    "<a>a<a>b</a>": "<a>a</a><a>b</a>",
    "<a><div>a<a>b</a></div>": "<a></a><div><a>a</a><a>b</a></div>",
    "<b><div>x</b>y</div>": "<b></b><div><b>x</b>y</div>",
    "<b>a<i><span><p>b<u>c</b>d": (
        "<b>a<i><span></span></i></b><i><p><b>b<u>c</u></b><u>d</u></p></i>"
    ),
    "<b><div>a<p>b</b>c": "<b></b><div><b>a</b><p><b>b</b>c</p></div>",
    "<p>a<template><p><template></template><a></template>b": "<p>a<template></template>b</p>",
    "<p><noframes><a>&amp;</noframes>": "<p><noframes>&lt;a&gt;&amp;amp;</noframes></p>",
    "<p><script><!--<script></script><a>--></script>b": "<p><script></script>b</p>",
    "<p><script><!--</script>a<script><!--><script></script>b": (
        "<p><script></script>a<script></script>b</p>"
    ),
    "<span><div>a</span>b</div>": "<span><div>ab</div></span>",
    "<div/>a<br/>b</br>": "<div>a<br></br>b<br></br></div>",
    "<svg><path/><g/></svg>a": "<svg><path></path><g></g></svg>a",
    "a<!-- <p> -- > -->b<!-->c<?x y?>d<!-- <p>": "abcd",
    "<p><script>'</p><a>'</SCRIPT >a<style>p>b{}": "<p><script></script>a<style></style></p>",
    "<p><textarea><b>&amp;</textarea>": "<p><textarea>&lt;b&gt;&amp;</textarea></p>",
    "1 < 2 <3 &eacute;&#xE9;&copy": "1 &lt; 2 &lt;3 éé©",
    "&#xD800;&#" + "9" * 5000 + ";": "\ufffd\ufffd",
    "<p>a</body></html>b": "<p>ab</p>",
    "<p>a<a href='x>b": "<p>a</p>",
    "<p>a</": "<p>a&lt;/</p>",
    "\ufeff<!DOCTYPE html><title>t</title><link><p>a\r\nb\0": "<p>a\nb</p>",
}


@pytest.mark.parametrize("page", REPAIR_CASES, ids=range(len(REPAIR_CASES)))
def test_repairs_malformed_html(page):
    body = tostring(
        parse(page).find("html/body"), "unicode", short_empty_elements=False
    )
    assert body.replace("\0", "") == f"<body>{REPAIR_CASES[page]}</body>"


def test_parses_attributes():
    page = (
        """<A HREF = "a>b?x=1&copy=2&amp;y&#39;" href=second CLASS=/c/ id='"' hidden>"""
    )
    expected = {"href": "a>b?x=1&copy=2&y'", "class": "/c/", "id": '"', "hidden": ""}
    assert parse(page).find(".//a").attrib == expected


def test_extracts_plain_and_rendered_text():
    element = parse(
        "<div> a\n<b>b</b>&nbsp;<br><br>c<p> d </p><ul>e</ul>f<!--x--></div>g"
    ).find(".//div")
    assert plain_text(element) == " a\nb\xa0c d ef"
    assert rendered_text(element) == "a b\nc\nd\nef"


@pytest.mark.parametrize(
    ("place", "texts"),
    [
        (ByTag("a", "x"), "1234"),
        (ByTag("a", "x y"), "2"),
        (ByPath("/html/body/div/a[2]"), "25"),
        (ByPath("a", under_id="second"), "456"),
        (ByPath("a[4]", under_id="second"), ""),
    ],
)
def test_locators_match_expected_elements(place, texts):
    page = (
        "<div><a class=x>1</a><b></b><a class=' x\n y '>2</a><a class='y x'>3</a></div>"
        "<div id=second><a class='x y z'>4</a><a class=X>5</a><a class=xx>6</a></div>"
    )
    assert "".join(text for text, _ in Elements(place).read(parse(page))) == texts


TAGS = (
    "html head body p div a b li h1 table caption col thead tbody tr td svg br title option "
    "i span template script"
).split()
MARKUP_FRAGMENTS = [
    template.format(tag) for tag in TAGS for template in ("<{}>", "</{}>", "<{}/>")
] + list('x <>"=&')


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=40).map("".join))
def test_arbitrary_markup_produces_well_formed_tables(page):
    document = parse(page)
    assert all(cell.tag in ("td", "th") for row in document.iter("tr") for cell in row)
    for selector in (Tables(), SpannedTables(), CandidateElements(ByTag("a"))):
        selector.read(document)


def test_deeply_nested_page_is_fully_parsed():
    document = parse("<span>x" * 50_000 + "</i>" * 50_000 + "<a href=last>")
    assert plain_text(document) == "x" * 50_000
    assert Elements(ByTag("a")).read(document) == [("", "last")]


@pytest.mark.parametrize(
    "opening", ["<div>", "<i><table><td><span>", "<p><b>x", "<li><ul>"]
)
def test_deeply_nested_table_cells_are_parsed_in_linear_time(opening):
    start_time = time.process_time()
    document = parse(
        opening * 20_000 + "</u>" * 20_000 + "<table id=t><td>a<td>b<tr><td>c"
    )
    cells = Elements(ByPath("tbody/tr/td", under_id="t")).read(document)
    assert [text for text, _ in cells] == ["a", "b", "c"]
    assert time.process_time() - start_time < 5


def test_positional_predicate_scans_siblings_once():
    document = parse("".join(f"<div>{n}</div>" for n in range(20_000)))
    start_time = time.process_time()
    assert Elements(ByPath("/html/body/div[2]")).read(document) == [("1", None)]
    assert time.process_time() - start_time < 0.1
