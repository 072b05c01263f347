"""Test template automata and the license report. The license notices are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofeeds.llm.licenses import find_license_matches, license_report
from macrofeeds.llm.templates import Automaton
from macrofeeds.llm.texts import ALPHANUMERIC_ALPHABET, TokenizedTexts
from tests.llm.support import documents, plain_words, stored, with_edge_case_rows
from tests.support import assert_rows

# Templates over single-letter words, mapped to the equivalent character-level regexes.
TEMPLATE_REGEXES = {
    "a [b] c": "ab?c",
    "[a] b [c [a]]": "a?b(ca?)?",
    "{a|b c|[c] a} b": "(a|bc|c?a)b",
    "A <anything:3> b <more:1>": "a.{1,3}b.",
    "c [a|b b] {|a} c": "c(a|bb)?a?c",
}
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of"
)
NOTICES = {
    f"{GRANT} this font (the 'Font'), to deal in the Software\nwithout restriction": "mit",
    f"{GRANT} this font to deal in the Software with restriction": "",
    f"{GRANT} {'word ' * 13} to deal in the Software without restriction": "",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1": "lgpl-2",
    "Released under GPLv2. (c) 2020 Someone. ALL RIGHTS RESERVED": "all-rights-reserved,gpl-2",
    "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa",
    "Licensed under CC BY-NC-ND 4.0.": "cc-by-nc,cc-by-nc-nd",
    "// SPDX-License-Identifier: MPL-2.0": "mpl-2",
    "She studied at MIT and reserved all rights under the license": "",
}
ISC = """Copyright (c) 2021 Example Works

Permission to use, copy, modify, and distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all
copies.

THE SOFTWARE IS PROVIDED "AS IS" AND EXAMPLE WORKS DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL EXAMPLE
WORKS BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text("abcx", max_size=12), min_size=1, max_size=4))
def test_automaton_matches_equivalent_regexes(texts):
    expected, offset = {}, 0
    for text in texts:
        for start in range(len(text)):
            for template_id, pattern in enumerate(TEMPLATE_REGEXES.values()):
                for end in range(start + 1, len(text) + 1):
                    if re.fullmatch(pattern, text[start:end]):
                        expected[template_id, offset + start] = offset + end
        offset += len(text)
    words = TokenizedTexts(
        pa.array([" ".join(text) for text in texts]), ALPHANUMERIC_ALPHABET
    )
    matches = Automaton(list(TEMPLATE_REGEXES)).find(words)
    assert list(zip(*matches)) == [(*match, end) for match, end in expected.items()]


@pytest.mark.parametrize("markup", ["a [b", "a b]", "[a}", "a | b", "[a]", ""])
def test_invalid_template_markup_raises(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton([markup])


def test_mandatory_wording_must_match_exactly(spark, tmp_path):
    report = license_report(
        spark, stored(tmp_path, documents=documents(spark, enumerate(NOTICES)))
    )
    assert_rows(report.select("doc_id", "labels"), enumerate(NOTICES.values()))
    assert_rows(report.where("doc_id IN (1, 6)").select("score"), [(0.0,), (1.0,)])


def test_full_text_label_requires_unmodified_clauses(spark, tmp_path):
    cases = {
        ISC: "isc,isc-full-text",
        ISC.replace("\n", "\n * ").replace(
            "WORKS", "AND ITS HEIRS"
        ): "isc,isc-full-text",
        re.sub(r", provided that[^.]+", "", ISC): "0bsd-full-text,isc",
        ISC.replace("copies.", "copies. Commercial use is forbidden."): "isc",
        ISC.replace("NO EVENT", "ANY EVENT"): "isc",
        ISC[:-10]: "isc",
    }
    report = license_report(
        spark, stored(tmp_path, documents=documents(spark, enumerate(cases)))
    )
    assert_rows(report.select("doc_id", "labels"), enumerate(cases.values()))


def test_base_phrases_match_python_reference_on_edge_cases(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *PHRASES,
        "CC_BY-NC",
        "Under the",
        "MIT",
        "license",
        "é",
        "cc by",
        "nc",
        "20",
    ]
    texts = [
        rng.choice([" ", "\n", ""]).join(rng.choices(fragments, k=6))
        for _ in range(200)
    ]
    rows = with_edge_case_rows([*texts, "x " * 900_000 + "cc by nc"])

    def expected_row(doc_id: int | None, text: str | None) -> tuple:
        words = plain_words(text)
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_range = min(starts, default=None), max(starts, default=None)
        return doc_id, len(words), len(matches), *start_range, ",".join(labels)

    report = license_report(spark, stored(tmp_path, documents=documents(spark, rows)))
    assert_rows(report.drop("labels", "score"), [expected_row(*row) for row in rows])
    for row in report.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(find_license_matches()).collect() == []
