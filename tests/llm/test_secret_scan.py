"""Test the trigram-indexed secret scan against a full scan. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofeeds.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_secrets,
    secret_report,
)
from macrofeeds.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    find_candidate_blocks,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm.support import documents, format_spans, stored, with_edge_case_rows
from tests.support import assert_rows, get_physical_plan

# Maps each secret kind to (pattern, capture group, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
    **{rule.kind: (rule.pattern, 0, 1) for rule in FORMAT_RULES},
}
TEXT_FRAGMENTS = [
    *[
        "password",
        "PassWd",
        "ſecret",
        "toKen",
        "API_KEY",
        "apikey",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "😀",
    ],
    *[
        "token=",
        "secret = '",
        "AKIA",
        "AKIA" + "X" * 13,
        "7",
        "0123abcd",
        "notarealvalue",
        "é\n",
    ],
    *[
        "ghp_" + "x" * 36,
        "xoxb-0000000000",
        "sk_live_" + "0" * 16,
        "https://me:madeup@example.org",
    ],
    *[
        "-----BEGIN RSA PRIVATE KEY-----",
        " eyJmadeup00.eyJmadeup00.madeup00",
        "Bearer ",
    ],
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "C", "abc", "bca", "[ab]", "[^a]", ".", "[a-c]", r"\b", "é"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,2}"])).map(
            lambda repeat: "(?:{}){}".format(*repeat)
        ),
    ),
    max_leaves=8,
)


def satisfies_term(term: str | TrigramQuery, text: str) -> bool:
    if isinstance(term, str):
        return term in text
    return (all if term.needs_all else any)(
        satisfies_term(child, text) for child in term.terms
    )


@settings(max_examples=500, deadline=None, database=None)
@given(PATTERNS, st.randoms())
def test_trigram_query_has_no_false_negatives(pattern, rng):
    query = build_trigram_query(pattern)
    rng = Random(rng.random())
    for _ in range(60):
        text = "".join(
            rng.choices(["a", "b", "c", "C", "abc", "bca", "é"], k=rng.randrange(6))
        )
        assert satisfies_term(query, text.lower()) or not re.search(pattern, text)


def test_queries_are_selective_and_only_hex_rule_requires_full_scan():
    assert build_trigram_query("AKIA[A-Z]+") == TrigramQuery(True, ("aki", "kia"))
    assert build_trigram_query("ab(c|d)|xyz+").trigrams() == set()
    assert build_trigram_query("ab(c|d)|xyz").trigrams() == {"abc", "abd", "xyz"}
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_postings_are_intersected_by_document(spark):
    rows = [
        (0, "aki"),
        (1, "kia"),
        (2, "éAKIA"),
        (63, "kia aki"),
        (64, None),
        (-1, "akia"),
    ]
    blocks = find_candidate_blocks(
        build_trigram_index(documents(spark, rows)), [build_trigram_query("AKIA")]
    )
    assert_rows(blocks, [(0, [4 - 2**63]), (-1, [-(2**63)])])


def expected_report(doc_id: int | None, text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    spans.sort(key=lambda span: span[1])
    base_kinds = ("assign", "access", "hex")
    base_spans = [span for span in spans if span[0] in base_kinds]
    counts = [sum(span[0] == kind for span in base_spans) for kind in base_kinds]
    return (
        doc_id,
        *counts,
        sha256(format_spans(base_spans).encode()).hexdigest(),
        format_spans(spans),
    )


def test_report_matches_full_scan_without_python_udfs_or_hash_shuffle(spark, tmp_path):
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(600)
    ]
    many_secrets = "é token=0123456789abcdef " * 20_000
    rows = [
        *with_edge_case_rows(["token=secret: notarealvalue", many_secrets, *texts]),
        (7, "AKIA" + "X" * 14),
    ]
    report = secret_report(spark, stored(tmp_path, documents=documents(spark, rows)))
    assert_rows(report, [expected_report(*row) for row in rows])
    assert not re.search("Python|Arrow|Pandas|Exchange hash", get_physical_plan(report))


def test_persisted_index_determines_which_documents_are_scanned(spark, tmp_path):
    rules = [SecretRule("word", "open ?sesame")]
    build_trigram_index(documents(spark, [(1, "open sesame")])).write.parquet(
        f"{tmp_path}/index"
    )
    docs = documents(spark, [(1, "open sesame"), (2, "open sesame")])
    result = find_secrets(docs, rules, spark.read.parquet(f"{tmp_path}/index"))
    assert_rows(result, [(1, [("word", 0, 11)]), (2, [])])


@pytest.mark.parametrize("rules", [RULES, [SecretRule("digits", "[0-9]+")]])
def test_empty_input_returns_no_rows(spark, rules):
    assert find_secrets(documents(spark, []), rules).collect() == []


def test_index_has_no_false_negatives_for_java_regex_syntax(spark):
    matches = {
        r"[a-z&&[^b]]key": "akey",
        r"\Qa.b|\Ecde": "a.b|cde",
        r"pin\p{Digit}+end": "pin12end",
        r"(?<name>user)\x20(?>id)\t": "user id\t",
        r"(?x) s p a c e d  # a comment": "spaced",
        r"(ab)\1cd": "ababcd",
        r"on[^]]ce": "onnce",
        r"mu{2}{3}te": "muute",
    }
    rules = [SecretRule(f"rule{i}", pattern) for i, pattern in enumerate(matches)]
    result = find_secrets(documents(spark, enumerate(matches.values())), rules)
    expected = [[(rule.kind, 0, len(matches[rule.pattern]))] for rule in rules]
    assert_rows(result, enumerate(expected))
    assert build_trigram_query(rules[2].pattern).trigrams() == {"pin", "end"}
