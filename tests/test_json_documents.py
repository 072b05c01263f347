"""Tests for strict JSON parsing at any size. Malformed and oversized bodies are synthetic."""

import json
import math
import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from macrofeeds.operators import json_text
from macrofeeds.operators.json_documents import (
    is_valid_json,
    with_parsed_json,
    with_json_types,
)
from macrofeeds.plans.feeds.pmi import pmi_revisions, pmi_series
from macrofeeds.plans.feeds.reservoirs import reservoir_records
from macrofeeds.plans.monitoring.validation import capture_quarantine, json_field_drift
from tests.support import assert_rows, capture

WELL_FORMED = [
    *[
        "[]",
        ' {"a": 1, "a": 2}\r\n',
        "null",
        "-0.5e+3",
        '"\\ud83d\\ude00"',
        "[1e999]",
        "1" * 60,
    ],
    *['"[{"', '[[ ], { }, {"": {"]": [","]}}]'],
]
MALFORMED = [
    *[
        None,
        "",
        " ",
        "[1] x",
        "[1],[2]",
        "1,0] x",
        "{}{}",
        "[1,]",
        "{'a': 1}",
        "{a: 1}",
        "[NaN]",
    ],
    *[
        "[01]",
        "[.5]",
        "[1.]",
        "[+1]",
        '["a\tb"]',
        '["\\x"]',
        "[1] // c",
        "\ufeff[]",
        "\xa0[]",
    ],
    *[
        "[1",
        "1,2",
        "1],[2",
        '{"a": 1, 2}',
        '[1, "a": 2]',
        '[{"a": 1]}',
        '{"a"}',
        "[1]]",
        "[}",
    ],
]
DEEPLY_NESTED_JSON = "[" * 2000 + "]" * 2000
FIELDS = {"s": "string", "n": "long", "d": "double"}
LEAF_VALUES = [
    *[
        "null",
        "true",
        "false",
        "0",
        "-7",
        "2.675",
        "1e3",
        "1.0",
        "1e999",
        "9223372036854775808",
    ],
    *[
        '""',
        '"5e1"',
        '" 5"',
        '"\\u0031"',
        '"a\\"],{:\\\\"',
        '"é\\n\\ud83d\\ude00\\/"',
        "[]",
        "{ }",
    ],
]
TYPES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def make_bodies_df(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "id int, body string")


def value(rng: Random, depth: int, shape: str = "") -> str:
    """Generate random JSON text.

    `shape` gives the opening bracket for each outer nesting level, used with 90% probability.
    """
    bracket = shape[0] if shape and rng.random() < 0.9 else rng.choice("[{----")
    if not depth or bracket == "-":
        return rng.choice(LEAF_VALUES)
    items = [value(rng, depth - 1, shape[1:]) for _ in range(rng.randint(0, 4))]
    if bracket == "[":
        return f"[{rng.choice([',', ' ,\n']).join(items)}]"
    names = rng.choices(
        ['"s"', '"n"', '"d"', '"\\u0064"', '"S"', '"attr"', '"attr" '], k=4
    )
    return f"{{{', '.join(f'{name}:{item}' for name, item in zip(names, items))} }}"


def test_only_complete_standard_json_is_well_formed(spark):
    body = col("body")
    parsed_df = with_parsed_json(
        make_bodies_df(spark, WELL_FORMED + MALFORMED), "body", FIELDS
    )
    validity_df = parsed_df.select(
        body, "json.well_formed", is_valid_json(body), json_text.is_well_formed(body)
    )
    assert_rows(
        validity_df,
        [(doc, *[doc in WELL_FORMED] * 3) for doc in WELL_FORMED + MALFORMED],
    )


def test_text_validator_matches_python_on_corrupted_documents(spark):
    def corrupt(text: str) -> str:
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice([*'[]{},:"1 ', ""])
            + text[pos + rng.randint(0, 1) :]
        )

    def is_parseable(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    rng = Random(4)
    bodies = [
        corrupt(value(rng, 4, rng.choice(["[[", "{[", "[{"]))) for _ in range(4000)
    ]
    validity_df = make_bodies_df(spark, bodies).select(
        "body", json_text.is_well_formed(col("body"))
    )
    assert 400 < sum(map(is_parseable, bodies)) < 3600
    assert_rows(validity_df, [(body, is_parseable(body)) for body in bodies])


@pytest.mark.parametrize("member", ["", "attr"])
@pytest.mark.parametrize("by_text_alone", [False, True])
def test_both_parsers_return_same_records_as_python(
    spark, monkeypatch, member, by_text_alone
):
    def to_double(raw):
        is_numeric_string = isinstance(raw, str) and re.fullmatch(
            json_text.NUMBER_PATTERN, raw
        )
        is_number = (is_numeric_string or type(raw) in (int, float)) and math.isfinite(
            float(raw)
        )
        return float(raw) if is_number else None

    def cast_record(record):
        text, integer = record.get("s"), record.get("n")
        integer = integer if type(integer) is int and abs(integer) < 1 << 63 else None
        return (
            text if isinstance(text, str) else None,
            integer,
            to_double(record.get("d")),
        )

    def get_field_types(record):
        return {name: TYPES.get(type(raw), "number") for name, raw in record.items()}

    def parse_records(body, convert):
        root = json.loads(body)
        items = (isinstance(root, dict) and root.get(member)) if member else root
        if isinstance(items, list):
            return [convert(item) if isinstance(item, dict) else None for item in items]

    if by_text_alone:
        monkeypatch.setattr(
            "macrofeeds.operators.json_documents._parsed", lambda *_: lit(None)
        )
    rng = Random(5)
    bodies = [" " + value(rng, 5, "{[{" if member else "[{") for _ in range(600)]
    df = with_parsed_json(make_bodies_df(spark, bodies), "body", FIELDS, member)
    df = with_json_types(df.withColumnRenamed("json", "typed"), "body", lit(member))
    for body, records, field_types in df.select(
        "body", "typed.value", "json.value"
    ).collect():
        assert records == parse_records(body, cast_record), body
        type_dicts = field_types and [
            None if item is None else dict(item) for item in field_types
        ]
        assert type_dicts == parse_records(body, get_field_types), body


def test_duplicate_key_keeps_last_value(spark, inputs):
    body = '[{"a": 1, "a": "1", "A": null, "": {"n": 1}, "b.c": [], "d": 1e999}, "{\\"e\\": 1}", 3]'
    inputs.add("captures", [capture(1, "reservoirs", body), capture(2, "pmi", body)])
    assert_rows(
        inputs.run(json_field_drift).select("field", "json_type"),
        [
            ("a", "string"),
            ("A", "null"),
            ("", "object"),
            ("b.c", "array"),
            ("d", "number"),
        ],
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_oversized_unused_fields_are_ignored_and_malformed_json_is_rejected(inputs):
    unused_values = [
        DEEPLY_NESTED_JSON,
        f'"{"x" * 21_000_000}"',
        "9" * 1001,
        f'{{"{"n" * 60_000}": 1}}',
    ]
    unused_values.append('{"a":' * 100_000 + "1" + "}" * 100_000)
    record_fields = '"timestamp": 0, "actual": 51.5'
    valid_bodies = [
        f'{{"unused": {unused}, "attr": [{{{record_fields}}}]}}'
        for unused in unused_values
    ]
    valid_bodies.append(
        f'{{"attr": [{{"unused": {DEEPLY_NESTED_JSON}, {record_fields}{"0" * 2000}}}]}}'
    )
    malformed_bodies = [
        "[" * 1200,
        "<html>" + "1" * 1001,
        valid_bodies[0][:-1],
        valid_bodies[0].replace("[]", "[}", 1),
    ]
    inputs.add(
        "captures",
        [
            capture(n, "pmi", body)
            for n, body in enumerate(valid_bodies + malformed_bodies)
        ],
    )
    assert_rows(
        inputs.run(pmi_series).select("doc_id", "actual"), [(n, 51.5) for n in range(6)]
    )
    assert inputs.reasons("pmi_series") == dict.fromkeys(range(6, 10), "bad_json")
    assert_rows(inputs.run(pmi_revisions).select("n_captures"), [(6,)])
    verdicts_df = inputs.run(capture_quarantine).select("doc_id", "verdict")
    assert_rows(verdicts_df, enumerate(["ok"] * 6 + ["bad_json"] * 4))


def test_parses_all_records_from_20_mb_array(inputs):
    records = [
        {"Represa": f"é{n}" + "x" * 400, "RepresaCota": n} for n in range(50_000)
    ]
    inputs.add("captures", [capture(1, "reservoirs", json.dumps(records))])
    result_df = inputs.run(reservoir_records).where(
        "pos = dam_level AND dam LIKE 'é' || pos || 'x%'"
    )
    assert result_df.count() == len(records)
