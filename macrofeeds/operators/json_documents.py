"""Strict parsing of the record array in a JSON body, on the JVM.

`from_json` accepts single quotes and trailing garbage, and drops a whole array if one element is
invalid. Here a body is either well-formed or not, and an invalid value nulls only its own field.
Spark's variant parser is tried first. It also rejects valid bodies that are too large, too deeply
nested or have duplicate keys, so those it rejects fall back to `json_text`, which produces the
same records.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_entries,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from macrofeeds.functions.arrays import evaluate_once
from macrofeeds.functions.numbers import is_finite
from macrofeeds.functions.text import matches_fully, map_values
from macrofeeds.operators import json_text
from macrofeeds.operators.keyed import ensure_parallelism

# JSON types by Spark type name prefix and by first character. Anything else is a number.
_JSON_TYPE_BY_VARIANT_PREFIX = {
    "VO": "null",
    "ST": "string",
    "BO": "boolean",
    "AR": "array",
    "OB": "object",
}
_JSON_TYPE_BY_FIRST_CHAR = {
    "n": "null",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def json_number(text: Column) -> Column:
    """Parse the text as a finite JSON number, or return null."""
    number = text.try_cast("double")
    return when(
        matches_fully(text, json_text.NUMBER_PATTERN) & is_finite(number), number
    )


def _cast_variant(value: Column, data_type: str) -> Column:
    if data_type == "double":
        return json_number(value)
    spark_type = {"string": "STRING", "long": "BIGINT"}[data_type]
    return when(schema_of_variant(value) == spark_type, value.try_cast(data_type))


def _cast_json_text(value: Column, data_type: str) -> Column:
    if data_type == "double":
        return evaluate_once(
            coalesce(json_text.decode_string(value), value), json_number
        )
    if data_type == "long":
        return when(matches_fully(value, "-?[0-9]++"), value.try_cast("long"))
    return json_text.decode_string(value)


def _parsed(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to a variant array whose first item is the parsed text; null if parsing fails."""
    # Spark stops parsing after the first value. In the array [text, checksum], the checksum is
    # the second item only if the text is exactly one value.
    checksum = xxhash64(text).cast("string")

    def apply_if_valid(items: Column) -> Column:
        return when(try_variant_get(items, "$[1]", "string") == checksum, func(items))

    wrapped = concat(lit("["), text, lit(","), checksum, lit("]"))
    return evaluate_once(try_parse_json(wrapped), apply_if_valid)


def is_valid_json(text: Column) -> Column:
    """Return whether the whole text is valid RFC 8259 JSON, at any size and depth. Never null."""
    return coalesce(_parsed(text, lambda _: lit(True)), json_text.is_well_formed(text))


def _with_records(
    df: DataFrame,
    text: str,
    member: Column,
    variant_schema: str,
    from_variant: Callable[[Column], Column],
    from_members: Callable[[Column], Column],
) -> DataFrame:
    def build_result(records: Column, convert: Callable[[Column], Column]) -> Column:
        value = transform(
            records, lambda record: when(record.isNotNull(), convert(record))
        )
        return struct(lit(True).alias("well_formed"), value.alias("value"))

    body = col(text)
    path = concat_ws(".", lit("$[0]"), when(member != "", member))
    array_schema = f"array<{variant_schema}>"
    json = coalesce(
        _parsed(
            body,
            lambda items: build_result(
                try_variant_get(items, path, array_schema), from_variant
            ),
        ),
        when(
            json_text.is_well_formed(body),
            build_result(json_text.parse_records(body, member), from_members),
        ),
        struct(lit(False).alias("well_formed"), lit(None).alias("value")),
    )
    return ensure_parallelism(df, text).withColumn("json", json)


def with_parsed_json(
    df: DataFrame, text: str, fields: Mapping[str, str], member: str = ""
) -> DataFrame:
    """Parse the column `text` into a `json` struct with a `well_formed` flag and records as `value`.

    The record array is the root or the root's `member`; if it is missing, `value` is null. Records
    have the declared `fields`: "string" accepts strings, "long" integers, and "double" finite
    numbers, quoted or not. Any other value nulls only that field. Duplicate keys use the last value.
    """

    def from_variant(record: Column) -> Column:
        return struct(
            *[_cast_variant(record[name], fields[name]).alias(name) for name in fields]
        )

    def from_members(members: Column) -> Column:
        def parse_field(name: str) -> Column:
            raw_value = json_text.get_last_member(members, lit(name))
            return evaluate_once(
                raw_value, lambda value: _cast_json_text(value, fields[name])
            ).alias(name)

        return struct(*map(parse_field, fields))

    field_ddls = [
        f"`{name}`:{'string' if fields[name] == 'double' else 'variant'}"
        for name in fields
    ]
    schema = f"struct<{','.join(field_ddls)}>"
    return _with_records(df, text, lit(member), schema, from_variant, from_members)


def with_json_types(df: DataFrame, text: str, member: Column) -> DataFrame:
    """Like `with_parsed_json`, but each record is an array of (`field`, `json_type`) structs."""

    def build_field_type(name: Column, json_type: Column) -> Column:
        return struct(
            name.alias("field"), coalesce(json_type, lit("number")).alias("json_type")
        )

    def from_variant(record: Column) -> Column:
        def infer_json_type(value: Column) -> Column:
            spark_type = coalesce(schema_of_variant(value), lit("VOID"))
            return map_values(spark_type.substr(1, 2), _JSON_TYPE_BY_VARIANT_PREFIX)

        return transform(
            map_entries(record),
            lambda entry: build_field_type(entry.key, infer_json_type(entry.value)),
        )

    def from_members(members: Column) -> Column:
        def index_entry(entry: Column, pos: Column) -> Column:
            json_type = map_values(entry.value.substr(1, 1), _JSON_TYPE_BY_FIRST_CHAR)
            return struct(
                entry.key.alias("key"), pos.alias("pos"), json_type.alias("kind")
            )

        def deduplicate_keep_last(sorted_entries: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry.key.eqNullSafe(get(sorted_entries, i + 1).key),
            )

        deduplicated = evaluate_once(
            sort_array(transform(members, index_entry)), deduplicate_keep_last
        )
        return transform(
            deduplicated, lambda entry: build_field_type(entry.key, entry.kind)
        )

    return _with_records(
        df, text, member, "map<string,variant>", from_variant, from_members
    )


def record_list_checks() -> dict[str, Column]:
    """Return the checks that `json` is well-formed and holds a non-empty array of records."""
    return {
        "bad_json": col("json.well_formed"),
        "no_records": array_size("json.value") > 0,
    }
