"""Validate and parse JSON of any size and depth using column expressions.

Spark's parsers fail at about 16 MB, 1,000 nesting levels, or on a very long name or number. This
module uses no recursion or stack. The regular expressions scan each character a fixed number of
times, and a bracket's depth is computed from its rank: after the k-th opening bracket, at position
p among all brackets (both zero-based), k + 1 brackets have been opened and p - k have been closed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    when,
    zip_with,
)

from macrofeeds.functions.arrays import evaluate_once
from macrofeeds.functions.text import matches_fully

# RFC 8259 tokens. Possessive quantifiers keep regex stack usage constant and matching time linear.
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SCALAR = rf"{_STRING}|{NUMBER_PATTERN}|true|false|null"
_WHITESPACE = r"[ \t\n\r]*+"
_MEMBER_NAME = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}"

# The JSON grammar except for bracket matching. An item is a leaf plus its surrounding brackets.
_CONTAINER_START = rf"\[{_WHITESPACE}(?!\])|\{{{_WHITESPACE}{_MEMBER_NAME}"
_LEAF = rf"{_SCALAR}|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}"
_ITEM = rf"(?:{_CONTAINER_START})*+(?>{_LEAF}){_WHITESPACE}(?:[\]}}]{_WHITESPACE})*+"
_DOCUMENT = rf"{_WHITESPACE}{_ITEM}(?:,{_WHITESPACE}(?:{_MEMBER_NAME})?+{_ITEM})*+"

_NON_BRACKET = rf'{_STRING}|[^"\[\]{{}}]++'
_ESCAPE_OR_RUN = r"[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\."


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _split_by_bracket_type(
    tokens: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Split tokens by their leading bracket and return `func(opening, closing)`.

    Both arguments are arrays of structs with the `depth` inside the bracket and the token's `pos`
    and `text`.
    """

    def is_opening(token: Column) -> Column:
        return token.text.substr(1, 1).isin("(", "[", "{")

    def with_depth(token: Column, depth: Column) -> Column:
        return struct(
            depth.alias("depth"), token.pos.alias("pos"), token.text.alias("text")
        )

    def split(indexed: Column) -> Column:
        opening = F.filter(indexed, is_opening)
        closing = F.filter(indexed, lambda token: ~is_opening(token))
        return func(
            transform(
                opening, lambda token, rank: with_depth(token, 2 * rank - token.pos + 1)
            ),
            transform(
                closing, lambda token, rank: with_depth(token, token.pos - 2 * rank)
            ),
        )

    indexed = transform(
        tokens, lambda text, pos: struct(pos.alias("pos"), text.alias("text"))
    )
    return evaluate_once(indexed, split)


def is_well_formed(text: Column) -> Column:
    """Return whether the entire text is a single valid JSON value. Never returns null.

    Each comma is treated as closing its container and opening another of the type the next item
    requires. The n-th opening bracket at each depth must then match the n-th closing bracket.
    """

    def brackets_match(opening: Column, closing: Column) -> Column:
        is_pair = concat(opening.text, closing.text).isin("()", "[]", "{}")
        return is_pair & (opening.depth == closing.depth) & (opening.pos < closing.pos)

    def all_brackets_match(opening: Column, closing: Column) -> Column:
        pair_matches = zip_with(
            sort_array(opening), sort_array(closing), brackets_match
        )
        return forall(pair_matches, lambda is_match: is_match)

    delimiters = regexp_replace(text, rf'{_STRING}|[^"\[\]{{}},:]++', "")
    # Removing the innermost pairs leaves nothing to sort for an array of flat records.
    for old, new in ((",:", "}{"), (",", "]["), (":", ""), ("{}", ""), ("[]", "")):
        delimiters = replace(delimiters, lit(old), lit(new))
    is_balanced = _split_by_bracket_type(
        _matches(concat(lit("("), delimiters, lit(")")), "."), all_brackets_match
    )
    return when(matches_fully(text, _DOCUMENT), is_balanced).eqNullSafe(True)


def _truncate_to_depth(text: Column, max_depth: Column) -> Column:
    """Empty every container nested deeper than `max_depth` in a well-formed array or object."""

    def truncate(opening: Column, closing: Column) -> Column:
        def strip_deep_content(token: Column) -> Column:
            bracket_only = token.withField("text", token.text.substr(1, 1))
            return when(token.depth > max_depth, bracket_only).otherwise(token)

        tokens = concat(transform(opening, strip_deep_content), closing)
        shallow_tokens = F.filter(tokens, lambda token: token.depth <= max_depth + 1)
        sorted_tokens = sort_array(
            transform(shallow_tokens, lambda token: token.dropFields("depth"))
        )
        return array_join(sorted_tokens.text, "")

    return _split_by_bracket_type(
        _matches(text, rf"[\[\]{{}}](?:{_NON_BRACKET})*+"), truncate
    )


def _value(max_depth: int) -> str:
    """Build a regex for a well-formed value with at most `max_depth` nesting levels."""
    inner = _NON_BRACKET
    for _ in range(max_depth):
        container = rf"[\[{{](?:{inner})*+[\]}}]"
        inner = f"{_NON_BRACKET}|{container}"
    return f"{_SCALAR}|{container}"


def _inside(text: Column, bracket: str) -> Column:
    return when(text.startswith(bracket), substr(text, lit(2)))


def decode_string(value: Column) -> Column:
    """Unquote and unescape a JSON string literal. Return null for any other value."""

    def decode_token(token: Column) -> Column:
        unescaped = try_parse_json(concat(lit('"'), token, lit('"'))).cast("string")
        return when(token.startswith("\\"), unescaped).otherwise(token)

    unquoted = when(value.startswith('"'), substring(value, 2, length(value) - 2))
    return array_join(transform(_matches(unquoted, _ESCAPE_OR_RUN), decode_token), "")


def _members(text: Column, max_depth: int) -> Column:
    """Return an object's members as structs of `key` and raw JSON `value`, or null for non-objects."""
    member_pattern = rf"({_STRING}){_WHITESPACE}:{_WHITESPACE}({_value(max_depth)})"
    return zip_with(
        *[_matches(_inside(text, "{"), member_pattern, group) for group in (1, 2)],
        lambda key, value: struct(
            decode_string(key).alias("key"), value.alias("value")
        ),
    )


def get_last_member(members: Column, name: Column) -> Column:
    """Return the raw JSON value of the last member with the given name."""
    return try_element_at(
        F.filter(members, lambda member: member.key == name), lit(-1)
    ).value


def parse_records(text: Column, array_key: Column) -> Column:
    """Return the members of each record in a JSON array, or null if the array is missing.

    `text` must be well-formed. The array is the root's `array_key` member, or the root itself if
    `array_key` is empty. Content nested inside a record's values is skipped without being parsed,
    and elements that are not objects become null.
    """

    def extract_records(root: Column) -> Column:
        array_text = when(array_key == "", root).otherwise(
            get_last_member(_members(root, 3), array_key)
        )
        elements = evaluate_once(
            array_text, lambda array: _matches(_inside(array, "["), _value(2))
        )
        return transform(elements, lambda element: _members(element, 1))

    max_depth = when(array_key == "", 2).otherwise(3)
    return when(
        text.rlike(rf"\A{_WHITESPACE}[\[{{]"),
        evaluate_once(_truncate_to_depth(text, max_depth), extract_records),
    )
