"""Column expressions for cleaning and splitting scraped text."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
)

# Characters with the Unicode White_Space property. Spark's built-in `trim` only strips U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace. Never returns null."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches `pattern`. Unlike `$`, allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def without(text: Column, literal: str) -> Column:
    """Remove every occurrence of `literal`, such as a footnote marker."""
    return replace(text, lit(literal), lit(""))


def strip_bom(text: Column) -> Column:
    """Remove a single leading byte order mark."""
    return regexp_replace(text, "\\A\ufeff", "")


def lines(text: Column) -> Column:
    """Split the text into non-empty lines. Whitespace-only lines are kept."""
    return array_remove(split(text, "\n"), "")


def extract_last_revision(text: Column, separator: str) -> Column:
    """Return the last value from a cell that lists revisions delimited by `separator`."""
    return substring_index(text, separator, -1)


def header_name(text: Column) -> Column:
    """Lowercase a header and remove spaces to form a column name. Keeps accents and punctuation."""
    return without(lower(text), " ")


def extract_title_suffix(title: Column) -> Column:
    """Extract the rest of the line after the first ' - ' that follows a word; empty if no match."""
    return regexp_extract(title, r"[\p{L}\p{N}_] - ([^\n]*)", 1)


def words(text: Column) -> Column:
    """Tokenize the text into runs of Unicode letters, digits and underscores."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_]+"), 0)


def map_values(text: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up the text in a small static mapping; null if the key is missing."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup, text)


def fill_template(template: str, **fields: Column) -> Column:
    """Replace each `{name}` in `template` with that column; null if any such column is null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(fields[name])
    return concat(*parts)
