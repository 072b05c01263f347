"""Regex transducers that deobfuscate text and track character offsets back to the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from operator import attrgetter
from typing import NamedTuple

# Cyrillic and Greek homoglyphs mapped to their Latin lookalikes.
HOMOGLYPHS = {
    **dict(zip("аеорсухіјѕԁһӏ", "aeopcyxijsdhl", strict=True)),
    **dict(zip("АВЕКМНОРСТХІЈЅ", "ABEKMHOPCTXIJS", strict=True)),
    **dict(zip("αικνορυ", "aikvopu", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
}
# The soft hyphen and zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Hyphens, dashes and the minus sign.
DASHES = "\u2010\u2011\u2012\u2013\u2212"
# Spaces, dots and circled, small, full-width and mathematical forms that NFKC normalizes to ASCII.
VARIANT_FORMS = (
    "\u00a0\u2000-\u200a\u202f\u2024\u2460-\u24ea\ufe50-\ufe6b\uff01-\uff5e𝐀-𝟿"
)
DIGIT_NAMES = "zero one two three four five six seven eight nine".split()
LETTERS_AS_DIGITS = str.maketrans("OolI", "0011")
# Common top-level domains, plus the reserved "example" TLD.
TOP_LEVEL_DOMAINS = (
    "com org net edu gov info biz io co eu uk de fr es pt br nl ca au example".split()
)
# Stop words after which "at" is a preposition. The -ed, -ing and -able suffixes are handled below.
MAILBOX_STOP_WORDS = (
    "me us you him her them it one is are was be and or but here there now today online only also "
    "more free out up look looks work works live lives shop buy apply register see find found read "
    "sold start visit details information page site"
).split()

_CHAR_REPLACEMENTS = {
    **HOMOGLYPHS,
    **dict.fromkeys(INVISIBLE_CHARS, ""),
    **dict.fromkeys(DASHES, "-"),
}
_DIGIT_BY_NAME = {name: str(digit) for digit, name in enumerate(DIGIT_NAMES)} | {
    "oh": "0"
}
_DIGIT_NAME_PATTERN = "|".join(_DIGIT_BY_NAME)
_GAP_PATTERN = " {0,3}"
_DELIMITED_AT_PATTERN = (
    rf"{_GAP_PATTERN}[\[({{<] ?(?:at|@) ?[\])}}>]{_GAP_PATTERN}|_at_"
)
_OBFUSCATED_DOT_PATTERN = rf"(?:{_GAP_PATTERN}[\[({{<] ?(?:dot|\.) ?[\])}}>]{_GAP_PATTERN}|{_GAP_PATTERN} dot {_GAP_PATTERN}|_dot_|-dot-)"
_DOMAIN_PATTERN = rf"(?:[a-z0-9-]{{1,63}}?(?:\.|{_OBFUSCATED_DOT_PATTERN})){{1,3}}(?:{'|'.join(TOP_LEVEL_DOMAINS)})(?![\w/@])"
_MAILBOX_LOOKBEHIND = "".join(rf"(?<!\b{word} at )" for word in MAILBOX_STOP_WORDS) + (
    r"(?<![a-z]{4}ed at )(?<![a-z]{3}ing at )(?<!able at )"
)
# A bare "at" is common in prose, so match it only between a likely mailbox name and a full domain.
_BARE_AT_PATTERN = rf"(?:{_GAP_PATTERN} at {_MAILBOX_LOOKBEHIND}{_GAP_PATTERN}|-at-)(?!(?:the|an?) |www\b)(?={_DOMAIN_PATTERN})"

# RE2 prefilter: a text that does not match contains no digit or @ after deobfuscation.
PREFILTER_PATTERN = (
    rf"(?i)[@\p{{Nd}}{''.join(HOMOGLYPHS)}{INVISIBLE_CHARS}{VARIANT_FORMS}]|\b(?:{_DIGIT_NAME_PATTERN})\b"
    rf"|{_DELIMITED_AT_PATTERN}|{_OBFUSCATED_DOT_PATTERN}|[{DASHES}](?:at|dot)|dot[{DASHES}]"
    rf"|\.(?:{'|'.join(TOP_LEVEL_DOMAINS)})| \. \S "
)


class Edit(NamedTuple):
    """Maps the output span `start:end` to the input span `old_start:old_end` that it replaced."""

    start: int
    end: int
    old_start: int
    old_end: int


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with `output(match)` and leaves other text unchanged."""

    pattern: re.Pattern
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shifted its offsets."""
        edits: list[Edit] = []

        def replace_match(match: re.Match) -> str:
            replacement = self.output(match)
            start = match.start() + (edits[-1].end - edits[-1].old_end if edits else 0)
            # Same-length replacements do not shift offsets, so they need no edit record.
            if len(replacement) != len(match[0]):
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace_match, text), edits


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    if character in _CHAR_REPLACEMENTS:
        return _CHAR_REPLACEMENTS[character]
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    return unicodedata.normalize("NFKC", character)


def _compile_ignore_case(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.IGNORECASE | re.ASCII)


def _compile_infix_pattern(pattern: str) -> re.Pattern:
    return _compile_ignore_case(rf"(?<=[a-z0-9])(?![a-z0-9])(?:{pattern})(?=[a-z0-9])")


TRANSDUCERS = (
    Transducer(
        re.compile(rf"[{''.join(_CHAR_REPLACEMENTS)}{VARIANT_FORMS}]|[^\D0-9]"),
        _normalize_character,
    ),
    # Remove spaces between single characters, as in "s p a c e d - o u t" text.
    Transducer(
        _compile_ignore_case(r" (?<=(?<![^\s(])[\w@.+-] )(?=[\w@.+-](?![\w@]))"),
        lambda _: "",
    ),
    Transducer(
        re.compile(r"[0-9][OolI]+(?=[0-9])"),
        lambda match: match[0].translate(LETTERS_AS_DIGITS),
    ),
    Transducer(
        re.compile(
            rf"\b(?ai:({_DIGIT_NAME_PATTERN}))\b(?:[ -](?=(?ai:{_DIGIT_NAME_PATTERN})\b))?"
        ),
        lambda match: _DIGIT_BY_NAME[match[1].lower()],
    ),
    Transducer(_compile_ignore_case(r"\bplus (?=[0-9])"), lambda _: "+"),
    Transducer(
        _compile_infix_pattern(
            rf"{_DELIMITED_AT_PATTERN}|{_BARE_AT_PATTERN}|{_GAP_PATTERN} @ {_GAP_PATTERN}"
        ),
        lambda _: "@",
    ),
    Transducer(_compile_infix_pattern(_OBFUSCATED_DOT_PATTERN), lambda _: "."),
)


def _find_source_span(edits: list[Edit], offset: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at `offset`."""
    n_preceding = bisect_right(edits, offset, key=attrgetter("start"))
    if not n_preceding:
        return offset, offset + 1
    edit = edits[n_preceding - 1]
    if offset < edit.end:
        return edit.old_start, edit.old_end
    source_offset = offset - edit.end + edit.old_end
    return source_offset, source_offset + 1


class DeobfuscatedText:
    """Deobfuscated `text` whose spans can be mapped back to offsets in the source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._passes: list[list[Edit]] = []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced `text[start:end]`, which must be non-empty."""
        for edits in reversed(self._passes):
            start = _find_source_span(edits, start)[0]
            end = _find_source_span(edits, end - 1)[1]
        return start, end
