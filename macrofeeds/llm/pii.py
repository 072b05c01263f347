"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the raw text, which yields the base spans, and on the deobfuscated text, whose
spans are mapped back to source offsets. Detection takes a single pass, is linear in the text
length, and requires no shuffle.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from macrofeeds.llm.deobfuscation import PREFILTER_PATTERN, DeobfuscatedText
from macrofeeds.llm.spans import summarize_spans
from macrofeeds.llm.tables import read_documents
from macrofeeds.llm.texts import apply_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"


class Span(NamedTuple):
    """A PII match at code points [`start`, `end`). `base` is true if found in the raw text."""

    kind: str
    start: int
    end: int
    base: bool


class Detector:
    """Regex detector for the leftmost, non-overlapping matches of `pattern` that pass validation.

    `opening` is the repeated character class that the pattern starts with, if any. If the pattern
    fails at the start of a run of that class, it fails throughout the run, so the remaining
    positions are skipped to avoid quadratic time.
    """

    def __init__(
        self,
        kind: str,
        pattern: str,
        is_valid: Callable[[str], bool] = bool,
        opening: str = "",
    ) -> None:
        self.kind, self._is_valid = kind, is_valid
        self._here = re.compile(pattern)
        self._further_on = re.compile(
            f"(?<!{opening}){pattern}" if opening else pattern
        )

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each valid match."""
        pos = 0
        while match := self._here.match(text, pos) or self._further_on.search(
            text, pos
        ):
            pos = match.end()
            if self._is_valid(match[0]):
                yield match.span()


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_valid_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_valid_card(found: str) -> bool:
    digits = _extract_digits(found)
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_valid_phone(found: str) -> bool:
    return 8 <= len(_extract_digits(found)) <= 15


_LOCAL_PART_CHARS = "[A-Za-z0-9._%+-]"
EMAIL_DETECTOR = Detector(
    "email",
    rf"{_LOCAL_PART_CHARS}++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    opening=_LOCAL_PART_CHARS,
)
IP_DETECTOR = Detector(
    "ip", r"[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4, opening="[0-9]"
)
CARD_DETECTOR = Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_valid_card)
PHONE_DETECTOR = Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone)
# Matches card numbers in the common formats, even when they are adjacent to other numbers.
FORMATTED_CARD_DETECTOR = Detector(
    "card",
    r"(?<![0-9])[2-6][0-9]{3}(?:[0-9]{12,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    _is_valid_card,
)


def _find_deobfuscated_spans(text: str) -> Iterator[Span]:
    """Yield spans in the deobfuscated text, blanking each so later matches cannot overlap it."""
    deobfuscated = DeobfuscatedText(text)
    remaining = deobfuscated.text
    for detector in (
        EMAIL_DETECTOR,
        IP_DETECTOR,
        FORMATTED_CARD_DETECTOR,
        PHONE_DETECTOR,
        CARD_DETECTOR,
    ):
        parts, last_end = [], 0
        for start, end in detector.find(remaining):
            yield Span(detector.kind, *deobfuscated.source_span(start, end), base=False)
            parts += [remaining[last_end:start], "\n" * (end - start)]
            last_end = end
        remaining = "".join([*parts, remaining[last_end:]])


def find_spans(text: str) -> list[Span]:
    """Return a text's base spans plus those found by deobfuscation, sorted by kind and start."""
    base_spans = {
        Span(detector.kind, *offsets, base=True)
        for detector in (EMAIL_DETECTOR, IP_DETECTOR, CARD_DETECTOR, PHONE_DETECTOR)
        for offsets in detector.find(text)
    }
    extra_spans = {
        span
        for span in _find_deobfuscated_spans(text)
        if span._replace(base=True) not in base_spans
    }
    return sorted(
        base_spans | extra_spans,
        key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
    )


def mask(text: str) -> str:
    """Replace each PII span, or group of overlapping spans, with a placeholder such as <EMAIL>."""
    parts, last_end = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"<{span.kind.upper()}>"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def pii_spans(text: Column | str = "text") -> Column:
    """Return the PII spans of the full text as an array of structs with the fields of `Span`.

    Spans are sorted by kind, in `PII_KINDS` order, then by start and end, and may overlap. Null or
    empty text yields an empty array. The result depends only on the text, so duplicate rows get
    the same spans and other columns are ignored.
    """

    def find_batch_spans(texts: pa.Array) -> list[list[Span]]:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return [
            find_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]

    return apply_text_udf(find_batch_spans, _SPANS_SCHEMA, text)


def redact_pii(text: Column | str = "text") -> Column:
    """Return the text with all PII masked. Nulls and texts without PII are left unchanged."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN)
        redacted = pa.array(
            [mask(text) for text in texts.filter(candidate_mask).to_pylist()],
            texts.type,
        )
        return pc.replace_with_mask(texts, candidate_mask, redacted)

    return when(isnotnull(text), apply_text_udf(redact_batch, "string", text))


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's raw-text PII and list all spans, including obfuscated ones."""
    spans_df = read_documents(spark, data_dir).select(
        "doc_id", pii_spans().alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["base"])
    return spans_df.select(
        "doc_id", *summarize_spans(col("spans"), base_spans, PII_KINDS)
    )
