"""Scan for credentials with regular expressions, using a trigram index as a prefilter.

Each rule runs only on documents that match its trigram query; a rule with no required trigrams
runs on all documents. All row-level processing uses built-in Spark functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    concat,
    flatten,
    get,
    lit,
    log2,
    regexp_extract_all,
    regexp_like,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from macrofeeds.llm.spans import summarize_spans
from macrofeeds.llm.tables import read_corpus_table
from macrofeeds.llm.texts import select_id_and_text
from macrofeeds.llm.trigrams import (
    MATCH_ALL,
    find_candidate_blocks,
    doc_id_block,
    bitmap_contains_doc,
    build_trigram_index,
    build_trigram_query,
)
from macrofeeds.operators.keyed import broadcast_if_small


class SecretRule(NamedTuple):
    """A detection rule whose `pattern` must never match the empty string.

    A match is reported only if capture group `group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array column in O(log n) passes."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums, lambda value, i: value + zeroifnull(get(sums, i - stride))
        )

    exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(exponents, values.cast("array<long>"), add_shifted)


def _find_rule_spans(rule: SecretRule, rule_index: int, is_candidate: Column) -> Column:
    """Return a rule's leftmost, non-overlapping matches in `text` that meet its minimum length."""
    pattern = lit(rule.pattern)

    def string_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: F.length(string))

    def build_spans(lengths: Column) -> Column:
        # A match's end offset is the cumulative length of all gaps and matches up to and
        # including it.
        gaps = F.slice(lengths["gaps"], 1, size(lengths["matches"]))
        ends = _prefix_sums(
            zip_with(gaps, lengths["matches"], lambda gap, match: gap + match)
        )
        spans = zip_with(
            ends,
            lengths["matches"],
            lambda end, length: struct(
                (end - length).alias("start"),
                lit(rule_index).alias("rule"),
                lit(rule.kind).alias("kind"),
                end.alias("end"),
            ),
        )
        return F.filter(spans, lambda _, i: lengths["groups"][i] >= rule.min_length)

    lengths = struct(
        string_lengths(split("text", pattern)).alias("gaps"),
        string_lengths(regexp_extract_all("text", pattern, 0)).alias("matches"),
        string_lengths(regexp_extract_all("text", pattern, rule.group)).alias("groups"),
    )
    # Wrap `lengths` in a single-element array so it is evaluated once, not once per reference.
    spans = flatten(transform(array(lengths), build_spans))
    return when(is_candidate & regexp_like("text", pattern), spans).otherwise(array())


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, with spans sorted by start, then rule order.

    Each span has its rule's `kind` and zero-based `start` and exclusive `end` code point offsets.
    Spans from different rules may overlap. `index` is an optional precomputed result of
    `build_trigram_index` for `docs`.

    Texts are scanned in full regardless of length, and null or empty text has no spans. Every row
    gets the spans of its own text, even if its id is null or duplicated. Empty input yields no
    rows. The texts are not shuffled as long as the candidate bitmaps (one bit per document and
    rule) are measured to be small enough to broadcast.
    """
    df = select_id_and_text(docs).withColumn("block", doc_id_block())
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule, query in queries.items() if query != MATCH_ALL]
    if indexed_rules:
        index = build_trigram_index(docs) if index is None else index
        candidates = find_candidate_blocks(
            index, [queries[rule] for rule in indexed_rules]
        )
        df = df.join(broadcast_if_small(candidates), "block", "left")

    def is_candidate(rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return lit(True)
        return bitmap_contains_doc(get("candidates", indexed_rules.index(rule)))

    spans_per_rule = [
        _find_rule_spans(rule, i, is_candidate(rule)) for i, rule in enumerate(rules)
    ]
    spans = transform(
        sort_array(concat(*spans_per_rule)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return df.select("doc_id", spans.alias("spans"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's `BASE_RULES` matches and list the spans of all rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    spans_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return spans_df.select("doc_id", *summarize_spans(col("spans"), base_spans, kinds))
