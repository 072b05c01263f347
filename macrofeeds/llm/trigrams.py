"""A trigram inverted index, and compilation of regular expressions to Boolean trigram queries.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Postings are bitmaps over
blocks of 64 consecutive ids, so a frequent trigram is spread across all tasks and a query takes a
few bitwise operations per block. All row-level work uses built-in Spark functions.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    try_element_at,
    zeroifnull,
)

from macrofeeds.llm.pattern_outline import Node, parse_outline
from macrofeeds.llm.texts import sanitize_text
from macrofeeds.operators.keyed import bit_mask

# A subpattern is expanded to an exact string set as long as it matches at most this many strings.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if `needs_all`) or OR over `terms`, each of which is a trigram or a subquery."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = TrigramQuery(True, ())


def _all_of(terms: Iterable["str | Query"]) -> TrigramQuery:
    required = tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    return (
        required[0]
        if len(required) == 1 and isinstance(required[0], TrigramQuery)
        else TrigramQuery(True, required)
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        alternatives[0] if len(alternatives) == 1 else TrigramQuery(False, alternatives)
    )


def _as_query(part: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(part, TrigramQuery):
        return part
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(part)
    )


def _merge_alternatives(
    parts: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(part, set) for part in parts)
        and sum(map(len, parts)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*parts)
    return _any_of(map(_as_query, parts))


def _analyze_sequence(nodes: Iterable[Node]) -> set[str] | TrigramQuery:
    """Return the exact strings a node sequence can match, or else a query every match satisfies."""
    required, exact_strings = [], {""}
    for part in (_analyze_node(kind, value) for kind, value in nodes):
        if isinstance(part, TrigramQuery):
            required, exact_strings = [*required, _as_query(exact_strings), part], {""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required, exact_strings = [*required, _as_query(exact_strings)], part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _analyze_node(kind: str, value) -> set[str] | TrigramQuery:
    match kind:
        case "character" if value.isascii():
            return {value.lower()}
        case "choice":
            return _merge_alternatives([_analyze_sequence(branch) for branch in value])
        case "repeat":
            min_repeats, max_repeats, node = value
            if (min_repeats, max_repeats) == (0, 1):
                return _merge_alternatives([{""}, _analyze_node(*node)])
            required = _analyze_sequence([node] * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching `pattern` satisfies once lowercased.

    Returns `MATCH_ALL` if the pattern has no required trigram or uses rare syntax such as nested
    character classes.
    """
    return _as_query(_analyze_node(*parse_outline(pattern)))


def _indexed_id() -> Column:
    return zeroifnull(col("doc_id").cast("long"))


def doc_id_block() -> Column:
    """Return the block of a row's `doc_id`. Null ids are indexed as 0, which only adds candidates."""
    return shiftright(_indexed_id(), 6)


def bitmap_contains_doc(bitmap: Column) -> Column:
    """Return whether a bitmap for the row's block contains its `doc_id`. A null bitmap is empty."""
    return zeroifnull(bitmap).bitwiseAND(bit_mask(_indexed_id())) != 0


def _encode_trigram(trigram: str) -> str:
    return trigram.encode().hex().upper()


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index the lowercased texts as a `postings` bitmap per `trigram` (3 bytes, hex) and `block`.

    Write the index once to reuse it across scans. If it is queried without being written, the
    optimizer pushes the trigram filter below the aggregation, so only the needed postings are built.
    """
    lowercased_df = docs.select(
        doc_id_block().alias("block"),
        bit_mask(_indexed_id()).alias("bit"),
        lower(sanitize_text()).cast("binary").alias("bytes"),
    )
    positions = explode(sequence(lit(1), greatest(length("bytes") - 2, lit(1))))
    return (
        lowercased_df.withColumn("place", positions)
        .groupBy(F.hex(substring("bytes", col("place"), 3)).alias("trigram"), "block")
        .agg(bit_or("bit").alias("postings"))
    )


def _evaluate_query(term: str | TrigramQuery, postings: Column) -> Column:
    if isinstance(term, str):
        return zeroifnull(try_element_at(postings, lit(_encode_trigram(term))))
    bitwise_op = Column.bitwiseAND if term.needs_all else Column.bitwiseOR
    return reduce(
        bitwise_op, [_evaluate_query(subterm, postings) for subterm in term.terms]
    )


def find_candidate_blocks(
    index: DataFrame, queries: Sequence[TrigramQuery]
) -> DataFrame:
    """Return each `block` that matches any query, with one `candidates` bitmap per query."""
    query_trigrams = sorted(TrigramQuery(False, tuple(queries)).trigrams())
    postings = map_from_entries(collect_list(struct("trigram", "postings")))
    bitmaps = [_evaluate_query(query, col("postings")) for query in queries]
    return (
        index.where(col("trigram").isin(*map(_encode_trigram, query_trigrams)))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", array(*bitmaps).alias("candidates"))
        .where(exists("candidates", lambda bitmap: bitmap != 0))
    )
