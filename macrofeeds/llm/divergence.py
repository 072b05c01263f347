"""Measure term distribution divergence between a language's sources and find distinctive terms.

1. A single scan counts terms by language and source. Counts are pre-aggregated within each task and
   then shuffled by term, so neither a large source nor a frequent term causes skew.
2. Each language's vocabulary is hash-partitioned into blocks of bounded size. Each block is
   reordered to cluster terms with equal counts, and each source's column is run-length encoded.
3. Two sources are compared by intersecting their run boundaries, so a range of terms over which
   both are constant costs one multiplication. Columns are grouped into panels of bounded size, and
   each call compares at most two panels.

Probabilities are fixed-point integers (billionths), so results do not depend on summation order.
"""

import string
from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    nullifzero,
    pmod,
    row_number,
    sequence,
    stack,
    xxhash64,
)

from macrofeeds.llm import ragged
from macrofeeds.llm.run_lengths import Runs, clustered, run_length_encode
from macrofeeds.llm.tables import read_documents
from macrofeeds.llm.texts import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    build_alphabet,
    slice_batches,
    sanitize_text,
)
from macrofeeds.operators.keyed import broadcast_if_small
from macrofeeds.session import materialize

MIN_DOCUMENTS = 30
SMOOTHING = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
BLOCK_CELLS = 1 << 15
PANEL_SOURCES = 64

LETTER_ALPHABET = build_alphabet(NOT_ALPHANUMERIC + string.digits)
GROUP_KEYS = ["lang", "source"]

_SLICES_PER_COUNT = 16
_TERM_COUNTS_SCHEMA = "lang string, source string, term string, n long, n_docs long"
_RLE_COLUMNS_SCHEMA = (
    "lang string, block long, source string, ends array<long>, values array<long>"
)
_DISTANCES_SCHEMA = "lang string, source string, other string, distance long"

DIVERGENCE_REPORT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT + 5 AS weight
    FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), cells AS (
    SELECT lang, source, term, weight, coalesce(n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL)
        USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000 * weight // sum(weight) OVER (PARTITION BY lang, source) AS q
    FROM cells
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b
        ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def _dictionary_encode(strings: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return an integer code for each string and the dictionary of distinct strings in code order."""
    encoded = strings.dictionary_encode().combine_chunks()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate term and document frequencies per group, a few thousand documents at a time."""
    for slices in batched(slice_batches(batches), _SLICES_PER_COUNT):
        tokenized = (TokenizedTexts(batch["text"], LETTER_ALPHABET) for batch in slices)
        strings, sizes = zip(*[(tokens.strings, tokens.sizes) for tokens in tokenized])
        if not any(map(len, strings)):
            continue
        docs = pa.Table.from_batches(slices).select(GROUP_KEYS)
        group_ids = (
            _dictionary_encode(docs["lang"])[0] * len(docs)
            + _dictionary_encode(docs["source"])[0]
        )
        doc_order = np.argsort(group_ids)
        token_keys, terms = _dictionary_encode(pa.chunked_array(strings))
        # Build a composite key so that a single sort orders tokens by term, group and document.
        token_keys *= len(docs)
        token_keys += np.repeat(np.argsort(doc_order), np.concatenate(sizes))
        term_doc_keys, term_freqs = np.unique(token_keys, return_counts=True)
        term_idx = term_doc_keys // len(docs)
        doc_idx = doc_order[term_doc_keys % len(docs)]
        segment_starts = np.flatnonzero(
            np.diff(term_idx, prepend=-1) | np.diff(group_ids[doc_idx], prepend=-1)
        )
        columns = [
            *docs.take(doc_idx[segment_starts]).columns,
            terms.take(term_idx[segment_starts]).cast(pa.string()),
            np.add.reduceat(term_freqs, segment_starts),
            np.diff(segment_starts, append=len(term_doc_keys)),
        ]
        yield from pa.table(columns, [*GROUP_KEYS, "term", "n", "n_docs"]).to_batches(
            1 << 16
        )


def _run_length_encode_block(block: pa.Table) -> pa.Table:
    """Run-length encode each source's probabilities within a block.

    Each source has one row with a null term, which holds the default `p` for its unseen terms.
    """
    has_term = pc.is_valid(block["term"])
    cells = block.filter(has_term)
    sources = block.filter(pc.invert(has_term))
    runs, bounds = Runs(*np.zeros((2, 0), np.int64)), np.zeros(
        len(sources) + 1, np.int64
    )
    if len(cells):
        col_idx = (
            pc.index_in(cells["source"], sources["source"]).to_numpy().astype(np.int64)
        )
        values = cells["p"].to_numpy()
        row_idx = clustered(_dictionary_encode(cells["term"])[0], col_idx, values)
        runs, bounds = run_length_encode(
            row_idx, col_idx, values, sources["p"].to_numpy()
        )
    list_columns = {
        name: ragged.to_arrow(flat, bounds) for name, flat in runs._asdict().items()
    }
    return pa.table(
        {name: sources[name] for name in ("lang", "block", "source")} | list_columns
    )


def _compute_panel_distances(key: tuple[pa.Scalar, ...], columns: pa.Table) -> pa.Table:
    """Compute one block's partial distances for source pairs across two panels, or within one."""
    runs = [
        Runs(ends.values.to_numpy(), values.values.to_numpy())
        for ends, values in zip(columns["ends"], columns["values"])
    ]
    panels = columns["panel"].to_pylist()
    is_same_panel = key[-2] == key[-1]
    pairs = [
        (left, right, runs[left].distance(runs[right]))
        for left, right in combinations(range(len(runs)), 2)
        if is_same_panel or panels[left] != panels[right]
    ]
    left, right, distance = np.array(pairs, np.int64).reshape(-1, 3).T
    arrays = [
        *columns.select(GROUP_KEYS).take(left).columns,
        columns["source"].take(right),
        distance,
    ]
    return pa.table(arrays, [*GROUP_KEYS, "other", "distance"])


def _add_rank(df: DataFrame, value_col: str, tiebreak_col: str) -> DataFrame:
    rank_window = Window.partitionBy(*GROUP_KEYS).orderBy(desc(value_col), tiebreak_col)
    return df.withColumn("rank", row_number().over(rank_window))


def _smoothed_probability(smoothing: int, uses: Column, total: str) -> Column:
    """Return the additively smoothed probability in billionths.

    Uses decimal arithmetic because the product overflows a long at about nine billion occurrences.
    """
    numerator = (uses + smoothing).cast("decimal(20)") * SCALE
    denominator = col(total) + smoothing * col("n_terms")
    return call_function("div", numerator, nullifzero(denominator)) + 1


class SourceDivergence:
    """Smoothed term distributions for each (`lang`, `source`) group of a document table.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased; texts are never
    truncated. A language's vocabulary is the V terms that occur in at least `min_documents` of its
    rows. A term that accounts for n of a group's N in-vocabulary tokens has the probability, in
    billionths, 1 + floor(SCALE * (n + smoothing) / (N + smoothing * V)).

    A null text, language or source is treated as an empty string; no other columns are read. Rows
    are not deduplicated. A source with no in-vocabulary terms gets the uniform distribution, and
    all distances are 0 in a language with an empty vocabulary. Ties are broken by UTF-8 byte order.
    Empty input produces no rows. `block_cells` and `panel_sources` bound the work per UDF call and
    do not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        smoothing: int = SMOOTHING,
        block_cells: int = BLOCK_CELLS,
        panel_sources: int = PANEL_SOURCES,
    ) -> None:
        if min(smoothing, block_cells, panel_sources) < 1:
            raise ValueError(
                "The smoothing and the sizes of blocks and panels must be positive."
            )
        texts = docs.select(
            *[sanitize_text(name).alias(name) for name in (*GROUP_KEYS, "text")]
        )
        # After aggregation, each term has one row per source that contains it.
        term_window = Window.partitionBy("lang", "term")
        term_counts = materialize(
            texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
            .repartition("lang", "term")
            .groupBy("lang", "term", "source")
            .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
            .withColumn("n_in_lang", F.sum("n").over(term_window))
            .withColumn("n_docs", F.sum("n_docs").over(term_window))
            .where(col("n_docs") >= min_documents)
            .drop("n_docs")
        )
        probability = partial(_smoothed_probability, smoothing)
        self._groups = broadcast_if_small(
            self._totals(texts, term_counts).withColumns(
                {
                    "p_unused": probability(lit(0), "total"),
                    "n_blocks": floor(col("n_cells") / block_cells) + 1,
                    "n_panels": ceil(col("n_sources") / panel_sources),
                }
            )
        )
        self._cells = term_counts.join(self._groups, GROUP_KEYS).withColumns(
            {
                "p": probability(col("n"), "total"),
                "q": probability(col("n_in_lang"), "lang_total"),
            }
        )

    def columns(self) -> DataFrame:
        """Return the run-length encoding (`ends`, `values`) per `lang`, `source` and term `block`."""
        block = pmod(xxhash64("term"), col("n_blocks")).alias("block")
        all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
        return (
            self._cells.select(*GROUP_KEYS, block, "term", "p")
            .union(self._groups.select(*GROUP_KEYS, all_blocks, lit(None), "p_unused"))
            .groupBy("lang", "block")
            .applyInArrow(_run_length_encode_block, _RLE_COLUMNS_SCHEMA)
        )

    def distances(self) -> DataFrame:
        """Return the L1 `distance` from each `source` to every `other` source in the same `lang`.

        The most distant source has `rank` 1. Distances range from 0 for identical distributions to
        about 2 * SCALE for disjoint ones.
        """
        panel, other_panel = col("panel"), col("met")
        partial_distances = (
            self.columns()
            .join(self._groups.select(*GROUP_KEYS, "n_panels"), GROUP_KEYS)
            .withColumn("panel", pmod(xxhash64("source"), col("n_panels")))
            .withColumn("met", explode(sequence(lit(0), col("n_panels") - 1)))
            .withColumns(
                {"low": least(panel, other_panel), "high": greatest(panel, other_panel)}
            )
            .groupBy("lang", "block", "low", "high")
            .applyInArrow(_compute_panel_distances, _DISTANCES_SCHEMA)
        )
        symmetric_pairs = stack(lit(2), "source", "other", "other", "source").alias(
            "source", "other"
        )
        grouped_pairs = partial_distances.select(
            "lang", symmetric_pairs, "distance"
        ).groupBy(*GROUP_KEYS, "other")
        return _add_rank(
            grouped_pairs.agg(F.sum("distance").alias("distance")), "distance", "other"
        )

    def typical_terms(self, top: int = TOP_TERMS) -> DataFrame:
        """Return each source's `top` observed terms by `excess`: its `p` minus the language's `q`."""
        overrepresented = self._cells.where(col("p") > col("q")).select(
            *GROUP_KEYS, "term", "n", "p", "q", (col("p") - col("q")).alias("excess")
        )
        # Filtering on rank lets each task keep only its local top terms before the shuffle.
        return _add_rank(overrepresented, "excess", "term").where(col("rank") <= top)

    @staticmethod
    def _totals(texts: DataFrame, term_counts: DataFrame) -> DataFrame:
        """Return one row per group with its group-level and language-level totals."""
        lang_window = Window.partitionBy("lang")
        group_totals = term_counts.groupBy(*GROUP_KEYS).agg(
            F.sum("n").alias("total"), count("*").alias("n")
        )
        vocab_sizes = term_counts.groupBy("lang").agg(
            count_distinct("term").alias("n_terms")
        )
        return (
            texts.select(*GROUP_KEYS)
            .distinct()
            .join(group_totals, GROUP_KEYS, "left")
            .join(vocab_sizes, "lang", "left")
            .fillna(0)
            .select(
                *GROUP_KEYS,
                "total",
                "n_terms",
                F.sum("total").over(lang_window).alias("lang_total"),
                F.sum("n").over(lang_window).alias("n_cells"),
                count("*").over(lang_window).alias("n_sources"),
            )
        )


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise source distances per language and each source's 50 most distinctive terms."""
    divergence = SourceDivergence(read_documents(spark, data_dir))
    pairs = divergence.distances().select(
        *GROUP_KEYS, lit("pair"), "other", "distance", "rank"
    )
    terms = divergence.typical_terms().select(
        *GROUP_KEYS, lit("term"), "term", "excess", "rank"
    )
    return pairs.union(terms).toDF(*GROUP_KEYS, "part", "item", "value", "rank")
