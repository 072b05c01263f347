"""Detect benchmark contamination in training documents using winnowing fingerprints.

Winnowing keeps the minimum of every w consecutive k-gram hashes as a fingerprint. Selection depends
only on content, so two texts that share w + k - 1 consecutive words also share a fingerprint in
that span (Schleimer, Wilkerson and Aiken, 2003). Documents are joined to benchmark items on the
fingerprint, and each match is extended word by word in both directions, so hash collisions cannot
affect the result.

Each fingerprint carries a few words of context, and a fixed-size bitmap filter drops nearly all
non-matching fingerprints before the shuffle. The corpus is therefore scanned once and its full text
is never shuffled. The join is salted to avoid skew from passages shared by many documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    isnull,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrofeeds.llm import ragged
from macrofeeds.llm.tables import read_corpus_table, read_documents
from macrofeeds.llm.texts import (
    ALPHANUMERIC_ALPHABET,
    TokenizedTexts,
    select_id_and_text,
    slice_batches,
    sanitize_text,
    window_hashes,
)
from macrofeeds.operators.keyed import IdBitmapFilter, bit_mask, salted_join
from macrofeeds.session import materialize

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
BITMAP_WORDS = 1 << 21

_FINGERPRINT_SCHEMA = "fingerprint long, before array<string>, onward array<string>"
_ITEM_FINGERPRINTS_SCHEMA = (
    f"item_id string, window long, guarantee long, {_FINGERPRINT_SCHEMA}"
)
_SCAN_SCHEMA = (
    f"row long, doc_id long, n_words long, position long, {_FINGERPRINT_SCHEMA}"
)


@dataclass(frozen=True)
class WinnowingScheme:
    """Winnowing parameters that detect every match of at least `guarantee` consecutive words.

    Fingerprints carry enough context to extend a match to `longest` words.
    """

    guarantee: int
    longest: int

    @property
    def gram(self) -> int:
        """The k-gram size in words. A larger k gives fewer chance matches but more fingerprints."""
        return math.ceil(0.6 * self.guarantee)

    def select(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each fingerprint's start position and hash. Ties pick the rightmost k-gram."""
        gram_hashes = window_hashes(tokens.hashes, self.gram).view(np.int64)
        n_windows = max(len(tokens.hashes) - self.guarantee + 1, 0)
        min_hashes = gram_hashes[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.uint16)
        for offset in range(1, self.guarantee - self.gram + 1):
            candidates = gram_hashes[offset : offset + n_windows]
            np.maximum(
                min_offsets,
                (candidates <= min_hashes) * np.uint16(offset),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        window_starts = ragged.concat_ranges(
            tokens.bounds[:-1], np.maximum(tokens.sizes - self.guarantee + 1, 0)
        )
        positions = window_starts + min_offsets[window_starts]
        positions = positions[np.diff(positions, prepend=-1) > 0]
        return positions, gram_hashes[positions]

    def surroundings(
        self, tokens: TokenizedTexts, positions: np.ndarray
    ) -> dict[str, pa.Array]:
        """Return the context words `before` each position (nearest first) and from it `onward`."""
        text_idx = tokens.owners[positions]
        n_before = np.minimum(
            positions - tokens.bounds[text_idx], self.longest - self.gram
        )
        n_onward = np.minimum(tokens.bounds[text_idx + 1] - positions, self.longest)
        context_ranges = {
            "before": (-ragged.concat_ranges(1 - positions, n_before), n_before),
            "onward": (ragged.concat_ranges(positions, n_onward), n_onward),
        }
        return {
            side: ragged.to_arrow(
                tokens.strings.take(indices).cast("string"),
                ragged.sizes_to_bounds(sizes),
            )
            for side, (indices, sizes) in context_ranges.items()
        }


def _build_winnowing_schemes(window_words: int) -> list[WinnowingScheme]:
    """Build one scheme for full windows and one each for shorter items of 1, 2-3, 4-7, ... words."""
    lengths = [1 << power for power in range((window_words - 1).bit_length())]
    short_schemes = [
        WinnowingScheme(length, min(2 * length, window_words) - 1) for length in lengths
    ]
    return [WinnowingScheme(window_words, window_words), *short_schemes]


def _fingerprint_items(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = TokenizedTexts(batch["text"], ALPHANUMERIC_ALPHABET)
        window_sizes = np.minimum(tokens.sizes, window_words)
        for scheme in _build_winnowing_schemes(window_words):
            uses_scheme = (scheme.guarantee <= window_sizes) & (
                window_sizes <= scheme.longest
            )
            positions, hashes = scheme.select(tokens)
            mask = uses_scheme[tokens.owners[positions]]
            item_idx = tokens.owners[positions[mask]]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(item_idx),
                    "window": window_sizes[item_idx],
                    "guarantee": np.full(len(item_idx), scheme.guarantee),
                    "fingerprint": hashes[mask],
                    **scheme.surroundings(tokens, positions[mask]),
                }
            )


def _build_bitmap(fingerprints: DataFrame) -> np.ndarray:
    """Build a bitmap of `BITMAP_WORDS` 64-bit words, setting one bit per fingerprint."""
    word_idx = shiftright("fingerprint", 6).bitwiseAND(BITMAP_WORDS - 1)
    nonzero_words = (
        fingerprints.groupBy(word_idx)
        .agg(bit_or(bit_mask(col("fingerprint"))))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_WORDS, np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _scan_documents(
    schemes: list[WinnowingScheme],
    bitmap: Broadcast,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit an `n_words` row per document and a row per fingerprint that passes the bitmap filter."""

    def build_batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(columns["row"]), field.type) for field in schema
        }
        return pa.record_batch({**null_columns, **columns}, schema)

    for batch in slice_batches(batches):
        tokens = TokenizedTexts(batch["text"], ALPHANUMERIC_ALPHABET)
        yield build_batch(
            {"row": batch["row"], "doc_id": batch["doc_id"], "n_words": tokens.sizes}
        )
        for scheme in schemes:
            positions, hashes = scheme.select(tokens)
            in_bitmap = (
                bitmap.value[(hashes >> 6) & (BITMAP_WORDS - 1)] >> (hashes & 63) & 1
                == 1
            )
            if in_bitmap.any():
                positions = positions[in_bitmap]
                hashes = hashes[in_bitmap]
                doc_idx = tokens.owners[positions]
                candidates = {
                    "position": positions - tokens.bounds[doc_idx],
                    "fingerprint": hashes,
                }
                context = scheme.surroundings(tokens, positions)
                yield build_batch(
                    {"row": batch["row"].take(doc_idx), **candidates, **context}
                )


def _count_matching_words(side: str) -> Column:
    """Count the consecutive words that match in document and item on one side of a fingerprint."""
    is_match = zip_with(
        f"document.{side}", f"item.{side}", lambda a, b: (a == b).eqNullSafe(True)
    )
    return array_position(array_append(is_match, False), False) - 1


def _runs(sorted_positions: Column) -> Column:
    """Collapse consecutive integers in a sorted array into structs of `start` and exclusive `end`."""
    starts = F.filter(
        sorted_positions,
        lambda pos, i: ~get(sorted_positions, i - 1).eqNullSafe(pos - 1),
    )
    inclusive_ends = F.filter(
        sorted_positions,
        lambda pos, i: ~get(sorted_positions, i + 1).eqNullSafe(pos + 1),
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda a, b: struct(a.alias("start"), (b + 1).alias("end")),
    )


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Find the spans of each document that match a window of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is `window_words` consecutive words of an item, or the whole item if it is shorter.

    Returns one row per input row with `doc_id`, `n_words`, `n_hit` (the number of words covered by
    any matching window), their `spans` (zero-based word offsets, end exclusive), the sorted
    `item_ids` as strings, and `contaminated`, which is true if at least one word and at least
    `percent` percent of all words match.

    Texts are never truncated, and a null text has no words. Rows are evaluated independently, even
    with a null or duplicate id. Item ids are deduplicated; an item with a null id still matches but
    is not listed. An empty benchmark produces no matches, and empty `docs` produce no rows.
    """
    item_fingerprints = materialize(
        benchmark.select(col("item_id").cast("string"), sanitize_text().alias("text"))
        .mapInArrow(
            partial(_fingerprint_items, window_words), _ITEM_FINGERPRINTS_SCHEMA
        )
        .distinct()
    )
    used_guarantees = item_fingerprints.agg(collect_set("guarantee")).first()[0]
    schemes = [
        scheme
        for scheme in _build_winnowing_schemes(window_words)
        if scheme.guarantee in used_guarantees
    ]
    bitmap = docs.sparkSession.sparkContext.broadcast(_build_bitmap(item_fingerprints))
    scan = partial(
        _scan_documents,
        schemes,
        bitmap,
        to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA)),
    )
    # Materializing also keeps the row ids stable; a recomputed task could assign different ones.
    numbered_docs = select_id_and_text(docs).withColumn(
        "row", monotonically_increasing_id()
    )
    scanned = materialize(numbered_docs.mapInArrow(scan, _SCAN_SCHEMA))

    candidates = scanned.where(col("fingerprint").isNotNull()).drop("doc_id", "n_words")
    matches = (
        salted_join(
            candidates.alias("document"),
            item_fingerprints.alias("item"),
            ["fingerprint"],
        )
        .withColumn("start", col("position") - _count_matching_words("before"))
        .withColumn("end", col("position") + _count_matching_words("onward"))
        .where(col("end") - col("start") >= col("window"))
    )
    matched_ranges = collect_set(sequence("start", col("end") - 1))
    hits = matches.groupBy("row").agg(
        sort_array(array_distinct(flatten(matched_ranges))).alias("hit_words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    hit_words = coalesce("hit_words", array())
    n_hit = size(hit_words).cast("long")
    word_counts = scanned.where(col("n_words").isNotNull()).select(
        "row", "doc_id", "n_words"
    )
    return word_counts.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _runs(hit_words).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(docs: DataFrame, overlap: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` is flagged as contaminated in `overlap`, preserving all columns.

    Null ids are treated as equal. Only candidates for removal are shuffled.
    """
    contaminated_ids = materialize(
        overlap.where("contaminated").select("doc_id").distinct()
    )
    id_filter = IdBitmapFilter(contaminated_ids, "doc_id")
    false_positives = id_filter.candidates(docs).join(
        contaminated_ids, "doc_id", "left_anti"
    )
    clean_docs = id_filter.others(docs).unionByName(false_positives)
    return (
        clean_docs
        if contaminated_ids.where(isnull("doc_id")).isEmpty()
        else clean_docs.dropna(subset="doc_id")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with 13-word benchmark windows and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_overlap(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


# Equivalent DuckDB query: a brute-force comparison of every window at every word position.
CONTAMINATION_REPORT_SQL = r"""
WITH texts AS (
  SELECT false AS is_item, doc_id AS id, text FROM documents
  UNION ALL SELECT true, item_id, text FROM benchmark
), split AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM texts
), windows AS (
  SELECT id, least(len(words), 13) AS size, unnest(
    [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS run
  FROM split WHERE is_item AND len(words) > 0
), places AS (
  SELECT id, unnest(range(len(words))) AS start, unnest(
    [array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words))]) AS run
  FROM split, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
  SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
  FROM (SELECT places.id, windows.id::VARCHAR AS item, unnest(range(start, start + size)) AS word
        FROM places JOIN windows USING (run))
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
  coalesce(len(items), 0) AS n_items,
  sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
  coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""
