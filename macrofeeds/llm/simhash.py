"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

1. Texts are fingerprinted without a shuffle, and the fingerprints are deduplicated.
2. Fingerprints that differ in at most r bits agree on at least one of r + 1 bit bands, so each is
   assigned to one bucket per band. Oversized buckets are split recursively on the remaining bits,
   which bounds the bucket size without losing any links.
3. Buckets are hash-partitioned into shards, with one BK-tree per shard. A shard's fingerprints
   probe its tree in blocks. A tree with several blocks is broadcast to them, so a dense cluster of
   near-duplicates is searched by many tasks; a tree with a single block is searched locally.
4. Each block emits only enough links to connect its matches, rather than all pairs in a cluster.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from macrofeeds.llm import ragged
from macrofeeds.llm.bk_tree import BITS, BKTree
from macrofeeds.llm.tables import read_documents
from macrofeeds.llm.texts import WHITESPACE_ALPHABET, TokenizedTexts, apply_text_udf
from macrofeeds.operators.graphs import connected_components
from macrofeeds.operators.keyed import broadcast_if_small, salted_join
from macrofeeds.session import materialize

SHINGLE_WORDS = 5
RADIUS = 2
SEED = 42
MAX_BUCKET_SIZE = 1 << 16
PROBES_PER_BLOCK = 512

_SHINGLES_PER_STEP = 1 << 16
_LINKS_PER_BATCH = 1 << 16

Links = tuple[np.ndarray, np.ndarray]


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> np.ndarray:
    words = TokenizedTexts(texts, WHITESPACE_ALPHABET)
    n_shingles = np.maximum(words.sizes - shingle_words + 1, words.sizes > 0)
    text_indices = ragged.owners(ragged.sizes_to_bounds(n_shingles))
    shingle_starts = ragged.concat_ranges(words.bounds[:-1], n_shingles)
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    separator = pa.scalar(" ", pa.large_string())
    for start in range(0, len(shingle_starts), _SHINGLES_PER_STEP):
        chunk = slice(start, start + _SHINGLES_PER_STEP)
        sizes = np.minimum(words.sizes[text_indices[chunk]], shingle_words)
        chunk_words = words.strings.take(
            ragged.concat_ranges(shingle_starts[chunk], sizes)
        )
        joined = pc.binary_join(
            ragged.to_arrow(chunk_words, ragged.sizes_to_bounds(sizes)), separator
        )
        shingles = joined.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        chunk_text_indices, text_starts = np.unique(
            text_indices[chunk], return_index=True
        )
        bit_counts[chunk_text_indices] += np.add.reduceat(
            bits, text_starts, dtype=np.int32
        )
    return np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8")


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's 64-bit SimHash as a long: the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and shingles are hashed with XXH64.
    Repeated shingles count once per occurrence. A text with fewer than `shingle_words` words forms
    a single shingle. Null or blank text yields 0.
    """
    return apply_text_udf(partial(_compute_fingerprints, shingle_words), "long", text)


def _refine_masks(mask: int, radius: int) -> Column:
    """Split the unset bits of `mask` into `radius` + 1 bands and return `mask | band` for each."""
    free_bits = [
        -(1 << bit) if bit == BITS - 1 else 1 << bit
        for bit in range(BITS)
        if ~mask >> bit & 1
    ]
    bands = [sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]
    return lit([mask | band for band in bands]).cast("array<long>")


def _assign_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return (`fingerprint`, `bucket`) rows such that any pair within `radius` shares a bucket."""
    mask = col("mask")
    fingerprint = col("fingerprint")
    pending, masks, assignments = fingerprints.withColumn("mask", lit(0)), [0], []
    while masks:
        refined_masks = coalesce(
            *[when(mask == value, _refine_masks(value, radius)) for value in masks]
        )
        entries = pending.select(
            fingerprint, explode(refined_masks).alias("mask")
        ).withColumn("bucket", xxhash64(mask, fingerprint.bitwiseAND(mask)))
        should_split = (col("count") > max_bucket_size) & (
            BITS - bit_count(mask) > radius
        )
        oversized = materialize(
            entries.groupBy("bucket", "mask").count().where(should_split)
        )
        if masks := [row.mask for row in oversized.select("mask").distinct().collect()]:
            flagged = materialize(
                salted_join(entries, oversized, ["bucket", "mask"], "left")
            )
            entries = flagged.where(isnull("count"))
            pending = flagged.dropna(subset="count")
        assignments.append(entries.select("fingerprint", "bucket"))
    return reduce(DataFrame.union, assignments)


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [BKTree.of(members.values.to_numpy()) for members in batch["members"]]
        bounds = ragged.sizes_to_bounds([len(tree.values) for tree in trees])
        tree_columns = [
            ragged.to_arrow(np.concatenate(field), bounds) for field in zip(*trees)
        ]
        yield pa.record_batch(
            [batch["shard"], *tree_columns], ["shard", *BKTree._fields]
        )


def _deduplicate_links(probes: np.ndarray, values: np.ndarray) -> Links:
    return probes[probes > values], values[probes > values]


def _spanning_links(probes: np.ndarray, values: np.ndarray) -> Links:
    """Reduce links to a spanning forest that joins each fingerprint to its component's minimum."""
    nodes, edges = np.unique(_deduplicate_links(probes, values), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return _deduplicate_links(nodes, nodes[roots])


def _search_trees(
    radius: int, report: Callable[..., Links], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, n_links = [], 0
        for row_number, row in enumerate(zip(*batch.columns), 1):
            *tree_fields, probes = (cell.values.to_numpy() for cell in row)
            links.append(report(*BKTree(*tree_fields).within(probes, radius)))
            n_links += len(links[-1][0])
            if n_links >= _LINKS_PER_BATCH or row_number == len(batch):
                yield pa.record_batch(
                    [*np.concatenate(links, axis=1)], ["fingerprint", "other"]
                )
                links, n_links = [], 0


class HammingJoin:
    """Self-join that links rows whose `fingerprint` (a long) differs in at most `radius` bits.

    Equal fingerprints and pairs exactly at the radius are both linked. Rows are not deduplicated by
    `doc_id`. A row with a null id is linked like any other but never supplies a component id. A row
    with a null fingerprint is never linked. Empty input yields no rows, and other columns are
    ignored. `max_bucket_size` and `block_probes` bound the work per call and do not affect the
    result.
    """

    def __init__(
        self,
        df: DataFrame,
        radius: int = RADIUS,
        max_bucket_size: int = MAX_BUCKET_SIZE,
        block_probes: int = PROBES_PER_BLOCK,
    ) -> None:
        if not 0 <= radius < BITS:
            raise ValueError(f"The radius must be at least 0 and less than {BITS}.")
        self._radius = radius
        self._block_probes = block_probes
        self._rows = materialize(df.select(col("doc_id").cast("long"), "fingerprint"))
        fingerprints = materialize(self._rows.select("fingerprint").dropna().distinct())
        # Choose the shard count so that a shard of small buckets fills about half a block.
        n_shards = math.ceil(2 * (radius + 1) * fingerprints.count() / block_probes) + 1
        self._trees = materialize(
            _assign_buckets(fingerprints, radius, max_bucket_size)
            .withColumn("shard", pmod("bucket", lit(n_shards)))
            .repartition("shard")
            .groupBy("shard")
            .agg(collect_set("fingerprint").alias("members"))
            .mapInArrow(
                _build_trees, "shard long, values array<long>, edges array<long>"
            )
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id` (minimum connected id)."""
        roots = connected_components(self._search(_spanning_links)).toDF(
            "fingerprint", "root"
        )
        rows_with_roots = materialize(
            salted_join(self._rows, roots, ["fingerprint"], "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        min_doc_ids = rows_with_roots.groupBy("root").agg(
            F.min("doc_id").alias("least")
        )
        return salted_join(rows_with_roots, min_doc_ids, ["root"], "left").select(
            "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
        )

    def pairs(self) -> DataFrame:
        """Return all pairs `fingerprint` > `other` within the radius, with their `distance`."""
        distance = bit_count(col("fingerprint").bitwiseXOR(col("other")))
        return (
            self._search(_deduplicate_links).distinct().withColumn("distance", distance)
        )

    def _search(self, report: Callable[..., Links]) -> DataFrame:
        tree_size = array_size("values")
        block_size = self._block_probes
        small_trees = self._trees.where(tree_size <= block_size)
        large_trees = self._trees.where(tree_size > block_size)
        probe_blocks = (
            large_trees.withColumn(
                "start", explode(sequence(lit(1), tree_size, lit(block_size)))
            )
            .select(
                "shard", "start", F.slice("values", "start", block_size).alias("probes")
            )
            .repartition("shard", "start")
        )
        return (
            probe_blocks.join(broadcast_if_small(large_trees), "shard")
            .select(*BKTree._fields, "probes")
            .union(small_trees.select(*BKTree._fields, "values"))
            .mapInArrow(
                partial(_search_trees, self._radius, report),
                "fingerprint long, other long",
            )
        )


def find_simhash_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Run `HammingJoin.components` on each full text's `simhash`. Blank texts share a component."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return HammingJoin(docs.select("doc_id", fingerprint), radius).components()


def fingerprint_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its component at radius 2."""
    components = find_simhash_components(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
