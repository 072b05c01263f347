"""Exact Jaccard similarity self-join over word-shingle sets, using prefix trees.

Each set is represented as a path of tokens sorted in one global order (see `shingles`). A prefix
tree over all paths would not fit in a single task, so one is built per tile, a bounded group of
candidate documents (see `prefix_tree`):

1. Identical sets are deduplicated, keeping the minimum document id.
2. Candidates are found by prefix filtering on edges (pairs of adjacent tokens). A match at
   similarity t breaks at most 2(1 - t)n edges of a path of n tokens, since a missing token breaks
   two and an extra token breaks one. Similar paths therefore share one of their first
   2(1 - t)n + 1 edges, plus one more for each spare edge added to that prefix. Adjacent shingles
   are rarely shared by chance, so most documents share too few edges and are pruned.
3. If the prefix extends into frequent shingles, as on pages generated from one template, edge keys
   would make all such pages candidates of each other. These pairs are instead found by their first
   common token, which is among the first (1 - t)n + 1 tokens of both and is therefore rare unless a
   page is almost entirely boilerplate.
4. Each shared edge or token maps to a bucket id (`home`). A document is added to each of its
   buckets, unless its frequent shingles cannot provide enough overlap for the size of any member.
   Near-duplicates mostly map to the same bucket, so each text is shuffled only a few times.
5. A bucket too large for one tile is first joined in overlapping blocks, which connects its
   near-duplicates in linear time. Only members outside its largest connected component are then
   compared against every block.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from macrofeeds.llm import ragged
from macrofeeds.llm.prefix_tree import PrefixTree
from macrofeeds.llm.shingles import (
    is_frequent,
    summarize_shingle_set,
    build_shingle_order,
)
from macrofeeds.llm.tables import read_documents
from macrofeeds.llm.texts import select_id_and_text, mix64, slice_batches
from macrofeeds.operators.graphs import connected_components
from macrofeeds.operators.keyed import IdBitmapFilter, first_per_key, salted_join
from macrofeeds.session import broadcast_object, in_parallel, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# A document's weight is its shingle count plus a fixed overhead, which also caps documents per tile.
TILE_WEIGHT = 1 << 19
DOCUMENT_WEIGHT = 512

_TILE_KEYS = ("home", "block", "other_block")
_KEYS_SCHEMA = (
    "doc_id long, key long, frequent struct<home: long, largest_partner: long>"
)
_FREQUENT_TYPE = pa.struct({"home": pa.int64(), "largest_partner": pa.int64()})


def _spare_edge_ratio(threshold: Fraction) -> Fraction:
    """Return the spare prefix edges per token, a small fraction of those any match must share."""
    return (2 * threshold - 1) / 32


def _scale_sizes(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return sizes * ratio.numerator // ratio.denominator


def _generate_prefix_keys(
    order: Broadcast, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield even join keys for each path's rare prefix edges and, where needed, odd keys for tokens.

    Few documents share such a key, and their minimum id becomes its bucket id (`home`). A frequent
    token could cause skew, so it is emitted with a precomputed bucket id and a per-document key.
    """
    spare_ratio = _spare_edge_ratio(threshold)
    for batch in slice_batches(batches):
        tokens, bounds = order.value.paths(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.diff(bounds)
        n_frequent = ragged.segment_counts(is_frequent(tokens), bounds)
        starts, n_rare = bounds[:-1], sizes - n_frequent

        prefix_lengths = (
            _scale_sizes(sizes, 2 * (1 - threshold))
            + 1
            + _scale_sizes(sizes, spare_ratio)
        )
        prefix_lengths = np.minimum(prefix_lengths, sizes)
        n_edges = np.minimum(prefix_lengths, n_rare + (n_rare > 0))
        target_indices = ragged.concat_ranges(starts, n_edges)
        # Encode the edge from the root as a self-loop on the first token.
        source_tokens = tokens[
            np.maximum(target_indices - 1, np.repeat(starts, n_edges))
        ]
        yield _build_key_batch(
            np.repeat(doc_ids, n_edges),
            (mix64(source_tokens) + tokens[target_indices]) << 1,
        )

        n_tokens = (_scale_sizes(sizes, 1 - threshold) + 1) * (n_edges < prefix_lengths)
        n_rare_keys = np.minimum(n_tokens, n_rare)
        yield _build_key_batch(
            np.repeat(doc_ids, n_rare_keys),
            tokens[ragged.concat_ranges(starts, n_rare_keys)] << 1 | 1,
        )

        token_buckets = order.value.homes_of(
            tokens[ragged.concat_ranges(starts + n_rare_keys, n_tokens - n_rare_keys)]
        )
        bucket_ids, bucket_bounds = ragged.distinct(
            token_buckets, ragged.sizes_to_bounds(n_tokens - n_rare_keys)
        )
        doc_indices = ragged.owners(bucket_bounds)
        # If a pair's first common token is frequent, so are the rest, which bounds the match's size.
        max_match_sizes = _scale_sizes(n_frequent, 1 + 1 / threshold) - sizes
        frequent = pa.StructArray.from_arrays(
            [bucket_ids, max_match_sizes[doc_indices]], type=_FREQUENT_TYPE
        )
        yield _build_key_batch(
            doc_ids[doc_indices],
            mix64((doc_ids[doc_indices] ^ bucket_ids).view(np.uint64)),
            frequent,
        )


def _build_key_batch(
    doc_ids: np.ndarray, keys: np.ndarray, frequent: pa.Array | None = None
) -> pa.RecordBatch:
    frequent = pa.nulls(len(keys), _FREQUENT_TYPE) if frequent is None else frequent
    return pa.record_batch(
        {"doc_id": doc_ids, "key": keys.view(np.int64), "frequent": frequent}
    )


def _filter_by_size_bounds(members: DataFrame) -> DataFrame:
    """Drop members whose size or `largest_partner` limit rules out every match in their bucket."""
    size = col("n_shingles")
    max_match_size = coalesce("largest_partner", lit(1 << 62))
    bounds = members.groupBy("home").agg(
        F.min(size).alias("least"), F.max(max_match_size).alias("most")
    )
    within_bounds = (max_match_size >= col("least")) & (size <= col("most"))
    weight = (size + DOCUMENT_WEIGHT).alias("weight")
    return (
        salted_join(members, bounds, ["home"])
        .where(within_bounds)
        .select("home", "doc_id", weight)
    )


def _find_tile_merges(
    order: Broadcast, threshold: Fraction, tile: pa.Table
) -> pa.Table:
    """Return an edge from each component in a tile to the lower-id component it merges into, if any."""
    component_ids = tile["component_id"].to_numpy()
    tree = PrefixTree(*order.value.paths(tile["text"].combine_chunks()))
    labels, first_indices = np.unique(component_ids, return_index=True)
    merged = tree.merged_groups(threshold, component_ids)[first_indices]
    return pa.table(
        {"doc_id": labels[labels != merged], "similar_id": merged[labels != merged]}
    )


def _find_tile_pairs(order: Broadcast, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return all similar pairs in a tile with their Jaccard similarity."""
    tokens, bounds = order.value.paths(tile["text"].combine_chunks())
    doc_ids = tile["doc_id"].to_numpy()
    sizes = np.diff(bounds)
    pair_chunks = [(doc_ids[:0], doc_ids[:0], np.zeros(0))]
    for left, right, overlaps in PrefixTree(tokens, bounds).similar_pairs(threshold):
        pair_ids = doc_ids[left], doc_ids[right]
        jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
        pair_chunks.append((np.maximum(*pair_ids), np.minimum(*pair_ids), jaccard))
    return pa.table(
        list(map(np.concatenate, zip(*pair_chunks))),
        ["doc_id", "similar_id", "jaccard"],
    )


def _add_component_ids(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add `component_id` as the root of `doc_id`, falling back to `doc_id` if it has no root."""
    joined = df.join(roots, col("doc_id") == col("node"), "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop(
        "node", "root"
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each `component_id` with its root, if it has one."""
    root_mapping = roots.withColumnRenamed("node", "component_id")
    joined = salted_join(df, root_mapping, ["component_id"], "left")
    return joined.withColumn("component_id", coalesce("root", "component_id")).select(
        df.columns
    )


def _assign_block(n_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "home", lit(seed)), n_blocks)


class JaccardJoin:
    """Self-join matching documents whose shingle sets have Jaccard similarity >= `threshold`.

    Full texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank texts have no shingles and never
    match; rows with a null id never match either. Rows that share an id are treated as one document,
    which can match through any of its texts. The threshold is inclusive. Empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_weight: int = TILE_WEIGHT,
    ) -> None:
        if not 0.5 < threshold <= 1:
            raise ValueError("The threshold must be above 0.5 and at most 1.")
        spark = docs.sparkSession
        texts = select_id_and_text(docs)
        texts_with_id = texts.where(col("doc_id").isNotNull())
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_weight = tile_weight
        summaries = texts.select(
            "doc_id", summarize_shingle_set(shingle_words).alias("set")
        )
        self._sets, order = in_parallel(
            spark,
            lambda: materialize(summaries.select("doc_id", "set.*")),
            lambda: build_shingle_order(texts_with_id, shingle_words),
        )
        self._order = broadcast_object(spark, order)

        valid_sets = self._sets.where(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        distinct_sets = valid_sets.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("original")
        )
        self._copies = (
            salted_join(valid_sets, distinct_sets, ["digest", "n_shingles"])
            .where(col("doc_id") != col("original"))
            .select("doc_id", col("original").alias("similar_id"))
        )
        self._members = materialize(self._neighbourhoods(texts_with_id, distinct_sets))
        self._texts = materialize(
            IdBitmapFilter(self._members, "doc_id").candidates(texts_with_id).distinct()
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the minimum connected id)."""
        blocks = array_distinct(
            array(*[_assign_block(col("n_blocks"), seed) for seed in (0, 1)])
        )
        overlapping_tiles = self._members.withColumn(
            "block", explode(blocks)
        ).withColumns({"other_block": col("block"), "component_id": col("doc_id")})
        roots = connected_components(
            self._copies.union(self._merges(overlapping_tiles))
        )
        result = _add_component_ids(self._sets.drop("digest"), roots)

        multi_block_members = _add_component_ids(
            self._members.where(col("n_blocks") > 1), roots
        )
        remaining_tiles = materialize(
            self._tiles_beyond_the_core(materialize(multi_block_members))
        )
        if remaining_tiles.isEmpty():
            return result
        return _relabel_components(
            materialize(result), connected_components(self._merges(remaining_tiles))
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs as `doc_id`, `similar_id` (the smaller id) and `jaccard`.

        An exact duplicate is paired only with the minimum id of its shingle set, which carries all
        matches to other sets. The output is quadratic in the size of a near-duplicate cluster; use
        `components` to avoid that.
        """
        all_members = self._members.withColumns(
            {
                "component_id": col("doc_id"),
                "in_core": lit(False),
                "core_blocks": lit(0),
            }
        )
        tile_pairs = self._in_tiles(
            self._block_pairs(all_members),
            _find_tile_pairs,
            "doc_id long, similar_id long, jaccard double",
        )
        return (
            tile_pairs.where(col("doc_id") != col("similar_id"))
            .union(self._copies.withColumn("jaccard", lit(1.0)))
            .groupBy("doc_id", "similar_id")
            .agg(F.max("jaccard").alias("jaccard"))
        )

    def _neighbourhoods(self, docs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return `home`, `doc_id`, `weight` and `n_blocks` for each member of each candidate bucket."""
        keys = docs.mapInArrow(
            partial(_generate_prefix_keys, self._order, self._threshold), _KEYS_SCHEMA
        )
        key_window = Window.partitionBy("key")
        has_bucket = isnotnull("frequent")
        # A single shared token is enough to satisfy the required edge count.
        n_shared = F.sum(when(col("by_token"), col("needed")).otherwise(col("count")))
        # The smallest possible match has the fewest spare edges; round down to avoid false negatives.
        min_spare_ratio = float(
            self._threshold * _spare_edge_ratio(self._threshold)
        ) * (1 - 1e-9)
        required_overlaps = distinct_sets.select(
            col("original").alias("doc_id"),
            "n_shingles",
            (floor(col("n_shingles") * min_spare_ratio) + 1).alias("needed"),
        )
        candidates = materialize(
            keys.select(
                "doc_id",
                "frequent.largest_partner",
                (has_bucket | (col("key") % 2 != 0)).alias("is_token"),
                coalesce("frequent.home", F.min("doc_id").over(key_window)).alias(
                    "home"
                ),
                (has_bucket | (count("*").over(key_window) > 1)).alias("is_shared"),
            )
            .where("is_shared")
            .groupBy("doc_id", "home")
            .agg(
                count("*").alias("count"),
                bool_or("is_token").alias("by_token"),
                F.max("largest_partner").alias("largest_partner"),
            )
            .join(required_overlaps, "doc_id")
            .withColumn("n_shared", n_shared.over(Window.partitionBy("doc_id")))
            .where(col("n_shared") >= col("needed"))
            .select("home", "doc_id", "n_shingles", "largest_partner")
        )
        members = materialize(_filter_by_size_bounds(candidates))
        # Deduplicate buckets that have identical members.
        id_hashes = [
            xxhash64("doc_id", lit(seed)).cast("decimal(20)") for seed in (0, 1)
        ]
        weight, size = F.sum("weight"), count("*")
        fits_in_tile = weight <= self._tile_weight
        buckets = (
            members.groupBy("home")
            .agg(
                size.alias("n_members"),
                struct(*map(F.sum, id_hashes)).alias("membership"),
                when(fits_in_tile, 1)
                .otherwise(self._half_tiles(weight, size))
                .alias("n_blocks"),
            )
            .where(col("n_members") > 1)
            .groupBy("membership", "n_blocks")
            .agg(F.min("home").alias("home"))
        )
        return salted_join(members, buckets.drop("membership"), ["home"])

    def _half_tiles(self, weight: Column, size: Column) -> Column:
        """Return the number of half-tile blocks needed for `size` members with total `weight`."""
        return least(ceil(2 * weight / self._tile_weight), size)

    def _tiles_beyond_the_core(self, members: DataFrame) -> DataFrame:
        """Build tiles for all pairs in a bucket except those within its core (largest component)."""
        core = F.max(struct("weight", "component_id", "size"))
        non_core_weight, non_core_size = (
            F.sum(name) - core[name] for name in ("weight", "size")
        )
        unresolved_buckets = (
            members.groupBy("home", "component_id")
            .agg(F.sum("weight").alias("weight"), count("*").alias("size"))
            .groupBy("home")
            .agg(
                core["component_id"].alias("core_id"),
                self._half_tiles(core["weight"], core["size"]).alias("core_blocks"),
                self._half_tiles(non_core_weight, non_core_size).alias("n_blocks"),
            )
            .where(col("n_blocks") > 0)
        )
        unresolved_members = salted_join(
            members.drop("n_blocks"), unresolved_buckets, ["home"]
        )
        in_core = col("component_id") == col("core_id")
        return self._block_pairs(unresolved_members.withColumn("in_core", in_core))

    @staticmethod
    def _block_pairs(members: DataFrame) -> DataFrame:
        """Pair each of the `n_blocks` non-core blocks with the others and with the `core_blocks`."""
        n_non_core = col("n_blocks")
        n_core = col("core_blocks")
        in_core = col("in_core")
        own_block = when(in_core, n_non_core + _assign_block(n_core)).otherwise(
            _assign_block(n_non_core)
        )
        paired_blocks = sequence(
            lit(0), when(in_core, n_non_core).otherwise(n_non_core + n_core) - 1
        )
        # A tile also self-joins each of its blocks, so only single-block buckets need a self-pair.
        return (
            members.select(
                "*", own_block.alias("own"), explode(paired_blocks).alias("met")
            )
            .where((col("own") != col("met")) | (n_non_core + n_core == 1))
            .withColumns(
                {"block": least("own", "met"), "other_block": greatest("own", "met")}
            )
        )

    def _merges(self, tiles: DataFrame) -> DataFrame:
        return self._in_tiles(tiles, _find_tile_merges, "doc_id long, similar_id long")

    def _in_tiles(
        self, tiles: DataFrame, join_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        order, threshold = self._order, self._threshold
        return (
            tiles.select(*_TILE_KEYS, "doc_id", "component_id")
            .join(self._texts, "doc_id")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(lambda tile: join_fn(order, threshold, tile), schema)
        )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the row with the minimum id in each component, preserving all columns.

    Rows with a null id are always kept. Among rows that share an id, the one whose text sorts first
    is kept. Only potential duplicates are shuffled.
    """
    duplicate_ids = materialize(
        components.where(col("doc_id").isNotNull())
        .groupBy("doc_id", (col("doc_id") != col("component_id")).alias("goes"))
        .count()
        .where(col("goes") | (col("count") > 1))
    )
    duplicate_filter = IdBitmapFilter(duplicate_ids, "doc_id")
    retained = duplicate_filter.candidates(docs).join(
        duplicate_ids.where("goes"), "doc_id", "left_anti"
    )
    return duplicate_filter.others(docs).unionByName(
        first_per_key(retained, ["doc_id"], ["text"])
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.85 over four-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir), 4, 0.85).components()
