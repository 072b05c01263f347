"""Represent documents as sets of word shingles under a corpus-wide ordering.

A shingle is identified by a 58-bit hash of its words. The top six bits store the logarithm of its
frequency, so ascending order puts rare shingles first and boilerplate last. The ordering does not
affect which pairs are found; a good one only reduces the number of comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2

from macrofeeds.llm import ragged
from macrofeeds.llm.texts import (
    WHITESPACE_ALPHABET,
    TokenizedTexts,
    mix64,
    apply_text_udf,
    slice_batches,
)
from macrofeeds.session import materialize

HASH_BITS = 58
MIN_FREQUENT_DOCUMENTS = 32
MAX_FREQUENT_SHINGLES = 1 << 21

_SLICES_PER_COUNT = 16
_BITMAP_MASK = np.uint64((1 << 24) - 1)


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as ragged values and bounds."""
    hashes, bounds = TokenizedTexts(texts, WHITESPACE_ALPHABET).shingles(size)
    return ragged.distinct(hashes >> (64 - HASH_BITS), bounds)


def summarize_shingle_set(size: int) -> Column:
    """Return a struct of a text's `n_shingles` and a 128-bit `digest` of its shingle set."""

    def summarize(texts: pa.Array) -> list[tuple[int, bytes]]:
        hashes, bounds = compute_shingle_sets(texts, size)
        return [
            (end - start, blake2b(hashes[start:end], digest_size=16).digest())
            for start, end in pairwise(bounds.tolist())
        ]

    return apply_text_udf(summarize, "struct<n_shingles: long, digest: binary>")


class _SortedHashIndex:
    """Sorted hashes with a bitmap prefilter that skips the binary search for most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._marks = np.zeros(int(_BITMAP_MASK) + 1, bool)
        self._marks[hashes & _BITMAP_MASK] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matching hashes in `queries` and in this index."""
        candidates = np.flatnonzero(
            self._marks[(queries & _BITMAP_MASK).view(np.int64)]
        )
        positions = np.searchsorted(self._hashes, queries[candidates]).clip(
            max=len(self._hashes) - 1
        )
        is_match = self._hashes[positions] == queries[candidates]
        return candidates[is_match], positions[is_match]


@dataclass(frozen=True)
class ShingleOrder:
    """The global shingle ordering. Shingles that are not in `frequent` are treated as rare.

    `levels` holds each frequent shingle's log2 frequency, and `homes` holds its locality key: the
    minimum id hash of the documents that contain it. Shingles from the same passage or group of
    duplicates therefore usually share a key.
    """

    size: int
    frequent: _SortedHashIndex
    levels: np.ndarray
    homes: np.ndarray

    def paths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle tokens in the global order, as ragged values and bounds."""
        tokens, bounds = compute_shingle_sets(texts, self.size)
        token_indices, frequent_indices = self.frequent.find(tokens)
        tokens[token_indices] |= self.levels[frequent_indices] << HASH_BITS
        return ragged.sort_segments(tokens, bounds), bounds

    def homes_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the locality key of each token. All tokens must be frequent."""
        return self.homes[
            self.frequent.find(tokens & np.uint64((1 << HASH_BITS) - 1))[1]
        ]


def is_frequent(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of the path tokens that represent frequent shingles."""
    return tokens >> HASH_BITS > 0


def _find_repeated_shingles(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield shingles found in multiple documents within a chunk of a few thousand adjacent rows."""
    for slices in batched(slice_batches(batches), _SLICES_PER_COUNT):
        shingle_sets = [compute_shingle_sets(batch["text"], size) for batch in slices]
        hashes = np.concatenate([hashes for hashes, _ in shingle_sets])
        bounds = ragged.sizes_to_bounds(
            np.concatenate([np.diff(bounds) for _, bounds in shingle_sets])
        )
        doc_ids = np.concatenate([batch["doc_id"].to_numpy() for batch in slices])
        sorted_hashes = np.sort(hashes)
        repeated, repeat_counts = np.unique(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]],
            return_counts=True,
        )
        hash_indices, repeated_indices = _SortedHashIndex(repeated).find(hashes)
        doc_id_hashes = mix64(doc_ids.view(np.uint64))[
            np.searchsorted(bounds, hash_indices, "right") - 1
        ]
        locality_keys = np.full(len(repeated), np.iinfo(np.int64).max)
        np.minimum.at(locality_keys, repeated_indices, doc_id_hashes.view(np.int64))
        yield pa.record_batch(
            {
                "hash": repeated.view(np.int64),
                "n": repeat_counts + 1,
                "home": locality_keys,
            }
        )


def _select_most_frequent(shingles: DataFrame) -> DataFrame:
    """The highest levels that fit `MAX_FREQUENT_SHINGLES`, and a share of the next by hash.

    A histogram finds that cut, so the shingles below it never meet in one task.
    """
    capacity = MAX_FREQUENT_SHINGLES
    for level, count in sorted(
        shingles.groupBy("level").count().collect(), reverse=True
    ):
        if count > capacity:
            is_sampled = col("hash") < (capacity << HASH_BITS) // count
            selected = shingles.where(col("level") + is_sampled.cast("int") > level)
            return selected.orderBy(desc("level"), "hash").limit(MAX_FREQUENT_SHINGLES)
        capacity -= count
    return shingles


def build_shingle_order(docs: DataFrame, size: int) -> ShingleOrder:
    """Count shingles over all documents, and keep at most `MAX_FREQUENT_SHINGLES` frequent ones.

    A shingle that stands alone among its neighbours is never shuffled, which spares most of them.
    """
    frequent = materialize(
        docs.mapInArrow(
            partial(_find_repeated_shingles, size), "hash long, n long, home long"
        )
        .groupBy("hash")
        .agg(F.sum("n").alias("n"), F.min("home").alias("home"))
        .where(col("n") >= MIN_FREQUENT_DOCUMENTS)
        .select("hash", floor(log2("n")).alias("level"), "home")
    )
    table = _select_most_frequent(frequent).toArrow().sort_by("hash")
    hashes, levels, locality_keys = (column.to_numpy() for column in table.columns)
    return ShingleOrder(
        size,
        _SortedHashIndex(hashes.view(np.uint64)),
        levels.view(np.uint64),
        locality_keys,
    )
