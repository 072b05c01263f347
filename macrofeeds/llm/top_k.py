"""Exact top-k search by inner product, with no-random-access aggregation of sorted lists.

Implements NRA from Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2001).
Candidates are hash-partitioned by id into index shards of bounded size, so duplicate vectors spread
evenly and each is shuffled once. A task builds its shard's sorted lists once per block, streams all
queries through them, and emits only the local top k per query. Each query carries its k-th best
score across blocks as a threshold, so later blocks prune nearly all candidates in the first step.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    transform,
    xxhash64,
    zeroifnull,
)

from macrofeeds.llm import ragged
from macrofeeds.llm.tables import read_corpus_table
from macrofeeds.session import materialize

QUANTIZATION_SCALE = 1024
BLOCK_ROWS = 4096
INDEX_SHARD_COMPONENTS = 1 << 22
# A query's scan stops once at most this many times k candidates remain.
SHORTLIST_SIZE_PER_RESULT = 16
# Fractions of each list to scan before comparing bounds. At 1/2, every entry has been read.
SCAN_DEPTHS = (3 / 8, 7 / 16, 15 / 32, 31 / 64, 1 / 2)

_QUERIES_PER_PASS = 256
_COMPONENTS_PER_STEP = 1 << 16
# Approximate per-pair speedup of a matrix multiplication over scoring pairs individually.
_MATRIX_SPEEDUP = 32
_INT64_INFO = np.iinfo(np.int64)

Pairs = tuple[np.ndarray, np.ndarray]


class SortedLists:
    """A block of vectors indexed as two sorted lists per dimension, ascending and descending.

    All lists are scanned in lockstep, in the same order for every query. The scan therefore runs
    only once, recording the step at which each entry is read.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        order = np.argsort(vectors, axis=0)
        size = len(vectors)
        depth = 0
        self.vectors = vectors
        self._read_in = np.zeros(order.shape, np.int8)
        self._last_read = []
        for step, fraction in enumerate(SCAN_DEPTHS):
            prev_depth = depth
            depth = math.ceil(fraction * size)
            for entries in (
                slice(prev_depth, depth),
                slice(size - depth, size - prev_depth),
            ):
                np.put_along_axis(self._read_in, order[entries], step, axis=0)
            self._last_read.append(
                np.take_along_axis(vectors, order[[depth - 1, -depth]], axis=0)
            )
        self._first_look = self.known(0, np.arange(size))

    def known(self, step: int, rows: np.ndarray) -> np.ndarray:
        """Return the lower and upper bounds on each entry of `rows` after `step`, side by side.

        An unread entry is bounded by the last values read from its dimension's two lists.
        """
        is_read = self._read_in[rows] <= step
        values = self.vectors[rows]
        return np.hstack(
            [np.where(is_read, values, bound) for bound in self._last_read[step]]
        )

    def floors(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a lower bound on each query's k-th best score, based on the first scan step."""
        if len(self.vectors) < k:
            return np.full(len(queries), _INT64_INFO.min)
        lower = self._first_bounds(_compute_bound_weights(queries)[0])
        return np.partition(lower, -k, axis=1)[:, -k].astype(np.int64)

    def contenders(self, queries: np.ndarray, k: int, floors: np.ndarray) -> Pairs:
        """Return (query, row) pairs that include each query's top k scoring at least its floor.

        A pair is pruned once its upper bound falls below that floor or the query's k-th largest
        lower bound, with ties broken in favor of earlier rows. Pruned pairs are not revisited.
        """
        weights = _compute_bound_weights(queries)
        size = len(self.vectors)
        shortlists = []
        is_viable = (
            self._first_bounds(weights[1]) >= floors.astype(queries.dtype)[:, None]
        )
        query_idx, row_idx = np.divmod(np.flatnonzero(is_viable), size)
        for step in range(len(SCAN_DEPTHS)):
            needs_pruning = (
                np.bincount(query_idx)[query_idx] > SHORTLIST_SIZE_PER_RESULT * k
            )
            if not needs_pruning.any():
                break
            shortlists.append((query_idx[~needs_pruning], row_idx[~needs_pruning]))
            query_idx, row_idx = query_idx[needs_pruning], row_idx[needs_pruning]
            row_mask = np.bincount(row_idx) > 0
            bounds, positions = (
                self.known(step, np.flatnonzero(row_mask)),
                row_mask.cumsum() - 1,
            )
            lower, upper = (
                _compute_inner_products(w, bounds, (query_idx, positions[row_idx]))
                for w in weights
            )
            threshold = _kth_largest_per_group(lower * size - row_idx, query_idx, k)
            is_viable = (upper >= floors[query_idx]) & (
                upper * size - row_idx >= threshold
            )
            query_idx, row_idx = query_idx[is_viable], row_idx[is_viable]
        return tuple(map(np.concatenate, zip(*shortlists, (query_idx, row_idx))))

    def _first_bounds(self, weights: np.ndarray) -> np.ndarray:
        return _clip_to_int64(weights @ self._first_look.astype(weights.dtype).T)


def _compute_bound_weights(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights that turn `SortedLists.known` output into lower and upper score bounds."""
    signed_parts = np.maximum(queries, 0), np.minimum(queries, 0)
    return np.hstack(signed_parts), np.hstack(signed_parts[::-1])


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    """Clip scores to the int64 range. Only object arrays of Python ints can exceed it."""
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )


def _compute_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: Pairs
) -> np.ndarray:
    """Compute the inner products of the given pairs of rows, using the dtype of `left`."""
    if (
        len(pairs[0]) * _MATRIX_SPEEDUP > len(left) * len(right)
        and left.dtype != object
    ):
        return (left @ right.astype(left.dtype).T)[pairs]
    n_chunks = len(pairs[0]) * left.shape[1] // _COMPONENTS_PER_STEP + 1
    chunks = np.array_split(np.stack(pairs), n_chunks, axis=1)
    return _clip_to_int64(
        np.concatenate([(left[i] * right[j]).sum(axis=1) for i, j in chunks])
    )


def _kth_largest_per_group(
    values: np.ndarray, groups: np.ndarray, k: int
) -> np.ndarray:
    """Return, for each value, the k-th largest value in its group.

    `groups` must be sorted in ascending order, and each group must have at least k values.
    """
    sizes = np.bincount(groups)
    sizes = sizes[sizes > 0]
    padded = np.full((len(sizes), sizes.max()), values.min(), values.dtype)
    padded[np.arange(sizes.max()) < sizes[:, None]] = values
    return np.repeat(np.partition(padded, -k, axis=1)[:, -k], sizes)


def _select_top_matches(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top k (query, id, score) columns of `matches` and their 1-based ranks."""
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    ranks = np.arange(1, matches.shape[1] + 1) - np.searchsorted(matches[0], matches[0])
    return matches[:, ranks <= k], ranks[ranks <= k]


def _to_padded_matrix(vectors: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors into a matrix, zero-padded to the longest vector and at least `min_width`."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)), np.int64)
    flat_indices = ragged.concat_ranges(np.arange(len(sizes)) * matrix.shape[1], sizes)
    matrix.ravel()[flat_indices] = vectors.flatten().to_numpy()
    return matrix


class IndexShard:
    """Candidates in ascending id order, indexed as blocks of `SortedLists`.

    Float64 arithmetic is exact for typical vectors. Vectors with very large components need Python
    ints, so they go into separate blocks to avoid slowing down the rest.
    """

    def __init__(self, candidates: pa.Table, block_rows: int) -> None:
        ids = candidates["vec_id"].to_numpy()
        vectors = _to_padded_matrix(candidates["vector"].combine_chunks())
        self._width = vectors.shape[1]
        self._largest = math.isqrt((1 << 50) // (max(self._width, 1) * block_rows))
        self.blocks = [
            (ids[block_indices], SortedLists(vectors[block_indices]), dtype)
            for dtype, rows in self._by_kind(vectors)
            for block_indices in np.array_split(rows, math.ceil(len(rows) / block_rows))
        ]

    def search(self, queries: pa.RecordBatch, k: int, skip_own: bool) -> pa.RecordBatch:
        """Return each query's top k candidates in this shard, with their exact scores."""
        query_ids = queries["vec_id"].to_numpy()
        results = []
        matrix = _to_padded_matrix(queries["vector"], self._width)[:, : self._width]
        for dtype, query_rows in self._by_kind(matrix):
            query_idx, ids, scores = self._matches(
                matrix[query_rows], dtype, k + skip_own
            )
            results.append((query_ids[query_rows[query_idx]], ids, scores))
        matches = np.concatenate(results, axis=1)
        if skip_own:
            matches = matches[:, matches[0] != matches[1]]
        columns = np.ascontiguousarray(_select_top_matches(matches, k)[0])
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    def _matches(self, queries: np.ndarray, query_dtype: type, k: int) -> np.ndarray:
        """Return the top k over all blocks for queries of one dtype, identified by row index."""
        top_matches = np.zeros((3, 0), np.int64)
        floors = None
        for ids, sorted_lists, block_dtype in self.blocks:
            cast_queries = queries.astype(np.result_type(query_dtype, block_dtype))
            floors = sorted_lists.floors(cast_queries, k) if floors is None else floors
            query_idx, row_idx = pairs = sorted_lists.contenders(
                cast_queries, k, floors
            )
            scores = _compute_inner_products(
                cast_queries, sorted_lists.vectors, pairs
            ).astype(np.int64)
            matches = np.stack([query_idx, ids[row_idx], scores])[
                :, scores >= floors[query_idx]
            ]
            top_matches, ranks = _select_top_matches(
                np.hstack([top_matches, matches]), k
            )
            floors[top_matches[0, ranks == k]] = top_matches[2, ranks == k]
        return top_matches

    def _by_kind(self, vectors: np.ndarray) -> list[tuple[type, np.ndarray]]:
        is_large = np.abs(vectors, dtype=float).max(axis=1, initial=0) > self._largest
        dtype_groups = (float, np.flatnonzero(~is_large)), (
            object,
            np.flatnonzero(is_large),
        )
        return [(dtype, rows) for dtype, rows in dtype_groups if len(rows)]


def _split_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        turns = batch["turn"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(turns, prepend=-1)), len(turns)]
        ):
            for offset in range(start, end, _QUERIES_PER_PASS):
                yield turns[start], batch[offset : min(offset + _QUERIES_PER_PASS, end)]


def _search_index_shards(
    k: int, skip_own: bool, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each index shard in a partition and run its queries against it.

    Rows are sorted by `turn`, which is 2n for shard n's candidates and 2n + 1 for its queries.
    """
    shard, shard_turn = None, None
    for turn, group in groupby(_split_by_turn(batches), lambda item: item[0]):
        turn_batches = (batch for _, batch in group)
        if turn % 2 == 0:
            shard, shard_turn = (
                IndexShard(pa.Table.from_batches(turn_batches), block_rows),
                turn,
            )
        elif shard_turn == turn - 1:
            yield from (shard.search(queries, k, skip_own) for queries in turn_batches)


def quantize_embeddings(
    embeddings: DataFrame, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Quantize each `vec_id`'s `embedding` to an integer `vector` using floor(scale * x).

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Ids are
    deduplicated by keeping the smallest vector. Components are clipped to the int64 range.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    return (
        embeddings.where(col("vec_id").isNotNull() & is_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(transform(embedding, lambda x: floor(x * scale))).alias("vector"))
    )


def find_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top k inner products as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs must come from `quantize_embeddings`, which handles nulls and duplicates.
    Materialize `candidates` if it is expensive to compute, as it is scanned first to size the
    shards. With `skip_own`, the candidate with the query's own id is excluded.

    Ties are broken by the smaller id. A query matches all candidates if there are fewer than k,
    and the result is empty if either input is. Shorter vectors are treated as zero-padded. Scores
    are clipped to the int64 range.
    """
    n_rows, width = candidates.agg(
        count("*"), zeroifnull(F.max(F.size("vector")))
    ).first()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(n_rows * (width + 1) / INDEX_SHARD_COMPONENTS), parallelism
    )
    candidate_turn = 2 * pmod(xxhash64("vec_id"), lit(n_shards))
    query_turns = explode(sequence(lit(1), lit(2 * n_shards), lit(2)))
    top_k_per_shard = (
        candidates.select("vec_id", "vector", candidate_turn.alias("turn"))
        .union(queries.select("vec_id", "vector", query_turns))
        .repartitionById(n_shards, shiftright("turn", 1).cast("int"))
        .sortWithinPartitions("turn", "vec_id")
        .mapInArrow(
            partial(_search_index_shards, k, skip_own, block_rows),
            "query_id long, vec_id long, score long",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = top_k_per_shard.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each `vec_id` divisible by 100."""
    vectors = materialize(
        quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    )
    return find_top_k(vectors.where(col("vec_id") % 100 == 0), vectors)


# Equivalent brute-force DuckDB query that scores every candidate.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id,
  (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
  vec_id, score
FROM scores QUALIFY rank <= 10
"""
