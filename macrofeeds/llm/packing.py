"""Hierarchical packing of documents into training sequences of several context sizes.

Each task tokenizes its documents and packs them in pools of bounded size, so neither texts nor
token ids are shuffled. Within a pool, tiers are processed in descending order of context size:

1. Documents too long for the next smaller size are routed to this tier, split into full windows if
   necessary, and bin-packed using best-fit decreasing.
2. Unused capacity is filled with whole documents from shorter tiers, and any remainder with a
   prefix of the shortest one.
3. The tier's sequences are grouped into steps whose ranks get equal token counts and similar
   attention cost.

The last step of each tier in a pool is rarely full. `repack_partial_steps` regroups these partial
steps across all pools.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    crc32,
    floor,
    least,
    lit,
    xxhash64,
)

from macrofeeds.llm import ragged
from macrofeeds.llm.tables import read_documents
from macrofeeds.llm.texts import select_id_and_text, slice_batches
from macrofeeds.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    ID_DTYPE,
    Encoder,
    resolve_tokenizer_path,
)
from macrofeeds.operators.keyed import IdBitmapFilter
from macrofeeds.operators.sequences import SlicedWindow, sum_before
from macrofeeds.session import broadcast_object, materialize

TOKENIZER_FILENAME = "byte_bpe_50k.json"
PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, context long, step_id long, rank long"
)
_PIECES_PER_BATCH = 1024
_IDS_PER_PARTITION = 1 << 36
_FIRST_GATHERED_STEP = 1 << 62
_get_length = attrgetter("length")


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: context sizes, number of data-parallel ranks, and tokens per pool."""

    contexts: Sequence[int] = (2048, 512, 128)
    ranks: int = 8
    pool_tokens: int = 1 << 22

    def __post_init__(self) -> None:
        if not self.contexts or any(
            size < 1 or size.bit_count() != 1 for size in self.contexts
        ):
            raise ValueError("Context sizes must be powers of two.")

    def tiers(self) -> list[int]:
        """Return context sizes in descending order, then smaller powers of two for leftover tokens."""
        min_context = min(self.contexts)
        remainder_sizes = [
            min_context >> shift for shift in range(1, min_context.bit_length())
        ]
        return sorted({*self.contexts, *remainder_sizes}, reverse=True)


class Piece(NamedTuple):
    """A span of `length` tokens at offset `start` in the document at pool index `document`."""

    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        remainder = Piece(self.length - length, self.document, self.start + length)
        return Piece(length, self.document, self.start), remainder


def _route(
    pieces: list[Piece], context: int, next_context: int
) -> tuple[list[Piece], list[Piece]]:
    """Split pieces to fit `context`, and return those for this tier and those for shorter tiers."""
    chunks = []
    for piece in pieces:
        while piece.length > context:
            window, piece = piece.cut(context)
            chunks.append(window)
        chunks.append(piece)
    chunks.sort()
    split_index = bisect_right(chunks, next_context, key=_get_length)
    return chunks[split_index:], chunks[:split_index]


def _pack_best_fit(sorted_pieces: list[Piece], context: int) -> list[list[Piece]]:
    """Bin-pack pieces using best-fit decreasing. The input must be sorted by ascending length."""
    sequences: list[list[Piece]] = []
    open_bins: list[tuple[int, int]] = []
    for piece in reversed(sorted_pieces):
        best_fit_index = bisect_left(open_bins, (piece.length, 0))
        if best_fit_index < len(open_bins):
            capacity, sequence_index = open_bins.pop(best_fit_index)
        else:
            capacity, sequence_index = context, len(sequences)
            sequences.append([])
        sequences[sequence_index].append(piece)
        if capacity > piece.length:
            insort(open_bins, (capacity - piece.length, sequence_index))
    return sequences


def _fill_sequences(
    sequences: list[list[Piece]], pending: list[Piece], context: int
) -> list[list[Piece]]:
    """Fill each sequence to `context` tokens from `pending`, which is mutated and stays sorted.

    When `pending` is exhausted, it is refilled by unpacking the least full sequence. If the last
    sequence cannot be filled, its pieces are returned to `pending`.
    """
    sequences = sorted(sequences, key=lambda pieces: -sum(map(_get_length, pieces)))
    n_filled = 0
    while n_filled < len(sequences):
        sequence = sequences[n_filled]
        capacity = context - sum(map(_get_length, sequence))
        while capacity and n_filled < len(sequences):
            if not pending:
                pending.extend(sorted(sequences.pop()))
                continue
            if n_fitting := bisect_right(pending, capacity, key=_get_length):
                piece = pending.pop(n_fitting - 1)
            else:
                piece, pending[0] = pending[0].cut(capacity)
            sequence.append(piece)
            capacity -= piece.length
        n_filled += 1
    return sequences


def attention_cost(sequence: list[Piece]) -> int:
    """Return the cost of self-attention within each piece, as the sum of squared piece lengths."""
    return sum(piece.length**2 for piece in sequence)


def plan_steps(
    lengths: Sequence[int], layout: PackingConfig
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Pack documents of the given lengths and yield each step as a list of (rank, sequence) pairs.

    All sequences in a step have the same size, and in a full step each rank's sequences add up to
    the longest context. Sequences are sorted by attention cost and assigned to ranks in snake order.
    """
    pending = [Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    tiers = layout.tiers()
    rank_order = [*range(layout.ranks), *reversed(range(layout.ranks))]
    for context, next_context in zip(tiers, [*tiers[1:], 0]):
        tier_pieces, pending = _route(pending, context, next_context)
        sequences = _pack_best_fit(tier_pieces, context)
        if context <= min(layout.contexts):
            # There is no smaller configured context, so create as many sequences as can be filled.
            n_fillable = sum(map(_get_length, tier_pieces + pending)) // context
            sequences += [[] for _ in range(n_fillable - len(sequences))]
        filled = sorted(
            _fill_sequences(sequences, pending, context),
            key=attention_cost,
            reverse=True,
        )
        for step in batched(filled, layout.ranks * tiers[0] // context):
            yield [
                (rank_order[i % len(rank_order)], sequence)
                for i, sequence in enumerate(step)
            ]


def _iter_token_pools(
    encoder: Encoder, batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Iterate over pools of consecutive documents as (doc ids, token ids, token counts)."""

    def encode_slices() -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        n_tokens = 0
        while n_tokens < pool_tokens and (batch := next(slices, None)) is not None:
            token_ids, bounds = encoder.encode(batch["text"])
            n_tokens += len(token_ids)
            yield batch["doc_id"], token_ids.astype(
                np.min_scalar_type(encoder.max_id)
            ), np.diff(bounds)

    def read_next_pool() -> tuple[pa.Array, np.ndarray, np.ndarray] | None:
        if not (encoded_slices := list(encode_slices())):
            return None
        doc_ids, token_ids, lengths = zip(*encoded_slices)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    slices = slice_batches(batches, ENCODING_SLICE_BYTES)
    # Unlike a generator, this does not keep a pool's slices in memory while the pool is being packed.
    return iter(read_next_pool, None)


def _pack_partition(
    encoder: Broadcast, layout: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sequence_id = step_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
    for doc_ids, token_ids, lengths in _iter_token_pools(
        encoder.value, batches, layout.pool_tokens
    ):
        piece_rows = []
        for step in plan_steps(lengths.tolist(), layout):
            for rank, sequence in step:
                offset = 0
                context = sum(map(_get_length, sequence))
                for piece in sequence:
                    piece_rows.append(
                        (*piece, sequence_id, offset, context, step_id, rank)
                    )
                    offset += piece.length
                sequence_id += 1
            step_id += 1
        doc_offsets = ragged.sizes_to_bounds(lengths)
        for rows in batched(piece_rows, _PIECES_PER_BATCH):
            length, doc_index, start, *placement = np.array(rows).T.copy()
            piece_tokens = token_ids[
                ragged.concat_ranges(doc_offsets[doc_index] + start, length)
            ].astype(ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "start": start,
                    "length": length,
                    "ids": ragged.to_binary(
                        piece_tokens, ragged.sizes_to_bounds(length)
                    ),
                    "doc_tokens": lengths[doc_index],
                    **dict(
                        zip(
                            ("sequence_id", "offset", "context", "step_id", "rank"),
                            placement,
                        )
                    ),
                }
            )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and assign every token to exactly one piece.

    Each output row is a piece holding the token `ids` (little-endian uint32) that begin at `start`
    in a document of `doc_tokens` tokens. It is placed at `offset` in sequence `sequence_id`, which
    has `context` tokens and is assigned to `rank` in `step_id`. Every sequence is full: a pool's
    leftover tokens go into sequences whose sizes are decreasing powers of two. Sequence and step
    ids are unique but not consecutive.

    Each input row is packed as a separate document, even if its id is null or duplicated. A null or
    empty text encodes to just `end_id`, and empty input yields no pieces. Rows are sorted by id
    within each partition, which breaks ties in length and makes task retries deterministic.
    """
    encoder = broadcast_object(docs.sparkSession, Encoder(tokenizer_path, end_id))
    sorted_docs = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        partial(_pack_partition, encoder, layout), PIECES_SCHEMA
    )


def repack_partial_steps(
    pieces: DataFrame, layout: PackingConfig = PackingConfig()
) -> DataFrame:
    """Regroup partial steps across all pools, leaving at most one per context size.

    `pieces` is read several times, so it should be materialized. Only pieces in partial steps are
    reassigned.
    """
    step_tokens = layout.ranks * max(layout.contexts)
    context = col("context")
    step_sizes = pieces.groupBy("step_id").agg(F.sum("length").alias("n_tokens"))
    partial_steps = materialize(step_sizes.where(col("n_tokens") < step_tokens))
    step_filter = IdBitmapFilter(partial_steps, xxhash64("step_id"))
    sequences = materialize(
        step_filter.candidates(pieces)
        .join(partial_steps, "step_id", "left_semi")
        .groupBy("sequence_id", context)
        .agg((-F.sum(col("length") * col("length"))).alias("ease"))
    )
    cost_window = SlicedWindow(["context"], ["ease", "sequence_id"])
    sequences_per_step = floor(step_tokens / context)
    snake_index = col("place") % sequences_per_step % (2 * layout.ranks)
    tier_base = (
        bit_count(context - 1).cast("long") * _IDS_PER_PARTITION + _FIRST_GATHERED_STEP
    )
    assignments = cost_window.scan(
        cost_window.cut_by_size(sequences), place=sum_before(lit(1))
    ).select(
        "sequence_id",
        (tier_base + floor(col("place") / sequences_per_step)).alias("new_step_id"),
        least(snake_index, 2 * layout.ranks - 1 - snake_index).alias("new_rank"),
    )
    reassigned = step_filter.candidates(pieces).join(assignments, "sequence_id", "left")
    placement = {name: coalesce(f"new_{name}", name) for name in ("step_id", "rank")}
    return step_filter.others(pieces).union(
        reassigned.withColumns(placement).select(*pieces.columns)
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the byte-level BPE tokenizer and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        *[checksum if name == "ids" else name for name in pieces.columns], "ids"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens and return one row per piece."""
    pieces = pack_with_checksums(read_documents(spark, data_dir), tokenizer_dir)
    return repack_partial_steps(materialize(pieces.drop("ids")))
