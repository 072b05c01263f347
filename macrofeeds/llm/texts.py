"""Executor-side helpers for text columns: size-bounded slicing and NumPy word tokenization."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from macrofeeds.llm import ragged

SLICE_BYTES = 1 << 20
SPACE = ord(" ")

# SplitMix64 constants: the odd increment and the two finalizer multipliers.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def build_alphabet(
    separators: str, replacements: Mapping[str, str] | None = None
) -> bytes:
    """Build a byte translation table for normalizing text.

    The table lowercases A-Z, maps ASCII `separators` to spaces, and applies `replacements`.
    """
    table = bytearray(bytes(range(256)).lower())
    for old, new in {**dict.fromkeys(separators, " "), **(replacements or {})}.items():
        table[ord(old)] = ord(new)
    return bytes(table)


NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
ALPHANUMERIC_ALPHABET = build_alphabet(NOT_ALPHANUMERIC)
WHITESPACE_ALPHABET = build_alphabet(string.whitespace)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the operator input columns: `doc_id` as a long and the sanitized `text`."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def _slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return row slices of at most `max_bytes` plus one text each. Texts are never split."""
    slice_ids = (
        ragged.sizes_to_bounds(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    )
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(*row_range) for row_range in pairwise(boundaries))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `text` to bound the size of arrays derived from it."""
    return (
        batch[rows] for batch in batches for rows in _slices(batch["text"], max_bytes)
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `func` to slices of sanitized text as an Arrow UDF with the DDL type `return_type`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in _slices(texts, SLICE_BYTES):
                yield pa.array(func(texts[rows]), arrow_type)

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(sanitize_text(text))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes (zero-copy) and offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_utf8_buffers(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from the UTF-8 bytes in `data` and the offsets in `bounds`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def byte_histograms(texts: pa.Array) -> np.ndarray:
    """Return a matrix of byte counts with one row per text and one column per byte value."""
    data, bounds = to_utf8_buffers(texts)
    rows = [
        np.bincount(data[start:end], minlength=256)
        for start, end in pairwise(bounds.tolist())
    ]
    return np.array(rows).reshape(-1, 256)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all inputs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of `size` consecutive hashes into one hash."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


class TokenizedTexts:
    """A batch of texts split into words using a translation table from `build_alphabet`.

    `source` holds the bytes of all texts, each followed by a space. `starts` and `lengths` locate
    each word in it. The words of text i have indices from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array, table: bytes) -> None:
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self.source, self.source_bounds = to_utf8_buffers(terminated)
        # Pad the buffer so that an 8-byte load from any word start stays in bounds.
        self._folded = np.frombuffer(
            self.source.tobytes().translate(table) + b" " * 8, np.uint8
        )
        self._inside = self._folded != SPACE
        edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self.starts, self.source_bounds)
        self.sizes = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return ragged.owners(self.bounds)

    @cached_property
    def strings(self) -> pa.Array:
        """The words as strings, normalized by the translation table."""
        return from_utf8_buffers(
            self._folded[self._inside], ragged.sizes_to_bounds(self.lengths)
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each normalized word, covering all of its bytes."""
        uint64_view = np.ndarray(len(self.source), "<u8", self._folded, strides=(1,))

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            block = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(block + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_blocks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        idx = np.repeat(long_words, n_extra_blocks)
        offset = 8 * ragged.concat_ranges(np.ones_like(long_words), n_extra_blocks)
        np.add.at(
            hashes,
            idx,
            hash_blocks(self.starts[idx] + offset, self.lengths[idx] - offset),
        )
        return hashes

    def among(self, vocabulary: Iterable[str]) -> np.ndarray:
        """Return a boolean mask of the words that are in `vocabulary`."""
        return is_in_vocabulary(self.strings, vocabulary)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return ragged.segment_counts(mask, self.bounds)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all `size`-word shingles and their per-text offsets.

        A text with at least one word but fewer than `size` produces a single shingle.
        """
        pad_width = size - 1
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], pad_width), 0)
        n_shingles = np.maximum(self.sizes - pad_width, self.sizes > 0)
        starts = self.bounds[:-1] + pad_width * np.arange(len(n_shingles))
        return window_hashes(padded, size)[
            ragged.concat_ranges(starts, n_shingles)
        ], ragged.sizes_to_bounds(n_shingles)


def is_in_vocabulary(strings: pa.Array, vocabulary: Iterable[str]) -> np.ndarray:
    """Return a boolean mask of the strings that are in `vocabulary`."""
    mask = pc.is_in(strings, pa.array(list(vocabulary), strings.type))
    return mask.to_numpy(zero_copy_only=False)
