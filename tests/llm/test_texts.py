"""Test vectorized word splitting and shingling against pure Python implementations."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from macrofeeds.llm.texts import (
    ALPHANUMERIC_ALPHABET,
    WHITESPACE_ALPHABET,
    TokenizedTexts,
    slice_batches,
)
from tests.llm.support import plain_words, spaced_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\x0b",
    "\0",
    "_",
    "9",
    "é",
    "É",
    "😀",
    "abcdefgh",
    "\x7f",
]
TEXT = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXTS = st.lists(TEXT, min_size=1, max_size=6)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_words_match_reference_and_hash_consistently(texts):
    for alphabet, split in (
        (WHITESPACE_ALPHABET, spaced_words),
        (ALPHANUMERIC_ALPHABET, plain_words),
    ):
        tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], alphabet)
        words = tokenized.strings.to_pylist()
        assert [words[a:b] for a, b in pairwise(tokenized.bounds)] == list(
            map(split, texts)
        )
        assert (
            len(set(words))
            == len(set(tokenized.hashes))
            == len(set(zip(words, tokenized.hashes)))
        )


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_consistent_and_collision_free(texts, size):
    expected = [
        tuple(words[start : start + size])
        for words in map(spaced_words, texts)
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes, _ = TokenizedTexts(pa.array(texts), WHITESPACE_ALPHABET).shingles(size)
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_slice_batches_never_splits_a_text():
    texts = ["a" * size for size in (4, 4, 4, 0, 50, 1, 0)]
    batches = [
        pa.record_batch({"text": pa.array(part, pa.string())}) for part in (texts, [])
    ]
    slices = [
        batch["text"].to_pylist() for batch in slice_batches(batches, max_bytes=10)
    ]
    assert slices == [texts[:3], texts[3:5], texts[5:]]
