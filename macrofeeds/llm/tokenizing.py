"""Encode text with a `tokenizers` file, caching token ids so each distinct word is encoded once."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from macrofeeds.llm import ragged
from macrofeeds.llm.texts import SPACE, from_utf8_buffers, to_utf8_buffers

ID_DTYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 2 << 20
MAX_REMEMBERED_WORDS = 640_000
MAX_CACHED_WORD_LENGTH = 40

_ID_LIST_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_PUNCTUATION = "!#$%&)*,.:;?"
_PROBE_TEXT = (
    "It's 12 345, or  so:\n\n a é\u00a0 b \u0301c . ! x\t y.\nZ\nz.z"
    + "a".join(_PUNCTUATION)
)

_OTHER, _LETTER, _MARK = range(3)
_BYTE_CLASSES = bytes(
    (
        _LETTER
        if bytes([code]).isalpha()
        else _MARK if chr(code) in _PUNCTUATION else _OTHER
    )
    for code in range(256)
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def _find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus the byte offsets where common pre-tokenizers split.

    They split before a space or between a newline and an ASCII letter, unless whitespace precedes
    the space or newline, and between an ASCII letter and a punctuation mark.
    """
    follows_non_space = np.zeros(len(data), bool)
    follows_non_space[1:] = data[:-1] > SPACE
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1-E3.
    follows_non_space[2:] &= data[:-2] != 0xC2
    follows_non_space[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = follows_non_space & (data == SPACE)
    is_boundary[1:-1] |= (follows_non_space & (data == ord("\n")))[:-1] & (
        classes[1:] == _LETTER
    )
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Check on a probe text that the tokenizer splits at our word boundaries.

    If it does, words can be encoded independently.
    """

    def split_words(text: str) -> list[str]:
        data, bounds = to_utf8_buffers(pa.array([text]))
        return from_utf8_buffers(data, _find_word_boundaries(data, bounds)).to_pylist()

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or len(split_words(token.content)) > 1
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        and pre_tokenize(_PROBE_TEXT)
        == [piece for word in split_words(_PROBE_TEXT) for piece in pre_tokenize(word)]
    )


class Encoder:
    """Encodes texts like `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id`.

    Broadcast the encoder: it is only as large as the vocabulary, executors need no copy of the
    tokenizer file, and each Python worker keeps its word cache across tasks. Falls back to encoding
    whole texts if the tokenizer merges across word boundaries.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(self._tokenizer)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _ID_LIST_TYPE)
        self.end_id = end_id
        self.max_id = max(end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their per-text offsets."""
        data, bounds = to_utf8_buffers(texts)
        word_bounds = (
            _find_word_boundaries(data, bounds) if self._by_word else np.unique(bounds)
        )
        words = from_utf8_buffers(data, word_bounds).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.values.to_numpy().astype(ID_DTYPE, copy=False)
        id_bounds = encoded.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]
        return np.insert(ids, id_bounds[1:], self.end_id), id_bounds + np.arange(
            len(bounds)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each of the distinct `words`, tokenizing only cache misses."""
        # Look up the cache in `words`, not the reverse, so the hash table covers the smaller side.
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenized(new_words)
        encoded = pa.concat_arrays([self._ids.filter(positions.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return encoded.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenized(self, words: pa.Array) -> pa.ListArray:
        # Spark gives each task one core, so the library's thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _remember(self, words: pa.Array, ids: pa.ListArray) -> None:
        """Cache short words and their ids in flat arrays, which use far less memory than a dict."""
        if len(self._words) > MAX_REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained = slice(MAX_REMEMBERED_WORDS * 3 // 4)
            self._words, self._ids = self._words[retained], self._ids[retained]
        is_cacheable = pc.less_equal(pc.utf8_length(words), MAX_CACHED_WORD_LENGTH)
        self._words = pa.concat_arrays([self._words, words.filter(is_cacheable)])
        self._ids = pa.concat_arrays([self._ids, ids.filter(is_cacheable)])
        # Arrow's memory pool would retain the replaced arrays, and workers are reused across tasks.
        pa.default_memory_pool().release_unused()
