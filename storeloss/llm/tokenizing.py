"""Text tokenization with a ``tokenizers`` definition, caching the ids of each distinct word."""

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from storeloss.llm import arrays

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 32 << 20
_WORDS_PER_CALL = 2048

# Possible second-to-last UTF-8 bytes of a non-ASCII whitespace character.
_MAYBE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer never merges across the start of a whitespace run, so texts are split
    there and the token ids of the resulting words are looked up in a size-limited cache. Other
    tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed bytes. Texts must not be null."""
        if not self._by_word:
            encodings = (
                self._tokenizer.encode(t.as_py(), add_special_tokens=False)
                for t in texts
            )
            packed = [
                np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
            return pa.array(packed, pa.large_binary())
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = arrays.unflatten_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = arrays.flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return arrays.unflatten_bytes(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Hashing the input words and probing with the cached words is cheaper than the reverse.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        if ids.nbytes + self._words.nbytes + misses.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        sizes = (
            np.bincount(encoding.word_ids, minlength=len(words))
            * TOKEN_ID_DTYPE.itemsize
        )
        return arrays.unflatten_bytes(
            np.array(encoding.ids, TOKEN_ID_DTYPE), arrays.counts_to_offsets(sizes)
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the process-wide encoder, whose word cache is shared by all tasks in the process."""
    return TextEncoder(definition)


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(
            token["content"].split() == [token["content"]] and not token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of spaces/newlines known not to follow whitespace."""
    separators = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[separators - 1]
    second_prev_byte = data[separators - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_MAYBE_MULTIBYTE_SPACE[second_prev_byte]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
