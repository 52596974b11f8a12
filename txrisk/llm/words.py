"""Vectorised word splitting and 64-bit hashing, without creating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from txrisk.llm.arrays import from_binary_array, splitmix64

_WHITESPACE = b"\t\n\v\f\r"
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_SEPARATORS = _WHITESPACE + string.punctuation.encode()

# Byte translation tables for normalising text. Bytes mapped to a space separate words; only A-Z are lower-cased.
PRESERVE_CASE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWER_CASE = bytes.maketrans(_UPPER + _WHITESPACE, _LOWER + b" " * len(_WHITESPACE))
WITHOUT_PUNCTUATION = bytes.maketrans(
    _UPPER + _SEPARATORS, _LOWER + b" " * len(_SEPARATORS)
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64


class WordOffsets(NamedTuple):
    """Byte offsets of the words in ``data``. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash every word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = self.ends - self.starts
        lengths = lengths if prefix_bytes is None else np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        first_block = uint64_view[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_block ^ (lengths.view(np.uint64) * _HASH_MULTIPLIER))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_block = (
                uint64_view[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ next_block)
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] :][: lengths[i]]
            )
        return hashes


def split_words(
    texts: pa.Array, translation_table: bytes = PRESERVE_CASE
) -> WordOffsets:
    """Split UTF-8 texts on ASCII whitespace. Null texts have no words. Byte offsets are relative to the first text."""
    raw_bytes, text_offsets = from_binary_array(texts.fill_null(""), np.uint8)
    data = np.frombuffer(
        (raw_bytes.tobytes() + b" " * 8).translate(translation_table), np.uint8
    )
    in_word = data != ord(" ")
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:]])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return WordOffsets(data, starts, ends, np.searchsorted(starts, text_offsets))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the word n-gram starting at each position. Callers must skip n-grams that run past the end of a text."""
    ngrams = hashes.copy()
    for offset in range(1, n):
        ngrams *= _HASH_MULTIPLIER
        ngrams[:-offset] += hashes[offset:]
    return splitmix64(ngrams)
