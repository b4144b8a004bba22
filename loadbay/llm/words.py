"""Vectorised word tokenisation and n-gram hashing."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from loadbay.llm.texts import (
    lengths_to_offsets,
    to_binary_array,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
)

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class ByteClass:
    """A lookup table of the bytes that match a regex character class."""

    def __init__(self, pattern: bytes):
        self._table = bytes(
            bool(re.match(pattern, bytes([value]))) for value in range(256)
        )

    def mask(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), bool)

    def count_in(self, values: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(values)
        return segment_sums(self.mask(data), offsets)


NON_SPACE = ByteClass(rb"[^\x20\x09-\x0D]")


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words of a batch; text i is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, one per vocabulary entry, over the words of each text."""
        return segment_sums(weights[self.codes], self.bounds)

    def distinct(self) -> TokenisedTexts:
        """Deduplicate the words of each text and return them in vocabulary order."""
        keys = sorted_distinct(offsets_to_segment_ids(self.bounds) << 32 | self.codes)
        offsets = np.searchsorted(keys, np.arange(len(self.bounds)) << 32)
        return TokenisedTexts(self.vocabulary, keys & 0xFFFFFFFF, offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that depends only on the word's bytes."""
        entries = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array, word_class: ByteClass = NON_SPACE) -> TokenisedTexts:
    """Tokenise each text into maximal runs of bytes in ``word_class``."""
    data, text_offsets = get_bytes_and_offsets(texts)
    is_word_byte = word_class.mask(data)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = text_offsets[text_offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_data = data[is_word_byte]
    word_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_data)
    )
    words = to_binary_array(word_data, word_offsets).dictionary_encode()
    first_word_indices = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return TokenisedTexts(
        words.dictionary, words.indices.to_numpy(), first_word_indices
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window, or an empty array if ``hashes`` is too short."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for i in range(window_size):
        combined += hashes[i : i + num_windows]
        combined *= _MIX_FIRST
    return mix_hash64(combined)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ values >> 30) * _MIX_FIRST
    values = (values ^ values >> 27) * _MIX_SECOND
    return values ^ values >> 31


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])
