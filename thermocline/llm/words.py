"""Vectorized word splitting and 64-bit hashing of words and n-grams.

Hashes depend only on content, so they are consistent across tasks without a shared dictionary.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from thermocline.llm import ragged

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray, salt: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair."""
    left = left.astype(np.uint64, copy=False)
    right = right.astype(np.uint64, copy=False)
    return mix64(left * _GOLDEN_RATIO_64 + right + np.uint64(salt))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position, using prefix doubling."""
    span = 1
    while span < length:
        step = min(span, length - span)
        span += step
        hashes = hash_pairs(hashes[:-step], hashes[step:], span)
    return hashes


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def not_space(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, ASCII digits and all non-ASCII bytes."""
    return between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, as byte ranges. ``bounds`` holds the per-text word offsets."""

    data: np.ndarray
    text_bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: ragged.ArrowColumn,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
    ) -> "Words":
        """Split texts into maximal runs of bytes matching ``is_word_byte``. Nulls have no words."""
        data, text_offsets = ragged.to_utf8_buffer(texts)
        word_mask = is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            word_mask,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        offsets = ragged.counts_to_offsets(self.ends - self.starts)
        return ragged.to_string_array(self.data[self.inside], offsets, binary=True)

    def names(self) -> np.ndarray:
        """Hash all bytes of every word, eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            excess_bits = 8 * np.maximum(starts + 8 - ends, 0)
            return mix64(uint64_view[starts] << excess_bits.view(np.uint64))

        lengths = self.ends - self.starts
        hashes = hash_pairs(lengths, hash_chunks(self.starts, self.ends))
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * ragged.concat_ranges(1, tail_counts)
        tail_hashes = hash_pairs(
            -offsets,
            hash_chunks(self.starts[word_indices] + offsets, self.ends[word_indices]),
        )
        hashes[long_words] += ragged.sum_segments(
            tail_hashes, ragged.counts_to_offsets(tail_counts), np.uint64
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``length``-word window within a text, and the count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return ragged.concat_ranges(self.bounds[:-1], counts), counts
