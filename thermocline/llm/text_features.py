"""Text quality features that separate prose from noise, independent of language and topic."""

import numpy as np
import pyarrow as pa

from thermocline.llm import ragged
from thermocline.llm.words import Words, between, hash_ngrams

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "wordless_tokens",
    "decorated_words",
    "stutter",
    "commonest_word",
    "repeated_phrases",
)

# Punctuation common in prose; any other non-alphanumeric ASCII character in a word is a symbol.
_PROSE_PUNCTUATION = b".,'-"

_PHRASE_WORDS = 3


def measure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``FEATURES`` per text, as ratios in [0, 1], and a mask of texts with words."""
    words = Words.of(texts)
    data = words.data
    word_hashes = words.names()
    row_indices = ragged.get_parent_indices(words.counts)
    is_upper = between(data, "A", "Z")
    is_digit = between(data, "0", "9")
    is_letter = is_upper | between(data, "a", "z") | (data >= 0x80)
    is_symbol = words.inside & ~is_letter & ~is_digit
    for punctuation in _PROSE_PUNCTUATION:
        is_symbol &= data != punctuation

    is_non_word = (
        ~(is_letter | is_digit)[words.starts] & ~(is_letter | is_digit)[words.ends - 1]
    )
    repeats_previous = np.ones(len(word_hashes), bool)
    repeats_previous[ragged.find_run_offsets(word_hashes, row_indices)[:-1]] = False
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *_count_hashes_per_row(word_hashes, row_indices))
    starts, ngram_counts = words.windows(_PHRASE_WORDS)
    distinct_ngram_rows, _ = _count_hashes_per_row(
        hash_ngrams(word_hashes, _PHRASE_WORDS)[starts], row_indices[starts]
    )

    byte_level_counts = [
        np.diff(np.searchsorted(np.flatnonzero(mask), words.text_bounds))
        for mask in (is_upper, is_digit, is_symbol)
    ]
    word_level_counts = [
        ragged.sum_segments(is_non_word, words.bounds),
        ragged.sum_segments(is_symbol[words.ends - 1] & ~is_non_word, words.bounds),
        ragged.sum_segments(repeats_previous, words.bounds),
        np.maximum(top_word_counts - 1, 0),
        ngram_counts - np.bincount(distinct_ngram_rows, minlength=len(texts)),
    ]
    non_space_bytes = ragged.sum_segments(words.ends - words.starts, words.bounds)
    ratios = np.vstack(
        [
            byte_level_counts / np.maximum(non_space_bytes, 1),
            word_level_counts / np.maximum(words.counts, 1),
        ]
    )
    return ratios.T, words.counts > 0


def _count_hashes_per_row(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    keys = np.sort(row_indices << 44 | (hashes >> 20).view(np.int64))
    run_offsets = ragged.find_run_offsets(keys)
    return keys[run_offsets[:-1]] >> 44, np.diff(run_offsets)
