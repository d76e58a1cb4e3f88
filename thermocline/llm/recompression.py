"""Recompression: iteratively replace runs and pairs of symbols with new symbols.

The method is from Jez, "Recompression: a simple and powerful technique for word equations" (2016).
A new symbol is identified by a hash of its parts, which also determines whether it can be the left
or right half of a pair. Every task therefore builds the same grammar without a dictionary join.

How a word is compressed depends only on nearby words. Each symbol records this context range, and
is *interior* to any span of text that fully contains it. Identical spans have the same interior
symbols at every level, regardless of their position.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from thermocline.llm import ragged
from thermocline.llm.words import mix64, hash_pairs

# Rounds continue while the mean context size stays below this fraction of the window. Higher-level
# symbols would each be interior to too few windows.
_CONTEXT_FRACTION = 0.65

# Anchors depend only on their own window, so long texts can be recompressed in batches.
_WORD_BATCH_SIZE = 1 << 15

# An arbitrary odd base for polynomial hashing modulo 2**64.
_HASH_BASE = 0xD1342543DE82EF95


class Level(NamedTuple):
    """A sequence of symbol hashes (``names``), each determined by the words in ``[low, high)``."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


class RangeHasher:
    """Computes the polynomial hash of any range of words in constant time."""

    def __init__(self, words: np.ndarray):
        size = len(words) + 1
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._prefixes = np.zeros(size, np.uint64)
        np.cumsum(words * powers[:-1], out=self._prefixes[1:])

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._prefixes[stops] - self._prefixes[starts]) * self._inverses[starts]


def estimate_rounds(window_size: int) -> int:
    """Estimate the number of recompression rounds for a window size.

    On average, a round widens the context by three symbols and makes symbols a third longer.
    """
    num_rounds, context_size, symbol_len = 0, 1.0, 1.0
    while context_size + 3 * symbol_len <= _CONTEXT_FRACTION * window_size:
        num_rounds = num_rounds + 1
        context_size = context_size + 3 * symbol_len
        symbol_len = symbol_len * 4 / 3
    return num_rounds


def recompress(words: np.ndarray, num_rounds: int) -> list[Level]:
    """Return the word level, then the run-compressed and pair-compressed levels of each round."""
    positions = np.arange(len(words))
    levels = [Level(words, positions, positions + 1)]
    for round_number in range(1, num_rounds + 1):
        levels.append(_compress_runs(levels[-1]))
        levels.append(_compress_pairs(levels[-1], round_number))
    return levels


def anchors(words: np.ndarray, starts: np.ndarray, window_size: int) -> np.ndarray:
    """Return a key for each window's highest-level interior symbol, breaking ties by lowest hash.

    Identical windows get the same key, and adjacent windows usually do too. The key covers the
    symbol's full context, which yields far fewer false positives than the symbol alone.
    ``starts`` must be in ascending order.
    """
    keys = np.empty(len(starts), np.uint64)
    for first, stop in pairwise(ragged.find_run_offsets(starts // _WORD_BATCH_SIZE)):
        low = starts[first]
        high = starts[stop - 1] + window_size
        keys[first:stop] = _compute_anchor_keys(
            words[low:high], starts[first:stop] - low, window_size
        )
    return keys


def _compute_anchor_keys(
    words: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    hasher = RangeHasher(words)
    keys = np.empty(len(starts), np.uint64)
    pending = np.arange(len(starts))
    for level in reversed(recompress(words, estimate_rounds(window_size))):
        first = np.searchsorted(level.low, starts[pending])
        stop = np.searchsorted(level.high, starts[pending] + window_size, "right")
        found = first < stop
        anchor_indices = _range_argmin(level.names, first[found], stop[found])
        offsets = ragged.find_run_offsets(anchor_indices)
        symbols = anchor_indices[offsets[:-1]]
        context_hashes = hasher.of(level.low[symbols], level.high[symbols])
        keys[pending[found]] = np.repeat(
            hash_pairs(level.names[symbols], context_hashes), np.diff(offsets)
        )
        pending = pending[~found]
    return keys


def _compress_runs(level: Level) -> Level:
    """Collapse each run into one symbol, whose context includes both neighbours that delimit it."""
    offsets = ragged.find_run_offsets(level.names)
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = level.names[starts]
    repeated = np.flatnonzero(lengths > 1)
    hashes[repeated] = hash_pairs(hashes[repeated], lengths[repeated])
    return _build_next_level(level, hashes, starts - 1, offsets[1:])


def _compress_pairs(level: Level, round_number: int) -> Level:
    """Merge adjacent left and right symbols into pairs.

    An unpaired symbol still depends on the neighbour it could have merged with.
    """
    is_right = (mix64(level.names + np.uint64(round_number)) >> 63).astype(bool)
    merges_left = np.zeros(len(is_right) + 1, bool)
    merges_left[1:-1] = is_right[1:] & ~is_right[:-1]
    starts = np.flatnonzero(~merges_left[:-1])
    hashes = level.names[starts]
    paired = np.flatnonzero(merges_left[starts + 1])
    hashes[paired] = hash_pairs(
        hashes[paired], level.names[starts[paired] + 1], round_number
    )
    context_starts = starts - is_right[starts]
    return _build_next_level(level, hashes, context_starts, context_starts + 1)


def _build_next_level(
    level: Level, hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> Level:
    """Build a level whose symbols depend on symbols ``first`` through ``last`` of ``level``.

    Context beyond either end of the input is unknown and is marked with a sentinel.
    """
    sentinel = np.iinfo(np.int64).max
    return Level(
        hashes, np.append(level.low, -1)[first], np.append(level.high, sentinel)[last]
    )


def _range_argmin(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the index of the leftmost minimum in each range."""
    min_indices = starts.copy()
    min_values = values[starts]
    active = np.flatnonzero(starts + 1 < stops)
    step = 1
    while len(active):
        indices = starts[active] + step
        smaller = np.flatnonzero(values[indices] < min_values[active])
        min_indices[active[smaller]], min_values[active[smaller]] = (
            indices[smaller],
            values[indices[smaller]],
        )
        active = active[indices + 1 < stops[active]]
        step = step + 1
    return min_indices
