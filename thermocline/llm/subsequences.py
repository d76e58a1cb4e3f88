"""Longest common subsequence and substring lengths for word sequences."""

from collections import defaultdict
from collections.abc import Hashable, Sequence


def longest_common_subsequence_length(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> int:
    """Return the length of the longest common subsequence.

    Each dynamic programming row is stored as a bit vector, as in Crochemore et al., "A fast and
    practical bit-vector algorithm for the longest common subsequence problem" (2001).
    """
    match_masks: dict[Hashable, int] = defaultdict(int)
    for index, word in enumerate(first):
        match_masks[word] |= 1 << index
    row = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(match_masks.get, second)):
        matched_bits = row & match_mask
        row = ((row + matched_bits) | (row - matched_bits)) & full_mask
    return len(first) - row.bit_count()


def longest_common_substring_length(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> int:
    """Return the length of the longest contiguous run common to both sequences."""
    positions = defaultdict(list)
    for index, word in enumerate(first):
        positions[word].append(index)
    max_length, run_lengths = 0, {}
    for word in second:
        run_lengths = {
            index: run_lengths.get(index - 1, 0) + 1
            for index in positions.get(word, ())
        }
        max_length = max([max_length, *run_lengths.values()])
    return max_length
