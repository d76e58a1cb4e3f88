"""Candidate filters, with no false negatives, for text windows that share many words with an item.

A window is ``widths[item]`` words long, truncated at the end of the text. Each filter yields
candidates as (text row, item, first start, last start), where the starts are the inclusive range
of word offsets at which a window needs to be verified.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from thermocline.llm import ragged
from thermocline.llm.latent import NUM_TERMS, Spelling
from thermocline.llm.words import hash_ngrams

Candidate = tuple[int, int, int, int]

_HIT_BATCH_SIZE = 1 << 18

# Sort keys pack a term or item id into the high 32 bits and a word position into the low 32 bits.
_MAX_POSITIONS = 1 << 32


class NgramFilter:
    """Finds exact matches of ``run`` consecutive words of an item, or the whole item if shorter."""

    def __init__(self, items: Spelling, widths: np.ndarray, run: int):
        self._margins: dict[int, dict[int, dict[int, int]]] = {}
        self._known = np.zeros(NUM_TERMS, bool)
        for item in np.flatnonzero(np.diff(items.bounds)).tolist():
            words = items.words(item)
            length = min(run, len(words))
            ngrams = hash_ngrams(words, length)
            margins = self._margins.setdefault(length, {})
            self._known[ngrams & NUM_TERMS - 1] = True
            for margin, ngram in enumerate(
                ngrams.tolist(), (int(widths[item]) - len(words)) // 2
            ):
                margins.setdefault(ngram, {}).setdefault(item, margin)

    def leads(self, texts: Spelling) -> Iterator[Candidate]:
        """Yield a candidate window for each match, centred on the item's implied position."""
        for length, margins in self._margins.items():
            ngrams = hash_ngrams(texts.names, length)
            positions = np.flatnonzero(self._known[ngrams & NUM_TERMS - 1])
            rows = np.searchsorted(texts.bounds, positions, "right") - 1
            columns = rows, positions - texts.bounds[rows], ngrams[positions]
            for row, position, ngram in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                for item, margin in margins.get(ngram, {}).items():
                    start = max(position - margin, 0)
                    yield row, item, start, start


class WordOverlapFilter:
    """Finds every window containing at least ``min_overlap`` of an item's words, in any order.

    Uses prefix filtering: if a matching window can miss at most k of the item's words, it must
    contain at least m of any k + m of them. The prefix consists of the words with the highest
    ``idf``, a choice that only affects performance.
    """

    def __init__(
        self,
        items: Spelling,
        widths: np.ndarray,
        min_overlap: np.ndarray,
        idf: np.ndarray,
    ):
        self._widths = widths
        self._needed = min_overlap
        self._surplus = -(-min_overlap // 3)
        lengths = np.diff(items.bounds)
        terms = items.terms()
        item_ids = ragged.get_parent_indices(lengths)
        keys = (item_ids * _MAX_POSITIONS + terms)[
            np.lexsort((terms, -idf[terms], item_ids))
        ]
        prefix_lengths = np.where(
            min_overlap <= lengths, lengths - min_overlap + self._surplus, 0
        )
        prefix_keys = np.unique(
            keys[ragged.concat_ranges(0, lengths) < prefix_lengths[item_ids]]
        )
        self._rare_items, self._rare_terms = np.divmod(prefix_keys, _MAX_POSITIONS)
        unique_keys, self._repeats = np.unique(keys, return_counts=True)
        self._terms = unique_keys % _MAX_POSITIONS
        self._bounds = np.searchsorted(
            unique_keys, np.arange(len(lengths) + 1) * _MAX_POSITIONS
        )

    def leads(self, texts: Spelling) -> Iterator[Candidate]:
        index = np.sort(
            texts.terms().astype(np.int64) * _MAX_POSITIONS
            + np.arange(len(texts.names))
        )
        starts, counts = _find_posting_ranges(
            index, self._rare_terms, 0, _MAX_POSITIONS
        )
        hits_per_item = np.bincount(self._rare_items, counts).astype(np.int64)
        batch_ids = (
            ragged.counts_to_offsets(hits_per_item)[self._rare_items] // _HIT_BATCH_SIZE
        )
        for low, high in pairwise(ragged.find_run_offsets(batch_ids)):
            positions = (
                index[ragged.concat_ranges(starts[low:high], counts[low:high])]
                & _MAX_POSITIONS - 1
            )
            hits = (
                np.repeat(self._rare_items[low:high] * _MAX_POSITIONS, counts[low:high])
                + positions
            )
            rows, items, first, last = self._clusters(np.sort(hits), texts.bounds)
            stops = np.minimum(last + self._widths[items], texts.bounds[rows + 1])
            is_candidate = (
                self._shared(index, items, first, stops) >= self._needed[items]
            )
            columns = rows, items, first - texts.bounds[rows], last - texts.bounds[rows]
            yield from zip(
                *(column[is_candidate].tolist() for column in columns), strict=True
            )

    def _clusters(
        self, hits: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, item and start range of windows with enough prefix-word hits."""
        items = hits // _MAX_POSITIONS
        positions = hits & _MAX_POSITIONS - 1
        end_idx = np.arange(len(hits)) + self._surplus[items] - 1
        spans = (
            np.append(hits, np.iinfo(np.int64).max).take(end_idx, mode="clip") - hits
        )
        start_idx = np.flatnonzero(spans < self._widths[items])
        rows = np.searchsorted(offsets, positions[start_idx], "right") - 1
        same_row = positions[end_idx[start_idx]] < offsets[rows + 1]
        rows, start_idx, end_idx = (
            rows[same_row],
            start_idx[same_row],
            end_idx[start_idx[same_row]],
        )
        run_offsets = ragged.find_run_offsets(
            np.cumsum(start_idx > np.append(-1, end_idx)[:-1])
        )
        run_starts = run_offsets[:-1]
        run_ends = run_offsets[1:] - 1
        rows = rows[run_starts]
        items = items[start_idx[run_starts]]
        first = np.maximum(
            positions[end_idx[run_starts]] - self._widths[items] + 1, offsets[rows]
        )
        return rows, items, first, positions[start_idx[run_ends]]

    def _shared(
        self,
        index: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Count the words each item shares with its corresponding ``[start, stop)`` range."""
        sizes = np.diff(self._bounds)[items]
        entries = ragged.concat_ranges(self._bounds[items], sizes)
        parents = ragged.get_parent_indices(sizes)
        _, counts = _find_posting_ranges(
            index, self._terms[entries], starts[parents], stops[parents]
        )
        return ragged.sum_segments(
            np.minimum(counts, self._repeats[entries]), ragged.counts_to_offsets(sizes)
        )


def _find_posting_ranges(
    index: np.ndarray,
    terms: np.ndarray,
    starts: np.ndarray | int,
    stops: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverted-index offset and count of each term's postings in a position range."""
    offsets = np.searchsorted(index, terms * _MAX_POSITIONS + starts)
    return offsets, np.searchsorted(index, terms * _MAX_POSITIONS + stops) - offsets
