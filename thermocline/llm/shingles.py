"""Word shingle sets, with exact candidate filtering and verification for the Jaccard join."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from thermocline.llm import ragged
from thermocline.llm.words import Words, hash_ngrams, hash_pairs

_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ragged.ArrowColumn, ngram_size: int) -> "ShingleSets":
        """Build the shingle set of each text.

        A text with fewer than ``ngram_size`` words has one shingle, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes, counts = words.names(), words.counts
        sizes = np.maximum(counts - ngram_size + 1, np.minimum(counts, 1))
        ngrams = np.append(
            hash_ngrams(word_hashes, ngram_size), np.zeros(ngram_size, np.uint64)
        )
        for num_words in np.unique(counts[(counts > 0) & (counts < ngram_size)]):
            starts = words.bounds[:-1][counts == num_words]
            short_text_hashes = word_hashes[
                ragged.concat_ranges(starts, np.full(len(starts), num_words))
            ]
            ngrams[starts] = hash_ngrams(short_text_hashes, int(num_words))[::num_words]
        values = ngrams[ragged.concat_ranges(words.bounds[:-1], sizes)]
        offsets = ragged.counts_to_offsets(sizes)
        for start, stop in pairwise(offsets.tolist()):
            values[start:stop].sort()
        distinct = ragged.find_run_offsets(values, ragged.get_parent_indices(sizes))[
            :-1
        ]
        return cls(values[distinct], np.searchsorted(distinct, offsets))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        rows = range(len(self.bounds) - 1)
        return [hashlib.blake2b(self[row], digest_size=16).digest() for row in rows]

    def bitmaps(self) -> np.ndarray:
        """Build one bitmap per set by flipping the bit that each shingle hashes to.

        Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on
        the size of the symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
        """
        sizes = self.sizes
        width = int(_BITS_PER_SHINGLE * sizes.mean()) // 64 + 1
        indices = ragged.get_parent_indices(sizes) * width + (
            (self.values >> 6) % width
        ).view(np.int64)
        bitmaps = np.zeros(len(sizes) * width, np.uint64)
        np.bitwise_xor.at(bitmaps, indices, np.uint64(1) << (self.values & 63))
        return bitmaps.reshape(-1, width)

    def overlap(self, left_index: int, right_index: int) -> int:
        left, right = self[left_index], self[right_index]
        return np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )


@dataclass(frozen=True)
class SimilarityThreshold:
    """The minimum Jaccard similarity (``percent``) for sets of ``words``-word shingles to match."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def reached(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets match, given their overlap and the sum of their sizes."""
        return (overlap > 0) & (100 * overlap >= self.percent * (total_size - overlap))

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.percent

    def signatures(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their set indices. Matches share at least ``signatures_needed``.

        Sets in the same power-of-two size class hash their shingles into the same number of
        buckets. Each shingle in the symmetric difference changes one bucket, which bounds how many
        of the fullest buckets can differ. A signature covers a whole bucket, so unrelated texts
        rarely share one, however common their individual shingles are.
        """
        non_empty = np.flatnonzero(sets.sizes)
        base_classes = np.frexp(sets.sizes[non_empty])[1].astype(np.int64)
        num_classes = (
            np.frexp(self.largest_partner(sets.sizes[non_empty]))[1] - base_classes + 1
        )
        rows = np.repeat(non_empty, num_classes)
        size_classes = ragged.concat_ranges(base_classes, num_classes)
        sizes = sets.sizes[rows]

        num_buckets = self._signature_count(1 << size_classes) * 5 // 4 + 16
        offsets = ragged.counts_to_offsets(num_buckets)
        shingles = sets.values[ragged.concat_ranges(sets.bounds[rows], sizes)]
        bucket_indices = (shingles >> 33).view(np.int64) * np.repeat(
            num_buckets, sizes
        ) >> 31
        bucket_indices += np.repeat(offsets[:-1], sizes)
        bucket_hashes = np.zeros(offsets[-1], np.uint64)
        np.add.at(bucket_hashes, bucket_indices, shingles)

        sort_keys = 255 - np.minimum(
            np.bincount(bucket_indices, minlength=offsets[-1]), 255
        )
        ranked = np.sort(
            ragged.get_parent_indices(num_buckets) << 40
            | sort_keys << 32
            | ragged.concat_ranges(0, num_buckets)
        )
        selected = ranked[
            ragged.concat_ranges(offsets[:-1], self._signature_count(sizes))
        ]
        parents = selected >> 40
        buckets = selected & 0xFFFFFFFF
        return (
            hash_pairs(
                size_classes[parents] << 32 | buckets,
                bucket_hashes[offsets[parents] + buckets],
            ),
            rows[parents],
        )

    def signatures_needed(self, sizes: np.ndarray) -> np.ndarray:
        min_match_sizes = -(-sizes * self.percent // 100)
        return self._signature_count(min_match_sizes) - self._most_unshared(
            min_match_sizes
        )

    def links(
        self, sets: ShingleSets, labels: np.ndarray, spanning: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each matching pair of sets with different labels, and its Jaccard similarity.

        Size and bitmap filters prune most pairs before their sorted arrays are intersected. If
        ``spanning``, a match merges the two labels, so n near-duplicates cost n intersections.
        """
        order = np.argsort(sets.sizes, kind="stable")
        sizes = sets.sizes[order]
        bitmaps = sets.bitmaps()[order]
        labels = labels[order]
        stops = np.searchsorted(sizes, self.largest_partner(sizes), "right")
        for row, stop in enumerate(stops):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 : stop] != labels[row])
            if not len(candidates):
                continue
            distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                1, np.int64
            )
            total_sizes = sizes[row] + sizes[candidates]
            may_match = self.reached((total_sizes - distances) // 2, total_sizes)
            candidates = candidates[may_match][np.argsort(distances[may_match])]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = sets.overlap(order[row], order[candidate])
                total_size = sizes[row] + sizes[candidate]
                if self.reached(overlap, total_size):
                    yield order[row], order[candidate], overlap / (total_size - overlap)
                    if spanning:
                        labels[labels == labels[candidate]] = labels[row]
                        candidates = candidates[labels[candidates] != labels[row]]

    def _most_unshared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and any match."""
        return self.largest_partner(sizes) - sizes

    def _signature_count(self, sizes: np.ndarray) -> np.ndarray:
        """Return the number of signatures per set, a third more than can differ in a match.

        The margin keeps a shared passage alone from producing a candidate pair.
        """
        return self._most_unshared(sizes) * 4 // 3 + 1
