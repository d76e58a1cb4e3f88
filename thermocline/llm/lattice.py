"""Subword segmentation lattices, marginalised with the forward-backward algorithm.

This is the unigram model of Kudo, "Subword Regularization" (2018): pieces are drawn independently,
and a word's probability is the sum over its segmentations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from thermocline.llm import ragged

# SentencePiece's word-start marker, and the space that replaces it in this module.
_WORD_MARK, WORD_START = "▁", b" "


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, with their natural log probabilities. Every single byte is a piece."""

    pieces: Sequence[bytes]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Vocabulary":
        """Load pieces and scores from a local SentencePiece model file.

        A unigram model stores log probabilities. A BPE model stores negated merge ranks, which are
        converted to probabilities using Zipf's law. Missing bytes get the model's lowest score.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.all(scores == np.round(scores)):
            scores = -np.log1p(np.minimum(-scores, len(ids)))
        pieces = (model.id_to_piece(i).replace(_WORD_MARK, " ").encode() for i in ids)
        return cls.of(dict(zip(pieces, scores, strict=True)))

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "Vocabulary":
        """Add any missing single-byte pieces and normalise the log scores to log probabilities."""
        min_score = min(scores.values())
        scores = {bytes([byte]): min_score for byte in range(256)} | scores
        values = np.array(list(scores.values()))
        return cls(list(scores), values - np.logaddexp.reduce(values))


class Trie:
    """A vectorised trie that matches pieces at many positions at once, one byte per step.

    Each node's children have consecutive ids, and a bitmap over byte values marks which exist.
    """

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: index for index, prefix in enumerate(nodes)}
        self._piece = np.full(len(nodes), -1)
        self._piece[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))
        edges = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes[1:]]
        )
        self._children = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(
            self._children, edges >> 6, np.uint64(1) << (edges & 63).view(np.uint64)
        )
        self._before = ragged.counts_to_offsets(np.bitwise_count(self._children))

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of each match with ``end <= limits[start]``."""
        starts = ends = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        results = [(starts[:0],) * 3]
        while len(starts):
            byte = data[ends]
            slots = nodes << 2 | byte >> 6
            shifted_bits = self._children[slots] << (63 - (byte & 63))
            matched = np.flatnonzero(shifted_bits.view(np.int64) < 0)
            nodes = self._before[slots[matched]] + np.bitwise_count(
                shifted_bits[matched]
            )
            starts = starts[matched]
            ends = ends[matched] + 1
            piece_ids = self._piece[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            results.append((starts[terminal], ends[terminal], piece_ids[terminal]))
            active = np.flatnonzero(ends < limits[starts])
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        return tuple(np.concatenate(column) for column in zip(*results, strict=True))


class Lattice(NamedTuple):
    """One graph per word, with a node at each byte boundary and an edge per matching piece."""

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, trie: Trie) -> "Lattice":
        prefixed = pc.binary_join_element_wise(WORD_START, words.cast(pa.binary()), b"")
        data, offsets = ragged.to_utf8_buffer(prefixed)
        byte_to_word = ragged.get_parent_indices(np.diff(offsets))
        starts, ends, piece_ids = trie.matches(data, offsets[1:][byte_to_word])
        word_ids = byte_to_word[starts]
        node_shifts = np.arange(len(words))
        first_nodes = offsets[:-1] + node_shifts
        last_nodes = offsets[1:] + node_shifts
        return cls(
            first_nodes,
            last_nodes,
            word_ids,
            starts + word_ids,
            ends + word_ids,
            piece_ids,
        )

    def log_likelihoods(self, scores: np.ndarray) -> np.ndarray:
        return self._forward(scores)[self.last_nodes]

    def expected_uses(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting words by ``word_counts``."""
        forward = self._forward(scores)
        backward = self._backward(scores)
        edge_log_probs = (
            forward[self.sources] + scores[self.pieces] + backward[self.targets]
        )
        posteriors = np.exp(edge_log_probs - forward[self.last_nodes][self.words])
        return np.bincount(
            self.pieces, posteriors * word_counts[self.words], len(scores)
        )

    def _forward(self, scores: np.ndarray) -> np.ndarray:
        return self._sweep(scores, self.first_nodes, self.sources, self.targets)

    def _backward(self, scores: np.ndarray) -> np.ndarray:
        return self._sweep(scores, self.last_nodes, self.targets, self.sources)

    def _sweep(
        self,
        scores: np.ndarray,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
    ) -> np.ndarray:
        """Return the log of the total probability of all paths from a word's origin to each node.

        All words are processed together, advancing one byte from the origin per step.
        """
        distances = np.abs(targets - origins[self.words])
        sort_keys = distances.astype(np.min_scalar_type(distances.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        sources = sources[order]
        targets = targets[order]
        weights = scores[self.pieces[order]]
        log_probs = np.full(self.last_nodes.max(initial=0) + 1, -np.inf)
        log_probs[origins] = 0
        start = 0
        for stop in np.cumsum(np.bincount(distances)).tolist():
            path_scores = log_probs[sources[start:stop]] + weights[start:stop]
            np.logaddexp.at(log_probs, targets[start:stop], path_scores)
            start = stop
        return log_probs
