"""Latent semantic analysis of short passages via a distributed randomised SVD of their TF-IDF.

The SVD follows Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011). Spark
multiplies the passage matrix by a tall-and-skinny basis. Only that basis, whose size is fixed by
the number of hashed terms, is collected to the driver and orthogonalised.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from thermocline.llm import ragged
from thermocline.llm.batches import sum_slices
from thermocline.llm.words import Words, alphanumeric

# Words hash to term ids from 1 to NUM_TERMS. Term 0 is reserved for padding.
NUM_TERMS = 1 << 18

_OVERSAMPLING = 8
_CACHE_CHUNK_ELEMENTS = 1 << 16


class PassageWindow(NamedTuple):
    """A sliding window of ``width`` words that advances by ``stride`` words."""

    width: int
    stride: int


class Spelling(NamedTuple):
    """Word hashes for a batch of texts, ignoring case and ASCII punctuation."""

    names: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: ragged.ArrowColumn) -> "Spelling":
        words = Words.of(pc.utf8_lower(texts), alphanumeric)
        return cls(words.names(), words.bounds)

    def words(self, row: int) -> np.ndarray:
        return self.names[self.bounds[row] : self.bounds[row + 1]]

    def terms(self) -> np.ndarray:
        return (self.names & NUM_TERMS - 1).astype(np.int32) + 1


class Passages(NamedTuple):
    """Text windows, each with its source row, starting word offset and sorted distinct terms."""

    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, tokens: Spelling, window: PassageWindow) -> "Passages":
        """Split each text into passages, aligning the last passage with the end of the text."""
        (width, stride), lengths = window, np.diff(tokens.bounds)
        last_starts = np.maximum(lengths - width, 0)
        counts = np.where(lengths > 0, -(-last_starts // stride) + 1, 0)
        rows = ragged.get_parent_indices(counts)
        starts = np.minimum(ragged.concat_ranges(0, counts) * stride, last_starts[rows])
        padded_terms = np.pad(tokens.terms(), (0, width))
        terms = sliding_window_view(padded_terms, width)[tokens.bounds[rows] + starts]
        terms[np.arange(width) >= lengths[rows, None]] = 0
        terms.sort()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
        return cls(rows, starts, terms)


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings: ``basis[columns[term]]`` is IDF-weighted, and zero for unknown terms."""

    idf: np.ndarray
    columns: np.ndarray
    basis: np.ndarray

    @classmethod
    def of(
        cls, idf: np.ndarray, terms: np.ndarray, term_vectors: np.ndarray
    ) -> "LatentSpace":
        """Build a space from one row of ``term_vectors`` per term. ``terms`` must start with 0."""
        columns = np.zeros(NUM_TERMS + 1, np.int32)
        columns[terms] = np.arange(len(terms))
        return cls(idf, columns, (idf[terms, None] * term_vectors).astype(np.float32))

    def embed(self, passages: Passages) -> np.ndarray:
        return _sum_indexed_rows(self.basis, self.columns[passages.terms])

    def lengths(self, passages: Passages) -> np.ndarray:
        """Return the L2 norm of each passage's full TF-IDF vector."""
        weights = self.idf[passages.terms]
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))


def count_passage_frequencies(texts: DataFrame, window: PassageWindow) -> np.ndarray:
    """Count the passages containing each term. Index 0 holds the total number of passages."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        passages = Passages.of(Spelling.of(batch["text"]), window)
        counts = np.bincount(passages.terms.ravel(), minlength=NUM_TERMS + 1)
        counts[0] = len(passages.rows)
        return counts

    return sum_slices(texts.select("text"), count_batch, NUM_TERMS + 1)


def compute_idf(frequencies: np.ndarray) -> np.ndarray:
    idf = np.log((frequencies[0] + 2) / (frequencies + 1)).astype(np.float32)
    idf[0] = 0
    return idf


def get_distinct_terms(texts: DataFrame, window: PassageWindow) -> np.ndarray:
    """Return the sorted distinct term ids in the texts, preceded by the padding term 0."""
    return np.append(
        0, 1 + np.flatnonzero(count_passage_frequencies(texts, window)[1:])
    )


def compute_top_singular_vectors(
    texts: DataFrame,
    window: PassageWindow,
    idf: np.ndarray,
    terms: np.ndarray,
    *,
    rank: int,
    scans: int,
    given: np.ndarray | None = None,
) -> np.ndarray:
    """Compute the top right singular vectors of L2-normalised passage TF-IDF over ``terms``.

    Returns orthonormal columns: a basis for ``given``, followed by up to ``rank`` vectors that best
    explain the residual. Term frequencies are binary, which suits passages of a few dozen words.
    """

    def apply_gram_matrix(basis: np.ndarray) -> np.ndarray:
        space = LatentSpace.of(idf, terms, basis)

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            passages = Passages.of(Spelling.of(batch["text"]), window)
            projected = (
                space.embed(passages)
                / space.lengths(passages)[:, None].astype(float) ** 2
            )
            indices = space.columns[passages.terms].astype(np.intp)
            rows, indices = np.nonzero(indices)[0], indices[indices > 0]
            sums = [
                np.bincount(indices, column.take(rows), len(terms))
                for column in projected.T
            ]
            return np.column_stack(sums)

        return idf[terms, None] * sum_slices(
            texts.select("text"), multiply_batch, basis.shape
        )

    given = np.linalg.qr(np.empty((len(terms), 0)) if given is None else given).Q

    def project_out_given(vectors: np.ndarray) -> np.ndarray:
        return vectors - given @ (given.T @ vectors)

    sketch = project_out_given(
        np.random.default_rng(0).normal(size=(len(terms), rank + _OVERSAMPLING))
    )
    for _ in range(scans):
        sketch = project_out_given(apply_gram_matrix(np.linalg.qr(sketch).Q))
    singular_vectors = np.linalg.svd(sketch, full_matrices=False).U[:, :rank]
    return np.linalg.qr(np.hstack([given, singular_vectors])).Q


def _sum_indexed_rows(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(1)`` in cache-sized chunks, skipping zero padding."""
    indices = np.sort(indices)
    nonzero_counts = np.count_nonzero(indices, axis=1)
    order = np.argsort(nonzero_counts, kind="stable")
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    chunk_size = _CACHE_CHUNK_ELEMENTS // table.shape[1] + 1
    for start in range(0, len(order), chunk_size):
        rows = order[start : start + chunk_size]
        total = sums[rows]
        for column in indices[rows, indices.shape[1] - nonzero_counts[rows[-1]] :].T:
            total += table.take(column, axis=0)
        sums[rows] = total
    return sums
