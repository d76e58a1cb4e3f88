"""Exact top-k inner product search over vector-approximation files (VA-files).

The method is from Weber, Schek and Blott, "A Quantitative Analysis and Performance Study for
Similarity-Search Methods in High-Dimensional Spaces" (1998). Each vector is approximated by its
grid cell, and scanning the cells gives lower and upper bounds on every score. Exact vectors are
then read in descending order of upper bound until no remaining one can reach the k-th score.

The files are materialized once and never shuffled; queries are sent to them in bounded batches.
Components are integers, so scores and ties are exact. Shorter vectors are zero-padded.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    forall,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from thermocline.llm import ragged
from thermocline.session import materialize, shuffle_partitions
from thermocline.settings import Setting

# Target average number of vector components per approximation file.
FILE_COMPONENTS = Setting("spark.thermocline.llm.fileComponents", 1 << 19)

# Target number of query components per index scan. Each result counts as two more components.
QUERY_COMPONENTS = Setting("spark.thermocline.llm.queryComponents", 1 << 23)

_GRID_CELLS = 64
_MIN_FILE_VECTORS = 1024
_BATCH_ELEMENTS = 1 << 20

# Overflowing scores are clamped to these limits, so they still rank above or below all others.
_HIGH_SENTINEL = np.iinfo(np.int64).max
_LOW_SENTINEL = 1 - _HIGH_SENTINEL
_NO_SCORE = -_HIGH_SENTINEL

_INDEX_FILE_SCHEMA = "ids array<long>, edges array<long>, cells binary, exact binary"
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, mapping each ``embedding`` component x to floor(scale * x).

    Drops rows with a null id or vector, or with a null or non-finite component. The job fails if
    a finite component overflows 64 bits after scaling. Other columns are not read.
    """

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        message = format_string("A component of vector %s overflows 64 bits", "vec_id")
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).otherwise(raise_error(message))

    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_embeddings = embeddings.where(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", quantise_component)
    return valid_embeddings.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(vectors: DataFrame) -> DataFrame:
    """Materialize the vectors as VA-files of bounded size, one per row, each with its own grid."""

    def build_file(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        exact = _to_padded_matrix(rows["vector"])
        sorted_values = np.sort(exact, axis=0)
        edges = np.vstack(
            [
                sorted_values[np.arange(_GRID_CELLS) * len(exact) // _GRID_CELLS],
                sorted_values[-1] + 1,
            ]
        )
        cells = np.empty(exact.shape, np.uint8)
        for axis in range(exact.shape[1]):
            cells[:, axis] = (
                np.searchsorted(edges[:-1, axis], exact[:, axis], "right") - 1
            )
        downcast = exact.astype("<i4")
        stored = downcast if np.array_equal(downcast, exact) else exact.astype("<i8")
        return pa.table(
            {
                "ids": [ragged.to_numpy(rows["vec_id"])],
                "edges": [edges.ravel()],
                "cells": [cells.tobytes()],
                "exact": [stored.tobytes()],
            }
        )

    spark, (num_vectors, num_components) = (
        vectors.sparkSession,
        _count_vectors_and_components(vectors),
    )
    min_files = math.ceil(
        (num_vectors + num_components + 1) / FILE_COMPONENTS.of(spark)
    )
    num_files = max(
        min_files, min(num_vectors // _MIN_FILE_VECTORS, shuffle_partitions(spark))
    )
    file_id = pmod(xxhash64("vec_id"), lit(num_files)).alias("file")
    grouped = vectors.select("vec_id", "vector", file_id).groupBy("file")
    return materialize(grouped.applyInArrow(build_file, _INDEX_FILE_SCHEMA))


def top_k(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Find the ``k`` highest-scoring indexed vectors for each query, or all if there are fewer.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller id,
    and vectors with the query's own id are excluded. Duplicates in the index are ranked separately,
    and queries that share an id are ranked together. The job fails if a score that would be
    returned overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = materialize(queries.select("vec_id", "vector"))
    num_queries, num_components = _count_vectors_and_components(queries)
    num_batches = math.ceil(
        (num_components + 2 * k * num_queries + 1)
        / QUERY_COMPONENTS.of(index.sparkSession)
    )
    batch_id = pmod(xxhash64("vec_id"), lit(num_batches))
    results = (
        _scan(index, queries.where(batch_id == i).toArrow(), k)
        for i in range(num_batches)
    )
    return reduce(DataFrame.union, results)


class ApproximationFile:
    """A VA-file decoded from one index row. ``reads`` counts exact vector lookups."""

    def __init__(self, row: pa.RecordBatch):
        self.ids, self.reads = ragged.flat(row["ids"]), 0
        edges = ragged.flat(row["edges"]).reshape(_GRID_CELLS + 1, -1)
        cells = np.frombuffer(row["cells"][0].as_buffer(), np.uint8).reshape(
            len(self.ids), -1
        )
        low = np.take_along_axis(edges.astype(float), cells, 0)
        high = np.take_along_axis((edges - 1).astype(float), cells + 1, 0)
        self._centres = (low + high) / 2
        # Pad the radii slightly to cover rounding error in the floating-point products.
        self._radii = (high - low) / 2 * (1 + 1e-9) + 1e-9 * np.abs(self._centres)
        exact = row["exact"][0].as_buffer()
        self._exact = np.frombuffer(exact, f"<i{exact.size // cells.size}").reshape(
            cells.shape
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query and row, using only the grid cells."""
        num_dims = min(queries.shape[1], self._exact.shape[1])
        queries = queries[:, :num_dims].astype(float)
        estimates = queries @ self._centres[:, :num_dims].T
        max_errors = np.abs(queries) @ self._radii[:, :num_dims].T
        return estimates - max_errors, np.maximum(estimates + max_errors, _LOW_SENTINEL)

    def scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner product of each ``queries[i]`` with the vector at ``rows[i]``."""
        num_dims = min(queries.shape[1], self._exact.shape[1])
        self.reads += len(rows)
        queries = queries[:, :num_dims]
        exact = self._exact[rows, :num_dims]
        scores = np.einsum("ij,ij->i", queries, exact)
        # Recompute sums that may have overflowed using Python's arbitrary-precision integers.
        may_overflow = np.abs(queries.astype(float) * exact).sum(1) >= 2.0**62
        products = queries[may_overflow].astype(object) * exact[may_overflow].astype(
            object
        )
        scores[may_overflow] = np.clip(products.sum(1), _LOW_SENTINEL, _HIGH_SENTINEL)
        return scores


class TopKCandidates:
    """The running top k for each query. Scores from earlier files prune most of the next file."""

    def __init__(self, queries: pa.Table, k: int):
        self._own = ragged.to_numpy(queries["vec_id"])
        self._vectors = _to_padded_matrix(queries["vector"])
        self._k = k
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.full((len(queries), k), _NO_SCORE)

    def search(self, file: ApproximationFile) -> None:
        queries = np.arange(len(self._own))
        batch_size = _BATCH_ELEMENTS // len(file.ids) + 1
        for start in range(0, len(queries), batch_size):
            self._refine(
                file, *self._candidates(file, queries[start : start + batch_size])
            )

    def hits(self) -> pa.RecordBatch:
        hit_indices = np.nonzero(self._scores != _NO_SCORE)
        columns = (
            self._own[hit_indices[0]],
            self._ids[hit_indices],
            self._scores[hit_indices],
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    def _candidates(
        self, file: ApproximationFile, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, row index and score upper bound of each unpruned pair."""
        lower, upper = file.bounds(self._vectors[queries])
        is_self_match = self._own[queries, None] == file.ids
        lower[is_self_match] = upper[is_self_match] = -np.inf
        thresholds = self._scores[queries, -1].astype(float)
        if len(file.ids) >= self._k and np.any(thresholds == _NO_SCORE):
            thresholds = np.maximum(
                thresholds, np.partition(lower, -self._k)[:, -self._k]
            )
        query_positions, rows = np.nonzero(upper >= thresholds[:, None])
        order = np.lexsort((-upper[query_positions, rows], query_positions))
        return (
            queries[query_positions[order]],
            rows[order],
            upper[query_positions, rows][order],
        )

    def _refine(
        self,
        file: ApproximationFile,
        queries: np.ndarray,
        rows: np.ndarray,
        upper: np.ndarray,
    ) -> None:
        """Score each query's candidates in order, in doubling batches, until none can qualify."""
        ranks = ragged.concat_ranges(0, np.diff(ragged.find_run_offsets(queries)))
        limit = self._k
        pending = np.arange(len(rows))
        batch_size = _BATCH_ELEMENTS // self._vectors.shape[1] + 1
        while len(pending):
            selected = pending[ranks[pending] < limit]
            pending = pending[ranks[pending] >= limit]
            for batch in np.split(
                selected, range(batch_size, len(selected), batch_size)
            ):
                scores = file.scores(self._vectors[queries[batch]], rows[batch])
                self._admit(queries[batch], file.ids[rows[batch]], scores)
            pending = pending[upper[pending] >= self._scores[queries[pending], -1]]
            limit = 2 * limit

    def _admit(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(queries)
        queries = np.append(np.repeat(affected, self._k), queries)
        ids = np.append(self._ids[affected], ids)
        scores = np.append(self._scores[affected], scores)
        order = np.lexsort((ids, -scores, queries))
        top_indices = order[
            np.searchsorted(queries[order], affected)[:, None] + np.arange(self._k)
        ]
        self._ids[affected], self._scores[affected] = (
            ids[top_indices],
            scores[top_indices],
        )


def _scan(index: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = TopKCandidates(queries, k)
        for batch in batches:
            for row in range(len(batch)):
                candidates.search(ApproximationFile(batch.slice(row, 1)))
        yield candidates.hits()

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_hits = (
        index.mapInArrow(search_partition, _HITS_SCHEMA)
        .withColumn("rank", rank)
        .where(col("rank") <= k)
    )
    message = format_string(
        "The score of %s with %s overflows 64 bits", "query_id", "vec_id"
    )
    overflow_check = when(
        col("score").isin(_LOW_SENTINEL, _HIGH_SENTINEL), raise_error(message)
    )
    checked_score = overflow_check.otherwise(col("score")).alias("score")
    return materialize(top_hits.select("query_id", "rank", "vec_id", checked_score))


def _count_vectors_and_components(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their total number of components."""
    return vectors.agg(count("*"), zeroifnull(F.sum(size("vector")))).first()


def _to_padded_matrix(vectors: ragged.ArrowColumn) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the longest vector."""
    lengths = ragged.to_numpy(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[ragged.get_parent_indices(lengths), ragged.concat_ranges(0, lengths)] = (
        ragged.flat(vectors)
    )
    return matrix
