"""Find documents that contain benchmark items, whether verbatim, in part or paraphrased.

Documents and items are split into overlapping passages, weighted by TF-IDF over the whole corpus.
The latent space consists of the top singular vectors of the corpus passages, which account for
common words, followed by those of the item passages. Every corpus passage is projected into this
space and compared with the item passages. The text around each similar passage is then verified
word by word. A leak can have low similarity, for example when it omits an item's rarest words, so
in the same scan two lossless filters select every other span that could meet the criteria.
Documents are only scanned, never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from thermocline.llm.batches import ROW_BYTES, doc_id, map_slices, sanitize_text
from thermocline.llm.latent import (
    PassageWindow,
    LatentSpace,
    Passages,
    Spelling,
    compute_idf,
    compute_top_singular_vectors,
    count_passage_frequencies,
    get_distinct_terms,
)
from thermocline.llm.overlaps import NgramFilter, WordOverlapFilter
from thermocline.llm.subsequences import (
    longest_common_subsequence_length,
    longest_common_substring_length,
)
from thermocline.session import materialize
from thermocline.settings import Setting

# A latent space can distinguish only a limited number of passages, so each benchmark block of this
# size gets its own. The number of spaces sent to tasks per scan is capped; more need extra scans.
BENCHMARK_BYTES = Setting("spark.thermocline.llm.benchmarkBytes", 256 << 10)
_SUBSPACES_PER_SCAN = 16

# Document passages are twice as long as item passages, so a copied one fits entirely within one.
_ITEM = PassageWindow(width=16, stride=8)
_DOCUMENT = PassageWindow(width=32, stride=16)

_CORPUS_RANK = 8

_SUFFIX_WORDS = 4
_COSINE_BATCH_SIZE = 1 << 18

_MATCHES_SCHEMA = (
    "array<struct<item_id: long, start: long, stop: long, cosine: double, shared: double, "
    "longest_run: long, answered: boolean>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a span of text as a leak.

    A span is a leak if it contains ``run`` consecutive words of the item, or a common subsequence
    covering the fraction ``shared`` of the item's words (``shared_if_answered`` if the span also
    contains the item's answer). A subsequence of fewer than ``least_words`` words can occur by
    chance, so shorter items must appear verbatim. A span is 48 words long, plus five for every four
    words of the item beyond 16.

    The text around a passage is checked first if its cosine similarity with an item passage is at
    least ``closeness`` times what a verbatim copy would score there. This affects which span a
    match reports, but not whether there is a match.
    """

    closeness: float = 0.4
    run: int = 13
    shared: float = 0.7
    shared_if_answered: float = 0.5
    least_words: int = 8

    def convicts(
        self, item_length: int, lcs_length: int, longest_run: int, answered: bool
    ) -> bool:
        min_fraction = self.shared_if_answered if answered else self.shared
        return longest_run >= min(self.run, item_length) or lcs_length >= max(
            min_fraction * item_length, self.least_words
        )

    def least_in_order(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum common subsequence length that can flag a leak, per item length."""
        min_fraction = min(self.shared, self.shared_if_answered)
        return np.maximum(
            np.ceil(min_fraction * item_lengths).astype(np.int64),
            max(self.least_words, 1),
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = 192,
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag and its ``matches``, one per item.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``; if the answer is missing,
    the item's last words are used instead. Each match holds the word range that was checked, the
    cosine similarity that selected it (null if a filter did), and the results of the checks. Case
    and ASCII punctuation are ignored.

    Documents and items whose text is null or has no words match nothing. Rows with the same
    ``doc_id``, including null, produce one row with all their matches. Other columns are not read.
    """
    texts = docs.select(doc_id(), sanitize_text())
    answer = (
        sanitize_text("answer")
        if "answer" in benchmark.columns
        else lit("").alias("answer")
    )
    items = benchmark.select(col("item_id").cast("long"), sanitize_text(), answer)
    idf = compute_idf(count_passage_frequencies(texts, _DOCUMENT))
    item_frequencies = count_passage_frequencies(items, _ITEM)
    tumbling_window = PassageWindow(_DOCUMENT.width, _DOCUMENT.width)
    vocabulary = np.union1d(0, np.flatnonzero(item_frequencies))
    # Each leaked copy lowers the corpus IDF of its words, but not their IDF among the items.
    idf[vocabulary] = np.maximum(idf, compute_idf(item_frequencies))[vocabulary]
    corpus_basis = compute_top_singular_vectors(
        texts, tumbling_window, idf, vocabulary, rank=_CORPUS_RANK, scans=2
    )

    row_bytes = octet_length("text").cast("long") + octet_length("answer") + ROW_BYTES
    (total_bytes,) = items.agg(F.sum(row_bytes)).first()
    num_blocks = math.ceil((total_bytes or 1) / BENCHMARK_BYTES.of(docs.sparkSession))

    def build_matcher(block_id: int) -> _Matcher:
        block = items.where(pmod(xxhash64("*"), lit(num_blocks)) == block_id).distinct()
        terms = get_distinct_terms(block, _ITEM)
        fixed_basis = corpus_basis[np.searchsorted(vocabulary, terms)]
        basis = compute_top_singular_vectors(
            block, _ITEM, idf, terms, rank=rank, scans=3, given=fixed_basis
        )
        return _Matcher(block.toArrow(), LatentSpace.of(idf, terms, basis), criteria)

    scan_results = []
    for first_block in range(0, num_blocks, _SUBSPACES_PER_SCAN):
        block_ids = range(
            first_block, min(first_block + _SUBSPACES_PER_SCAN, num_blocks)
        )
        scan_results.append(
            materialize(_scan(texts, list(map(build_matcher, block_ids))))
        )

    matches = sort_array(array_distinct(flatten(collect_set("matches"))))
    matches_by_doc = (
        reduce(DataFrame.union, scan_results)
        .groupBy("doc_id")
        .agg(matches.alias("matches"))
    )
    return matches_by_doc.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def _scan(texts: DataFrame, matchers: list["_Matcher"]) -> DataFrame:
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def match_batch(batch: pa.RecordBatch) -> dict:
        tokenized = Spelling.of(batch["text"])
        matches_by_row = zip(
            *(matcher.match(tokenized) for matcher in matchers), strict=True
        )
        matches = [
            list(chain.from_iterable(row_matches)) for row_matches in matches_by_row
        ]
        return {"doc_id": batch["doc_id"], "matches": pa.array(matches, matches_type)}

    return map_slices(texts, match_batch, f"doc_id long, matches {_MATCHES_SCHEMA}")


class _Matcher:
    """Matches documents against one block of benchmark items embedded in a latent space."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self._space = space
        self._evidence = criteria
        self._ids = items["item_id"].to_pylist()
        self._items = Spelling.of(items["text"])
        self._answers = Spelling.of(items["answer"])
        self._passages = Passages.of(self._items, _ITEM)
        self._lengths = space.lengths(self._passages)
        # Rescale the item components to compensate for what the projection loses, so a verbatim
        # copy scores 1. Scaling the corpus components too would make unrelated text look similar.
        vectors = space.embed(self._passages)
        squared_norms = self._lengths[:, None] ** 2
        corpus_components = vectors[:, :_CORPUS_RANK]
        item_components = vectors[:, _CORPUS_RANK:]
        residual = squared_norms - np.square(corpus_components).sum(1, keepdims=True)
        item_components *= residual / np.maximum(
            np.square(item_components).sum(1, keepdims=True), squared_norms / 1000
        )
        self._probes = np.ascontiguousarray((vectors / squared_norms).T)

        item_lengths = np.diff(self._items.bounds)
        extra_words = np.maximum(item_lengths - _ITEM.width, 0)
        self._widths = _DOCUMENT.width + 2 * _ITEM.stride + extra_words * 5 // 4
        self._runs = NgramFilter(self._items, self._widths, criteria.run)
        min_overlaps = criteria.least_in_order(item_lengths)
        self._shares = WordOverlapFilter(
            self._items, self._widths, min_overlaps, space.idf
        )

    def match(self, tokenized: Spelling) -> list[list[dict]]:
        matches_by_row: list[dict[int, dict]] = [{} for _ in tokenized.bounds[1:]]
        for row, item, start, stop, cosine in self._candidates(tokenized):
            if item not in matches_by_row[row]:
                words = tokenized.words(row)[start:stop]
                if metrics := self._check(item, words.tolist()):
                    span = {
                        "start": start,
                        "stop": start + len(words),
                        "cosine": cosine,
                    }
                    matches_by_row[row][item] = (
                        {"item_id": self._ids[item]} | span | metrics
                    )
        for row, item, *start_range in chain(
            self._runs.leads(tokenized), self._shares.leads(tokenized)
        ):
            if item not in matches_by_row[row]:
                if leak := self._first_leak(item, tokenized.words(row), *start_range):
                    matches_by_row[row][item] = {
                        "item_id": self._ids[item],
                        "cosine": None,
                    } | leak
        return [list(matches.values()) for matches in matches_by_row]

    def _candidates(
        self, tokenized: Spelling
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Return ``(row, item, start, stop, cosine)`` candidates, highest cosine first.

        ``start`` and ``stop`` delimit the word range that would contain the whole item.
        """
        passages = Passages.of(tokenized, _DOCUMENT)
        vectors = self._space.embed(passages)
        num_queries = self._probes.shape[1]
        batch_size = max(_COSINE_BATCH_SIZE // max(num_queries, 1), 64)
        flat_indices = [np.empty(0, np.int64)]
        scores = [np.empty(0)]
        for start in range(0, len(vectors), batch_size):
            dot_products = (vectors[start : start + batch_size] @ self._probes).ravel()
            hits = np.flatnonzero(dot_products >= self._evidence.closeness)
            flat_indices.append(start * num_queries + hits)
            scores.append(dot_products[hits])
        passage_indices, query_indices = np.divmod(
            np.concatenate(flat_indices), max(num_queries, 1)
        )

        norms = self._space.lengths(
            Passages(*(column[passage_indices] for column in passages))
        )
        cosines = np.minimum(
            np.concatenate(scores) * self._lengths[query_indices] / norms, 1
        )
        items = self._passages.rows[query_indices]
        words_before = self._passages.starts[query_indices]
        words_after = np.maximum(
            np.diff(self._items.bounds)[items] - words_before - _ITEM.width, 0
        )
        # A paraphrase may be 25% longer, and may extend beyond the matched passage.
        starts = np.maximum(
            passages.starts[passage_indices] - words_before * 5 // 4 - _ITEM.stride, 0
        )
        stops = (
            passages.starts[passage_indices]
            + _DOCUMENT.width
            + words_after * 5 // 4
            + _ITEM.stride
        )
        order = np.argsort(-cosines, kind="stable")
        columns = passages.rows[passage_indices], items, starts, stops, cosines
        return zip(*(column[order].tolist() for column in columns), strict=True)

    def _first_leak(
        self, item: int, words: np.ndarray, min_start: int, max_start: int
    ) -> dict | None:
        """Find the earliest leak starting between ``min_start`` and ``max_start`` by bisection.

        If the combined span fails the check, so does every span within it, and the range is pruned.
        """
        combined_span = words[min_start : max_start + self._widths[item]]
        if not (metrics := self._check(item, combined_span.tolist())):
            return None
        if len(combined_span) <= self._widths[item]:
            return {
                "start": min_start,
                "stop": min_start + len(combined_span),
            } | metrics
        middle = (min_start + max_start) // 2
        earlier_leak = self._first_leak(item, words, min_start, middle)
        return earlier_leak or self._first_leak(item, words, middle + 1, max_start)

    def _check(self, item: int, words: list[int]) -> dict | None:
        item_words = self._items.words(item).tolist()
        lcs_length = longest_common_subsequence_length(item_words, words)
        if not self._evidence.convicts(
            len(item_words), lcs_length, lcs_length, answered=True
        ):
            return None
        answer = self._answers.words(item).tolist() or item_words[-_SUFFIX_WORDS:]
        answered = longest_common_substring_length(answer, words) == len(answer)
        longest_run = longest_common_substring_length(item_words, words)
        if not self._evidence.convicts(
            len(item_words), lcs_length, longest_run, answered
        ):
            return None
        return {
            "shared": lcs_length / len(item_words),
            "longest_run": longest_run,
            "answered": answered,
        }
