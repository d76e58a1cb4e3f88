"""Score documents by their marginal probability under a subword unigram model.

Pieces never span words, so a document's lattice is the concatenation of its word lattices and each
distinct word is scored once. The same word table provides a smoothed word-unigram score as a
baseline.

Letters A to Z are lower-cased, words are split on ASCII whitespace, and one end token is appended
to every document. Null text is treated as empty. Columns other than those named are not read.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    length,
    lit,
    log10,
    xxhash64,
)

from thermocline.llm import ragged
from thermocline.llm.batches import doc_id, map_slices, sum_slices
from thermocline.llm.lattice import Lattice, Trie, Vocabulary
from thermocline.llm.words import Words
from thermocline.session import materialize
from thermocline.settings import Setting

# With a value of N, words with relative frequency above 1/N are broadcast, so fewer than N qualify.
# Long words have a higher threshold. The remaining words get their scores through a join.
COMMON_WORDS = Setting("spark.thermocline.llm.commonWords", 1 << 22)
_COMMON_WORD_BYTES = 24

SMOOTHING = 0.1

_TEXT_SLICE_BYTES = 8 << 20
_WORD_SLICE_BYTES = 512 << 10
_SUM_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``table`` of each word's ``text``, total ``uses`` and training ``count``."""

    table: DataFrame
    uses: int
    training_words: int
    training_types: int
    training_docs: int

    @property
    def training_tokens(self) -> int:
        return self.training_words + self.training_docs

    def is_common(self) -> Column:
        """Return a predicate for the words in ``table`` that are frequent enough to broadcast.

        For long words the threshold scales with length. This bounds the broadcast size while still
        preventing a frequent address or separator line from becoming a hot key in the join.
        """
        weight = greatest(length("text") / _COMMON_WORD_BYTES, lit(1.0))
        return col("uses") > weight * (
            self.uses / COMMON_WORDS.of(self.table.sparkSession)
        )

    def baseline(self, count: Column) -> Column:
        """Return the smoothed log10 probability of a token with the given training count."""
        vocab_size = self.training_types + (self.training_docs > 0)
        return log10(
            (count + SMOOTHING) / (self.training_tokens + SMOOTHING * (vocab_size + 1))
        )


@dataclass(frozen=True)
class SubwordModel:
    """A unigram model whose piece and end-token probabilities together sum to one."""

    vocabulary: Vocabulary
    end_score: float


def count_words(docs: DataFrame, training: Column) -> WordCounts:
    """Count word occurrences across all rows, and separately across the ``training`` rows."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words, codes, doc_lengths = _dictionary_encode_words(batch["text"])
        is_training = ragged.to_numpy(batch["training"])
        train_counts = np.bincount(
            codes[np.repeat(is_training, doc_lengths)], minlength=len(words)
        )
        # Represent the end token as the empty string, which cannot collide with a real word.
        return {
            "text": pa.concat_arrays([words, pa.array([b""])]),
            "uses": np.append(np.bincount(codes), len(batch)),
            "count": np.append(train_counts, is_training.sum()),
        }

    texts = docs.select(
        coalesce(training, lit(False)).alias("training"), _text_column()
    )
    partials = map_slices(
        texts, count_batch, "text binary, uses long, count long", _TEXT_SLICE_BYTES
    )
    sums = F.sum("uses").alias("uses"), F.sum("count").alias("count")
    counts_df = materialize(partials.groupBy("text").agg(*sums))

    is_word = (length("text") > 0).alias("is_word")
    totals = counts_df.groupBy(is_word).agg(*sums, count_if(col("count") > 0)).collect()
    stats = {is_word: values for is_word, *values in totals}
    _, num_docs, _ = stats.get(False, (0, 0, 0))
    return WordCounts(
        counts_df.where(is_word), *stats.get(True, (0, 0, 0)), training_docs=num_docs
    )


def fit(counts: WordCounts, vocabulary: Vocabulary, steps: int = 2) -> SubwordModel:
    """Fit vocabulary scores to the training words with ``steps`` of expectation-maximisation.

    The set of pieces is fixed. The input scores initialise the model and also act as a prior worth
    one observation per piece, so no segmentation gets zero probability.
    """
    trie = Trie(vocabulary.pieces)
    scores = vocabulary.scores
    freqs = prior = len(scores) * np.exp(scores)
    for _ in range(steps):
        freqs = prior + _compute_expected_counts(counts, trie, scores)
        scores = np.log(freqs / freqs.sum())
    n_eos = counts.training_docs + 1 if steps else 1
    total = freqs.sum() + n_eos
    return SubwordModel(
        replace(vocabulary, scores=np.log(freqs / total)), math.log(n_eos / total)
    )


def score(docs: DataFrame, counts: WordCounts, model: SubwordModel) -> DataFrame:
    """Score the documents used to build ``counts``. The model may come from another corpus.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and two log10
    probabilities: ``base_score`` from word counts and ``score`` from the lattice. Rows are
    deduplicated on ``doc_id`` and text, and a null ``doc_id`` is treated as a regular id.
    """
    word_scores = materialize(_score_words(counts, model))
    is_common = counts.is_common()
    key_cols = ["doc_id", "version"]
    texts = docs.select(doc_id(), xxhash64("text").alias("version"), _text_column())
    partials = materialize(
        _sum_common_words(texts, word_scores.where(is_common).toArrow())
    )

    rare_df = partials.select(*key_cols, explode("rare").alias("text"))
    rare_df = rare_df.join(word_scores.where(~is_common), "text").select(
        *key_cols, *_SUM_COLUMNS
    )
    combined_df = partials.drop("rare").unionByName(rare_df, allowMissingColumns=True)
    # n_words is only set on document-level rows, so dividing by its count cancels out duplicates.
    deduped_sums = (
        (F.sum(name) / F.count("n_words")).alias(name) for name in _SUM_COLUMNS
    )
    totals = combined_df.groupBy(key_cols).agg(
        F.max("n_words").alias("n_words"), *deduped_sums
    )
    return totals.select(
        "doc_id",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known").cast("long") + int(counts.training_docs > 0)).alias("n_known"),
        (col("base_score") + counts.baseline(lit(counts.training_docs))).alias(
            "base_score"
        ),
        (col("score") + model.end_score / math.log(10)).alias("score"),
    )


def _text_column() -> Column:
    return col("text").cast("string")


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's dictionary index, and the word count per text."""
    words = Words.of(pc.ascii_lower(texts))
    encoded = words.spellings().dictionary_encode()
    return encoded.dictionary, ragged.to_numpy(encoded.indices), words.counts


def _compute_expected_counts(
    counts: WordCounts, trie: Trie, scores: np.ndarray
) -> np.ndarray:
    def run_e_step(batch: pa.RecordBatch) -> np.ndarray:
        return Lattice.of(batch["text"], trie).expected_uses(
            scores, ragged.to_numpy(batch["count"])
        )

    words = counts.table.where(col("count") > 0).select("text", "count")
    return sum_slices(words, run_e_step, len(scores), _WORD_SLICE_BYTES)


def _score_words(counts: WordCounts, model: SubwordModel) -> DataFrame:
    trie = Trie(model.vocabulary.pieces)
    scores = model.vocabulary.scores

    def score_batch(batch: pa.RecordBatch) -> dict:
        log10_probs = Lattice.of(batch["text"], trie).log_likelihoods(
            scores
        ) / math.log(10)
        return {name: batch[name] for name in batch.column_names} | {
            "score": log10_probs
        }

    schema = "text binary, uses long, count long, score double"
    return map_slices(counts.table, score_batch, schema, _WORD_SLICE_BYTES).select(
        "text",
        "uses",
        (col("count") > 0).cast("double").alias("n_known"),
        counts.baseline(col("count")).alias("base_score"),
        "score",
    )


def _sum_common_words(texts: DataFrame, common_words: pa.Table) -> DataFrame:
    """Sum the scores of each row's common words and list its remaining words in ``rare``."""
    vocab = ragged.to_contiguous(common_words["text"])
    values = {
        name: np.append(ragged.to_numpy(common_words[name]), 0) for name in _SUM_COLUMNS
    }

    def sum_batch(batch: pa.RecordBatch) -> dict:
        words, codes, doc_lengths = _dictionary_encode_words(batch["text"])
        indices = ragged.to_numpy(pc.index_in(words, vocab).fill_null(len(vocab)))[
            codes
        ]
        offsets = ragged.counts_to_offsets(doc_lengths)
        rare = np.flatnonzero(indices == len(vocab))
        return {
            "doc_id": batch["doc_id"],
            "version": batch["version"],
            "n_words": doc_lengths,
            **{
                name: ragged.sum_segments(values[name][indices], offsets, np.float64)
                for name in _SUM_COLUMNS
            },
            "rare": ragged.to_list_array(
                words.take(codes[rare]), np.searchsorted(rare, offsets)
            ),
        }

    sum_fields = ", ".join(f"{name} double" for name in _SUM_COLUMNS)
    schema = (
        f"doc_id long, version long, n_words long, {sum_fields}, rare array<binary>"
    )
    return map_slices(texts, sum_batch, schema, _TEXT_SLICE_BYTES)
