"""Test the lattice against brute-force segmentation and the baseline against word counts."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.conftest import configured, get_env_dir_or_skip
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    split_words,
)
from thermocline.llm import likelihood, queries
from thermocline.llm.lattice import Lattice, Trie, Vocabulary
from thermocline.sources.datasets import load

SMALL_VOCABULARY = Vocabulary.of(
    {b" ": -2, b" a": -1, b"a": -1.5, b"b": -2, b"ab": -1, b"bab": -3, b"\xc3\xa9": -4}
)


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def compute_expected_baselines(rows: list[tuple], train_ids: set) -> dict[int, tuple]:
    tokenized_docs = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id in train_ids
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return {
        doc_id: (
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokenized_docs
    }


def test_forward_backward_sums_over_all_segmentations():
    words = ["abab", "b", "ébaba", "z🙂"]
    counts = np.array([3, 1, 2, 5])
    lattice = Lattice.of(pa.array(words), Trie(SMALL_VOCABULARY.pieces))
    marginals = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word, count in zip(words, counts):
        paths = list(enumerate_segmentations(b" " + word.encode()))
        path_probs = np.exp([SMALL_VOCABULARY.scores[path].sum() for path in paths])
        marginals.append(path_probs.sum())
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, count * prob / path_probs.sum())
    assert lattice.log_likelihoods(SMALL_VOCABULARY.scores) == pytest.approx(
        np.log(marginals)
    )
    assert lattice.expected_uses(SMALL_VOCABULARY.scores, counts) == pytest.approx(
        expected_counts
    )


def test_long_word_likelihood_does_not_underflow():
    lattice = Lattice.of(pa.array(["z" * 20_000]), Trie(SMALL_VOCABULARY.pieces))
    expected = (
        SMALL_VOCABULARY.scores[ord(" ")] + 20_000 * SMALL_VOCABULARY.scores[ord("z")]
    )
    assert lattice.log_likelihoods(SMALL_VOCABULARY.scores) == pytest.approx([expected])


def test_bpe_merge_ranks_convert_to_probability_distribution():
    path = f"{get_env_dir_or_skip('TOKENIZER_DIR')}/piece_bpe_32k.model"
    vocabulary = Vocabulary.from_sentencepiece(path)
    scores = dict(zip(vocabulary.pieces, vocabulary.scores))
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    assert (
        scores[b" the"] > scores[b" theory"] > scores[b"\xff"] > -20
        and b"</s>" not in scores
    )


@pytest.mark.parametrize(
    ("common_words", "last_trained"), [("30", 14), ("1000000", -1)]
)
def test_edge_case_document_scores_match_reference(spark, common_words, last_trained):
    texts = [
        *EDGE_CASE_TEXTS,
        "AB ab É é",
        *(generate_text(seed, 300, 400) for seed in range(6)),
        generate_text(9, 30_000),
    ]
    rows = [*enumerate(texts), (12, texts[12]), (None, "ab unseen")]
    docs_df = documents(spark, rows)
    with configured(spark, {likelihood.COMMON_WORDS.key: common_words}):
        counts = likelihood.count_words(docs_df, col("doc_id") <= last_trained)
        model = likelihood.fit(counts, SMALL_VOCABULARY, steps=1)
        actual = likelihood.score(docs_df, counts, model).collect()

    expected = compute_expected_baselines(rows, set(range(last_trained + 1)))
    assert len(actual) == len(expected)
    assert {
        row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in actual
    } == expected
    assert np.exp([*model.vocabulary.scores, model.end_score]).sum() == pytest.approx(1)
    for row in actual:
        words = pa.array(split_words(ascii_lower(dict(rows)[row.doc_id])), pa.string())
        log_marginals = Lattice.of(
            words, Trie(SMALL_VOCABULARY.pieces)
        ).log_likelihoods(model.vocabulary.scores)
        assert row.score == pytest.approx(
            (log_marginals.sum() + model.end_score) / math.log(10)
        )


def test_each_training_step_increases_likelihood(spark):
    words = ["abab", "abab", "bab", "ab", "aab"]
    counts = likelihood.count_words(
        documents(spark, [(1, " ".join(words * 500))]), lit(True)
    )
    lattice = Lattice.of(pa.array(words), Trie(SMALL_VOCABULARY.pieces))
    models = [likelihood.fit(counts, SMALL_VOCABULARY, steps) for steps in range(3)]
    log_likelihoods = [
        lattice.log_likelihoods(model.vocabulary.scores).sum() for model in models
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2]


def test_lm_scores_has_exact_counts_and_favors_high_quality_text(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    train_ids = {doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10}
    actual = queries.lm_scores(spark, sample_dir).collect()
    assert {row.doc_id for row in actual if not row.held_out} == train_ids
    assert {row.train_tokens for row in actual} == {
        sum(r.n_tokens for r in actual if not r.held_out)
    }
    scores = {row.doc_id: (row.n_tokens, row.n_known, row.base_score) for row in actual}
    assert scores == compute_expected_baselines(rows, train_ids)

    per_token_scores = {row.doc_id: row.score / row.n_tokens for row in actual}
    labels = load(spark, sample_dir, "labels").collect()
    bad_scores, good_scores = (
        [per_token_scores[row.doc_id] for row in labels if row.quality == q]
        for q in (0, 1)
    )
    assert np.median(good_scores) > np.median(bad_scores)


def test_long_word_bypasses_join_when_frequent_relative_to_length(spark):
    separator, blob = "-" * 72, "x" * 2_400
    texts = [
        f"the word{n} {separator * (n % 3 == 0)} {blob * (n % 3 == 1)}"
        for n in range(30)
    ]
    counts = likelihood.count_words(documents(spark, list(enumerate(texts))), lit(True))
    with configured(spark, {likelihood.COMMON_WORDS.key: "40"}):
        common_rows = counts.table.where(counts.is_common()).collect()
    assert {row.text.decode() for row in common_rows} == {"the", separator}
