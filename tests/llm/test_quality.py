"""Test the pairwise ranker's training, quantile threshold, and accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from thermocline.llm import quality, queries
from thermocline.llm.text_features import FEATURES, measure
from thermocline.session import create_local_df
from thermocline.sources.datasets import load

LABELS_SCHEMA = "doc_id long, quality int"


def test_features_match_hand_computed_values():
    features, has_words = measure(pa.array([None, "GO go go go go 42 | stop!", " "]))
    assert has_words.tolist() == [False, True, False] and not features[[0, 2]].any()
    assert dict(zip(FEATURES, features[1])) == {
        "capitals": 2 / 18,
        "digits": 2 / 18,
        "symbols": 2 / 18,
        "wordless_tokens": 1 / 8,
        "decorated_words": 1 / 8,
        "stutter": 3 / 8,
        "commonest_word": 3 / 8,
        "repeated_phrases": 1 / 8,
    }


def test_weights_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([3.0, -2.0, 0.0])
    feature_diffs = rng.uniform(-1, 1, (40_000, 3))
    is_preferred = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = quality._minimise_logistic_loss(
        np.where(is_preferred[:, None], 1, -1) * feature_diffs, 1e-9
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_quantile_threshold_does_not_split_ties(spark):
    rows = [*enumerate([1.0, 2.0, 3.0, 3.0, 3.0, 6.0, 7.0, 8.0, 9.0, 10.0]), (10, None)]
    ranked_df = create_local_df(spark, rows, "doc_id long, strength double")
    for quantile, n_rejected in ((0.0, 0), (0.2, 2), (0.4, 2), (0.5, 5), (1.0, 10)):
        threshold = quality.find_quantile_threshold(ranked_df, quantile)
        assert threshold.quantile == n_rejected / 10
        predicted = [
            row.predicted
            for row in quality.predict_quality(ranked_df, threshold).collect()
        ]
        assert predicted == [0] * n_rejected + [1] * (10 - n_rejected) + [0]
    labels_df = create_local_df(spark, [(2, 0), (5, 1), (9, None)], LABELS_SCHEMA)
    assert quality.fit_threshold(ranked_df, labels_df) == quality.QualityThreshold(
        4.5, 0.5
    )


def test_classify_scores_edge_cases_and_rejects_low_quality_text(spark):
    # Synthesize low-quality text by uppercasing words and appending punctuation.
    texts = [generate_text(seed, 80) for seed in range(20)]
    texts += [text.upper().replace(" ", "!! ") for text in texts]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(0, 40, 2)]
    labels += [(0, 1), (1, None), (None, 0), (40, 1), (999, 0)]
    long_text = generate_text(1, 20_000) + " SHOUT!!" * 100_000
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (1, texts[1]),
        (None, texts[1]),
        (100, long_text),
    ]
    predictions_df = quality.classify(
        documents(spark, rows),
        add_conflicting_columns(create_local_df(spark, labels, LABELS_SCHEMA)),
    )

    actual = predictions_df.collect()
    assert len(actual) == len(rows) and all(
        row.predicted == (row.score >= 0.7) for row in actual
    )
    scores = {row.doc_id: row.score for row in actual}
    assert [scores[doc_id] >= 0.7 for doc_id in range(40)] == [True] * 20 + [False] * 20
    assert [scores[doc_id] for doc_id in (40, 41, 42)] == [0, 0, 0]
    assert scores[None] == scores[1] and scores[100] < 0.7


def test_classify_accepts_all_nonempty_text_without_negative_labels(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "!!! ???"), (3, None)])
    predictions_df = quality.classify(
        docs_df, create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
    )
    assert {row.doc_id: row.predicted for row in predictions_df.collect()} == {
        1: 1,
        2: 1,
        3: 0,
    }


def test_held_out_recall_exceeds_90_percent_per_class(spark, medium_dir):
    labels_df = load(spark, medium_dir, "labels")
    held_out_df = queries.quality_scores(spark, medium_dir).where("held_out")
    actual = held_out_df.join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in actual if row.quality == label])
            > 0.9
        )
