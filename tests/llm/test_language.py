"""Test language profiles: n-gram counts, hand-computed distances and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns
from thermocline.llm import language, queries
from thermocline.session import create_local_df
from thermocline.sources.datasets import load


def test_ngram_counts_match_reference():
    text = "The théâtre, the THEME; 42 a_b"
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    expected_counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del expected_counts[" "]
    _, _, counts = language._count_ngrams(pa.array([text]), np.zeros(1, int), longest=4)
    assert sorted(counts) == sorted(expected_counts.values())


def test_score_uses_out_of_place_distance(spark):
    training_rows = [
        ("aaabbc", "abc"),
        ("cccbba", "cba"),
        ("aaabbc", "tie"),
        ("zzz", None),
        (None, "none"),
    ]
    training_df = add_conflicting_columns(
        create_local_df(spark, training_rows, "text string, lang string")
    )
    profiles = language.learn_profiles(training_df, size=10, longest=1)
    assert list(profiles.grams) == ["abc", "cba", "tie"]

    rows = [
        (1, "AAA bb c"),
        (2, "ccc bb q"),
        (3, "q"),
        (None, "aaa cc b"),
        (None, "aaa cc b"),
    ]
    assert list(
        map(tuple, language.detect_language(documents(spark, rows), profiles).collect())
    ) == [
        (1, "abc", 1.0),
        (2, "cba", pytest.approx(1 - 10 / 30)),
        (3, "abc", 0.0),
        (None, "abc", pytest.approx(1 - 2 / 30)),
        (None, "abc", pytest.approx(1 - 2 / 30)),
    ]

    texts = [*EDGE_CASE_TEXTS, "a " * 50_000 + "c " * 200_000 + "b " * 100_000]
    predictions = language.detect_language(
        documents(spark, list(enumerate(texts))), profiles
    ).collect()
    has_no_letters = [not any(map(str.isalpha, text or "")) for text in texts]
    assert [row.lang_pred == "und" for row in predictions] == has_no_letters
    assert predictions[-1].lang_pred == "cba" and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_language_is_undetermined_without_profiles(spark):
    predictions = language.detect_language(
        documents(spark, [(1, "words")]), language.LanguageProfiles({}, 10, 3)
    )
    assert tuple(predictions.first()) == (1, "und", 0.0)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels = load(spark, medium_dir, "documents").select("doc_id", "lang")
    predictions = (
        queries.language_id(spark, medium_dir).join(labels, "doc_id").collect()
    )
    held_out_correct = [
        row.lang_pred == row.lang for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == labels.count()
        and 0.28 < len(held_out_correct) / len(predictions) < 0.39
    )
    assert np.mean(held_out_correct) > 0.97
