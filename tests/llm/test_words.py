"""Test word splitting and hashing against a regex reference, regardless of batching."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_words
from thermocline.llm import ragged
from thermocline.llm.batches import slices
from thermocline.llm.words import Words, hash_ngrams

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x00\x1cé\u00a0🙂", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    expected_words = [word.encode() for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected_words
    hashes = words.names().tolist()
    assert (
        len(set(hashes))
        == len(set(expected_words))
        == len(set(zip(hashes, expected_words)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(Words.of(pa.array(variants)).names().tolist())) == 100


def test_ngrams_of_different_lengths_have_different_hashes():
    a, b, c = Words.of(pa.array(["a b c"])).names()
    assert hash_ngrams(np.array([a, b, c]), 3) != hash_ngrams(np.array([a, b, b, c]), 4)


def test_batch_slices_preserve_rows_and_order():
    batches = list(slices([pa.record_batch({"text": EDGE_CASE_TEXTS * 3})], limit=500))
    assert len(batches) > 3
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS * 3


def test_empty_segments_sum_to_zero():
    assert ragged.sum_segments(
        np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])
    ).tolist() == [0, 3, 0, 3, 0]
