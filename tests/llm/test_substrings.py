"""Test substring deduplication against brute force, and recompression anchor consistency."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, create_map, lit, struct, timestamp_seconds

from tests.compare import assert_same_rows, run_sql
from tests.conftest import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words
from thermocline.llm import queries, sql
from thermocline.llm.blocks import BLOCK_BYTES
from thermocline.llm.recompression import anchors, recompress
from thermocline.llm.substrings import remove_duplicate_substrings
from thermocline.llm.words import mix64


def compute_expected_words(rows: list[tuple], window_size: int) -> dict[int, list[str]]:
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = split_words(text)
        ngrams = {
            i: tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        }
        removed_indices = {
            i + offset
            for i, ngram in ngrams.items()
            if ngram in seen
            for offset in range(window_size)
        }
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        seen.update(ngrams.values())
    return words_by_doc


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.randoms())
def test_window_anchor_is_independent_of_context(window, rng):
    anchor_keys = set()
    for _ in range(8):
        prefix, suffix = (rng.choices([1, 2, 3], k=rng.randrange(20)) for _ in range(2))
        hashes = mix64(np.array(prefix + window + suffix))
        anchor_keys.add(anchors(hashes, np.array([len(prefix)]), len(window)).item())
    assert len(anchor_keys) == 1


def test_recompression_shortens_text_and_windows_share_anchors():
    hashes = mix64(np.random.default_rng(0).integers(1, 10_000, 20_000))
    assert len(recompress(hashes, 5)[-1].names) < len(hashes) / 3
    for window_size, max_anchor_ratio in ((13, 0.3), (50, 0.1)):
        anchor_keys = anchors(
            hashes, np.arange(len(hashes) - window_size + 1), window_size
        )
        assert len(np.unique(anchor_keys)) < max_anchor_ratio * len(hashes)


@pytest.mark.parametrize("window", [1, 13, 50])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    passage = generate_text(1, 70).split()
    texts = EDGE_CASE_TEXTS * 2 + [
        generate_text(2, 30_000),
        generate_text(2, 30_000)[50_000:],
    ]
    texts += [generate_text(seed, 200, vocabulary=2) for seed in range(20)]
    for seed in range(90):
        excerpt = passage[seed % 9 :][
            : rng.choice([window - 1, window, window + 1, 70])
        ]
        texts.append(
            f"{generate_text(100 + seed, seed % 7)}\n{'  '.join(excerpt)} {generate_text(200 + seed, seed % 3)}"
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with configured(spark, {BLOCK_BYTES.key: "20000"}):
        actual = remove_duplicate_substrings(documents(spark, rows), window).collect()

    assert {
        row.doc_id: split_words(row.text) for row in actual
    } == compute_expected_words(rows, window)
    for row in actual:
        original_words = split_words(dict(rows)[row.doc_id])
        removed_indices = {
            i for span in row.removed for i in range(span.start, span.stop)
        }
        assert (row.n_words, row.n_removed, row.block) == (
            len(original_words),
            len(removed_indices),
            "extra",
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(original_words) if i not in removed_indices
        ]


def test_substring_dedup_handles_whitespace_nulls_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b c\ty \n"),
        (3, None),
        (None, "a b c"),
    ]
    docs_df = documents(spark, rows).withColumn("n_words", lit("replaced"))
    result_df = remove_duplicate_substrings(docs_df, 3).select(
        "doc_id", "text", "n_words"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, "a b c", 3),
        (1, "a b c", 3),
        (2, " x\n\ny \n", 5),
        (3, None, 0),
    ]


def test_extra_columns_of_any_type_pass_through(spark):
    extra_columns = {
        "a.b": struct(lit(1).alias("n"), array(lit("x")).alias("tags")),
        "seen": timestamp_seconds("doc_id"),
        "notes": create_map(lit("k"), lit(1.5).cast("decimal(4, 1)")),
        "nothing": lit(None),
    }
    with configured(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        docs_df = documents(spark, [(1, "a b"), (2, "c d")]).withColumns(extra_columns)
        assert sorted(remove_duplicate_substrings(docs_df, 2).collect()) == [
            (*doc, 2, 0, []) for doc in docs_df.collect()
        ]


def test_texts_are_shuffled_once(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.WORD_COUNTS_AFTER_DEDUP)
    assert hashlib.sha256().hexdigest() in expected["kept_sha256"].to_pylist()
    assert_same_rows(queries.substring_dedup(spark, sample_dir), expected)
