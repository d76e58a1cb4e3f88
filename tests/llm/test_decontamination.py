"""Test leak detection on injected synthetic items, and its helpers against naive implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.conftest import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from thermocline.llm import latent, queries
from thermocline.llm.decontamination import BENCHMARK_BYTES, LeakCriteria, find_leaks
from thermocline.llm.subsequences import (
    longest_common_subsequence_length,
    longest_common_substring_length,
)
from thermocline.session import create_local_df
from thermocline.sources.datasets import load

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def replace_words_by_pattern(text: str, pattern: str) -> str:
    """Replace the words at positions marked ``x`` in the repeating ``pattern``."""
    words = enumerate(text.split())
    return " ".join(
        f"other{i}" if pattern[i % len(pattern)] == "x" else word for i, word in words
    )


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_common_subsequence_and_substring_lengths_match_reference(first, second):
    dp = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            dp[i + 1, j + 1] = max(dp[i, j] + (a == b), dp[i, j + 1], dp[i + 1, j])
    assert longest_common_subsequence_length(first, second) == dp[-1, -1]
    offsets = range(len(first) + 1)
    substrings = (first[start:stop] for start in offsets for stop in offsets)
    assert longest_common_substring_length(first, second) == max(
        len(s) for s in substrings if s in second
    )


def test_randomised_svd_approximates_exact_singular_values(spark):
    texts = [
        f"{generate_text(seed % 6, 12)} {generate_text(100 + seed, 4)}"
        for seed in range(90)
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    window = latent.PassageWindow(16, 8)
    idf = latent.compute_idf(latent.count_passage_frequencies(df, window))
    terms = latent.get_distinct_terms(df, window)
    singular_vectors = latent.compute_top_singular_vectors(
        df, window, idf, terms, rank=6, scans=3
    )
    space = latent.LatentSpace.of(idf, terms, singular_vectors)

    passages = latent.Passages.of(latent.Spelling.of(pa.array(texts)), window)
    matrix = np.zeros((len(texts), len(space.basis)))
    np.put_along_axis(
        matrix, space.columns[passages.terms], idf[passages.terms], axis=1
    )
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = np.linalg.svdvals(matrix / norms)[:6]
    assert np.linalg.norm(space.embed(passages) / norms, axis=0) == pytest.approx(
        expected, rel=0.01
    )


@pytest.mark.parametrize("block_bytes", ["1000000", "3000"])
def test_flags_only_documents_with_injected_leaks(spark, block_bytes):
    items = [generate_text(seed, 40) for seed in range(10)] + [
        "quoth zyzzyva nevermore",
        generate_text(11, 400),
    ]
    injected_leaks = {
        0: items[0],
        1: items[1].upper().replace(" ", "!!\n"),
        2: replace_words_by_pattern(items[2], "...x"),
        3: replace_words_by_pattern(items[3], ".x.x.") + " so it is forty two",
        4: " ".join(items[4].split()[11:25]),
        10: items[10],
        11: " ".join(items[11].split()[200:230]),
    }
    hard_negatives = [
        replace_words_by_pattern(items[3], ".x.x."),
        " ".join(items[5].split()[:12]),
        " ".join(random.Random(0).sample(items[6].split(), 40)),
        "quoth the zyzzyva nevermore forty two",
    ]
    rows = [
        (
            item_id,
            f"{generate_text(50 + item_id, 7 * item_id)} {text} {generate_text(70, 9)}",
        )
        for item_id, text in injected_leaks.items()
    ]
    rows += [(7, f"{generate_text(30, 30_000)} {items[7]}"), rows[0], (None, items[8])]
    rows += enumerate(
        [
            *hard_negatives,
            *EDGE_CASE_TEXTS,
            *(generate_text(s, 300) for s in range(200, 230)),
        ],
        100,
    )
    benchmark = [
        (item_id, text, "forty two" if item_id == 3 else None)
        for item_id, text in enumerate(items)
    ]
    benchmark += [benchmark[0], (20, None, None), (None, "", ""), (22, "?!", None)]

    with configured(spark, {BENCHMARK_BYTES.key: block_bytes}):
        benchmark_df = add_conflicting_columns(
            create_local_df(spark, benchmark, BENCHMARK_SCHEMA)
        )
        result = find_leaks(documents(spark, rows), benchmark_df).collect()
    assert len(result) == len(rows) - 1
    leaks = {
        row.doc_id: [match.item_id for match in row.matches]
        for row in result
        if row.contaminated
    }
    assert leaks == {item_id: [item_id] for item_id in [*injected_leaks, 7]} | {
        None: [8]
    }


def test_detects_item_present_in_a_third_of_documents(spark):
    items = [(item_id, generate_text(item_id, 30), None) for item_id in range(300)]
    rows = [
        (
            n,
            f"{generate_text(1_000 + n, n % 40)} {items[0][1] if n % 3 == 0 else ''} {generate_text(2_000 + n, 9)}",
        )
        for n in range(600)
    ]
    result = find_leaks(
        documents(spark, rows), create_local_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert {row.doc_id for row in result.where("contaminated").collect()} == set(
        range(0, 600, 3)
    )


@pytest.mark.parametrize("item_count", [1, 300])
@pytest.mark.parametrize(
    "leak",
    [
        " ".join(generate_text(0, 40).split()[5:18]),
        replace_words_by_pattern(generate_text(0, 40), "...x"),
    ],
    ids=["excerpt", "paraphrase"],
)
def test_detects_partial_leak_present_in_a_third_of_documents(spark, leak, item_count):
    items = [
        (item_id, generate_text(item_id, 40), None) for item_id in range(item_count)
    ]
    rows = [
        (
            n,
            f"{generate_text(1_000 + n, n % 40)} {leak if n % 3 == 0 else ''} {generate_text(2_000 + n, 9)}",
        )
        for n in range(600)
    ]
    result = find_leaks(
        documents(spark, rows), create_local_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert {row.doc_id for row in result.where("contaminated").collect()} == set(
        range(0, 600, 3)
    )


@pytest.mark.parametrize("evidence", [LeakCriteria(), LeakCriteria(closeness=np.inf)])
def test_leaks_match_sliding_window_search_regardless_of_similarity_threshold(
    spark, evidence
):
    def contains_leak(words: list[str], item: list[str], answer: str | None) -> bool:
        window_size = 48 + max(len(item) - 16, 0) * 5 // 4
        answer_text = answer or " ".join(item[-4:])
        return any(
            evidence.convicts(
                len(item),
                longest_common_subsequence_length(item, window),
                longest_common_substring_length(item, window),
                f" {answer_text} " in f" {' '.join(window)} ",
            )
            for window in (
                words[start : start + window_size] for start in range(len(words))
            )
        )

    lengths = [1, 3, 8, 12, 13, 17, 30, 70]
    items = [
        (
            item_id,
            generate_text(item_id, length, 150),
            "forty two" if item_id % 2 else None,
        )
        for item_id, length in enumerate(lengths)
    ]
    # Randomly delete and insert words to get synthetic cases on both sides of every threshold.
    rng, rows = random.Random(0), []
    for n in range(240):
        keep_prob, gap_limit = rng.choice([0.5, 0.7, 0.9]), rng.choice([1, 2, 4, 9])
        words = [
            word
            for word in items[n % len(items)][1].split()
            if rng.random() < keep_prob
        ]
        fillers = (
            generate_text(rng.getrandbits(30), rng.randrange(gap_limit), 150)
            for _ in words
        )
        interleaved = list(map(" ".join, zip(words, fillers)))
        suffix = rng.choice(["", "forty two"])
        rows.append(
            (n, " ".join([generate_text(100 + n, n % 50, 150), *interleaved, suffix]))
        )

    expected = {
        (n, item_id)
        for n, text in rows
        for item_id, item, answer in items
        if contains_leak(text.split(), item.split(), answer)
    }
    result = find_leaks(
        documents(spark, rows),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
        evidence,
    ).collect()
    assert {item_id for _, item_id in expected} == set(range(len(items)))
    assert {
        (row.doc_id, match.item_id) for row in result for match in row.matches
    } == expected


def test_empty_benchmark_flags_no_documents(spark):
    result = find_leaks(
        documents(spark, [(1, generate_text(1, 50))]),
        create_local_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert tuple(result.first()) == (1, False, [])


def test_query_is_consistent_with_exhaustive_ngram_search(spark, medium_dir):
    def get_ngrams(text: str, length: int) -> set[tuple]:
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(words[shift:] for shift in range(length))))

    def find_overlapping_doc_ids(length: int) -> set[int]:
        benchmark_ngrams = set().union(
            *(get_ngrams(item.text, length) for item in benchmark)
        )
        return {
            doc.doc_id
            for doc in docs
            if not benchmark_ngrams.isdisjoint(get_ngrams(doc.text, length))
        }

    docs, benchmark = (
        load(spark, medium_dir, name).collect() for name in ("documents", "benchmark")
    )
    result = queries.benchmark_leaks(spark, medium_dir).collect()
    flagged = {row.doc_id for row in result if row.contaminated}
    assert (
        len(result) == len(docs)
        and flagged
        and find_overlapping_doc_ids(13) <= flagged <= find_overlapping_doc_ids(6)
    )
