"""Test the Jaccard join against brute force, including candidate groups larger than one tile."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from thermocline.llm import queries, sql
from thermocline.llm.jaccard import (
    TILE_SHINGLES,
    find_similar_pairs,
    find_similarity_groups,
)
from thermocline.llm.links import TASK_LINKS
from thermocline.llm.shingles import ShingleSets, SimilarityThreshold
from thermocline.settings import BROADCAST_BYTES

SMALL_TILE_CONFIG = {
    TILE_SHINGLES.key: "2500",
    TASK_LINKS.key: "100",
    BROADCAST_BYTES.key: "0",
}


def get_shingles(text: str | None, length: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def compute_expected_edges(
    rows: list[tuple], similarity: SimilarityThreshold
) -> set[tuple[int, int]]:
    shingles = {doc_id: get_shingles(text, similarity.words) for doc_id, text in rows}
    return {
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= similarity.percent * len(shingles[a] | shingles[b])
    }


def compute_expected_components(
    rows: list[tuple], similarity: SimilarityThreshold
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for a, b in compute_expected_edges(rows, similarity):
        low, high = sorted((labels[a], labels[b]))
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return labels


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate duplicates, near duplicates around the threshold, a similarity chain and boilerplate."""
    base_text = generate_text(1, 120)
    long_words = generate_text(2, 400).split()
    texts = EDGE_CASE_TEXTS * 2 + [base_text.upper()] * 30
    texts += [replace_random_words(base_text, seed, seed % 4) for seed in range(60)]
    texts += [" ".join(long_words[start : start + 130]) for start in range(0, 120, 6)]
    texts += [" ".join(long_words[250 : 250 + size]) for size in range(1, 140, 3)]
    texts += [
        f"{generate_text(3, 80)} {generate_text(seed, 12)}" for seed in range(10, 30)
    ]
    texts += [
        generate_text(4, 25_000),
        replace_random_words(generate_text(4, 25_000), 1, 50),
    ]
    return list(zip(random.Random(0).sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityThreshold(3, 90),
        SimilarityThreshold(5, 80),
        SimilarityThreshold(1, 50),
    ],
)
def test_signature_and_bitmap_filters_have_no_false_negatives(similarity):
    texts = [text for _, text in make_near_duplicate_corpus()]
    expected = compute_expected_edges(list(enumerate(texts)), similarity)
    shingles = ShingleSets.of(pa.array(texts), similarity.words)
    assert shingles.sizes.tolist() == [
        len(get_shingles(text, similarity.words)) for text in texts
    ]

    keys, rows = similarity.signatures(shingles)
    signatures = [set(keys[rows == row].tolist()) for row in range(len(texts))]
    min_overlap = similarity.signatures_needed(shingles.sizes)
    assert all(
        len(signatures[a] & signatures[b]) >= max(min_overlap[a], min_overlap[b])
        for a, b in expected
    )
    edges = similarity.links(shingles, np.arange(len(texts)), spanning=False)
    assert {(min(a, b), max(a, b)) for a, b, _ in edges} == expected


def test_similarity_threshold_is_inclusive():
    words = generate_text(5, 11).split()
    shingles = ShingleSets.of(
        pa.array([" ".join(words[:size]) for size in (8, 9, 10)]), 1
    )
    assert list(
        SimilarityThreshold(1, 90).links(shingles, np.arange(3), spanning=False)
    ) == [(1, 2, 0.9)]


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (SimilarityThreshold(3, 90), SMALL_TILE_CONFIG),
        (SimilarityThreshold(5, 80), {TILE_SHINGLES.key: "100000"}),
    ],
)
def test_groups_match_brute_force(spark, similarity, limits):
    rows = make_near_duplicate_corpus()
    edge_case_rows = [rows[40], (None, rows[40][1])]
    with configured(spark, limits):
        result = find_similarity_groups(
            documents(spark, rows + edge_case_rows), similarity
        ).collect()
    assert len(result) == len(rows)
    assert {
        row.doc_id: row.component_id for row in result
    } == compute_expected_components(rows, similarity)


def test_document_similar_to_one_member_joins_large_cluster(spark):
    def append_unique_words(text: str, seed: int, num_words: int) -> str:
        return f"{text} {replace_random_words(generate_text(seed, num_words), seed, num_words)}"

    base_text = generate_text(6, 100)
    similarity = SimilarityThreshold(3, 90)
    cluster_texts = [append_unique_words(base_text, seed, 5) for seed in range(600)]
    single_match_texts = [
        append_unique_words(text, seed, 9)
        for seed, text in enumerate(cluster_texts[::60], 1_000)
    ]
    unmatched_texts = [
        append_unique_words(base_text, seed, 8) for seed in range(2_000, 2_005)
    ]
    rows = list(enumerate(cluster_texts + single_match_texts + unmatched_texts))
    with configured(spark, {TILE_SHINGLES.key: "100000"}):
        result = find_similarity_groups(documents(spark, rows), similarity).collect()
    assert [row.component_id for row in sorted(result)] == [0] * 610 + [
        610,
        611,
        612,
        613,
        614,
    ]


def test_finds_all_similar_pairs_between_representatives(spark):
    rows = make_near_duplicate_corpus()
    similarity = SimilarityThreshold(3, 90)
    with configured(spark, {TILE_SHINGLES.key: "8000"}):
        edges, members = find_similar_pairs(documents(spark, rows), similarity)
        result = edges.collect()
        representatives = dict(members.collect())
    texts = dict(rows)
    assert all(
        get_shingles(texts[a], 3) == get_shingles(texts[b], 3)
        for a, b in representatives.items()
    )
    representative_rows = [row for row in rows if representatives[row[0]] == row[0]]
    pairs = sorted((row.left_id, row.right_id) for row in result)
    assert pairs == sorted(compute_expected_edges(representative_rows, similarity))
    assert all(0.9 <= row.jaccard < 1 for row in result)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.SHINGLE_COMPONENTS)
    assert_same_rows(queries.jaccard_groups(spark, sample_dir), expected)
