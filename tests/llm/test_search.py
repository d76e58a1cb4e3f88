"""Test exact top-k vector search against a brute-force scan."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import configured
from tests.llm.corpus import add_conflicting_columns
from thermocline.llm import queries, search, sql
from thermocline.session import create_local_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    hits = []
    for query_id, query in vectors:
        scores = [
            (-sum(map(int.__mul__, query, v)), candidate_id)
            for candidate_id, v in vectors
            if candidate_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1) if query_id % 10 == 0 else []
        hits += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in top_k
        ]
    return sorted(hits)


@pytest.mark.parametrize("k", [10, 1_000])
def test_top_k_matches_brute_force_on_edge_cases_and_ties(spark, k):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 8)).tolist() + [[0.5] * 8] * 100 + [[0.0] * 8] * 11
    vectors += [[], [-1e-9], [3.0] * 12, [1e6, -1e6], [1e6, -999_999.999]] * 4
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += [(-10, [1e6, 1e6]), (-20, []), (-1, [2.0] * 8), (-1, [2.0] * 8)]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [1e30, -math.inf],
    ]
    all_rows = [
        *rows,
        *zip(range(1_000, 1_050, 10), invalid_vectors),
        (None, [9.0] * 8),
    ]

    limits = {
        search.FILE_COMPONENTS.key: "250",
        search.QUERY_COMPONENTS.key: str(60 * k),
    }
    with configured(spark, limits):
        valid_df = search.quantise(
            add_conflicting_columns(create_local_df(spark, all_rows, EMBEDDINGS_SCHEMA))
        )
        result_df = search.top_k(
            search.build_index(valid_df), valid_df.where("vec_id % 10 = 0"), k
        )
        assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(rows, k)


def run_top_k(spark, rows: list[tuple], k: int) -> list[tuple]:
    vectors_df = search.quantise(create_local_df(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = search.top_k(
        search.build_index(vectors_df), vectors_df.where("vec_id % 10 = 0"), k
    )
    return sorted(map(tuple, result_df.collect()))


@pytest.mark.parametrize(
    "long_ones",
    [
        [(100, [3e6, 0.0]), (101, [0.0, -5e9])],
        [(100, [1e9, 1e9]), (101, [1e9, 2 - 1e9])],
        [(100, [1e9, 0.0]), (101, [-1e9, 0.0])],
        [
            (100, [0.0, 0.0, 1 / 1024]),
            (101, [0.0, 0.0, 9e15]),
            (102, [0.0, 0.0, -9e15]),
        ],
    ],
    ids=["beyond 32 bits", "products cancel", "overflow ranks last", "nearly 64 bits"],
)
def test_top_k_supports_large_magnitude_queries_and_candidates(spark, long_ones):
    rows = [
        *enumerate(np.random.default_rng(0).normal(size=(100, 2)).tolist()),
        *long_ones,
    ]
    assert run_top_k(spark, rows, 10) == brute_force_top_k(rows, 10)


@pytest.mark.parametrize("component", [1e9, -1e9, 1e30])
def test_top_k_raises_when_result_overflows_int64(spark, component):
    with pytest.raises(Exception, match="overflows 64 bits"):
        run_top_k(spark, [(0, [1e9]), (1, [component]), (2, [1.0])], 10)


def test_single_vector_has_no_neighbours(spark):
    vectors_df = search.quantise(
        create_local_df(spark, [(0, [1.0])], EMBEDDINGS_SCHEMA)
    )
    assert search.top_k(search.build_index(vectors_df), vectors_df).collect() == []


def test_index_prunes_most_exact_vector_reads(spark):
    vectors = np.random.default_rng(0).integers(-500, 500, (1_500, 32)).tolist()
    index_df = search.build_index(
        create_local_df(spark, enumerate(vectors), "vec_id long, vector array<long>")
    )
    approximation_file = search.ApproximationFile(index_df.toArrow())
    search.TopKCandidates(
        pa.table({"vec_id": range(20), "vector": vectors[:20]}), k=10
    ).search(approximation_file)
    assert index_df.count() == 1 and approximation_file.reads < 0.03 * 20 * len(vectors)


def test_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql.TOP_INNER_PRODUCTS)
    assert_same_rows(queries.nearest_vectors(spark, sample_dir), expected)
