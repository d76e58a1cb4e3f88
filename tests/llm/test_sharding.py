"""Test that shards have exact sizes and that the shuffle is uniform and reproducible."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, when

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from thermocline.llm import queries
from thermocline.llm.sharding import sample_communication_matrix, shuffle_into_shards
from thermocline.sources.datasets import load


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    expected_sizes = [
        len(rows) // n_shards + (shard < len(rows) % n_shards)
        for shard in range(n_shards)
    ]
    assert [sorted(slots_by_shard[shard]) for shard in range(n_shards)] == [
        list(range(n)) for n in expected_sizes
    ]


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    source_sizes = np.array([3, 6, 1])
    target_sizes = np.array([4, 6])
    observed = Counter(
        sample_communication_matrix(source_sizes, target_sizes, rng)[1, 0]
        for _ in range(5_000)
    )
    for count in range(5):
        expected_prob = math.comb(4, count) * math.comb(6, 6 - count) / math.comb(10, 6)
        assert observed[count] / 5_000 == pytest.approx(expected_prob, abs=0.02)


def test_communication_matrix_totals_are_exact_for_trillions_of_rows():
    source_sizes = np.array([2 * 10**12, 0, 10**12 + 3])
    target_sizes = np.full(3, 10**12 + 1)
    matrix = sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(0)
    )
    assert (matrix.sum(1) == source_sizes).all() and (
        matrix.sum(0) == target_sizes
    ).all()


def test_shuffle_is_uniform_and_depends_only_on_seed(spark):
    def collect_assignments(n_partitions: int, seed: int) -> list:
        df = spark.range(6_000, numPartitions=n_partitions)
        return sorted(shuffle_into_shards(df, 5, seed=seed).collect())

    baseline = collect_assignments(2, seed=0)
    repartitioned = collect_assignments(7, seed=0)
    reseeded = collect_assignments(2, seed=1)
    assert baseline == repartitioned != reseeded
    assert_shards_balanced_and_contiguous(baseline, 5)
    ids, shards, slots = np.array(baseline).T
    bucket_counts = np.bincount(ids // 1_200 * 20 + shards * 4 + slots // 300)
    assert ((bucket_counts - 60) ** 2 / 60).sum() < 120


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_distributed_across_shards_and_slots(spark, hot_id):
    doc_id = when(col("id") < 2_000, hot_id).otherwise(col("id"))
    skewed_df = spark.range(6_000).select(
        doc_id.alias("doc_id"), F.hex("id").alias("text")
    )
    actual = shuffle_into_shards(skewed_df, 5).collect()
    assert_shards_balanced_and_contiguous(actual, 5)
    hot_key_buckets = [
        row.shard * 4 + row.slot // 300 for row in actual if row.doc_id == hot_id
    ]
    assert ((np.bincount(hot_key_buckets, minlength=20) - 100) ** 2 / 100).sum() < 40
    is_hot_key = [
        row.doc_id == hot_id for row in sorted(actual, key=lambda row: row[2:])
    ]
    assert np.diff(is_hot_key).mean() == pytest.approx(2 * (1 / 3) * (2 / 3), abs=0.03)


@pytest.mark.parametrize("shards", [1, 24])
def test_edge_case_rows_pass_through_unchanged(spark, shards):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "other"),
        (None, "a"),
        (None, "b" * 2_000_000),
    ]
    extra_columns = {"shard": lit("old"), "odd.name": create_map(lit("k"), "doc_id")}
    actual = shuffle_into_shards(
        documents(spark, rows).withColumns(extra_columns), shards
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(
        row.source == "extra" and row["odd.name"] == {"k": row.doc_id} for row in actual
    )
    assert_shards_balanced_and_contiguous(actual, shards)


def test_query_shards_all_documents_without_python_udfs(spark, sample_dir):
    result_df = queries.document_shards(spark, sample_dir)
    actual = result_df.collect()
    docs = load(spark, sample_dir, "documents").collect()
    assert_shards_balanced_and_contiguous(actual, 24)
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    assert sorted(row[:4] for row in actual) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD|SinglePartition", plan)
