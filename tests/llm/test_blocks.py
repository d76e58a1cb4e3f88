"""Test that multi-hop shuffles co-locate keys as a single hop would, with bounded fan-in."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.conftest import configured
from tests.llm.corpus import documents, split_words
from tests.llm.test_jaccard import (
    compute_expected_components,
    make_near_duplicate_corpus,
)
from tests.llm.test_substrings import compute_expected_words
from thermocline.llm.blocks import FAN_OUT, KeyPostings, Hop
from thermocline.llm.jaccard import find_similarity_groups
from thermocline.llm.shingles import SimilarityThreshold
from thermocline.llm.substrings import remove_duplicate_substrings
from thermocline.llm.words import mix64


def group_by_bucket(tables: list[pa.Table]) -> list[pa.Table]:
    combined = pa.concat_tables(tables)
    return [
        combined.filter(pc.field("bucket") == bucket)
        for bucket in combined["bucket"].unique()
    ]


@pytest.mark.parametrize(
    ("buckets", "spans"),
    [
        (1, [1]),
        (211, [211]),
        (4096, [4096]),
        (4097, [65, 65**2]),
        (8_000_000, [2829, 2829**2]),
    ],
)
def test_route_uses_fewest_hops(buckets, spans):
    assert [hop.span for hop in Hop.route(buckets, FAN_OUT.default)] == spans


def test_route_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="at least 2"):
        Hop.route(8, 1)


def test_hot_key_reaches_bucket_with_bounded_fan_in():
    first_hop, *relay_hops = Hop.route(64, 4)
    outputs = []
    for block_id in range(64):
        keys = np.append(7, 1_000 * (block_id + 1) + np.arange(200)).astype(np.uint64)
        block = pa.table({"block": pa.array([block_id], pa.int32())})
        outputs.append(
            first_hop.send(
                block, KeyPostings(np.full(201, 100 + block_id), keys, mix64(keys))
            )
        )
    for hop in relay_hops:
        assert max(map(len, outputs)) == max(map(len, group_by_bucket(outputs))) == 4
        outputs = [hop.relay(bucket_rows) for bucket_rows in group_by_bucket(outputs)]

    postings = [
        (key, row["bucket"], first_id, is_shared)
        for row in pa.concat_tables(outputs).to_pylist()
        for key, first_id, is_shared in zip(
            row["keys"], row["firsts"], row["several"], strict=True
        )
    ]
    keys, buckets, first_ids, is_shared = np.array(postings).T
    assert (buckets == (mix64(keys) >> 16) % 64).all() and len(keys) == 64 * 200 + 4
    assert (
        sorted(first_ids[keys == 7]) == [100, 116, 132, 148]
        and (is_shared == (keys == 7)).all()
    )


def test_multi_hop_substring_dedup_matches_brute_force_and_shuffles_text_once(
    spark, tmp_path
):
    rows = make_near_duplicate_corpus()
    documents(spark, rows).select("doc_id", "text").write.parquet(f"{tmp_path}/docs")
    with configured(spark, {FAN_OUT.key: "3"}):
        result = remove_duplicate_substrings(spark.read.parquet(f"{tmp_path}/docs"), 13)
    assert {
        row.doc_id: split_words(row.text) for row in result.collect()
    } == compute_expected_words(rows, 13)
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and "targets" in plan


def test_groups_match_brute_force_over_three_hops(spark):
    rows = make_near_duplicate_corpus()
    similarity = SimilarityThreshold(3, 90)
    with configured(spark, {FAN_OUT.key: "2"}):
        result = find_similarity_groups(documents(spark, rows), similarity).collect()
    assert {
        row.doc_id: row.component_id for row in result
    } == compute_expected_components(rows, similarity)


def test_multi_hop_substring_dedup_handles_no_duplicates(spark):
    with configured(spark, {FAN_OUT.key: "3"}):
        result = remove_duplicate_substrings(
            documents(spark, [(1, "a b c"), (2, "d e f"), (3, None)]), 2
        )
    assert sorted(result.select("doc_id", "n_removed").collect()) == [
        (1, 0),
        (2, 0),
        (3, 0),
    ]
