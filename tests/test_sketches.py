"""Test that sketch estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, now, timestamp_seconds, when

from tests.compare import assert_same_rows, run_sql
from tests.conftest import STRESS_CONFIG, configured
from thermocline.sketches import estimates, queries, sql
from thermocline.sketches.membership import SeenKeys
from thermocline.sources.datasets import load


def index_by_key(table, *keys):
    rows = {tuple(row[key] for key in keys): row for row in table.to_pylist()}
    assert len(rows) == table.num_rows
    return rows


def pair_by_key(estimated, exact, *keys):
    estimated, exact = index_by_key(estimated.toArrow(), *keys), index_by_key(
        exact, *keys
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    estimated = queries.approx_measure_percentiles(spark, data_dir)
    sorted_measures = run_sql(data_dir, sql.SORTED_MEASURES)
    for row, exact in pair_by_key(estimated, sorted_measures, "day", "measure"):
        values, n = exact["ascending"], row["value_count"]
        assert n == len(values)
        for name, quantile in {
            "p01": 0.01,
            "p50": 0.5,
            "p95": 0.95,
            "p99": 0.99,
        }.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * n + 1) <= quantile * n <= max_rank + (0.002 * n + 1)
            )


def test_distinct_key_counts_are_within_two_percent(spark, data_dir):
    estimated = queries.approx_distinct_readings(spark, data_dir)
    for row, exact in pair_by_key(
        estimated, run_sql(data_dir, sql.DISTINCT_KEYS), "ingest_day"
    ):
        assert row["row_count"] == exact["row_count"]
        for name in ("day_keys", "total_keys"):
            assert row[name] == pytest.approx(exact[name], rel=0.02, abs=2)


def test_active_machine_counts_are_within_five_percent(spark, data_dir):
    estimated = queries.approx_active_machines(spark, data_dir)
    for row, exact in pair_by_key(
        estimated, run_sql(data_dir, sql.ACTIVE_MACHINES), "hour"
    ):
        for name in ("active_machines", "error_machines", "overheated_machines"):
            assert row[name] == pytest.approx(
                exact[name], rel=0.05, abs=2 if exact[name] else 0
            )


def test_heavy_hitters_are_reported_and_infrequent_senders_are_not(spark, data_dir):
    keys = ("ingest_day", "machine_id")
    reported = index_by_key(
        queries.approx_heavy_senders(spark, data_dir).toArrow(), *keys
    )
    exact = index_by_key(run_sql(data_dir, sql.SENDER_ROWS), *keys)
    heavy_hitters = {
        key for key, row in exact.items() if row["sent"] >= 0.01 * row["day_rows"]
    }
    assert heavy_hitters <= reported.keys()
    for key, row in reported.items():
        assert row["day_rows"] == exact[key]["day_rows"]
        assert exact[key]["sent"] >= 0.005 * row["day_rows"]
        assert (
            abs(row["estimated_rows"] - exact[key]["sent"]) <= 0.005 * row["day_rows"]
        )


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    n = col("id")
    sender = (
        when(n % 100 == 0, "heavy")
        .when(n % 250 == 1, "light")
        .otherwise(n.cast("string"))
    )
    df = spark.range(400_000).select(
        sender.alias("machine_id"), now().alias("ingested_at")
    )
    (heavy_hitter,) = estimates.find_heavy_hitters(df).collect()
    assert (
        heavy_hitter.machine_id == "heavy"
        and abs(heavy_hitter.estimated_rows - 4000) <= 2000
    )


def test_membership_filter_has_no_false_negatives(spark, data_dir):
    estimated = queries.approx_seen_keys(spark, data_dir)
    pairs = pair_by_key(
        estimated, run_sql(data_dir, sql.SEEN_KEYS), "machine_id", "timestamp"
    )
    assert all(row["copy_count"] == exact["copy_count"] for row, exact in pairs)
    assert all(row["maybe_seen"] for row, exact in pairs if exact["seen"])
    false_positive_flags = [
        row["maybe_seen"] for row, exact in pairs if not exact["seen"]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_persisted_filter_accumulates_keys_with_low_false_positive_rate(
    spark, lake, empty_dir
):
    def make_delivery(start, stop, step):
        event_time = timestamp_seconds(col("id") * 10).cast("string").alias("timestamp")
        keys = spark.range(start, stop, step).select(
            lit("A").alias("machine_id"), event_time
        )
        return keys.to(load(spark, empty_dir, "raw_readings").schema)

    def filter_maybe_seen(df):
        return SeenKeys(lake).screen(df).where("maybe_seen")

    SeenKeys(lake).remember(make_delivery(0, 200_000, 2))
    assert filter_maybe_seen(make_delivery(0, 200_000, 2)).count() == 100_000
    assert filter_maybe_seen(make_delivery(1, 200_000, 2)).count() == 0
    SeenKeys(lake).remember(make_delivery(1, 1_000, 2))
    matches = filter_maybe_seen(make_delivery(0, 2_000, 1))
    assert matches.count() == 1_500
    assert matches.inputFiles() and all(
        "1970-01-01" in file for file in matches.inputFiles()
    )


def test_membership_results_do_not_depend_on_size_limits(spark, sample_dir):
    baseline = queries.approx_seen_keys(spark, sample_dir).toArrow()
    with configured(spark, STRESS_CONFIG):
        assert_same_rows(queries.approx_seen_keys(spark, sample_dir), baseline)
