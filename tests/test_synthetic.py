"""Tests for sampling, fault injection and synthetic feeds: counts, distributions and determinism."""

import math

import pytest
from pyspark.sql.functions import col, count_if, lit, struct, when

from tests.compare import assert_same_rows
from thermocline.operators.sampling import exact_sample
from thermocline.schema import KEY, RAW_COLUMNS
from thermocline.sources.datasets import load
from thermocline.synthetic import feed, queries


def readings(spark, data_dir):
    return load(spark, data_dir, "silver_readings").select(*RAW_COLUMNS)


def assert_matches_target_distribution(pdf):
    """Assert that means, standard deviations and status proportions are within five standard errors."""
    for name in set(feed.SENSOR_DISTRIBUTIONS) & set(pdf):
        values = pdf[name][pdf[name] != 200].dropna()
        target = feed.SENSOR_DISTRIBUTIONS[name]
        std_error = target.deviation / math.sqrt(len(values))
        assert values.mean() == pytest.approx(target.mean, abs=5 * std_error)
        assert values.std() == pytest.approx(
            target.deviation, abs=5 * std_error / math.sqrt(2)
        )
        assert (values == values.round(target.decimals)).all()
    if "status" in pdf:
        for status, proportion in {"OK": 0.6, "WARN": 0.2, "ERROR": 0.2}.items():
            std_error = math.sqrt(proportion * (1 - proportion) / len(pdf))
            assert (pdf.status == status).mean() == pytest.approx(
                proportion, abs=5 * std_error
            )


@pytest.mark.parametrize(
    ("rows", "amount", "expected"),
    [
        (50, {"fraction": 0.03}, 2),
        (150, {"fraction": 0.03}, 4),
        (10, {"fraction": 0.03}, 0),
        (7, {"count": 50}, 7),
        (0, {"count": 5}, 0),
        (20_000_000, {"count": 1_234_567}, 1_234_567),
    ],
)
def test_sample_size_is_exact_and_rounds_half_to_even(spark, rows, amount, expected):
    assert exact_sample(spark.range(rows), ["id"], 1, **amount).count() == expected


@pytest.mark.parametrize(
    "amount", [{}, {"count": 1, "fraction": 0.5}, {"count": -1}, {"fraction": 2}]
)
def test_sample_rejects_invalid_size_arguments(spark, amount):
    with pytest.raises(ValueError):
        exact_sample(spark.range(5), ["id"], 1, **amount)


def test_sample_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="do not identify"):
        exact_sample(spark.range(4).select(lit(0).alias("id")), ["id"], 1, count=2)


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    source_df = readings(spark, sample_dir)
    sample_df = queries.exact_sample(spark, sample_dir)
    assert sample_df.count() == round(0.03 * source_df.count())
    assert sample_df.exceptAll(source_df).isEmpty()
    assert_same_rows(
        exact_sample(source_df.repartition(13), KEY, 7, fraction=0.03), sample_df
    )
    other_seed_df = queries.exact_sample(spark, sample_dir, seed=8)
    assert sample_df.intersect(other_seed_df).count() < 0.15 * sample_df.count()

    sampled_counts = dict(sample_df.groupBy("machine_id").count().collect())
    for machine_id, row_count in source_df.groupBy("machine_id").count().collect():
        assert (
            abs(sampled_counts.get(machine_id, 0) - 0.03 * row_count)
            <= 6 * math.sqrt(0.03 * row_count) + 6
        )


def test_inject_nulls_affects_exact_fractions_and_preserves_other_values(
    spark, data_dir
):
    source_df = readings(spark, data_dir)
    injected_df = queries.inject_nulls(spark, data_dir)
    flag_cols = {
        "temperature_celsius": "temperature_picked",
        "vibration_ms2": "vibration_picked",
    }
    flagged_counts = injected_df.agg(*map(count_if, flag_cols.values())).first()
    assert flagged_counts == (
        round(source_df.count() * 3 / 100),
        round(source_df.count() * 2 / 100),
    )

    keyed_dfs = [df.withColumn("key", struct(*KEY)) for df in (source_df, injected_df)]
    expected_df = (
        keyed_dfs[0]
        .join(keyed_dfs[1].select("key", *flag_cols.values()), "key")
        .drop("key")
    )
    nulled_cols = {
        name: when(~col(flag), col(name)) for name, flag in flag_cols.items()
    }
    assert_same_rows(injected_df, expected_df.withColumns(nulled_cols))


def test_injected_duplicates_match_source_rows(spark, data_dir):
    source_df = readings(spark, data_dir)
    injected_df = queries.inject_duplicates(spark, data_dir)
    duplicates_df = injected_df.where("is_copy").drop("is_copy")
    assert_same_rows(injected_df.where("NOT is_copy").drop("is_copy"), source_df)
    assert (
        duplicates_df.count()
        == duplicates_df.intersect(source_df).count()
        == min(50, source_df.count())
    )


def test_inject_spikes_changes_only_flagged_temperatures(spark, data_dir):
    source_df = readings(spark, data_dir)
    injected_df = queries.inject_spikes(spark, data_dir)
    spikes = [row.temperature_celsius for row in injected_df.where("spiked").collect()]
    assert spikes == [200.0] * min(10, source_df.count())
    assert injected_df.where("NOT spiked").drop("spiked").exceptAll(source_df).isEmpty()
    unchanged_df = source_df.drop("temperature_celsius")
    assert_same_rows(injected_df.select(*unchanged_df.columns), unchanged_df)


def test_dirty_feed_has_expected_counts_and_distributions(spark, sample_dir):
    machine_count = load(spark, sample_dir, "machines").count()
    feed_pdf = queries.generate_dirty_feed(spark, sample_dir).toArrow().to_pandas()
    deduped_pdf = feed_pdf.drop_duplicates(list(KEY))
    assert (len(feed_pdf), len(deduped_pdf)) == (
        500 * machine_count + 50,
        500 * machine_count,
    )
    assert set(feed_pdf.machine_id) == {
        f"MACHINE_{n:03d}" for n in range(1, machine_count + 1)
    }
    assert feed_pdf.timestamp.min() == "2026-01-01T00:00:00"
    assert feed_pdf.timestamp.max() == "2026-01-02T17:35:00"
    assert (feed_pdf.temperature_celsius == 200).sum() == 10
    assert (
        15 * machine_count - 10
        <= deduped_pdf.temperature_celsius.isna().sum()
        <= 15 * machine_count
    )
    assert deduped_pdf.vibration_ms2.isna().sum() == 10 * machine_count
    assert abs(
        deduped_pdf.vibration_ms2.corr(deduped_pdf.pressure_bar)
    ) < 5 / math.sqrt(len(deduped_pdf))
    assert_matches_target_distribution(deduped_pdf)


def test_empty_machines_table_produces_empty_feed(spark, empty_dir):
    assert queries.generate_dirty_feed(spark, empty_dir).isEmpty()


def test_feed_is_deterministic_for_same_seed(spark):
    first_df, same_seed_df, other_seed_df = (
        feed.generate(spark, 3, 100, seed) for seed in (1, 1, 2)
    )
    assert_same_rows(first_df, same_seed_df)
    assert first_df.intersect(other_seed_df).isEmpty()


def test_machine_ids_are_not_truncated_to_three_digits(spark):
    assert (
        feed.build_machine_time_grid(spark, 1000, 1)
        .where("row_no = 999")
        .first()
        .machine_id
        == "MACHINE_1000"
    )


@pytest.mark.parametrize("query", [queries.normal_measures, queries.weighted_status])
def test_values_generated_for_existing_keys_match_target_distribution(
    spark, sample_dir, query
):
    generated_df = query(spark, sample_dir)
    assert_same_rows(
        generated_df.select(*KEY), readings(spark, sample_dir).select(*KEY)
    )
    assert_matches_target_distribution(generated_df.toArrow().to_pandas())
