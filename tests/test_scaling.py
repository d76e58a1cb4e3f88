"""Test shuffle counts and the number of rows per task."""

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_distinct,
    date_trunc,
    expr,
    floor,
    input_file_name,
    lit,
    make_dt_interval,
    nullif,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
    zeroifnull,
)

from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.test_pipeline import fail
from tests.test_plans import find_shuffles
from thermocline import Lake, settings
from thermocline.analytics.queries import error_reliability
from thermocline.operators.daily import reduce_by_day
from thermocline.operators.skew import KeySet
from thermocline.plans import (
    corrections,
    gold,
    incremental,
    maintenance,
    queries,
    silver,
)
from thermocline.plans.refresh import refresh
from thermocline.plans.step_queries import dedup_readings
from thermocline.quality import discards, profiles
from thermocline.quality.queries import delivery_reconciliation
from thermocline.schema import BRONZE_SCHEMA, RAW_COLUMNS
from thermocline.session import get_tuned_session, scratch_folder, create_local_df
from thermocline.sources import files
from thermocline.sources.csv_files import read_csv, write_csv
from thermocline.sources.datasets import create_scratch_lake
from thermocline.sources.table import Table
from thermocline.streaming.layers import GoldStream, SilverStream
from thermocline.streaming.queries import stream_sliding_metrics
from thermocline.streaming.replay import replay_by_ingestion_time

NUM_READINGS = 24_000
TASK_ROWS = 2_000
SAMPLE_CSV_LINE = "M0,2026-01-01T00:00:00,70,2,5,OK"


def make_synthetic_bronze(spark, num_rows=480, seconds_apart=300):
    """Generate synthetic bronze readings for 20 machines in a single ingestion run."""
    event_time = timestamp_seconds(
        1_767_225_600 + floor(col("id") / 20) * seconds_apart
    )
    return (
        spark.range(num_rows, numPartitions=1)
        .select(
            concat(lit("M"), col("id") % 20),
            event_time.cast("string"),
            *(pmod(F.hash("id", lit(n)), lit(100)).cast("string") for n in range(3)),
            when(col("id") % 7 == 0, "ERROR").otherwise("OK"),
            lit("2026-01-20").cast("timestamp"),
            lit("gateway.csv"),
        )
        .toDF(*BRONZE_SCHEMA.names)
    )


def get_max_partitions_per_hour(readings, partition_expr):
    hour = date_trunc("hour", "timestamp")
    grouped = readings.withColumn("place", partition_expr).groupBy("machine_id", hour)
    return (
        grouped.agg(count_distinct("place").alias("places"))
        .agg(F.max("places"))
        .first()[0]
    )


@pytest.fixture
def writes(spark, monkeypatch, capsys) -> Iterator[dict[str, list[str]]]:
    """Capture each table's write plans in a session with many shuffle partitions."""
    original_write, plans = Table._write, {}

    def explain_and_write(table, df):
        df.explain()
        plans.setdefault(table.location.rpartition("/")[2], []).append(
            capsys.readouterr().out
        )
        return original_write(table, df)

    monkeypatch.setattr(Table, "_write", explain_and_write)
    with configured(spark, {"spark.sql.shuffle.partitions": "17"}):
        yield plans


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_refresh_with_publish_shuffles_readings_once(lake, deliver, writes):
    refresh(lake, deliver(SAMPLE_CSV_LINE), publish=True)
    assert [len(find_shuffles(plan)) for plan in writes["silver"]] == [1]


@pytest.mark.usefixtures("uncoalesced")
def test_write_clusters_each_machine_hour_in_one_file(spark, lake):
    lake.silver.overwrite(silver.parse(make_synthetic_bronze(spark)))
    assert get_max_partitions_per_hour(lake.silver.read(), input_file_name()) == 1


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(spark, capsys):
    hot_key_df = make_synthetic_bronze(spark).withColumns(
        {"machine_id": lit("M0"), "timestamp": lit("?")}
    )
    readings = silver.parse(
        make_synthetic_bronze(spark).union(hot_key_df).repartition(2)
    )
    with configured(spark, {settings.GROUP_ROWS.key: "50"}):
        deduplicated = reduce_by_day(readings, silver.survivors)
    deduplicated.explain()
    assert re.search(
        r"hashpartitioning\(machine_id.*\n.*partial_", capsys.readouterr().out
    )
    assert_same_rows(deduplicated, silver.survivors(readings))


# Scan and adaptive shuffle partitions are sized in bytes, so their row counts are approximate.
MAX_TASK_ROWS = 2 * TASK_ROWS


@pytest.fixture(scope="module")
def fleet_tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("fleet")
    bronze_df = make_synthetic_bronze(spark, NUM_READINGS)
    raw_df = make_synthetic_bronze(spark).select(*RAW_COLUMNS)
    tables = {
        "bronze_readings": bronze_df,
        "silver_readings": silver.parse(bronze_df).withColumn(
            "processed_at", col("ingested_at")
        ),
        "raw_readings": raw_df,
        "raw_readings_wide": raw_df.withColumn("humidity_pct", lit("41")),
    }
    for name, df in tables.items():
        df.write.option("parquet.block.row.count.limit", 500).parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def fleet_dir(spark, fleet_tables) -> Iterator[str]:
    """Provide a dataset far above the task row limit that Spark would otherwise run as one task."""
    small_task_conf = {
        settings.TASK_ROWS.key: str(TASK_ROWS),
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with configured(spark, small_task_conf):
        yield fleet_tables


def get_max_partition_rows(df, partition_expr):
    return (
        df.select(partition_expr.alias("place"))
        .groupBy("place")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_large_lake_is_scanned_in_bounded_tasks(spark, fleet_dir):
    bronze_df = create_scratch_lake(spark, fleet_dir, "bronze").bronze.read()
    assert get_max_partition_rows(bronze_df, spark_partition_id()) <= MAX_TASK_ROWS


def test_tuned_session_inherits_config_without_modifying_parent(spark):
    conf = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with configured(spark, conf):
        before = spark.conf.getAll
        tuned_session = get_tuned_session(spark, 4_000_000_000)
        assert spark.conf.getAll == before
    assert [tuned_session.conf.get(key) for key in conf] == ["Asia/Tokyo", str(2**20)]
    assert tuned_session.conf.get("spark.sql.shuffle.partitions") == "1000"
    assert get_tuned_session(spark, 1_000_000) is spark


def test_compaction_uses_concurrent_writers_to_avoid_sorting(
    spark, fleet_dir, monkeypatch
):
    original_compact = maintenance.compact
    writer_limits = []

    def compact_spy(table):
        writer_limits.append(
            int(table.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        return original_compact(table)

    monkeypatch.setattr(maintenance, "compact", compact_spy)
    (day,) = queries.bronze_compaction(spark, fleet_dir).collect()
    assert (day.row_count, day.distinct_rows, day.files_after) == (
        NUM_READINGS,
        NUM_READINGS,
        1,
    )
    assert min(writer_limits) > 1


def test_resumed_refresh_shuffles_readings_once(lake, deliver, writes, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.silver, "overwrite", fail)
        refresh(lake, deliver(SAMPLE_CSV_LINE), run_id="night")
    refresh(lake, deliver(SAMPLE_CSV_LINE), run_id="night")
    assert [len(find_shuffles(plan)) for plan in writes["silver"]] == [1]


@pytest.fixture
def small_broadcasts(spark) -> Iterator[None]:
    limits = {
        settings.BROADCAST_BYTES.key: "256",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, limits):
        yield


@pytest.mark.usefixtures("small_broadcasts")
def test_large_key_set_prefilters_without_shuffle_and_matches_exactly(spark, capsys):
    df = spark.range(2_000).select(nullif("id", lit(0)).alias("id"))
    is_member = zeroifnull("id") % 50 == 0
    keys = KeySet(df.where(is_member))
    candidates, excluded = keys.screen(df)
    candidates.explain()
    assert not keys.is_small and not find_shuffles(capsys.readouterr().out)
    assert 2_000 - excluded.count() == candidates.count() < 200
    assert_same_rows(keys.among(df), df.where(is_member))
    assert_same_rows(keys.outside(df), df.where(~is_member))


@pytest.mark.usefixtures("small_broadcasts")
def test_gold_batch_aggregates_before_joining_to_affected_hours(spark, lake, writes):
    job = GoldStream(lake)
    df = make_synthetic_bronze(spark)
    job.apply(job.prepare(df), 0)
    (plan,) = writes["gold"]
    assert plan.rindex("SortMergeJoin") < plan.index("partial_avg")
    assert_same_rows(
        job.result().drop("aggregated_at"), gold.hourly_metrics(silver.clean(df))
    )


def test_orc_refresh_shuffles_readings_once(spark, tmp_path, deliver, writes):
    refresh(Lake(spark, str(tmp_path / "moved"), "orc"), deliver(SAMPLE_CSV_LINE))
    assert [len(find_shuffles(plan)) for plan in writes["silver"]] == [1]


@pytest.mark.usefixtures("small_broadcasts")
def test_unique_keys_are_filtered_out_before_discards_are_shuffled(spark, capsys):
    duplicates = make_synthetic_bronze(spark, 40)
    dropped = discards.discarded(make_synthetic_bronze(spark).union(duplicates))
    dropped.explain()
    assert re.search("BroadcastHashJoin.*LeftSemi", capsys.readouterr().out)
    assert_same_rows(dropped, duplicates.withColumn("reason", lit("superseded")))


def test_reliability_parallelism_scales_with_input_size(spark, fleet_dir):
    machines = error_reliability(spark, fleet_dir).withColumn(
        "task", spark_partition_id()
    )
    assert len({machine.task for machine in machines.collect()}) >= 4


@pytest.fixture
def long_lake(spark, lake) -> Lake:
    """Build a lake with 17 days of readings, enough to trigger repartitioning on write."""
    lake.bronze.append(make_synthetic_bronze(spark, 17 * 20, seconds_apart=86_400))
    silver.rebuild_silver(lake)
    gold.rebuild_gold(lake)
    return lake


def test_rollback_does_not_shuffle_unaffected_readings(long_lake, writes):
    duplicates = long_lake.bronze.read().where("machine_id = 'M0'")
    bad_delivery = duplicates.withColumn("source_file", lit("resent.csv"))
    long_lake.bronze.append(bad_delivery)
    corrections.roll_back_files(long_lake, bad_delivery)
    assert not find_shuffles(writes["silver"][-1].partition("FileScan")[0])
    assert long_lake.silver.read().count() == 17 * 20


def test_machine_id_repair_does_not_shuffle_unaffected_readings(
    spark, long_lake, writes
):
    corrections.repair_machine_ids(
        long_lake, create_local_df(spark, [("M-0",)], "machine_id string")
    )
    assert not find_shuffles(writes["silver"][-1].partition("FileScan")[0])
    assert long_lake.silver.read().where("machine_id = 'M-0'").count() == 17


def test_schema_widening_shuffles_readings_once_per_rebuild(spark, fleet_dir, writes):
    assert "humidity_pct" in queries.silver_schema_widening(spark, fleet_dir).columns
    assert [len(find_shuffles(plan)) for plan in writes["silver"]] == [1, 1]


def test_csv_export_limits_rows_per_file(spark, tmp_path):
    with configured(spark, {settings.TASK_ROWS.key: "100"}):
        write_csv(make_synthetic_bronze(spark), f"{tmp_path}/export")
    exported = read_csv(spark, f"{tmp_path}/export", multiline=True)
    assert (exported.count(), get_max_partition_rows(exported, input_file_name())) == (
        480,
        100,
    )


@pytest.mark.usefixtures("uncoalesced")
def test_silver_stream_clusters_readings_by_machine_hour(spark, lake):
    SilverStream(lake).apply(make_synthetic_bronze(spark), 0)
    silver_df = lake.silver.read()
    assert get_max_partitions_per_hour(silver_df, spark_partition_id()) == 1
    parquet_df = spark.read.parquet(*silver_df.inputFiles())
    assert get_max_partitions_per_hour(parquet_df, input_file_name()) == 1


@pytest.mark.usefixtures("small_broadcasts")
def test_large_gold_update_prefilters_readings_before_aggregation(long_lake, writes):
    before = long_lake.gold.read().drop("aggregated_at")
    incremental.update_gold(
        long_lake, long_lake.bronze.read().where("machine_id = 'M0'")
    )
    assert re.search("partial_avg.*BroadcastHashJoin", writes["gold"][-1], re.DOTALL)
    assert_same_rows(long_lake.gold.read().drop("aggregated_at"), before)


def test_merge_across_many_days_shuffles_readings_once(long_lake, writes):
    assert incremental.merge_into_silver(long_lake, long_lake.bronze.read()) == (
        0,
        0,
        0,
    )
    assert len(find_shuffles(writes["silver"][-1])) == 1


def test_deduplication_runs_in_bounded_tasks(spark, fleet_dir):
    deduplicated = dedup_readings(spark, fleet_dir)
    assert get_max_partition_rows(deduplicated, spark_partition_id()) <= MAX_TASK_ROWS


def test_silver_is_cleaned_and_written_in_bounded_tasks(spark, fleet_dir):
    cleaned = queries.silver_clean(spark, fleet_dir)
    assert cleaned.count() == NUM_READINGS
    assert get_max_partition_rows(cleaned, input_file_name()) <= TASK_ROWS


def test_file_reconciliation_scans_in_bounded_tasks(spark, fleet_dir, monkeypatch):
    original_reconcile = discards.reconcile_files

    def reconcile_spy(bronze_df):
        assert get_max_partition_rows(bronze_df, spark_partition_id()) <= MAX_TASK_ROWS
        return original_reconcile(bronze_df)

    monkeypatch.setattr(discards, "reconcile_files", reconcile_spy)
    assert delivery_reconciliation(spark, fleet_dir).first().kept == NUM_READINGS


@pytest.mark.usefixtures("uncoalesced")
def test_refresh_writes_each_machine_hour_to_one_file(spark, lake, deliver):
    lake.bronze.append(make_synthetic_bronze(spark))
    refresh(lake, deliver(SAMPLE_CSV_LINE))
    assert get_max_partitions_per_hour(lake.silver.read(), input_file_name()) == 1


def test_sliding_windows_are_aggregated_in_bounded_tasks(spark, fleet_dir):
    windows = stream_sliding_metrics(spark, fleet_dir)
    assert windows.agg(F.sum("reading_count")).first()[0] == 4 * NUM_READINGS
    assert get_max_partition_rows(windows, spark_partition_id()) <= MAX_TASK_ROWS


def test_stored_and_published_layers_use_zstd_compression(lake, deliver, tmp_path):
    refresh(lake, deliver(SAMPLE_CSV_LINE), publish=True)
    footers = map(pq.read_metadata, tmp_path.glob("lake/**/*.parquet"))
    assert [footer.row_group(0).column(0).compression for footer in footers] == [
        "ZSTD"
    ] * 6


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_compacted_file_is_splittable(spark, tmp_path, file_format):
    bronze = Lake(spark, str(tmp_path), file_format).bronze
    limits = {
        settings.TASK_ROWS.key: str(TASK_ROWS),
        "spark.sql.files.maxPartitionBytes": "4k",
    }
    with configured(spark, limits):
        bronze.append(make_synthetic_bronze(spark, NUM_READINGS).repartition(3))
        maintenance.compact(bronze)
        assert len(bronze.read().inputFiles()) == 1
        assert (
            get_max_partition_rows(bronze.read(), spark_partition_id()) <= MAX_TASK_ROWS
        )


def test_day_partitions_are_compacted_in_parallel_without_shuffle(spark, lake, writes):
    readings = silver.parse(make_synthetic_bronze(spark, 3 * 20, seconds_apart=86_400))
    lake.silver.append(readings.repartition(2))
    assert len(maintenance.compact(lake.silver)) == 3
    assert "Exchange" not in writes["silver"][-1]
    task_ids = [
        re.search(r"/part-(\d+)", file)[1] for file in lake.silver.read().inputFiles()
    ]
    assert len(task_ids) == len(set(task_ids)) == 3
    assert_same_rows(lake.silver.read(), readings)


def test_staged_batch_is_compressed_and_deleted_after_apply(spark, lake, monkeypatch):
    scratch_root = scratch_folder(spark, "any").rpartition("/")[0]
    existing = set(files.list_children(spark, scratch_root))
    job = SilverStream(lake)
    sizes = []

    def get_staged_bytes():
        added = set(files.list_children(spark, scratch_root)) - existing
        return files.stored_bytes(spark, *(f"{scratch_root}/{name}" for name in added))

    monkeypatch.setattr(
        job, "store", lambda df, *_: sizes.append(get_staged_bytes() / df.count())
    )
    job.apply(make_synthetic_bronze(spark, NUM_READINGS), 0)
    (bytes_per_reading,) = sizes
    assert 0 < bytes_per_reading < 10 and get_staged_bytes() == 0


def adopt_daily_runs(lake, folder, days):
    df = make_synthetic_bronze(lake.spark, days * 20, seconds_apart=86_400)
    df.withColumn("ingested_at", col("timestamp").cast("timestamp")).write.parquet(
        folder
    )
    lake.bronze.adopt(folder)


@pytest.mark.parametrize(("days", "expected"), [(3, 0), (20, 1)])
def test_migration_shuffles_only_files_spanning_many_days(
    lake, tmp_path, writes, days, expected
):
    adopt_daily_runs(lake, f"{tmp_path}/history", days)
    target_lake = Lake(lake.spark, f"{tmp_path}/moved", "orc")
    assert maintenance.migrate(lake, target_lake) == {"bronze": days * 20}
    assert [len(find_shuffles(plan)) for plan in writes["bronze"]] == [expected]


def test_external_files_spanning_few_days_are_partitioned_without_shuffle(
    lake, tmp_path, writes
):
    adopt_daily_runs(lake, f"{tmp_path}/history", 3)
    lake.bronze.replace_days(lake.bronze.read().limit(0), ["2026-01-01"], arranged=True)
    assert not find_shuffles(writes["bronze"][-1])
    assert (len(lake.bronze.day_folders()), lake.bronze.read().count()) == (2, 40)


@pytest.mark.usefixtures("small_broadcasts")
def test_mark_restored_does_not_shuffle_unaffected_readings(spark, lake, capsys):
    lake.silver.append(silver.parse(make_synthetic_bronze(spark)))
    readings = lake.silver.read()
    rolled_back = make_synthetic_bronze(spark, 20).withColumn(
        "source_file", lit("resent.csv")
    )
    marked = corrections.mark_restored(readings, rolled_back)
    marked.explain()
    assert not find_shuffles(capsys.readouterr().out.partition("FileScan")[0])
    is_first = col("timestamp") == "2026-01-01"
    assert_same_rows(marked, readings.withColumn("restored", is_first))


def test_nonconsecutive_days_are_distributed_across_tasks(spark):
    base_df = silver.parse(make_synthetic_bronze(spark, NUM_READINGS, seconds_apart=48))
    # Spread 16 hours of readings over 8 equally sized days, spaced 12 days apart.
    day_offset = make_dt_interval((floor(F.hour("timestamp") / 2) * 12).cast("int"))
    readings = base_df.withColumn("timestamp", col("timestamp") + day_offset)
    limits = {settings.TASK_ROWS.key: "2100", settings.GROUP_ROWS.key: "400"}
    with configured(spark, limits):
        deduplicated = reduce_by_day(readings, silver.survivors)
    assert get_max_partition_rows(deduplicated, spark_partition_id()) <= MAX_TASK_ROWS
    assert_same_rows(deduplicated, readings)


@pytest.mark.parametrize(("days", "expected"), [(2, 2), (17, 3)])
def test_skewed_hours_are_shuffled_twice_only_if_they_span_many_days(
    spark, capsys, days, expected
):
    daily_df = make_synthetic_bronze(spark, days * 20, seconds_apart=86_400)
    readings = silver.parse(daily_df.withColumn("machine_id", lit("M0"))).repartition(2)
    readings = readings.localCheckpoint()
    with configured(spark, {settings.GROUP_ROWS.key: "10"}):
        deduplicated = reduce_by_day(readings, silver.survivors)
    deduplicated.explain()
    assert len(find_shuffles(capsys.readouterr().out)) == expected
    assert_same_rows(deduplicated, silver.survivors(readings))


@pytest.mark.usefixtures("small_broadcasts")
def test_discards_without_hot_keys_are_shuffled_once(spark, capsys):
    discards.discarded(
        make_synthetic_bronze(spark).union(make_synthetic_bronze(spark, 40))
    ).explain()
    assert len(find_shuffles(capsys.readouterr().out)) == 1


@pytest.mark.usefixtures("small_broadcasts")
def test_hot_and_regular_keys_each_keep_one_row(spark):
    hot_key_df = make_synthetic_bronze(spark, 1).crossJoin(spark.range(60)).drop("id")
    duplicates = make_synthetic_bronze(spark, 40).union(hot_key_df)
    with configured(spark, {settings.GROUP_ROWS.key: "50"}):
        dropped = discards.discarded(make_synthetic_bronze(spark).union(duplicates))
    assert_same_rows(dropped, duplicates.withColumn("reason", lit("superseded")))


def test_machine_ids_are_normalized_once_per_distinct_id(spark, lake, capsys):
    lake.bronze.append(make_synthetic_bronze(spark))
    distinct_ids = lake.bronze.read().select("machine_id").distinct()
    machines = create_local_df(spark, [("M-0",)], "machine_id string")
    misspelled_ids = profiles.with_intended_id(distinct_ids, machines).where(
        "intended IS NOT NULL"
    )
    misspelled_ids.explain()
    below_distinct = (
        capsys.readouterr().out.partition("FileScan")[0].rpartition("Aggregate")[2]
    )
    assert "regexp_replace" not in below_distinct
    assert misspelled_ids.collect() == [("M0", "M-0")]


def test_tombstone_lookup_is_limited_to_days_with_tombstones(spark, lake, writes):
    job = SilverStream(lake)
    df = make_synthetic_bronze(spark, 3 * 20, seconds_apart=86_400)
    overrides = {
        "temperature_celsius": lit("n/a"),
        "ingested_at": expr("TIMESTAMP '2026-01-21'"),
    }
    job.apply(make_synthetic_bronze(spark, 1).withColumns(overrides), 0)
    job.apply(df, 1)
    assert re.search(r"AS _key.*\n.*Filter.*2026-01-01", writes["silver"][-1])
    assert job.result().count() == 3 * 20 - 1


def test_replayed_runs_use_zstd_compression(spark, lake, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "thermocline.streaming.replay.scratch_folder",
        lambda _, label: f"{tmp_path}/{label}",
    )
    assert (
        replay_by_ingestion_time(
            SilverStream(lake), make_synthetic_bronze(spark), batches=1
        ).count()
        == 480
    )
    footers = map(pq.read_metadata, tmp_path.glob("landing/**/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_silver_files_spanning_few_days_are_written_without_shuffle(
    spark, fleet_tables, writes
):
    hourly_metrics = queries.gold_incremental_update(spark, fleet_tables)
    assert not find_shuffles(writes["silver"][0])
    assert hourly_metrics.agg(F.sum("reading_count")).first()[0] == NUM_READINGS
