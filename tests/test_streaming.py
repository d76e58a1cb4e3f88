"""Tests for streaming jobs with out-of-order data, replayed batches and crashes."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, hour, lit, pmod, unix_seconds, xxhash64

from tests.awkward_data import HEADER
from tests.compare import assert_same_rows, run_sql
from tests.conftest import configured
from thermocline.plans import sql as plans_sql
from thermocline.quality.deliveries import audit_lines
from thermocline.schema import RAW_COLUMNS
from thermocline.session import create_local_df
from thermocline.settings import MAX_AMENDMENTS
from thermocline.sources.datasets import load
from thermocline.streaming import sql
from thermocline.streaming.alerts import OverheatAlerts, raise_alerts
from thermocline.streaming.landing import BronzeStream, read_landing_stream
from thermocline.streaming.layers import GoldStream
from thermocline.streaming.machine_state import MachineState
from thermocline.streaming.queries import stream_bronze_ingest
from thermocline.streaming.replay import replay_by_ingestion_time
from thermocline.streaming.windows import (
    FinalizedHourlyMetrics,
    OperatingRunSessionizer,
    SlidingMetrics,
)

MIDNIGHT = datetime(2026, 1, 2, tzinfo=UTC)


def crash_after_batch(job):
    """Patch a job to fail after writing its output but before Spark commits the batch."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("lost the cluster")

    job.apply = apply_then_fail
    return job


def readings(spark, *minute_offsets):
    """Build overheating readings for one machine from (event, ingestion) minutes after midnight."""
    rows = [
        tuple(MIDNIGHT + timedelta(minutes=n) for n in pair) for pair in minute_offsets
    ]
    measures = {"temperature_celsius": 160.0, "vibration_ms2": 2.0, "pressure_bar": 5.0}
    constants = {"machine_id": "A", "status": "OK", **measures}
    timestamps_df = create_local_df(
        spark, rows, "timestamp timestamp, ingested_at timestamp"
    )
    return timestamps_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )


@pytest.mark.parametrize(
    ("job_type", "table", "expected"),
    [
        (GoldStream, "bronze_readings", plans_sql.GOLD_FROM_BRONZE),
        (SlidingMetrics, "silver_readings", sql.SLIDING_WINDOWS),
        (OperatingRunSessionizer, "silver_readings", sql.OPERATING_RUNS),
        (OverheatAlerts, "silver_readings", sql.ALERTS),
    ],
    ids=["gold", "sliding", "sessions", "alerts"],
)
def test_handles_out_of_order_and_replayed_batches(
    spark, lake, awkward_dir, job_type, table, expected
):
    source_df = load(spark, awkward_dir, table)
    for batch_id in (0, 1, 1, 2):
        job = job_type(lake)
        batch_df = source_df.where(pmod(xxhash64("*"), lit(3)) == batch_id)
        job.apply(job.prepare(batch_df), batch_id)
    assert_same_rows(job.result().drop("aggregated_at"), run_sql(awkward_dir, expected))


def test_bronze_ingests_files_exactly_once_after_crash(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "first.csv").write_text(f"{HEADER}\nA,t,1,2,3,OK\nA,t,1,2,3,OK\n")
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        crash_after_batch(BronzeStream(lake)).catch_up(
            read_landing_stream(spark, str(landing_dir))
        )

    (landing_dir / "while stopped.csv").write_text(f"{HEADER}\r\nB,t,1,2,3,OK\r\n")
    BronzeStream(lake).catch_up(read_landing_stream(spark, str(landing_dir)))
    loaded_counts = (
        lake.bronze.read().groupBy("source_file", "status").count().collect()
    )
    assert sorted(loaded_counts) == [
        ("first.csv", "OK", 2),
        ("while stopped.csv", "OK", 1),
    ]


def test_each_file_has_one_ingestion_time_across_multiple_batches(spark, sample_dir):
    lineage_df = stream_bronze_ingest(spark, sample_dir).select(
        "source_file", "ingested_at"
    )
    file_names, ingestion_times = zip(*lineage_df.distinct().collect())
    assert len(set(file_names)) == len(file_names)
    assert len(set(ingestion_times)) > 1


def test_machine_state_recovers_after_crash(spark, lake, awkward_dir, tmp_path):
    silver = load(spark, awkward_dir, "silver_readings")
    source_dir = str(tmp_path / "feed")
    silver.repartition(2).write.parquet(source_dir)
    stream_df = (
        spark.readStream.schema(silver.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        crash_after_batch(MachineState(lake)).catch_up(stream_df)
    MachineState(lake).catch_up(stream_df)
    assert_same_rows(
        MachineState(lake).result(), run_sql(awkward_dir, sql.MACHINE_STATES)
    )


def test_machine_state_writes_only_changed_machines_until_compaction(spark, lake):
    job = MachineState(lake)
    initial_df = readings(spark, (0, 60))
    fleet_df = initial_df.withColumn("machine_id", explode(lit(["A", "B", "C"])))

    def count_written_rows() -> int:
        return spark.read.parquet(
            f"{job.states.location}/data", recursiveFileLookup=True
        ).count()

    def get_reading_counts() -> dict[str, int]:
        return dict(job.result().select("machine_id", "reading_count").collect())

    with configured(spark, {MAX_AMENDMENTS.key: "2"}):
        job.apply(job.prepare(fleet_df), 0)
        job.apply(job.prepare(readings(spark, (0, 60), (5, 60))), 1)
        assert count_written_rows() == 3 + 1 and get_reading_counts() == {
            "A": 2,
            "B": 1,
            "C": 1,
        }
        job.apply(job.prepare(readings(spark, (0, 60), (5, 60), (10, 60))), 2)
    assert len(job.states.unused_folders()) == 3 and job.result().count() == 3
    assert get_reading_counts() == {"A": 3, "B": 1, "C": 1}


def test_publishes_each_hour_once_and_diverts_late_readings(spark, lake, monkeypatch):
    job = FinalizedHourlyMetrics(lake)

    def get_published_counts():
        return sorted(job.result().select(hour("hour"), "reading_count").collect())

    job.apply(readings(spark, (0, 60), (5, 420), (500, 420)), 0)
    assert get_published_counts() == []

    finalizing_batch_df = readings(spark, (10, 420), (15, 421), (70, 421))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job.open, "overwrite", lambda *_: 1 / 0)
        job.apply(finalizing_batch_df, 1)
    job.apply(finalizing_batch_df, 1)
    assert get_published_counts() == [(0, 3)]

    job.apply(readings(spark, (20, 60), (75, 430)), 2)
    job.finish()
    job.finish()
    job.apply(readings(spark, (80, 440)), 3)
    assert get_published_counts() == [(0, 3), (1, 2)]
    assert job.diverted.read().count() == 4


def test_late_reading_updates_alerts_across_midnight_without_rewriting_distant_partitions(
    spark, lake
):
    job = OverheatAlerts(lake)
    week_minutes = 7 * 24 * 60
    job.apply(
        job.prepare(
            readings(spark, (-30, 0), (20, 0), (40, 0), (85, 0), (week_minutes, 0))
        ),
        0,
    )
    distant_partition_dirs = job.alerts.day_folders()["2026-01-09"]
    job.apply(job.prepare(readings(spark, (-45, 0))), 1)

    minute_offset = (unix_seconds("alert_at") - int(MIDNIGHT.timestamp())) / 60
    alerts = job.result().select(minute_offset, "suppressed_count").collect()
    assert sorted(alerts) == [(-45, 1), (20, 1), (85, 0), (week_minutes, 0)]
    assert job.alerts.day_folders()["2026-01-09"] == distant_partition_dirs


def test_alert_in_unchanged_partition_still_suppresses_later_alerts(spark, lake):
    job = OverheatAlerts(lake)
    job.apply(job.prepare(readings(spark, (-10, 0), (10, 0))), 0)
    job.apply(job.prepare(readings(spark, (36 * 60, 0))), 1)
    assert sorted(row.suppressed_count for row in job.result().collect()) == [0, 1]


def test_late_reading_recomputes_only_affected_machine(spark, lake, monkeypatch):
    job = OverheatAlerts(lake)
    daily_offsets = [(day * 24 * 60, 0) for day in range(4)]
    other_machine_df = readings(spark, *daily_offsets).withColumn(
        "machine_id", lit("B")
    )
    job.apply(job.prepare(readings(spark, *daily_offsets).union(other_machine_df)), 0)

    recomputed_ids = []

    def raise_alerts_spy(hot_df, cooldown):
        recomputed_ids.extend(row.machine_id for row in hot_df.collect())
        return raise_alerts(hot_df, cooldown)

    monkeypatch.setattr("thermocline.streaming.alerts.raise_alerts", raise_alerts_spy)
    job.apply(job.prepare(readings(spark, (2 * 24 * 60 + 59, 0))), 1)
    assert recomputed_ids == ["A"] * 3
    assert count_rows_on_disk(job.alerts) == 9 and job.result().count() == 8


def count_rows_on_disk(table):
    return table.spark.read.parquet(
        f"{table.location}/data", recursiveFileLookup=True
    ).count()


def test_write_amplification_is_bounded_across_batches(spark, lake, sample_dir):
    gold = replay_by_ingestion_time(
        GoldStream(lake), load(spark, sample_dir, "bronze_readings"), batches=14
    )
    assert_same_rows(
        gold.drop("aggregated_at"), run_sql(sample_dir, plans_sql.GOLD_FROM_BRONZE)
    )
    for table in (lake.silver, lake.gold):
        assert count_rows_on_disk(table) <= 2 * table.read().count()


def test_single_ingestion_run_is_replayed_in_multiple_batches(spark, lake):
    job = SlidingMetrics(lake)
    replay_by_ingestion_time(
        job, readings(spark, *((minute, 0) for minute in range(30)))
    )
    assert job.has_applied(job.partials, batch_id=2)


def test_ingests_malformed_lines_without_data_loss(spark, lake, tmp_path):
    # Synthetic files with malformed lines.
    lines_by_file = {
        "tab.csv": [HEADER, "\t", '"A,1","say ""hi""",,"'],
        "tab first.csv": ["\t", "B,t,1,2,3,OK"],
        "endless.csv": [HEADER, "C" + ",x" * 1_100_000, '"D"' + ',"y"' * 1_100_000],
        "split.csv": [" " * 99] * 3_000 + [HEADER] + [f"E,{'t' * 99}"] * 5_000,
    }
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in lines_by_file.items():
        (landing_dir / name).write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        BronzeStream(lake).catch_up(read_landing_stream(spark, str(landing_dir)))

    bronze = lake.bronze.read()
    assert sorted(bronze.select(*RAW_COLUMNS).distinct().collect()) == [
        ("\t", None, None, None, None, None),
        ("A,1", 'say "hi"', None, '"', None, None),
        ("B", "t", "1", "2", "3", "OK"),
        ("C", *"xxxxx"),
        ("D", *"yyyyy"),
        ("E", "t" * 99, None, None, None, None),
    ]
    lines = [
        (name, *line)
        for name, file_lines in lines_by_file.items()
        for line in enumerate(file_lines)
    ]
    audit_df = audit_lines(
        create_local_df(
            spark, lines, "file_name string, line_no long, line_text string"
        )
    )
    loaded_counts = dict(bronze.groupBy("source_file").count().collect())
    assert loaded_counts == dict(audit_df.select("file_name", "data_lines").collect())
    assert (
        bronze.where("machine_id = 'E'")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 1
    )
