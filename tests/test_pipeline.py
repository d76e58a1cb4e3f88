"""Test the layer jobs on a hand-written delivery, including reruns and failures."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import raise_error

from tests.awkward_data import HEADER
from tests.compare import assert_same_rows
from thermocline import Lake
from thermocline.plans import (
    bronze,
    export,
    gold,
    incremental,
    maintenance,
    queries,
    silver,
)
from thermocline.plans.refresh import get_step_results, refresh
from thermocline.plans.step_queries import audit_stamp, source_lineage
from thermocline.schema import RAW_COLUMNS
from thermocline.session import create_local_df
from thermocline.sources.datasets import load
from thermocline.sources.table import NULL_DAY_PARTITION, SchemaMismatchError

# Synthetic readings covering different data quality issues.
EDGE_CASES = """\
A,2026-01-01T00:00:00,70.0,2.0,5.0,OK
A,2026-01-01T00:00:00,70.0,2.0,5.0,OK
A,2026-01-01 00:00:00,70.0,2.0,5.0,OK
A,2026-01-01T00:05:00,80.0,,6.0,ERROR
A,2026-01-01T00:10:00,,9.0,9.0,ERROR
A,2026-01-01T00:59:59,150.0,4.0,4.0,error
A,2026-01-01T01:00:00,200.0,,5.0,
,2026-01-01T00:00:00,75.0,2.5,5.0,OK
B,2026-01-01T00:00:00,hot,2.5,5.0,OK
B,not-a-time,60.0,1.0,n/a,WARN
C,2026-01-01T00:00:00,NaN,1.0,5.0,OK
D,2026-01-01T00:00:00,,1.0,5.0,OK
D,2026-01-01T00:00:00,200.0,1.0,5.0,OK
E,2026-01-01T00:00:00,72.0,1.0,5.0,OK
E,2026-01-01T00:00:00,200.0,1.0,5.0,OK
"""
CORRECTIONS = """\
A,2026-01-01T01:00:00,,,5.0,OK
E,2026-01-01T00:00:00,72.0,1.0,5.0,OK
D,2026-01-01T00:00:00,200.0,1.0,5.0,OK
F,2026-01-03T00:00:00,60.0,1.0,5.0,OK
"""
MIDNIGHT = datetime(2026, 1, 1, tzinfo=UTC)


def counts(lake):
    return [table.read().count() for table in lake.layers.values()]


def fail(*args, **kwargs):
    raise OSError("storage is away")


def test_refresh_builds_expected_gold_and_rerun_grows_only_bronze(spark, lake, deliver):
    steps = refresh(lake, deliver(EDGE_CASES))
    assert [step.rows_written for step in steps] == [15, 8, 6]
    refresh(lake, deliver(EDGE_CASES))
    assert counts(lake) == [30, 8, 6]

    gold_df = lake.gold.read()
    expected = [
        ("A", MIDNIGHT, 100.0, 150.0, 3.0, 5.0, 3, 1, False),
        ("A", MIDNIGHT + timedelta(hours=1), 200.0, 200.0, None, 5.0, 1, 0, True),
        ("B", None, 60.0, 60.0, 1.0, None, 1, 0, False),
        ("C", MIDNIGHT, math.nan, math.nan, 1.0, 5.0, 1, 0, True),
        ("D", MIDNIGHT, 200.0, 200.0, 1.0, 5.0, 1, 0, True),
        ("E", MIDNIGHT, 200.0, 200.0, 1.0, 5.0, 1, 0, True),
    ]
    metrics = gold_df.drop("aggregated_at")
    assert_same_rows(metrics, create_local_df(spark, expected, metrics.schema.toDDL()))
    assert gold_df.select("aggregated_at").distinct().count() == 1


def test_header_only_delivery_creates_empty_layers_with_full_schemas(lake, deliver):
    refresh(lake, deliver(""))
    assert counts(lake) == [0, 0, 0]
    assert [len(table.read().columns) for table in lake.layers.values()] == [8, 9, 10]


def test_missing_or_blank_delivery_path_fails_without_writing(lake, tmp_path):
    with pytest.raises(ValueError, match="delivery location"):
        refresh(lake, " ")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        refresh(lake, str(tmp_path / "absent.csv"))
    assert not any(table.exists() for table in lake.layers.values())


def test_bronze_rejects_delivery_with_extra_columns(lake, deliver):
    bronze.ingest(lake, deliver(EDGE_CASES))
    with pytest.raises(SchemaMismatchError, match="humidity"):
        bronze.ingest(lake, deliver(CORRECTIONS, "wide.csv", f"{HEADER},humidity"))
    assert lake.bronze.read().count() == 15


def test_silver_preserves_extra_column_with_special_characters_in_name(lake, deliver):
    refresh(
        lake,
        deliver("A,2026-01-01,70,2,5,OK,1.5\n", header=f"{HEADER},fw.version (new)"),
    )
    assert lake.silver.read().first()["fw.version (new)"] == "1.5"


def test_new_delivery_supersedes_future_dated_run(lake, deliver):
    bronze.ingest(lake, deliver(EDGE_CASES), at=datetime(2999, 1, 1, tzinfo=UTC))
    refresh(lake, deliver(CORRECTIONS, "later.csv"))
    assert (
        lake.silver.read().where("machine_id = 'E'").first().temperature_celsius == 72.0
    )


def test_incremental_refresh_resumes_and_skips_unaffected_partitions(
    lake, deliver, monkeypatch
):
    refresh(lake, deliver(EDGE_CASES), incremental=True)
    null_day_dirs = lake.gold.day_folders()[NULL_DAY_PARTITION]
    path = deliver(CORRECTIONS, "later.csv")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.gold, "replace_days", fail)
        refresh(lake, path, run_id="later", incremental=True)
    refresh(lake, path, run_id="later", incremental=True)

    rebuilt = gold.hourly_metrics(silver.clean(lake.bronze.read()))
    assert_same_rows(lake.gold.read().drop("aggregated_at"), rebuilt)
    assert lake.gold.day_folders()[NULL_DAY_PARTITION] == null_day_dirs


def test_failed_refresh_resumes_from_persisted_state(spark, lake, deliver, monkeypatch):
    refresh(lake, deliver(EDGE_CASES))
    path = deliver(CORRECTIONS + "G,,1,1,1,OK\n", "later.csv")
    run_id = "2026-01-03T06:00/../a"
    monkeypatch.setattr(lake.silver, "overwrite", fail)
    with pytest.raises(OSError, match="storage is away"):
        refresh(lake, path, run_id=run_id)
    assert counts(lake) == [20, 8, 6]

    refresh(Lake(spark, lake.location), path, run_id=run_id)
    assert counts(lake) == [20, 9, 7]
    outcomes = [step.outcome for step in get_step_results(lake, run_id)]
    assert outcomes == [
        "succeeded",
        "failed",
        "not_run",
        "skipped",
        "succeeded",
        "succeeded",
    ]


def test_refresh_interrupted_after_append_does_not_append_again(lake, deliver):
    bronze.ingest(lake, deliver(EDGE_CASES), delivery_id="nightly")
    refresh(lake, deliver(EDGE_CASES), run_id="nightly")
    assert counts(lake) == [15, 8, 6]


def test_merge_matches_full_rebuild_and_is_idempotent(lake, deliver):
    refresh(lake, deliver(EDGE_CASES))
    since = bronze.next_ingest_time(lake)
    bronze.ingest(lake, deliver(CORRECTIONS, "later.csv"), at=since)

    assert incremental.merge_since(lake, since) == (1, 1, 1)
    merged = lake.silver.read()
    assert incremental.merge_since(lake, since) == (0, 0, 0)
    assert_same_rows(lake.silver.read(), merged)

    rebuilt = silver.clean(lake.bronze.read())
    assert_same_rows(merged.drop("processed_at"), rebuilt)
    assert_same_rows(
        lake.gold.read().drop("aggregated_at"), gold.hourly_metrics(rebuilt)
    )


def test_backfill_rewrites_only_requested_days_and_is_idempotent(lake, deliver):
    refresh(lake, deliver(EDGE_CASES))
    bronze.ingest(lake, deliver(CORRECTIONS, "later.csv"))
    before = lake.gold.day_folders()
    for _ in range(2):
        assert gold.backfill_gold(lake, date(2026, 1, 2), date(2026, 1, 4)) == 1
    assert lake.gold.read().count() == 7
    assert all(
        lake.gold.day_folders()[day] == folders for day, folders in before.items()
    )


def test_compaction_merges_files_only_if_all_rows_are_preserved(
    lake, deliver, monkeypatch
):
    for hours in (0, 3, 6, 24):
        bronze.ingest(lake, deliver(EDGE_CASES), at=MIDNIGHT + timedelta(hours=hours))
    original = lake.bronze.read()

    with monkeypatch.context() as patch, pytest.raises(
        maintenance.ContentMismatchError
    ):
        patch.setattr(maintenance, "_deal", lambda df, *_: df.distinct())
        maintenance.compact(lake.bronze)
    assert len(lake.bronze.read().inputFiles()) == 4

    assert maintenance.compact(lake.bronze) == ["2026-01-01"]
    assert len(lake.bronze.read().inputFiles()) == 2
    assert_same_rows(lake.bronze.read(), original)
    assert maintenance.compact(lake.bronze) == []


def test_partition_above_target_size_is_compacted_to_multiple_files(
    spark, lake, sample_dir
):
    raw_df = load(spark, sample_dir, "raw_readings").repartition(30)
    lake.bronze.append(bronze.with_lineage(raw_df, at=MIDNIGHT))
    size = maintenance.day_usage(lake.bronze)["2026-01-01"].size
    maintenance.compact(lake.bronze, target_bytes=size // 2 + 1)
    assert maintenance.day_usage(lake.bronze)["2026-01-01"].files == 2


def test_archiving_resumes_without_losing_or_duplicating_rows(
    lake, deliver, monkeypatch
):
    refresh(lake, deliver(EDGE_CASES))
    original = lake.silver.read()
    cutoff = MIDNIGHT + timedelta(minutes=5)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.silver, "replace_days", fail)
        maintenance.archive_before(lake, cutoff)

    assert [maintenance.archive_before(lake, cutoff) for _ in range(2)] == [4, 0]
    assert maintenance.archive_before(lake, cutoff + timedelta(minutes=1)) == 1
    assert_same_rows(lake.silver.read().union(lake.archive.read()), original)


def test_csv_export_round_trips(spark, data_dir):
    restored = silver.parse(queries.csv_export(spark, data_dir))
    original = load(spark, data_dir, "silver_readings").select(*RAW_COLUMNS)
    assert (
        restored.exceptAll(original).isEmpty()
        and original.exceptAll(restored).isEmpty()
    )


def test_export_overwrites_previous_export_only_on_success(
    spark, lake, sample_dir, tmp_path
):
    readings = load(spark, sample_dir, "silver_readings")
    location = str(tmp_path / "export")
    assert [export.export_readings(readings.limit(n), location) for n in (5, 3)] == [
        5,
        3,
    ]
    failing_df = readings.withColumn("status", raise_error("lost task").cast("string"))
    with pytest.raises(SparkRuntimeException, match="lost task"):
        export.export_readings(failing_df, location)
    assert (
        spark.read.csv(location, header=True).count()
        == bronze.ingest(lake, location)
        == 3
    )


def test_export_rejects_directory_with_unrelated_files(
    spark, sample_dir, deliver, tmp_path
):
    deliver(EDGE_CASES)
    with pytest.raises(FileExistsError, match="delivery.csv"):
        export.export_readings(
            load(spark, sample_dir, "silver_readings"), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["delivery.csv"]


def test_lineage_records_exact_source_file_name(lake, deliver):
    bronze.ingest(lake, deliver(CORRECTIONS, "gw 1+2%.csv"), source=bronze.file_name())
    assert lake.bronze.read().select("source_file").distinct().collect() == [
        ("gw 1+2%.csv",)
    ]


@pytest.mark.parametrize("query", [audit_stamp, source_lineage])
def test_all_rows_in_run_share_ingestion_timestamp(spark, sample_dir, query):
    ((ingested_at, row_count),) = (
        query(spark, sample_dir).groupBy("ingested_at").count().collect()
    )
    assert abs(datetime.now() - ingested_at) < timedelta(minutes=5)
    assert row_count == load(spark, sample_dir, "raw_readings").count()
