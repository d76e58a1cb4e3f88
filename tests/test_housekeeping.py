"""Test lake publishing, migration and corrections, including recovery from partial failures."""

from datetime import timedelta

import duckdb
import pytest

from tests.awkward_data import HEADER
from tests.compare import assert_same_rows
from tests.test_pipeline import CORRECTIONS, EDGE_CASES, MIDNIGHT, counts, fail
from thermocline import Lake
from thermocline.plans import bronze, corrections, gold, maintenance, publishing, silver
from thermocline.plans.refresh import refresh
from thermocline.session import create_local_df


def assert_gold_matches_silver(lake):
    assert_same_rows(
        lake.gold.read().drop("aggregated_at"), gold.hourly_metrics(lake.silver.read())
    )


def test_external_readers_see_current_snapshot_after_each_refresh(spark, lake, deliver):
    paths = [publishing.layer_path(lake, layer) for layer in lake.layers]

    def count_published_rows():
        spark_counts = [
            spark.sql(f"SELECT * FROM parquet.`{path}`").count() for path in paths
        ]
        assert spark_counts == [
            len(duckdb.sql(f"FROM '{path}/**/*.parquet'")) for path in paths
        ]
        return spark_counts

    refresh(lake, deliver(""), publish=True)
    assert count_published_rows() == [0, 0, 0]
    refresh(lake, deliver(EDGE_CASES))
    assert count_published_rows() == [15, 8, 6]
    files_before = set(spark.read.parquet(paths[2]).inputFiles())
    refresh(lake, deliver(CORRECTIONS), incremental=True)
    assert count_published_rows() == [19, 8, 6]
    published_df = spark.read.parquet(paths[2])
    assert_same_rows(published_df.drop("utc_day"), lake.gold.read())
    assert files_before & set(
        published_df.inputFiles()
    ), "an untouched day was copied again"


def test_migrated_lake_keeps_file_format_and_is_not_overwritten(
    spark, lake, deliver, tmp_path
):
    refresh(lake, deliver(EDGE_CASES))
    target_lake = Lake(spark, str(tmp_path / "moved"), "orc")
    assert maintenance.migrate(lake, target_lake) == {
        "bronze": 15,
        "silver": 8,
        "gold": 6,
    }
    assert maintenance.migrate(lake, target_lake) == {}

    reopened = Lake(spark, target_lake.location)
    refresh(reopened, deliver(CORRECTIONS), publish=True)
    assert (counts(lake), counts(reopened)) == ([15, 8, 6], [19, 8, 6])
    data_files = [
        file for table in reopened.layers.values() for file in table.read().inputFiles()
    ]
    assert all(file.endswith(".orc") for file in data_files)
    assert spark.read.orc(publishing.layer_path(reopened, "bronze")).count() == 19
    with pytest.raises(maintenance.ContentMismatchError):
        maintenance.migrate(lake, target_lake)


def test_rollback_resumes_and_restores_previous_state(
    spark, lake, deliver, monkeypatch
):
    refresh(lake, deliver(EDGE_CASES))
    original_df = lake.silver.read().drop("processed_at")
    refresh(lake, deliver(CORRECTIONS), source="damaged.csv")
    corrupt_df = lake.bronze.read().where("source_file = 'damaged.csv'")

    for table in (lake.bronze, lake.gold):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(table, "replace_days", fail)
            corrections.roll_back_files(lake, corrupt_df)
    rolled_back_df = corrections.roll_back_files(lake, corrupt_df)

    assert_same_rows(rolled_back_df, corrupt_df)
    assert_same_rows(lake.silver.read().drop("processed_at"), original_df)
    assert_same_rows(silver.clean(lake.bronze.read()), original_df)
    assert_gold_matches_silver(lake)
    restored_df = corrections.mark_restored(lake.silver.read(), rolled_back_df).where(
        "restored"
    )
    assert sorted(row.machine_id for row in restored_df.collect()) == ["A", "D", "E"]


def test_machine_id_repair_resumes_and_is_idempotent(spark, lake, deliver, monkeypatch):
    lines = [
        "P-1,2026-01-01,70",
        "p1,2026-01-01,80",
        " P 1,2026-01-01,80",
        "p1,,60",
        "X,,50",
    ]
    refresh(lake, deliver("\n".join(lines)))
    machines_df = create_local_df(spark, [("P-1",), ("P_1",)], "machine_id string")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(lake.silver, "replace_days", fail)
        corrections.repair_machine_ids(lake, machines_df)

    for _ in range(2):
        repairs = corrections.repair_machine_ids(lake, machines_df)
        marked_df = corrections.mark_repaired(lake.silver.read(), repairs)
        result = marked_df.select(
            "machine_id", "temperature_celsius", "original_id", "merged_rows"
        )
        assert sorted(result.collect()) == [
            ("P-1", 60, "p1", 1),
            ("P-1", 80, "p1", 3),
            ("X", 50, None, 1),
        ]
    assert_gold_matches_silver(lake)


def test_archive_schema_evolves_with_silver(spark, lake, deliver):
    refresh(lake, deliver(EDGE_CASES))
    assert maintenance.archive_before(lake, MIDNIGHT + timedelta(minutes=5)) == 4
    evolved_df = spark.read.csv(
        deliver("W,2026-01-01,70,2,5,OK,41", header=f"{HEADER},humidity"), header=True
    )
    silver.rebuild_silver(lake, bronze.with_lineage(evolved_df))
    assert maintenance.archive_before(lake, MIDNIGHT + timedelta(minutes=5)) == 5
    humidity = dict(lake.archive.read().select("machine_id", "humidity").collect())
    assert humidity == {"A": None, "C": None, "D": None, "E": None, "W": "41"}


def test_bronze_skips_replayed_deliveries_without_accumulating_markers(lake, deliver):
    row_counts = [
        bronze.ingest(lake, deliver(CORRECTIONS), delivery_id=name) for name in "abcabc"
    ]
    assert row_counts == [4, 4, 4, 0, 0, 0] and len(lake.bronze.marks()) == 1


def test_unused_folders_include_auxiliary_tables(spark, lake):
    for _ in range(2):
        lake.table("notes").overwrite(spark.range(1))
    (folder,) = lake.unused_folders()
    assert "/notes/data/" in folder
