"""Tests for table writes: schema enforcement, atomicity, day partitions and concurrent writers."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    raise_error,
    timestamp_seconds,
    when,
)

from thermocline import Lake
from thermocline.sources.table import NULL_DAY_PARTITION, SchemaMismatchError


@pytest.fixture
def table(lake):
    return lake.table("events", day_of="at")


def events(spark, *day_offsets):
    """Build a DataFrame with one row per given day offset from 1970-01-01."""
    day = explode(lit(list(day_offsets)).cast("array<long>")).alias("day")
    return (
        spark.range(1)
        .select(day)
        .withColumn("at", timestamp_seconds(col("day") * 86_400))
    )


def read_stored_days(table, days=None):
    return sorted((row.day for row in table.read(days).collect()), key=str)


@pytest.mark.parametrize("location", [None, "", "   "])
def test_rejects_blank_lake_location(spark, location):
    with pytest.raises(ValueError, match="lake location"):
        Lake(spark, location)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_adds_rows_and_overwrite_replaces_them(spark, table):
    assert [table.append(events(spark, 0, None)) for _ in range(2)] == [2, 2]
    snapshot_df = table.read()
    assert table.overwrite(events(spark, 5)) == 1
    assert read_stored_days(table) == [5]
    assert snapshot_df.count() == 4


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_schema_mismatch_error_lists_new_and_retyped_columns(spark, table, write):
    table.append(events(spark, 0))
    mismatched_df = events(spark, 1).withColumns({"day": lit("one"), "extra": lit(1)})
    with pytest.raises(SchemaMismatchError, match="day string, extra int"):
        getattr(table, write)(mismatched_df)
    assert read_stored_days(table) == [0]
    assert table.unused_folders() == []


def test_append_matches_columns_by_name_and_fills_missing_with_null(spark, table):
    table.append(events(spark, 0).withColumn("note", lit("first")))
    table.append(events(spark, 1).select("at", col("day").alias("DAY")))
    assert sorted(table.read().select("day", "note").collect()) == [
        (0, "first"),
        (1, None),
    ]


def test_overwrite_replaces_schema_when_requested(spark, table):
    table.append(events(spark, 0))
    table.overwrite(table.read().withColumn("extra", lit(1)), replace_schema=True)
    assert table.read().columns == ["day", "at", "extra"]


@pytest.mark.parametrize("write", ["append", "overwrite"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    table.append(events(spark, 0))
    failing_col = when(col("day") == 3, raise_error("lost task")).otherwise(col("day"))
    with pytest.raises(SparkRuntimeException, match="lost task"):
        getattr(table, write)(
            events(spark, 1, 2, 3).repartition(3).withColumn("day", failing_col)
        )
    assert read_stored_days(table) == [0]


def test_replace_days_preserves_files_of_other_partitions(spark, table):
    table.overwrite(events(spark, 0, 1, 2, None))
    original_dirs = table.day_folders()
    table.replace_days(
        events(spark, 1, 1), ["1970-01-02", "1970-01-03", NULL_DAY_PARTITION]
    )
    assert read_stored_days(table) == [0, 1, 1]
    assert table.day_folders()["1970-01-01"] == original_dirs.pop("1970-01-01")
    assert sorted(table.unused_folders()) == sorted(
        folder for (folder,) in original_dirs.values()
    )
    assert all(Path(folder).exists() for folder in table.unused_folders())


def test_replace_days_rejects_rows_outside_target_partitions(spark, table):
    table.overwrite(events(spark, 0))
    with pytest.raises(ValueError, match="1970-01-06"):
        table.replace_days(events(spark, 5), ["1970-01-01"])
    assert read_stored_days(table) == [0]


def test_external_data_is_readable_by_day_and_never_modified(spark, table, tmp_path):
    source_dir = str(tmp_path / "existing")
    events(spark, 0, 1, None).write.parquet(source_dir)
    table.adopt(source_dir)
    assert read_stored_days(table, ["1970-01-02", NULL_DAY_PARTITION]) == [1, None]
    table.replace_days(events(spark, 1, 1), ["1970-01-02"])
    assert read_stored_days(table) == [0, 1, 1, None]
    assert spark.read.parquet(source_dir).count() == 3


@pytest.mark.parametrize("others", [(), (0, None)])
def test_replace_days_does_not_copy_overwritten_external_data(
    spark, table, tmp_path, others
):
    events(spark, 1, *others).write.parquet(f"{tmp_path}/existing")
    table.adopt(f"{tmp_path}/existing")
    table.replace_days(events(spark, 1, 1), ["1970-01-02"])
    assert read_stored_days(table) == sorted([1, 1, *others], key=str)
    assert not any(
        list(Path(folder).rglob("*.parquet")) for folder in table.unused_folders()
    )


def test_amend_preserves_all_days_of_external_data(spark, lake, tmp_path):
    table = lake.table("events", day_of="at", resolve=lambda df: df.distinct())
    events(spark, 0, 1, None).write.parquet(f"{tmp_path}/existing")
    table.adopt(f"{tmp_path}/existing")
    table.amend(events(spark, 1, 2))
    assert read_stored_days(table) == [0, 1, 2, None]


def test_commit_fails_after_concurrent_write(spark, table):
    table.overwrite(events(spark, 0))
    with pytest.raises(FileExistsError):
        table.replace_days(
            events(spark, 1),
            ["1970-01-02"],
            check=lambda _: table.append(events(spark, 2)),
        )
    assert read_stored_days(table) == [0, 2]


def test_commit_markers_persist_across_writes(spark, table):
    table.append(events(spark, 0), {"batch": 7})
    table.overwrite(events(spark, 1))
    assert (table.mark("batch"), table.mark("other")) == (7, None)
