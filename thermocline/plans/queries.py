"""Run the layer jobs end to end on a dataset directory, writing any output to a scratch lake."""

import logging
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from thermocline.functions.times import now, utc_day
from thermocline.plans import (
    bronze,
    corrections,
    export,
    gold,
    history,
    incremental,
    maintenance,
    publishing,
    silver,
)
from thermocline.plans.refresh import refresh
from thermocline.quality.deliveries import assess_files
from thermocline.schema import LINEAGE, RAW_COLUMNS
from thermocline.session import materialize, scratch_folder, create_local_df
from thermocline.sources.csv_files import read_csv, write_csv
from thermocline.sources.datasets import write_csv_delivery, create_scratch_lake, load
from thermocline.sources.lake import Lake
from thermocline.sources.table import DAY_COLUMN

log = logging.getLogger(__name__)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw delivery to bronze and return the whole layer."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    appended_count = bronze.ingest(
        lake, write_csv_delivery(spark, data_dir), multiline=True
    )
    log.info("Appended %d rows to bronze", appended_count)
    return lake.bronze.read()


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all of bronze and return it."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    log.info("Silver holds %d readings", silver.rebuild_silver(lake))
    return lake.silver.read()


def gold_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from silver and return it."""
    lake = create_scratch_lake(spark, data_dir, "silver")
    log.info("Gold holds %d machine-hours", gold.rebuild_gold(lake))
    return lake.gold.read()


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw delivery through bronze, silver and gold, and return gold."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    refresh(lake, write_csv_delivery(spark, data_dir), multiline=True)
    return lake.gold.read()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw delivery into an up-to-date lake and return gold."""
    lake = _build_lake(spark, data_dir)
    refresh(lake, write_csv_delivery(spark, data_dir), multiline=True, incremental=True)
    return lake.gold.read().drop("aggregated_at")


def refresh_rerun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new lake twice and count rows per layer after each run. Only bronze should grow."""
    lake = create_scratch_lake(spark, data_dir)
    delivery = write_csv_delivery(spark, data_dir)

    def refresh_and_count(run_no: int) -> DataFrame:
        refresh(lake, delivery, multiline=True)
        return lake.layer_counts().select(lit(run_no).alias("run_no"), "*")

    return refresh_and_count(1).union(refresh_and_count(2))


def silver_schema_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild existing silver with a delivery that adds columns, and return its data columns."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    silver.rebuild_silver(lake)
    wide_df = read_csv(
        spark, write_csv_delivery(spark, data_dir, "raw_readings_wide"), multiline=True
    )
    silver.rebuild_silver(
        lake, bronze.with_lineage(wide_df, at=bronze.next_ingest_time(lake))
    )
    return lake.silver.read().drop(*LINEAGE, "processed_at")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into the existing silver table and return the result."""
    lake = _lake_with_stored_silver(spark, data_dir)
    counts = incremental.merge_into_silver(
        lake, load(spark, data_dir, "bronze_readings")
    )
    log.info("Merged into silver: %s", counts)
    return lake.silver.read().drop("processed_at")


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for merging bronze into silver."""
    return incremental.build_change_feed(
        load(spark, data_dir, "silver_readings"),
        load(spark, data_dir, "bronze_readings"),
    )


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze into silver, update the affected gold hours, and return gold."""
    lake = _lake_with_stored_silver(spark, data_dir)
    new_rows = load(spark, data_dir, "bronze_readings")
    gold.rebuild_gold(lake)
    incremental.merge_into_silver(lake, new_rows)
    updated_at = now()
    incremental.update_gold(lake, new_rows, updated_at)
    is_updated = col("aggregated_at") == updated_at
    return lake.gold.read().withColumn("touched", is_updated).drop("aggregated_at")


def gold_day_backfill(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2026, 4, 5, tzinfo=UTC),
    first: date = date(2026, 4, 3),
    last: date = date(2026, 4, 3),
) -> DataFrame:
    """Build gold as of ``built_at``, backfill ``first`` to ``last`` from bronze, and return it."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    gold.overwrite_gold(
        lake, silver.clean(lake.bronze.read().where(col("ingested_at") < built_at))
    )
    gold.backfill_gold(lake, first, last)
    return lake.gold.read().drop("aggregated_at")


def gold_restatements(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2026, 4, 5, 1, tzinfo=UTC),
    hours_before: datetime = datetime(2026, 4, 5, tzinfo=UTC),
) -> DataFrame:
    """Return the published hours changed by late or corrected deliveries."""
    readings = load(spark, data_dir, "bronze_readings")
    return history.find_restatements(readings, published_at, hours_before)


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of every reading and return it."""
    table = create_scratch_lake(spark, data_dir).table("reading_versions")
    table.overwrite(
        history.build_version_history(load(spark, data_dir, "bronze_readings"))
    )
    return table.read()


def silver_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2026, 4, 5, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of silver, reconstructed from the version history."""
    return history.as_of(
        history.build_version_history(load(spark, data_dir, "bronze_readings")), moment
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a bronze layer that has separate files for every run, and return daily statistics."""
    lake = create_scratch_lake(spark, data_dir)
    bronze_path = scratch_folder(spark, "appended")
    partition_columns = {
        DAY_COLUMN: utc_day("ingested_at"),
        "run": unix_micros("ingested_at"),
    }
    readings = load(spark, data_dir, "bronze_readings")
    readings.withColumns(partition_columns).write.partitionBy(
        *partition_columns
    ).parquet(bronze_path)
    lake.bronze.adopt(bronze_path, readings.schema)

    before = maintenance.day_usage(lake.bronze)
    maintenance.compact(lake.bronze)
    after = maintenance.day_usage(lake.bronze)
    file_counts = create_local_df(
        spark,
        [
            (date.fromisoformat(day), before[day].files, after[day].files)
            for day in after
        ],
        "ingest_day date, files_before long, files_after long",
    )
    return _describe_ingest_days(lake.bronze.read()).join(file_counts, "ingest_day")


def silver_retention(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 3, 28, tzinfo=UTC),
) -> DataFrame:
    """Archive the readings before the cutoff, then count each machine's rows in both tables."""
    lake = _lake_with_stored_silver(spark, data_dir)
    log.info("Archived %d readings", maintenance.archive_before(lake, cutoff))

    is_retained = col("kept")
    timestamp = col("timestamp")
    combined = lake.silver.read().withColumn("kept", lit(True))
    combined = combined.unionByName(lake.archive.read().withColumn("kept", lit(False)))
    return combined.groupBy("machine_id").agg(
        count_if(is_retained).alias("kept_count"),
        count_if(~is_retained).alias("archived_count"),
        F.min(when(is_retained, timestamp)).alias("oldest_kept"),
        F.max(when(~is_retained, timestamp)).alias("newest_archived"),
    )


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as CSV in the raw layout and read it back as string columns."""
    readings = load(spark, data_dir, "silver_readings")
    location = scratch_folder(spark, "export")
    export.export_readings(readings, location)
    return read_csv(readings.sparkSession, location, multiline=True)


def lake_outside_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per machine after each of two refreshes, reading by path like an external tool."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    raw_path = scratch_folder(spark, "raw")

    def refresh_and_count(run_no: int, table_name: str) -> DataFrame:
        write_csv(load(spark, data_dir, table_name).select(*RAW_COLUMNS), raw_path)
        refresh(lake, raw_path, multiline=True, publish=True)
        published = {
            name: spark.read.parquet(publishing.layer_path(lake, name))
            for name in lake.layers
        }
        counts = _count_rows_per_machine(
            raw=read_csv(spark, raw_path, multiline=True), **published
        )
        return materialize(counts.select(lit(run_no).alias("run_no"), "*"))

    return refresh_and_count(1, "raw_readings").union(
        refresh_and_count(2, "raw_readings_wide")
    )


def lake_format_migration(
    spark: SparkSession, data_dir: str, file_format: str = "orc"
) -> DataFrame:
    """Migrate a lake to another format and refresh it; return copied, refreshed and source gold."""
    source = _build_lake(spark, data_dir)
    target = Lake(source.spark, scratch_folder(spark, "lake"), file_format)

    def read_labelled_gold(lake: Lake, stage: str) -> DataFrame:
        labels = lit(stage).alias("stage"), lit(lake.gold.file_format).alias(
            "stored_format"
        )
        return lake.gold.read().select(*labels, "*").drop("aggregated_at")

    log.info("Copied these rows: %s", maintenance.migrate(source, target))
    copied = read_labelled_gold(target, "copied")
    refresh(target, write_csv_delivery(spark, data_dir), multiline=True)
    return copied.union(read_labelled_gold(target, "refreshed")).union(
        read_labelled_gold(source, "old")
    )


def delivery_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the files that fail the data quality checks and return the resulting silver."""
    lake = _build_lake(spark, data_dir)
    withdrawn = corrections.roll_back_files(
        lake, assess_files(lake.bronze.read()).where("held")
    )
    return corrections.mark_restored(lake.silver.read().drop("processed_at"), withdrawn)


def machine_id_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap misspelt machine ids to their registered ids and return silver."""
    lake = _lake_with_stored_silver(spark, data_dir)
    gold.rebuild_gold(lake)
    repairs = corrections.repair_machine_ids(lake, load(spark, data_dir, "machines"))
    return corrections.mark_repaired(lake.silver.read().drop("processed_at"), repairs)


def _build_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_scratch_lake(spark, data_dir, "bronze")
    silver.rebuild_silver(lake)
    gold.rebuild_gold(lake)
    return lake


def _count_rows_per_machine(**tables: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(
        "machine_id string, reading_count long, anomaly_flag boolean"
    )
    tagged = (
        df.to(schema).withColumn("table", lit(name)) for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("machine_id")
        .agg(
            *(count_if(col("table") == name).alias(f"{name}_rows") for name in tables),
            zeroifnull(F.sum("reading_count")).alias("gold_readings"),
            count_if("anomaly_flag").alias("flagged_hours"),
        )
    )


def _lake_with_stored_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = create_scratch_lake(spark, data_dir)
    readings = load(spark, data_dir, "silver_readings")
    lake.silver.overwrite(readings, arranged=lake.silver.is_arranged(readings))
    return lake


def _describe_ingest_days(df: DataFrame) -> DataFrame:
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    run_counts = distinct_rows.groupBy("ingested_at").agg(
        F.sum("copies").alias("copies"), count("*").alias("different")
    )
    return run_counts.groupBy(utc_day("ingested_at").alias("ingest_day")).agg(
        F.sum("copies").alias("row_count"),
        F.sum("different").alias("distinct_rows"),
        count("*").alias("run_count"),
    )
