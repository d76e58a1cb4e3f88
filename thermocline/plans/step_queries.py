"""Run each step of the layer jobs in isolation, to inspect a dataset one stage at a time."""

from pyspark.sql import DataFrame, SparkSession

from thermocline.functions.times import utc_hour
from thermocline.operators.rows import require, with_run_timestamp
from thermocline.plans import bronze, gold, silver
from thermocline.schema import KEY, MEASURES
from thermocline.sources.csv_files import read_csv
from thermocline.sources.datasets import write_csv_delivery, create_scratch_lake, load
from thermocline.sources.lake import Lake


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw delivery from CSV as string columns, taking column names from the header."""
    return read_csv(spark, write_csv_delivery(spark, data_dir), multiline=True)


def layer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current rows of the silver layer."""
    return create_scratch_lake(spark, data_dir, "silver").silver.read()


def layer_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the wide delivery to a new table, then the narrow one with missing columns as null."""
    table = Lake.scratch(spark).table("deliveries")
    table.append(load(spark, data_dir, "raw_readings_wide"))
    table.append(load(spark, data_dir, "raw_readings"))
    return table.read()


def layer_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the wide delivery with the narrow one, preserving the table's wide schema."""
    table = Lake.scratch(spark).table("deliveries")
    table.overwrite(load(spark, data_dir, "raw_readings_wide"))
    table.overwrite(load(spark, data_dir, "raw_readings"))
    return table.read()


def layer_replace_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the narrow delivery with the wide one, replacing both rows and schema."""
    table = Lake.scratch(spark).table("deliveries")
    table.overwrite(load(spark, data_dir, "raw_readings"))
    table.overwrite(load(spark, data_dir, "raw_readings_wide"), replace_schema=True)
    return table.read()


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver and return the row count of each layer."""
    lake = create_scratch_lake(spark, data_dir, "bronze", "silver")
    gold.rebuild_gold(lake)
    return lake.layer_counts()


def audit_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp to every row of the raw delivery."""
    return with_run_timestamp(load(spark, data_dir, "raw_readings"), "ingested_at")


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the source CSV file name to every row of the raw delivery."""
    return bronze.with_lineage(csv_scan(spark, data_dir), bronze.file_name())


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the bronze measure columns to numbers."""
    parsed = silver.parsed_columns()
    return load(spark, data_dir, "bronze_readings").withColumns(
        {m: parsed[m] for m in MEASURES}
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bronze event time strings into timestamps."""
    event_time = silver.parsed_columns()["timestamp"]
    return load(spark, data_dir, "bronze_readings").withColumn("timestamp", event_time)


def require_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed bronze rows with a non-null machine ID."""
    return silver.parse_rows_with_machine_id(load(spark, data_dir, "bronze_readings"))


def require_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed bronze rows with a non-null temperature, including NaN."""
    return require(
        silver.parse(load(spark, data_dir, "bronze_readings")), "temperature_celsius"
    )


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze by key, without filtering out invalid rows."""
    return silver.survivors(silver.parse(load(spark, data_dir, "bronze_readings")))


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of every silver reading."""
    return load(spark, data_dir, "silver_readings").select(
        *KEY, utc_hour().alias("hour")
    )


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all six metrics per machine and hour."""
    return gold.aggregate_hourly(load(spark, data_dir, "silver_readings"))


def hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each measure per machine and hour."""
    return gold.aggregate_hourly(
        load(spark, data_dir, "silver_readings"), tuple(gold.MEAN_COLUMNS)
    )


def hourly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum temperature per machine and hour."""
    return gold.aggregate_hourly(
        load(spark, data_dir, "silver_readings"), ("max_temp",)
    )


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per machine and hour."""
    return gold.aggregate_hourly(
        load(spark, data_dir, "silver_readings"), ("reading_count",)
    )


def hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error readings per machine and hour."""
    return gold.aggregate_hourly(
        load(spark, data_dir, "silver_readings"), ("error_count",)
    )


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature and an overheating flag per machine and hour."""
    return gold.flag_overheating(hourly_peak(spark, data_dir))
