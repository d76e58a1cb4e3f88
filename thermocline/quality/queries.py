"""Run the data quality checks on a dataset directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermocline.quality import deliveries, discards, profiles, sensors
from thermocline.sources.datasets import create_scratch_lake, load
from thermocline.sources.lake import Lake

log = logging.getLogger(__name__)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into silver and a quarantine table, and return the quarantined rows."""
    lake = create_scratch_lake(spark, data_dir, "bronze")
    quarantine = lake.table("quarantine")
    log.info("Split bronze: %s", discards.rebuild_with_quarantine(lake, quarantine))
    return quarantine.read()


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each delivered file by cleaning outcome."""
    return discards.reconcile_files(load(spark, data_dir, "bronze_readings"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values."""
    return discards.find_conflicts(load(spark, data_dir, "bronze_readings"))


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route bronze files to the ``accepted`` or ``held`` table and return per-file results."""
    lake = Lake.scratch(spark)
    accepted, quarantine = (
        lake.table(name, day_of="ingested_at") for name in ("accepted", "held")
    )
    return deliveries.apply_quality_gate(
        load(spark, data_dir, "bronze_readings"), accepted, quarantine
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and malformed lines for each landed file."""
    return deliveries.audit_lines(load(spark, data_dir, "raw_lines"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per ingestion day."""
    return profiles.profile_columns(load(spark, data_dir, "bronze_readings"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag between event time and first ingestion."""
    return profiles.compute_arrival_lag(load(spark, data_dir, "bronze_readings"))


def machine_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report machines with no readings, unregistered senders and misspelt IDs."""
    return profiles.audit_senders(
        load(spark, data_dir, "bronze_readings"), load(spark, data_dir, "machines")
    )


def daily_completeness(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 25),
    last: date = date(2026, 3, 31),
) -> DataFrame:
    """Report five-minute slot coverage and gaps per registered machine and day."""
    silver = load(spark, data_dir, "silver_readings")
    machines = load(spark, data_dir, "machines")
    return sensors.completeness(silver, machines, first, last)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported a constant value for at least 30 minutes."""
    return sensors.find_flatlines(load(spark, data_dir, "silver_readings"))
