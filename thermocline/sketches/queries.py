"""Entry points for running the approximate queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from thermocline.sketches import estimates, membership
from thermocline.sources.datasets import load
from thermocline.sources.lake import Lake


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide percentiles of each measure, for setting alarm thresholds."""
    return estimates.estimate_percentiles(load(spark, data_dir, "silver_readings"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct bronze readings, to size silver without deduplicating."""
    return estimates.estimate_distinct_keys(load(spark, data_dir, "bronze_readings"))


def approx_active_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly counts of active, failed and overheated machines over a 24-hour window."""
    return estimates.active_machines(load(spark, data_dir, "silver_readings"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the machines that send a large share of each ingestion day's rows."""
    return estimates.find_heavy_hitters(load(spark, data_dir, "bronze_readings"))


def approx_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw delivery keys that may already be in bronze, so new keys can skip the merge."""
    seen_keys = membership.SeenKeys(Lake.scratch(spark))
    seen_keys.remember(load(spark, data_dir, "bronze_readings"))
    return seen_keys.screen(load(spark, data_dir, "raw_readings"))
