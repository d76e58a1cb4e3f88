"""Entry points that run the streaming jobs on a dataset folder.

Each table is replayed in several batches, and the job is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from thermocline.session import scratch_folder
from thermocline.sources.datasets import create_scratch_lake, load
from thermocline.streaming.alerts import OverheatAlerts
from thermocline.streaming.landing import (
    BronzeStream,
    DeliveryStream,
    restore_and_stream_files,
)
from thermocline.streaming.layers import GoldStream, RefreshStream, SilverStream
from thermocline.streaming.machine_state import MachineState
from thermocline.streaming.replay import replay_as_csv, replay_by_ingestion_time
from thermocline.streaming.windows import (
    FinalizedHourlyMetrics,
    OperatingRunSessionizer,
    SlidingMetrics,
)


def csv_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a landing folder of possibly malformed CSV files twice; the second run is a no-op."""
    landing_df = restore_and_stream_files(
        load(spark, data_dir, "raw_lines"), scratch_folder(spark, "landing")
    )
    job = BronzeStream(create_scratch_lake(spark, data_dir))
    job.catch_up(landing_df)
    job.catch_up(landing_df)
    return job.result()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw readings as batches of CSV files and return the bronze table."""
    job = DeliveryStream(create_scratch_lake(spark, data_dir))
    return replay_as_csv(job, load(spark, data_dir, "raw_readings"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze stream into silver and return the result."""
    job = SilverStream(create_scratch_lake(spark, data_dir))
    return replay_by_ingestion_time(job, load(spark, data_dir, "bronze_readings")).drop(
        "processed_at"
    )


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update gold from the bronze stream and return the result."""
    job = GoldStream(create_scratch_lake(spark, data_dir))
    return replay_by_ingestion_time(job, load(spark, data_dir, "bronze_readings")).drop(
        "aggregated_at"
    )


def stream_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a landing folder of CSV files through all three layers in one job and return gold."""
    landing_df = restore_and_stream_files(
        load(spark, data_dir, "raw_lines"), scratch_folder(spark, "landing")
    )
    job = RefreshStream(create_scratch_lake(spark, data_dir))
    job.catch_up(landing_df)
    return job.result().drop("aggregated_at")


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics per machine, each emitted once after a six-hour grace period."""
    job = FinalizedHourlyMetrics(create_scratch_lake(spark, data_dir))
    replay_by_ingestion_time(job, load(spark, data_dir, "silver_readings"))
    job.finish()
    return job.result()


def stream_overheat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overheat alerts, at most one per machine in any one-hour period."""
    job = OverheatAlerts(create_scratch_lake(spark, data_dir))
    return replay_by_ingestion_time(job, load(spark, data_dir, "silver_readings"))


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-machine metrics over one-hour windows that slide every 15 minutes."""
    job = SlidingMetrics(create_scratch_lake(spark, data_dir))
    return replay_by_ingestion_time(job, load(spark, data_dir, "silver_readings"))


def stream_run_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each machine's readings into operating runs."""
    job = OperatingRunSessionizer(create_scratch_lake(spark, data_dir))
    return replay_by_ingestion_time(job, load(spark, data_dir, "silver_readings"))


def stream_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest reading, last error and inactivity flag."""
    job = MachineState(create_scratch_lake(spark, data_dir))
    return replay_by_ingestion_time(job, load(spark, data_dir, "silver_readings"))
