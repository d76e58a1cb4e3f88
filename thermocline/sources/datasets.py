"""Dataset directories used by the built-in queries, with one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from thermocline.session import get_tuned_session, scratch_folder
from thermocline.sources import files
from thermocline.sources.csv_files import write_csv
from thermocline.sources.lake import Lake

_READING_TABLES = (
    "raw_readings",
    "raw_readings_wide",
    "bronze_readings",
    "silver_readings",
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    session = (
        _get_dataset_session(spark, data_dir) if table in _READING_TABLES else spark
    )
    return session.read.parquet(_locate(data_dir, table))


def create_scratch_lake(spark: SparkSession, data_dir: str, *layers: str) -> Lake:
    """Create a scratch lake from the dataset's ``layers``, without copying or modifying them."""
    lake = Lake.scratch(_get_dataset_session(spark, data_dir))
    for layer in layers:
        lake.layers[layer].adopt(_locate(data_dir, f"{layer}_readings"))
    return lake


def write_csv_delivery(
    spark: SparkSession, data_dir: str, table: str = "raw_readings"
) -> str:
    """Export a raw table as a CSV delivery and return its location.

    Values may contain line breaks, so read it with ``multiline``. Each file is sized for one task,
    which keeps that read parallel.
    """
    delivery_dir = scratch_folder(spark, "delivery")
    write_csv(load(spark, data_dir, table), delivery_dir)
    return delivery_dir


def _get_dataset_session(spark: SparkSession, data_dir: str) -> SparkSession:
    table_paths = (_locate(data_dir, table) for table in _READING_TABLES)
    return get_tuned_session(spark, files.stored_bytes(spark, *table_paths))


def _locate(data_dir: str, table: str) -> str:
    return f"{files.require_location(data_dir, 'dataset')}/{table}.parquet"
