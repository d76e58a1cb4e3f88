"""Export typed readings as CSV that can be re-ingested."""

from pyspark.sql import DataFrame

from thermocline.functions.text import format_timestamp
from thermocline.schema import RAW_COLUMNS
from thermocline.sources.csv_files import write_csv


def to_raw_layout(readings: DataFrame) -> DataFrame:
    """Select the six raw columns and format the timestamp. Spark writes doubles losslessly."""
    return readings.select(*RAW_COLUMNS).withColumn(
        "timestamp", format_timestamp("timestamp")
    )


def export_readings(readings: DataFrame, location: str) -> int:
    """Export readings to ``location``, overwriting any earlier export, and return the row count."""
    return write_csv(to_raw_layout(readings), location)
