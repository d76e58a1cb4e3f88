"""Silver layer: typed readings, deduplicated by machine and timestamp."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from thermocline.functions.text import parse_timestamp, parse_measure
from thermocline.operators.daily import reduce_by_day
from thermocline.operators.rows import deduplicate_by_key, require, with_run_timestamp
from thermocline.schema import KEY, MEASURES, PRECEDENCE
from thermocline.sources.lake import Lake
from thermocline.sources.table import Validator


def parsed_columns() -> dict[str, Column]:
    """Return the parsing expressions for the raw timestamp and measure columns."""
    measures = {name: parse_measure(col(name)) for name in MEASURES}
    return {"timestamp": parse_timestamp(col("timestamp")), **measures}


def parse(bronze: DataFrame) -> DataFrame:
    """Parse the timestamp and measure columns. Other columns pass through unchanged."""
    return bronze.withColumns(parsed_columns())


def parse_rows_with_machine_id(bronze: DataFrame) -> DataFrame:
    """Return the parsed rows that have a machine id; other rows cannot affect silver."""
    return parse(require(bronze, "machine_id"))


def survivors(parsed: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the highest-precedence row for each key, even if its temperature is null."""
    return deduplicate_by_key(parsed, [*KEY, *within], PRECEDENCE)


def clean(bronze: DataFrame, *, by_day: bool = False) -> DataFrame:
    """Parse, deduplicate, then drop readings with a null temperature.

    The order matters. Different formats of the same timestamp map to one key, and a resent row
    with a null temperature deletes the reading instead of falling back to an older version.

    ``by_day`` partitions the result by day for writing, which eagerly samples bronze.
    """
    parsed = parse_rows_with_machine_id(bronze)
    deduplicated = reduce_by_day(parsed, survivors) if by_day else survivors(parsed)
    return require(deduplicated, "temperature_celsius")


def overwrite_silver(
    lake: Lake,
    bronze: DataFrame,
    at: datetime | None = None,
    check: Validator | None = None,
) -> int:
    """Overwrite silver's data and schema with the cleaned rows and return the row count."""
    cleaned = with_run_timestamp(clean(bronze, by_day=True), "processed_at", at)
    return lake.silver.overwrite(
        cleaned, replace_schema=True, arranged=True, check=check
    )


def rebuild_silver(lake: Lake, *more: DataFrame, at: datetime | None = None) -> int:
    """Rebuild silver from all of bronze and return the number of rows after cleaning.

    ``more`` takes additional deliveries, with lineage columns, that are not stored in bronze,
    typically because they have extra columns. Any such columns are added to the silver schema.
    """
    combined = lake.bronze.read()
    for delivery in more:
        combined = combined.unionByName(delivery, allowMissingColumns=True)
    return overwrite_silver(lake, combined, at)
