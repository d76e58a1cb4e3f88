"""Track changes to readings and published hourly metrics across ingest runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from thermocline.functions.readings import is_error, is_hot
from thermocline.functions.times import utc_hour
from thermocline.operators.rows import deduplicate_by_key, require
from thermocline.plans.silver import parse_rows_with_machine_id
from thermocline.schema import KEY, VALUES


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each reading, with validity ranges based on ingest time.

    A version with a null temperature is a tombstone. Rows are deduplicated per key and run before
    the window is applied, so each window partition has at most one row per run.
    """
    parsed = parse_rows_with_machine_id(bronze).select(*KEY, "ingested_at", *VALUES)
    deduplicated = deduplicate_by_key(parsed, [*KEY, "ingested_at"], VALUES)
    window = Window.partitionBy(*KEY).orderBy("ingested_at")
    values = struct(*VALUES)
    flagged = deduplicated.withColumn(
        "_same", values.eqNullSafe(lag(values).over(window))
    )
    return flagged.where(~col("_same")).select(
        *KEY,
        row_number().over(window).alias("version_no"),
        *VALUES,
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(window).alias("valid_to"),
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return silver as of ``timestamp`` (inclusive), given ``build_version_history`` output."""
    still_valid = col("valid_to").isNull() | (col("valid_to") > timestamp)
    snapshot = history.where((col("valid_from") <= timestamp) & still_valid)
    return require(snapshot, "temperature_celsius").select(*KEY, *VALUES)


def find_restatements(
    bronze: DataFrame, published_at: datetime, hours_before: datetime
) -> DataFrame:
    """Find published hours whose reading count, error count or maximum temperature has changed.

    The published version includes rows ingested before ``published_at`` and covers hours starting
    before ``hours_before``. Both versions are computed in a single pass over bronze.
    """
    precedence = struct("ingested_at", *VALUES, is_error().alias("is_error"))
    latest = (
        parse_rows_with_machine_id(bronze)
        .where(utc_hour() < hours_before)
        .groupBy(*KEY)
        .agg(
            F.max(when(col("ingested_at") < published_at, precedence)).alias("old"),
            F.max(precedence).alias("new"),
        )
    )

    def build_metrics(version: str) -> dict[str, Column]:
        temperature = col(f"{version}.temperature_celsius")
        return {
            "reading_count": count(temperature),
            "error_count": count_if(
                temperature.isNotNull() & col(f"{version}.is_error")
            ),
            "max_temp": F.max(temperature),
        }

    metrics = {"old": build_metrics("old"), "new": build_metrics("new")}
    hourly = latest.groupBy("machine_id", utc_hour().alias("hour")).agg(
        *(
            metrics[version][name].alias(f"{version}_{name}")
            for name in metrics["new"]
            for version in metrics
        )
    )
    old, new = (
        struct(*(f"{version}_{name}" for name in metrics[version]))
        for version in metrics
    )
    old_flag, new_flag = (
        is_hot(f"{version}_max_temp").eqNullSafe(True) for version in metrics
    )
    return hourly.where(old != new).withColumn("flag_flipped", old_flag != new_flag)
