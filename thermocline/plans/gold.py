"""Gold layer: hourly metrics per machine."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from thermocline.functions.readings import is_error, is_hot
from thermocline.functions.times import utc_day, utc_hour
from thermocline.operators.rows import require, with_run_timestamp
from thermocline.plans.silver import parse_rows_with_machine_id, survivors
from thermocline.schema import OVERHEAT_LIMIT
from thermocline.sources.lake import Lake

MEAN_COLUMNS = {
    "avg_temp": "temperature_celsius",
    "avg_vibration": "vibration_ms2",
    "avg_pressure": "pressure_bar",
}
METRICS = (
    "avg_temp",
    "max_temp",
    "avg_vibration",
    "avg_pressure",
    "reading_count",
    "error_count",
)


def metric_columns() -> dict[str, Column]:
    """Return the gold aggregates. Means skip nulls per column but include spikes, NaN and inf."""
    return {
        **{name: avg(measure) for name, measure in MEAN_COLUMNS.items()},
        "max_temp": F.max("temperature_celsius"),
        "reading_count": count("*"),
        "error_count": count_if(is_error()),
    }


def aggregate_hourly(
    silver: DataFrame, metrics: tuple[str, ...] = METRICS
) -> DataFrame:
    """Aggregate ``metrics`` by machine and UTC hour. Null timestamps group under a null hour."""
    aggregates = metric_columns()
    grouped = silver.groupBy("machine_id", utc_hour().alias("hour"))
    return grouped.agg(*(aggregates[name].alias(name) for name in metrics))


def flag_overheating(hourly: DataFrame, limit: float = OVERHEAT_LIMIT) -> DataFrame:
    return hourly.withColumn("anomaly_flag", is_hot("max_temp", limit))


def hourly_metrics(silver: DataFrame, limit: float = OVERHEAT_LIMIT) -> DataFrame:
    """Compute the gold rows for the given readings, without the run timestamp."""
    return flag_overheating(aggregate_hourly(silver), limit)


def overwrite_gold(lake: Lake, silver: DataFrame, at: datetime | None = None) -> int:
    """Overwrite gold, keeping its stored schema, and return the number of machine-hours."""
    hourly = with_run_timestamp(hourly_metrics(silver), "aggregated_at", at)
    return lake.gold.overwrite(hourly, arranged=lake.gold.few_files())


def rebuild_gold(lake: Lake, at: datetime | None = None) -> int:
    """Rebuild gold from the full silver table."""
    return overwrite_gold(lake, lake.silver.read(), at)


def backfill_gold(
    lake: Lake, start_date: date, end_date: date, at: datetime | None = None
) -> int:
    """Backfill an inclusive range of UTC days directly from bronze, leaving other days unchanged.

    Readings can arrive arbitrarily late, so all of bronze is scanned, but only the rows in the
    date range are shuffled.
    """
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} has no days")
    days = [
        str(start_date + timedelta(days=n))
        for n in range((end_date - start_date).days + 1)
    ]
    parsed = parse_rows_with_machine_id(lake.bronze.read()).where(
        utc_day().between(start_date, end_date)
    )
    metrics = hourly_metrics(require(survivors(parsed), "temperature_celsius"))
    hourly = with_run_timestamp(metrics, "aggregated_at", at)
    return lake.gold.replace_days(hourly, days, arranged=lake.gold.few_files(days))
