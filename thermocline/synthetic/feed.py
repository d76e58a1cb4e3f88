"""Generate a synthetic sensor feed on the executors, with output independent of partitioning."""

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    greatest,
    length,
    lit,
    lpad,
    rint,
)

from thermocline.functions.draws import normal, weighted_choice
from thermocline.functions.times import SLOT_DURATION, shift
from thermocline.plans.export import to_raw_layout
from thermocline.schema import KEY
from thermocline.synthetic.faults import add_copies, overwrite_values


class SensorDistribution(NamedTuple):
    mean: float
    deviation: float
    decimals: int


# Feed defaults: start timestamp, distribution of each measure and weight of each status.
START_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)
SENSOR_DISTRIBUTIONS = {
    "temperature_celsius": SensorDistribution(75.0, 10.0, 2),
    "vibration_ms2": SensorDistribution(2.5, 0.8, 3),
    "pressure_bar": SensorDistribution(5.0, 0.5, 2),
}
STATUS_WEIGHTS = {"OK": 60, "WARN": 20, "ERROR": 20}

# Fault injection defaults: sample size and seed for each fault type.
MISSING_TEMPERATURES = {"fraction": 0.03, "seed": 7}
MISSING_VIBRATIONS = {"fraction": 0.02, "seed": 13}
DUPLICATES = {"count": 50, "seed": 21}
SPIKES = {"count": 10, "seed": 42}
SPIKE_TEMPERATURE = 200.0


def build_machine_time_grid(
    spark: SparkSession, num_machines: int, readings_per_machine: int
) -> DataFrame:
    """Return one row per machine and five-minute interval, numbered by ``row_no``."""
    if num_machines < 0 or readings_per_machine < 0:
        raise ValueError("The numbers of machines and of readings cannot be negative")
    row_no = col("id")
    machine_number = (call_function("div", row_no, lit(readings_per_machine)) + 1).cast(
        "string"
    )
    padded_number = lpad(machine_number, greatest(length(machine_number), lit(3)), "0")
    return spark.range(num_machines * readings_per_machine).select(
        row_no.alias("row_no"),
        concat(lit("MACHINE_"), padded_number).alias("machine_id"),
        shift(
            lit(START_TIMESTAMP), row_no % readings_per_machine * SLOT_DURATION
        ).alias("timestamp"),
    )


def draw_measures(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Add independent, normally distributed measures to each row."""

    def sample_measure(name: str, distribution: SensorDistribution) -> Column:
        # ``rint`` is several times faster than ``round``, which converts via a decimal string.
        scale = 10**distribution.decimals
        return (
            rint(normal(distribution.mean, distribution.deviation, name, *keys) * scale)
            / scale
        )

    return rows.withColumns(
        {
            name: sample_measure(name, distribution)
            for name, distribution in SENSOR_DISTRIBUTIONS.items()
        }
    )


def draw_status(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    return rows.withColumn("status", weighted_choice(STATUS_WEIGHTS, "status", *keys))


def add_nulls(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Set temperature and vibration to null in independent samples, with a flag column for each."""
    rows = overwrite_values(
        rows,
        keys,
        "temperature_celsius",
        None,
        marker="temperature_picked",
        **MISSING_TEMPERATURES
    )
    return overwrite_values(
        rows,
        keys,
        "vibration_ms2",
        None,
        marker="vibration_picked",
        **MISSING_VIBRATIONS
    )


def add_duplicates(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    return add_copies(rows, keys, marker="is_copy", **DUPLICATES)


def add_spikes(rows: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    return overwrite_values(
        rows, keys, "temperature_celsius", SPIKE_TEMPERATURE, marker="spiked", **SPIKES
    )


def generate(
    spark: SparkSession,
    num_machines: int = 10,
    readings_per_machine: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Generate a feed in the raw schema with the default faults injected.

    Spikes are injected last, so one can overwrite an injected null or create conflicting duplicates.
    """
    keys = ("seed", "row_no")
    return (
        build_machine_time_grid(spark, num_machines, readings_per_machine)
        .withColumn("seed", lit(seed))
        .transform(draw_measures, keys)
        .transform(draw_status, keys)
        .transform(add_nulls, keys)
        .transform(add_duplicates, keys)
        .transform(add_spikes, (*keys, "is_copy"))
        .transform(to_raw_layout)
    )
