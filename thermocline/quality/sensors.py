"""Detect sensor faults: missing readings and stuck values."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    call_function,
    col,
    concat,
    count,
    explode,
    floor,
    length,
    lit,
    lpad,
    pmod,
    replace,
    sequence,
    split,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from thermocline.functions.readings import finite_or_null
from thermocline.functions.times import (
    DAY,
    MAX_READING_GAP,
    MINUTE,
    SLOT_DURATION,
    midnight,
    utc_day,
)
from thermocline.operators.rows import with_epoch_micros
from thermocline.operators.runs import find_runs
from thermocline.schema import MEASURES

_SLOTS_PER_DAY = DAY // SLOT_DURATION
_SLOTS_PER_WORD = 48


def completeness(
    silver: DataFrame, machines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count filled five-minute slots per registered machine and day in an inclusive date range.

    Each day's slots are stored in a few integer bitmasks, so one aggregation handles any sampling
    rate.
    """
    event_time = col("timestamp")
    slot = floor(pmod(unix_micros(event_time), lit(DAY)) / SLOT_DURATION).cast("int")
    slot_mask = call_function("shiftleft", lit(1).cast("long"), slot % _SLOTS_PER_WORD)
    bitmasks = [
        bit_or(
            when(floor(slot / _SLOTS_PER_WORD) == word_index, slot_mask).otherwise(0)
        )
        for word_index in reversed(range(_SLOTS_PER_DAY // _SLOTS_PER_WORD))
    ]
    reported = (
        silver.where(
            (event_time >= midnight(start_date))
            & (event_time < midnight(end_date + timedelta(days=1)))
        )
        .groupBy("machine_id", utc_day().alias("day"))
        .agg(
            count("*").alias("reading_count"),
            concat(
                *(lpad(F.bin(mask), _SLOTS_PER_WORD, "0") for mask in bitmasks)
            ).alias("bits"),
        )
    )

    date_range = sequence(lit(start_date), lit(end_date))
    expected = machines.select("machine_id", explode(date_range).alias("day"))
    filled_slots = length(replace("bits", lit("0")))
    gap_lengths = transform(split("bits", "1+"), lambda gap: length(gap))
    return (
        expected.join(reported, ["machine_id", "day"], "left")
        .fillna({"reading_count": 0, "bits": "0" * _SLOTS_PER_DAY})
        .select(
            "machine_id",
            "day",
            "reading_count",
            filled_slots.alias("filled_slots"),
            (filled_slots / _SLOTS_PER_DAY).alias("completeness"),
            array_max(gap_lengths).alias("longest_empty_slots"),
        )
    )


def find_flatlines(silver: DataFrame, min_duration: int = 30 * MINUTE) -> DataFrame:
    """Find intervals where a machine continuously reported the same finite value for a measure."""
    finite_measures = {name: finite_or_null(name) for name in MEASURES}
    runs = find_runs(
        with_epoch_micros(silver),
        ["machine_id"],
        "micros",
        finite_measures,
        max_gap=MAX_READING_GAP,
        singles=False,
    )
    return runs.where(col("last") - col("first") >= min_duration).select(
        "machine_id",
        col("track").alias("measure"),
        timestamp_micros("first").alias("started_at"),
        timestamp_micros("last").alias("ended_at"),
        col("value").alias("stuck_value"),
        col("length").alias("reading_count"),
    )
