"""Machine incident reports: overheating, reporting gaps and errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    least,
    lit,
    min_by,
    posexplode,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from thermocline.functions.readings import (
    finite_or_null,
    has_plausible_timestamp,
    has_status,
    is_error,
    is_hot,
)
from thermocline.functions.times import (
    DAY,
    HOUR,
    MAX_READING_GAP,
    SECOND,
    SLOT_DURATION,
    round_down,
    utc_day,
)
from thermocline.operators.folds import Max, Min, Sum
from thermocline.operators.ordered import with_neighbours, with_trailing_aggregates
from thermocline.operators.rows import with_epoch_micros
from thermocline.operators.runs import find_runs

_MACHINE_KEYS = ["machine_id"]


def find_overheating_episodes(
    silver: DataFrame, max_gap: int = MAX_READING_GAP
) -> DataFrame:
    """Find episodes of consecutive overheating readings and when the machine cooled, if observed."""
    episodes = find_runs(
        with_epoch_micros(silver).withColumn("errors", is_error().cast("int")),
        _MACHINE_KEYS,
        "micros",
        {"hot": when(is_hot(), True)},
        max_gap=max_gap,
        folds={
            "peak_temp": Max(col("temperature_celsius")),
            "error_count": Sum(col("errors")),
        },
    )
    cooled_at_micros = when(col("next") - col("last") <= max_gap, col("next"))
    return episodes.select(
        "machine_id",
        timestamp_micros("first").alias("started_at"),
        timestamp_micros("last").alias("ended_at"),
        col("length").alias("reading_count"),
        "peak_temp",
        "error_count",
        timestamp_micros(cooled_at_micros).alias("cooled_at"),
    )


def silences(silver: DataFrame, max_gap: int = MAX_READING_GAP) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a machine's consecutive readings."""
    start = col("previous.micros")
    end = col("micros")
    missed_slots = (
        round_down(end - 1, SLOT_DURATION) - round_down(start, SLOT_DURATION)
    ) / SLOT_DURATION
    return (
        with_neighbours(with_epoch_micros(silver), _MACHINE_KEYS, "micros", "status")
        .where(end - start > max_gap)
        .select(
            "machine_id",
            timestamp_micros(start).alias("gap_start"),
            col("timestamp").alias("gap_end"),
            ((end - start) / SECOND).alias("gap_seconds"),
            missed_slots.cast("long").alias("missed_slots"),
            col("previous.status").alias("status_before"),
            col("status").alias("status_after"),
        )
    )


def compute_time_in_status(silver: DataFrame) -> DataFrame:
    """Compute daily seconds in each status, availability and time-weighted temperature per machine.

    Each reading applies until the next one, capped at one slot, so high-frequency readings are
    not overweighted and reporting gaps are excluded.
    """
    status = when(col("status").isin("OK", "WARN", "ERROR"), col("status")).otherwise(
        "other"
    )
    readings = with_neighbours(
        with_epoch_micros(silver).withColumn("status", status), _MACHINE_KEYS, "micros"
    )

    start, duration = col("micros"), col("held")
    end = least(col("next.micros"), start + SLOT_DURATION)
    next_midnight = round_down(start, DAY) + DAY
    daily_durations = array(least(end, next_midnight) - start, end - next_midnight)
    intervals = readings.select(
        "*", posexplode(daily_durations).alias("days_later", "held")
    ).where(duration > 0)

    def sum_duration(*statuses: str) -> Column:
        return F.sum(when(col("status").isin(*statuses), duration).otherwise(0))

    temperature = finite_or_null("temperature_celsius")
    measured_duration = F.sum(when(temperature.isNotNull(), duration))
    return intervals.groupBy(
        "machine_id", date_add(utc_day(), "days_later").alias("day")
    ).agg(
        (sum_duration("OK") / SECOND).alias("ok_seconds"),
        (sum_duration("WARN") / SECOND).alias("warn_seconds"),
        (sum_duration("ERROR") / SECOND).alias("error_seconds"),
        (sum_duration("other") / SECOND).alias("other_seconds"),
        (sum_duration("OK", "WARN") / F.sum(duration)).alias("availability"),
        (F.sum(temperature * duration) / measured_duration).alias("weighted_temp"),
    )


def compute_reliability(silver: DataFrame) -> DataFrame:
    """Compute failure counts, time to recovery and mean uptime between failures per machine."""
    readings = with_epoch_micros(silver.where(has_plausible_timestamp())).withColumn(
        "is_error", is_error()
    )
    status_runs = find_runs(
        readings, _MACHINE_KEYS, "micros", {"failing": col("is_error")}
    )

    is_failing = col("value")
    duration = col("next") - col("first")
    failure_count = count_if(is_failing)
    recovery_seconds = when(is_failing, duration) / SECOND
    # Uptime is measured from a recovery, so exclude operating time before the first failure.
    operating_time = when(~is_failing, duration).otherwise(0)
    uptime = F.sum(operating_time) - min_by(operating_time, "first")
    return status_runs.groupBy("machine_id").agg(
        failure_count.alias("failure_count"),
        count(recovery_seconds).alias("recovered_count"),
        avg(recovery_seconds).alias("mean_recovery_seconds"),
        F.max(recovery_seconds).alias("max_recovery_seconds"),
        when(failure_count > 1, uptime / (failure_count - 1) / SECOND).alias(
            "mean_uptime_seconds"
        ),
    )


def summarize_pre_error_readings(silver: DataFrame, lookback: int = HOUR) -> DataFrame:
    """Summarize each machine's readings in the ``lookback`` window before each error onset."""
    vibration = finite_or_null("vibration_ms2")
    aggregates = {
        "readings": Sum(lit(1)),
        "warnings": Sum(col("is_warning").cast("int")),
        "max_temp": Max(finite_or_null("temperature_celsius")),
        "vibration_sum": Sum(vibration),
        "vibration_count": Sum(vibration.isNotNull().cast("int")),
        "min_pressure": Min(finite_or_null("pressure_bar")),
    }
    readings = with_epoch_micros(silver).withColumns(
        {"is_error": is_error(), "is_warning": has_status("WARN")}
    )
    is_onset = col("is_error") & ~col("previous.is_error").eqNullSafe(True)
    flagged_readings = with_neighbours(readings, _MACHINE_KEYS, "micros", "is_error")
    flagged_readings = flagged_readings.withColumn("is_onset", is_onset)
    return (
        with_trailing_aggregates(
            flagged_readings, _MACHINE_KEYS, "micros", lookback, aggregates
        )
        .where("is_onset")
        .select(
            "machine_id",
            col("timestamp").alias("onset_at"),
            zeroifnull("readings").alias("context_count"),
            zeroifnull("warnings").alias("warn_count"),
            "max_temp",
            try_divide("vibration_sum", "vibration_count").alias("avg_vibration"),
            "min_pressure",
        )
    )
