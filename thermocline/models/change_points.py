"""Detect temperature change points per machine by binary segmentation of hourly medians."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
)

from thermocline.functions.readings import is_finite
from thermocline.functions.times import utc_hour
from thermocline.operators.arrays import split_arrays
from thermocline.operators.percentiles import compute_medians
from thermocline.operators.rows import require
from thermocline.schema import GOLD_KEY

# Splits whose gains differ by less than this are tied, and the earliest is chosen.
_TIE_TOLERANCE = 1e-6


def find_stable_segments(
    silver: DataFrame, min_hours: int = 6, min_gain: float = 1000.0
) -> DataFrame:
    """Split each machine's series wherever that reduces the squared error by more than ``min_gain``.

    The series has one value per clock hour, so it stays small regardless of the sampling rate.
    """
    readings = require(silver, "timestamp").where(is_finite("temperature_celsius"))
    hourly_medians = compute_medians(
        readings.withColumn("hour", utc_hour()), GOLD_KEY, "temperature_celsius"
    )
    find_offsets = partial(segment, min_length=min_hours, min_gain=min_gain)
    segment_sum = aggregate("stretch.median", lit(0.0), lambda acc, x: acc + x)
    return (
        hourly_medians.groupBy("machine_id")
        .agg(sort_array(collect_list(struct("hour", "median"))).alias("series"))
        .transform(split_arrays, "series", "median", find_offsets, "stretch")
        .select(
            "machine_id",
            array_min("stretch.hour").alias("first_hour"),
            array_max("stretch.hour").alias("last_hour"),
            size("stretch").cast("long").alias("hour_count"),
            (segment_sum / size("stretch")).alias("mean_level"),
        )
    )


def segment(series: np.ndarray, min_length: int, min_gain: float) -> list[int]:
    """Return the start index of each segment, followed by the length of the series."""
    offsets = [0, len(series)]
    pending = [(0, len(series))]
    while pending:
        start, end = pending.pop()
        if split := _find_best_split(series[start:end], min_length, min_gain):
            offsets.append(start + split)
            pending += [(start, start + split), (start + split, end)]
    return sorted(offsets)


def _find_best_split(
    values: np.ndarray, min_length: int, min_gain: float
) -> int | None:
    n = len(values)
    left_sizes = np.arange(min_length, n - min_length + 1)
    if len(left_sizes) == 0:
        return None
    cusum = np.cumsum(values - values.mean())[left_sizes - 1]
    gains = cusum**2 * n / (left_sizes * (n - left_sizes))
    best_index = np.argmax(gains >= gains.max() - _TIE_TOLERANCE)
    return int(left_sizes[best_index]) if gains[best_index] > min_gain else None
