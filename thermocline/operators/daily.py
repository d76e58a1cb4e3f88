"""Aggregate readings per key and partition them by day, in a single shuffle.

Most keys have no duplicates, so map-side aggregation before a shuffle by key sorts every row and
saves little. That shuffle also scatters days and machine-hours over all partitions, so regrouping
them takes further shuffles. Instead, each machine-hour is assigned to one of its day's partitions.
The partition count is estimated from a sample; results do not depend on it.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    nullifzero,
    pmod,
    unix_date,
    zeroifnull,
)

from thermocline.functions.times import utc_day, utc_hour
from thermocline.operators.skew import KeySet
from thermocline.settings import GROUP_ROWS, TASK_ROWS

_TASK_COLUMN = "_daily_task"
_SAMPLES_PER_GROUP = 64

# Fewer rows than this do not justify the overhead of a task, even if a core is idle.
_MIN_ROWS = 10_000

# Acceptable number of days per task; a task writes one file per day.
_FEW_DAYS = 16


def reduce_by_day(
    readings: DataFrame, reduce_fn: Callable[[DataFrame, Sequence[str]], DataFrame]
) -> DataFrame:
    """Apply ``reduce_fn``, limiting the number of days and rows in each output partition.

    ``reduce_fn`` aggregates by ``machine_id``, ``timestamp`` and the extra columns passed to it.
    Skewed machine-hours are aggregated map-side, so no single task receives all of their rows.
    """
    spark = readings.sparkSession
    fraction = min(1.0, _SAMPLES_PER_GROUP / GROUP_ROWS.of(spark))
    sample = readings.select("machine_id", utc_hour().alias("hour")).sample(
        fraction, seed=0
    )
    hour_sizes = sample.groupBy("machine_id", "hour").agg(
        (count("*") / fraction).alias("rows")
    )
    is_skewed = col("rows") > GROUP_ROWS.of(spark)
    # One row per calendar day.
    day_stats = (
        hour_sizes.groupBy(_epoch_day("hour").alias("number"))
        .agg(F.sum("rows").alias("rows"), bool_or(is_skewed).alias("has_crowd"))
        .collect()
    )

    def repartition_and_reduce(df: DataFrame) -> DataFrame:
        day_sizes = {day.number: day.rows for day in day_stats} or {0: 1}
        return reduce_fn(_deal(df, day_sizes), [_TASK_COLUMN]).drop(_TASK_COLUMN)

    if not any(day.has_crowd for day in day_stats):
        return repartition_and_reduce(readings)
    hot_keys = KeySet(hour_sizes.where(is_skewed).drop("rows"))
    hot_df = reduce_fn(hot_keys.among(readings, hour=utc_hour()), [])
    if sum(day.has_crowd for day in day_stats) > _FEW_DAYS:
        hot_df = (
            hot_df.withColumn(_TASK_COLUMN, utc_day())
            .hint("rebalance", _TASK_COLUMN)
            .drop(_TASK_COLUMN)
        )
    return repartition_and_reduce(
        hot_keys.outside(readings, hour=utc_hour())
    ).unionByName(hot_df)


def _deal(readings: DataFrame, day_sizes: Mapping[int, float]) -> DataFrame:
    """Assign each day a range of partitions, sized so that the largest day half fills its range.

    Ranges are assigned in order of day size, so date gaps cannot make large days collide.
    """
    spark = readings.sparkSession
    total_rows = sum(day_sizes.values())
    parallelism = min(spark.sparkContext.defaultParallelism, total_rows / _MIN_ROWS)
    num_tasks = math.ceil(max(total_rows / TASK_ROWS.of(spark), parallelism, 2))
    tasks_per_day = min(
        num_tasks, math.ceil(2 * num_tasks * max(day_sizes.values()) / total_rows)
    )
    days_by_size = lit(sorted(day_sizes, key=lambda d: (-day_sizes[d], d)))
    day = _epoch_day("timestamp")
    range_start = (
        coalesce(nullifzero(array_position(days_by_size, day)), day) * tasks_per_day
    )
    bucket = pmod(F.hash("machine_id", utc_hour()), lit(tasks_per_day))
    task = pmod(range_start + bucket, lit(num_tasks)).cast("int")
    return readings.withColumn(_TASK_COLUMN, task).repartitionById(
        num_tasks, col(_TASK_COLUMN)
    )


def _epoch_day(timestamp_col: str) -> Column:
    return zeroifnull(unix_date(utc_day(timestamp_col)))
