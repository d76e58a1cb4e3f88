"""Exact percentiles of groups that are too large to collect in one task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. Here values are
counted first and ranked by a sliced running total, so a group may span the whole cluster.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    sort_array,
    when,
)

from thermocline.functions.statistics import array_percentile, interpolate
from thermocline.operators.folds import Sum
from thermocline.operators.ordered import with_running_aggregates
from thermocline.operators.skew import split_by_size
from thermocline.session import materialize


def build_histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the row count (``weight``) of each ``value`` per group, materialized for reuse."""
    histogram = df.groupBy(*keys, value.alias("value")).agg(count("*").alias("weight"))
    return materialize(histogram)


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    *,
    nearest: bool = False
) -> DataFrame:
    """Return each group's ``value_count`` and named percentiles.

    Percentiles are linearly interpolated by default. ``nearest`` selects the nearest-rank method:
    the lowest value with at least the given percentage of the group at or below it.
    """
    weight, n = col("weight"), col("value_count")
    weight_sum = Sum(weight)
    ranked = with_running_aggregates(
        histogram,
        keys,
        "value",
        before={"_below": weight_sum},
        overall={"value_count": weight_sum},
    )
    count_below = coalesce("_below", lit(0))

    def value_at(rank: Column) -> Column:
        return F.max(
            when((count_below <= rank) & (rank < count_below + weight), col("value"))
        )

    def percentile(percent: int) -> Column:
        if nearest:
            return value_at(greatest(ceil(n * percent / 100) - 1, lit(0)))
        rank = (n - 1) * percent / 100
        return interpolate(
            value_at(floor(rank)), value_at(ceil(rank)), rank - floor(rank)
        )

    columns = (percentile(percent).alias(name) for name, percent in percents.items())
    return ranked.groupBy(*keys, "value_count").agg(*columns)


def compute_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` of a non-null column per group, collecting only small groups."""
    small_df, large_df = split_by_size(df, keys)
    collected = small_df.groupBy(*keys).agg(
        sort_array(collect_list(value_col)).alias("_values")
    )
    result = collected.select(
        *keys, array_percentile(col("_values"), 50).alias("median")
    )
    if large_df is None:
        return result
    large_medians = histogram_percentiles(
        build_histogram(large_df, keys, col(value_col)), keys, {"median": 50}
    )
    return result.unionByName(large_medians.drop("value_count"))
