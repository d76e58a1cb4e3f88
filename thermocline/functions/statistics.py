"""Aggregates and array statistics that return null instead of raising on degenerate input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    covar_pop,
    floor,
    get,
    size,
    stddev_pop,
    try_divide,
    when,
)


def has_multiple_values(value: Column | str) -> Column:
    """Check if a group has at least two distinct values. Exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; null if either side is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(coefficient, -1.0, 1.0)
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``."""
    return start + (end - start) * fraction


def array_percentile(sorted_values: Column, percentile: int) -> Column:
    """Return the linearly interpolated percentile of an ascending array, or null if it is empty."""
    position = (size(sorted_values) - 1).cast("long") * percentile / 100
    lower = floor(position).cast("int")
    upper = ceil(position).cast("int")
    return interpolate(
        get(sorted_values, lower), get(sorted_values, upper), position - lower
    )
