"""Deterministic fault injection into an exact number of rows.

``keys`` must uniquely identify a row. The sample size is a ``count`` or a ``fraction``, as in
``sampling.sample_condition``, and ``marker`` names a boolean column that flags the affected rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when

from thermocline.operators.sampling import sample_condition


def overwrite_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    value: float | str | None,
    *,
    marker: str,
    seed: int | str,
    count: int | None = None,
    fraction: float | None = None,
) -> DataFrame:
    """Set ``column`` in the sampled rows to ``value``, such as a spike, a fault code or null."""
    is_sampled = sample_condition(df, keys, seed, count=count, fraction=fraction)
    updated_value = when(col(marker), lit(value)).otherwise(col(column))
    return df.withColumn(marker, is_sampled).withColumn(column, updated_value)


def add_copies(
    df: DataFrame,
    keys: Sequence[str],
    *,
    marker: str,
    seed: int | str,
    count: int | None = None,
    fraction: float | None = None,
) -> DataFrame:
    """Duplicate each sampled row once. ``marker`` flags the copy and becomes part of the key."""
    is_sampled = sample_condition(df, keys, seed, count=count, fraction=fraction)
    duplicate_flags = when(is_sampled, lit([False, True])).otherwise(lit([False]))
    return df.withColumn(marker, explode(duplicate_flags))
