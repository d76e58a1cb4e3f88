"""Deterministic random values derived from a seed and a row key.

Unlike ``rand`` and ``randn``, these are stable across repartitioning and task retries.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    lit,
    log,
    shiftright,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

RANDOM_BITS = 63


def ticket(seed: int | str, *key_cols: Column | str) -> Column:
    """Hash the seed and key to a uniform non-negative integer of ``RANDOM_BITS`` bits."""
    return shiftrightunsigned(xxhash64(lit(str(seed)), *key_cols), 1)


def uniform(seed: int | str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    mantissa_bits = 52
    return (
        shiftright(ticket(seed, *key_cols), RANDOM_BITS - mantissa_bits) + 0.5
    ) / float(2**mantissa_bits)


def normal(
    mean: float, stddev: float, seed: int | str, *key_cols: Column | str
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(f"{seed}/radius", *key_cols)))
    return mean + stddev * radius * cos(
        2 * math.pi * uniform(f"{seed}/angle", *key_cols)
    )


def weighted_choice(
    weights: Mapping[str, float], seed: int | str, *key_cols: Column | str
) -> Column:
    """Sample a label with probability proportional to its weight."""
    sample = uniform(seed, *key_cols) * sum(weights.values())
    upper_bounds = accumulate(weights.values())
    return coalesce(
        *(when(sample <= bound, label) for label, bound in zip(weights, upper_bounds))
    )
