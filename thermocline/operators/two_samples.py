"""Compare two samples per group by their means and their Kolmogorov-Smirnov distance."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    pandas_udf,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from thermocline.operators.folds import Sum
from thermocline.operators.ordered import with_running_aggregates
from thermocline.operators.skew import split_by_size
from thermocline.session import materialize


def compare_samples(
    df: DataFrame, keys: Sequence[str], value_col: str, is_base_col: str
) -> DataFrame:
    """Return each group's ``count``, ``base_count``, ``mean_shift`` and ``ks_distance``.

    The boolean column ``is_base_col`` marks the baseline sample, from which the shift is measured.
    Values must be finite. ``mean_shift`` and ``ks_distance`` are null if either sample is empty.
    """
    df = df.select(
        *keys, col(value_col).alias("value"), col(is_base_col).alias("is_base")
    )
    small_df, large_df = split_by_size(df, keys)
    result = _compare_arrays(small_df, keys)
    return (
        result
        if large_df is None
        else result.unionByName(_compare_histograms(large_df, keys))
    )


def _compare_arrays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    def ks_distance(sample: np.ndarray, baseline: np.ndarray) -> float | None:
        if len(sample) == 0 or len(baseline) == 0:
            return None
        pooled = np.concatenate([sample, baseline])
        ecdfs = [
            np.sort(side).searchsorted(pooled, "right") / len(side)
            for side in (sample, baseline)
        ]
        return np.abs(ecdfs[0] - ecdfs[1]).max()

    @pandas_udf(DoubleType())
    def ks_distance_udf(samples: pd.Series, baselines: pd.Series) -> pd.Series:
        return pd.Series(map(ks_distance, samples, baselines), dtype=float)

    sample, baseline = (
        when(col("is_base") == side, col("value")) for side in (False, True)
    )
    return df.groupBy(*keys).agg(
        count(sample).alias("count"),
        count(baseline).alias("base_count"),
        (avg(sample) - avg(baseline)).alias("mean_shift"),
        ks_distance_udf(collect_list(sample), collect_list(baseline)).alias(
            "ks_distance"
        ),
    )


def _compare_histograms(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sides = {"sample": ~col("is_base"), "base": col("is_base")}
    counts = (count_if(condition).alias(side) for side, condition in sides.items())
    cumulative_df = with_running_aggregates(
        materialize(df.groupBy(*keys, "value").agg(*counts)),
        keys,
        "value",
        before={f"{side}_below": Sum(col(side)) for side in sides},
        overall={f"{side}_total": Sum(col(side)) for side in sides},
    )

    def ecdf(side: str) -> Column:
        return try_divide(zeroifnull(f"{side}_below") + col(side), f"{side}_total")

    def mean(side: str) -> Column:
        return try_divide(F.sum(col("value") * col(side)), F.sum(side))

    return cumulative_df.groupBy(*keys).agg(
        F.sum("sample").alias("count"),
        F.sum("base").alias("base_count"),
        (mean("sample") - mean("base")).alias("mean_shift"),
        F.max(F.abs(ecdf("sample") - ecdf("base"))).alias("ks_distance"),
    )
