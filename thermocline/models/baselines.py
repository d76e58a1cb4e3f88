"""Baseline bands per machine and measure, computed by iterative sigma clipping."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    greatest,
    lit,
    pandas_udf,
    percentile_approx,
    size,
    sqrt,
    struct,
    try_divide,
)

from thermocline.functions.readings import finite_or_null, is_finite
from thermocline.operators.percentiles import build_histogram
from thermocline.operators.skew import skew_aware_join, split_by_size
from thermocline.schema import MEASURES
from thermocline.session import materialize

_KEYS = ["machine_id", "measure"]
_BAND_FIELDS = {
    "value_count": "long",
    "kept_count": "long",
    "rounds": "int",
    "baseline_mean": "double",
    "baseline_sd": "double",
}


def clip(silver: DataFrame, sigmas: float = 3.0, max_passes: int = 20) -> DataFrame:
    """Compute baselines by iteratively dropping finite values beyond ``sigmas`` standard deviations.

    Machines with typical row counts are clipped in memory. High-volume machines are first reduced to
    histograms, which are small as sensors report few decimals. Oversized ones are clipped in Spark.
    """
    small_df, large_df = split_by_size(
        silver.select("machine_id", *MEASURES), ["machine_id"]
    )
    arrays_df = (
        small_df.groupBy("machine_id")
        .agg(*(collect_list(finite_or_null(name)).alias(name) for name in MEASURES))
        .unpivot("machine_id", list(MEASURES), "measure", "values")
        .where(size("values") > 0)
        .withColumn("weights", array_repeat(lit(1), size("values")))
    )
    bands = _clip_arrays(arrays_df, sigmas, max_passes)
    if large_df is None:
        return bands

    values_df = large_df.unpivot("machine_id", list(MEASURES), "measure", "value")
    values_df = values_df.where(is_finite("value"))
    small_histograms, large_histograms = split_by_size(
        build_histogram(values_df, _KEYS, col("value")), _KEYS
    )
    bins_df = small_histograms.groupBy(*_KEYS).agg(
        collect_list(struct("value", "weight")).alias("bins")
    )
    bins_df = bins_df.withColumns(
        {"values": col("bins.value"), "weights": col("bins.weight")}
    )
    bands = bands.unionByName(_clip_arrays(bins_df, sigmas, max_passes))
    return (
        bands
        if large_histograms is None
        else bands.unionByName(_clip_histograms(large_histograms, sigmas, max_passes))
    )


def _clip_arrays(arrays_df: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    def clip_group(values: np.ndarray, weights: np.ndarray) -> tuple:
        total_count = weights.sum()
        for passes in range(max_passes + 1):
            kept_count = weights.sum()
            mean = np.average(values, weights=weights)
            if values.min() == values.max():
                return (
                    total_count,
                    kept_count,
                    passes,
                    values[0],
                    0.0 if kept_count > 1 else None,
                )
            stddev = np.sqrt((weights * (values - mean) ** 2).sum() / (kept_count - 1))
            is_outlier = np.abs(values - mean) > sigmas * stddev
            if passes == max_passes or not is_outlier.any():
                break
            values = values[~is_outlier]
            weights = weights[~is_outlier]
        return total_count, kept_count, passes, mean, stddev

    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _BAND_FIELDS.items())
    )
    def clip_udf(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(clip_group, values, weights), columns=list(_BAND_FIELDS)
        )

    return arrays_df.withColumn("band", clip_udf("values", "weights")).select(
        *_KEYS, "band.*"
    )


def _clip_histograms(
    histograms: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    """Sigma-clip histograms in Spark. Inliers always form a range, so state is one row per group."""
    value, mean, low, high = map(col, ("value", "baseline_mean", "low", "high"))
    threshold = sigmas * col("baseline_sd")
    has_outliers = (low < high) & (greatest(mean - low, high - mean) > threshold)

    initial_stats = histograms.groupBy(*_KEYS).agg(
        percentile_approx(value, 0.5).alias("pivot"),
        F.sum("weight").alias("value_count"),
    )
    bands = materialize(
        _compute_band(
            skew_aware_join(histograms, materialize(initial_stats), _KEYS),
            passes=lit(0),
        )
    )
    for passes in range(1, max_passes + 1):
        unconverged_bands = bands.where(has_outliers)
        if unconverged_bands.isEmpty():
            break
        is_inlier = value.between(low, high) & (F.abs(value - mean) <= threshold)
        updated_bands = _compute_band(
            skew_aware_join(histograms, unconverged_bands, _KEYS).where(is_inlier),
            lit(passes),
        )
        bands = materialize(
            bands.where(~has_outliers).unionByName(updated_bands).hint("rebalance")
        )
    return bands.select(*_KEYS, *_BAND_FIELDS)


def _compute_band(histograms: DataFrame, passes: Column) -> DataFrame:
    # Center on the approximate median to avoid catastrophic cancellation in the sums of squares.
    weight = col("weight")
    offset = col("value") - col("pivot")
    kept_count = F.sum(weight)
    sum_offsets = F.sum(weight * offset)
    sum_squares = F.sum(weight * offset * offset)
    squared_deviations = greatest(
        sum_squares - sum_offsets * sum_offsets / kept_count, lit(0.0)
    )
    return histograms.groupBy(*_KEYS, "pivot", "value_count").agg(
        kept_count.alias("kept_count"),
        passes.alias("rounds"),
        (col("pivot") + sum_offsets / kept_count).alias("baseline_mean"),
        sqrt(try_divide(squared_deviations, kept_count - 1)).alias("baseline_sd"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
