"""Per-machine distributions, correlations and drift of sensor measures."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from thermocline.functions.readings import finite_or_null, is_finite
from thermocline.functions.statistics import array_percentile, correlation
from thermocline.functions.times import utc_day
from thermocline.operators.percentiles import build_histogram, histogram_percentiles
from thermocline.operators.rows import require
from thermocline.operators.skew import skew_aware_join, split_by_size
from thermocline.operators.two_samples import compare_samples
from thermocline.schema import MEASURES
from thermocline.session import materialize

_MACHINE_DAY_KEYS = ["machine_id", "day"]
_PERCENTILES = {"p05": 5, "p50": 50, "p95": 95}
_MIN_CORRELATED_ROWS = 3


def compute_daily_spread(silver: DataFrame) -> DataFrame:
    """Compute exact percentiles and median absolute deviation of finite values per machine, day and measure."""
    readings = require(silver, "timestamp").select(
        "machine_id", utc_day().alias("day"), *MEASURES
    )
    small_groups, large_groups = split_by_size(readings, _MACHINE_DAY_KEYS)
    spread = _compute_spread_from_arrays(small_groups)
    return (
        spread
        if large_groups is None
        else spread.unionByName(_compute_spread_from_histograms(large_groups))
    )


def compute_correlations(silver: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per machine and measure pair, using rows where both are finite."""

    def build_pair_stats(measure_a: str, measure_b: str) -> Column:
        pair_count = count_if(is_finite(measure_a) & is_finite(measure_b))
        coefficient = correlation(finite_or_null(measure_a), finite_or_null(measure_b))
        return struct(
            lit("_".join(name.split("_")[0] for name in (measure_a, measure_b))).alias(
                "pair"
            ),
            pair_count.alias("pair_count"),
            when(pair_count >= _MIN_CORRELATED_ROWS, coefficient).alias("correlation"),
        )

    pair_stats = array(*(build_pair_stats(*pair) for pair in combinations(MEASURES, 2)))
    machine_stats = silver.groupBy("machine_id").agg(pair_stats.alias("pairs"))
    return machine_stats.select("machine_id", inline("pairs"))


def compute_daily_drift(silver: DataFrame, min_readings: int = 12) -> DataFrame:
    """Compute each machine's day-over-day temperature mean shift and Kolmogorov-Smirnov distance."""
    samples = (
        require(silver, "timestamp")
        .where(is_finite("temperature_celsius"))
        .withColumn("is_previous", explode(lit([False, True])))
        .withColumn("day", date_add(utc_day(), col("is_previous").cast("int")))
    )
    drift = compare_samples(
        samples, _MACHINE_DAY_KEYS, "temperature_celsius", "is_previous"
    )
    return drift.where(least("count", "base_count") >= min_readings).withColumnsRenamed(
        {"count": "day_count", "base_count": "previous_count"}
    )


def _compute_spread_from_arrays(readings: DataFrame) -> DataFrame:
    values = col("values")
    percentiles = (
        readings.groupBy(*_MACHINE_DAY_KEYS)
        .agg(
            *(
                sort_array(collect_list(finite_or_null(name))).alias(name)
                for name in MEASURES
            )
        )
        .unpivot(_MACHINE_DAY_KEYS, list(MEASURES), "measure", "values")
        .withColumn("value_count", size(values).cast("long"))
        .where(col("value_count") > 0)
        .withColumns(
            {name: array_percentile(values, p) for name, p in _PERCENTILES.items()}
        )
    )
    deviations = sort_array(transform(values, lambda value: F.abs(value - col("p50"))))
    return (
        percentiles.withColumn("values", deviations)
        .withColumn("median_deviation", array_percentile(values, 50))
        .drop("values")
    )


def _compute_spread_from_histograms(readings: DataFrame) -> DataFrame:
    keys = [*_MACHINE_DAY_KEYS, "measure"]
    value = col("value")
    unpivoted = readings.unpivot(_MACHINE_DAY_KEYS, list(MEASURES), "measure", "value")
    histogram = build_histogram(unpivoted.where(is_finite(value)), keys, value)
    percentiles = materialize(histogram_percentiles(histogram, keys, _PERCENTILES))
    deviations = skew_aware_join(
        histogram, percentiles.select(*keys, "p50"), keys
    ).withColumn("value", F.abs(value - col("p50")))
    median_deviations = histogram_percentiles(
        deviations, keys, {"median_deviation": 50}
    )
    return percentiles.join(median_deviations.drop("value_count"), keys)
