"""Approximate counts and percentiles that shuffle sketches instead of rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    count,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from thermocline.functions.readings import finite_or_null, is_error, is_hot
from thermocline.functions.times import HOUR, shift, utc_day, utc_hour
from thermocline.operators.rows import require
from thermocline.plans.silver import parse_rows_with_machine_id
from thermocline.schema import KEY, MEASURES

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# HyperLogLog sketches have 2 ** bits registers; their standard errors are 0.3% and 0.8%.
_KEY_SKETCH_BITS = 17
_MACHINE_SKETCH_BITS = 14

# Tracking this many senders keeps the error of each count within 0.05% of the day's rows.
_TRACKED_SENDERS = 6_000


def estimate_percentiles(silver: DataFrame) -> DataFrame:
    """Estimate fleet-wide percentiles of finite measure values, per day and overall (null day)."""
    summaries = (
        struct(
            count(finite_or_null(name)).alias("count"),
            percentile_approx(
                finite_or_null(name), list(_QUANTILES.values()), _RANK_ACCURACY
            ).alias("at"),
        ).alias(name)
        for name in MEASURES
    )
    return (
        require(silver, "timestamp")
        .withColumn("day", utc_day())
        .rollup("day")
        .agg(*summaries)
        .unpivot("day", list(MEASURES), "measure", "summary")
        .select(
            "day",
            "measure",
            F.col("summary.count").alias("value_count"),
            *(
                get("summary.at", index).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
        .where(F.col("value_count") > 0)
    )


def estimate_distinct_keys(bronze: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct reading keys by ingestion day."""
    daily_sketches = (
        parse_rows_with_machine_id(bronze)
        .groupBy(utc_day("ingested_at").alias("ingest_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*KEY), _KEY_SKETCH_BITS).alias("keys"),
        )
    )
    # The unpartitioned window is small: one row per calendar day.
    cumulative_sketch = hll_union_agg("keys").over(Window.orderBy("ingest_day"))
    return daily_sketches.select(
        "ingest_day",
        "row_count",
        hll_sketch_estimate("keys").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("total_keys"),
    )


def active_machines(silver: DataFrame, window_hours: int = 24) -> DataFrame:
    """Estimate rolling counts of active, failed and overheated machines per hour with readings."""
    machine_hash = xxhash64("machine_id")
    metrics = {
        "active_machines": machine_hash,
        "error_machines": when(is_error(), machine_hash),
        "overheated_machines": when(is_hot(), machine_hash),
    }
    hourly_sketches = (
        require(silver, "timestamp")
        .groupBy(utc_hour().alias("hour"))
        .agg(
            *(
                hll_sketch_agg(col, _MACHINE_SKETCH_BITS).alias(name)
                for name, col in metrics.items()
            )
        )
    )
    age = F.col("age").cast("long")
    return (
        hourly_sketches.withColumn("age", explode(lit(list(range(window_hours)))))
        .groupBy(shift("hour", age * HOUR).alias("hour"))
        .agg(
            F.min(age).alias("youngest"),
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics),
        )
        .where(F.col("youngest") == 0)
        .drop("youngest")
    )


def find_heavy_hitters(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the machines that sent at least ``min_share`` of an ingestion day's rows.

    Counts are approximate, but machines below half of ``min_share`` are never returned.
    """
    threshold = 0.75 * min_share
    top_k = call_function(
        "approx_top_k",
        F.col("machine_id"),
        lit(int(2 / min_share)),
        lit(_TRACKED_SENDERS),
    )
    return (
        require(bronze, "machine_id")
        .groupBy(utc_day("ingested_at").alias("ingest_day"))
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "ingest_day",
            inline("top").alias("machine_id", "estimated_rows"),
            "day_rows",
        )
        .where(F.col("estimated_rows") >= threshold * F.col("day_rows"))
    )
