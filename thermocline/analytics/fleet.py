"""Fleet-level summaries. Readings are pre-aggregated by machine and period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    grouping,
    lit,
    row_number,
    try_divide,
    weekday,
    when,
)

from thermocline.functions.draws import ticket
from thermocline.functions.readings import finite_or_null, is_error, is_finite, is_hot
from thermocline.functions.times import utc_day, utc_hour
from thermocline.operators.folds import Sum
from thermocline.operators.ordered import with_running_aggregates
from thermocline.operators.rows import require
from thermocline.operators.skew import skew_aware_join
from thermocline.plans.gold import hourly_metrics, aggregate_hourly
from thermocline.schema import MEASURES, OVERHEAT_LIMIT
from thermocline.session import materialize


def rollup(silver: DataFrame) -> DataFrame:
    """Roll up daily, weekly and overall metrics per machine and for the fleet (null ``machine_id``).

    Sums and counts are aggregated instead of means, so each mean uses the correct denominator.
    """
    daily_stats = silver.groupBy("machine_id", utc_day().alias("day")).agg(
        count("*").alias("readings"),
        count_if(is_error()).alias("errors"),
        F.max(finite_or_null("temperature_celsius")).alias("peak"),
        *(F.sum(finite_or_null(name)).alias(f"{name}_sum") for name in MEASURES),
        *(count(finite_or_null(name)).alias(f"{name}_count") for name in MEASURES),
    )
    counts = {name: F.sum(f"{name}_count") for name in MEASURES}
    means = {name: try_divide(F.sum(f"{name}_sum"), counts[name]) for name in MEASURES}
    periods = [["day"], ["week"], []]
    grouping_sets = periods + [[*period, "machine_id"] for period in periods]
    grain = when(grouping("day") == 0, "day").when(grouping("week") == 0, "week")
    grain = grain.otherwise("all")
    aggregated = (
        daily_stats.withColumn("week", date_sub("day", weekday("day")))
        .groupingSets(grouping_sets, "day", "week", "machine_id")
        .agg(
            grain.alias("grain"),
            F.sum("readings").alias("reading_count"),
            F.sum("errors").alias("error_count"),
            means["temperature_celsius"].alias("avg_temp"),
            F.max("peak").alias("max_temp"),
            means["vibration_ms2"].alias("avg_vibration"),
            counts["vibration_ms2"].alias("vibration_count"),
            means["pressure_bar"].alias("avg_pressure"),
            counts["pressure_bar"].alias("pressure_count"),
        )
    )
    output_cols = aggregated.drop("grain", "day", "week").columns
    return aggregated.select(
        "grain", coalesce("day", "week").alias("period_start"), *output_cols
    )


def aggregate_by_site(silver: DataFrame, machines: DataFrame) -> DataFrame:
    """Aggregate hourly metrics per site, weighting machines equally. Unknown sites are null."""
    hourly_stats = (
        require(silver, "timestamp")
        .groupBy("machine_id", utc_hour().alias("hour"))
        .agg(
            count("*").alias("readings"),
            bool_or(is_error()).alias("failed"),
            bool_or(is_hot()).alias("overheated"),
            avg(finite_or_null("temperature_celsius")).alias("temperature"),
        )
    )
    return (
        hourly_stats.join(machines.select("machine_id", "site"), "machine_id", "left")
        .groupBy("site", "hour")
        .agg(
            F.sum("readings").alias("reading_count"),
            count("*").alias("active_machines"),
            count_if("failed").alias("error_machines"),
            count_if("overheated").alias("overheated_machines"),
            avg("temperature").alias("avg_temp"),
        )
    )


def find_limit_breaches(silver: DataFrame, machines: DataFrame) -> DataFrame:
    """Find machine-hours with readings above the machine's temperature limit (fleet default if unset)."""
    limits = machines.select(
        "machine_id", finite_or_null("temp_limit_celsius").alias("temp_limit")
    )
    return (
        skew_aware_join(silver, limits, ["machine_id"], "left")
        .fillna({"temp_limit": OVERHEAT_LIMIT})
        .groupBy("machine_id", utc_hour().alias("hour"), "temp_limit")
        .agg(
            F.max("temperature_celsius").alias("max_temp"),
            count_if(is_hot(limit=col("temp_limit"))).alias("readings_over"),
            count("*").alias("reading_count"),
        )
        .where(col("readings_over") > 0)
        .withColumn("missed_by_default", ~is_hot("max_temp"))
    )


def most_troubled(silver: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` machines per day, ranked by overheated hours, errors, then peak temperature."""
    daily_stats = (
        hourly_metrics(require(silver, "timestamp"))
        .groupBy(utc_day("hour").alias("day"), "machine_id")
        .agg(
            count_if("anomaly_flag").alias("flagged_hours"),
            F.sum("error_count").alias("error_count"),
            F.max("max_temp").alias("max_temp"),
        )
        .where((col("flagged_hours") > 0) | (col("error_count") > 0))
    )
    rank_cols = ("flagged_hours", "error_count", "max_temp")
    # Spark applies the limit in each task before the shuffle, which avoids a full sort of each day.
    rank_window = Window.partitionBy("day").orderBy(*map(desc, rank_cols), "machine_id")
    rank = row_number().over(rank_window)
    ranked = daily_stats.select("day", rank.alias("day_rank"), "machine_id", *rank_cols)
    return ranked.where(col("day_rank") <= top)


def compare_to_peers(silver: DataFrame, machines: DataFrame) -> DataFrame:
    """Compare each machine's hourly temperature with the mean of other machines of the same model.

    The leave-one-out total is a prefix sum plus a suffix sum, in arbitrary order. This avoids both
    a self-join and the catastrophic cancellation caused by subtracting a huge value from the total.
    """
    valid_readings = require(silver, "timestamp").where(
        is_finite("temperature_celsius")
    )
    models = require(machines, "model").select("machine_id", "model")
    hourly_stats = require(
        aggregate_hourly(valid_readings, ("avg_temp",)), "hour"
    ).join(models, "machine_id")
    hourly_stats = materialize(
        hourly_stats.withColumn("place", ticket("peers", "machine_id"))
    )

    temp_sum = Sum(col("avg_temp"))
    running_sums = with_running_aggregates(
        hourly_stats,
        ["model", "hour"],
        "place",
        before={"before": temp_sum},
        after={"after": temp_sum},
        overall={"machines": Sum(lit(1))},
    )
    peer_count = col("machines") - 1
    peer_avg = try_divide(temp_sum.combine(col("before"), col("after")), peer_count)
    return running_sums.select(
        "machine_id",
        "hour",
        "model",
        "avg_temp",
        peer_count.alias("peer_count"),
        peer_avg.alias("peer_avg"),
        (col("avg_temp") - peer_avg).alias("deviation"),
    )
