"""Detect correlated heating within a production cell, which suggests a common cause."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    arrays_overlap,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from thermocline.functions.readings import is_finite, is_hot
from thermocline.functions.statistics import correlation
from thermocline.functions.times import DAY, HOUR, shift, truncate, utc_hour
from thermocline.operators.components import connected_components
from thermocline.operators.rows import require
from thermocline.plans.gold import aggregate_hourly
from thermocline.session import materialize
from thermocline.settings import TILE_MACHINES

_WEEK = 7 * DAY


def compute_peak_correlations(
    silver: DataFrame, machines: DataFrame, min_hours: int = 12
) -> DataFrame:
    """Correlate hourly peak temperatures for each machine pair in a cell over their shared hours."""
    valid_readings = require(silver, "timestamp").where(
        is_finite("temperature_celsius")
    )
    machine_weeks = (
        aggregate_hourly(valid_readings, ("max_temp",))
        .groupBy("machine_id", truncate("hour", _WEEK).alias("week"))
        .agg(
            map_from_entries(collect_list(struct("hour", "max_temp"))).alias("by_hour")
        )
    )
    offsets = sequence(lit(0), lit(_WEEK - HOUR), lit(HOUR))
    peaks = transform(
        offsets, lambda offset: try_element_at("by_hour", shift("week", offset))
    )
    return (
        _join_cell_peers(
            machine_weeks.withColumn("peak", peaks).join(
                _get_cell_members(machines), "machine_id"
            ),
            "peak",
        )
        .select(
            "machine_a", "machine_b", "cell_id", inline(arrays_zip("peak_a", "peak_b"))
        )
        .transform(require, "peak_a", "peak_b")
        .groupBy("machine_a", "machine_b", "cell_id")
        .agg(
            count("*").alias("shared_hours"),
            correlation(col("peak_a"), col("peak_b")).alias("correlation"),
        )
        .where(col("shared_hours") >= min_hours)
    )


def find_overheating_groups(
    silver: DataFrame, machines: DataFrame, min_hours: int = 2
) -> DataFrame:
    """Cluster machines in a cell, linking pairs that share at least ``min_hours`` overheated hours.

    A shared cooling failure overheats a whole cell at once. To avoid an edge for every pair, machines
    with identical overheated hours are collapsed into one node, identified by their lowest id.
    """
    overheat_patterns = materialize(
        require(silver, "timestamp")
        .where(is_hot())
        .groupBy("machine_id")
        # The set holds at most one entry per clock hour, regardless of the sampling rate.
        .agg(sort_array(collect_set(utc_hour())).alias("hours"))
        .where(size("hours") >= min_hours)
        .join(_get_cell_members(machines), "machine_id")
    )
    distinct_patterns = overheat_patterns.groupBy("cell_id", "tiles", "hours").agg(
        F.min("machine_id").alias("machine_id"), count("*").alias("size")
    )
    hot_weeks = array_distinct(transform("hours", lambda hour: truncate(hour, _WEEK)))
    weekly_patterns = distinct_patterns.withColumn(
        "week", explode(hot_weeks)
    ).withColumn(
        "hours", F.filter("hours", lambda hour: truncate(hour, _WEEK) == col("week"))
    )
    edges = materialize(
        _join_cell_peers(weekly_patterns, "size", "hours")
        .where(arrays_overlap("hours_a", "hours_b"))
        .groupBy("machine_a", "machine_b", "size_a", "size_b")
        .agg(F.sum(size(array_intersect("hours_a", "hours_b"))).alias("shared"))
        .where(col("shared") >= min_hours)
    )

    endpoints = edges.select(
        stack(lit(2), "machine_a", "size_b", "machine_b", "size_a")
    )
    neighbour_counts = (
        endpoints.toDF("node", "size")
        .groupBy("node")
        .agg(F.sum("size").alias("partners"))
    )
    nodes = (
        distinct_patterns.withColumnRenamed("machine_id", "node")
        .join(neighbour_counts, "node", "left")
        .join(connected_components(edges, "machine_a", "machine_b"), "node", "left")
        .withColumn("cluster_id", coalesce("component", "node"))
        .withColumn("link_count", zeroifnull("partners") + col("size") - 1)
        .where(col("link_count") > 0)
    )
    cluster_sizes = nodes.groupBy("cluster_id").agg(F.sum("size").alias("cluster_size"))
    clustered = overheat_patterns.join(
        nodes.join(cluster_sizes, "cluster_id"), ["cell_id", "hours"]
    )
    return clustered.select("machine_id", "cluster_id", "cluster_size", "link_count")


def _get_cell_members(machines: DataFrame) -> DataFrame:
    """Return each machine's cell and that cell's number of salt buckets (``tiles``)."""
    members = require(machines, "cell_id").select("machine_id", "cell_id")
    bucket_count = ceil(count("*") / TILE_MACHINES.of(machines.sparkSession))
    return members.join(
        members.groupBy("cell_id").agg(bucket_count.alias("tiles")), "cell_id"
    )


def _join_cell_peers(machine_weeks: DataFrame, *value_cols: str) -> DataFrame:
    """Self-join machine-weeks on cell and week, with the lower id of each pair as ``machine_a``.

    Hourly values are packed into weekly arrays, so each pair joins once per week, not once per hour.
    The join is salted to spread a large cell across tasks: one side hashes each machine to a
    bucket (``tile``), and the other is replicated to all of the cell's buckets.
    """

    def build_join_side(suffix: str, salt: Column) -> DataFrame:
        suffixed_cols = (col(name).alias(f"{name}_{suffix}") for name in value_cols)
        machine_col = col("machine_id").alias(f"machine_{suffix}")
        return machine_weeks.select(
            "cell_id", "week", salt.alias("tile"), machine_col, *suffixed_cols
        )

    salted = build_join_side("a", pmod(xxhash64("machine_id"), "tiles"))
    replicated = build_join_side("b", explode(sequence(lit(0), col("tiles") - 1)))
    joined = salted.join(replicated, ["cell_id", "week", "tile"])
    return joined.where(col("machine_a") < col("machine_b"))
