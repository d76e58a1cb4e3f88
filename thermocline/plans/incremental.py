"""Merge new bronze rows into silver and gold, rewriting only the affected day partitions."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from thermocline.functions.times import DAY, truncate, utc_hour
from thermocline.operators.daily import reduce_by_day
from thermocline.operators.rows import named, require, with_run_timestamp
from thermocline.operators.skew import KeySet
from thermocline.plans.gold import hourly_metrics
from thermocline.plans.silver import parse_rows_with_machine_id
from thermocline.schema import KEY, PRECEDENCE, VALUES
from thermocline.sources.lake import Lake
from thermocline.sources.table import conform_to_schema

_CHANGE_TYPES = ("insert", "update", "delete")
_CHANGE_FEED_ALIASES = dict(
    zip(VALUES, ("temp", "vibration", "pressure", "status"), strict=True)
)


class MergeCounts(NamedTuple):
    inserted: int
    updated: int
    deleted: int


def build_change_feed(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes a merge would apply, with old and new values.

    A resent row that differs only in lineage does not count as a change.
    """
    changes = _resolve_changes(_union_stored_and_incoming(silver, bronze)).where(
        col("change_type").isNotNull()
    )
    versions = {
        "old": col("stored"),
        "new": when(col("change_type") != "delete", col("winner")),
    }
    value_columns = (
        row[column].alias(f"{version}_{alias}")
        for column, alias in _CHANGE_FEED_ALIASES.items()
        for version, row in versions.items()
    )
    return changes.select(*KEY, "change_type", *value_columns)


def merge_into_silver(
    lake: Lake, bronze: DataFrame, at: datetime | None = None
) -> MergeCounts:
    """Merge bronze rows into silver idempotently, with the same result as a full rebuild.

    Silver keeps no tombstones for deleted keys, so runs must be merged in ingestion order.
    See ``streaming.layers`` for a merge that supports out-of-order runs.
    """
    affected = _get_affected_keys(lake, parse_rows_with_machine_id(bronze))
    days = lake.gold.days_in(affected.keys)
    # Readings in unaffected machine-hours are rewritten without a shuffle.
    candidates, unaffected = affected.screen(lake.silver.read(days), hour=utc_hour())

    resolved = reduce_by_day(
        _union_stored_and_incoming(candidates, bronze, at), _resolve_changes
    )
    # Observe the counts in the write stage, where a retried task is counted only once.
    observation = Observation()
    counts = (
        count_if(col("change_type") == kind).alias(kind) for kind in _CHANGE_TYPES
    )
    latest = resolved.select(*KEY, "winner.*", "change_type").drop("_is_stored")
    combined = latest.unionByName(unaffected, allowMissingColumns=True).observe(
        observation, *counts
    )
    merged = require(combined.drop("change_type"), "temperature_celsius")
    lake.silver.replace_days(merged, days, arranged=True)
    return MergeCounts(*(observation.get[kind] for kind in _CHANGE_TYPES))


def get_affected_hours(readings: DataFrame) -> KeySet:
    return KeySet(readings.select("machine_id", utc_hour().alias("hour")))


def update_gold(lake: Lake, bronze: DataFrame, at: datetime | None = None) -> int:
    """Recompute, from silver, the machine-hours affected by these already merged bronze rows."""
    affected = get_affected_hours(parse_rows_with_machine_id(bronze))
    days = lake.gold.days_in(affected.keys)
    return replace_hours(lake, affected, days, lake.silver.read(days), at)


def replace_hours(
    lake: Lake,
    affected: KeySet,
    days: set[str],
    silver: DataFrame,
    at: datetime | None = None,
) -> int:
    """Recompute the ``affected`` machine-hours in gold from the silver readings for ``days``.

    Hours with no remaining readings are deleted, and unaffected hours keep their ``aggregated_at``.
    Returns the number of rows in the rewritten partitions.
    """
    recomputed = hourly_metrics(affected.screen(silver, hour=utc_hour())[0])
    if not affected.is_small:
        # Filtering after aggregation is cheaper than shuffling the readings to filter them by key.
        recomputed = affected.among(recomputed)
    hourly = affected.outside(lake.gold.read(days)).unionByName(
        with_run_timestamp(recomputed, "aggregated_at", at)
    )
    return lake.gold.replace_days(hourly, days, arranged=lake.gold.few_files(days))


def merge_since(lake: Lake, since: datetime) -> MergeCounts:
    """Bring silver and gold up to date with the bronze rows ingested at or after ``since``."""
    new_rows = lake.bronze.read_since(since)
    counts = merge_into_silver(lake, new_rows)
    update_gold(lake, new_rows)
    return counts


def _get_affected_keys(lake: Lake, readings: DataFrame) -> KeySet:
    """Return affected machine-hours. A day new to silver has no rows to match, so gets one key."""
    day_may_exist = lake.silver.may_hold_day()
    hour = when(day_may_exist, utc_hour()).otherwise(truncate("timestamp", DAY))
    machine_id = when(day_may_exist, col("machine_id"))
    return KeySet(readings.select(machine_id.alias("machine_id"), hour.alias("hour")))


def _union_stored_and_incoming(
    silver: DataFrame, bronze: DataFrame, at: datetime | None = None
) -> DataFrame:
    incoming = conform_to_schema(
        with_run_timestamp(parse_rows_with_machine_id(bronze), "processed_at", at),
        silver.schema,
        "Silver",
    )
    return silver.withColumn("_is_stored", lit(True)).unionByName(
        incoming.withColumn("_is_stored", lit(False))
    )


def _resolve_changes(copies: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each key's ``stored`` values, highest-precedence row (``winner``) and ``change_type``.

    Uses a union and one aggregation instead of an outer join, so partial aggregation can reduce
    duplicates early. A stored row outranks an identical new one and keeps its ``processed_at``.
    """
    known_columns = (*KEY, *within, *PRECEDENCE, "_is_stored", "processed_at")
    extra_columns = [name for name in copies.columns if name not in known_columns]
    precedence = struct(
        *PRECEDENCE, *map(named, extra_columns), "_is_stored", "processed_at"
    )
    resolved = copies.groupBy(*KEY, *within).agg(
        F.max(when(col("_is_stored"), struct(*VALUES))).alias("stored"),
        F.max(precedence).alias("winner"),
    )

    stored, latest = col("stored"), col("winner")
    is_tombstone = latest["temperature_celsius"].isNull()
    change_type = (
        when(stored.isNull(), when(~is_tombstone, "insert"))
        .when(is_tombstone, "delete")
        .when(
            stored != struct(*(latest[name].alias(name) for name in VALUES)), "update"
        )
    )
    return resolved.withColumn("change_type", change_type)
