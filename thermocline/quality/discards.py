"""Quarantine and reconcile the bronze rows that are excluded from silver."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    first,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
    xxhash64,
)

from thermocline.functions.readings import is_hot
from thermocline.functions.statistics import has_multiple_values
from thermocline.operators.rows import named, require
from thermocline.operators.skew import KeySet, skew_aware_join
from thermocline.plans.silver import (
    parse,
    parse_rows_with_machine_id,
    parsed_columns,
    overwrite_silver,
)
from thermocline.schema import KEY, LINEAGE, MEASURES, PRECEDENCE, VALUES
from thermocline.session import materialize
from thermocline.settings import GROUP_ROWS
from thermocline.sources.lake import Lake
from thermocline.sources.table import Table

_SALT_BUCKETS = 16_384


class SplitCounts(NamedTuple):
    kept: int
    discarded: int


class RowCountMismatchError(RuntimeError):
    """Raised when the kept and discarded row counts do not sum to the source row count."""


def discarded(bronze: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops from a stored table, unparsed and with a ``reason``.

    Superseded duplicates are part of the output, so they cannot be aggregated away. Instead, skewed
    keys are salted by scan position and ranked in two stages: within each salt bucket, then across
    the top rows of the buckets. No task holds all rows of a skewed key, even if they are identical.
    """
    parsed = parsed_columns()
    salt = monotonically_increasing_id() % _SALT_BUCKETS
    is_invalid = col("machine_id").isNull() | parsed["temperature_celsius"].isNull()
    non_skewed, skewed = _split_duplicates_by_skew(
        bronze.withColumns({"_instant": parsed["timestamp"], "_heat": salt}),
        (F.count("*") > 1) | bool_or(is_invalid),
    )
    flagged = _flag_best_record(non_skewed.drop("_heat"))
    if skewed is not None:
        bucket_ranked = _flag_best_record(skewed, "_heat")
        is_best = col("_wins")
        key_ranked = _flag_best_record(
            bucket_ranked.withColumn("_heat", when(~is_best, col("_heat"))), "_heat"
        )
        key_ranked = key_ranked.withColumn("_wins", col("_heat").isNull() & is_best)
        flagged = flagged.unionByName(key_ranked.drop("_heat"))

    reason = (
        when(col("machine_id").isNull(), "no_machine")
        .when(~col("_wins"), "superseded")
        .when(col("temperature_celsius").isNull(), "missing_temperature")
        .when(parsed["temperature_celsius"].isNull(), "unreadable_temperature")
    )
    flagged = flagged.select(*map(named, bronze.columns), reason.alias("reason"))
    return flagged.where(col("reason").isNotNull())


def rebuild_with_quarantine(
    lake: Lake, quarantine: Table, at: datetime | None = None
) -> SplitCounts:
    """Rebuild silver, quarantine the discarded rows and reconcile row counts against bronze.

    The two outputs are computed independently so that the check is meaningful. If it fails,
    neither table changes.
    """
    bronze = lake.bronze.read()
    bronze_count, silver_count = bronze.count(), 0

    def write_silver(quarantined: DataFrame) -> None:
        nonlocal silver_count

        def validate_row_counts(silver: DataFrame) -> None:
            counts = SplitCounts(silver.count(), quarantined.count())
            if sum(counts) != bronze_count:
                raise RowCountMismatchError(
                    f"Bronze has {bronze_count} rows, but the result is {counts}"
                )

        silver_count = overwrite_silver(lake, bronze, at, check=validate_row_counts)

    discarded_count = quarantine.overwrite(
        discarded(bronze), replace_schema=True, check=write_silver
    )
    return SplitCounts(silver_count, discarded_count)


def reconcile_files(bronze: DataFrame) -> DataFrame:
    """Count each delivered file's rows by outcome: kept in silver, or the reason for discarding.

    Duplicates are pre-aggregated to one row per key and file before ranking.
    """
    per_file = (
        parse(bronze)
        .groupBy(*KEY, *LINEAGE)
        .agg(F.count("*").alias("copies"), F.max(struct(*VALUES)).alias("best"))
    )
    precedence = map(desc, ("ingested_at", "best", "source_file"))
    # Rows with a null machine ID need no ranking, so salt them by file to avoid skew.
    null_key_salt = when(col("machine_id").isNull(), xxhash64(*LINEAGE))
    dedup_window = Window.partitionBy(*KEY, "apart").orderBy(*precedence)
    ranked = per_file.withColumn("apart", null_key_salt).withColumns(
        {
            "survivors": (row_number().over(dedup_window) == 1).cast("long"),
            "is_latest": col("ingested_at") == first("ingested_at").over(dedup_window),
        }
    )

    row_count = col("copies")
    deduped_count = col("survivors")
    is_latest = col("is_latest")
    has_machine = col("machine_id").isNotNull()
    has_temperature = col("best.temperature_celsius").isNotNull()
    outcome_counts = {
        "no_machine": when(~has_machine, row_count),
        "replaced_later": when(has_machine & ~is_latest, row_count),
        "repeated_in_run": when(has_machine & is_latest, row_count - deduped_count),
        "no_temperature": when(has_machine & ~has_temperature, deduped_count),
        "kept": when(has_machine & has_temperature, deduped_count),
    }
    return ranked.groupBy(*LINEAGE).agg(
        F.sum(row_count).alias("received"),
        *(
            F.sum(count.otherwise(0)).alias(outcome)
            for outcome, count in outcome_counts.items()
        ),
    )


def find_conflicts(bronze: DataFrame) -> DataFrame:
    """Find conflicting duplicates and flag keys where arbitrary dedup could lose a spike or value."""
    temperature = col("temperature_celsius")
    return (
        _filter_key_groups(parse_rows_with_machine_id(bronze), KEY, F.count("*") > 1)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("copy_count"),
            count_distinct(struct(*VALUES)).alias("variant_count"),
            count_distinct("ingested_at").alias("run_count"),
            F.min(temperature).alias("min_temp"),
            F.max(temperature).alias("max_temp"),
            has_multiple_values(is_hot().eqNullSafe(True)).alias("spike_at_risk"),
            has_multiple_values(temperature.isNull()).alias("loss_at_risk"),
        )
        .where(col("variant_count") > 1)
    )


def _filter_key_groups(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Keep all rows of keys that meet an aggregate condition, so costly steps can skip the rest.

    Only key hashes are shuffled. A hash collision can include an extra key, with all of its rows.
    """
    hashed = df.withColumn("_key", xxhash64(*keys))
    matching_keys = (
        hashed.groupBy("_key")
        .agg(condition.alias("_wanted"))
        .where("_wanted")
        .select("_key")
    )
    key_set = KeySet(matching_keys)
    candidates, _ = key_set.screen(hashed)
    if not key_set.is_small:
        candidates = skew_aware_join(candidates, key_set.keys, ["_key"], "semi")
    return candidates.drop("_key")


def _split_duplicates_by_skew(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows of keys that meet a condition into non-skewed and skewed (``None`` if empty).

    Only key hashes are shuffled. False positives can include extra keys, with all of their rows.
    """
    key_hash = xxhash64("machine_id", "_instant")
    is_skewed = F.count("*") > GROUP_ROWS.of(df.sparkSession)
    keys = df.groupBy(key_hash.alias("_key")).agg(
        when(condition, is_skewed).alias("_crowded")
    )
    matching_keys = materialize(require(keys, "_crowded"))
    candidates, _ = KeySet(matching_keys.where("NOT _crowded").select("_key")).screen(
        df, _key=key_hash
    )
    skewed_hashes = matching_keys.where("_crowded").select("_key")
    if skewed_hashes.isEmpty():
        return candidates, None
    skewed_keys = KeySet(skewed_hashes)
    return skewed_keys.outside(candidates, _key=key_hash), skewed_keys.among(
        df, _key=key_hash
    )


def _flag_best_record(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Flag the top-ranked row per key. Measures are shuffled only as strings, then parsed."""
    parsed = parsed_columns()
    partition_cols = ["machine_id", "_instant", *extra_keys]
    sort_key = struct(*(parsed.get(name, col(name)) for name in PRECEDENCE))
    dedup_window = Window.partitionBy(*partition_cols).orderBy(
        *map(desc, (sort_key, "timestamp", *MEASURES))
    )
    return df.repartition(*partition_cols).withColumn(
        "_wins", row_number().over(dedup_window) == 1
    )
