"""Correct bad data already written to the layers: corrupt files and misspelt machine ids.

Both jobs rewrite only the affected day partitions, are idempotent, and can resume after a failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, nullif, struct
from pyspark.sql.types import StructType

from thermocline.operators.rows import named, with_run_timestamp
from thermocline.operators.skew import KeySet, skew_aware_join
from thermocline.plans.incremental import replace_hours, get_affected_hours
from thermocline.plans.silver import parse_rows_with_machine_id, survivors
from thermocline.quality.profiles import with_intended_id
from thermocline.schema import KEY, LINEAGE, PRECEDENCE
from thermocline.session import materialize
from thermocline.sources.lake import Lake
from thermocline.sources.table import Table

_REPAIRS_SCHEMA = (
    "machine_id string, timestamp timestamp, original_id string, merged_rows long"
)


def roll_back_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Roll back the given source files in all layers and return the withdrawn rows.

    ``files`` identifies them by ``ingested_at`` and ``source_file``. Their unparsed rows move from
    bronze to the ``bronze_withdrawn`` table, so a rebuild cannot reintroduce them. The affected
    keys are then deduplicated again from the remaining rows. Those may have been ingested at any
    time, so all of bronze is scanned, but only rows with affected keys are shuffled.
    """
    files = KeySet(files.select(*LINEAGE))
    withdrawn_table = lake.table("bronze_withdrawn", "ingested_at")
    withdrawn_table.widen(lake.bronze.read().schema)
    ingest_days = lake.bronze.days_in(files.keys)
    bronze = lake.bronze.read(ingest_days)
    if not files.among(bronze).isEmpty():
        already_withdrawn = KeySet(withdrawn_table.read(ingest_days).select(*LINEAGE))
        withdrawn_table.append(already_withdrawn.outside(files.among(bronze)))
        lake.bronze.replace_days(files.outside(bronze), ingest_days, arranged=True)

    withdrawn = files.among(withdrawn_table.read(ingest_days))
    affected = KeySet(parse_rows_with_machine_id(withdrawn).select(*KEY))
    if days := lake.silver.days_in(affected.keys):
        remaining = affected.among(parse_rows_with_machine_id(lake.bronze.read()))
        latest = materialize(with_run_timestamp(survivors(remaining), "processed_at"))
        has_temperature = col("temperature_celsius").isNotNull()
        _replace_keys(lake.silver, days, affected, latest.where(has_temperature))
        if lake.withdrawals.exists():
            _replace_keys(
                lake.withdrawals, days, affected, latest.where(~has_temperature)
            )
        replace_hours(
            lake, get_affected_hours(affected.keys), days, lake.silver.read(days)
        )
    return withdrawn


def mark_restored(silver: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Add ``restored``, which is true for readings that a withdrawn row had replaced or removed."""
    precedence = struct(*PRECEDENCE)
    latest_withdrawn = (
        parse_rows_with_machine_id(withdrawn)
        .groupBy(*KEY)
        .agg(F.max(precedence).alias("rival"))
    )
    is_restored = (col("rival") > precedence).eqNullSafe(True)
    return (
        _left_join_on_key(silver, latest_withdrawn)
        .withColumn("restored", is_restored)
        .drop("rival")
    )


def repair_machine_ids(lake: Lake, machines: DataFrame) -> DataFrame:
    """Remap misspelt machine ids in silver to their registered ids and update gold.

    Key collisions are resolved by the standard precedence, with the original id as a tiebreaker.
    Returns the ``id_repairs`` table: for each key that received a reading, the retained row's
    ``original_id`` (null if it was not remapped) and the number of ``merged_rows``. Bronze keeps
    the raw ids, so the repair must be rerun after rebuilding silver.
    """
    repairs = lake.table("id_repairs", day_of="timestamp")
    repairs.create(StructType.fromDDL(_REPAIRS_SCHEMA))
    machine_ids = lake.silver.read().select("machine_id").distinct()
    unregistered = machine_ids.join(machines, "machine_id", "anti")
    id_mapping = materialize(
        with_intended_id(unregistered, machines).where("intended IS NOT NULL")
    )
    misspelt_rows = materialize(
        skew_aware_join(lake.silver.read(), id_mapping, ["machine_id"])
    )
    days = lake.silver.days_in(misspelt_rows)
    if not days:
        return repairs.read()

    affected = KeySet(
        misspelt_rows.select(*KEY).union(misspelt_rows.select("intended", "timestamp"))
    )
    stored = lake.silver.read(days)
    merged = materialize(
        _merge_id_variants(
            skew_aware_join(affected.among(stored), id_mapping, ["machine_id"], "left")
        )
    )
    remapped = merged.select(*map(named, stored.columns))
    repaired = affected.outside(stored).unionByName(remapped)

    # Write silver last: while it still contains the misspelt ids, a retry repeats every step.
    _replace_keys(repairs, days, affected, merged.select(*repairs.read().columns))
    replace_hours(lake, get_affected_hours(affected.keys), days, repaired)
    _replace_keys(lake.silver, days, affected, remapped)
    return repairs.read()


def mark_repaired(silver: DataFrame, repairs: DataFrame) -> DataFrame:
    """Add each reading's ``original_id`` and ``merged_rows`` (1 if it was not repaired)."""
    return _left_join_on_key(silver, repairs).fillna({"merged_rows": 1})


def _merge_id_variants(readings: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in readings.columns if name not in (*KEY, *PRECEDENCE, "intended")
    ]
    precedence = struct(
        *PRECEDENCE, col("machine_id").alias("sent_as"), *map(named, extra_columns)
    )
    return (
        readings.groupBy(
            coalesce("intended", "machine_id").alias("machine_id"), "timestamp"
        )
        .agg(F.max(precedence).alias("kept"), count("*").alias("merged_rows"))
        .select(*KEY, "kept.*", "merged_rows")
        .withColumn("original_id", nullif("sent_as", "machine_id"))
    )


def _replace_keys(table: Table, days: set[str], keys: KeySet, df: DataFrame) -> None:
    """Replace the rows for ``keys``. Rows ruled out by the prefilter are rewritten unshuffled."""
    candidates, unaffected = keys.screen(table.read(days))
    if not keys.is_small:
        df = keys.outside(candidates).unionByName(df, allowMissingColumns=True)
    combined = unaffected.unionByName(table.arrange(df), allowMissingColumns=True)
    table.replace_days(
        combined, days, arranged=bool(table.day_folders()) or table.few_files(days)
    )


def _left_join_on_key(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join on the key using null-safe equality. Only candidate matches are shuffled."""
    candidates, unmatched = KeySet(lookup.select(*KEY)).screen(readings)
    aliases = {name: f"_{name}" for name in KEY}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    joined = candidates.join(
        lookup.withColumnsRenamed(aliases), conditions, "left"
    ).drop(*aliases.values())
    return unmatched.unionByName(joined, allowMissingColumns=True)
