"""Table maintenance: small-file compaction, archiving of old silver readings and lake migration."""

import math
from datetime import datetime
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from thermocline.functions.times import utc_day
from thermocline.operators.rows import deduplicate_by_key, named
from thermocline.schema import KEY, PRECEDENCE
from thermocline.session import create_local_df
from thermocline.sources import files
from thermocline.sources.lake import Lake
from thermocline.sources.table import Validator, Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Above this many days, one scan per day would make the query plan too large.
_MAX_SCANS = 64


class ContentMismatchError(RuntimeError):
    """Raised when rewritten data does not match its source."""


def day_usage(table: Table) -> dict[str, files.StorageUsage]:
    """Return the data file count and total size of each day partition."""
    return {
        day: files.get_usage(table.spark, *folders)
        for day, folders in table.day_folders().items()
    }


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact day partitions that have more files than their size requires, and return those days.

    The new files are validated against the original rows before they replace the old ones. Adopted
    data that is not partitioned by day is left unchanged.
    """
    table.settle()
    usage = day_usage(table)
    target_counts = {
        day: math.ceil(stats.size / target_bytes) for day, stats in usage.items()
    }
    files_per_day = {
        day: count for day, count in target_counts.items() if usage[day].files > count
    }
    if not files_per_day:
        return []

    df = table.read(files_per_day.keys())
    check = _make_content_check(df, table)
    table.replace_days(
        _deal(df, table, files_per_day),
        files_per_day.keys(),
        arranged=True,
        check=check,
    )
    return sorted(files_per_day)


def migrate(source: Lake, target: Lake) -> dict[str, int]:
    """Copy the layers and archive to a lake in another format or location, and return row counts.

    Each table is committed only after its schema and rows are validated against the source. The
    source is not modified. Existing target tables are never overwritten, so an interrupted run
    can be retried.
    """
    counts = {}
    source_tables, target_tables = (
        lake.layers | {"archive": lake.archive} for lake in (source, target)
    )
    for name, source_table in source_tables.items():
        if not source_table.exists():
            continue
        df = source_table.read()
        target_table = target_tables[name]
        if target_table.exists():
            _make_content_check(df, target_table)(target_table.read())
        else:
            is_day_partitioned = bool(
                source_table.day_folders()
            ) or target_table.is_arranged(df)
            counts[name] = target_table.overwrite(
                df,
                arranged=is_day_partitioned,
                check=_make_content_check(df, target_table),
            )
    return counts


def fingerprint(df: DataFrame) -> tuple:
    """Return the row count and an order-independent checksum that is sensitive to duplicates."""
    columns = [named(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))).first())


def archive_before(lake: Lake, cutoff: datetime) -> int:
    """Archive silver readings older than ``cutoff`` and return the number removed from silver.

    Readings with a null timestamp stay in silver. The archive is written first and deduplicated by
    key, so a run that fails between the two writes can be retried without data loss or duplicates.
    """
    silver, archive = lake.silver, lake.archive
    is_expired = col("timestamp") < cutoff
    stored = silver.read()
    archive.widen(stored.schema)
    days = silver.days_in(stored.where(is_expired))
    if not days:
        return 0
    readings = silver.read(days)
    to_archive = readings.where(is_expired)
    if days & archive.day_folders().keys():
        combined = to_archive.unionByName(archive.read(days), allowMissingColumns=True)
        to_archive = deduplicate_by_key(combined, KEY, PRECEDENCE)
    archive.replace_days(to_archive, days)
    return readings.count() - silver.replace_days(readings.where(~is_expired), days)


def _make_content_check(expected: DataFrame, table: Table) -> Validator:
    def validate(written: DataFrame) -> None:
        sample_files = written.inputFiles()[:1]
        schemas = (
            table.spark.read.load(file, table.file_format).dtypes
            for file in sample_files
        )
        if fingerprint(written) != fingerprint(expected) or any(
            schema != expected.dtypes for schema in schemas
        ):
            raise ContentMismatchError(
                f"{table.location} would not hold the rows that it was made from"
            )

    return validate


def _deal(df: DataFrame, table: Table, files_per_day: dict[str, int]) -> DataFrame:
    """Create one partition per output file, coalescing where possible to avoid a shuffle."""
    if not table.is_divided() or len(files_per_day) > _MAX_SCANS:
        return _repartition_by_plan(df, table, files_per_day)
    daily_dfs = [
        table.read([day]).coalesce(count) for day, count in files_per_day.items()
    ]
    # Spark runs a union of only single-partition inputs as one task; an empty input prevents that.
    empty_df = table.spark.createDataFrame(
        table.spark.sparkContext.emptyRDD(), df.schema
    )
    coalesced = reduce(DataFrame.union, daily_dfs, empty_df)
    has_enough_splits = coalesced.rdd.getNumPartitions() == sum(files_per_day.values())
    return (
        coalesced
        if has_enough_splits
        else _repartition_by_plan(df, table, files_per_day)
    )


def _repartition_by_plan(
    df: DataFrame, table: Table, files_per_day: dict[str, int]
) -> DataFrame:
    """Hash-partition each day's input splits across its target number of files.

    Each split moves as a unit, which preserves row locality and therefore the compression ratio.
    """
    # Small enough to broadcast: one row per calendar day.
    allocations = zip(
        files_per_day,
        files_per_day.values(),
        accumulate(files_per_day.values(), initial=0),
    )
    lookup = broadcast(
        create_local_df(table.spark, allocations, "_day string, _files int, _first int")
    )
    keyed = df.withColumns(
        {
            "_day": utc_day(table.day_of).cast("string"),
            "_split": F.hash("_metadata.file_path", "_metadata.file_block_start"),
        }
    )
    partition_id = col("_first") + pmod("_split", "_files")
    repartitioned = keyed.join(lookup, "_day").repartitionById(
        sum(files_per_day.values()), partition_id
    )
    return repartitioned.select(*map(named, df.columns))
