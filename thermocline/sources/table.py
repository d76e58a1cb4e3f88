"""Manifest-based tables with atomic commits.

Spark's built-in overwrite deletes a directory before rewriting it, so a failed job loses the table,
and its append does not enforce a schema. Here every change is written to a new directory, and a
small manifest listing the live directories is committed once the write succeeds. Nothing is
deleted: ``Table.unused_folders`` lists what a storage lifecycle rule may remove.

A table supports one writer at a time. A write fails on commit if another write committed first.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, spark_partition_id
from pyspark.sql.types import StructType

from thermocline.functions.times import utc_day, utc_hour
from thermocline.operators.rows import named
from thermocline.session import shuffle_partitions
from thermocline.settings import MAX_AMENDMENTS, TASK_ROWS
from thermocline.sources import files
from thermocline.sources.journal import Journal

DAY_COLUMN = "utc_day"

# Partition values look like "2026-04-03". Spark uses this value for rows with a null day.
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Manifest key for directories that are not partitioned by day.
_DAY_WILDCARD = "*"

# Even a single-day write is spread across this many tasks.
_WRITE_TASKS_PER_DAY = 4

# Up to this many days or tasks, writing one file per day per task is acceptable.
_SMALL_COUNT_THRESHOLD = 16

CommitMarkers = Mapping[str, int | None]
Validator = Callable[[DataFrame], None]
Transform = Callable[[DataFrame], DataFrame]
_PartitionFolders = dict[str, list[str]]


class SchemaMismatchError(ValueError):
    """Raised when a write has columns that are not in the table schema or differ in type."""


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: StructType | None = None
    folders: _PartitionFolders = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    file_format: str = "parquet"
    amended: list[str] = field(default_factory=list)

    def plus(self, added: _PartitionFolders) -> "_Manifest":
        merged = {
            day: self.folders.get(day, []) + paths for day, paths in added.items()
        }
        return replace(self, folders=self.folders | merged)

    def without(self, days: Collection[str]) -> "_Manifest":
        remaining = {
            day: folders for day, folders in self.folders.items() if day not in days
        }
        return replace(
            self,
            folders=remaining,
            amended=[day for day in self.amended if day in remaining],
        )


class Table:
    """A table at a location, optionally partitioned by the UTC day of the ``day_of`` column.

    Every write returns the number of rows written. It may include ``marks``: named integer commit
    markers, such as a streaming batch id, that are committed with the data so a restarted job can
    tell whether the write succeeded; ``None`` clears a marker. Overwrites repartition their input
    with ``arrange`` unless ``arranged`` is set. A ``check`` validates the written rows before the
    commit, and can abort it by raising.

    ``file_format`` is passed to Spark's reader and writer; an existing table keeps its own format.
    ``resolve`` merges the row versions written by ``amend`` into the current rows (merge-on-read).
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        day_of: str | None = None,
        *,
        file_format: str = "parquet",
        resolve: Transform | None = None,
    ):
        self.spark = spark
        self.location = files.require_location(location, "table")
        self.day_of = day_of
        self._resolve = resolve
        self._empty = _Manifest(file_format=file_format)
        self._manifests = Journal(spark, self._locate("manifests"))

    @property
    def file_format(self) -> str:
        return self._manifest().file_format

    def exists(self) -> bool:
        return self._manifest().schema is not None

    def read(
        self, days: Collection[str] | None = None, only: Transform | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or of the given ``days``, unaffected by later writes.

        ``only`` filters rows by key before row versions in amended partitions are resolved.
        """
        return self._read(self._manifest(), days, only)

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows whose ``day_of`` is at or after ``start_time``, pruning earlier partitions."""
        manifest = self._manifest()
        start_day = str(start_time.astimezone(UTC).date())
        pruned_days = [
            day for day in manifest.folders if day != _DAY_WILDCARD and day < start_day
        ]
        return self._read(manifest.without(pruned_days), None).where(
            col(self.day_of) >= start_time
        )

    def mark(self, name: str) -> int | None:
        return self._manifest().marks.get(name)

    def marks(self) -> dict[str, int]:
        return self._manifest().marks

    def layout(self) -> dict:
        """Return the current schema and partition directories, for ``days_changed_since``."""
        manifest = self._manifest()
        return {"schema": manifest.schema.json(), **manifest.folders}

    def days_changed_since(self, layout: dict) -> set[str] | None:
        """Return the days written or emptied since ``layout``; ``None`` if all may be affected."""
        current = self.layout()
        changed = {
            name for name in current | layout if current.get(name) != layout.get(name)
        }
        return None if changed & {"schema", _DAY_WILDCARD} else changed

    def day_folders(self) -> _PartitionFolders:
        """Return the directories of each day partition."""
        folders = self._manifest().without([_DAY_WILDCARD]).folders
        return {
            day: [self._locate(path) for path in paths]
            for day, paths in folders.items()
        }

    def is_divided(self) -> bool:
        """Return whether all data is partitioned by day. Files added by ``adopt`` may not be."""
        return _DAY_WILDCARD not in self._manifest().folders

    def days_in(self, df: DataFrame) -> set[str]:
        """Return the day partitions that the rows of ``df`` belong to."""
        return {day for (day,) in df.select(self._day_name()).distinct().collect()}

    def may_hold_day(self) -> Column:
        """Return a predicate that is false for rows whose day has no data in the table."""
        partitions = self._manifest().folders
        return (
            lit(True)
            if _DAY_WILDCARD in partitions
            else self._day_name().isin(list(partitions))
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from replaced or failed writes, and any write in progress."""
        live_paths = {
            path for paths in self._manifest().folders.values() for path in paths
        }
        write_ids = files.list_children(self.spark, self._locate("data"))
        all_paths = (
            path
            for write_id in write_ids
            for (path,) in self._contents(f"data/{write_id}").values()
        )
        return [self._locate(path) for path in all_paths if path not in live_paths]

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(replace(self._empty, schema=schema))

    def widen(self, schema: StructType) -> None:
        """Add any missing columns from ``schema`` to the table; they are null in existing rows."""
        self.create(schema)
        manifest = self._manifest()
        existing_names = {name.lower() for name in manifest.schema.names}
        if new_fields := [
            column for column in schema if column.name.lower() not in existing_names
        ]:
            self._publish(
                replace(manifest, schema=StructType([*manifest.schema, *new_fields]))
            )

    def adopt(self, data_path: str, schema: StructType | None = None) -> None:
        """Initialize the table from existing files in its format, without moving or modifying them."""
        if schema is None:
            schema = self.spark.read.load(
                data_path, self.file_format, recursiveFileLookup=True
            ).schema
        folders = self._contents(files.qualify_path(self.spark, data_path))
        self._publish(replace(self._empty, schema=schema, folders=folders))

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> int:
        """Append rows without a shuffle, creating the table on first use."""
        manifest, df = self._conform(self._manifest(), df)
        row_count, new_folders = self._write(df)
        self._publish(manifest.plus(new_folders), marks)
        return row_count

    def amend(self, df: DataFrame, marks: CommitMarkers | None = None) -> int:
        """Append new row versions, which ``resolve`` merges with earlier versions on read.

        Only ``df`` is written, except that a partition is compacted once it exceeds
        ``MAX_AMENDMENTS`` writes. An unpartitioned table counts as a single partition.
        """
        manifest, df = self._conform(self._manifest(), df)
        row_count, new_folders = self._write(df)
        manifest = self._divided(manifest).plus(new_folders)
        self._publish(
            replace(manifest, amended=sorted({*manifest.amended, *new_folders})), marks
        )
        limit = MAX_AMENDMENTS.of(self.spark)
        self.settle([day for day in new_folders if len(manifest.folders[day]) > limit])
        return row_count

    def settle(self, days: Collection[str] | None = None) -> None:
        """Compact ``days`` (default: all amended days) so reads no longer merge row versions."""
        days = self._manifest().amended if days is None else days
        if days:
            self.replace_days(self.read(days), days, arranged=self.few_files(days))

    def overwrite(
        self,
        df: DataFrame,
        marks: CommitMarkers | None = None,
        *,
        replace_schema: bool = False,
        arranged: bool = False,
        check: Validator | None = None,
    ) -> int:
        """Overwrite all rows, and also the table schema if ``replace_schema`` is set."""
        manifest = replace(self._manifest(), folders={}, amended=[])
        if replace_schema:
            manifest = replace(manifest, schema=None)
        manifest, df = self._conform(manifest, df)
        row_count, new_folders = self._write(df if arranged else self.arrange(df))
        if check:
            check(self._read(manifest.plus(new_folders), None))
        self._publish(manifest.plus(new_folders), marks)
        return row_count

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[str],
        marks: CommitMarkers | None = None,
        *,
        arranged: bool = False,
        check: Validator | None = None,
    ) -> int:
        """Overwrite the ``days`` partitions with ``df``; a day with no rows in ``df`` is emptied."""
        manifest, df = self._conform(self._manifest(), df)
        row_count, new_folders = self._write(df if arranged else self.arrange(df))
        if unexpected_days := sorted(new_folders.keys() - set(days)):
            raise ValueError(
                f"Rows of {unexpected_days} lie outside the days to replace"
            )
        manifest = (
            self._divided(manifest, replaced=days).without(days).plus(new_folders)
        )
        if check:
            check(self._read(manifest, days))
        self._publish(manifest, marks)
        return row_count

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by day and hash bucket, so that not every task writes a file for every day.

        Spark splits buckets that are too large for one task and coalesces small ones. Each
        machine-hour stays in one bucket, so it is partially aggregated before any later shuffle.
        """
        if self.day_of is None:
            return df
        bucket = pmod(
            F.hash(named(df.columns[0]), utc_hour(self.day_of)),
            lit(_WRITE_TASKS_PER_DAY),
        )
        partition_cols = {DAY_COLUMN: utc_day(self.day_of), "_lane": bucket}
        return (
            df.withColumns(partition_cols)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
        )

    def is_arranged(self, df: DataFrame) -> bool:
        """Return whether each Spark partition of the scanned ``df`` spans only a few days."""
        task_days = df.select(
            spark_partition_id().alias("task"), self._day_name()
        ).distinct()
        return (
            task_days.groupBy("task")
            .count()
            .where(col("count") > _SMALL_COUNT_THRESHOLD)
            .isEmpty()
        )

    def few_files(self, days: Collection[str] | None = None) -> bool:
        """Return whether shuffle output yields few enough files to write without repartitioning."""
        return shuffle_partitions(self.spark) <= _SMALL_COUNT_THRESHOLD or (
            days is not None and len(days) <= _SMALL_COUNT_THRESHOLD
        )

    def _conform(
        self, manifest: _Manifest, df: DataFrame
    ) -> tuple[_Manifest, DataFrame]:
        if manifest.schema is None:
            return replace(manifest, schema=df.schema), df
        return manifest, conform_to_schema(df, manifest.schema, self.location)

    def _divided(
        self, manifest: _Manifest, replaced: Collection[str] = ()
    ) -> _Manifest:
        """Partition adopted data by day. This runs once, before the first partition-level change.

        Rows in the ``replaced`` days are not copied.
        """
        if self.day_of is None or _DAY_WILDCARD not in manifest.folders:
            return manifest
        adopted_df = self._scan(manifest, [_DAY_WILDCARD]).where(
            ~self._day_name().isin(list(replaced))
        )
        _, new_folders = self._write(
            adopted_df if self.is_arranged(adopted_df) else self.arrange(adopted_df)
        )
        return manifest.without([_DAY_WILDCARD]).plus(new_folders)

    def _read(
        self,
        manifest: _Manifest,
        days: Collection[str] | None,
        only: Transform | None = None,
    ) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"There is no table at {self.location}")
        if days is not None:
            manifest = manifest.without(
                manifest.folders.keys() - {*days, _DAY_WILDCARD}
            )

        def scan(partitions: Collection[str]) -> DataFrame:
            df = self._scan(manifest, partitions)
            return only(df) if only else df

        df = scan(manifest.without(manifest.amended).folders)
        if days is not None and _DAY_WILDCARD in manifest.folders:
            df = df.where(self._day_name().isin(*days))
        if manifest.amended:
            if self._resolve is None:
                raise ValueError(
                    f"{self.location} is amended, and needs a rule to resolve it"
                )
            df = df.unionByName(self._resolve(scan(manifest.amended)))
        return df

    def _scan(self, manifest: _Manifest, days: Collection[str]) -> DataFrame:
        folders = [self._locate(path) for day in days for path in manifest.folders[day]]
        if not folders:
            return self.spark.createDataFrame([], manifest.schema).limit(0)
        reader = self.spark.read.schema(manifest.schema)
        return reader.load(folders, manifest.file_format, recursiveFileLookup=True)

    def _write(self, df: DataFrame) -> tuple[int, _PartitionFolders]:
        path = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if self.day_of is None:
            create_file_writer(df).save(self._locate(path), self.file_format)
            return observation.get["rows"], {_DAY_WILDCARD: [path]}
        df_with_day = df.withColumn(DAY_COLUMN, utc_day(self.day_of))
        create_file_writer(df_with_day).partitionBy(DAY_COLUMN).save(
            self._locate(path), self.file_format
        )
        return observation.get["rows"], self._days_under(path)

    def _contents(self, path: str) -> _PartitionFolders:
        return self._days_under(path) or {_DAY_WILDCARD: [path]}

    def _days_under(self, path: str) -> _PartitionFolders:
        prefix = f"{DAY_COLUMN}="
        return {
            child.removeprefix(prefix): [f"{path}/{child}"]
            for child in files.list_children(self.spark, self._locate(path))
            if child.startswith(prefix)
        }

    def _day_name(self) -> Column:
        if self.day_of is None:
            return lit(_DAY_WILDCARD)
        return coalesce(utc_day(self.day_of).cast("string"), lit(NULL_DAY_PARTITION))

    def _locate(self, path: str) -> str:
        """Resolve a path relative to the table. Adopted directories already have a full URI."""
        return path if ":/" in path else f"{self.location}/{path}"

    def _manifest(self) -> _Manifest:
        entry = self._manifests.latest()
        if entry is None:
            return self._empty
        return _Manifest(**entry | {"schema": StructType.fromJson(entry["schema"])})

    def _publish(self, manifest: _Manifest, marks: CommitMarkers | None = None) -> None:
        marks = {**manifest.marks, **(marks or {})}
        entry = vars(manifest) | {
            "version": manifest.version + 1,
            "schema": manifest.schema.toNullable().jsonValue(),
            "marks": {
                name: value for name, value in marks.items() if value is not None
            },
        }
        self._manifests.add(entry, number=entry["version"])


def create_file_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer for lake files. Parquet uses Zstandard, already Spark's default for ORC.

    A row group or stripe is read by a single task, so its row count is capped at any file size.
    """
    max_rows = max(1, TASK_ROWS.of(df.sparkSession) // 2)
    return (
        df.write.option("parquet.compression", "zstd")
        .option("parquet.block.row.count.limit", max_rows)
        .option("orc.stripe.row.count", max_rows)
    )


def conform_to_schema(df: DataFrame, schema: StructType, target: str) -> DataFrame:
    """Align ``df`` with ``schema``. Missing columns become null; extra or mistyped ones raise."""
    expected_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    mismatched = [
        f"{name} {dtype}"
        for name, dtype in df.dtypes
        if expected_types.get(name.lower()) != dtype
    ]
    if mismatched:
        raise SchemaMismatchError(
            f"{target} does not have these columns: {', '.join(mismatched)}"
        )
    return df.to(schema.toNullable())
