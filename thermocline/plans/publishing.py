"""Publish each layer at a stable path, as plain files that external tools can read.

A table's own directory also contains superseded data, so the current rows are mirrored to a
directory with one ``utc_day=`` partition per day. Only changed partitions are copied. They are
staged and then swapped in; a reader listing the directory during the swap may miss a partition.
"""

import uuid

from pyspark.sql import DataFrame

from thermocline.functions.times import utc_day
from thermocline.sources import files
from thermocline.sources.journal import Journal
from thermocline.sources.lake import Lake
from thermocline.sources.table import DAY_COLUMN, Table, create_file_writer


def layer_path(lake: Lake, layer: str) -> str:
    return lake.folder(f"current/{layer}")


def is_published(lake: Lake) -> bool:
    return files.exists(lake.spark, lake.folder("current"))


def publish_layers(lake: Lake) -> None:
    """Sync each layer's current rows to its ``layer_path``, in the layer's file format."""
    for name, table in lake.layers.items():
        journal = Journal(lake.spark, lake.folder(f"publishing/{name}"))
        layout = table.layout()
        changed_days = table.days_changed_since(journal.latest() or {})
        if changed_days is None or changed_days:
            # If this run fails partway, the empty entry forces a full sync on the next run.
            journal.add({})
            work_dir = lake.folder(f"publishing/data/{uuid.uuid4().hex}")
            _sync_layer(table, changed_days, layer_path(lake, name), work_dir)
            journal.add(layout)


def _sync_layer(table: Table, days: set[str] | None, path: str, work_dir: str) -> None:
    spark, df = table.spark, table.read(days)
    with_day = df.withColumn(DAY_COLUMN, utc_day(table.day_of))
    create_file_writer(with_day).partitionBy(DAY_COLUMN).save(
        f"{work_dir}/staged", table.file_format
    )
    stale = [
        name
        for name in files.list_children(spark, path)
        if not _is_unchanged_partition(name, days)
    ]
    files.swap_in_staged(
        spark, path, stale, f"{work_dir}/staged", f"{work_dir}/replaced"
    )
    if not files.list_children(spark, path):
        _write_schema_file(df, path, table.file_format)


def _is_unchanged_partition(name: str, changed_days: set[str] | None) -> bool:
    column, _, day = name.partition("=")
    return changed_days is not None and column == DAY_COLUMN and day not in changed_days


def _write_schema_file(df: DataFrame, path: str, file_format: str) -> None:
    """Write a zero-row file so that readers can infer the schema of an empty layer."""
    df.limit(0).write.save(path, file_format, mode="append")
