"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from thermocline.session import scratch_folder


class StorageUsage(NamedTuple):
    files: int
    size: int


def require_location(location: str | None, purpose: str) -> str:
    """Trim a location, refusing a missing or blank one."""
    trimmed = str(location or "").strip().rstrip("/")
    if not trimmed:
        raise ValueError(f"The {purpose} location is missing or blank")
    return trimmed


def safe_name(label: str) -> str:
    """Percent-encode a label, such as a scheduler timestamp, as a single safe path segment."""
    return quote(label, safe="").replace(".", "%2E")


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, skipping hidden entries as Spark does."""
    fs, path = _resolve(spark, folder)
    if not fs.isDirectory(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_usage(spark: SparkSession, *folders: str) -> StorageUsage:
    """Return the total file count and size in bytes of the given directories."""
    resolved = (_resolve(spark, folder) for folder in folders)
    summaries = [fs.getContentSummary(path) for fs, path in resolved]
    return StorageUsage(
        files=sum(summary.getFileCount() for summary in summaries),
        size=sum(summary.getLength() for summary in summaries),
    )


def stored_bytes(spark: SparkSession, *locations: str) -> int:
    """Return the total size in bytes of the locations, ignoring any that do not exist."""
    return get_usage(
        spark, *(location for location in locations if exists(spark, location))
    ).size


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory accessible to all executors, and delete it on exit."""
    folder = scratch_folder(spark, "temporary")
    fs, path = _resolve(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
    fs, path = _resolve(spark, target)
    if fs.exists(path):
        raise FileExistsError(target)
    if not fs.rename(_resolve(spark, source)[1], path):
        raise OSError(f"Could not move {source} to {target}")


def swap_in_staged(
    spark: SparkSession,
    target_dir: str,
    stale: Iterable[str],
    staging_dir: str,
    backup_dir: str,
) -> None:
    """Move ``stale`` entries from ``target_dir`` to ``backup_dir``, then move staged entries in."""
    for directory in (target_dir, backup_dir):
        make_folder(spark, directory)
    for name in stale:
        move(spark, f"{target_dir}/{name}", f"{backup_dir}/{name}")
    for name in list_children(spark, staging_dir):
        move(spark, f"{staging_dir}/{name}", f"{target_dir}/{name}")


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    fs, path = _resolve(spark, temp_path)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, f"{folder}/{name}")


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
