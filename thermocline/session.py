"""Spark session setup, shared scratch directories and checkpointing."""

import math
import tempfile
import uuid
from collections.abc import Iterable, Mapping
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermocline.settings import TASK_ROWS

# Approximate bytes per reading in a columnar file and in a shuffle (about 150 in memory).
_STORED_BYTES, _SHUFFLED_BYTES = 8, 24

# Skip tuning up to _FEW_TASKS tasks. Beyond _MOST_TASKS, increase task size instead of task count.
_FEW_TASKS, _MOST_TASKS = 4, 50_000


def build_session(
    name: str = "thermocline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session configured for the lake. Master and resources come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Unlike the INT96 default, this type has statistics that enable predicate pushdown.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Readings compress to a few bytes each, so Spark's default minimum split of 4 MB would
        # assign more than half a million of them to one task while other cores sit idle.
        "spark.sql.files.openCostInBytes": str(128 * 1024),
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(
        map={**defaults, **(settings or {})}
    )
    return builder.getOrCreate()


def get_tuned_session(spark: SparkSession, stored_bytes: int) -> SparkSession:
    """Return a session tuned for ``stored_bytes`` of readings, without modifying ``spark``.

    Spark sizes tasks by compressed bytes, and its default 128 MB split holds 20 million readings,
    which take gigabytes to sort or group. In the returned session, each scan or shuffle task gets
    about ``TASK_ROWS`` readings. It inherits the other settings of ``spark``, but not its views.
    """
    rows_per_task = max(
        TASK_ROWS.of(spark), stored_bytes // (_STORED_BYTES * _MOST_TASKS)
    )
    num_tasks = math.ceil(stored_bytes / (rows_per_task * _STORED_BYTES))
    if num_tasks <= _FEW_TASKS:
        return spark

    tuned = spark.newSession()
    for key, value in spark.conf.getAll.items() - tuned.conf.getAll.items():
        # Spark rejects changes to static configs, which are shared across the application.
        with suppress(AnalysisException):
            tuned.conf.set(key, value)
    size_limits = {
        "spark.sql.files.maxPartitionBytes": rows_per_task * _STORED_BYTES,
        "spark.sql.files.openCostInBytes": rows_per_task * _STORED_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": rows_per_task
        * _SHUFFLED_BYTES,
    }
    for key, limit in size_limits.items():
        tuned.conf.set(key, min(limit, _parse_bytes(tuned.conf.get(key))))
    tuned.conf.set(
        "spark.sql.shuffle.partitions", max(num_tasks, shuffle_partitions(spark))
    )
    # Concurrent writers let a task write its few day partitions without sorting by day first.
    tuned.conf.set("spark.sql.maxConcurrentOutputFileWriters", 16)
    return tuned


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, records: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a local DataFrame from a few tuples, such as a job report, without running tasks."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def _parse_bytes(size: str) -> int:
    """Parse a Spark size string, such as ``64MB`` or ``4194304b``, into bytes."""
    size = size.strip().lower().removesuffix("b")
    number = size.rstrip("kmgtp")
    return int(number) * 1024 ** ("", *"kmgtp").index(size.removeprefix(number))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="thermocline-"))
    return sc.getCheckpointDir()
