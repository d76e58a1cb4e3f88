"""Replay a static table through a streaming job to simulate live input."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    pmod,
    spark_partition_id,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from thermocline.session import scratch_folder
from thermocline.sources import files
from thermocline.sources.csv_files import csv_writer
from thermocline.sources.table import create_file_writer
from thermocline.streaming.job import StreamJob
from thermocline.streaming.landing import read_delivery_stream

DEFAULT_NUM_BATCHES = 3


def replay_by_ingestion_time(
    job: StreamJob, df: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay rows in consecutive, equal ``ingested_at`` intervals and return the job's result.

    If all rows have the same ingestion time, they are assigned to batches by hash instead.
    """
    ingested_micros = unix_micros("ingested_at")
    min_micros, max_micros = df.agg(
        zeroifnull(F.min(ingested_micros)), zeroifnull(F.max(ingested_micros))
    ).first()
    batch_index = floor(
        (ingested_micros - min_micros) / (max_micros - min_micros + 1) * batches
    )
    if min_micros == max_micros:
        batch_index = pmod(xxhash64("*"), lit(batches))

    def read_stream(folder: str) -> DataFrame:
        reader = df.sparkSession.readStream.schema(df.schema)
        return reader.parquet(folder, recursiveFileLookup=True)

    def create_writer(staged_df: DataFrame) -> DataFrameWriter:
        # Small row groups let all cores read a batch in parallel, even if it has only a few files.
        return (
            create_file_writer(staged_df)
            .format("parquet")
            .option("parquet.block.row.count.limit", 30_000)
        )

    return _replay_batches(job, df, batch_index, create_writer, read_stream)


def replay_as_csv(
    job: StreamJob, raw_df: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay raw rows as batches of CSV files and return the job's result."""
    spark = raw_df.sparkSession
    repartitioned_df = raw_df.repartition(
        batches * spark.sparkContext.defaultParallelism
    )

    def read_stream(folder: str) -> DataFrame:
        return read_delivery_stream(spark, folder, recursiveFileLookup=True)

    return _replay_batches(
        job, repartitioned_df, spark_partition_id() % batches, csv_writer, read_stream
    )


def _replay_batches(
    job: StreamJob,
    df: DataFrame,
    batch_index: Column,
    create_writer: Callable[[DataFrame], DataFrameWriter],
    read_stream: Callable[[str], DataFrame],
) -> DataFrame:
    """Stage all batches in one pass, then move one to the landing folder before each job run."""
    spark = df.sparkSession
    staging_folder = scratch_folder(spark, "staged")
    landing_folder = scratch_folder(spark, "landing")
    batched_df = df.withColumn("replay_part", batch_index.cast("int"))
    create_writer(batched_df).partitionBy("replay_part").save(staging_folder)
    if not files.list_children(spark, staging_folder):
        create_writer(df).save(f"{staging_folder}/replay_part=0")

    files.make_folder(spark, landing_folder)
    for partition in sorted(
        files.list_children(spark, staging_folder),
        key=lambda name: int(name.split("=")[1]),
    ):
        files.move(
            spark, f"{staging_folder}/{partition}", f"{landing_folder}/{partition}"
        )
        job.catch_up(read_stream(landing_folder))
    return job.result()
