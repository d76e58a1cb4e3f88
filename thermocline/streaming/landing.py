"""Exactly-once ingestion of CSV files from a landing folder into bronze.

Gateway files are read as text and parsed with built-in functions, because Spark's CSV reader would
skip tab-only lines and fail on lines with too many fields. With this approach, malformed lines are
not lost and cannot fail the stream, and large files can still be split across tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    url_decode,
    url_encode,
)

from thermocline.functions.text import split_csv_line, is_blank
from thermocline.operators.rows import evaluate_once
from thermocline.operators.skew import skew_aware_join
from thermocline.plans.bronze import file_name
from thermocline.schema import BRONZE_SCHEMA, LINEAGE, RAW_COLUMNS, RAW_SCHEMA
from thermocline.session import materialize
from thermocline.sources.csv_files import CSV_OPTIONS, PERMISSIVE_OPTIONS
from thermocline.sources.files import require_location
from thermocline.streaming.job import StreamJob

_ORIGINAL_FILENAME_COLUMN = "sent_as"


class DeliveryStream(StreamJob):
    """Append rows from ``read_delivery_stream`` to bronze. The checkpoint tracks ingested files."""

    name = "bronze"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.lake.bronze.create(BRONZE_SCHEMA)
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append_once(self.lake.bronze, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.lake.bronze.read()


class BronzeStream(DeliveryStream):
    """Parse lines from ``read_landing_stream`` and append them to bronze."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(bronze_rows(batch_df), batch_id)


def read_landing_stream(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream the files in a landing folder as text lines, to be parsed by ``bronze_rows``.

    ``options`` are passed to Spark's reader, for example ``maxFilesPerTrigger``.
    """
    lines_df = spark.readStream.options(**options).text(
        require_location(folder, "landing")
    )
    return _add_file_metadata(lines_df, file_name())


def read_delivery_stream(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream bronze rows from well-formed CSV files, allowing multiline quoted fields."""
    reader = spark.readStream.schema(RAW_SCHEMA).options(
        **CSV_OPTIONS, **PERMISSIVE_OPTIONS, **options
    )
    raw_df = reader.csv(require_location(folder, "landing"), multiLine=True)
    return raw_df.select(*RAW_COLUMNS, *_build_lineage_columns(file_name()))


def bronze_rows(lines_df: DataFrame) -> DataFrame:
    """Parse lines into bronze rows, skipping blanks and each file's header (first non-blank line).

    Fields map to the six raw columns by position; missing ones are null and extra ones are dropped.
    """
    # One task reads each split in order, so these IDs increase within a split, even on retry.
    non_blank_df = lines_df.where(~is_blank("line")).withColumn(
        "number", monotonically_increasing_id()
    )
    first_lines_df = non_blank_df.groupBy("file").agg(
        F.min(struct("split", "number")).alias("place")
    )
    headers_df = materialize(first_lines_df.select("file", "place.*"))
    data_lines_df = skew_aware_join(
        non_blank_df, headers_df, headers_df.columns, "anti"
    )
    fields = evaluate_once(
        split_csv_line(col("line"), len(RAW_COLUMNS)).alias("fields")
    )
    value_columns = (
        nullif(get("fields", index), lit("")).alias(name)
        for index, name in enumerate(RAW_COLUMNS)
    )
    return data_lines_df.select(fields, *LINEAGE).select(*value_columns, *LINEAGE)


def restore_and_stream_files(lines_df: DataFrame, folder: str) -> DataFrame:
    """Write a table of lines as one text file per ``file_name``, then stream those files.

    Spark generates its own output file names, so the original name is kept in a partition column.
    """
    (
        lines_df.select(
            url_encode("file_name").alias(_ORIGINAL_FILENAME_COLUMN),
            "line_no",
            "line_text",
        )
        .repartition(_ORIGINAL_FILENAME_COLUMN)
        .sortWithinPartitions(_ORIGINAL_FILENAME_COLUMN, "line_no")
        .drop("line_no")
        .write.partitionBy(_ORIGINAL_FILENAME_COLUMN)
        .text(folder)
    )
    stream_df = lines_df.sparkSession.readStream.schema(
        f"value string, {_ORIGINAL_FILENAME_COLUMN} string"
    ).text(folder)
    return _add_file_metadata(
        stream_df, url_decode(coalesce(_ORIGINAL_FILENAME_COLUMN, lit("")))
    )


def _add_file_metadata(lines_df: DataFrame, source_file: Column) -> DataFrame:
    return lines_df.select(
        col("value").alias("line"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        *_build_lineage_columns(source_file),
    )


def _build_lineage_columns(source_file: Column) -> tuple[Column, Column]:
    # In a streaming query, this is the micro-batch timestamp, which is stable across retries.
    return current_timestamp().alias("ingested_at"), source_file.alias("source_file")
