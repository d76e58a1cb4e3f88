"""Read and write gateway CSV: header row, comma delimiter, doubled quotes, empty field for null."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from thermocline.settings import TASK_ROWS
from thermocline.sources import files

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Even a permissive read fails on a line with more than maxColumns fields, which can happen when a
# gateway drops its line breaks.
PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "maxColumns": 1_000_000}


def read_csv(
    spark: SparkSession, location: str, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns, taking column names from the header.

    Short rows are padded with nulls and extra fields are dropped, but files whose headers differ
    fail the read. ``multiline`` allows line breaks inside quotes, but makes files non-splittable,
    so it is only suitable for deliveries with many files.
    """
    location = files.require_location(location, "CSV")
    reader = spark.read.options(**CSV_OPTIONS, **PERMISSIVE_OPTIONS)
    return reader.csv(location, enforceSchema=False, multiLine=multiline)


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that caps records per file, since multiline CSV is not splittable."""
    max_records = TASK_ROWS.of(rows.sparkSession)
    return rows.write.format("csv").options(
        **CSV_OPTIONS, maxRecordsPerFile=max_records
    )


def write_csv(rows: DataFrame, output_dir: str) -> int:
    """Overwrite ``output_dir`` with ``rows`` as CSV files with headers, and return the row count.

    Existing output stays in place until the new files are written. It is then moved under
    ``_replaced``, which readers skip. Raises ``FileExistsError`` if the directory contains anything
    other than previous output.
    """
    spark = rows.sparkSession
    output_dir = files.require_location(output_dir, "CSV")
    observation = Observation()
    writer = csv_writer(rows.observe(observation, count("*").alias("rows")))
    if not files.exists(spark, output_dir):
        writer.save(output_dir)
        return observation.get["rows"]

    existing_files = files.list_children(spark, output_dir)
    write_id = uuid.uuid4().hex
    if unexpected := [name for name in existing_files if not name.startswith("part-")]:
        raise FileExistsError(
            f"{output_dir} holds {unexpected[0]}, which is no earlier output"
        )
    writer.save(f"{output_dir}/_staged/{write_id}")
    files.swap_in_staged(
        spark,
        output_dir,
        existing_files,
        f"{output_dir}/_staged/{write_id}",
        f"{output_dir}/_replaced/{write_id}",
    )
    return observation.get["rows"]
