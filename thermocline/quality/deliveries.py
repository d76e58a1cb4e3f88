"""File-level data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from thermocline.functions.readings import finite_or_null
from thermocline.functions.text import is_blank
from thermocline.operators.rows import named
from thermocline.operators.skew import skew_aware_join
from thermocline.plans.silver import parse
from thermocline.schema import LINEAGE, RAW_COLUMNS
from thermocline.session import materialize
from thermocline.sources.table import Table

MAX_INVALID_PERCENT = 10

_EXPECTED_HEADER = ",".join(RAW_COLUMNS)


def assess_files(
    bronze: DataFrame, tolerated_percent: int = MAX_INVALID_PERCENT
) -> DataFrame:
    """Count invalid rows per file and flag files above ``tolerated_percent`` as ``held``."""
    invalid_id = is_blank("machine_id")
    invalid_timestamp = col("timestamp").isNull()
    invalid_temperature = finite_or_null("temperature_celsius").isNull()
    counts = (
        parse(bronze)
        .groupBy(*LINEAGE)
        .agg(
            count("*").alias("row_count"),
            count_if(invalid_id).alias("bad_ids"),
            count_if(invalid_timestamp).alias("bad_times"),
            count_if(invalid_temperature).alias("bad_temperatures"),
            count_if(invalid_id | invalid_timestamp | invalid_temperature).alias(
                "unusable"
            ),
        )
    )
    exceeds_threshold = col("unusable") * 100 > col("row_count") * tolerated_percent
    return counts.withColumn("held", exceeds_threshold)


def apply_quality_gate(
    bronze: DataFrame,
    accepted: Table,
    quarantine: Table,
    tolerated_percent: int = MAX_INVALID_PERCENT,
) -> DataFrame:
    """Write rows from passing and failing files to separate tables and return per-file results."""
    validation_results = materialize(assess_files(bronze, tolerated_percent))
    failed_files = validation_results.where("held").select(*LINEAGE)
    for table, how in ((accepted, "anti"), (quarantine, "semi")):
        df = skew_aware_join(bronze, failed_files, LINEAGE, how).select(
            *map(named, bronze.columns)
        )
        # Bronze is already partitioned by ingestion day, so no shuffle is needed.
        table.overwrite(df, arranged=True)
    return validation_results


def audit_lines(lines: DataFrame) -> DataFrame:
    """Report header mismatches and malformed lines per CSV file that permissive parsing would hide.

    Counts all non-blank lines and then subtracts the header, to avoid sorting each file.
    """
    text = col("line_text")
    is_non_blank = ~is_blank(text)
    line_conditions = {
        "data_lines": is_non_blank,
        "short_lines": is_non_blank & (col("fields") < len(RAW_COLUMNS)),
        "long_lines": col("fields") > len(RAW_COLUMNS),
        "repeated_headers": text == _EXPECTED_HEADER,
    }

    def header_matches(condition: Column) -> Column:
        return coalesce(
            min_by(condition, when(is_non_blank, col("line_no"))), lit(False)
        )

    counts_excluding_header = (
        (count_if(condition) - header_matches(condition).cast("long")).alias(name)
        for name, condition in line_conditions.items()
    )
    return (
        lines.withColumn("fields", _field_count(text))
        .groupBy("file_name")
        .agg(
            header_matches(text == _EXPECTED_HEADER).alias("header_ok"),
            count_if(~is_non_blank).alias("blank_lines"),
            *counts_excluding_header,
        )
    )


def _field_count(line: Column) -> Column:
    """Count fields as unquoted commas plus one; an unclosed quote runs to the end of the line."""
    unquoted = when(line.contains('"'), regexp_replace(line, '"[^"]*"?', "")).otherwise(
        line
    )
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1
