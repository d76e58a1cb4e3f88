"""Profile the raw feed: column statistics, machine IDs and arrival lag."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_replace,
    translate,
    when,
)

from thermocline.functions.readings import finite_or_null, is_finite
from thermocline.functions.text import parse_timestamp, parse_measure
from thermocline.functions.times import HOUR, SECOND, elapsed_micros, utc_day
from thermocline.operators.percentiles import build_histogram, histogram_percentiles
from thermocline.operators.rows import evaluate_once, require
from thermocline.plans.silver import parse_rows_with_machine_id
from thermocline.schema import KEY, MEASURES, RAW_COLUMNS

_LAG_PERCENTS = {"median_lag": 50, "p95_lag": 95, "p99_lag": 99}


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile null, distinct and unparseable values, lengths and ranges by ingest day and column.

    Raw values are counted first, so each distinct value is parsed once per day instead of per row.
    """
    value_counts = (
        bronze.select(utc_day("ingested_at").alias("ingest_day"), *RAW_COLUMNS)
        .unpivot("ingest_day", list(RAW_COLUMNS), "column_name", "text")
        .groupBy("ingest_day", "column_name", "text")
        .agg(count("*").alias("copies"))
    )
    column_name = col("column_name")
    text = col("text")
    is_unparseable = (
        when(column_name.isin(*MEASURES), col("number").isNull())
        .when(column_name == "timestamp", parse_timestamp(text).isNull())
        .otherwise(False)
    )
    return (
        value_counts.withColumn(
            "number", when(column_name.isin(*MEASURES), parse_measure(text))
        )
        .groupBy("ingest_day", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            _total("copies", text.isNull()).alias("null_count"),
            count(text).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
            _total("copies", text.isNotNull() & is_unparseable).alias(
                "unreadable_count"
            ),
            _total("copies", ~is_finite("number")).alias("nonfinite_count"),
            F.min(finite_or_null("number")).alias("min_value"),
            F.max(finite_or_null("number")).alias("max_value"),
        )
    )


def compute_arrival_lag(bronze: DataFrame, late_threshold: int = 6 * HOUR) -> DataFrame:
    """Compute exact percentiles of arrival lag in seconds, per day of first ingestion.

    Future-dated readings are counted but excluded from the percentiles.
    """
    arrivals = (
        require(parse_rows_with_machine_id(bronze), "timestamp")
        .groupBy(*KEY)
        .agg(F.min("ingested_at").alias("arrived_at"))
        .withColumn("ingest_day", utc_day("arrived_at"))
    )
    histogram = build_histogram(
        arrivals, ["ingest_day"], elapsed_micros("timestamp", "arrived_at")
    )
    lag = col("value")
    counts = histogram.groupBy("ingest_day").agg(
        F.sum("weight").alias("reading_count"),
        _total("weight", lag < 0).alias("future_count"),
        _total("weight", lag > late_threshold).alias("late_count"),
    )
    valid_lags = histogram.where(lag >= 0)
    percentiles = histogram_percentiles(
        valid_lags, ["ingest_day"], _LAG_PERCENTS, nearest=True
    )
    lag_seconds = ((col(name) / SECOND).alias(name) for name in _LAG_PERCENTS)
    return counts.join(
        percentiles.select("ingest_day", *lag_seconds), "ingest_day", "left"
    )


def audit_senders(bronze: DataFrame, machines: DataFrame) -> DataFrame:
    """Compare sender IDs with the machine registry and suggest corrections for misspelt IDs."""
    senders = (
        require(bronze, "machine_id")
        .groupBy("machine_id")
        .agg(
            count("*").alias("row_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    registered_ids = machines.select("machine_id", lit(True).alias("is_registered"))
    finding = (
        when(col("row_count").isNull(), "silent")
        .when(col("is_registered"), "reporting")
        .otherwise("unregistered")
    )
    return (
        senders.join(registered_ids, "machine_id", "full")
        .transform(with_intended_id, machines)
        .select(
            "machine_id",
            finding.alias("finding"),
            coalesce("row_count", lit(0)).alias("row_count"),
            "last_ingested_at",
            when(finding == "unregistered", col("intended")).alias("suggested_id"),
        )
    )


def _total(weight_col: str, condition: Column) -> Column:
    return F.sum(when(condition, col(weight_col)).otherwise(0))


def with_intended_id(senders: DataFrame, machines: DataFrame) -> DataFrame:
    """Add ``intended``: the lowest registered ID with the same normalised form, or null.

    Normalisation keeps only ASCII letters and digits and lowercases them.
    """
    alphanumeric_id = regexp_replace("machine_id", "[^A-Za-z0-9]", "")
    normalised_id = translate(alphanumeric_id, ascii_uppercase, ascii_lowercase)
    id_lookup = (
        machines.where(normalised_id != "")
        .groupBy(normalised_id.alias("bare_id"))
        .agg(F.min("machine_id").alias("intended"))
    )
    # Stop Spark from pushing down a filter inferred from the join, which would normalise the ID of
    # every reading.
    normalised_senders = senders.select(
        "*", evaluate_once(normalised_id.alias("bare_id"))
    )
    return normalised_senders.join(id_lookup, "bare_id", "left").drop("bare_id")
