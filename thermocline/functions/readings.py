"""Row-level predicates and expressions for typed readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from thermocline.functions.times import DAY, elapsed_micros
from thermocline.schema import OVERHEAT_LIMIT

_MAX_INGESTION_DELAY = 30 * DAY


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(col_name), col(col_name))


def is_hot(
    col_name: str = "temperature_celsius", limit: Column | float = OVERHEAT_LIMIT
) -> Column:
    """Check if the value exceeds ``limit``. NaN compares above every number, so it counts as hot."""
    return col(col_name) > limit


def has_status(status: str) -> Column:
    """Check for an exact status match. Different case, padding and null all return false."""
    return col("status").eqNullSafe(status)


def is_error() -> Column:
    return has_status("ERROR")


def has_plausible_timestamp() -> Column:
    """Check that the event time is no later than ingestion and at most thirty days before it."""
    return elapsed_micros("timestamp", "ingested_at").between(0, _MAX_INGESTION_DELAY)
