"""Basic transformations for cleaning a table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_micros

from thermocline.functions.times import now


def named(name: str) -> Column:
    """Return a quoted column reference, since names from a header may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(*columns: Column) -> Column:
    """Select named columns so that Spark evaluates each only once per row.

    Predicate pushdown inlines a column's expression into every later filter that references it.
    With large expressions that repeats work, and can make the generated code too big to compile.
    """
    return inline(array(struct(*columns)))


def with_run_timestamp(
    rows: DataFrame, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the run timestamp as a literal, so that it is the same in every evaluation."""
    return rows.withColumn(name, lit(run_time or now()))


def require(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna`` this keeps NaN."""
    for name in columns:
        rows = rows.where(named(name).isNotNull())
    return rows


def with_epoch_micros(rows: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Drop rows with a null timestamp and add epoch microseconds as the sort key ``micros``."""
    return require(rows, timestamp_col).withColumn("micros", unix_micros(timestamp_col))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep one complete row per key: the greatest by ``order_by``, then by the remaining columns.

    This is an aggregation, so each task sends at most one row per key into the shuffle.
    """
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    max_row = F.max(struct(*map(named, sort_cols))).alias("_greatest")
    deduplicated = rows.groupBy(*keys).agg(max_row).select(*keys, "_greatest.*")
    return deduplicated.select(*map(named, rows.columns))
