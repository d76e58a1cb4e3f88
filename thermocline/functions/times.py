"""UTC timestamp arithmetic. Durations are integer microseconds, so comparisons are exact."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Machines report once per slot and are considered offline after three missed slots.
SLOT_DURATION = 5 * MINUTE
MAX_READING_GAP = 15 * MINUTE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def now() -> datetime:
    return datetime.now(UTC)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def to_micros(timestamp: datetime) -> int:
    return (timestamp.astimezone(UTC) - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def round_down(micros: Column, interval: int) -> Column:
    """Floor ``micros`` to a multiple of ``interval``, including negative (pre-1970) values."""
    return micros - pmod(micros, lit(interval))


def truncate(timestamp: Column | str, interval: int) -> Column:
    """Truncate ``timestamp`` to the start of its time bucket of ``interval`` microseconds."""
    return timestamp_micros(round_down(unix_micros(timestamp), interval))


def utc_hour(timestamp: Column | str = "timestamp") -> Column:
    return truncate(timestamp, HOUR)


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    return date_from_unix_date(
        (round_down(unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def shift(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
