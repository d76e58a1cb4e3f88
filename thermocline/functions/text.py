"""Conversions between raw text and typed values. Malformed text yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    current_timezone,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    split,
    substr,
    substring,
    timestamp_seconds,
    trim,
    unix_micros,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_measure(text: Column) -> Column:
    """Parse decimal text as a double, allowing padding, a sign, an exponent, NaN and Infinity."""
    # A plain cast would also accept Java literals, parsing "160F" as 160 and "0x1p3" as 8.
    return when(~text.rlike("[0-9.][DFXdfx]"), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC unless the text has an offset."""
    text = trim(text)
    # Require a four-digit year, or Spark would parse "12:00" as today and "202604" as a year.
    has_year = substring(text, 5, 1) == "-"
    # A plain cast is twice as fast but uses the session time zone. The optimizer constant-folds
    # the time zone check.
    fast_path = when(
        current_timezone().isin("UTC", "Etc/UTC"), text.try_cast("timestamp")
    )
    return when(has_year, coalesce(fast_path, _parse_with_utc_default(text)))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO-8601 in UTC without an offset, with six decimals only for fractional seconds."""
    since_epoch = expr("INTERVAL 1 MICROSECOND") * unix_micros(timestamp)
    text = replace((expr(_EPOCH) + since_epoch).cast("string"), lit(" "), lit("T"))
    padded = rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    return when(text.contains("."), padded).otherwise(text)


def is_blank(text: Column | str) -> Column:
    """Check if the text is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a CSV line of any length into an array starting with its first ``num_fields`` fields.

    Double-quoted fields are unquoted and may contain commas and doubled quotes. A missing field is
    either an empty string or absent from the end of the array.
    """
    field_pattern = r'(?:"((?:[^"]++|"")*+)"(?:,|\z)|([^,]*+),?)'
    pattern = "^" + field_pattern * num_fields

    def extract_field(index: int) -> Column:
        quoted, unquoted = (
            regexp_extract(line, pattern, 2 * index + group) for group in (1, 2)
        )
        return concat(replace(quoted, lit('""'), lit('"')), unquoted)

    parsed_fields = array(*map(extract_field, range(num_fields)))
    return when(line.contains('"'), parsed_fields).otherwise(
        split(line, ",", num_fields + 1)
    )


def _parse_with_utc_default(text: Column) -> Column:
    has_zone = substr(text, lit(len("yyyy-MM-ddTHH:mm") + 1)).rlike("[A-Za-z+-]")
    # Spark only accepts a time zone after the seconds, so add them if they are missing.
    zoned_timestamp = regexp_replace(text, r"^(.{13}:\d\d)(?=[Z+-])", "$1:00").try_cast(
        "timestamp"
    )
    since_epoch = text.try_cast("timestamp_ntz") - expr(_EPOCH)
    utc_timestamp = timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
    return when(has_zone, zoned_timestamp).otherwise(utc_timestamp)
