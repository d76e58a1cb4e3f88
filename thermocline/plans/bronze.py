"""Bronze layer: every ingested row as raw strings, with its source and ingestion time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, unix_micros, url_decode

from thermocline.functions.times import from_micros, now, to_micros
from thermocline.operators.rows import with_run_timestamp
from thermocline.sources import files
from thermocline.sources.csv_files import read_csv
from thermocline.sources.lake import Lake

# The source label recorded when a delivery does not specify one.
DEFAULT_SOURCE = "sensor_data_raw.csv"

_DELIVERY_MARKER_PREFIX = "delivery/"


def file_name() -> Column:
    """Return the decoded name of a row's source file. Spark reports it percent-encoded."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))


def with_lineage(
    raw_df: DataFrame, source: str | Column = DEFAULT_SOURCE, at: datetime | None = None
) -> DataFrame:
    """Add ``ingested_at`` and ``source_file``, which is a fixed label or ``file_name()``."""
    return with_run_timestamp(raw_df, "ingested_at", at).withColumn(
        "source_file", lit(source)
    )


def next_ingest_time(lake: Lake) -> datetime:
    """Return the current time, or just after the latest ``ingested_at`` if that is in the future.

    This ensures that a new delivery takes precedence despite clock skew.
    """
    if not lake.bronze.exists():
        return now()
    (future_micros,) = (
        lake.bronze.read_since(now()).agg(unix_micros(F.max("ingested_at"))).first()
    )
    return now() if future_micros is None else from_micros(future_micros + 1)


def get_ingest_time(lake: Lake, delivery_id: str) -> datetime | None:
    """Return when the delivery was ingested into bronze, or ``None`` if it has not been."""
    micros = lake.bronze.mark(_DELIVERY_MARKER_PREFIX + delivery_id)
    receipt_path = lake.folder(f"receipts/{files.safe_name(delivery_id)}")
    if micros is None and files.exists(lake.spark, receipt_path):
        micros = int(files.read_text(lake.spark, receipt_path))
    return None if micros is None else from_micros(micros)


def ingest(
    lake: Lake,
    delivery_path: str,
    *,
    source: str | Column = DEFAULT_SOURCE,
    at: datetime | None = None,
    multiline: bool = False,
    delivery_id: str | None = None,
) -> int:
    """Append a CSV delivery to bronze, unparsed and unfiltered, and return its row count.

    Ingestion is idempotent per ``delivery_id``. Without one, a rerun appends the rows again.
    """
    if delivery_id and get_ingest_time(lake, delivery_id):
        return 0
    raw_df = read_csv(lake.spark, delivery_path, multiline=multiline)
    at = at or now()
    markers = _flush_delivery_markers(lake)
    if delivery_id:
        markers[_DELIVERY_MARKER_PREFIX + delivery_id] = to_micros(at)
    return lake.bronze.append(with_lineage(raw_df, source, at), markers)


def _flush_delivery_markers(lake: Lake) -> dict[str, int | None]:
    """Write a receipt file for each earlier delivery and return updates that clear their markers.

    Bronze therefore keeps only the latest delivery's marker, however long its history is.
    """
    cleared_markers = {}
    for marker, micros in lake.bronze.marks().items():
        if marker.startswith(_DELIVERY_MARKER_PREFIX):
            name = files.safe_name(marker.removeprefix(_DELIVERY_MARKER_PREFIX))
            if not files.exists(lake.spark, lake.folder(f"receipts/{name}")):
                files.publish_text(
                    lake.spark, lake.folder("receipts"), name, str(micros)
                )
            cleared_markers[marker] = None
    return cleared_markers
