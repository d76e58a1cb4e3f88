"""Column names, schemas and domain constants for sensor readings."""

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

KEY = ("machine_id", "timestamp")
MEASURES = ("temperature_celsius", "vibration_ms2", "pressure_bar")
VALUES = (*MEASURES, "status")
RAW_COLUMNS = (*KEY, *VALUES)
LINEAGE = ("ingested_at", "source_file")
GOLD_KEY = ("machine_id", "hour")

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])
BRONZE_SCHEMA = StructType(
    [*RAW_SCHEMA, *map(StructField, LINEAGE, (TimestampType(), StringType()))]
)

# Deduplication keeps the greatest row per key in this order: latest run first, then highest
# temperature, so a spike within a run is never lost. Null sorts lowest and NaN highest.
PRECEDENCE = ("ingested_at", *VALUES, "source_file")

# A temperature strictly above this many degrees Celsius is overheating.
OVERHEAT_LIMIT = 150.0
