"""The data lake: three medallion layers and auxiliary job tables under one root location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from thermocline.operators.daily import reduce_by_day
from thermocline.operators.rows import deduplicate_by_key, require
from thermocline.schema import GOLD_KEY, KEY, PRECEDENCE
from thermocline.session import scratch_folder
from thermocline.sources import files
from thermocline.sources.table import Transform, Table

# Lake directories that store job metadata under caller-defined names.
_METADATA_DIRS = ("checkpoints", "models", "receipts", "runs")


class Lake:
    """A lake with bronze (raw strings), silver (one typed row per reading) and gold (hourly metrics).

    New tables are stored in ``file_format``, such as ``"parquet"`` or ``"orc"``.
    """

    def __init__(
        self, spark: SparkSession, location: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.location = files.require_location(location, "lake")
        self.file_format = file_format
        self.bronze = self.table("bronze", day_of="ingested_at")
        self.silver = self.table(
            "silver", day_of="timestamp", resolve=_resolve_silver_records
        )
        self.gold = self.table(
            "gold", day_of="hour", resolve=_get_latest_hourly_metrics
        )
        self.archive = self.table("silver_archive", day_of="timestamp")
        self.withdrawals = self.table(
            "silver_withdrawals", "timestamp", resolve=_deduplicate_by_precedence
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, scratch_folder(spark, "lake"))

    @property
    def layers(self) -> dict[str, Table]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    def folder(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(
        self, name: str, day_of: str | None = None, resolve: Transform | None = None
    ) -> Table:
        location = self.folder(name)
        return Table(
            self.spark, location, day_of, file_format=self.file_format, resolve=resolve
        )

    def unused_folders(self) -> list[str]:
        """List the directories that no table references, including those replaced by a commit."""
        names = files.list_children(self.spark, self.location)
        tables = (self.table(name) for name in names if name not in _METADATA_DIRS)
        return [folder for table in tables for folder in table.unused_folders()]

    def layer_counts(self) -> DataFrame:
        """Return the row count of each layer as of the time of the call."""
        bronze, silver, gold = (
            table.read().agg(lit(name).alias("layer"), count("*").alias("row_count"))
            for name, table in self.layers.items()
        )
        return bronze.union(silver).union(gold)


def _deduplicate_by_precedence(
    copies: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    return deduplicate_by_key(copies, [*KEY, *within], PRECEDENCE)


def _resolve_silver_records(silver: DataFrame) -> DataFrame:
    return require(
        reduce_by_day(silver, _deduplicate_by_precedence), "temperature_celsius"
    )


def _get_latest_hourly_metrics(gold: DataFrame) -> DataFrame:
    """Return the latest row per key. A null count is a tombstone for an hour with no readings left."""
    return require(
        deduplicate_by_key(gold, GOLD_KEY, ["aggregated_at"]), "reading_count"
    )
