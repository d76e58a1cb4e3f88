"""Size thresholds for selecting execution strategies. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden through the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Ordered operations on a group with more rows than this are split across multiple tasks.
SLICE_ROWS = Setting("spark.thermocline.sliceRows", 25_000)

# Maximum number of rows per group that may be collected into an array.
GROUP_ROWS = Setting("spark.thermocline.groupRows", 100_000)

# Target number of readings scanned, sorted or written per task.
TASK_ROWS = Setting("spark.thermocline.taskRows", 500_000)

# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = Setting("spark.thermocline.broadcastBytes", 64 * 1024 * 1024)

# Comparisons in a production cell with more machines than this are split across multiple tasks.
TILE_MACHINES = Setting("spark.thermocline.tileMachines", 256)

# A day partition is compacted once streams have amended it this many times.
MAX_AMENDMENTS = Setting("spark.thermocline.amendments", 100)
