"""Range-partition very large groups into slices of consecutive rows.

A window over a machine's readings runs in one task, however many there are. A window over
(machine, slice) runs in parallel. Slice boundaries are quantiles of a sample, so slices are
balanced for both steady and bursty machines, and groups of ordinary size are not split. The sample
affects only partitioning; results do not depend on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    lit,
    row_number,
    sort_array,
    when,
)

from thermocline.settings import SLICE_ROWS

SLICE_COLUMN = "_slice"

# Slices grow with the table so that there are never more boundaries than this. That limits the
# sample, the boundaries and anything else with one row per slice, so all of them can be broadcast.
MAX_BOUNDARIES = 65_536
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for the groups of ``keys`` along the numeric column ``position``."""

    keys: list[str]
    position: str
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def plan(cls, df: DataFrame, keys: Sequence[str], position: str) -> "Slicing":
        """Choose boundaries from a count and a sample, reading only the keys and the position."""
        spark, keys = df.sparkSession, list(keys)
        total_rows = df.count()
        slice_rows = max(SLICE_ROWS.of(spark), total_rows // MAX_BOUNDARIES + 1)
        if total_rows <= slice_rows:
            return cls(keys, position)

        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        rank = row_number().over(Window.partitionBy(*keys).orderBy(position))
        boundaries = (
            df.select(*keys, position)
            .sample(fraction=stride / slice_rows, seed=0)
            .withColumn("_rank", rank)
            .where(col("_rank") % stride == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_set(position)).alias("_cuts"))
        )
        # Collect to the driver so every plan branch sees the same boundaries, even on task retry.
        collected = boundaries.toArrow()
        if collected.num_rows == 0:
            return cls(keys, position)
        max_per_group = pc.max(pc.list_value_length(collected["_cuts"])).as_py()
        return cls(
            keys,
            position,
            spark.createDataFrame(collected, boundaries.schema),
            max_per_group,
        )

    @property
    def is_cut(self) -> bool:
        return self.cuts is not None

    @property
    def columns(self) -> list[str]:
        """The columns to partition by after ``assign``."""
        return [*self.keys, SLICE_COLUMN] if self.is_cut else self.keys

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index within its group, in ascending order of position."""
        return self._search(df, "left") if self.is_cut else df

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but keep only the rows of groups that are split into slices."""
        return self._search(df, "inner")

    def _search(self, df: DataFrame, how: str) -> DataFrame:
        """Count boundaries at or below each position, by a binary search unrolled into the plan."""
        df = df.join(broadcast(self.cuts), self.keys, how).withColumn(
            SLICE_COLUMN, lit(0)
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            reaches_boundary = get("_cuts", col(SLICE_COLUMN) + (2**bit - 1)) <= col(
                self.position
            )
            df = df.withColumn(
                SLICE_COLUMN,
                col(SLICE_COLUMN) + when(reaches_boundary, 2**bit).otherwise(0),
            )
        return df.drop("_cuts")
