"""A persistent membership filter for checking deliveries against previously seen keys.

Each key maps to one bit of a 64-bit word. The word identifies a machine, a four-hour period and an
offset from the five-minute boundaries, and the bit identifies a slot in that period, so a machine
that reports regularly packs 48 keys into a word before any shuffle. Words are addressed by hash,
and hash collisions are the only source of false positives. The filter has no fixed capacity: each
delivery appends its words, and words with the same address are merged with bitwise OR.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    lit,
    pmod,
    unix_micros,
    xxhash64,
)

from thermocline.functions.times import HOUR, SLOT_DURATION, truncate
from thermocline.operators.rows import require
from thermocline.plans.silver import parse_rows_with_machine_id
from thermocline.schema import KEY
from thermocline.session import materialize
from thermocline.sources.lake import Lake

_PERIOD = 4 * HOUR
_BITMAP_KEY = ["period", "word"]


class SeenKeys:
    """Tracks keys of raw or bronze rows, ignoring rows without a machine id or valid timestamp."""

    def __init__(self, lake: Lake):
        self.words = lake.table("seen_keys", day_of="period", resolve=_merge_bitmaps)

    def remember(self, df: DataFrame) -> None:
        """Add the keys of a delivery or an initial backfill to the filter. This is idempotent."""
        words = _merge_bitmaps(_extract_keys(df).withColumns(_bitmap_columns()))
        self.words.amend(words if self.words.few_files() else self.words.arrange(words))

    def screen(self, delivery: DataFrame) -> DataFrame:
        """Return a delivery's distinct keys with their ``copy_count`` and a ``maybe_seen`` flag.

        Only the filter partitions for the days in the delivery are read.
        """
        key_counts = (
            _extract_keys(delivery).groupBy(*KEY).agg(count("*").alias("copy_count"))
        )
        keys = materialize(key_counts.withColumns(_bitmap_columns()))
        self.words.create(keys.select(*_BITMAP_KEY, "bits").schema)
        stored_words = self.words.read(self.words.days_in(keys)).withColumnRenamed(
            "bits", "known"
        )
        is_set = col("known").bitwiseAND(col("bits")).eqNullSafe(col("bits"))
        joined = keys.join(stored_words, _BITMAP_KEY, "left")
        return joined.select(*key_counts.columns, is_set.alias("maybe_seen"))


def _extract_keys(raw_df: DataFrame) -> DataFrame:
    return require(
        parse_rows_with_machine_id(raw_df.where(col("machine_id") != "")), "timestamp"
    )


def _bitmap_columns() -> dict[str, Column]:
    offset = pmod(unix_micros("timestamp"), lit(_PERIOD))
    return {
        "period": truncate("timestamp", _PERIOD),
        "word": xxhash64("machine_id", offset % SLOT_DURATION),
        "bits": call_function(
            "shiftleft", lit(1).cast("long"), (offset / SLOT_DURATION).cast("int")
        ),
    }


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(*_BITMAP_KEY).agg(bit_or("bits").alias("bits"))
