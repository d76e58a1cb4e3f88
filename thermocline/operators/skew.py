"""Size checks for broadcasting tables and collecting groups, with fallbacks for oversized data."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from thermocline.session import materialize
from thermocline.settings import BROADCAST_BYTES, GROUP_ROWS

_BYTES_PER_FIELD = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame with a flat schema is small enough to broadcast.

    This triggers an action, so pass a materialized DataFrame.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    fixed_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    row_bytes = sum(
        (coalesce(octet_length(name), lit(0)) for name in string_cols), fixed_bytes
    )
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)


def split_by_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into groups small enough to collect in one task and the rest, by exact count.

    The second result is ``None`` when every group is small. Keys must not be null.
    """
    sizes = df.groupBy(*keys).agg(count("*").alias("_size"))
    hot_keys = sizes.where(col("_size") > GROUP_ROWS.of(df.sparkSession)).drop("_size")
    hot_keys = materialize(hot_keys)
    if hot_keys.isEmpty():
        return df, None
    if fits_broadcast(hot_keys):
        hot_keys = broadcast(hot_keys)
    return df.join(hot_keys, list(keys), "anti"), df.join(hot_keys, list(keys), "semi")


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialized lookup table that has one row per join key.

    ``how`` must not preserve unmatched lookup rows. The lookup table is broadcast if it fits.
    Otherwise regular keys use a shuffle join, and only the lookup rows of hot keys are broadcast,
    so large groups stay distributed. If those also exceed the broadcast limit, this falls back to
    Spark's adaptive skew join.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    small_df, large_df = split_by_size(df, keys)
    joined = small_df.join(lookup_df, keys, how)
    if large_df is None:
        return joined
    hot_lookup_df = materialize(
        lookup_df.join(large_df.select(*keys).distinct(), keys, "semi")
    )
    if fits_broadcast(hot_lookup_df):
        hot_lookup_df = broadcast(hot_lookup_df)
    return joined.unionByName(large_df.join(hot_lookup_df, keys, how))


class KeySet:
    """Distinct keys for null-safe semi and anti joins, materialized and measured once.

    Input rows supply the key in columns of the same names and types, or in expressions passed under
    those names. If the keys are too large to broadcast, a Bloom filter is broadcast instead, and
    only the rows that pass it are shuffled for the exact comparison.
    """

    def __init__(self, keys: DataFrame):
        self.keys = materialize(keys.distinct())
        self.is_small = fits_broadcast(self.keys)
        self._words = max(
            1, BROADCAST_BYTES.of(keys.sparkSession) // (2 * _BYTES_PER_FIELD)
        )

    def among(self, df: DataFrame, **key_exprs: Column) -> DataFrame:
        candidates, _ = self.screen(df, **key_exprs)
        return (
            candidates if self.is_small else self._join(candidates, key_exprs, "semi")
        )

    def outside(self, df: DataFrame, **key_exprs: Column) -> DataFrame:
        candidates, unmatched = self.screen(df, **key_exprs)
        return (
            unmatched
            if self.is_small
            else unmatched.union(self._join(candidates, key_exprs, "anti"))
        )

    def screen(self, df: DataFrame, **key_exprs: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        if self.is_small:
            return self._join(df, key_exprs, "semi"), self._join(df, key_exprs, "anti")
        word_index, mask = self._place(key_exprs)
        might_contain = [
            word_index == col("_word"),
            col("_bits").bitwiseAND(mask) == mask,
        ]
        bitmap = broadcast(self._bitmap)
        return df.join(bitmap, might_contain, "semi"), df.join(
            bitmap, might_contain, "anti"
        )

    @cached_property
    def _bitmap(self) -> DataFrame:
        word_index, mask = self._place({})
        keys_by_word = self.keys.groupBy(word_index.alias("_word"))
        return materialize(keys_by_word.agg(bit_or(mask).alias("_bits")))

    def _place(self, key_exprs: dict[str, Column]) -> tuple[Column, Column]:
        """Return a key's word index and two-bit mask in the broadcastable Bloom filter."""
        key_cols = [key_exprs.get(name, col(name)) for name in self.keys.columns]
        one = lit(1).cast("long")
        bit_hash = F.hash(*key_cols)
        # shiftleft uses only the lowest six bits of the shift amount.
        first_bit, second_bit = (
            call_function("shiftleft", one, shiftright(bit_hash, n)) for n in (0, 6)
        )
        return pmod(xxhash64(*key_cols), lit(self._words)), first_bit.bitwiseOR(
            second_bit
        )

    def _join(self, df: DataFrame, key_exprs: dict[str, Column], how: str) -> DataFrame:
        key_names = self.keys.columns
        keys_df = self.keys.toDF(*(f"_wanted_{name}" for name in key_names))
        join_condition = [
            col(f"_wanted_{name}").eqNullSafe(key_exprs.get(name, col(name)))
            for name in key_names
        ]
        return df.join(
            broadcast(keys_df) if self.is_small else keys_df, join_condition, how
        )
