"""Deterministic samples of an exact size, without sorting or shuffling the table.

Every row gets a seeded hash of its key, and the sample is the rows with the lowest hashes. The
threshold is found from histograms of the hashes' leading bits, so sampling is a plain filter.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftright

from thermocline.functions.draws import RANDOM_BITS, ticket

_BITS_PER_PASS = 12


def sample_condition(
    df: DataFrame,
    keys: Sequence[str],
    seed: int | str,
    *,
    count: int | None = None,
    fraction: float | None = None,
) -> Column:
    """Return a predicate that matches exactly ``count`` rows, or all rows if there are fewer.

    A ``fraction`` of the rows may be given instead; the resulting count is rounded half to even.
    ``keys`` must be unique per row. Each pass reads only the keys and narrows the search 4,096-fold,
    so ten million rows take two passes and a hundred trillion take four. A small count takes one.
    """
    if (count is None) == (fraction is None):
        raise ValueError("Give either a count or a fraction")
    if (count or 0) < 0 or not 0 <= (fraction or 0) <= 1:
        raise ValueError(
            "A count cannot be negative, and a fraction lies between 0 and 1"
        )

    key_hash = ticket(seed, *keys)
    if count is not None and count < 2**_BITS_PER_PASS:
        lowest_hashes = [
            row[0]
            for row in df.select(key_hash.alias("ticket"))
            .sort("ticket")
            .take(count + 1)
        ]
        if len(lowest_hashes) <= count:
            return lit(True)
        if lowest_hashes.index(lowest_hashes[count]) < count:
            raise ValueError(f"The columns {list(keys)} do not identify a row")
        return key_hash < lowest_hashes[count]

    low_bits = RANDOM_BITS - _BITS_PER_PASS
    histogram = _histogram(df, key_hash, low_bits)
    total_rows = sum(bucket_size for _, bucket_size in histogram)
    rows_needed = (
        count if fraction is None else round(Fraction(str(fraction)) * total_rows)
    )
    if rows_needed >= total_rows:
        return lit(True)

    while True:
        for prefix, bucket_size in histogram:
            if bucket_size > rows_needed:
                break
            rows_needed -= bucket_size
        if rows_needed == 0:
            return key_hash < (prefix << low_bits)
        if low_bits == 0:
            raise ValueError(f"The columns {list(keys)} do not identify a row")
        candidates = df.where(shiftright(key_hash, low_bits) == prefix)
        low_bits = (
            0
            if bucket_size <= 2**_BITS_PER_PASS
            else max(low_bits - _BITS_PER_PASS, 0)
        )
        histogram = _histogram(candidates, key_hash, low_bits)


def exact_sample(
    df: DataFrame,
    keys: Sequence[str],
    seed: int | str,
    *,
    count: int | None = None,
    fraction: float | None = None,
) -> DataFrame:
    """Sample rows without replacement; see ``sample_condition``."""
    return df.where(sample_condition(df, keys, seed, count=count, fraction=fraction))


def _histogram(df: DataFrame, key_hash: Column, low_bits: int) -> list[tuple[int, int]]:
    return sorted(df.groupBy(shiftright(key_hash, low_bits)).count().collect())
