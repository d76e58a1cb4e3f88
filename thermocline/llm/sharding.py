"""Shuffle rows uniformly into shards whose sizes differ by at most one row.

The method is from Gustedt, "Randomized Permutations in a Coarse Grained Parallel Environment"
(2003). A communication matrix specifies exactly how many rows each source partition sends to each
target. Sampling it from the hypergeometric distribution, and permuting rows before and after the
exchange, makes every order equally likely without a global sort. Rows are processed with Spark
built-in functions only.

A shard consists of several target partitions, so no task has to hold a whole shard.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from thermocline.functions.draws import ticket
from thermocline.operators.rows import named


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, max_partitions: int = 1024
) -> DataFrame:
    """Add or replace ``shard`` (0-based) and ``slot``, the consecutive position within the shard.

    Assignments depend on the seed and the whole row, not on how ``df`` is partitioned, so task
    retries are deterministic and rows that share an id, source or text are distributed like any
    others. All rows are preserved, including nulls and duplicates; only rows that are equal in
    every column are shuffled together.

    ``max_partitions`` bounds both dimensions of the matrix, which is sampled on the driver and
    broadcast. ``df`` is evaluated twice, and empty input gives an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    data_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    df = df.select(struct(*map(named, data_columns)).alias("row"))
    df = df.withColumn("content", _hash_row(df))
    bucket = pmod(ticket(f"{seed}/source", "content"), lit(max_partitions))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    num_rows = sum(bucket_counts.values())

    # Limit the number of matrix cells to about a quarter of the row count.
    num_sources = min(math.isqrt(num_rows) // 2 + 1, max_partitions)
    source_sizes = np.zeros(num_sources, np.int64)
    for bucket_id, count in bucket_counts.items():
        source_sizes[bucket_id % num_sources] += count
    targets_per_shard = math.ceil(num_sources / num_shards)
    target_sizes = np.array(
        [
            _split_evenly(size, targets_per_shard)
            for size in _split_evenly(num_rows, num_shards)
        ]
    )
    matrix = sample_communication_matrix(
        source_sizes, target_sizes.ravel(), np.random.default_rng(seed)
    )

    with_source = df.withColumn("source", bucket % num_sources)
    with_target = _choose_targets(
        _permute(with_source, "source", f"{seed}/before"), matrix
    )
    first_slots = (target_sizes.cumsum(1) - target_sizes).ravel()
    target_offsets = _array_to_dataframe(
        df.sparkSession, first_slots, "target", "first_slot"
    )
    return (
        _permute(with_target, "target", f"{seed}/after")
        .join(broadcast(target_offsets), "target")
        .select(
            "row.*",
            (col("target") / targets_per_shard).cast("int").alias("shard"),
            (col("first_slot") + col("rank")).alias("slot"),
        )
    )


def sample_communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of rows each source sends to each target under a uniform permutation."""
    matrix = np.zeros((len(source_sizes), len(target_sizes)), np.int64)
    remaining_capacity = target_sizes.copy()
    for source, size in enumerate(source_sizes):
        matrix[source] = _sample_hypergeometric(remaining_capacity, size, rng)
        remaining_capacity -= matrix[source]
    return matrix


def _sample_hypergeometric(
    group_sizes: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per group.

    NumPy's sampler is limited to a billion items. This one runs a Bernoulli trial for every item,
    then repeats on the selected or unselected items until the total matches. All items are treated
    alike, so the sample is uniform, and each pass reduces the error to about its square root.
    """
    counts = np.zeros_like(group_sizes)
    while residual := sample_size - counts.sum():
        pool = group_sizes - counts if residual > 0 else counts
        counts += np.sign(residual) * rng.binomial(pool, abs(residual) / pool.sum())
    return counts


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _permute(df: DataFrame, partition_col: str, seed: str) -> DataFrame:
    """Add a 0-based ``rank`` that orders the rows randomly within each partition."""
    window = Window.partitionBy(partition_col).orderBy(
        ticket(seed, "content"), "content"
    )
    return df.withColumn("rank", row_number().over(window).cast("long") - 1)


def _hash_row(df: DataFrame) -> Column:
    """Return a 128-bit hash of the whole row, with null flags because Spark's hash skips nulls.

    Spark cannot hash maps, so fields that contain one are cast to string.
    """
    values = []
    for field in df.schema["row"].dataType:
        value = col("row")[field.name]
        values.append(value.cast("string") if "map<" in field.simpleString() else value)
        values.append(value.isNull())
    return struct(*(xxhash64(lit(salt), *values) for salt in range(2)))


def _choose_targets(ranked: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Assign targets by binary search for each rank in its source's cumulative row counts."""
    cum_counts = _array_to_dataframe(
        ranked.sparkSession, matrix.cumsum(1), "source", "totals"
    )
    df = ranked.join(broadcast(cum_counts), "source").withColumn("target", lit(0))
    for bit in reversed(range((matrix.shape[1] - 1).bit_length())):
        candidate = col("target") + (1 << bit)
        should_advance = get("totals", candidate - 1) <= col("rank")
        df = df.withColumn(
            "target", when(should_advance, candidate).otherwise(col("target"))
        )
    return df.select("row", "content", "target")


def _array_to_dataframe(
    spark: SparkSession, values: np.ndarray, index_col: str, value_col: str
) -> DataFrame:
    """Embed an array as a literal in the query plan and explode its first axis into rows."""
    schema = "array<" * values.ndim + "long" + ">" * values.ndim
    literal = from_json(lit(json.dumps(values.tolist(), separators=(",", ":"))), schema)
    return spark.range(1, numPartitions=1).select(
        posexplode(literal).alias(index_col, value_col)
    )
