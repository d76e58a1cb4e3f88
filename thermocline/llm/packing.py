"""Bin-pack pieces into fixed-capacity sequences and compute a lower bound on the sequence count.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
partition whose sequence count meets its lower bound is optimal and is finalised. In the other
partitions, partially filled sequences are reshuffled and repacked; a new packing is kept only if
it is no worse.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from thermocline.llm import ragged
from thermocline.llm.bins import best_fit_decreasing, lower_bound
from thermocline.operators.rows import named
from thermocline.session import materialize

_LAYOUT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, open boolean, saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """``pieces`` with their assignments. Any packing needs at least ``lower_bound`` sequences."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


def pack(
    pieces: DataFrame,
    capacity: int,
    partition_size: int = 50_000,
    max_reshuffles: int = 3,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Raises ``ValueError`` if any ``length`` is null or outside the range 1 to ``capacity``.
    A full-length piece gets its own sequence and is never shuffled. The others are packed by length
    only, and their columns are joined back at the end. Duplicate rows are separate pieces.
    Reshuffling stops early once a round fails to reduce the sequence count.
    """
    data_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    source_df = materialize(pieces.select(struct(*map(named, data_cols)).alias("row")))
    source_df = source_df.withColumn("item", monotonically_increasing_id())
    items_df = source_df.select("item", col("row.length").cast("long").alias("length"))
    counts = _count_by_length(items_df, capacity)

    layout_cols = {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    full_df = source_df.where(col("row.length") == capacity).withColumns(layout_cols)
    pending_df = items_df.where(col("length") < capacity).withColumns(layout_cols)
    final_dfs = []
    num_pending = int(counts[:-1].sum())
    num_sequences = int(counts.sum())
    for iteration in range(max_reshuffles + 1):
        num_partitions = max(math.ceil(num_pending / partition_size), 1)
        packed_df = materialize(
            _repack(pending_df, capacity, num_partitions, iteration)
        )
        num_pending, num_saved = packed_df.agg(count_if("open"), F.sum("saved")).first()
        num_sequences -= num_saved or 0
        final_dfs.append(packed_df.where(~col("open")))
        pending_df = packed_df.where("open")
        if not num_pending or not num_saved:
            break

    layout_df = reduce(DataFrame.union, final_dfs, pending_df).select(
        "item", *layout_cols
    )
    short_df = source_df.where(col("row.length") < capacity).join(layout_df, "item")
    result_df = full_df.unionByName(short_df).select("row.*", *layout_cols)
    return PackingResult(result_df, num_sequences, lower_bound(counts))


def sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids`` and ``segments``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    grouped_df = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("segments"),
    )


def _count_by_length(items_df: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in items_df.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length from 1 to {capacity}")
    return counts


def _repack(
    layout_df: DataFrame, capacity: int, num_partitions: int, seed: int
) -> DataFrame:
    """Reshuffle and repack. Sequences move intact so a partition can keep its input packing."""

    def repack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        items = ragged.to_numpy(partition["item"])
        lengths = ragged.to_numpy(partition["length"])
        input_bins = np.unique(
            ragged.to_numpy(partition["sequence_id"]), return_inverse=True
        )[1]
        bins = min(best_fit_decreasing(lengths, capacity), input_bins, key=np.max)
        is_optimal = bins.max() + 1 == lower_bound(
            np.bincount(lengths, minlength=capacity + 1)
        )

        order = np.lexsort((-lengths, bins))
        items = items[order]
        lengths = lengths[order]
        bins = bins[order]
        bin_offsets = ragged.find_run_offsets(bins)
        cum_lengths = ragged.counts_to_offsets(lengths)
        num_saved = np.zeros(len(items), np.int64)
        num_saved[0] = input_bins.max() - bins.max()
        return pa.table(
            {
                "item": items,
                "length": lengths,
                "sequence_id": items[bin_offsets[bins]],
                "offset": cum_lengths[:-1] - cum_lengths[bin_offsets[bins]],
                "open": (np.diff(cum_lengths[bin_offsets]) < capacity)[bins]
                & (not is_optimal),
                "saved": num_saved,
            }
        )

    partition_id = pmod(xxhash64(lit(seed), "sequence_id"), lit(num_partitions))
    keyed_df = layout_df.select(
        partition_id.alias("partition"), "item", "length", "sequence_id"
    )
    return keyed_df.groupBy("partition").applyInArrow(repack_partition, _LAYOUT_SCHEMA)
