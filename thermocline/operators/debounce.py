"""Debounce events: emit one only after a cooldown since the previously emitted event."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from thermocline.operators.arrays import split_arrays
from thermocline.operators.folds import Max, Min
from thermocline.operators.ordered import with_running_aggregates
from thermocline.operators.skew import split_by_size
from thermocline.session import materialize


def debounce(
    events: DataFrame, keys: Sequence[str], position: str, value_col: str, cooldown: int
) -> DataFrame:
    """Return the leading event of each burst, with the burst's ``size`` and ``peak`` value.

    A group's first event is a leader, as is the first event at least ``cooldown`` after the
    previous leader. Positions must be distinct integers. The rule is sequential: small groups are
    scanned in memory, and large ones are resolved across the cluster by pointer jumping.
    """
    events = events.select(
        *keys, col(position).alias("at"), col(value_col).alias("value")
    )
    small_df, large_df = split_by_size(events, keys)
    leaders = _debounce_arrays(small_df, list(keys), cooldown)
    if large_df is not None:
        leaders = leaders.unionByName(
            _debounce_by_pointer_jumping(materialize(large_df), list(keys), cooldown)
        )
    return leaders.withColumnsRenamed({"at": position, "value": value_col})


def _debounce_arrays(events: DataFrame, keys: list[str], cooldown: int) -> DataFrame:
    def find_burst_boundaries(sorted_positions: np.ndarray) -> list[int]:
        """Return the start index of each burst, followed by the number of events."""
        successors = np.searchsorted(sorted_positions, sorted_positions + cooldown)
        boundaries = [0]
        while boundaries[-1] < len(sorted_positions):
            boundaries.append(int(successors[boundaries[-1]]))
        return boundaries

    return (
        events.groupBy(*keys)
        .agg(sort_array(collect_list(struct("at", "value"))).alias("events"))
        .transform(split_arrays, "events", "at", find_burst_boundaries, "burst")
        .select(
            *keys,
            get("burst.at", 0).alias("at"),
            get("burst.value", 0).alias("value"),
            size("burst").cast("long").alias("size"),
            array_max("burst.value").alias("peak"),
        )
    )


def _debounce_by_pointer_jumping(
    events: DataFrame, keys: list[str], cooldown: int
) -> DataFrame:
    leaders = _find_reachable(
        _find_successors(events, keys, cooldown), _first_positions(events, keys), keys
    )
    flagged = events.join(leaders.withColumn("own", col("at")), [*keys, "at"], "left")
    previous_leader = {"earlier": Max(col("own"))}
    return (
        with_running_aggregates(
            flagged, keys, "at", before=previous_leader, sized_like=events
        )
        .groupBy(*keys, coalesce("own", "earlier").alias("leader"))
        .agg(
            min_by("value", "at").alias("value"),
            count("*").alias("size"),
            F.max("value").alias("peak"),
        )
        .withColumnRenamed("leader", "at")
    )


def _first_positions(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys).agg(F.min("at").alias("at"))


def _find_successors(events: DataFrame, keys: list[str], cooldown: int) -> DataFrame:
    """For each event, find the position ``to`` of the first event at least ``cooldown`` later."""
    pos, is_probe = col("at"), col("is_probe")
    # A probe row sorts just before the position at which its event's cooldown expires.
    probed = events.select(*keys, "at", explode(lit([False, True])).alias("is_probe"))
    probed = probed.withColumn(
        "order", when(is_probe, 2 * (pos + cooldown) - 1).otherwise(2 * pos)
    )
    matched = with_running_aggregates(
        probed, keys, "order", after={"to": Min(pos).where(~is_probe)}
    )
    return matched.where(is_probe & col("to").isNotNull()).select(*keys, "at", "to")


def _find_reachable(
    edges: DataFrame, start_nodes: DataFrame, keys: list[str]
) -> DataFrame:
    """Return all positions reachable from ``start_nodes``. Each pass doubles the jump length."""
    node_keys = [*keys, "at"]

    def get_targets(df: DataFrame) -> DataFrame:
        return df.select(*keys, col("to").alias("at"))

    edges = materialize(edges)
    reached = materialize(start_nodes)
    while not edges.isEmpty():
        reached = materialize(
            reached.unionByName(get_targets(edges.join(reached, node_keys, "semi")))
        )
        # Prune unreached events with no incoming edge, which also reduces skew on the join key.
        pruned = edges.join(
            get_targets(edges).unionByName(reached).distinct(), node_keys, "semi"
        )
        next_hops = edges.select(
            *keys, col("at").alias("to"), col("to").alias("further")
        )
        doubled = pruned.join(next_hops, [*keys, "to"]).select(
            *node_keys, col("further").alias("to")
        )
        edges = materialize(doubled)
    return reached
