"""Find maximal runs of consecutive equal values (gaps and islands) in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from thermocline.operators.folds import (
    Aggregators,
    Max,
    Sum,
    merge_partials,
    aggregate_rows,
)
from thermocline.operators.slicing import SLICE_COLUMN, Slicing

NO_LIMIT = 2**63 - 1


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    tracks: Mapping[str, Column],
    *,
    max_gap: int = NO_LIMIT,
    singles: bool = True,
    folds: Aggregators | None = None,
) -> DataFrame:
    """Return one row per run in each of the ``tracks``, which are named expressions of one type.

    A run ends where its value changes or the next position is more than ``max_gap`` away. Null
    values belong to no run, and single-row runs are excluded unless ``singles`` is set. Positions
    must be distinct within a group.

    The result has the keys, ``track``, ``value``, the ``first`` and ``last`` position, the ``next``
    position after the run (null at the end of the group), ``length`` and the aggregates given in
    ``folds``.
    """
    slicing = Slicing.plan(df, keys, position)
    folds = {"last": Max(col(position)), "length": Sum(lit(1)), **(folds or {})}

    flagged = _flag_run_continuations(slicing.assign(df), slicing, tracks, max_gap)
    in_run = col("value").isNotNull() if singles else col("_joins") | col("_is_joined")
    track_window = Window.partitionBy(*slicing.columns, "track").orderBy(position)
    partial_runs = (
        flagged.where(in_run | col("_opens") | col("next").isNull())
        .withColumn(
            "first", F.max(when(~col("_joins"), col(position))).over(track_window)
        )
        .groupBy(*slicing.columns, "track", "value", "first")
        .agg(
            max_by("next", position).alias("next"),
            bool_or("_opens").alias("_opens"),
            *aggregate_rows(folds),
        )
    )
    runs = (
        _merge_runs_across_slices(partial_runs, keys, max_gap, folds)
        if slicing.is_cut
        else partial_runs.drop("_opens")
    )
    return runs.where(
        col("value").isNotNull() & (col("length") > (0 if singles else 1))
    )


def _flag_run_continuations(
    sliced_df: DataFrame, slicing: Slicing, tracks: Mapping[str, Column], max_gap: int
) -> DataFrame:
    """Return one row per input row and track, flagging whether its neighbours share its run."""
    slice_window = Window.partitionBy(*slicing.columns).orderBy(slicing.position)
    pos = col(slicing.position)
    prev_pos = lag(pos).over(slice_window)
    next_pos = lead(pos).over(slice_window)
    track_flags = (
        struct(
            lit(track).alias("track"),
            value.alias("value"),
            _is_same_run(
                value, lag(value).over(slice_window), pos - prev_pos, max_gap
            ).alias("_joins"),
            _is_same_run(
                value, lead(value).over(slice_window), next_pos - pos, max_gap
            ).alias("_is_joined"),
        )
        for track, value in tracks.items()
    )
    new_columns = {
        "_opens": prev_pos.isNull(),
        "next": next_pos,
        "_links": array(*track_flags),
    }
    return (
        sliced_df.withColumns(new_columns).select("*", inline("_links")).drop("_links")
    )


def _merge_runs_across_slices(
    partial_runs: DataFrame, keys: Sequence[str], max_gap: int, folds: Aggregators
) -> DataFrame:
    """Merge runs that span slices. Interior runs stay partitioned by their own slice."""
    is_interior = ~col("_opens") & col("next").isNotNull()
    window = Window.partitionBy(*keys, "track", "_lane").orderBy("first")
    gap = col("first") - lag("last").over(window)
    continues_run = col("_opens") & _is_same_run(
        col("value"), lag("value").over(window), gap, max_gap
    )
    return (
        partial_runs.withColumn("_lane", when(is_interior, col(SLICE_COLUMN)))
        .withColumn("_start", when(~continues_run, col("first")))
        .withColumn("next", coalesce("next", lead("first").over(window)))
        .withColumn("first", F.max("_start").over(window))
        .groupBy(*keys, "track", "_lane", "value", "first")
        .agg(max_by("next", "last").alias("next"), *merge_partials(folds))
        .drop("_lane")
    )


def _is_same_run(value: Column, other: Column, gap: Column, max_gap: int) -> Column:
    return coalesce((value == other) & (gap <= max_gap), lit(False))
