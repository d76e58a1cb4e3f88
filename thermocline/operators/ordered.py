"""Window functions over ordered groups of any size.

Each operator shuffles the rows once and runs a regular window within every slice (see
``slicing``). Cross-slice state is aggregated to one row per slice and broadcast. Groups are
defined by ``keys`` and ordered by the numeric column ``position``; neither may be null, and the
order of rows with equal positions is undefined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    struct,
)

from thermocline.functions.times import round_down
from thermocline.operators.folds import Aggregators, aggregate_rows
from thermocline.operators.rows import evaluate_once
from thermocline.operators.slicing import SLICE_COLUMN, Slicing


def with_neighbours(
    df: DataFrame, keys: Sequence[str], position: str, *columns: str
) -> DataFrame:
    """Add ``previous`` and ``next``: the adjacent rows' position and ``columns``, or null."""
    slicing = Slicing.plan(df, keys, position)
    payload = struct(position, *columns)
    slice_window = Window.partitionBy(*slicing.columns).orderBy(position)
    result = slicing.assign(df).withColumns(
        {
            "previous": lag(payload).over(slice_window),
            "next": lead(payload).over(slice_window),
        }
    )
    if not slicing.is_cut:
        return result

    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    cross_slice_df = (
        slicing.cut_groups(df)
        .groupBy(*slicing.columns)
        .agg(
            lag(F.max(payload)).over(group_window).alias("_previous"),
            lead(F.min(payload)).over(group_window).alias("_next"),
        )
    )
    return (
        result.join(broadcast(cross_slice_df), slicing.columns, "left")
        .withColumns(
            {name: coalesce(name, f"_{name}") for name in ("previous", "next")}
        )
        .drop(SLICE_COLUMN, "_previous", "_next")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    *,
    before: Aggregators | None = None,
    after: Aggregators | None = None,
    overall: Aggregators | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add aggregates over the strictly preceding, strictly following, or all rows of each group.

    If ``df`` is expensive to compute, pass a cheaper DataFrame as ``sized_like`` to plan slices on.
    """
    slicing = Slicing.plan(df if sized_like is None else sized_like, keys, position)
    specs = [
        (name, agg, frame)
        for aggregators, frame in (
            (before, _before),
            (after, _following_window),
            (overall, _unbounded_window),
        )
        for name, agg in (aggregators or {}).items()
    ]
    result = slicing.assign(df).withColumns(
        {
            name: agg.of_rows(frame(slicing.columns, position))
            for name, agg, frame in specs
        }
    )
    if not slicing.is_cut:
        return result

    cross_slice_aggs = (
        agg.of_pieces(col(name), frame(keys, SLICE_COLUMN)).alias(name)
        for name, agg, frame in specs
    )
    cross_slice_df = (
        slicing.cut_groups(df)
        .groupBy(*slicing.columns)
        .agg(*aggregate_rows({name: agg for name, agg, _ in specs}))
        .select(*slicing.columns, struct(*cross_slice_aggs).alias("_across"))
    )
    merged = {
        name: agg.combine(col(name), col("_across")[name]) for name, agg, _ in specs
    }
    # An aggregate over all slices already includes the row's own slice.
    merged |= {name: coalesce(col("_across")[name], name) for name in overall or {}}
    joined = result.join(broadcast(cross_slice_df), slicing.columns, "left")
    return joined.withColumns(merged).drop(SLICE_COLUMN, "_across")


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    span: int,
    aggregators: Aggregators,
) -> DataFrame:
    """Add aggregates over each row's trailing range ``[position - span, position)``.

    Spark recomputes a sliding range frame for every row, which is quadratic for high-frequency
    data. With positions bucketed into periods of one span, the range is the head of the row's own
    period plus the tail of the previous one. Every row is therefore replicated into the next
    period, where two running aggregates cover both parts in linear time. Positions must be
    distinct integers.
    """
    pos, replica = col(position), col("_echo")
    replicated = df.withColumn("_echo", explode(lit([0, 1]))).withColumns(
        {
            "_period": round_down(pos, span) + replica.cast("long") * span,
            "_offset": 2 * pmod(pos, lit(span)) + replica,
        }
    )
    heads = {
        f"_head_{name}": agg.where(replica == 0) for name, agg in aggregators.items()
    }
    tails = {
        f"_tail_{name}": agg.where(replica == 1) for name, agg in aggregators.items()
    }
    partials = with_running_aggregates(
        replicated, [*keys, "_period"], "_offset", before=heads, after=tails
    )
    merged = (
        agg.combine(col(f"_tail_{name}"), col(f"_head_{name}")).alias(name)
        for name, agg in aggregators.items()
    )
    return partials.where(replica == 0).select(*df.columns, evaluate_once(*merged))


def _before(partition: Sequence[str], order: str) -> WindowSpec:
    window = Window.partitionBy(*partition).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _following_window(partition: Sequence[str], order: str) -> WindowSpec:
    # An unbounded following frame takes quadratic time, so reverse the sort order instead.
    window = Window.partitionBy(*partition).orderBy(desc(order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_window(partition: Sequence[str], order: str) -> WindowSpec:
    window = Window.partitionBy(*partition).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
