"""Test the generic operators against plain Python, using skewed data with one hot key."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from tests.conftest import configured
from thermocline import settings
from thermocline.operators.components import connected_components
from thermocline.operators.debounce import debounce
from thermocline.operators.folds import Max, Min, Moments, Sum
from thermocline.operators.ordered import (
    with_neighbours,
    with_running_aggregates,
    with_trailing_aggregates,
)
from thermocline.operators.percentiles import compute_medians
from thermocline.operators.rows import deduplicate_by_key, require
from thermocline.operators.runs import find_runs
from thermocline.operators.skew import skew_aware_join, split_by_size
from thermocline.operators.slicing import Slicing
from thermocline.session import create_local_df

pytestmark = pytest.mark.usefixtures("strained")


@pytest.fixture(scope="module")
def groups() -> dict[str, list[tuple[int, float]]]:
    rng = random.Random(1)
    return {
        key: [(at, float(at // 90 % 3 * rng.choice([1] * 9 + [2]))) for at in positions]
        for key, size in {"huge": 500, "medium": 40, "single": 1}.items()
        for positions in [sorted(rng.sample(range(-300, 700), size))]
    }


@pytest.fixture
def rows(spark, groups):
    records = [(key, *point) for key, points in groups.items() for point in points]
    return create_local_df(spark, records, "key string, at long, x double").repartition(
        5
    )


def test_slices_are_balanced_for_bursty_data(spark):
    at = when(col("id") % 100 == 0, col("id") * 10**9).otherwise(col("id"))
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    skewed_df = spark.range(90_000).select(key.alias("key"), at.alias("at"))
    with configured(spark, {settings.SLICE_ROWS.key: "1000"}):
        slicing = Slicing.plan(skewed_df, ["key"], "at")
    slice_sizes = slicing.assign(skewed_df).groupBy(*slicing.columns).count()
    assert slicing.cuts.select("key").collect() == [(-1,)]
    assert slice_sizes.agg(F.max("count")).first()[0] < 2000


def test_neighbours_span_slice_boundaries(rows, groups):
    result = with_neighbours(rows, ["key"], "at", "x").select(
        "key", "at", "previous", "next"
    )
    assert set(result.collect()) == {
        (key, point[0], previous, following)
        for key, points in groups.items()
        for previous, point, following in zip(
            [None, *points], points, [*points[1:], None]
        )
    }


def test_running_aggregates_cover_entire_group(rows, groups):
    x = col("x")
    result = with_running_aggregates(
        rows,
        ["key"],
        "at",
        before={"earlier": Sum(x), "peak": Max(x)},
        after={"floor": Min(x)},
        overall={"total": Sum(x)},
    )
    for row in result.collect():
        earlier = [x for at, x in groups[row.key] if at < row.at]
        later = [x for at, x in groups[row.key] if at > row.at]
        assert row.earlier == (sum(earlier) if earlier else None)
        assert (row.peak, row.floor) == (
            max(earlier, default=None),
            min(later, default=None),
        )
        assert row.total == sum(earlier) + row.x + sum(later)


def test_trailing_window_includes_lower_bound_and_excludes_current_row(rows, groups):
    result = with_trailing_aggregates(
        rows, ["key"], "at", 100, {"seen": Moments(col("x") + 1e6)}
    ).collect()
    assert len(result) == rows.count()
    for row in result:
        values = [x + 1e6 for at, x in groups[row.key] if row.at - 100 <= at < row.at]
        if values:
            n = len(values)
            expected = (n, statistics.mean(values), n * statistics.pvariance(values))
            assert tuple(row.seen) == pytest.approx(expected, abs=1e-6)
        else:
            assert row.seen is None


@pytest.mark.parametrize("singles", [True, False])
def test_runs_are_merged_across_slices(rows, groups, singles):
    expected = set()
    for key, points in groups.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        for run, next_start in zip(runs, [run[0][0] for run in runs[1:]] + [None]):
            if run[0][1] != 2 and (singles or len(run) > 1):
                expected.add(
                    (key, run[0][1], run[0][0], run[-1][0], next_start, len(run))
                )
    result = find_runs(
        rows, ["key"], "at", {"x": nullif("x", lit(2.0))}, singles=singles
    )
    result = result.select("key", "value", "first", "last", "next", "length").collect()
    assert len(result) == len(expected) and set(result) == expected


@pytest.mark.parametrize("quiet", [70, 5000])
def test_debounce_matches_sequential_reference(rows, groups, quiet):
    bursts = []
    for key, points in groups.items():
        for at, x in points:
            if not bursts or bursts[-1][0] != key or at >= bursts[-1][1] + quiet:
                bursts.append((key, at, []))
            bursts[-1][2].append(x)
    expected = [
        (key, at, values[0], len(values), max(values)) for key, at, values in bursts
    ]
    assert sorted(debounce(rows, ["key"], "at", "x", quiet).collect()) == sorted(
        expected
    )


def test_medians_are_exact_for_small_and_large_groups(rows, groups):
    expected = {
        key: statistics.median(at for at, _ in points) for key, points in groups.items()
    }
    assert dict(compute_medians(rows, ["key"], "at").collect()) == expected


def test_groups_are_split_by_exact_size(rows):
    small_df, large_df = split_by_size(rows, ["key"])
    assert dict(small_df.groupBy("key").count().collect()) == {
        "medium": 40,
        "single": 1,
    }
    assert dict(large_df.groupBy("key").count().collect()) == {"huge": 500}
    assert split_by_size(small_df, ["key"])[1] is None


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_regular_join_above_broadcast_limit(spark, rows, how):
    lookup_df = create_local_df(
        spark, [("huge", "h"), ("medium", "m" * 1000)], "key string, note string"
    )
    assert sorted(skew_aware_join(rows, lookup_df, ["key"], how).collect()) == sorted(
        rows.join(lookup_df, "key", how).collect()
    )


def test_connected_components_handle_long_randomly_ordered_chains(spark):
    nodes = random.Random(2).sample(range(200), 200)
    chain, star = nodes[:150], nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        (star[2], star[1]),
    ]
    result = connected_components(
        create_local_df(spark, edges * 2, "a long, b long"), "a", "b"
    )
    expected = [
        (node, min(component)) for component in (chain, star) for node in component
    ]
    assert sorted(result.collect()) == sorted(expected)


def test_deduplicate_keeps_entire_highest_ranked_row(spark):
    nan = float("nan")
    duplicates = [(None, None, "z"), (None, 1.0, None)]
    duplicates += [("k", nan, "a"), ("k", nan, "b"), ("k", 9.0, "z")]
    df = create_local_df(spark, duplicates, "key string, x double, `a.b``c` string")
    deduplicated_df = require(deduplicate_by_key(df, ["key"], ["x"]), "x")
    assert {key: note for key, _, note in deduplicated_df.collect()} == {
        None: None,
        "k": "b",
    }
