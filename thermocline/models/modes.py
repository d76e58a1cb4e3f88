"""Fleet operating modes, found by k-means clustering of standardised hourly means.

MLlib's k-means uses random initial centroids, which depend on partitioning and are often outliers.
Initialising from equal-frequency temperature bands makes the modes deterministic, and the fit never
worse than those bands.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    percentile,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from thermocline.functions.readings import finite_or_null
from thermocline.functions.statistics import clamp, has_multiple_values
from thermocline.functions.times import utc_hour
from thermocline.operators.rows import require
from thermocline.schema import GOLD_KEY, MEASURES
from thermocline.session import materialize

# Training stops when another iteration would reassign at most this fraction of the points.
_CONVERGENCE_TOLERANCE = 0.005
_MAX_ITERATIONS = 300

# Squared distances below this are floating-point error from averaging.
_SQUARED_DISTANCE_EPSILON = 1e-20

Point = list[float]


@dataclass(frozen=True)
class OperatingModeModel:
    """Scaling parameters per measure, and two centroids per mode in standardised units.

    An hour is assigned to the nearest of the ``anchors``; ``centres`` are the resulting cluster
    means. The two differ only by the final, small k-means update.
    """

    means: Point
    scales: Point
    anchors: Sequence[Point] = ()
    centres: Sequence[Point] = ()

    def standardise(self, hourly: DataFrame) -> DataFrame:
        scaling = zip(MEASURES, self.means, self.scales)
        return hourly.withColumns(
            {m: (col(m) - mean) * scale for m, mean, scale in scaling}
        )

    def label(self, hourly: DataFrame) -> DataFrame:
        """Return each hour's ``mode_id`` and its ``distance`` from that mode's centroid."""
        squared_distances = array(*map(_squared_distance, self.centres)).cast(
            "array<double>"
        )
        distance = sqrt(get(squared_distances, col("mode_id") - 1))
        labelled = self.standardise(hourly).withColumn(
            "mode_id", _nearest_centroid(self.anchors)
        )
        return labelled.select(*GOLD_KEY, "mode_id", distance.alias("distance"))


def build_hourly_points(silver: DataFrame) -> DataFrame:
    """Average finite measures per machine-hour, keep hours with all three, and cache for reuse."""
    grouped = require(silver, "timestamp").groupBy(
        "machine_id", utc_hour().alias("hour")
    )
    means = grouped.agg(*(avg(finite_or_null(name)).alias(name) for name in MEASURES))
    return materialize(require(means, *MEASURES))


def fit_operating_modes(hourly: DataFrame, k: int = 3) -> OperatingModeModel:
    """Fit ``k`` modes ordered by temperature, or fewer if there are too few distinct points."""
    inverse_stddevs = (
        when(has_multiple_values(m), try_divide(lit(1), stddev_pop(m)))
        for m in MEASURES
    )
    means, scales = hourly.agg(
        array(*(zeroifnull(avg(name)) for name in MEASURES)),
        array(*map(zeroifnull, inverse_stddevs)),
    ).first()
    model = OperatingModeModel(means, scales)
    points = model.standardise(hourly).select(*MEASURES).persist()
    try:
        assignment_centroids, centroids = _run_kmeans(points, k)
    finally:
        points.unpersist()
    order = sorted(range(len(centroids)), key=centroids.__getitem__)
    return replace(
        model,
        anchors=[assignment_centroids[i] for i in order],
        centres=[centroids[i] for i in order],
    )


def _run_kmeans(points: DataFrame, k: int) -> tuple[list[Point], list[Point]]:
    """Run Lloyd's algorithm with one aggregation per iteration."""
    previous_centroids = []
    centroids = _update_centroids(points, _temperature_band(points, k), lit(0))[0]
    for _ in range(_MAX_ITERATIONS):
        candidates = _seed_missing_centroids(points, centroids, k)
        new_centroids, reassigned_fraction = _update_centroids(
            points, _nearest_centroid(candidates), _nearest_centroid(previous_centroids)
        )
        if reassigned_fraction <= _CONVERGENCE_TOLERANCE and len(
            previous_centroids
        ) == len(centroids) == len(candidates):
            return previous_centroids, centroids
        previous_centroids = candidates
        centroids = new_centroids
    raise RuntimeError(f"The modes did not settle in {_MAX_ITERATIONS} steps")


def _update_centroids(
    points: DataFrame, mode: Column, previous_mode: Column
) -> tuple[list[Point], float]:
    """Return the centroid of each non-empty cluster and the fraction of points reassigned."""
    clusters = (
        points.withColumn("mode", mode)
        .groupBy("mode")
        .agg(
            array(*map(avg, MEASURES)).alias("centre"),
            count("*").alias("size"),
            count_if(~col("mode").eqNullSafe(previous_mode)).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in clusters) / max(
        sum(row.size for row in clusters), 1
    )
    return [row.centre for row in sorted(clusters)], reassigned_fraction


def _temperature_band(points: DataFrame, k: int) -> Column:
    # Rounding leaves a few thousand distinct values, which makes the exact percentile cheap.
    temperature = F.round(clamp(col("temperature_celsius"), -4.0, 4.0), 3)
    quantiles = lit([band / k for band in range(k)])
    (boundaries,) = points.agg(percentile(temperature, quantiles)).first()
    return sum(
        ((temperature > boundary).cast("int") for boundary in (boundaries or [])[1:]),
        lit(1),
    )


def _seed_missing_centroids(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Seed each missing centroid at the point farthest from its nearest existing centroid."""
    while 0 < len(centroids) < k:
        min_squared_distance = array_min(array(*map(_squared_distance, centroids)))
        ((squared_distance, *farthest),) = points.agg(
            F.max(array(min_squared_distance, *MEASURES))
        ).first()
        if squared_distance < _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, farthest]
    return centroids


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    squared_distances = array(*map(_squared_distance, centroids)).cast("array<double>")
    return array_position(squared_distances, array_min(squared_distances)).cast("int")


def _squared_distance(centre: Point) -> Column:
    deltas = (col(name) - value for name, value in zip(MEASURES, centre, strict=True))
    return reduce(add, (delta * delta for delta in deltas))
