"""Small per-machine models, solved in closed form from aggregated moments.

Moments are partially aggregated before the shuffle, so fitting takes one pass regardless of skew.
"""

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from thermocline.functions.readings import has_plausible_timestamp, is_finite, is_hot
from thermocline.functions.statistics import correlation
from thermocline.functions.times import DAY
from thermocline.operators.rows import require, with_epoch_micros
from thermocline.operators.skew import skew_aware_join
from thermocline.plans.silver import parse_rows_with_machine_id, survivors
from thermocline.schema import KEY, MEASURES
from thermocline.session import materialize

MIN_TRAINING_ROWS = 30

# The chi-squared critical value for three degrees of freedom at p = 0.001.
ANOMALY_THRESHOLD = 16.27

_MIN_DETERMINANT = 1e-6
_MAX_COLLINEARITY = 0.9999


def fit_wear_trends(silver: DataFrame, days_ahead: float = 7.0) -> DataFrame:
    """Fit and extrapolate a least-squares vibration trend per machine with a day or more of data."""
    vibration = col("vibration_ms2")
    days = col("micros") / DAY
    slope = try_divide(covar_pop(vibration, days), var_pop(days))
    horizon = F.max(days) + days_ahead - avg(days)
    return (
        with_epoch_micros(
            silver.where(has_plausible_timestamp() & _is_plausible("vibration_ms2"))
        )
        .groupBy("machine_id")
        .agg(
            count("*").alias("reading_count"),
            slope.alias("slope_per_day"),
            (avg(vibration) + slope * horizon).alias("projected_vibration"),
            (correlation(vibration, days) ** 2).alias("r_squared"),
            (F.max("micros") - F.min("micros")).alias("span"),
        )
        .where((col("reading_count") >= MIN_TRAINING_ROWS) & (col("span") >= DAY))
        .drop("span")
    )


def fit_temperature_models(silver: DataFrame) -> DataFrame:
    """Fit a linear regression of temperature on vibration and pressure for each machine.

    Fault values and overheating readings are excluded from training. Coefficients are null for a
    machine with too few rows or nearly collinear predictors.
    """
    y, x1, x2 = map(col, MEASURES)
    collinearity = correlation(x1, x2) ** 2
    is_solvable = (count("*") >= MIN_TRAINING_ROWS) & (collinearity < _MAX_COLLINEARITY)
    var_x1 = var_pop(x1)
    var_x2 = var_pop(x2)
    cov_x1_x2 = covar_pop(x1, x2)
    cov_x1_y = covar_pop(x1, y)
    cov_x2_y = covar_pop(x2, y)
    determinant = when(is_solvable, var_x1 * var_x2 - cov_x1_x2 * cov_x1_x2)
    b1 = try_divide(cov_x1_y * var_x2 - cov_x2_y * cov_x1_x2, determinant)
    b2 = try_divide(cov_x2_y * var_x1 - cov_x1_y * cov_x1_x2, determinant)
    return (
        silver.where(_is_plausible(*MEASURES) & ~is_hot())
        .groupBy("machine_id")
        .agg(
            count("*").alias("training_rows"),
            (avg(y) - b1 * avg(x1) - b2 * avg(x2)).alias("intercept"),
            b1.alias("per_vibration"),
            b2.alias("per_pressure"),
        )
    )


def impute_temperatures(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Estimate temperatures for the bronze readings that cleaning drops for a null temperature."""
    readings = survivors(require(parse_rows_with_machine_id(bronze), "timestamp"))
    missing_temperature = readings.where(col("temperature_celsius").isNull())
    estimate = (
        col("intercept")
        + col("per_vibration") * col("vibration_ms2")
        + col("per_pressure") * col("pressure_bar")
    )
    return skew_aware_join(
        missing_temperature,
        materialize(fit_temperature_models(silver)),
        ["machine_id"],
        "left",
    ).select(
        *KEY,
        zeroifnull("training_rows").alias("training_rows"),
        when(_is_plausible("vibration_ms2", "pressure_bar"), estimate).alias(
            "estimated_temp"
        ),
    )


def find_multivariate_outliers(
    silver: DataFrame, min_score: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return readings whose per-machine squared Mahalanobis distance exceeds ``min_score``."""
    t, v, p = MEASURES
    readings = silver.where(is_finite(t) & is_finite(v) & is_finite(p)).select(
        *KEY, *MEASURES
    )
    tv, tp, vp = col("tv"), col("tp"), col("vp")
    pairs = zip(("tv", "tp", "vp"), combinations(map(col, MEASURES), 2), strict=True)
    machine_stats = (
        readings.groupBy("machine_id")
        .agg(
            count("*").alias("rows"),
            *(avg(name).alias(f"mean_{name}") for name in MEASURES),
            *(stddev_samp(name).alias(f"sd_{name}") for name in MEASURES),
            *(correlation(x, y).alias(name) for name, (x, y) in pairs),
        )
        .withColumn("determinant", 1 + 2 * tv * tp * vp - tv * tv - tp * tp - vp * vp)
        .where(
            (col("rows") >= MIN_TRAINING_ROWS)
            & (col("determinant") >= _MIN_DETERMINANT)
        )
    )

    # The inverse of the correlation matrix is its adjugate divided by its determinant.
    zt, zv, zp = (try_divide(col(m) - col(f"mean_{m}"), f"sd_{m}") for m in MEASURES)
    diagonal_terms = (
        zt * zt * (1 - vp * vp) + zv * zv * (1 - tp * tp) + zp * zp * (1 - tv * tv)
    )
    cross_terms = (
        zt * zv * (tp * vp - tv) + zt * zp * (tv * vp - tp) + zv * zp * (tv * tp - vp)
    )
    score = (diagonal_terms + 2 * cross_terms) / col("determinant")
    joined = skew_aware_join(readings, materialize(machine_stats), ["machine_id"])
    return joined.select(*KEY, *MEASURES, score.alias("score")).where(
        col("score") > min_score
    )


def _is_plausible(*measures: str) -> Column:
    """Check that measures are finite and non-negative, which also excludes sensor fault values."""
    return reduce(and_, (is_finite(name) & (col(name) >= 0) for name in measures))
