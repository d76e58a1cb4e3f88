"""Point-in-time machine features as of the end of each hour, for predictive models."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lead,
    max_by,
    row_number,
    when,
    zeroifnull,
)

from thermocline.functions.readings import finite_or_null, has_status, is_error, is_hot
from thermocline.functions.statistics import clamp
from thermocline.functions.times import HOUR, elapsed_micros, shift, utc_hour
from thermocline.operators.rows import with_epoch_micros
from thermocline.schema import MEASURES

# Valid range for each measure; sensor fault values and corrupt readings fall outside it.
_PLAUSIBLE_RANGES = dict(
    zip(MEASURES, [(0.0, 500.0), (0.0, 50.0), (0.0, 50.0)], strict=True)
)

# A deviation of this many degrees from the baseline indicates a fault rather than normal load.
MAX_DRIFT_DEGREES = 20.0

# Hours with at least this fraction of hot readings are excluded from the baseline.
_HIGH_ERROR_RATE = 0.1


def null_if_implausible(measure: str) -> Column:
    return when(col(measure).between(*_PLAUSIBLE_RANGES[measure]), col(measure))


def machine_hours(silver: DataFrame) -> DataFrame:
    """Aggregate readings to one row per machine and hour, with no leakage from later readings.

    For each measure, ``mean_`` and ``last_`` hold the hour's mean and last plausible value, and
    ``usual_`` holds the machine's baseline: the running mean of hours when it was not overheating.
    """

    def last_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), col("micros")))

    error_flag = is_error().cast("double")
    warning_flag = has_status("WARN").cast("double")
    hours = (
        with_epoch_micros(silver)
        .groupBy("machine_id", utc_hour().alias("hour"))
        .agg(
            count("*").alias("readings"),
            F.max("timestamp").alias("last_seen"),
            avg(finite_or_null("temperature_celsius")).alias("actual_temp"),
            avg(error_flag).alias("error_share"),
            avg(warning_flag).alias("warning_share"),
            avg(is_hot().cast("double")).alias("hot_share"),
            last_non_null(error_flag).alias("ends_in_error"),
            last_non_null(warning_flag).alias("ends_in_warning"),
            *(
                avg(null_if_implausible(name)).alias(f"mean_{name}")
                for name in MEASURES
            ),
            *(
                last_non_null(null_if_implausible(name)).alias(f"last_{name}")
                for name in MEASURES
            ),
        )
    )
    is_baseline_hour = col("hot_share") < _HIGH_ERROR_RATE
    baselines = {
        name: avg(when(is_baseline_hour, col(f"mean_{name}"))) for name in MEASURES
    }
    return hours.withColumns(
        {
            **{
                f"usual_{name}": baseline.over(by_hour())
                for name, baseline in baselines.items()
            },
            "usual_error_share": avg("error_share").over(by_hour()),
            "running_hours": row_number().over(by_hour()),
        }
    )


def by_hour() -> WindowSpec:
    """Return a per-machine window ordered by hour. Its size is independent of the sampling rate."""
    return Window.partitionBy("machine_id").orderBy("hour")


def next_hour_value(value: Column | str) -> Column:
    """Return ``value`` from the machine's next row if that is the next clock hour, else null."""
    is_adjacent = elapsed_micros("hour", lead("hour").over(by_hour())) == HOUR
    return when(is_adjacent, lead(value).over(by_hour()))


def is_label_known_by(cutoff: datetime) -> Column:
    """Check that both the feature hour and the following label hour end by the cutoff."""
    return shift("hour", 2 * HOUR) <= cutoff


def symptom_features(statistic: str) -> dict[str, Column]:
    """Return deviations of the hour's "mean" or "last" values from the baselines; 0 where missing.

    Normal drift and surges beyond it are separate terms, which allows a piecewise linear fit.
    Pressure is a proxy for load, so a model can control for load-related heat and vibration.
    """
    temp_delta, vibration_delta, load_delta = (
        zeroifnull(col(f"{statistic}_{name}") - col(f"usual_{name}"))
        for name in MEASURES
    )
    return {
        f"{statistic}_temperature_drift": clamp(
            temp_delta, -MAX_DRIFT_DEGREES, MAX_DRIFT_DEGREES
        ),
        f"{statistic}_temperature_surge": clamp(
            temp_delta - MAX_DRIFT_DEGREES, 0.0, 130.0
        ),
        f"{statistic}_vibration_drift": clamp(vibration_delta, -1.0, 1.0),
        f"{statistic}_vibration_surge": clamp(vibration_delta - 1.0, 0.0, 3.0),
        f"{statistic}_load": clamp(load_delta, -2.0, 2.0),
    }
