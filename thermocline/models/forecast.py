"""Forecast a machine's mean temperature one hour ahead with linear regression.

The target is the deviation from the machine's baseline, so a single model covers the fleet,
including machines not seen in training.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    lit,
    pmod,
    signum,
    sin,
    sqrt,
    unix_micros,
)

from thermocline.functions.statistics import clamp
from thermocline.functions.times import DAY, HOUR, shift
from thermocline.models.features import (
    next_hour_value,
    is_label_known_by,
    machine_hours,
    symptom_features,
)
from thermocline.models.linear import RIDGE_PENALTY, LinearModel, Terms
from thermocline.operators.rows import require
from thermocline.session import materialize

# Labels are clamped to this many degrees to limit the influence of corrupt readings on the fit.
_MAX_TEMPERATURE_CHANGE = 200.0


@dataclass(frozen=True)
class ForecastMetrics:
    examples: int
    root_mean_squared_error: float | None
    error_of_previous_hour: float | None


def examples(silver: DataFrame) -> DataFrame:
    """Return machine-hours with a mean temperature, adding the next hour's as ``next_temp`` if any."""
    hours = require(machine_hours(silver), "actual_temp")
    return materialize(hours.withColumn("next_temp", next_hour_value("actual_temp")))


def learn(hours: DataFrame, cutoff: datetime) -> LinearModel:
    """Train on readings before the cutoff. With no training data, the model predicts the baseline."""
    train_df = require(hours, "next_temp").where(is_label_known_by(cutoff))
    if train_df.isEmpty():
        return LinearModel(intercept=0.0)
    label = clamp(
        col("next_temp") - _baseline_temperature(),
        -_MAX_TEMPERATURE_CHANGE,
        _MAX_TEMPERATURE_CHANGE,
    )
    estimator = LinearRegression(regParam=RIDGE_PENALTY, solver="normal")
    return LinearModel.fit(estimator, train_df.withColumn("label", label), _terms())


def predict(hours: DataFrame, model: LinearModel) -> DataFrame:
    """Return the next-hour forecast for each row, along with that hour's ``actual_temp`` if known."""
    return hours.select(
        "machine_id",
        shift("hour", HOUR).alias("hour"),
        col("next_temp").alias("actual_temp"),
        col("actual_temp").alias("previous_temp"),
        (_baseline_temperature() + model.predict(_terms())).alias("forecast_temp"),
    )


def evaluate_forecast(forecasts: DataFrame) -> ForecastMetrics:
    """Compute the RMSE of the forecast and of a naive forecast that repeats the previous hour."""
    errors = (
        col(name) - col("actual_temp") for name in ("forecast_temp", "previous_temp")
    )
    rmse_cols = (sqrt(avg(error * error)) for error in errors)
    return ForecastMetrics(*forecasts.agg(count("actual_temp"), *rmse_cols).first())


def _baseline_temperature() -> Column:
    return coalesce(
        "usual_temperature_celsius", "mean_temperature_celsius", "actual_temp"
    )


def _terms() -> Terms:
    daily_phase = 2 * math.pi * pmod(unix_micros("hour"), lit(DAY)) / DAY
    last_features = symptom_features("last")
    return {
        "daily_sine": sin(daily_phase),
        "daily_cosine": cos(daily_phase),
        "ends_in_error": col("ends_in_error"),
        # Unlike an isolated spike, real overheating is accompanied by vibration and persists.
        "ends_overheating": last_features["last_temperature_surge"]
        * signum(last_features["last_vibration_surge"]),
        **symptom_features("mean"),
        **last_features,
    }
