"""Train and apply the models on a dataset directory. Fleet models are saved to a scratch lake."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from thermocline.models import (
    baselines,
    change_points,
    error_risk,
    forecast,
    health,
    lifetime,
    modes,
    per_machine,
)
from thermocline.models.store import save_model
from thermocline.operators.rows import require
from thermocline.sources.datasets import load
from thermocline.sources.lake import Lake

TRAIN_UNTIL = datetime(2026, 3, 30, tzinfo=UTC)


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's normal operating range per measure."""
    return baselines.clip(load(spark, data_dir, "silver_readings"))


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's segments of stable temperature."""
    return change_points.find_stable_segments(load(spark, data_dir, "silver_readings"))


def vibration_wear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's vibration trend, projected a week ahead."""
    return per_machine.fit_wear_trends(load(spark, data_dir, "silver_readings"))


def temperature_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing temperatures for the readings dropped during cleaning."""
    return per_machine.impute_temperatures(
        load(spark, data_dir, "silver_readings"),
        load(spark, data_dir, "bronze_readings"),
    )


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that are multivariate outliers for their machine."""
    return per_machine.find_multivariate_outliers(
        load(spark, data_dir, "silver_readings")
    )


def operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each machine-hour with one of three learned operating modes."""
    hourly = modes.build_hourly_points(load(spark, data_dir, "silver_readings"))
    model = modes.fit_operating_modes(hourly)
    save_model(Lake.scratch(spark), "operating_modes", model)
    return model.label(hourly)


def error_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability of an error in the next hour, for hours from ``cutoff`` onwards."""
    examples = error_risk.examples(load(spark, data_dir, "silver_readings"))
    model = error_risk.learn(examples, cutoff)
    held_out = require(error_risk.predict(examples, model), "label").where(
        col("hour") >= cutoff
    )
    save_model(
        Lake.scratch(spark), "error_risk", model, error_risk.evaluate_risk(held_out)
    )
    return held_out


def hourly_temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Forecast the mean temperature one hour ahead, for hours from ``cutoff`` onwards."""
    examples = forecast.examples(load(spark, data_dir, "silver_readings"))
    model = forecast.learn(examples, cutoff)
    held_out = require(forecast.predict(examples, model), "actual_temp").where(
        col("hour") >= cutoff
    )
    save_model(
        Lake.scratch(spark),
        "temperature_forecast",
        model,
        forecast.evaluate_forecast(held_out),
    )
    return held_out


def hidden_health_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each machine's five-minute slots as healthy, degrading or faulty."""
    histories = health.build_machine_histories(load(spark, data_dir, "silver_readings"))
    model = health.fit_health_model(histories)
    save_model(Lake.scratch(spark), "health_states", model)
    return health.label_slots(histories, model)


def remaining_useful_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's remaining running hours before it needs repair."""
    silver = load(spark, data_dir, "silver_readings")
    machines = load(spark, data_dir, "machines")
    histories = lifetime.build_survival_histories(silver, machines)
    model = lifetime.fit_lifetime_model(histories)
    save_model(Lake.scratch(spark), "lifetime", model)
    return lifetime.predict_remaining_life(histories, model)
