"""Logistic regression for the probability that a machine reports an error in the next hour."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, log, try_divide, zeroifnull

from thermocline.functions.times import HOUR, elapsed_micros
from thermocline.models.features import (
    next_hour_value,
    is_label_known_by,
    machine_hours,
    symptom_features,
)
from thermocline.models.linear import RIDGE_PENALTY, LinearModel, Terms
from thermocline.operators.rows import require
from thermocline.session import materialize


@dataclass(frozen=True)
class RiskMetrics:
    examples: int
    area_under_roc: float | None
    squared_error: float | None


def examples(silver: DataFrame) -> DataFrame:
    """Label each machine-hour by whether the next hour had an error; null if it had no readings."""
    return materialize(
        machine_hours(silver).withColumn("label", next_hour_value("error_share") > 0)
    )


def learn(hours: DataFrame, cutoff: datetime) -> LinearModel:
    """Train on readings before the cutoff. Return an intercept-only model if a class is missing."""
    train_df = require(hours, "label").where(is_label_known_by(cutoff))
    total, positives = train_df.agg(count("*"), count_if("label")).first()
    if positives in (0, total):
        return LinearModel(
            intercept=math.log((positives + 1) / (total - positives + 1))
        )
    encoded_df = train_df.withColumn("label", col("label").cast("double"))
    return LinearModel.fit(
        LogisticRegression(regParam=RIDGE_PENALTY), encoded_df, _terms()
    )


def predict(hours: DataFrame, model: LinearModel) -> DataFrame:
    """Return the predicted ``risk`` as of the end of each hour, along with its ``label``."""
    risk = 1 / (1 + exp(-model.predict(_terms())))
    return hours.select("machine_id", "hour", "label", risk.alias("risk"))


def evaluate_risk(predictions: DataFrame) -> RiskMetrics:
    """Compute the ROC AUC and Brier score. Risks that are equal to four decimals rank as ties."""
    label = col("label")
    risk_bins = predictions.groupBy(F.round("risk", 4).alias("level")).agg(
        count_if(label).cast("double").alias("failed"),
        count_if(~label).cast("double").alias("fine"),
        F.sum((col("risk") - label.cast("double")) ** 2).alias("squares"),
    )
    # The unpartitioned window is safe because it has at most 10,001 rows.
    negatives_below = F.sum("fine").over(Window.orderBy("level")) - col("fine") / 2
    positives = F.sum("failed")
    negatives = F.sum("fine")
    metrics_df = risk_bins.withColumn("outranked", negatives_below).agg(
        zeroifnull(positives + negatives).cast("long"),
        try_divide(F.sum(col("failed") * col("outranked")), positives * negatives),
        try_divide(F.sum("squares"), positives + negatives),
    )
    return RiskMetrics(*metrics_df.first())


def _terms() -> Terms:
    status_cols = ("error_share", "warning_share", "ends_in_error", "ends_in_warning")
    return {
        **{name: col(name) for name in (*status_cols, "usual_error_share")},
        "log_readings": log("readings"),
        "share_of_hour_run": elapsed_micros("hour", "last_seen") / HOUR,
        "vibration": zeroifnull("mean_vibration_ms2"),
        **symptom_features("last"),
    }
