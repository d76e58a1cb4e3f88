"""Remaining useful life, estimated with a Weibull survival model of machine degradation.

The data has no repair log, so a failure is defined as overheating for five minutes or more. Each
running hour is a training example, labelled with the running hours until the next failure. If no
failure has occurred yet, the example is right-censored.

Normal priors keep the fit finite for any number of failures, including zero. They assume a lifetime
of about a month regardless of symptoms, and carry less weight as the fleet's history grows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    exp,
    lit,
    stddev_pop,
    when,
    zeroifnull,
)

from thermocline.analytics.incidents import find_overheating_episodes
from thermocline.functions.readings import finite_or_null
from thermocline.functions.statistics import clamp
from thermocline.functions.times import SLOT_DURATION, elapsed_micros, utc_hour
from thermocline.models.features import by_hour, machine_hours, symptom_features
from thermocline.models.linear import LinearModel, Terms
from thermocline.operators.arrays import sum_batches
from thermocline.schema import GOLD_KEY, OVERHEAT_LIMIT
from thermocline.session import materialize

# Consecutive hours are labelled by the same failure, so this many examples are weighted as one.
_HOURS_PER_DAY = 24

# Mean and standard deviation of the priors on a standardised feature's log-hazard coefficient, the
# log cumulative hazard over one day, and the Weibull shape.
_EFFECT_PRIOR = (0.0, 0.5)
_HAZARD_PRIOR = (math.log(1 / 30), 2.0)
_SHAPE_PRIOR = (1.0, 0.3)

_TOLERANCE = 1e-4


def build_survival_histories(silver: DataFrame, machines: DataFrame) -> DataFrame:
    """Return machine-hours with wear features, duration ``hours_left`` and event flag ``ended``.

    Late-arriving readings are always included. Timestamps are capped at ingestion time, or a
    future-dated reading caused by clock skew could remain the machine's latest for years.
    """
    capped_timestamp = when(col("timestamp") > col("ingested_at"), col("ingested_at"))
    silver = silver.withColumn("timestamp", coalesce(capped_timestamp, "timestamp"))
    failures = (
        find_overheating_episodes(silver)
        .where(elapsed_micros("started_at", "ended_at") >= SLOT_DURATION)
        .groupBy("machine_id", utc_hour("started_at").alias("hour"))
        .agg(count("*").alias("failures"), F.max("ended_at").alias("failed_until"))
    )
    machine_specs = machines.select(
        "machine_id", "model", finite_or_null("temp_limit_celsius").alias("limit")
    )
    hourly = machine_hours(silver).join(failures, list(GOLD_KEY), "left")

    age = col("running_hours")
    future_window = Window.partitionBy("machine_id").orderBy(desc("hour"))
    future_window = future_window.rowsBetween(Window.unboundedPreceding, -1)
    next_failure_age = F.min(when(col("failures") > 0, age)).over(future_window)
    failed_until = F.max("failed_until").over(by_hour())
    last_age = F.max(age).over(future_window)
    survival_columns = {
        "failure_count": zeroifnull(F.sum("failures").over(by_hour())),
        "is_failing": (failed_until >= col("last_seen")).eqNullSafe(True),
        "is_latest": last_age.isNull(),
        "ended": next_failure_age.isNotNull().cast("double"),
        # On average, a failure occurs halfway through its hour.
        "hours_left": coalesce(next_failure_age - 0.5, last_age) - age,
    }
    return materialize(
        hourly.withColumns(survival_columns).join(machine_specs, "machine_id", "left")
    )


def fit_lifetime_model(histories: DataFrame) -> LinearModel:
    """Fit a Weibull accelerated failure time model of the log remaining hours."""
    features = _wear_features()
    examples = histories.where(~col("is_failing") & ~col("is_latest")).select(
        "ended",
        "hours_left",
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )
    moments = (
        array(*(zeroifnull(agg_func(name)) for name in features))
        for agg_func in (avg, stddev_pop)
    )
    means, stddevs = np.array(examples.agg(*moments).first())
    stddevs = np.maximum(stddevs, 0.1)

    *coefficients, log_hazard, shape = _maximise_posterior(
        examples, means, stddevs
    ).tolist()
    weights = -np.array(coefficients) / stddevs / shape
    intercept = math.log(_HOURS_PER_DAY) - log_hazard / shape - float(weights @ means)
    return LinearModel(
        intercept, dict(zip(features, weights.tolist(), strict=True)), 1 / shape
    )


def predict_remaining_life(histories: DataFrame, model: LinearModel) -> DataFrame:
    """Predict each machine's remaining running hours as of its latest reading.

    ``remaining_hours`` is the median; ``low_hours`` and ``high_hours`` bound the 80% prediction
    interval. All three are zero for a machine that is currently overheating.
    """
    characteristic_life = exp(clamp(model.predict(_wear_features()), -20.0, 20.0))
    scale = model.scale

    def lifetime_quantile(probability: float) -> Column:
        hours = characteristic_life * (-math.log(1 - probability)) ** scale
        return when(col("is_failing"), 0.0).otherwise(hours)

    risk = when(col("is_failing"), 1.0).otherwise(
        1 - exp(-((24 / characteristic_life) ** (1 / scale)))
    )
    return histories.where("is_latest").select(
        "machine_id",
        "model",
        col("last_seen").alias("as_of"),
        col("running_hours").cast("long"),
        "failure_count",
        lifetime_quantile(0.5).alias("remaining_hours"),
        lifetime_quantile(0.1).alias("low_hours"),
        lifetime_quantile(0.9).alias("high_hours"),
        risk.alias("risk_in_24_hours"),
    )


def _maximise_posterior(
    examples: DataFrame, means: np.ndarray, stddevs: np.ndarray
) -> np.ndarray:
    """Maximise the concave log posterior with Newton's method, running one Spark job per step."""
    priors = [*[_EFFECT_PRIOR] * len(means), _HAZARD_PRIOR, _SHAPE_PRIOR]
    prior_means, prior_stddevs = np.array(priors).T
    best = prior_means
    best_objective = -np.inf
    step = np.zeros(len(priors))
    while True:
        candidate = best + step
        objective, gradient, neg_hessian = _log_likelihood(
            examples, candidate, means, stddevs
        )
        objective -= np.square((candidate - prior_means) / prior_stddevs).sum() / 2
        if objective > best_objective:
            best, best_objective = candidate, objective
            gradient -= (best - prior_means) / prior_stddevs**2
            step = np.linalg.solve(neg_hessian + np.diag(prior_stddevs**-2), gradient)
            # Damp the step to avoid overshooting the exponential and to keep the shape positive.
            step /= max(1, np.abs(step).max() / 2, -2 * step[-1] / best[-1])
        else:
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            return best


def _log_likelihood(
    examples: DataFrame, parameters: np.ndarray, means: np.ndarray, stddevs: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood, gradient and negative Hessian for a linear log cumulative hazard."""
    num_params = len(parameters)
    shape = parameters[-1]

    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        events, durations, *features = (column.to_numpy() for column in batch.columns)
        standardised = (np.column_stack(features) - means) / stddevs
        design_matrix = np.column_stack(
            [standardised, np.ones(len(durations)), np.log(durations / _HOURS_PER_DAY)]
        )
        log_hazards = design_matrix @ parameters
        hazards = np.exp(np.minimum(log_hazards, 50))
        log_likelihood = events @ (log_hazards + math.log(shape)) - hazards.sum()
        gradient = (events - hazards) @ design_matrix
        neg_hessian = (design_matrix.T * hazards) @ design_matrix
        gradient[-1] += events.sum() / shape
        neg_hessian[-1, -1] += events.sum() / shape**2
        return np.concatenate([[log_likelihood], gradient, neg_hessian.ravel()])

    totals = (
        sum_batches(examples, compute_derivatives, 1 + num_params + num_params**2)
        / _HOURS_PER_DAY
    )
    return (
        totals[0],
        totals[1 : 1 + num_params],
        totals[1 + num_params :].reshape(num_params, num_params),
    )


def _wear_features() -> Terms:
    limit = coalesce("limit", lit(OVERHEAT_LIMIT))
    headroom = zeroifnull(limit - col("usual_temperature_celsius"))
    return {
        "usual_vibration": zeroifnull("usual_vibration_ms2"),
        "usual_error_share": col("usual_error_share"),
        # Smooth with one failure-free day to stabilise the rate for new machines.
        "failures_per_day": 24 * col("failure_count") / (col("running_hours") + 24),
        "headroom": clamp(headroom, -100.0, 200.0),
        **symptom_features("last"),
    }
