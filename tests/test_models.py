"""Test models against brute-force reference implementations, invariants and holdout data."""

import math
import random
import statistics
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tests.compare import assert_same_rows
from thermocline.functions.readings import is_error
from thermocline.functions.times import SLOT_DURATION, truncate
from thermocline.models import error_risk, forecast, health, lifetime, modes, queries
from thermocline.models.linear import LinearModel
from thermocline.models.store import load_model, save_model
from thermocline.schema import KEY, MEASURES
from thermocline.session import create_local_df
from thermocline.sources.datasets import load

START = datetime(2026, 1, 1, tzinfo=UTC)
HOUR = timedelta(hours=1)


def silver_rows(spark, data_dir):
    return load(spark, data_dir, "silver_readings").toArrow().to_pylist()


def is_finite(value):
    return value is not None and math.isfinite(value)


def by_hour(rows):
    groups = defaultdict(list)
    for row in rows:
        if row["timestamp"]:
            hour = (
                row["timestamp"]
                .astimezone(UTC)
                .replace(minute=0, second=0, microsecond=0)
            )
            groups[row["machine_id"], hour].append(row)
    return dict(sorted(groups.items()))


def aggregate_hourly_temperatures(rows, agg_func):
    column = "temperature_celsius"
    groups = by_hour(row for row in rows if is_finite(row[column]))
    return {
        key: agg_func([row[column] for row in group]) for key, group in groups.items()
    }


def assert_rows(spark, result, expected):
    assert_same_rows(
        result, create_local_df(spark, expected, result.schema.toNullable().toDDL())
    )


def series(spark, values, step=HOUR):
    rows = [("A", START + n * step, *measures) for n, measures in enumerate(values)]
    measures_ddl = ", ".join(f"{name} double" for name in MEASURES)
    return create_local_df(
        spark, rows, f"machine_id string, timestamp timestamp, {measures_ddl}"
    )


def test_clipped_baselines_match_brute_force(spark, data_dir):
    groups, expected = defaultdict(list), []
    for row, measure in product(silver_rows(spark, data_dir), MEASURES):
        if is_finite(row[measure]):
            groups[row["machine_id"], measure].append(row[measure])
    for key, values in groups.items():
        inliers, passes = values, 0
        while passes < 20 and len(set(inliers)) > 1:
            mean, threshold = statistics.mean(inliers), 3 * statistics.stdev(inliers)
            next_inliers = [
                value for value in inliers if abs(value - mean) <= threshold
            ]
            if next_inliers == inliers:
                break
            inliers, passes = next_inliers, passes + 1
        stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
        expected.append(
            (*key, len(values), len(inliers), passes, statistics.mean(inliers), stddev)
        )
    assert_rows(spark, queries.clipped_baselines(spark, data_dir), expected)


def test_change_points_match_brute_force(spark, data_dir):
    def cost(points):
        return len(points) * np.var([value for _, value in points])

    def find_segments(points):
        splits = range(6, len(points) - 5)
        gains = {i: cost(points) - cost(points[:i]) - cost(points[i:]) for i in splits}
        best_splits = [i for i in splits if gains[i] >= max(gains.values()) - 1e-6]
        if not best_splits or gains[best_splits[0]] <= 1000:
            return [points]
        return find_segments(points[: best_splits[0]]) + find_segments(
            points[best_splits[0] :]
        )

    points_by_machine = defaultdict(list)
    medians = aggregate_hourly_temperatures(
        silver_rows(spark, data_dir), statistics.median
    )
    for (machine, hour), median in medians.items():
        points_by_machine[machine].append((hour, median))
    expected = [
        (
            machine,
            seg[0][0],
            seg[-1][0],
            len(seg),
            statistics.mean(value for _, value in seg),
        )
        for machine, points in points_by_machine.items()
        for seg in find_segments(points)
    ]
    assert_rows(spark, queries.temperature_change_points(spark, data_dir), expected)


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    rows_by_machine, expected = defaultdict(list), []
    for row in silver_rows(spark, data_dir):
        if all(is_finite(row[name]) for name in MEASURES):
            rows_by_machine[row["machine_id"]].append(
                [row[name] for name in (*KEY, *MEASURES)]
            )
    for rows in rows_by_machine.values():
        values = np.array([row[2:] for row in rows])
        is_eligible = len(rows) >= 30 and np.ptp(values, axis=0).all()
        if not is_eligible or np.linalg.det(np.corrcoef(values.T)) < 1e-6:
            continue
        centred = values - values.mean(axis=0)
        scores = (centred @ np.linalg.inv(np.cov(values.T)) * centred).sum(axis=1)
        expected += [(*row, score) for row, score in zip(rows, scores) if score > 16.27]
    assert_rows(spark, queries.multivariate_anomalies(spark, data_dir), expected)


def test_modes_converge_are_ordered_and_beat_tertile_baseline(spark, lake, sample_dir):
    hourly_df = modes.build_hourly_points(load(spark, sample_dir, "silver_readings"))
    labels = queries.operating_modes(spark, sample_dir)
    pdf = hourly_df.join(labels, ["machine_id", "hour"]).toArrow().to_pandas()
    assert len(pdf) == hourly_df.count() == labels.count()

    points = pdf[list(MEASURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = pdf.mode_id.to_numpy() - 1
    centroids = np.array(
        [points[assignments == mode].mean(axis=0) for mode in range(3)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    tertiles = np.array_split(points[np.argsort(points[:, 0])], 3)
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.allclose(
        pdf.distance, distances[np.arange(len(assignments)), assignments]
    )
    assert (distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert (pdf.distance**2).sum() <= sum(
        len(part) * part.var(axis=0).sum() for part in tertiles
    )

    save_model(lake, "modes", modes.fit_operating_modes(hourly_df.repartition(3)))
    assert_same_rows(
        load_model(lake, "modes", modes.OperatingModeModel).label(hourly_df), labels
    )


@pytest.mark.parametrize(
    ("vibrations", "expected"),
    [([], 0), ([2.1] * 5, 1), ([2.1] * 9 + [3.0], 2), ([2.1] * 900 + [3.0, 1.2], 3)],
    ids=["none", "one", "two", "three"],
)
def test_low_cardinality_input_gets_one_mode_per_distinct_point(
    spark, vibrations, expected
):
    points = modes.build_hourly_points(
        series(spark, [(70.1, value, 5.0) for value in vibrations])
    )
    labels = modes.fit_operating_modes(points).label(points).collect()
    assert {row.mode_id for row in labels} == set(range(1, expected + 1))
    assert all(row.distance < 1e-9 for row in labels)


def test_error_risk_scores_exactly_the_holdout_examples(spark, data_dir):
    groups = by_hour(silver_rows(spark, data_dir))
    expected = [
        (
            machine,
            hour,
            any(row["status"] == "ERROR" for row in groups[machine, hour + HOUR]),
        )
        for machine, hour in groups
        if hour >= queries.TRAIN_UNTIL and (machine, hour + HOUR) in groups
    ]
    scored_df = queries.error_risk_model(spark, data_dir)
    assert_rows(spark, scored_df.drop("risk"), expected)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_forecast_covers_exactly_the_holdout_hours(spark, data_dir):
    means = aggregate_hourly_temperatures(silver_rows(spark, data_dir), statistics.mean)
    expected = [
        (machine, hour, mean, means[machine, hour - HOUR])
        for (machine, hour), mean in means.items()
        if hour >= queries.TRAIN_UNTIL and (machine, hour - HOUR) in means
    ]
    forecasts = queries.hourly_temperature_forecast(spark, data_dir)
    assert_rows(spark, forecasts.drop("forecast_temp"), expected)
    assert all(math.isfinite(row.forecast_temp) for row in forecasts.collect())


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_error_risk_beats_constant_baseline_on_holdout(spark, medium_dir):
    scored_df = queries.error_risk_model(spark, medium_dir)
    pdf = scored_df.toArrow().to_pandas()
    metrics = error_risk.evaluate_risk(scored_df)
    assert abs(metrics.area_under_roc - area_under_roc(pdf.risk, pdf.label)) <= 1e-3
    assert metrics.squared_error == pytest.approx(((pdf.risk - pdf.label) ** 2).mean())
    assert metrics.area_under_roc > 0.7 and metrics.squared_error < pdf.label.var(
        ddof=0
    )


def test_load_model_returns_latest_version(lake):
    with pytest.raises(FileNotFoundError):
        load_model(lake, "risk", LinearModel)
    for model in (LinearModel(0.0), LinearModel(0.1, {"vibration": 1 / 3}, scale=2.0)):
        save_model(lake, "risk", model, error_risk.RiskMetrics(10, 0.7, 0.2))
        assert load_model(lake, "risk", LinearModel) == model


def test_forecast_beats_persistence_baseline(spark, medium_dir):
    metrics = forecast.evaluate_forecast(
        queries.hourly_temperature_forecast(spark, medium_dir)
    )
    assert metrics.root_mean_squared_error < 0.85 * metrics.error_of_previous_hour


@pytest.mark.parametrize(
    ("method", "prediction", "lead"),
    [(error_risk, "risk", HOUR), (forecast, "forecast_temp", timedelta(0))],
    ids=["risk", "forecast"],
)
def test_predictions_have_no_future_data_leakage(
    spark, sample_dir, method, prediction, lead
):
    silver = load(spark, sample_dir, "silver_readings")
    cutoff = queries.TRAIN_UNTIL + 5 * HOUR
    is_past = col("timestamp") < cutoff
    overrides = {"temperature_celsius": 160.0, "vibration_ms2": 9.0, "status": "ERROR"}
    perturbed_df = silver.withColumns(
        {
            name: when(is_past, col(name)).otherwise(value)
            for name, value in overrides.items()
        }
    )
    original_predictions, perturbed_predictions = (
        method.predict(examples, method.learn(examples, queries.TRAIN_UNTIL))
        .where(col("hour") <= cutoff - lead)
        .select("machine_id", "hour", prediction)
        for examples in map(method.examples, (silver, perturbed_df))
    )
    assert not original_predictions.isEmpty()
    assert_same_rows(perturbed_predictions, original_predictions)


def test_health_states_detect_injected_fault_and_ignore_isolated_spike(spark):
    rng = random.Random(3)
    means = {
        "healthy": (70, 2.0, 5),
        "degrading": (75, 3.5, 5),
        "faulty": (170, 4.5, 4.2),
    }
    expected = (["healthy"] * 110 + ["degrading"] * 22 + ["faulty"] * 12) * 4
    values = [
        [rng.gauss(*pair) for pair in zip(means[state], (2, 0.2, 0.1))]
        for state in expected
    ]
    values[30][0], values[40][1], values[50][2] = 200.0, -99.0, None
    values[60] = [math.nan, None, None]

    histories = health.build_machine_histories(
        series(spark, values, step=timedelta(minutes=5))
    )
    labels = (
        health.label_slots(histories, health.fit_health_model(histories))
        .orderBy("slot_start")
        .collect()
    )
    assert [row.state for row in labels] == expected


def test_health_states_cover_all_timestamped_readings(spark, data_dir):
    labels = queries.hidden_health_states(spark, data_dir).collect()
    timestamped_df = load(spark, data_dir, "silver_readings").where(
        "timestamp IS NOT NULL"
    )
    assert sum(row.reading_count for row in labels) == timestamped_df.count()
    assert all(
        row.state in health.STATES and 1 / 3 <= row.probability <= 1 for row in labels
    )


def test_error_rate_rises_with_unsupervised_health_state_severity(
    spark, lake, medium_dir
):
    silver = load(spark, medium_dir, "silver_readings")
    histories = health.build_machine_histories(silver)
    save_model(lake, "health", health.fit_health_model(histories))
    labels = health.label_slots(
        histories, load_model(lake, "health", health.HealthModel)
    )

    slots = silver.withColumn("slot_start", truncate("timestamp", SLOT_DURATION))
    labelled_df = slots.join(labels, ["machine_id", "slot_start"])
    error_rates = dict(
        labelled_df.groupBy("state").agg(avg(is_error().cast("int"))).collect()
    )
    assert (
        1.5 * error_rates["healthy"]
        < error_rates["degrading"]
        < error_rates["faulty"] / 1.5
    )


def test_remaining_life_is_predicted_for_every_machine(spark, data_dir):
    predictions = queries.remaining_useful_life(spark, data_dir).collect()
    machines = (
        load(spark, data_dir, "silver_readings")
        .dropna(subset="timestamp")
        .select("machine_id")
    )
    assert sorted(row[:1] for row in predictions) == sorted(
        machines.distinct().collect()
    )
    for row in predictions:
        assert 0 <= row.low_hours <= row.remaining_hours <= row.high_hours < math.inf
        assert 0 <= row.risk_in_24_hours <= 1


def test_short_remaining_life_predicts_holdout_failures(spark, medium_dir):
    silver = load(spark, medium_dir, "silver_readings")
    machines = load(spark, medium_dir, "machines")
    cutoff = datetime(2026, 3, 29, tzinfo=UTC)
    train_df = lifetime.build_survival_histories(
        silver.where(col("timestamp") < cutoff), machines
    )
    model = lifetime.fit_lifetime_model(train_df)

    test_df = lifetime.build_survival_histories(silver, machines).where(
        col("hour") >= cutoff
    )
    test_df = test_df.where("NOT is_failing AND (ended = 1 OR hours_left >= 3)")
    predictions = lifetime.predict_remaining_life(
        test_df.withColumn("is_latest", lit(True)), model
    )
    outcomes = test_df.selectExpr(
        "machine_id", "last_seen AS as_of", "hours_left < 3 AS failed"
    )
    pdf = predictions.join(outcomes, ["machine_id", "as_of"]).toArrow().to_pandas()
    assert area_under_roc(-pdf.remaining_hours, pdf.failed) > 0.65

    follow_up = F.max("running_hours").over(Window.partitionBy("machine_id")) - col(
        "running_hours"
    )
    hourly_df = lifetime.build_survival_histories(silver, machines).withColumn(
        "followed", follow_up
    )
    hourly_df = hourly_df.where(
        (col("hour") >= cutoff) & ~col("is_failing") & (col("followed") >= 24)
    )
    risks = lifetime.predict_remaining_life(
        hourly_df.withColumn("is_latest", lit(True)), model
    )
    (predicted,) = risks.agg(avg("risk_in_24_hours")).first()
    (observed,) = hourly_df.agg(avg((col("hours_left") < 24).cast("int"))).first()
    assert predicted == pytest.approx(observed, abs=0.05)


def make_fleet_readings(spark, temperatures, start_times=None, delay=HOUR):
    """Build readings at five-minute intervals with constant, nominal vibration and pressure."""
    rows = [
        (
            machine,
            (start_times or {}).get(machine, START) + step * HOUR / 12,
            float(value),
        )
        for machine, values in temperatures.items()
        for step, value in enumerate(values)
    ]
    df = create_local_df(
        spark,
        rows,
        "machine_id string, timestamp timestamp, temperature_celsius double",
    )
    constants = {
        "vibration_ms2": lit(2.5),
        "pressure_bar": lit(5.0),
        "status": lit("OK"),
    }
    return df.withColumns(constants | {"ingested_at": col("timestamp") + delay})


def test_overheating_labels_are_consistent_across_severity_duration_and_time_of_day(
    spark,
):
    temperatures = {
        f"spell {temp}": [75] * 99 + [temp] * 24 + [75] * 99
        for temp in (170, 300, 600, "nan")
    }
    temperatures |= {f"always {count}": [170] * count for count in (11, 12, 500)}
    expected = {
        name: ["healthy" if value == 75 else "faulty" for value in values]
        for name, values in temperatures.items()
    }
    temperatures |= {"spike": [75] * 50 + [600] + [75] * 50}
    temperatures |= dict.fromkeys(
        ("noon", "midnight"), [75] * 143 + [170] * 2 + [75] * 20
    )
    histories = health.build_machine_histories(
        make_fleet_readings(spark, temperatures, {"midnight": START + 12 * HOUR})
    )
    model = health.fit_health_model(histories)

    states = defaultdict(list)
    probabilities = defaultdict(list)
    for row in health.label_slots(histories, model).orderBy("slot_start").collect():
        states[row.machine_id].append(row.state)
        probabilities[row.machine_id].append(row.probability)
    assert {name: states[name] for name in expected} == expected and set(
        states["spike"]
    ) == {"healthy"}
    assert probabilities["midnight"] == pytest.approx(probabilities["noon"], abs=1e-9)
    assert (
        model.converged
        and not health.fit_health_model(histories, max_steps=1).converged
    )


def test_lifetimes_are_finite_for_any_failure_count_in_backfilled_history(
    spark, empty_dir
):
    medians = []
    for failures in (0, 1, 9, 10):
        temperatures = {
            f"M{n}": [75] * (30 + 40 * n)
            + [170 if n < failures else 75] * 3
            + [75] * (500 - 40 * n)
            for n in range(12)
        }
        silver = make_fleet_readings(spark, temperatures, delay=timedelta(days=90))
        histories = lifetime.build_survival_histories(
            silver, load(spark, empty_dir, "machines")
        )
        predictions = lifetime.predict_remaining_life(
            histories, lifetime.fit_lifetime_model(histories)
        ).collect()
        assert (
            len(predictions) == 12
            and sum(row.failure_count for row in predictions) == failures
        )
        assert all(0 < row.remaining_hours < math.inf for row in predictions)
        medians.append(
            max(predictions, key=lambda row: int(row.machine_id[1:])).remaining_hours
        )
    assert medians == sorted(medians, reverse=True)
