"""DuckDB SQL reference queries for the closed-form models."""

from thermocline.plans.sql import DEDUPLICATED_BRONZE

WEAR_TRENDS = """
SELECT machine_id, count(*) AS reading_count, regr_slope(y, x) AS slope_per_day,
    avg(y) + slope_per_day * (max(x) + 7 - avg(x)) AS projected_vibration,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT *, vibration_ms2 AS y, epoch_us(timestamp) / 864e8 AS x FROM silver_readings)
WHERE timestamp BETWEEN ingested_at - INTERVAL 30 DAY AND ingested_at AND isfinite(y) AND y >= 0
GROUP BY machine_id HAVING count(*) >= 30 AND max(timestamp) >= min(timestamp) + INTERVAL 24 HOUR"""

# Pressure is orthogonalised against vibration, so the two slopes can be fitted independently.
IMPUTED_TEMPERATURES = f"""
WITH training AS (
    SELECT machine_id, temperature_celsius AS t, vibration_ms2 AS v, pressure_bar AS p,
        regr_slope(p, v) OVER (PARTITION BY machine_id) AS lean
    FROM silver_readings
    WHERE t BETWEEN 0 AND 150 AND isfinite(v) AND v >= 0 AND isfinite(p) AND p >= 0),
solvable AS (
    SELECT machine_id FROM training GROUP BY ALL
    HAVING count(*) >= 30 AND min(v) < max(v) AND min(p) < max(p) AND corr(v, p) ** 2 < 0.9999),
models AS (
    SELECT machine_id, lean, avg(t) AS t0, avg(v) AS v0, avg(p) AS p0, regr_slope(t, v) AS by_v,
        regr_slope(t, p - lean * v) AS by_rest
    FROM training JOIN solvable USING (machine_id) GROUP BY ALL)
SELECT machine_id, timestamp,
    (SELECT count(*) FROM training WHERE training.machine_id = dropped.machine_id) AS training_rows,
    CASE WHEN isfinite(vibration_ms2 + pressure_bar) AND least(vibration_ms2, pressure_bar) >= 0
        THEN t0 + (by_v - by_rest * lean) * (vibration_ms2 - v0) + by_rest * (pressure_bar - p0)
    END AS estimated_temp
FROM ({DEDUPLICATED_BRONZE}) dropped LEFT JOIN models USING (machine_id)
WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL AND temperature_celsius IS NULL"""
