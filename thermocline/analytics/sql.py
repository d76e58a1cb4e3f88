"""Reference DuckDB SQL for the analytics queries, using plain window functions and joins."""

TIMED_READINGS = """(SELECT *, epoch_us(timestamp) AS us, date_trunc('hour', timestamp) AS hour,
    timestamp::DATE AS day FROM silver_readings WHERE timestamp IS NOT NULL)"""
FINITE_TEMPERATURES = (
    f"(SELECT * FROM {TIMED_READINGS} WHERE isfinite(temperature_celsius))"
)
MACHINE_TIME_WINDOW = "(PARTITION BY machine_id ORDER BY us)"
_LAST_HOUR_WINDOW = """(PARTITION BY machine_id ORDER BY us
    RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)"""


def finite_or_null_sql(measure: str) -> str:
    return f"CASE WHEN isfinite({measure}) THEN {measure} END"


def _correlation_sql(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


PERIOD_ROLLUP = f"""
SELECT grain, period_start, owner AS machine_id, count(*) AS reading_count,
    count(*) FILTER (status = 'ERROR') AS error_count,
    avg({finite_or_null_sql("temperature_celsius")}) AS avg_temp,
    max({finite_or_null_sql("temperature_celsius")}) AS max_temp,
    avg({finite_or_null_sql("vibration_ms2")}) AS avg_vibration,
    count({finite_or_null_sql("vibration_ms2")}) AS vibration_count,
    avg({finite_or_null_sql("pressure_bar")}) AS avg_pressure, count({finite_or_null_sql("pressure_bar")}) AS pressure_count
FROM (SELECT *, unnest([machine_id, NULL]) AS owner FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
        unnest([timestamp::DATE, date_trunc('week', timestamp)::DATE, NULL]) AS period_start
    FROM silver_readings))
GROUP BY grain, period_start, owner"""

SITE_HOURS = f"""
SELECT site, hour, sum(n)::BIGINT AS reading_count, count(*) AS active_machines,
    count(*) FILTER (failed) AS error_machines, count(*) FILTER (peak > 150) AS overheated_machines,
    avg(mean) AS avg_temp
FROM (SELECT machine_id, hour, count(*) AS n, bool_or(status = 'ERROR') AS failed,
    max(temperature_celsius) AS peak, avg({finite_or_null_sql("temperature_celsius")}) AS mean
    FROM {TIMED_READINGS} GROUP BY ALL)
LEFT JOIN machines USING (machine_id) GROUP BY ALL"""

LIMIT_BREACHES = f"""
SELECT machine_id, date_trunc('hour', timestamp) AS hour, temp_limit,
    max(temperature_celsius) AS max_temp,
    count(*) FILTER (temperature_celsius > temp_limit) AS readings_over, count(*) AS reading_count,
    max_temp <= 150 AS missed_by_default
FROM (SELECT *, coalesce({finite_or_null_sql("temp_limit_celsius")}, 150) AS temp_limit
    FROM silver_readings LEFT JOIN machines USING (machine_id))
GROUP BY 1, 2, 3 HAVING readings_over > 0"""

TROUBLED_MACHINES = f"""
SELECT day, (row_number() OVER (PARTITION BY day
        ORDER BY flagged_hours DESC, error_count DESC, max_temp DESC, machine_id))::INT AS day_rank,
    * EXCLUDE (day)
FROM (SELECT day, machine_id,
        count(DISTINCT hour) FILTER (temperature_celsius > 150) AS flagged_hours,
        count(*) FILTER (status = 'ERROR') AS error_count, max(temperature_celsius) AS max_temp
    FROM {TIMED_READINGS} GROUP BY ALL)
WHERE flagged_hours + error_count > 0 QUALIFY day_rank <= 10"""

PEER_DEVIATIONS = f"""
SELECT *, avg_temp - peer_avg AS deviation FROM (
    SELECT *, count(*) OVER peers AS peer_count, avg(avg_temp) OVER peers AS peer_avg
    FROM (SELECT machine_id, hour, model, avg(temperature_celsius) AS avg_temp
        FROM {FINITE_TEMPERATURES} JOIN machines USING (machine_id) WHERE model IS NOT NULL GROUP BY ALL)
    WINDOW peers AS (PARTITION BY model, hour ORDER BY machine_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))"""

DAILY_SPREAD = f"""
SELECT machine_id, day, measure, count(*) AS value_count, quantile_cont(value, 0.05) AS p05,
    median(value) AS p50, quantile_cont(value, 0.95) AS p95,
    median(abs(value - middle)) AS median_deviation
FROM (SELECT *, median(value) OVER (PARTITION BY machine_id, day, measure) AS middle
    FROM {TIMED_READINGS} UNPIVOT (value FOR measure IN (temperature_celsius, vibration_ms2, pressure_bar))
    WHERE isfinite(value))
GROUP BY ALL"""

MEASURE_PAIRS = f"""
WITH pairs AS (
    SELECT machine_id,
        unnest(['temperature_vibration', 'temperature_pressure', 'vibration_pressure']) AS pair,
        unnest([temperature_celsius, temperature_celsius, vibration_ms2]) AS a,
        unnest([vibration_ms2, pressure_bar, pressure_bar]) AS b
    FROM silver_readings)
SELECT machine_id, pair, count(x) AS pair_count,
    CASE WHEN count(x) >= 3 THEN {_correlation_sql("x", "y")} END AS correlation
FROM (SELECT *, isfinite(a) AND isfinite(b) AS ok, if(ok, a, NULL) AS x, if(ok, b, NULL) AS y
    FROM pairs)
GROUP BY machine_id, pair"""

DISTRIBUTION_SHIFTS = f"""
WITH sides AS (
    SELECT machine_id, day + older AS day, older, temperature_celsius AS x
    FROM (SELECT *, unnest([0, 1]) AS older FROM {FINITE_TEMPERATURES})),
shares AS (
    SELECT *, sum(1 - older) OVER upto / sum(1 - older) OVER whole
        - sum(older) OVER upto / sum(older) OVER whole AS difference
    FROM sides
    WINDOW whole AS (PARTITION BY machine_id, day),
        upto AS (PARTITION BY machine_id, day ORDER BY x))
SELECT machine_id, day, count(*) FILTER (older = 0) AS day_count,
    count(*) FILTER (older = 1) AS previous_count,
    avg(x) FILTER (older = 0) - avg(x) FILTER (older = 1) AS mean_shift,
    max(abs(difference)) AS ks_distance
FROM shares GROUP BY machine_id, day HAVING day_count >= 12 AND previous_count >= 12"""

PEAK_CORRELATIONS = f"""
WITH peaks AS (
    SELECT machine_id, cell_id, hour, max(temperature_celsius) AS peak
    FROM {FINITE_TEMPERATURES} JOIN machines USING (machine_id) GROUP BY ALL)
SELECT a.machine_id AS machine_a, b.machine_id AS machine_b, cell_id, count(*) AS shared_hours,
    {_correlation_sql("a.peak", "b.peak")} AS correlation
FROM peaks a JOIN peaks b USING (cell_id, hour) WHERE a.machine_id < b.machine_id
GROUP BY 1, 2, 3 HAVING shared_hours >= 12"""

OVERHEATING_GROUPS = f"""
WITH RECURSIVE hot AS (
    SELECT machine_id, cell_id, hour FROM {TIMED_READINGS} JOIN machines USING (machine_id)
    GROUP BY ALL HAVING max(temperature_celsius) > 150),
links AS (
    SELECT a.machine_id, b.machine_id AS other FROM hot a JOIN hot b USING (cell_id, hour)
    WHERE a.machine_id <> b.machine_id GROUP BY ALL HAVING count(*) >= 2),
reach AS (
    SELECT * FROM links
    UNION SELECT r.machine_id, l.other FROM reach r JOIN links l ON r.other = l.machine_id)
SELECT machine_id, min(other) AS cluster_id, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.machine_id = reach.machine_id) AS link_count
FROM reach GROUP BY machine_id"""

OVERHEATING_EPISODES = f"""
WITH steps AS (
    SELECT *, temperature_celsius > 150 AS hot,
        (lag(temperature_celsius) OVER w > 150 AND us - lag(us) OVER w <= 9e8)
            IS NOT TRUE AS starts,
        CASE WHEN lead(us) OVER w - us <= 9e8 THEN lead(timestamp) OVER w END AS soon
    FROM {TIMED_READINGS} WINDOW w AS {MACHINE_TIME_WINDOW})
SELECT machine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS reading_count, max(temperature_celsius) AS peak_temp,
    count(*) FILTER (status = 'ERROR') AS error_count, arg_max_null(soon, us) AS cooled_at
FROM (SELECT *, sum(starts::INT) OVER {MACHINE_TIME_WINDOW} AS episode FROM steps WHERE hot)
GROUP BY machine_id, episode"""

READING_GAPS = f"""
SELECT machine_id, lag(timestamp) OVER w AS gap_start, timestamp AS gap_end,
    (us - lag(us) OVER w) / 1e6 AS gap_seconds,
    (ceil(us / 3e8) - floor(lag(us) OVER w / 3e8) - 1)::BIGINT AS missed_slots,
    lag(status) OVER w AS status_before, status AS status_after
FROM {TIMED_READINGS} WINDOW w AS {MACHINE_TIME_WINDOW} QUALIFY gap_seconds > 900"""

TIME_IN_STATUS = f"""
WITH spans AS (
    SELECT *, least(lead(us) OVER {MACHINE_TIME_WINDOW}, us + 300000000) AS until_us FROM {TIMED_READINGS}),
parts AS (
    SELECT machine_id, part_day AS day, status, {finite_or_null_sql("temperature_celsius")} AS x,
        (least(until_us, epoch_us(part_day + 1)) - greatest(us, epoch_us(part_day))) / 1e6 AS held
    FROM (SELECT *, unnest([day, day + 1]) AS part_day FROM spans))
SELECT machine_id, day, sum(if(status = 'OK', held, 0)) AS ok_seconds,
    sum(if(status = 'WARN', held, 0)) AS warn_seconds,
    sum(if(status = 'ERROR', held, 0)) AS error_seconds,
    sum(if(status IN ('OK', 'WARN', 'ERROR'), 0, held)) AS other_seconds,
    (ok_seconds + warn_seconds) / sum(held) AS availability,
    sum(x * held) / sum(held) FILTER (x IS NOT NULL) AS weighted_temp
FROM parts WHERE held > 0 GROUP BY machine_id, day"""

RELIABILITY = f"""
WITH states AS (
    SELECT machine_id, us, status IS NOT DISTINCT FROM 'ERROR' AS failing FROM {TIMED_READINGS}
    WHERE timestamp BETWEEN ingested_at - INTERVAL 30 DAY AND ingested_at),
turns AS (
    SELECT *, (lead(us) OVER {MACHINE_TIME_WINDOW} - us) / 1e6 AS lasts
    FROM (SELECT * FROM states QUALIFY failing <> lag(failing, 1, false) OVER {MACHINE_TIME_WINDOW}))
SELECT machine_id, count(*) FILTER (failing) AS failure_count,
    count(lasts) FILTER (failing) AS recovered_count,
    avg(lasts) FILTER (failing) AS mean_recovery_seconds,
    max(lasts) FILTER (failing) AS max_recovery_seconds,
    avg(lasts) FILTER (NOT failing) AS mean_uptime_seconds
FROM (SELECT DISTINCT machine_id FROM states) LEFT JOIN turns USING (machine_id) GROUP BY ALL"""

PRE_ERROR_SUMMARY = f"""
SELECT machine_id, timestamp AS onset_at, count(*) OVER w AS context_count,
    count(*) FILTER (status = 'WARN') OVER w AS warn_count,
    max({finite_or_null_sql("temperature_celsius")}) OVER w AS max_temp,
    avg({finite_or_null_sql("vibration_ms2")}) OVER w AS avg_vibration,
    min({finite_or_null_sql("pressure_bar")}) OVER w AS min_pressure
FROM {TIMED_READINGS} WINDOW w AS {_LAST_HOUR_WINDOW}
QUALIFY status = 'ERROR' AND lag(status) OVER {MACHINE_TIME_WINDOW} IS DISTINCT FROM 'ERROR'"""

TEMPERATURE_OUTLIERS = f"""
SELECT *, (temperature_celsius - baseline_mean) / baseline_sd AS z_score FROM (
    SELECT machine_id, timestamp, temperature_celsius, count(*) OVER w AS baseline_count,
        avg(temperature_celsius) OVER w AS baseline_mean,
        stddev_samp(temperature_celsius) OVER w AS baseline_sd
    FROM {FINITE_TEMPERATURES} WINDOW w AS {_LAST_HOUR_WINDOW}
    QUALIFY baseline_count >= 6
        AND min(temperature_celsius) OVER w < max(temperature_celsius) OVER w)
WHERE abs(z_score) > 4"""

DESPIKED_HOURS = f"""
SELECT machine_id, hour, count(*) AS reading_count, count(*) FILTER (spike) AS spike_count,
    avg(temperature_celsius) FILTER (NOT spike) AS avg_temp,
    max(temperature_celsius) FILTER (NOT spike) AS max_temp,
    CASE WHEN max_temp > 150 THEN 'overheated' WHEN spike_count > 0 THEN 'spike_only'
        ELSE 'normal' END AS verdict
FROM (SELECT *, (temperature_celsius > 150
        AND lag(temperature_celsius) OVER w <= 150 AND us - lag(us) OVER w <= 9e8
        AND lead(temperature_celsius) OVER w <= 150 AND lead(us) OVER w - us <= 9e8
    ) IS TRUE AS spike
    FROM {FINITE_TEMPERATURES} WINDOW w AS {MACHINE_TIME_WINDOW})
GROUP BY machine_id, hour"""


def _finite_points_sql(measure: str) -> str:
    return f"""(SELECT machine_id, us, timestamp, {measure} AS value FROM {TIMED_READINGS}
        WHERE isfinite({measure}))"""


def _resample_sql(measure: str) -> str:
    return f"""
    SELECT m.machine_id, m.us, CASE WHEN a.us = m.us THEN a.value WHEN b.us - a.us <= 18e8
        THEN a.value + (b.value - a.value) * (m.us - a.us) / (b.us - a.us) END AS {measure}
    FROM marks m
    ASOF LEFT JOIN {_finite_points_sql(measure)} a ON m.machine_id = a.machine_id AND m.us >= a.us
    ASOF LEFT JOIN {_finite_points_sql(measure)} b ON m.machine_id = b.machine_id AND m.us <= b.us"""


FIVE_MINUTE_GRID = f"""
WITH marks AS (
    SELECT DISTINCT machine_id, (floor(us / 3e8)::BIGINT + unnest(range(7))) * 300000000 AS us
    FROM {TIMED_READINGS})
SELECT machine_id, make_timestamp(us)::TIMESTAMPTZ AS mark, t.temperature_celsius, v.vibration_ms2,
    p.pressure_bar, r.timestamp IS NOT NULL AS observed
FROM ({_resample_sql("temperature_celsius")}) t
JOIN ({_resample_sql("vibration_ms2")}) v USING (machine_id, us)
JOIN ({_resample_sql("pressure_bar")}) p USING (machine_id, us)
LEFT JOIN {TIMED_READINGS} r USING (machine_id, us)
WHERE coalesce(t.temperature_celsius, v.vibration_ms2, p.pressure_bar) IS NOT NULL"""

FILLED_MEASURES = f"""
WITH sources AS (
    SELECT r.machine_id, r.timestamp, r.vibration_ms2, r.pressure_bar,
        CASE WHEN r.vibration_ms2 IS NULL AND epoch_us(r.timestamp) - v.us <= 18e8 THEN v END AS v,
        CASE WHEN r.pressure_bar IS NULL AND epoch_us(r.timestamp) - p.us <= 18e8 THEN p END AS p
    FROM silver_readings r
    ASOF LEFT JOIN {_finite_points_sql("vibration_ms2")} v
        ON r.machine_id = v.machine_id AND r.timestamp > v.timestamp
    ASOF LEFT JOIN {_finite_points_sql("pressure_bar")} p
        ON r.machine_id = p.machine_id AND r.timestamp > p.timestamp)
SELECT machine_id, timestamp, coalesce(vibration_ms2, v.value) AS vibration_ms2,
    v.timestamp AS vibration_from, coalesce(pressure_bar, p.value) AS pressure_bar,
    p.timestamp AS pressure_from
FROM sources"""

# Sums run over pairs of adjacent weeks; a reading's weight decays below 1e-100 after one week.
SMOOTHED_TEMPERATURES = f"""
WITH weighted AS (
    SELECT *, floor(us / 6048e8)::BIGINT + later AS week,
        pow(2, (us - week * 604800000000) / 18e8) AS weight
    FROM (SELECT *, unnest([0, 1]) AS later FROM {FINITE_TEMPERATURES}))
SELECT machine_id, timestamp, temperature_celsius,
    sum(weight * temperature_celsius) OVER w / sum(weight) OVER w AS smoothed_temp
FROM weighted WINDOW w AS (PARTITION BY machine_id, week ORDER BY us) QUALIFY later = 0"""
