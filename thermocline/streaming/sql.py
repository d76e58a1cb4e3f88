"""DuckDB batch queries that reproduce the final output of the streaming jobs."""

from thermocline.analytics.sql import (
    MACHINE_TIME_WINDOW,
    TIMED_READINGS,
    finite_or_null_sql,
)
from thermocline.plans.sql import RAW, VALUES, clean_bronze_sql, aggregate_hourly_sql

_FIELDS = ", ".join(
    f"fields[{position}] AS {name}"
    for position, name in enumerate(RAW.split(", "), start=1)
)

LANDED_ROWS = f"""
WITH lines AS (
    SELECT file_name, list_transform(
        regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')) AS fields
    FROM raw_lines WHERE trim(line_text, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) > 1)
SELECT {_FIELDS}, file_name AS source_file FROM lines"""

GOLD_FROM_LANDING = aggregate_hourly_sql(
    clean_bronze_sql(f"SELECT *, 0 AS ingested_at FROM ({LANDED_ROWS})")
)

HOURS_WITHIN_GRACE = aggregate_hourly_sql(
    """FROM silver_readings
    WHERE ingested_at BETWEEN timestamp AND date_trunc('hour', timestamp) + INTERVAL 7 HOUR"""
)

ALERTS = f"""
WITH RECURSIVE hot AS (SELECT * FROM {TIMED_READINGS} WHERE temperature_celsius > 150),
alerts AS (
    SELECT machine_id, min(us) AS us FROM hot GROUP BY ALL
    UNION ALL
    SELECT a.machine_id, min(h.us) FROM alerts a
    JOIN hot h ON h.machine_id = a.machine_id AND h.us >= a.us + 3600000000 GROUP BY ALL)
SELECT h.machine_id, min(timestamp) AS alert_at,
    arg_min(temperature_celsius, h.us) AS temperature_celsius, count(*) - 1 AS suppressed_count,
    max(temperature_celsius) AS peak_temp
FROM hot h ASOF JOIN alerts a ON h.machine_id = a.machine_id AND h.us >= a.us
GROUP BY h.machine_id, a.us"""

SLIDING_WINDOWS = f"""
SELECT machine_id,
    time_bucket(INTERVAL 15 MINUTE, timestamp) - back * INTERVAL 15 MINUTE AS window_start,
    count(*) AS reading_count, count(*) FILTER (status = 'ERROR') AS error_count,
    error_count / reading_count AS error_share, avg({finite_or_null_sql("temperature_celsius")}) AS avg_temp,
    max({finite_or_null_sql("temperature_celsius")}) AS max_temp
FROM (SELECT *, unnest(range(4)) AS back FROM {TIMED_READINGS}) GROUP BY 1, 2"""

OPERATING_RUNS = f"""
WITH steps AS (SELECT *, (us - lag(us) OVER {MACHINE_TIME_WINDOW} <= 9e8) IS NOT TRUE AS starts FROM {TIMED_READINGS})
SELECT machine_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS reading_count, count(*) FILTER (status = 'ERROR') AS error_count,
    max(temperature_celsius) AS max_temp
FROM (SELECT *, sum(starts::INT) OVER {MACHINE_TIME_WINDOW} AS run FROM steps) GROUP BY machine_id, run"""

MACHINE_STATES = f"""
SELECT machine_id, timestamp AS last_seen, {VALUES},
    max(timestamp) FILTER (status = 'ERROR') OVER w AS last_error_at,
    count(*) OVER w AS reading_count, timestamp < max(timestamp) OVER () - INTERVAL 6 HOUR AS silent
FROM silver_readings WHERE timestamp <= ingested_at
WINDOW w AS (PARTITION BY machine_id) QUALIFY timestamp = max(timestamp) OVER w"""
