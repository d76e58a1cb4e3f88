"""DuckDB reference queries that compute exact results for the approximate queries."""

from thermocline.analytics.sql import TIMED_READINGS
from thermocline.plans.sql import BRONZE_WITH_MACHINE_ID, parse_rows_sql

SORTED_MEASURES = f"""
SELECT day, measure, list(value ORDER BY value) AS ascending
FROM {TIMED_READINGS} UNPIVOT (value FOR measure IN (temperature_celsius, vibration_ms2, pressure_bar))
WHERE isfinite(value) GROUP BY measure, ROLLUP (day)"""

DISTINCT_KEYS = f"""
WITH copies AS (
    SELECT ingested_at::DATE AS ingest_day, (machine_id, timestamp) AS key
    FROM ({BRONZE_WITH_MACHINE_ID}))
SELECT ingest_day, count(*) AS row_count, count(DISTINCT key) AS day_keys,
    (SELECT count(DISTINCT key) FROM copies c WHERE c.ingest_day <= copies.ingest_day) AS total_keys
FROM copies GROUP BY ingest_day"""

ACTIVE_MACHINES = f"""
SELECT DISTINCT hour, count(DISTINCT machine_id) OVER w AS active_machines,
    count(DISTINCT machine_id) FILTER (status = 'ERROR') OVER w AS error_machines,
    count(DISTINCT machine_id) FILTER (temperature_celsius > 150) OVER w AS overheated_machines
FROM {TIMED_READINGS} WINDOW w AS (ORDER BY hour RANGE INTERVAL 23 HOUR PRECEDING)"""

SENDER_ROWS = """
SELECT ingested_at::DATE AS ingest_day, machine_id, count(*) AS sent,
    (sum(count(*)) OVER (PARTITION BY ingest_day))::BIGINT AS day_rows
FROM bronze_readings WHERE machine_id IS NOT NULL GROUP BY 1, 2"""

SEEN_KEYS = f"""
SELECT machine_id, timestamp, count(*) AS copy_count, EXISTS (
    FROM ({BRONZE_WITH_MACHINE_ID}) b WHERE b.machine_id = r.machine_id AND b.timestamp = r.timestamp
) AS seen
FROM ({parse_rows_sql("FROM raw_readings")}) r WHERE machine_id <> '' AND timestamp IS NOT NULL
GROUP BY machine_id, timestamp"""
