"""Expected output of the data quality checks as DuckDB SQL."""

from thermocline.plans.sql import (
    DEDUP_ORDER,
    BRONZE_WITH_MACHINE_ID,
    PARSED_BRONZE,
    RAW,
    VALUES,
    parse_timestamp_sql,
)

DISCARDED_ROWS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY machine_id, {parse_timestamp_sql("timestamp")}
        ORDER BY ingested_at DESC, try_cast(temperature_celsius AS DOUBLE) DESC NULLS LAST,
            try_cast(vibration_ms2 AS DOUBLE) DESC NULLS LAST,
            try_cast(pressure_bar AS DOUBLE) DESC NULLS LAST, status DESC NULLS LAST,
            source_file DESC, timestamp DESC NULLS LAST, {DEDUP_ORDER}) AS place
    FROM bronze_readings)
SELECT * EXCLUDE (place), CASE
    WHEN machine_id IS NULL THEN 'no_machine' WHEN place > 1 THEN 'superseded'
    WHEN temperature_celsius IS NULL THEN 'missing_temperature'
    WHEN try_cast(temperature_celsius AS DOUBLE) IS NULL THEN 'unreadable_temperature' END AS reason
FROM ranked WHERE reason IS NOT NULL"""

FILE_ROW_OUTCOMES = f"""
WITH fates AS (
    SELECT ingested_at, source_file, CASE
        WHEN machine_id IS NULL THEN 'no_machine'
        WHEN first(ingested_at) OVER w > ingested_at THEN 'replaced_later'
        WHEN row_number() OVER w > 1 THEN 'repeated_in_run'
        WHEN temperature_celsius IS NULL THEN 'no_temperature' ELSE 'kept' END AS fate
    FROM ({PARSED_BRONZE}) WINDOW w AS (PARTITION BY machine_id, timestamp ORDER BY {DEDUP_ORDER}))
SELECT ingested_at, source_file, count(*) AS received,
    count(*) FILTER (fate = 'no_machine') AS no_machine,
    count(*) FILTER (fate = 'replaced_later') AS replaced_later,
    count(*) FILTER (fate = 'repeated_in_run') AS repeated_in_run,
    count(*) FILTER (fate = 'no_temperature') AS no_temperature,
    count(*) FILTER (fate = 'kept') AS kept
FROM fates GROUP BY ALL"""

CONFLICTING_KEYS = f"""
SELECT machine_id, timestamp, count(*) AS copy_count,
    count(DISTINCT ({VALUES})) AS variant_count, count(DISTINCT ingested_at) AS run_count,
    min(temperature_celsius) AS min_temp, max(temperature_celsius) AS max_temp,
    count(*) FILTER (temperature_celsius > 150) NOT IN (0, count(*)) AS spike_at_risk,
    count(temperature_celsius) NOT IN (0, count(*)) AS loss_at_risk
FROM ({BRONZE_WITH_MACHINE_ID}) GROUP BY machine_id, timestamp HAVING variant_count > 1"""

FILE_VALIDATION_RESULTS = f"""
WITH faults AS (
    SELECT ingested_at, source_file, coalesce(trim(machine_id, ' '), '') = '' AS bad_id,
        timestamp IS NULL AS bad_time, isfinite(temperature_celsius) IS NOT TRUE AS bad_temperature
    FROM ({PARSED_BRONZE}))
SELECT ingested_at, source_file, count(*) AS row_count, count(*) FILTER (bad_id) AS bad_ids,
    count(*) FILTER (bad_time) AS bad_times, count(*) FILTER (bad_temperature) AS bad_temperatures,
    count(*) FILTER (bad_id OR bad_time OR bad_temperature) AS unusable,
    unusable * 10 > row_count AS held
FROM faults GROUP BY ingested_at, source_file"""

LINE_FINDINGS = f"""
WITH lines AS (
    SELECT file_name, trim(line_text, ' ') = '' AS blank,
        line_text = '{RAW.replace(" ", "")}' AS expected,
        line_no = min(line_no) FILTER (NOT blank) OVER (PARTITION BY file_name) AS header,
        NOT blank AND NOT header AS data,
        len(string_split(array_to_string(
            list_filter(string_split(line_text, '"'), lambda part, i: i % 2 = 1), ''), ','
        )) AS fields
    FROM raw_lines)
SELECT file_name, count(*) FILTER (header AND expected) = 1 AS header_ok,
    count(*) FILTER (blank) AS blank_lines, count(*) FILTER (data) AS data_lines,
    count(*) FILTER (data AND fields < 6) AS short_lines,
    count(*) FILTER (data AND fields > 6) AS long_lines,
    count(*) FILTER (data AND expected) AS repeated_headers
FROM lines GROUP BY file_name"""

COLUMN_PROFILES = f"""
WITH cells AS (
    SELECT ingested_at::DATE AS ingest_day, column_name, text,
        column_name NOT IN ('machine_id', 'timestamp', 'status') AS is_measure,
        CASE WHEN is_measure THEN try_cast(text AS DOUBLE) END AS number
    FROM bronze_readings UNPIVOT INCLUDE NULLS (text FOR column_name IN ({RAW})))
SELECT ingest_day, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
    count(text) FILTER (CASE WHEN is_measure THEN number IS NULL
        WHEN column_name = 'timestamp' THEN {parse_timestamp_sql("text")} IS NULL END) AS unreadable_count,
    count(*) FILTER (NOT isfinite(number)) AS nonfinite_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM cells GROUP BY ingest_day, column_name"""

ARRIVAL_LAGS = f"""
WITH arrivals AS (
    SELECT min(ingested_at)::DATE AS ingest_day,
        (epoch_us(min(ingested_at)) - epoch_us(timestamp)) / 1e6 AS lag
    FROM ({BRONZE_WITH_MACHINE_ID}) WHERE timestamp IS NOT NULL GROUP BY machine_id, timestamp),
days AS (
    SELECT ingest_day, count(*) AS reading_count, count(*) FILTER (lag < 0) AS future_count,
        count(*) FILTER (lag > 21600) AS late_count, list_sort(list(lag) FILTER (lag >= 0)) AS lags
    FROM arrivals GROUP BY ingest_day)
SELECT * EXCLUDE (lags), lags[(50 * len(lags) + 99) // 100] AS median_lag,
    lags[(95 * len(lags) + 99) // 100] AS p95_lag, lags[(99 * len(lags) + 99) // 100] AS p99_lag
FROM days"""

SENDER_FINDINGS = """
WITH senders AS (
    SELECT machine_id, count(*) AS n, max(ingested_at) AS last_ingested_at
    FROM bronze_readings WHERE machine_id IS NOT NULL GROUP BY ALL),
ids AS (
    SELECT machine_id, CASE WHEN n IS NULL THEN 'silent'
        WHEN m.machine_id IS NULL THEN 'unregistered' ELSE 'reporting' END AS finding,
        coalesce(n, 0) AS row_count, last_ingested_at
    FROM senders FULL JOIN machines m USING (machine_id))
SELECT *, (
    SELECT min(m.machine_id) FROM machines m
    WHERE finding = 'unregistered' AND upper(regexp_replace(m.machine_id, '[^A-Za-z0-9]', '', 'g'))
        = nullif(upper(regexp_replace(ids.machine_id, '[^A-Za-z0-9]', '', 'g')), '')
) AS suggested_id
FROM ids"""

FILLED_SLOTS = """
WITH slots AS (
    SELECT machine_id, timestamp::DATE AS day,
        hour(timestamp) * 12 + minute(timestamp) // 5 AS slot, count(*) AS n
    FROM silver_readings GROUP BY ALL),
days AS (
    SELECT machine_id, day, sum(n) AS n, count(*) AS filled,
        greatest(max(skipped), 287 - max(slot)) AS longest
    FROM (SELECT *, slot - lag(slot, 1, -1) OVER (PARTITION BY machine_id, day ORDER BY slot) - 1
        AS skipped FROM slots)
    GROUP BY ALL)
SELECT machine_id, day, coalesce(n, 0)::BIGINT AS reading_count,
    coalesce(filled, 0)::INT AS filled_slots, filled_slots / 288 AS completeness,
    coalesce(longest, 288)::INT AS longest_empty_slots
FROM (SELECT machine_id, DATE '2026-03-25' + unnest(range(7))::INT AS day FROM machines)
LEFT JOIN days USING (machine_id, day)"""

FLATLINE_RUNS = """
WITH steps AS (
    SELECT machine_id, measure, timestamp, value,
        (value = lag(value) OVER w AND timestamp <= lag(timestamp) OVER w + INTERVAL 15 MINUTE)
            IS NOT TRUE AS starts
    FROM silver_readings UNPIVOT INCLUDE NULLS (
        value FOR measure IN (temperature_celsius, vibration_ms2, pressure_bar))
    WHERE timestamp IS NOT NULL WINDOW w AS (PARTITION BY machine_id, measure ORDER BY timestamp))
SELECT machine_id, measure, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    min(value) AS stuck_value, count(*) AS reading_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY machine_id, measure ORDER BY timestamp) AS run
    FROM steps)
WHERE isfinite(value) GROUP BY machine_id, measure, run
HAVING ended_at >= started_at + INTERVAL 30 MINUTE"""
