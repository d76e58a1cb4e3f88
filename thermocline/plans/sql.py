"""Expected output of the layer jobs as DuckDB SQL, excluding run timestamp columns.

Each function wraps a query in one pipeline step; other packages build on them. All queries
require the connection time zone to be UTC.
"""

RAW = "machine_id, timestamp, temperature_celsius, vibration_ms2, pressure_bar, status"
VALUES = "temperature_celsius, vibration_ms2, pressure_bar, status"
VALUE_ORDER = """temperature_celsius DESC NULLS LAST, vibration_ms2 DESC NULLS LAST,
    pressure_bar DESC NULLS LAST, status DESC NULLS LAST"""
DEDUP_ORDER = f"ingested_at DESC, {VALUE_ORDER}, source_file DESC"


def parse_timestamp_sql(column: str) -> str:
    return f"try_cast(trim({column}) AS TIMESTAMPTZ)"


def parse_rows_sql(query: str) -> str:
    return f"""
    SELECT * REPLACE (
        {parse_timestamp_sql("timestamp")} AS timestamp,
        try_cast(temperature_celsius AS DOUBLE) AS temperature_celsius,
        try_cast(vibration_ms2 AS DOUBLE) AS vibration_ms2,
        try_cast(pressure_bar AS DOUBLE) AS pressure_bar)
    FROM ({query})"""


def deduplicate_sql(query: str, order_by: str = DEDUP_ORDER) -> str:
    return f"""
    SELECT * FROM ({query})
    QUALIFY row_number() OVER (PARTITION BY machine_id, timestamp ORDER BY {order_by}) = 1"""


def filter_valid_sql(query: str) -> str:
    return f"""
    SELECT * FROM ({query}) WHERE machine_id IS NOT NULL AND temperature_celsius IS NOT NULL"""


def clean_bronze_sql(bronze_query: str) -> str:
    return filter_valid_sql(deduplicate_sql(parse_rows_sql(bronze_query)))


def aggregate_hourly_sql(silver_query: str) -> str:
    return f"""
    SELECT machine_id, date_trunc('hour', timestamp) AS hour,
        avg(temperature_celsius) AS avg_temp, max(temperature_celsius) AS max_temp,
        avg(vibration_ms2) AS avg_vibration, avg(pressure_bar) AS avg_pressure,
        count(*) AS reading_count, count(*) FILTER (status = 'ERROR') AS error_count,
        max(temperature_celsius) > 150 AS anomaly_flag
    FROM ({silver_query}) GROUP BY ALL"""


def _with_delivery(table: str) -> str:
    return f"""
    FROM bronze_readings UNION ALL BY NAME
    SELECT nullif(COLUMNS(*), ''), TIMESTAMPTZ '9999-01-01' AS ingested_at,
        'sensor_data_raw.csv' AS source_file
    FROM {table}"""


def _gold_before(cutoff: str) -> str:
    return aggregate_hourly_sql(
        clean_bronze_sql(f"FROM bronze_readings WHERE ingested_at < '{cutoff}'")
    )


DELIVERED_TEXT = "SELECT nullif(COLUMNS(*), '') FROM raw_readings"
BRONZE_WITH_DELIVERY = (
    f"SELECT * EXCLUDE (ingested_at) FROM ({_with_delivery('raw_readings')})"
)

PARSED_BRONZE = parse_rows_sql("FROM bronze_readings")
BRONZE_WITH_MACHINE_ID = f"SELECT * FROM ({PARSED_BRONZE}) WHERE machine_id IS NOT NULL"
BRONZE_WITH_TEMPERATURE = (
    f"SELECT * FROM ({PARSED_BRONZE}) WHERE temperature_celsius IS NOT NULL"
)
DEDUPLICATED_BRONZE = deduplicate_sql(PARSED_BRONZE)
CLEANED_BRONZE = clean_bronze_sql("FROM bronze_readings")

TYPED_MEASURES = """
SELECT * REPLACE (
    try_cast(temperature_celsius AS DOUBLE) AS temperature_celsius,
    try_cast(vibration_ms2 AS DOUBLE) AS vibration_ms2,
    try_cast(pressure_bar AS DOUBLE) AS pressure_bar)
FROM bronze_readings"""
TYPED_TIMES = f"SELECT * REPLACE ({parse_timestamp_sql('timestamp')} AS timestamp) FROM bronze_readings"

STORED_SILVER = "SELECT * FROM silver_readings"
WIDE_DELIVERY = "SELECT * FROM raw_readings_wide"
PADDED_DELIVERY = (
    "SELECT *, NULL::TEXT AS humidity_pct, NULL::TEXT AS firmware FROM raw_readings"
)
BOTH_DELIVERIES = f"{WIDE_DELIVERY} UNION ALL {PADDED_DELIVERY}"

READING_HOURS = """
SELECT machine_id, timestamp, date_trunc('hour', timestamp) AS hour FROM silver_readings"""

HOURLY_METRICS = aggregate_hourly_sql("FROM silver_readings")
HOURLY_ROLLUP = f"SELECT * EXCLUDE (anomaly_flag) FROM ({HOURLY_METRICS})"
HOURLY_MEANS = f"SELECT machine_id, hour, COLUMNS('^avg_') FROM ({HOURLY_METRICS})"
HOURLY_PEAKS = f"SELECT machine_id, hour, max_temp FROM ({HOURLY_METRICS})"
HOURLY_COUNTS = f"SELECT machine_id, hour, reading_count FROM ({HOURLY_METRICS})"
HOURLY_ERRORS = f"SELECT machine_id, hour, error_count FROM ({HOURLY_METRICS})"
HOURLY_FLAGS = (
    f"SELECT machine_id, hour, max_temp, anomaly_flag FROM ({HOURLY_METRICS})"
)

GOLD_FROM_BRONZE = aggregate_hourly_sql(CLEANED_BRONZE)
REFRESHED_SILVER = clean_bronze_sql(_with_delivery("raw_readings"))
REFRESHED_GOLD = aggregate_hourly_sql(REFRESHED_SILVER)

LAYER_COUNTS = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_readings
UNION ALL SELECT 'silver', count(*) FROM silver_readings
UNION ALL SELECT 'gold', count(*) FROM ({HOURLY_METRICS})"""

RERUN_COUNTS = f"""
WITH silver AS ({clean_bronze_sql(f"SELECT *, 0 AS ingested_at, '' AS source_file FROM ({DELIVERED_TEXT})")})
SELECT run_no, unnest(['bronze', 'silver', 'gold']) AS layer,
    unnest([run_no * (SELECT count(*) FROM raw_readings), (SELECT count(*) FROM silver),
        (SELECT count(*) FROM ({aggregate_hourly_sql("FROM silver")}))]) AS row_count
FROM (VALUES (1), (2)) runs(run_no)"""

_WIDE_ORDER = f"{DEDUP_ORDER}, humidity_pct DESC NULLS LAST, firmware DESC NULLS LAST"
WIDENED_SILVER = f"""
SELECT {RAW}, humidity_pct, firmware
FROM ({filter_valid_sql(deduplicate_sql(parse_rows_sql(_with_delivery("raw_readings_wide")), _WIDE_ORDER))})"""

_DEDUPLICATED_MERGE_ROWS = deduplicate_sql(
    f"SELECT * EXCLUDE (processed_at) FROM silver_readings UNION ALL {BRONZE_WITH_MACHINE_ID}"
)
MERGED_SILVER = filter_valid_sql(_DEDUPLICATED_MERGE_ROWS)

SILVER_CHANGES = f"""
SELECT coalesce(o.machine_id, n.machine_id) AS machine_id,
    coalesce(o.timestamp, n.timestamp) AS timestamp,
    CASE WHEN o.machine_id IS NULL THEN 'insert' WHEN n.machine_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_type,
    o.temperature_celsius AS old_temp, n.temperature_celsius AS new_temp,
    o.vibration_ms2 AS old_vibration, n.vibration_ms2 AS new_vibration,
    o.pressure_bar AS old_pressure, n.pressure_bar AS new_pressure,
    o.status AS old_status, n.status AS new_status
FROM silver_readings o FULL JOIN ({MERGED_SILVER}) n
    ON o.machine_id = n.machine_id AND o.timestamp IS NOT DISTINCT FROM n.timestamp
WHERE (old_temp, old_vibration, old_pressure, old_status)
    IS DISTINCT FROM (new_temp, new_vibration, new_pressure, new_status)"""

UPDATED_GOLD = f"""
SELECT g.*, t.machine_id IS NOT NULL AS touched
FROM ({aggregate_hourly_sql(MERGED_SILVER)}) g
LEFT JOIN (SELECT DISTINCT machine_id, date_trunc('hour', timestamp) AS hour
    FROM ({PARSED_BRONZE})) t
    ON g.machine_id = t.machine_id AND g.hour IS NOT DISTINCT FROM t.hour"""

BACKFILLED_GOLD = f"""
SELECT * FROM ({_gold_before("2026-04-05")}) WHERE hour::DATE IS DISTINCT FROM DATE '2026-04-03'
UNION ALL SELECT * FROM ({GOLD_FROM_BRONZE}) WHERE hour::DATE = DATE '2026-04-03'"""

RESTATED_HOURS = f"""
SELECT machine_id, hour,
    coalesce(o.reading_count, 0) AS old_reading_count,
    coalesce(n.reading_count, 0) AS new_reading_count,
    coalesce(o.error_count, 0) AS old_error_count, coalesce(n.error_count, 0) AS new_error_count,
    o.max_temp AS old_max_temp, n.max_temp AS new_max_temp,
    coalesce(o.anomaly_flag, false) <> coalesce(n.anomaly_flag, false) AS flag_flipped
FROM ({_gold_before("2026-04-05 01:00:00")}) o
FULL JOIN ({GOLD_FROM_BRONZE}) n USING (machine_id, hour)
WHERE hour < '2026-04-05' AND (old_reading_count, old_error_count, old_max_temp)
    IS DISTINCT FROM (new_reading_count, new_error_count, new_max_temp)"""

READING_VERSIONS = f"""
WITH per_run AS (
    SELECT * FROM ({BRONZE_WITH_MACHINE_ID})
    QUALIFY row_number() OVER (
        PARTITION BY machine_id, timestamp, ingested_at ORDER BY {VALUE_ORDER}) = 1),
changes AS (
    SELECT * FROM per_run WINDOW w AS (PARTITION BY machine_id, timestamp ORDER BY ingested_at)
    QUALIFY ({VALUES}) IS DISTINCT FROM lag(({VALUES})) OVER w)
SELECT machine_id, timestamp, (row_number() OVER w)::INT AS version_no, {VALUES},
    ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY machine_id, timestamp ORDER BY ingested_at)"""

POINT_IN_TIME_SILVER = f"""
SELECT {RAW} FROM ({clean_bronze_sql("FROM bronze_readings WHERE ingested_at <= '2026-04-05'")})"""

INGEST_DAY_COUNTS = f"""
SELECT ingested_at::DATE AS ingest_day, count(*) AS row_count,
    count(DISTINCT ({RAW}, ingested_at, source_file)) AS distinct_rows,
    count(DISTINCT ingested_at) AS run_count
FROM bronze_readings GROUP BY ALL"""

RETENTION_COUNTS = """
SELECT machine_id, count(*) FILTER (NOT expired) AS kept_count,
    count(*) FILTER (expired) AS archived_count,
    min(timestamp) FILTER (NOT expired) AS oldest_kept,
    max(timestamp) FILTER (expired) AS newest_archived
FROM (SELECT *, coalesce(timestamp < '2026-03-28', false) AS expired FROM silver_readings)
GROUP BY ALL"""


def _published_counts_sql(run_no: int, bronze_query: str, raw_table: str) -> str:
    return f"""
    SELECT {run_no} AS run_no, machine_id,
        count(*) FILTER (layer = 'raw') AS raw_rows,
        count(*) FILTER (layer = 'bronze') AS bronze_rows,
        count(*) FILTER (layer = 'silver') AS silver_rows,
        count(*) FILTER (layer = 'gold') AS gold_rows,
        coalesce(sum(reading_count), 0)::BIGINT AS gold_readings,
        count(*) FILTER (anomaly_flag) AS flagged_hours
    FROM (
        SELECT 'raw' AS layer, nullif(machine_id, '') AS machine_id FROM {raw_table}
        UNION ALL BY NAME SELECT 'bronze' AS layer, machine_id FROM ({bronze_query})
        UNION ALL BY NAME SELECT 'silver' AS layer, machine_id FROM ({clean_bronze_sql(bronze_query)})
        UNION ALL BY NAME SELECT 'gold' AS layer, * FROM ({aggregate_hourly_sql(clean_bronze_sql(bronze_query))}))
    GROUP BY ALL"""


_WITH_TWO_DELIVERIES = f"""
FROM ({_with_delivery("raw_readings")}) UNION ALL BY NAME
SELECT nullif(COLUMNS(*), ''), TIMESTAMPTZ '9999-01-02' AS ingested_at, '' AS source_file
FROM (SELECT {RAW} FROM raw_readings_wide)"""

PUBLISHED_COUNTS = f"""
{_published_counts_sql(1, _with_delivery("raw_readings"), "raw_readings")}
UNION ALL {_published_counts_sql(2, _WITH_TWO_DELIVERIES, "raw_readings_wide")}"""

MIGRATED_GOLD = f"""
SELECT 'copied' AS stage, 'orc' AS stored_format, * FROM ({GOLD_FROM_BRONZE})
UNION ALL SELECT 'refreshed', 'orc', * FROM ({REFRESHED_GOLD})
UNION ALL SELECT 'old', 'parquet', * FROM ({GOLD_FROM_BRONZE})"""

ROLLED_BACK_SILVER = f"""
WITH judged AS (
    SELECT *, 10 * count(*) FILTER (
        coalesce(trim(machine_id, ' '), '') = '' OR timestamp IS NULL
        OR isfinite(temperature_celsius) IS NOT TRUE) OVER file > count(*) OVER file AS held
    FROM ({PARSED_BRONZE}) WINDOW file AS (PARTITION BY ingested_at, source_file)),
marked AS (
    SELECT *, first(held) OVER (PARTITION BY machine_id, timestamp ORDER BY {DEDUP_ORDER}) AS restored
    FROM judged)
SELECT * EXCLUDE (held) FROM ({filter_valid_sql(deduplicate_sql("FROM marked WHERE NOT held"))})"""

_NORMALISED_ID = (
    "nullif(upper(regexp_replace(machine_id, '[^A-Za-z0-9]', '', 'g')), '')"
)
REPAIRED_SILVER = f"""
WITH spellings AS (
    SELECT {_NORMALISED_ID} AS bare, min(machine_id) AS intended FROM machines GROUP BY ALL),
moved AS (
    SELECT silver_readings.* EXCLUDE (processed_at) REPLACE (
        CASE WHEN machine_id IN (SELECT machine_id FROM machines) THEN machine_id
            ELSE coalesce(intended, machine_id) END AS machine_id),
        silver_readings.machine_id AS sent_as
    FROM silver_readings LEFT JOIN spellings ON bare = {_NORMALISED_ID})
SELECT * EXCLUDE (sent_as), nullif(sent_as, machine_id) AS original_id,
    count(*) OVER (PARTITION BY machine_id, timestamp) AS merged_rows
FROM moved
QUALIFY row_number() OVER (
    PARTITION BY machine_id, timestamp ORDER BY {DEDUP_ORDER}, sent_as DESC) = 1"""
