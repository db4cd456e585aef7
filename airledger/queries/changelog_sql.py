"""DuckDB SQL equivalents of the change log queries."""

from airledger.queries.common_sql import (
    ALL_RECORDS,
    CHANGES,
    LANDED_RECORDS,
    READING_COLUMNS,
    TOPIC_RECORDS,
    at,
    build_bronze_by_op_sql,
    day,
    millis_to_timestamp,
    build_latest_changes_sql,
    timestamp_to_millis,
    period,
    build_current_state_sql,
)
from airledger.schemas import READING_FIELDS

_LOG_WINDOW = (
    "WINDOW log AS (PARTITION BY event_id ORDER BY kafka_offset, kafka_partition)"
)
_PARSED_RECORDS = build_bronze_by_op_sql(LANDED_RECORDS)

DEDUPE_DELIVERIES = (
    f"SELECT *, count(*) AS deliveries FROM ({LANDED_RECORDS}) GROUP BY ALL"
)

COMPACT_CHANGE_LOG = f"""
SELECT kafka_partition, kafka_offset, event_id, create_time_ms, record_content
FROM (SELECT DISTINCT * FROM ({LANDED_RECORDS}))
JOIN (SELECT DISTINCT kafka_partition, kafka_offset, event_id FROM ({_PARSED_RECORDS})) USING (kafka_partition, kafka_offset)
{_LOG_WINDOW}
QUALIFY event_id IS NULL OR create_time_ms >= {timestamp_to_millis(at("2025-12-30 00:00"))} OR lead(kafka_offset) OVER log IS NULL"""

CURRENT_STATE = build_current_state_sql(LANDED_RECORDS)

READINGS_AS_OF = build_current_state_sql(
    f"SELECT * FROM ({LANDED_RECORDS}) WHERE create_time_ms < {timestamp_to_millis(at('2025-12-30 00:00'))}"
)

READING_HISTORY = f"""
SELECT event_id, (row_number() OVER log)::INTEGER AS version, {READING_COLUMNS}, created_at AS valid_from, valid_to, is_current
FROM (SELECT *, lead(created_at) OVER log AS valid_to, lead(kafka_offset) OVER log IS NULL AS is_current
    FROM ({CHANGES}) {_LOG_WINDOW})
WHERE op_type IS DISTINCT FROM 'd' {_LOG_WINDOW}"""

MERGE_CHANGES_INTO_REPLICA = f"""
WITH taken AS (
    SELECT * REPLACE (stored AS temperature)
    FROM (SELECT *, TRY_CAST(temperature::VARCHAR AS DECIMAL(5, 2)) AS stored FROM ({CHANGES}))
    WHERE created_at >= {at("2025-12-30 00:00")} AND (op_type = 'd' OR (length(device_id) <= 50
        AND latitude IS NOT NULL AND longitude IS NOT NULL AND (temperature IS NULL OR stored IS NOT NULL))))
SELECT * FROM sensor_readings_prior WHERE id NOT IN (SELECT event_id FROM taken)
UNION ALL SELECT event_id, {READING_COLUMNS} FROM ({build_latest_changes_sql("FROM taken")}) WHERE op_type IS DISTINCT FROM 'd'"""

_CHANGED_FIELDS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER log, '{name.removeprefix('event_')}', NULL)"
    for name in READING_FIELDS
)
FIELD_CHANGE_AUDIT = f"""
SELECT kafka_partition, kafka_offset, event_id, created_at AS changed_at, concat_ws(',', {_CHANGED_FIELDS}) AS changed_fields,
    lag(aqi) OVER log AS old_aqi, aqi AS new_aqi, lag(temperature) OVER log AS old_temperature,
    temperature AS new_temperature
FROM ({CHANGES}) {_LOG_WINDOW}
QUALIFY changed_fields <> '' AND op_type IS DISTINCT FROM 'd' AND lag(coalesce(op_type, '')) OVER log <> 'd'"""

CHANGE_SEQUENCE_AUDIT = f"""
WITH ops AS (SELECT kafka_partition, kafka_offset, event_id, op_type FROM ({CHANGES}))
SELECT *, NULL AS previous_op, 'unknown_op' AS problem FROM ops WHERE coalesce(op_type, '') NOT IN ('r', 'c', 'u', 'd')
UNION ALL
SELECT *, CASE WHEN op_type IN ('u', 'd') AND previous_op IS NULL THEN 'missing_insert'
    WHEN op_type IN ('u', 'd') AND previous_op = 'd' THEN 'after_delete'
    WHEN op_type IN ('r', 'c') AND previous_op IN ('r', 'c', 'u') THEN 'double_insert' END AS problem
FROM (SELECT *, lag(op_type) OVER log AS previous_op FROM ops WHERE op_type IN ('r', 'c', 'u', 'd') {_LOG_WINDOW})
WHERE problem IS NOT NULL"""

OFFSET_GAPS = f"""
SELECT kafka_partition, lag(kafka_offset) OVER log + 1 AS first_missing, kafka_offset - 1 AS last_missing,
    kafka_offset - lag(kafka_offset) OVER log - 1 AS missing_records,
    lag(created_at) OVER log AS created_before, created_at AS created_after
FROM (SELECT *, {millis_to_timestamp("create_time_ms")} AS created_at FROM ({LANDED_RECORDS}))
WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_records > 0"""

LANDING_LAG = f"""
WITH landed AS (
    SELECT kafka_partition, max(kafka_offset) AS last_landed_offset,
        max({millis_to_timestamp("create_time_ms")}) AS last_landed_at
    FROM ({LANDED_RECORDS}) GROUP BY ALL),
waiting AS (FROM ({TOPIC_RECORDS}) ANTI JOIN ({LANDED_RECORDS}) USING (kafka_partition, kafka_offset))
SELECT kafka_partition, last_landed_offset, last_landed_at, count(DISTINCT kafka_offset) AS waiting,
    count(DISTINCT kafka_offset) FILTER (kafka_offset < last_landed_offset) AS skipped,
    min({millis_to_timestamp("create_time_ms")}) AS waiting_since
FROM landed FULL JOIN waiting USING (kafka_partition) GROUP BY ALL"""

CHANGE_THROUGHPUT_HOURLY = f"""
SELECT kafka_partition, {period(millis_to_timestamp("kafka_ingest_timestamp_ms"), 3600)} AS hour_start,
    sum(copies)::BIGINT AS deliveries, count(*) AS records,
    count(*) FILTER (op_type = 'r') AS snapshots, count(*) FILTER (op_type = 'c') AS inserts,
    count(*) FILTER (op_type = 'u') AS updates, count(*) FILTER (op_type = 'd') AS deletes,
    count(*) FILTER (coalesce(op_type, '') NOT IN ('r', 'c', 'u', 'd')) AS others,
    avg(kafka_ingest_timestamp_ms - cdc_timestamp_ms) AS avg_lag_ms,
    max(kafka_ingest_timestamp_ms - cdc_timestamp_ms) AS max_lag_ms
FROM (SELECT *, count(*) AS copies FROM ({_PARSED_RECORDS}) GROUP BY ALL) GROUP BY ALL"""

_RECORDS_BEFORE_SNAPSHOT = f"SELECT * FROM ({ALL_RECORDS}) WHERE create_time_ms < {timestamp_to_millis(at('2026-01-06 00:00'))}"
_DIFFERING_FIELDS = ", ".join(
    f"if(source.{name} IS DISTINCT FROM replica.{name}, '{name}', NULL)"
    for name in READING_FIELDS
)
RECONCILE_ROWS = f"""
SELECT coalesce(id, event_id) AS id,
    CASE WHEN event_id IS NULL THEN 'missing_in_replica' WHEN source.id IS NULL THEN 'extra_in_replica'
        ELSE 'different' END AS status,
    if(status = 'different', concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS differing_columns
FROM sensor_readings AS source FULL JOIN ({build_current_state_sql(_RECORDS_BEFORE_SNAPSHOT)}) AS replica ON id = event_id
WHERE differing_columns IS DISTINCT FROM ''"""

RECONCILE_DAILY_TOTALS = f"""
SELECT *, (source_rows, source_devices, source_aqi_sum) = (replica_rows, replica_devices, replica_aqi_sum) AS in_step
FROM (
    SELECT {day("event_timestamp")} AS event_date,
        count(*) FILTER (dumped) AS source_rows, count(*) FILTER (NOT dumped) AS replica_rows,
        count(DISTINCT device_id) FILTER (dumped) AS source_devices,
        count(DISTINCT device_id) FILTER (NOT dumped) AS replica_devices,
        coalesce(sum(aqi) FILTER (dumped), 0)::BIGINT AS source_aqi_sum,
        coalesce(sum(aqi) FILTER (NOT dumped), 0)::BIGINT AS replica_aqi_sum
    FROM (SELECT true AS dumped, device_id, aqi, event_timestamp FROM sensor_readings
        UNION ALL SELECT false, device_id, aqi, event_timestamp FROM ({CURRENT_STATE}))
    GROUP BY ALL)"""
