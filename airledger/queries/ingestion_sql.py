"""DuckDB SQL equivalents of the ingestion queries."""

from airledger.queries.common_sql import (
    ACCEPTED_MESSAGES,
    DISTINCT_ACCEPTED_MESSAGES,
    VALIDATED_MESSAGES,
    READING_COLUMNS,
    at,
    day,
    build_schema_drift_sql,
    timestamp_to_millis,
    period,
)

# Omits the id column because its values are arbitrary.
INGESTED_READINGS = f"SELECT kafka_partition, kafka_offset, {READING_COLUMNS} FROM ({ACCEPTED_MESSAGES})"

QUARANTINE_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, created_at, reason, message_value
FROM ({VALIDATED_MESSAGES}) WHERE reason IS NOT NULL"""

SALVAGE_QUARANTINE = f"""
SELECT kafka_partition, kafka_offset, {READING_COLUMNS}, reason FROM ({VALIDATED_MESSAGES})
WHERE reason IS NOT NULL AND length(device_id) <= 50 AND latitude IS NOT NULL AND longitude IS NOT NULL"""

_BACKUP_LINE = "translate(message_value, chr(13) || chr(10), '  ')"

BACKUP_TELEMETRY_HOURLY = f"""
SELECT year(utc)::INTEGER AS year, month(utc)::INTEGER AS month, day(utc)::INTEGER AS day,
    hour(utc)::INTEGER AS hour, {_BACKUP_LINE} AS line
FROM (SELECT *, make_timestamp(epoch_us(created_at)) AS utc FROM telemetry_messages)
WHERE message_value IS NOT NULL"""

TELEMETRY_FANOUT = f"""
SELECT {period("created_at", 3600)} AS arrival_hour, count(*) AS received, count(*) - count(reason) AS inserted,
    count(reason) AS quarantined, count(message_value) AS backed_up
FROM ({VALIDATED_MESSAGES}) GROUP BY ALL"""

BACKUP_RESTORE_RANGE = f"""
WITH lines AS (
    SELECT {_BACKUP_LINE} AS message_value, {period("created_at", 3600)} AS created_at FROM telemetry_messages
    WHERE created_at >= {at("2025-12-31 12:00")} AND created_at < {at("2026-01-01 12:00")})
SELECT created_at AS backup_hour, {READING_COLUMNS}
FROM (WITH telemetry_messages AS (FROM lines) {VALIDATED_MESSAGES}) WHERE reason IS NULL"""

BACKUP_COMPACTION = f"""
SELECT make_date(year, month, day) AS archive_date, count(DISTINCT hour)::INTEGER AS hours, count(*) AS line_count,
    count(DISTINCT line) AS distinct_lines, sum(length(line))::BIGINT AS total_chars
FROM ({BACKUP_TELEMETRY_HOURLY}) GROUP BY ALL"""

BACKFILL_CANDIDATES = f"""
SELECT {READING_COLUMNS}, kafka_partition, kafka_offset
FROM ({ACCEPTED_MESSAGES}) ANTI JOIN sensor_readings USING (device_id, event_timestamp)
WHERE device_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id, event_timestamp ORDER BY created_at, kafka_partition, kafka_offset) = 1"""

LATE_ARRIVALS = f"""
SELECT device_id, {day("created_at")} AS arrival_date, count(*) AS messages, count(*) - count(delay) AS untimed,
    count(*) FILTER (delay < -60e6) AS ahead, count(*) FILTER (delay BETWEEN -60e6 AND 300e6) AS on_time,
    count(*) FILTER (delay > 300e6 AND delay <= 86400e6) AS late, count(*) FILTER (delay > 86400e6) AS very_late
FROM (SELECT *, epoch_us(created_at) - epoch_us(device_time) AS delay FROM ({DISTINCT_ACCEPTED_MESSAGES})) GROUP BY ALL"""

DEVICE_CLOCK_OFFSETS = f"""
SELECT device_id, {day("created_at")} AS arrival_date,
    max(epoch_us(device_time) - epoch_us(created_at)) / 1e6 AS offset_seconds,
    CASE WHEN bool_and(device_time < {at("2000-01-01 00:00")}) THEN 'reset' WHEN offset_seconds > 60 THEN 'ahead'
        WHEN offset_seconds < -300 THEN 'behind' ELSE 'right' END AS clock,
    count(*) FILTER (device_time < {at("2000-01-01 00:00")}) AS reset_messages
FROM ({ACCEPTED_MESSAGES}) WHERE device_time IS NOT NULL GROUP BY device_id, arrival_date"""

MESSAGE_DRIFT_REPORT = build_schema_drift_sql(
    f"SELECT {timestamp_to_millis('created_at')} AS create_time_ms, message_value AS record_content FROM telemetry_messages",
    """CASE WHEN path IN ('device_id', 'timestamp') THEN 'string'
    WHEN path IN ('latitude', 'longitude', 'aqi', 'temperature') THEN 'number' END""",
)

DUPLICATE_READINGS = f"""
SELECT {READING_COLUMNS}, min(id) AS first_id, count(*) - 1 AS surplus_rows
FROM sensor_readings WHERE event_timestamp IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

DEVICE_ID_VARIANTS = """
SELECT device_id, count(*) AS readings, first(device_id) OVER by_use AS usual_id,
    first(count(*)) OVER by_use AS usual_readings
FROM sensor_readings GROUP BY device_id
WINDOW by_use AS (PARTITION BY lower(trim(device_id, ' ')) ORDER BY count(*) DESC, device_id)
QUALIFY device_id <> usual_id"""
