"""DuckDB SQL equivalents of the streaming monitors' final output, computed over entire topics."""

from airledger.queries.common_sql import (
    DISTINCT_ACCEPTED_MESSAGES,
    READING_COLUMNS,
    TOPIC_RECORDS,
    parse_json_object,
    at,
    build_changes_sql,
    build_latest_changes_sql,
    period,
    timestamp,
)
from airledger.queries.places_sql import GEOFENCES, DISTANCE_OUTSIDE_GEOFENCE
from airledger.schemas import READING_FIELDS

_ARRIVAL_WINDOW = "WINDOW arrival AS (PARTITION BY device_id ORDER BY created_at, kafka_partition, kafka_offset)"

STREAM_DEDUPE_READINGS = (
    f"SELECT DISTINCT {READING_COLUMNS} FROM ({DISTINCT_ACCEPTED_MESSAGES})"
)

STREAM_DEVICE_STATUS = f"""
SELECT {READING_COLUMNS}, min(created_at) OVER device AS first_heard_at, max(created_at) OVER device AS last_heard_at
FROM ({DISTINCT_ACCEPTED_MESSAGES}) WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (
    device ORDER BY event_timestamp DESC, created_at DESC, kafka_partition DESC, kafka_offset DESC) = 1"""

STREAM_SLIDING_AQI = f"""
SELECT device_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
    avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM (SELECT *, {period("event_timestamp", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ({DISTINCT_ACCEPTED_MESSAGES}))
WHERE aqi IS NOT NULL AND event_timestamp BETWEEN created_at - INTERVAL 1 HOUR AND created_at + INTERVAL 1 MINUTE
GROUP BY ALL"""

STREAM_DEVICE_SESSIONS = f"""
SELECT device_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS messages, max(aqi) AS max_aqi
FROM (SELECT *, count(*) FILTER (is_break) OVER arrival AS session
    FROM (SELECT *, created_at > lag(created_at) OVER arrival + INTERVAL 15 MINUTE AS is_break
        FROM ({DISTINCT_ACCEPTED_MESSAGES}) {_ARRIVAL_WINDOW}) {_ARRIVAL_WINDOW})
GROUP BY device_id, session"""

STREAM_SEVERITY_ALERTS = f"""
SELECT kafka_partition, kafka_offset, device_id, created_at, aqi, if(aqi > 150, 'raised', 'cleared') AS alert_state
FROM ({DISTINCT_ACCEPTED_MESSAGES}) WHERE aqi > 150 OR aqi <= 100 {_ARRIVAL_WINDOW}
QUALIFY (aqi > 150) <> lag(aqi > 150, 1, false) OVER arrival"""

STREAM_GEOFENCE_ALERTS = f"""
SELECT kafka_partition, kafka_offset, device_id, event_timestamp, latitude, longitude, min({DISTANCE_OUTSIDE_GEOFENCE}) AS overshoot_m
FROM ({DISTINCT_ACCEPTED_MESSAGES}) JOIN ({GEOFENCES}) USING (device_id) GROUP BY ALL HAVING overshoot_m > 0"""

STREAM_CAPTURE_LATENCY = f"""
WITH inserts AS (
    SELECT doc ->> '$.after.device_id' AS device_id, {timestamp("(doc ->> '$.after.timestamp')")} AS event_timestamp,
        created_at AS captured_at
    FROM (SELECT *, {parse_json_object("message_value")} AS doc FROM change_messages)
    WHERE topic = 'cdc.public.sensor_readings' AND (doc ->> '$.op') = 'c')
SELECT kafka_partition, kafka_offset, device_id, event_timestamp,
    min((epoch_us(captured_at) - epoch_us(created_at)) // 1000)
        FILTER (captured_at BETWEEN created_at AND created_at + INTERVAL 10 MINUTE) AS latency_ms
FROM ({DISTINCT_ACCEPTED_MESSAGES}) LEFT JOIN inserts USING (device_id, event_timestamp)
WHERE device_time IS NOT NULL AND created_at >= {at("2026-01-03 09:00")} GROUP BY ALL"""

STREAM_CURRENT_STATE = f"""
SELECT event_id, op_type IS NOT DISTINCT FROM 'd' AS is_deleted,
    {", ".join(f"if(is_deleted, NULL, {name}) AS {name}" for name in READING_FIELDS)}, kafka_partition, kafka_offset
FROM ({build_latest_changes_sql(build_changes_sql(TOPIC_RECORDS))})"""
