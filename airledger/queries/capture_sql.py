"""DuckDB SQL equivalents of the change data capture queries."""

from airledger.queries.common_sql import TOPIC_RECORDS, at, timestamp_to_millis
from airledger.schemas import READING_FIELDS

# Partition and offset are omitted because their values are arbitrary.
SNAPSHOT_RECORDS = f"""
SELECT id, 'cdc.public.sensor_readings' AS topic, 'r' AS op, {timestamp_to_millis(at("2026-01-06 00:00"))} AS ts_ms, device_id,
    if(isfinite(latitude), latitude, NULL) AS latitude, if(isfinite(longitude), longitude, NULL) AS longitude,
    aqi, temperature, event_timestamp
FROM sensor_readings"""

CAPTURE_TABLE_CHANGES = f"""
SELECT coalesce(old.id, new.id) AS id,
    CASE WHEN old.id IS NULL THEN 'c' WHEN new.id IS NULL THEN 'd' ELSE 'u' END AS op,
    {", ".join(f"old.{name} AS before_{name}" for name in READING_FIELDS)},
    {", ".join(f"new.{name} AS after_{name}" for name in READING_FIELDS)}
FROM sensor_readings_prior AS old FULL JOIN sensor_readings AS new ON old.id = new.id
WHERE {" OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in ("id", *READING_FIELDS))}"""

LAND_CHANGE_STREAM = (
    f"SELECT 'cdc.public.sensor_readings' AS topic, * FROM ({TOPIC_RECORDS})"
)

ROUTE_TOPICS = """
SELECT topic, target_table, count(*) AS received, count(message_value) FILTER (target_table IS NOT NULL) AS landed,
    count(*) FILTER (target_table IS NULL OR message_value IS NULL) AS skipped
FROM change_messages LEFT JOIN (
    VALUES ('cdc.public.sensor_readings', 'raw_readings'), ('cdc.public.service_visits', 'raw_visits')
) AS routes (topic, target_table) USING (topic)
GROUP BY ALL"""
