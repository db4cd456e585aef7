"""DuckDB SQL implementations of the time-series store queries."""

from airledger.queries.common_sql import SILVER, at, timestamp_to_millis, period

_POINTS = f"SELECT *, {timestamp_to_millis('event_timestamp')} AS time_ms FROM ({SILVER}) WHERE event_timestamp IS NOT NULL"
_SENT_RECORDS = """
SELECT *, [entry.value FOR entry IN dimensions IF entry.name = 'device_id'][1] AS device_id,
    TRY_CAST(record_time AS BIGINT) AS time_ms
FROM measure_records WHERE regexp_full_match(record_time, '[0-9]{1,14}') AND device_id IS NOT NULL"""
_IN_SYNC_WINDOW = f"time_ms >= {timestamp_to_millis(at('2025-12-31 00:00'))} AND time_ms < {timestamp_to_millis(at('2026-01-03 12:00'))}"
_IS_LATEST = """row_number() OVER (PARTITION BY device_id, time_ms ORDER BY kafka_ingest_at DESC,
    event_id DESC NULLS LAST, aqi DESC NULLS LAST, temperature DESC NULLS LAST, latitude DESC, longitude DESC) = 1"""


def _build_measures_sql(points_sql: str) -> str:
    return f"""
    SELECT device_id, 'telemetry' AS measure_name, time_ms::VARCHAR AS record_time, 'MILLISECONDS' AS time_unit,
        measure, if(measure = 'aqi', 'BIGINT', 'DOUBLE') AS measure_type, measure_value
    FROM (SELECT device_id, time_ms, latitude, longitude, aqi::DOUBLE AS aqi, temperature FROM ({points_sql}))
    UNPIVOT (measure_value FOR measure IN (latitude, longitude, aqi, temperature))"""


TIMESERIES_SYNC = _build_measures_sql(
    f"{_POINTS} AND event_timestamp >= {at('2026-01-03 14:55')}"
)

SYNC_MISSED_POINTS = _build_measures_sql(
    f"""
FROM ({_POINTS}) ANTI JOIN ({_SENT_RECORDS}) USING (device_id, time_ms) WHERE {_IN_SYNC_WINDOW} QUALIFY {_IS_LATEST}"""
)

SYNC_INCREMENTAL = f"""
SELECT device_id, time_ms, latitude, longitude, aqi::BIGINT AS aqi, temperature,
    CASE WHEN kafka_ingest_at <= {at("2025-12-25 00:00")} THEN 1
        WHEN kafka_ingest_at <= {at("2025-12-30 00:00")} THEN 2 ELSE 3 END AS run_no
FROM ({_POINTS}) WHERE kafka_ingest_at <= {at("2026-01-03 15:00")}
QUALIFY {_IS_LATEST}"""

SYNC_BACKFILL_BATCHES = f"""
SELECT batch_no, count(*)::INTEGER AS records, min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
FROM (SELECT time_ms, (row_number() OVER (ORDER BY event_timestamp) - 1) // 100 AS batch_no FROM ({_POINTS}))
GROUP BY ALL"""

SYNC_GAP_AUDIT = f"""
SELECT {period("make_timestamptz(time_ms * 1000)", 3600)} AS hour_start, count(due) AS silver_points,
    count(times_sent) AS sent_points, count(*) - count(times_sent) AS missed, count(*) - count(due) AS orphaned,
    count(*) FILTER (times_sent > 1) AS resent
FROM (SELECT DISTINCT device_id, time_ms, true AS due FROM ({_POINTS}))
FULL JOIN (SELECT device_id, time_ms, count(*) AS times_sent FROM ({_SENT_RECORDS}) GROUP BY ALL) USING (device_id, time_ms)
WHERE {_IN_SYNC_WINDOW} GROUP BY ALL"""

MEASURE_HOURLY_ROLLUP = f"""
SELECT device_id, {period("make_timestamptz(time_ms * 1000)", 3600)} AS hour_start, entry.name AS measure,
    count(*) AS samples, min(number) AS min_value, max(number) AS max_value, avg(number) AS avg_value
FROM (SELECT *, TRY_CAST(entry.value AS DOUBLE) AS number
    FROM (SELECT *, unnest(measure_values) AS entry FROM (SELECT DISTINCT * FROM ({_SENT_RECORDS}))))
WHERE entry.name IS NOT NULL AND isfinite(number)
    AND regexp_full_match(entry.value, '-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
GROUP BY ALL"""
