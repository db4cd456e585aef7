"""DuckDB SQL equivalents of the dashboard queries."""

from airledger.queries.common_sql import (
    READING_COLUMNS,
    SILVER,
    at,
    build_gold_sql,
    period,
)

_LAST_DAY = (
    f"SELECT * FROM ({SILVER}) WHERE event_timestamp >= {at('2026-01-02 15:00')}"
)
_LAST_TWO_HOURS = (
    f"SELECT * FROM ({SILVER}) WHERE event_timestamp >= {at('2026-01-03 13:00')}"
)


def _order_by_recency(*tiebreakers: str) -> str:
    sort_columns = (
        "event_timestamp",
        "event_id",
        "cdc_processed_at",
        "aqi",
        "temperature",
        *tiebreakers,
    )
    return "ORDER BY " + ", ".join(f"{name} DESC NULLS LAST" for name in sort_columns)


DASHBOARD_REFRESH = f"""
SELECT count(DISTINCT device_id) AS active_devices, round_even(sum(aqi) * 10 / count(aqi), 0) / 10 AS avg_aqi,
    max(aqi) AS max_aqi,
    first(device_id ORDER BY aqi DESC, event_timestamp DESC, device_id) FILTER (aqi IS NOT NULL) AS max_aqi_device,
    count(*) AS total_events
FROM ({_LAST_DAY})"""

RECENT_EVENTS = f"SELECT event_id, {READING_COLUMNS}, event_date, aqi_severity FROM ({_LAST_DAY}) ORDER BY event_timestamp DESC"

DAILY_SUMMARY = f"""
SELECT row_number() OVER (ORDER BY event_date DESC NULLS FIRST, device_id) AS display_order, *
FROM ({build_gold_sql(SILVER)}) ORDER BY display_order"""

LATEST_READING_PER_DEVICE = f"""
SELECT event_id, {READING_COLUMNS}, aqi_severity FROM ({_LAST_DAY})
QUALIFY row_number() OVER (PARTITION BY device_id {_order_by_recency("latitude", "longitude")}) = 1"""

_LAST_KNOWN_VALUES = ", ".join(
    f"any_value({name} {_order_by_recency('latitude', 'longitude')}) AS {name}"
    for name in ("latitude", "longitude", "aqi", "temperature")
)
DEVICE_MAP_POINTS = f"""
SELECT device_id, {_LAST_KNOWN_VALUES}, max(event_timestamp) AS last_seen FROM ({_LAST_DAY}) GROUP BY ALL"""

DEVICE_RANKING = f"""
SELECT device_id, max(aqi) AS max_aqi, count(*) AS event_count,
    row_number() OVER (ORDER BY max(aqi) DESC NULLS LAST, device_id) AS aqi_rank,
    row_number() OVER (ORDER BY count(*) DESC, device_id) AS activity_rank
FROM ({_LAST_DAY}) GROUP BY device_id"""

AQI_SERIES = f"""
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp, aqi NULLS FIRST) AS point_no,
    event_timestamp, aqi
FROM ({_LAST_TWO_HOURS})"""

AQI_TREND_BY_MINUTE = f"""
SELECT device_id, {period("event_timestamp", 60)} AS minute_start, count(*) AS readings, avg(aqi) AS avg_aqi,
    min(aqi) AS min_aqi, max(aqi) AS max_aqi
FROM ({_LAST_TWO_HOURS}) GROUP BY ALL"""

LATEST_EVENT_LOG = f"""
SELECT (row_number() OVER ({_order_by_recency("device_id")}))::INTEGER AS log_position,
    device_id, aqi, temperature, aqi_severity, event_timestamp
FROM ({_LAST_DAY}) QUALIFY log_position <= 10"""

SEVERITY_COUNTS = f"""
SELECT event_date, aqi_severity, temp_severity, count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share_of_day
FROM ({SILVER}) GROUP BY event_date, aqi_severity, temp_severity"""
