"""DuckDB SQL implementations of the time-series queries."""

from airledger.queries.common_sql import AQI_SEVERITY, at, day, period

_TIMESTAMPED_READINGS = "SELECT *, epoch_us(event_timestamp) AS us FROM sensor_readings WHERE event_timestamp IS NOT NULL"
_TIMESTAMPED_AQI_READINGS = f"{_TIMESTAMPED_READINGS} AND aqi IS NOT NULL"
_SERIES_WINDOW = (
    "WINDOW series AS (PARTITION BY device_id ORDER BY event_timestamp, id)"
)
_RUN_AGGREGATES = """first(id ORDER BY event_timestamp, id) AS first_id, device_id, min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at, count(*) AS readings"""


def _with_run_id(source_sql: str, same_run_condition: str) -> str:
    return f"""SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER series AS run
    FROM (SELECT *, {same_run_condition} AS goes_on FROM ({source_sql}) {_SERIES_WINDOW}) {_SERIES_WINDOW}"""


DEVICE_REPORTING_GAPS = f"""
SELECT device_id, lag(event_timestamp) OVER series AS gap_start, event_timestamp AS gap_end,
    (us - lag(us) OVER series) / 1e6 AS gap_seconds
FROM ({_TIMESTAMPED_READINGS}) {_SERIES_WINDOW} QUALIFY gap_seconds > 3600"""

UNHEALTHY_AIR_EPISODES = f"""
SELECT {_RUN_AGGREGATES}, max(aqi) AS peak_aqi, avg(aqi) AS avg_aqi
FROM ({_with_run_id(_TIMESTAMPED_AQI_READINGS, "lag(aqi) OVER series > 150 AND us - lag(us) OVER series <= 1800e6")})
WHERE aqi > 150 GROUP BY device_id, run"""

STUCK_SENSOR_RUNS = f"""
SELECT {_RUN_AGGREGATES}, aqi, temperature
FROM ({_with_run_id(_TIMESTAMPED_READINGS, "aqi = lag(aqi) OVER series AND temperature = lag(temperature) OVER series")})
GROUP BY device_id, run, aqi, temperature HAVING count(DISTINCT event_timestamp) >= 5"""

TIME_IN_SEVERITY = f"""
WITH holds AS (
    SELECT *, {day("event_timestamp")} AS first_date, epoch_us(first_date + INTERVAL 1 DAY) AS midnight,
        least(lead(us) OVER series, us + 900000000) AS until_us
    FROM ({_TIMESTAMPED_READINGS}) {_SERIES_WINDOW})
SELECT device_id, event_date, {AQI_SEVERITY} AS aqi_severity, sum(held) / 1e6 AS seconds_held
FROM (SELECT device_id, aqi, first_date AS event_date, least(until_us, midnight) - us AS held FROM holds
    UNION ALL SELECT device_id, aqi, first_date + 1, until_us - midnight FROM holds)
WHERE held > 0 GROUP BY ALL"""

ROLLING_AQI_24H = f"""
SELECT id, device_id, event_timestamp, count(aqi) OVER last_day AS window_readings,
    avg(aqi) OVER last_day AS avg_aqi_24h, max(aqi) OVER last_day AS max_aqi_24h
FROM ({_TIMESTAMPED_READINGS})
WINDOW last_day AS (PARTITION BY device_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND CURRENT ROW)"""

HOURLY_SERIES_FILLED = f"""
WITH observed AS (
    SELECT device_id, {period("event_timestamp", 3600)} AS hour_start, count(*) AS readings, avg(aqi) AS hourly_aqi
    FROM ({_TIMESTAMPED_AQI_READINGS}) GROUP BY ALL)
SELECT *, false AS is_filled FROM observed
UNION ALL
SELECT device_id, hour_start + to_hours(step), 0, hourly_aqi + (next_aqi - hourly_aqi) * step / steps, true
FROM (SELECT *, lead(hourly_aqi) OVER by_hour AS next_aqi,
        (epoch(lead(hour_start) OVER by_hour) - epoch(hour_start)) / 3600 AS steps
    FROM observed WINDOW by_hour AS (PARTITION BY device_id ORDER BY hour_start))
JOIN range(1, 7) AS filled (step) ON step < steps AND steps <= 7"""

_DEVICE_HOUR_PARTITION = f"PARTITION BY device_id, {period('event_timestamp', 3600)}"
AQI_SERIES_DOWNSAMPLE = f"""
SELECT id, device_id, event_timestamp, aqi FROM ({_TIMESTAMPED_AQI_READINGS})
QUALIFY 1 IN (
    row_number() OVER ({_DEVICE_HOUR_PARTITION} ORDER BY us, id),
    row_number() OVER ({_DEVICE_HOUR_PARTITION} ORDER BY us DESC, id DESC),
    row_number() OVER ({_DEVICE_HOUR_PARTITION} ORDER BY aqi, us, id),
    row_number() OVER ({_DEVICE_HOUR_PARTITION} ORDER BY aqi DESC, us, id))"""

AQI_SPIKES = f"""
SELECT id, device_id, event_timestamp, aqi,
    median(aqi::DOUBLE) OVER (series ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS baseline_aqi
FROM ({_TIMESTAMPED_AQI_READINGS}) {_SERIES_WINDOW}
QUALIFY row_number() OVER series > 10 AND baseline_aqi > 0 AND aqi > 2 * baseline_aqi"""

CLIPPED_AQI_BASELINE = """
WITH RECURSIVE remaining AS (
    SELECT device_id, aqi::HUGEINT AS aqi, count(*) OVER (PARTITION BY device_id) AS readings, 0 AS rounds
    FROM sensor_readings WHERE aqi IS NOT NULL
    UNION ALL
    SELECT device_id, aqi, readings, rounds + 1
    FROM (SELECT *, count(*) OVER device * aqi - sum(aqi) OVER device AS deviation,
            count(*) OVER device * sum(aqi * aqi) OVER device - sum(aqi) OVER device * sum(aqi) OVER device AS spread
        FROM remaining WINDOW device AS (PARTITION BY device_id))
    QUALIFY deviation * deviation <= 9 * spread
        AND bool_or(deviation * deviation > 9 * spread) OVER (PARTITION BY device_id))
SELECT device_id, readings, count(*) AS kept, avg(aqi) AS baseline_aqi, min(aqi)::INTEGER AS low_aqi,
    max(aqi)::INTEGER AS high_aqi, rounds
FROM remaining GROUP BY device_id, readings, rounds
QUALIFY rounds = max(rounds) OVER (PARTITION BY device_id)"""

DEVICE_AQI_TREND = f"""
SELECT device_id, count(*) AS readings,
    if(max(us) - min(us) >= 86400e6, regr_slope(aqi, elapsed_days), NULL) AS slope_per_day,
    if(max(us) - min(us) >= 86400e6, regr_intercept(aqi, elapsed_days), NULL) AS start_aqi
FROM (SELECT *, (us - epoch_us({at("2025-12-19 00:00")})) / 86400e6 AS elapsed_days FROM ({_TIMESTAMPED_AQI_READINGS}))
WHERE elapsed_days >= 0 AND event_timestamp < {at("2026-01-06 00:00")} GROUP BY device_id"""
