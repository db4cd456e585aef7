"""Brute-force DuckDB SQL implementations of the site and geospatial queries."""

from airledger.queries.common_sql import at, day, haversine, is_valid_position

_TEMPLATE_DEVICES = "SELECT * FROM (SELECT unnest(devices) AS device_id, * FROM device_templates) WHERE device_id IS NOT NULL"
_GEOLOCATED_READINGS = f"""
SELECT *, {day("event_timestamp")} AS event_date
FROM sensor_readings WHERE event_timestamp IS NOT NULL AND {is_valid_position()}"""
_GRIDDED_READINGS = f"""
SELECT *, floor(latitude * 256)::INTEGER AS cell_row,
    floor(if(longitude = 180, -180, longitude) * 256)::INTEGER AS cell_col
FROM ({_GEOLOCATED_READINGS})"""
_SITE_CENTER_COLUMNS = (
    "site_location.center_latitude",
    "site_location.center_longitude",
)
_PROXIMITY_CONDITION = f"{haversine('one.latitude', 'one.longitude', 'other.latitude', 'other.longitude')} <= 500"

DISTANCE_OUTSIDE_GEOFENCE = f"""CASE WHEN {is_valid_position()} AND {is_valid_position(*_SITE_CENTER_COLUMNS)}
    THEN {haversine("latitude", "longitude", *_SITE_CENTER_COLUMNS)} - site_location.radius_meters END"""
GEOFENCES = f"SELECT device_id, site_location FROM ({_TEMPLATE_DEVICES})"


def _always_out_of_range(metric: str) -> str:
    bounds = f"metric_ranges.{metric}"
    return f"bool_and(({metric}::DOUBLE < {bounds}.min_value OR {metric}::DOUBLE > {bounds}.max_value) IS TRUE)"


# Label each node with the smallest node reachable through `links`. Every node has a self-loop.
_CONNECTED_COMPONENTS = """
WITH RECURSIVE reached AS (
    SELECT node AS root, node FROM links GROUP BY node HAVING node = min(other)
    UNION SELECT root, other FROM reached JOIN links USING (node))
SELECT node, min(root) AS root FROM reached GROUP BY node"""

TEMPLATE_CONFORMANCE = f"""
SELECT id, 'unlisted_device' AS violation, device_id FROM sensor_readings ANTI JOIN ({_TEMPLATE_DEVICES}) USING (device_id)
UNION ALL
SELECT id, violation, device_id
FROM (SELECT id, device_id, bool_and(NOT {is_valid_position()}) AS bad_position, {_always_out_of_range("aqi")} AS aqi_range,
        {_always_out_of_range("temperature")} AS temperature_range,
        bool_and(({DISTANCE_OUTSIDE_GEOFENCE} > 0) IS TRUE) AS outside_radius
    FROM sensor_readings JOIN ({_TEMPLATE_DEVICES}) USING (device_id) GROUP BY id, device_id)
UNPIVOT (applies FOR violation IN (bad_position, aqi_range, temperature_range, outside_radius))
WHERE applies"""

_ROLLUP_AGGREGATES = """count(*) AS readings, count(DISTINCT device_id) AS devices,
    count(*) FILTER (aqi > 150) AS unhealthy_readings, avg(aqi) AS avg_aqi, max(aqi) AS max_aqi"""
SITE_DAILY_ROLLUP = f"""
WITH at_sites AS (
    SELECT DISTINCT template_name, id, device_id, aqi, {day("event_timestamp")} AS event_date
    FROM sensor_readings JOIN ({_TEMPLATE_DEVICES}) USING (device_id)
    WHERE event_timestamp IS NOT NULL AND template_name IS NOT NULL)
SELECT 'site_day' AS grain, template_name, event_date, {_ROLLUP_AGGREGATES} FROM at_sites GROUP BY template_name, event_date
UNION ALL SELECT 'site', template_name, NULL, {_ROLLUP_AGGREGATES} FROM at_sites GROUP BY template_name
UNION ALL SELECT 'fleet', NULL, NULL, {_ROLLUP_AGGREGATES} FROM (SELECT DISTINCT id, device_id, aqi FROM at_sites)"""

SILENT_DEVICES = f"""
SELECT listed.device_id, min(template_name) AS template_name,
    if(count(event_timestamp) = 0, 'never_seen', 'silent') AS status, max(event_timestamp) AS last_seen
FROM ({_TEMPLATE_DEVICES}) AS listed
LEFT JOIN sensor_readings AS seen ON seen.device_id = listed.device_id AND event_timestamp <= {at("2026-01-06 00:00")}
GROUP BY listed.device_id HAVING (last_seen >= {at("2026-01-05 00:00")}) IS NOT TRUE"""

AQI_GRID_HEATMAP = f"""
SELECT event_date, cell_row, cell_col, count(*) AS readings, count(DISTINCT device_id) AS devices,
    avg(aqi) AS avg_aqi, max(aqi) AS max_aqi
FROM ({_GRIDDED_READINGS}) GROUP BY ALL"""

POLLUTION_HOTSPOTS = f"""
WITH hot AS (
    SELECT *, struct_pack(event_date, cell_row, cell_col) AS node FROM ({AQI_GRID_HEATMAP}) WHERE avg_aqi > 100),
links AS (
    SELECT one.node, other.node AS other FROM hot AS one JOIN hot AS other USING (event_date)
    WHERE abs(one.cell_row - other.cell_row) <= 1 AND abs(one.cell_col - other.cell_col) IN (0, 1, 360 * 256 - 1))
SELECT event_date, cell_row, cell_col, root.cell_row AS hotspot_row, root.cell_col AS hotspot_col,
    count(*) OVER (PARTITION BY root) AS hotspot_cells, max(max_aqi) OVER (PARTITION BY root) AS hotspot_max_aqi
FROM hot JOIN ({_CONNECTED_COMPONENTS}) USING (node)"""

SPHERICAL_DAILY_CENTER = f"""
SELECT device_id, event_date, readings,
    if(size >= 1e-9, degrees(atan2(z, sqrt(x * x + y * y))), NULL) AS center_latitude,
    if(size >= 1e-9, if(degrees(atan2(y, x)) = -180, 180, degrees(atan2(y, x))), NULL) AS center_longitude
FROM (SELECT device_id, event_date, count(*) AS readings, avg(cos(radians(latitude)) * cos(radians(longitude))) AS x,
        avg(cos(radians(latitude)) * sin(radians(longitude))) AS y, avg(sin(radians(latitude))) AS z,
        sqrt(x * x + y * y + z * z) AS size
    FROM ({_GEOLOCATED_READINGS}) GROUP BY device_id, event_date)"""

DEVICE_DAILY_TRAVEL = f"""
WITH steps AS (
    SELECT *, {haversine("latitude", "longitude", "from_latitude", "from_longitude")} AS meters,
        meters > 100 + 50 * elapsed AS is_jump
    FROM (SELECT *, lag(latitude) OVER route AS from_latitude, lag(longitude) OVER route AS from_longitude,
            (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER route)) / 1e6 AS elapsed
        FROM ({_GEOLOCATED_READINGS}) WINDOW route AS (PARTITION BY device_id, event_date ORDER BY event_timestamp, id)))
SELECT device_id, event_date, count(*) AS fixes, count(*) FILTER (is_jump) AS jumps,
    coalesce(sum(meters) FILTER (NOT is_jump), 0) AS distance_m, coalesce(max(meters), 0) AS longest_step_m
FROM steps GROUP BY ALL"""

NEIGHBOUR_AQI_COMPARISON = f"""
WITH device_days AS (
    SELECT device_id, event_date, avg(aqi) AS avg_aqi, last(latitude ORDER BY event_timestamp, id) AS latitude,
        last(longitude ORDER BY event_timestamp, id) AS longitude
    FROM ({_GEOLOCATED_READINGS}) WHERE aqi IS NOT NULL GROUP BY ALL)
SELECT one.device_id, one.event_date, one.avg_aqi, count(other.device_id) AS neighbours,
    median(other.avg_aqi) AS neighbour_median_aqi
FROM device_days AS one LEFT JOIN device_days AS other
    ON one.event_date = other.event_date AND one.device_id <> other.device_id AND {_PROXIMITY_CONDITION}
GROUP BY ALL"""

DISCOVER_SITES = f"""
WITH devices AS (
    SELECT device_id AS node, latitude, longitude FROM ({_GEOLOCATED_READINGS})
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp DESC, id DESC) = 1),
links AS (SELECT one.node, other.node AS other FROM devices AS one JOIN devices AS other ON {_PROXIMITY_CONDITION})
SELECT node AS device_id, latitude, longitude, root AS site_id, count(*) OVER (PARTITION BY root) AS site_devices
FROM devices JOIN ({_CONNECTED_COMPONENTS}) USING (node)"""
