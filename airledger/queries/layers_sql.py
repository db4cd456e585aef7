"""DuckDB SQL equivalents of the medallion layer queries."""

from airledger.functions.severity import AQI_SEVERITIES
from airledger.queries.common_sql import (
    ACCEPTED_MESSAGES,
    ALL_RECORDS,
    LANDED_RECORDS,
    SILVER,
    TOPIC_RECORDS,
    build_bronze_by_op_sql,
    build_bronze_sql,
    day,
    build_schema_drift_sql,
    build_gold_sql,
    build_silver_sql,
    build_current_state_sql,
)

BRONZE_CHANGES = build_bronze_sql(LANDED_RECORDS)
BRONZE_CHANGES_BY_OP = build_bronze_by_op_sql(LANDED_RECORDS)

# Both queries omit the run timestamp.
SILVER_READINGS = SILVER
DAILY_STATISTICS = build_gold_sql(SILVER)

GOLD_INCREMENTAL = build_gold_sql(build_silver_sql(ALL_RECORDS))
STREAM_MEDALLION = build_gold_sql(build_silver_sql(TOPIC_RECORDS))
GOLD_FROM_CURRENT_STATE = build_gold_sql(f"""
SELECT *, {day("event_timestamp")} AS event_date FROM ({build_current_state_sql(LANDED_RECORDS)})
WHERE COLUMNS('device_id|latitude|longitude') IS NOT NULL""")
TELEMETRY_TO_GOLD = build_gold_sql(
    f"""
SELECT *, 1 AS event_id, {day("event_timestamp")} AS event_date FROM ({ACCEPTED_MESSAGES})"""
)

STREAM_GOLD_CLOSED_DAYS = build_gold_sql(
    f"""
SELECT *, epoch_us(event_date + INTERVAL 26 HOUR) AS deadline FROM ({SILVER})
WHERE event_date IS NOT NULL AND kafka_ingest_at IS NOT NULL
QUALIFY epoch_us(kafka_ingest_at) < deadline AND max(epoch_us(kafka_ingest_at)) OVER () >= deadline"""
)

_LAYER_CTES = f"""
WITH bronze AS MATERIALIZED ({BRONZE_CHANGES}), silver AS MATERIALIZED ({SILVER}),
gold AS MATERIALIZED (SELECT *, NULL::BIGINT AS event_id FROM ({build_gold_sql("FROM silver")}))"""

_REQUIRED_COLUMNS = {
    "bronze": ("event_id", "device_id"),
    "silver": ("event_id", "device_id", "event_timestamp"),
    "gold": ("device_id", "event_date", "total_readings"),
}
_DUPLICATE_IDS = "SELECT event_id FROM silver GROUP BY event_id HAVING count(*) > 1"
# Each test is (layer, column, rule, failure condition, expression to count over the failing rows).
_TESTS = [
    *(
        (layer, column, "not_null", f"{column} IS NULL", "*")
        for layer, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    (
        "silver",
        "event_id",
        "unique",
        f"event_id IN ({_DUPLICATE_IDS})",
        "DISTINCT event_id",
    ),
    (
        "silver",
        "aqi_severity",
        "accepted_values",
        f"aqi_severity NOT IN {AQI_SEVERITIES}",
        "DISTINCT aqi_severity",
    ),
]
_FAILURE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{column}' AS column_name, '{rule}' AS rule, count({count_expr}) AS failures
    FROM {layer} WHERE {failure_condition}"""
    for layer, column, rule, failure_condition, count_expr in _TESTS
)

DATA_TESTS_REPORT = f"{_LAYER_CTES} SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM ({_FAILURE_COUNTS})"

DATA_TEST_FAILURES = _LAYER_CTES + " UNION ALL ".join(
    f""" SELECT '{layer}' AS layer, '{column}' AS column_name, '{rule}' AS rule, event_id, device_id,
        count(*) AS failing_rows FROM {layer} WHERE {failure_condition} GROUP BY event_id, device_id"""
    for layer, column, rule, failure_condition, _ in _TESTS
)

MEDALLION_BUILD = f"""{_LAYER_CTES}
SELECT layer, build_order, row_count, devices, count(*)::INTEGER AS tests,
    count_if(failures > 0)::INTEGER AS failed_tests
FROM (
    SELECT 'bronze' AS layer, 1 AS build_order, count(*) AS row_count, count(DISTINCT device_id) AS devices FROM bronze
    UNION ALL SELECT 'silver', 2, count(*), count(DISTINCT device_id) FROM silver
    UNION ALL SELECT 'gold', 3, count(*), count(DISTINCT device_id) FROM gold
) JOIN ({_FAILURE_COUNTS}) USING (layer) GROUP BY ALL"""

_ENVELOPE_TYPES = """CASE WHEN path IN ('before', 'after') THEN 'object'
    WHEN regexp_full_match(path, 'op|(before|after)[.](device_id|timestamp)') THEN 'string'
    WHEN regexp_full_match(path, 'ts_ms|(before|after)[.](id|latitude|longitude|aqi|temperature)') THEN 'number' END"""
SCHEMA_DRIFT_REPORT = build_schema_drift_sql(LANDED_RECORDS, _ENVELOPE_TYPES)
