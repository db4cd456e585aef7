"""Shared DuckDB SQL fragments: JSON field parsing and common subqueries."""

from airledger.functions.severity import (
    HIGHEST_AQI_SEVERITY,
    AQI_BANDS,
    UNKNOWN_AQI_SEVERITY,
)


def _extract_numeric_text(document: str, path: str) -> str:
    text = f"({document} ->> '{path}')"
    json_type = f"json_type({document}, '{path}')"
    return f"""CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR ({json_type} = 'VARCHAR' AND regexp_full_match({text}, '-?[0-9]+([.][0-9]+)?')) THEN {text} END"""


def _parse_double(document: str, path: str) -> str:
    value = f"TRY_CAST({_extract_numeric_text(document, path)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_integer(document: str, path: str, sql_type: str) -> str:
    """Return SQL that rounds a JSON field to the nearest integer and casts it to `sql_type`."""
    return f"TRY_CAST(round(TRY_CAST({_extract_numeric_text(document, path)} AS DECIMAL(38, 18))) AS {sql_type})"


def _parse_temperature(document: str, path: str) -> str:
    text = f"({document} ->> '{path}')"
    unsigned = f"('0x' || hex(from_base64({text})))::BIGINT"
    modulus = f"256 ** octet_length(from_base64({text}))"
    return f"""coalesce({_parse_double(document, path)}, CASE
        WHEN json_type({document}, '{path}') = 'VARCHAR' AND length({text}) = 4
            AND regexp_full_match({text}, '[A-Za-z0-9+/]{{2,4}}=*')
        THEN ({unsigned} - if(2 * {unsigned} >= {modulus}, {modulus}, 0)) / 100 END)"""


def timestamp(text: str) -> str:
    """Return SQL that parses a string as TIMESTAMPTZ, yielding null if it is invalid."""
    datetime_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    return f"""TRY_CAST(CASE WHEN {text} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({text}, '{datetime_pattern}') THEN {text} || 'Z'
        WHEN regexp_full_match({text}, '{datetime_pattern}(Z|[+-][01][0-9]:[0-5][0-9])') THEN {text} END AS TIMESTAMPTZ)"""


def at(utc_minute: str) -> str:
    """Return a TIMESTAMPTZ literal for a UTC time with minute precision."""
    return f"TIMESTAMPTZ '{utc_minute}:00+00'"


def millis_to_timestamp(millis: str) -> str:
    """Return SQL that converts epoch milliseconds to a timestamp, yielding null outside the years 1 to 9999."""
    return f"CASE WHEN {millis} BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz({millis} * 1000) END"


def period(ts: str, seconds: float) -> str:
    """Return SQL that floors a timestamp to the start of its tumbling window of length `seconds`."""
    window_us = round(seconds * 1_000_000)
    return f"make_timestamptz(epoch_us({ts}) - (epoch_us({ts}) % {window_us} + {window_us}) % {window_us})"


def timestamp_to_millis(ts: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"(epoch_us({period(ts, 0.001)}) // 1000)"


def day(ts: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({ts}))::DATE"


def is_valid_position(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Return a SQL predicate checking that coordinates are in range and not (0, 0), which means no GPS fix."""
    return f"(abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND NOT ({latitude} = 0 AND {longitude} = 0))"


def haversine(
    latitude: str, longitude: str, other_latitude: str, other_longitude: str
) -> str:
    """Return SQL for the great-circle distance between two positions in meters."""
    hav_angle = f"""(sin(radians({latitude} - {other_latitude}) / 2) ** 2 + cos(radians({latitude}))
        * cos(radians({other_latitude})) * sin(radians({longitude} - {other_longitude}) / 2) ** 2)"""
    return f"(2 * 6371000 * asin(sqrt(if({hav_angle} > 1, 1, {hav_angle}))))"


def parse_json_object(text: str) -> str:
    """Return SQL that parses a single JSON object, or yields null. Rejects NaN and trailing commas, which DuckDB allows."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    is_strict_json = rf"json_valid({text}) AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"CASE WHEN {is_strict_json} THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def _extract_image_fields(document: str, prefix: str) -> dict[str, str]:
    return {
        "event_id": parse_integer(document, f"{prefix}.id", "BIGINT"),
        "device_id": f"({document} ->> '{prefix}.device_id')",
        "latitude": _parse_double(document, f"{prefix}.latitude"),
        "longitude": _parse_double(document, f"{prefix}.longitude"),
        "aqi": parse_integer(document, f"{prefix}.aqi", "INTEGER"),
        "temperature": _parse_temperature(document, f"{prefix}.temperature"),
        "event_timestamp_raw": f"({document} ->> '{prefix}.timestamp')",
    }


def _parse_records_sql(records_sql: str, fields: dict[str, str]) -> str:
    return f"""
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in fields.items())},
        doc ->> '$.op' AS op_type, {parse_integer("doc", "$.ts_ms", "BIGINT")} AS cdc_timestamp_ms,
        kafka_partition, kafka_offset, create_time_ms AS kafka_ingest_timestamp_ms
    FROM (SELECT *, if((doc ->> '$.op') = 'd', doc -> '$.before', doc -> '$.after') AS image
        FROM (SELECT *, {parse_json_object("record_content")} AS doc FROM ({records_sql})))"""


def build_bronze_sql(records_sql: str) -> str:
    """Build the bronze query, with each field falling back from the after image to the before image."""
    before = _extract_image_fields("doc", "$.before")
    after = _extract_image_fields("doc", "$.after")
    return _parse_records_sql(
        records_sql,
        {name: f"coalesce({after[name]}, {before[name]})" for name in after},
    )


def build_bronze_by_op_sql(records_sql: str) -> str:
    """Build the bronze query, using the before image for deletes and the after image otherwise."""
    return _parse_records_sql(records_sql, _extract_image_fields("image", "$"))


def build_changes_sql(records_sql: str) -> str:
    """Build a query for deduplicated, typed CDC events with a non-null event ID."""
    return f"""
    SELECT DISTINCT event_id, device_id, latitude, longitude, aqi, temperature,
        {timestamp("event_timestamp_raw")} AS event_timestamp, op_type, kafka_partition, kafka_offset,
        {millis_to_timestamp("kafka_ingest_timestamp_ms")} AS created_at
    FROM ({build_bronze_by_op_sql(records_sql)}) WHERE event_id IS NOT NULL"""


def build_latest_changes_sql(changes_sql: str) -> str:
    """Build a query for the latest CDC event per reading, ordered by Kafka offset and then partition."""
    return f"""SELECT * FROM ({changes_sql})
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY kafka_offset DESC, kafka_partition DESC) = 1"""


def build_current_state_sql(records_sql: str) -> str:
    """Build a query for the current state of each reading, excluding deleted readings."""
    latest_changes_sql = build_latest_changes_sql(build_changes_sql(records_sql))
    return f"SELECT * EXCLUDE created_at FROM ({latest_changes_sql}) WHERE op_type IS DISTINCT FROM 'd'"


AQI_SEVERITY = f"""CASE WHEN aqi IS NULL THEN '{UNKNOWN_AQI_SEVERITY}'
    {" ".join(f"WHEN aqi <= {upper_bound} THEN '{name}'" for name, upper_bound in AQI_BANDS.items())}
    ELSE '{HIGHEST_AQI_SEVERITY}' END"""


def build_silver_sql(records_sql: str) -> str:
    """Build the silver query, omitting the run timestamp."""
    return f"""
    SELECT event_id, device_id, latitude, longitude, aqi, temperature, event_timestamp,
        {day("event_timestamp")} AS event_date, {AQI_SEVERITY} AS aqi_severity,
        if(temperature > 35, 'Extreme Heat', if(temperature < 0, 'Extreme Cold', 'Normal')) AS temp_severity,
        op_type, {millis_to_timestamp("cdc_timestamp_ms")} AS cdc_processed_at,
        {millis_to_timestamp("kafka_ingest_timestamp_ms")} AS kafka_ingest_at
    FROM (SELECT *, {timestamp("event_timestamp_raw")} AS event_timestamp FROM ({build_bronze_sql(records_sql)}))
    WHERE COLUMNS('device_id|latitude|longitude') IS NOT NULL AND op_type IS DISTINCT FROM 'd'"""


def _exact_mean(column: str, decimals: int) -> str:
    """Return SQL for the mean, using integer arithmetic on the values' decimal text and rounding half away from zero."""
    scaled_sum = f"sum(({column}::VARCHAR::DECIMAL(26, 12) * 1000000000000)::HUGEINT)"
    divisor = f"(count({column})::HUGEINT * {10 ** (12 - decimals)})"
    return f"(sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {divisor}) // (2 * {divisor})))::DOUBLE / {10**decimals}"


def build_gold_sql(silver_sql: str) -> str:
    """Build the gold query, omitting the run timestamp."""
    return f"""
    SELECT device_id, event_date, count(event_id) AS total_readings,
        {_exact_mean("aqi", 1)} AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
        {_exact_mean("temperature", 2)} AS avg_temperature,
        max(temperature)::DOUBLE AS max_temperature, min(temperature)::DOUBLE AS min_temperature,
        {_exact_mean("latitude", 6)} AS center_latitude, {_exact_mean("longitude", 6)} AS center_longitude
    FROM ({silver_sql}) GROUP BY ALL"""


def build_schema_drift_sql(records_sql: str, expected_type_sql: str) -> str:
    """Build a query comparing observed JSON paths and types with a SQL expression for the expected type at `path`."""
    return f"""
    WITH documents AS (
        SELECT {parse_json_object("record_content")} AS doc, {millis_to_timestamp("create_time_ms")} AS created_at FROM ({records_sql})),
    objects AS (
        SELECT created_at, unnest(['', 'before.', 'after.']) AS prefix,
            unnest([doc, doc -> '$.before', doc -> '$.after']) AS object
        FROM documents),
    fields AS (
        SELECT created_at, prefix || unnest(json_keys(object)) AS path, unnest(json_type(object, '$.*')) AS kind
        FROM objects WHERE json_type(object) = 'OBJECT'),
    seen AS (
        SELECT path, CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY') THEN lower(kind)
                ELSE 'number' END AS json_type,
            count(*) AS records, min(created_at) AS first_seen, max(created_at) AS last_seen,
            {expected_type_sql} AS expected
        FROM fields WHERE kind <> 'NULL' GROUP BY ALL)
    SELECT * EXCLUDE expected,
        CASE WHEN expected IS NULL THEN 'new_field' WHEN expected = json_type THEN 'expected'
            ELSE 'type_changed' END AS status
    FROM seen"""


READING_COLUMNS = "device_id, latitude, longitude, aqi, temperature, event_timestamp"

LANDED_RECORDS = """
SELECT (record_metadata ->> '$.partition')::INTEGER AS kafka_partition,
    (record_metadata ->> '$.offset')::BIGINT AS kafka_offset,
    (record_metadata ->> '$.CreateTime')::BIGINT AS create_time_ms, record_content
FROM change_landing"""

TOPIC_RECORDS = f"""
SELECT kafka_partition, kafka_offset, {timestamp_to_millis("created_at")} AS create_time_ms, message_value AS record_content
FROM change_messages WHERE topic = 'cdc.public.sensor_readings' AND message_value IS NOT NULL"""

ALL_RECORDS = f"""{LANDED_RECORDS}
UNION ALL SELECT * FROM ({TOPIC_RECORDS}) ANTI JOIN ({LANDED_RECORDS}) USING (kafka_partition, kafka_offset)"""

CHANGES = build_changes_sql(LANDED_RECORDS)
SILVER = build_silver_sql(LANDED_RECORDS)

VALIDATED_MESSAGES = f"""
SELECT *, coalesce(device_time, created_at) AS event_timestamp, CASE
    WHEN message_value IS NULL THEN 'no_value'
    WHEN doc IS NULL THEN 'malformed'
    WHEN (latitude IS NULL AND (doc ->> '$.latitude') IS NOT NULL)
        OR (longitude IS NULL AND (doc ->> '$.longitude') IS NOT NULL)
        OR (aqi IS NULL AND (doc ->> '$.aqi') IS NOT NULL)
        OR (degrees IS NULL AND (doc ->> '$.temperature') IS NOT NULL)
        OR (device_time IS NULL AND (doc ->> '$.timestamp') IS NOT NULL) THEN 'unreadable_field'
    WHEN device_id IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'missing_field'
    WHEN length(device_id) > 50 THEN 'device_id_too_long'
    WHEN temperature IS NULL AND degrees IS NOT NULL THEN 'temperature_overflow' END AS reason
FROM (
    SELECT *, doc ->> '$.device_id' AS device_id, {_parse_double("doc", "$.latitude")} AS latitude,
        {_parse_double("doc", "$.longitude")} AS longitude, {parse_integer("doc", "$.aqi", "INTEGER")} AS aqi,
        {_parse_double("doc", "$.temperature")} AS degrees,
        TRY_CAST({_extract_numeric_text("doc", "$.temperature")} AS DECIMAL(5, 2)) AS temperature,
        {timestamp("(doc ->> '$.timestamp')")} AS device_time
    FROM (SELECT *, {parse_json_object("message_value")} AS doc FROM telemetry_messages))"""

ACCEPTED_MESSAGES = f"""
SELECT kafka_partition, kafka_offset, created_at, {READING_COLUMNS}, device_time
FROM ({VALIDATED_MESSAGES}) WHERE reason IS NULL"""

DISTINCT_ACCEPTED_MESSAGES = f"SELECT DISTINCT * FROM ({ACCEPTED_MESSAGES})"
