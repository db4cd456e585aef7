"""Schemas for the Kafka topics and the tables shared across jobs."""

READINGS_TOPIC = "cdc.public.sensor_readings"

# Uniquely identifies a record within a topic; rows with the same key are redeliveries.
DELIVERY_KEY = ("kafka_partition", "kafka_offset")
# Sort order for applying a reading's CDC events.
LOG_ORDER = ("kafka_offset", "kafka_partition")
READING_FIELDS = (
    "device_id",
    "latitude",
    "longitude",
    "aqi",
    "temperature",
    "event_timestamp",
)

# Constraints of the operational table.
MAX_DEVICE_ID_LENGTH = 50
TEMPERATURE_TYPE = "decimal(5,2)"

READING_SCHEMA = (
    "device_id string, latitude double, longitude double, aqi int, "
    f"temperature {TEMPERATURE_TYPE}, event_timestamp timestamp"
)
# The same fields, with the types parsed from a CDC envelope.
ROW_IMAGE_SCHEMA = "device_id string, latitude double, longitude double, aqi int, temperature double, event_timestamp timestamp"
# A record's Kafka partition, offset and arrival time.
KAFKA_POSITION_SCHEMA = "kafka_partition int, kafka_offset bigint"
ARRIVAL_SCHEMA = f"{KAFKA_POSITION_SCHEMA}, created_at timestamp"

TELEMETRY_MESSAGES = "kafka_offset bigint, kafka_partition int, message_key string, message_value string, created_at timestamp"
CHANGE_MESSAGES = (
    "kafka_offset bigint, kafka_partition int, topic string, message_key string, "
    "message_value string, created_at timestamp"
)
SENSOR_READINGS = f"id bigint, {READING_SCHEMA}"
LANDING = "record_metadata string, record_content string"

_METRIC_RANGE = "struct<min_value: double, max_value: double, value_type: string>"
DEVICE_TEMPLATES = (
    "template_name string, "
    "site_location struct<center_latitude: double, center_longitude: double, radius_meters: int>, "
    f"metric_ranges struct<aqi: {_METRIC_RANGE}, temperature: {_METRIC_RANGE}>, "
    "devices array<string>"
)
MEASURE_RECORDS = (
    "record_time string, time_unit string, dimensions array<struct<name: string, value: string>>, "
    "measure_name string, measure_value_type string, "
    "measure_values array<struct<name: string, value: string, type: string>>"
)

INPUT_TABLES = {
    "telemetry_messages": TELEMETRY_MESSAGES,
    "sensor_readings": SENSOR_READINGS,
    "sensor_readings_prior": SENSOR_READINGS,
    "change_landing": LANDING,
    "change_messages": CHANGE_MESSAGES,
    "device_templates": DEVICE_TEMPLATES,
    "measure_records": MEASURE_RECORDS,
}
